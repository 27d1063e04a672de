"""Sources and sinks: the wire format, topics, JSON-lines files and the store."""
