"""Jobs over a folder of log tables: each reads the tables it needs from
``folder`` (``logs.parquet``, ``log_lines.parquet``, ...), applies operators
and returns the result DataFrame.  Jobs that write take their output folder
from the session's checkpoint root (shared storage on a cluster).
"""
