"""Corpus preparation for language-model training: duplicates, private data, quality, sharding, tokens."""
