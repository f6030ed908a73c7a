"""Readers and writers: the delivered feed, the raw zone of day files, the fact table."""
