"""Input data readers and output table storage."""
