"""Structured Streaming jobs that keep figures current between full refreshes."""
