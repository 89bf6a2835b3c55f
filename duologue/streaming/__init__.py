"""Structured Streaming jobs that process a corpus as it is published and downloaded."""
