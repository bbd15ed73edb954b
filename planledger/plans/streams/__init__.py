"""Streaming jobs that process a table's currently available files."""
