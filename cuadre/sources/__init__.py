"""Data sources and sinks: CSV input, drop folders, scratch storage and published tables."""
