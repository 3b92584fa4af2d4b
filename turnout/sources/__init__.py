"""Data source readers and storage utilities."""
