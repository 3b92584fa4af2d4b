"""Data quality tests and monitors."""
