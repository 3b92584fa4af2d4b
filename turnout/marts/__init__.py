"""Data models: staged and flagged appointments, denormalized mart, date spine and summaries."""
