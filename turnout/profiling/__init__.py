"""Data profiling for the raw extract. Covers all rows, including duplicate and invalid ones."""
