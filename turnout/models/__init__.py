"""Statistical models of no-shows.

The features are discrete, so appointments are pre-aggregated into counts per feature combination
(cells). Fitting iterates over these cells, which lose no information and are far fewer than the
input rows.
"""
