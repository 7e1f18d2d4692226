"""DataFrame operators: rollups, reconciliation, quality checks, upserts,
time-series analytics, sketches, alias graphs and models."""
