"""Review data I/O: Parquet tables, JSON Lines dumps and intermediate results."""
