"""Storage layer: Parquet stores, the raw snapshot, serving tables and scratch storage."""
