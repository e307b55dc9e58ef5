"""Data sources: published ZIP archives, the publisher's site and Parquet tables."""
