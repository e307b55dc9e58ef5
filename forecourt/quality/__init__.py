"""Data quality checks and repairs for the archives, snapshot, feed and serving table."""
