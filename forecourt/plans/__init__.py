"""Batch jobs that ingest archives, clean the snapshot, and load and maintain the serving table."""
