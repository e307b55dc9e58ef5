"""Structured Streaming jobs over incoming archives and feed lines.

Each job takes a streaming DataFrame and an output path, and returns the started query. Late data is
never dropped, and every job keeps exactly-once semantics across restarts.
"""
