"""Price statistics, station histories and competition metrics."""
