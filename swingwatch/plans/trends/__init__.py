"""Volume trend analyses that need finer granularity than the month-end run rate."""
