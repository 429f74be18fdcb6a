"""Structured Streaming jobs that incrementally update stored tables.

Claims can arrive months late and must still be counted, so a watermark could never evict state.
State is therefore kept in stored tables rather than executor memory, and each micro-batch is merged
into them. This also preserves adaptive query execution, which handles skewed join keys but which
Spark disables for stateful streams. Each job returns its table once the feed is exhausted, and
resumes where it stopped when given the same output folder.
"""
