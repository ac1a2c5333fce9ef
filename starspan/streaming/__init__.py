"""Structured Streaming jobs that keep stored tables up to date as extracts land.

History records can arrive months late or have start dates decades in the future, so no watermark
can safely evict state. These jobs therefore keep their state in stored tables, partitioned by
month, batch or ID so that each micro-batch reads only the partitions it needs.
"""
