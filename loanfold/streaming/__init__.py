"""Streaming jobs that incrementally update stored tables from feeds.

Updates can arrive arbitrarily late, so no watermark could safely evict streaming state. State is
kept in the tables instead: each micro-batch reads and rewrites only the affected partitions.
"""
