"""Stores that are updated incrementally by a stream or a scheduled job.

Duplicates and late rows can arrive with unbounded delay, so no watermark could safely evict
streaming state. State is kept in the stored tables instead: every ``add`` looks up the keys
affected by its batch, writes only the changes and is idempotent.
"""
