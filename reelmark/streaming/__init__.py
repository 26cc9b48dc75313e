"""Structured Streaming implementations of the loads.

Rows can be duplicated or arbitrarily late, so no watermark could bound a deduplication state store.
Previously seen rows are looked up in the lake's month partitions instead. Every micro-batch is
idempotent, which gives exactly-once semantics on top of Spark's at-least-once ``foreachBatch``.
"""
