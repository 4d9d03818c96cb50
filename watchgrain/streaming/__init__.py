"""Structured Streaming jobs that update tables incrementally as daily files arrive.

When lateness is bounded, state is kept in Spark's state store and evicted by a watermark. With
unbounded lateness that state would grow indefinitely, so it is kept in partitioned tables instead,
and each micro-batch reads and rewrites only the affected partitions.
"""
