"""Incremental Structured Streaming jobs that read from a landing directory.

Trips and metrics can arrive weeks late, so no watermark is suitable, and without one the state
store grows unbounded. These jobs keep their state in their partitioned output instead: each
micro-batch rewrites only the affected partitions, and replaying a batch is idempotent.
"""
