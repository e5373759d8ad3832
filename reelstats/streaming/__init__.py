"""Tables updated incrementally by Structured Streaming as new files arrive.

State is stored in Parquet rather than Spark's state store, so no watermark ever drops late data.
Every update is idempotent, so replaying a micro-batch after a restart is safe.
"""
