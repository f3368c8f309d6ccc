"""Structured Streaming jobs.

Each job processes the data that has arrived since its checkpoint and then stops. State lives in the
stored tables rather than in Spark, so no watermark is needed and late data is never dropped. Batch
writes are idempotent, which turns Spark's at-least-once delivery to a sink into exactly-once.
"""
