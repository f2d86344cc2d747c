"""Structured Streaming jobs over the trip feed and the JSON landing.

Sources are file streams (Parquet or JSON files dropped into a landing
folder); progress lives in each query's checkpoint, so a stopped job resumes
where it left off. Sinks are exactly-once: either Spark's file sink, or a
``foreachBatch`` whose every write is keyed by the batch id and therefore
idempotent when Spark replays a batch after a failure.
"""
