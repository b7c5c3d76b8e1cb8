"""Structured Streaming versions of the recurring jobs.

Each job reads a folder of Parquet files as a stream, keeps its progress in a checkpoint
folder, and writes so that a retried micro-batch leaves the same result as one run:
either through Spark's exactly-once file sink or through ``foreachBatch`` writes keyed by
the batch (per-batch partitions, versioned tables, idempotent upserts).
"""
