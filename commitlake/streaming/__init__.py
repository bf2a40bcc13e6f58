"""Structured Streaming jobs over export files arriving in a folder.

Every job deduplicates with streaming state (RocksDB when configured), never
drops rows as late, and writes through a sink that is exactly-once across a
stop and restart: the Parquet file sink with its commit log, or per-batch
folders written idempotently from ``foreachBatch``.
"""
