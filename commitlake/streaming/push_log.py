"""Deduplicated push table kept from the push log read as a stream.

Duplicates can arrive at any distance from their first copy, so the
deduplication state keeps every distinct push (no watermark, nothing dropped
as late).  The Parquet file sink records each committed batch in its log, so
after a stop and restart no batch is lost or written twice; readers of the
folder only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from commitlake.session import scratch_path
from commitlake.sources.exports import export_stream_path, read_stream


def start_push_log(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                   file_glob: str | None = None, max_files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    pushes = read_stream(spark, source, "ref_updates", max_files_per_trigger, file_glob)
    writer = (pushes.dropDuplicates().writeStream.format("parquet").outputMode("append")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def push_log_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``ref_updates.parquet`` under ``data_dir`` to the end; return the push table."""
    run = scratch_path(spark, "push_log")
    start_push_log(spark, export_stream_path(data_dir, "ref_updates"), f"{run}/table",
                   f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/table")


PUSH_LOG_STREAM_SQL = "SELECT DISTINCT * FROM ref_updates"
