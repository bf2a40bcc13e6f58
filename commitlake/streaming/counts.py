"""Streaming counts per repository and time bucket.

Counts are kept by a stateful streaming aggregation in update mode.  Each
micro-batch writes the keys it changed to ``<table>/updates/batch_id=<id>``,
overwriting that folder, so a batch replayed after a failure writes the same
files again instead of adding to them.  The current table is the newest row
per key across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commitlake.functions.tags import is_tag
from commitlake.functions.timecols import utc_date, utc_hour
from commitlake.session import scratch_path
from commitlake.sources.exports import export_stream_path, read_stream


def _start(counts: DataFrame, table_dir: str, checkpoint_dir: str,
           available_now: bool) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/updates/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_counts(spark: SparkSession, table_dir: str, key: list[str]) -> DataFrame:
    """The current counts: for every key the row from the newest batch."""
    updates = spark.read.parquet(f"{table_dir}/updates")
    newest = F.row_number().over(Window.partitionBy(*key).orderBy(F.col("batch_id").desc()))
    return updates.withColumn("_rn", newest).where("_rn = 1").drop("_rn", "batch_id")


def hourly_commit_counts(commits: DataFrame) -> DataFrame:
    """Streaming plan: distinct commits per repository and UTC hour."""
    return (commits.dropDuplicates(["commit_hash"])
            .groupBy("repo_id", utc_hour("committed_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_commits")))


def start_hourly_commits(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    stream = read_stream(spark, source, "commits", max_files_per_trigger, file_glob)
    return _start(hourly_commit_counts(stream), table_dir, checkpoint_dir, available_now)


def read_hourly_commits(spark: SparkSession, table_dir: str) -> DataFrame:
    return (read_counts(spark, table_dir, ["repo_id", "window_start"])
            .select("repo_id", "window_start", F.col("n_commits").cast("long")))


def daily_push_counts(pushes: DataFrame) -> DataFrame:
    """Streaming plan: distinct pushes and tag pushes per repository and UTC day."""
    return (pushes.dropDuplicates()
            .groupBy("repo_id", utc_date("pushed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_pushes"),
                 F.count(F.when(is_tag(F.col("ref_name")), 1)).alias("n_tags")))


def start_daily_pushes(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                       file_glob: str | None = None, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    stream = read_stream(spark, source, "ref_updates", max_files_per_trigger, file_glob)
    return _start(daily_push_counts(stream), table_dir, checkpoint_dir, available_now)


def read_daily_pushes(spark: SparkSession, table_dir: str) -> DataFrame:
    return (read_counts(spark, table_dir, ["repo_id", "day"])
            .select("repo_id", "day", F.col("n_pushes").cast("long"),
                    F.col("n_tags").cast("long")))


def hourly_commits_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``commits.parquet`` under ``data_dir`` to the end and return the counts."""
    run = scratch_path(spark, "hourly_commits")
    start_hourly_commits(spark, export_stream_path(data_dir, "commits"), f"{run}/table",
                         f"{run}/checkpoint").awaitTermination()
    return read_hourly_commits(spark, f"{run}/table")


def daily_pushes_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``ref_updates.parquet`` under ``data_dir`` to the end and return the counts."""
    run = scratch_path(spark, "daily_pushes")
    start_daily_pushes(spark, export_stream_path(data_dir, "ref_updates"), f"{run}/table",
                       f"{run}/checkpoint").awaitTermination()
    return read_daily_pushes(spark, f"{run}/table")


HOURLY_COMMITS_STREAM_SQL = """
WITH c AS (SELECT DISTINCT commit_hash, repo_id, committed_at FROM commits)
SELECT repo_id, timezone('UTC', date_trunc('hour', committed_at AT TIME ZONE 'UTC')) AS window_start,
       CAST(count(*) AS BIGINT) AS n_commits
FROM c GROUP BY 1, 2
"""

DAILY_PUSHES_STREAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM ref_updates)
SELECT repo_id, CAST(pushed_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS n_pushes,
       CAST(count(*) FILTER (WHERE starts_with(ref_name, 'refs/tags/')) AS BIGINT) AS n_tags
FROM d GROUP BY 1, 2
"""
