"""Declared schemas of the five exports and readers that apply them.

Reading with a declared schema (instead of trusting whatever a file footer says)
keeps every job's input types fixed, lets Spark skip schema inference over many
files, and makes a malformed file fail at read time instead of mid-plan.
Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPOS = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("default_branch", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

COMMITS = T.StructType([
    T.StructField("commit_hash", T.StringType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("parent_hashes", T.ArrayType(T.StringType())),
    T.StructField("author_name", T.StringType()),
    T.StructField("author_email", T.StringType()),
    T.StructField("authored_at", T.TimestampType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("tz_offset_min", T.IntegerType()),
    T.StructField("message", T.StringType()),
])

FILE_CHANGES = T.StructType([
    T.StructField("commit_hash", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("old_path", T.StringType()),
    T.StructField("blob_hash", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
])

FILE_LINES = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("commit_hash", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

REF_UPDATES = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("ref_name", T.StringType()),
    T.StructField("old_hash", T.StringType()),
    T.StructField("new_hash", T.StringType()),
    T.StructField("pushed_at", T.TimestampType()),
    T.StructField("pusher", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "repos": REPOS,
    "commits": COMMITS,
    "file_changes": FILE_CHANGES,
    "file_lines": FILE_LINES,
    "ref_updates": REF_UPDATES,
}


def export_path(base_dir: str, name: str) -> str:
    """Location of one export under a data folder: ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def export_stream_path(base_dir: str, name: str) -> str:
    """``export_path`` for a stream, whether the export is one file or a folder of files.

    A stream takes a plain path for a folder, and a pattern for either.
    """
    return f"{export_path(base_dir, name)[:-1]}[t]"


def read_export(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one export as a batch DataFrame with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(export_path(base_dir, name))


def read_stream(spark: SparkSession, source: str, name: str,
                max_files_per_trigger: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """Read one export as a stream of Parquet files arriving under ``source``.

    ``source`` is a folder that new export files land in; ``file_glob``
    restricts it to matching file names.  Files are taken oldest first, so
    rows arrive in file order.  See ``export_stream_path`` for an export that is complete.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)
