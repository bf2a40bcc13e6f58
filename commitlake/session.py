"""Session settings and the shared folder jobs write intermediate tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library expects; a cluster launcher may set them too.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "commitlake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``extra`` overrides them.

    Without ``master`` the one given by ``spark-submit`` is used, or local
    mode when there is none.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    elif not SparkConf().contains("spark.master"):
        builder = builder.master("local[*]")
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder).  Only a local-mode session without one gets a fresh
    folder of its own; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        configured = tempfile.mkdtemp(prefix="commitlake-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/commitlake/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    Iterative jobs call this once per round.  The returned frame is a plain
    Parquet scan, so neither the lineage nor the logical plan grows with the
    number of rounds (a checkpointed Dataset still carries its original plan),
    and a lost executor only costs the current round.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")  # hashes shrink by half, which faster codecs leave as they are
    return df.sparkSession.read.parquet(path)
