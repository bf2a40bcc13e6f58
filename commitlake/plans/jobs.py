"""Wrap a DataFrame function into a job that reads the exports it needs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from commitlake.sources import read_export


def job_of(fn: Callable[..., DataFrame], *tables: str) -> Callable[[SparkSession, str], DataFrame]:
    """``fn`` applied to the named exports read from ``<data_dir>/<table>.parquet``."""
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(*[read_export(spark, data_dir, t) for t in tables])
    run.__name__ = f"{fn.__name__}_job"
    run.__qualname__ = run.__name__
    run.__doc__ = f"Read {', '.join(tables)} under ``data_dir`` and run ``{fn.__name__}``."
    return run
