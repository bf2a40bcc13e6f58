"""Streaming jobs: final results equal SQL, also across a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from commitlake.sources.exports import export_path
from commitlake.streaming import counts as SC
from commitlake.streaming import push_log as PL
from tests.compare import assert_same_rows


def _split(src: str, dest: str, parts: int, first: int) -> list[str]:
    """Write the table as ``parts`` files in row order; only the first ``first`` land now."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    staged = []
    for i in range(parts):
        path = os.path.join(dest if i < first else dest + "-later", f"part-{i:03d}.parquet")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        staged.append(path)
    return staged


STREAMS = [
    ("hourly_commits", "commits", SC.start_hourly_commits, SC.read_hourly_commits,
     SC.HOURLY_COMMITS_STREAM_SQL),
    ("daily_pushes", "ref_updates", SC.start_daily_pushes, SC.read_daily_pushes,
     SC.DAILY_PUSHES_STREAM_SQL),
    ("push_log", "ref_updates", PL.start_push_log, lambda s, t: s.read.parquet(t),
     PL.PUSH_LOG_STREAM_SQL),
]


@pytest.mark.parametrize("name,table,start,read,sql", STREAMS, ids=[s[0] for s in STREAMS])
def test_stream_survives_restart(spark, medium_dir, name, table, start, read, sql):
    run = tempfile.mkdtemp(prefix=f"stream-{name}-")
    source = os.path.join(run, "source")
    staged = _split(export_path(medium_dir, table), source, parts=6, first=3)
    q = start(spark, source, f"{run}/table", f"{run}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    for path in staged[3:]:
        os.replace(path, os.path.join(source, os.path.basename(path)))
    q = start(spark, source, f"{run}/table", f"{run}/ckpt", max_files_per_trigger=2)
    q.awaitTermination()
    assert_same_rows(read(spark, f"{run}/table"), sql, medium_dir)


def test_registered_stream_jobs_read_whole_table(spark, small_dir):
    assert_same_rows(SC.hourly_commits_stream_job(spark, small_dir),
                     SC.HOURLY_COMMITS_STREAM_SQL, small_dir)
    assert_same_rows(SC.daily_pushes_stream_job(spark, small_dir),
                     SC.DAILY_PUSHES_STREAM_SQL, small_dir)
    assert_same_rows(PL.push_log_stream_job(spark, small_dir), PL.PUSH_LOG_STREAM_SQL, small_dir)


JOBS = [("commits", SC.hourly_commits_stream_job, SC.HOURLY_COMMITS_STREAM_SQL),
        ("ref_updates", SC.daily_pushes_stream_job, SC.DAILY_PUSHES_STREAM_SQL),
        ("ref_updates", PL.push_log_stream_job, PL.PUSH_LOG_STREAM_SQL)]


@pytest.mark.parametrize("table,job,sql", JOBS, ids=[j[1].__name__ for j in JOBS])
def test_stream_jobs_read_an_export_that_is_a_folder(spark, small_dir, table, job, sql):
    folder = tempfile.mkdtemp(prefix="stream-folder-")
    _split(export_path(small_dir, table), export_path(folder, table), parts=3, first=3)
    assert_same_rows(job(spark, folder), sql, small_dir)
