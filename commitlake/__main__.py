"""Run one job from the command line and write its result as Parquet.

    spark-submit commitlake/__main__.py JOB DATA_DIR OUT_DIR
    python -m commitlake JOB DATA_DIR OUT_DIR

``DATA_DIR`` holds the exports as ``<table>.parquet``; the result is written
to ``OUT_DIR``.  ``python -m commitlake --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from commitlake.plans import (ancestry, arrivals, changes, content, copies, diffs, history, ingest,
                              integrity, merges, pushes, releases, renames, search, summary, tree_ids)
from commitlake.session import build_session
from commitlake.streaming import counts, push_log

JOBS = {
    fn.__name__.removesuffix("_job"): fn
    for module in (history, pushes, content, changes, integrity, summary, ancestry, arrivals,
                   releases, tree_ids, merges, copies, search, diffs, renames, ingest, counts, push_log)
    for name, fn in vars(module).items()
    if name.endswith("_job") and not name.startswith("_") and callable(fn)
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="commitlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir or not args.out_dir:
        parser.error("give a known JOB, DATA_DIR and OUT_DIR")
    spark = build_session(args.master)
    JOBS[args.job](spark, args.data_dir).write.parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
