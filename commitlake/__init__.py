"""commitlake: Spark jobs over version-control exports.

The exports describe many repositories: their commits, the paths each commit
changed, the full text of every file version (one row per line) and the push
log.  Every job here is a DataFrame plan that Spark partitions and shuffles;
per-row Python is limited to small Arrow-batched helpers.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
