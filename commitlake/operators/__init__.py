"""Reusable DataFrame operators: deduplication, commit-graph traversal, line
diffs and near-duplicate search."""
