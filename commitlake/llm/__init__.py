"""Preparing training text: filtering, deduplication, tokenizing, packing, sharding, search.

Every operator is a function of DataFrames; ``queries`` holds the jobs that
apply them to the tables of a data folder.  Nothing outside this subpackage
imports it.
"""
