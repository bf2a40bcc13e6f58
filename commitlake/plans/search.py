"""A search index over the current files of all branches.

The index has one row per token and line, ordered by token over its files.  Parquet
keeps the least and greatest token of each file and row group, so looking up a
word reads only the parts that can hold it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.functions.text import SEARCH_TOKEN_PATTERN, tokens
from commitlake.operators.dedup import VERSION_KEY, distinct_lines
from commitlake.plans.ancestry import head_tree_decisions
from commitlake.plans.pushes import branch_heads
from commitlake.session import cut_lineage, scratch_path
from commitlake.sources import read_export

PLACE = ["repo_id", "ref_name", "path", "line_no"]


def code_search_index(pushes: DataFrame, commits: DataFrame, changes: DataFrame,
                      lines: DataFrame) -> DataFrame:
    """Where each token stands in the files at all branch heads.

    ``word_nos`` holds its places among the tokens of the line, from 1.  A
    version is cut into tokens once, however many branches hold it.
    """
    tree = cut_lineage(head_tree_decisions(branch_heads(pushes), changes, commits).select(
        "repo_id", "ref_name", "path", F.col("version_commit").alias("commit_hash")), "head-files")
    words = (distinct_lines(lines.join(tree, VERSION_KEY, "left_semi"))
             .select(*VERSION_KEY, "line_no",
                     F.posexplode(tokens(F.col("text"), SEARCH_TOKEN_PATTERN)).alias("at", "token"))
             .groupBy(*VERSION_KEY, "line_no", "token")
             .agg(F.sort_array(F.collect_list(F.col("at") + 1)).alias("word_nos")))
    return tree.join(words, VERSION_KEY).select("token", *PLACE, "word_nos")


def write_search_index(index: DataFrame, out_dir: str) -> DataFrame:
    """Write the index to the new folder ``out_dir``, ordered by token, and return it.

    A frequent token is spread over several files by the rest of the key.
    """
    key = ["token", *PLACE]
    index.repartitionByRange(*key).sortWithinPartitions(*key).write.parquet(out_dir)
    return index.sparkSession.read.parquet(out_dir)


def find_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """Lines that hold the words of ``phrase`` in a row: PLACE and ``word_nos``, where it starts.

    Case and the characters between words don't matter.  A phrase without any word is
    found nowhere.
    """
    words = index.sparkSession.range(1).select(
        tokens(F.lit(phrase), SEARCH_TOKEN_PATTERN).alias("words")).first().words

    def starts(at: int, word: str) -> DataFrame:
        return (index.where(F.col("token") == word)
                .select(*PLACE, F.transform("word_nos", lambda n: n - at).alias("word_nos")))

    def both(found: DataFrame, more: DataFrame) -> DataFrame:
        return (found.join(more.withColumnRenamed("word_nos", "others"), PLACE)
                .select(*PLACE, F.array_intersect("word_nos", "others").alias("word_nos"))
                .where(F.size("word_nos") > 0))

    if not words:
        return index.select(*PLACE, "word_nos").where(F.lit(False))
    return reduce(both, (starts(at, word) for at, word in enumerate(words)))


def code_search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index of all exports to a new folder of the shared checkpoint root."""
    tables = ("ref_updates", "commits", "file_changes", "file_lines")
    return write_search_index(code_search_index(*(read_export(spark, data_dir, t) for t in tables)),
                              scratch_path(spark, "search-index"))
