"""A Merkle tree over the rows of a table, with a proof for every row.

Each group of rows has a tree of its own, whose leaves ascend by doc_id; the groups'
roots are the leaves of the tree that gives the root of the whole table.

Leaves are placed without sorting them.  Each group's ids become a compressed
bitmap: one 64-bit word for every 64 neighbouring ids of which at least one occurs.
Words from all tasks are merged by OR, and a directory says how many ids
precede each word, so a leaf's place is a lookup and a count of bits.  512
neighbouring places then share an array, in which nine levels are computed at once.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from commitlake.session import cut_lineage

WORD_BITS = 6
LEVELS = 9  # computed in one array of 2^9 nodes
# Bits by which directory entries are gathered into the entries above them, so that
# no task orders more than four million.
DIRECTORY_BITS = (14, 22)


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values in text form, each with its length in front.

    A null is written as ``-``, so it differs from every value.
    """
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def _levels(nodes: Column) -> Column:
    """How often the number of nodes must be halved until one is left."""
    return F.when(nodes > 1, F.length(F.bin(nodes - 1))).otherwise(0)


def _preceding(counts: DataFrame, bits: tuple[int, ...] = DIRECTORY_BITS) -> DataFrame:
    """Add ``before``: the sum of n over the entries of the same key with a smaller ``at``."""
    if not bits:
        earlier = Window.partitionBy("key").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    within = counts.withColumn("above", F.shiftright("at", bits[0]))
    above = _preceding(within.groupBy("key", F.col("above").alias("at")).agg(F.sum("n").alias("n")),
                       bits[1:]).select("key", F.col("at").alias("above"), F.col("before").alias("base"))
    earlier = (Window.partitionBy("key", "above").orderBy("at")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (within.withColumn("inside", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
            .join(above, ["key", "above"])
            .withColumn("before", F.col("base") + F.col("inside")).drop("above", "base", "inside"))


def with_places(entries: DataFrame) -> DataFrame:
    """Add ``at``: how many ids of the same key are smaller.  (key, id) must be unique."""
    word, bit = F.shiftright("id", WORD_BITS), F.col("id").bitwiseAND(63).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = (entries.groupBy("key", word.alias("at")).agg(F.bit_or(one).alias("bits"))
             .withColumn("n", F.bit_count("bits").cast("long")))
    directory = _preceding(words).select("key", F.col("at").alias("word"), "bits", "before")
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    return (entries.withColumn("word", word).join(directory, ["key", "word"])
            .withColumn("at", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(lower)))
            .drop("word", "bits", "before"))


def _tree(digests: list[str], levels: int) -> list[list[str]]:
    """All levels from the given nodes upwards; a node without a partner is hashed alone."""
    rows = [list(digests)]
    for _ in range(levels):
        below = rows[-1]
        rows.append([sha256("".join(below[i:i + 2]).encode()).hexdigest()
                     for i in range(0, len(below), 2)])
    return rows


@F.pandas_udf(StringType())
def _top(digests: pd.Series, levels: pd.Series) -> pd.Series:
    return pd.Series([_tree(d, n)[-1][0] for d, n in zip(digests, levels)], dtype="object")


def _siblings(digests: list[str], levels: int) -> list[list[str]]:
    """For each node its siblings upwards: ``<`` or ``>`` for their side and the digest.

    A level without a sibling gives an empty string.
    """
    rows = _tree(digests, levels)[:levels]
    marked = [[("<>"[i & 1]) + d for i, d in enumerate(row)] for row in rows]
    return [[row[o] if (o := (i >> level) ^ 1) < len(row) else "" for level, row in enumerate(marked)]
            for i in range(len(digests))]


@F.pandas_udf(ArrayType(ArrayType(StringType())))
def _paths(digests: pd.Series, levels: pd.Series) -> pd.Series:
    return pd.Series([_siblings(d, n) for d, n in zip(digests, levels)], dtype="object")


def with_paths(nodes: DataFrame, most_levels: int) -> DataFrame:
    """From key, at, digest, item, levels: key, item, path (see ``_siblings``) and top.

    ``levels`` is how many levels lie above the nodes of a key, at most ``most_levels``.
    """
    members = F.array_sort(F.collect_list(F.struct("at", "digest", "item")))
    chunks = (nodes.groupBy("key", F.shiftright("at", LEVELS).alias("chunk"), "levels")
              .agg(members.alias("members")))
    here = F.least("levels", F.lit(LEVELS))
    chunks = cut_lineage(chunks.withColumn("top", _top("members.digest", here)), "tree")
    inner = F.explode(F.arrays_zip(F.col("members.item").alias("item"),
                                   _paths("members.digest", here).alias("path"))).alias("node")
    if most_levels <= LEVELS:
        return chunks.select("key", "top", inner).select("key", "node.item", "node.path", "top")
    above = chunks.select("key", F.col("chunk").alias("at"), F.col("top").alias("digest"),
                          F.col("chunk").alias("item"),
                          F.greatest(F.col("levels") - LEVELS, F.lit(0)).alias("levels"))
    above = with_paths(above, most_levels - LEVELS).select(
        "key", F.col("item").alias("chunk"), F.col("path").alias("rest"), "top")
    return (chunks.drop("top").join(above, ["key", "chunk"]).select("key", "top", "rest", inner)
            .select("key", "node.item", F.concat("node.path", "rest").alias("path"), "top"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    def up(node: Column, sibling: Column) -> Column:
        digest = F.substring(sibling, 2, 64)
        left = sibling.startswith("<")
        return F.sha2(F.when(left, F.concat(digest, node)).otherwise(F.concat(node, digest)), 256)

    return F.aggregate(path, leaf, up)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.substring(s, 2, 64)), ""), 256)


def audit(rows: DataFrame) -> DataFrame:
    """Build the tree of ``rows`` and check what is presented for each row against it.

    ``rows`` has ``group`` (string), ``doc_id`` (long), ``leaf`` (digest of the
    recorded row) and ``presented`` (digest of the row to be checked); other columns are
    ignored.  Returns per row doc_id, leaf, subroot (of its group), root, proof_sha256,
    folded_root (from the presented digest and the recorded siblings) and verified.

    A null group comes before all others and a null doc_id counts as the least
    long.  An id has one leaf per group: equal rows share it; of different rows with one id the
    least digest is listed, and the others have no proof and are not verified.  An
    empty table gives an empty result.
    """
    id_ = F.coalesce("doc_id", F.lit(-2**63))
    rows = cut_lineage(rows.select(
        F.coalesce(F.concat(F.lit("1"), "group"), F.lit("0")).alias("key"),
        id_.alias("id"), "doc_id", "leaf", "presented"), "leaves")
    entries = (rows.groupBy("key", "id").agg(F.min(F.struct("leaf", "presented")).alias("item"))
               .select("key", "id", F.struct("id", "item.leaf", "item.presented").alias("item")))
    sizes = entries.groupBy("key").agg(F.count("*").alias("n"))
    sizes = cut_lineage(sizes.select("key", _levels(F.col("n")).alias("levels")), "sizes")
    groups, most = sizes.agg(F.count("*"), F.coalesce(F.max("levels"), F.lit(0))).first()
    nodes = (with_places(entries).join(sizes, "key")
             .select("key", "at", F.col("item.leaf").alias("digest"), "item", "levels"))
    leaves = with_paths(nodes, most)

    # One row per group from here on.
    place = F.row_number().over(Window.orderBy("key")).cast("long") - 1
    subroots = leaves.groupBy("key").agg(F.first("top").alias("subroot"))
    subroots = subroots.select(
        F.lit("").alias("key"), place.alias("at"), F.col("subroot").alias("digest"),
        F.struct("key", "subroot").alias("item"), F.lit(max(groups - 1, 0).bit_length()).alias("levels"))
    tops = (with_paths(subroots, max(groups - 1, 0).bit_length())
            .select("item.key", "item.subroot", F.col("path").alias("rest"), F.col("top").alias("root")))

    whole = F.concat("path", "rest")
    proofs = leaves.join(tops, "key").select(
        "key", "item.id", "item.leaf", "item.presented", proof_digest(whole).alias("proof_sha256"),
        folded(F.col("item.presented"), whole).alias("folded_root"))
    return (rows.join(tops.drop("rest"), "key")
            .join(proofs, ["key", "id", "leaf", "presented"], "left")
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")))
