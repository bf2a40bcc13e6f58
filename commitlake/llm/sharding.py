"""Assign rows to shards by jump consistent hashing, with column functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a key; one more shard takes keys only into itself.

    A key sits in the shard it last jumped to.  From shard b the next jump goes
    to floor((b + 1) / r) with r in (0, 1] drawn from a hash of the key and b, so the
    jumps do not depend on the number of shards and few are needed.
    """
    def jump(state: Column, _: Column) -> Column:
        draw = F.pmod(F.xxhash64(key, state["next"]), F.lit(1 << 31)) + 1
        leap = F.floor((state["next"] + 1) * F.lit(float(1 << 31)) / draw)
        return F.when(state["next"] < shards,
                      F.struct(state["next"].alias("shard"), leap.cast("long").alias("next"))
                      ).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump)["shard"].cast("int")


def shard_documents(docs: DataFrame, shards: int = 16, bucket_rows: int = 100_000) -> DataFrame:
    """Per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus 1; a null text has size 1 and the
    checksum of an empty one.  ``law`` is "key": doc_id and the number of shards
    decide.  ``grown_shard`` is the shard with one more of them.  ``slot`` counts
    the rows of a shard from 0 without gaps.  A null doc_id is a key like any
    other; repeated rows share a shard and get slots of their own.

    Slots are numbered within buckets of a shard, about ``bucket_rows`` rows each,
    and continue after the buckets before, so that no shard is ordered in one task.
    Texts are measured in the scan and not shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.col("doc_id").cast("long")
    buckets = max(1, -(-docs.count() // (shards * bucket_rows)))
    rows = docs.select(
        key.alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(key, shards).alias("shard"),
        jump_shard(key, shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(key, F.lit("bucket")), F.lit(buckets)).alias("bucket"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (docs.select(jump_shard(key, shards).alias("shard"),
                          F.pmod(F.xxhash64(key, F.lit("bucket")), F.lit(buckets)).alias("bucket"))
              .groupBy("shard", "bucket").count()
              .select("shard", "bucket",
                      F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    place = F.row_number().over(Window.partitionBy("shard", "bucket")
                                .orderBy("doc_id", "text_crc32"))
    return (rows.withColumn("place", place).join(starts, ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("first") + F.col("place") - 1).cast("long").alias("slot"),
                    "grown_shard"))
