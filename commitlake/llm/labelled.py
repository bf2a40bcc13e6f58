"""Bounded samples of labelled documents, and which rows are held out from learning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: Column, folds: int) -> Column:
    """Fold 0 to ``folds`` - 1 of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents outside the held-out fold.

    Rows are taken in the order of a hash of doc_id, so the sample is the same
    in every run and independent of how the table is stored.
    """
    doc = F.col("doc_id").cast("long")
    chosen = (labels.select(doc.alias("doc_id"), F.col(label).cast("int").alias("label"))
              .where(F.col("label").isNotNull() & (fold_of(F.col("doc_id"), folds) != held_out))
              .orderBy(F.xxhash64("doc_id"), "label").limit(rows))
    texts = docs.select(doc.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(chosen, "doc_id").select("text", "label")
