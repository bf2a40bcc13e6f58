"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept.  ``run`` applies them in order and writes the result of
each under the session's checkpoint folder, so a lost executor costs no more than
the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm import decontamination, packing, secrets, simhash, toxicity
from commitlake.llm.tables import read_table, tokenizer_file
from commitlake.session import cut_lineage

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents with a toxicity score of TOXIC_FROM or more.

    The lexicon is learned from the labels of the data folder.
    """
    lexicon = toxicity.learn_lexicon(read_table(spark, data_dir, "documents"),
                                     read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), lexicon) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies keep one row, of the smallest doc_id if any has one."""
    rows, row = _numbered(docs)
    groups = simhash.near_duplicates(_by_row(rows, row), shingle=3).select(
        F.col("doc_id").alias("row"), "component_id")
    members = cut_lineage(groups.join(rows.select(F.col(row).alias("row"), "doc_id"), "row"), "members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return _without(rows, row, members.join(kept, "row", "left_anti").select("row"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item, also a reworded one."""
    rows, row = _numbered(docs)
    leaks = decontamination.benchmark_leaks(_by_row(rows, row), read_table(spark, data_dir, "benchmark"))
    return _without(rows, row, leaks.select("doc_id"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by a mark; documents stay, with n_chars counted anew where it changed."""
    spans = _new_name(docs, "secret_spans")
    found = secrets.with_secrets(docs, spans)
    changed = F.size(spans) > 0
    clean = found.withColumn("text", secrets.redacted(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.when(changed, size).otherwise(F.col("n_chars")))
    return clean.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def _new_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of the documents is called so."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with an id of their own, as a doc_id may be missing or repeated, and its column.

    They are written once, so that every later reading sees the same ids.
    """
    row = _new_name(docs, "row_number")
    return cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def _by_row(rows: DataFrame, row: str) -> DataFrame:
    """Texts named by their row's id."""
    return rows.select(F.col(row).alias("doc_id"), "text")


def _without(rows: DataFrame, row: str, found: DataFrame) -> DataFrame:
    """The numbered rows whose ids are not among ``found``, without these ids."""
    return rows.join(found.toDF(row).distinct(), row, "left_anti").select(
        [c for c in rows.columns if c != row])


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
