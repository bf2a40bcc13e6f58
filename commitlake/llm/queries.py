"""The operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm import (alignment, decontamination, manifest, neighbours, packing, pieces,
                            quality, secrets, sequences, sharding, simhash, token_counts,
                            toxicity)
from commitlake.llm.labelled import fold_of
from commitlake.llm.tables import read_table, tokenizer_file


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4096-token context."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"),
                                     tokenizer_file("piece_bpe_32k.model"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids as fixed-length Arrow sequences and read them back."""
    folder = sequences.sequence_folder(spark)
    manifest = sequences.write_sequences(read_table(spark, data_dir, "documents"), folder,
                                         tokenizer_file("byte_bpe_50k.json"))
    return sequences.read_sequences(spark, folder, manifest)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of 16 shards."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near copies among all documents; fingerprints are written in hexadecimal."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token training sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"),
                                  tokenizer_file("word_bpe_49k.json"), end_id=1)


def _scored(docs: DataFrame, score: Column, folds: int, held_out: int) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.3)."""
    doc = F.col("doc_id").cast("long")
    return (docs.select(doc.alias("doc_id"), (fold_of(doc, folds) == held_out).alias("held_out"),
                        score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the labels is held out for measuring."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    lexicon = toxicity.learn_lexicon(docs, labels, folds=4, held_out=2)
    return _scored(docs, toxicity.toxicity(F.col("text"), lexicon), 4, 2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality; a fifth of the labels is held out for measuring."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = quality.learn_quality(docs, labels, folds=5, held_out=0)
    return _scored(docs, quality.quality(F.col("text"), model), 5, 0)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched among all of them."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per pattern, a digest of those, and all spans."""
    found = secrets.with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("secret_spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    by_pattern = F.filter(spans, lambda s: s["rank"] < len(secrets.PATTERNS))
    return found.select(
        F.col("doc_id").cast("long"),
        *(count(k).alias(f"n_{k}") for k in secrets.PATTERNS),
        F.sha2(secrets.span_list(by_pattern), 256).alias("base_sha256"),
        secrets.span_list(spans).alias("spans"))


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, word for word or reworded."""
    return decontamination.benchmark_leaks(read_table(spark, data_dir, "documents"),
                                           read_table(spark, data_dir, "benchmark"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle tree over all documents and each document's proof.

    To show that changes are noticed, about a seventh of the documents is presented with one
    character more than recorded.
    """
    docs = read_table(spark, data_dir, "documents")
    first, last = [F.col(c) for c in ("doc_id", "source", "lang")], F.col("text")
    recorded = manifest.row_digest(*first, F.col("n_chars"), last)
    changed = manifest.row_digest(*first, F.col("n_chars") + 1, last)
    return manifest.audit(docs.select(
        F.col("lang").alias("group"), F.col("doc_id").cast("long"), recorded.alias("leaf"),
        F.when(fold_of(F.col("doc_id"), 7) == 0, changed).otherwise(recorded).alias("presented")))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with its begin and end marks and decode it again; as digests."""
    found = pieces.encode_and_decode(read_table(spark, data_dir, "documents"),
                                     tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align a byte-level and a piece vocabulary over all documents."""
    return alignment.align_documents(read_table(spark, data_dir, "documents"),
                                     tokenizer_file("byte_bpe_50k.json"),
                                     tokenizer_file("piece_bpe_32k.model"))
