"""Token counts of whole texts without their ids.

A piece vocabulary whose pieces hold a space mark only in front lets a text be
counted word by word.  The pieces of each distinct word are counted once and
kept; a text's count is the sum over its words of frequency times pieces.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.llm.tables import slices

WORD = re.compile(" ( *[^ ]+)")


def pre_tokens(text: str) -> list[str]:
    """Cut in front of each run of spaces; the space a word itself brings is dropped.

    The tokenizer puts a space in front of whatever it is given, so "b" stands
    for " b".  Spaces at the end of a text come last, one of them dropped too.
    """
    text = text.replace("\u2581", " ")  # the vocabulary's own sign for a space
    if "  " not in text and text[:1] != " " and text[-1:] != " ":
        return text.split(" ") if text else []
    words = WORD.findall(" " + text.rstrip(" "))
    end = len(text) - len(text.rstrip(" ")) + (not words)
    return [*words, " " * (end - 1)] if end else words


class PieceCounter:
    """Pieces per pre-token by a sentencepiece model, each distinct one counted once.

    ``max_words`` bounds the kept counts; beyond it they are gathered anew.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.max_words = max_words
        # A single space at the end of a text is a piece of its own.
        self.pieces: dict[str, int] = {"": 1}

    def count(self, texts: list[str]) -> list[int]:
        if len(self.pieces) > self.max_words:
            self.pieces = {"": 1}
        frequencies = [Counter(pre_tokens(t)) for t in texts]
        new = list(set().union(*frequencies).difference(self.pieces))
        self.pieces.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
        pieces = self.pieces
        return [sum(n * pieces[word] for word, n in f.items()) for f in frequencies]


@functools.cache
def piece_counter(path: str) -> PieceCounter:
    """One counter per worker process and model file."""
    return PieceCounter(path)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens, over_limit (n_tokens above ``limit``).

    ``docs`` needs doc_id and text; other columns are ignored.  A null text
    counts as an empty one, with 0 bytes and 0 tokens.  Repeated rows are
    counted each.  Nothing is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model_path)
        for batch in slices(batches):
            tokens = counter.count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"),
                       F.octet_length(text).cast("long").alias("n_bytes"))
    return (rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
