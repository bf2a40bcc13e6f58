"""Encode texts with a piece vocabulary of the merge type, and decode them again.

A word starts as its characters.  An agenda holds every pair of neighbours that the
vocabulary knows as one piece, ordered by the piece's score and then from left to right.
The best pair is joined until the agenda is empty; characters without a piece
become bytes.  Pieces hold a space only in front, so words are encoded apart and each
distinct one once, and what is new in an Arrow batch is checked against the
sentencepiece library.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.llm.tables import slices
from commitlake.llm.token_counts import pre_tokens

SPACE = "▁"  # how pieces write a space


class PieceCodec:
    """Ids of texts by a sentencepiece model, as little-endian unsigned 32-bit integers.

    ``max_words`` bounds the kept words; beyond it they are gathered anew.  A
    model that joins by other rules, or changes the text first, raises an error.
    """

    def __init__(self, path: str, max_words: int = 600_000):
        import sentencepiece
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.max_words = max_words
        ids = range(model.get_piece_size())
        self.pieces = {model.id_to_piece(i): (-model.get_score(i), i) for i in ids
                       if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self.bytes = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        self._forget()

    def _forget(self) -> None:
        # A single space at the end of a text is a piece of its own.
        self.words: dict[str, bytes] = {"": np.array([self.pieces[SPACE][1]], "<u4").tobytes()}

    def join(self, word: str) -> list[int]:
        """Ids of one word, given with its leading space."""
        pieces, parts, n = self.pieces, list(word), len(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = []
        for i in range(n - 1):
            if found := pieces.get(pair := parts[i] + parts[i + 1]):
                agenda.append((found[0], i, i + 1, pair))
        heapify(agenda)
        while agenda:
            _, i, j, pair = heappop(agenda)
            if not parts[j] or parts[i] + parts[j] != pair:
                continue  # one of the two has been joined with another since
            parts[i], parts[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := pieces.get(longer := pair + parts[k]):
                    heappush(agenda, (found[0], i, k, longer))
            if (h := before[i]) >= 0 and (found := pieces.get(longer := parts[h] + pair)):
                heappush(agenda, (found[0], h, i, longer))
        ids = []
        for part in filter(None, parts):
            known = pieces.get(part)
            ids += [known[1]] if known else [self.bytes[b] for b in part.encode()]
        return ids

    def _learn(self, words: list[str]) -> None:
        ids = [self.join((" " + w).replace(" ", SPACE)) for w in words]
        if ids != self.model.encode(words, num_threads=1):
            raise ValueError("the vocabulary does not join pairs of pieces by score alone")
        ends = np.cumsum([0, *map(len, ids)]) * 4
        raw = np.fromiter((i for word in ids for i in word), "<u4").tobytes()
        self.words.update((w, raw[a:b]) for w, a, b in zip(words, ends.tolist(), ends[1:].tolist()))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) > self.max_words:
            self._forget()
        parts = [pre_tokens(t) for t in texts]
        self._learn(list(set().union(*parts).difference(self.words)))
        ids = self.words.__getitem__
        return [b"".join(map(ids, p)) for p in parts]

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.model.decode([np.frombuffer(i, "<u4").tolist() for i in ids], num_threads=1)


@functools.cache
def piece_codec(path: str) -> PieceCodec:
    """One codec per worker process and model file."""
    return PieceCodec(path)


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document: doc_id, ids (binary, unsigned 32-bit little-endian), decoded (string).

    The ids begin and end with the model's marks for that and cover the whole text; ``decoded``
    is what they give back.  ``docs`` needs doc_id and text; other columns are
    ignored.  A null text is an empty one, with the two marks alone.  Repeated
    rows are encoded each, and an empty table gives an empty one.  Nothing is shuffled.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_path)
        begin, end = (i.to_bytes(4, "little") for i in (codec.model.bos_id(), codec.model.eos_id()))
        for batch in slices(batches):
            ids = [begin + i + end for i in codec.encode(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(codec.decode(ids), pa.string())],
                ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(convert, "doc_id long, ids binary, decoded string")
