"""Pack tokenized documents into sequences of equal capacity with little left empty."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.llm.encoder import word_encoder
from commitlake.llm.tables import slices
from commitlake.session import cut_lineage

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _Lengths:
    """How many documents of each length are left, and the longest that fits a gap."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.left = np.bincount(lengths, minlength=capacity + 1)
        at = np.arange(capacity + 1)
        self.fits = np.maximum.accumulate(np.where(self.left > 0, at, 0))

    def take(self, length: int) -> None:
        self.left[length] -= 1
        if not self.left[length]:
            end = np.searchsorted(self.fits, length, "right")
            self.fits[length:end] = self.fits[length - 1]

    def put_back(self, length: int) -> None:
        self.left[length] += 1
        end = np.searchsorted(self.fits, length, "left")
        self.fits[length:end] = length

    def best_two(self, least: int, most: int) -> tuple[int, int] | None:
        """Two documents with the largest sum above ``least`` and up to ``most``."""
        first = np.flatnonzero(self.left[:most])
        second = self.fits[most - first]
        same = (second == first) & (self.left[first] < 2)
        second[same] = self.fits[first[same] - 1]
        total = np.where(second > 0, first + second, 0)
        if not len(total) or total.max() <= least:
            return None
        best = int(total.argmax())
        return int(first[best]), int(second[best])


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each document (1 <= length <= capacity).

    A bin takes the longest document that fits until none does.  If space is
    left, the bin's shortest document goes back for two others that together
    fill its place and the gap more tightly.
    """
    lengths = np.asarray(lengths, np.int64)
    rest, filled, bins = _Lengths(lengths, capacity), [], []
    while rest.fits[capacity]:
        members, gap = [], capacity
        while length := int(rest.fits[gap]):
            rest.take(length)
            members.append(length)
            gap -= length
        if gap and (two := rest.best_two(members[-1], members[-1] + gap)):
            rest.put_back(members.pop())
            for length in two:
                rest.take(length)
                members.append(length)
        filled += members
        bins += [len(members)]
    placed = np.array(filled, np.int64)
    number = np.repeat(np.arange(len(bins)), bins)
    before = np.cumsum(placed) - placed
    first = np.cumsum(bins, dtype=np.int64) - bins
    offset = before - np.repeat(before[first], bins) if len(bins) else before
    # The n-th document of a length takes the n-th place of that length.
    places, documents = np.argsort(placed, kind="stable"), np.argsort(lengths, kind="stable")
    bin_of, offset_of = np.empty_like(placed), np.empty_like(placed)
    bin_of[documents], offset_of[documents] = number[places], offset[places]
    return bin_of, offset_of


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, end_id: int,
                     capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, step = word_encoder(tokenizer_path), end_id.to_bytes(4, "little"), 4 * capacity
        for batch in slices(batches):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(),
                                encoder.encode(batch.column("text").to_pylist())):
                ids += end
                rows += [(doc, at // step, at // 4, len(ids[at:at + step]) // 4,
                          zlib.crc32(ids[at:at + step])) for at in range(0, len(ids), step)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), pa.int64(),
                                                             pa.int64(), pa.int64()])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(cut, PIECE)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096,
                   group_rows: int = 200_000) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns per piece: doc_id, piece, start (its document's ids before it),
    length, ids_crc32, sequence_id, offset (place in the sequence).  Each
    document ends in ``end_id``; only longer ones are cut.  A null text is an
    empty one and takes one token.  Repeated rows are placed each.

    The pieces' lengths, not their ids, are dealt by hash into groups of about
    ``group_rows``, so memory is bounded and each group wastes at most part of
    one sequence.
    """
    pieces = cut_lineage(tokenized_pieces(docs, tokenizer_path, end_id, capacity), "pieces")
    groups = max(1, -(-pieces.count() // group_rows))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = pd.concat([pd.DataFrame({"length": []}, dtype="int64"), *batches])
        if len(group):
            group = group.sort_values(["doc_id", "piece", "ids_crc32"])
            number, offset = best_two_fit(group["length"].to_numpy(), capacity)
            base = TaskContext.get().partitionId() << 32
            yield group.assign(sequence_id=number + base, offset=offset)[
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    return (pieces.repartition(groups, F.xxhash64("doc_id", "piece", "ids_crc32"))
            .mapInPandas(pack, f"{PIECE}, sequence_id long, offset long"))
