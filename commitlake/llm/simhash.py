"""Near-duplicate texts by SimHash fingerprints, linked through Golay-code keys.

A 64-bit fingerprint is read as four segments of 16 bits in a ring.  If two
fingerprints differ in at most three bits, some segment is equal in both and
the next one differs in at most one bit: four segments that each break this
would need four differing bits.  The equal segment is used as it is.  The other
is decoded by the binary Golay code, where every 23-bit word (here padded with
zeros) lies within three bits of exactly one codeword.  A segment's keys are the
codewords of itself and of everything one bit away, at most six, so two segments
one bit apart share a key.  Fingerprints meet on these keys and their distance
is then checked exactly.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.llm.components import connected_components
from commitlake.llm.tables import slices
from commitlake.session import cut_lineage

MAX_BITS = 3
GOLAY_POLYNOMIAL = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def fingerprint(text: str, shingle: int = 3) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of a text's word shingles.

    A-Z are lower-cased, words are separated by ASCII white space and repeated
    shingles count each time.  With fewer words than a shingle holds the whole
    sequence is one; without words the fingerprint is zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    n, ones = len(words) - size + 1, np.zeros(64, np.int64)
    hashes = (xxhash.xxh64_intdigest(s, 42)
              for s in map(b" ".join, zip(*(words[i:] for i in range(size)))))
    for at in range(0, n, 1 << 16):
        block = np.fromiter(hashes, np.uint64, min(1 << 16, n - at))
        bits = np.unpackbits(block.astype("<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a long) of every whole text; null is empty."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, fingerprint long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the Golay polynomial."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    return words


@functools.cache
def segment_keys() -> np.ndarray:
    """For each 16-bit segment the 12-bit indices of its codewords, -1 for repeats."""
    errors = np.array([sum(1 << b for b in flips) for k in range(4)
                       for flips in combinations(range(23), k)])
    correction = np.zeros(1 << 11, np.int64)
    correction[_remainder(errors)] = errors
    segment = np.arange(1 << 16)
    near = segment[:, None] ^ np.array([0, *(1 << b for b in range(16))])
    index = np.sort((near ^ correction[_remainder(near)]) >> 11, axis=1)
    index[:, 1:][index[:, 1:] == index[:, :-1]] = -1
    keys = -np.sort(-index, axis=1)
    return keys[:, :int((keys >= 0).sum(axis=1).max())]


def fingerprint_keys(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and key of every key of an array of fingerprints."""
    parts = [(marks.view(np.uint64) >> np.uint64(16 * i)).astype(np.int64) & 0xFFFF
             for i in range(4)]
    rows, keys = [], []
    for i in range(4):
        codes = segment_keys()[parts[(i + 1) % 4]]
        row, column = np.nonzero(codes >= 0)
        rows.append(row)
        keys.append(i << 28 | parts[i][row] << 12 | codes[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def linked_fingerprints(marks: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most three bits.

    ``marks`` has one column of distinct fingerprints.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 20_000):
            found = batch.column(0).to_numpy()
            rows, keys = fingerprint_keys(found)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(found[rows])],
                                             ["key", "mark"])

    keyed = marks.mapInArrow(spread, "key long, mark long")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    return (keyed.select("key", F.col("mark").alias("a"))
            .join(keyed.select("key", F.col("mark").alias("b")), "key")
            .where((F.col("a") < F.col("b")) & near).select("a", "b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Per document: doc_id, fingerprint, component_id.

    Documents whose fingerprints differ in at most three bits are linked, and
    ``component_id`` is the least doc_id reachable over links.  Null and blank
    texts have fingerprint zero and are linked like any other.  Copies share a
    fingerprint and enter the search once.  A null doc_id is ignored as a
    component's name unless it is alone.
    """
    marks = cut_lineage(fingerprints(docs, shingle), "fingerprints")
    first = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    parts = connected_components(linked_fingerprints(first.select("fingerprint")))
    named = (first.join(parts, first["fingerprint"] == parts["node"], "left")
             .select("fingerprint", "first",
                     F.coalesce("component", "fingerprint").alias("component")))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return marks.join(named.join(least, "component").select("fingerprint", "component_id"),
                      "fingerprint").select("doc_id", "fingerprint", "component_id")
