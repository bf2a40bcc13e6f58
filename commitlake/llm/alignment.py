"""Which tokens of two vocabularies stand for the same text, over a whole corpus.

Two tokens are linked where they end at the same byte.  An inverted index keeps for each pair
of linked ids the documents that hold it, as compressed bitmaps:

1. Documents are numbered in containers of up to 32,768.  In a container a
   pair has one bitmap of the documents that hold it (plane 0) and, where it is
   linked more than once, bitmaps of the binary digits of the further links
   (planes 1, 2, ...).
2. Bits are counted: plane 0 gives a pair's documents, all planes together its links.
3. The counts go back through the bitmaps and add up to a score per document.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.llm.tables import slices
from commitlake.session import cut_lineage

CONTAINER = 1 << 15  # documents
DENSE = CONTAINER // 8  # bytes of a plain bitmap; a shorter one lists its members, two bytes each
MOST_LINKS = 4_000_000  # a container ends after the document that reaches them
BETWEEN = re.compile(r"(?<=\S) (?=\S)")
MORE_SPACE = re.compile(r"\A | \s| \Z")
FIGURES = "n_a long, n_b long, n_groups long, n_links long"
PLACED = f"container long, place int, doc_id long, {FIGURES}, groups_sha256 string"
POSTING = "a int, b int, plane int, documents binary"


def byte_alphabet() -> dict[str, int]:
    """The sign that a byte-level vocabulary writes for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Links between the tokens of two vocabularies, each distinct word aligned once.

    Neither vocabulary joins a letter with a space behind it, so words stand
    apart.  ``max_words`` bounds the kept words; beyond it they are gathered anew.
    """

    def __init__(self, byte_path: str, piece_path: str, max_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer
        self.a, self.b = Tokenizer.from_file(byte_path), sentencepiece.SentencePieceProcessor(
            model_file=piece_path)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        signs = byte_alphabet()
        self.a_bytes = {i: bytes(signs[c] for c in token) if set(token) <= signs.keys() else token.encode()
                        for token, i in self.a.get_vocab().items()}
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(i)]]
        self.space = self.b.piece_to_id("▁")
        self.max_words = max_words
        # word: groups as text, links (pairs of 32-bit ids), tokens of A + 2^32 * tokens of B
        self.words: dict[str, tuple[str, bytes, int] | None] = {}

    @staticmethod
    def parts(text: str) -> list[str]:
        """Words without the space in front of each; a word may hold more white space.

        Cuts are made at single spaces only, where both vocabularies cut.
        """
        return BETWEEN.split(text) if MORE_SPACE.search(text) else text.split(" ")

    def _align(self, word: str, a: list[int], b: list[int]) -> tuple[str, bytes, int] | None:
        raw = f" {word}".encode()
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(a_parts) != raw or b"".join(b_parts) != raw:
            return None
        groups, links, i, j, start_a, start_b = [], [], 0, 0, 0, 0
        end_a, end_b = len(a_parts[0]), len(b_parts[0])
        while True:
            if end_a == end_b:
                groups.append(f"{','.join(map(str, a[start_a:i + 1]))}|{','.join(map(str, b[start_b:j + 1]))}")
                links += a[i], b[j]
                start_a, start_b = i + 1, j + 1
                if start_a == len(a):
                    return ";".join(groups), np.array(links, "<u4").tobytes(), len(a) + (len(b) << 32)
            ahead = end_a - end_b
            if ahead <= 0:
                i += 1
                end_a += len(a_parts[i])
            if ahead >= 0:
                j += 1
                end_b += len(b_parts[j])

    def align(self, texts: list[str | None]) -> list[tuple[str, bytes, int] | None]:
        """Per text its groups, links and numbers of tokens; None for a text without tokens."""
        if len(self.words) > self.max_words:
            self.words = {}
        parts = [self.parts(t) if t else [] for t in texts]
        new = list(set().union(*parts).difference(self.words))
        a = self.a.encode_batch_fast([f" {w}" for w in new], add_special_tokens=False)
        b = self.b.encode(new, num_threads=1)
        self.words.update((w, self._align(w, x.ids, y or [self.space])) for w, x, y in zip(new, a, b))
        found = []
        for words in parts:
            rows = [self.words[w] for w in words]
            if not rows or None in rows:
                found.append(None)
            else:
                groups, links, sizes = zip(*rows)
                found.append((";".join(groups), b"".join(links), sum(sizes)))
        return found


@functools.cache
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner per worker process and pair of vocabulary files."""
    return Aligner(byte_path, piece_path)


def _bitmaps(pairs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The distinct ``pairs`` and the bitmap of each one's places; both are sorted by pair and place."""
    first = np.flatnonzero(np.diff(pairs, prepend=pairs[:1] + np.uint64(1)))
    ends = np.append(first, len(pairs))
    listed = places.astype("<u2")
    if np.diff(ends).max(initial=0) < DENSE // 2:
        buffers = [None, pa.py_buffer((2 * ends).astype("<i4")), pa.py_buffer(listed)]
        return pairs[first], pa.Array.from_buffers(pa.binary(), len(first), buffers)
    maps = []
    for a, b in zip(ends, ends[1:]):
        if b - a >= DENSE // 2:
            bits = np.zeros(CONTAINER, bool)
            bits[places[a:b]] = True
            maps.append(np.packbits(bits, bitorder="little").tobytes())
        else:
            maps.append(listed[a:b].tobytes())
    return pairs[first], pa.array(maps, pa.binary())


def members(bitmap: bytes) -> np.ndarray:
    """The places whose bit is set."""
    if len(bitmap) < DENSE:
        return np.frombuffer(bitmap, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little"))


def _planes(pairs: np.ndarray, places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All planes of a container from its links: pair and place of each, in any order."""
    order = np.lexsort((places, pairs))
    pairs, places = pairs[order], places[order]
    new = np.append(True, (np.diff(pairs) != 0) | (np.diff(places) != 0))[:len(pairs)]
    at = np.flatnonzero(new)
    more = np.diff(np.append(at, len(pairs))) - 1
    pairs, places, plane = pairs[at], places[at], 0
    held = np.ones(len(pairs), bool)
    while len(pairs):
        found, maps = _bitmaps(pairs[held], places[held])
        ids = found.view("<u4").astype("i4")
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[0::2]), pa.array(ids[1::2]), pa.array(np.full(len(found), plane, "i4")), maps],
            ["a", "b", "plane", "documents"])
        pairs, places, more = (x[more > 0] for x in (pairs, places, more))
        held, more, plane = more & 1 > 0, more >> 1, plane + 1


def _scores(key: tuple, placed: pa.Table, postings: pa.Table) -> pa.Table:
    """Add up in each document of a container what its links' pairs have scored."""
    sums, best = np.zeros(CONTAINER, "i8"), np.zeros(CONTAINER, "i8")
    for batch in postings.to_batches():
        maps = [members(m) for m in batch.column("documents").to_pylist()]
        links, highest, plane = (batch.column(c).to_numpy(zero_copy_only=False)
                                 for c in ("pair_links", "highest", "plane"))
        weight = 1 << np.maximum(plane.astype("i8") - 1, 0)
        sizes = list(map(len, maps))
        places = np.concatenate(maps) if maps else np.array([], int)
        np.add.at(sums, places, np.repeat(links * weight, sizes))
        np.add.at(best, places, np.repeat(highest * weight, sizes))
    place = placed.column("place").to_numpy()
    return (placed.drop_columns(["container", "place"])
            .append_column("n_best", pa.array(best[place]))
            .append_column("count_sum", pa.array(sums[place])))


def aligned_index(docs: DataFrame, byte_path: str, piece_path: str) -> tuple[DataFrame, DataFrame]:
    """The documents with their place in the index, and the index.

    The first has container, place, doc_id, n_a, n_b, n_groups, n_links and groups_sha256
    (of the groups written as ``a1,a2|b1;a3|b2``; empty without tokens).
    The second has container, a, b, plane and documents (the bitmap).
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256
        both, task = aligner(byte_path, piece_path), TaskContext.get().partitionId() << 32
        schema = pa.schema([("container", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()),
                            *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")),
                            ("groups_sha256", pa.string()), ("a", pa.int32()), ("b", pa.int32()),
                            ("plane", pa.int32()), ("documents", pa.binary())])

        def as_rows(columns: dict[str, pa.Array]) -> pa.RecordBatch:
            size = len(next(iter(columns.values())))
            columns["container"] = pa.array(np.full(size, task + container))
            return pa.RecordBatch.from_arrays(
                [columns.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)

        def finished() -> Iterator[pa.RecordBatch]:
            pairs = np.concatenate([np.array([], "<u8"), *links])
            for batch in _planes(pairs, np.repeat(np.arange(len(links)), list(map(len, links)))):
                yield as_rows(dict(zip(batch.schema.names, batch.columns)))

        container, links, n_links = 0, [], 0
        for batch in slices(batches):
            rows = []
            for doc, found in zip(batch.column("doc_id").to_pylist(),
                                  both.align(batch.column("text").to_pylist())):
                groups, pairs, sizes = found or ("", b"", 0)
                pairs = np.frombuffer(pairs, "<u8")
                rows.append((len(links), doc, sizes & 0xFFFFFFFF, sizes >> 32, len(pairs), len(pairs),
                             sha256(groups.encode()).hexdigest() if groups else ""))
                links.append(pairs)
                n_links += len(pairs)
                if len(links) == CONTAINER or n_links >= MOST_LINKS:
                    yield as_rows({f.name: pa.array(c, f.type) for f, c in zip(list(schema)[1:], zip(*rows))})
                    yield from finished()
                    container, links, n_links, rows = container + 1, [], 0, []
            if rows:
                yield as_rows({f.name: pa.array(c, f.type) for f, c in zip(list(schema)[1:], zip(*rows))})
        yield from finished()

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, f"{PLACED}, {POSTING}")
    rows = cut_lineage(rows, "alignment")
    return (rows.where("place IS NOT NULL").drop("a", "b", "plane", "documents"),
            rows.where("place IS NULL").select(F.col("container").alias("container"), "a", "b", "plane", "documents"))


def pair_counts(index: DataFrame) -> DataFrame:
    """Per pair of ids: a, b, pair_documents, pair_links."""
    size = F.octet_length("documents")
    bits = F.when(size < DENSE, (size / 2).cast("long")).otherwise(F.bitmap_count("documents"))
    weight = F.expr("shiftleft(1L, greatest(plane - 1, 0))")
    return index.groupBy("a", "b").agg(F.sum(F.when(F.col("plane") == 0, bits)).alias("pair_documents"),
                                       F.sum(bits * weight).alias("pair_links"))


def align_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align every document's tokens of both vocabularies and score its links by the corpus.

    Returns per row doc_id, n_a, n_b (tokens), n_groups, n_links, groups_sha256, n_best
    (links whose pair is the most frequent one of its second id, ties included)
    and count_sum (over the links, how often their pair is linked in all documents).

    ``docs`` needs doc_id and text; other columns are ignored.  A text that is null, empty or not
    given back exactly by both vocabularies has no tokens and zeros.  Repeated rows
    count each, and an empty table gives an empty one.  A worker holds the links of
    one container, or of one very long text.
    """
    placed, index = aligned_index(docs, byte_path, piece_path)
    counts = cut_lineage(pair_counts(index).drop("pair_documents"), "pairs")
    most = counts.groupBy("b").agg(F.max("pair_links").alias("most"))
    scored = counts.join(most, "b").select(
        "a", "b", "pair_links", (F.col("pair_links") == F.col("most")).cast("long").alias("highest"))
    postings = index.join(scored, ["a", "b"]).drop("a", "b")
    return placed.groupBy("container").cogroup(postings.groupBy("container")).applyInArrow(
        _scores, f"doc_id long, {FIGURES}, groups_sha256 string, n_best long, count_sum long")
