"""Find documents that hold benchmark passages, also reworded ones.

Search in a latent space finds candidates and a comparison of word orders
settles them:

1. Benchmark items are cut into passages.  Terms are weighted by how many of all
   documents hold them, and a randomised singular value decomposition of the
   passages' TF-IDF rows gives the space in which they are compared.  A space
   has a direction for each of its passages, so none loses length in it; many
   passages are dealt into several spaces.
2. Every document is read through overlapping windows of the passages' lengths.
   Windows whose cosine with a passage is high enough are candidates.
3. A candidate is a leak if the longest common subsequence covers nearly the
   whole passage, or most of it together with the answer, its last sentence.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import InitVar, dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.llm.tables import slices
from commitlake.session import cut_lineage

# Windows of these many words; a passage uses the first that is a third longer.
WINDOWS = (12, 17, 24, 34, 48, 68, 96)
MOST_WORDS, LEAST_WORDS = 72, 5
BLOCK_ITEMS = 1000
PUNCTUATION = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
# Bytes of characters up to U+07FF; only texts with others can hold a script without spaces.
SHORT_CODES = bytes(range(0xE0))
# Thai, Lao, Burmese, Khmer, Japanese syllables and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf"
                      "\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
LEAKS = "doc_id long, item_id long, cosine double, overlap double, answer_overlap double, at_word long"


def word_list(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation; of scripts without spaces each character."""
    text = text.lower()
    raw = text.encode("utf-8", "surrogatepass")
    if raw.translate(None, SHORT_CODES):
        raw = UNSPACED.sub(r" \g<0> ", text).encode("utf-8", "surrogatepass")
    return raw.translate(PUNCTUATION).split()


@dataclass
class Passage:
    item_id: int
    words: list[bytes]
    answer: int  # words of the last sentence, 0 if there is no other


def passages_of(item_id: int, text: str) -> list[Passage]:
    """The passages of an item; a long one gives several of like length."""
    words = word_list(text)
    sentences = [s for s in re.split(r"(?<=[.?!])\s+", text.strip()) if word_list(s)]
    answer = len(word_list(sentences[-1])) if len(sentences) > 1 else 0
    count = max(1, -(-len(words) // MOST_WORDS))
    size = -(-len(words) // count) if words else 1
    parts = [words[i:i + size] for i in range(0, len(words), size)]
    return [Passage(item_id, p, min(answer, len(p)) if p is parts[-1] else 0)
            for p in parts]


def window_size(words: int) -> int:
    """Words of the windows in which a passage of ``words`` words is searched."""
    return next(w for w in WINDOWS if 4 * words <= 3 * w)


def telling_weights(idf: np.ndarray, passages: list[list[int]], min_cosine: float,
                    min_overlap: float) -> np.ndarray:
    """Weights with which each passage stands out from whatever surrounds it.

    Copies of a passage make its words frequent and so light that the words
    around a copy hide it.  The rarest words of such a passage are raised to the
    highest weight, until a window with ``min_overlap`` of the passage's weight
    reaches ``min_cosine`` among words of the highest weight.
    """
    idf, top = idf.copy(), idf.max()
    share = min_cosine ** 2 / (min_overlap ** 2 - min_overlap * min_cosine ** 2)
    for terms in passages:
        around = window_size(len(terms)) - min_overlap * len(terms)
        needed = min(share * around, len(terms)) * top ** 2
        for term in sorted(set(terms), key=lambda t: (-idf[t], t)):
            if (idf[terms] ** 2).sum() >= needed:
                break
            idf[term] = top
    return idf


def common_words(passage: list[int], window: list[int]) -> int:
    """Bits of the passage's words in a longest common subsequence with the window.

    One whole number holds a row of the usual table, so a word costs a few
    operations however long the passage is.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(passage):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(passage)) - 1
    for word in window:
        if match := places.get(word, 0) & row:
            row = (row + match | row - match) & full
    return len(passage) - row.bit_count()


@functools.cache
def _random_matrix(rows: int, columns: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((rows, columns))


def latent_basis(passages: DataFrame, idf: np.ndarray, rank: int, seed: int = 11) -> np.ndarray:
    """Leading right singular vectors (term, rank) of the TF-IDF rows of ``passages``.

    ``passages`` has a column ``terms`` of term numbers.  Tasks multiply their
    rows with a random matrix, and once more with the range found so; only
    matrices of (terms, rank) and (rank, rank) numbers come back.  Rows have
    length one, so a passage of common words is spanned as well as any.
    """
    width = rank + 10

    def rows(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for terms in batch["terms"]:
            used, times = np.unique(np.asarray(terms, np.int64), return_counts=True)
            row = times * idf[used]
            yield used, row / np.linalg.norm(row)

    def summed(multiply, shape: tuple[int, int]) -> np.ndarray:
        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(shape)
            for batch in batches:
                for used, row in rows(batch):
                    multiply(total, used, row)
            yield pd.DataFrame({"total": [total.astype(np.float32).tobytes()]})
        parts = passages.mapInPandas(part, "total binary").collect()
        return sum(np.frombuffer(p.total, np.float32).reshape(shape).astype(float) for p in parts)

    def sketch(total: np.ndarray, used: np.ndarray, row: np.ndarray) -> None:
        total[used] += np.outer(row, row @ _random_matrix(len(idf), width, seed)[used])

    span, _ = np.linalg.qr(summed(sketch, (len(idf), width)))

    def square(total: np.ndarray, used: np.ndarray, row: np.ndarray) -> None:
        inside = row @ span[used]
        total += np.outer(inside, inside)

    values, vectors = np.linalg.eigh(summed(square, (span.shape[1],) * 2))
    strong = [i for i in np.argsort(-values)[:rank] if values[i] > 1e-6 * values.max()]
    return span @ vectors[:, strong]


@dataclass
class Searcher:
    """Finds the passages of one latent space in documents given as term numbers."""

    passages: list[tuple[int, list[int], int]]  # item_id, terms, words of the answer
    weight: np.ndarray  # squared weight of a term; 0 is any word outside the benchmark
    latent: InitVar[np.ndarray]  # weighted term vectors, zero for terms of no passage here
    min_cosine: float
    min_overlap: float
    min_with_answer: float

    def __post_init__(self, latent: np.ndarray) -> None:
        points = np.stack([latent[terms].sum(axis=0) for _, terms, _ in self.passages])
        points /= np.linalg.norm(points, axis=1, keepdims=True) + 1e-12
        size = [window_size(len(t)) for _, t, _ in self.passages]
        self.groups = [(w, np.flatnonzero(np.array(size) == w)) for w in sorted(set(size))]
        # What a term adds to a window's product with each passage of the group.
        self.adds = {w: latent @ points[rows].T.astype(np.float32) for w, rows in self.groups}
        used = np.unique(np.concatenate([terms for _, terms, _ in self.passages]))
        self.known = np.zeros_like(self.weight)
        self.known[used] = self.weight[used]

    def candidates(self, terms: np.ndarray) -> Iterator[tuple[float, int, int, int]]:
        """(cosine, passage, start, length) of windows close to a passage.

        A window's cosine cannot exceed the share of its length that lies in
        the passages' terms, so most windows need no vector.
        """
        every = np.concatenate([[0], np.cumsum(self.weight[terms])])
        known = np.concatenate([[0], np.cumsum(self.known[terms])])
        for size, rows in self.groups:
            starts = np.arange(0, max(1, len(terms) - size + size // 4), size // 4)
            ends = np.minimum(starts + size, len(terms))
            norm = every[ends] - every[starts]
            near = known[ends] - known[starts] >= self.min_cosine ** 2 * norm
            starts, norm = starts[near], np.sqrt(norm[near]) + 1e-12
            for i in range(0, len(starts), 64):
                at = starts[i:i + 64, None] + np.arange(size)
                inside = np.where(at < len(terms), terms[np.minimum(at, len(terms) - 1)], 0)
                cosine = self.adds[size][inside].sum(axis=1) / norm[i:i + 64, None]
                for window, column in zip(*np.nonzero(cosine >= self.min_cosine)):
                    yield float(cosine[window, column]), int(rows[column]), int(at[window, 0]), size

    def add_leaks(self, terms: np.ndarray, best: dict[int, tuple[int, float, float, float, int]]) -> None:
        """Keep in ``best`` each item's (item_id, cosine, overlap, answer_overlap, at_word)."""
        for cosine, number, start, size in self.candidates(terms):
            item, passage, answer = self.passages[number]
            window = terms[max(0, start - size // 4):start + size + size // 4].tolist()
            overlap = common_words(passage, window) / len(passage)
            if overlap < self.min_with_answer or item in best and best[item][2] >= overlap:
                continue
            told = common_words(passage[-answer:], window) / answer if answer else 0.0
            if overlap >= self.min_overlap or told >= self.min_overlap:
                best[item] = (item, min(cosine, 1.0), overlap, told, start)


@dataclass
class ShortItems:
    """Items of too few words to be reworded: they must occur word for word."""

    items: list[tuple[int, list[int]]]
    n_terms: InitVar[int]

    def __post_init__(self, n_terms: int) -> None:
        self.begins = np.zeros(n_terms, bool)
        self.begins[[words[0] for _, words in self.items]] = True

    def leaks(self, terms: np.ndarray) -> Iterator[tuple[int, float, float, float, int]]:
        starts = np.flatnonzero(self.begins[terms])
        if not len(starts):
            return
        present = set(np.unique(terms[starts]).tolist())
        for item, words in self.items:
            at = starts if words[0] in present else starts[:0]
            at = at[at + len(words) <= len(terms)]
            for i, word in enumerate(words):
                at = at[terms[at + i] == word]
            if len(at):
                yield item, 1.0, 1.0, 0.0, int(at[0])


def all_leaks(searchers: list[Searcher | ShortItems],
              terms: np.ndarray) -> list[tuple[int, float, float, float, int]]:
    """The best leak of each item, whose passages may lie in several spaces."""
    best: dict[int, tuple[int, float, float, float, int]] = {}
    for searcher in searchers:
        if isinstance(searcher, ShortItems):
            best.update((leak[0], leak) for leak in searcher.leaks(terms))
        else:
            searcher.add_leaks(terms, best)
    return list(best.values())


def _block_leaks(docs: DataFrame, items: list[Passage], rank: int, limits: tuple[float, ...]) -> DataFrame:
    spark = docs.sparkSession
    terms = {w: i for i, w in enumerate(sorted({w for p in items for w in p.words}), 1)}
    kind = "<u2" if len(terms) < 1 << 16 else "<u4"
    shared = spark.sparkContext.broadcast(terms)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.get
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                words = word_list(text)
                rows.append(np.fromiter(map(known, words, repeat(0)), kind, len(words)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())],
                                             ["doc_id", "terms"])

    def frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for row in batch.column("terms").to_pylist():
                total[np.unique(np.frombuffer(row, kind))] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    numbered = cut_lineage(docs.mapInArrow(number, "doc_id long, terms binary"), "terms")
    found = (numbered.select("terms").mapInArrow(frequency, "term long, n long")
             .groupBy("term").agg(F.sum("n")).collect())  # one row per benchmark word
    held = np.zeros(len(terms) + 1)
    for term, n in found:
        held[term] = n
    idf = np.log((numbered.count() + 1) / (held + 1)) + 0.1
    idf[0] = np.median(idf[1:])
    rows = [(p.item_id, [terms[w] for w in p.words], p.answer) for p in items]
    short = [(item, words) for item, words, _ in rows if len(words) < LEAST_WORDS]
    rows = [r for r in rows if len(r[1]) >= LEAST_WORDS]
    idf = telling_weights(idf, [terms for _, terms, _ in rows], *limits[:2])
    searchers = [ShortItems(short, len(terms) + 1)] if short else []
    for part in (rows[at:at + rank] for at in range(0, len(rows), rank)):
        passages = spark.createDataFrame([(r[1],) for r in part], "terms array<int>").repartition(4)
        latent = (latent_basis(passages, idf, len(part)) * idf[:, None]).astype(np.float32)
        searchers.append(Searcher(part, idf ** 2, latent, *limits))
    shared_searchers = spark.sparkContext.broadcast(searchers)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("cosine", pa.float64()),
                            ("overlap", pa.float64()), ("answer_overlap", pa.float64()),
                            ("at_word", pa.int64())])
        for batch in batches:
            leaks = [dict(zip(schema.names, (doc, *leak)))
                     for doc, row in zip(*(c.to_pylist() for c in batch.columns)) if row
                     for leak in all_leaks(shared_searchers.value, np.frombuffer(row, kind).astype(np.int64))]
            yield pa.RecordBatch.from_pylist(leaks, schema)

    return numbered.mapInArrow(search, LEAKS)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, rank: int = 256, min_cosine: float = 0.45,
                    min_overlap: float = 0.8, min_with_answer: float = 0.6) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: doc_id, item_id, cosine, overlap (share of the passage's words found
    in order), answer_overlap (the same for its last sentence), at_word (where
    the window begins).  An item counts as found with an overlap of
    ``min_overlap``, or of ``min_with_answer`` if the answer reaches
    ``min_overlap``.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Null and empty
    texts hold nothing.  Items of fewer than five words must occur word for word.  Of
    scripts without spaces every character counts as a word.  Repeated documents are
    each searched, and a very long text is searched as a whole.  The
    benchmark is the query set: blocks of BLOCK_ITEMS items are held in memory
    and each is searched in all whole documents.  ``rank`` is the number of
    passages that share a latent space, and of its directions.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = docs.sparkSession.createDataFrame([], LEAKS)
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        passages = [p for item, text in chosen.collect() for p in passages_of(item, text)]
        if passages:
            leaks = _block_leaks(docs, passages, rank, (min_cosine, min_overlap, min_with_answer))
            found = found.union(leaks) if blocks > 1 else leaks
    return found
