"""Token counts, packed documents and sequence files against the plain libraries."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs, ipc
from pyspark.sql import functions as F

from commitlake.llm import packing, sequences, token_counts
from commitlake.llm.tables import tokenizer_file
from tests.llm.rows import documents, text_rows


def reference_ids(name: str, end_id: int) -> dict[int, np.ndarray]:
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer_file(name))
    return {doc: np.array(plain.encode(text or "", add_special_tokens=False).ids + [end_id], "<u4")
            for doc, text, _ in text_rows()}


def test_token_counts_match_the_library(spark):
    import sentencepiece
    path = tokenizer_file("piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in token_counts.count_tokens(documents(spark), path).collect()}
    for doc, text, _ in text_rows():
        n = len(plain.encode(text or ""))
        assert (got[doc].n_tokens, got[doc].n_bytes) == (n, len((text or "").encode())), text
        assert got[doc].over_limit == (n > 4096)


def test_repeated_rows_and_missing_ids_are_counted_each(spark):
    rows = [(1, "one two"), (1, "one two"), (None, "one " + "x" * 500), (None, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("pieces", F.lit("mine"))
    got = token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).collect()
    assert sorted(r.n_bytes for r in got) == [0, 0, 7, 7, 504]
    assert len({r.n_tokens for r in got if r.doc_id == 1}) == 1


def test_kept_words_can_be_forgotten():
    counter = token_counts.PieceCounter(tokenizer_file("piece_bpe_32k.model"), max_words=3)
    once = counter.count(["one two three four", "five"])
    assert counter.count(["one two three four", "five"]) == once


def test_packed_pieces(spark):
    want = reference_ids("word_bpe_49k.json", 1)
    rows = packing.pack_documents(documents(spark), tokenizer_file("word_bpe_49k.json"), 1,
                                  capacity=512, group_rows=50).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert by_doc.keys() == want.keys()
    for doc, ids in want.items():
        for i, r in enumerate(sorted(by_doc[doc], key=lambda r: r.piece)):
            part = ids[512 * i:512 * (i + 1)]
            assert (r.piece, r.start, r.length, r.ids_crc32) == (
                i, 512 * i, len(part), zlib.crc32(part.tobytes()))
        assert sum(r.length for r in by_doc[doc]) == len(ids)
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 512


def test_two_shorter_documents_replace_the_smallest():
    # Greedy filling gives 6+3 in a bin of 10; 2+2 in the place of 3 fill it.
    bins, offsets = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert bins[0] == bins[2] == bins[3] != bins[1] or len(set(bins)) == 2
    full = np.bincount(bins, [6, 3, 2, 2])
    assert full.max() == 10 and sorted(offsets[bins == full.argmax()]) == [0, 6, 8]


def test_packing_is_close_to_the_least_number_of_bins():
    lengths = np.random.default_rng(2).integers(1, 4097, 20_000)
    bins, _ = packing.best_two_fit(lengths, 4096)
    assert np.bincount(bins, lengths).max() <= 4096
    assert bins.max() + 1 <= 1.03 * lengths.sum() / 4096
    assert len(packing.best_two_fit(np.array([], int), 8)[0]) == 0


@pytest.mark.parametrize("length,rows", [(16, 3), (2048, 64)])
def test_sequence_files_round_trip(spark, tmp_path, length, rows):
    want = reference_ids("byte_bpe_50k.json", 0)
    folder = tmp_path.as_uri()
    manifest = sequences.write_sequences(documents(spark), folder,
                                         tokenizer_file("byte_bpe_50k.json"), 0, length, rows)
    got = {r.doc_id: r for r in sequences.read_sequences(spark, folder, manifest).collect()}
    start = 0
    for doc in sorted(want):
        assert (got[doc].start, got[doc].n_tokens) == (start, len(want[doc]))
        assert got[doc].ids_crc32 == zlib.crc32(want[doc].tobytes())
        start += len(want[doc])
    assert got.keys() == want.keys()
    store, root = fs.FileSystem.from_uri(folder)
    listed = manifest.orderBy("part").collect()
    with store.open_input_file(f"{root}/{listed[0].file}.sequences.arrow") as source:
        file = ipc.open_file(source)
        first = file.get_batch(0)
        assert first.column("ids").type.list_size == length
        mask = file.read_all().column("mask").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        assert mask.sum() == listed[0].n_tokens and mask[:mask.sum()].all()


def test_any_sequence_can_be_read_in_place(tmp_path):
    path, ids = str(tmp_path / "a.sequences.arrow"), np.arange(1, 8 * 11 + 4)
    for n in (0, 5, len(ids)):  # no sequence, a part of one, and three batches with a padded end
        with pa.OSFile(path, "wb") as sink:
            writer = sequences.SequenceWriter(sink, sequences.sequence_schema(8, 50_000), rows=4)
            for part in np.array_split(ids[:n], 5):
                writer.add(part)
            writer.close()
        with sequences.SequenceFile(path) as stored:
            assert len(stored) == -(-n // 8)
            for i in reversed(range(len(stored))):
                held, mask = stored[i]
                want = ids[:n][8 * i:8 * i + 8]
                assert held[:len(want)].tolist() == want.tolist() and not held[len(want):].any()
                assert sum(mask.to_pylist()) == len(want) and not held.flags.owndata
            with pytest.raises(IndexError):
                stored[len(stored)]


def test_empty_tables(spark, tmp_path):
    none = documents(spark, [])
    assert token_counts.count_tokens(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json"), 1).count() == 0
    manifest = sequences.write_sequences(none, tmp_path.as_uri(), tokenizer_file("byte_bpe_50k.json"))
    assert sequences.read_sequences(spark, tmp_path.as_uri(), manifest).count() == 0
