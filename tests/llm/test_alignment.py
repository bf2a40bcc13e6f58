"""Aligned vocabularies against a plain comparison of byte offsets."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np

from commitlake.llm import alignment
from commitlake.llm.tables import tokenizer_file
from tests.llm.rows import documents, text_rows

PATHS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
ODD = ["a\n b", "a \n b", "a\n  b\t c", "x   y", "end ", "tab\t ", "▁", "a▁b", "\x85 n", "1 \x1c 2"]


def reference(texts: list[str | None]) -> list[tuple]:
    """(n_a, n_b, n_groups, n_links, digest, n_best, count_sum) from whole texts."""
    import sentencepiece
    from tokenizers import Tokenizer
    a_model = Tokenizer.from_file(PATHS[0])
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    signs = alignment.byte_alphabet()
    found = []
    for text in texts:
        raw, ends_a, ends_b = f" {text}".encode(), {}, {}
        a = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        joined = b""
        for n, i in enumerate(a):
            joined += bytes(signs[c] for c in a_model.id_to_token(i))
            ends_a[len(joined)] = n
        same, joined = joined == raw, b""
        for n, i in enumerate(b):
            piece = b_model.id_to_piece(i)
            joined += bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()
            ends_b[len(joined)] = n
        if not text or not same or joined != raw:
            found.append(([], [], 0, 0, ""))
            continue
        common, groups, i, j = sorted(ends_a.keys() & ends_b.keys()), [], 0, 0
        for end in common:
            k, m = ends_a[end] + 1, ends_b[end] + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        links = [(a[ends_a[e]], b[ends_b[e]]) for e in common]
        found.append((links, links, len(a), len(b), sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for links, *_ in found for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(n_a, n_b, len(links), len(links), digest, sum(counts[x] == most[x[1]] for x in links),
             sum(counts[x] for x in links)) for links, _, n_a, n_b, digest in found]


def check(spark, rows: list[tuple]) -> None:
    got = alignment.align_documents(documents(spark, rows).repartition(3), *PATHS).collect()
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    want = Counter((doc, *figures) for (doc, *_), figures in zip(rows, reference([t for _, t, _ in rows])))
    assert Counter((r.doc_id, *(r[c] for c in columns)) for r in got) == want


def test_alignment_equals_whole_texts(spark):
    rows = text_rows() + [(1000 + i, t, "") for i, t in enumerate(ODD)]
    check(spark, rows + [(None, "no id", ""), (1, "repeated id", ""), (1, "repeated id", "")])


def test_frequent_pairs_get_plain_bitmaps():
    places = np.arange(3000)
    pairs, maps = alignment._bitmaps(np.repeat(np.array([7, 9], "<u8"), [2998, 2]), np.append(places[:2998], [5, 8]))
    assert pairs.tolist() == [7, 9] and [len(m) for m in maps.to_pylist()] == [alignment.DENSE, 4]
    assert [alignment.members(m).tolist() for m in maps.to_pylist()] == [places[:2998].tolist(), [5, 8]]


def test_empty_table(spark):
    assert alignment.align_documents(documents(spark, []), *PATHS).count() == 0
