"""The agenda's ids against the sentencepiece library."""

from __future__ import annotations

import random

import numpy as np
import pytest

from commitlake.llm import pieces
from commitlake.llm.tables import tokenizer_file
from tests.llm.rows import documents, text_rows

MODEL = tokenizer_file("piece_bpe_32k.model")


def test_documents_equal_the_library(spark):
    import sentencepiece
    plain = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = text_rows() + [(None, "no id", ""), (1, "repeated id", "")]
    got = pieces.encode_and_decode(documents(spark, rows), MODEL).collect()
    assert len(got) == len(rows)
    found = {(r.doc_id, r.decoded): np.frombuffer(r.ids, "<u4").tolist() for r in got}
    for doc, text, _ in rows:
        ids = plain.encode(text or "", add_bos=True, add_eos=True)
        assert found[doc, plain.decode(ids)] == ids, text


def test_random_strings_equal_the_library():
    rng, codec = random.Random(3), pieces.PieceCodec(MODEL, max_words=500)
    texts = ["".join(rng.choices("ab  \n\t▁é日\U0001f600.0\x00<s>x'e", k=rng.randint(0, 30)))
             for _ in range(4000)]
    for at in range(0, len(texts), 400):
        ids = codec.encode(texts[at:at + 400])
        assert [np.frombuffer(i, "<u4").tolist() for i in ids] == codec.model.encode(texts[at:at + 400])


def test_other_join_rules_are_refused():
    codec = pieces.PieceCodec(MODEL)
    codec.pieces = {p: (-score, i) for p, (score, i) in codec.pieces.items()}
    with pytest.raises(ValueError):
        codec.encode(["several ordinary words"])


def test_empty_table(spark):
    assert pieces.encode_and_decode(documents(spark, []), MODEL).count() == 0
