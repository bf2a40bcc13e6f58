"""All stages on a small folder; insults and the credential are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    rows = [(i, text(200), "en", "s", 9) for i in range(40)]
    copy, leak = text(3000), text(30)
    rows += [(50, copy, "en", "s", 9), (51, copy, "en", "s", 9), (52, copy + " more", "en", "s", 9),
             (60, "what a stupid idiot and a worthless moron", "en", "s", 9),
             (70, f"{text(50)} {leak} {text(50)}", "en", "s", 9),
             (80, f"{text(50)} password = hunter2hunter2 {text(50)}", "en", "s", 9),
             (90, None, None, None, None), (None, text(60), "en", "s", 9)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for name, df in {"documents": spark.createDataFrame(rows, schema),
                     "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
                     "benchmark": spark.createDataFrame([(1, leak)], "item_id long, text string")}.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    docs = docs.selectExpr("*", "'own' AS secret_spans", "'own' AS row_number")  # names that stages use too
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, str(tmp_path)), "stage")
        if name != "packing":
            assert docs.columns == before.columns
            assert not docs.where("secret_spans <> 'own' OR row_number <> 'own'").count()
            kept[name] = {r.doc_id: r for r in docs.collect()}
    gone = [{60}, {51, 52}, {70}, set()]
    left = {r[0] for r in rows}
    for name, lost in zip(kept, gone):
        left -= lost
        assert kept[name].keys() == left, name
    assert "hunter2" not in kept["secret scan"][80].text and "[secret]" in kept["secret scan"][80].text
    assert kept["secret scan"][80].n_chars == len(kept["secret scan"][80].text)
    assert {r.doc_id for r in docs.collect()} == left


def test_rows_with_repeated_or_missing_ids(spark, tmp_path):
    rng = random.Random(9)
    text = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    again, copy, unnamed, leak = text(300), text(300), text(300), text(30)
    rows = [(1, again)] * 3 + [(None, copy), (7, copy), (None, copy)] + [(None, unnamed)] * 2
    rows += [(None, f"{text(50)} {leak} {text(50)}"), (9, text(200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(map(tuple, docs.collect()), key=str) == sorted(
        [(1, again), (7, copy), (None, unnamed), *rows[-2:]], key=str)
    docs = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(map(tuple, docs.collect()), key=str) == sorted([(1, again), (7, copy), (None, unnamed), rows[-1]], key=str)
