"""The corpus pipeline over a small folder of tables made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_run_keeps_clean_documents(spark, workdir):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(2000)]
    docs = {i: " ".join(rng.choices(words, k=60)) for i in range(120)}
    toxic = set(range(0, 60, 2))
    for i in toxic:
        docs[i] += ". You vile grubling, you rotten snarfle."
    docs[101], docs[103] = docs[61], docs[61] + " end"  # a copy and a near copy
    item = " ".join(rng.choices(words, k=30))
    docs[105] += " " + item
    docs[107] += " write to someone@example.com"
    rows = [(i, t, "en", "web", len(t)) for i, t in docs.items()] + [(200, None, None, None, None), (201, "", "en", "web", 0), (107, docs[107], "en", "web", 9)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    kept = [r["doc_id"] for r in corpus_pipeline.run(spark, workdir).collect()]
    assert len(kept) == len(set(kept))
    assert {i for i in range(60, 120)} - set(kept) <= {101, 103, 105} and not {101, 105} & set(kept)
    assert set(kept) & {200, 201} == {200} and not toxic & set(kept)
    assert set(range(1, 60, 2)) <= set(kept)
