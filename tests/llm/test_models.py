"""Learned operators: held-out accuracy on synthetic documents, and rows of every odd kind."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bazaar.llm import jobs, language, personal_data, quality, sampling, toxicity
from bazaar.llm.tokens import ALPHANUMERIC, Words, blocks
from tests.conftest import data_root
from tests.llm.test_exact_results import ODD, frame


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/sf0.1"


def test_toxicity(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet").dropDuplicates(["doc_id"])
    held = jobs.toxicity_scores(spark, folder).filter("held_out").join(labels, "doc_id")
    right = held.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share"))
    assert all(r["share"] > 0.85 for r in right.collect())


def test_offending_sentence_is_located(spark):
    # made-up insults
    texts = [f"A fine day {i}. You {'blorg' if i % 2 else 'friend'} there. More text {i * 7}." for i in range(200)]
    docs = frame(spark, texts)
    model = toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")), "doc_id", "text", "toxic")
    for r in docs.limit(6).select("doc_id", "text", toxicity.toxicity(F.col("text"), model).alias("t")).collect():
        assert (r["t"]["score"] > 0.7) == (r["doc_id"] % 2 == 1)
        assert ["blorg" in r["text"][s["start"] : s["end"]] for s in r["t"]["sentences"]] == [True] * (r["doc_id"] % 2)


def test_length_alone_is_not_toxic(spark):
    # made-up insults
    texts = [f"A fine day {i}. You {'blorg' if i % 2 else 'friend'} there. More text {i * 7}." for i in range(200)]
    docs = frame(spark, texts)
    model = toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")), "doc_id", "text", "toxic")
    clean = "The train leaves at noon. " * 100_000
    found = frame(spark, [clean, clean + "You blorg there."]).orderBy("doc_id").select(toxicity.toxicity(F.col("text"), model)["score"]).collect()
    assert found[0][0] < 0.01 and found[1][0] > 0.7


def test_language(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").dropna()
    held = jobs.languages(spark, folder).filter("held_out").join(docs, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_samples_hold_different_texts(spark):
    texts = ["same again"] * 500 + [f"text {i}" for i in range(40)] + [None]
    found = sampling.different_texts(frame(spark, texts), "text", 30).to_pylist()
    assert len(set(found)) == len(found) == 30
    assert len(sampling.different_texts(frame(spark, texts), "text", 100)) == 41


def test_each_group_is_sampled_within_its_bounds(spark):
    rows = [(f"{'x' * 98}{i:02}", "a") for i in range(50)] * 3 + [("short", "b"), ("y" * 5000, "c"), (None, "a"), ("text", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    for size, most_bytes, expected in ((20, 10**6, 20), (20, 1000, 10), (100, 10**6, 50)):
        texts, groups = sampling.different_texts_of_each(docs, "text", "lang", size, most_bytes)
        assert groups == ["a"] * expected + ["b", "c"] and len(set(texts.to_pylist())) == len(texts) == expected + 2
    assert sampling.different_texts_of_each(docs.limit(0), "text", "lang", 5, 5)[1] == []


def test_words_of_mixed_texts_keep_their_languages(spark, folder):
    docs = [(r["text"], r["lang"]) for r in spark.read.parquet(f"{folder}/documents.parquet").filter("length(text) > 400").dropna().limit(1200).collect()]
    names = sorted({lang for _, lang in docs})
    model = language.fit(pa.array([t for t, _ in docs[:600]]), np.array([names.index(x) for _, x in docs[:600]]), names)
    held = [(" ".join(t.split()[:25]), x) for t, x in docs[600:]]
    texts, truth = [], []
    for (a, x), (b, y) in zip(held[::2], held[1::2]):  # two documents joined into one
        texts.append(f"{a} {b}")
        truth += [names.index(lang) for part, lang in ((a, x), (b, y)) for _ in range(len(_words(part)))]
    (_, data, offsets), = blocks(pa.array(texts), 1 << 30)
    assert (model.words(data, offsets)[1].argmax(axis=1) == truth).mean() > 0.95


def _words(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return Words(data, np.array([0, len(data)]), ALPHANUMERIC)


def test_copies_do_not_fill_the_language_sample(spark):
    # made-up words; every text but the copied one holds "zug" or "tren"
    rows = [(f"{word} {i}", lang) for word, lang in (("zug", "de"), ("tren", "es")) for i in range(40)]
    first = spark.createDataFrame([(f"copy {i}",) for i in range(500)], "text string").orderBy(F.xxhash64("text")).first()[0]
    docs = spark.createDataFrame(rows + [(first, "de"), (first, "es")] * 60, "text string, lang string")
    model = language.train(docs, "text", "lang", per_language=30)
    found = frame(spark, ["zug", "tren"]).orderBy("doc_id").select(language.language(F.col("text"), model)["language"]).collect()
    assert [r[0] for r in found] == ["de", "es"]


def test_quality(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet").dropDuplicates(["doc_id"])
    found = jobs.text_quality(spark, folder).join(labels, "doc_id")
    right = found.groupBy("quality").agg(F.avg((F.col("keep").cast("int") == F.col("quality")).cast("int")).alias("share"))
    assert all(r["share"] > 0.85 for r in right.collect())


def test_repeated_numbers_share_their_label(spark):
    # telephone numbers are made up
    texts = [f"call +1 (763) 555-{1000 + i} today, room {i}" for i in range(300)] + ["ring +1 (763) 555-9330, yes 555-9330 again"]
    docs = frame(spark, texts)
    model = personal_data.train(docs, "text")
    own = docs.filter("doc_id = 300")
    spans = own.select(personal_data.personal_data(F.col("text"), model)).first()[0]
    assert [(s["kind"], s["inferred"]) for s in spans] == [("phone", False), ("phone", True)]
    assert own.select(personal_data.redacted(F.col("text"), model)).first()[0] == "ring <phone>, yes <phone> again"


def test_copies_do_not_change_the_personal_data_model(spark):
    # telephone numbers are made up
    texts = [f"call +1 (763) 555-{1000 + i} today, room {i}" for i in range(40)]
    once, copied = (personal_data.train(frame(spark, rows), "text", sample=30) for rows in (texts, texts * 20))
    assert np.array_equal(once.unary, copied.unary)


def test_a_clear_mention_reaches_every_repeat():
    # made-up number, clear only after "+1"
    text = ("+1 5559330" + ", yes 555-9330 again" * 60).encode()
    tokens = personal_data._Tokens(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    unary = np.zeros((tokens.width, 5))
    unary[np.setdiff1d(tokens.features[1], tokens.features[2:]), 4] = 6
    p = personal_data.PersonalDataModel(unary, np.zeros((5, 5)), 6 * np.eye(5)).beliefs(tokens)
    assert len(p) == 62 and (p[1:, 4] > 0.9).all()


def test_odd_rows(spark):
    docs, none = frame(spark, ODD), frame(spark, [])
    for rows in (docs, none):
        empty = language.train(none.withColumn("lang", F.lit("en")), "text", "lang")
        assert {r[0] for r in rows.select(language.language(F.col("text"), empty)["language"]).collect()} <= {"und"}
        known = language.train(docs.withColumn("lang", F.lit("en")), "text", "lang")
        assert rows.select(language.language(F.col("text"), known)).count() == rows.count()
        assert rows.select(quality.quality(F.col("text"), quality.train(rows, "text"))["score"].alias("s")).filter("s BETWEEN 0 AND 1").count() == rows.count()
        found = rows.select(personal_data.personal_data(F.col("text"), personal_data.train(none, "text")).alias("p"))
        assert found.filter(F.size("p") > 0).count() == 0


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns(spark, folder, stage):
    small = folder.replace("sf0.1", "sf0.001")
    docs = spark.read.parquet(f"{small}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", "en", "s", 0), (-1, "", "en", "s", 0)], docs.schema)
    function = dict(corpus_pipeline.STAGES)[stage]
    for rows in (docs.unionByName(odd), docs.limit(0)):
        left = function(spark, rows, small)
        assert left.columns == docs.columns and left.count() <= rows.count()


def test_personal_data_digest(spark, folder):
    small = folder.replace("sf0.1", "sf0.01")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for r in jobs.personal_data_spans(spark, small).collect():
        spans = [(personal_data.KINDS[k], a, b) for a, b, k in personal_data.patterns(texts[r["doc_id"]] or "")]
        assert [r[f"n_{kind}"] for kind in personal_data.KINDS] == [sum(s[0] == kind for s in spans) for kind in personal_data.KINDS]
        assert r["base_sha256"] == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
