"""Text and vector preparation over a folder of tables.

Each function reads the whole tables it names from ``<folder>/<table>.parquet`` and returns one row, or a
few, for each of their rows. Models learn only from the share of rows that the function states.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import (
    decontamination,
    filter_audit,
    language,
    lattice,
    licenses,
    metric_search,
    packing,
    personal_data,
    quality,
    shingle_sets,
    simhash,
    toxicity,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """A row's fold, from 0, by the checksum of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector of ``embeddings``.

    Components count as whole 64ths, rounded down.
    """
    vectors = table(spark, folder, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double")).otherwise(F.floor(x.cast("double") * 64).cast("double"))).alias("whole")
    )
    found = metric_search.top_products(vectors, "vec_id", "whole", F.col("vec_id") % 20 == 0, k=20)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), F.col("product").cast("long").alias("score"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack the token ids of ``documents`` into sequences of 2048; each document ends with id 0."""
    return packing.pack(table(spark, folder, "documents"), "doc_id", "text", tokenizer_file("word_bpe_49k.json", tokenizers), end_id=0, capacity=2048)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, up to 2 bits apart."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), "doc_id", "text", max_distance=2, shingle=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from heuristics alone; ``keep`` from one half up."""
    docs = table(spark, folder, "documents")
    scored = docs.select("doc_id", quality.quality(F.col("text"), quality.train(docs, "text")).alias("q"))
    return scored.select("doc_id", "q.score", "q.weak_label", (F.col("q.score") >= 0.5).alias("keep"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    found = table(spark, folder, "documents").select("doc_id", licenses.license_notices(F.col("text")).alias("f"))
    return found.select(
        "doc_id", "f.n_words", F.col("f.n_phrases").alias("n_base"), "f.first_word", "f.last_word",
        F.array_join("f.phrase_labels", ",").alias("base_labels"), F.array_join("f.labels", ",").alias("labels"), "f.score",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two folds in three."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.train(docs, labels.filter(fold("doc_id", 3) != 1), "doc_id", "text", "toxic")
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t"))
    return scored.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "t.score", (F.col("t.score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of ``benchmark``, with the passage and its coverage."""
    found = decontamination.with_leaks(table(spark, folder, "documents").select("doc_id", "text"), "text", table(spark, folder, "benchmark"), "item_id", "text")
    leaks = found.select("doc_id", F.explode("leaks").alias("leak"))
    return leaks.select("doc_id", F.col("leak.item").alias("item_id"), "leak.coverage", F.size("leak.tiles").alias("n_tiles"))


def text_likelihood(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Log-probability of every document, learned from nine folds in ten."""
    docs = table(spark, folder, "documents")
    scored = lattice.text_scores(docs, "doc_id", "text", fold("doc_id", 10) != 0, tokenizer_file("piece_bpe_32k.model", tokenizers))
    return scored.select(
        "doc_id", F.coalesce(fold("doc_id", 10) == 0, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", F.col("word_score").alias("base_score"), "score"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document; the checksum covers what fixed patterns find."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data.personal_data(F.col("text"), personal_data.train(docs, "text")).alias("all"))
    found = found.withColumn("plain", F.filter("all", lambda s: ~s["inferred"]))
    number = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(written("plain").cast("binary"), 256).alias("base_sha256"), written("all").alias("spans"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three folds in four."""
    docs = table(spark, folder, "documents")
    model = language.train(docs.filter(fold("doc_id", 4) != 2), "text", "lang")
    found = docs.select("doc_id", language.language(F.col("text"), model).alias("l"))
    return found.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), F.col("l.language").alias("lang_pred"), "l.score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document whose sets of five-word runs overlap by 85% or more; ``kept`` marks one per group."""
    groups = shingle_sets.similar_groups(table(spark, folder, "documents"), "doc_id", "text", similarity=0.85, shingle=5)
    return groups.select("doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes per language, at every step of every order.

    A: under 200 words; B: under half of the words different; C: over 3% capitals; D: signs of markup;
    E: repeats an earlier document.
    """
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    cells = filter_audit.document_cells(docs, "doc_id", "text", "lang", labels, {"good": "quality", "toxic": "toxic"})
    return filter_audit.interactions(cells, "ABCDE", ["good", "toxic"])
