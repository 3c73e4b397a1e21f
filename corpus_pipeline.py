"""Prepare a corpus for training: drop, mask and pack documents, stage by stage.

Each stage takes the documents that the stage before it left. ``run`` writes every stage's result as Parquet
in the session's shared checkpoint folder and reads it back, so a lost executor never costs more than the
stage it was working on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import decontamination, jobs, packing, personal_data, simhash, toxicity
from bazaar.plans.storage import shared_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents with a toxicity score of 0.7 or more, learned from ``labels``."""
    model = toxicity.train(docs, jobs.table(spark, folder, "labels"), "doc_id", "text", "toxic")
    return docs.filter(toxicity.toxicity(F.col("text"), model)["score"] < 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: 3-word shingles, up to 2 bits apart."""
    return simhash.drop_near_duplicates(docs, "doc_id", "text", max_distance=2, shingle=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of ``benchmark``."""
    found = decontamination.with_leaks(docs, "text", jobs.table(spark, folder, "benchmark"), "item_id", "text", name="_leaks")
    return found.filter(F.size("_leaks") == 0).drop("_leaks")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    masked = docs.withColumn("text", personal_data.redacted(F.col("text"), personal_data.train(docs, "text")))
    return masked.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' token ids in sequences of 2048."""
    return packing.pack(docs, "doc_id", "text", jobs.tokenizer_file("word_bpe_49k.json"), end_id=0, capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``; the result is that of the last.

    A null text counts as empty: it is not toxic, leaks nothing and is packed as its end alone. All empty texts are
    near duplicates of each other, as are repeated rows, so one of each stays. An empty table gives no rows.
    """
    root = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
