"""Periodic runs against a search of every period, on texts made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa

from bazaar.llm import periodic_runs


def plain_runs(words, least, times):
    """Every run, by trying each period at each place."""
    runs = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, times * q) and (i, j + q) not in runs:
                runs[i, j + q] = q  # a smaller period of the same stretch came first
            i = max(j, i) + 1
    return sorted((a, b - a, q) for (a, b), q in runs.items())


def plain_collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = random.Random(6)
    texts = [None, "", " \n ", "one", "a " * 24, "a " * 23, "a b " * 40 + "a c " + "b a " * 40, "x\x0by\x0cz\t" * 30, "Ü é " * 20]
    for _ in range(400):
        words = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(1, 60))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(words))
            words[at:at] = words[at : at + rng.randint(1, 12)] * rng.randint(2, 9)
        texts.append(" ".join(words))
    return texts


def test_runs_equal_those_of_every_period(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    for least, times in ((24, 3), (6, 4)):
        found = docs.select("id", periodic_runs.periodic_runs("text", least, times).alias("f")).collect()
        assert len(found) == len(texts)
        for r in found:
            words = (texts[r["id"]] or "").split()
            runs = plain_runs(words, least, times)
            assert [tuple(x) for x in r["f"]["runs"]] == runs, texts[r["id"]]
            assert r["f"]["collapsed"] == plain_collapsed(words, runs)
    assert docs.limit(0).select(periodic_runs.periodic_runs("text")).count() == 0


def test_long_texts_take_seconds():
    rng = np.random.default_rng(1)
    started = time.monotonic()
    few_words = rng.integers(0, 50, 400_000)  # nothing is rare, so nothing splits
    few_words[100_000:250_000] = np.resize(few_words[100_000:140_000], 150_000)
    losing_a_piece = np.concatenate([np.tile(np.arange(i, i + 26), 1) for i in range(0, 300_000, 9)])
    for codes in (few_words, losing_a_piece, np.zeros(400_000, np.int64)):
        runs = np.column_stack(periodic_runs.find_runs(codes, np.zeros(len(codes), np.int64)))
        assert len(runs) == (0 if codes is losing_a_piece else 1)
    assert time.monotonic() - started < 60
    text = pa.array(["again and again " * 300_000])
    assert next(periodic_runs._collapsed(text, 24, 3)).field("collapsed")[0].as_py() == "again and again"
