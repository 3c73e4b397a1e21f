"""Near duplicates by shingle sets, against a comparison of all pairs of texts made up for the tests."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np

from bazaar.llm import shingle_sets


def plain_set(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, bool(words)))}


def plain_groups(rows, similarity, size):
    """The smallest key that links reach, for rows of (key, text)."""
    sets = [plain_set(t, size) for _, t in rows]
    group = [k for k, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and group[i] > group[j] and len(a & b) >= similarity * len(a | b):
                    group[i], changed = group[j], True
    return {k: (len(s), g) for (k, _), s, g in zip(rows, sets, group)}


def edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def made_up_texts():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(500)]
    texts = [None, "", " \n\t", "one", "ONE", "two words", "two  words\n", "à É à É à É x", "word " * 5000, "x" * 100_000]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randint(5, 200))
        texts += [edited(base, n, rng) for n in (0, 0, 1, 1, 2, 3, 4, 6)]
    base = rng.choices(vocabulary, k=150)
    return texts + [edited(base, rng.randint(0, 8), rng) for _ in range(120)]


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in rows], "doc_id long, text string, node string, n int").repartition(5)
    for similarity, part_bytes in ((0.85, 4 << 20), (0.6, 20_000)):  # the second cuts a family into parts
        monkeypatch.setattr(shingle_sets, "PART_BYTES", part_bytes)
        found = shingle_sets.similar_groups(docs, "doc_id", "text", similarity=similarity).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component"]) for r in found} == plain_groups(rows, Fraction(str(similarity)), 5)


def test_empty_table_null_and_repeated_keys(spark):
    rows = [(None, "a b c"), (3, "a b c"), (3, "a b c"), (5, "a b c"), (7, None)]
    docs = spark.createDataFrame(rows, "id long, text string")
    found = sorted(tuple(r) for r in shingle_sets.similar_groups(docs.filter("id > 0"), "id", "text").collect())
    assert found == [(3, 1, 3), (3, 1, 3), (5, 1, 3), (7, 0, 7)]
    assert [tuple(r) for r in shingle_sets.similar_groups(docs.filter("id IS NULL"), "id", "text").collect()] == [(None, 1, None)]
    assert shingle_sets.similar_groups(docs.limit(0), "id", "text").count() == 0


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 1 << 63, (2, 3000), np.uint64)
    b[:2000] = a[:2000]  # half of the union is shared
    one, two = shingle_sets.sketch(a), shingle_sets.sketch(b)
    assert (np.maximum(one, two) == shingle_sets.sketch(np.union1d(a, b))).all()
    passes = [bool(shingle_sets.likely(one, 3000, two[None], np.array([3000]), s)[0]) for s in (0.3, 0.7)]
    assert passes == [True, False]
