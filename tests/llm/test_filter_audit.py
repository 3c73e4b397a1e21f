"""Interactions of filters against applying them one after another, on documents made up for the tests."""

from __future__ import annotations

import random
from itertools import permutations

from bazaar.llm import filter_audit

ORDERS = ["".join(p) for p in permutations("ABCDE")]


def made_up_documents():
    rng = random.Random(8)
    docs = [(1, None, None), (2, "", "en"), (3, " \n", ""), (4, "#", "en"), (5, "word " * 300, "fr"), (6, "WORD " * 300, "fr")]
    for i in range(10, 400):
        words = [rng.choice(["Ab", "abcdefg", "abc"]) + str(rng.randrange(rng.choice([60, 2000]))) for _ in range(rng.choice([20, 199, 200, 400]))]
        text = "\t".join(words) + rng.choice(["", "", "|"])
        docs.append((i, text if rng.random() < 0.7 else rng.choice(docs)[1], rng.choice(["en", "fr", None])))
    return docs


def plain_failures(docs):
    first = {}
    for key, text, _ in docs:
        first[text or ""] = min(key, first.get(text or "", key))
    for key, text, _ in docs:
        text = text or ""
        words = text.split()
        yield key, {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": first[text] < key,
        }


def test_every_order_and_step(spark):
    docs = made_up_documents()
    labels = [(k, k % 2, int(k % 5 == 0)) for k, _, _ in docs if k % 3]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(4)
    marks = spark.createDataFrame([*labels, labels[0], (None, 1, 1)], "doc_id long, quality int, toxic int")
    cells = filter_audit.document_cells(table, "doc_id", "text", "lang", marks, {"good": "quality", "toxic": "toxic"})
    found = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.interactions(cells, "ABCDE", ["good", "toxic"]).collect()}
    assert len(found) == 3 * 120 * 5

    fails = dict(plain_failures(docs))
    good, toxic = {k for k, q, _ in labels if q}, {k for k, _, t in labels if t}
    for part in ("en", "fr", ""):
        keys = {k for k, _, lang in docs if (lang or "") == part}
        removed_in_all = dict.fromkeys("ABCDE", 0)
        for order in ORDERS:
            left = set(keys)
            for step, name in enumerate(order, 1):
                failing = {k for k in keys if fails[k][name]}
                gone, row = failing & left, found[part, order, step]
                left -= gone
                removed_in_all[name] += len(gone)
                alone = sum(sum(fails[k].values()) == 1 for k in failing)
                expected = (len(left), len(gone), len(failing) - len(gone), alone, len(gone & good), len(gone & toxic))
                assert tuple(row)[3:9] == expected
        assert all(found[part, o, s]["shapley"] == removed_in_all[o[s - 1]] for o in ORDERS for s in range(1, 6))


def test_empty_table_and_null_keys(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, "same", "en"), (None, "same", "en"), (1, "same", "en")], "doc_id long, text string, lang string")
    cells = filter_audit.document_cells(docs, "doc_id", "text", "lang", labels, {"good": "quality"})
    assert {(r["mask"], r["rows"]) for r in cells.collect() if r["rows"]} == {(1, 1), (17, 2)}
    none = filter_audit.document_cells(docs.limit(0), "doc_id", "text", "lang", labels, {"good": "quality"})
    assert filter_audit.interactions(none, "ABCDE", ["good"]).count() == 0
