"""Benchmark items in documents: held in memory or joined, the result is the same. All texts are made up."""

from __future__ import annotations

import random

from bazaar.llm.decontamination import with_leaks


def test_both_ways_find_planted_passages(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    passage = lambda n: rng.choices(words, k=n)
    items = {i: passage(rng.randint(8, 60)) for i in range(40)}
    docs, planted = [], {}
    for i in range(200):
        text = passage(100)
        if i % 4 == 0:
            item, own = i // 4 % 40, list(items[i // 4 % 40])
            half = len(own) // 2
            text[50:50] = own if i % 8 else own[half:] + ["between"] + own[:half]  # reordered
            planted[i] = item
        docs.append((i, " ".join(text), "x"))
    docs += [(300, None, "x"), (301, "", "x"), (0, docs[0][1], "x"), (None, docs[4][1], "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, id string").repartition(4)
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in items.items()), (98, None), (99, "too few words")], "item_id long, text string")
    results = []
    for held_bytes in (1 << 20, 10):
        found = with_leaks(table, "text", benchmark, "item_id", "text", held_bytes=held_bytes)
        assert found.columns == [*table.columns, "leaks"]
        rows = found.collect()
        results.append(sorted(((r["doc_id"], [tuple(x) for x in sorted(r["leaks"])]) for r in rows), key=str))
        assert {r["doc_id"]: r["leaks"][0]["item"] for r in rows if r["leaks"] and r["doc_id"] is not None} == planted
        assert len(rows) == len(docs) and all(r["leaks"] for r in rows if r["doc_id"] is None)
        assert with_leaks(table.limit(0), "text", benchmark, "item_id", "text", held_bytes=held_bytes).count() == 0
    assert results[0] == results[1]
    assert with_leaks(table, "text", benchmark.limit(0), "item_id", "text").filter("size(leaks) > 0").count() == 0
