"""Operators with one right answer, against plain Python over rows made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from bazaar.llm import decontamination, lattice, license_rules, licenses, metric_search, packing, personal_data, simhash
from bazaar.llm.chains import expectations, marginals

ODD = [None, "", "  \n", "one", "ÀÉ mixed Ünï côdé", "it's <|endoftext|> 12th\x1cx", "word " * 3000, "a" * 5000, "same text here", "same text here"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def prose(n, seed, size=60):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(400)]
    return [" ".join(rng.choices(words, k=rng.randint(1, size))) for _ in range(n)]


@pytest.mark.parametrize("tree", [{"page_rows": 32}, {"page_rows": 8, "most_regions": 2, "task_pages": 4}])
def test_top_products(spark, tree):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-4, 5, 6)]) for i in range(300)]
    rows += [(i, [1.0, 2.0, 0.0, 0.0, 0.0, 1.0]) for i in range(300, 420)]  # many copies of one vector
    bad = [(500, None), (505, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (510, [float("nan")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows + bad, "id long, v array<double>")
    found = defaultdict(list)
    for r in metric_search.top_products(df, "id", "v", F.col("id") % 5 == 0, k=7, **tree).collect():
        found[r["query"]].append((r["rank"], r["key"], r["product"]))
    for i, v in rows:
        if i % 5 == 0:
            best = sorted((-float(np.dot(v, w)), j) for j, w in rows if j != i)[:7]
            assert sorted(found.pop(i)) == [(n, j, -s) for n, (s, j) in enumerate(best, 1)]
    assert not found
    assert metric_search.top_products(df.limit(0), "id", "v", F.lit(True)).count() == 0


def test_full_pages_split_by_distance():
    rng = np.random.default_rng(2)
    far_apart = np.concatenate([rng.normal(100 * i, 1, (40, 3)) for i in range(5)])
    for rows, most in ((far_apart, 50), (np.ones((30, 3)), 7), (far_apart[:0], 5)):
        parts = list(metric_search.split(rows, most))
        assert sorted(np.concatenate(parts)) == list(range(len(rows))) and max(map(len, parts)) <= most
    mixed = far_apart[rng.permutation(200)]
    spread = lambda parts: np.mean([np.ptp(mixed[p], axis=0).max() for p in parts])
    assert spread(metric_search.split(mixed, 40)) < spread(np.array_split(np.arange(200), 5)) / 2


def test_near_duplicate_groups(spark):
    texts = ODD + prose(150, 2, 12)
    texts += [texts[20] + f" {x}" for x in "abcdefgh" * 12]  # a large group of close texts

    def plain(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(len(words) - 2, bool(words)))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2 and group[i] > group[j]:
                    group[i], changed = group[j], True
    docs = frame(spark, texts)
    found = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component"]) for r in simhash.near_duplicate_groups(docs, "doc_id", "text").collect()}
    assert found == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group))}
    few = spark.createDataFrame([((1 << 40) + sum(1 << b for b in range(n)),) for n in range(40)], "fingerprint long")
    wide = {frozenset(r) for r in simhash.links(few, narrow=2).collect()}
    assert all((a ^ b).bit_count() <= 2 for a, b in map(tuple, wide)) and len({x for pair in wide for x in pair}) == 40
    kept = simhash.drop_near_duplicates(docs, "doc_id", "text")
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group)) and kept.columns == docs.columns


def test_pack(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = packing.WordTokenizer(path).tokenizer.encode
    texts = ODD + prose(200, 3)
    pieces = packing.pack(frame(spark, texts), "doc_id", "text", path, capacity=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected = [(n, s, len(ids[s : s + 64]), zlib.crc32(ids[s : s + 64].tobytes())) for n, s in enumerate(range(0, len(ids), 64))]
        assert sorted((p["piece"], p["start"], p["length"], p["ids_crc32"]) for p in by_doc[i]) == expected
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= math.ceil(sum(p["length"] for p in pieces) / 64) + 1
    assert packing.pack(frame(spark, []), "doc_id", "text", path).count() == 0


def test_known_words_take_little_memory():
    encode = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = ["".join(w) for w in itertools.product("abcdefgh", repeat=5)]  # made up for the test
    blocks = [np.frombuffer(" ".join(words[i::8]).encode(), np.uint8) for i in range(8)]
    tracemalloc.start()
    first = [encode(data, np.array([0, len(data)]))[0] for data in blocks]
    first = [zlib.crc32(ids.tobytes()) for ids in first]
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 80 * len(words)
    known = len(encode.starts)
    assert [zlib.crc32(encode(data, np.array([0, len(data)]))[0].tobytes()) for data in blocks] == first
    assert len(encode.starts) == known == len(words) + 1


def test_license_notices(spark):
    texts = [None, "Released under the MIT License. See the Apache\nLicense, or the mit licenses", "SPDX-License-Identifier: GPL-3.0-only", "mit der Lizenz"]
    found = [r["f"] for r in frame(spark, texts).orderBy("doc_id").select(licenses.license_notices(F.col("text")).alias("f")).collect()]
    assert [f["n_words"] for f in found] == [0, 13, 7, 3]
    assert (found[1]["n_phrases"], found[1]["first_word"], found[1]["last_word"]) == (2, 3, 7)
    assert [f["labels"] for f in found] == [[], ["apache", "mit"], ["gpl-3.0"], []]


def example(parsed, rng):
    """A text that a parsed regular expression matches, with each white space a line break."""
    out = ""
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                out += chr(value)
            case "IN":
                out += {"CATEGORY_SPACE": "\n", "CATEGORY_DIGIT": "4"}[str(value[0][1])] if str(value[0][0]) == "CATEGORY" else chr(value[0][1])
            case "BRANCH":
                out += example(rng.choice(value[1]), rng)
            case "SUBPATTERN":
                out += example(value[3], rng)
            case "MAX_REPEAT":
                out += "".join(example(value[2], rng) for _ in range(rng.randint(value[0], max(value[0], 1))))
            case "AT" | "ASSERT_NOT":
                pass
            case _:
                raise ValueError(kind)
    return out


def test_every_signature_is_found_when_wrapped():
    rng = random.Random(3)
    for rule in license_rules.rules():
        parsed = re._parser.parse(rule.pattern)
        # bare names count only beside the word "license"
        texts = [example(parsed, rng) + (" license" if rule.keyword == "licen" else "") for _ in range(20)]
        assert all(re.search(rule.pattern, t) for t in texts)
        missed = [t for t, f in zip(texts, licenses.scan(pa.array([t.upper() for t in texts])).to_pylist()) if not f["spans"]]
        assert not missed, (rule.label, missed)


def test_leaks(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    words = item.split()
    texts = ["x y " + item.upper().replace(" ", ", ") + " z", " ".join([*words[6:], "and", *words[:6]]), " ".join(words[:6]), None, "", item]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = frame(spark, texts).orderBy("doc_id").select(F.transform(decontamination.leaks(F.col("text"), benchmark, "item_id", "text"), lambda x: x["item"])).collect()
    assert [r[0] for r in found] == [[7], [7], [], [], [], [7]]
    assert decontamination.tiles(np.array([4, 5, 6, 1, 2, 3], np.uint64), np.array([1, 2, 3, 4, 5, 6], np.uint64), 3) == [(0, 3, 3), (3, 0, 3)]


@pytest.mark.parametrize("common", [3, 1000])
def test_text_scores(spark, common):
    texts = ODD + prose(80, 4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = {r["doc_id"]: r for r in lattice.text_scores(frame(spark, texts), "doc_id", "text", F.col("doc_id") % 4 != 0, path, common=common).collect()}
    words = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for i, own in enumerate(words) if i % 4 for w in own)
    n, v = sum(counts.values()), len(counts)
    for i, own in enumerate(words):
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), n)
        assert r["word_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own))
        assert r["score"] < 0


def test_lattice_sums_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b" a", b" "]
    weights = np.log([0.1, 0.2, 0.15, 0.05, 0.3, 0.2])
    at = dict(zip(pieces, np.exp(weights)))
    word = b" abab"

    def total(rest):
        return 1.0 if not rest else sum(p * total(rest[len(piece) :]) for piece, p in at.items() if rest.startswith(piece))

    model = lattice.Lattice(pieces, weights)
    data, starts, ends = np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)])
    assert np.exp(model.log_probabilities(data, starts, ends))[0] == pytest.approx(total(word))
    uses = model.expected(data, starts, ends, np.array([1]))
    assert uses @ [len(p) for p in pieces] == pytest.approx(len(word))


def test_personal_data():
    # addresses and numbers are made up
    text = "é a@b.co_m@x.yz 10.0.0.256 10.0.0.25 4222 2221 1111 1111 4111-1111-1111-1111 +1 (763) 555-9330"
    assert [(text[a:b], personal_data.KINDS[k]) for a, b, k in personal_data.patterns(text)] == [
        ("a@b.co", "email"), ("_m@x.yz", "email"), ("10.0.0.25", "ip"), ("+1 (763) 555-9330", "phone"),
    ]
    assert personal_data.patterns("card 4111-1111-1111-1111.") == [(5, 24, 2)]
    assert personal_data.patterns("0" * 5000 + "1.2.3.0") == [(0, 5007, 1)]
    assert personal_data.patterns("9" * 20000 + "@" + "a" * 20000) == []


def test_marginals():
    rng = np.random.default_rng(0)
    first = np.cumsum([0, 0, 1, 5, 64, 65, 200])
    emissions, table, start = rng.random((first[-1], 3)) + 0.01, rng.random((3, 3)), np.full(3, 1 / 3)
    found = marginals(emissions, first, table, start)
    for a, b in zip(first[:-1], first[1:]):
        ahead, back, state = np.zeros((b - a, 3)), np.ones(3), start
        for t in range(b - a):
            state = state @ table * emissions[a + t]
            ahead[t] = state = state / state.sum()
        for t in range(b - a - 1, -1, -1):
            assert np.allclose(found[a + t], ahead[t] * back / (ahead[t] @ back))
            back = table @ (emissions[a + t] * back)
            back /= back.sum()


def test_expected_steps_sum_over_all_labellings():
    rng = np.random.default_rng(5)
    first = np.array([0, 4, 4, 7])
    emissions, table, start, weights = rng.random((7, 3)) + 0.01, rng.random((3, 3)) + 0.01, np.array([0.2, 0.5, 0.3]), rng.random(7)
    expected = np.zeros((3, 3))
    for a, b in itertools.pairwise(first):
        total, steps = 0.0, np.zeros((3, 3))
        for path in itertools.product(range(3), repeat=b - a + 1) if b > a else ():
            p = start[path[0]] * math.prod(table[i, j] * emissions[a + t, j] for t, (i, j) in enumerate(itertools.pairwise(path)))
            total += p
            for t, pair in enumerate(itertools.pairwise(path)):
                steps[pair] += p * weights[a + t]
        expected += steps / max(total, 1e-300)
    for size in (2, 64):
        assert np.allclose(expectations(emissions, first, table, start, weights, size)[1], expected)
