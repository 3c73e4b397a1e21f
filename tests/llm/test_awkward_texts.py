"""Texts that are hard by their form: very long words, long stretches of signs, one word over and over."""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bazaar.llm import decontamination, lattice, licenses, packing, personal_data
from bazaar.llm.tokens import SpanHashes

# Two words of 2048 letters each, and what a hash modulo a power of two cannot tell apart.
TWINS = ["".join("ab"[(i.bit_count() + flip) % 2] for i in range(2048)) for flip in (0, 1)]


@pytest.fixture
def seconds():
    started = time.monotonic()
    yield
    assert time.monotonic() - started < 30


def test_words_of_two_letters_have_their_own_hashes(spark):
    data = np.frombuffer("".join(TWINS).encode(), np.uint8)
    assert len(set(SpanHashes(data).of(np.array([0, 2048]), np.array([2048, 4096])).tolist())) == 2
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = packing.WordTokenizer(path).tokenizer.encode
    docs = spark.createDataFrame([(0, TWINS[0] + " " + TWINS[1]), (1, TWINS[1])], "doc_id long, text string")
    found = {(r["doc_id"], r["start"]): r["ids_crc32"] for r in packing.pack(docs, "doc_id", "text", path, end_id=0, capacity=1 << 16).collect()}
    for doc_id, text in docs.collect():
        assert found[doc_id, 0] == zlib.crc32(np.array([*encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes())
    scored = lattice.text_scores(docs, "doc_id", "text", F.col("doc_id") == 0, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert {r["doc_id"]: (r["n_tokens"], r["n_known"], r["train_tokens"]) for r in scored.collect()} == {0: (3, 3, 3), 1: (2, 2, 3)}


def test_long_words_sum_over_all_segmentations(seconds):
    pieces = [b"a", b"b", b"ab", b"ba", b"aba", b" "]
    model = lattice.Lattice(sorted(pieces), np.log(np.array([0.1, 0.2, 0.1, 0.3, 0.1, 0.2])))
    rng = random.Random(1)
    word = " " + "".join(rng.choices("ab", k=1200))
    data = np.frombuffer(word.encode(), np.uint8)
    weight = dict(zip(sorted(pieces), model_weights(model, sorted(pieces))))
    ahead = [0.0] + [-np.inf] * len(word)
    for end in range(1, len(word) + 1):
        ahead[end] = np.logaddexp.reduce([ahead[end - len(p)] + w for p, w in weight.items() if word[:end].endswith(p.decode())] or [-np.inf])
    assert model.log_probabilities(data, np.array([0]), np.array([len(word)]))[0] == pytest.approx(ahead[-1])
    long = np.frombuffer(b" " + b"ab" * 500_000, np.uint8)
    assert np.isfinite(model.log_probabilities(long, np.array([0]), np.array([len(long)]))[0])


def model_weights(model, pieces):
    out = np.empty(len(pieces))
    out[model.order] = model.weights
    return out


def test_closing_signs(seconds):
    data = np.frombuffer(b"call 12345" + b"!" * 1_000_000 + b" 7 ?9? " + b"1 " * 20_000, np.uint8)
    tokens = personal_data._Tokens(data, np.array([0, len(data)]))
    assert [(int(a), int(b)) for a, b in zip(tokens.starts[:3], tokens.ends[:3])] == [(5, 10), (1_000_011, 1_000_012), (1_000_013, 1_000_015)]


def test_one_word_over_and_over(seconds):
    document, item = np.full(200_000, 7, np.uint64), np.full(900, 7, np.uint64)
    assert decontamination.tiles(document, item, 3) == [(0, 0, 900)]
    item[450] = 8
    assert decontamination.tiles(document, item, 3) == [(0, 0, 450), (450, 451, 449)]


def test_tiles_equal_a_plain_search():
    rng = np.random.default_rng(3)
    for _ in range(150):
        document, item = rng.integers(0, 4, rng.integers(1, 40)).astype(np.uint64), rng.integers(0, 4, rng.integers(1, 25)).astype(np.uint64)
        free_doc, free_item, expected = [True] * len(document), [True] * len(item), []
        while True:  # take the longest match of free words until none is left
            best = (0, 0, 0)
            for d in range(len(document)):
                for i in range(len(item)):
                    n = 0
                    while d + n < len(document) and i + n < len(item) and document[d + n] == item[i + n] and free_doc[d + n] and free_item[i + n]:
                        n += 1
                    best = min(best, (-n, d, i))
            n, d, i = -best[0], *best[1:]
            if n < 3:
                break
            free_doc[d : d + n], free_item[i : i + n] = [False] * n, [False] * n
            expected.append((d, i, n))
        assert decontamination.tiles(document, item, 3) == expected


def test_ordinary_sentences_name_no_licence():
    texts = {
        "Released by Ruby in May.": [],
        "The data is distributed by JSON over HTTP": [],
        "Copyright X. All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted": ["bsd"],
        "All rights\nreserved.": ["proprietary"],
        "Released under the Ruby license": ["ruby"],
        "Photos licensed by CC-BY-4.0": ["cc-by"],
        "Licensed under MIT": ["mit"],
        None: [],
    }
    found = licenses.scan(pa.array(list(texts)))
    assert [r["labels"] for r in found.to_pylist()] == list(texts.values())
    assert licenses.scan(pa.array([], pa.string())).to_pylist() == []
