"""Find licence notices in texts with ordered signature rules.

Every text is read once for its words. A text that holds one of the anchor words (nearly all do
not) is then scanned with the signatures whose own keyword occurs in it. Detections are settled
in order of priority: one that lies within the interval of a better one is suppressed.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.llm.license_rules import Rule, rules
from bazaar.llm.tokens import ALPHANUMERIC, Words, blocks

#: Word sequences that name a licence by themselves, and the label each stands for.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Every signature's match holds one of these. None has a space, as a notice may wrap anywhere.
ANCHORS = r"licen|spdx|released|distributed|available|published|covered|dedicated|permission|redistribution|software|wtfpl|gnu\.org|mozilla\.org|creativecommons|rights"

RESULT = (
    "n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
    "labels array<string>, score double, spans array<struct<label:string,start:int,end:int>>"
)


@cache
def _compiled() -> list[tuple[Rule, re.Pattern]]:
    return [(rule, re.compile(rule.pattern)) for rule in rules()]


@cache
def _phrases() -> list[tuple[str, re.Pattern]]:
    word = rb"a-z0-9\x80-\xff"
    return [
        (label, re.compile(rb"(?<![" + word + rb"])" + (rb"[^" + word + rb"]+").join(phrase.encode().split()) + rb"(?![" + word + rb"])"))
        for phrase, label in PHRASES.items()
    ]


def detections(text: str) -> list[tuple[str, int, int, float]]:
    """Signatures found in a lower-cased text as (label, start, end, confidence), in text order.

    Surer rules come first, then longer matches; a detection that lies within the interval of one
    already kept is left out.
    """
    found = []
    present: dict[str, bool] = {}
    for order, (rule, pattern) in enumerate(_compiled()):
        if rule.keyword not in present:
            present[rule.keyword] = any(word in text for word in rule.keyword.split("|"))
        if present[rule.keyword]:
            found += [(-rule.confidence, m.start() - m.end(), order, m.start(), m.end(), rule.label) for m in pattern.finditer(text)]
    kept: list[tuple[str, int, int, float]] = []
    for confidence, _, _, start, end, label in sorted(found):
        if not any(s <= start and end <= e for _, s, e, _ in kept):
            kept.append((label, start, end, -confidence))
    return sorted(kept, key=lambda x: x[1:3])


def scan(texts: pa.Array) -> pa.Array:
    """Licence facts of each text; see ``license_notices``."""
    flagged = pc.fill_null(pc.match_substring_regex(texts, ANCHORS, ignore_case=True), False).to_numpy(zero_copy_only=False)
    n = len(texts)
    counts = np.zeros(n, np.int64)
    found: list[dict | None] = [None] * n
    for row, data, offsets in blocks(texts):
        words = Words(data, offsets, ALPHANUMERIC)
        counts[row : row + len(words.counts)] = words.counts
        for i in np.flatnonzero(flagged[row : row + len(words.counts)]):
            raw = data[offsets[i] : offsets[i + 1]].tobytes().lower()
            starts = words.starts[words.first[i] : words.first[i + 1]] - offsets[i]
            places = [(m.start(), label) for label, p in _phrases() for m in p.finditer(raw)]
            hits = detections(raw.decode("utf-8", "replace"))
            if places or hits:
                at = np.searchsorted(starts, [p for p, _ in places]) if places else []
                base = sorted({label for _, label in places})
                if base or any(h[0] != "proprietary" for h in hits):  # open licences reserve rights too
                    hits = [h for h in hits if h[0] != "proprietary"]
                found[row + i] = {
                    "n_phrases": len(places),
                    "first_word": int(min(at)) if places else None,
                    "last_word": int(max(at)) if places else None,
                    "phrase_labels": base,
                    "labels": sorted({*base, *(h[0] for h in hits)}),
                    "score": max([h[3] for h in hits] + [0.9] * bool(places)),
                    "spans": [{"label": h[0], "start": h[1], "end": h[2]} for h in hits],
                }
    nothing = {"n_phrases": 0, "first_word": None, "last_word": None, "phrase_labels": [], "labels": [], "score": 0.0, "spans": []}
    span = pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    kind = pa.struct([
        ("n_words", pa.int64()), ("n_phrases", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
        ("phrase_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64()), ("spans", pa.list_(span)),
    ])
    return pa.array([{"n_words": int(c), **(f or nothing)} for c, f in zip(counts, found)], kind)


def license_notices(text: Column) -> Column:
    """Licence notices in a text column, as a struct.

    ``n_words`` counts the text's words (runs of letters, digits and non-ASCII characters, after
    lower-casing A-Z); ``n_phrases``, ``first_word`` and ``last_word`` say how often and between
    which word positions the plain phrases of ``PHRASES`` stand, ``phrase_labels`` what they
    name. ``spans`` holds the settled detections of the signature rules by character position,
    ``labels`` the distinct labels of phrases and rules together, and ``score`` the confidence of
    the surest one. A null or empty text has no words, no labels and score 0.
    """

    @F.arrow_udf(RESULT)
    def notices(texts: pa.Array) -> pa.Array:
        return scan(texts)

    return notices(text)
