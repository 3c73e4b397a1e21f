"""Find personal data in texts: written patterns first, then a skip-chain conditional random field.

Patterns find addresses, numbers and codes in their usual form. The field labels every token that holds
a digit or an at sign, and so finds the same data in other forms: neighbouring tokens pull each other
towards labels that go together, and tokens of one document with the same digits or letters, however far
apart, towards the same label. Loopy message passing settles all labels of a document together. What it
finds is added to the patterns' finds and never takes any away.
"""

from __future__ import annotations

import logging
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.sampling import different_texts
from bazaar.llm.tokens import LOWER, NON_SPACE, SpanHashes, Words, blocks, byte_class

KINDS = ("email", "ip", "card", "phone")

_log = logging.getLogger(__name__)
#: Message passes after which a block's texts count as not settling.
_TURNS = 1000

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT = byte_class((0x30, 0x39))
_LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_SIGNS = [byte_class((ord(c), ord(c))) for c in "@+(.-"]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def patterns(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the data in its usual form, ordered by place and kind.

    Matches of a kind never overlap; one that fails its kind's check is passed over as a whole.
    """
    found, at, done = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, done, 0))
        at = text.find("@", max(at + 1, done))
    found += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), 2))
    found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda x: (x[0], x[2]))


class _Tokens:
    """Tokens of a block that hold a digit or an at sign, with what the field looks at."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        before = lambda table: np.concatenate(([0], np.cumsum(table[data], dtype=np.int32)))
        digits, letters, signs = before(_DIGIT), before(_LETTER), [before(t) for t in _SIGNS]
        words = Words(data, offsets, NON_SPACE)
        telling = digits + signs[0]
        picked = np.flatnonzero(telling[words.ends] > telling[words.starts])
        self.text = words.text[picked]
        starts, ends = words.starts[picked], words.ends[picked]
        if len(picked):  # leave out closing punctuation
            last = np.maximum.accumulate(np.where(_DIGIT[data] | _LETTER[data], np.arange(len(data)), -1))
            ends = np.maximum(last[ends - 1], starts) + 1
        characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        own = characters[offsets[self.text]]
        self.starts, self.ends = characters[starts] - own, characters[ends] - own
        n_digits, n_letters = digits[ends] - digits[starts], letters[ends] - letters[starts]
        counts = [s[ends] - s[starts] for s in signs]
        self.follows = np.flatnonzero((np.diff(picked) == 1) & (np.diff(self.text) == 0)) if len(picked) else picked

        size = np.searchsorted([1, 2, 3, 4, 5, 7, 10, 12, 14, 20], n_digits, "right")
        previous, following = np.full(len(picked), 11), np.full(len(picked), 11)
        previous[self.follows + 1], following[self.follows] = size[self.follows], size[self.follows + 1]
        plus_before = np.zeros(len(picked), int)
        plus_before[self.follows + 1] = np.minimum(counts[1][self.follows], 1)
        columns = [(size, 11), (np.minimum(n_letters, 3), 4), *((np.minimum(c, 4), 5) for c in counts), (previous, 12), (following, 12), (plus_before, 2), (size * 5 + np.minimum(counts[3], 4), 55)]
        bases = np.cumsum([0, *(n for _, n in columns)])
        self.features = np.stack([c + b for (c, _), b in zip(columns, bases)], axis=1).astype(np.int64).reshape(len(picked), len(columns))
        self.width = int(bases[-1])

        same = np.where(n_letters > 0, SpanHashes(LOWER[data]).of(starts, ends), SpanHashes(data[_DIGIT[data]]).of(digits[starts], digits[ends]))
        order = np.lexsort((np.arange(len(same)), same, self.text))
        twins = (same[order][1:] == same[order][:-1]) & (self.text[order][1:] == self.text[order][:-1]) & ((n_digits >= 4) | (counts[0] > 0))[order][1:]
        self.repeats = order[:-1][twins], order[1:][twins]
        repeated = np.append(twins, False) | np.insert(twins, 0, False) if len(order) else np.zeros(0, bool)
        self.repeated = order[repeated]
        self.value = np.unique(np.insert(np.cumsum(~twins), 0, 0)[: len(order)][repeated], return_inverse=True)[1]

    def labels(self, spans: list[list[tuple[int, int, int]]]) -> np.ndarray:
        """Label of each token under the patterns' finds: 0 for none, else its kind plus one."""
        out = np.zeros(len(self.text), np.int64)
        bounds = np.searchsorted(self.text, np.arange(len(spans) + 1))
        for i, own in enumerate(spans):
            a, b = bounds[i], bounds[i + 1]
            for start, end, kind in own:
                out[a:b][(self.starts[a:b] < end) & (self.ends[a:b] > start)] = kind + 1
        return out


def _pattern_spans(data: np.ndarray, offsets: np.ndarray, texts: np.ndarray) -> list[list[tuple[int, int, int]]]:
    out: list[list[tuple[int, int, int]]] = [[] for _ in range(len(offsets) - 1)]
    for i in np.unique(texts).tolist():
        out[i] = patterns(data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace"))
    return out


class PersonalDataModel:
    """Potentials of the field: of a token's features, of neighbours, and of repeated tokens."""

    def __init__(self, unary: np.ndarray, neighbours: np.ndarray, repeats: np.ndarray):
        self.unary, self.neighbours, self.repeats = unary, neighbours, repeats

    def beliefs(self, tokens: _Tokens) -> np.ndarray:
        """Label probabilities of each token after loopy message passing.

        Repeated tokens are all linked to one node for their value, so any two are two steps apart. The node's
        own potential takes one link back: n tokens that agree weigh as much as n - 1 links between them.
        Messages pass until they agree with what they would be next; steps shrink after a while, which ends most
        swinging. Texts where they still swing after ``_TURNS`` are named in a warning, as their spans are less sure.
        """
        own = self.unary[tokens.features].sum(axis=1)
        own = np.concatenate([own, np.tile(-np.diag(self.repeats), (tokens.value.max(initial=-1) + 1, 1))])
        own -= own.max(axis=1, keepdims=True, initial=-np.inf) if len(own) else 0
        left = np.concatenate([tokens.follows, tokens.repeated])
        right = np.concatenate([tokens.follows + 1, len(tokens.text) + tokens.value])
        table = np.exp(np.stack([self.neighbours, self.repeats]))[(np.arange(len(left)) >= len(tokens.follows)).astype(int)]
        source, target = np.concatenate([left, right]), np.concatenate([right, left])
        table = np.concatenate([table, table.transpose(0, 2, 1)])
        back = np.concatenate([np.arange(len(left)) + len(left), np.arange(len(left))])
        message = np.zeros((len(source), own.shape[1]))
        total = own
        for turn in range(1, _TURNS + 1) if len(source) else ():
            cavity = total[source] - message[back]
            cavity = np.exp(cavity - cavity.max(axis=1, keepdims=True))
            fresh = np.log(np.matmul(cavity[:, None], table)[:, 0] + 1e-300)
            fresh -= fresh.max(axis=1, keepdims=True)
            apart = np.abs(fresh - message).max(axis=1)
            message = message + min(0.5, 25 / turn) * (fresh - message)
            total = own + np.stack([np.bincount(target, column, len(own)) for column in message.T], axis=1)
            if apart.max() < 1e-3:
                break
        else:
            if len(source):
                swinging = np.unique(tokens.text[np.concatenate([left, left])[apart >= 1e-3]])
                _log.warning("messages did not settle in %d of %d texts", len(swinging), int(tokens.text.max()) + 1)
        total = total[: len(tokens.text)]
        p = np.exp(total - total.max(axis=1, keepdims=True, initial=-np.inf)) if len(total) else total
        return p / p.sum(axis=1, keepdims=True)

    def find(self, data: np.ndarray, offsets: np.ndarray, sure: float) -> list[list[tuple[int, int, int, bool]]]:
        """(start, end, kind, found by the field only) in each text of a block."""
        tokens = _Tokens(data, offsets)
        spans = _pattern_spans(data, offsets, tokens.text)
        out = [[(*s, False) for s in own] for own in spans]
        if not len(tokens.text):
            return out
        p = self.beliefs(tokens)
        label = np.where((p.max(axis=1) >= sure) & (tokens.labels(spans) == 0), p.argmax(axis=1), 0)
        joined = np.isin(np.arange(len(label)), tokens.follows + 1)
        last = -2
        for i in np.flatnonzero(label).tolist():
            own, kind = out[tokens.text[i]], int(label[i]) - 1
            if joined[i] and last == i - 1 and label[last] == label[i] and kind >= 2:
                own[-1] = (own[-1][0], int(tokens.ends[i]), kind, True)
            else:
                own.append((int(tokens.starts[i]), int(tokens.ends[i]), kind, True))
            last = i
        return [sorted(own, key=lambda s: (s[0], s[2])) for own in out]


def train(docs: DataFrame, text: str, sample: int = 4000, rounds: int = 150) -> PersonalDataModel:
    """Fit the field on the patterns' own finds in at most ``sample`` different texts.

    Only texts with a digit or an at sign can take part; a hash of the text picks them. Token
    potentials maximise the likelihood of the labels; the potentials of neighbours and of repeated
    tokens say how much more often two labels meet there than by chance, repeated tokens being
    taken to agree until the sample shows otherwise.
    """
    texts = different_texts(docs.filter(F.col(text).rlike("[0-9@]")), text, sample)
    labels_n = len(KINDS) + 1
    features, labels = [], []
    meets = np.stack([np.full((labels_n, labels_n), 2.0), np.full((labels_n, labels_n), 0.5) + 10 * np.eye(labels_n)])
    width = _Tokens(np.zeros(0, np.uint8), np.zeros(1, np.int64)).width
    for _, data, offsets in blocks(texts):
        tokens = _Tokens(data, offsets)
        own = tokens.labels(_pattern_spans(data, offsets, tokens.text))
        for table, (a, b) in zip(meets, ((tokens.follows, tokens.follows + 1), tokens.repeats)):
            np.add.at(table, (own[a], own[b]), 1)
        features.append(tokens.features)
        labels.append(own)
    unary = np.zeros((width, labels_n))
    unary[:, 0] = 0.5
    if features:
        x, y = np.concatenate(features), np.concatenate(labels)
        squares = np.full_like(unary, 1e-8)
        goal = np.eye(labels_n)[y]
        for _ in range(rounds):
            p = unary[x].sum(axis=1)
            p = np.exp(p - p.max(axis=1, keepdims=True))
            slope = p / p.sum(axis=1, keepdims=True) - goal
            gradient = np.stack([np.bincount(x.ravel(), np.repeat(s, x.shape[1]), width) for s in slope.T], axis=1) + 0.1 * unary
            squares += gradient**2
            unary -= 0.3 * gradient / np.sqrt(squares)
    meets[1] += meets[1].T.copy()
    shares = meets / meets.sum(axis=(1, 2), keepdims=True)
    chance = shares.sum(axis=2, keepdims=True) * shares.sum(axis=1, keepdims=True)
    neighbours, repeats = np.clip(np.log(shares / chance), -4, 4)
    return PersonalDataModel(unary, neighbours, repeats)


def personal_data(text: Column, model: PersonalDataModel, sure: float = 0.9) -> Column:
    """Personal data in a text column: an array of (kind, start, end, inferred), by place and kind.

    Places count characters from 0, ends excluded. ``inferred`` marks what only the field found,
    with a probability of at least ``sure``. A null or empty text holds none.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,inferred:boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for _, data, offsets in blocks(texts):
            out += [[{"kind": KINDS[k], "start": a, "end": b, "inferred": i} for a, b, k, i in own] for own in model.find(data, offsets, sure)]
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("inferred", pa.bool_())])))

    return find(text)


def redacted(text: Column, model: PersonalDataModel, sure: float = 0.9) -> Column:
    """A text column with each find replaced by its kind, as in ``<email>``; null stays null.

    Where finds overlap, the whole stretch takes the kind of the first.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        out: list[str | None] = []
        for row, data, offsets in blocks(texts):
            for i, own in enumerate(model.find(data, offsets, sure)):
                if not own:
                    out.append(texts[row + i].as_py())
                    continue
                raw = data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace")
                parts, done = [], 0
                for start, end, kind, _ in own:
                    if start >= done:
                        parts += [raw[done:start], f"<{KINDS[kind]}>"]
                    done = max(done, end)
                out.append("".join([*parts, raw[done:]]))
        return pa.array(out, pa.string())

    return mask(text)
