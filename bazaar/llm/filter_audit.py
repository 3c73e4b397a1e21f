"""How document filters interact: what each removes, in every order in which they can be applied.

A row's failed filters form a mask. Rows are counted per mask once; everything else follows from those few
counts. A walk over all subsets of filters in Gray-code order switches one filter on or off at a time and keeps,
for each mask, how many active filters it fails, and so the number of rows that pass them all. Differences
between two subsets give what a filter removes at any step of any order.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import stored

_SPACES = "\t\n\x0b\f\r "


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Sums of ``counts`` over the masks that fail none of a subset's filters, for every subset.

    Bit ``i`` of a mask says that filter ``i`` fails, bit ``i`` of a subset that filter ``i`` is active.
    """
    failed = np.zeros(len(masks), int)
    running = counts.sum(0)
    states = np.zeros((1 << filters, counts.shape[1]), counts.dtype)
    states[0] = running
    subset = 0
    for step in range(1, 1 << filters):
        switched = step & -step  # the lowest set bit is the filter that changes
        subset ^= switched
        hit = (masks & switched) > 0
        if subset & switched:
            running = running - counts[hit & (failed == 0)].sum(0)
            failed[hit] += 1
        else:
            failed[hit] -= 1
            running = running + counts[hit & (failed == 0)].sum(0)
        states[subset] = running
    return states


def interactions(cells: DataFrame, filters: str, lost: list[str]) -> DataFrame:
    """Effect of every filter at every step of every order, for each ``part``.

    ``cells`` has ``part``, ``mask``, ``rows`` and the counts named in ``lost``. Each character of ``filters``
    names one filter, the first the lowest bit of the mask. Result: ``part``, ``filter_order``, ``step`` (from 1),
    ``kept`` after the step, ``removed`` by it, ``redundant`` (rows that fail the step's filter but had gone
    before), ``unique_fails`` (rows that fail no other filter), one ``<count>_lost`` for each of ``lost``, and
    ``shapley``, the filter's removals summed over all orders. No cells give no rows.
    """
    every = (1 << len(filters)) - 1

    def audit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        states = survivors(group["mask"].to_numpy(), group[["rows", *lost]].to_numpy(np.int64), len(filters))
        rows = []
        for order in permutations(range(len(filters))):
            active = 0
            for step, f in enumerate(order, 1):
                before, after = states[active], states[active | 1 << f]
                removed = before - after
                failing, alone = states[0, 0] - states[1 << f, 0], states[every ^ 1 << f, 0] - states[every, 0]
                rows.append(("".join(filters[i] for i in order), step, f, after[0], removed[0], failing - removed[0], alone, *removed[1:]))
                active |= 1 << f
        names = ["filter_order", "step", "f", "kept", "removed", "redundant", "unique_fails", *[f"{c}_lost" for c in lost]]
        table = pd.DataFrame(rows, columns=names)
        table["shapley"] = table.groupby("f")["removed"].transform("sum")
        return table.drop(columns="f").assign(part=key[0])

    counts = ["kept", "removed", "redundant", "unique_fails", *[f"{c}_lost" for c in lost], "shapley"]
    schema = "filter_order string, step int, " + ", ".join(f"{c} long" for c in counts) + ", part string"
    return cells.groupBy("part").applyInPandas(audit, schema).select("part", "filter_order", "step", *counts)


def text_failures(text: Column, least_words: int = 200) -> list[Column]:
    """Whether a text has too few words, under half of them different, over 3% capitals, or signs of markup.

    Words are runs of anything but ASCII white space. An empty text is one empty word here, which fails the
    same tests as none.
    """
    words = F.split(F.btrim(text, F.lit(_SPACES)), r"[\x09-\x0D ]+")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        F.size(words) < least_words,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals > 3 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def document_cells(docs: DataFrame, key: str, text: str, part: str, labels: DataFrame, lost: dict[str, str]) -> DataFrame:
    """Rows per part and mask of failed filters: the four of ``text_failures``, then repeats of an earlier text.

    A text is a repeat if a row with a smaller key holds the same text; null counts as empty text and as an
    empty part, and null keys come last. Of rows that repeat a key and text all but one are repeats. ``labels``
    has the same key; ``lost`` maps names of counts to its columns, of which those with the value 1 count. A key
    on several labels counts once. An empty table gives no cells.

    A text's other failures are the same wherever it stands, so one first row per text is enough to tell
    repeats from the rest: no text's rows have to meet.
    """
    marks = labels.groupBy(F.col(key).alias("key")).agg(*[F.max((F.col(c) == 1).cast("int")).alias(name) for name, c in lost.items()])
    whole = F.coalesce(F.col(text), F.lit(""))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text")))), F.lit(0))
    facts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"), whole.alias("text")).select(
        "key", "part", mask.alias("mask"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")
    )
    rows = stored(facts.join(marks, "key", "left").select("part", "mask", "digest", "key", *[F.coalesce(name, F.lit(0)).alias(name) for name in lost]))
    first = F.min(F.struct(F.col("key").isNull(), "key", "part", *lost)).alias("first")
    firsts = rows.groupBy("digest", "mask").agg(first).select("first.part", "mask", *[f"first.{name}" for name in lost])
    repeat = F.col("mask") + 16
    counted = [
        rows.select("part", repeat.alias("mask"), F.lit(1).alias("rows"), *lost),
        firsts.select("part", repeat.alias("mask"), F.lit(-1).alias("rows"), *[(-F.col(name)).alias(name) for name in lost]),
        firsts.select("part", "mask", F.lit(1).alias("rows"), *lost),
    ]
    totals = [t.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("rows", *lost)]) for t in counted]
    return totals[0].unionByName(totals[1]).unionByName(totals[2]).groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("rows", *lost)])
