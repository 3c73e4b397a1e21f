"""CSV export and import give back every value."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bazaar.plans import reports
from bazaar.sources import TABLE_NAMES, load_dataset
from bazaar.sources.exchange import read_csv, write_csv
from tests.compare import rows_of
from tests.conftest import data_root
from tests.golden import frame

TEXTS = [None, "", " ", "  pad ", 'q"uo"te', "back\\slash", "\\", '\\"', "a,b", "l1\nl2", "l1\r\nl2", "\r", "\n", "é🙂", '"', '""', ",", "#c", "NULL", "\t", "end\\"]


def test_awkward_texts(spark, workdir):
    rows = frame(spark, "order_reviews", [dict(review_id=f"r{i}", review_score=i, review_comment_title=t, review_comment_message=t) for i, t in enumerate(TEXTS)])
    write_csv(rows, f"{workdir}/texts")
    assert sorted(rows_of(read_csv(spark, f"{workdir}/texts", "order_reviews")), key=str) == sorted(rows_of(rows), key=str)


def test_all_tables(spark, workdir):
    odd = os.path.join(data_root(), "odd")
    raw = load_dataset(spark, odd)
    for _ in range(2):  # the second run replaces the files of the first
        found = {r["table"]: tuple(r) for r in reports.exchange_tables_as_csv(spark, odd, workdir).collect()}
        assert found == {name: tuple(reports.table_figures(name, raw.table(name)).first()) for name in TABLE_NAMES}
    for name in TABLE_NAMES:
        loaded = read_csv(spark, f"{workdir}/{name}.csv", name)
        assert loaded.exceptAll(raw.table(name)).count() == 0
        assert loaded.filter(F.lit(True)).count() == raw.table(name).count()
