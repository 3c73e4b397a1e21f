"""Changes between two versions of a table, and following them."""

from __future__ import annotations

from bazaar.operators.changes import apply_changes, table_changes
from bazaar.plans.reports import follow_changes


def test_changes_lead_from_the_older_version_to_the_newer(spark, workdir):
    schema = "id string, status string, at timestamp_ntz"
    older = spark.createDataFrame([("same", "x", None), ("changed", "x", None), ("emptied", "x", None), ("gone", "x", None)], schema)
    newer = spark.createDataFrame([("same", "x", None), ("changed", "X", None), ("emptied", None, None), ("new", None, None)], schema)
    found = table_changes(older, newer, "id")
    assert {tuple(r)[:3] for r in found.collect()} == {("changed", "changed", "X"), ("emptied", "changed", None), ("gone", "removed", "x"), ("new", "new", None)}
    assert table_changes(newer, newer, "id").count() == 0
    once = apply_changes(older, found, "id")
    assert sorted(once.collect(), key=str) == sorted(apply_changes(once, found, "id").collect(), key=str) == sorted(newer.collect(), key=str)

    older.write.parquet(f"{workdir}/v=0")
    newer.write.parquet(f"{workdir}/v=1")
    for _ in range(2):  # the second run replaces what the first wrote
        assert follow_changes(spark, f"{workdir}/v=0", f"{workdir}/v=1", "id", f"{workdir}/feed", f"{workdir}/copy").count() == 4
        assert sorted(spark.read.parquet(f"{workdir}/copy").collect(), key=str) == sorted(newer.collect(), key=str)
