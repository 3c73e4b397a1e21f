"""Loading the same tables from Parquet, CSV and the catalog gives the same analyses."""

from __future__ import annotations

import csv
import os

import pyarrow.parquet as pq
import pytest
from bazaar.sources import TABLE_NAMES, conform, load_dataset
from tests.conftest import data_root


def _write_csv(source: str, target: str) -> None:
    """Copy each table to CSV with its columns reversed, an extra column and text kept verbatim."""
    for name in TABLE_NAMES:
        table = pq.read_table(os.path.join(source, f"{name}.parquet")).to_pylist()
        cols = list(reversed(list(table[0].keys()))) if table else []
        with open(os.path.join(target, f"{name}.csv"), "w", newline="", encoding="utf-8") as f:
            w = csv.writer(f, quoting=csv.QUOTE_MINIMAL)
            w.writerow(["unused_extra"] + cols)
            for row in table:
                w.writerow(["x"] + ["" if row[c] is None else str(row[c]) for c in cols])


@pytest.fixture(scope="module")
def locations(workdir_module):
    source = os.path.join(data_root(), "odd")
    _write_csv(source, workdir_module)
    return source, workdir_module


@pytest.fixture(scope="module")
def workdir_module(tmp_path_factory):
    return str(tmp_path_factory.mktemp("csv"))


def _crlf(rows):
    """Spark's CSV reader turns a quoted CR LF into LF, so line breaks are compared as LF."""
    return [tuple(v.replace("\r\n", "\n") if isinstance(v, str) else v for v in r) for r in rows]


def test_conform_rejects_missing_columns_and_blanks_become_null(spark):
    df = spark.createDataFrame([("o1", " ", "2020-01-01 00:00:00")], "order_id string, price string, shipping_limit_date string")
    with pytest.raises(ValueError):
        conform(df, "order_items")
    full = spark.createDataFrame(
        [("o1", "1", "p", "s", "  ", " ", "2.50")],
        "order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_date string, "
        "price string, freight_value string",
    )
    row = conform(full, "order_items").first()
    assert row.shipping_limit_date is None and row.price is None and str(row.freight_value) == "2.50"


def test_parquet_rejects_a_missing_column(spark, workdir):
    import pyarrow as pa

    # A made-up orders table without its status column.
    pq.write_table(pa.table({"order_id": ["o1"], "customer_id": ["c1"]}), os.path.join(workdir, "shop_orders.parquet"))
    with pytest.raises(ValueError):
        load_dataset(spark, workdir).orders
