"""A small hand-made marketplace where every result can be worked out by hand.

All rows are made up for the tests. ``o1`` arrives on the promised day but after midnight, ``o2``
exactly on time, ``o3`` never; ``o5`` has no items; there is no order in March. ``o1`` holds one
product twice and spans two sellers; ``u1`` owns two customer ids in two cities; ``alfa`` is a
city in two states; ``p3`` is untranslated and ``p4`` has no category.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from bazaar.sources.schemas import SCHEMAS


def ts(text: str | None):
    return dt.datetime.fromisoformat(text) if text else None


def money(text: str | None):
    return Decimal(text) if text is not None else None


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Rows given by column name; undeclared columns are NULL."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def golden(spark: SparkSession) -> dict[str, DataFrame]:
    orders = [
        ("o1", "c1", "delivered", "2020-01-31 23:59:59", "2020-02-10 09:00:00", "2020-02-10 00:00:00"),
        ("o2", "c2", "delivered", "2020-02-01 00:00:00", "2020-02-12 00:00:00", "2020-02-12 00:00:00"),
        ("o3", "c3", "shipped", "2020-02-15 12:00:00", None, "2020-03-01 00:00:00"),
        ("o4", "c4", "delivered", "2020-04-05 08:00:00", "2020-04-09 10:00:00", "2020-04-20 00:00:00"),
        ("o5", "c5", "canceled", "2020-04-06 08:00:00", None, "2020-04-21 00:00:00"),
    ]
    items = [
        ("o1", 1, "p1", "s1", "10.00", "1.00"),
        ("o1", 2, "p1", "s1", "10.00", "1.00"),
        ("o1", 3, "p2", "s2", "20.01", "2.00"),
        ("o2", 1, "p1", "s1", "10.00", "1.50"),
        ("o3", 1, "p3", "s2", "40.00", "4.00"),
        ("o4", 1, "p4", "s3", "5.01", "0.50"),
    ]
    payments = [
        ("o1", 1, "credit_card", 1, "14.01"),
        ("o1", 2, "credit_card", 3, "30.00"),
        ("o2", 1, "voucher", 1, "11.50"),
        ("o3", 1, "credit_card", 3, "44.00"),
        ("o4", 1, "voucher", 1, "5.51"),
    ]
    reviews = [
        ("r1", "o1", 1, "2020-02-11 23:00:00", "2020-02-12 01:00:00"),
        ("r2", "o1", 4, "2020-02-13 00:00:00", "2020-02-13 23:00:00"),
        ("r3", "o2", 1, "2020-02-14 00:00:00", "2020-02-17 12:00:00"),
        ("r4", "o3", 1, "2020-03-02 00:00:00", None),
        ("r5", "o5", 5, "2020-04-22 00:00:00", "2020-04-23 00:00:00"),
    ]
    customers = [
        ("c1", "u1", "alfa", "SP"), ("c2", "u1", "beta", "RJ"), ("c3", "u2", "alfa", "SP"),
        ("c4", "u3", "alfa", "MG"), ("c5", "u4", "beta", "RJ"), ("c6", "u5", "gama", "BA"),
    ]
    sellers = [("s1", "alfa", "SP"), ("s2", "beta", "RJ"), ("s3", "alfa", "SP"), ("s4", "gama", "BA")]
    products = [("p1", "casa"), ("p2", "livros"), ("p3", "raro"), ("p4", None), ("p5", "casa")]
    names = [("casa", "home"), ("livros", "books")]
    return {
        "orders": frame(spark, "shop_orders", [
            dict(order_id=a, customer_id=b, order_status=c, order_purchase_timestamp=ts(d),
                 order_delivered_customer_date=ts(e), order_estimated_delivery_date=ts(f))
            for a, b, c, d, e, f in orders]),
        "items": frame(spark, "order_items", [
            dict(order_id=a, order_item_id=b, product_id=c, seller_id=d, price=money(e), freight_value=money(f))
            for a, b, c, d, e, f in items]),
        "payments": frame(spark, "order_payments", [
            dict(order_id=a, payment_sequential=b, payment_type=c, payment_installments=d, payment_value=money(e))
            for a, b, c, d, e in payments]),
        "reviews": frame(spark, "order_reviews", [
            dict(review_id=a, order_id=b, review_score=c, review_creation_date=ts(d), review_answer_timestamp=ts(e))
            for a, b, c, d, e in reviews]),
        "customers": frame(spark, "shop_customers", [
            dict(customer_id=a, customer_unique_id=b, customer_city=c, customer_state=d) for a, b, c, d in customers]),
        "sellers": frame(spark, "shop_sellers", [
            dict(seller_id=a, seller_city=b, seller_state=c) for a, b, c in sellers]),
        "products": frame(spark, "shop_products", [
            dict(product_id=a, product_category_name=b) for a, b in products]),
        "categories": frame(spark, "category_names", [
            dict(product_category_name=a, product_category_name_english=b) for a, b in names]),
        "geolocation": frame(spark, "geo_zip_points", [
            dict(geolocation_zip_code_prefix=z, geolocation_lat=-10.0, geolocation_lng=-50.0)
            for z in ("01000", "01000", "02000")]),
    }
