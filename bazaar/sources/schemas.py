"""Declared schemas of the nine marketplace tables and of the shop's accounts.

Every table is read by column name and cast to these types once, so analyses never re-cast.
Money is an exact ``DECIMAL(12,2)``; timestamps carry no time zone (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
MONEY_IN = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ),
    "order_items": _schema(
        ("order_id", _S),
        ("order_item_id", _I),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _TS),
        ("price", MONEY_IN),
        ("freight_value", MONEY_IN),
    ),
    "order_payments": _schema(
        ("order_id", _S),
        ("payment_sequential", _I),
        ("payment_type", _S),
        ("payment_installments", _I),
        ("payment_value", MONEY_IN),
    ),
    "order_reviews": _schema(
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _I),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _TS),
        ("review_answer_timestamp", _TS),
    ),
    "shop_customers": _schema(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _S),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "shop_sellers": _schema(
        ("seller_id", _S),
        ("seller_zip_code_prefix", _S),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    "shop_products": _schema(
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_length", _I),
        ("product_description_length", _I),
        ("product_photos_qty", _I),
        ("product_weight_g", _I),
        ("product_length_cm", _I),
        ("product_height_cm", _I),
        ("product_width_cm", _I),
    ),
    "category_names": _schema(
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
    "geo_zip_points": _schema(
        ("geolocation_zip_code_prefix", _S),
        ("geolocation_lat", _D),
        ("geolocation_lng", _D),
        ("geolocation_city", _S),
        ("geolocation_state", _S),
    ),
    "shop_accounts": _schema(
        ("customer_unique_id", _S),
        ("signed_up_at", _TS),
        ("signup_channel", _S),
        ("newsletter", T.BooleanType()),
        ("billing_city", _S),
        ("billing_state", _S),
        ("erasure_requested_at", _TS),
    ),
}

# The column whose null makes a row unusable: it is the row's identity or its join key.
IDENTIFYING_COLUMN: dict[str, str] = {
    "shop_orders": "order_id",
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "order_id",
    "shop_customers": "customer_id",
    "shop_sellers": "seller_id",
    "shop_products": "product_id",
    "category_names": "product_category_name",
    "geo_zip_points": "geolocation_zip_code_prefix",
}

# The nine tables that marketplaces exchange; accounts stay with the shop.
TABLE_NAMES: tuple[str, ...] = tuple(name for name in SCHEMAS if name != "shop_accounts")
