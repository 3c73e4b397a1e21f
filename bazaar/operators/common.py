"""Building blocks shared by several analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reviews_per_order(reviews: DataFrame) -> DataFrame:
    """One row per ``order_id`` that has review rows, summarising them for weighted joins.

    ``review_rows`` counts rows, ``review_ids`` non-NULL review ids, ``score_count`` non-NULL
    scores and ``score_sum`` their sum. Joining item rows to this instead of to the reviews
    gives the same totals as the item x review pairs without producing the pairs.
    """
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count("review_id").alias("review_ids"),
        F.count("review_score").alias("score_count"),
        F.sum("review_score").alias("score_sum"),
    )
