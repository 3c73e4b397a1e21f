"""Misspelled cities: names one typing error away from a more common one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.geo import with_folded_city


def city_spelling_clusters(accounts: DataFrame) -> DataFrame:
    """For each city name of a state, the most common name among itself and those one error away.

    Names are folded (case, accents and white space don't matter). One error is one letter inserted, deleted or
    replaced; the name itself wins ties, then the smaller one. Accounts without a city are left out.

    No two names are compared. A replaced letter shows in two names that agree once the letter at the same
    place is taken out, an inserted one in a name that turns into the other without it. So each name is
    written once for each of its letters, and only names that share such a remainder meet.
    """
    names = (
        with_folded_city(accounts.select("billing_city", "billing_state", "customer_unique_id").filter("billing_city IS NOT NULL"), "billing_city")
        .groupBy("city", "billing_state")
        .agg(F.countDistinct("customer_unique_id").alias("people"))
        .checkpoint()
    )
    # Sorting by this finds the most people first, then the smaller name.
    rank = F.struct((-F.col("people")).alias("fewer"), "city").alias("rank")
    shorter = names.filter("city != ''").select(
        "city", "billing_state", rank, F.posexplode(F.expr("transform(sequence(1, length(city)), i -> concat(substring(city, 1, i - 1), substring(city, i + 1)))"))
    ).withColumnRenamed("col", "rest")
    # The best name that each remainder leads to, with the letter at the same place replaced, ...
    replaced = shorter.groupBy("billing_state", "pos", "rest").agg(F.min("rank").alias("best"))
    by_replacing = shorter.join(replaced, ["billing_state", "pos", "rest"]).select("city", "billing_state", "best")
    # ... and names that are the remainder of another one, which can lead either way.
    whole = names.select(F.col("city").alias("rest"), "billing_state", rank.alias("rest_rank"))
    one_longer = shorter.join(whole, ["rest", "billing_state"])
    by_deleting = one_longer.select("city", "billing_state", F.col("rest_rank").alias("best"))
    by_inserting = one_longer.select(F.col("rest").alias("city"), "billing_state", F.col("rank").alias("best"))
    best = by_replacing.unionByName(by_deleting).unionByName(by_inserting).groupBy("city", "billing_state").agg(F.min("best").alias("best"))
    more = -F.col("best.fewer") > F.col("people")
    return names.join(best, ["city", "billing_state"], "left").select(
        "city", "billing_state", "people",
        F.when(more, F.col("best.city")).otherwise(F.col("city")).alias("main_city"),
        F.when(more, -F.col("best.fewer")).otherwise(F.col("people")).alias("main_people"),
    )
