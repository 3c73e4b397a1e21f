"""Marketplace analytics on Spark.

Reads the nine tables of an online marketplace (orders, items, payments, reviews, customers,
sellers, products, category names and zip-code points) and computes the dataset overview, sales,
category, customer, seller, review and delivery analyses as lazy Spark DataFrames.

Layout:

- ``bazaar.sources``: table schemas, loading, conforming and ingest/dedupe jobs.
- ``bazaar.functions``: shared column expressions (exact rounding, month buckets, text folding).
- ``bazaar.operators``: the analyses, one function per result, DataFrames in and out.
- ``bazaar.plans``: jobs that bind a table location to the analyses and write result tables.
- ``bazaar.streaming``: Structured Streaming versions of the incremental analyses.
"""

__version__ = "0.2.0"

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
