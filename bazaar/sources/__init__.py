"""Table schemas, loading and conforming."""

from bazaar.sources.dataset import LOGICAL_TABLES, MarketplaceTables, conform, load_dataset
from bazaar.sources.schemas import IDENTIFYING_COLUMN, SCHEMAS, TABLE_NAMES

__all__ = [
    "IDENTIFYING_COLUMN",
    "LOGICAL_TABLES",
    "SCHEMAS",
    "TABLE_NAMES",
    "MarketplaceTables",
    "conform",
    "load_dataset",
]
