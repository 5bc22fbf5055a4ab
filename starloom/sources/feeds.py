"""Raw retail feeds as delivered to the lake.

A feed folder holds one Parquet table per dataset, ``<folder>/<feed>.parquet``.
Every row carries its landing path (``_source_file``), the file's arrival time
(``_file_time``) and the JSON of values that did not fit (``_rescued_data``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Dataset name -> feed table name, in load order.
FEEDS = {
    "orders": "order_feed",
    "customers": "customer_feed",
    "products": "product_feed",
    "regions": "region_feed",
}

# The natural key of each dataset: the first column of its feed.
FIRST_KEYS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
    "regions": "region_id",
}


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Batch scan of one feed table (columns are pruned by the callers' selects)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{feed}.parquet")


def orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows: one per delivered order version."""
    return read_feed(spark, folder, FEEDS["orders"])


def customers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer rows: one per delivered customer version."""
    return read_feed(spark, folder, FEEDS["customers"])


def products(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product rows: one per delivered product version."""
    return read_feed(spark, folder, FEEDS["products"])


def regions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw region rows."""
    return read_feed(spark, folder, FEEDS["regions"])
