"""What a load of the order fact rewrites: an audit of its year partitions.

The fact is stored by order year, and a load should leave the years alone that it has no
orders for. The audit compares the stored files before and after a load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.scd import current_versions
from starloom.plans.common import DEFAULT_CUTOFF, FULL_LOAD_TIME, new_lakehouse
from starloom.plans.curated import CURATED_ORDERS_SQL, clean_customers, clean_orders
from starloom.plans.star import (
    FACT_KEYS_LATEST,
    FACT_ORDERS,
    FACT_PARTITION,
    fact_rows,
    latest_orders,
    latest_sql,
    load_customer_dimension,
    load_fact,
    load_product_history,
    upsert_fact,
)
from starloom.sources import feeds
from starloom.sources.tables import Lakehouse


def stored_files(table: DataFrame, partition_col: str) -> DataFrame:
    """The files that hold a table's rows, with their partition."""
    return table.select(
        partition_col, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("modified")
    ).distinct()


def audited_load(lake: Lakehouse, rows: DataFrame, since) -> DataFrame:
    """Load ``rows`` (one per order) into the stored fact and report on every year.

    Per year: orders before and after the load, orders whose row was delivered at
    ``since`` or later, orders that left for another year, and whether any of the year's
    stored files was added, replaced or removed.
    """
    year = FACT_PARTITION
    fact = lake.read("gold", FACT_ORDERS)
    # What the load overwrites has to be looked at before, and kept.
    before = fact.groupBy(year).agg(F.count(F.lit(1)).alias("orders_before")).checkpoint()
    old_files = stored_files(fact, year).withColumn("side", F.lit(1)).checkpoint()
    with lake.set_aside(rows, "gold", FACT_ORDERS) as stored:
        new_year = stored.select("order_id", F.col(year).alias("_new_year"))
        moved = fact.select("order_id", year).join(new_year, "order_id").where(~F.col(year).eqNullSafe(F.col("_new_year")))
        left = moved.groupBy(year).agg(F.count(F.lit(1)).alias("left_orders")).checkpoint()
        upsert_fact(lake, stored, FACT_KEYS_LATEST)

    fact = lake.read("gold", FACT_ORDERS)
    after = fact.groupBy(year).agg(
        F.count(F.lit(1)).alias("orders_after"),
        F.count_if(F.col("_file_time") >= F.lit(since).cast("timestamp")).alias("written_orders"),
    )
    files = old_files.unionByName(stored_files(fact, year).withColumn("side", F.lit(2)))
    changed = files.groupBy(year, "file", "modified").agg(F.sum("side").alias("sides")).where("sides < 3")
    rewritten = changed.select(year, F.lit(True).alias("rewritten")).distinct()
    parts = [before, after, left, rewritten]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    counts = ("orders_before", "orders_after", "written_orders", "left_orders")
    return together.groupBy(year).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
        F.coalesce(F.max("rewritten"), F.lit(False)).alias("rewritten"),
    )


def fact_orders_partition_rewrite(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Load the orders delivered before ``cutoff``, then the rest under audit."""
    lake = new_lakehouse(spark, "audit")
    customers = load_customer_dimension(lake, clean_customers(feeds.customers(spark, folder)), FULL_LOAD_TIME)
    products = current_versions(load_product_history(lake, spark, folder))
    orders = clean_orders(feeds.orders(spark, folder))
    early = F.col("_file_time") < F.lit(cutoff).cast("timestamp")
    load_fact(lake, fact_rows(latest_orders(orders.where(early)), customers, products), FACT_KEYS_LATEST, unique=True)
    return audited_load(lake, fact_rows(latest_orders(orders.where(~early)), customers, products), cutoff)


# Equivalent SQL for tests (DuckDB dialect) --------------------------------------------------------
_SILVER_ORDER = ["_file_time", "customer_id", "product_id", "order_date", "total_amount", "quantity", "status",
                 "channel", "ship_postcode", "payment_ref", "_source_file", "year"]
_EARLY = f"_file_time < TIMESTAMPTZ '{DEFAULT_CUTOFF}+00'"
_LATEST_EARLY = latest_sql(f"SELECT * FROM ({CURATED_ORDERS_SQL}) WHERE {_EARLY}", "order_id", _SILVER_ORDER)
FACT_ORDERS_PARTITION_REWRITE_SQL = f"""
WITH b AS ({_LATEST_EARLY}), a AS ({latest_sql(CURATED_ORDERS_SQL, "order_id", _SILVER_ORDER)}),
e AS (SELECT year, 1 AS b, 0 AS a, 0 AS w, 0 AS l FROM b
      UNION ALL SELECT year, 0, 1, CASE WHEN {_EARLY} THEN 0 ELSE 1 END, 0 FROM a
      UNION ALL SELECT b.year, 0, 0, 0, 1 FROM b JOIN a USING (order_id) WHERE a.year IS DISTINCT FROM b.year)
SELECT year, CAST(sum(b) AS BIGINT) AS orders_before, CAST(sum(a) AS BIGINT) AS orders_after,
       CAST(sum(w) AS BIGINT) AS written_orders, CAST(sum(l) AS BIGINT) AS left_orders,
       sum(w) + sum(l) > 0 AS rewritten
FROM e GROUP BY year"""
