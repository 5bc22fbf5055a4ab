"""Accounts for every delivered row on its way into the star schema.

Each row of a landing file is rejected, a repeated copy, kept in the star table or
superseded by another row of its key. What the star holds is read from its stored tables,
so a load that lost a row or stored one twice leaves a file whose counts do not add up.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dedup import collapse_copies
from starloom.plans.curated import (
    CURATED_CUSTOMERS_SQL,
    CURATED_ORDERS_SQL,
    CURATED_PRODUCTS_SQL,
    clean_customers,
    clean_orders,
    clean_products,
)
from starloom.plans.star import (
    DIM_CUSTOMERS,
    DIM_CUSTOMERS_FIRST_LOAD_SQL,
    DIM_PRODUCTS,
    DIM_PRODUCTS_SCD2_SQL,
    FACT_KEYS_LATEST,
    FACT_ORDERS,
    FACT_ORDERS_LATEST_PER_ORDER_SQL,
    fact_job,
)
from starloom.sources import feeds

DISCREPANCIES = "LoadDiscrepancies"
OUTCOMES = ("rejected_rows", "repeated_rows", "superseded_rows", "kept_rows")


def account_for(curated: DataFrame, star: DataFrame, keys: Sequence[str], accepted: Column | None = None) -> DataFrame:
    """What became of the rows of every ``_source_file`` of ``curated``.

    ``star`` is the stored table with one row for each of ``keys``; rows that are not
    ``accepted`` are not meant to reach it. A row counts as superseded if the star holds its
    key from another row. A lost key therefore counts nowhere, and one stored twice counts
    twice.
    """
    file, accepted = "_source_file", F.lit(True) if accepted is None else accepted
    held = star.groupBy(*keys).agg(F.max(F.struct("_file_time", file))[file].alias("_held_file"))
    rows = collapse_copies(curated).withColumn("_accepted", accepted).join(held, list(keys), "left")
    delivered = rows.groupBy(file).agg(
        F.sum("_copies").alias("delivered_rows"),
        F.sum(F.when(~F.col("_accepted"), F.col("_copies"))).alias("rejected_rows"),
        F.sum(F.when(F.col("_accepted"), F.col("_copies") - 1)).alias("repeated_rows"),
        F.count_if(F.col("_accepted") & F.col("_held_file").isNotNull()).alias("superseded_rows"),
    )
    winners = held.groupBy(F.col("_held_file").alias(file)).agg((-F.count(F.lit(1))).alias("superseded_rows"))
    kept = star.groupBy(file).agg(F.count(F.lit(1)).alias("kept_rows"))
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [delivered, winners, kept])
    return parts.groupBy(F.col(file).alias("source_file")).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("delivered_rows", *OUTCOMES)]
    )


def out_of_balance(report: DataFrame) -> DataFrame:
    """The files of a report whose counts do not add up."""
    total = reduce(lambda a, b: a + b, [F.col(c) for c in OUTCOMES])
    return report.where((total != F.col("delivered_rows")) | (F.col("superseded_rows") < 0))


def star_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema and account for every row of every landing file.

    Files whose counts do not add up are also stored in the table ``LoadDiscrepancies``.
    """
    lake, _ = fact_job(spark, folder, FACT_KEYS_LATEST)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ("product_id", "product_name", "updated_at")])
    reports = {
        "orders": account_for(clean_orders(feeds.orders(spark, folder)), lake.read("gold", FACT_ORDERS), ["order_id"]),
        "customers": account_for(
            clean_customers(feeds.customers(spark, folder)), lake.read("gold", DIM_CUSTOMERS), ["customer_id"]),
        "products": account_for(
            clean_products(feeds.products(spark, folder)), lake.read("gold", DIM_PRODUCTS), ["product_id", "updated_at"], complete),
    }
    named = [report.select(F.lit(name).alias("dataset"), "*") for name, report in reports.items()]
    report = lake.write(reduce(DataFrame.unionByName, named), "gold", "LoadReport")
    lake.write(out_of_balance(report), "gold", DISCREPANCIES)
    return report


# Equivalent SQL for tests (DuckDB dialect) --------------------------------------------------------
def _account_sql(dataset: str, curated: str, star: str, rejected: str = "false") -> str:
    return f"""
SELECT '{dataset}' AS dataset, d._source_file AS source_file, CAST(d.n AS BIGINT) AS delivered_rows,
       CAST(d.rejected AS BIGINT) AS rejected_rows, CAST(d.n - d.rejected - u.n AS BIGINT) AS repeated_rows,
       CAST(u.n - coalesce(k.n, 0) AS BIGINT) AS superseded_rows, CAST(coalesce(k.n, 0) AS BIGINT) AS kept_rows
FROM (SELECT _source_file, count(*) AS n, count(*) FILTER (WHERE {rejected}) AS rejected FROM ({curated}) GROUP BY 1) d
JOIN (SELECT _source_file, count(*) FILTER (WHERE NOT ({rejected})) AS n FROM (SELECT DISTINCT * FROM ({curated})) GROUP BY 1) u
  USING (_source_file)
LEFT JOIN (SELECT _source_file, count(*) AS n FROM ({star}) GROUP BY 1) k USING (_source_file)"""


STAR_LOAD_RECONCILIATION_SQL = " UNION ALL ".join([
    _account_sql("orders", CURATED_ORDERS_SQL, FACT_ORDERS_LATEST_PER_ORDER_SQL),
    _account_sql("customers", CURATED_CUSTOMERS_SQL, DIM_CUSTOMERS_FIRST_LOAD_SQL),
    _account_sql("products", CURATED_PRODUCTS_SQL, DIM_PRODUCTS_SCD2_SQL,
                 "product_id IS NULL OR product_name IS NULL OR updated_at IS NULL"),
])
