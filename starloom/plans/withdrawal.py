"""Loading order files, and withdrawing faulty ones after they were loaded.

Orders are kept in three tables: raw rows by month of delivery, curated rows by order year,
and the fact. Withdrawing a file takes its rows out of the first two, and every order whose
fact row came from it falls back to its latest version from another file, or leaves. Only
the partitions with such rows are rewritten.

The names of withdrawn files are stored first, and later loads pass them over. Every step
can be repeated, so a withdrawal or load that was interrupted is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.scd import current_versions
from starloom.plans.common import FULL_LOAD_TIME, new_lakehouse
from starloom.plans.curated import clean_customers, clean_orders
from starloom.plans.star import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_ORDERS,
    FACT_ORDERS_LATEST_PER_ORDER_SQL,
    FACT_PARTITION,
    fact_rows,
    latest_orders,
    load_customer_dimension,
    load_product_history,
)
from starloom.sources import feeds
from starloom.sources.tables import Lakehouse

RAW_ORDERS, CURATED_ORDERS, WITHDRAWN = "raw_orders", "orders_silver", "withdrawn_order_files"
# Layer, name and partition column of the tables that keep every delivered row.
ROW_TABLES = (("bronze", RAW_ORDERS, "delivered_month"), ("silver", CURATED_ORDERS, "year"))
FILE = "_source_file"


def _append_new_files(lake: Lakehouse, rows: DataFrame, layer: str, table: str, partition: str) -> None:
    """Add the rows of files that the table has none of yet."""
    if lake.exists(layer, table, [partition]):
        rows = rows.join(lake.read(layer, table).select(FILE).distinct(), FILE, "left_anti").select(*rows.columns)
    lake.upsert(rows, layer, table, [FILE], partition, lambda stored, new: stored.unionByName(new), key_partitioned=True)


def _refresh_orders(lake: Lakehouse, orders: DataFrame, order_ids: DataFrame) -> None:
    """Give each of ``order_ids`` the fact row of its latest version in ``orders``, or none."""
    latest = latest_orders(orders.join(order_ids, "order_id", "left_semi").select(*orders.columns))
    rows = fact_rows(latest, lake.read("gold", DIM_CUSTOMERS), current_versions(lake.read("gold", DIM_PRODUCTS)))
    if not lake.exists("gold", FACT_ORDERS, [FACT_PARTITION]):
        lake.write(rows, "gold", FACT_ORDERS, [FACT_PARTITION])
        return
    stored = lake.read("gold", FACT_ORDERS).join(order_ids, "order_id", "left_semi").select("order_id", FACT_PARTITION)
    # The stored rows lead to the partitions that lose one, the new rows to those that gain one.
    changes = rows.withColumn("_stored", F.lit(False)).unionByName(
        stored.withColumn("_stored", F.lit(True)), allowMissingColumns=True
    ).checkpoint()
    lake.upsert(
        changes, "gold", FACT_ORDERS, ["order_id"], FACT_PARTITION,
        lambda fact, changed: fact.join(changed.select("order_id"), "order_id", "left_anti").select(*fact.columns)
        .unionByName(changed.where("not _stored").drop("_stored")),
        key_partitioned=True,
    )


def load_order_files(lake: Lakehouse, delivered: DataFrame) -> None:
    """Take the order files in ``delivered`` (raw rows) that are neither loaded nor withdrawn.

    Both dimensions must be there. A file counts as loaded once its rows are in the curated
    table, which is therefore written last.
    """
    if lake.exists("bronze", WITHDRAWN):
        delivered = delivered.join(lake.read("bronze", WITHDRAWN), FILE, "left_anti").select(*delivered.columns)
    months = delivered.withColumn("delivered_month", F.date_format("_file_time", "yyyy-MM"))
    _append_new_files(lake, months, *ROW_TABLES[0])
    orders = new = clean_orders(delivered)
    if lake.exists("silver", CURATED_ORDERS, ["year"]):
        loaded = lake.read("silver", CURATED_ORDERS)
        new = orders.join(loaded.select(FILE).distinct(), FILE, "left_anti").select(*orders.columns)
        orders = loaded.select(*orders.columns).unionByName(new)
    _refresh_orders(lake, orders, new.select("order_id").distinct())
    _append_new_files(lake, clean_orders(delivered), *ROW_TABLES[1])


def withdraw_order_files(lake: Lakehouse, files: DataFrame) -> DataFrame:
    """Take the rows of ``files`` (names in ``_source_file``) out of all three order tables.

    Returns one row per order whose fact row came from such a file: ``outcome`` is
    'restored' if another file holds the order and 'removed' otherwise, with file, status
    and amount before and after. Both dimensions stay as they are.
    """
    files = files.select(FILE).distinct()
    if lake.exists("bronze", WITHDRAWN):
        files = files.union(lake.read("bronze", WITHDRAWN)).distinct()
    files = lake.write(files, "bronze", WITHDRAWN)

    shown = {FILE: "file", "status": "status", "total_amount": "amount"}
    before = lake.read("gold", FACT_ORDERS).join(files, FILE, "left_semi").select(
        "order_id", *[F.col(c).alias(f"{name}_before") for c, name in shown.items()]
    ).checkpoint()
    orders = lake.read("silver", CURATED_ORDERS)
    _refresh_orders(lake, orders.join(files, FILE, "left_anti").select(*orders.columns), before.select("order_id"))
    for layer, table, partition in ROW_TABLES:
        leaving = lake.read(layer, table).join(files, FILE, "left_semi").select(FILE, partition)
        lake.upsert(
            leaving, layer, table, [FILE], partition,
            lambda stored, _: stored.join(files, FILE, "left_anti").select(*stored.columns), key_partitioned=True,
        )

    after = lake.read("gold", FACT_ORDERS).select(
        "order_id", *[F.col(c).alias(f"{name}_after") for c, name in shown.items()]
    )
    return before.join(after, "order_id", "left").select(
        "order_id", F.when(F.col("file_after").isNull(), "removed").otherwise("restored").alias("outcome"),
        *[f"{name}_{when}" for name in shown.values() for when in ("before", "after")],
    )


def order_files_withdrawn(
    spark: SparkSession, folder: str, files: list[str] | None = None,
    since: str = "2024-06-01 00:00:00", until: str = "2024-07-01 00:00:00",
) -> DataFrame:
    """Load all orders, then withdraw ``files``: by default those delivered from ``since`` to before ``until``."""
    lake = new_lakehouse(spark, "withdrawal")
    load_customer_dimension(lake, clean_customers(feeds.customers(spark, folder)), FULL_LOAD_TIME)
    load_product_history(lake, spark, folder)
    delivered = feeds.orders(spark, folder)
    load_order_files(lake, delivered)
    arrived = F.col("_file_time")
    faulty = (
        (arrived >= F.lit(since).cast("timestamp")) & (arrived < F.lit(until).cast("timestamp"))
        if files is None else F.col(FILE).isin(files)
    )
    return withdraw_order_files(lake, delivered.where(faulty))


# Equivalent SQL for tests (DuckDB dialect) --------------------------------------------------------
_FAULTY = ("SELECT _source_file FROM order_feed WHERE _file_time >= TIMESTAMPTZ '2024-06-01 00:00:00+00' "
           "AND _file_time < TIMESTAMPTZ '2024-07-01 00:00:00+00'")
_WITHOUT_FAULTY = FACT_ORDERS_LATEST_PER_ORDER_SQL.replace(
    "FROM order_feed", f"FROM (SELECT * FROM order_feed WHERE _source_file NOT IN ({_FAULTY}))"
)
ORDER_FILES_WITHDRAWN_SQL = f"""
SELECT b.order_id, CASE WHEN a.order_id IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
       b._source_file AS file_before, a._source_file AS file_after, b.status AS status_before, a.status AS status_after,
       b.total_amount AS amount_before, a.total_amount AS amount_after
FROM ({FACT_ORDERS_LATEST_PER_ORDER_SQL}) b LEFT JOIN ({_WITHOUT_FAULTY}) a USING (order_id)
WHERE b._source_file IN ({_FAULTY})"""
