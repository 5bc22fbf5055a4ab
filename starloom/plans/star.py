"""Star schema (gold): customer dimension, product history and order fact.

* ``DimCustomers`` is type 1: one row per customer with a dense surrogate key
  ``DimCustomerKey`` (ascending customer_id order, continuing above the current
  maximum on later loads), ``create_date`` and ``update_date``.
* ``DimProducts`` is type 2: validated product rows, one per (product_id,
  updated_at) version, with ``[__START_AT, __END_AT)`` validity.
* ``FactOrders`` holds curated orders whose customer and product ids are replaced by
  the dimension keys, loaded by null-safe upserts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.catalog import register_orders_for_year
from starloom.operators.asof import asof_join
from starloom.operators.dedup import latest_per_key
from starloom.operators.keys import max_key
from starloom.operators.merge import upsert
from starloom.operators.quality import PRODUCT_RULES, expect_all_or_drop, rule_failure_counts
from starloom.operators.scd import (
    START,
    current_versions,
    scd1_load,
    scd2_history,
    versions_as_of,
)
from starloom.plans.common import (
    DEFAULT_CUTOFF,
    EARLY_LOAD_TIME,
    FULL_LOAD_TIME,
    UNKNOWN_CUSTOMER,
    new_lakehouse,
)
from starloom.plans.curated import (
    CURATED_ORDERS_SQL,
    CURATED_PRODUCTS_SQL,
    clean_customers,
    clean_orders,
    clean_products,
)
from starloom.session import configure
from starloom.sources import feeds
from starloom.sources.tables import Lakehouse

DIM_CUSTOMERS = "DimCustomers"
DIM_PRODUCTS = "DimProducts"
PRODUCT_STAGE = "DimProducts_stage"
FACT_ORDERS = "FactOrders"
CUSTOMER_KEY = "DimCustomerKey"
PRODUCT_KEY = "DimProductKey"
# The attributes whose change moves update_date when only changes should count.
CUSTOMER_ATTRIBUTES = ("email", "phone", "region_id", "signup_date", "domains", "full_name")
# Match keys of the fact upsert: the order and both dimension keys.
FACT_KEYS = ("order_id", CUSTOMER_KEY, PRODUCT_KEY)
FACT_KEYS_LATEST = ("order_id",)
# The fact is stored in one folder per order year.
FACT_PARTITION = "year"


# customer dimension ------------------------------------------------------------------
def latest_customers(cleaned: DataFrame) -> DataFrame:
    """One curated row per customer_id: the most recently delivered one."""
    return latest_per_key(cleaned, ["customer_id"], "_file_time")


def customer_dimension_rows(
    cleaned: DataFrame, existing: DataFrame | None, load_time, changed_only: bool = False
) -> DataFrame:
    """The dimension after one load, given the stored one (or None)."""
    incoming = latest_customers(cleaned)
    if existing is None:
        return scd1_load(
            incoming, None, natural_key="customer_id", key_col=CUSTOMER_KEY,
            max_existing_key=0, load_time=load_time,
        )
    base = existing.agg(max_key(existing, CUSTOMER_KEY)).first()[0]
    rows = scd1_load(
        incoming, existing, natural_key="customer_id", key_col=CUSTOMER_KEY,
        max_existing_key=base, load_time=load_time,
        compare_cols=CUSTOMER_ATTRIBUTES if changed_only else None,
    )
    return upsert(existing, rows, [CUSTOMER_KEY], check_unique=False)


def load_customer_dimension(
    lake: Lakehouse, cleaned: DataFrame, load_time=None, changed_only: bool = False
) -> DataFrame:
    """First or later type-1 load, decided by whether the dimension exists."""
    existing = lake.read("gold", DIM_CUSTOMERS) if lake.exists("gold", DIM_CUSTOMERS) else None
    state = customer_dimension_rows(cleaned, existing, load_time, changed_only)
    return lake.write(state, "gold", DIM_CUSTOMERS)


# product history ---------------------------------------------------------------------
def validated_products(cleaned: DataFrame, rules: dict[str, str] = PRODUCT_RULES) -> DataFrame:
    """Curated product rows that pass every quality rule."""
    return expect_all_or_drop(cleaned, rules)


def product_history(validated: DataFrame) -> DataFrame:
    """Type-2 history of validated product rows; rows without updated_at set aside."""
    sequenced = validated.filter(F.col("updated_at").isNotNull())
    return scd2_history(sequenced, ["product_id"], "updated_at", arrival_col="_file_time")


# fact ---------------------------------------------------------------------------------
def latest_orders(cleaned: DataFrame) -> DataFrame:
    """One curated row per order: the one delivered last; of several, the greatest."""
    return latest_per_key(cleaned, ["order_id"], "_file_time")


def fact_rows(orders: DataFrame, dim_customers: DataFrame, current_products: DataFrame) -> DataFrame:
    """Curated orders with natural keys replaced by dimension keys.

    Both lookups are left joins on a side unique per key, so no order is lost or
    multiplied; 'unknown' and NULL buyers get a NULL key. Spark broadcasts a small
    dimension (its size is checked at run time by adaptive execution) and splits a
    hot buyer's rows otherwise.
    """
    cust = dim_customers.select(
        F.col("customer_id").alias("_dim_customer_id"), F.col(CUSTOMER_KEY)
    )
    prods = current_products.select(F.col("product_id").alias(PRODUCT_KEY))
    o = orders
    joined = o.join(
        cust,
        (o["customer_id"] == cust["_dim_customer_id"]) & (o["customer_id"] != UNKNOWN_CUSTOMER),
        "left",
    ).join(prods, o["product_id"] == prods[PRODUCT_KEY], "left")
    keep = [c for c in orders.columns if c not in ("customer_id", "product_id")]
    return joined.select(*keep, CUSTOMER_KEY, PRODUCT_KEY)


def load_fact(
    lake: Lakehouse, rows: DataFrame, keys: Sequence[str] = FACT_KEYS, unique: bool = False
) -> DataFrame:
    """Create the fact on the first load, upsert (null-safe keys) afterwards.

    Within one load, the latest delivered row per key wins, as if the rows had been
    upserted in arrival order; ``unique`` says that there is only one. The fact is
    partitioned by order year and a load rewrites only the years it touches.
    """
    keys = list(keys)
    latest = rows if unique else latest_per_key(rows, keys, "_file_time")
    if not lake.exists("gold", FACT_ORDERS, [FACT_PARTITION]):
        return upsert_fact(lake, latest, keys)
    with lake.set_aside(latest, "gold", FACT_ORDERS) as stored:
        return upsert_fact(lake, stored, keys)


def upsert_fact(lake: Lakehouse, latest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rows, one for each of ``keys``, into the fact; returns the fact."""
    fact = lake.upsert(
        latest, "gold", FACT_ORDERS, keys, FACT_PARTITION,
        lambda current, src: upsert(current, src, keys, check_unique=False),
    )
    return fact.select(*latest.columns, *[c for c in fact.columns if c not in latest.columns])


# frames of the whole star, computed without storing -----------------------------------
@dataclass
class Star:
    orders: DataFrame
    customers: DataFrame
    history: DataFrame
    current_products: DataFrame
    fact: DataFrame


def star_frames(
    spark: SparkSession, folder: str, load_time=FULL_LOAD_TIME, fact_keys=FACT_KEYS_LATEST
) -> Star:
    """The star schema over a feed folder as DataFrames (one full load)."""
    configure(spark)
    orders = clean_orders(feeds.orders(spark, folder))
    customers = customer_dimension_rows(clean_customers(feeds.customers(spark, folder)), None, load_time)
    history = product_history(validated_products(clean_products(feeds.products(spark, folder))))
    current = current_versions(history)
    if tuple(fact_keys) == FACT_KEYS_LATEST:
        fact = fact_rows(latest_orders(orders), customers, current)
    else:
        fact = latest_per_key(fact_rows(orders, customers, current), list(fact_keys), "_file_time")
    return Star(orders, customers, history, current, fact)


# jobs over a feed folder --------------------------------------------------------------
def dim_customers_first_load(spark: SparkSession, folder: str, load_time=FULL_LOAD_TIME) -> DataFrame:
    """Build, write and register the customer dimension on a first load."""
    lake = new_lakehouse(spark, "star")
    cleaned = clean_customers(feeds.customers(spark, folder))
    return load_customer_dimension(lake, cleaned, load_time)


def _two_loads(spark, folder, cutoff, early_time, full_time, changed_only) -> DataFrame:
    lake = new_lakehouse(spark, "star")
    cleaned = clean_customers(feeds.customers(spark, folder))
    early = cleaned.filter(F.col("_file_time") < F.lit(cutoff).cast("timestamp"))
    load_customer_dimension(lake, early, early_time, changed_only)
    return load_customer_dimension(lake, cleaned, full_time, changed_only)


def dim_customers_incremental_load(
    spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF,
    early_time=EARLY_LOAD_TIME, full_time=FULL_LOAD_TIME,
) -> DataFrame:
    """Load customers delivered before the cutoff, then all: the dimension after both."""
    return _two_loads(spark, folder, cutoff, early_time, full_time, changed_only=False)


def dim_customers_incremental_changed_only(
    spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF,
    early_time=EARLY_LOAD_TIME, full_time=FULL_LOAD_TIME,
) -> DataFrame:
    """As the incremental load, but update_date moves only for changed customers."""
    return _two_loads(spark, folder, cutoff, early_time, full_time, changed_only=True)


def dim_customers_max_key(spark: SparkSession, folder: str) -> DataFrame:
    """Highest surrogate key in the dimension after a first load (0 when empty)."""
    dim = dim_customers_first_load(spark, folder)
    return dim.agg(max_key(dim, CUSTOMER_KEY).alias("max_surrogate_key"))


def load_product_history(lake: Lakehouse, spark: SparkSession, folder: str) -> DataFrame:
    """Write the validated products of a feed folder to the stage table, then their history."""
    cleaned = clean_products(feeds.products(spark, folder))
    stage = lake.write(validated_products(cleaned), "gold", PRODUCT_STAGE)
    return lake.write(product_history(stage), "gold", DIM_PRODUCTS)


def dim_products_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Validate products through the stage table, then write the type-2 history."""
    lake = new_lakehouse(spark, "star")
    return load_product_history(lake, spark, folder)


def product_rule_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Curated product rows each quality rule rejects, and rows dropped in all."""
    configure(spark)
    return rule_failure_counts(clean_products(feeds.products(spark, folder)), PRODUCT_RULES)


def dim_products_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every product."""
    configure(spark)
    cleaned = clean_products(feeds.products(spark, folder))
    return current_versions(product_history(validated_products(cleaned)))


def dim_products_as_of_time(spark: SparkSession, folder: str, instant=DEFAULT_CUTOFF) -> DataFrame:
    """Every product as it was at ``instant``."""
    configure(spark)
    cleaned = clean_products(feeds.products(spark, folder))
    return versions_as_of(product_history(validated_products(cleaned)), instant)


def fact_job(spark: SparkSession, folder: str, keys) -> tuple[Lakehouse, DataFrame]:
    """Load both dimensions and the fact of a feed folder; returns their store and the fact."""
    lake = new_lakehouse(spark, "star")
    configure(spark)
    customers = load_customer_dimension(
        lake, clean_customers(feeds.customers(spark, folder)), FULL_LOAD_TIME
    )
    history = load_product_history(lake, spark, folder)
    orders, unique = clean_orders(feeds.orders(spark, folder)), tuple(keys) == FACT_KEYS_LATEST
    rows = fact_rows(latest_orders(orders) if unique else orders, customers, current_versions(history))
    return lake, load_fact(lake, rows, keys, unique)


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact, upserted on (order_id, DimCustomerKey, DimProductKey)."""
    return fact_job(spark, folder, FACT_KEYS)[1]


def fact_orders_latest_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact with exactly one row, the latest version, per order."""
    return fact_job(spark, folder, FACT_KEYS_LATEST)[1]


def orders_for_year_function(spark: SparkSession, folder: str, year: float = 2024.0) -> DataFrame:
    """One year's fact orders through the SQL table function ``tablefunc``."""
    lake, _ = fact_job(spark, folder, FACT_KEYS)
    register_orders_for_year(spark, lake.name("gold", FACT_ORDERS))
    return spark.sql(f"SELECT order_id, year FROM tablefunc({float(year)!r})")


def product_price_as_of_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each order row's product price as it stood when the order was placed."""
    configure(spark)
    orders = clean_orders(feeds.orders(spark, folder)).filter(
        F.col("product_id").isNotNull() & F.col("order_date").isNotNull()
    ).select("order_id", "product_id", "order_date", "_file_time")
    history = product_history(validated_products(clean_products(feeds.products(spark, folder))))
    priced = asof_join(
        orders, history, "product_id", "order_date", START, ["price", START], prefix="v_"
    )
    return priced.select(
        "order_id", "product_id", "order_date", "_file_time",
        F.col("v_price").alias("price_at_order"),
        F.col(f"v_{START}").alias("version_start"),
    )




# Equivalent SQL for tests (DuckDB dialect) --------------------------------------------------------
def latest_sql(source: str, keys: str, order: list[str]) -> str:
    """Latest row per key with the same deterministic tie-break as the jobs."""
    by = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {keys} ORDER BY {by}) AS _rn FROM ({source})) WHERE _rn = 1"
    )


def _star_sql():
    from starloom.plans.curated import (
        CURATED_CUSTOMERS_SQL,
        CURATED_ORDERS_SQL,
        CURATED_PRODUCTS_SQL,
    )

    customer_rest = ["_file_time", "email", "phone", "region_id", "signup_date",
                     "_source_file", "domains", "full_name"]
    latest = latest_sql(CURATED_CUSTOMERS_SQL, "customer_id", customer_rest)
    dim = (
        f"SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS DimCustomerKey, "
        f"customer_id, email, phone, region_id, signup_date, _source_file, _file_time, domains, "
        f"full_name, TIMESTAMP '{FULL_LOAD_TIME}' AS create_date, "
        f"TIMESTAMP '{FULL_LOAD_TIME}' AS update_date FROM ({latest})"
    )
    early_src = f"SELECT * FROM ({CURATED_CUSTOMERS_SQL}) WHERE _file_time < TIMESTAMPTZ '{DEFAULT_CUTOFF}+00'"
    early = latest_sql(early_src, "customer_id", customer_rest)
    attrs = ["email", "phone", "region_id", "signup_date", "domains", "full_name"]
    changed = " OR ".join(f"l1.{a} IS DISTINCT FROM l2.{a}" for a in attrs)

    def incremental(changed_only: bool) -> str:
        upd = (
            f"CASE WHEN l1.customer_id IS NULL OR {changed} THEN TIMESTAMP '{FULL_LOAD_TIME}' "
            f"ELSE TIMESTAMP '{EARLY_LOAD_TIME}' END"
            if changed_only else f"TIMESTAMP '{FULL_LOAD_TIME}'"
        )
        return f"""
WITH l1 AS ({early}), l2 AS ({latest}),
k1 AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS k FROM l1),
kn AS (SELECT customer_id, (SELECT count(*) FROM l1) + row_number() OVER (ORDER BY customer_id) AS k
       FROM l2 WHERE customer_id NOT IN (SELECT customer_id FROM l1))
SELECT CAST(coalesce(k1.k, kn.k) AS BIGINT) AS DimCustomerKey, l2.customer_id, l2.email, l2.phone,
       l2.region_id, l2.signup_date, l2._source_file, l2._file_time, l2.domains, l2.full_name,
       CASE WHEN k1.k IS NOT NULL THEN TIMESTAMP '{EARLY_LOAD_TIME}' ELSE TIMESTAMP '{FULL_LOAD_TIME}' END AS create_date,
       {upd} AS update_date
FROM l2 LEFT JOIN k1 ON l2.customer_id = k1.customer_id LEFT JOIN kn ON l2.customer_id = kn.customer_id
LEFT JOIN l1 ON l2.customer_id = l1.customer_id"""

    validated = (
        f"SELECT * FROM ({CURATED_PRODUCTS_SQL}) "
        "WHERE product_id IS NOT NULL AND product_name IS NOT NULL"
    )
    versions = latest_sql(
        f"SELECT * FROM ({validated}) WHERE updated_at IS NOT NULL",
        "product_id, updated_at",
        ["_file_time", "product_name", "brand", "category", "price", "_source_file", "discounted_price"],
    )
    history = (
        f"SELECT *, updated_at AS __START_AT, lead(updated_at) OVER "
        f"(PARTITION BY product_id ORDER BY updated_at) AS __END_AT FROM ({versions})"
    )
    current = f"SELECT * FROM ({history}) WHERE __END_AT IS NULL"
    as_of = (
        f"SELECT * FROM ({history}) WHERE __START_AT <= TIMESTAMPTZ '{DEFAULT_CUTOFF}+00' "
        f"AND (__END_AT IS NULL OR __END_AT > TIMESTAMPTZ '{DEFAULT_CUTOFF}+00')"
    )

    silver_rest = ["_file_time", "customer_id", "product_id", "order_date", "total_amount", "quantity",
                   "status", "channel", "ship_postcode", "payment_ref", "_source_file", "year"]
    latest_orders_sql = latest_sql(CURATED_ORDERS_SQL, "order_id", silver_rest)

    def fact_rows_sql(dim_sql: str, orders_sql: str) -> str:
        return f"""
SELECT o.order_id, o.order_date, o.total_amount, o.quantity, o.status, o.channel, o.ship_postcode,
       o.payment_ref, o._source_file, o._file_time, o.year, d.DimCustomerKey,
       c.product_id AS DimProductKey
FROM ({orders_sql}) o
LEFT JOIN ({dim_sql}) d ON o.customer_id = d.customer_id AND o.customer_id <> '{UNKNOWN_CUSTOMER}'
LEFT JOIN ({current}) c ON o.product_id = c.product_id"""

    def fact(dim_sql: str, keys: str) -> str:
        rows = fact_rows_sql(dim_sql, CURATED_ORDERS_SQL)
        order = ["_file_time", "order_date", "total_amount", "quantity", "status", "channel",
                 "ship_postcode", "payment_ref", "_source_file", "year"]
        order += [k for k in ("DimCustomerKey", "DimProductKey") if k not in keys]
        return latest_sql(rows, keys, order)

    return {
        "latest_customers": latest,
        "dim_first": dim,
        "dim_incremental": incremental(False),
        "dim_changed_only": incremental(True),
        "validated_products": validated,
        "history": history,
        "current": current,
        "as_of": as_of,
        "fact": fact(dim, "order_id, DimCustomerKey, DimProductKey"),
        "latest_orders": latest_orders_sql,
        "fact_latest": fact_rows_sql(dim, latest_orders_sql),
        "fact_latest_incremental": fact_rows_sql(incremental(False), latest_orders_sql),
    }


_STAR_SQL = _star_sql()
LATEST_CUSTOMER_PER_ID_SQL = _STAR_SQL["latest_customers"]
DIM_CUSTOMERS_FIRST_LOAD_SQL = _STAR_SQL["dim_first"]
DIM_CUSTOMERS_INCREMENTAL_LOAD_SQL = _STAR_SQL["dim_incremental"]
DIM_CUSTOMERS_INCREMENTAL_CHANGED_ONLY_SQL = _STAR_SQL["dim_changed_only"]
DIM_CUSTOMERS_MAX_KEY_SQL = (
    "SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS max_surrogate_key FROM customer_feed"
)
VALIDATED_PRODUCTS_SQL = _STAR_SQL["validated_products"]
DIM_PRODUCTS_SCD2_SQL = _STAR_SQL["history"]
DIM_PRODUCTS_CURRENT_SQL = _STAR_SQL["current"]
DIM_PRODUCTS_AS_OF_TIME_SQL = _STAR_SQL["as_of"]
FACT_ORDERS_SQL = _STAR_SQL["fact"]
FACT_ORDERS_LATEST_PER_ORDER_SQL = _STAR_SQL["fact_latest"]
FACT_ORDERS_LATEST_INCREMENTAL_SQL = _STAR_SQL["fact_latest_incremental"]
ORDERS_FOR_YEAR_FUNCTION_SQL = (
    f"SELECT order_id, CAST(year AS DOUBLE) AS year FROM ({FACT_ORDERS_SQL}) WHERE year = 2024"
)
_ORDERS_SQL = CURATED_ORDERS_SQL
_PRODUCTS_SQL = CURATED_PRODUCTS_SQL
PRODUCT_PRICE_AS_OF_ORDER_SQL = f"""
SELECT o.order_id, o.product_id, o.order_date, o._file_time, h.price AS price_at_order,
       h.__START_AT AS version_start
FROM (SELECT * FROM ({_ORDERS_SQL}) WHERE product_id IS NOT NULL AND order_date IS NOT NULL) o
LEFT JOIN ({DIM_PRODUCTS_SCD2_SQL}) h
  ON o.product_id = h.product_id AND h.__START_AT <= o.order_date
 AND (h.__END_AT IS NULL OR h.__END_AT > o.order_date)"""
PRODUCT_RULE_FAILURE_COUNTS_SQL = f"""
SELECT rule, predicate, CAST(failed AS BIGINT) AS failed_rows, CAST(dropped AS BIGINT) AS dropped_rows
FROM (SELECT 'rule1' AS rule, 'product_id IS NOT NULL' AS predicate,
             count(*) FILTER (WHERE product_id IS NULL) AS failed,
             count(*) FILTER (WHERE product_id IS NULL OR product_name IS NULL) AS dropped
      FROM ({_PRODUCTS_SQL})
      UNION ALL
      SELECT 'rule2', 'product_name IS NOT NULL',
             count(*) FILTER (WHERE product_name IS NULL),
             count(*) FILTER (WHERE product_id IS NULL OR product_name IS NULL)
      FROM ({_PRODUCTS_SQL}))"""
CURRENT_ORDERS_SQL = _STAR_SQL["latest_orders"]
