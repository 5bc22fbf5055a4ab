"""Curated (silver) layer: clean each raw table and publish it by name.

The cleaning steps are plain projections, so they fuse into the scan's code-generated
stage and column pruning reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.catalog import register_discount_func, register_upper_func
from starloom.functions.columns import email_domain, full_name, order_timestamp, year_of
from starloom.plans.common import new_lakehouse
from starloom.session import configure
from starloom.sources import feeds
from starloom.sources.tables import Lakehouse

RESCUE = "_rescued_data"
# The three main mail providers of the shop's customers.
MAIN_PROVIDERS = ("mailhub.example", "postbox.example", "inboxly.example")


# transforms -------------------------------------------------------------------------
def clean_customers(raw: DataFrame) -> DataFrame:
    """Drop the rescue column, add ``domains`` and ``full_name``, drop name parts."""
    return (
        raw.drop(RESCUE)
        .withColumns(
            {
                "domains": email_domain("email"),
                "full_name": full_name("first_name", "last_name"),
            }
        )
        .drop("first_name", "last_name")
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Drop the rescue column, parse ``order_date`` to a timestamp, add ``year``."""
    return (
        raw.drop(RESCUE)
        .withColumn("order_date", order_timestamp("order_date"))
        .withColumn("year", year_of("order_date"))
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Drop the rescue column and add ``discounted_price`` via ``discount_func``."""
    register_discount_func(raw.sparkSession)
    return raw.drop(RESCUE).withColumn("discounted_price", F.expr("discount_func(price)"))


def clean_regions(raw: DataFrame) -> DataFrame:
    """Drop the rescue column; names are kept exactly as delivered."""
    return raw.drop(RESCUE)


# publishing -------------------------------------------------------------------------
CURATED_TABLES = {
    "customers": ("customers_silver", clean_customers),
    "orders": ("orders_silver", clean_orders),
    "products": ("products_silver", clean_products),
    "regions": ("regions_silver", clean_regions),
}


def publish_curated(lake: Lakehouse, dataset: str, raw: DataFrame, **kw) -> DataFrame:
    """Overwrite the curated table of ``dataset`` from its raw rows and register it."""
    table, clean = CURATED_TABLES[dataset]
    return lake.overwrite(clean(raw), "silver", table, **kw)


# jobs over a feed folder ------------------------------------------------------------
def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw customers into the curated customer table and read it back."""
    lake = new_lakehouse(spark, "curated")
    return publish_curated(lake, "customers", feeds.customers(spark, folder))


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw orders into the curated order table and read it back."""
    lake = new_lakehouse(spark, "curated")
    return publish_curated(lake, "orders", feeds.orders(spark, folder))


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw products into the curated product table and read it back."""
    lake = new_lakehouse(spark, "curated")
    return publish_curated(lake, "products", feeds.products(spark, folder))


def silver_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the raw regions, read by table name, into the curated region table."""
    lake = new_lakehouse(spark, "curated")
    raw = lake.write(feeds.regions(spark, folder), "bronze", "regions")
    return publish_curated(lake, "regions", raw)


def silver_orders_partitioned_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Store the curated orders partitioned by year and read the table back.

    Each year is a folder ``year=YYYY`` (NULL years go to Spark's default
    partition), so a filter on one year lists and reads only that folder.
    """
    lake = new_lakehouse(spark, "curated")
    cleaned = clean_orders(feeds.orders(spark, folder))
    return lake.overwrite(cleaned, "silver", "orders_silver", partition_by=["year"])


def customers_per_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows per email domain, largest first, before any deduplication."""
    configure(spark)
    cleaned = clean_customers(feeds.customers(spark, folder))
    return (
        cleaned.groupBy("domains")
        .agg(F.count("customer_id").alias("total_customers"))
        .orderBy(F.desc("total_customers"))
    )


def customers_at_provider(
    spark: SparkSession, folder: str, providers=MAIN_PROVIDERS
) -> DataFrame:
    """Cleaned customer rows at each listed mail provider (exact match)."""
    configure(spark)
    cleaned = clean_customers(feeds.customers(spark, folder))
    wanted = sorted(set(providers))
    return cleaned.filter(F.col("domains").isin(wanted)).select(
        F.col("domains").alias("provider"),
        "customer_id",
        "email",
        "domains",
        "full_name",
        "_source_file",
        "_file_time",
    )


def product_brand_upper(spark: SparkSession, folder: str) -> DataFrame:
    """Each product row's brand upper-cased by the SQL-callable ``upper_func``."""
    configure(spark)
    register_upper_func(spark)
    cleaned = clean_products(feeds.products(spark, folder))
    return cleaned.select("product_id", "brand", F.expr("upper_func(brand)").alias("brand_upper"))


# Equivalent SQL for tests (DuckDB dialect, feed tables as views under their names) ---------------
CURATED_CUSTOMERS_SQL = """
SELECT customer_id, email, phone, region_id, signup_date, _source_file, _file_time,
       string_split(email, '@')[2] AS domains,
       first_name || ' ' || last_name AS full_name
FROM customer_feed"""

ORDER_TIMESTAMP_SQL = (
    "coalesce(try_strptime(order_date, '%Y-%m-%d %H:%M:%S'), "
    "try_strptime(order_date, '%Y-%m-%d'))"
)

CURATED_ORDERS_SQL = f"""
SELECT order_id, customer_id, product_id, {ORDER_TIMESTAMP_SQL} AS order_date,
       total_amount, quantity, status, channel, ship_postcode, payment_ref,
       _source_file, _file_time, CAST(year({ORDER_TIMESTAMP_SQL}) AS INTEGER) AS year
FROM order_feed"""

CURATED_PRODUCTS_SQL = """
SELECT product_id, product_name, brand, category, price, updated_at, _source_file,
       _file_time, price * 0.90 AS discounted_price
FROM product_feed"""

CURATED_REGIONS_SQL = "SELECT region_id, region, _source_file, _file_time FROM region_feed"

CUSTOMERS_PER_DOMAIN_SQL = f"""
SELECT domains, count(customer_id) AS total_customers
FROM ({CURATED_CUSTOMERS_SQL}) GROUP BY domains ORDER BY total_customers DESC"""

CUSTOMERS_AT_PROVIDER_SQL = f"""
SELECT domains AS provider, customer_id, email, domains, full_name, _source_file, _file_time
FROM ({CURATED_CUSTOMERS_SQL})
WHERE domains IN ('mailhub.example', 'postbox.example', 'inboxly.example')"""
