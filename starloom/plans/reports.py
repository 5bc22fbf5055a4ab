"""Analytics over the star schema: revenue splits, rankings and customer summaries.

Aggregations group the fact first (Spark combines partial sums on the map side, so
the corporate account's many orders cost one row per task before the shuffle) and
only then join the small per-key results to the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import month_start
from starloom.operators.dedup import latest_per_key
from starloom.operators.ranking import keep_top_k
from starloom.operators.scan import neighbours
from starloom.plans.curated import clean_products
from starloom.plans.star import (
    CUSTOMER_KEY,
    PRODUCT_KEY,
    START,
    product_history,
    star_frames,
    validated_products,
)
from starloom.session import configure
from starloom.sources import feeds

# Rank error allowed for approximate quantiles, as the accuracy parameter
# (relative error 1/accuracy = 0.0001).
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01


def product_history_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The type-2 product history over a feed folder, without storing it."""
    configure(spark)
    return product_history(validated_products(clean_products(feeds.products(spark, folder))))


def _sales(revenue_col: str = "total_amount"):
    return [F.count(F.lit(1)).alias("orders"), F.sum(revenue_col).alias("revenue")]


def revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and distinct buyers per order year."""
    fact = star_frames(spark, folder).fact
    return fact.groupBy("year").agg(
        *_sales(), F.count_distinct(CUSTOMER_KEY).alias("buyers")
    )


def revenue_by_year_and_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per year and the buyer's email domain."""
    star = star_frames(spark, folder)
    per_key = star.fact.groupBy("year", CUSTOMER_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_rev")
    )
    dim = star.customers.select(CUSTOMER_KEY, "domains")
    joined = per_key.join(dim, CUSTOMER_KEY, "left")
    return joined.groupBy("year", "domains").agg(
        F.sum("_n").cast("bigint").alias("orders"), F.sum("_rev").alias("revenue")
    )


def revenue_by_channel_and_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and units per calendar month and sales channel."""
    fact = star_frames(spark, folder).fact
    return fact.groupBy(month_start("order_date").alias("month"), "channel").agg(
        *_sales(), F.sum("quantity").cast("bigint").alias("units")
    )


def revenue_by_brand_and_year(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per year and current product brand."""
    star = star_frames(spark, folder)
    per_key = star.fact.groupBy("year", PRODUCT_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("quantity").alias("_units"),
        F.sum("total_amount").alias("_rev"),
    )
    brands = star.current_products.select(F.col("product_id").alias(PRODUCT_KEY), "brand")
    joined = per_key.join(brands, PRODUCT_KEY, "left")
    return joined.groupBy("year", "brand").agg(
        F.sum("_n").cast("bigint").alias("orders"),
        F.sum("_units").cast("bigint").alias("units"),
        F.sum("_rev").alias("revenue"),
    )


def orders_by_region_and_year(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per year and the buyer's home region, under its latest name."""
    star = star_frames(spark, folder)
    per_key = star.fact.groupBy("year", CUSTOMER_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_rev")
    )
    homes = star.customers.select(CUSTOMER_KEY, "region_id")
    names = latest_per_key(feeds.regions(spark, folder), ["region_id"], "_file_time").select("region_id", "region")
    joined = per_key.join(homes, CUSTOMER_KEY, "left").join(names, "region_id", "left")
    return joined.groupBy("year", "region_id", "region").agg(
        F.sum("_n").cast("bigint").alias("orders"), F.sum("_rev").alias("revenue")
    )


def top_customers_by_spend_per_year(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k biggest spenders of every year, ties at the limit kept."""
    star = star_frames(spark, folder)
    spend = (
        star.fact.filter(
            F.col("year").isNotNull()
            & F.col(CUSTOMER_KEY).isNotNull()
            & F.col("total_amount").isNotNull()
        )
        .groupBy("year", CUSTOMER_KEY)
        .agg(F.sum("total_amount").alias("spend"), F.count(F.lit(1)).alias("orders"))
    )
    top = keep_top_k(spend, ["year"], "spend", k, rank_col="spend_rank", dense=False)
    ids = star.customers.select(CUSTOMER_KEY, "customer_id")
    return top.join(ids, CUSTOMER_KEY, "left").select(
        "year", CUSTOMER_KEY, "customer_id", "spend", "orders", "spend_rank"
    )


def product_sales_rank_per_category(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Products with the k highest revenue ranks (dense) in their category."""
    star = star_frames(spark, folder)
    per_product = star.fact.filter(F.col(PRODUCT_KEY).isNotNull()).groupBy(PRODUCT_KEY).agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    products = star.current_products.select(
        F.col("product_id").alias(PRODUCT_KEY), "product_id", "category", "product_name"
    )
    sales = per_product.join(products, PRODUCT_KEY, "inner").drop(PRODUCT_KEY)
    top = keep_top_k(sales, ["category"], "revenue", k, rank_col="sales_rank", dense=True)
    return top.select("category", "product_id", "product_name", "revenue", "orders", "sales_rank")


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Order count, spend and first and last order date of every customer."""
    star = star_frames(spark, folder)
    per_key = star.fact.filter(F.col(CUSTOMER_KEY).isNotNull()).groupBy(CUSTOMER_KEY).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("spend"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    dim = star.customers.select(CUSTOMER_KEY, "customer_id")
    return dim.join(per_key, CUSTOMER_KEY, "left").select(
        CUSTOMER_KEY,
        "customer_id",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        "spend",
        "first_order",
        "last_order",
    )


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension customers with no order in the fact."""
    star = star_frames(spark, folder)
    buyers = star.fact.select(CUSTOMER_KEY).filter(F.col(CUSTOMER_KEY).isNotNull())
    return star.customers.join(buyers, CUSTOMER_KEY, "left_anti").select(
        CUSTOMER_KEY, "customer_id", "email", "signup_date"
    )


def order_amount_quantiles_per_year_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per year of the fact."""
    fact = star_frames(spark, folder).fact.filter(
        F.col("year").isNotNull() & F.col("total_amount").isNotNull()
    )
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return fact.groupBy("year").agg(F.count(F.lit(1)).alias("amounts"), q.alias("_q")).select(
        "year",
        "amounts",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def current_orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue by the status of each order's latest delivered version."""
    fact = star_frames(spark, folder).fact
    return fact.groupBy(F.lower("status").alias("status")).agg(*_sales())


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers, orders and revenue of each cohort by months since its customers' first order.

    A cohort is the customers whose first order fell into the same month.
    """
    fact = star_frames(spark, folder).fact.where(F.col(CUSTOMER_KEY).isNotNull() & F.col("order_date").isNotNull())
    # One row per customer and month, so that a hot buyer is small before any window.
    monthly = fact.groupBy(CUSTOMER_KEY, month_start("order_date").alias("month")).agg(*_sales())
    first = F.min("month").over(Window.partitionBy(CUSTOMER_KEY))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = monthly.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_size"), "buyers", "orders", "revenue")


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every price change between successive versions of a product."""
    history = product_history_frame(spark, folder)
    linked = neighbours(history, ["product_id"], [START], ["price"])
    old, new = F.col("prev_price"), F.col("price")
    pct = F.when(old.isNull() | new.isNull() | (old == 0), F.lit(None)).otherwise(
        F.lit(100.0) * (new - old) / old
    )
    return linked.filter("has_prev").select(
        "product_id",
        F.col(START).alias("changed_at"),
        old.alias("old_price"),
        new.alias("new_price"),
        pct.cast("double").alias("change_pct"),
    )


# Equivalent SQL for tests (DuckDB dialect) --------------------------------------------------------
def _report_sql():
    from starloom.plans.star import (
        DIM_CUSTOMERS_FIRST_LOAD_SQL as DIM,
        DIM_PRODUCTS_CURRENT_SQL as CUR,
        DIM_PRODUCTS_SCD2_SQL as HIST,
        FACT_ORDERS_LATEST_PER_ORDER_SQL as FACT,
    )

    by_year = f"""SELECT year, count(*) AS orders, sum(total_amount) AS revenue,
       count(DISTINCT DimCustomerKey) AS buyers FROM ({FACT}) GROUP BY year"""
    by_domain = f"""SELECT f.year, d.domains, count(*) AS orders, sum(f.total_amount) AS revenue
FROM ({FACT}) f LEFT JOIN ({DIM}) d ON f.DimCustomerKey = d.DimCustomerKey GROUP BY 1, 2"""
    by_channel = f"""SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, channel,
       count(*) AS orders, sum(total_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM ({FACT}) GROUP BY 1, 2"""
    by_brand = f"""SELECT f.year, c.brand, count(*) AS orders, CAST(sum(f.quantity) AS BIGINT) AS units,
       sum(f.total_amount) AS revenue
FROM ({FACT}) f LEFT JOIN ({CUR}) c ON f.DimProductKey = c.product_id GROUP BY 1, 2"""
    by_region = f"""SELECT f.year, d.region_id, r.region, count(*) AS orders, sum(f.total_amount) AS revenue
FROM ({FACT}) f LEFT JOIN ({DIM}) d ON f.DimCustomerKey = d.DimCustomerKey
LEFT JOIN (SELECT region_id, arg_max(region, _file_time) AS region FROM region_feed GROUP BY region_id) r ON d.region_id = r.region_id
GROUP BY 1, 2, 3"""
    top_customers = f"""
WITH s AS (SELECT year, DimCustomerKey, sum(total_amount) AS spend, count(*) AS orders FROM ({FACT})
           WHERE year IS NOT NULL AND DimCustomerKey IS NOT NULL AND total_amount IS NOT NULL
           GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY spend DESC) AS INTEGER) AS spend_rank FROM s)
SELECT r.year, r.DimCustomerKey, d.customer_id, r.spend, r.orders, r.spend_rank
FROM r JOIN ({DIM}) d ON r.DimCustomerKey = d.DimCustomerKey WHERE r.spend_rank <= 10"""
    sales_rank = f"""
WITH p AS (SELECT DimProductKey, sum(total_amount) AS revenue, count(*) AS orders FROM ({FACT})
           WHERE DimProductKey IS NOT NULL GROUP BY 1),
j AS (SELECT c.category, c.product_id, c.product_name, p.revenue, p.orders
      FROM p JOIN ({CUR}) c ON p.DimProductKey = c.product_id),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST)
        AS INTEGER) AS sales_rank FROM j)
SELECT * FROM r WHERE sales_rank <= 5"""
    summary = f"""
SELECT d.DimCustomerKey, d.customer_id, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders, a.spend,
       a.first_order, a.last_order
FROM ({DIM}) d LEFT JOIN (
  SELECT DimCustomerKey, count(*) AS orders, sum(total_amount) AS spend, min(order_date) AS first_order,
         max(order_date) AS last_order
  FROM ({FACT}) WHERE DimCustomerKey IS NOT NULL GROUP BY 1) a ON d.DimCustomerKey = a.DimCustomerKey"""
    without = f"""SELECT DimCustomerKey, customer_id, email, signup_date FROM ({DIM})
WHERE DimCustomerKey NOT IN (SELECT DimCustomerKey FROM ({FACT}) WHERE DimCustomerKey IS NOT NULL)"""
    price_changes = f"""
SELECT product_id, changed_at, old_price, new_price,
       CASE WHEN old_price IS NULL OR new_price IS NULL OR old_price = 0 THEN NULL
            ELSE 100.0 * (new_price - old_price) / old_price END AS change_pct
FROM (SELECT product_id, __START_AT AS changed_at, price AS new_price,
             lag(price) OVER w AS old_price, row_number() OVER w AS pos
      FROM ({HIST}) WINDOW w AS (PARTITION BY product_id ORDER BY __START_AT))
WHERE pos > 1"""
    by_status = f"""SELECT lower(status) AS status, count(*) AS orders, sum(total_amount) AS revenue
FROM ({FACT}) GROUP BY 1"""
    retention = f"""
WITH o AS (SELECT *, date_trunc('month', order_date) AS month FROM ({FACT})
           WHERE DimCustomerKey IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT DimCustomerKey, min(month) AS cohort FROM o GROUP BY 1),
s AS (SELECT cohort, count(*) AS size FROM c GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       any_value(size) AS cohort_size, count(DISTINCT DimCustomerKey) AS buyers, count(*) AS orders, sum(total_amount) AS revenue
FROM o JOIN c USING (DimCustomerKey) JOIN s USING (cohort) GROUP BY cohort, month"""
    return (by_year, by_domain, by_channel, by_brand, by_region, top_customers, sales_rank, summary,
            without, price_changes, by_status, retention)


(
    REVENUE_BY_YEAR_SQL,
    REVENUE_BY_YEAR_AND_DOMAIN_SQL,
    REVENUE_BY_CHANNEL_AND_MONTH_SQL,
    REVENUE_BY_BRAND_AND_YEAR_SQL,
    ORDERS_BY_REGION_AND_YEAR_SQL,
    TOP_CUSTOMERS_BY_SPEND_PER_YEAR_SQL,
    PRODUCT_SALES_RANK_PER_CATEGORY_SQL,
    CUSTOMER_ORDER_SUMMARY_SQL,
    CUSTOMERS_WITHOUT_ORDERS_SQL,
    PRODUCT_PRICE_CHANGES_SQL,
    CURRENT_ORDERS_BY_STATUS_SQL,
    CUSTOMER_COHORT_RETENTION_SQL,
) = _report_sql()
