"""Checks and audits over the raw feeds and the curated customers and orders.

They answer operational questions: which files arrived with what, which values were
rescued, which orders are late, orphaned or reassigned, and how records change from
one delivery to the next. Per-key sequences (deliveries of one order or customer,
versions of one product) use the range-partitioned scans of
:mod:`starloom.operators.scan`, so no single key's history is gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import lower_status, order_timestamp
from starloom.operators.dedup import latest_per_key
from starloom.operators.scan import neighbours, prefix_before
from starloom.plans.common import UNKNOWN_CUSTOMER, new_lakehouse
from starloom.plans.curated import clean_customers, clean_orders
from starloom.plans.star import latest_customers
from starloom.session import configure
from starloom.sources import feeds

# Quarantine checks, in the order their names are reported.
ORDER_CHECKS = ("bad_order_date", "missing_amount", "unknown_customer", "unknown_product")
# Days after placing beyond which an order's first delivery counts as late.
LATE_AFTER_DAYS = 7
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01


def latest_customer_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """One curated row per customer: the most recently delivered version."""
    configure(spark)
    return latest_customers(clean_customers(feeds.customers(spark, folder)))


def customers_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any ``n`` deduplicated customers, as a quick look at the data."""
    return latest_customer_per_id(spark, folder).limit(n)


def orders_unknown_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows whose buyer is NULL, 'unknown' or absent from the customer feed."""
    configure(spark)
    orders = feeds.orders(spark, folder).select("order_id", "customer_id", "_source_file", "_file_time")
    known = feeds.customers(spark, folder).select(F.col("customer_id").alias("_known")).distinct()
    on = (orders["customer_id"] == known["_known"]) & (orders["customer_id"] != UNKNOWN_CUSTOMER)
    return orders.join(known, on, "left_anti")


def _with_lookup_flags(spark: SparkSession, folder: str, orders: DataFrame) -> DataFrame:
    known_c = feeds.customers(spark, folder).select(F.col("customer_id").alias("_kc")).distinct()
    known_p = (
        feeds.products(spark, folder)
        .filter(F.col("product_id").isNotNull())
        .select(F.col("product_id").alias("_kp"))
        .distinct()
    )
    return orders.join(known_c, orders["customer_id"] == known_c["_kc"], "left").join(
        known_p, orders["product_id"] == known_p["_kp"], "left"
    )


def quarantine_reasons(flagged: DataFrame) -> F.Column:
    """Names of the failed checks of a row, in check order."""
    checks = {
        "bad_order_date": order_timestamp("order_date").isNull(),
        "missing_amount": F.col("total_amount").isNull(),
        "unknown_customer": F.col("_kc").isNull(),
        "unknown_product": F.col("_kp").isNull(),
    }
    arr = F.array(*[F.when(checks[n], F.lit(n)) for n in ORDER_CHECKS])
    return F.filter(arr, lambda x: x.isNotNull())


def orders_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split raw orders into passing and quarantined tables; return the quarantine."""
    lake = new_lakehouse(spark, "quarantine")
    raw = feeds.orders(spark, folder)
    flagged = _with_lookup_flags(spark, folder, raw).withColumn("reasons", quarantine_reasons(raw))
    failed = F.size("reasons") > 0
    # Both tables take rows from the same checks, which join every order with both lookups.
    with lake.set_aside(flagged.select(*raw.columns, "reasons"), "silver", "orders_quarantine") as checked:
        lake.write(checked.filter(~failed).select(*raw.columns), "silver", "orders_passed")
        return lake.write(checked.filter(failed), "silver", "orders_quarantine")


def orders_reassigned_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Orders delivered with two or more different buyers."""
    configure(spark)
    pairs = (
        feeds.orders(spark, folder)
        .filter(F.col("customer_id").isNotNull())
        .select("order_id", "customer_id")
        .distinct()
    )
    return (
        pairs.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.array_sort(F.collect_list("customer_id")).alias("customers"),
        )
        .filter(F.col("customer_count") >= 2)
    )


def distinct_buyers_per_year_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and an approximate (HyperLogLog++) count of distinct buyers per year."""
    configure(spark)
    orders = clean_orders(feeds.orders(spark, folder))
    return orders.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("bigint").alias("buyers_approx"),
    )


def late_order_deliveries(spark: SparkSession, folder: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per order year: orders, orders first delivered more than ``days`` late, max delay."""
    configure(spark)
    orders = feeds.orders(spark, folder).select(
        "order_id", "_file_time", order_timestamp("order_date").alias("placed")
    )
    first = orders.groupBy("order_id").agg(
        F.min(F.struct("_file_time", F.col("placed").isNull().alias("_no_date"), "placed")).alias("_f")
    ).select(F.col("_f._file_time").alias("first_arrival"), F.col("_f.placed").alias("placed"))
    delay = F.datediff(F.to_date("first_arrival"), F.to_date("placed"))
    return (
        first.filter(F.col("placed").isNotNull())
        .withColumn("delay_days", delay)
        .groupBy(F.year("placed").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("delay_days") > days).alias("late_orders"),
            F.max("delay_days").cast("int").alias("max_delay_days"),
        )
    )


def customer_email_domain_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose email domain differs between successive deliveries."""
    configure(spark)
    cleaned = clean_customers(feeds.customers(spark, folder)).select(
        "customer_id", "_file_time", "domains"
    )
    per_time = latest_per_key(cleaned, ["customer_id", "_file_time"], "domains")
    linked = neighbours(per_time, ["customer_id"], ["_file_time"], ["domains"])
    return linked.filter(
        F.col("has_prev") & ~F.col("domains").eqNullSafe(F.col("prev_domains"))
    ).select(
        "customer_id",
        F.col("_file_time").alias("changed_at"),
        F.col("prev_domains").alias("old_domain"),
        F.col("domains").alias("new_domain"),
    )


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often orders move from one status to another between deliveries."""
    configure(spark)
    rows = feeds.orders(spark, folder).select(
        "order_id", "_file_time", lower_status("status").alias("status")
    )
    per_time = latest_per_key(rows, ["order_id", "_file_time"], "status")
    linked = neighbours(per_time, ["order_id"], ["_file_time"], ["status"])
    return (
        linked.filter(F.col("has_prev") & ~F.col("status").eqNullSafe(F.col("prev_status")))
        .groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def late_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Product versions that arrived after a newer version of the same product."""
    configure(spark)
    rows = feeds.products(spark, folder).filter(
        F.col("product_id").isNotNull()
        & F.col("product_name").isNotNull()
        & F.col("updated_at").isNotNull()
    )
    versions = rows.groupBy("product_id", "updated_at").agg(F.min("_file_time").alias("arrived"))
    # Scanning newest first, "before" means "with a greater updated_at".
    scanned = prefix_before(
        versions,
        ["product_id"],
        [F.col("updated_at").desc()],
        {"newer_arrived": ("min", "arrived")},
    )
    return scanned.filter(F.col("arrived") > F.col("newer_arrived")).select(
        "product_id", "updated_at", "arrived", "newer_arrived"
    )


def _all_feeds(spark: SparkSession, folder: str):
    return {name: feeds.read_feed(spark, folder, feed) for name, feed in feeds.FEEDS.items()}


def rescued_fields_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and field: rows, distinct texts and files with a rescued value."""
    configure(spark)
    parts = [
        df.filter(F.col("_rescued_data").isNotNull()).select(
            F.lit(name).alias("dataset"), "_source_file", "_rescued_data"
        )
        for name, df in _all_feeds(spark, folder).items()
    ]
    rescued = reduce(DataFrame.unionByName, parts)
    fields = rescued.select(
        "dataset",
        "_source_file",
        F.explode(F.from_json("_rescued_data", "map<string,string>")).alias("field", "value"),
    )
    return fields.groupBy("dataset", "field").agg(
        F.count(F.lit(1)).alias("rescued_values"),
        F.count_distinct("value").alias("distinct_values"),
        F.count_distinct("_source_file").alias("files"),
    )


def delivery_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: rows, distinct rows, rows with rescued values, NULL keys."""
    configure(spark)
    parts = []
    for name, df in _all_feeds(spark, folder).items():
        key = feeds.FIRST_KEYS[name]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_file = copies.groupBy("_source_file", "_file_time").agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.when(F.col("_rescued_data").isNotNull(), F.col("_n")).otherwise(0)).alias("rescued_rows"),
            F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).alias("null_keys"),
        )
        parts.append(per_file.select(F.lit(name).alias("dataset"), "*"))
    audit = reduce(DataFrame.unionByName, parts)
    return audit.select(
        "dataset",
        F.col("_source_file").alias("source_file"),
        F.col("_file_time").alias("file_time"),
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "distinct_rows", "rescued_rows", "null_keys")],
    )


# Equivalent SQL for tests (DuckDB dialect) --------------------------------------------------------
def _audit_sql():
    from starloom.plans.curated import CURATED_CUSTOMERS_SQL, ORDER_TIMESTAMP_SQL

    utc_date = "CAST(timezone('UTC', {}) AS DATE)"
    late = f"""
WITH o AS (SELECT order_id, _file_time, {ORDER_TIMESTAMP_SQL} AS placed FROM order_feed),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
        ORDER BY _file_time, placed IS NULL, placed) AS rn FROM o) WHERE rn = 1 AND placed IS NOT NULL),
d AS (SELECT placed, date_diff('day', CAST(placed AS DATE), {utc_date.format('_file_time')}) AS delay FROM f)
SELECT CAST(year(placed) AS INTEGER) AS year, count(*) AS orders,
       count(*) FILTER (WHERE delay > {LATE_AFTER_DAYS}) AS late_orders,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY 1"""

    def changes(source: str, key: str, value: str) -> str:
        return f"""
WITH t AS (SELECT * FROM (SELECT {key}, _file_time, {value}, row_number() OVER (
             PARTITION BY {key}, _file_time ORDER BY {value} DESC NULLS LAST) AS rn FROM ({source}))
           WHERE rn = 1),
l AS (SELECT *, lag({value}) OVER w AS prev, row_number() OVER w AS pos FROM t
      WINDOW w AS (PARTITION BY {key} ORDER BY _file_time))
SELECT * FROM l WHERE pos > 1 AND {value} IS DISTINCT FROM prev"""

    domain_changes = (
        "SELECT customer_id, _file_time AS changed_at, prev AS old_domain, domains AS new_domain "
        f"FROM ({changes(CURATED_CUSTOMERS_SQL, 'customer_id', 'domains')})"
    )
    status_changes = (
        "SELECT prev AS from_status, status AS to_status, count(*) AS transitions FROM ("
        + changes("SELECT order_id, _file_time, lower(status) AS status FROM order_feed",
                  "order_id", "status")
        + ") GROUP BY 1, 2"
    )
    late_versions = """
WITH v AS (SELECT product_id, updated_at, min(_file_time) AS arrived FROM product_feed
           WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND updated_at IS NOT NULL
           GROUP BY 1, 2),
n AS (SELECT *, min(arrived) OVER (PARTITION BY product_id ORDER BY updated_at DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_arrived FROM v)
SELECT product_id, updated_at, arrived, newer_arrived FROM n WHERE arrived > newer_arrived"""
    feeds_by_name = [("orders", "order_feed", "order_id"), ("customers", "customer_feed", "customer_id"),
                     ("products", "product_feed", "product_id"), ("regions", "region_feed", "region_id")]
    rescued = " UNION ALL ".join(
        f"SELECT '{n}' AS dataset, _source_file, _rescued_data FROM {t} WHERE _rescued_data IS NOT NULL"
        for n, t, _ in feeds_by_name
    )
    rescued_summary = f"""
WITH f AS (SELECT dataset, _source_file, _rescued_data, unnest(json_keys(_rescued_data)) AS field
           FROM ({rescued}))
SELECT dataset, field, count(*) AS rescued_values,
       count(DISTINCT json_extract_string(_rescued_data, '$."' || field || '"')) AS distinct_values,
       count(DISTINCT _source_file) AS files
FROM f GROUP BY 1, 2"""
    file_audit = " UNION ALL ".join(
        f"""SELECT '{n}' AS dataset, a._source_file AS source_file, a._file_time AS file_time,
       a.rows, d.distinct_rows, a.rescued_rows, a.null_keys
FROM (SELECT _source_file, _file_time, count(*) AS rows,
             count(*) FILTER (WHERE _rescued_data IS NOT NULL) AS rescued_rows,
             count(*) FILTER (WHERE {k} IS NULL) AS null_keys
      FROM {t} GROUP BY 1, 2) a
JOIN (SELECT _source_file, _file_time, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM {t}) GROUP BY 1, 2) d
  ON a._source_file = d._source_file AND a._file_time = d._file_time"""
        for n, t, k in feeds_by_name
    )
    unknown = """
SELECT order_id, customer_id, _source_file, _file_time FROM order_feed
WHERE customer_id IS NULL OR customer_id = 'unknown'
   OR customer_id NOT IN (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL)"""
    quarantine = f"""
SELECT * FROM (
  SELECT o.*, list_filter([
    CASE WHEN {ORDER_TIMESTAMP_SQL} IS NULL THEN 'bad_order_date' END,
    CASE WHEN total_amount IS NULL THEN 'missing_amount' END,
    CASE WHEN customer_id IS NULL OR customer_id NOT IN
      (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL) THEN 'unknown_customer' END,
    CASE WHEN product_id IS NULL OR product_id NOT IN
      (SELECT product_id FROM product_feed WHERE product_id IS NOT NULL) THEN 'unknown_product' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM order_feed o)
WHERE len(reasons) > 0"""
    reassigned = """
SELECT order_id, count(*) AS customer_count, list_sort(list(customer_id)) AS customers
FROM (SELECT DISTINCT order_id, customer_id FROM order_feed WHERE customer_id IS NOT NULL)
GROUP BY order_id HAVING count(*) >= 2"""
    return late, domain_changes, status_changes, late_versions, rescued_summary, file_audit, unknown, quarantine, reassigned


(
    LATE_ORDER_DELIVERIES_SQL,
    CUSTOMER_EMAIL_DOMAIN_CHANGES_SQL,
    ORDER_STATUS_TRANSITIONS_SQL,
    LATE_PRODUCT_VERSIONS_SQL,
    RESCUED_FIELDS_SUMMARY_SQL,
    DELIVERY_FILE_AUDIT_SQL,
    ORDERS_UNKNOWN_CUSTOMER_SQL,
    ORDERS_QUARANTINE_SQL,
    ORDERS_REASSIGNED_CUSTOMERS_SQL,
) = _audit_sql()
