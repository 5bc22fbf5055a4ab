"""Revenue as it was known at each month-end close.

Orders are delivered again with corrections, so the revenue of a past month changes. Each
version of an order counts from the first close after it arrived to the close at which the
next one takes its place. It therefore enters the sums once with a plus and once with a
minus, and running sums give every close without pairing orders with closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import month_start
from starloom.operators.dedup import latest_per_key
from starloom.plans.curated import CURATED_ORDERS_SQL, clean_orders
from starloom.session import configure
from starloom.sources import feeds

# Amounts are added as decimals, so that what leaves a sum cancels what entered it.
_EXACT = "decimal(38,8)"


def revenue_at_closes(orders: DataFrame) -> DataFrame:
    """One row per order month and close at which it has an order: ``orders`` and ``revenue``."""
    arrived = orders.withColumn("_close", F.add_months(F.trunc("_file_time", "month"), 1).cast("date"))
    # Of the versions that arrive between two closes only the last one is ever seen.
    seen = latest_per_key(arrived, ["order_id", "_close"], "_file_time")
    versions = Window.partitionBy("order_id").orderBy("_close")  # at most one row per close
    amount = F.col("total_amount").cast(_EXACT)
    spans = seen.select(
        month_start("order_date").alias("order_month"), "_close", F.lead("_close").over(versions).alias("_until"),
        amount.alias("amount"), amount.isNotNull().cast("int").alias("priced"),
    )
    changes = spans.select("order_month", F.inline(F.array(
        F.struct(F.col("_close").alias("close_date"), F.lit(1).alias("orders"), "amount", "priced"),
        F.struct(F.col("_until").alias("close_date"), F.lit(-1).alias("orders"), (-F.col("amount")).alias("amount"),
                 (-F.col("priced")).alias("priced")),
    ))).where("close_date is not null")
    per_close = changes.groupBy("order_month", "close_date").agg(
        F.sum("orders").alias("orders"), F.sum("amount").alias("amount"), F.sum("priced").alias("priced")
    )
    # From here on there are only months times closes. Closes without a change repeat the one before.
    last = arrived.agg(F.max("_close")).scalar()
    by_close = Window.partitionBy("order_month").orderBy("close_date")
    known = per_close.select(
        "order_month", "close_date", *[F.sum(c).over(by_close).alias(c) for c in ("orders", "amount", "priced")],
        F.date_sub(F.lead("close_date").over(by_close), 1).alias("_until"),
    )
    closes = F.sequence("close_date", F.coalesce("_until", last), F.expr("interval 1 month"))
    return known.where("orders > 0").select(
        "order_month", F.explode(closes).alias("close_date"), "orders",
        F.when(F.col("priced") > 0, F.col("amount").cast("double")).alias("revenue"),
    )


def revenue_as_known_per_close(spark: SparkSession, folder: str) -> DataFrame:
    """Each order month's orders and revenue as they stood at every month-end close."""
    configure(spark)
    return revenue_at_closes(clean_orders(feeds.orders(spark, folder)))


# Equivalent SQL for tests (DuckDB dialect) --------------------------------------------------------
REVENUE_AS_KNOWN_PER_CLOSE_SQL = f"""
WITH o AS ({CURATED_ORDERS_SQL}),
c AS (SELECT unnest(generate_series(date_trunc('month', min(_file_time)) + INTERVAL 1 MONTH,
                                    date_trunc('month', max(_file_time)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS close FROM o),
known AS (SELECT close, order_date, total_amount, row_number() OVER (PARTITION BY close, order_id ORDER BY
          {", ".join(f"{x} DESC NULLS LAST" for x in ["_file_time", "customer_id", "product_id", "order_date", "total_amount",
                     "quantity", "status", "channel", "ship_postcode", "payment_ref", "_source_file"])}) AS place
          FROM o JOIN c ON _file_time < close)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(close AS DATE) AS close_date,
       count(*) AS orders, sum(total_amount) AS revenue
FROM known WHERE place = 1 GROUP BY ALL"""
