"""Multi-load behaviour of the dimension and fact loads. Customers, addresses and
orders here are made up for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

from starloom.plans.common import new_lakehouse
from starloom.plans.star import (
    fact_rows,
    load_customer_dimension,
    load_fact,
)

CUSTOMER_SCHEMA = (
    "customer_id string, email string, phone string, region_id string, signup_date date, "
    "_source_file string, _file_time timestamp, domains string, full_name string"
)


def _customers(spark, rows):
    return spark.createDataFrame(
        [(cid, mail, None, "R1", None, "f", t, mail.split("@")[1], "A B") for cid, mail, t in rows],
        CUSTOMER_SCHEMA,
    )


def test_type1_loads_keep_keys_and_create_dates(spark):
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 2, 1)
    lake = new_lakehouse(spark, "test")
    load_customer_dimension(lake, _customers(spark, [("B", "b@x", t1), ("C", "c@x", t1)]), t1)
    second = _customers(spark, [("A", "a@x", t2), ("C", "c@y", t2)])
    dim = load_customer_dimension(lake, second, t2)
    got = {r.customer_id: (r.DimCustomerKey, r.create_date, r.update_date, r.domains)
           for r in dim.collect()}
    # B is not in the second snapshot, so the upsert leaves its row as it was.
    assert got == {"B": (1, t1, t1, "x"), "C": (2, t1, t2, "y"), "A": (3, t2, t2, "x")}
    # Rerunning the same load keeps every key.
    again = load_customer_dimension(lake, second, t2)
    assert {r.customer_id: r.DimCustomerKey for r in again.collect()} == {"B": 1, "C": 2, "A": 3}


def test_changed_only_keeps_update_date_of_unchanged(spark):
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 2, 1)
    lake = new_lakehouse(spark, "test")
    load_customer_dimension(lake, _customers(spark, [("B", "b@x", t1), ("C", "c@x", t1)]), t1, True)
    dim = load_customer_dimension(
        lake, _customers(spark, [("B", "b@x", t2), ("C", "c@y", t2)]), t2, True
    )
    assert {r.customer_id: r.update_date for r in dim.collect()} == {"B": t1, "C": t2}


def test_empty_dimension_starts_keys_at_one(spark):
    t1 = datetime(2024, 1, 1)
    lake = new_lakehouse(spark, "test")
    empty = _customers(spark, [("A", "a@x", t1)]).limit(0)
    load_customer_dimension(lake, empty, t1)
    dim = load_customer_dimension(lake, _customers(spark, [("A", "a@x", t1)]), t1)
    assert [r.DimCustomerKey for r in dim.collect()] == [1]


def _orders(spark, rows):
    return spark.createDataFrame(
        [(*r, 2024) for r in rows],
        "order_id string, customer_id string, product_id string, total_amount double, "
        "_file_time timestamp, year int",
    )


def test_fact_keys_null_safe_and_no_fan_out(spark):
    t = datetime(2024, 1, 1)
    lake = new_lakehouse(spark, "test")
    dim = spark.createDataFrame([(1, "A"), (2, "B")], "DimCustomerKey bigint, customer_id string")
    current = spark.createDataFrame([("P1",)], "product_id string")
    orders = _orders(spark, [("O1", "unknown", "P1", 5.0, t), ("O2", "A", "P1", 1.0, t)])
    rows = fact_rows(orders, dim, current)
    load_fact(lake, rows)
    fact = load_fact(lake, rows)
    got = sorted((r.order_id, r.DimCustomerKey, r.DimProductKey) for r in fact.collect())
    assert got == [("O1", None, "P1"), ("O2", 1, "P1")]


def test_reassigned_order_on_three_keys_and_on_order_id(spark):
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    dim = spark.createDataFrame([(1, "A"), (2, "B")], "DimCustomerKey bigint, customer_id string")
    current = spark.createDataFrame([("P1",)], "product_id string")
    orders = _orders(spark, [("O1", "A", "P1", 5.0, t1), ("O1", "B", "P1", 5.0, t2)])
    rows = fact_rows(orders, dim, current)
    three = load_fact(new_lakehouse(spark, "test"), rows)
    assert three.count() == 2
    one = load_fact(new_lakehouse(spark, "test"), rows, ["order_id"])
    assert [(r.DimCustomerKey) for r in one.collect()] == [2]
    assert one.filter(F.col("order_id") == "O1").count() == 1


def test_fact_upsert_rewrites_only_touched_years(spark):
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 2, 1)
    lake = new_lakehouse(spark, "test")
    dim = spark.createDataFrame([(1, "A")], "DimCustomerKey bigint, customer_id string")
    current = spark.createDataFrame([("P1",)], "product_id string")
    schema = ("order_id string, customer_id string, product_id string, total_amount double, "
              "_file_time timestamp, year int")
    first = spark.createDataFrame(
        [("O1", "A", "P1", 1.0, t1, 2022), ("O2", "A", "P1", 2.0, t1, 2023), ("O3", "A", "P1", 3.0, t1, 2024)],
        schema,
    )
    fact = load_fact(lake, fact_rows(first, dim, current), ["order_id"])
    before_2022 = sorted(fact.filter(F.col("year") == 2022).inputFiles())
    before_2023 = sorted(fact.filter(F.col("year") == 2023).inputFiles())
    # O3 changes in place; O2 moves from 2023 to 2024.
    later = spark.createDataFrame(
        [("O3", "A", "P1", 30.0, t2, 2024), ("O2", "A", "P1", 20.0, t2, 2024)], schema
    )
    fact = load_fact(lake, fact_rows(later, dim, current), ["order_id"])
    got = sorted((r.order_id, r.year, r.total_amount) for r in fact.collect())
    assert got == [("O1", 2022, 1.0), ("O2", 2024, 20.0), ("O3", 2024, 30.0)]
    assert sorted(fact.filter(F.col("year") == 2022).inputFiles()) == before_2022
    assert sorted(fact.filter(F.col("year") == 2023).inputFiles()) != before_2023


def test_restart_finds_committed_tables(spark):
    """A new session has an empty catalog; the store re-registers the newest version."""
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 2, 1)
    lake = new_lakehouse(spark, "test")
    load_customer_dimension(lake, _customers(spark, [("B", "b@x", t1)]), t1)
    spark.sql(f"DROP TABLE {lake.name('gold', 'DimCustomers')}")
    assert lake.exists("gold", "DimCustomers")
    dim = load_customer_dimension(lake, _customers(spark, [("A", "a@x", t2)]), t2)
    assert {r.customer_id: r.DimCustomerKey for r in dim.collect()} == {"B": 1, "A": 2}


def test_fact_upsert_moves_rows_out_of_the_null_year(spark):
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 2, 1)
    lake = new_lakehouse(spark, "test")
    dim = spark.createDataFrame([(1, "A")], "DimCustomerKey bigint, customer_id string")
    current = spark.createDataFrame([("P1",)], "product_id string")
    schema = ("order_id string, customer_id string, product_id string, total_amount double, "
              "_file_time timestamp, year int")
    first = spark.createDataFrame(
        [("O1", "A", "P1", 1.0, t1, None), ("O2", "A", "P1", 2.0, t1, 2023)], schema
    )
    load_fact(lake, fact_rows(first, dim, current), ["order_id"])
    # O1's date becomes readable in a later delivery: it leaves the NULL-year partition.
    later = spark.createDataFrame([("O1", "A", "P1", 1.0, t2, 2024)], schema)
    fact = load_fact(lake, fact_rows(later, dim, current), ["order_id"])
    assert sorted((r.order_id, r.year) for r in fact.collect()) == [("O1", 2024), ("O2", 2023)]


def test_a_later_fact_load_computes_its_rows_once(spark):
    lake = new_lakehouse(spark, "test")
    columns = "order_id string, year int, _file_time int"
    load_fact(lake, spark.createDataFrame([("a", 2020, 1), ("b", 2021, 1)], columns), ["order_id"], unique=True)
    made = spark.sparkContext.accumulator(0)

    def counted(row):
        made.add(1)
        return row

    rows = spark.sparkContext.parallelize([("a", 2021, 2), ("c", 2020, 2)]).map(counted)
    fact = load_fact(lake, spark.createDataFrame(rows, columns), ["order_id"], unique=True)
    assert sorted(map(tuple, fact.collect())) == [("a", 2021, 2), ("b", 2021, 1), ("c", 2020, 2)]
    assert made.value == 2
