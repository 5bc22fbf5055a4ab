"""Withdrawing order files, and accounting for delivered rows."""

import pytest
from pyspark.sql import functions as F

from starloom.plans import reconciliation, withdrawal
from starloom.plans.common import FULL_LOAD_TIME, new_lakehouse
from starloom.plans.curated import clean_customers
from starloom.plans.star import FACT_ORDERS, load_customer_dimension, load_product_history
from starloom.sources import feeds
from tests.compare import normalise

TABLES = (("bronze", withdrawal.RAW_ORDERS), ("silver", withdrawal.CURATED_ORDERS), ("gold", FACT_ORDERS))


def loaded(spark, folder, *deliveries):
    """A store with both dimensions and the given deliveries of orders, one after the other."""
    lake = new_lakehouse(spark, "withdrawal_test")
    load_customer_dimension(lake, clean_customers(feeds.customers(spark, folder)), FULL_LOAD_TIME)
    load_product_history(lake, spark, folder)
    for delivery in deliveries:
        withdrawal.load_order_files(lake, delivery)
    return lake


def contents(lake):
    out = []
    for layer, table in TABLES:
        rows = lake.read(layer, table)
        out.append(normalise([tuple(r) for r in rows.select(*sorted(rows.columns)).collect()]))
    return out


@pytest.fixture(scope="module")
def orders(spark, small):
    return feeds.orders(spark, small)


def test_withdrawal_leaves_what_a_load_without_the_files_gives(spark, small, orders):
    faulty = F.col("_file_time").between("2024-06-01", "2024-06-30 23:59:59")
    expected = contents(loaded(spark, small, orders.where(~faulty)))
    lake = loaded(spark, small, orders)
    assert contents(lake) != expected
    report = withdrawal.withdraw_order_files(lake, orders.where(faulty)).collect()
    assert {r.outcome for r in report} == {"restored", "removed"}
    assert contents(lake) == expected

    # Withdrawing again, or taking the same files again, changes nothing.
    assert withdrawal.withdraw_order_files(lake, orders.where(faulty)).count() == 0
    withdrawal.load_order_files(lake, orders)
    assert contents(lake) == expected

    # The corrected file, made up for this test, has a new name and loads as usual.
    corrected = orders.where(faulty).withColumn("_source_file", F.concat(F.lit("corrected_"), "_source_file"))
    withdrawal.load_order_files(lake, corrected)
    assert contents(lake) == contents(loaded(spark, small, orders.where(~faulty).unionByName(corrected)))


def test_files_loaded_in_any_order_give_the_same_tables(spark, small, orders):
    late = F.col("_file_time") >= "2024-01-01"
    expected = contents(loaded(spark, small, orders))
    assert contents(loaded(spark, small, orders.where(late), orders.where(~late))) == expected


def test_lost_and_doubled_rows_put_their_file_out_of_balance(spark):
    columns = "id string, v int, _source_file string, _file_time int"
    rows = spark.createDataFrame(
        [("a", 1, "f1", 1), ("a", 1, "f1", 1), ("a", 2, "f2", 2), ("b", 1, "f2", 2), ("c", 1, "f3", 3), (None, 1, "f3", 3)], columns
    )
    star = spark.createDataFrame([("a", 2, "f2", 2), ("b", 1, "f2", 2), ("c", 1, "f3", 3)], columns)

    def report(held):
        return reconciliation.account_for(rows, held, ["id"], F.col("id").isNotNull())

    assert sorted(map(tuple, report(star).collect())) == [
        ("f1", 2, 0, 1, 1, 0), ("f2", 2, 0, 0, 0, 2), ("f3", 2, 1, 0, 0, 1)]
    assert reconciliation.out_of_balance(report(star)).count() == 0
    for broken in (star.where("id <> 'c'"), star.union(star.where("id = 'c'"))):
        assert [r.source_file for r in reconciliation.out_of_balance(report(broken)).collect()] == ["f3"]
