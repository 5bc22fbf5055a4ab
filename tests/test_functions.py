"""Column expressions and catalog functions. Names, addresses and brands here are
made up for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

from starloom.functions.catalog import register_discount_func, register_upper_func
from starloom.functions.columns import email_domain, full_name, order_timestamp, year_of


def test_email_domain(spark):
    df = spark.createDataFrame(
        [("a@x.com",), ("a@b@c",), ("a@",), ("plain",), (None,), (" a@X.com ",)], "e string"
    )
    got = [r.d for r in df.select(email_domain("e").alias("d")).collect()]
    assert got == ["x.com", "b", "", None, None, "X.com "]


def test_full_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("Ann", "Lee"), ("Ann", None), ("Åsa", "Öberg")], "f string, l string")
    assert [r.n for r in df.select(full_name("f", "l").alias("n")).collect()] == [
        "Ann Lee", None, "Åsa Öberg"
    ]


def test_order_dates_parse_or_give_null(spark):
    texts = ["2024-02-29", "not-a-date", None, "", "17.05.2023", "2023-02-30", "N/A",
             "2023-05-17 10:11:12"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(order_timestamp("s").alias("t")).select("t", year_of("t").alias("y")).collect()
    assert [r.y for r in rows] == [2024, None, None, None, None, None, None, 2023]
    assert rows[-1].t == datetime(2023, 5, 17, 10, 11, 12)


def test_catalog_functions(spark):
    register_discount_func(spark)
    register_upper_func(spark)
    prices = spark.createDataFrame([(100.0,), (None,), (0.0,)], "p double")
    assert [r.d for r in prices.select(F.expr("discount_func(p)").alias("d")).collect()] == [
        90.0, None, 0.0
    ]
    assert spark.sql("SELECT discount_func(10.0) AS d").first().d == 9.0
    brands = spark.createDataFrame([("acme",), (None,), ("Straßfeld",), ("lumo ",)], "b string")
    got = [r.u for r in brands.select(F.expr("upper_func(b)").alias("u")).collect()]
    assert got == ["ACME", None, "STRASSFELD", "LUMO "]
    twice = brands.select(F.expr("upper_func(upper_func(b))").alias("u")).collect()
    assert [r.u for r in twice] == got
