"""Results that must hold for odd feeds and long runs."""

from datetime import datetime

from pyspark.sql import functions as F

from starloom.operators.merge import upsert, upsert_if_newer
from starloom.operators.scd import fold_changes, scd2_history
from starloom.plans import reports
from starloom.plans.common import new_lakehouse
from starloom.sources.tables import Lakehouse
from starloom.streaming import file_stream, log_rule_failures, rule_failure_log, stage_stream, stage_validated


def test_orders_by_region_add_up_to_all_orders(spark, odd):
    by_region = reports.orders_by_region_and_year(spark, odd).agg(F.sum("orders")).first()[0]
    assert by_region == reports.revenue_by_year(spark, odd).agg(F.sum("orders")).first()[0]


def test_upsert_admits_new_columns(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    source = spark.createDataFrame([(2, "c", "web")], "id int, name string, channel string")
    got = sorted(tuple(r) for r in upsert(target, source, ["id"]).select("id", "name", "channel").collect())
    assert got == [(1, "a", None), (2, "c", "web")]


def test_later_rows_bring_their_new_columns(spark):
    target = spark.createDataFrame([(1, 5, "a"), (2, 5, "b")], "id int, at int, name string")
    source = spark.createDataFrame([(1, 4, "old", "web"), (2, 6, "new", "app")], "id int, at int, name string, channel string")
    got = upsert_if_newer(target, source, ["id"], "at").select("id", "name", "channel").collect()
    assert sorted(tuple(r) for r in got) == [(1, "a", None), (2, "new", "app")]


def test_history_gains_columns_with_its_changes(spark):
    first = spark.createDataFrame([(1, 10, "a"), (2, 10, "b")], "id int, at int, name string")
    history = scd2_history(first, ["id"], "at")
    changes = spark.createDataFrame([(1, 20, "c", "brand")], "id int, at int, name string, brand string")
    once = fold_changes(history, changes, ["id"], "at")
    for folded in (once, fold_changes(once, changes, ["id"], "at")):  # a repeated batch changes nothing
        got = folded.select("id", "name", "brand", "__START_AT", "__END_AT").collect()
        assert sorted((tuple(r) for r in got), key=str) == [(1, "a", None, 10, 20), (1, "c", "brand", 20, None), (2, "b", None, 10, None)]


def test_stage_table_gains_and_widens_columns_between_runs(spark, tmp_path):
    """Made-up products; the second delivery adds a brand and has prices as doubles."""
    lake, rules, folder = new_lakehouse(spark, "test"), {"named": "name is not null"}, str(tmp_path / "in")
    spark.createDataFrame([("pen", 3)], "name string, price int").coalesce(1).write.parquet(f"{folder}/1")
    stage_validated(lake, file_stream(spark, folder, "name string, price int", 1), rules, "staged")
    spark.createDataFrame([("ink", 2.5, "x")], "name string, price double, brand string").coalesce(1).write.parquet(f"{folder}/2")
    stage_validated(lake, file_stream(spark, folder, "name string, price double, brand string", 1), rules, "staged")
    assert sorted(tuple(r) for r in lake.read("gold", "staged").collect()) == [("ink", 2.5, "x"), ("pen", 3.0, None)]
    assert stage_stream(spark, lake, "staged", 1).columns == ["name", "price", "brand"]


def test_rule_log_is_the_same_for_any_batches_and_after_repeats(spark, tmp_path):
    """Three made-up deliveries, one of them in two files."""
    schema = "_source_file string, _file_time timestamp, price double"
    at = datetime(2024, 1, 1)
    files = [[("a", at, 1.0), ("a", at, -1.0)], [("a", at, None)], [("b", at, 1.0)], [("c", at, -2.0)]]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"in/{i}"))
    rules = {"positive": "price > 0", "known": "price is not null"}
    for per_batch in (1, 3):
        lake = new_lakehouse(spark, "test")
        log_rule_failures(lake, file_stream(spark, str(tmp_path / "in"), schema, per_batch), rules, "log")
        # A batch whose commit was lost runs again: start over with the log in place.
        spark.read.parquet(lake.base("gold", "log")).count()
        again = Lakehouse(spark, lake.root, lake.namespace)
        again.path = lambda layer, table, sub: f"{lake.base(layer, table)}/_again{sub}"
        log_rule_failures(again, file_stream(spark, str(tmp_path / "in"), schema, per_batch), rules, "log")
        got = {(r.source_file, r.rule): (r.checked_rows, r.failed_rows) for r in rule_failure_log(lake, "log").collect()}
        assert got == {("a", "positive"): (3, 2), ("a", "known"): (3, 1), ("b", "positive"): (1, 0), ("b", "known"): (1, 0),
                       ("c", "positive"): (1, 1), ("c", "known"): (1, 0)}


def test_failures_of_all_batches_are_counted(spark, tmp_path):
    """Spark remembers the progress of a few batches only; the counts must not depend on it."""
    for i in range(6):
        spark.createDataFrame([(i, -1.0)], "id int, price double").coalesce(1).write.parquet(str(tmp_path / f"in/{i}"))
    before = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        rows = file_stream(spark, str(tmp_path / "in"), "id int, price double", 1)
        totals = stage_validated(new_lakehouse(spark, "test"), rows, {"positive": "price > 0"}, "staged")
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", before)
    assert totals["positive"] == 6
