"""Table store behaviour on rows made up for the tests."""

import pytest

from starloom.operators.merge import upsert
from starloom.plans.common import new_lakehouse
from starloom.sources.tables import Lakehouse


def test_rewriting_a_partitioned_table_replaces_every_partition(spark):
    lake = new_lakehouse(spark, "test")
    first = spark.createDataFrame([(1, 2021), (2, 2022)], "id int, year int")
    lake.write(first, "silver", "t", partition_by=["year"])
    second = spark.createDataFrame([(3, 2022), (4, None)], "id int, year int")
    table = lake.write(second, "silver", "t", partition_by=["year"])
    assert sorted((r.id, r.year) for r in table.collect()) == [(3, 2022), (4, None)]


def test_rewriting_a_table_by_name_sees_new_contents(spark):
    lake = new_lakehouse(spark, "test")
    lake.write(spark.createDataFrame([(1,)], "id int"), "silver", "u")
    table = lake.write(spark.createDataFrame([(2,), (3,)], "id int"), "silver", "u")
    assert sorted(r.id for r in table.collect()) == [2, 3]


def test_columns_that_are_new_in_a_rewrite_are_read_back(spark):
    lake = new_lakehouse(spark, "test")
    lake.write(spark.createDataFrame([(1,)], "id int"), "gold", "g")
    table = lake.write(spark.createDataFrame([(1, "web")], "id int, channel string"), "gold", "g")
    assert [tuple(r) for r in table.collect()] == [(1, "web")]


def test_an_empty_partitioned_table_keeps_its_schema_after_a_restart(spark):
    lake = new_lakehouse(spark, "test")
    empty = spark.createDataFrame([], "id int, year int")
    assert lake.write(empty, "silver", "e", partition_by=["year"]).count() == 0
    spark.sql(f"DROP TABLE {lake.name('silver', 'e')}")  # as if the session's catalog was new
    assert lake.exists("silver", "e", ["year"])
    assert dict(lake.read("silver", "e").dtypes) == {"id": "int", "year": "int"}


@pytest.mark.parametrize("step", ["_publish", "_mark_published", "register"])
def test_an_interrupted_upsert_loses_nothing_and_can_run_again(spark, monkeypatch, step):
    """Rows move between years, one year empties, and one row has no year."""
    lake = new_lakehouse(spark, "test")
    columns = "id int, name string, year int"

    def load(rows, columns=columns):
        merge = lambda current, new: upsert(current, new, ["id"])
        return lake.upsert(spark.createDataFrame(rows, columns), "gold", "f", ["id"], "year", merge)

    load([(1, "a", 2020), (2, "b", 2021), (3, "c", 2021), (4, "d", None)])
    change = [(1, "a2", 2021), (4, "d2", 2022), (5, "e", None)]

    def fail(*args, **kwargs):
        raise OSError("stopped for the test")

    with monkeypatch.context() as broken:
        broken.setattr(lake, step, fail)
        with pytest.raises(OSError):
            load(change)
    expected = [(1, "a2", 2021), (2, "b", 2021), (3, "c", 2021), (4, "d2", 2022), (5, "e", None)]
    for _ in range(2):
        assert sorted(tuple(r) for r in load(change).collect()) == expected
    # A later session finds the same rows, and a new column reaches the table.
    spark.sql(f"DROP TABLE {lake.name('gold', 'f')}")
    later = Lakehouse(spark, lake.root, lake.namespace)
    assert later.exists("gold", "f", ["year"])
    assert sorted(tuple(r) for r in later.read("gold", "f").collect()) == expected
    load([(2, "b2", 2021, "web")], f"{columns}, channel string")
    found = {r.id: (r.name, r.channel) for r in lake.read("gold", "f").collect()}
    assert found == {1: ("a2", None), 2: ("b2", "web"), 3: ("c", None), 4: ("d2", None), 5: ("e", None)}


def test_text_partitions_keep_their_values(spark):
    lake = new_lakehouse(spark, "test")
    merge = lambda current, new: upsert(current, new, ["id"])
    for rows in ([(1, "007")], [(2, "it's 50%"), (3, "007")]):
        table = lake.upsert(spark.createDataFrame(rows, "id int, part string"), "gold", "p", ["id"], "part", merge)
    assert sorted(tuple(r) for r in table.collect()) == [(1, "007"), (2, "it's 50%"), (3, "007")]


def test_a_declared_table_can_be_opened_later_and_filled(spark):
    lake = new_lakehouse(spark, "test")
    rows = spark.createDataFrame([(1, 3)], "id int, bucket int")
    lake.declare(rows.schema, "gold", "d", ["bucket"])
    spark.sql(f"DROP TABLE {lake.name('gold', 'd')}")
    assert lake.exists("gold", "d", ["bucket"]) and lake.read("gold", "d").count() == 0
    merge = lambda current, new: upsert(current, new, ["id"])
    assert [tuple(r) for r in lake.upsert(rows, "gold", "d", ["id"], "bucket", merge).collect()] == [(1, 3)]
