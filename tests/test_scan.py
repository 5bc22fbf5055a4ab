"""Ordered scans against plain windows, with groups that cross partition borders. Rows are made up."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators import ranking
from starloom.operators.ranking import add_row_numbers
from starloom.operators.scan import neighbours, prefix_before


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(4)
    groups = [None, "a", "b"] + [f"g{i}" for i in range(150)]  # two large groups among many small ones
    weights = [30, 400, 300] + [2] * 150
    data = [(g, i, draw.choice([None, 1, 2, 5])) for i, g in enumerate(draw.choices(groups, weights, k=1500))]
    return spark.createDataFrame(data, "g string, t int, v int")


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_neighbours_and_prefixes_match_plain_windows(rows, partitions):
    window = Window.partitionBy("g").orderBy("t")
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    found = neighbours(rows, ["g"], ["t"], ["t", "v"], partitions)
    expected = rows.select(
        "*", F.lag("t").over(window).isNotNull(), F.lead("t").over(window).isNotNull(), F.lag("t").over(window),
        F.lead("t").over(window), F.lag("v").over(window), F.lead("v").over(window),
    )
    names = ["g", "t", "v", "has_prev", "has_next", "prev_t", "next_t", "prev_v", "next_v"]
    assert sorted(map(tuple, found.select(*names).collect()), key=lambda r: r[1]) == sorted(map(tuple, expected.collect()), key=lambda r: r[1])
    sums = {"s": ("sum", "v"), "n": ("count", "v"), "m": ("max", "v")}
    found = prefix_before(rows, ["g"], [F.col("t").asc()], sums, partitions).select("t", "s", "n", "m")
    expected = rows.select("t", F.sum("v").over(before), F.count(F.lit(1)).over(before), F.max("v").over(before))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_what_crosses_borders_is_broadcast_and_bounded(rows):
    plan = neighbours(rows, ["g"], ["t"], ["v"], 5)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("partitions,chunk", [(1, 100_000), (7, 3), (60, 1)])
def test_all_ranks_match_plain_windows_where_values_cross_borders(rows, partitions, chunk, monkeypatch):
    monkeypatch.setattr(ranking, "EXPANSION_CHUNK", chunk)
    few = rows.select("g", "v", (F.col("t") % 3).alias("x"))  # many copies and long ties
    found = add_row_numbers(few, ["g"], "v", dense_col="dense", rank_col="rank", partitions=partitions)
    window = Window.partitionBy("g").orderBy(F.desc_nulls_last("v"))
    number = F.row_number().over(Window.partitionBy("g").orderBy(F.desc_nulls_last("v"), "x"))
    expected = few.select("g", "v", "x", F.dense_rank().over(window), F.rank().over(window), number)
    key = lambda r: (str(r[0]), r[5])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(map(tuple, expected.collect()), key=key)
