"""Operators against brute force and hand-written cases. All rows are made up for
the tests."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starloom.operators.asof import asof_join
from starloom.operators.dedup import latest_per_key
from starloom.operators.keys import assign_keys
from starloom.operators.merge import upsert, upsert_if_newer
from starloom.operators.quality import expect_all_or_drop, rule_failure_counts
from starloom.operators.ranking import add_ranks, add_row_numbers, keep_top_k
from starloom.operators.scan import neighbours, prefix_before
from starloom.operators.scd import scd2_history


def _brute_ranks(rows):
    """Brute-force dense rank, rank per group, amounts descending, NULL last."""
    out = {}
    for g in {r[0] for r in rows}:
        vals = [r[1] for r in rows if r[0] == g]
        distinct = sorted({v for v in vals if v is not None}, reverse=True)
        for v in set(vals):
            if v is None:
                dense = len(distinct) + 1
                rank = sum(1 for x in vals if x is not None) + 1
            else:
                dense = sum(1 for x in distinct if x > v) + 1
                rank = sum(1 for x in vals if x is not None and x > v) + 1
            out[(g, v)] = (dense, rank)
    return out


def test_ranks_golden_case(spark):
    df = spark.createDataFrame([(2024, 30.0), (2024, 30.0), (2024, 10.0), (2024, None)],
                               "year int, amount double")
    got = add_row_numbers(df, ["year"], "amount", dense_col="flag", rank_col="rank_flag")
    rows = sorted((r.flag, r.rank_flag, r.row_flag) for r in got.collect())
    assert [(a, b) for a, b, _ in rows] == [(1, 1), (1, 1), (2, 3), (3, 4)]
    assert sorted(r[2] for r in rows) == [1, 2, 3, 4]
    assert rows[2][2] == 3 and rows[3][2] == 4


@pytest.mark.parametrize("seed", [1, 2])
def test_ranks_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.choice([2021, 2022, None]), rnd.choice([1.0, 2.0, 3.0, 5.0, None]), rnd.randint(0, 3))
            for _ in range(300)]
    rows += [(2021, 2.0, 0)] * 40  # a large group of exact copies
    df = spark.createDataFrame(rows, "year int, amount double, tag int")
    expected = _brute_ranks([(r[0], r[1]) for r in rows])
    ranked = add_ranks(df, ["year"], "amount").collect()
    assert len(ranked) == len(rows)
    for r in ranked:
        assert (r.flag, r.rank_flag) == expected[(r.year, r.amount)]
    numbered = add_row_numbers(df, ["year"], "amount", partitions=5).collect()
    for g in {r[0] for r in rows}:
        flags = sorted(r.row_flag for r in numbered if r.year == g)
        assert flags == list(range(1, len(flags) + 1))
    for r in numbered:
        dense, rank = expected[(r.year, r.amount)]
        ties = sum(1 for x in rows if x[0] == r.year and x[1] == r.amount)
        assert rank <= r.row_flag < rank + ties


def test_row_numbers_are_stable(spark):
    rows = [(1, float(i % 3), f"o{i}") for i in range(60)]
    df = spark.createDataFrame(rows, "g int, v double, id string")
    a = {(r.id, r.row_flag) for r in add_row_numbers(df, ["g"], "v", partitions=3).collect()}
    b = {(r.id, r.row_flag) for r in add_row_numbers(df.repartition(7), ["g"], "v", partitions=6).collect()}
    assert a == b


def test_top_k_matches_dense_rank(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b"]), float(rnd.randint(0, 20))) for _ in range(200)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = keep_top_k(df, ["g"], "v", 3, rank_col="r", dense=True).collect()
    exp = _brute_ranks(rows)
    assert len(got) == sum(1 for r in rows if exp[r][0] <= 3)
    assert all(r.r == exp[(r.g, r.v)][0] for r in got)
    ranked = keep_top_k(df, ["g"], "v", 5, rank_col="r", dense=False).collect()
    assert len(ranked) == sum(1 for r in rows if exp[r][1] <= 5)


def test_prefix_and_neighbours_cross_partitions(spark):
    df = spark.createDataFrame([(g, v, 1) for g in ["a", "b", None] for v in range(50)],
                               "g string, v int, w int")
    r = prefix_before(df, ["g"], [F.col("v").desc()], {"c": ("count", "w"), "mn": ("min", "v")},
                      partitions=7)
    assert r.filter(F.col("c") != 49 - F.col("v")).count() == 0
    n = neighbours(df, ["g"], ["v"], ["v"], partitions=7).collect()
    for row in n:
        assert row.prev_v == (row.v - 1 if row.v > 0 else None)
        assert row.next_v == (row.v + 1 if row.v < 49 else None)
        assert row.has_prev == (row.v > 0)


def test_dense_keys_follow_natural_order(spark):
    ids = [f"C{i:05d}" for i in random.Random(3).sample(range(10000), 500)]
    df = spark.createDataFrame([(i,) for i in ids], "customer_id string")
    got = {r.customer_id: r.k for r in assign_keys(df, "customer_id", "k", base=10, partitions=6).collect()}
    assert got == {c: 11 + i for i, c in enumerate(sorted(ids))}


def test_latest_per_key_and_null_keys(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 2, "y"), ("a", 2, "y"), (None, 1, "n1"), (None, 3, "n3")],
        "k string, t int, v string",
    )
    got = {(r.k, r.v) for r in latest_per_key(df, ["k"], "t").collect()}
    assert got == {("a", "y"), (None, "n3")}


def test_upsert_golden_and_ambiguous(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "x"), (3, "y")], "k int, v string")
    assert sorted(tuple(r) for r in upsert(target, source, ["k"]).collect()) == [
        (1, "a"), (2, "x"), (3, "y")
    ]
    dup = spark.createDataFrame([(2, "x"), (2, "y")], "k int, v string")
    with pytest.raises(ValueError):
        upsert(target, dup, ["k"])
    # NULL keys match NULL keys, so a second load does not insert them again.
    t2 = spark.createDataFrame([(None, "a")], "k int, v string")
    assert upsert(t2, t2, ["k"]).count() == 1
    twice = upsert(upsert(target, source, ["k"]), source, ["k"])
    assert sorted(map(tuple, twice.collect())) == [(1, "a"), (2, "x"), (3, "y")]


def test_upsert_if_newer_ignores_older_rows(spark):
    target = spark.createDataFrame([("o1", 5, "new")], "k string, t int, v string")
    late = spark.createDataFrame([("o1", 3, "old"), ("o2", 1, "x")], "k string, t int, v string")
    got = sorted(map(tuple, upsert_if_newer(target, late, ["k"], "t").collect()))
    assert got == [("o1", 5, "new"), ("o2", 1, "x")]


def test_expectations_golden(spark):
    rules = {"rule1": "product_id IS NOT NULL", "rule2": "product_name IS NOT NULL"}
    df = spark.createDataFrame([("P1", "pen"), (None, "ink"), ("P3", None), (None, None)],
                               "product_id string, product_name string")
    assert [r.product_id for r in expect_all_or_drop(df, rules).collect()] == ["P1"]
    counts = {r.rule: (r.failed_rows, r.dropped_rows) for r in rule_failure_counts(df, rules).collect()}
    assert counts == {"rule1": (2, 3), "rule2": (2, 3)}


def test_scd2_late_version_is_placed_by_sequence(spark):
    t = [datetime(2024, 1, d) for d in (1, 2, 3)]
    df = spark.createDataFrame(
        [("P1", 1.0, t[0], datetime(2024, 2, 1)), ("P1", 3.0, t[2], datetime(2024, 2, 2)),
         ("P1", 2.0, t[1], datetime(2024, 2, 3))],
        "product_id string, price double, updated_at timestamp, _file_time timestamp",
    )
    h = sorted((r["__START_AT"], r["__END_AT"]) for r in scd2_history(df, ["product_id"], "updated_at",
                                                                 arrival_col="_file_time").collect())
    assert h == [(t[0], t[1]), (t[1], t[2]), (t[2], None)]


def test_asof_join_matches_interval_join(spark):
    versions = spark.createDataFrame(
        [("P1", datetime(2024, 1, 1), 10.0), ("P1", datetime(2024, 3, 1), 12.0),
         ("P2", datetime(2024, 2, 1), 5.0)],
        "product_id string, start timestamp, price double",
    )
    orders = spark.createDataFrame(
        [("o1", "P1", datetime(2023, 12, 31)), ("o2", "P1", datetime(2024, 1, 1)),
         ("o3", "P1", datetime(2024, 5, 1)), ("o4", "P3", datetime(2024, 5, 1)),
         ("o5", None, datetime(2024, 5, 1)), ("o5", "P2", None)],
        "order_id string, product_id string, order_date timestamp",
    )
    got = asof_join(orders, versions, "product_id", "order_date", "start", ["price"])
    res = sorted((r.order_id, r.product_id or "", r.asof_price) for r in got.collect())
    assert res == [("o1", "P1", None), ("o2", "P1", 10.0), ("o3", "P1", 12.0),
                   ("o4", "P3", None), ("o5", "", None), ("o5", "P2", None)]


def test_large_copy_groups_expand_in_chunks(spark, monkeypatch):
    from starloom.operators import ranking

    monkeypatch.setattr(ranking, "EXPANSION_CHUNK", 7)
    rows = [(2021, 2.0, 0)] * 40 + [(2021, 3.0, 1), (2021, None, 2), (2022, 1.0, 3)]
    df = spark.createDataFrame(rows, "year int, amount double, tag int")
    got = add_row_numbers(df, ["year"], "amount", dense_col="flag", rank_col="rank_flag").collect()
    assert len(got) == len(rows)
    in_2021 = sorted(r.row_flag for r in got if r.year == 2021)
    assert in_2021 == list(range(1, 43))
    copies = sorted(r.row_flag for r in got if r.amount == 2.0)
    assert copies == list(range(2, 42))
    assert {(r.flag, r.rank_flag) for r in got if r.amount == 2.0} == {(2, 2)}
    assert [(r.flag, r.rank_flag, r.row_flag) for r in got if r.amount is None] == [(3, 42, 42)]
