"""Queries whose result is open in places, checked by their laws."""

from pyspark.sql import functions as F

from starloom.plans import audits, rankings, reports
from tests.compare import duckdb_views


def test_all_ranks_laws(spark, odd):
    df = rankings.orders_all_ranks_by_year(spark, odd)
    rows = df.select("year", "total_amount", "flag", "rank_flag", "row_flag").collect()
    groups = {}
    for r in rows:
        assert r.flag <= r.rank_flag <= r.row_flag
        groups.setdefault(r.year, []).append(r)
    for g in groups.values():
        assert sorted(r.row_flag for r in g) == list(range(1, len(g) + 1))
        assert max(r.rank_flag for r in g) <= len(g)
        by_amount = {}
        for r in g:
            by_amount.setdefault(r.total_amount, set()).add((r.flag, r.rank_flag))
        assert all(len(v) == 1 for v in by_amount.values())


def test_row_numbers_follow_amounts(spark, small):
    rows = rankings.orders_row_number_by_year(spark, small).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.year, []).append(r)
    for g in groups.values():
        ordered = sorted(g, key=lambda r: r.row_flag)
        amounts = [r.total_amount for r in ordered]
        non_null = [a for a in amounts if a is not None]
        assert non_null == sorted(non_null, reverse=True)
        assert amounts[len(non_null):] == [None] * (len(amounts) - len(non_null))


def test_preview_is_ten_distinct_latest_rows(spark, small):
    latest = {tuple(r) for r in audits.latest_customer_per_id(spark, small).collect()}
    preview = audits.customers_preview(spark, small).collect()
    assert len(preview) == min(10, len(latest))
    assert len({r.customer_id for r in preview}) == len(preview)
    assert all(tuple(r) in latest for r in preview)


def test_distinct_buyers_within_five_percent(spark, small):
    con = duckdb_views(small)
    exact = dict(con.sql(
        "SELECT CAST(year(coalesce(try_strptime(order_date, '%Y-%m-%d %H:%M:%S'), "
        "try_strptime(order_date, '%Y-%m-%d'))) AS INTEGER), count(DISTINCT customer_id) "
        "FROM order_feed GROUP BY 1").fetchall())
    for r in audits.distinct_buyers_per_year_approx(spark, small).collect():
        assert abs(r.buyers_approx - exact[r.year]) <= 0.05 * exact[r.year]


def test_quantiles_within_rank_error(spark, small):
    fact = reports.star_frames(spark, small).fact.filter(
        F.col("year").isNotNull() & F.col("total_amount").isNotNull()
    )
    amounts = {}
    for r in fact.select("year", "total_amount").collect():
        amounts.setdefault(r.year, []).append(r.total_amount)
    for r in reports.order_amount_quantiles_per_year_approx(spark, small).collect():
        vals = sorted(amounts[r.year])
        n = len(vals)
        assert r.amounts == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = -(-q * n // 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_partitioned_orders_prune_by_year(spark, small):
    from starloom.plans.curated import silver_orders_partitioned_by_year

    table = silver_orders_partitioned_by_year(spark, small)
    plan = table.filter(F.col("year") == 2024)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    assert table.filter(F.col("year") == 2024).inputFiles()
    assert all("year=2024" in f for f in table.filter(F.col("year") == 2024).inputFiles())


def test_brand_upper_is_full_unicode_and_idempotent(spark, odd):
    from starloom.plans.curated import product_brand_upper

    for r in product_brand_upper(spark, odd).collect():
        assert r.brand_upper == (r.brand.upper() if r.brand is not None else None)
