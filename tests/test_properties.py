"""Properties over generated inputs (all rows made up by the generators)."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.operators.merge import upsert
from starloom.operators.scd import END, START, fold_changes, scd2_history

SCHEMA = "product_id string, price double, updated_at timestamp, _file_time timestamp"
BASE = datetime(2024, 1, 1)

changes = st.lists(
    st.tuples(st.sampled_from(["P1", "P2", "P3"]), st.integers(0, 5), st.integers(0, 3),
              st.integers(0, 30)),
    min_size=1, max_size=12,
)


def _rows(items):
    return [(p, float(price), BASE + timedelta(days=day), BASE + timedelta(days=arrival))
            for p, day, price, arrival in items]


def _history_set(df):
    return sorted((r.product_id, r[START], r[END], r.price) for r in df.collect())


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=changes, cut=st.integers(0, 12))
def test_history_does_not_depend_on_batching(spark, items, cut):
    rows = _rows(items)
    whole = scd2_history(spark.createDataFrame(rows, SCHEMA), ["product_id"], "updated_at",
                         arrival_col="_file_time")
    later, earlier = rows[:cut], rows[cut:]
    history = scd2_history(spark.createDataFrame(earlier or rows[:1], SCHEMA), ["product_id"],
                           "updated_at", arrival_col="_file_time")
    folded = fold_changes(history, spark.createDataFrame(later or rows[:1], SCHEMA),
                          ["product_id"], "updated_at", arrival_col="_file_time")
    if not earlier or not later:
        folded = fold_changes(folded, spark.createDataFrame(rows, SCHEMA), ["product_id"],
                              "updated_at", arrival_col="_file_time")
    assert _history_set(folded) == _history_set(whole)
    open_rows = [r for r in _history_set(whole) if r[2] is None]
    assert len(open_rows) == len({p for p, *_ in rows})


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.dictionaries(st.integers(0, 6), st.integers(0, 9), max_size=6),
       source=st.dictionaries(st.integers(0, 6), st.integers(0, 9), min_size=1, max_size=6))
def test_upsert_twice_equals_once(spark, target, source):
    t = spark.createDataFrame(sorted(target.items()) or [(99, 0)], "k int, v int")
    s = spark.createDataFrame(sorted(source.items()), "k int, v int")
    once = upsert(t, s, ["k"])
    twice = upsert(once, s, ["k"])
    expected = dict(target or {99: 0})
    expected.update(source)
    assert sorted(map(tuple, once.collect())) == sorted(expected.items())
    assert sorted(map(tuple, twice.collect())) == sorted(expected.items())
