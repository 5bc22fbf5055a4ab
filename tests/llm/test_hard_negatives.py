"""Hard negatives against a plain search. All vectors are made up for the tests."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from starloom.llm.hard_negatives import CoverTree, hard_negatives


def usable(row):
    return row[0] is not None and row[2] is not None and row[1] is not None and all(
        x is not None and math.isfinite(x) for x in row[1]
    )


def expected(rows, anchors, scale=256):
    some = [(i, [math.floor(scale * x) for x in v], label) for i, v, label in filter(usable, rows)]
    out = set()
    for a, u, label in some:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(u, v)), i, l) for i, v, l in some if len(v) == len(u) and i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return out


def made_up(count, seed):
    draw = np.random.default_rng(seed)
    middles = draw.normal(size=(6, 8))
    rows = []
    for i in range(count):
        v = middles[i % 6] + draw.normal(size=8) * draw.choice([0.05, 0.5])
        rows.append((i, [float(x) for x in v * draw.choice([0.2, 1.0])], int(draw.integers(3))))
    return rows


def test_results_match_a_plain_search_with_copies_ties_and_odd_vectors(spark):
    rows = made_up(700, 1)
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(60)]  # one very common vector
    rows += [(2000, None, 1), (2001, [None] * 8, 1), (2002, [math.nan] * 8, 1), (2003, [math.inf] * 8, 1), (2004, [1.0] * 8, None)]
    rows += [(2005, [0.0] * 8, 1), (2010, [1.0, 0.5], 0), (2011, [1.0, 0.4], 0), (2012, [0.9, 0.4], 1), (2020, [], 0), (None, [1.0] * 8, 1)]
    random.Random(1).shuffle(rows)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit(1))
    wanted = expected(rows, {r[0] for r in rows if r[0] is not None and r[0] % 10 == 0})
    assert len(wanted) > 500
    for bounds in ({}, {"block": 90, "anchors_per_task": 20}):
        found = [tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % 10 == 0, **bounds).collect()]
        assert len(found) == len(set(found)) and set(found) == wanted
    assert hard_negatives(vectors.limit(0), F.lit(True)).collect() == []
    assert hard_negatives(vectors, F.lit(None).cast("boolean")).collect() == []


def test_radii_cover_and_bounds_hold_for_every_node():
    rows = made_up(2000, 2)
    vectors = np.floor(256 * np.array([r[1] for r in rows]))
    tree = CoverTree(vectors, [r[2] for r in rows], [[r[0]] for r in rows], leaf=20, width=4)

    def members(node):
        below = tree.below[node]
        return np.concatenate([members(n) for n in below]) if isinstance(below, list) else np.arange(below.start, below.stop)

    assert sorted(np.concatenate([members(n) for n in tree.parts.values()]).tolist()) == list(range(2000))
    assert len(tree.centres) > 50
    anchor = vectors[7]
    low, high = tree.bounds(anchor)
    for node in range(len(tree.centres)):
        scores = tree.vectors[members(node)] @ anchor
        assert low[node] <= scores.min() and scores.max() <= high[node]
