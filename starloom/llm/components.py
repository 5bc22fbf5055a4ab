"""Connected components of a graph given by its links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import stored


def smallest_reachable(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size`` - 1 in memory, the smallest node that links lead to."""
    label = np.arange(size)
    while len(left):
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            break
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
    return label


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link to another.

    ``links`` has two columns of one type, the linked nodes; repeated links, links of a
    node to itself and either direction are fine. Returns ``node`` and ``component``, a
    node that all nodes of a component share (which of them is not defined).

    Each pass lets every node choose the neighbour, or itself, that comes first in an
    order drawn anew for the pass, and merges it into that neighbour. This removes a
    constant share of the nodes, so long chains and large stars alike take few passes,
    and a node with very many links is an aggregate with partial sums.
    """
    a, b = links.columns
    ends = F.array(F.struct(F.col(a).alias("x"), F.col(b).alias("y")), F.struct(F.col(b).alias("x"), F.col(a).alias("y")))
    both = links.where(F.col(a) != F.col(b)).select(F.inline(ends))
    edges = stored(both.distinct(), "links")
    places = None
    turn = 0
    while not edges.isEmpty():
        turn += 1
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)), F.col(c).alias("v"))
        chosen = stored(
            edges.groupBy("x").agg(F.min(order("y")).alias("y"))
            .select("x", F.least(F.col("y"), order("x"))["v"].alias("to")),
            "choices",
        )
        if places is None:
            places = chosen.select(F.col("x").alias("node"), F.col("to").alias("component"))
        else:
            moved = chosen.select(F.col("x").alias("component"), "to")
            places = stored(
                places.join(moved, "component", "left")
                .select("node", F.coalesce("to", "component").alias("component")),
                "places",
            )
        merged = (
            edges.join(chosen.withColumnRenamed("to", "a"), "x")
            .select("a", F.col("y").alias("x"))
            .join(chosen.withColumnRenamed("to", "b"), "x")
            .where("a != b")
        )
        edges = stored(merged.select(F.col("a").alias("x"), F.col("b").alias("y")).distinct(), "links")
    if places is None:
        return edges.select(F.col("x").alias("node"), F.col("y").alias("component"))
    return places
