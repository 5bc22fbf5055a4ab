"""Hard negatives: vectors of another label that score just below an anchor's positives.

Scores are inner products, which have no triangle inequality. Each vector therefore gets one
more component that brings all to the same length. Distances to an anchor, whose own extra
component is 0, then order the vectors as their inner products do, and a cover tree can hold
them: each node has a centre and a covering radius, and its children's centres lie further
apart than their radii. The radius bounds the inner products of all vectors below a node.

The vectors are dealt into blocks, each with a tree of its own, that every anchor visits. It
visits nodes with the highest bound first, leaves out those outside the wanted window of
scores, and computes the scores in the leaves it reaches exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import stored

_LABEL_PARTS = 16


class CoverTree:
    """Vectors of whole numbers with labels and ids; equal vectors of one label are one entry.

    Below the root, labels are kept apart in up to 16 parts, so that a search for one label
    reads little of the others. A node stays a leaf if its children would not reach much less far
    than itself: then the vectors have no structure that a search could use.
    """

    def __init__(self, vectors: np.ndarray, labels: list, ids: list[list], leaf: int = 256, width: int = 16):
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        self.cap = float(lengths.max())
        points = np.column_stack([vectors, np.sqrt(self.cap - lengths)])
        number = {label: i for i, label in enumerate(dict.fromkeys(labels))}
        codes = np.array([number[label] for label in labels])
        self.number = number
        self.centres: list[int] = []
        self.radii: list[float] = []
        self.below: list[list[int] | np.ndarray | slice] = []  # child nodes, or the entries of a leaf
        self.parts: dict[int, int] = {}
        waiting = []
        for part in range(min(_LABEL_PARTS, len(number))):
            members = np.flatnonzero(codes % _LABEL_PARTS == part)
            self.parts[part] = self._node(members[0], self._distances(points, members, members[0]).max())
            waiting.append((self.parts[part], members))
        while waiting:
            node, members = waiting.pop()
            if len(members) <= leaf or self.radii[node] == 0:
                self.below[node] = members
                continue
            near = self._distances(points, members, self.centres[node])
            owner, chosen = np.zeros(len(members), int), [self.centres[node]]
            while len(chosen) < width and near.max() > self.radii[node] / 2:
                furthest = members[near.argmax()]
                distance = self._distances(points, members, furthest)
                closer = distance < near
                owner[closer], near[closer] = len(chosen), distance[closer]
                chosen.append(furthest)
            if near.max() > 0.7 * self.radii[node]:
                self.below[node] = members
                continue
            children = []
            for i, centre in enumerate(chosen):
                mine = owner == i
                if mine.any():
                    children.append(self._node(centre, near[mine].max()))
                    waiting.append((children[-1], members[mine]))
            self.below[node] = children
        self.middle = vectors[self.centres]
        self.reach = np.array(self.radii)
        leaves = [node for node, below in enumerate(self.below) if not isinstance(below, list)]
        order = np.concatenate([self.below[node] for node in leaves])
        end = 0
        for node in leaves:  # entries of one leaf lie side by side
            start, end = end, end + len(self.below[node])
            self.below[node] = slice(start, end)
        # Products of numbers of this length are whole, and exact in the smaller type.
        self.vectors = vectors[order].astype(np.float32 if self.cap < 1 << 24 else np.float64)
        self.codes, self.ids = codes[order], [ids[i] for i in order.tolist()]

    def _node(self, centre: int, radius: float) -> int:
        self.centres.append(int(centre))
        self.radii.append(float(radius))
        self.below.append([])
        return len(self.centres) - 1

    def _distances(self, points: np.ndarray, members: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(np.maximum(2 * (self.cap - points[members] @ points[centre]), 0))

    def bounds(self, anchor: np.ndarray) -> tuple[list[float], list[float]]:
        """The lowest and highest inner product with ``anchor`` that each node may hold."""
        both = float(anchor @ anchor) + self.cap
        distance = np.sqrt(np.maximum(both - 2 * (self.middle @ anchor), 0))
        slack = 1 + 1e-7 * both  # more than rounding can add up to
        low = (both - (distance + self.reach) ** 2) / 2 - slack
        high = (both - np.maximum(distance - self.reach, 0) ** 2) / 2 + slack
        return low.tolist(), high.tolist()

    def best(
        self, anchor: np.ndarray, bounds: tuple[list[float], list[float]], count: int, label, same: bool, without=None,
        least: float = -np.inf, most: float = np.inf, known: dict[int, np.ndarray] | None = None,
    ) -> list[tuple[float, object]]:
        """The first ``count`` (score, id) of the same or another label with scores in [least, most].

        ``known`` keeps the scores of the leaves visited, for further searches by the same anchor.
        """
        known = {} if known is None else known
        low, high = bounds
        code = self.number.get(label, -1)
        if same and code < 0:
            return []
        roots = [self.parts[code % _LABEL_PARTS]] if same else self.parts.values()
        queue = [(-high[n], n) for n in roots if high[n] >= least and low[n] <= most]
        heapq.heapify(queue)
        found: list[tuple[float, object]] = []  # (negative score, id)
        while queue:
            bound, node = heapq.heappop(queue)
            if len(found) == count and bound > found[-1][0]:
                break
            below = self.below[node]
            if isinstance(below, list):
                for n in below:
                    if high[n] >= least and low[n] <= most:
                        heapq.heappush(queue, (-high[n], n))
                continue
            if node not in known:
                scores = self.vectors[below] @ anchor.astype(self.vectors.dtype)
                known[node] = np.where((self.codes[below] == code) == same, scores, np.nan)
            scores = known[node]
            lowest = max(least, -found[-1][0]) if len(found) == count else least
            fits = np.flatnonzero((scores >= lowest) & (scores <= most))
            entries, scores = below.start + fits, scores[fits].astype(float)
            if len(scores) > count + 1:  # one more, in case the anchor is among them
                enough = scores >= np.partition(scores, -count - 1)[-count - 1]
                entries, scores = entries[enough], scores[enough]
            for entry, score in zip(entries.tolist(), scores.tolist()):
                found += [(-score, i) for i in self.ids[entry] if i != without]
            found = sorted(found)[:count]
        return [(-score, i) for score, i in found]


def _visit(
    batches: Iterator[pa.RecordBatch], positives: int, negatives: int, ratio: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """Search each block for the anchors that follow its vectors.

    An anchor without ``known`` positives looks for them; one with them looks for negatives.
    """
    place, tree, waiting = None, None, []
    for batch in batches:
        out = []
        asks = batch["anchor"].is_valid().to_numpy(zero_copy_only=False)
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)] + [asks])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            if place != tuple(keys[:3, start]):
                place, tree, waiting = tuple(keys[:3, start]), None, []
            vectors = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(end - start, -1)
            if not keys[3, start]:
                waiting.append((vectors, part["label"].to_pylist(), part["ids"].to_pylist()))
                continue
            if tree is None and waiting:
                some, labels, ids = zip(*waiting)
                tree, waiting = CoverTree(np.concatenate(some), sum(labels, []), sum(ids, [])), []
            if tree is not None:
                names = ("anchor", "label", "ids", "known")
                for vector, *row in zip(vectors, *(part[n].to_pylist() for n in names)):
                    out += _ask(tree, vector, *row, positives, negatives, ratio)
        types = [pa.int64(), pa.float64(), batch.schema.field("ids").type.value_type, pa.float64()]
        columns = [list(c) for c in zip(*out)] or [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["anchor", "wanted", "id", "score"])


def _ask(
    tree: CoverTree, vector: np.ndarray, anchor: int, label, ids: list, known: list[dict] | None,
    positives: int, negatives: int, ratio: tuple[int, int],
) -> Iterator[tuple]:
    """What one anchor finds in one tree, as (anchor, positive score or None, id, score)."""
    bounds = tree.bounds(vector)
    if known is None:
        for score, found in tree.best(vector, bounds, positives, label, True, ids[0]):
            yield anchor, None, found, score
        return
    scores: dict[int, np.ndarray] = {}
    for wanted in {p["score"] for p in known}:
        least = -(-ratio[0] * wanted // ratio[1])  # the smallest whole number in the window
        if least <= wanted:
            for score, found in tree.best(vector, bounds, negatives, label, False, None, least, wanted, scores):
                yield anchor, wanted, found, score


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 5, ratio: tuple[int, int] = (80, 100), scale: int = 256,
    block: int = 1 << 17, anchors_per_task: int = 1 << 16,
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score close below it.

    A component x counts as floor(``scale`` * x), and a score is the inner product of these
    whole numbers (exact up to 2^53). Positives are the anchor's ``positives`` best other rows
    of its label. Negatives are the ``negatives`` best rows of other labels that score no more
    than the positive and at least ``ratio`` of it. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows with a null id, label or vector, or with a null or non-finite
    component, take no part; vectors of different length don't meet.

    ``block`` vectors are searched at once, by up to ``anchors_per_task`` anchors.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))  # NaN is above infinity
    usable = F.coalesce(F.forall(embedding, finite), F.lit(False))
    rows = stored(
        vectors.where(usable & F.col(vec_id).isNotNull() & F.col(label).isNotNull()).select(
            F.col(vec_id).alias("id"), F.col(label).alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
            F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "vectors",
    )
    # Of equal vectors with one label, only the smallest ids can be among the best.
    equal = Window.partitionBy("label", "vector").orderBy("id", "row")
    entries = stored(
        rows.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= max(positives + 1, negatives))
        .groupBy("label", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids")),
        "entries",
    )
    asking = rows.where("asks")
    blocks, turns = max(1, -(-entries.count() // block)), max(1, -(-asking.count() // anchors_per_task))
    id_type = rows.schema["id"].dataType.simpleString()
    known_type = f"array<struct<id: {id_type}, score: double>>"
    searched = entries.select(
        F.size("vector").alias("size"), F.pmod(F.xxhash64("vector", "label"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"), F.lit(None).cast("long").alias("anchor"),
        "label", "vector", "ids", F.lit(None).cast(known_type).alias("known"),
    )

    def search(anchors: DataFrame) -> DataFrame:
        asked = anchors.select(
            F.size("vector").alias("size"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
            F.pmod(F.xxhash64("row"), F.lit(turns)).cast("int").alias("turn"), F.col("row").alias("anchor"),
            "label", "vector", F.array("id").alias("ids"), "known",
        )
        together = searched.unionByName(asked).repartition("size", "block", "turn")
        return together.sortWithinPartitions("size", "block", "turn", F.col("anchor").asc_nulls_first()).mapInArrow(
            lambda batches: _visit(batches, positives, negatives, ratio), f"anchor long, wanted double, id {id_type}, score double"
        )

    def first(found: DataFrame, count: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    near = first(search(asking.withColumn("known", F.lit(None).cast(known_type))), positives, "anchor")
    known = stored(near.groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("known")), "positives")
    anchors = asking.join(known.withColumnRenamed("anchor", "row"), "row")
    below = first(search(anchors), negatives, "anchor", "wanted")
    pairs = anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"), F.inline("known").alias("positive_id", "wanted"))
    whole = lambda name: F.col(name).cast("long")
    return pairs.join(below, ["anchor", "wanted"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
        whole("wanted").alias("positive_score"), whole("score").alias("negative_score"),
    )
