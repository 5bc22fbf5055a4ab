"""Document quality from a generalised additive model with pairwise interactions.

A document is described by some measures of its text. Each is cut into bins, and the model
is a table of scores per measure, plus tables for the few pairs of measures that say more
together than apart. Training boosts one shallow tree after another, going round the
measures in turn, so that none takes credit for what its neighbours explain. Scoring adds
up table entries.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import in_fold, read_table

MEASURES = (
    "log_words", "word_length", "upper_share", "digit_share", "sign_share", "comma_share", "stop_share",
    "shout_share", "bar_share", "space_share", "line_share", "other_share", "distinct_words", "distinct_lines",
)
# Classes of bytes: capitals, digits, then single characters and the rest of ASCII's signs.
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+<=>@\\^_`{}~", b",;:", b".", b"!?", b"|", b" \t", b"\n")


def _class_table() -> np.ndarray:
    table = np.zeros((256, len(_CLASSES) + 1))
    for column, members in enumerate(_CLASSES):
        table[list(members), column] = 1
    table[128:, -1] = 1  # bytes of letters beyond ASCII
    return table


def measures(texts: list[str | None]) -> np.ndarray:
    """One row of ``MEASURES`` per text; null counts as empty, and an empty text has zeros and ones."""
    counts = np.zeros((len(texts), 256))
    out = np.zeros((len(texts), len(MEASURES)))
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        counts[i] = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        words, lines = data.split(), data.split(b"\n")
        out[i, 0] = np.log1p(len(words))
        out[i, 1] = len(data) / (len(words) + 1)
        out[i, -2] = len(set(words)) / len(words) if words else 1
        out[i, -1] = len(set(lines)) / len(lines)
    out[:, 2:-2] = counts @ _class_table() / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return out


@dataclass
class Model:
    """Bin edges and scores of each measure, and scores of pairs of measures over coarser bins."""

    bias: float
    edges: list[np.ndarray]
    scores: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def predict(self, values: np.ndarray) -> np.ndarray:
        """The chance of good quality for each row of measures."""
        total = np.full(len(values), self.bias)
        for edges, scores, column in zip(self.edges, self.scores, values.T):
            total += scores[np.searchsorted(edges, column, "right")]
        bins = {i: np.searchsorted(self.coarse[i], values[:, i], "right") for pair in self.pairs for i in pair}
        for (i, j), scores in self.pairs.items():
            total += scores[bins[i], bins[j]]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def shallow_tree(up: np.ndarray, weight: np.ndarray, leaves: int = 3, prior: float = 5.0) -> np.ndarray:
    """A step for each bin, equal within each of up to ``leaves`` ranges of neighbouring bins."""
    spans = [(0, len(up))]
    while len(spans) < leaves:
        best = (1e-9, 0, 0)
        for k, (start, end) in enumerate(spans):
            g, h = np.cumsum(up[start:end]), np.cumsum(weight[start:end])
            gain = g**2 / (h + prior) + (g[-1] - g) ** 2 / (h[-1] - h + prior) - g[-1] ** 2 / (h[-1] + prior)
            if len(gain) > 1:
                cut = int(gain[:-1].argmax())
                best = max(best, (float(gain[cut]), k, start + cut + 1))
        if not best[2]:
            break
        start, end = spans[best[1]]
        spans[best[1] : best[1] + 1] = [(start, best[2]), (best[2], end)]
    step = np.empty(len(up))
    for start, end in spans:
        step[start:end] = up[start:end].sum() / (weight[start:end].sum() + prior)
    return step


def fit(
    values: np.ndarray, good: np.ndarray, rounds: int = 150, bins: int = 64, grid: int = 8, pairs: int = 6, rate: float = 0.2
) -> Model:
    """Boost tables for each measure, then for the ``pairs`` pairs that explain most of the rest."""
    good = np.asarray(good, float)
    share = (good.sum() + 0.5) / (len(good) + 1)
    quantiles = lambda n: [np.unique(np.quantile(c, np.arange(1, n) / n)) if len(c) else np.empty(0) for c in values.T]
    model = Model(float(np.log(share / (1 - share))), quantiles(bins), [], quantiles(grid), {})
    model.scores = [np.zeros(len(e) + 1) for e in model.edges]
    if not len(good) or good.min() == good.max():
        return model
    place = [np.searchsorted(e, c, "right") for e, c in zip(model.edges, values.T)]
    total = np.full(len(good), model.bias)
    for _ in range(rounds):
        for scores, at in zip(model.scores, place):
            chance = 1 / (1 + np.exp(-total))
            up = np.bincount(at, good - chance, len(scores))
            step = rate * shallow_tree(up, np.bincount(at, chance * (1 - chance), len(scores)))
            scores += step
            total += step[at]
    cells = [np.searchsorted(e, c, "right") for e, c in zip(model.coarse, values.T)]
    width = [len(e) + 1 for e in model.coarse]

    def sums(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        at = cells[i] * width[j] + cells[j]
        shape = (width[i], width[j])
        size = width[i] * width[j]
        return np.bincount(at, good - chance, size).reshape(shape), np.bincount(at, chance * (1 - chance), size).reshape(shape)

    def gain(pair: tuple[int, int]) -> float:
        up, weight = sums(*pair)
        return float((up**2 / (weight + 5)).sum())

    chosen = sorted(combinations(range(values.shape[1]), 2), key=gain, reverse=True)[:pairs]
    model.pairs = {pair: np.zeros((width[pair[0]], width[pair[1]])) for pair in chosen}
    for _ in range(rounds // 5):
        for (i, j), scores in model.pairs.items():
            up, weight = sums(i, j)
            # A tree of depth two: cut one measure, then the other within each side.
            rows = shallow_tree(up.sum(axis=1), weight.sum(axis=1), 2)
            step = np.empty_like(scores)
            for side in np.unique(rows):
                same = rows == side
                step[same] = rate * shallow_tree(up[same].sum(axis=0), weight[same].sum(axis=0), 2)
            scores += step
            total += step[cells[i], cells[j]]
    return model


def text_measures(text: Column) -> Column:
    """``measures`` of a text column, as an array of doubles."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(measures(texts.to_pylist())), pa.list_(pa.float64()))

    return measured(text)


def train(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", most: int = 10_000
) -> Model:
    """Learn from ``labels`` (``doc_id`` and ``label``, 1 for good) of ``docs``.

    At most ``most`` labelled documents are used, chosen by a hash of their ids. Null
    labels, and labels without a document, are left out, and of several texts under one id
    the first in order is used.
    """
    marks = labels.select(F.col(doc_id).alias("marked"), F.col(label).cast("int").alias("mark")).where("mark in (0, 1)")
    chosen = F.broadcast(marks.orderBy(F.xxhash64("marked")).limit(most))
    rows = docs.select(F.col(doc_id).alias("marked"), F.col(text).alias("text")).join(chosen, "marked")
    one = rows.groupBy("marked", "mark").agg(F.min("text").alias("text"))
    found = sorted(tuple(r) for r in one.select("marked", "mark", text_measures(F.col("text"))).collect())
    return fit(np.array([r[2] for r in found]).reshape(-1, len(MEASURES)), np.array([r[1] for r in found]))


def quality(text: Column, model: Model) -> Column:
    """How likely ``text`` is of good quality, from 0 to 1; a null text is scored as an empty one."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.predict(measures(texts.to_pylist())), pa.float64())

    return score(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, from a model that a third of them had no part in."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = train(docs, labels.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), quality(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
