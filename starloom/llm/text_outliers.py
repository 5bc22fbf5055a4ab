"""Quality rules for texts, and robust outliers among the texts that pass them.

The base rules reject texts with few words or much repetition. The others are described by
five statistics, transformed to be roughly normal. For each language and source, the
minimum covariance determinant gives their centre and spread: start from the texts near
the medians, then again and again take the half that is nearest by Mahalanobis distance
and work out centre and covariance from that half alone. Junk then cannot widen the
yardstick it is measured with. A text is rejected if it lies too far from its group.

All of it is DataFrame expressions and aggregates, so a group of any size is summed up in
parts before its rows meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import read_table, stored

WORD_BREAK = r"[\x20\x09-\x0D]+"
WINDOW = 5


def _repeated_words(hashes: Column) -> Column:
    """Words in windows whose hash occurs again in the array ``hashes`` of a text's windows."""
    # Sorted with their places, equal windows are neighbours.
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    next_to = F.zip_with(
        placed,
        F.concat(F.slice(placed, 2, F.greatest(F.size(placed) - 1, F.lit(0))), F.slice(placed, 1, 1)),
        lambda a, b: F.struct(a["i"].alias("i"), b["i"].alias("j"), (a["h"] == b["h"]).alias("same")),
    )
    pairs = F.filter(next_to, lambda x: x["same"])
    places = F.sort_array(F.array_distinct(F.flatten(F.transform(pairs, lambda x: F.array(x["i"], x["j"])))))
    # Each repeated window covers words up to the next one, the last its whole length.
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["sum"] + F.least(F.lit(WINDOW), i - a["last"])).alias("sum"), i.alias("last")),
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(covered["sum"])


def with_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``doc_id``, ``groups`` and the counts that the rules use, one row per row of ``docs``."""
    named = docs.select(
        F.col(doc_id).alias("doc_id"), *[F.col(g).alias(f"g{i}") for i, g in enumerate(groups)],
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    words = F.filter(F.split("text", WORD_BREAK), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    sized = named.select(
        "doc_id", *[f"g{i}" for i in range(len(groups))],
        F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    last = F.size("hashes") - WINDOW + 1
    windows = F.when(
        last > 1,
        F.transform(
            F.slice("hashes", 1, F.greatest(last, F.lit(0))),
            lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<long>"))
    counted = sized.select(
        "doc_id", *[f"g{i}" for i in range(len(groups))],
        F.size("hashes").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    return counted.withColumn("n_repeat_words", _repeated_words(F.col("windows"))).drop("windows")


# Transformed statistics: logs of sizes and of rates, which are skewed otherwise. The second
# number is the least spread (standard deviation) that a group is taken to have in it, since
# a clean group often has no symbols or repeats at all.
FEATURES = (
    ("ln(greatest(n_words, 1))", 1.0),
    ("ln((word_chars + 1) / greatest(n_words, 1))", 0.1),
    ("ln(1 + 100 * n_symbols / greatest(n_words, 1))", 0.5),
    ("ln(1 + 100 * n_dup_lines / greatest(n_words, 1))", 0.5),
    ("ln(1 + 100 * n_repeat_words / greatest(n_words, 1))", 0.8),
)
_SIZE = len(FEATURES)
# The covariance of the nearest half of five normal variables is smaller than that of all by this factor.
_HALF_SPREAD = 1.92


# Up to so many groups, their estimates (20 numbers each) are sent to every task, so that the rows of a
# large group stay where they are. More groups are joined by key.
FEW_GROUPS = 100_000


def _beside(rows: DataFrame, groups: DataFrame, few: bool) -> DataFrame:
    return rows.join(F.broadcast(groups) if few else groups, "key")


def _with_distance(rows: DataFrame, groups: DataFrame, few: bool) -> DataFrame:
    """``rows`` with their squared Mahalanobis distance from the centre of their group.

    ``groups`` has the centre ``m0``... and the lower triangle ``l00``, ``l10``... that, times
    its own transpose, is the covariance. Solving for it row by row gives the distance.
    """
    out = _beside(rows, groups, few)
    for i in range(_SIZE):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"z{j}")
        out = out.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    distance = sum((F.col(f"z{i}") ** 2 for i in range(_SIZE)), F.lit(0.0))
    return out.select("key", *[f"x{i}" for i in range(_SIZE)], *[c for c in rows.columns if c not in ("key", *[f"x{i}" for i in range(_SIZE)])], distance.alias("distance"))


def _estimates(nearest: DataFrame) -> DataFrame:
    """Centre and triangle of each group from its nearest rows, spread out to stand for all."""
    pairs = [(i, j) for i in range(_SIZE) for j in range(i + 1)]
    out = nearest.groupBy("key").agg(
        *[F.avg(f"x{i}").alias(f"m{i}") for i in range(_SIZE)],
        *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in pairs],
    )
    for i, j in pairs:
        rest = _HALF_SPREAD * F.col(f"c{i}{j}")
        if i == j:
            rest = rest + FEATURES[i][1] ** 2
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        # With the least spread added, the diagonal stays positive but for rounding.
        entry = F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j else rest / F.col(f"l{j}{j}")
        out = out.withColumn(f"l{i}{j}", entry)
    return out.select("key", *[f"m{i}" for i in range(_SIZE)], *[f"l{i}{j}" for i, j in pairs])


def robust_groups(rows: DataFrame, few: bool, steps: int = 5) -> DataFrame:
    """Centre and spread of each ``key`` by minimum covariance determinant.

    ``rows`` has ``key`` and ``x0``... Every step keeps the nearest half of a group, by the
    estimates so far. That never makes the determinant of their covariance larger, but for
    the least spread that is added to it. ``few`` says that there are few groups.
    """
    zero = [F.lit(0.0).alias(f"l{i}{j}") if i != j else F.lit(FEATURES[i][1]).alias(f"l{i}{i}") for i in range(_SIZE) for j in range(i + 1)]
    groups = rows.groupBy("key").agg(*[F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in range(_SIZE)]).select("*", *zero)
    for _ in range(steps):
        far = _with_distance(rows, groups, few)
        halves = far.groupBy("key").agg(F.percentile_approx("distance", 0.5).alias("half"))
        groups = stored(_estimates(_beside(far, halves, few).where("distance <= half")), "groups")
    return groups


def judged(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source"), most: float = 40.0
) -> DataFrame:
    """Every row of ``docs`` with its statistics and verdict.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``distance``, the squared distance from
    its group (null if the base rules failed). A text is kept if that is at most ``most``.
    Null texts count as empty and fail. Null languages or sources form groups of their own.
    """
    names = [f"g{i}" for i in range(len(groups))]
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = stored(
        with_statistics(docs, doc_id, text, groups)
        .withColumn("key", F.to_json(F.struct(*names)))
        .withColumn("base_failed", base_failed).drop(*names),
        "statistics",
    ).select("*", *[F.expr(f).alias(f"x{i}") for i, (f, _) in enumerate(FEATURES)])
    passed = counted.where("not base_failed")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    few = passed.select("key").distinct().count() <= FEW_GROUPS
    estimates = robust_groups(passed.select("key", *[f"x{i}" for i in range(_SIZE)]), few)
    far = _with_distance(passed, estimates, few)
    return far.select(*columns, (F.col("distance") <= most).alias("kept"), "distance").unionByName(
        counted.where("base_failed").select(*columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    )


def document_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules over all documents."""
    return judged(read_table(spark, folder, "documents"))
