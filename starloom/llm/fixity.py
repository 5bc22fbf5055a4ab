"""Fixity audits of web archives: find damaged records by comparing hash trees.

Each replica of an archive is summed up once. Its records are hashed, the hashes of the
records in one stretch of offsets are hashed together, and so on up to one root for each
file. Two replicas agree where their roots do. Where they don't, an audit goes down the
branches that differ and reads nothing of the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import stored


def hash_tree(
    records: DataFrame, file: str = "warc_file", offset: str = "record_offset", content: str = "record",
    stretch: int = 1 << 26, fanout: int = 16,
) -> DataFrame:
    """All nodes of the hash trees over ``records``: ``file``, ``level``, ``place`` and ``digest``.

    On level 0, ``place`` is a record's offset and ``digest`` the SHA-256 of its bytes. A node
    on level 1 covers ``stretch`` bytes of offsets, and one above it ``fanout`` nodes, so no
    node has more children than fit there. Each file has one node on the highest level. A
    null content counts as no bytes, and records with a null file or offset are left out.
    Records that repeat an offset are hashed one after the other.
    """
    level = stored(
        records.where(F.col(file).isNotNull() & F.col(offset).isNotNull()).select(
            F.col(file).alias("file"), F.lit(0).alias("level"), F.col(offset).cast("long").alias("place"),
            F.sha2(F.coalesce(F.col(content).cast("binary"), F.lit(b"")), 256).alias("digest"),
        ),
        "digests",
    )
    tree, width, number = level, stretch, 0
    top = level.agg(F.max("place")).first()[0]
    while top is not None:
        number += 1
        children = F.sort_array(F.collect_list(F.struct("place", "digest")))
        joined = F.array_join(F.transform(children, lambda x: F.concat_ws(":", x["place"].cast("string"), x["digest"])), ",")
        level = stored(
            level.groupBy("file", F.floor(F.col("place") / width).alias("above"))
            .agg(F.sha2(joined, 256).alias("digest"))
            .select("file", F.lit(number).alias("level"), F.col("above").alias("place"), "digest"),
            "digests",
        )
        tree = tree.unionByName(level)
        top = top // width or None
        width = fanout
    return tree


def differences(left: DataFrame, right: DataFrame, stretch: int = 1 << 26, fanout: int = 16) -> DataFrame:
    """Records that differ between two replicas, from their ``hash_tree`` with the same parameters.

    Returns ``file``, ``record_offset``, ``left_digest``, ``right_digest`` and ``problem``:
    ``changed``, or ``missing_left`` or ``missing_right`` if only the other replica has a
    record there. A record whose offset moved is missing at one place on each side.

    Trees of different height are compared from the top of the lower one, where both have nodes.
    """
    tops = [t.agg(F.max("level")).first()[0] or 0 for t in (left, right)]
    keys = ["file", "place"]
    suspects: DataFrame | None = None
    for number in range(min(tops), -1, -1):
        sides = []
        for tree, name in ((left, "left_digest"), (right, "right_digest")):
            nodes = tree.where(F.col("level") == number)
            if suspects is not None:
                above = F.floor(F.col("place") / (stretch if number == 0 else fanout)).alias("above")
                nodes = nodes.select("*", above).join(suspects, ["file", "above"], "left_semi")
            same_place = F.sort_array(F.collect_list("digest"))  # more than one only for repeated offsets
            sides.append(nodes.groupBy(*keys).agg(F.array_join(same_place, ",").alias(name)))
        unequal = stored(
            sides[0].join(sides[1], keys, "full").where(~F.col("left_digest").eqNullSafe(F.col("right_digest"))), "unequal"
        )
        suspects = unequal.select("file", F.col("place").alias("above"))
    return unequal.select(
        "file", F.col("place").alias("record_offset"), "left_digest", "right_digest", _problem().alias("problem")
    )


def _problem() -> Column:
    return (
        F.when(F.col("left_digest").isNull(), "missing_left")
        .when(F.col("right_digest").isNull(), "missing_right").otherwise("changed")
    )


def audit(left: DataFrame, right: DataFrame, **columns: str) -> DataFrame:
    """``differences`` between two replicas, given as tables of records (see ``hash_tree``)."""
    return differences(hash_tree(left, **columns), hash_tree(right, **columns))
