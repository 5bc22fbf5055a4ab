"""Manifests of document sets: a hash tree whose root stands for every value of every row.

The rows of one source form a tree in the order of their ids, and the roots of the sources
form another. A row that someone holds is checked by folding: its hash takes the place of
the manifest's leaf, and only the hashes on the way up to the root are computed again.

A parent's hash covers its children's from left to right. Each parent therefore keeps a
copy of the hash state as it was before each child. Folding resumes the copy before the
child that changed and adds the replacement and the siblings to its right; nothing to its
left is hashed again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import stored

FANOUT = 16
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Parent:
    """A node with the state of its hash before each of its children."""

    def __init__(self, children: Sequence[bytes]):
        self.children = children
        self.before = []
        state = sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child)

    def fold(self, slot: int, replacement: bytes) -> bytes:
        """The node's hash if the child at ``slot`` were ``replacement``."""
        state = self.before[slot].copy()
        state.update(replacement)
        state.update(b"".join(self.children[slot + 1 :]))
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return b"".join(self.children[:slot]) + b"".join(self.children[slot + 1 :])


def row_hash(*values: Column) -> Column:
    """The SHA-256 of a row: each value as its length in bytes, a colon and its text; ``-`` if null."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` by ``order``, from 0, and how ``many`` it has.

    Rows are dealt by ranges, so a tree of any size is spread over many tasks.
    """
    dealt = stored(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)),
        "numbered",
    )
    runs = dealt.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "tree", "part", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("size").over(tree).alias("many"),
    )
    return dealt.join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _families(nodes: DataFrame, fanout: int, *columns: str) -> DataFrame:
    """Neighbouring ``nodes`` under their parents; ``columns`` of each child are kept in ``children``."""
    children = F.sort_array(F.collect_list(F.struct("place", *columns)))
    return nodes.groupBy("tree", "many", F.floor(F.col("place") / fanout).alias("above")).agg(children.alias("children"))


def _parents(families: DataFrame, fanout: int) -> DataFrame:
    digest = F.sha2(F.array_join(F.col("children.digest"), "").cast("binary"), 256)
    return families.where("many > 1").select(
        "tree", F.col("above").alias("place"), F.ceil(F.col("many") / fanout).alias("many"), digest.alias("digest")
    )


def _climb(nodes: DataFrame, most: int, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The families on each level above ``nodes``, and each tree's root with the level it lies on.

    ``most`` is the size of the largest tree.
    """
    levels: list[DataFrame] = []
    roots = nodes.where("many = 1").select("tree", "digest", F.lit(0).alias("level"))
    while most > 1:
        families = stored(_families(nodes.where("many > 1"), fanout, "digest"), "families")
        levels.append(families)
        nodes = _parents(families, fanout)
        roots = roots.unionByName(nodes.where("many = 1").select("tree", "digest", F.lit(len(levels)).alias("level")))
        most = -(-most // fanout)
    return levels, stored(roots, "roots")


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """For each node below ``levels``, the way up: its slot among its siblings, its parent's, and so on.

    ``roots`` has the ``way`` up from each tree's root and any other columns, which all nodes get.
    """
    end = lambda level: roots.where(F.col("level") == level).withColumn("place", F.lit(0).cast("long")).drop("level", "digest")
    ways = end(len(levels))
    for level in range(len(levels) - 1, -1, -1):
        families = levels[level].select("tree", F.col("above").alias("place"), F.col("children.digest").alias("digests"), "children")
        one = F.struct(F.col("slot").cast("int").alias("slot"), F.col("digests").alias("digests"))
        below = (
            families.join(ways, ["tree", "place"])
            .select(*ways.columns, "digests", F.posexplode("children").alias("slot", "child"))
            .withColumns({"place": F.col("child.place"), "way": F.concat(F.array(one), F.col("way"))})
        )
        ways = below.select(*ways.columns).unionByName(end(level))
    return ways


def _folded(claims: pa.Array, leaves: pa.Array, alone: pa.Array, ways: pa.Array) -> pa.Array:
    """For the leaves of one family: the hash of their proof, and the root that each claim leads to."""
    parent = lru_cache(maxsize=256)(Parent)  # neighbouring families share most of their way up
    out = []
    for claimed, digests, root, way in zip(claims, leaves, alone, ways):
        steps = [(s["slot"], parent(tuple(d.encode() for d in s["digests"]))) for s in way.as_py()]
        own = Parent([d.encode() for d in digests.as_py()])
        upper = b"".join(p.siblings(slot) for slot, p in steps)
        found = []
        for slot, claim in enumerate(claimed.as_py()):
            node = claim.encode() if root.as_py() else own.fold(slot, claim.encode())
            for at, p in steps:
                node = p.fold(at, node)
            found.append({"proof": sha256(own.siblings(slot) + upper).hexdigest(), "folded": node.decode()})
        out.append(found)
    return pa.array(out, pa.list_(pa.struct([("proof", pa.string()), ("folded", pa.string())])))


def manifest(
    rows: DataFrame, leaf: Column, claimed: Column | None = None, row_id: str = "doc_id", group: str = "source",
    fanout: int = FANOUT,
) -> DataFrame:
    """The manifest of ``rows``, and what it says of a copy of each of them.

    ``leaf`` is the hash of a row (see ``row_hash``), ``claimed`` that of the copy to check,
    by default the same. Every ``fanout`` neighbours, by ``row_id`` within their ``group``
    and then by ``group``, have one parent; the last parent of a level may have fewer.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of the group), ``root``, ``proof_sha256`` (of all
    siblings on the way up), ``folded_root`` (to which the claimed hash leads) and
    ``verified``, whether that is the root. Null ids and the null group come first, rows
    with equal ids follow by their hashes, and no rows give no result.
    """
    hashed = stored(
        rows.select(
            F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(row_id).alias("id"),
            leaf.alias("digest"), (leaf if claimed is None else claimed).alias("claim"),
        ),
        "hashes",
    )
    leaves = _numbered(hashed, ["id", "digest"])
    families = stored(_families(leaves, fanout, "digest", "claim", "id"), "families")
    most = families.agg(F.max("many")).first()[0] or 1
    levels, upper = _climb(_parents(families, fanout), -(-most // fanout), fanout)
    single = families.where("many = 1").select("tree", F.col("children.digest")[0].alias("digest"), F.lit(0).alias("level"))
    subroots = upper.unionByName(single)

    groups = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest", "level"), ["group"])
    levels_of_groups, top = _climb(groups.select("tree", "place", "many", "digest"), groups.count(), fanout)
    nothing = F.expr("cast(array() as array<struct<slot: int, digests: array<string>>>)")
    ways = _descend(levels_of_groups, top.withColumns({"root": F.col("digest"), "way": nothing}))
    ends = groups.join(ways.drop("tree"), "place").select(
        F.col("group").alias("tree"), "digest", "level", F.col("digest").alias("subroot"), "root", "way"
    )
    fold = F.arrow_udf(_folded, "array<struct<proof: string, folded: string>>")
    folded = (
        families.join(_descend(levels, ends).withColumnRenamed("place", "above"), ["tree", "above"])
        .withColumn("found", fold("children.claim", "children.digest", F.col("many") == 1, "way"))
        .select("subroot", "root", F.inline(F.arrays_zip("children", "found")))
    )
    return folded.select(
        F.col("children.id").alias("doc_id"), F.col("children.digest").alias("leaf"), "subroot", "root",
        F.col("found.proof").alias("proof_sha256"), F.col("found.folded").alias("folded_root"),
        (F.col("found.folded") == F.col("root")).alias("verified"),
    )
