"""Near duplicates among embedding vectors, by cross-polytope hashing.

A pseudo-random rotation, made of sign flips and fast Hadamard transforms, takes each
vector to a corner of the cross-polytope: the axis, with its sign, that it comes nearest
to. Vectors that point the same way mostly share that corner. Each of several tables
joins the corners under a few rotations to one bucket, and probes further buckets where
the second-nearest corner was almost as near. Vectors that meet in a bucket are compared
exactly, so hashing can miss a link but never makes one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import components, smallest_reachable
from starloom.llm.corpus import read_table, stored


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row, whose length is a power of two, up to a factor."""
    rows, size = x.shape
    half = 1
    while half < size:
        x = x.reshape(rows, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(rows, size)


def buckets(vectors: np.ndarray, tables: int, corners: int, probes: int, seed: int) -> np.ndarray:
    """Bucket numbers of each vector: ``probes`` for each of the ``tables``.

    The first joins the nearest corner of each of ``corners`` rotations. The others
    replace one or more by the second nearest, those that cost least first.
    """
    count, dims = vectors.shape
    size = max(2, 1 << (dims - 1).bit_length())
    padded = np.zeros((count, size))
    padded[:, :dims] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, corners, 3, size))
    swaps = (np.arange(1 << corners)[:, None] >> np.arange(corners)) & 1
    rows = np.arange(count)
    out = np.empty((count, tables * probes), np.int64)
    for table in range(tables):
        near = np.empty((count, corners, 2), np.int64)
        loss = np.empty((count, corners))
        for corner in range(corners):
            turned = padded
            for flips in signs[table, corner]:
                turned = hadamard(turned * flips)
            strength = np.abs(turned)
            for rank in range(2):
                axis = strength.argmax(axis=1)
                near[:, corner, rank] = 2 * axis + (turned[rows, axis] < 0)
                loss[:, corner] = strength[rows, axis] if rank == 0 else loss[:, corner] - strength[rows, axis]
                strength[rows, axis] = -1
            loss[:, corner] /= np.linalg.norm(turned, axis=1)
        cheapest = np.argsort(loss @ swaps.T, axis=1, kind="stable")[:, :probes]
        for probe in range(probes):
            chosen = swaps[cheapest[:, probe]]
            number = np.full(count, table, np.int64)
            for corner in range(corners):
                number = number * (2 * size) + near[rows, corner, chosen[:, corner]]
            out[:, table * probes + probe] = number
    return out


def unit(vectors: pa.Array) -> pa.Array:
    """Vectors as doubles of length 1; null if null, empty, zero or not finite throughout."""
    offsets = vectors.offsets.to_numpy() - vectors.offsets[0].as_py()
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
    lengths = np.where(vectors.is_null(), 0, np.diff(offsets))
    out: list[np.ndarray | None] = [None] * len(vectors)
    for dims in np.unique(lengths[lengths > 0]):
        same = np.flatnonzero(lengths == dims)
        some = values[offsets[same][:, None] + np.arange(dims)]
        largest = np.abs(some).max(axis=1)
        usable = np.isfinite(largest) & (largest > 0)
        some = some[usable] / largest[usable, None]  # so that squares neither vanish nor overflow
        for i, x in zip(same[usable].tolist(), some / np.linalg.norm(some, axis=1)[:, None]):
            out[i] = x
    return pa.array(out, pa.list_(pa.float64()))


def linked_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    cosine: float = 0.9,
    tables: int = 12,
    corners: int = 3,
    probes: int = 3,
    seed: int = 17,
    block: int = 2048,
) -> DataFrame:
    """Every vector with the number of its links and its group.

    Vectors link if the cosine of their angle, in double precision, is at least
    ``cosine``. Null, empty, zero and non-finite vectors, and those with null
    components, link with nothing, nor do vectors of different length.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id that links lead to, itself included) and ``kept`` (whether that is
    its own). A row with a null id counts as any other, but never names a group that has
    an id. Other columns of ``vectors`` are left out.

    Equal vectors are compared as one and counted as many. A bucket of more than
    ``block`` different vectors is cut into blocks, and pairs of blocks are compared in
    separate tasks. A pair that meets in several buckets counts in the first.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.arrow_udf(unit, "array<double>")(embedding).alias("unit"))
    equal = stored(
        rows.where("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("smallest"), F.count("*").alias("copies"))
        .withColumn("first", F.monotonically_increasing_id()),  # names the vector, whatever ids its rows have
        "vectors",
    )

    @F.arrow_udf("array<long>")
    def hashed(units: pa.Array) -> pa.Array:
        values, offsets = units.flatten().to_numpy(), units.offsets.to_numpy() - units.offsets[0].as_py()
        lengths = np.diff(offsets)
        out = np.empty((len(units), tables * probes), np.int64)
        for dims in np.unique(lengths):
            same = np.flatnonzero(lengths == dims)
            some = values[offsets[same][:, None] + np.arange(dims)]
            out[same] = buckets(some, tables, corners, probes, seed + int(dims))
        return pa.array(list(out), pa.list_(pa.int64()))

    placed = stored(equal.withColumn("buckets", hashed("unit")), "buckets")
    shared = (
        placed.select(F.size("unit").alias("size"), F.explode("buckets").alias("bucket")).groupBy("size", "bucket").count()
        .where("count > 1").select("size", "bucket", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    )
    # Block i of a bucket meets every other block j in the pair (min, max), and itself.
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    meetings = (
        placed.withColumns({"size": F.size("unit"), "bucket": F.explode("buckets")}).join(shared, ["size", "bucket"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "size", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            "own", "first", "copies", "unit", "buckets",
        )
        .repartition("size", "bucket", "low", "high")
        .sortWithinPartitions("size", "bucket", "low", "high")
    )
    met = stored(
        meetings.mapInArrow(lambda batches: _compare(batches, cosine), "first long, links long, other long"),
        "links",
    )
    groups = components(met.select("first", "other"))
    counts = met.groupBy("first").agg(F.sum("links").alias("links"))
    placed = groups.withColumnRenamed("node", "first").join(equal.select("first", "smallest"), "first")
    smallest = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = placed.join(smallest, "component").select("first", "component_id")
    known = (
        equal.join(counts, "first", "left").join(named, "first", "left")
        .select(
            "unit",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "smallest").alias("component_id"),
        )
    )
    return rows.join(known, "unit", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Links within each pair of blocks: for each vector how many, and one that it is connected with."""
    held: list[pa.RecordBatch] = []
    schema = None

    def groups() -> Iterator[pa.Table]:
        nonlocal schema
        for batch in batches:
            schema = batch.schema
            keys = np.stack([batch.column(i).to_numpy() for i in range(4)])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                part = batch.slice(start, end - start)
                if held and any(held[-1].column(i)[0] != part.column(i)[0] for i in range(4)):
                    yield pa.Table.from_batches(held)
                    held.clear()
                held.append(part)
        if held:
            yield pa.Table.from_batches(held)

    for group in groups():
        if group.num_rows < 2:
            continue
        group = group.combine_chunks()
        units = group["unit"].combine_chunks()
        x = units.flatten().to_numpy().reshape(len(units), -1)
        low, high, own = (group[c].to_numpy() for c in ("low", "high", "own"))
        near = np.triu(x @ x.T >= cosine, 1)
        if low[0] != high[0]:
            near &= own[:, None] != own
        a, b = np.nonzero(near)
        if not len(a):
            continue
        met = np.stack(group["buckets"].to_numpy())
        bucket = group["bucket"][0].as_py()
        first = np.zeros(len(a), bool)
        for at in range(0, len(a), 1 << 16):
            p, q = met[a[at : at + (1 << 16)]], met[b[at : at + (1 << 16)]]
            common = np.zeros(p.shape, bool)
            for column in range(q.shape[1]):
                common |= p == q[:, column : column + 1]
            first[at : at + (1 << 16)] = np.where(common, p, np.iinfo(np.int64).max).min(axis=1) == bucket
        a, b = a[first], b[first]
        copies = group["copies"].to_numpy()
        links = np.zeros(len(x), np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        root = smallest_reachable(len(x), a, b)
        linked = np.flatnonzero(links)
        names = group["first"]
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(linked)).combine_chunks(), pa.array(links[linked]), names.take(pa.array(root[linked])).combine_chunks()],
            ["first", "links", "other"],
        )


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embedding vectors."""
    return linked_vectors(read_table(spark, folder, "embeddings"))
