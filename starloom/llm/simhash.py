"""Near duplicates by SimHash: fingerprints that differ in few bits, found in binary tries.

A document's fingerprint takes, for each of 64 bits, the majority among the hashes of its
word shingles. Documents whose fingerprints differ in at most ``distance`` bits are linked.

The join is a self-join of binary tries. Pairs of nodes go down the trie together, gain
one differing bit where they take different turns, and stop once they have too many.
So that no trie grows with the corpus, the 64 bits are cut into ``distance`` + 4 blocks.
Two linked fingerprints agree in all but ``distance`` of them, so every choice of four
blocks gives one forest, in which fingerprints equal in those blocks share a trie. A trie
then has at most the 2^22 fingerprints that the other bits of a 64-bit word allow
(for a distance of 2), whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import components, smallest_reachable
from starloom.llm.corpus import read_table, stored

_AGREEING_BLOCKS = 4


def text_fingerprint(text: str | None, shingle: int, seed: int) -> int:
    """The fingerprint of one text as an unsigned integer; 0 without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()  # of bytes: only A-Z change, only ASCII space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle:
        starts, ends = starts[: 1 - shingle or None], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    hashes = np.array(
        [xxh64_intdigest(joined[i:j], seed) for i, j in zip(starts.tolist(), ends.tolist())], dtype=">u8"
    )
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """The SimHash of ``text`` as a long with the same 64 bits.

    Shingles are ``shingle`` neighbouring words, repeats included, hashed with XXH64; a
    text with fewer words is one shingle, and one without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        found = np.array([text_fingerprint(t.as_py(), shingle, seed) for t in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return hashed(text)


def trie_pairs(prints: np.ndarray, starts: np.ndarray, ends: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``distance`` bits in the same trie.

    Trie ``k`` holds the distinct fingerprints ``prints[starts[k]:ends[k]]`` in ascending
    order, so that each of its nodes is a range of positions.
    """
    # Pairs of nodes as (from, to, from, to, differing bits); a node is first paired with itself.
    frontier = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])
    left, right = [], []
    for bit in range(63, -2, -1):  # after the last bit, only leaves are left
        a, b, c, d, differing = frontier
        same = a == c
        leaves = ~same & (b - a == 1) & (d - c == 1)
        if leaves.any():  # nothing branches below: count what is left to differ
            x, y = a[leaves], c[leaves]
            near = np.bitwise_count(prints[x] ^ prints[y]) <= distance
            left.append(x[near])
            right.append(y[near])
        going = ~leaves & ~(same & (b - a == 1))
        if not going.any():
            break
        a, b, c, d, differing = frontier[:, going]
        same = a == c
        ones = np.concatenate(([0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        m, n = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])  # where the bit turns to 1
        apart = ~same
        frontier = np.concatenate(
            [
                np.stack([a, m, c, n, differing]),
                np.stack([m, b, n, d, differing]),
                np.stack([a, m, n, d, differing + 1]),
                np.stack([m, b, c, n, differing + 1])[:, apart],
            ],
            axis=1,
        )
        frontier = frontier[:, (frontier[0] < frontier[1]) & (frontier[2] < frontier[3]) & (frontier[4] <= distance)]
    if not left:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(left), np.concatenate(right)


def linked_fingerprints(prints: DataFrame, distance: int = 2, batch: int = 1 << 19) -> DataFrame:
    """Links that connect the distinct fingerprints ``prints`` within ``distance`` bits.

    ``prints`` has one column of longs. Not every pair is returned: within a batch of
    tries, each fingerprint links to the smallest one it is connected with. The
    components are the same.
    """
    (name,) = prints.columns
    blocks = distance + _AGREEING_BLOCKS
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for agreeing in combinations(range(blocks), _AGREEING_BLOCKS):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in agreeing)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0
        for b in batches:
            held.append(np.stack([b.column(i).to_numpy(zero_copy_only=False) for i in range(3)]))
            size += b.num_rows
            if size >= batch:
                rows = np.concatenate(held, axis=1)
                changes = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
                if len(changes):  # the last trie may go on in the next batch
                    cut = changes[-1] + 1
                    yield from found(rows[:, :cut])
                    rows = rows[:, cut:]
                held, size = [rows], rows.shape[1]
        if held:
            yield from found(np.concatenate(held, axis=1))

    def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not rows.shape[1]:
            return
        forest, key, prints = rows[0], rows[1], rows[2].view(np.uint64)
        order = np.lexsort((prints, key, forest))
        forest, key, prints = forest[order], key[order], prints[order]
        new = np.flatnonzero((forest[1:] != forest[:-1]) | (key[1:] != key[:-1])) + 1
        starts, ends = np.concatenate(([0], new)), np.concatenate((new, [len(prints)]))
        several = ends - starts > 1
        left, right = trie_pairs(prints, starts[several], ends[several], distance)
        root = smallest_reachable(len(prints), left, right)
        linked = np.flatnonzero(root != np.arange(len(root)))
        signed = prints.view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[root[linked]])], ["a", "b"])

    forests = F.array(*[F.struct(F.lit(i).cast("long").alias("forest"), F.lit(m).cast("long").alias("mask")) for i, m in enumerate(masks)])
    return (
        prints.select(F.col(name).alias("print"), F.inline(forests))
        .select("forest", F.col("print").bitwiseAND(F.col("mask")).alias("key"), "print")
        .repartition("forest", "key")
        .sortWithinPartitions("forest", "key")
        .mapInArrow(join, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2, seed: int = 42
) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id that
    links lead to, itself included. Documents without words all have fingerprint 0 and so
    are linked. A row with a null id takes part, but never names a group that has
    another id. Repeated rows are returned as often as they occur.
    """
    marked = stored(
        docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle, seed).alias("fingerprint")),
        "fingerprints",
    )
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "prints")
    groups = components(linked_fingerprints(prints.select("fingerprint"), distance))
    placed = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
    first = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = placed.join(first, "component").select("fingerprint", "component_id")
    named = stored(
        prints.join(linked, "fingerprint", "left").select(
            "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"), "copies"
        ),
        "named",
    )
    # Fewer than 1,000 fingerprints can have over a thousandth of all rows. Their rows stay where they are.
    common = named.where(F.col("copies") * 1000 > marked.count())
    found = marked.join(F.broadcast(common), "fingerprint", "left")
    rest = found.where("copies is null").select("doc_id", "fingerprint").join(named, "fingerprint")
    return found.where("copies is not null").unionByName(rest).select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents; fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
