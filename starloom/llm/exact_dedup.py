"""Exact duplicates, found by an index of live digests with a cuckoo filter in front.

A cuckoo filter keeps a short mark of each digest in one of two buckets, and moves marks
between their buckets to make room. Unlike other such filters it can forget a digest
again. A mark that isn't there settles that a digest is new; one that is there is checked
against the digests kept in full.

Each task runs its rows through an index of bounded size. An index that is full gives up
the digests it has held longest, with the copies counted so far, and deletes them from the
filter. What the tasks give up is then dealt by digest and counted once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import read_table, stored

_SLOTS = 4
_MOVES = 500
# Groups with more than this share of all rows are joined by broadcast: there are fewer than 1,000.
_LARGE = 1000


class CuckooIndex:
    """A dictionary with digests (bytes) as keys that asks a cuckoo filter first.

    ``content`` holds the keys in full with their values, in one bucket for each of the
    filter's. When the filter finds no room for a mark, it is built again from these keys
    with twice the buckets.
    """

    def __init__(self, buckets: int = 1 << 10):
        self.size = 0
        self._build(buckets, [])

    def _build(self, buckets: int, entries: list[list]) -> None:
        while True:
            self._mask = buckets - 1
            self.marks: list[list[int]] = [[] for _ in range(buckets)]
            self.content: list[list[list]] = [[] for _ in range(buckets)]
            for entry in entries:
                mark, first, _ = self._place(entry[0])
                self.content[first].append(entry)
                if not self._add_mark(mark, first):
                    break
            else:
                return
            buckets *= 2

    def _place(self, key: bytes) -> tuple[int, int, int]:
        """A key's mark and its two buckets; either bucket and the mark give the other."""
        number = int.from_bytes(key[:8], "little")
        mark = (number >> 48) or 1
        first = number & self._mask
        return mark, first, first ^ self._step(mark)

    def _step(self, mark: int) -> int:
        return (mark * 0x5BD1E995) & self._mask

    def _add_mark(self, mark: int, bucket: int) -> bool:
        other = bucket ^ self._step(mark)
        if len(self.marks[bucket]) >= _SLOTS and len(self.marks[other]) < _SLOTS:
            bucket = other
        for move in range(_MOVES):
            if len(self.marks[bucket]) < _SLOTS:
                self.marks[bucket].append(mark)
                return True
            slots = self.marks[bucket]
            at = move % _SLOTS
            mark, slots[at] = slots[at], mark  # the one that was here goes to its other bucket
            bucket ^= self._step(mark)
        return False

    def get(self, key: bytes) -> list | None:
        """The entry ``[key, value]``, or None."""
        mark, first, second = self._place(key)
        if mark in self.marks[first] or mark in self.marks[second]:
            for entry in self.content[first]:
                if entry[0] == key:
                    return entry
        return None

    def insert(self, key: bytes, value) -> list:
        """Add a key that isn't there."""
        mark, first, _ = self._place(key)
        entry = [key, value]
        self.content[first].append(entry)
        self.size += 1
        if not self._add_mark(mark, first):
            self._build(2 * len(self.marks), [e for bucket in self.content for e in bucket])
        return entry

    def delete(self, key: bytes) -> None:
        """Forget a key that is there."""
        mark, first, second = self._place(key)
        self.content[first] = [e for e in self.content[first] if e[0] != key]
        self.marks[first if mark in self.marks[first] else second].remove(mark)
        self.size -= 1


def _copies(batches: Iterator[pa.RecordBatch], live: int | None) -> Iterator[pa.RecordBatch]:
    """Distinct digests with their first row and number of copies.

    With ``live``, at most so many digests are held at once, and one may come out again.
    """
    index = CuckooIndex()
    held: dict[bytes, None] = {}  # live digests, those held longest first
    schema = None

    def give_up(count: int) -> pa.RecordBatch:
        out = []
        for key in [k for k, _ in zip(held, range(count))]:
            first, copies = index.get(key)[1]
            out.append((key, {"unnamed": first[0], "id": first[1], "row": first[2]}, copies))
            index.delete(key)
            del held[key]
        columns = [list(c) for c in zip(*out)] or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for batch in batches:
        schema = schema or pa.schema([pa.field(f.name, f.type) for f in batch.schema])
        keys, firsts, counts = (c.to_pylist() for c in batch.columns)
        for key, first, copies in zip(keys, firsts, counts):
            rank = (first["unnamed"], first["id"], first["row"])
            entry = index.get(key)
            if entry is None:
                index.insert(key, (rank, copies))
                held[key] = None
                if live and len(held) > live:
                    yield give_up(live // 2)
            else:
                best, seen = entry[1]
                entry[1] = (min(best, rank, key=_order), seen + copies)
    while held:
        yield give_up(1 << 14)


def _order(rank: tuple) -> tuple:
    unnamed, name, row = rank
    return (unnamed, row) if unnamed else (unnamed, name, row)


def exact_duplicates(
    docs: DataFrame, content: Column, doc_id: str = "doc_id", live: int = 1 << 16, digests_per_task: int = 1 << 18
) -> DataFrame:
    """Every row of ``docs`` with its group of rows that have equal ``content`` (a string).

    Returns ``doc_id``, ``keep_id`` (the smallest id of the group), ``group_size``, ``kept`` and
    ``digest``, the SHA-256 of the content in hexadecimal digits. Exactly one row of each
    group is kept, also where rows repeat an id. A null id is kept only if its group has no
    other. Null content is equal to empty content.

    A task holds at most ``live`` digests at first, and about ``digests_per_task`` in the end.
    """
    rows = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"), F.unhex(F.sha2(F.coalesce(content, F.lit("")).cast("binary"), 256)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    total = rows.count()
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), "row").alias("first")
    marked = rows.select("digest", first, F.lit(1).cast("long").alias("copies"))
    partial = marked.mapInArrow(lambda batches: _copies(batches, live), marked.schema)
    tasks = max(-(-total // digests_per_task), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    groups = stored(
        partial.repartition(tasks, "digest").mapInArrow(lambda batches: _copies(batches, None), marked.schema), "groups"
    )
    large = groups.where(F.col("copies") * _LARGE > total)
    found = rows.join(F.broadcast(large), "digest", "left")
    rest = found.where("copies is null").select(*rows.columns).join(groups, "digest")
    return found.where("copies is not null").unionByName(rest).select(
        "doc_id", F.col("first.id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"), F.lower(F.hex("digest")).alias("digest"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose texts are equal but for the length and kind of white space."""
    spaced = F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")
    found = exact_duplicates(read_table(spark, folder, "documents"), spaced)
    return found.withColumnRenamed("digest", "text_sha256")
