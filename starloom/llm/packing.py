"""Packing of tokenised documents into training sequences of one length.

A sequence is a window of up to ``window`` tokens. Documents longer than that are first
cut into full windows. What remains of each document is placed whole, longest first,
into the open window with the least room that still takes it (best-fit decreasing). A
segment tree over the free room of the open windows finds that window.

A sequence that is a power of two long needs no padding, since such lengths are trained
in batches of their own. So the few windows that stay badly filled at the end of a
partition are cut into sequences of such lengths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import read_table, tokenizer_file
from starloom.llm.word_tokens import word_encoder

# A piece of a document: document number in its batch list, first token, number of tokens.
Piece = tuple[int, int, int]


class OpenWindows:
    """Windows with room left, by their free tokens.

    Leaf ``n`` of the tree stands for free room ``n``, and a node is set while a leaf
    below it holds a window.
    """

    def __init__(self, window: int):
        self.window = window
        self._leaves = 1 << window.bit_length()
        self._set = bytearray(2 * self._leaves)
        self._held: list[list[list[Piece]]] = [[] for _ in range(window + 1)]

    def _tightest(self, length: int) -> int | None:
        """The least free room of at least ``length`` that some window has."""
        tree, node = self._set, self._leaves + length
        while not tree[node]:
            while node & 1:  # a right child: all larger room is further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - self._leaves

    def put(self, pieces: list[Piece], free: int) -> None:
        self._held[free].append(pieces)
        node = self._leaves + free
        while node and not self._set[node]:
            self._set[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[list[Piece], int]:
        """Remove the tightest window for ``length`` tokens, or open one; with its free room."""
        free = self._tightest(length)
        if free is None:
            return [], self.window
        pieces = self._held[free].pop()
        if not self._held[free]:
            tree, node = self._set, self._leaves + free
            tree[node] = 0
            while node > 1 and not tree[node ^ 1]:
                node >>= 1
                tree[node] = 0
        return pieces, free

    def all(self) -> Iterator[tuple[list[Piece], int]]:
        for free, held in enumerate(self._held):
            for pieces in held:
                yield pieces, free


def best_fit_decreasing(pieces: Iterable[Piece], window: int) -> Iterator[tuple[list[Piece], int]]:
    """Windows of pieces, each with its free room. No piece may exceed the window."""
    windows = OpenWindows(window)
    for piece in sorted(pieces, key=lambda p: (-p[2], p[0], p[1])):
        held, free = windows.take(piece[2])
        held.append(piece)
        windows.put(held, free - piece[2])
    return windows.all()


def power_of_two_cuts(pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
    """The same tokens in sequences that are a power of two long, longest first."""
    rest = list(pieces)[::-1]
    total = sum(p[2] for p in rest)
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        cut = []
        while room:
            doc, start, length = rest.pop()
            used = min(room, length)
            cut.append((doc, start, used))
            room -= used
            if used < length:
                rest.append((doc, start + used, length - used))
        yield cut


def settled(
    waiting: Iterable[Piece], window: int, slack: int, carry: int
) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences that are done, and at most ``carry`` tokens in pieces to pack again later.

    Windows with up to ``slack`` free tokens are done. If the others hold too much, the
    fullest of them are cut into sequences that need no padding.
    """
    done: list[list[Piece]] = []
    open_windows = []
    for pieces, free in best_fit_decreasing(waiting, window):  # the fullest first
        if free <= slack:
            done.append(pieces)
        else:
            open_windows.append((pieces, window - free))
    held = sum(used for _, used in open_windows)
    left: list[Piece] = []
    for pieces, used in open_windows:
        if held > carry:
            done += power_of_two_cuts(pieces)
            held -= used
        else:
            left += pieces
    return done, left


def packed(
    docs: DataFrame,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = 4096,
    end_id: int = 2,
    buffer_tokens: int = 8_000_000,
) -> DataFrame:
    """Pieces of documents and their places in training sequences.

    Every document is its tokens under the ``tokenizers`` file ``tokenizer`` followed by
    ``end_id``; a null or empty text is that id alone. Each token lies in exactly one
    piece. Repeated rows are packed as often as they occur.

    Returns ``doc_id``, ``start`` and ``length`` (tokens of the document before and in
    the piece), ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (tokens before the piece in its sequence). Other
    columns of ``docs`` are left out.

    Each partition is packed for itself, without a shuffle, in buffers of about
    ``buffer_tokens`` tokens that bound its memory. Badly filled windows of a buffer are
    packed again with the next, up to half a buffer of them. Of a document longer than a
    window only the end waits.
    """
    slack = window // 64

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 33
        columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types: list = []
        # Name, tokens in all, first token still held, and the ids from there on.
        texts: list[tuple] = []
        waiting: list[Piece] = []
        held = 0

        def rows(sequences: Iterable[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            out: list[tuple] = []
            for pieces in sequences:
                offset = 0
                for doc, start, length in pieces:
                    name, total, first, ids = texts[doc]
                    part = ids[4 * (start - first) : 4 * (start - first + length)]
                    out.append((name, start, length, part, total, sequence, offset))
                    offset += length
                sequence += 1
                if len(out) >= 2000:
                    yield batch_of(out)
                    out = []
            if out:
                yield batch_of(out)

        def batch_of(out: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), types)], columns
            )

        for batch in batches:
            types = [batch.column(0).type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
            for name, ids in zip(batch.column(0).to_pylist(), encoder.ids(batch.column(1).to_pylist())):
                doc, total = len(texts), len(ids) // 4 + 1
                rest = total % window
                texts.append((name, total, 0, ids + end))
                if total >= window:
                    yield from rows([(doc, at, window)] for at in range(0, total - rest, window))
                    texts[doc] = (name, total, total - rest, (ids + end)[4 * (total - rest) :])
                if rest:
                    waiting.append((doc, total - rest, rest))
                held += rest
                if held >= buffer_tokens:
                    done, left = settled(waiting, window, slack, buffer_tokens // 2)
                    yield from rows(done)
                    keep = {doc: i for i, doc in enumerate(sorted({p[0] for p in left}))}
                    texts = [texts[doc] for doc in keep]
                    waiting = [(keep[doc], start, length) for doc, start, length in left]
                    held = sum(length for _, _, length in waiting)
        ended: list[list[Piece]] = []
        for pieces, free in best_fit_decreasing(waiting, window):
            ended += power_of_two_cuts(pieces) if free > slack else [pieces]
        yield from rows(ended)

    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        pack,
        f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, with checksums of the ids."""
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    return with_checksums(packed(read_table(spark, folder, "documents"), path))
