"""Byte-level BPE: encoding by backtracking over longest matches, and decoding.

Merging pairs step by step costs more than linear time on long words. Here an
Aho-Corasick automaton over the vocabulary, with bytes written as Latin-1 characters,
finds every token at every place of a word in one pass. The encoder then walks from
left to right, takes the longest token that may follow the one before it, and steps
back where nothing fits. Two tokens may stand side by side exactly if merging their
joined bytes gives the same two tokens again, and the ids in which every neighbouring
pair may stand are the ids that merging would give. The answers are remembered, as are
words and what stands between two spaces, because a corpus repeats them all.
"""

from __future__ import annotations

import base64
import functools
import re
import struct
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import read_table, tokenizer_file

# How the vocabularies split a text before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A space with a character other than white space after it always starts a new match of that
# pattern, so a text can be cut there and its pieces encoded apart. (Python's own \s has four
# control characters too many.)
_CUT = re.compile(r" (?=[\S\x1c-\x1f])")
_OTHER_SPACE = re.compile(r" (?:[^\S\x1c-\x1f]|\Z)")


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, each with its id, which is also its merge priority."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(word: bytes, ranks: dict[bytes, int], below: int | None = None) -> list[bytes]:
    """The tokens of ``word`` by the definition of BPE: join the best ranked pair, leftmost first.

    With ``below``, only pairs of a better rank are joined.
    """
    parts = [word[i : i + 1] for i in range(len(word))]
    limit = len(ranks) if below is None else below
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, limit), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= limit:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


class _Remembered(dict):
    """Answers worked out when first asked for. All are forgotten once there are ``most``, and
    those to questions of over 64 characters at once."""

    def __init__(self, answer: Callable, most: int):
        self._answer, self._most = answer, most

    def __missing__(self, question):
        answer = self._answer(question)
        if len(question) <= 64:
            if len(self) >= self._most:
                self.clear()
            self[question] = answer
        return answer


class ByteBPE:
    """Encoder and decoder for one rank file. Remembers up to ``most`` words, pieces and pairs."""

    def __init__(self, path: str, most: int = 600_000):
        import ahocorasick
        import regex

        self._ranks = read_ranks(path)
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._automaton = ahocorasick.Automaton()
        # The tokens that hold the first or last byte of a token while it is merged, smallest first.
        self._first: dict[int, list[int]] = {}
        self._last: dict[int, list[int]] = {}
        for token, rank in sorted(self._ranks.items(), key=lambda x: (len(x[0]), x[1])):
            halves = [self._ranks[part] for part in merge(token, self._ranks, rank)]
            if len(token) == 1:
                self._first[rank] = self._last[rank] = [rank]
            elif len(halves) == 2 and (len(token) == 2 or max(halves) < rank):
                self._first[rank] = [*self._first[halves[0]], rank]
                self._last[rank] = [*self._last[halves[1]], rank]
            else:
                continue  # merging never reaches this token; it stands for a whole word only
            self._automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self._automaton.make_automaton()
        # The longest token that a token begins with, other than itself.
        self._shorter = {
            rank: next(
                (r for n in range(len(token) - 1, 0, -1) if (r := self._ranks.get(token[:n])) in self._first), None
            )
            for rank, token in self._tokens.items()
        }
        self._sizes = {rank: len(token) for rank, token in self._tokens.items()}
        self._may_follow = _Remembered(self._stay_apart, most)
        self._words = _Remembered(self._packed, most)
        self._after_space = _Remembered(lambda piece: self._matches(f" {piece}"), most)

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether merging the joined bytes of two tokens never joins across their border.

        Merges happen in the order of their ranks, so follow the two tokens beside the
        border as they grow, and see if joining them ever comes first.
        """
        before, after, never = self._last[pair[0]], self._first[pair[1]], len(self._ranks)
        i = j = 0
        while True:
            grows_left = before[i + 1] if i + 1 < len(before) else never
            grows_right = after[j + 1] if j + 1 < len(after) else never
            across = self._ranks.get(self._tokens[before[i]] + self._tokens[after[j]], never)
            if across < grows_left and across <= grows_right and across < never:
                return False
            if grows_left == grows_right == never:
                return True
            if grows_left <= grows_right:
                i += 1
            else:
                j += 1

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if word in self._ranks:
            return [self._ranks[word]]
        # The longest token at each place that has not been tried there; longer ones end later.
        untried: list[int | None] = [None] * len(word)
        for end, (length, rank) in self._automaton.iter(word.decode("latin-1")):
            untried[end + 1 - length] = rank
        sizes, shorter, may_follow = self._sizes, self._shorter, self._may_follow
        ids: list[int] = []
        at, size = 0, len(word)
        while at < size:
            rank = untried[at]
            while rank is not None:
                end = at + sizes[rank]
                # Where nothing is left to try, no ids lead on, whichever way one arrives.
                if (end == size or untried[end] is not None) and (not ids or may_follow[ids[-1], rank]):
                    break
                rank = shorter[rank]
            if rank is None:
                untried[at] = None
                at -= sizes[ids.pop()]
            else:
                untried[at] = shorter[rank]
                ids.append(rank)
                at = end
        return ids

    def _packed(self, word: str) -> bytes:
        ids = self.encode_word(word.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def _matches(self, piece: str) -> bytes:
        return b"".join(map(self._words.__getitem__, self._split(piece)))

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        text = text or ""
        first, *others = _CUT.split(text) if _OTHER_SPACE.search(text) else text.split(" ")
        return self._matches(first) + b"".join(map(self._after_space.__getitem__, others))

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that packed ``ids`` stand for."""
        count = len(ids or b"") // 4
        return b"".join(map(self._tokens.__getitem__, struct.unpack(f"<{count}I", ids or b"")))


@functools.lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBPE:
    """The encoder of this Python process for ``path``."""
    return ByteBPE(path)


def encode(text: Column, ranks: str) -> Column:
    """Ids of ``text`` under the rank file ``ranks``: binary, little-endian unsigned 32-bit.

    Special strings are ordinary text. A null text has no ids.
    """

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = byte_bpe(ranks)
        return pa.array([encoder.encode(t.as_py()) for t in texts], pa.binary())

    return ids(text)


def decode(ids: Column, ranks: str) -> Column:
    """The bytes (binary) that ``ids``, as ``encode`` gives them, stand for; none for null."""

    @F.arrow_udf("binary")
    def text(packed: pa.Array) -> pa.Array:
        decoder = byte_bpe(ranks)
        return pa.array([decoder.decode(x.as_py()) for x in packed], pa.binary())

    return text(ids)


def round_trip(text: Column, ranks: str) -> Column:
    """``ids`` of ``text`` as ``encode`` gives them, and ``decoded``, the bytes that they stand for.

    Both come from one call, so that each text is encoded once.
    """

    @F.arrow_udf("ids binary, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        encoder = byte_bpe(ranks)
        ids = [encoder.encode(t.as_py()) for t in texts]
        decoded = map(encoder.decode, ids)
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return both(text)


def encode_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token counts, and digests of ids and bytes."""
    path = ranks or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", round_trip(F.col("text"), path).alias("text"))
    return docs.select(
        "doc_id",
        (F.octet_length("text.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("text.ids", 256).alias("ids_sha256"),
        F.sha2("text.decoded", 256).alias("decoded_sha256"),
    )
