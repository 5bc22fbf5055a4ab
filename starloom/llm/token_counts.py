"""Token counts of documents, without keeping the tokens.

Texts go through the tokenizer's own batch encoding. Long ones are first cut where no token
can span the cut, and the pieces are dealt into batches of about equal bytes, so that one
long text neither makes a batch slow nor takes much memory. Only lengths return to Spark.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import read_table, tokenizer_file

# A single space between two words. Tokenizers either drop it or join it to the word after it,
# so a piece that begins with it has the tokens that it has in the whole text.
_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
_PROBE = "Don't stop, it's 12 o'clock - (really) so:  go\n on"


def safe_pieces(text: str, size: int) -> Iterator[str]:
    """``text`` in pieces of ``size`` characters or a little more, cut at single spaces only."""
    start = 0
    while len(text) - start > size and (cut := _BOUNDARY.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def balanced(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring pieces with about equal bytes each, near ``limit`` at most."""
    total = sum(sizes)
    share = total / max(1, -(-total // limit))
    start = done = 0
    goal = share
    for i, size in enumerate(sizes):
        if i > start and done + size / 2 > goal:
            yield start, i
            start = i
            while goal < done + size / 2:
                goal += share
        done += size
    if start < len(sizes):
        yield start, len(sizes)


class TokenCounter:
    """Counts tokens by batch encoding with the ``tokenizers`` file ``path``.

    Batches hold about ``batch_bytes`` of UTF-8, and texts are cut into pieces of about
    ``piece_chars``. A tokenizer whose tokens span such cuts gets whole texts instead.
    """

    def __init__(self, path: str, batch_bytes: int = 1 << 20, piece_chars: int = 1 << 16):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._batch_bytes, self._piece_chars = batch_bytes, piece_chars
        added = self._tokenizer.get_added_tokens_decoder().values()
        whole, parts = (
            [i for e in self._tokenizer.encode_batch(texts, add_special_tokens=False) for i in e.ids]
            for texts in ([_PROBE], list(safe_pieces(_PROBE, 1)))
        )
        self._may_cut = whole == parts and not any(" " in token.content for token in added)

    def counts(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; 0 for null."""
        owners, pieces = [], []
        for i, text in enumerate(texts):
            for piece in safe_pieces(text, self._piece_chars) if text and self._may_cut else [text or ""]:
                owners.append(i)
                pieces.append(piece)
        counts = [0] * len(texts)
        for start, end in balanced([len(p.encode()) for p in pieces], self._batch_bytes):
            encoded = self._tokenizer.encode_batch_fast(pieces[start:end], add_special_tokens=False)
            for owner, tokens in zip(owners[start:end], encoded):
                counts[owner] += len(tokens)
        return counts


@functools.lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The counter of this Python process for ``path``."""
    return TokenCounter(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens (long) that the tokenizer file ``tokenizer`` gives for ``text``.

    No special tokens are added, and nothing is truncated or padded. A null or empty text has
    0 tokens.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(token_counter(tokenizer).counts(texts.to_pylist()), pa.int64())

    return count(text)


def document_token_counts(
    spark: SparkSession, folder: str, limit: int = 2048, tokenizer: str | None = None
) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = read_table(spark, folder, "documents")
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
