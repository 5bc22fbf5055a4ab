"""What the corpus operators share: reading tables, splitting rows for evaluation."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import fresh_workspace


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by a hash of its id.

    A document without an id counts as held out of none of them.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def unused_name(df: DataFrame, wish: str) -> str:
    """A column name that ``df`` does not have yet, whatever its own columns are called."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish = f"_{wish}"
    return wish


def by_size(texts: Sequence[str], limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts with about ``limit`` characters each.

    A text longer than that forms a range of its own.
    """
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, and read from there.

    Later steps then start from files that outlive any executor, not from ``df``'s plan.
    """
    path = fresh_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
