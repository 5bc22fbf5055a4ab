"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept. A stage is a function of the session,
the documents and the folder of tables (which has the labels), and returns documents with
the same columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import language_id, packing, simhash, toxicity
from starloom.llm.corpus import in_fold, read_table, stored, tokenizer_file, unused_name

# Least evidence for a text's language, where 1 is typical of texts in it. Measured on texts of ten words
# and more: at least 0.72 for 99 % of texts in a language that the model was trained on, and below 0.61 for
# half to nearly all of those in one that it was not.
LEAST_EVIDENCE = 0.6


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not likelier toxic than not. A fifth of the labels is kept for evaluation."""
    labels = read_table(spark, sf_dir, "labels").where(~in_fold(F.col("doc_id"), 5, 0))
    model = toxicity.train(docs, labels, toxicity.letter_model(docs))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with words, of which one known language has a fair share.

    A text in another language is likeliest in some known one too, but its words look like
    none of them. Fewer than ten words say too little, and stay.
    """
    found = unused_name(docs, "found")
    known = docs.withColumn(found, language_id.language(F.col("text"), language_id.train(docs)))
    plain = (F.col(f"{found}.evidence") >= LEAST_EVIDENCE) | (F.col(f"{found}.words") < 10)
    return known.where((F.col(f"{found}.score") >= 0.3) & plain).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the first row with the smallest id, if any has one."""
    row, rank = unused_name(docs, "row"), unused_name(docs, "rank")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    groups = simhash.near_duplicates(numbered.withColumn(rank, order), doc_id=rank, shingle=3, distance=2)
    kept = groups.where(F.col("doc_id.row") == F.col("component_id.row")).select(F.col("doc_id.row").alias(row))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 4096 tokens, as pieces of documents with checksums of their ids."""
    return packing.with_checksums(packing.packed(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_known_language),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
