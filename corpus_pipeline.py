"""From landed documents to packed training sequences.

Each stage takes the documents that the one before it kept and is written as a
Parquet table before the next one starts, so a lost executor costs no more than
a part of one stage.  All stages but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm import co_training, divergence, packing, queries, repeats, simhash
from obsflow.session import as_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the co-trained quality classifier keeps."""
    scored = co_training.classify_quality(docs, queries.good_labels(spark, tables_dir))
    return _without(docs, scored.where("not kept"))


def natural_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose characters and common words are distributed as in their language."""
    return _without(docs, divergence.divergence_rules(docs).where("not kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_of_each_group(docs, shingle=3, radius=3, seed=42)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without 100-byte strings that occur earlier in the corpus.

    Where a removed string ends within a character, the rest of that goes too.
    """
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    left = repeats.remove_repeats(docs, length=100, carry=others)
    text = F.col("kept").cast("string")
    whole = F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit("")))
    return left.select("row.*", whole.alias("text")).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4096."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"), queries.WORD_END_ID)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", natural_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table of ``tables_dir``."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = as_table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
