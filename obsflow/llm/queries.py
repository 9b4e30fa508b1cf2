"""The operators applied to the landed tables ``documents``, ``pages`` and ``embeddings``.

Every function takes the session and the folder of the tables.  The queries
that need a tokenizer read its file from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm import bit_sliced, byte_pairs, co_training, divergence, packing, phrases, repeats, sharding, simhash, url_filter, whitening, wrappers
from obsflow.llm.token_files import read_token_files, write_token_files
from obsflow.session import run_dir
from obsflow.sources.tables import table_path

SHARDS = 40
WORD_END_ID = 2
BYTE_END_ID = 0

BLOCKED = ["net/", "example.com/de/"]
ALLOWED = ["example.net/en/", "org/fr/"]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base counts and the distribution-divergence verdict of every document."""
    return divergence.divergence_rules(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), WORD_END_ID)
    length = F.floor(F.octet_length("ids") / 4).alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 40, each with the corpus's mixture of sources and the same number of rows."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.interleaved_shards(rows, "source", "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(table(spark, tables_dir, "documents"), shingle=3, radius=3, seed=42)


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and give each document's place and checksum."""
    path = run_dir(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), BYTE_END_ID)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document with the byte-level vocabulary; digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    both = byte_pairs.encode_texts(table(spark, tables_dir, "documents"), ranks, check=True)
    return both.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector against all others."""
    vectors = table(spark, tables_dir, "embeddings")
    return bit_sliced.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256)


def good_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels for the quality classifier: a good document is of quality and not toxic."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return table(spark, tables_dir, "labels").select("doc_id", good.cast("int").alias("label"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document to be good, from co-trained text and metadata views."""
    return co_training.classify_quality(table(spark, tables_dir, "documents"), good_labels(spark, tables_dir))


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier in the corpus."""
    left = repeats.remove_repeats(table(spark, tables_dir, "documents"), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = wrappers.extract_main_text(table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's URL is allowed, by the rules above or by trees that learnt what they block."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages"), BLOCKED, ALLOWED)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every vector, one in each row.

    ``deviation`` is null where it does not fit into 64 bits.
    """
    found = whitening.whiten(table(spark, tables_dir, "embeddings"), components=4)
    each = found.select("*", F.posexplode("whitened").alias("at", "value"))
    component, deviation = (F.col("at") + 1).alias("component"), F.expr("try_cast(deviation as long)").alias("deviation")
    return each.select("vec_id", component, "n", deviation, F.col("value").alias("whitened"), F.col("explained")[F.col("at")].alias("explained"), "identity_error")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(table(spark, tables_dir, "documents"), least=30, inside_percent=80, best=2000)
