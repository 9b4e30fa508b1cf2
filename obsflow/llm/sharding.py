"""Shards that each hold the corpus mixture: proportional stratified interleaving.

Rows are shuffled within their source by a seeded hash, given the fractional
rank ``(rank - 0.5) / rows of the source`` and laid out by it; equal cuts of
that order then hold every source in its overall proportion.

Both rankings are made of one window per *bucket* of evenly spread keys plus
the summed counts of the buckets before it, so a source that holds most rows is
still ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.session import as_table

# Rows that one window partition ranks, on average.
ROWS_PER_BUCKET = 100_000


def interleaved_shards(
    rows: DataFrame,
    source: str,
    key: str,
    n_shards: int,
    seed: int = 0,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (from 0, without gaps) to ``rows``.

    Every shard gets within one row of the same number of rows, and of each
    source its share to within about one row.  Rows without a source form a
    source of their own.  Rows equal in every column are interchangeable; an
    empty table gives an empty result.  ``rows`` should hold small columns
    only, as every column is shuffled twice and takes part in breaking ties.
    """
    names = rows.columns
    data = as_table(
        rows.select(
            F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
            F.xxhash64(F.lit(seed), F.col(f"`{key}`")).alias("u"),
            F.struct(F.col(f"`{source}`").isNull().alias("none"), F.coalesce(F.col(f"`{source}`").cast("string"), F.lit("")).alias("name")).alias("s"),
        ),
        "shard-rows",
    )
    total = data.count()
    buckets = max(1, -(-total // rows_per_bucket))

    # The hash is uniform, so its remainder cuts every source into even buckets.
    ranked = _rank(data.withColumn("b", F.pmod("u", F.lit(buckets))), ["s", "b"], Window.partitionBy("s").orderBy("b"), ["u", "row"])
    sizes = data.groupBy("s").agg(F.count("*").alias("size"))
    placed = ranked.join(sizes, "s").withColumn("f", (F.col("rank") - 0.5) / F.col("size"))
    placed = as_table(placed.select("row", "u", "s", "f", F.floor(F.col("f") * buckets).alias("b")), "shard-ranks")

    order = Window.orderBy("b")
    position = _rank(placed, ["b"], order, ["f", "s", "u", "row"]).withColumn("p", F.col("rank") - 1)
    shard = F.expr(f"p * {n_shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {n_shards - 1}) div {n_shards}")
    return position.withColumn("shard", shard).select("row.*", F.col("shard").cast("int"), (F.col("p") - first).alias("slot"))


def _rank(df: DataFrame, bucket: list[str], before: Window, order: list[str]) -> DataFrame:
    """Add ``rank`` from 1: the rows of earlier buckets plus the row's place in its own."""
    counts = df.groupBy(*bucket).agg(F.count("*").alias("n"))
    starts = counts.select(*bucket, (F.sum("n").over(before) - F.col("n")).alias("before"))
    own: Column = F.row_number().over(Window.partitionBy(*bucket).orderBy(*order))
    return df.join(starts, bucket).withColumn("rank", own + F.col("before"))
