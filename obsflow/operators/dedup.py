"""De-duplication of notifications and the merge of their cache links.

The same report (``data_id``) arrives once per cache, sometimes more often.
One hash aggregation on the report key keeps the first arrival, counts the
copies and unions the canonical links of all of them, so the whole step costs
a single shuffle.  ``min_by``, ``count`` and ``collect_set`` all combine on
the map side, so a hot key (the empty ``data_id`` that all such rows share)
reaches the reducer as one partial row per map task, not as its raw copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.operators.notifications import SURVIVOR_FIELDS

ARRIVAL_ORDER = ("meta_time_received", "partition", "offset")


def _scope_columns(scope: Sequence[str | Column]) -> list[Column]:
    cols = []
    for i, s in enumerate(scope):
        c = F.col(s) if isinstance(s, str) else s
        cols.append(c.alias(f"_scope{i}"))
    return cols


def merge_copies(valid: DataFrame, scope: Sequence[str | Column] = ()) -> DataFrame:
    """One row per (scope values, ``data_id``) among valid notification rows.

    ``survivor`` is the struct of the first copy by (receive time, partition,
    offset); ``copies`` counts the valid rows; ``cache_links`` is the sorted
    distinct set of canonical hrefs over every copy.  Message id, pubtime and
    content play no part: copies with different content still merge.
    """
    scope_cols = _scope_columns(scope)
    keys = [c for c in (f"_scope{i}" for i in range(len(scope_cols)))] + ["data_id"]
    exploded = valid.select(
        *scope_cols,
        "data_id",
        F.struct(*SURVIVOR_FIELDS).alias("_row"),
        F.struct(*ARRIVAL_ORDER).alias("_order"),
        F.posexplode_outer("hrefs").alias("_pos", "_href"),
    )
    merged = exploded.groupBy(*keys).agg(
        F.min_by("_row", "_order").alias("survivor"),
        F.count(F.when(F.col("_pos").isNull() | (F.col("_pos") == 0), 1)).alias("copies"),
        F.array_sort(F.collect_set("_href")).alias("cache_links"),
    )
    if scope_cols:
        merged = merged.withColumn(
            "scope_value",
            F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys[:-1]]),
        )
    return merged


def survivors(valid: DataFrame, scope: Sequence[str | Column] = ()) -> DataFrame:
    """Flatten :func:`merge_copies`: the survivor's fields next to the merge results."""
    merged = merge_copies(valid, scope)
    extra = ["scope_value"] if scope else []
    return merged.select(*extra, "data_id", "survivor.*", "copies", "cache_links")


def dedup_first(valid: DataFrame) -> DataFrame:
    """First-arriving valid copy per ``data_id`` and the number of other copies."""
    s = survivors(valid)
    return s.select(
        "data_id", "partition", "offset", "meta_time_received", (F.col("copies") - 1).alias("duplicates")
    )


def merge_cache_links(valid: DataFrame) -> DataFrame:
    """Sorted distinct canonical links of all valid copies of each report."""
    merged = merge_copies(valid)
    return merged.select("data_id", "cache_links", F.size("cache_links").alias("n_links"))


def dedup_notifications(valid: DataFrame) -> DataFrame:
    """Survivors with their merged links, as the content stage receives them."""
    return survivors(valid)


def dedup_scoped(valid: DataFrame, scope: Sequence[str | Column]) -> DataFrame:
    """De-duplicate separately within each value of the scope columns.

    Null scope values form their own group; ``scope_value`` joins the values
    with ``|``, nulls written as empty text.  Without scope columns all rows are
    one group.
    """
    s = survivors(valid, scope) if scope else survivors(valid).withColumn("scope_value", F.lit(""))
    return s.select("scope_value", "data_id", "partition", "offset", "cache_links")


def copy_spread(valid: DataFrame) -> DataFrame:
    """Per report: copies, distinct brokers and links, and the arrival spread.

    The distinct counts are planned by Spark as a two-level aggregation on
    (report, value), which spreads a hot report over many tasks.
    """
    exploded = valid.select(
        "data_id", "meta_broker", "meta_time_received", F.posexplode_outer("hrefs").alias("_pos", "_href")
    )
    agg = exploded.groupBy("data_id").agg(
        F.count(F.when(F.col("_pos").isNull() | (F.col("_pos") == 0), 1)).alias("copies"),
        F.count_distinct("meta_broker").alias("brokers"),
        F.count_distinct("_href").alias("links"),
        F.min("meta_time_received").alias("first_received"),
        F.max("meta_time_received").alias("last_received"),
    )
    spread = (F.unix_micros("last_received") - F.unix_micros("first_received")) / F.lit(1_000_000.0)
    return agg.withColumn("spread_s", spread.cast("double"))
