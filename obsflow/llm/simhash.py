"""SimHash near-duplicates: fingerprints, links within a bit distance, groups.

The 64 bits of two fingerprints are cut into ``radius + 2`` blocks.  Two
fingerprints that differ in at most ``radius`` bits agree on at least two whole
blocks, so each is filed under every pair of its blocks and compared only with
those filed alike.  The comparison is bit-sliced: the bits of all fingerprints of a
batch are stored as planes (bit 0 of all, bit 1 of all, ...), and one pass over
the planes counts the differing bits of many pairs at once in carry-save
counters, stopping as soon as every pair is over the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.components import connected_components
from obsflow.session import as_table

BITS = 64
# A file with more fingerprints is cut into parts of about this many, and every two parts are compared as one group.
PART = 1024


def fingerprint(text: str | None, shingle: int, seed: int) -> int:
    """SimHash of the word shingles, repeats included; 0 for a text without words.

    A bit is set when over half of the shingles' hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        some = hashes[at : at + (1 << 14)].astype("<u8")
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int, seed: int) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed 64-bit integer, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle, seed) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def close_pairs(fps: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of one group that differ in at most ``radius`` bits.

    ``group`` is sorted.  Row r is compared with row r + s for s = 1, 2, ...;
    one comparison of the planes with themselves, moved by s, serves all rows.
    """
    first, second = [], []
    rows = np.arange(len(fps))
    step = 1
    while True:
        # Only groups with more than ``step`` rows have pairs this far apart.
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.zeros(0, int)
        sizes = np.diff(np.r_[starts, len(group)])
        keep = np.repeat(sizes > step, sizes)
        fps, group, rows = fps[keep], group[keep], rows[keep]
        if not len(fps):
            break
        bits = np.unpackbits(fps.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
        planes = [np.packbits(bits[:, k:], axis=1, bitorder="little") for k in range(min(8, len(fps)))]
        until = min(2 * step, int(sizes.max()))
        for s in range(step, until):
            apart = np.packbits(group[s:] != group[:-s], bitorder="little")
            over = _over_radius(planes[0], planes[s % 8][:, s // 8 :], apart, radius)
            near = np.flatnonzero(np.unpackbits(over, count=len(fps) - s, bitorder="little") == 0)
            first.append(rows[near])
            second.append(rows[near + s])
        step = until
    none = np.zeros(0, int)
    return np.concatenate([none, *first]), np.concatenate([none, *second])


def _over_radius(left: np.ndarray, right: np.ndarray, over: np.ndarray, radius: int) -> np.ndarray:
    """Bitmap of the pairs, one of each bit of the planes, that are over the radius or were in ``over``.

    The counters start so far below their limit that the last carry comes out
    with the difference after the last one allowed.
    """
    size = len(over)
    start = (1 << radius.bit_length()) - 1 - radius
    counters = [np.full(size, 255 * (start >> k & 1), np.uint8) for k in range(radius.bit_length())]
    for bit in range(BITS):
        carry = left[bit, :size] ^ right[bit, :size]
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        over = over | carry
        if bit % 8 == 7 and (over == 255).all():
            break
    return over


def _stars(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """For rows (file, low, high, fp) sorted by group: links from each fingerprint to the first of its near ones.

    Rows of a group that goes on in the next batch wait for it; a group has at
    most about two parts of rows.
    """

    def compare(kept: list[np.ndarray]) -> pa.RecordBatch:
        keys, fps = kept[:3], kept[3]
        change = np.zeros(len(fps), bool)
        for k in keys:
            change[1:] |= k[1:] != k[:-1]
        a, b = close_pairs(fps.view(np.uint64), np.cumsum(change), radius)
        label = np.arange(len(fps))
        while True:
            new = label.copy()
            np.minimum.at(new, a, label[b])
            np.minimum.at(new, b, label[a])
            new = new[new]
            if (new == label).all():
                break
            label = new
        linked = np.flatnonzero(label != np.arange(len(fps)))
        return pa.RecordBatch.from_arrays([pa.array(fps[linked]), pa.array(fps[label[linked]])], ["a", "b"])

    kept = [np.zeros(0, np.int64) for _ in range(4)]
    for batch in batches:
        kept = [np.concatenate([k, c.to_numpy(zero_copy_only=False)]) for k, c in zip(kept, batch.columns)]
        if not len(kept[0]):
            continue
        last = np.logical_and.reduce([k == k[-1] for k in kept[:3]])
        cut = len(last) - int(last[::-1].argmin()) if not last.all() else 0
        if cut:
            yield compare([k[:cut] for k in kept])
            kept = [k[cut:] for k in kept]
    if len(kept[0]):
        yield compare(kept)


def near_links(fps: DataFrame, radius: int, part: int = PART) -> DataFrame:
    """Links (a, b) that join all fingerprints of the column ``fp`` within ``radius`` bits of each other.

    ``fp`` holds distinct values.  The links are a spanning part of all pairs:
    they connect the same groups.
    """
    edges = [BITS * k // (radius + 2) for k in range(radius + 3)]
    blocks = [F.shiftrightunsigned("fp", at).bitwiseAND((1 << (end - at)) - 1) for at, end in zip(edges, edges[1:])]
    files = [F.xxhash64(F.lit(i * len(blocks) + j), blocks[i], blocks[j]) for i, j in combinations(range(len(blocks)), 2)]
    filed = fps.select("fp", F.explode(F.array(*files)).alias("file"))
    shared = filed.groupBy("file").agg(F.count("*").alias("n")).where("n > 1")
    parts = filed.join(shared, "file").withColumn("parts", F.ceil(F.col("n") / part)).withColumn("p", F.pmod(F.xxhash64("fp"), F.col("parts")))
    dealt = parts.withColumn("q", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    groups = dealt.select("file", F.least("p", "q").cast("long").alias("low"), F.greatest("p", "q").cast("long").alias("high"), "fp")
    groups = groups.repartition("file", "low", "high").sortWithinPartitions("file", "low", "high")
    return groups.mapInArrow(lambda batches: _stars(batches, radius), "a long, b long")


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    radius: int = 3,
    seed: int = 42,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Texts are lower-cased in A-Z and cut at ASCII white space.  Documents link
    when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id that links lead to, the own one
    included.  Null and wordless texts have the fingerprint zero and link like
    any other.  Rows without an id keep none and get the smallest id of their
    group, null if nobody there has one.  Repeated rows stay repeated.
    """
    hashed = as_table(fingerprints(docs, id_col, text_col, shingle, seed), "simhash")
    distinct = hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = as_table(connected_components(near_links(distinct.select("fp"), radius)), "simhash-roots")
    known = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = known.join(smallest, "root").select("fp", "component_id")
    return hashed.join(groups, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: int) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the document with the smallest id stays.

    Of repeated rows one stays.  Rows without an id stay, as nothing tells
    which of them would be the one to keep.
    """
    groups = simhash_groups(docs, id_col, text_col, **settings)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(first, id_col, "left_semi").dropDuplicates([id_col]).unionByName(docs.where(F.col(id_col).isNull()))
