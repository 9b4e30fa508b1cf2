"""Exact top-k inner products by a bit-sliced index.

A block of vectors is stored as bitmaps: for each component and each of its
leading bits, which rows have it.  The scores of all rows for one query are then
added up with bitmap arithmetic, three bitmaps of one weight at a time becoming
a sum and a carry.  The top rows are read off from the most significant slice of
the sum downwards.  Bits below the index leave a known margin; rows within it
are settled by their exact score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 8  # leading bits of a component that the index holds
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 512


class BitSlicedIndex:
    """Bitmaps of the integer vectors ``rows``, one vector in each line."""

    def __init__(self, rows: np.ndarray) -> None:
        self.rows = rows
        least = int(rows.min()) if rows.size else 0
        span = (int(rows.max()) - least if rows.size else 0).bit_length()
        self.bits = min(SLICES, max(1, span))
        self.cut = max(0, span - self.bits)
        leading = (rows - least) >> self.cut
        words = -(-len(rows) // 64) * 8
        self.all = np.zeros(words, np.uint8)
        self.all[: -(-len(rows) // 8)] = np.packbits(np.ones(len(rows), np.uint8), bitorder="little")
        self.all = self.all.view(np.uint64)
        planes = np.zeros((rows.shape[1], self.bits, words), np.uint8)
        for bit in range(self.bits):
            packed = np.packbits((leading >> bit & 1).astype(np.uint8).T, axis=1, bitorder="little")
            planes[:, bit, : packed.shape[1]] = packed
        # Components by slices, then the same inverted for negative factors.
        planes = planes.view(np.uint64)
        self.planes = np.concatenate([planes, ~planes]).reshape(-1, words // 8)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices, least significant first, of a number per row that orders the rows by score up to the margin."""
        factor = np.abs(query)
        first = (np.arange(len(query)) + len(query) * (query < 0)) * self.bits
        waiting: dict[int, list[np.ndarray]] = {}
        for k in range(int(factor.max(initial=0)).bit_length()):
            chosen = first[factor >> k & 1 == 1]
            for bit in range(self.bits):
                waiting.setdefault(k + bit, []).append(self.planes[chosen + bit])
        result, level = [], 0
        while waiting:
            stack = np.concatenate(waiting.pop(level, [self.planes[:0]]))
            while len(stack) > 1:
                third = max(1, len(stack) // 3)
                a, b = stack[:third], stack[third : 2 * third]
                c = stack[2 * third : 3 * third] if len(stack) > 2 else np.zeros_like(a)
                either = a ^ b
                waiting.setdefault(level + 1, []).append((a & b) | (either & c))
                stack = np.concatenate([either ^ c, stack[3 * third :]])
            result.append(stack[0] if len(stack) else np.zeros_like(self.all))
            level += 1
        return result

    def top(self, query: np.ndarray, k: int, allowed: np.ndarray) -> np.ndarray:
        """Numbers of the rows of the bitmap ``allowed`` that can be among its ``k`` best."""
        slices = self.scores(query)
        equal, wanted, value = allowed, k, 0
        for bit, plane in zip(reversed(range(len(slices))), reversed(slices)):
            ones = equal & plane
            found = int(np.bitwise_count(ones).sum())
            if found >= wanted:
                equal, value = ones, value | 1 << bit
            else:
                wanted, equal = wanted - found, equal & ~plane
        margin = ((1 << self.cut) - 1) * sum(map(int, np.abs(query))) >> self.cut
        least = max(0, value - margin) if int(np.bitwise_count(allowed).sum()) > k else 0
        over, equal = np.zeros_like(allowed), allowed
        for bit, plane in zip(reversed(range(len(slices))), reversed(slices)):
            if least >> bit & 1:
                equal = equal & plane
            else:
                over, equal = over | (equal & plane), equal & ~plane
        return np.flatnonzero(np.unpackbits((over | equal).view(np.uint8), count=len(self.rows), bitorder="little"))


def _products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products; an OverflowError if one does not fit 64 bits."""
    if (np.abs(rows.astype(float)) @ np.abs(query.astype(float))).max(initial=0) < 2.0**62:
        return rows @ query
    return np.array([sum(a * b for a, b in zip(row, query.tolist())) for row in rows.tolist()], dtype=np.int64)


def _best(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of one block for each query of another."""
    read = lambda t: (t["id"].to_numpy(), t["v"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1))
    out: list[list] = [[], [], []]
    if rows.num_rows and queries.num_rows:
        ids, vectors = read(rows)
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        index = BitSlicedIndex(vectors)
        for query_id, query in zip(*read(queries)):
            allowed = index.all.copy()
            for own in range(*np.searchsorted(ids, [query_id, query_id + 1])):
                allowed[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
            near = index.top(query, k, allowed)
            score = _products(vectors[near], query)
            best = np.lexsort((ids[near], -score))[:k]
            out[0] += [query_id] * len(best)
            out[1] += ids[near][best].tolist()
            out[2] += score[best].tolist()
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "id", "score"), out)})


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the row's id and ``score`` of the ``k`` best rows for every query.

    Components become ``floor(scale * x)``.  Scores are integer inner products,
    ties go to the smaller id, and a row is no match for the query with its
    own id.  Vectors that are null or hold a null or non-finite component, and
    rows without an id, take no part; vectors only match those of their length.
    A component of 2**62 or more after scaling is an error, and so is a score
    that does not fit 64 bits.

    Rows and queries are dealt into blocks of about fixed size and every block
    of queries meets every block of rows, so no task holds all of either.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    def prepared(df: DataFrame) -> DataFrame:
        v = F.col(vector_col)
        whole = df.where(F.col(id_col).isNotNull() & v.isNotNull() & F.forall(v, finite) & (F.size(v) > 0))
        scaled = lambda x: x.cast("double") * scale
        ints = F.transform(v, lambda x: F.when(F.abs(scaled(x)) < 2.0**62, F.floor(scaled(x))).otherwise(F.raise_error(F.lit("a component is too large for exact scores")).cast("long")))
        return whole.select(F.col(id_col).cast("long").alias("id"), ints.alias("v"), F.size(v).alias("n"))

    rows, asked = prepared(vectors), prepared(queries)
    n_rows, n_asked = -(-rows.count() // BLOCK_ROWS) or 1, -(-asked.count() // BLOCK_QUERIES) or 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cells = ["n", "r", "q"]
    left = rows.withColumn("r", block(n_rows)).withColumn("q", every(n_asked))
    right = asked.withColumn("q", block(n_asked)).withColumn("r", every(n_rows))
    found = left.groupBy(*cells).cogroup(right.groupBy(*cells)).applyInArrow(lambda a, b: _best(a, b, k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
