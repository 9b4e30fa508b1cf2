"""Whitening of embedding vectors, fitted on distinct vectors.

Equal vectors are grouped first.  Each distinct one enters the covariance once,
or as often as it occurs, is whitened once, and goes back to all rows that hold
it.  Sums are exact integers; the covariance adds up products of centred matrices,
one from each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.session import as_table

LARGEST = float(1 << 62)  # components have to stay below it to be exact
ADDING_TASKS = 32  # tasks that add up the matrices of all others
WHITENED = "digest binary, parts array<int>, size int, n long, deviation decimal(38,0), whitened array<double>, explained array<double>"


@dataclass
class Fit:
    """What is known of the vectors of one length."""

    n: int  # sum of the weights
    sums: list[int]
    axes: np.ndarray | None = None  # one component in each column, scaled to unit variance; NaN where there is none
    explained: np.ndarray | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` without the mean; the whole part of the mean goes first, which loses no digits."""
        whole = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (x - whole).astype(float) - rest

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Exact sum of squares of ``n * x - sums`` for each row."""
        most = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        kind = np.int64 if most * most * x.shape[1] < 1 << 63 else object
        apart = x.astype(kind) * self.n - np.array(self.sums, kind)
        return pa.array((apart * apart).sum(axis=1).tolist(), pa.decimal128(38, 0))

    def solve(self, products: np.ndarray, components: int) -> None:
        """Take the components from the sum of the products of centred vectors."""
        variance, axes = np.linalg.eigh(products / self.n)
        variance, axes = variance[::-1], axes[:, ::-1] * np.sign(axes[np.abs(axes).argmax(axis=0), range(len(axes))])[::-1]
        none = variance <= max(variance[0], 0) * len(variance) * np.finfo(float).eps
        with np.errstate(invalid="ignore", divide="ignore"):
            self.axes = (axes / np.sqrt(np.where(none, np.nan, variance)))[:, :components]
            self.explained = (np.where(none, 0, variance) / np.trace(products / self.n))[:components]


def _by_size(batch: pa.RecordBatch, vectors: str) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """The rows of each vector length, and their vectors as a matrix."""
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes):
        rows = batch.filter(pa.array(sizes == size))
        yield int(size), rows, rows.column(vectors).flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)


def _products(rows: DataFrame, vectors: str, fits: dict[int, Fit] | None) -> dict[int, np.ndarray]:
    """Weighted sum of the products of the vectors with themselves for each length, centred by ``fits`` if given."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, own, x in _by_size(batch, vectors):
                x = fits[size].centred(x) if fits else x
                sums[size] = sums.get(size, 0) + (x * own.column("weight").to_numpy()[:, None]).T @ x
        yield packed(sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, data in zip(*(c.to_pylist() for c in batch.columns)):
                sums[size] = sums.get(size, 0) + np.frombuffer(data)
        yield packed(sums)

    def packed(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["size", "data"])

    parts = rows.select("size", "weight", vectors).mapInArrow(multiply, "size int, data binary")
    total: dict[int, np.ndarray] = {}
    for size, data in parts.repartition(ADDING_TASKS).mapInArrow(add, "size int, data binary").collect():
        total[size] = total.get(size, 0) + np.frombuffer(data)
    return {size: data.reshape(round(len(data) ** 0.5), -1) for size, data in total.items()}


def _whole_numbers(vector: Column, scale: int) -> Column:
    scaled = lambda c: c.cast("double") * scale
    too_large = F.raise_error(F.lit("a vector component is too large for exact sums")).cast("long")
    return F.transform(vector, lambda c: F.when(F.abs(scaled(c)) < LARGEST, F.floor(scaled(c))).otherwise(too_large))


def whiten(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
    components: int = 4,
    weigh_copies: bool = False,
) -> DataFrame:
    """The first ``components`` whitened components of every vector.

    Components of the vectors become ``x = floor(scale * c)``.  Vectors that are
    null, empty or hold a null or non-finite component are left out; all other
    rows stay, repeated ones too.  Distinct vectors have the weight one, or with
    ``weigh_copies`` the number of their rows.  Vectors of another length have a
    fit of their own.

    Returns the id, ``n`` (sum of the weights), ``deviation`` (exact sum of
    squares of ``n * x`` less the sum over all), ``whitened``, ``explained`` (each
    component's share of the variance; null if there is no variance at all) and
    ``identity_error``, the largest difference between the covariance of what
    is whitened and the identity.  Along a component without variance
    ``whitened`` is null.  A component of 2 ** 62 or more is an error.

    Rows of one vector are spread over as many parts as Spark has shuffle
    partitions, so one that fills a third of the table is no task's burden.
    """
    spread = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    v = F.col(vector_col)
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    whole = vectors.where(v.isNotNull() & F.forall(v, finite) & (F.size(v) > 0))
    rows = whole.select(F.col(id_col), _whole_numbers(v, scale).alias("x"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64(id_col), F.lit(spread)).cast("int"))
    digest = F.unhex(F.sha2(F.array_join(F.col("x").cast("array<string>"), ","), 256)).alias("digest")

    copies = rows.groupBy("x", "part").agg(F.count("*").alias("copies")).groupBy("x").agg(F.sum("copies").alias("copies"), F.collect_set("part").alias("parts"))
    weight = F.col("copies") if weigh_copies else F.lit(1).cast("long")
    distinct = as_table(copies.select(digest, "x", F.size("x").alias("size"), "parts", weight.alias("weight")), "distinct-vectors")

    each = distinct.select("size", "weight", F.posexplode("x").alias("at", "c"))
    sums = each.groupBy("size", "at").agg(F.sum("weight").alias("n"), F.sum(F.col("c").cast("decimal(38,0)") * F.col("weight")).alias("s"))
    fits: dict[int, Fit] = {}
    for size, _, n, s in sums.orderBy("size", "at").collect():
        fits.setdefault(size, Fit(n, [])).sums.append(int(s))
    for size, products in _products(distinct, "x", fits).items():
        fits[size].solve(products, components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in WHITENED.split(", ")[:3]] + ["n", "deviation", "whitened", "explained", "weight"]
        for batch in batches:
            for size, own, x in _by_size(batch, "x"):
                fit = fits[size]
                lists = [pa.array(list(m), pa.list_(pa.float64())) for m in (fit.centred(x) @ fit.axes, np.tile(fit.explained, (len(x), 1)))]
                columns = [own.column("digest"), own.column("parts"), own.column("size"), pa.array(np.full(len(x), fit.n)), fit.deviation(x), *lists, own.column("weight")]
                yield pa.RecordBatch.from_arrays(columns, names)

    whitened = as_table(distinct.mapInArrow(run, WHITENED + ", weight long"), "whitened-vectors")
    wrong = {size: np.abs(products / fits[size].n - np.eye(len(products))) for size, products in _products(whitened, "whitened", None).items()}
    errors = [(size, float(np.nanmax(e)) if np.isfinite(e).any() else None) for size, e in wrong.items()]
    error = F.lit(None).cast("double")
    for size, e in errors:
        error = F.when(F.col("size") == size, F.lit(e).cast("double")).otherwise(error)
    number = lambda name: F.transform(name, lambda c: F.when(~F.isnan(c), c)).alias(name)
    back = whitened.select("digest", F.explode("parts").alias("part"), "n", "deviation", number("whitened"), number("explained"), error.alias("identity_error"))
    return rows.select(id_col, "part", digest).join(back, ["digest", "part"]).drop("digest", "part")
