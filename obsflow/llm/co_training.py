"""Quality classifier by co-training two views of a document.

One logistic model sees only the text, the other only the metadata.  Both start
from the labelled rows; in each round, each labels the unlabelled documents it
is sure of for the other.  At the end both margins are calibrated together on
labelled rows kept aside, and the combined probability scores every document.

The models are fitted on a bounded sample (``max_labelled`` and
``max_unlabelled`` rows, picked by a hash of the id); all documents are scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.tokens import slices

BINS = 1 << 21  # hashed features of each view
MAX_LABELLED, MAX_UNLABELLED = 10_000, 3000
ROUNDS = 3
SURE = 0.97  # least probability of a label that one view gives the other
LEAST_DOCS = 3  # sampled documents that a feature must occur in

# Least score of a kept document, chosen on labelled documents that the models had not seen: a lower one
# keeps more toxic texts, whose few bad words weigh little beside the rest.
THRESHOLD = 0.7
FAR = 5.0  # margins beyond it count as this in the calibration, so that a few wrong labels cannot flatten it

LETTERS = re.compile(r"[^\W\d_]+")
EDGES = ".,;:!?\"'()#$%&*|-"

Rows = tuple[np.ndarray, np.ndarray]  # numbers of documents, and a feature of each


def text_features(texts: pa.Array) -> Rows:
    """Distinct features of each text: its words, their shapes, how varied the words are and how long."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.string()))
    doc = pc.list_parent_indices(words).to_numpy()
    coded = words.flatten().dictionary_encode()
    distinct, code = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    bins = np.array([(crc32(w.strip(EDGES).lower().encode()) % BINS, crc32(b"shape " + LETTERS.sub("a", w).encode()) % BINS) for w in distinct], np.int64).reshape(-1, 2)
    filled = np.fromiter(map(bool, distinct), bool, len(distinct))[code] if len(distinct) else np.zeros(0, bool)
    doc, code = doc[filled], code[filled]
    once = np.unique(doc * max(1, len(distinct)) + code)
    n = np.bincount(doc, minlength=len(texts))
    varied = np.bincount(once // max(1, len(distinct)), minlength=len(texts)) * 10 // np.maximum(n, 1)
    length = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False) // np.maximum(n, 1)
    own = [np.array([crc32(b"%s %d" % (name, v)) % BINS for v in values], np.int64) for name, values in ((b"varied", varied), (b"length", np.minimum(length, 30)))]
    every = np.arange(len(texts))
    docs, distinct_code = once // max(1, len(distinct)), once % max(1, len(distinct))
    both = np.concatenate([docs * BINS + bins[distinct_code, k] for k in range(2)] + [every * BINS + o for o in own])
    both = np.unique(both)
    return both // BINS, both % BINS


def metadata_features(values: pa.Array) -> Rows:
    """One feature for each entry of the lists of strings ``values``."""
    bins = np.array([crc32(v.encode()) % BINS for v in values.flatten().to_pylist()], np.int64)
    return pc.list_parent_indices(values).to_numpy(), bins


def margins(rows: Rows, weights: np.ndarray, n: int) -> np.ndarray:
    return weights[-1] + np.bincount(rows[0], weights[rows[1]], n)


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(rows: Rows, n: int, label: np.ndarray, weights: np.ndarray | None = None, steps: int = 80, ridge: float = 1e-4) -> np.ndarray:
    """Logistic weights, the intercept last, for the documents whose ``label`` is 0 or 1 (not NaN)."""
    known = np.isfinite(label)
    use = known[rows[0]] & (np.bincount(rows[1], minlength=BINS) >= LEAST_DOCS)[rows[1]]
    doc, (feature, column) = rows[0][use], np.unique(rows[1][use], return_inverse=True)
    w = np.zeros(len(feature) + 1) if weights is None else np.append(weights[feature], weights[-1])
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    total = max(1, known.sum())
    for step in range(1, steps + 1):
        error = np.where(known, probability(w[-1] + np.bincount(doc, w[column], n)) - np.nan_to_num(label), 0)
        slope = np.append(np.bincount(column, error[doc], len(feature)), error.sum()) / total + ridge * w
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        w = w - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    full = np.zeros(BINS + 1)
    full[feature], full[-1] = w[:-1], w[-1]
    return full


def calibrate(both: np.ndarray, truth: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic weights of the rows of ``both``, by Newton's method; a step that makes the fit worse is halved."""
    both = np.clip(both, -FAR, FAR)
    loss = lambda w: np.logaddexp(0, np.where(truth > 0, -1, 1) * (w @ both)).sum() + ridge / 2 * (w @ w)
    scale = np.zeros(len(both))
    for _ in range(30):
        p = probability(scale @ both)
        step = np.linalg.solve((both * (p * (1 - p))) @ both.T + ridge * np.eye(len(both)), both @ (p - truth) + ridge * scale)
        while np.abs(step).max() > 1e-9 and loss(scale - step) > loss(scale):
            step = step / 2
        scale = scale - step
    return scale


@dataclass
class CoTrained:
    """Weights of both views and of their calibrated combination (text, metadata, intercept)."""

    text: np.ndarray = field(default_factory=lambda: np.zeros(BINS + 1))
    metadata: np.ndarray = field(default_factory=lambda: np.zeros(BINS + 1))
    combined: np.ndarray = field(default_factory=lambda: np.array([1.0, 1.0, 0.0]))
    fitted: bool = False

    def scores(self, texts: pa.Array, metadata: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = len(texts)
        a, b = margins(text_features(texts), self.text, n), margins(metadata_features(metadata), self.metadata, n)
        return probability(self.combined @ np.array([a, b, np.ones(n)])), probability(a), probability(b)


def co_train(views: tuple[Rows, Rows], label: np.ndarray, rounds: int = ROUNDS, sure: float = SURE) -> CoTrained:
    """Fit both views to the documents; ``label`` is NaN where there is none."""
    n, known = len(label), np.flatnonzero(np.isfinite(label))
    aside = np.sort(np.concatenate([known[label[known] == v][::5] for v in (0, 1)]))  # a rare label is among them too
    given = label.copy()
    given[aside] = np.nan
    if len(np.unique(given[np.isfinite(given)])) < 2 or len(np.unique(label[aside])) < 2:
        return CoTrained()
    free = np.ones(n, bool)
    free[known] = False
    labels = [given.copy(), given.copy()]
    weights = [fit(view, n, own) for view, own in zip(views, labels)]
    # Without the share of the labels: else a view that knows nothing is sure of the commoner one.
    usual = np.log(np.nanmean(given) / (1 - np.nanmean(given)))
    for _ in range(rounds):
        said = [probability(margins(view, w, n) - usual) for view, w in zip(views, weights)]
        for mine, other in ((0, 1), (1, 0)):
            confident = free & (np.abs(said[other] - 0.5) > sure - 0.5)
            labels[mine][confident] = said[other][confident] > 0.5
        weights = [fit(view, n, own, w, steps=25) for view, own, w in zip(views, labels, weights)]
    both = np.array([*(margins(view, w, n)[aside] for view, w in zip(views, weights)), np.ones(len(aside))])
    return CoTrained(weights[0].astype(np.float32), weights[1].astype(np.float32), calibrate(both, label[aside]), True)


def _views(docs: DataFrame, id_col: str, text_col: str, metadata_cols: list[str]) -> DataFrame:
    named = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("\0"))) for c in metadata_cols]
    size = F.concat(F.lit("size="), F.floor(F.log2(F.length(F.coalesce(text_col, F.lit(""))) + 1.0)).cast("string"))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.array(*named, size).alias("metadata"))


def train(views: DataFrame, labels: DataFrame, max_labelled: int, max_unlabelled: int) -> CoTrained:
    """Co-train on the sampled rows of ``views``; only their hashed features reach the driver."""
    picked = lambda df, n: df.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    labelled = picked(labels.groupBy("doc_id").agg(F.min("label").alias("label")), max_labelled)
    pool = picked(views.select("doc_id"), max_unlabelled).distinct().withColumn("label", F.lit(None).cast("double"))
    sample = labelled.unionByName(pool).groupBy("doc_id").agg(F.max("label").alias("label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                lists = []
                for doc, feature in (text_features(part.column(1)), metadata_features(part.column(2))):
                    ends = np.cumsum(np.bincount(doc, minlength=part.num_rows))
                    lists.append(pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(feature, pa.int32())))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(3), *lists], ["doc_id", "label", "a", "b"])

    # The sample has at most max_labelled + max_unlabelled rows.
    rows = views.join(F.broadcast(sample), "doc_id").mapInArrow(run, "doc_id long, label double, a array<int>, b array<int>")
    table = rows.toArrow().sort_by("doc_id").combine_chunks()
    if not table.num_rows:
        return CoTrained()
    lists = [table[c].combine_chunks() for c in ("a", "b")]
    views_ = tuple((pc.list_parent_indices(x).to_numpy(), x.flatten().to_numpy().astype(np.int64)) for x in lists)
    return co_train(views_, table["label"].to_numpy(zero_copy_only=False).astype(float))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    metadata_cols: tuple[str, ...] = ("lang", "source"),
    threshold: float = THRESHOLD,
    max_labelled: int = MAX_LABELLED,
    max_unlabelled: int = MAX_UNLABELLED,
) -> DataFrame:
    """``doc_id``, ``score`` (probability of a good document), each view's own and ``kept`` for every row.

    ``labels`` has ``doc_id`` and ``label``, 1 for good and 0 for bad; rows
    without a label are left out, and a document labelled twice counts as bad
    if one label says so.  Null texts are empty ones and null metadata a value
    of its own.  With labels of one kind only, nothing can be learnt: every
    score is 0.5 and every document is kept.
    """
    views = _views(docs, id_col, text_col, list(metadata_cols))
    known = labels.where(F.col("label").isNotNull()).select(F.col("doc_id").cast("long"), F.col("label").cast("double"))
    model = train(views, known, max_labelled, max_unlabelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                scores = model.scores(part.column(1), part.column(2))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, scores), pa.array((scores[0] >= threshold) | (not model.fitted))], ["doc_id", "score", "text_score", "metadata_score", "kept"])

    return views.mapInArrow(run, "doc_id long, score double, text_score double, metadata_score double, kept boolean")
