"""Token-id files: whole documents in id order, coded in checksummed blocks.

A file set is a Parquet folder whose rows are segments.  A segment holds the
ids of neighbouring documents as one coded payload, with the documents' ids and
token counts beside it, so a reader can list documents without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.llm import range_coder
from obsflow.llm.tokens import library_encoder, slices
from obsflow.session import broadcast_if_small

SEGMENTS = "part int, segment int, n_ids long, doc_ids array<long>, doc_tokens array<long>, payload binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every document, each closed by ``end_id``, to the new folder ``path``.

    Documents are laid out by ascending id, rows without one first.  A null
    text is an empty one; repeated rows are written as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(tokenizer_file)
        segment, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            for rows in slices(batch, 1):
                ids, sizes = encode(rows.column(1))
                ids = np.insert(ids, np.cumsum(sizes), np.uint32(end_id))
                row = {"part": part, "segment": segment, "n_ids": len(ids), "doc_ids": rows.column(0).to_pylist(), "doc_tokens": (sizes + 1).tolist(), "payload": range_coder.encode(ids)}
                yield pa.RecordBatch.from_pylist([row], schema=ARROW_SEGMENTS)
                segment += 1

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, SEGMENTS).write.parquet(path)


ARROW_SEGMENTS = pa.schema(
    {"part": pa.int32(), "segment": pa.int32(), "n_ids": pa.int64(), "doc_ids": pa.list_(pa.int64()), "doc_tokens": pa.list_(pa.int64()), "payload": pa.binary()}
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids`` of every document of a file set.

    ``ids`` holds little-endian unsigned 32-bit integers.  A block that does
    not match its checksum fails the job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library_encoder.cache_clear()  # a worker that wrote files before still holds its words
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids, sizes = range_coder.decode(row["payload"]).astype("<u4"), np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                own = [ids[end - size : end].tobytes() for end, size in zip(ends, sizes)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(sizes), pa.array(own, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    segments = spark.read.schema(SEGMENTS).parquet(path)
    before = lambda w: F.sum("n_ids").over(w) - F.col("n_ids")
    # One row for each file, then one for each segment of a file: both far fewer than documents.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = segments.select("part", "segment", before(Window.partitionBy("part").orderBy("segment")).alias("own_start")).join(parts, "part")
    # The starts go to the payloads: those are nearly all of the data.
    placed = segments.join(broadcast_if_small(starts), ["part", "segment"]).select("doc_ids", "doc_tokens", "payload", (F.col("part_start") + F.col("own_start")).alias("start"))
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
