"""Training sequences by Karmarkar-Karp multiway differencing.

A document longer than a sequence fills whole ones by itself.  What remains of
each document is an item; the items of a group are spread over as few windows
as can hold them by differencing: the two partial partitions with the largest
imbalance are merged, the fullest window of one with the emptiest of the other,
until one is left.  The windows come out nearly equal; if one is over the
capacity, the group is parted again with one window more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.tokens import library_encoder, slices

# A group holds this many sequences, filled to this part, so that differencing need not be perfect.
GROUP_SEQUENCES = 32
FILL = 0.992
# The rest of a document is cut into items of at most this part of a sequence.
ITEMS_PER_SEQUENCE = 4

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def near_equal_parts(sizes: list[int], n_parts: int) -> list[list[int]]:
    """The numbers of ``sizes`` dealt to ``n_parts`` windows with near-equal sums."""
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(n_parts, np.int64)
        sums[-1] = size
        heap.append((-size, i, sums, [[] for _ in range(n_parts - 1)] + [[i]]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(sums, kind="stable")
        merged = [x + y if x and y else x or y for x, y in zip(in_a, reversed(in_b))]
        heapq.heappush(heap, (int(sums.min() - sums.max()), i, sums[order], [merged[k] for k in order]))
    return heap[0][3] if heap else [[] for _ in range(n_parts)]


def windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest near-equal windows within ``capacity``, from the count that the total needs upwards."""
    n = -(-sum(sizes) // capacity)
    while True:
        parts = near_equal_parts(sizes, n)
        if all(sum(sizes[i] for i in part) <= capacity for part in parts):
            return parts
        n += 1


class Packer:
    """Turns the documents of one task into pieces placed in sequences."""

    def __init__(self, capacity: int, first_id: int) -> None:
        self.capacity, self.next_id = capacity, first_id
        self.room = self.target = int(GROUP_SEQUENCES * capacity * FILL)
        self.items: list[tuple] = []
        self.placed: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        size, start = len(ids), 0
        while size - start >= self.capacity:
            self._place(self._new_sequence(), 0, (doc_id, start, ids[start : start + self.capacity], size))
            start += self.capacity
        while start < size:
            end = min(size, start + max(1, self.capacity // ITEMS_PER_SEQUENCE), start + self.room)
            self.items.append((doc_id, start, ids[start:end], size))
            self.room -= end - start
            start = end
            if not self.room:
                self.close()

    def close(self) -> None:
        """Deal the items of the open group to sequences."""
        for part in windows([len(item[2]) for item in self.items], self.capacity):
            sequence, offset = self._new_sequence(), 0
            for i in part:
                self._place(sequence, offset, self.items[i])
                offset += len(self.items[i][2])
        self.items, self.room = [], self.target

    def _new_sequence(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def _place(self, sequence: int, offset: int, item: tuple) -> None:
        doc_id, start, ids, size = item
        self.placed.append((doc_id, start, ids.tobytes(), size, sequence, offset))

    def taken(self) -> pa.RecordBatch:
        """The pieces placed since the last call."""
        columns = list(zip(*self.placed)) or [[] for _ in range(6)]
        self.placed = []
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in PIECES.split(", ")])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
) -> DataFrame:
    """One row per piece of a document: where it starts there, its ids, and its place in a sequence.

    ``ids`` holds little-endian unsigned 32-bit integers, ``doc_tokens`` counts
    the document's ids with the ``end_id`` that closes it.  Every id is in
    exactly one piece, pieces of a sequence follow each other from offset 0,
    and no sequence is over ``capacity``.  A null text is an empty one and
    still has its end id; repeated rows are packed as often as they occur.

    Each task packs the rows it reads, in groups of a fixed size, so nothing is
    shuffled and memory does not depend on the table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(tokenizer_file)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in slices(batch, 1):
                ids, sizes = encode(part.column(1))
                for doc_id, own in zip(part.column(0).to_pylist(), np.split(ids, np.cumsum(sizes)[:-1])):
                    packer.add(doc_id, np.append(own, np.uint32(end_id)))
                yield packer.taken()
        packer.close()
        yield packer.taken()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, PIECES)
