"""Removal of byte strings that repeat anywhere in a corpus, by sorted suffixes.

A string of ``length`` bytes is a repeat when it also starts earlier: in a
document with a smaller id, or before in the same one.  Sorting every suffix of
a corpus would move it a hundredfold, so suffixes are sorted only where repeats
can be:

1. Every string of ``length`` bytes has an anchor, the position of the least
   hash among its ``GRAM``-byte strings.  Equal strings have equal anchors, so
   only anchors whose hash occurs twice matter.
2. Neighbouring strings with one anchor form a piece.  Equal pieces, told by a
   64-bit hash, are summed up by their first occurrence.  Where all pieces of an
   anchor hash are equal, that settles them.
3. The others are sorted.  What follows each anchor, and what comes before it backwards, is put in order
   by deep-shallow sorting.  Two strings are equal when both sides agree far
   enough, which the common prefixes of neighbours in the two orders tell.

All that is not the first occurrence of its string is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from obsflow.llm.deep_shallow import common_prefixes, sort_order
from obsflow.llm.tokens import slices

GRAM = 24
# Different pieces of one anchor that are sorted together.  Beyond it pieces are halved and go by the bytes that all
# strings of a half share; where those are as crowded, each string goes by its own hash.
PIECES_PER_ANCHOR = 2000
# Bytes of text, and pieces, handled in one go.
SLICE_BYTES, SLICE_PIECES = 1_000_000, 100_000

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2 ** 64."""
    powers = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        powers[done : done + more] = powers[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return powers[:n]


def anchored_pieces(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Pieces of the texts that lie in ``data`` one after another, each up to its entry of ``ends``.

    Gives for each piece the number of its text, the place in ``data`` of its
    first string, the count of its strings, the anchor's place and hash.
    """
    n, width = len(data), length - GRAM + 1
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(FACTOR, n), out=sums[1:])
    grams = (sums[GRAM:] - sums[:-GRAM]) * _powers(INVERSE, n - GRAM + 1)
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)
    # High half of the hash, then the place: the least of a window is the leftmost of its least hashes.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Strings that begin too near to the end of their text do not count.
    inside = np.zeros(n + 1, np.int32)
    begins = np.r_[0, ends[:-1]]
    long_enough = ends - begins >= length
    inside[begins[long_enough]] += 1
    inside[ends[long_enough] - length + 1] -= 1
    valid = np.cumsum(inside[: len(anchor)]) > 0
    change = np.r_[True, (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1])]
    first = np.flatnonzero(change)
    count = np.diff(np.r_[first, len(anchor)])
    first, count = first[valid[first]], count[valid[first]]
    at = anchor[first]
    return np.searchsorted(ends, first, "right"), first, count, at, grams[at].view(np.int64)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each ends (null: empty)."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset)
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets[1:] - offsets[0]


def _find_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                doc, _, _, _, gram = anchored_pieces(*_bytes(part.column(1)), length)
                yield pa.RecordBatch.from_arrays([pa.array(gram), part.column(0).take(pa.array(doc))], ["gram", "doc_id"])

    return run


def _pieces_at(texts: pa.Array, grams: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """The pieces of the texts whose anchor hash is in the text's list of ``grams``.

    Gives for each its hash, the number of its text, its start there and its
    shape: the count of its strings and, in the low 16 bits, how far on its
    anchor is.
    """
    data, ends = _bytes(texts)
    doc, first, count, at, gram = anchored_pieces(data, ends, length)
    wanted = np.isin(gram, grams.flatten().to_numpy())
    doc, first, count, at, gram = (c[wanted] for c in (doc, first, count, at, gram))
    return gram, doc, first - np.r_[0, ends][doc], (count << 16) | (at - first)


def _hash_pieces(length: int):
    """For documents with a list of repeated anchor hashes: their pieces, each with a hash of its bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                gram, doc, start, shape = _pieces_at(part.column(1), part.column(2), length)
                data = [text.encode("utf-8") for text in part.column(1).to_pylist()]
                ends = start + (shape >> 16) + length - 1
                hashes = [xxhash.xxh64_intdigest(data[i][a:b]) - (1 << 63) for i, a, b in zip(doc.tolist(), start.tolist(), ends.tolist())]
                columns = [pa.array(gram), part.column(0).take(pa.array(doc)), pa.array(start), pa.array(shape.astype(np.int32)), pa.array(hashes, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["gram", "doc_id", "start", "shape", "piece"])

    return run


def _read_pieces(length: int):
    """For documents with a list of pieces: those, each with its bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, SLICE_BYTES):
                texts, lists = part.column(0).to_pylist(), part.column(1)
                pieces = lists.flatten()
                ends = pieces.field("start").to_numpy() + (pieces.field("shape").to_numpy() >> 16) + length - 1
                of = pc.list_parent_indices(lists).to_pylist()
                data = [text.encode("utf-8") for text in texts]
                values = [data[i][start:end] for i, start, end in zip(of, pieces.field("start").to_pylist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([*pieces.flatten(), pa.array(values, pa.binary())], [*(f.name for f in pieces.type), "piece"])

    return run


def first_strings(gram: np.ndarray, shape: np.ndarray, pieces: list[bytes], doc_id: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings (document, first start, count) that no other piece holds at an earlier place."""
    order = np.lexsort((start, doc_id))
    gram, shape, doc_id, start = gram[order], shape[order], doc_id[order], start[order]
    count, before = shape >> 16, shape & 0xFFFF
    reach = length - GRAM
    after_rows, before_rows = np.zeros((len(order), length), np.uint8), np.zeros((len(order), reach), np.uint8)
    for i, k in enumerate(order):
        piece = np.frombuffer(pieces[k], np.uint8)
        b = before[i]
        after = piece[b : b + length]
        after_rows[i, : len(after)] = after
        before_rows[i, :b] = piece[:b][::-1]
    group = np.unique(gram, return_inverse=True)[1] if len(gram) else gram
    sides = []
    for rows in (after_rows, before_rows):
        by = sort_order(rows, group)
        sides.append((by, common_prefixes(rows[by], group[by])))
    (by_after, same_after), (by_before, same_before) = sides
    first = np.zeros((len(order), reach + 2), bool)
    number_a, number_b = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    for offset in range(reach + 1):  # bytes of the string before its anchor
        has = np.flatnonzero((offset <= before) & (offset > before - count))
        if not len(has):
            continue
        number_a[by_after] = np.cumsum(same_after < length - offset)
        number_b[by_before] = np.cumsum(same_before < offset)
        string = number_a[has] * (len(order) + 1) + number_b[has]
        first[has[np.unique(string, return_index=True)[1]], offset] = True
    edge = np.diff(first.astype(np.int8), axis=1, prepend=0)
    row, low = np.nonzero(edge == 1)
    high = np.nonzero(edge == -1)[1]
    return doc_id[row], start[row] + before[row] - high + 1, high - low


def _sort_pieces(length: int):
    """For pieces sorted by anchor hash: the runs of first strings.  A hash that goes on in the next batch waits for it."""

    def judged(table: pa.Table) -> pa.RecordBatch:
        numbers = [table[c].to_numpy() for c in ("gram", "shape", "doc_id", "start")]
        found = first_strings(numbers[0], numbers[1], table["piece"].to_pylist(), *numbers[2:], length)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["doc_id", "start", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) < SLICE_PIECES:
                continue
            table = pa.Table.from_batches(waiting)
            gram = table["gram"].to_numpy()
            cut = int(np.searchsorted(gram, gram[-1]))
            if cut:
                yield judged(table.slice(0, cut))
                waiting = table.slice(cut).to_batches()
        if waiting:
            yield judged(pa.Table.from_batches(waiting))

    return run


def _remove(length: int):
    """For documents with repeated anchor hashes and first strings: what is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                texts = part.column(1)
                _, doc, start, shape = _pieces_at(texts, part.column(2), length)
                edges = np.searchsorted(doc, np.arange(part.num_rows + 1))
                rows = []
                for i, (text, first) in enumerate(zip(texts.to_pylist(), part.column(3).to_pylist())):
                    data = (text or "").encode("utf-8")
                    own = slice(edges[i], edges[i + 1])
                    rows.append((len(data), *_left_over(data, start[own], shape[own] >> 16, first or [], length)))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int64(), pa.int64(), pa.binary()])]
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", *part.schema.names[4:]]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns, *part.columns[4:]], names)

    return run


def _left_over(data: bytes, start: np.ndarray, count: np.ndarray, first: list[dict], length: int) -> tuple[int, int, bytes]:
    """Count of removed bytes and of removed runs, and the bytes left, when all strings of some pieces go but the first ones."""
    if not len(start):
        return 0, 0, data
    change = np.zeros(len(data) + 2, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + count, -1)
    np.add.at(change, [f["start"] for f in first] or start[:0], -1)
    np.add.at(change, [f["start"] + f["n"] for f in first] or start[:0], 1)
    repeat = np.diff(np.cumsum(change) > 0, prepend=False, append=False).nonzero()[0].reshape(-1, 2)
    cover = np.zeros(len(data) + 1, np.int64)
    np.add.at(cover, repeat[:, 0], 1)
    np.add.at(cover, repeat[:, 1] + length - 1, -1)
    gone = np.cumsum(cover)[:-1] > 0
    return int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), np.frombuffer(data, np.uint8)[~gone].tobytes()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left) of every row.

    A byte goes if a string of ``length`` bytes over it also starts earlier in
    the corpus as given; overlaps count, and no string runs from one document
    into the next.  A null text is an empty one.  Rows with one id are one
    document and must hold one text; repeated rows get the same result, and
    rows without an id are left whole.  The columns ``carry`` come along as
    fields of the column ``row``.
    """
    # Columns that already have their name and type are taken as they are: an alias would hide that the
    # texts are shuffled alike for all three joins below, which then share one exchange.
    doc_id = F.col(id_col) if (id_col, "bigint") in docs.dtypes and id_col == "doc_id" else F.col(id_col).cast("long").alias("doc_id")
    text = F.col(text_col) if text_col == "text" else F.col(text_col).alias("text")
    rows = docs.select(doc_id, text, *([F.struct(*carry).alias("row")] if carry else []))
    named = rows.where("doc_id is not null")
    texts = named.select("doc_id", "text")

    # Anchors travel as a hash and an id alone: finding their places again costs less than moving those.
    anchors = texts.mapInArrow(_find_anchors(length), "gram long, doc_id long")
    repeated = anchors.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    found = anchors.join(repeated, "gram").groupBy("doc_id").agg(F.collect_set("gram").alias("found"))

    hashed = texts.join(found, "doc_id").select("doc_id", "text", "found").mapInArrow(
        _hash_pieces(length), "gram long, doc_id long, start long, shape int, piece long"
    ).where("gram is not null")
    distinct = hashed.groupBy("gram", "piece").agg(F.min(F.struct("doc_id", "start", "shape")).alias("first")).select("gram", "first.*")
    per_gram = distinct.groupBy("gram").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "shape")).alias("only"))
    settled = per_gram.where("n = 1").select("only.doc_id", "only.start", F.shiftright("only.shape", 16).cast("long").alias("n"))

    # The second condition always holds, as does the one on gram above; they let both uses of per_gram share their exchanges.
    several = per_gram.where("n > 1 and only.doc_id is not null").select("gram", "n")
    mixed = distinct.join(several, "gram")

    def with_bytes(chosen: DataFrame) -> DataFrame:
        lists = chosen.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "doc_id", "start", "shape")).alias("mixed"))
        read = texts.join(lists, "doc_id").select("text", "mixed")
        return read.mapInArrow(_read_pieces(length), "gram long, doc_id long, start long, shape int, piece binary")

    crowded = F.col("n") > PIECES_PER_ANCHOR
    halves = _by_common_part(with_bytes(mixed.where(crowded)), length, -(-(length - GRAM + 1) // 2))
    # Counting "at" rather than rows lets all uses of the halves share one exchange.
    per_half = halves.groupBy("gram").agg(F.count("at").alias("n"))
    cut = halves.join(per_half.where(~crowded), "gram").drop("n")
    cut = cut.unionByName(_by_common_part(halves.join(per_half.where(crowded), "gram").select("gram", "at.*", "shape", "piece"), length, 1))
    to_sort = with_bytes(mixed.where(~crowded)).unionByName(cut.select("gram", "at.*", "shape", "piece"))
    in_order = to_sort.repartition("gram").sortWithinPartitions("gram")
    firsts = settled.unionByName(in_order.mapInArrow(_sort_pieces(length), "doc_id long, start long, n long"))
    firsts = firsts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("first"))

    joined = named.join(found, "doc_id", "left").join(firsts, "doc_id", "left").unionByName(rows.where("doc_id is null"), allowMissingColumns=True)
    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    ordered = joined.select("doc_id", "text", "found", "first", *rows.columns[2:])
    return ordered.mapInArrow(_remove(length), StructType(schema.fields + rows.schema.fields[2:]))


def _by_common_part(pieces: DataFrame, length: int, width: int) -> DataFrame:
    """Distinct parts of some pieces with their first occurrence ``at``, each going by the hash of what its strings share.

    A part holds the strings with up to ``width`` neighbouring distances to the
    anchor.  The fewer those are, the more bytes they share, so a common phrase
    does not bring all its surroundings to one task.
    """
    before, count = F.col("shape").bitwiseAND(0xFFFF), F.shiftright("shape", 16)
    least = before - count + 1
    low = F.col("part") * width
    high = F.least(low + width - 1, F.lit(length - GRAM))
    nearest, farthest = F.greatest(low, least), F.least(high, before)
    parts = pieces.withColumn("part", F.explode(F.sequence(F.floor(least / width).cast("int"), F.floor(before / width).cast("int")))).select(
        F.xxhash64(F.substring("piece", before - low + 1, length - high + low), "part").alias("gram"),
        (F.shiftleft(farthest - nearest + 1, 16) + farthest).alias("shape"),
        F.substring("piece", before - farthest + 1, farthest - nearest + length).alias("piece"),
        F.struct("doc_id", (F.col("start") + before - farthest).alias("start")).alias("at"),
    )
    return parts.groupBy("gram", "shape", "piece").agg(F.min("at").alias("at"))
