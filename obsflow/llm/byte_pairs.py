"""Byte-level BPE by a segment tree over byte positions.

Each leaf of the tree stands for the token that starts at a byte, and holds the
rank of its pair with the next token; a node holds the least rank below it,
the leftmost where ranks tie.  A merge takes the pair at the root and updates
three leaves, so a piece of n bytes costs n log n however long it is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from obsflow.llm.tokens import WordEncoder, slices

# Less than other encoders keep and take at once, as this one is Python and has its vocabulary beside it.
CACHED_WORDS = 250_000
SLICE_CHARS = 2_000_000

# The split pattern that belongs to the public 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of ``piece``: the pair of least rank merges first, the leftmost among equals."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    none = len(ranks) * n + n  # over every key
    follows, leads = list(range(1, n + 1)), list(range(-1, n - 1))
    rank = ranks.get

    def key(i: int) -> int:
        """Rank of the pair that starts at byte ``i``, with the position in its last part."""
        j = follows[i]
        found = rank(piece[i : follows[j]]) if j < n else None
        return none if found is None else found * n + i

    tree = [none] * (2 * leaves)
    for i in range(n - 1):
        tree[leaves + i] = key(i)
    for at in range(leaves - 1, 0, -1):
        tree[at] = min(tree[2 * at], tree[2 * at + 1])

    def put(i: int, value: int) -> None:
        at = leaves + i
        tree[at] = value
        while at > 1:
            least = min(value, tree[at ^ 1])
            at >>= 1
            if tree[at] == least:
                break
            tree[at] = value = least

    while tree[1] != none:
        i = tree[1] % n
        gone = follows[i]
        after = follows[i] = follows[gone]
        if after < n:
            leads[after] = i
        put(gone, none)
        put(i, key(i))
        if leads[i] >= 0:
            put(leads[i], key(leads[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : follows[i]]])
        i = follows[i]
    return ids


@cache
def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of each id of a rank file."""
    return {rank: text for text, rank in read_ranks(path).items()}


@cache
def rank_encoder(path: str, pattern: str = SPLIT_PATTERN) -> WordEncoder:
    """Encoder for a rank file; every match of ``pattern`` is encoded by itself."""
    ranks, split = read_ranks(path), regex.compile(pattern)
    return WordEncoder(lambda texts: ([i for piece in split.findall(text) for i in merge_pairs(piece.encode("utf-8"), ranks)] for text in texts), CACHED_WORDS)


def encode_texts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", check: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers) of every row; null text: no ids.

    With ``check`` a further column ``decoded`` holds the bytes that the ids
    stand for.  They are decoded by the same worker, so that the vocabulary is
    in memory once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decode = rank_encoder(ranks_file), token_bytes(ranks_file).__getitem__
        for batch in batches:
            for rows in slices(batch, 1, SLICE_CHARS):
                ids, sizes = encode(rows.column(1))
                own = np.split(ids, np.cumsum(sizes)[:-1])
                columns = [rows.column(0), pa.array(sizes.astype(np.int64)), pa.array([i.astype("<u4").tobytes() for i in own], pa.binary())]
                if check:
                    columns.append(pa.array([b"".join(map(decode, i.tolist())) for i in own], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids binary" + ", decoded binary" * check
    names = [c.split()[0] for c in schema.split(", ")]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, ranks_file: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that the ids stand for (null ids: null).

    A column of that name that is there already is replaced.
    """
    encoded = encoded.drop("decoded")
    schema = StructType([*encoded.schema.fields]).add("decoded", "binary")
    arrow = to_arrow_schema(schema)
    at = encoded.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = token_bytes(ranks_file).__getitem__
        for batch in batches:
            decoded = [None if i is None else b"".join(map(token, np.frombuffer(i, "<u4").tolist())) for i in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], schema=arrow)

    return encoded.mapInArrow(run, schema)
