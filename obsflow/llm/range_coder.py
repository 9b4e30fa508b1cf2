"""Context-mixing range coder for blocks of token ids.

Each id is coded by one interval of a mixed distribution: a guess, and how
often ids occurred (order 0).  The guess is what followed the last two ids
before (order 2) or the last one (order 1), whichever came true more often in
a row, and weighs as much as guesses of the same standing deserved so far.  The
weights and order 0 are renewed from the block's own ids as it goes.

Before that, the pairs of ids that occur most often each become one symbol, so
there is less to code.  What follows speaks of these symbols as ids.

Blocks share nothing else, so all blocks of a call are coded in step, one array
operation for the next id of every block.  All arithmetic is on integers, so
any machine decodes what another has coded.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 1024  # ids in a block
SLOTS = 1024  # contexts that a block remembers for each order
LOW_BITS = 8  # order 0 codes an id's low byte and the rest apart
SHARE_BITS = 12  # precision of each of the two
WEIGHT_BITS = 6  # precision of the mixture's weights
TOTAL_BITS = 2 * SHARE_BITS + WEIGHT_BITS
RANGE_BITS = 62
LEAST_RANGE = np.uint64(1 << (RANGE_BITS - 16))
MAX_IDS = 1 << (LOW_BITS + 10)
MOST_PAIRS = 8000  # pairs of ids that become one symbol
LEAST_COUNT = 50  # how often such a pair occurs at least


class _Shares:
    """Frequencies of one part of the ids for each block, in shares of 2 ** SHARE_BITS."""

    def __init__(self, blocks: int, symbols: int, searched: bool) -> None:
        self.counts = np.ones((blocks, symbols), np.int64)
        self.rows = np.arange(blocks)
        self.searched = searched
        self.renew()

    def renew(self) -> None:
        total, symbols = 1 << SHARE_BITS, self.counts.shape[1]
        each = 1 + self.counts * (total - symbols) // self.counts.sum(axis=1, keepdims=True)
        each[self.rows, self.counts.argmax(axis=1)] += total - each.sum(axis=1)
        ends = np.cumsum(each, axis=1)
        # Both numbers of a symbol in one cell: a look at the table costs more than taking them apart.
        self.spans = ((ends - each << SHARE_BITS + 1) + each).astype(np.int32).ravel()
        if self.searched:
            marks = np.zeros((len(each), total + 1), np.int16)
            marks[self.rows[:, None], ends] = 1
            self.symbol = np.cumsum(marks[:, :-1], axis=1, dtype=np.int16).ravel()

    def add(self, symbols: np.ndarray) -> None:
        """Count a chunk of symbols, blocks by positions."""
        flat = symbols + (self.rows * self.counts.shape[1])[:, None]
        self.counts += 32 * np.bincount(flat.ravel(), minlength=self.counts.size).reshape(self.counts.shape)

    def interval(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The share below each symbol, and its own."""
        spans = self.spans.take(at)
        return spans >> SHARE_BITS + 1, spans & (2 << SHARE_BITS) - 1


def _contexts(ids: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Hashes of ids (order 1), and of them with the ids before them (order 2)."""
    return np.array([ids * np.int32(20261) >> 3, (ids * np.int32(5) + before * np.int32(3)) * np.int32(20261) >> 3]) & np.int32(SLOTS - 1)


class _Mixture:
    """The model of all blocks: the guesses with their weights, and order 0.  All its numbers have 32 bits."""

    def __init__(self, blocks: int, n_high: int, searched: bool) -> None:
        self.high, self.low = _Shares(blocks, n_high, searched), _Shares(blocks, 1 << LOW_BITS, searched)
        rows = np.arange(blocks, dtype=np.int32)
        self.at_high, self.at_low, self.at_share = rows * np.int32(n_high), rows << LOW_BITS, rows << SHARE_BITS
        # Rows of both orders' contexts: the id that followed, times four, plus how often in a row it did (up to 3).
        self.followed = np.zeros(2 * blocks * SLOTS, np.int32)
        self.slots = np.array([rows, rows + np.int32(blocks)]) * np.int32(SLOTS)
        # For the eight standings (order, times in a row) how many guesses there were, and how many came true.
        self.made, self.true = np.full(8 * blocks, 8), np.tile(np.array([0, 2, 4, 6, 0, 3, 5, 7]), blocks)
        self.at_standing = rows * np.int32(8)
        self.seen: list[np.ndarray] = []
        self.right: list[np.ndarray] = []
        self.weigh()

    def weigh(self) -> None:
        self.weight = (self.true * ((1 << WEIGHT_BITS) - 2) // self.made).astype(np.int32)

    def guess(self, where: np.ndarray) -> None:
        """Set the guess ``g``, its part ``spike`` of the whole and the weight ``w0`` of order 0, from the contexts' places."""
        self.where = where
        self.held = self.followed.take(where)
        one, two = self.held
        order2 = (two & 3) >= (one & 3)
        best = np.where(order2, two, one)
        self.g = best >> 2
        self.standing = self.at_standing + (best & 3) + (order2.view(np.int8) << 2)
        weight = self.weight.take(self.standing)
        self.w0 = (1 << WEIGHT_BITS) - weight
        self.spike = weight << 2 * SHARE_BITS

    def order0(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the interval of each id begins under order 0 alone, and its size; the last axis is the blocks."""
        below, share = self.high.interval(self.at_high + (ids >> LOW_BITS))
        low_below, low_share = self.low.interval(self.at_low + (ids & (1 << LOW_BITS) - 1))
        return (below << SHARE_BITS) + share * low_below, share * low_share

    def mixed(self, ids: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of each id in the mixture, given that under order 0."""
        return begin * self.w0 + self.spike * (self.g < ids), size * self.w0 + self.spike * (self.g == ids)

    def find(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The id whose interval holds ``value``, with where that begins and its size."""
        begin, size = self.mixed(self.g, *self.order0(self.g))
        after = value >= begin + size
        guessed = (value >= begin) ^ after
        spike = self.spike * after
        plain = (value - spike) // self.w0 * ~guessed
        high = self.high.symbol.take(self.at_share + (plain >> SHARE_BITS))
        below, share = self.high.interval(self.at_high + high)
        below <<= SHARE_BITS
        low = self.low.symbol.take(self.at_share + (plain - below) // share)
        low_below, low_share = self.low.interval(self.at_low + low)
        ids = np.where(guessed, self.g, (high.astype(np.int32) << LOW_BITS) + low)
        return ids, np.where(guessed, begin, (below + share * low_below) * self.w0 + spike), np.where(guessed, size, share * low_share * self.w0)

    def learn(self, ids: np.ndarray) -> None:
        right, held = self.g == ids, self.held
        self.seen.append(self.standing)
        self.right.append(right)
        self.followed[self.where] = np.where(held >> 2 == ids, np.minimum(held + 1, held | 3), (ids << 2) + 1)

    def renew(self, chunk: np.ndarray) -> None:
        """Take in the ids since the last renewal, blocks by positions."""
        for part, symbols in ((self.high, chunk >> LOW_BITS), (self.low, chunk & (1 << LOW_BITS) - 1)):
            part.add(symbols)
            part.renew()
        seen = np.concatenate(self.seen)
        self.made += np.bincount(seen, minlength=len(self.made))
        self.true += np.bincount(seen[np.concatenate(self.right)], minlength=len(self.made))
        self.seen, self.right = [], []
        self.weigh()


def _chunks(steps: int) -> list[tuple[int, int]]:
    """Stretches of a block between renewals: closer together at its start."""
    cuts = [0, *(c for c in (32, 128) if c < steps), *range(512, steps, 512), steps]
    return list(zip(cuts, cuts[1:]))


def _join_pairs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with frequent pairs as one symbol each, numbered on from the largest id, and these pairs (left and right id)."""
    keys = ids[:-1].astype(np.uint64) << np.uint64(32) | ids[1:]
    ordered = np.sort(keys)
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.r_[starts, len(keys)])
    first = int(ids.max()) + 1 if len(ids) else 0
    often = np.flatnonzero(counts >= LEAST_COUNT)
    often = often[np.argsort(-counts[often], kind="stable")[: min(MOST_PAIRS, MAX_IDS - first)]]
    if not len(often):
        return ids, np.zeros((0, 2), "<u4")
    pairs = ordered[starts[often]]
    del ordered, starts, counts
    # Where two pairs share a place of the table, one of them stays two ids.
    place = lambda key: key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)
    table = np.zeros(1 << 20, np.int32)
    table[place(pairs)] = np.arange(len(pairs), dtype=np.int32)
    symbol = table[place(keys)]
    hit = pairs[symbol] == keys
    # Of hits in a row, which overlap, every other one counts.
    at = np.arange(len(hit), dtype=np.int32)
    used = np.flatnonzero(hit & (at - np.maximum.accumulate(np.where(hit, 0, at + 1)) & 1 == 0))
    joined, kept = ids.copy(), np.ones(len(ids), bool)
    joined[used] = first + symbol[used]
    kept[used + 1] = False
    return joined[kept], np.array([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)]).T.astype("<u4")


def _split_pairs(joined: np.ndarray, first: int, pairs: np.ndarray) -> np.ndarray:
    """The ids from which ``_join_pairs`` made ``joined``."""
    double = joined >= first
    ends = np.cumsum(double + 1)
    ids = np.zeros(ends[-1] if len(ends) else 0, np.uint32)
    left, right = pairs[joined[double] - first].T
    ids[ends[~double] - 1] = joined[~double]
    ids[ends[double] - 2], ids[ends[double] - 1] = left, right
    return ids


def encode(ids: np.ndarray) -> bytes:
    """Code ``ids`` (each under ``MAX_IDS``); frequent pairs of them are symbols of their own.

    Layout, little-endian: size of the packed pairs, their CRC-32, and the number
    of the first of them (4 bytes each), then the pairs, packed by zlib, then the blocks.
    """
    if len(ids) and int(ids.max()) >= MAX_IDS:
        raise ValueError(f"ids must be under {MAX_IDS}")
    joined, pairs = _join_pairs(np.asarray(ids, np.uint32))
    packed = zlib.compress(pairs.T.tobytes(), 1)
    return np.array([len(packed), zlib.crc32(packed), int(ids.max()) + 1 if len(ids) else 0], "<u4").tobytes() + packed + _encode_blocks(joined)


def decode(data: bytes) -> np.ndarray:
    """The ids that ``encode`` coded; ``ValueError`` if a part does not match its checksum."""
    size, checksum, first = np.frombuffer(data, "<u4", 3).tolist()
    packed = data[12 : 12 + size]
    if zlib.crc32(packed) != checksum:
        raise ValueError("the pairs of token ids do not match their checksum")
    pairs = np.frombuffer(zlib.decompress(packed), "<u4").reshape(2, -1).T
    return _split_pairs(_decode_blocks(data[12 + size :]), first, pairs)


def _encode_blocks(ids: np.ndarray) -> bytes:
    """Code ``ids`` as blocks of ``BLOCK``, the last filled up with zeros.

    Layout, little-endian: count of ids (8 bytes), number of high parts (4),
    then for each block its size in bytes and the CRC-32 of its ids (4 each),
    then the blocks.
    """
    blocks = -(-len(ids) // BLOCK)
    n_high = (int(ids.max()) >> LOW_BITS) + 1 if len(ids) else 1
    head = np.array([len(ids)], "<u8").tobytes() + np.array([n_high], "<u4").tobytes()
    if not blocks:
        return head
    steps = min(BLOCK, len(ids))
    table = np.zeros((blocks, steps), np.int32)
    table.ravel()[: len(ids)] = ids
    # Two steps of zeros stand before the first id.
    columns = np.concatenate([np.zeros((2, blocks), np.int32), table.T])
    model = _Mixture(blocks, n_high, searched=False)
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, 1 << RANGE_BITS, np.uint64)
    # Words of 16 bits in wider cells, so that a carry can wait there until the end.
    out = np.zeros((blocks, 2 * steps + 6), np.uint32)
    flat, start = out.ravel(), np.arange(blocks) * out.shape[1] + 1
    at = start.copy()
    for start_at, end_at in _chunks(steps):
        if start_at:
            model.renew(table[:, done:start_at])
        done = start_at
        chunk = columns[start_at + 2 : end_at + 2]
        places = _contexts(columns[start_at + 1 : end_at + 1], columns[start_at:end_at]).swapaxes(0, 1) + model.slots
        for ids, where, begin, part in zip(chunk, places, *model.order0(chunk)):
            model.guess(where)
            begin, part = model.mixed(ids, begin, part)
            unit = size >> np.uint64(TOTAL_BITS)
            low += unit * begin.astype(np.uint64)
            size = unit * part.astype(np.uint64)
            model.learn(ids)
            for _ in range(2):
                short = np.flatnonzero(size < LEAST_RANGE)
                if not len(short):
                    break
                _emit(flat, at, low, short)
                size[short] <<= np.uint64(16)
    every = np.arange(blocks)
    for _ in range(4):
        _emit(flat, at, low, every)
    while (carry := out >> 16).any():
        out &= 0xFFFF
        out[:, :-1] += carry[:, 1:]
    coded = [out[i, 1 : n + 1].astype("<u2").tobytes() for i, n in enumerate(at - start)]
    sums = [zlib.crc32(row.astype("<u4").tobytes()) for row in table]
    return head + np.array([[len(c), s] for c, s in zip(coded, sums)], "<u4").tobytes() + b"".join(coded)


def _emit(flat: np.ndarray, at: np.ndarray, low: np.ndarray, rows: np.ndarray) -> None:
    """Move the top 16 bits of ``low``, and a carry above them, to the output of ``rows``."""
    word = low[rows] >> np.uint64(RANGE_BITS - 16)
    flat[at[rows]] += word.astype(np.uint32) & 0xFFFF
    flat[at[rows] - 1] += (word >> np.uint64(16)).astype(np.uint32)
    at[rows] += 1
    low[rows] = (low[rows] & (LEAST_RANGE - np.uint64(1))) << np.uint64(16)


def _decode_blocks(data: bytes) -> np.ndarray:
    """The ids that ``_encode_blocks`` coded; ``ValueError`` if a block does not match its checksum."""
    count, n_high = int(np.frombuffer(data, "<u8", 1)[0]), int(np.frombuffer(data, "<u4", 1, 8)[0])
    blocks = -(-count // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint32)
    sizes, sums = np.frombuffer(data, "<u4", 2 * blocks, 12).reshape(-1, 2).T.astype(np.int64)
    words = np.frombuffer(data[12 + 8 * blocks :] + bytes(16), "<u2").astype(np.uint64)
    # The range is two bits short of four words, so later words are read two bits off.
    moved = ((words[:-1] & np.uint64(3)) << np.uint64(14)) | (words[1:] >> np.uint64(2))
    at = (np.cumsum(sizes) - sizes) // 2
    value = (words[at] << np.uint64(46)) | (words[at + 1] << np.uint64(30)) | (words[at + 2] << np.uint64(14)) | (words[at + 3] >> np.uint64(2))
    at = at + 3
    steps = min(BLOCK, count)
    table = np.zeros((blocks, steps), np.int32)
    model, size, done = _Mixture(blocks, n_high, searched=True), np.full(blocks, 1 << RANGE_BITS, np.uint64), 0
    before = ids = np.zeros(blocks, np.int32)
    last = np.uint64((1 << TOTAL_BITS) - 1)
    for start_at, end_at in _chunks(steps):
        if start_at:
            model.renew(table[:, done:start_at])
        done = start_at
        for t in range(start_at, end_at):
            model.guess(model.slots + _contexts(ids, before))
            before = ids
            unit = size >> np.uint64(TOTAL_BITS)
            ids, begin, part = model.find(np.minimum(value // unit, last).astype(np.int32))
            value -= unit * begin.astype(np.uint64)
            size = unit * part.astype(np.uint64)
            model.learn(ids)
            table[:, t] = ids
            for _ in range(2):
                short = np.flatnonzero(size < LEAST_RANGE)
                if not len(short):
                    break
                value[short] = (value[short] << np.uint64(16)) | moved[at[short]]
                at[short] += 1
                size[short] <<= np.uint64(16)
    if any(zlib.crc32(row.astype("<u4").tobytes()) != s for row, s in zip(table, sums)):
        raise ValueError("a block of token ids does not match its checksum")
    return table.ravel()[:count].astype(np.uint32)
