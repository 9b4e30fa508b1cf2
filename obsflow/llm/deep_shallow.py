"""Deep-shallow sorting of byte strings that share long prefixes.

The shallow part is multikey quicksort on eight bytes at a time: every open
group is parted by a pivot into less, equal and greater, and only the equal part
moves on to the next bytes.  Groups still together at the shallow depth go to
the deep part, where a blind trie holds only the positions at which strings
part and compares each new string once.
"""

from __future__ import annotations

import numpy as np

WORD = 8
SHALLOW_WORDS = 5


def sort_order(rows: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The order of ``rows`` (uint8, one string of equal length in each) by group, then by string."""
    order, segment = _shallow(rows, np.argsort(group, kind="stable"), group)
    starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]]) if len(segment) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(segment)])
    for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        members = order[start : start + size]
        order[start : start + size] = members[blind_trie_order([row.tobytes() for row in rows[members]])]
    return order


def _shallow(rows: np.ndarray, order: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order after multikey quicksort, and for each place a number shared by strings that are still equal."""
    width = -(-rows.shape[1] // WORD) * WORD
    padded = np.zeros((len(rows), width), np.uint8)
    padded[:, : rows.shape[1]] = rows
    words = padded.view(">u8").astype(np.uint64)
    segment = np.unique(group[order], return_inverse=True)[1] if len(order) else order
    depth = np.zeros(len(order), np.int64)
    last = min(SHALLOW_WORDS, words.shape[1])
    while True:
        starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]]) if len(segment) else np.zeros(0, int)
        sizes = np.diff(np.r_[starts, len(segment)])
        open_ = np.flatnonzero(np.repeat(sizes > 1, sizes) & (depth < last))
        if not len(open_):
            return order, segment
        own = words[order[open_], depth[open_]]
        middle = np.repeat(starts + sizes // 2, sizes)[open_]
        pivot = words[order[middle], depth[middle]]
        side = (own >= pivot).astype(np.int64) + (own > pivot)
        moved = np.argsort(segment[open_] * 3 + side, kind="stable")
        order[open_] = order[open_[moved]]
        parted = segment * 3
        parted[open_] += side[moved]
        depth[open_] = depth[open_[moved]] + (side[moved] == 1)
        segment = np.cumsum(np.r_[False, parted[1:] != parted[:-1]])


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """The sorted order of strings of one length, by a trie that stores only where they part.

    A node is ``(position, {byte: child})``; a leaf is the list of the numbers
    of equal strings.
    """
    root: list | tuple = [0]
    for number in range(1, len(strings)):
        own = strings[number]
        at = root
        while isinstance(at, tuple):  # any leaf below tells how far the string agrees
            at = at[1].get(own[at[0]]) or next(iter(at[1].values()))
        other = strings[at[0]]
        if own == other:
            at.append(number)
            continue
        differs = int.from_bytes(own, "big") ^ int.from_bytes(other, "big")
        common = len(own) - (differs.bit_length() + 7) // 8
        above, at = None, root
        while isinstance(at, tuple) and at[0] < common:
            above, at = at, at[1][own[at[0]]]
        if isinstance(at, tuple) and at[0] == common:
            at[1][own[common]] = [number]
            continue
        node = (common, {other[common]: at, own[common]: [number]})
        if above is None:
            root = node
        else:
            above[1][own[above[0]]] = node
    order, stack = [], [root]
    while stack:
        at = stack.pop()
        if isinstance(at, tuple):
            stack.extend(at[1][byte] for byte in sorted(at[1], reverse=True))
        else:
            order.extend(at)
    return order


def common_prefixes(rows: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each row, how many leading bytes it shares with the row before; -1 at the start of a group."""
    if not len(rows):
        return np.zeros(0, np.int64)
    unequal = np.ones((len(rows) - 1, rows.shape[1] + 1), bool)
    unequal[:, :-1] = rows[1:] != rows[:-1]
    return np.r_[-1, np.where(group[1:] == group[:-1], unequal.argmax(axis=1), -1)]
