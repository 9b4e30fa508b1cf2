"""Token ids of whole texts, with repeated words encoded once.

Neither kind of tokenizer used here lets a token run from one word into the
space before the next, so a text's ids are those of its words, each with the
space before it, in order.  Arrow cuts the texts of a batch into words, and
only the distinct ones are looked up or encoded.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct words after which a worker begins a new store of encoded words.  It keeps the last store to look
# words up in, so that only those not seen for that long are encoded again.
CACHED_WORDS = 500_000

# Words are encoded many at a time, with this one, which is always a token of its own, between them.
BETWEEN = "|"
WORDS_AT_ONCE = 20

# Texts that are not cut: a space after other white space is part of a run that the tokenizer has to
# see whole, and the null character marks first words below.
UNCUT = r"[ \t-\r\x1c-\x1f\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}] |\x00"

# Characters of text that are cut and encoded in one go.
SLICE_CHARS = 8_000_000


class WordEncoder:
    """Encode texts by way of their distinct words; ``encode`` gives the ids of each string of a list."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Iterable[int]]], max_words: int = CACHED_WORDS) -> None:
        self.encode, self.max_words = encode, max_words
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _packed(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers.  A first word has a null character before it.

        A mark at the end of letters is always a token of its own.
        """
        ends = {mark: array("I", next(iter(self.encode([mark])))).tobytes() for mark in ",."}
        stems = [w[:-1] if w[-1:] in ends and w[:-1].isalpha() else w for w in words]
        if len(self.known) > self.max_words:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        unseen = []
        for word in {w for w in stems if w not in known}:
            if word in older:
                known[word] = older[word]
            else:
                unseen.append(word)
        self._learn(unseen)
        return [known[s] if s is w else known[s] + ends[w[-1]] for s, w in zip(stems, words)]

    def _learn(self, words: list[str]) -> None:
        """Encode ``words``, all those together that the word between them cannot change or be taken for."""
        alone = [w for w in words if w[:1] == "\0" or BETWEEN in w or not w[-1:].strip()]
        self.known.update(zip(alone, (array("I", ids).tobytes() for ids in self.encode([w[1:] if w[:1] == "\0" else " " + w for w in alone]))))
        apart = set(alone)
        many = [w for w in words if w not in apart] if alone else words
        groups = [many[i : i + WORDS_AT_ONCE] for i in range(0, len(many), WORDS_AT_ONCE)]
        between = array("I", next(iter(self.encode([" " + BETWEEN]))))
        packed = array("I")
        for ids in self.encode([" " + f" {BETWEEN} ".join(group) for group in groups]):
            packed += array("I", ids)
            packed += between
        ends = (4 * np.flatnonzero(np.frombuffer(packed, "<u4") == between[0])).tolist()
        whole = packed.tobytes()
        self.known.update((word, whole[start:end]) for word, start, end in zip(many, [0, *(end + 4 for end in ends[:-1])][: len(many)], ends, strict=True))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and how many of them each text has (null: none)."""
        texts = pc.fill_null(texts, "")
        uncut = pc.match_substring_regex(texts, UNCUT).to_numpy(zero_copy_only=False)
        marked = pc.binary_join_element_wise(pa.scalar("\0", texts.type), pc.if_else(pa.array(uncut), "", texts), "")
        words = pc.split_pattern(marked, " ")
        distinct = words.flatten().dictionary_encode()
        packed = self._packed(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        each = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        table = np.frombuffer(b"".join(packed), "<u4")
        word = distinct.indices.to_numpy()
        ids, ends = _gather(table, np.cumsum(each) - each, each, word)
        per_text = np.diff(np.r_[0, ends][words.offsets.to_numpy() - words.offsets[0].as_py()])
        if uncut.any():
            parts = np.split(ids, np.cumsum(per_text)[:-1])
            whole = np.flatnonzero(uncut)
            for i, own in zip(whole, self.encode([texts[int(i)].as_py() for i in whole])):
                parts[i] = np.array(own, "<u4")
            ids, per_text = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, per_text


def _gather(table: np.ndarray, starts: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces ``which`` of ``table`` one after another, and where each of them ends."""
    own = sizes[which]
    ends = np.cumsum(own)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[which] - (ends - own), own)
    return table[at], ends


def slices(batch: pa.RecordBatch, text: int, chars: int = SLICE_CHARS) -> Iterable[pa.RecordBatch]:
    """Cut a batch so that its texts have about ``chars`` bytes together; a longer text comes alone."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + chars, "right")))
        yield batch.slice(start, end - start)
        start = end


@cache
def library_encoder(path: str) -> WordEncoder:
    """Encoder for a tokenizer file of the ``tokenizers`` library; special tokens in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return WordEncoder(lambda texts: (e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)))
