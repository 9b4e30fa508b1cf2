"""Phrase collocations by the stripes pattern.

A stripe belongs to a phrase and counts the words that come next; the stripe of
no words counts them all.  Stripes of all texts are merged entry by entry.  An
entry is then the count of a phrase one word longer, which is also the total of
that phrase's own stripe, and the largest entries tell which phrases occur almost
only inside longer ones.

A phrase can only be frequent if every part of it is, so the texts are read once
for each of three lengths, and each time the frequent phrases of the last one
say which stripes to keep.  They are passed on as a bitmap of fixed size: a
wrong hit there costs a few rows, never a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.tokens import slices
from obsflow.session import as_table

MOST_WORDS = 4
FILTER_BITS = 26  # the bitmap has 2 ** 26 bits, 8 MB
MIX = np.uint64(0x9E3779B97F4A7C15)
PIECE_ENDS = "[.,;:!?\n-\r]+"
WIDE = pa.large_string()  # one very long text can need it
STRIPES = "lang string, prefix string, part int, next string, n string"
SLICE_CHARS = 16_000_000  # larger slices have more words in common and give fewer stripes
# Words that make up more than this part of all words have their stripes cut into parts; there are fewer than 1000 of them.
COMMON = 0.001


def word_codes(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All words of the texts in turn as numbers into the distinct ones, with -1 after each piece."""
    cut = pc.replace_substring_regex(pc.ascii_lower(texts.cast(WIDE)), PIECE_ENDS, " \n ")
    ended = pc.binary_join_element_wise(pc.replace_substring(cut, "\t", " "), pa.scalar("\n", WIDE), pa.scalar(" ", WIDE))
    words = pc.split_pattern(ended, " ").flatten().dictionary_encode()
    number = lambda word: pc.index(words.dictionary, pa.scalar(word, WIDE)).as_py()
    codes = words.indices.to_numpy().astype(np.int64)
    codes = codes[codes != number("")]
    codes[codes == number("\n")] = -1
    return codes, words.dictionary


def word_hashes(words: list[str], lang: str) -> np.ndarray:
    seed = crc32(lang.encode("utf-8", "surrogatepass"))
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def slots(hashes: list[np.ndarray]) -> np.ndarray:
    """The bit of each phrase in the filter, from the hashes of its first words, its second ones and so on."""
    mixed = hashes[0]
    for more in hashes[1:]:
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + more
    return ((mixed * MIX) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def stripes_of(codes: np.ndarray, words: pa.Array, hashes: np.ndarray, fits: np.ndarray, size: int, over: int, common: set[str], spread: int) -> list[pa.Array]:
    """Stripes of the phrases of ``size`` words: the phrase, its part, the words that follow and how often.

    A phrase and its next word count where ``fits`` holds from the first word to
    the one ``over`` places on.
    """
    starts = np.arange(len(codes) - MOST_WORDS)
    at = starts[np.logical_and.reduce([fits[k : k + len(starts)] for k in range(over + 1)])]
    following = codes[at + size]
    # Only words so common that a task of its own would be too large for one stripe have it cut into parts.
    usual = np.array([w not in common for w in words.to_pylist()], bool)
    part = (hashes % np.uint64(spread)).astype(np.int64)[following]
    for k in range(size):
        part[usual[codes[at + k]]] = 0
    stripe = part
    for k in range(size):
        stripe = np.unique(stripe * len(words) + codes[at + k], return_inverse=True)[1]
    _, first, count = np.unique(stripe * len(words) + following, return_index=True, return_counts=True)
    stripe, following = stripe[first], following[first]
    begins = np.flatnonzero(np.r_[True, stripe[1:] != stripe[:-1]][: len(stripe)])
    ends = pa.array(np.r_[begins, len(stripe)], pa.int64())
    joined = lambda values: pc.binary_join(pa.LargeListArray.from_arrays(ends, values), pa.scalar(" ", WIDE))
    at = at[first[begins]]
    phrase = [words.take(pa.array(codes[at + k])) for k in range(size)] or [pa.repeat(pa.scalar("", WIDE), len(at))]
    phrase = pc.binary_join_element_wise(*phrase, pa.scalar(" ", WIDE)) if size > 1 else phrase[0]
    return [phrase, pa.array(part[first[begins]].astype(np.int32)), joined(words.take(pa.array(following))), joined(pa.array(count).cast(WIDE))]


def _stripes(texts: DataFrame, sizes: tuple[int, ...], least: int, frequent: DataFrame | None = None, known_size: int = 0, common: set[str] = frozenset()) -> DataFrame:
    """Merged stripes of all phrases of ``sizes`` words whose parts of ``known_size`` words are in ``frequent``.

    One row for each entry of ``least`` or more: ``lang``, ``prefix``, ``next`` and
    ``n``.  The stripe of no words has its total besides, with an empty ``next``.
    """
    spark = texts.sparkSession
    known = spark.sparkContext.broadcast(_filter(frequent)) if known_size else None
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 1, SLICE_CHARS):
                for lang in rows.column(0).unique():
                    codes, words = word_codes(rows.column(1).filter(pc.equal(rows.column(0), lang)))
                    hashes = word_hashes(words.to_pylist(), lang.as_py())
                    starts = np.arange(len(codes))
                    codes = np.append(codes, np.full(MOST_WORDS, -1))
                    fits = codes >= 0
                    if known:
                        at = starts[np.logical_and.reduce([fits[k : k + len(starts)] for k in range(known_size)])]
                        bit = slots([hashes[codes[at + k]] for k in range(known_size)])
                        fits[:] = False
                        fits[at] = known.value[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1) != 0
                    for size in sizes:
                        found = stripes_of(codes, words, hashes, fits, size, size + 1 - max(1, known_size), common, spread)
                        columns = [pa.repeat(lang.as_py(), len(found[0])), *(c.cast(pa.string()) if c.type == WIDE else c for c in found)]
                        yield pa.RecordBatch.from_arrays(columns, names)
                    if 0 in sizes:
                        total = [[lang.as_py()], [""], pa.array([0], pa.int32()), [""], [str(int(fits.sum()))]]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in total], names)

    names = [c.split()[0] for c in STRIPES.split(", ")]
    # All of a part of a stripe meets in one task, so its entries are summed up there without moving again.
    stripes = texts.mapInArrow(run, STRIPES).repartition("lang", "prefix", "part")
    entries = stripes.select("lang", "prefix", "part", F.explode(F.arrays_zip(F.split("next", " ").alias("next"), F.split("n", " ").alias("n"))).alias("e"))
    merged = entries.groupBy("lang", "prefix", "part", F.col("e.next").alias("next")).agg(F.sum(F.col("e.n").cast("long")).alias("n"))
    return as_table(merged.where((F.col("n") >= least) | (F.col("next") == "")).drop("part"), "stripes")


def _filter(phrases: DataFrame) -> np.ndarray:
    """The bitmap of the slots of all ``phrases`` (lang, phrase), put together by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang in batch.column(0).unique():
                own = batch.column(1).filter(pc.equal(batch.column(0), lang)).to_pylist()
                found.append(slots([word_hashes(list(w), lang.as_py()) for w in zip(*(p.split(" ") for p in own))]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *found]))], ["slot"])

    bits = phrases.select("lang", "phrase").mapInArrow(run, "slot long")
    words = bits.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
    table = words.toArrow()  # at most 2 ** (FILTER_BITS - 6) rows
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bitmap[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return bitmap


def mine_phrases(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    least: int = 30,
    inside_percent: int = 80,
    best: int = 2000,
) -> DataFrame:
    """The ``best`` phrases of two to four words of each language, by how much their words belong together.

    Texts are lower-cased in A-Z and cut into pieces at punctuation and line
    ends, and those into words at spaces and tabs; no phrase goes beyond a
    piece.  A phrase counts if it occurs ``least`` times and less than
    ``inside_percent`` of that inside one longer phrase.  Cut in two, it scores
    2,000,000 * a / (l + r), rounded down, where ``a`` counts the phrase and ``l``
    and ``r`` its parts; the weakest cut decides, the first among equals.

    Returns ``lang``, ``rank`` (from 1; ties go to the more frequent, then the
    smaller phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``.  Null texts have no words, a null language is
    ``und``, and repeated rows count as often as they occur.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    spread = texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    counted = lambda stripes: stripes.where("next != ''").select("lang", phrase.alias("phrase"), F.col("n").alias("a"))

    words = _stripes(texts, (0,), least)
    sizes = words.where("next = ''").select("lang", "n")
    usual = COMMON * (sizes.agg(F.sum("n")).first()[0] or 0)
    common = {w for (w,) in words.where("next != ''").groupBy("next").agg(F.sum("n").alias("n")).where(F.col("n") > usual).select("next").collect()}
    pairs = _stripes(texts, (1,), least, counted(words), 1, common)
    found = counted(pairs.unionByName(_stripes(texts, (2, 3), least, counted(pairs), 2, common)))
    totals = counted(words).unionByName(found)

    # A phrase inside one two words longer is also inside the one between them, which is no rarer.
    without_first = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    without_last = F.expr("substring(phrase, 1, length(phrase) - length(substring_index(phrase, ' ', -1)) - 1)")
    around = found.select("lang", F.explode(F.array(without_first, without_last)).alias("phrase"), "a")
    around = around.where(F.col("phrase").contains(" ")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    alone = found.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * inside_percent))

    word = F.split("phrase", " ")
    cut = alone.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(word) - 1)).alias("k"))
    first, rest = F.slice(word, F.lit(1), F.col("k")), F.slice(word, F.col("k") + 1, F.size(word))
    cut = cut.select("lang", "phrase", "a", "k", F.array_join(first, " ").alias("first"), F.array_join(rest, " ").alias("rest"))
    cut = cut.join(totals.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
    cut = cut.join(totals.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
    cut = cut.withColumn("score", F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)"))
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    scored = scored.select("lang", "phrase", "a", "cut.*").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(int(spread))))
    top = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= best)
    top = top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return top.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
