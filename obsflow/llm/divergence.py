"""Quality rules by distribution: how far a document is from its language.

Each document gets two histograms, one of character classes and one of its
language's most common words, if they are listed.  The reference of a language is the sum of the
histograms of all its documents.  A document fails when the Jensen-Shannon
distance to the reference is over a threshold, which for words is wider the
shorter the document; documents too short for a histogram to mean anything are
not judged by it.

Everything is built-in column functions, and the text is read once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.session import as_table

# The most common words of each language whose words are judged.
COMMON_WORDS = {
    "de": ["auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und", "von", "zu"],
    "en": ["a", "and", "are", "as", "by", "for", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with"],
    "es": ["con", "de", "del", "el", "en", "es", "la", "las", "los", "no", "para", "por", "que", "se", "su", "un", "una", "y"],
    "fr": ["au", "dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui", "sur", "un", "une"],
}

SPACE = " \t\n\u000b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8  # words in a window that counts as repeated

MIN_WORDS = 50  # fewest words for the common-word histogram
MIN_CHARS = 200  # fewest characters for the character-class histogram
# A text without any common word is 0.35 or so from its reference.  Good texts of 50 words come as
# close to that by chance alone, long ones stay below 0.1: the squared limit has a share that falls
# with the number of words.
MAX_WORD_DISTANCE = 0.25
WORD_CHANCE = 2.6
MAX_CHAR_DISTANCE = 0.25


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often lambdas in ``body`` use it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than the six ASCII white-space characters."""
    for space in SPACE[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def duplicate_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def window_hashes(hashes: Column) -> Column:
    """A hash for each window of ``WINDOW`` neighbours, doubling the width from 1; empty if there is none."""
    width = 1
    while width < WINDOW:
        step = width
        hashes = let(hashes, lambda h: F.zip_with(F.slice(h, 1, F.greatest(F.size(h) - step, F.lit(0))), F.slice(h, step + 1, F.size(h)), lambda x, y: F.xxhash64(x, y)))
        width *= 2
    return hashes


def covered_words(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""

    def places(s: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(
        let(ordered, places),
        lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)))),
            F.lit(0).cast("bigint"),
            lambda total, n: total + n,
        ),
    )


def _only(text: Column, keep: str) -> Column:
    """How many characters of ``text`` belong to the class ``keep``."""
    return F.length(F.regexp_replace(text, f"[^{keep}]+", ""))


def char_classes(text: Column, word_chars: Column, n_symbols: Column) -> Column:
    """Counts of: capitals, digits, punctuation, symbols, other non-ASCII, white space, the rest."""
    counts = [_only(text, "A-Z"), _only(text, "0-9"), _only(text, ".,;:!?'\"()-"), n_symbols, _only(text, "\\x{80}-\\x{10FFFF}"), F.length(text) - word_chars]
    return let(F.array(*[c.cast("double") for c in counts]), lambda a: F.concat(a, F.array(F.length(text) - F.aggregate(a, F.lit(0.0), lambda s, x: s + x))))


def common_word_counts(words: Column, language: Column) -> Column:
    """Occurrences of each common word of the language, then of all other words; null without a reference."""
    listed = F.when(F.lit(False), F.array().cast("array<string>"))
    found = F.when(F.lit(False), F.array().cast("array<string>"))
    for name, common in COMMON_WORDS.items():
        written = [v + end for w in common for v in (w, w.capitalize()) for end in ("", ",", ".")]
        listed = listed.when(language == name, F.array(*map(F.lit, common)))
        found = found.when(language == name, F.filter(words, lambda w: w.isin(written)))
    found = F.transform(found, lambda w: F.lower(F.btrim(w, F.lit(",."))))
    return let(
        F.struct(F.size(words).cast("double").alias("all"), found.alias("found"), listed.alias("listed")),
        lambda x: F.concat(
            F.transform(x["listed"], lambda w: (F.size(x["found"]) - F.size(F.array_remove(x["found"], w))).cast("double")),
            F.array(x["all"] - F.size(x["found"])),
        ),
    )


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms; null if one is null or empty."""
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    share = lambda a: let(total(a), lambda t: F.transform(a, lambda x: x / F.nullif(t, F.lit(0.0))))
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(share(p), share(q), lambda x, y: (part(x, (x + y) / 2) + part(y, (x + y) / 2)) / 2)
    return F.sqrt(F.abs(total(terms)))  # rounding can leave equal histograms just below 0


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Base counts and both histograms of every document, from one read of the texts."""
    text, words = F.col("text"), F.col("words")
    base = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"), F.col(lang_col).alias("lang"))
    counted = base.withColumn("words", words_of(text)).select(
        "doc_id",
        "lang",
        "text",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        duplicate_lines(text).alias("n_dup_lines"),
        window_hashes(F.transform(words, lambda w: F.xxhash64(w))).alias("windows"),
        common_word_counts(words, F.col("lang")).alias("word_counts"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return counted.select(
        *[c for c in counted.columns if c not in ("text", "windows")],
        F.when(repeats, covered_words(F.col("windows"))).otherwise(0).alias("n_repeat_words"),
        char_classes(text, F.col("word_chars"), F.col("n_symbols")).alias("char_counts"),
    )


def references(measured: DataFrame) -> DataFrame:
    """The summed histograms of each language's documents, one row for each language.

    ``ref_char_counts`` is a list: a language has its own histogram there, and
    the row of the null language has those of all languages.  Only languages
    with a common-word list have ``ref_word_counts``.
    """
    longest = max(map(len, COMMON_WORDS.values())) + 1
    summed = lambda name, size: F.array_compact(F.array(*[F.sum(F.get(name, F.lit(i))) for i in range(size)])).alias(name)
    own = measured.where(F.col("lang").isNotNull()).groupBy("lang").agg(summed("char_counts", 7), summed("word_counts", longest))
    filed = own.select(F.explode(F.array("lang", F.lit(None))).alias("ref_lang"), "char_counts", "word_counts")
    return filed.groupBy("ref_lang").agg(F.collect_list("char_counts").alias("ref_char_counts"), F.first("word_counts").alias("ref_word_counts"))


def divergence_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    min_words: int = MIN_WORDS,
    min_chars: int = MIN_CHARS,
    max_word_distance: float = MAX_WORD_DISTANCE,
    max_char_distance: float = MAX_CHAR_DISTANCE,
) -> DataFrame:
    """Base counts, distances to the language's reference and the verdict, one row per document.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated
    windows.  ``kept``: not ``base_failed`` and neither distance over its
    threshold; ``max_word_distance`` is that of a very long document.  A null text counts as empty and so fails the base rule.  A
    document without a language is compared with the nearest language's
    characters.  Its words are not judged, nor are those of a language without
    a common-word list: it may be written in any language.  Distances that are
    not judged, also of documents shorter than the guards, are null.
    """
    measured = as_table(measures(docs, id_col, text_col, lang_col), "divergence")
    # One row for each language, and one for none.
    joined = measured.join(F.broadcast(references(measured)), F.col("lang").eqNullSafe(F.col("ref_lang")), "left")
    n_chars = F.aggregate("char_counts", F.lit(0.0), lambda s, x: s + x)
    word_distance = F.when(F.col("n_words") >= min_words, js_distance(F.col("word_counts"), F.col("ref_word_counts")))
    char_distance = F.when(n_chars >= min_chars, F.array_min(F.transform("ref_char_counts", lambda ref: js_distance(F.col("char_counts"), ref))))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    word_limit = F.sqrt(max_word_distance**2 + WORD_CHANCE / F.col("n_words"))
    near = F.coalesce(F.col("word_distance") <= word_limit, F.lit(True)) & (F.coalesce("char_distance", F.lit(0.0)) <= max_char_distance)
    return (
        joined.withColumns({"word_distance": word_distance, "char_distance": char_distance, "base_failed": failed})
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & near).alias("kept"), "word_distance", "char_distance")
    )
