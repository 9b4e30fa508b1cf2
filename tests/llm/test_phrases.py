"""Phrase mining against a plain count of all phrases, on small texts made up for these tests."""

import random
import re
from collections import Counter

from obsflow.llm.phrases import mine_phrases


def by_hand(rows, least, inside, best):
    count, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            count.update((lang, *w[i : i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    frequent = {p: a for p, a in count.items() if a >= least and len(p) > 2}
    longest = Counter()
    for (lang, *w), a in frequent.items():
        for n in range(2, len(w)):
            for i in range(len(w) - n + 1):
                part = (lang, *w[i : i + n])
                longest[part] = max(longest[part], a)
    found = {}
    for (lang, *w), a in frequent.items():
        if 100 * longest[(lang, *w)] >= inside * a:
            continue
        cuts = []
        for k in range(1, len(w)):
            left, right = count[(lang, *w[:k])], count[(lang, *w[k:])]
            cuts.append((2000000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), left, right))
    return {(lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for lang, ps in found.items() for i, (s, a, p, left, right) in enumerate(sorted(ps)[:best])}


def test_phrases_as_counted_by_hand(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "The", "of", "a", "é", "x y", "zug", "ß", "'s", "#", "\x00"])
    text = lambda: "".join(rng.choice([word(), "new york city", "ad hoc"]) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(rng.randint(0, 60)))
    rows = [(text(), rng.choice(["en", "en", "de", None, "und"])) for _ in range(150)] + [(None, "en"), ("", "fr"), ("alone", "fr"), (" \t. ,", None)]
    rows += [("same words again and again", "en")] * 40
    table = spark.createDataFrame([(t, lang, 1, "n") for t, lang in rows], "text string, lang string, n int, phrase string").repartition(5)
    for least, inside, best in ((5, 80, 2000), (2, 50, 7)):
        found = mine_phrases(table, least=least, inside_percent=inside, best=best)
        assert {tuple(r) for r in found.collect()} == by_hand(rows, least, inside, best)


def test_no_texts_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
