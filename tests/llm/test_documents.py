"""Document operators against plain-Python versions, on small texts made up for these tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsflow.llm import co_training, deep_shallow, divergence, repeats, sharding, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_words int"


def word(rng, letters="abcdefgh"):
    return "".join(rng.choice(letters) for _ in range(rng.randint(1, 6)))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    line, passage = " ".join(word(rng) for _ in range(22)), " ".join(word(rng) for _ in range(400))
    made = {0: None, 1: "", 2: " \n\t ", 3: "a", 4: "é" * 260, 5: "x " * 6000}
    for i in range(6, 120):
        at = rng.randint(0, 1500)
        made[i] = " ".join(word(rng) for _ in range(rng.randint(0, 80))) + "\n" + rng.choice([line, ""]) + "\n" + rng.choice([passage[at : at + 300], "", line])
    made |= {120: made[50], 121: made[50], 122: made[60][:-3] + "zz"}
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    # A further column has a name that the operators also use for a result.
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "s" if i % 3 else None, 7) for i, t in texts.items()], SCHEMA).repartition(3)


def test_base_counts_of_quality_rules(docs, texts):
    for row in divergence.divergence_rules(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        places = defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i : i + 8])].append(i)
        covered = {k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 20 or len(covered) * 100 > 30 * len(words))


def test_unlike_distribution_is_rejected(spark):
    rng = random.Random(1)
    common = divergence.COMMON_WORDS["en"]
    plain = lambda: " ".join(rng.choice(common) if rng.random() < 0.4 else word(rng) for _ in range(120))
    noise = " ".join(word(rng, "#*$%&0123") for _ in range(120))
    rows = [(i, plain(), ("en", "xx", None)[i % 3], "s", 0) for i in range(60)] + [(60 + k, noise, lang, "s", 0) for k, lang in enumerate(("en", "xx", None))]
    found = {r.doc_id: r for r in divergence.divergence_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i].kept for i in range(60)) and not any(found[i].kept for i in (60, 61, 62))
    assert all((found[i].word_distance is None) == (i % 3 > 0) for i in range(63))


def test_common_words_alone_reject(spark):
    rng = random.Random(3)
    text = lambda lang, share: " ".join(rng.choice(divergence.COMMON_WORDS[lang]) if rng.random() < share else word(rng) for _ in range(150))
    rows = [(i, text("en", 0.25), "en", "s", 0) for i in range(60)] + [(60, text("en", 0), "en", "s", 0), (61, text("fr", 0.25), "en", "s", 0)]
    found = {r.doc_id: r for r in divergence.divergence_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i].kept for i in range(60))
    assert not found[60].kept and not found[61].kept
    assert max(found[i].char_distance for i in (60, 61)) < divergence.MAX_CHAR_DISTANCE


def test_repeated_strings_are_removed(docs, texts, monkeypatch):
    monkeypatch.setattr(repeats, "PIECES_PER_ANCHOR", 5)
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        expected[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(data, gone) if not g))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs, carry=["source"]).collect()}
    assert found == expected


def test_deep_shallow_order():
    rng = random.Random(2)
    for _ in range(50):
        strings = [b"common prefix of forty-odd bytes, as it happens" + bytes(rng.choice(b"ab") for _ in range(8)) for _ in range(rng.randint(1, 40))]
        group = np.array([rng.randint(0, 3) for _ in strings])
        order = deep_shallow.sort_order(np.array([list(s) for s in strings], np.uint8), group)
        assert [(group[i], strings[i]) for i in order] == sorted(zip(group, strings))


def test_simhash_groups(docs, texts):
    rows = simhash.simhash_groups(docs).collect()
    fps = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert fps == {i: simhash.fingerprint(t, 3, 42) for i, t in texts.items()} and fps[0] == fps[2] == 0
    group = {i: i for i in fps}
    for i in sorted(fps):
        for j in sorted(fps):
            if j < i and (fps[i] ^ fps[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    assert {r.doc_id: r.component_id for r in rows} == group
    assert {r.doc_id for r in simhash.one_of_each_group(docs.union(docs)).collect()} == set(group.values())


def test_close_pairs_of_crowded_groups():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 4, np.uint64)
    fps = np.concatenate([b ^ (np.uint64(1) << rng.integers(0, 64, 70, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 70, np.uint64)) for b in base])
    group = np.sort(rng.integers(0, 3, len(fps)))
    a, b = simhash.close_pairs(fps, group, 3)
    expected = {(i, j) for i in range(len(fps)) for j in range(i + 1, len(fps)) if group[i] == group[j] and int(fps[i] ^ fps[j]).bit_count() <= 3}
    assert set(zip(a.tolist(), b.tolist())) == expected


def test_shards_hold_the_mixture(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 7 == 0, None).otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"))
    placed = sharding.interleaved_shards(rows, "source", "id", 8, seed=3, rows_per_bucket=90).toPandas()
    assert sorted(placed["id"]) == list(range(1000))
    assert placed.groupby("shard").size().max() - placed.groupby("shard").size().min() <= 1
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard").slot)
    mixture = placed.groupby(["source", "shard"], dropna=False).size().unstack(fill_value=0)
    assert (mixture.max(axis=1) - mixture.min(axis=1) <= 2).all()


def test_classifier_on_held_out_labels(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(word(rng) for _ in range(40)) + (" rubbish" if i % 3 == 0 else ""), "en", "s", 0) for i in range(900)] + [(900, None, None, None, None)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(600)], "doc_id long, label int")
    scored = {r.doc_id: r.kept for r in co_training.classify_quality(spark.createDataFrame(rows, SCHEMA), labels).collect()}
    assert len(scored) == 901
    assert sum(scored[i] == (i % 3 != 0) for i in range(600, 900)) >= 290


def test_a_few_wrong_labels_leave_the_calibration_sharp():
    rng = np.random.default_rng(1)
    truth = (np.arange(2000) % 8 > 0).astype(float)
    both = np.array([(2 * truth - 1) * 12 + rng.normal(0, 5, 2000), rng.normal(2, 0.3, 2000), np.ones(2000)])
    given = truth.copy()
    given[:80:8] = 1
    p = co_training.probability(co_training.calibrate(both, given) @ both)
    assert ((p >= co_training.THRESHOLD) == truth).mean() > 0.98


def test_nothing_is_rejected_without_both_labels(spark):
    docs = spark.createDataFrame([(i, "some text", "en", "s", 0) for i in range(20)], SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in range(10)], "doc_id long, label int")
    assert {(r.score, r.kept) for r in co_training.classify_quality(docs, labels).collect()} == {(0.5, True)}


def test_a_view_without_knowledge_labels_nothing():
    rng = np.random.default_rng(6)
    n = 3000
    bad = np.arange(n) % 50 == 7
    label = np.where(np.arange(n) < 1500, ~bad, np.nan).astype(float)
    every = np.arange(n)
    text = np.concatenate([every, every[bad]]), np.concatenate([rng.integers(0, 40, n), np.full(bad.sum(), 50)])
    blank = every, np.zeros(n, int)
    model = co_training.co_train((text, blank), label)
    score = co_training.probability(model.combined @ np.array([co_training.margins(text, model.text, n), co_training.margins(blank, model.metadata, n), np.ones(n)]))
    assert ((score >= co_training.THRESHOLD) == ~bad)[1500:].all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert divergence.divergence_rules(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert simhash.simhash_groups(none).count() == 0
    assert sharding.interleaved_shards(none.select("doc_id", "source"), "source", "doc_id", 4).count() == 0
    assert co_training.classify_quality(none, labels).count() == 0
