"""Property tests: generated inputs, Spark expressions against plain Python."""

import base64
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from obsflow.functions.codecs import strict_unbase64
from obsflow.functions.timestamps import parse_iso_timestamp
from obsflow.functions.topics import topic_matches

LEVEL = st.sampled_from(["cache", "a", "wis2", "x", "data", "", "A", "b.c", "+x"])
TOPIC = st.lists(LEVEL, min_size=1, max_size=6).map("/".join)
FILTER_LEVEL = st.sampled_from(["cache", "a", "wis2", "x", "data", "+", "A", "b.c"])
FILTER = st.tuples(st.lists(FILTER_LEVEL, min_size=0, max_size=5), st.booleans()).map(
    lambda t: "/".join(t[0] + ["#"]) if t[1] or not t[0] else "/".join(t[0])
)


def _brute_any(topic, filters):
    return any(brute.topic_match(topic, f.strip()) for f in filters.split(",") if f.strip())


@settings(max_examples=25, deadline=None)
@given(st.lists(TOPIC, min_size=1, max_size=30), st.lists(FILTER, min_size=1, max_size=3))
def test_topic_filters_match_plain_python(spark, topics, filters):
    joined = ",".join(filters)
    df = spark.createDataFrame([(t,) for t in topics], "t string")
    got = [r[0] for r in df.select(topic_matches(F.col("t"), joined)).collect()]
    assert got == [_brute_any(t, joined) for t in topics]


DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=3)
STAMP = st.one_of(
    st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(lambda d: d.isoformat()),
    st.tuples(
        st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["T", " ", "t"]),
        st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
        st.one_of(st.just(""), st.text(alphabet="0123456789", min_size=1, max_size=10).map(lambda s: "." + s)),
        st.sampled_from(["", "Z", "+02:00", "-05:30", "+2:00", "z", "+14:00"]),
    ).map(lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}{t[3]}{t[4]:02d}:{t[5]:02d}:{t[6]:02d}{t[7]}{t[8]}"),
    st.text(max_size=12),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(STAMP, min_size=1, max_size=30))
def test_timestamps_match_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_timestamp(F.col("t"))).collect()]
    assert got == [brute.parse_time(t) for t in texts]


B64 = st.one_of(
    st.binary(max_size=20).map(lambda b: base64.b64encode(b).decode()),
    st.binary(max_size=20).map(lambda b: base64.b64encode(b).decode().rstrip("=")),
    st.text(alphabet="ABCab+/=0 \n*", max_size=12),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(B64, min_size=1, max_size=30))
def test_strict_base64_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [bytes(r[0]) if r[0] is not None else None for r in df.select(strict_unbase64(F.col("t"))).collect()]
    assert got == [brute.unb64(t) for t in texts]
