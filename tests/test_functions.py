import base64
import datetime as dt
import gzip
import hashlib
import json
import re

from pyspark.sql import functions as F

from obsflow.functions import json as J
from obsflow.functions.codecs import decode_content, digest, strict_unbase64
from obsflow.functions.keys import record_key, stable_uuid
from obsflow.functions.text import is_blank, payload_text
from obsflow.functions.timestamps import parse_iso_timestamp
from obsflow.functions.topics import centre_of, filter_regex, topic_matches
from obsflow.functions.urls import authority
from obsflow.operators.decode import features_of
from obsflow.operators.notifications import with_fields, with_keys


def one_col(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_topic_filters(spark):
    topics = ["cache/a/wis2", "cache/a/wis2/x/data/y", "cache/a/wis2x", "origin/a/wis2/x", "Cache/a/wis2/x", "cache/a"]
    got = one_col(spark, topics, lambda c: topic_matches(c, "cache/a/wis2/#"))
    assert got == [True, True, False, False, False, False]
    got = one_col(spark, topics, lambda c: topic_matches(c, " cache/a/wis2/+/data/# , origin/+/wis2/#"))
    assert got == [False, True, False, True, False, False]
    assert one_col(spark, ["a", "a/b", ""], lambda c: topic_matches(c, "#")) == [True, True, True]
    assert one_col(spark, ["a.b/c", "aXb/c"], lambda c: topic_matches(c, "a.b/+")) == [True, False]
    assert "\\." in filter_regex("a.b")


def test_centre(spark):
    assert one_col(spark, ["cache/a/wis2/zz-x/data", "cache/a/wis2"], centre_of) == ["zz-x", None]


def test_payload_text_drops_invalid_bytes(spark):
    rows = [(b"a\xffb\xc3\xa9",), (b"",), (None,), ("café".encode(),)]
    df = spark.createDataFrame(rows, "p binary")
    got = [r[0] for r in df.select(payload_text(F.col("p"))).collect()]
    assert got == ["abé", "", None, "café"]


def test_blank(spark):
    rows = [(None,), (b"",), (b" \t\r\n",), ("  ".encode(),), (b" x ",), (b"\xff",)]
    df = spark.createDataFrame(rows, "p binary")
    assert [r[0] for r in df.select(is_blank(F.col("p"))).collect()] == [True, True, True, True, False, True]


def test_parse_document_rejects_trailing_text(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1} x', '{"a":1}]', '{"a":1}{"b":2}', '[1]', '{"a":', '{"a":1,"a":2}', "null"]
    got = one_col(spark, texts, lambda c: F.to_json(J.parse_document(c)))
    assert got[0] == '{"a":1}' and got[1] == '{"a":1}'
    assert got[2] is None and got[3] is None and got[4] is None
    assert got[5] == "[1]" and got[6] is None and got[7] is None
    assert got[8] == "null"


def test_typed_access(spark):
    doc = '{"s":"12","n":12,"d":5.0,"f":5.5,"z":null,"o":{"k":1},"a":[1,"x"],"b":true}'
    df = spark.createDataFrame([(doc,)], "t string").select(F.parse_json("t").alias("v"))
    v = F.col("v")
    row = df.select(
        J.string_of(J.field(v, "s")).alias("s"),
        J.number_of(J.field(v, "s")).alias("s_num"),
        J.is_integer(J.field(v, "d")).alias("d_int"),
        J.is_integer(J.field(v, "f")).alias("f_int"),
        J.present(v, "z").alias("z_present"),
        J.is_json_null(J.field(v, "z")).alias("z_null"),
        J.present(v, "missing").alias("m_present"),
        J.is_object(J.field(v, "o")).alias("o_obj"),
        J.is_array(J.field(v, "o")).alias("o_arr"),
        J.is_array(J.field(v, "a")).alias("a_arr"),
        J.is_boolean(J.field(v, "b")).alias("b_bool"),
        J.is_string(J.field(v, "n")).alias("n_str"),
    ).first()
    assert row.s == "12" and row.s_num is None
    assert row.d_int and not row.f_int
    assert row.z_present and row.z_null and not row.m_present
    assert row.o_obj and not row.o_arr and row.a_arr and row.b_bool and not row.n_str


def test_iso_timestamps(spark):
    texts = [
        "2026-03-02T18:30:00Z",
        "2026-03-02 18:30:00",
        "2026-03-02T20:39:34+02:00",
        "2026-03-02T18:30:00.123456789Z",
        "2026-03-02T18:30:00.5-01:30",
        "2026",
        "",
        "2026-02-30T00:00:00Z",
        "2026-03-02T18:30Z",
        "2026-03-02T18:30:00Z trailing",
        None,
    ]
    got = one_col(spark, texts, parse_iso_timestamp)
    assert got[0] == dt.datetime(2026, 3, 2, 18, 30)
    assert got[1] == dt.datetime(2026, 3, 2, 18, 30)
    assert got[2] == dt.datetime(2026, 3, 2, 18, 39, 34)
    assert got[3] == dt.datetime(2026, 3, 2, 18, 30, 0, 123456)
    assert got[4] == dt.datetime(2026, 3, 2, 20, 0, 0, 500000)
    assert got[5:] == [None] * 6


def test_strict_base64(spark):
    texts = ["aGVsbG8=", "aGVsbG8", "aGVs bG8=", "aGVsb", "aGVs*G8=", "", "aGVsbG=="]
    got = one_col(spark, texts, strict_unbase64)
    assert got[0] == b"hello" and got[1] == b"hello"
    assert got[2] is None and got[3] is None and got[4] is None
    assert got[5] == b""


def test_decode_content_encodings(spark):
    payload = b'[{"a": 1}]'
    rows = [
        ("base64", base64.b64encode(payload).decode()),
        ("BASE64", base64.b64encode(payload).decode()),
        (None, base64.b64encode(payload).decode()),
        ("utf-8", payload.decode()),
        ("UTF8", payload.decode()),
        ("gzip", base64.b64encode(gzip.compress(payload)).decode()),
        ("gzip", base64.b64encode(b"not gzip").decode()),
        ("rot13", "x"),
    ]
    df = spark.createDataFrame(rows, "e string, v string")
    got = [r[0] for r in df.select(decode_content(F.col("e"), F.col("v"))).collect()]
    assert got[:6] == [payload] * 6
    assert got[6:] == [None, None]


def test_all_six_digests(spark):
    body = b"observation body" * 50
    methods = ["sha256", "SHA384", "sha512", "sha3-256", "sha3-384", "Sha3-512", "md5", None]
    df = spark.createDataFrame([(m, body) for m in methods], "m string, b binary")
    got = [r[0] for r in df.select(digest(F.col("m"), F.col("b"))).collect()]
    for m, g in zip(methods[:6], got[:6]):
        want = base64.b64encode(hashlib.new(m.lower().replace("-", "_"), body).digest()).decode()
        assert g == want
    assert len(got[2]) == 88 and "\n" not in got[2]
    assert got[6:] == [None, None]


def test_authority(spark):
    urls = ["https://cache-c.example:8443/a?b=1", "https://u:p@cache.example/x", "https://[::1/x", "cache.example/x", None]
    assert one_col(spark, urls, authority) == ["cache-c.example:8443", "cache.example", None, None, None]


def test_record_key_and_uuid(spark):
    df = spark.createDataFrame([("w", None, "t"), ("w", "d", "t")], "a string, b string, c string")
    keys = [r[0] for r in df.select(record_key(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert keys == ["w-None-t", "w-d-t"]
    ids = [r[0] for r in df.select(stable_uuid(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert all(len(i) == 36 and i == i.lower() and i[14] == "5" for i in ids)
    assert ids[0] != ids[1]


def test_a_document_is_parsed_once_per_row(spark, capsys):
    texts = spark.createDataFrame([('{"a": 1, "properties": {"b": 2}}',), ("no json",)], "v string")
    document = J.parse_document(F.col("v"))
    changed = with_keys(document, {"a": F.lit("x").cast("variant")}, {"c": F.lit(3).cast("variant")})
    for column in (document, J.parse_object(F.col("v")), features_of(F.encode("v", "UTF-8")), changed):
        texts.select(column.alias("c")).explain()
        assert capsys.readouterr().out.count("parseJson") == 1
    assert json.loads(texts.select(F.to_json(changed)).first()[0]) == {"a": "x", "properties": {"b": 2, "c": 3}}


def test_fields_search_the_document_once(spark, capsys):
    texts = ['{"id": "m", "properties": {"pubtime": "p", "datetime": 5, "content": {"encoding": "utf-8", "size": 3}}, "links": [{"rel": "canonical", "href": "h"}, {"rel": "canonical"}, 7]}', '{"properties": [1]}', "3"]
    read = with_fields(spark.createDataFrame([(t,) for t in texts], "v string").select(F.parse_json("v").alias("doc"))).drop("doc")
    read.explain()
    assert len(re.findall(r"variant_get\(doc#", capsys.readouterr().out)) <= 2
    first, *others = read.collect()
    assert (first.message_id, first.hrefs, first.pubtime_text, first.datetime_text) == ("m", ["h"], "p", None)
    assert (first.content_present, first.content_encoding, first.content_value, first.content_size, first.integrity_present) == (True, "utf-8", None, 3, False)
    assert all(r.hrefs == [] and r.message_id is None and not r.content_present for r in others)


def test_only_json_strings_are_strings(spark):
    texts = ['"a"', '""', '"1"', "1", "1.5", "1e300", "12345678901234567890", "true", "null", "{}", "[]", '["x"]']
    assert one_col(spark, texts, lambda c: J.string_of(F.parse_json(c))) == ["a", "", "1"] + [None] * 9
    assert one_col(spark, texts, lambda c: J.is_string(F.parse_json(c))) == [True] * 3 + [False] * 9
