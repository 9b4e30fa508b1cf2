"""Token, page and vector operators: round trips and plain-Python versions, on rows made up for these tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from obsflow.llm import bit_sliced, byte_pairs, packing, range_coder, token_files, tokens, wrappers

TEXTS = [None, "", "a", "  two  spaces ", "line\n\n next", "it's 'tis, I'LL", "tab\t x  y", "\0 null", "naïve café. Σας", "x" * 5000, "<|endoftext|> is text"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    more = ["".join(rng.choice("abc \n.,'é1") for _ in range(rng.randint(1, 900))) for _ in range(60)]
    return spark.createDataFrame(list(enumerate(TEXTS + more)), "doc_id long, text string").repartition(3)


def ids(data):
    return np.frombuffer(data, "<u4").tolist()


def reference(folder, name):
    tokenizer = Tokenizer.from_file(os.path.join(folder, name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, folder, tmp_path):
    path = str(tmp_path / "files")
    token_files.write_token_files(docs, path, os.path.join(folder, "byte_bpe_50k.json"), 0)
    encode, start = reference(folder, "byte_bpe_50k.json"), 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    read = sorted(token_files.read_token_files(spark, path).collect())
    assert [r.doc_id for r in read] == sorted(texts)
    for row in read:
        assert (row.start, ids(row.ids)) == (start, encode(texts[row.doc_id]) + [0])
        start += row.n_tokens


@pytest.mark.parametrize("values", [[], [0], [7] * 5000, list(range(9000)), [1, 2, 3] * 2000 + [262143]])
def test_range_coder_round_trip(values):
    assert range_coder.decode(range_coder.encode(np.array(values, np.uint32))).tolist() == values


def test_frequent_pairs_are_coded_as_one_symbol():
    # Made-up ids: one pair over and over, between ids that never come twice.
    values = np.ravel([(7, 9, 1000 + i) for i in range(3000)]).astype(np.uint32)
    joined, pairs = range_coder._join_pairs(values)
    assert (len(joined), pairs.tolist()) == (6000, [[7, 9]])
    data = bytearray(range_coder.encode(values))
    assert range_coder.decode(bytes(data)).tolist() == values.tolist()
    data[14] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        range_coder.decode(bytes(data))


def test_damaged_block_is_noticed():
    data = bytearray(range_coder.encode(np.arange(3000, dtype=np.uint32)))
    data[100] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        range_coder.decode(bytes(data))


def test_packing_places_every_id_once(docs, folder):
    encode = reference(folder, "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, os.path.join(folder, "word_bpe_49k.json"), 2, capacity=64).toPandas()
    pieces["length"] = pieces.ids.str.len() // 4
    for doc_id, text in ((r.doc_id, r.text) for r in docs.collect()):
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert [i for p in own.ids for i in ids(p)] == encode(text) + [2]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist() and sequence.length.sum() <= 64


def test_byte_pairs_as_the_public_library(docs, folder):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    public = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path).collect():
        assert ids(row.ids) == public.encode_ordinary(texts[row.doc_id])
        assert row.decoded.decode() == texts[row.doc_id]
    checked = byte_pairs.encode_texts(docs.unionByName(docs), path, check=True).collect()
    assert len(checked) == 2 * len(texts) and all(row.decoded.decode() == texts[row.doc_id] for row in checked)


def test_words_are_encoded_alike_from_every_store(folder):
    encode, words = reference(folder, "byte_bpe_50k.json"), [f"w{i % 70}{'|' * (i % 3)}" for i in range(400)]
    encoder = tokens.library_encoder(os.path.join(folder, "byte_bpe_50k.json"))
    small = tokens.WordEncoder(encoder.encode, max_words=30)
    for at in range(0, 400, 20):
        text = " ".join(words[at : at + 20]) + "\n\n"
        assert small(pa.array([text, "", text]))[0].tolist() == 2 * encode(text)


def test_top_products_with_ties_and_wide_values(spark, monkeypatch):
    monkeypatch.setattr(bit_sliced, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 20, (400, 6)).round(2)
    vectors[50:120] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (402, [float("nan")] * 6), (403, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = bit_sliced.top_inner_products(table, table.where("vec_id % 20 = 0"), k=5).collect()
    whole = np.floor(vectors * 256).astype(np.int64)
    for query in range(0, 400, 20):
        score = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != query][:5]
        assert [(r.vec_id, r.score) for r in sorted(found) if r.query_id == query] == [(i, score[i]) for i in best]


def test_products_of_very_large_components(spark):
    rows = [(1, [2.0**40, -(2.0**40), 3.0]), (2, [2.0**21, 2.0**21, 5.0]), (3, [-1.0, 2.0, 0.0]), (4, [2.0**22, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = bit_sliced.top_inner_products(table, table.where("vec_id = 4"), k=5, scale=1).collect()
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 2**62), (2, 2**43), (3, -(2**22))]
    for row in ([1e300, 0.0, 0.0], [2.0**60, 0.0, 0.0]):
        huge = table.unionByName(spark.createDataFrame([(5, row)], table.schema))
        with pytest.raises(Exception, match="too large"):
            bit_sliced.top_inner_products(huge, table.where("vec_id = 4"), k=5, scale=1).collect()


PAGE = """<html><head><title>t</title></head><body><header>Site</header><nav><ul><li>a</li><li>b</li></ul></nav>
<div class="cookie-notice">We use cookies</div><main><article><h1>Title &amp; {0}</h1><p>One <b>bo</b>ld {0}<br>line<div class="ad">Buy</div>
<p>Two &lt;b&gt; {0}</p><script>var a = "</p>";</script><section class="comments"><p>Nice {0}</p></section></article></main>
<aside>More</aside><footer>Foot</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = [(i, f"http://h{i % 2}.example/{i}", PAGE.format(i)) for i in range(12)] + [(12, None, None), (13, "no url", "just text")]
    found = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title & {i}\n\nOne bold {i} line\n\nTwo <b> {i}" for i in range(12)} | {12: "", 13: "just text"}


def test_wrapper_tells_notices_from_article_parts(spark):
    page = """<html><body><div class="top">Site</div><div class="story"><h1>Title {0}</h1><p>First {0} {1}</p><div class="x7">Read our new terms <a>here</a></div>
<div class="social history"><p>Own part {0} {1}</p></div><div class="share">Tell friends {0}</div><p>Last {0} {1}</p></div></body></html>"""
    long = " ".join(["word"] * 30)
    pages = [(i, f"http://one.example/{i}", page.format(i, long)) for i in range(8)]
    found = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\n\nFirst {i} {long}\n\nOwn part {i} {long}\n\nLast {i} {long}" for i in range(8)}
    # Copies of one page have no text in common with others, so all of it is the article's.
    copies = [(i, "http://one.example/a", page.format(1, long)) for i in range(8)]
    found = {r.text for r in wrappers.extract_main_text(spark.createDataFrame(copies, "page_id long, url string, html string")).collect()}
    assert len(found) == 1 and f"Own part 1 {long}" in found.pop()


def test_long_elements_fold():
    joined = wrappers.page_wrapper("<table>" + "".join("<tr>" + "".join(f"<td>{i}</td><th><b>{j}</b></th><td><i>x</i></td>" + "<p>" * (j % 2) for j in range(5)) + "</tr>" for i in range(4)) + "</table>")
    assert [p[0] for p in joined] == ["<", "+", ">"]


def test_wrapper_has_optional_and_repeated_groups():
    first = wrappers.page_wrapper("<ul><li>a</li><li>b</li></ul><p>x</p>")
    second = wrappers.page_wrapper("<ul><li>a</li><li>c</li><li>d</li></ul><b>new</b><p>x</p>")
    joined = wrappers.align(first, second)
    assert "".join(map(wrappers.shape, joined)) == "<ul+(<li#>li)>ul?(<b)?(#)?(>b)<p#>p"


def test_payloads_of_token_files_are_not_shuffled(spark, tmp_path, capsys):
    docs = spark.createDataFrame([(i, f"word {i}") for i in range(20)], "doc_id long, text string")
    token_files.write_token_files(docs, f"{tmp_path}/ids", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = token_files.read_token_files(spark, f"{tmp_path}/ids")
        found.explain()
        payloads = capsys.readouterr().out.split("MapInArrow")[1]
        assert payloads.index("BroadcastHashJoin") < payloads.index("Exchange")
        assert found.count() == 20
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
