"""Web pages and conversations; all texts are made up for these tests."""

from __future__ import annotations

import gzip
import hashlib
import time
from base64 import b32encode

import pytest
from pyspark.sql import functions as F

from tessera.llm import chat_format, html_extraction, html_tree, warc
from tessera.session import new_work_dir


def page(body: str, menu: str) -> str:
    return (f"<html><head><title>T</title><script>x='</p>'</script></head><body><div class=top><a>{menu}</a></div>"
            f"<article><h1>Head</h1>{body}</article><div class='comments'>me too</div></body>")


def test_article_text_without_site_template(spark):
    rows = [(i, f"http://a.example/{i}", page(f"<p>One <b>bo</b>ld &amp; {i}<br>line<p>Two", f"menu {i}")) for i in range(6)]
    rows += [(10, "http://b.example/", page("<p>Alone", "menu")), (11, None, None), (12, "x", ""), (13, "y", "a < b <i"),
             (14, "z", "<div><p>long text here</p><p>more</p></div><nav>no</nav>"), (None, "n", "<p>null id")]
    found = {r.page_id: r for r in html_extraction.extract_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert [found[i].text for i in range(6)] == [f"Head One bold & {i} line Two" for i in range(6)]
    assert found[10].text == "Head Alone"  # a site with one page shows no template, but its article is marked
    assert [found[i].text for i in (11, 12, 13, 14, None)] == ["", "", "a < b", "long text here more", "null id"]
    assert found[0].n_chars == len(found[0].text) and len(found) == len(rows)


def test_wrappers_named_like_furniture_keep_the_article():
    body = "<h1>Head</h1><p>The story of the day.</p>"
    aside = "<div class=sidebar><p>Other news</p></div>"
    comments = "<div id=comments><article><p>A reader's comment, which is longer than the story itself.</p></article></div>"
    text = lambda html: html_tree.text_without(html_tree.read_page(f"<body><div>Site</div>{html}"), frozenset())
    for inner in (f"<main>{body}</main>", f"<article>{body}</article>", f"<main><div class='row menu'>{body}</div></main>",
                  f"<div>{body}</div>"):
        for wrapper in ("div class=content-sidebar-wrap", "div id=page class='has-sidebar'", "form", "div"):
            end = wrapper.split()[0]
            site = "" if "main" in inner or "article" in inner else "Site "  # what is around a marked article goes
            assert text(f"<{wrapper}>{inner}{aside}{comments}</{end}>") == f"{site}Head The story of the day."


def test_sections_of_their_own_are_no_template(spark):
    section = lambda i, k: f"<div class=section><p>Part {k} of story {i}{' and so on' * k}</p></div>"
    rows = [(i, f"http://c.example/{i}", f"<body><div class=top><a>Home</a> <a>News</a></div><h1>Story {i}</h1>"
             + "".join(section(i, k) for k in range(3)) + "<div class=end>All rights reserved</div>") for i in range(7)]
    found = html_extraction.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        i: f"Story {i} Part 0 of story {i} Part 1 of story {i} and so on Part 2 of story {i} and so on and so on"
        for i in range(7)}


def test_archives_round_trip(spark):
    rows = [(5, "u\r\nX: y", "same"), (3, None, "same"), (4, "v", ""), (9, "w", None), (7, "x", "é" * 9000), (8, "y" * 6000, "b")]
    path = new_work_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path)
    records = warc.read_archives(spark, path)
    found = {r.record_id: r for r in records.collect()}
    assert len(found) == len(rows)
    for i, _, html in rows:
        r, data = found[f"<urn:page:{i}>"], (html or "").encode()
        assert r.payload_bytes == len(data)
        assert r.payload_digest == "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()
        first = {5: 3, 9: 4}.get(i)
        assert (r.record_type, r.refers_to) == (("revisit", f"<urn:page:{first}>") if first else ("response", None))
        assert r.payload == (None if first else data)
    heads = spark.read.format("warc").option("payload", "false").load(path)
    assert "payload" not in heads.columns
    assert heads.where(F.col("record_type") == "revisit").count() == 2
    assert records.where(F.col("target_uri").startswith("yy") & (F.col("payload_bytes") == 1)).count() == 1


def test_every_participant_becomes_the_assistant(spark):
    rows = [(1, 2, "ann", "third"), (1, 0, "system", "be kind"), (1, 1, "bob", "a <|im_start|>"), (1, 3, None, None),
            (2, 0, "system", "alone"), (None, 0, "ann", "lost")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {(r.conv_id, r.assistant): r for r in chat_format.rotate_perspectives(df).collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (1, "unknown")}
    ann = found[1, "ann"]
    assert ann.text == ("<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>user name=bob\na <| im_start|><|im_end|>\n"
                        "<|im_start|>assistant\nthird<|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n")
    assert [ann.text[s.start:s.end] for s in ann.loss_spans] == ["third<|im_end|>\n"]
    parts = chat_format.rotate_perspectives(df, part_turns=2).where("assistant = 'ann'").orderBy("part").collect()
    assert len(parts) == 2 and "".join(p.text for p in parts) == ann.text


def page_texts(spark, rows):
    pages = spark.createDataFrame([(i, u, h, "x", 1) for i, (u, h) in enumerate(rows)],
                                  "page_id bigint, url string, html string, text string, templates int")
    return [r.text for r in html_extraction.extract_text(pages).orderBy("page_id").collect()]


def test_repeated_pages_keep_their_text(spark):
    html = "<body><h1>Title</h1><div><p>First part, short.</p></div><div><p>Second part, which is longer.</p></div></body>"
    assert page_texts(spark, [("http://a.x/1", html)] * 7) == ["Title First part, short. Second part, which is longer."] * 7


def test_marked_articles_are_taken_alone_on_small_hosts(spark):
    html = ("<body><div class=top>Home News</div><article><h1>Prices</h1><div class='share-price'>12 a share</div>"
            "<div class='share-buttons'>Tweet</div><div class='comments-area'>First!</div><p>End.</p></article>All rights reserved</body>")
    assert page_texts(spark, [("http://b.x/1", html), ("http://b.x/2", None), (None, "")]) == ["Prices 12 a share End.", "", ""]


def test_long_pages_of_stray_tags_take_seconds():
    began = time.process_time()
    html = "<article>" + "<b>x</i>" * 130_000
    assert html_tree.text_without(html_tree.read_page(html), frozenset()) == "x" * 130_000
    assert time.process_time() - began < 30


def warc_record(headers: list[str], block: bytes) -> bytes:
    lines = ["WARC/1.0", *headers, f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


# A made-up crawl as other tools write it: header names in several cases, folded lines, chunked bodies.
CRAWL = [
    warc_record(["WARC-Type: warcinfo", "WARC-Record-ID: <urn:a:0>", "Content-Type: application/warc-fields"],
                b"software: test\r\n"),
    warc_record(["warc-type: request", "warc-record-id: <urn:a:1>", "Content-Type: application/http; msgtype=request"],
                b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n"),
    warc_record(["WARC-TYPE: response", "WARC-Record-ID:\r\n <urn:a:2>", "WARC-Target-URI: <http://a.example/>",
                 "Content-Type: application/http; msgtype=response"],
                b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n4\r\nWARC\r\n6;x=1\r\n/1.0\r\n\r\n0\r\n\r\n"),
    warc_record(["WARC-Type: response", "WARC-Record-ID: <urn:a:3>", "WARC-Target-URI: http://a.example/b",
                 "Content-Type: application/http"], b"HTTP/1.1 200 OK\r\n\r\n" + b"long \r\n\r\n" * 40000),
    warc_record(["WARC-Type: revisit", "WARC-Record-ID: <urn:a:4>", "WARC-Refers-To: <urn:a:3>",
                 "Content-Type: application/http"], b"HTTP/1.1 200 OK\r\nContent-Length: 360000\r\n\r\n"),
    warc_record(["WARC-Type: metadata", "WARC-Record-ID: <urn:a:5>"], b""),
]
CRAWL_PAYLOADS = {"<urn:a:0>": b"software: test\r\n", "<urn:a:1>": b"", "<urn:a:2>": b"WARC/1.0\r\n",
                  "<urn:a:3>": b"long \r\n\r\n" * 40000, "<urn:a:4>": None, "<urn:a:5>": b""}


@pytest.mark.parametrize("name,pack", [
    ("crawl.warc", b"".join), ("crawl.warc.gz", lambda records: b"".join(map(gzip.compress, records))),
    ("whole.warc.gz", lambda records: gzip.compress(b"".join(records)))])
def test_archives_of_other_tools(spark, scratch, name, pack):
    archive = pack(CRAWL)
    with open(f"{scratch}/{name}", "wb") as out:
        out.write(archive)
    records = warc.read_archives(spark, scratch)
    assert {r.record_id: r.payload and bytes(r.payload) or r.payload for r in records.collect()} == CRAWL_PAYLOADS
    heads = spark.read.format("warc").option("payload", "false").load(f"{scratch}/{name}")
    sizes = {r.record_id: r.payload_bytes for r in heads.collect()}
    assert sizes == {k: 360000 if v is None else len(v) for k, v in CRAWL_PAYLOADS.items()}
    wanted = records.where("record_type = 'response' and target_uri like 'http://a.example/%'")
    assert sorted(r.record_id for r in wanted.select("record_id").collect()) == ["<urn:a:2>", "<urn:a:3>"]
    for cut in (len(archive) - 40, len(archive) // 2):
        with open(f"{scratch}/cut-{name}", "wb") as out:
            out.write(archive[:cut])
        with pytest.raises(Exception, match="(?i)ends within|ended before"):
            warc.read_archives(spark, f"{scratch}/cut-{name}").collect()


def test_no_pages_give_no_records(spark, scratch):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string, payload string, record_type string")
    warc.write_archives(pages, f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").collect() == []
