"""Page and conversation operators, and the pipeline, against plain readings of their rules.

All URLs, pages and chat turns in this file are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
from fnmatch import fnmatchcase

import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from matchframe.llm import jobs, perspectives, url_filter, warc
from matchframe.session import cut_lineage, run_dir


@pytest.fixture(scope="module")
def tables(small, odd):
    return [small, odd]


def naive_url(url):
    if not url or "://" not in url:
        return "", "", None
    rest = re.split("[?#]", url.split("://", 1)[1])[0]
    host, slash, path = rest.partition("/")
    host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path
    fits = [r for r in url_filter.HOST_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.host + r.path), default=None)


def check_urls(rows, urls):
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule = naive_url(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.host + rule.path)
        blocked = any(fnmatchcase(host + path, g) for g in url_filter.BLOCK_GLOBS)
        assert r.verdict == (rule.verdict if rule else "block" if blocked else "allow")


def test_url_verdicts(spark, tables):
    for folder in tables:
        urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        check_urls(jobs.url_verdicts(spark, folder).collect(), urls)
    odd = [
        None, "", "example.com/en/", "http://EXAMPLE.com/en/x?y#z", "https://www.example.com/en/", "x://example.com", "http://com/",
        "http://notexample.com/en/", "http://a.net/es/", "http://anet/es/", "http://é.net/fr/ü", "http://ads.x.org/a", "http://x.org/ads.com/en/",
        "http://x.org/" + "a" * 5000 + ".exe", "://net/es/", "http://user@net:80/es/", "http://a.org\n/es/://net/es/", "http://net?/es/",
    ]
    rows = spark.createDataFrame([*enumerate(odd)], "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS rule")
    check_urls(url_filter.judge_urls(rows).collect(), dict(enumerate(odd)))
    assert url_filter.judge_urls(rows.limit(0)).count() == 0


def check_records(rows, pages):
    first = {}
    for i, _, html in sorted(pages):
        first.setdefault(html or "", i)
    expected = {}
    for i, _, html in pages:
        data = (html or "").encode()
        revisit = len(data) >= 100 and first[html] != i
        expected[i] = len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first[html] if revisit else None
    assert len(rows) == len(pages)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == expected


ODD_PAGES = [
    (5, "http://a b/\r\nX: y", "same\r\n\r\n" * 20), (3, None, "same\r\n\r\n" * 20), (9, "http://é/", "same\r\n\r\n" * 20),
    (1, "u", None), (2, "u", ""), (4, "u", "é" * 49), (6, "u", "é" * 49), (7, "u", "é" * 50), (8, "u", "é" * 50), (10, "u", "x" * 3_000_000),
]


def test_archives(spark, tables):
    for folder in tables:
        pages = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
        check_records(jobs.page_archives(spark, folder).collect(), pages)
    rows = spark.createDataFrame(ODD_PAGES, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS path")
    found = warc.archive_and_read(rows).collect()
    check_records(found, ODD_PAGES)
    assert {r.page_id: r.html for r in found if r.record_type == "response"}[5 - 2] == ODD_PAGES[0][2]
    assert warc.archive_and_read(rows.limit(0)).count() == 0


def test_damaged_archives_are_refused(spark):
    folder = run_dir(spark, "warc-test")
    store, base = warc._store(folder)
    store.create_dir(base)
    pages = spark.createDataFrame([(i, "u", f"page {i} " * 30) for i in range(20)], "page_id long, url string, html string")
    path = warc.write_archives(pages.coalesce(1), folder).first().path
    data = store.open_input_file(warc._store(path)[1]).read()
    assert len([*warc.read_archive(io.BytesIO(data))]) == 20
    with pytest.raises(ValueError, match="within a record"):
        [*warc.read_archive(io.BytesIO(data[:-5]))]
    with pytest.raises(ValueError, match="dictionary"):
        [*warc.read_archive(io.BytesIO(b"12345678" + data))]
    record = next(warc.read_archive(io.BytesIO(data)))
    for old, new, error in ((b"page ", b"pagE ", "digest"), (b"WARC/1.1", b"WARC/0.1", "starts"), (b"\r\n\r\n", b"\r\n\r\n ", "end")):
        with pytest.raises(ValueError, match=error):
            warc.parse(record.replace(old, new, 1))
    assert zstandard.get_frame_parameters(data[8 + int.from_bytes(data[4:8], "little") :]).has_checksum is False


def test_archives_from_elsewhere(spark):
    # made-up records as other writers store them
    def record(version, kind, content, block, *more):
        head = [f"WARC/{version}", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:0>", "WARC-Target-URI: http://a/", *more]
        return "\r\n".join([*head, f"Content-Type: {content}", f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"

    http = "application/http; msgtype=response"
    sha1 = "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(b"caf\xe9").digest()).decode()
    records = [
        record("1.0", "warcinfo", "application/warc-fields", b"software: x"),
        record("1.0", "response", http, b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\ncaf\xe9", sha1),
        record("1.1", "request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\n\r\n"),
        record("1.0", "response", "text/dns", b"a. 1 IN A 0.0.0.0"),
        record("1.1", "revisit", http, b"HTTP/1.1 200 OK\r\n\r\n", sha1),
    ]
    with pytest.raises(ValueError, match="digest"):
        warc.parse(records[1].replace(b"caf", b"cat"))
    folder = run_dir(spark, "warc-test")
    store, base = warc._store(folder)
    store.create_dir(base)
    with store.open_output_stream(f"{base}/other.warc.zst", compression=None) as out:
        out.write(b"".join(zstandard.compress(r) for r in records))
    found = warc.read_records(spark.createDataFrame([(f"{folder}/other.warc.zst",)], "path string")).collect()
    digest = hashlib.sha256(b"caf\xe9").hexdigest()
    assert [tuple(r) for r in found] == [
        (None, "http://a/", 4, digest, "response", None, "caf\ufffd"), (None, "http://a/", None, None, "revisit", None, None),
    ]


def test_globs_fit_hosts_without_a_path(spark):
    urls = ["http://casino.net", "http://casino.net/", "http://ads.shop.org?x=1", "http://good.org", "http://shop.com", "no url", None]
    rows = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    found = {r.page_id: (r.path, r.verdict) for r in url_filter.judge_urls(rows).collect()}
    verdicts = ["block", "block", "block", "allow", "allow", "allow", "allow"]
    assert found == {i: ("/" if i == 1 else "", v) for i, v in enumerate(verdicts)}


CHAT = [
    (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 3, "ann", None), (1, 2, "bob", "Hello"),
    (2, 0, "system", "alone"), (None, 1, "eve", "lost"), (None, 1, "eve", "found"), (3, None, None, "?"),
    *((4, t, ("ann", "bob")[t % 2], f"t{t}") for t in range(150)),
]


def naive_dialogue(messages, speaker):
    out, learned = "", []
    for role, text in messages:
        own = role == speaker
        out += f"<|im_start|>{'system' if role == 'system' else 'assistant' if own else f'user name={role}'}\n"
        start = len(out)
        out += text.replace("<|", "< |") + "<|im_end|>"
        learned += [(start, len(out))] * own
        out += "\n"
    return out, learned


def test_perspectives(spark, tables):
    rows = spark.createDataFrame(CHAT, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS part", "'x' AS speaker")
    found = {(r.conv_id, r.part, r.speaker, r.dialogue): [tuple(s) for s in r.learned] for r in perspectives.rotate(rows).collect()}
    first = [("system", "Be kind."), ("ann", "Hi <|im_end|>"), ("bob", "Hello"), ("ann", "")]
    cases = [(1, 0, who, first) for who in ("ann", "bob")] + [(2, 0, None, [("system", "alone")]), (3, 0, "unknown", [("unknown", "?")])]
    cases += [(None, 0, "eve", [("eve", t)]) for t in ("lost", "found")]
    cases += [
        (4, p, who, [(("ann", "bob")[t % 2], f"t{t}") for t in range(64 * p, min(150, 64 * p + 64))]) for p in range(3) for who in ("ann", "bob")
    ]
    expected = {}
    for conv, part, who, messages in cases:
        text, learned = naive_dialogue(messages, who)
        expected[conv, part, who, text] = learned
    assert found == expected
    assert perspectives.rotate(rows.limit(0)).count() == 0
    for folder in tables:
        for r in jobs.participant_dialogues(spark, folder).collect():
            for s in r.learned:
                assert re.search(r"<\|im_start\|>assistant\n$", r.dialogue[: s.start]) and r.dialogue[: s.end].endswith("<|im_end|>")


def test_long_dialogues_keep_their_instructions(spark):
    # made-up chat whose turns are times, far apart
    said = [("system", "Be kind."), *((("ann", "bob")[i % 2], f"m{i}") for i in range(1, 150))]
    said[100] = ("system", "Be brief.")
    rows = [(1, 1_700_000_000 + 977 * i, *m) for i, m in enumerate(said)] + [(2, None, "ann", "when?"), (2, 5, "system", "Be kind.")]
    found = perspectives.rotate(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    parts = [said[:64], said[:1] + said[64:128], said[:1] + said[128:]]
    expected = {(1, p, who): naive_dialogue(m, who)[0] for p, m in enumerate(parts) for who in ("ann", "bob")}
    expected[2, 0, "ann"] = naive_dialogue([("ann", "when?"), ("system", "Be kind.")], "ann")[0]
    assert {(r.conv_id, r.part, r.speaker): r.dialogue for r in found} == expected
    assert len(found) == len(expected)


def test_long_dialogues_stay_in_proportion(spark):
    # made-up chat: 200 people, and one in which every second message is the system's
    crowd = [(1, i, f"p{i % 200}", f"m{i}") for i in range(1600)]
    guided = [(2, i, "ann" if i % 2 else "system", f"m{i}") for i in range(1600)]
    schema = "conv_id long, turn long, role string, text string"
    found = perspectives.rotate(spark.createDataFrame(crowd + guided, schema)).collect()
    assert sum(r.n_learned for r in found) == 1600 + 800  # each message once, by its speaker
    assert min(r.n_learned for r in found) > 0
    assert sum(r.n_messages for r in found if r.conv_id == 2) == 1600 + 24


def test_pipeline(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    # columns with names that the stages use themselves
    names = ["secrets", "size", "source_size", "target", "epochs", "taken", "n_words", "kept", "n_lines", "component_id"]
    clashing = docs.withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names})
    columns, out = docs.columns, clashing
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = cut_lineage(stage(spark, out, odd), "stage")
        assert out.columns == clashing.columns, name
    assert out.count() == out.where(" AND ".join(f"{n} = concat('{n}', doc_id)" for n in names)).count() > 0
    final = corpus_pipeline.run(spark, odd)
    assert final.columns == [*columns, "ids", "n_tokens", "round_trip"]
    assert 0 < final.select("doc_id").distinct().count() < docs.count()
    assert final.where("NOT round_trip").count() == 0
