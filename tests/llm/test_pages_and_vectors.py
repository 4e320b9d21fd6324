"""Operators on pages and vectors, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import io

import numpy as np
import pytest

from curata.llm import html_text, queries, url_filter, vector_dedup, warc

PAGES = [(1, "http://a.net/x", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "b c\r\nd", None), (4, "x", ""), (5, "y", "é" * 70_000),
         (6, "z", "WARC/1.1\r\n\r\n"), (7, "z", "<p>same</p>")]


def pages_of(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], "page_id long, url string, html string, digest string, holder string")


def test_archives_return_what_was_written(spark):
    archives = warc.write_archives(pages_of(spark, PAGES))
    found = {int(r["record_id"].rpartition(":")[2]): r for r in warc.read_archives(archives, with_payload=True).collect()}
    assert sorted(found) == [r[0] for r in PAGES]
    for identifier, _, html in PAGES:
        r, data = found[identifier], (html or "").encode()
        last = max(i for i, _, other in PAGES if (other or "") == (html or ""))
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if last == identifier else ("revisit", f"urn:x-page:{last}"))
        assert r["payload"] == (data if last == identifier else b"")


def test_pages_without_an_id_are_archived(spark, tmp_path):
    rows = [(None, "http://a.net/x", "<p>same</p>"), (2, None, "<p>same</p>"), (None, None, None)]
    pages_of(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    found = queries.archive_pages(spark, str(tmp_path)).collect()
    assert sorted((r["page_id"] or 0, r["payload_bytes"], r["record_type"], r["refers_to"]) for r in found) == [
        (0, 0, "response", None), (0, 11, "response", None), (2, 11, "response", None)]


def test_damaged_archives_raise():
    record = warc.member("urn:x-page:1", "u", b"payload", warc.sha1_text(hashlib.sha1(b"payload").digest()), None, "2020-01-01T00:00:00Z")
    assert len(list(warc.read_records(io.BytesIO(record * 3)))) == 3
    wrong = warc.member("urn:x-page:1", "u", b"payload", warc.sha1_text(hashlib.sha1(b"other").digest()), None, "2020-01-01T00:00:00Z")
    for data in (record[:-12], record + record[:40], wrong):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(data)))


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("b.example.net", "/en/x", "block"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    cases = {"http://a.NET/q": ("net/", "block"), "http://example.net/en/1?u=/": ("example.net/en/", "allow"), "http://net": (None, "allow"),
             "http://b.example.net/en/xyz": ("b.example.net/en/x", "block"), "http://notexample.net/en/": ("net/", "block"),
             "http://a.network/": (None, "allow"), "example.net/en/": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
             "x://y://net/": (None, "allow"), "http://a.net?/": (None, "allow"), "http://" + "a." * 5_000 + "net/" + "p" * 9_000: ("net/", "block")}
    pages = pages_of(spark, [(i, u, None) for i, u in enumerate(cases)] * 2)
    found = url_filter.judge(pages, rules).collect()
    assert len(found) == 2 * len(cases)
    for r in found:
        assert (r["rule"], r["verdict"]) == list(cases.values())[r["page_id"]]
    assert {r["verdict"] for r in url_filter.judge(pages, rules.limit(0)).collect()} == {"allow"}


def test_main_text():
    prose = "This sentence is long enough to count as running text of an article. " * 2
    article = f"<h1>Title</h1><p>{prose}<br>next &amp; last<p>Short.<aside>no</aside><div class='comments'><p>no</p></div>"
    page = (f"<html><head><title>no</title><script>if (a < b) '<p>no</p>'</script></head><body class='has-sidebar'><nav><ul><li>no</ul></nav>"
            f"<div class='cookie-notice'><div>no</div>no</div><article>{article}</article><form>no</form><footer>no</footer>")
    want = f"Title {prose}next & last Short."
    assert html_text.main_text(page) == want
    plain = "".join(f"<a href=x>no{k}</a><br>" for k in range(12))
    assert html_text.main_text(f"{plain}<p>{prose}</p><p>Short.</p><p>{prose}</p>{plain}") == f"{prose}Short. {prose}".strip()
    assert [html_text.main_text(x) for x in ("", "<", "<p>", "only text")] == ["", "<", "", "only text"]


def test_marked_elements_that_hold_the_article_stay():
    prose = "This sentence is long enough to count as running text of an article. " * 2
    article, links = f"<article><h1>Title</h1><p>{prose}</p></article>", "<ul><li><a href=x>no</a></ul>"
    for page in (f"<div class='content-sidebar-wrap'>{article}</div><div class='sidebar'>no</div>", f"<form><input>{article}</form>",
                 f"<div><nav>{links}</div>{article}", f"<nav>{links}{article}", f"<div><div class='menu'>{links}</div>{article}",
                 f"<div id='comments'><p>no</div>{article}"):
        assert html_text.main_text(page) == f"Title {prose}".strip()
    assert html_text.main_text(f"<div class='has-sidebar'><p>{prose}</p><div class='sidebar'>no</div></div>") == prose.strip()


def test_pages_without_an_article_element_keep_all_of_its_lines():
    prose = "This sentence is long enough to count as running text of an article. " * 4
    links = "<ul>" + "<li><a href=x>no</a>" * 12 + "</ul>"
    for long in (prose, prose * 80):
        body = f"<h1>Title</h1><p>{prose}</p><p>{prose}</p><p>{long}</p><p>{prose}</p><p>{prose}</p><p>The end.</p>"
        want = " ".join(f"Title {prose} {prose} {long} {prose} {prose} The end.".split())
        assert html_text.main_text(f"<div>{links}</div><div>{body}</div><div>{links}</div>") == want
        assert html_text.main_text(f"{links}{body}{links}") == want


def test_extraction_keeps_every_row(spark):
    found = html_text.extract_text(pages_of(spark, PAGES + PAGES[:1])).collect()
    assert len(found) == len(PAGES) + 1 and all(r["n_chars"] == len(r["text"]) for r in found)


def test_vector_links_match_all_pairs(spark):
    random = np.random.default_rng(6)
    base = random.standard_normal((60, 12))
    near = base[random.integers(0, 20, 500)] + random.standard_normal((500, 12)) * 0.12
    vectors = [*base.tolist(), *near.tolist(), *near[:40].tolist(), (2 * near[0]).tolist(), [0.0] * 12, None, [], [None] * 12, [float("nan")] * 12, [1.0, 2.0]]
    labels = [None if i % 50 == 49 else i % 2 for i in range(len(vectors))]
    rows = [(i, v, x, 1) for i, (v, x) in enumerate(zip(vectors, labels, strict=True))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, weight int")
    found = {r["vec_id"]: r for r in vector_dedup.link_vectors(table).collect()}
    valid = [i for i, v in enumerate(vectors) if v and len(v) == 12 and None not in v and np.isfinite(v).all() and any(v) and labels[i] is not None]
    unit = np.float32([vectors[i] for i in valid]).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    same = np.equal.outer([labels[i] for i in valid], [labels[i] for i in valid])
    linked = (unit @ unit.T >= 0.93) & same & ~np.eye(len(valid), dtype=bool)
    count = np.array([found[i]["n_links"] for i in valid])
    assert (count <= linked.sum(1)).all() and count.sum() >= 0.9 * linked.sum()
    assert len(found) == len(vectors)
    for i in set(range(len(vectors))) - set(valid):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)


def test_no_link_is_lost_in_a_group_of_many_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "LIST_ROWS", 5)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 64)
    monkeypatch.setattr(vector_dedup, "BLOCK_BYTES", 0)
    random = np.random.default_rng(8)
    near = random.standard_normal(12) + random.standard_normal((700, 12)) * 0.2
    vectors = np.float32([*near, *random.standard_normal((300, 12))]).astype(float)
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in vector_dedup.link_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.93
    component = np.arange(len(vectors))
    while (least := np.where(linked, component, len(vectors)).min(1)).tolist() != component.tolist():
        component = least
    assert [found[i]["n_links"] for i in range(len(vectors))] == (linked.sum(1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(len(vectors))] == component.tolist()


def test_clusters_of_text_select_the_content(monkeypatch):
    prose = lambda word: f"{word} " * 60
    page = (f"<div><div><p>{prose('first')}</p><p>{prose('second')}</p><p>short</p></div><div><span>a</span> <i>b</i> <b>c</b></div></div>"
            "<table><tr><td><i>x</i><b>y</b></td></tr></table>")
    assert html_text.main_text(page) == f"{prose('first')}{prose('second')}short"
    monkeypatch.setattr(html_text, "clustered", lambda lines: np.array([i for i, x in enumerate(lines) if x.element.tag == "td"]))
    assert html_text.main_text(page) == "xy"
    monkeypatch.setattr(html_text, "clustered", lambda lines: np.zeros(0, int))
    assert html_text.main_text(page) == ""


def test_prose_stays_whatever_its_class_is_called():
    prose = "shares rose in all markets " * 12
    page = (f"<article><h1>Markets</h1><p>{prose}</p><div class='share-of-market'><p>{prose}</p></div>"
            f"<div class='share'><a href='/x'>Post</a> <a href='/y'>Send</a></div><div class='comments'><p>{prose}</p></div></article>")
    assert html_text.main_text(page) == f"Markets {prose}{prose}".strip()


def test_vectors_may_be_called_by_any_id(spark):
    rows = [(3, [1.0, 0.0], "a"), (5, [1.0, 0.01], "a"), (None, [1.0, 0.0], "a")]
    found = vector_dedup.link_vectors(spark.createDataFrame(rows, "id long, embedding array<float>, label string"), id_column="id")
    assert sorted(map(tuple, found.collect()), key=str) == [(3, 1, 3, True), (5, 1, 3, False), (None, 0, None, True)]
