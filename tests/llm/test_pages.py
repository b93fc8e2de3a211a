"""Operators on pages and vectors against brute force and round trips."""

import hashlib
import io
import zipfile

import pytest

from adfunnel.llm import archives, main_text, url_rules, vector_search


@pytest.fixture(scope="module")
def pages(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "page_id long, url string, html string")


def test_rules_fit_hosts_subdomains_and_paths(spark, pages):
    rules = spark.createDataFrame([("example.org", "/", "allow"), ("example.org", "/a/", "block"), ("www.example.org", "/", "block"),
                                   ("org", "/", "block"), ("example.org", "/", "block"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    urls = {"http://Example.org/x": "example.org/", "https://m.example.org/a/b?q": "example.org/a/", "http://www.example.org/a/": "www.example.org/",
            "http://badexample.org/": "org/", "http://example.org": None, "http://example.com/": None, "mailto:x": None, None: None,
            "x://example-x.org/a#b": "org/", "x://example.org?x=/a/": None, "": None}
    rows = [(i, u, None) for i, u in enumerate(urls)] * 2
    got = url_rules.judge_urls(pages(*rows), rules).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.rule == list(urls.values())[r.page_id]
        assert r.verdict == ("allow" if r.rule in (None, "example.org/") else "block")
    assert url_rules.judge_urls(pages().limit(0), rules).count() == 0


def test_archives_round_trip(spark, pages, scratch):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/", long), (5, None, long), (3, "http://b/\r\nx", long), (2, "u", "short"), (4, "u", "short"), (6, "u", None), (7, "u", "")]
    written = archives.write_archives(pages(*rows), f"file://{scratch}/made", max_records=2)
    got = {r.page_id: r for r in archives.read_archives(written.cache()).collect()}
    assert len(got) == len(rows)
    for i, _, text in rows:
        payload = (text or "").encode()
        revisit = text == long and i != 5
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert got[i].payload == (None if revisit else payload)


def test_repeated_pages_and_pages_without_an_id_are_records_of_their_own(pages, scratch):
    long = "x" * 2000
    rows = [(1, "u", long), (1, "u", long), (5, "u", long), (1, "u", "other"), (None, "u", long), (None, "u", None)]
    got = archives.read_archives(archives.write_archives(pages(*rows), f"file://{scratch}/made").cache()).collect()
    kinds = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got]
    assert sorted(map(repr, kinds)) == sorted(map(repr, [(1, 2000, "revisit", 5), (1, 2000, "revisit", 5), (5, 2000, "response", None),
                                                         (1, 5, "response", None), (None, 2000, "response", None), (None, 0, "response", None)]))
    assert archives.read_archives(archives.write_archives(pages(*rows).limit(0), f"file://{scratch}/none").cache()).collect() == []


def test_members_of_zip_and_zip64_files(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 10):  # the second makes the writer use 64-bit records throughout
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w") as z:
            z.writestr("a/one", b"1" * 50)
            z.writestr("packed", b"2" * 50, zipfile.ZIP_DEFLATED)
            z.writestr("two", b"3" * 70)
            z.comment = b"a comment"
        found = archives.stored_members(file, len(file.getvalue()))
        assert {k: file.getvalue()[a:a + n] for k, (a, n) in found.items()} == {"a/one": b"1" * 50, "two": b"3" * 70}
    with pytest.raises(ValueError, match="not a ZIP"):
        archives.stored_members(io.BytesIO(b"nothing"), 7)


def test_main_text_of_articles_and_plain_pages(pages):
    menu = "<div><p>Home and news and sport and weather and more for you</p></div>"
    page = lambda body: f"<html><head><title>T</title></head><body>{menu}{body}<footer>Only here</footer></body></html>"
    rows = [(1, "http://a/1", page("<p>First story &amp; more</p>")), (2, "http://a/2", page("<p>Another\n <b>st</b>ory</p><script>x='<p>'</script>")),
            (3, "http://b/3", page("<nav>Up</nav><article><h1>A&eacute;</h1><p>one<br>two<aside>ad</aside></article>")),
            (4, "http://b/4", page("<article><h1>A&eacute;</h1><p>one<br>two</article><div class='comments'>Nice!</div>")),
            (5, None, None), (6, "x", ""), (7, "http://a/7", "<p>cut <a href=\"")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages(*rows)).collect()}
    assert got == {1: "First story & more", 2: "Another story", 3: "Aé one two", 4: "Aé one two", 5: "", 6: "", 7: "cut"}


def test_class_names_and_forms_cost_no_article_text(pages):
    article = lambda inner: f"<nav>Up</nav><article>{inner}</article><div class='site-footer'>Bottom</div>"
    rows = {
        article("<div class='article-header'><h1>Headline</h1></div><p>Text</p>"): "Headline Text",
        article("<header class='header'><h1>Headline</h1></header><section class='share-prices'>Up 3%</section>"): "Headline Up 3%",
        article("<p>Text</p><div class='ad slot'>Buy</div><div id=comments>Nice!</div><form><p>Reply</p></form>"): "Text",
        "<form id='aspnetForm'><div class=menu>Up</div><h1>Headline</h1><p>Text</p></form><form class='x'>Find</form>": "Headline Text",
        "<div><p>Plain text</p></div><div class='cookie-banner'>Accept?</div><div role=\"navigation\">Up</div>": "Plain text"}
    made = [(i, f"http://h{i}/", html) for i, html in enumerate(rows)]
    assert [r.text for r in main_text.extract_main_text(pages(*made)).orderBy("page_id").collect()] == list(rows.values())


def test_notices_of_large_hosts_go_and_mirrored_texts_stay(pages):
    notice = "<div>Our office stays closed on the second Monday of every month</div>"
    story = lambda i: " ".join(f"w{i}x{k}" for k in range(12))
    rows = [(i, f"http://big/{i}", f"{notice if i in (3, 900) else ''}<p>{story(i)}</p>") for i in range(1000)]
    rows += [(2000, "http://big/print/5", f"<nav>Up</nav><p>{story(5)}</p>"), (2001, "http://big/5", rows[5][2]),
             (2002, "http://other/", f"{notice}<p>{story(5)}</p>")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages(*rows)).collect()}
    assert got.pop(2002) == f"Our office stays closed on the second Monday of every month {story(5)}"
    assert got == {i: story(i if i < 1000 else 5) for i in [*range(1000), 2000, 2001]}


def test_neighbours_match_brute_force(spark):
    import random

    rng = random.Random(1)
    vectors = {i: [float(rng.randint(-3, 3)) for _ in range(6 if i % 7 else 4)] for i in range(300)}
    rows = spark.createDataFrame([*vectors.items(), (300, None)], "vec_id long, vector array<double>")
    got = vector_search.top_neighbours(rows, rows.where("vec_id % 60 = 0"), k=4).collect()
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    expected = {(q, n + 1, i, -s) for q in range(0, 300, 60) for n, (s, i) in enumerate(
        sorted((-score(vectors[q], v), i) for i, v in vectors.items() if i != q)[:4])}
    assert {tuple(r) for r in got} == expected
    twice = rows.union(rows.where("vec_id % 60 = 0"))
    assert sorted(vector_search.top_neighbours(rows, twice.where("vec_id % 60 = 0"), k=4).collect()) == sorted(got)
    other = spark.createDataFrame([(0, vectors[60])], rows.schema)  # a second vector under the id of the first
    both = vector_search.top_neighbours(rows, rows.where("vec_id = 0").union(other), k=4).collect()
    assert sorted(r.rank for r in both) == [1, 1, 2, 2, 3, 3, 4, 4] and {r for r in got if r.query_id == 0} < set(both)
    assert vector_search.top_neighbours(rows.where("vec_id < 2"), rows.where("vec_id = 0")).count() == 1
    assert vector_search.top_neighbours(rows.limit(0), rows).count() == 0
