"""Round trip of web archives and extraction of page texts; all pages are made up for the test."""

import base64
import hashlib
import struct
import time

from edgewise.llm import html_extract, warc

PAGES = "page_id long, url string, html string, payload string, host string"


def test_archives_round_trip(spark, tmp_path):
    rows = [(i, f"https://a.example/{i}?q=a b%20\r\n", f"<p>page {i % 40} {'é' * i}</p>" if i % 40 else "same", None, "x") for i in range(1, 200)]
    rows += [(900, None, None, None, "x"), (901, "http://b.example/", "", None, "x"), (902, "u", "z" * 300_000, None, "x"), (None, "u", "lone", None, "x")]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), folder, file_bytes=20_000)
    found = {r["page_id"]: r for r in warc.read_archives(spark, folder).collect()}
    assert len(found) == len(rows)
    first = {}
    for page_id, _, html, *_ in sorted(rows, key=lambda r: r[0] or 10**9):
        first.setdefault(html or "", page_id)
    for page_id, url, html, *_ in rows:
        r, payload = found[page_id], (html or "").encode()
        response = first[html or ""] == page_id
        assert (r["url"], r["payload_bytes"]) == (url, len(payload))
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if response else ("revisit", first[html or ""]))
        assert (r["payload"] == payload) if response else r["payload"] is None


def test_each_archive_starts_with_its_dictionary(spark, tmp_path):
    words = "archive page story reader market weather result council letter summer".split()
    rows = [(i, f"http://a.example/{i}%20x", f"<p>{' '.join(words[i * k % 10] for k in range(1, 90))} {i}</p>", None, "x") for i in range(3000)]
    folder = tmp_path / "archives"
    warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(2), str(folder), file_bytes=50_000)
    files = sorted(folder.glob("archive=*/part-*"))
    assert len(files) > 2
    dictionaries, pages = set(), []
    for file in files:
        archive = file.read_bytes()
        magic, size = struct.unpack_from("<II", archive)
        assert magic == warc.DICTIONARY_MAGIC and size > 0
        assert len(archive) - size < 50_000 * 1.5
        dictionaries.add(archive[8 : 8 + size])
        pages += [warc.parse_record(r)[0] for r in warc.records_of(archive)]
    assert len(dictionaries) == 1
    assert sorted(pages) == list(range(3000))


def test_urls_are_stored_as_given():
    stored = lambda url: warc.build_record(1, url, b"", None, "").partition(b"WARC-Target-URI: ")[2].partition(b"\r\n")[0].decode()
    assert stored("http://a.example/x%20y?q=é%") == "http://a.example/x%20y?q=é%"
    assert stored("http://a.example/x y\r\nz") == "http://a.example/x%20y%0D%0Az"
    for url in ("", "%", "a b%20", "\u2028 %zz\x85", "é ü", None):
        assert warc.parse_record(warc.build_record(1, url, b"p", None, ""))[1] == url


def test_dictionary_needs_samples():
    assert warc.train_dictionary([]) == b""
    assert warc.train_dictionary([b"a"]) == b""


def test_empty_page_table(spark, tmp_path):
    empty = spark.createDataFrame([], PAGES)
    warc.write_archives(empty, str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
    assert html_extract.extract_main_text(empty).count() == 0


def _page(title, *paragraphs):
    body = "".join(f"<p>{p}" for p in paragraphs)
    return (
        f"<html><head><title>{title}</title><script>var a='</p>'</script></head><body><nav><a href=/>Home {title}</a></nav>"
        f"<div class=page><div class=tagline>All the news</div><div class=story><h1>{title}</h1>{body}</div></div>"
        f"<div class='comments'><p>First! {title}</div><form>Search {title}</form><footer>&copy; {title}</footer></body></html>"
    )


def test_wrapper_drops_constant_parts_and_side_matter(spark):
    rows = [(i, f"http://news.example/{i}", _page(f"Title {i}", f"Text &amp; more   {i}", f"Second<br>line {i}"), None, "x") for i in range(12)]
    rows += [(50, "http://news.example/50", None, None, "x"), (51, "no url", "<p>plain", None, "x"), (52, None, "", None, "x")]
    found = {r["page_id"]: r for r in html_extract.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    for i in range(12):
        assert found[i]["text"] == f"Title {i}\nText & more {i}\nSecond line {i}"
        assert found[i]["n_chars"] == len(found[i]["text"])
    assert [found[i]["text"] for i in (50, 51, 52)] == ["", "plain", ""]


def test_alignment_matches_inserted_nodes():
    a = html_extract.parse("<div><h1>x</h1><p>1</p><p>2</p></div>")
    b = html_extract.parse("<div><h1>y</h1><ul><li>n</li></ul><p>1</p></div>")
    size, pairs = html_extract.align(a, b)
    assert size == 4
    assert len(pairs) == 4


def test_long_lists_match_by_the_same_rule_as_short_ones():
    for n in (30, 900):
        parts = "".join(f"<{tag}>x</{tag}>" for tag in ("div", "section", "ul") * (n // 3))
        size, pairs = html_extract.align(html_extract.parse(f"<body>{parts}</body>"), html_extract.parse(f"<body><dl>new</dl>{parts}</body>"))
        assert size == len(pairs) == n + 2


def test_pages_of_other_layouts_keep_their_text():
    front = "<body><div class=tagline>All the news</div><div class=latest><div>Teaser {0}</div><div>Other teaser {0}</div></div></body>"
    article = "<body><div class=tagline>All the news</div><div class=latest><div>Teaser {0}</div></div><div class=story><p>Story {0}</p></div><div class=continued><p>End {0}</p></div></body>"
    wrapper = html_extract.induce_wrapper([front.format(1), article.format(2), article.format(3)])
    assert html_extract.main_text(article.format(4), wrapper) == "Teaser 4\nStory 4\nEnd 4"
    alone = html_extract.induce_wrapper([front.format(1), front.format(2)])
    assert html_extract.main_text(article.format(4), alone) == "Teaser 4\nStory 4\nEnd 4"


def test_content_in_containers_with_side_names_is_kept():
    story = "<h1>Title</h1><p>A story of some length</p><div class=share>Share this</div>"
    for page in (
        f"<body><nav>Home</nav><div class=has-sidebar>{story}</div><div class=sidebar>Side</div></body>",
        f"<body><form id=aspnet>{story}<form class=search>Find</form></form></body>",
        f"<body><article class='post comment-open'>{story}</article><div class=comments><p>First!</div></body>",
    ):
        assert html_extract.main_text(page, {"constant": []}) == "Title\nA story of some length"
    logo = "<body><h1>Site</h1><div class=has-sidebar><p>A story without a title of its own</p><div class=comments>First!</div></div></body>"
    assert html_extract.main_text(logo, {"constant": []}) == "Site\nA story without a title of its own"


def test_deep_and_long_pages_keep_their_text_in_seconds():
    deep = "<body><nav>Home</nav><div class=story>" + "<div>" * 1200 + "In {0} depth" + "</div>" * 1200 + "<p>After {0}</p></div></body>"
    rows = "".join(f"<tr><td>Name {i}<td>{{0}}{i}" for i in range(20_000))
    table = f"<body><nav>Home</nav><p>All tables</p><table>{rows}</table></body>"
    closed = table.replace("<td>{0}", "</td><td>{0}").replace("<tr>", "</td></tr><tr>").replace("<table></td></tr>", "<table>")
    mixed = "<body><p>All parts</p>" + "".join(f"<{'div' if i % 2 else 'section'}>{'<i>x</i>' * (i % 7)}{{0}}</{'div' if i % 2 else 'section'}>" for i in range(3000)) + "</body>"
    started = time.monotonic()
    for page in (deep, table, closed, mixed):
        wrapper = html_extract.induce_wrapper([page.format(1), page.format(2), page.format(3)])
        text = html_extract.main_text(page.format(4), wrapper)
        assert "Home" not in text
        if page is deep:
            assert text == "In 4 depth\nAfter 4"
        elif page is mixed:
            assert text.count("4") == 3000
        else:
            assert [line for line in text.split("\n") if line.startswith("4")] == [f"4{i}" for i in range(20_000)]
    assert time.monotonic() - started < 60


def test_headers_go_and_article_sections_with_side_names_stay():
    page = (
        "<body><header><div>My site</div></header><article><header><h1>Title</h1></header><section id=related-work><p>Earlier studies</p></section>"
        "<p class=share-price>The price rose</p><div class=search-results><p>We found ten</p></div><div class=related-posts>More</div></article></body>"
    )
    for wrapper in ({"constant": []}, None, html_extract.induce_wrapper([page])):
        assert html_extract.main_text(page, wrapper) == "Title\nEarlier studies\nThe price rose\nWe found ten"
