"""Main text of pages: the given ones, and layouts made up for the test."""

import re
from html import unescape

from rollbook.llm import queries
from rollbook.llm.page_text import extract_main_text, main_text, page_blocks
from tests.llm.support import table_rows

PAGES = "html string, page_id long, url string, host string"


def pages_frame(spark, rows):
    return spark.createDataFrame([(h, i, u, "x") for i, u, h in rows], PAGES)


def words(k):
    return " ".join(f"word{k}x{n}" for n in range(40))


def test_articles_of_the_table(spark, sf001):
    def article(html):
        found = re.search(r"<article>(.*)</article>", html or "", re.S)
        parts = re.split(r"</?(?:p|h1)>", found[1]) if found else []
        texts = (" ".join(unescape(re.sub(r"<[^>]*>", "", p)).split()) for p in parts)
        return "\n\n".join(t for t in texts if t)

    expected = {i: article(html) for i, html in table_rows("pages", "page_id", "html")}
    got = queries.page_texts(spark, sf001).collect()
    assert {r["page_id"]: r["text"] for r in got} == expected
    assert all(r["n_chars"] == len(r["text"]) for r in got)


def test_host_without_article_elements(spark):
    rows = [
        (i, f"http://a.example/{i}", f"<body><div class=top><a href=/>Home</a> <a href=/b>More</a></div><div id=c><h2>Title {i}</h2><p>{words(i)}"
         f"<p>{words(i + 100)}<p>Thank you for reading.</div><div class=low><a href=/x{i}>Next {i}</a></div></body>") for i in range(8)
    ]
    got = {r["id"]: r["text"] for r in extract_main_text(pages_frame(spark, rows)).collect()}
    assert got == {i: f"Title {i}\n\n{words(i)}\n\n{words(i + 100)}" for i in range(8)}


def test_copies_on_a_host_keep_their_text(spark):
    rows = [(i, "http://b.example/", f"<body><article><p>{words(1)}</article>") for i in range(9)]
    assert {r["text"] for r in extract_main_text(pages_frame(spark, rows)).collect()} == {words(1)}


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "no url", ""), (3, "http://c.example", "plain &lt;text&gt;"), (None, "http://c.example/2", "<p>a<p>b"),
            (3, "http://c.example", "<p>again"), (4, "http://d.example", "<article>" + "<p>x y" * 20_000), (5, "http://e.example", "<" * 50_000)]
    got = {(r["id"], r["url"], r["text"][:20]) for r in extract_main_text(pages_frame(spark, rows)).collect()}
    assert got == {(1, None, ""), (2, "no url", ""), (3, "http://c.example", "plain <text>"), (None, "http://c.example/2", "a\n\nb"),
                   (3, "http://c.example", "again"), (4, "http://d.example", "x y\n\nx y\n\nx y\n\nx y\n\n"), (5, "http://e.example", "<" * 20)}
    assert extract_main_text(pages_frame(spark, [])).collect() == []


def test_what_surrounds_an_article_is_left_out():
    html = """<body class="has-sidebar"><div class="cookie-notice">We use cookies</div><header><h1>Site</h1></header>
    <main><header><h1>Title &eacute;</h1></header><p>One  two<br>three &amp; <b>four</b></p><ul><li>five<li>six</ul>
    <form>Search</form><aside>Aside</aside><div id="share">Share</div><section id="comments"><article><p>Reply</article></section>
    <script>"<p>code</p>"</script><style>p{}</style><!-- <p>hidden</p> --></main><footer>End</footer>"""
    assert main_text(html, None, set(), set()) == "Title é\n\nOne two three & four\n\nfive\n\nsix"
    assert all(block.main for block in page_blocks(html))


def test_names_of_asides_on_what_surrounds_the_text():
    low = '<div class="sidebar"><p>Low</div>'
    for html in (
        f'<div class="layout has-sidebar"><article><p>{words(1)}</article>{low}</div>',
        f'<article class="post has-comments"><p>{words(1)}</article>{low}',
        f'<div class="page no-sidebar"><div><p>{words(1)}</div>{low}</div>',
        f'<main><p>{words(1)}</main><section id="comments"><article><p>Reply</article></section>',
    ):
        assert main_text(html, None, set(), set()) == words(1)


def test_copies_beside_long_pages_keep_their_text(spark):
    copy = f"<body><div><p>{words(1)}</div></body>"
    rows = [(i, "http://f.example/", copy) for i in range(95)]
    rows += [(i, "http://f.example/", f"<body><div><p>{' '.join(words(i * 50 + n) for n in range(50))}</div></body>") for i in range(95, 100)]
    got = {r["id"]: r["text"] for r in extract_main_text(pages_frame(spark, rows)).collect()}
    assert {got[i] for i in range(95)} == {words(1)}


def test_articles_keep_text_that_all_of_them_have(spark):
    rows = [(i, "http://g.example/", f"<article><p>{words(i)}<p>Shared by all.</article>") for i in range(9)]
    got = {r["id"]: r["text"] for r in extract_main_text(pages_frame(spark, rows)).collect()}
    assert got == {i: f"{words(i)}\n\nShared by all." for i in range(9)}


def test_text_that_varies_outside_the_main_element(spark):
    def page(i, layout):
        return (f"<body><div class=top><p>Seen by {i} readers</div><div class={layout}><div><h2><i>Our story</i></h2></div><p>{words(i)}"
                f"<p>{words(i + 100)}</div><div class=low><a href=/x{i}>Next {i}</a></div></body>")

    rows = [(i, "http://h.example/", page(i, "story" if i % 2 else "review")) for i in range(20)]
    rows.append((20, "http://h.example/", f"<body><article><p>{words(20)}</article></body>"))
    got = {r["id"]: r["text"] for r in extract_main_text(pages_frame(spark, rows)).collect()}
    assert got == {i: f"{words(i)}\n\n{words(i + 100)}" for i in range(20)} | {20: words(20)}


def test_attributes_and_forms_around_the_text():
    for around in ("form method=post", 'div aria-hidden="false"', 'div data-state="hidden"', "div data-hidden", "div title='a hidden place'"):
        name = around.split()[0]
        for inner in ("article", "div"):
            html = f"<body><{around}><{inner}><p>{words(1)}</{inner}><form><label>Name</label> Search here</form></{name}></body>"
            assert main_text(html, None, set(), set()) == words(1), around
    assert main_text(f"<div hidden><p>Gone</div><div><p>{words(1)}</div>", None, set(), set()) == words(1)


def test_given_pages_keep_their_text_without_article_elements(spark):
    rows = [(i, u, h) for i, u, h in table_rows("pages", "page_id", "url", "html")]
    bare = [(i, u, re.sub("</?article[^>]*>", "", h or "")) for i, u, h in rows]
    one, two = ({r["id"]: r["text"] for r in extract_main_text(pages_frame(spark, x)).collect()} for x in (rows, bare))
    assert sum(one[i] == two[i] for i in one) >= 0.95 * len(one)


def test_template_leaves_out_articles_beside_the_main_element(spark):
    def page(i):
        more = "".join(f"<article><p>Teaser {i + k} of another story</article>" for k in range(3))
        return f"<body><div class=story><h2>Title {i}</h2><p>{words(i)}<p>{words(i + 100)}</div><div class=more>{more}</div></body>"

    rows = [(i, "http://i.example/", page(i)) for i in range(12)]
    got = {r["id"]: r["text"] for r in extract_main_text(pages_frame(spark, rows)).collect()}
    assert got == {i: f"Title {i}\n\n{words(i)}\n\n{words(i + 100)}" for i in range(12)}
