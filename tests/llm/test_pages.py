import random

from mallpulse.llm.components import connected_components
from mallpulse.llm.site_templates import extract_pages, main_text
from mallpulse.llm.url_rules import SECTION_RULES, judge_pages, page_links


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, n) for n in range(501, 700)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(None, 3), (900, None)]
    parent = {n: n for e in edges if None not in e and e[0] != e[1] for n in e}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        if a in parent and b in parent:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert got == {n: find(n) for n in parent}


def test_rules_and_aliases(spark):
    canonical = '<html><link href="{}" rel="canonical"><p>x</p>'.format
    pages = [(1, "http://a.example.com/en/1", None), (2, "https://WWW.Example.com/en/x?q=/#z", ""), (3, "http://site.net/es/1", "x"),
             (4, "http://site.org/mirror", canonical("http://site.net/es/1")), (5, "http://site.org/mirror/?ref=1", "x"), (6, None, "x"), (7, "no scheme/en", "x"),
             (8, "http://two.org/a", canonical("http://site.net/fr/2") + canonical("http://b.com/ok")), (9, "http://free.org", "x"), (9, "http://free.org", "x"),
             (10, "http://moved.org/", '<META http-equiv="refresh" content="0; url=http://b.net/es/"/>'), (11, "http://x.com", "x"), (12, "http://site.net/es", "x"),
             (13, "http://hyphen-example.com/en/", "x")]
    got = [(r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in
           judge_pages(spark.createDataFrame([(*p, 0) for p in pages], "page_id int, url string, html string, rule int"), SECTION_RULES).collect()]
    assert sorted(got) == [
        (1, "a.example.com", "/en/1", "example.com/en/", "block"), (2, "www.example.com", "/en/x", "www.example.com/en/", "allow"),
        (3, "site.net", "/es/1", "net/es/", "block"), (4, "site.org", "/mirror", None, "block"), (5, "site.org", "/mirror/", None, "block"),
        (6, "", "", None, "allow"), (7, "", "", None, "allow"), (8, "two.org", "/a", None, "allow"), (9, "free.org", "", None, "allow"), (9, "free.org", "", None, "allow"),
        (10, "moved.org", "/", None, "block"), (11, "x.com", "", None, "allow"), (12, "site.net", "/es", None, "allow"), (13, "hyphen-example.com", "/en/", "com/", "allow")]


def test_article_text():
    page = """<!DOCTYPE html><head><title>T</title></head><body><header>Site</header><nav><ul><li><a>Menu</a></ul></nav><script>var t="</p>"</script>
        <article><header><h1>A &amp; B</h1></header><p>One <b>two</b>three<br>four<p>a < b &lt;c&gt; <!-- no <p>gone --><form>f</form>
        <div class="user-comments"><p>First!</p></div><div>kept\n\n text</div></article><div class=ad>Buy</div><footer>F</footer>"""
    assert main_text(page, set()) == "A & B One twothree four a < b <c> kept text"
    assert main_text("", set()) == "" and main_text("plain  text", set()) == "plain text" and main_text("<p>open <b", set()) == "open <b"


def test_names_that_only_sound_like_asides():
    story = "<p>The story.</p>"
    for page in (f'<div class="no-sidebar"><article>{story}</article></div>', f'<article class="post has-sidebar">{story}</article>',
                 f'<article>{story[:-4]}<div class="share-price">It rose.</div></article>', f'<article>{story}<p class="notice-period">A month.</p></article>',
                 f'<div id="sidebar-wrapper"><article>{story}</article></div>'):
        assert main_text(page, set()).startswith("The story."), page
    assert main_text('<article><p class="notice-period">A month.</p><p class="share-price">5</p></article>', set()) == "A month. 5"
    comments = '<ol class="comment-list"><li><article class="comment-body"><p>First!</p></article><li><article><p>Second!</p></article></ol>'
    boxes = '<div class="user-comments">C</div><div class="ad-slot">A</div><div id="cookie-consent">K</div><section class="related">R</section>'
    assert main_text(f"<article>{story}</article>{comments}{boxes}", set()) == "The story."
    assert main_text(f"<article>{story}{boxes}</article>", set()) == "The story."


def test_template_is_removed_per_host(spark):
    box = "<div><p>Read our rules.</p></div>"
    page = lambda n: f"<body>{box}<div><p>Story {n}</p></div>"
    pages = [(n, f"http://one.org/{n}", page(n), "x") for n in range(6)] + [(10, "http://two.org/", page(1), "x"), (11, None, None, "x"), (12, "http://one.org/", "", "x")]
    pages += [(20 + n, f"http://copies.org/{n}", page(7), "x") for n in range(8)]
    got = {r["page_id"]: r["text"] for r in extract_pages(spark.createDataFrame(pages, "page_id int, url string, html string, text string")).collect()}
    assert got == {**{n: f"Story {n}" for n in range(6)}, 10: "Read our rules. Story 1", 11: "", 12: "", **{20 + n: "Read our rules. Story 7" for n in range(8)}}
    assert extract_pages(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0


def test_republished_texts_stay(spark):
    body = "<div><section><p>The whole story.</p><ul><li><p>And a point.</p></ul></section></div>"
    pages = [(n, f"http://news.org/{n}", f"<article><h1>Title {n}</h1>{body}</article>") for n in range(6)]
    notice = "<div>Read our rules.</div>"
    pages += [(100 + n, f"http://plain.org/{n}", f"<body>{notice}<div>Page {n}</div>" + "<div>Old story.</div>" * (n < 5)) for n in range(60)]
    got = {r["page_id"]: r["text"] for r in extract_pages(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert got == {**{n: f"Title {n} The whole story. And a point." for n in range(6)}, **{100 + n: f"Page {n}" + " Old story." * (n < 5) for n in range(60)}}


def test_relative_links_reach_their_aliases(spark):
    link = '<link rel="canonical" href="{}">'.format
    cases = [("http://a.net/x/y/p?q=/1", "page2.html", "http://a.net/x/y/page2.html"), ("http://a.net/x/y/p", "../es/1?b=../c#d", "http://a.net/x/es/1?b=../c#d"),
             ("http://a.net", "es/./1", "http://a.net/es/1"), ("http://a.net/x/", "../../../es/..", "http://a.net/"), ("https://A.net/x", "/b/../es/", "https://a.net/es/"),
             ("http://a.net/x/p", "?page=http://b.org/", "http://a.net/x/p?page=http://b.org/"), ("http://a.net/x", "//b.org/y", "http://b.org/y"),
             ("http://a.net/x", "http://b.org/y", "http://b.org/y"), ("http://a.net/x", "mailto:someone", None), ("no scheme", "page2.html", None)]
    for n, (url, target, expected) in enumerate(cases):
        cases[n] = (n, url, link(target), expected)
    pages = spark.createDataFrame([c[:3] for c in cases], "page_id int, url string, html string")
    assert sorted(r["target"] for r in page_links(pages).collect()) == sorted(c[3] for c in cases if c[3])

    pages = [(1, "http://site.net/old/1", link("../es/1")), (2, "http://site.net/es/1", "x"), (3, "http://site.net/old/2", "x"),
             (4, "http://moved.net/start", '<meta http-equiv="refresh" content="0; url=fr/1">')]
    hidden = link("http://site.net/es/1")
    pages += [(5, "http://free.org/a", f"<!-- {hidden} --><p>x</p>"), (6, "http://free.org/b", f"<script>var t='{hidden}'</script>"), (7, "http://free.org/c", f"<title>{hidden}")]
    verdicts = {r["page_id"]: r["verdict"] for r in judge_pages(spark.createDataFrame(pages, "page_id int, url string, html string"), SECTION_RULES).collect()}
    assert verdicts == {1: "block", 2: "block", 3: "allow", 4: "block", 5: "allow", 6: "allow", 7: "allow"}
