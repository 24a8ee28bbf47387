import random

from fleetlens.llm import page_text as pt

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";x()</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">A</a></li></ul></nav><div class="top-ad">Buy</div>
<article><header><h1>The  &eacute;t&#233; &amp; more</h1></header><p><b>First<br>line.<p>Second <i>li</i>ne
with <a href='x>y'>a link</a>.</p><div class="comments"><p>Nice!</p></div><form><p>Name</p></form><p>License</p></article>
<aside>More</aside><footer>&copy; me</footer></body></html>"""


def lcs_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b):
            row[j + 1], last = (last + 1 if x == y else max(row[j + 1], row[j])), row[j + 1]
    return row[-1]


def test_article_without_boilerplate():
    text = pt.main_text(pt.lines_of(PAGE), pt.lines_of(PAGE))
    assert text == "The été & more\nFirst line.\nSecond line with a link.\nLicense"


def test_text_outside_article_elements_stays_unless_shared():
    page = lambda text, more: pt.lines_of(f"<div>Our shop</div><div>{text}</div>{more}<div>Call us</div>")
    comments = '<section class="comments"><article>Nice!</article></section>'
    assert pt.main_text(page("one", comments), page("two", comments)) == "one"
    assert pt.main_text(page("one", "<article>Card</article>"), page("two", "")) == "one\nCard"


def test_unfinished_markup_ends_with_the_page():
    assert pt.main_text(pt.lines_of("<article><p>a &amp b</p><p>c</p><foot"), None) == "a & b\nc"
    assert pt.main_text(pt.lines_of("<article><p>one<!-- two"), None) == "one"
    assert pt.lines_of(None) == pt.lines_of("") == []


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 12))] for _ in range(2))
        shared = pt.shared_lines(a, b)
        assert len(shared) == lcs_length(a, b)
        rest = iter(b)
        assert all(a[i] in rest for i in sorted(shared))


def test_only_whole_names_mean_boilerplate():
    named = lambda name: [x.text for x in pt.lines_of(f'<article><div class="{name}">Text</div></article>') if not x.boilerplate]
    assert all(named(n) for n in ("share-prices", "social-history", "adverse", "commentary", "price menu-engineering"))
    assert not any(named(n) for n in ("top-ad", "Ad", "comments-section", "x related-articles", "ad_12", "site-nav"))


def test_quotes_count_only_after_an_equals_sign():
    text = lambda page: pt.main_text(pt.lines_of(page), None)
    assert text('<p title="a"b">Hello</p><p class="x">World</p>') == "Hello\nWorld"
    assert text("<p it's = 'a>b' x=y>One</p><p title = \"c>d\">Two</p>") == "One\nTwo"


def test_neighbours_on_a_host_lose_their_template_however_pages_are_dealt_out(spark):
    page = lambda body: f"<body><div>Our shop</div><div>{body}</div><div>Call us</div></body>"
    rows = [(i, f"http://h.example/a/{i}", page(f"text {i}")) for i in range(60)]
    rows += [(100, "http://other.example/", page("alone")), (101, None, page("no url")), (102, "http://h.example/z", None)]
    rows += [(103, "http://h.example/zz", ""), (None, "http://h.example/a/9", page("no id")), (104, "http://copies.example/1", page("copy"))] 
    rows += [(105, "http://copies.example/2", page("copy"))] + [(106, "http://twice.example/", page("row"))] * 2
    rows += [(107, "http://long.example/1", page("long " * 200_000)), (108, "http://long.example/2", page("short"))]
    pages = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], "page_id long, url string, html string, text string, host string, home int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "3", "20"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(pt.extracted(pages.repartition(3)).collect(), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2] and len(results[0]) == len(rows)
    got = {r.page_id: r for r in results[0]}
    assert all(got[i].text == f"text {i}" for i in range(60)) and got[None].text == "no id"
    assert got[100].text == "Our shop\nalone\nCall us" and "no url" in got[101].text
    assert (got[102].text, got[102].n_chars, got[103].text) == ("", 0, "")
    assert got[104].text == got[105].text == "Our shop\ncopy\nCall us" and got[106].text == "Our shop\nrow\nCall us"
    assert got[107].text == ("long " * 200_000).strip() and got[108].text == "short"
    assert pt.extracted(pages.limit(0)).count() == 0
