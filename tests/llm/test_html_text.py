"""Main text of made-up pages whose article is known."""

import pytest

from balancete.llm.html_text import extract_main_text, main_text

PARAGRAPHS = [
    "The harbour froze over in the second week of January, and the ferries stayed where they were.",
    "Fishermen & their families walked across the ice to the island, which nobody had done for forty years.",
    "By March the channel was open again, and the first boat carried nothing but letters.",
]
PAGE = """<!DOCTYPE html><html><head><title>Ice</title><style>p {{ color: red }}</style></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul></nav>
<div class="cookie-notice">We use cookies to improve this page. <button>Accept</button></div>
<div class="content">{article}</div>
<div class="sidebar"><a href="/a">Other story</a> <a href="/b">One more story</a></div>
<script>if (a < b) {{ document.write("<p>no text</p>") }}</script>
<section id="comments"><p>I remember that winter well, it was the coldest one of my whole life.</p></section>
<footer><p>All rights reserved, 2020.</p></footer></body></html>"""


def page(article):
    return PAGE.format(article=article)


def test_article_without_the_rest():
    marked = "".join(f"<p>{p.replace('&', '&amp;')}</p>\n" for p in PARAGRAPHS)
    assert main_text(page(marked)) == "\n\n".join(PARAGRAPHS)


@pytest.mark.parametrize("wrapper", ['div class="site has-sidebar"', 'div id="content-sidebar-wrap"', 'div class="elementor-widget"', 'form action="/page.aspx"'])
@pytest.mark.parametrize("comments", [1, 40])
def test_wrappers_around_the_article(wrapper, comments):
    marked = "".join(f"<p>{p.replace('&', '&amp;')}</p>" for p in PARAGRAPHS)
    said = "<p>I remember that winter well, it was the coldest one of my whole life.</p>"
    whole = page(marked).replace(said, said * comments)
    for begin, end in (("<body>", "</body>"), ('<div class="content">', "</div>\n<div class=\"sidebar")):
        at = whole.index(begin) + len(begin)
        to = whole.index(end, at)
        wrapped = f"{whole[:at]}<{wrapper}>{whole[at:to]}</{wrapper.split()[0]}>{whole[to:]}"
        assert main_text(wrapped) == "\n\n".join(PARAGRAPHS)


def test_article_in_many_named_elements():
    widgets = "".join(f'<div class="elementor-widget"><p>{p}</p></div>' for p in PARAGRAPHS)
    assert main_text(f"<nav><a href='/'>Home</a></nav>{widgets}") == "\n\n".join(PARAGRAPHS)


@pytest.mark.parametrize("part", [
    '<section id="related-work">{}</section>', '<h2 id="social-media">{}</h2>', '<p class="menu">{}</p>', '<div class="notice">{}</div>',
    '<h2 class="comments">{}</h2>', '<section id="cookies">{}</section>', '<div id="widget-history"><p>{}</p></div>',
])
def test_parts_of_an_article_named_like_a_menu_stay(part):
    menu = '<div class="related"><a href="/a">Another story</a>, <a href="/b">and one more</a></div>'
    said = '<div id="comments"><p>I remember that winter well, it was the coldest one of my whole life.</p></div>'
    advert = '<div class="ad">Buy boots that never freeze, now at half the price.</div>'
    inner = part.format(PARAGRAPHS[1].replace("&", "&amp;"))
    whole = page(f"<article><p>{PARAGRAPHS[0]}</p>{menu}{inner}{advert}<p>{PARAGRAPHS[2]}</p>{said}</article>")
    assert main_text(whole) == "\n\n".join(PARAGRAPHS)


def test_markup_references_and_white_space():
    article = "<p>The <b>har</b>bour\n  froze&nbsp;over,<br>and the fer&#114;ies stayed where they were that year.</p>" + f"<p>{PARAGRAPHS[2]}"
    assert main_text(page(article)) == "The harbour froze over, and the ferries stayed where they were that year.\n\n" + PARAGRAPHS[2]


def test_odd_html():
    assert main_text("") == main_text("<html><body></body></html>") == main_text("<script>x") == ""
    assert main_text("no markup at all") == "no markup at all"
    assert main_text("<p>5 < 6 and an open <b>tag") == "5 < 6 and an open tag"
    deep = "<div>" * 3_000 + PARAGRAPHS[0] + "</div>" * 3_000
    assert main_text(deep) == PARAGRAPHS[0]


def test_long_page_is_kept_whole():
    many = [f"{n}. {PARAGRAPHS[n % 3]}".replace("&", "and") for n in range(5_000)]
    assert main_text(page("".join(f"<p>{p}</p>" for p in many))) == "\n\n".join(many)


def test_rows(spark):
    html = page(f"<p>{PARAGRAPHS[0]}</p><p>{PARAGRAPHS[2]}</p>")
    rows = [(1, "u", html, "x"), (1, "u", html, "x"), (2, None, None, None), (None, "v", "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    text = f"{PARAGRAPHS[0]}\n\n{PARAGRAPHS[2]}"
    found = sorted(map(tuple, extract_main_text(pages).collect()), key=str)
    assert found == sorted([(1, "u", text, len(text))] * 2 + [(2, None, "", 0), (None, "v", "", 0)], key=str)
    assert extract_main_text(pages.limit(0)).collect() == []
