"""Article parts that only sound like boilerplate, several articles, and odd markup."""

import time

import pytest

from gaugeline.llm.main_text import extract


def test_names_inside_an_article_are_judged_by_links():
    page = """<article><h2 id="related-work">Related work</h2><p>One, two.</p>
        <section id="search-algorithms"><p>Searching, well, is hard.</p></section><p class="share-price">Shares fell.</p>
        <div class="related-posts"><a href=x>Other</a></div><div id="search-more"><a href=x>More on this</a> now</div>
        <div class="comment-list"><p>I think, no.</p></div><p class="site-notice">Note</p></article>"""
    assert extract(page).split("\n\n") == ["Related work", "One, two.", "Searching, well, is hard.", "Shares fell."]


def test_all_articles_of_a_page_are_kept():
    articles = "".join(f"<article><h1>{t}</h1><p>Text, of the {t} one.</p></article>" for t in ("first", "second"))
    want = ["first", "Text, of the first one.", "second", "Text, of the second one."]
    teaser = "<article><a href=x>Another story, behind a link</a></article>"
    for page in (f"<main>{articles}</main>", f"<div>{articles}{teaser}</div>", f"<main>{articles}</main><aside>{teaser}</aside>"):
        assert extract(page).split("\n\n") == want


@pytest.mark.parametrize(("page", "text"), [
    ("<p title='a > b'>x</p>", "x"), ('<p title="a > b" class=c>x &lt; y &amp; z</p>', "x < y & z"), ("<p>1 < 2, 3<4 <!-- <p>no --> yes</p>", "1 < 2, 3<4 yes"),
    ("<p>a<br/>b<span/>c</p>", "a bc"), ("<p>Go <a href=/>home</a>, now</p>", "Go home, now"),
    ("<!DOCTYPE html><?xml?><P>x</P ><script>'</p>'</SCRIPT ><style>p {}</style>y", "x\n\ny"), ("<p it's>x</p>", "x"), ("<p>x <b", "x <b")])
def test_markup(page, text):
    assert extract(page) == text


@pytest.mark.parametrize("piece", ["<a ", "<!--", '<a b="', "</", "<p>", "<", "<script>", "<a href='x"])
def test_time_is_in_proportion_to_length(piece):
    start = time.process_time()
    extract(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20
