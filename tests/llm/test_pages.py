from __future__ import annotations

import time

import pytest

from airq.llm.pages import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/x">Menu</a></li></ul></nav><div class="ad banner">Buy</div><article><h1>Short</h1>
<p>One &amp; <b>two</b>
three.<div class="notice">We use cookies</div><p>Is.</p><aside>More</aside><form><p>Name</p></form><p>a &lt; b</article>
<div id="comments"><p>First! I am a long reader comment that talks about nothing in particular, for a while.</p></div>
<footer>&copy; me</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert main_text(PAGE) == "Short\nOne & two three.\nIs.\na < b"


def test_unmarked_pages_keep_text_between_surge_and_dive():
    body = "".join(f"<p>{'word ' * 30}{i}</p>" for i in range(4))
    page = f"<div class=menu>Home</div><div>{body}</div>" + "<div class='ad'>x</div>" * 4 + "<p>tail</p>"
    assert main_text(page).split("\n") == [("word " * 30 + str(i)) for i in range(4)]


def test_article_in_a_part_with_a_telling_name():
    text = "<div class=sidebar>Links</div><article><p>One<div class=share>Tell</div><p>Two</article>"
    assert main_text(f'<div class="layout with-sidebar">{text}</div><div class="ad">Buy</div>') == "One\nTwo"
    assert main_text(f'<div id="page" class="header-fixed"><section class="search">{text}</section></div>') == "One\nTwo"
    # A made-up reader comment that is marked up as an article of its own.
    assert main_text(f'{text}<div id="comments"><article class="comment-body">First!</article></div>') == "One\nTwo"
    assert main_text("<article>a<div class=ad>b</article><article>c</article>") == "a\nc"


@pytest.mark.parametrize("page, text", [
    ('<article><p class="ad">Buy<p>One<p>Two</article>', "One\nTwo"),
    ("<article><ul><li class=ad>Buy<li>One</ul><table><tr><td class=ad>Buy<td>Two<tr><td>Three</table></article>", "One\nTwo\nThree"),
    ("<article><dl><dt class=promo>Buy<dd>One</dl><ul><li>a<ul><li>b</ul>c</ul></article>", "One\na\nb\nc"),
    ("<article><p>One <button><p>Buy</button>two<p>Three</article>", "One two\nThree"),
    ("<article><p>One <span class=ad>a <span>b</span> c</span> two</article>", "One two"),
])
def test_elements_without_end_tags(page, text):
    assert main_text(page) == text


def test_an_article_keeps_its_own_header():
    assert main_text("<header>Site</header><article><header><h1>Title</h1></header><p>One</p></article>") == "Title\nOne"
    assert main_text('<article><h1 class="post-header">Title</h1><p>One</article>') == "Title\nOne"
    assert main_text("<form><header>Site</header><main><p>One</main></form>") == "One"
    # Made-up reader comments and a teaser, each an article without a telling name.
    after = "<div id=comments><article>First!</article></div><div class=related><article>More</article></div>"
    assert main_text(f"<article>One</article>{after}") == "One"


def test_lists_of_links_are_a_dive():
    links = "".join(f"<li><a href=/{i}>Story {i}</a>" for i in range(4))
    page = f"<article><p>One<p><a href=/x>Two</a><p>Three<ul>{links}</ul><p>Four</article>"
    assert main_text(page) == "One\nTwo\nThree\nFour"
    assert main_text(page, window=1) == "One\nThree\nFour"
    assert main_text(page, window=5).count("Story") == 4
    assert main_text(f"<article>{links}</article>").count("Story") == 4


def test_time_grows_with_the_page():
    for part in ("<a ", "<a b='", "<!-- ", "</b ", "<p>", "<div>", "<li><b>", "</i>", "<script>", "<ul><li>", "<span class=ad>", "&#1"):
        begun = time.process_time()
        main_text("<article>" + part * (1_000_000 // len(part)))
        assert time.process_time() - begun < 10, part
    assert main_text("a&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;") == "a\ufffdA"


def test_broken_markup():
    assert main_text("<article><p>a<aside>b</article><p>c") == "a"
    assert main_text("<article>a<!-- b") == "a"
    assert main_text("plain text") == "plain text"


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "<p>a</p>", None), (3, "<p>a</p>", None)], "page_id long, html string, text string")
    assert [r["text"] for r in extract_text(pages).orderBy("page_id").collect()] == ["", "", "a", "a"]
    assert extract_text(pages.limit(0)).count() == 0
