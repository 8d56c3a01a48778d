"""Main text of small pages made up for the test."""

import numpy as np
import pytest

from sessioncast.llm import html_text

CASES = {
    None: "",
    "": "",
    "just text, no tags": "just text, no tags",
    "<p>One<br>two &amp; three&nbsp;four</p><p>five": "One two & three four\n\nfive",
    # Short paragraphs stay, whatever lies around the article.
    '<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/x">Menu</a></li></ul></nav>'
    '<div class="ad">Buy this very long and wonderful thing that nobody ever needed in all their life</div>'
    "<article><h1>Head</h1><p><b>A first paragraph of some length.<br><p>Of.</p><p>Another one, longer than the first one was.</p>"
    "<p>End.</p></article><aside>Side</aside><div id=comments><p>Great article, thanks a lot!</p></div><footer>&copy; me": "Head\n\nA first paragraph of some length.\n\nOf.\n\nAnother one, longer than the first one was.\n\nEnd.",
    # No article element: the element that holds the text is found.
    "<body><div><a href=1>Home</a> <a href=2>News</a></div><div><div><p>Some text that is long enough to count as content.</p></div>"
    "<div><p>And more of it, in another division of the same page.</p><p>Short.</p></div></div><div>Top</div>": "Some text that is long enough to count as content.\n\nAnd more of it, in another division of the same page.\n\nShort.",
    '<article><script>var t="</p>";</script><form>Name <input></form><div class="cookie-notice">We use cookies</div>x<b>y</b> z</article>': "xy z",
    # A headline outside the element with the body, and a short last section.
    '<nav>Menu</nav><article><h1>Title</h1><div class="body"><p>A paragraph that is long enough to count as content.</p><p>And one more.</p></div></article>': "Title\n\nA paragraph that is long enough to count as content.\n\nAnd one more.",
    f"<div><a href=1>Home</a></div><div><h1>Title</h1><section><p>{'First words. ' * 34}</p></section><section><p>{'Last words. ' * 6}</p></section></div>": f"Title\n\n{('First words. ' * 34).strip()}\n\n{('Last words. ' * 6).strip()}",
    # Names of wrappers around the article, and of parts beside it.
    '<div class="no-sidebar"><article><p>Some text.</p></article><div class="sidebar">Links</div></div>': "Some text.",
    '<div class="content with-sidebar"><div id="no-ads"><h1>Title</h1><p>Text without an article element.</p></div><div class="sidebar">Links</div></div>': "Title\n\nText without an article element.",
    '<p>The text of the page.</p><div class="comments"><div class="comment">A longer remark on it.</div><div class="comment">And a longer answer.</div></div>': "The text of the page.",
    '<article><p>The text of the page.</p></article><div class="comments"><article>A remark.</article></div>': "The text of the page.",
    '<div class="with-sidebar"><h1>Title</h1><p>The text of the page.</p></div><div class="related"><article>Next</article></div>': "Title\n\nThe text of the page.",
    '<div class="ad">A much longer text that nobody wants to read.</div><article>Short.</article>': "Short.",
    "<article>a<!-- hidden --> b <unknown>c</unknown> &am</article>": "a b\n\nc\n\n&am",
}


THREAD = "".join(f"<li><p>Remark {i}, which is quite a bit longer than the article itself.</p></li>" for i in range(30))


@pytest.mark.parametrize(
    "comments",
    [
        f'<section id="comments"><ul>{THREAD}</ul></section>',
        f'<div id="comments"><ul>{THREAD}</ul></div>',
        f'<ol class="comments">{THREAD}</ol>',
        f'<div class="comments-area"><article>{THREAD}</article><article>{THREAD}</article></div>',
        f'<article class="comment">{THREAD}</article>',
    ],
)
def test_comments_longer_than_the_article(comments):
    story = "<h1>Title</h1><p>The text of the page.</p><p>And its end.</p>"
    for page in (f"<article>{story}</article>{comments}", f'<div class="post comments-open"><div>{story}</div>{comments}</div>'):
        assert html_text.main_text(page) == "Title\n\nThe text of the page.\n\nAnd its end."


def test_ratio_of_text_to_tags_chooses_the_region(monkeypatch):
    """Nothing but many tags around little text tells the table of figures from the story."""
    figures = "".join(f"<div><i></i><b></b><i></i><b>{i}</b><i></i> up <u></u></div>" for i in range(12))
    story = "".join(f"<p>Sentence {i} of a story that has much text and few tags in it.</p>" for i in range(8))
    page = f"<body><div>{figures}</div><div>{story}</div></body>"
    assert "up" not in html_text.main_text(page).split() and html_text.main_text(page).count("Sentence") == 8
    monkeypatch.setattr(np, "convolve", lambda a, *_: np.ones(len(a) + 4))  # no smoothed ratio: every block passes
    assert "up" in html_text.main_text(page).split()


@pytest.mark.parametrize("html", CASES)
def test_main_text(html):
    assert html_text.main_text(html) == CASES[html]


def test_deep_and_long_pages():
    deep = "<div>" * 3000 + "text" + "</div>" * 10
    assert html_text.main_text(deep) == "text"
    assert len(html_text.main_text("<p>" + "word " * 200_000)) == 999_999


def test_operator(spark):
    pages = spark.createDataFrame([(1, None, "old"), (None, "<p>a</p>", "old"), (None, "<p>a</p>", "old")], "page_id long, html string, text string")
    assert sorted(r.text for r in html_text.extract_main_text(pages).collect()) == ["", "a", "a"]


def test_pages_read_for_their_texts_only():
    html = "<title>T</title><nav><ul><li>Menu<li><a href='/x'>Link</a></ul></nav><p class='ad'>One<br>two<p>Three<script>x</script><div hidden>Four</div>"
    judged, plain = html_text.parse_page(html), html_text.parse_page(html, judged=False)
    assert [block[0] for block in plain.blocks] == [block[0] for block in judged.blocks] == ["T", "Menu", "Link", "One two", "Three", "Four"]
    assert (plain.title, plain.links) == (judged.title, judged.links) == ("T", ["/x"])
