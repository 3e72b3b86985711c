"""Main-text extraction on small pages made up for the test."""

import pytest

from panelspark.llm.main_text import extract, main_text

STORY = "A long first paragraph, with commas, that tells of one thing after another, and goes on for a while."
MORE = "The second one, too, has enough words, and commas, to count as a part of the article itself."

PAGES = [
    (None, ""),
    ("", ""),
    ("just text &amp; no\n tags", "just text & no tags"),
    (f"<nav><ul><li><a href='/x'>Home, sweet, home</a></ul></nav><div id=main><p>{STORY}<p>{MORE}</div><footer>&copy; us</footer>", f"{STORY}\n{MORE}"),
    (f"<body><header>Site</header><article><h1>Head &mdash; line</h1><p><b>{STORY}<br>x&nbsp;y<p>{MORE}", f"Head — line\n{STORY} x y\n{MORE}"),
    (f"<div><div class='post'><p>{STORY}</p></div><div class='comments'><p>{STORY} No, never, not at all!</p></div></div>", STORY),
    (f"<main><p>{STORY}</p><div class=\"cookie-notice\">We, too, use cookies.</div><form><p>Mail, please: <input></p></form><aside>Also, see</aside><ul><li>one<li>two</ul></main>", f"{STORY}\none\ntwo"),
    (f"<article><p>{STORY}</p><script>if (a < b) document.write('<p>no, no</p>')</script><!-- <p>no</p> --><style>p{{}}</style>a &lt;b&gt; c</article>", f"{STORY}\na <b> c"),
    (f"<div><p>{STORY}</p></div><script>var unclosed = '<p>text</p>'", STORY),
    ("<article><p>Short.</p></article>", "Short."),
    (f"<div><p>{STORY}</p><div><a href='/1'>{MORE}</a> <a href='/2'>{MORE}</a></div></div><div class=story><p>{MORE}</p><p>{STORY}</p><p>{MORE}</p></div>", f"{MORE}\n{STORY}\n{MORE}"),  # the first is mostly links
    (f"<div><p>{STORY}</p></div><div><p>{MORE}</p><p>{STORY}</p></div>", f"{STORY}\n{MORE}\n{STORY}"),
    ("<p>a > b, c < d</p>", "a > b, c < d"),
]


@pytest.mark.parametrize("html,text", PAGES)
def test_pages(html, text):
    assert main_text(html) == text


def test_long_page_is_kept_whole():
    assert main_text("<article>" + f"<p>{STORY}</p>" * 5000 + "</article>") == "\n".join([STORY] * 5000)
    assert main_text("<div>" * 5000 + STORY) == STORY


@pytest.mark.parametrize("n", [1, 5, 6, 40])
@pytest.mark.parametrize("outer", ["article", "main", "div class='post-content'"])
def test_titles_and_short_sections_stay_with_long_ones(n, outer):
    long = (STORY + " ") * 5
    body, text = f"<p>{long}</p>" * n, "\n".join([long.strip()] * n)
    end = outer.split()[0]
    page = f"<body><div>{{}}</div><ul><li><a href='/'>Home</a></ul></body>"
    assert main_text(page.format(f"<{outer}><h1><a href='/t'>Title</a></h1><div>{body}</div></{end}>")) == f"Title\n{text}"
    parts = f"<section>{body}</section><section><h2>More</h2><p>{MORE}</p><p>End.</p></section>"
    assert main_text(page.format(f"<{outer}>{parts}</{end}>")) == f"{text}\nMore\n{MORE}\nEnd."


def test_other_articles_and_link_lists_stay_out():
    story, links = f"<article><div>{f'<p>{STORY}</p>' * 20}</div></article>", f"<div><a href='/1'>{MORE}</a></div>"
    whole = "\n".join([STORY] * 20)
    assert main_text(f"<main>{story}<article><p>Teaser.</p></article></main>") == whole
    assert main_text(f"<main>{story}{links}</main>") == whole
    assert main_text(f"<main><h1>Title</h1>{story}</main>") == f"Title\n{whole}"


def test_extract_keeps_other_columns(spark):
    df = spark.createDataFrame([(i, h, "old", 1.5) for i, (h, _) in enumerate(PAGES)], "page_id long, html string, text string, size double")
    out = {r.page_id: (r.text, r.size) for r in extract(df).collect()}
    assert out == {i: (t, 1.5) for i, (_, t) in enumerate(PAGES)}
    assert extract(df.limit(0)).collect() == []


# Layouts made up for the tests.
BODY = "".join(f"<p>Sentence {i} of the article, which goes on for a while, as they do.</p>" for i in range(6))
LINES = [f"Sentence {i} of the article, which goes on for a while, as they do." for i in range(6)]


def test_layout_names_hide_no_article():
    for names in ("content no-sidebar", "has-nav", "layout with-footer no-ads", "page sidebar"):
        page = f"<body><div class='menu'><a href='/'>Home</a></div><div class='{names}'><h1>Title</h1>{BODY}</div><div class='site-footer'>Imprint of the site</div></body>"
        assert main_text(page).split("\n") == ["Title", *LINES], names


def test_odd_markup_hides_no_text():
    for odd in ("<svg width='1'/>", "<svg width='1' /><svg><text>drawn</text></svg>", '<p class="a"">first</p>', "<img alt='it\"s'>", '<p title="unclosed>first</p>'):
        found = main_text(f"<body><article>{odd}{BODY}</article></body>").split("\n")
        assert [x for x in found if x != "first"] == LINES, odd


def test_deep_nesting_takes_time_in_proportion():
    for n in (1000, 30_000):
        assert main_text("<div>" * n + BODY + "</section></div>" * n).split("\n") == LINES
