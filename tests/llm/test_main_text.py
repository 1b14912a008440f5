"""Main text of pages that the tests build around known paragraphs. All pages are made up."""

import html
import random

import pytest

from payweave.llm.main_text import extract_main_text, main_text

AROUND = [
    '<nav><ul><li><a href="/a">Home, sweet home</a></li><li><a href="/b">News</a></li></ul></nav>',
    '<header id="top"><h2>The Daily Page, since 1901</h2></header>',
    '<div class="cookie-notice">We use cookies, many cookies, and then some more of them, on every page you read.</div>',
    '<aside><p>Also read, if you like, what others read today, yesterday and before.</p></aside>',
    '<form action="/s"><label>Search, find</label><input name="q"><p>Terms, conditions, and more terms apply.</p></form>',
    '<div class="sidebar-left"><p>Weather: rain, wind, sun, snow, all of it in one day, says the office.</p></div>',
    '<script>var p = "<p>not text</p>";</script><style>p > b {margin: 0}</style><!-- <p>neither</p> -->',
    '<section id="comments"><article class="comment"><p>First! Great, great, great, great text.</p></article></section>',
    '<div class="ad"><p>Buy this, that, and the other, now, today, here, at once.</p></div>',
    '<footer><p>&copy; 1901, all rights, wrongs and the rest reserved.</p></footer>',
]
WORDS = "river stone, light & <b> over é under, “quoted” 3 < 4 and; wind. Ends".split()


def page(rng, body, lines):
    """``lines`` as a page with everything around them that doesn't belong."""
    inner = "".join(f"<{tag}>{html.escape(line).replace(' ', rng.choice([' ', chr(10), '&nbsp; ']), 2)}"
                    + (f"</{tag}>" if tag != "p" or rng.random() < 0.7 else "") for tag, line in lines)
    rng.shuffle(around := AROUND[:])
    cut = rng.randint(0, len(around))
    return f"<!DOCTYPE html><html><body>{''.join(around[:cut])}{body[0]}{inner}{body[1]}{''.join(around[cut:])}"


@pytest.mark.parametrize("body", [
    ("<article>", "</article>"), ("<main>", "</main>"), ('<div id="story">', "</div>"),
    ('<div class="wrap has-sidebar"><article class="post comments-open"><header>', "</header></article></div>"),
])
def test_lines_of_the_article_come_back(body):
    rng = random.Random(6)
    for _ in range(60):
        lines = [("h1", "A title")] + [(rng.choice(["p", "p", "p", "blockquote", "h2"]),
                                        " ".join(rng.choices(WORDS, k=rng.randint(8, 60)))) for _ in range(rng.randint(3, 9))]
        assert main_text(page(rng, body, lines)) == "\n".join(line for _, line in lines)


def test_short_article_beats_long_surroundings():
    assert main_text(page(random.Random(1), ("<article>", "</article>"), [("p", "Yes.")])) == "Yes."


def test_siblings_of_the_best_element_are_kept():
    text = "One, two, three, and so on until the line is long enough to count."
    parts = f'<div><h1>Title</h1><div class="text">{f"<p>{text}</p>" * 4}</div><div class="text">{f"<p>{text}</p>" * 2}</div></div>'
    assert main_text(f"<body>{parts}<div><a href=x>Some link, here</a></div></body>") == "\n".join(["Title"] + [text] * 6)


@pytest.mark.parametrize("source, text", [
    ("", ""), ("plain &amp text", "plain & text"), ("<p>a<br>b<p>c", "a b\nc"), ("<b>x</b><i>y</i>", "xy"),
    ("<article><p>Kept.</p><!-- never closed <p>gone</p>", "Kept."), ("<p>Kept.</p><a href='", "Kept."),
    ("<form><p>All there is.</p></form>", "All there is."), ("<script>only()</script>", ""),
    ("<ul><li>one<li>two</ul>", "one\ntwo"), ("</p></div>loose", "loose"), ("<div>" * 3000 + "deep", "deep"),
])
def test_odd_pages(source, text):
    assert main_text(source) == text


def test_every_row_keeps_its_columns(spark):
    rows = [(1, "<p>Hello.</p>", "x", 1), (1, "<p>Hello.</p>", "x", 1), (None, None, None, None), (2, "", "x", 2),
            (3, "<p>" + "long, text " * 200_000, "x", 3)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, score int")
    found = extract_main_text(pages).collect()
    assert [(r.page_id, r.score, len(r.text)) for r in found] == [(1, 1, 6), (1, 1, 6), (None, None, 0), (2, 2, 0),
                                                                   (3, 3, 2_199_999)]
    assert extract_main_text(pages.limit(0)).count() == 0
