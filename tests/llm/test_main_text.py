"""Main texts of pages with and without article markup."""

import random

import pytest

from tablecraft.llm.main_text import extract_main_text, text_blocks

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- note --><div class="ad">Buy</div>
<article><h1>Head&amp;line</h1><p><b>First&nbsp;part
  goes&#33;<br><p>Second <i>one</i><div class="share-bar"><div>Share</div>this</div><p>&lt;b&gt; stays<p>
<section id="comments"><p>A reader</p></section></article><aside>More</aside><footer>&copy; Site</footer></body></html>"""


def test_article_without_its_surroundings():
    assert text_blocks(PAGE) == ["Head&line", "First part goes!", "Second one", "<b> stays"]


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("", []),
        ("plain text", ["plain text"]),
        ("<article></article>", []),
        ("<nav>menu<article><p>text</article>", ["text"]),
        ("<p>a<p class=ad>b<p>c", ["a", "c"]),
        ("<p>a &nosuch; &#xe9; & b", ["a &nosuch; é & b"]),
        ("<main><p>x</p></main><div>y</div>", ["x"]),
        ("<script>unclosed <p>text", []),
        ("<article>cut off in the mid", ["cut off in the mid"]),
        ("<form action=x><header>Site</header><p>one<p>two</form>", ["one", "two"]),
        ("<p>text<form>Your name <input> <p>Send</form>", ["text"]),
        ("<div>the text</div><aside><article>a teaser</article></aside>", ["the text"]),
        ("<div>" + "long text " * 9 + "</div><article>a teaser</article>", [("long text " * 9).strip()]),
        ("<article><p class=related-work>a<p class=share-price>b<p id=notice-period>c<p class=ad-slot>d", ["a", "b", "c"]),
    ],
)
def test_odd_markup(html, blocks):
    assert text_blocks(html) == blocks


def test_pages_without_markup_lose_what_their_host_repeats(spark):
    menu = "<div>Home</div><div>" + " ".join(f"link{i}" for i in range(12)) + "</div>"
    own = lambda i: "It says " + " ".join(f"word{i}x{k}" for k in range(9 * i))
    page = lambda i: f"{menu}<div>{own(i)}</div><div>All rights kept</div>"
    rows = [(i, "http://a.example/x", page(i), "kept") for i in range(1, 6)]
    rows += [(6, "http://b.example/x", page(6), None), (7, "http://A.example/y", page(1), None)]
    rows += [(8, None, None, None), (None, None, "", None), (9, "http://a.example", PAGE, None), (9, "http://a.example", PAGE, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(pages).collect()
    assert len(found) == len(rows)
    texts = {r["page_id"]: r["text"] for r in found}
    for i in range(1, 6):
        assert texts[i] == own(i)
    assert texts[7] == texts[1]  # a copy of a page doesn't count as another page
    assert texts[6].startswith("Home\n\nlink0")  # the only page of its host
    assert texts[8] == texts[None] == ""
    assert texts[9].startswith("Head&line\n\nFirst")


def shared_by_search(pages, run, least):
    """Every string of ``run`` tokens that ``least`` pages or more hold, found by looking at all."""
    strings = [{tuple(t[i : i + run]) for i in range(len(t) - run + 1)} for t in (page.split() for page in pages)]
    return {string for found in strings for string in found if sum(string in other for other in strings) >= least}


def test_shared_runs_inside_articles_match_a_search_of_all_strings(spark):
    rng = random.Random(8)
    words = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    common, rare = [words(n) for n in (25, 40, 90)], words(60)
    texts = [" ".join([words(30), common[0], words(i), common[1], words(20), common[2], words(12)]) for i in range(12)]
    texts[3:6] = [text + " " + rare for text in texts[3:6]]
    rows = [(i, "http://a.example/" + str(i), f"<article><p>{text}</article>") for i, text in enumerate(texts)]
    # Copies of one article, each with another ending, are one page and wipe nothing.
    story = words(400)
    rows += [(100 + i, "http://b.example/x", f"<article><p>{story} {i}</article>") for i in range(4)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    shared = shared_by_search(texts, 10, 6)
    for i, text in enumerate(texts):
        tokens = text.split()
        gone = {j + k for j in range(len(tokens)) if tuple(tokens[j : j + 10]) in shared for k in range(10)}
        assert found[i] == " ".join(t for j, t in enumerate(tokens) if j not in gone)
        assert (rare in found[i]) == (3 <= i < 6)
    assert all(found[100 + i] == f"{story} {i}" for i in range(4))


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
