"""Articles in pages whose names, tags or quotation marks mislead; all pages are made up for the tests."""

import time

import pytest

from tidemark.llm import extraction

LINE = "A paragraph of the article with enough words to count as text."
TEXT = " ".join(["Head", *[LINE] * 9])
ARTICLE = f"<h1>Head</h1>{''.join(f'<p>{LINE} {LINE} {LINE}</p>' for _ in range(3))}"
LINKS = f"<ul>{''.join(f'<li><a href={n}>Other article {n}</a></li>' for n in range(8))}</ul>"
AROUND = "<nav><a href=x>Home</a></nav><div class=ad>Buy this now.</div>"


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ('<article class="post category-search">', "</article>"),
        ('<article id="social-science">', "</article>"),
        ('<div class="post ad-free">', "</div>"),
        ('<div class="content" title="The hidden cost of it">', "</div>"),
        ('<div class="relative hidden md:block">', "</div>"),
        ("<form>", "</form>"),
        ("<form><article>", "</article></form>"),
        ("<div class=notice>", "</div>"),
    ],
)
def test_names_dont_remove_the_article(before, after):
    assert extraction.main_text(f"<body>{AROUND}{before}{ARTICLE}{after}<footer>Foot</footer></body>") == TEXT


@pytest.mark.parametrize("home", ["article", "div"])
def test_regions_beside_the_article_go(home):
    """Comments go even where they are longer than the article."""
    comments = f"<section id=comments>{f'<p>{LINE}</p>' * 40}</section>"
    notice = f"<div class='cookie-notice'><p>{LINE}</p></div><div hidden><p>{LINE}</p></div><form>{LINE}</form>"
    assert extraction.main_text(f"<body>{notice}<{home}>{ARTICLE}</{home}>{comments}</body>") == TEXT


@pytest.mark.parametrize("page", [f"<main><div>{ARTICLE}</div>{LINKS}</main>", f"<main>{LINKS}<article>{ARTICLE}</article></main>", f"<div><div>{ARTICLE}</div>{LINKS}</div>"])
def test_density_tells_links_from_the_article(page, monkeypatch):
    assert extraction.main_text(page) == TEXT
    monkeypatch.setattr(extraction, "_density", lambda node, share: 1.0)
    assert extraction.main_text(page) != TEXT


@pytest.mark.parametrize(
    "page",
    [
        '<a "' * 250_000,
        "<a \"'" * 200_000 + ">",
        "<div>" * 60_000 + "</p></span></section>" * 30_000,
        '<b ">' * 200_000,
        "<!--" * 250_000,
        "<header>" * 100_000,
        f"<div class='{'ad ' * 300_000}'>x</div>",
    ],
)
def test_broken_pages_of_a_megabyte_take_seconds(page):
    start = time.monotonic()
    extraction.main_text(page)
    assert time.monotonic() - start < 10


def test_text_after_unclosed_markup():
    pages = {"<p>a</p><!-- b <i>c</i>": "a", "<p>a</p><script>b": "a", "<p>a</p> b": "a b", "<p>a</p> b <!-- c": "a b", "<p title='x>a</p><p>b</p>": "a b", "a < b": "a < b"}
    assert {page: extraction.main_text(page) for page in pages} == pages
