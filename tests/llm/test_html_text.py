"""Tests for main-text extraction on generated pages and handwritten HTML layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewrank.llm import html_blocks, jobs
from reviewrank.llm.html_text import extract_main_text, extract_page_text
from tests.llm.texts import with_conflicting_columns
from tests.support import as_rows, assert_same_rows, make_df, read_rows, sample_data_dir

SENTENCES = "The river rose overnight, and by noon the bridge was shut. Nobody was hurt, it seems."
STORY = f"<p>{SENTENCES} {SENTENCES}</p><p>Yes</p><p>{SENTENCES}</p>"
STORY_TEXT = f"{SENTENCES} {SENTENCES} Yes {SENTENCES}"
LINKS = (
    "<ul><li><a href=/a>First other story</a><li><a href=/b>Second other story</a></ul>"
)

LAYOUTS = {
    "no telling names": (
        f"<div class=a>{LINKS}</div><div class=b><h1>Flood</h1><div class=c>{STORY}</div></div>"
        "<div class=d><p>Buy two, pay one.</div><div class=e>Made by us</div>",
        f"Flood {STORY_TEXT}",
    ),
    "layout table": (
        f"<table><tr><td>{LINKS}<td class=x>{STORY}<tr><td>Imprint</table>",
        STORY_TEXT,
    ),
    "comments longer than the article": (
        f"<main><article>{STORY}</article><section id=userComments><article>{STORY * 5}</article>",
        STORY_TEXT,
    ),
    "unnamed comments of more text": (
        f"<section class=a><h1>Flood</h1>{STORY}</section><section class=b>{STORY * 3}</section>",
        f"Flood {STORY_TEXT}",
    ),
    "comments as nested articles": (
        f"<article>{STORY}<article><p>Well said!",
        STORY_TEXT,
    ),
    "furniture inside and around": (
        f"<body class='has-sidebar'><header><h1>Site</h1></header><div class=cookie-bar>{SENTENCES}"
        f"</div><article><header><h1>Flood</h1></header><div class=ad>{SENTENCES}</div>{STORY}"
        f"<form>Mail: <input></form><p hidden>{SENTENCES}</p>{LINKS}</article><aside>{STORY}",
        f"Flood {STORY_TEXT}",
    ),
    "page in one form": (
        f"<form><div>Search</div><div id=x>{STORY}</div></form>",
        STORY_TEXT,
    ),
    "wrapper named like furniture": (
        f"<div class='layout sidebar-left'><div class=sidebar>{SENTENCES}</div><div>{STORY}</div>",
        STORY_TEXT,
    ),
    "short blocks in the article": (
        f"<div class=post>{STORY}<h2>Next</h2><ul><li>one<li>two</ul><table><tr><td>3<td>4</table>",
        f"{STORY_TEXT} Next one two 3 4",
    ),
    "paragraphs as divisions, beside numbered ones": (
        f"<div class=c1><div>{SENTENCES * 3}</div><h2>Next</h2><div>{SENTENCES}</div></div>"
        f"<div class=c2>{'<div>Thanks, I agree!</div>' * 20}</div>",
        f"{SENTENCES * 3} Next {SENTENCES}",
    ),
    "paragraphs straight in the body": (
        f"<body><div>Sale today!</div>{STORY}",
        STORY_TEXT,
    ),
    "inline markup and references": (
        "<p>A <b>bo</b>ld &amp;amp; <a href='>'>linked</a>\n caf&eacute;&#33;<br>x &lt; y"
        "<script>'</p>'</script><svg><g><text>icon</text></g></svg><!-- <p>no -->.",
        "A bold &amp; linked café! x < y.",
    ),
    "names and references that mislead": (
        f"<a name=top>{STORY}<h2 id=related-work>More</h2><pre><i class=comment># &#{'9' * 5000};",
        f"{STORY_TEXT} More # \N{REPLACEMENT CHARACTER}",
    ),
    "the site's name as a headline": (
        f"<div id=top><h1><a href=/>Site</a></h1></div><article><h1>Flood</h1>{STORY}</article>",
        f"Flood {STORY_TEXT}",
    ),
    "headers of the site and of the story": (
        "<div class=site-header><h1>Site</h1></div>"
        f"<div class=post><header><h2>Flood</h2></header>{STORY}</div>",
        f"Flood {STORY_TEXT}",
    ),
    "teasers marked as articles": (
        f"<div class=a><h1>Flood</h1>{STORY}</div>"
        + f"<article><h3><a href=/x>Other</a></h3><p>{SENTENCES}</article>" * 3,
        f"Flood {STORY_TEXT}",
    ),
    "an article that is open for comments": (
        f"<article class='post comments-open'>{STORY}</article><div><p>{SENTENCES}</div>",
        STORY_TEXT,
    ),
    "a short article above long comments": (
        f"<div><h1>Flood</h1><p>It rose.</div><div class=comments-container>{STORY}</div>",
        "Flood It rose.",
    ),
    "sections under one headline": (
        f"<div><h1>Flood</h1><section id=a>{STORY}</section><section id=b><h2>End</h2><p>Dry.",
        f"Flood {STORY_TEXT} End Dry.",
    ),
    "an unnamed advert between two halves": (
        f"<div class=t>{STORY}</div><div class=x>Buy two, pay one.</div><div class=t>{STORY}</div>",
        f"{STORY_TEXT} {STORY_TEXT}",
    ),
    "furniture by role": (
        f"<article>{STORY}<div role=search>Find</div><div role=dialog>{SENTENCES}</div>",
        STORY_TEXT,
    ),
    "an article with a topic named like furniture": (
        f"<article class='news topic-social-media'>{STORY}</article>",
        STORY_TEXT,
    ),
    "an article in wrappers named like furniture": (
        f"<div class='site sidebar-right'><div id=right-sidebar><article>{STORY}",
        STORY_TEXT,
    ),
    "inline names": (
        f"{STORY}<p>It closed at <span class=share-price>9</span> today.",
        f"{STORY_TEXT} It closed at 9 today.",
    ),
    "sections that mention furniture": (
        f"<article>{STORY}<section id=related-work><h2>Work</h2><p>{SENTENCES}</section>"
        f"<section id=social-impact><p>{SENTENCES}</section><section id=share-this>Share",
        f"{STORY_TEXT} Work {SENTENCES} {SENTENCES}",
    ),
    "linked headings": (
        f"<article><h2><a href=#m>Why</a></h2>{STORY}<h2><a href=#n>How</a></h2>{STORY}",
        f"Why {STORY_TEXT} How {STORY_TEXT}",
    ),
    "a lead in a division of its own": (
        f"<div><h1>Flood</h1><div class=a><p>{SENTENCES}</div><div class=b>{STORY * 3}</div></div>",
        " ".join(["Flood", SENTENCES, *[STORY_TEXT] * 3]),
    ),
    "paragraphs as divisions with ids": (
        f"<div><div id=p1>{SENTENCES}</div><div id=p2>Yes</div><div id=p3>{SENTENCES}</div></div>",
        f"{SENTENCES} Yes {SENTENCES}",
    ),
    "unlisted adverts and comments in the article": (
        f"<article>{STORY}<div class=adsbygoogle><p>Buy two, pay one.</div>{STORY}"
        f"<ol class=commentlist><li>{SENTENCES}</ol><div class=kommentare><p>{SENTENCES}</div>",
        f"{STORY_TEXT} {STORY_TEXT}",
    ),
    "the site's header in main, and small print": (
        f"<main><header><h1>Site</h1><p>All the news.</header><h1>Flood</h1>{STORY}"
        "<p class=copyright>Copyright 2024 Example Ltd. All rights reserved.",
        f"Flood {STORY_TEXT}",
    ),
    "tied paths": (
        f"<div class=a>{STORY}</div><div class=b>{STORY}",
        f"{STORY_TEXT} {STORY_TEXT}",
    ),
    "an advert beside an empty article": (
        f"<div class=ad>{SENTENCES}</div><article><p>",
        "",
    ),
    "stray end tags": ("<article><p>a</br>b<div>c</div>d</p>e", "a b c d e"),
    "furniture only": (
        f"<title>T</title><nav>{LINKS}</nav><footer>{SENTENCES}</footer>",
        "",
    ),
    "deep and long": ("<div>" * 20_000 + STORY * 2000, " ".join([STORY_TEXT] * 2000)),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page, expected = LAYOUTS[layout]
    assert extract_page_text(page) == expected


LAYOUTS_REQUIRING_NAME_HINTS = {
    "comments longer than the article",
    "furniture inside and around",
    "headers of the site and of the story",
    "a short article above long comments",
    "sections that mention furniture",
    "an advert beside an empty article",
}


@pytest.mark.parametrize(
    "layout", [name for name in LAYOUTS if name not in LAYOUTS_REQUIRING_NAME_HINTS]
)
def test_ratio_heuristics_extract_article_without_keyword_lists(layout, monkeypatch):
    for attr_name in ("_FURNITURE_WORDS", "_CERTAIN_WORDS", "_STORY_WORDS"):
        monkeypatch.setattr(html_blocks, attr_name, frozenset())
    page, expected = LAYOUTS[layout]
    assert extract_page_text(page) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <![ <!-- <? & &#x p a li form class= ' x . /".split(" ")
        )
    )
)
def test_malformed_html_never_raises(fragments):
    assert "  " not in extract_page_text("".join(fragments))


def test_extracts_exact_article_text_from_generated_pages(spark):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    data_dir = sample_data_dir("sf0.1")
    rows = [
        (page_id, url, extract_article(page))
        for page_id, url, page in read_rows(data_dir, "pages")
    ]
    assert_same_rows(
        jobs.page_texts(spark, data_dir), [(*row, len(row[2])) for row in rows]
    )


def test_returns_non_null_text_for_every_edge_case_row(spark):
    rows = [(1, "u", None), (2, None, ""), (None, "u", "😀"), (None, "u", "😀")]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    )
    expected = [
        (page_id, url, page or "", len(page or "")) for page_id, url, page in rows
    ]
    assert_same_rows(extract_main_text(pages_df), expected)
    assert as_rows(extract_main_text(pages_df.limit(0))) == []
