"""Tests for main-text extraction. Pages and hosts are synthetic; some HTML is invalid by design."""

import pytest

from marketframe.llm import html_extraction, jobs
from marketframe.llm.html_extraction import (
    ScoredPage,
    extract_main_text,
    find_content_paths,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_clean_text

PAGE_SCHEMA = "page_id bigint, url string, html string"
FIRST = make_clean_text(1, 60)
SECOND = make_clean_text(2, 50)
OTHER = make_clean_text(3, 20)
BODY = f"<h1>Headline</h1><p>{FIRST}<p>{SECOND}"
LINKS = (
    "<a href=/a>Home</a> | <a href=/b>World news</a> | <a href='/c?x=1>2'>Contact</a>"
)

LAYOUTS = {
    "semantic": (
        f"<!DOCTYPE html><html><head><title>{OTHER}</title><style>p{{}}</style></head><body>"
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article></main>"
        f"<aside>{OTHER}</aside><footer>{OTHER}</footer></body></html>"
    ),
    "classes": (
        f"<div class='page has-sidebar'><div id=menu>{LINKS}</div><div class=cookie-bar>{OTHER}"
        f"</div><div class='post-17 tag-social'>{BODY}</div><div class=sidebar>{OTHER}</div>"
        f"<div id=comments><div class=text>{OTHER * 30}</div></div></div>"
    ),
    "nameless": f"<div>{LINKS}</div><div>{BODY}</div><div>{OTHER}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>{OTHER}</table>",
    "furniture inside": (
        f"<article><header><h1>Headline</h1><p>By someone</header><section><p>{FIRST}"
        f"<span class=ad>Buy</span></section><div class=advert>{OTHER}</div><ul><li>{LINKS}</ul>"
        f"<script>if (a<b) write('</p>')</script><!-- <p>old --><div hidden>{OTHER}</div>"
        f"<section><p>{SECOND}</section><form><label>Name</label></form><footer>Tags</footer>"
        f"<section class=comments><article>{OTHER * 30}</article></section></article>"
    ),
    "wrapped in a form": f"<form><div class=nav>{LINKS}</div><div class=story>{BODY}</div></form>",
    "wrapper named after its sidebar": (
        f"<div class=content-sidebar-wrap><div class=a>{BODY}</div><aside>{OTHER}</aside></div>"
    ),
    "headline beside the body": (
        f"<div class=a><h1>Headline</h1><div class=b><p>{FIRST}<p>{SECOND}</div></div>"
        f"<div class=c>{OTHER}</div>"
    ),
    "cut short": f"<NAV>{LINKS}</NAV><ARTICLE>{BODY}<a href='",
    "deep": "<div>" * 5000 + BODY + "</span>" * 5000,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert ScoredPage(LAYOUTS[layout]).text() == f"Headline\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;lt; &#233;&#x1F600; 1 < 2 </p>",
            "a bc &lt; é😀 1 < 2",
        ),
        ("<p><b>one<br>two<p>two<ul><li>x<li>y</ul>end", "one\ntwo\ntwo\nx\ny\nend"),
        ("<article><p><a href=x>Only a link</a></p></article>", "Only a link"),
        ("no markup", "no markup"),
        pytest.param(
            f"&#{'9' * 5000}; &#{'0' * 5000}65;", "\ufffd A", id="overlong numbers"
        ),
        ("<nav>Home</nav><article></article><footer>Legal</footer>", ""),
        ("<script>never closed <p>text", ""),
    ],
)
def test_decodes_entities_collapses_whitespace_and_joins_blocks(html, text):
    assert ScoredPage(html).text() == text


def test_host_content_paths_override_per_page_scores(frame, scattered, monkeypatch):
    monkeypatch.setattr(html_extraction, "PAGES_PER_TASK", 4)

    def make_page(page_id: int, article: str, comments: str) -> tuple:
        html = (
            f"<div class=x{page_id}>{article}</div><div class=y>{comments}</div>"
            f"<div class=z>{make_clean_text(0, 150)}</div>"
        )
        return page_id, f"https://user@NEWS.example:8080/{page_id}", html

    # The longest block is shared boilerplate on most pages, and comments on one duplicated page.
    articles = [make_clean_text(n, 600 if n > 15 else 20) for n in range(1, 21)]
    rows = [
        make_page(n, text, make_clean_text(-n, 5)) for n, text in enumerate(articles)
    ]
    rows += [make_page(20, "Short.", make_clean_text(99, 900))] * 9
    rows += [(21, "http://news.example/other-template", f"<main>{FIRST}</main>")]
    pages = frame(PAGE_SCHEMA, rows)
    assert ScoredPage(rows[0][2]).text() != articles[0]
    [(host, count, paths)] = collect_sorted_rows(
        find_content_paths(pages, winning_share=0.2)
    )
    assert (host, count, paths) == ("news.example", 30, ["/div.x"])
    expected = [*enumerate(articles), *[(20, "Short.")] * 9, (21, FIRST)]
    assert collect_sorted_rows(extract_main_text(pages), "page_id", "text") == expected


def test_job_returns_every_input_row(spark, corpus_dir):
    long_text = make_clean_text(4, 200_000)
    rows = [
        (None, "http://a.example/", None),
        (1, None, "<div class=a>one 😀</div>"),
        (2, "not a url", "<div class=a>x</div><div class=b>another text</div>"),
        (3, "http://a.example/", ""),
        (4, "http://b.example/", f"<p>{long_text}"),
    ]
    texts = ["", "one 😀", "another text", "", long_text]
    expected = [
        (*row[:2], text, len(text)) for row, text in zip(rows, texts, strict=True)
    ]
    assert (
        collect_sorted_rows(jobs.page_texts(spark, corpus_dir(pages=rows))) == expected
    )


def test_handles_empty_input_and_overwrites_existing_text_column(frame):
    result = extract_main_text(frame(f"text int, host int, {PAGE_SCHEMA}", []))
    assert result.isEmpty() and result.dtypes[:2] == [
        ("text", "string"),
        ("host", "int"),
    ]
