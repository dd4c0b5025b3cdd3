import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searoom.llm.html_extraction import extract_main_text
from searoom.llm.html_outline import Outline
from searoom.sources.tables import create_local_df
from tests.building import collect_sorted_rows
from tests.llm.building import with_conflicting_columns

# All pages in this module are synthetic.
HTML_FRAGMENTS = "<div> </div> <p> </p> <li> <a> </a> <td> <h1> <![ <!-- & < x".split()
FILLER = "Words that are not part of the article. " * 10
PAGE = f"""<!DOCTYPE html><html><head><title>Tab</title><style>p {{ margin: 0 }}</style>
<script>var t = "</p><p>code";</script></head><body class="has-sidebar">
<header><h1>Site</h1><p>{FILLER}</p></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div id="cookieNotice"><p>{FILLER}</p></div>
<main><article><header><h1>Fish &amp; chips</h1><p>By someone</p></header>
<p><b>First   line,<br>same\n block&#33;<p>Sec<i>ond</i> with a <a href="#">link</a>.</p>
<div class="ad-slot-3">{FILLER}</div><!-- note --><p hidden>Unseen</p>
<ul><li>One<li>Two&nbsp;&euro;</ul><ul><li><a href="/a">Next story</a></li></ul>
<form><p>Sign up</p><input name="mail"></form><div><blockquote>Last.</blockquote></div>
<section class="comments"><article><p>{FILLER}</p></article></section></article></main>
<aside>{FILLER}</aside><footer>&copy; {FILLER}"""


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            PAGE,
            "Fish & chips|First line, same block!|Second with a link.|One|Two €|Last.",
        ),
        ("Just <em>text</em>", "Just text"),
        (
            "<form><div class='with-sidebar'><h1>Title</h1><p>Body</div></form>",
            "Title|Body",
        ),
        ("<table><tr><td><a href=x>Menu</a><td><p>One<p>Two</table>", "One|Two"),
        ("<div><p>before</p></span></article><![broken]>after</div>", "before|after"),
        ("</div><p>One</p></div><p>Two</p>", "One|Two"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<nav>Only a menu</nav><div class=ad>and an advert</div>", ""),
    ],
    ids=range(8),
)
def test_extracts_main_text_from_single_page(html, blocks):
    assert Outline(html).text([]) == blocks.replace("|", "\n\n")


@settings(derandomize=True, database=None, deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_malformed_html(fragments):
    assert "\n\n\n" not in Outline("".join(fragments)).text([])


def test_host_consensus_overrides_per_page_extraction(spark):
    def build_page(page_id, article, css_class="story"):
        return f"<div class='x7'>{FILLER}</div><div class='{css_class} n{page_id}'><p>{article}</p></div>"

    long_article = "A long article. " * 60 + "End."
    pages = [
        (n, f"https://user@News.example:80/{n}", build_page(n, long_article))
        for n in range(4)
    ]
    pages += [
        (n, f"//news.example/blog/{n}", build_page(n, long_article, "diary"))
        for n in (4, 5)
    ]
    short_pages = [
        (6, "news.example/6?a=b", build_page(6, "Brief.")),
        (7, "http://news.example", build_page(7, "Too.", "diary")),
    ]
    standalone_pages = [
        (8, "https://other.example/", build_page(8, "Brief.")),
        (9, None, build_page(9, long_article)),
    ]
    edge_cases = [(10, "", None), (10, "", None), (None, "::", "")]
    schema = "page_id long, url string, html string"
    pages_df = create_local_df(
        spark, pages + short_pages + standalone_pages + edge_cases, schema
    )
    result_df = extract_main_text(
        with_conflicting_columns(pages_df.coalesce(2).selectExpr("*", "1 AS text"))
    )
    expected = [
        "",
        *[long_article] * 6,
        "Brief.",
        "Too.",
        FILLER.strip(),
        long_article,
        "",
        "",
    ]
    assert [
        text
        for _, text in collect_sorted_rows(
            result_df.filter("host = 'mine'"), "page_id", "text"
        )
    ] == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []
