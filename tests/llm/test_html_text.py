import html
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from salestally.llm import html_text, queries
from salestally.llm.html_blocks import Block, parse_page
from salestally.llm.html_text import (
    composite_density,
    extract_main_text,
    extract_page_text,
    measure_densities,
)
from tests.llm.support import collect_by_id, make_words
from tests.support import collect_multiset

FIRST, SECOND, THIRD = (
    make_words(prefix, 40) for prefix in ("first", "second", "third")
)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
STORY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
STORY_TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}"
COMMENTS = f"<article><p>{THIRD}</p><p>{THIRD}</p><p>{THIRD}</p></article>" * 3
REPLIES = (
    f'<div><a href="/user">Reader</a> wrote<p>{THIRD}</p><a href="#reply">Reply</a></div>'
    * 4
)
ADVERT = '<div>Lose weight fast with this one trick <a href="//ads.example">Shop now</a></div>'
POST = STORY.replace("h1", "h3")

LAYOUTS = {
    "bare": STORY,
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{STORY}</article></main>"
    f"<aside><p>{THIRD}</p></aside><footer>{THIRD}</footer>",
    "named boxes": f'<div id="cookieNotice">{THIRD}</div><div class="page has-sidebar"><div>{STORY}</div>'
    f'<div class="sidebar"><p>{THIRD}</p></div></div>',
    "nameless boxes": f"<div><ul>{LINKS}</ul></div><div>We use cookies on this site.</div><div><div>{STORY}</div>"
    f'<div><h3>More</h3><ul>{LINKS}</ul></div></div><div><p>(c) Site <a href="/">Terms</a></p></div>',
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<tr><td><a href=/>Home</a> (c) Site</table>",
    "longer comments": f'<article>{STORY}<section class="comments">{COMMENTS}</section></article>',
    "page in a form": f"<form><ul>{LINKS}</ul><div>{STORY}</div></form>",
    "misnamed wrapper": f'<div class="sidebar-layout"><div>{STORY}</div><aside>{THIRD}</aside></div>',
    "named parts": f'<div class="page-with-sidebar"><div class="post-header"><h1>Title</h1></div>'
    f'<div class="post-body"><p>{FIRST}<p>Short.<p>{SECOND}</div></div><div id="comments">{COMMENTS}</div>',
    "title apart": f"<ul>{LINKS}</ul><div><h1>Title</h1><div><p>{FIRST}<p>Short.<p>{SECOND}</div></div>",
    "sections": f"<article><header><h1>Title</h1></header><section><p>{FIRST}</p></section><section><h2>Short.</h2>"
    f"<p>{SECOND}</p></section><footer>Filed under news</footer></article>",
    "clutter inside": f'<article><h1>Title</h1><p>{FIRST}<script>x = "</p>"</script></p><div class="ad-slot">Buy</div>'
    f"<form><label>Mail</label></form><p>Short.<span hidden>no</span></p><ul>{LINKS}</ul><p>{SECOND}</p></article>",
    "announced comments": f"<ul>{LINKS}</ul><div><div>{STORY}</div><div><h3>4 Comments</h3>{REPLIES}</div></div>",
    "comments in the article": f"<article>{STORY}<h2>Comments</h2>{REPLIES}<h3>Older</h3>{REPLIES}</article>",
    "teasers in the middle": f"<article><h1>Title</h1><p>{FIRST}</p><h2>Related posts</h2>"
    f'<ul><li><a href="/other">Other</a> {THIRD}</ul><h2>Short.</h2><p>{SECOND}</p></article>',
    "labelled boxes": f'<article>{STORY}<section aria-label="Reader comments">{REPLIES}</section>'
    f'<div aria-label="Advertisement">Buy</div><ins class="adsbygoogle">Buy</ins></article>',
    "labelled by its title": f'<nav>{LINKS}</nav><article><h1>Title</h1><div aria-label="Why we share our food">'
    f"<p>{FIRST}<p>Short.<p>{SECOND}</div></article>",
    "open for comments": f'<article><h1>Title</h1><div class="comments-open"><p>{FIRST}<p>Short.<p>{SECOND}</div>',
    "unclosed hidden paragraph": f"<article><h1>Title</h1><p>{FIRST}<p hidden>no<p>Short.<p>{SECOND}</article>",
    "unclosed hidden item": f"<article><h1>Title</h1><p>{FIRST}<ul><li hidden>no<li>Short.</ul><p>{SECOND}</article>",
    "hidden rule": f"<article><h1>Title</h1><p>{FIRST}<p>Sh<span hidden><hr></span>ort.<p>{SECOND}</article>",
    "hidden article": f"<div hidden><main><h1>Other</h1>{COMMENTS}</main></div><div>{STORY}</div>",
    "sections on topics": f'<article><h1>Title</h1><section id="related-work"><p>{FIRST}</section>'
    f'<div id="social-impact"><p>Short.</div><section id="market-share"><p>{SECOND}</section></article>',
    "sections in a box": f"<ul>{LINKS}</ul><div><h1>Title</h1><div><p>{FIRST}</div><div><p>Short.</div>"
    f'<div class="market-share"><p>{SECOND}</div></div><div class="acme-consent-sdk"><p>{THIRD}<p>{THIRD}</div>',
    "post in a widget": f'<h1>Site</h1><nav>{LINKS}</nav><main><div class="widget Blog">{POST}</div></main>',
    "post in a layout": f'<nav>{LINKS}</nav><div class="sidebar-layout"><div>{POST}</div><aside>More</aside></div>',
    "post in a form": f"<form><ul>{LINKS}</ul><div>{POST}</div></form><footer>Site</footer>",
    "post beside a longer sidebar": f'<div>{POST}</div><div class="sidebar"><h3>About</h3>{COMMENTS}</div>',
    "nameless advert inside": f"<article><h1>Title</h1><p>{FIRST}</p>{ADVERT}<p>Short.<p>{SECOND}</article>",
    "labelled advert inside": f"<article>{STORY}<div><p>Advertisement<p>{THIRD}</div></article>",
    "nameless comments inside": f"<article>{STORY}{REPLIES}<div><b>Ann</b> says:<p>{THIRD}</div></article>",
    "comment as an inner article": f"<article>{STORY}<article><p>{THIRD}</p></article></article>",
    "line breaks": f"<ul>{LINKS}</ul><div>Title<br><br>{FIRST}<br> <br>Short.<hr>{SECOND}</div><div>(c) Site</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>Site</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(page) == STORY_TEXT


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    result = collect_by_id(queries.page_texts(spark, sample_dir))
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<b>|<br>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(" ".join(block) for block in blocks if block)
        assert result.pop(page["page_id"]) == (page["url"], text, len(text))
    assert not result


def test_density_finds_sample_articles_without_article_tag(sample_dir):
    for page in pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist():
        assert extract_page_text(page.replace("article>", "div>")) == extract_page_text(
            page
        )


def test_density_threshold_applies_inside_article(monkeypatch):
    monkeypatch.setattr(
        html_text,
        "measure_densities",
        lambda blocks: measure_densities(blocks)._replace(threshold=0),
    )
    assert "Shop now" in extract_page_text(LAYOUTS["nameless advert inside"])


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            '<p>It rose to <span class="share-price">42 dollars</span> today',
            "It rose to 42 dollars today",
        ),
        (
            '<p><i class="comment">Well</i>, yes<span class="ad">Buy</span>.',
            "Well, yes.",
        ),
        (
            '<h2>Sources</h2><ul><li><a href="//a">One</a><li><a href="//b">Two</a></ul>',
            "Sources\nOne\nTwo",
        ),
        (
            '<section><h2>Sources</h2><ol><li><a href="//a">One</a></ol></section>',
            "Sources\nOne",
        ),
        (
            '<section id="cookies"><h2>Cookies</h2><p>Bake them.</section>',
            "Cookies\nBake them.",
        ),
        (
            '<div>See <a href="/x">this</a> for more.</div><p><a href="/y">Report</a>',
            "See this for more.\nReport",
        ),
        ("<div><p>Ann wrote:<blockquote>No.</blockquote></div>", "Ann wrote:\nNo."),
    ],
)
def test_preserves_content_resembling_boilerplate(markup, text):
    assert (
        extract_page_text(f"<nav>{LINKS}</nav><article>{STORY}{markup}</article>")
        == f"{STORY_TEXT}\n{text}"
    )


def test_density_tie_selects_first_article():
    first, second = (
        f"<article><p>{char * 90}<p>{char * 90}</article>" for char in "ab"
    )
    assert set(extract_page_text(first + second)) == {"a", "\n"} and set(
        extract_page_text(second + first)
    ) == {"b", "\n"}


# A paragraph is a tuple of (plain, link) character counts; a container is a list of child nodes.
TREES = st.recursive(
    st.tuples(st.integers(1, 300), st.integers(0, 40)),
    lambda children: st.lists(children, max_size=4),
)


@given(st.lists(TREES, min_size=1, max_size=4))
def test_best_subtree_and_threshold_match_brute_force(body):
    def render_html(node):
        if isinstance(node, list):
            return f"<div>{''.join(map(render_html, node))}</div>"
        return (
            f"<p>{'x' * node[0]}"
            + f"<a href=/>{'y' * node[1]}</a>" * (node[1] > 0)
            + "</p>"
        )

    def compute_density(node):
        node_html = render_html(node)
        body_html = render_html(body)
        plain_chars = node_html.count("x")
        link_chars = node_html.count("y")
        links = node_html.count("<a")
        chars = plain_chars + link_chars
        tags = max(node_html.count("</") - 1, 1)
        if not plain_chars:
            return 0
        noise = (
            chars / plain_chars * link_chars
            + max(body_html.count("y"), 1)
            / (body_html.count("x") + body_html.count("y"))
            * chars
        )
        return (
            chars
            / tags
            * math.log(
                chars / max(link_chars, 1) * tags / max(links, 1) + 1,
                math.log(noise + math.e),
            )
        )

    def score_subtrees(node, min_ancestor_density):
        children = node if isinstance(node, list) else []
        min_density = min(min_ancestor_density, compute_density(node))
        yield sum(map(compute_density, children or [node])), min_density
        for child in children:
            yield from score_subtrees(child, min_density)

    candidates = list(score_subtrees(body, math.inf))
    thresholds = [
        min_density
        for density_sum, min_density in candidates
        if density_sum == pytest.approx(max(candidates)[0])
    ]
    densities = measure_densities(parse_page("".join(map(render_html, body))).blocks)
    assert pytest.approx(densities.threshold) in thresholds
    assert sum(
        map(densities.of.get, densities.path[0].children or densities.path[:1])
    ) == pytest.approx(max(candidates)[0])


def test_preserves_article_section_titled_comments():
    page = f"<article>{STORY}<h2>Comments</h2><p>They start with a hash.</p><div><pre># note</pre></div></article>"
    assert (
        extract_page_text(page)
        == f"{STORY_TEXT}\nComments\nThey start with a hash.\n# note"
    )


def test_normalises_text_within_blocks():
    page = "<article><p> a&amp;b\n\t&#233;<b>x</b> <a href=/>y</a><br>z<!-- no --><ul><li>one<li>two</ul>tail</article>"
    assert extract_page_text(page) == "a&b éx y z\none\ntwo\ntail"


def test_composite_density_matches_formula():
    body = Block("body", chars=1000, link_chars=100)
    block = Block("div", chars=200, link_chars=40, links=2, tags=4)
    base = math.log(200 / 160 * 40 + 100 / 1000 * 200 + math.e)
    assert composite_density(block, body) == pytest.approx(
        200 / 4 * math.log(200 / 40 * 4 / 2 + 1, base)
    )


TAGS = "p div li td tr h1 h2 a article main nav form script svg b br".split()
MARKUP = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    "<a href=x>",
    "<p hidden>",
    "<![",
    "<!",
    "&#",
]


@given(
    st.lists(
        st.sampled_from([*MARKUP, "word", " ", "<", ">", "9" * 5000]), max_size=30
    ).map("".join)
)
def test_normalises_whitespace_for_arbitrary_markup(page):
    text = extract_page_text(page)
    assert text == "\n".join(
        " ".join(line.split()) for line in text.splitlines() if line
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "plain"),
        (None, "plain"),
        (3, f"<nav>{LINKS}</nav><footer>Site</footer>"),
    ]
    rows += [
        (4, "<div>" * 20_000 + "deep"),
        (5, "<p>line" * 50_000),
        (6, "&#" + "9" * 5000 + ";"),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, html string").selectExpr(
        "*", "0 AS text"
    )
    expected = {
        (1, ""): 1,
        (2, ""): 1,
        (None, "plain"): 2,
        (3, ""): 1,
        (4, "deep"): 1,
        (6, "�"): 1,
    }
    assert collect_multiset(extract_main_text(pages).drop("html")) == expected | {
        (5, "\n".join(["line"] * 50_000)): 1
    }
    assert not collect_multiset(extract_main_text(pages.limit(0)))
