"""Tests for main text extraction from synthetic HTML pages."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import samples
from tests.support import collect_sorted
from trackloom.llm.main_text import (
    extract_main_text,
    extract_main_blocks,
    gaussian_smooth,
    two_means_threshold,
)

FIRST, SECOND, OTHER = (
    " ".join(samples.generate_text(seed, 80).split()) for seed in range(3)
)
ARTICLE = ["A title", FIRST, "Short.", SECOND, "End."]
BODY = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
TITLED = f"<h1>A title</h1>{BODY}"
LINKS = "<ul>" + '<li><a href="/x">Some section</a></li>' * 6 + "</ul>"
HEAD = (
    '<head><title>Site</title><style>p{}</style><script>var t="</p>";</script></head>'
)

LAYOUTS = {
    "semantic": f"{HEAD}<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{TITLED}</article>"
    f"<aside>{OTHER}</aside><footer>{OTHER}</footer>",
    "classes": f'<div id="cookieNotice">{OTHER}</div><div class="post has-sidebar">{TITLED}</div>'
    f'<div class="comment-list"><p>{OTHER * 5}</p></div>',
    "no hints": f"<div>{LINKS}</div><div>We use cookies.</div><div>{TITLED}</div>"
    f"<div>{LINKS}<p>{OTHER[:90]}</p></div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLED}<tr><td>Imprint</table>",
    "advert inside": f'<main><h1>A title</h1><p>{FIRST}</p><div class="ad">{OTHER}</div><p>Short.'
    f"<form><label>Mail</label><input></form><p>{SECOND}<p hidden>x<p>End.</main>",
    "comments as articles": f"<main><article><header><h1>A title</h1></header>{BODY}"
    f'<section id="comments"><article>{OTHER * 5}</article></section></article></main>',
    "wrapped in a form": f'<body class="sidebar"><form><nav>{LINKS}</nav>'
    f"<div>{TITLED}</div></form>",
    "sections": f"<div>{LINKS}</div><div><h1>A title</h1><section><p>{FIRST}<p>Short.</section>"
    f"<section><p>{SECOND}</section><section>End.</section></div><div>Imprint</div>",
    "title outside": f"<div>{LINKS}</div><div><h1>A title</h1><div>{BODY}</div></div><p>Imprint",
    "paragraphs as divs": f"<div>{LINKS}</div>"
    f"<div><div>{'</div><div>'.join(ARTICLE)}</div></div><div>Imprint</div>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br><br>'.join(ARTICLE)}</div><div>Imprint</div>",
    "cut short": f"<nav>{LINKS}</nav><article><h1>A title</h1><p><b>{FIRST}<br>"
    f"<p>Short.<p>{SECOND}<p>End.",
    "unmarked teaser": f"<div><h1>A title</h1><p>{FIRST}<p>Short.</p>"
    f'<div>Half price! <a href="/">Buy now</a></div><p>{SECOND}<p>End.</div>',
    "longer text beside it": f"<main><div>{TITLED}</div><div>{f'<p>{OTHER}' * 4}</div></main>",
    "teaser as article": f"<div>{TITLED}</div><article><p>{OTHER[:150]}</p></article>",
    "loose in the page": f"<body><div>We use cookies.</div>{TITLED}<div>Imprint</div></body>",
    "unmarked comments": f'<div class="a1">{TITLED}</div><div class="b2"><h3>3 responses</h3>'
    + f'<div class="c3"><a href="/u">Ada</a><p>{OTHER}</p><a href="/r">Answer</a></div>'
    * 3
    + "</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_blocks(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize("paragraphs", [1, 30])
@pytest.mark.parametrize(
    "wrapper", ["{}", "<main>{}</main>", '<div class="post">{}</div>']
)
@pytest.mark.parametrize(
    "split",
    [
        '<div class="intro">{title}{intro}</div><div class="body">{rest}</div>',
        '{title}<div class="intro">{intro}</div><div class="body">{rest}</div>',
        '<div class="intro">{title}{intro}</div><div><div class="body">{rest}</div></div>',
        '{title}{intro}<div class="body">{rest}</div>',
        "<article>{title}{intro}</article><aside>{intro}</aside><article>{rest}</article>",
    ],
)
def test_extracts_full_article_split_across_containers(split, wrapper, paragraphs):
    body_html = f"<p>{SECOND}</p>" * paragraphs + "<p>End.</p>"
    article_html = split.format(
        title="<h1>A title</h1>", intro=f"<p>{FIRST}</p>", rest=body_html
    )
    wrapped_html = wrapper.format(article_html)
    page = f"<body><div>{LINKS}</div>{wrapped_html}<div>Imprint</div><footer>{OTHER}</footer></body>"
    assert extract_main_blocks(page) == [
        "A title",
        FIRST,
        *[SECOND] * paragraphs,
        "End.",
    ]


def test_excludes_text_outside_split_article_container():
    article_html = f'<div class="intro"><h1>A title</h1>{FIRST}</div><div class="body">{BODY}</div>'
    page = f'<div>{article_html}</div><div class="legal"><p>{OTHER}<p>Imprint</div>'
    assert extract_main_blocks(page) == ["A title", FIRST, *ARTICLE[1:]]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p> a&amp;b &#233;\n\t&lt;i&gt; un<b>bro</b>ken <!-- no --></p>",
            ["a&b é <i> unbroken"],
        ),
        ('<p>Read <a href="/">this</a> and more.</p>', ["Read this and more."]),
        ("<p>before<script>x</script>after</p>", ["beforeafter"]),
        (f'<div class="ad">{OTHER}</div><article><p>Hi.</p></article>', ["Hi."]),
        (f"<nav>{LINKS}</nav><article></article><footer>{OTHER}</footer>", []),
        ("<![oops]>plain text", ["plain text"]),
        ("<article>one</article><article>two</article>", ["one", "two"]),
        ("<div>" * 5_000 + "deep", ["deep"]),
        (
            '<h2 id="related-work">a</h2><p class="c1ad9e xAdQ">b<p class="ad2">c',
            ["a", "b"],
        ),
        (f"<form><nav>{LINKS}</nav><div>{BODY}</div></form>", ARTICLE[1:]),
    ],
    ids=range(10),
)
def test_decodes_entities_and_strips_markup_and_boilerplate(html, expected):
    assert extract_main_blocks(html) == expected


@given(
    st.lists(
        st.sampled_from(
            [*'<>/&;#![-]" x', "<p>", "</p>", "<div", "</div>", "<li>", "<svg>"]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        block and block == block.strip()
        for block in extract_main_blocks("".join(fragments))
    )


def test_gaussian_smooth_attenuates_dips_and_preserves_constant_input():
    assert gaussian_smooth(np.full(4, 2.0), 1.0) == pytest.approx([2] * 4)
    assert gaussian_smooth(np.array([6, 6, 6, 0, 6, 6, 6.0]), 1.0)[3] == pytest.approx(
        3.606, abs=0.001
    )


@given(st.lists(st.integers(0, 50), min_size=2, max_size=12, unique=True))
def test_two_means_threshold_minimizes_squared_error(numbers):
    values = np.array(numbers, float)

    def compute_squared_error(threshold):
        low_cluster = values[values < threshold]
        high_cluster = values[values >= threshold]
        return (low_cluster**2).sum() + len(high_cluster) * high_cluster.var()

    assert compute_squared_error(two_means_threshold(values)) == pytest.approx(
        min(map(compute_squared_error, values))
    )


def test_extracts_main_text_for_each_row(spark):
    long_html = f"<article>{f'<p>{FIRST}</p>' * 3_000}</article>"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", long_html),
        *[(None, None, LAYOUTS["semantic"])] * 2,
    ]
    pages_df = samples.with_conflicting_columns(
        spark.createDataFrame(samples.make_arrow_table("pages", rows))
    )
    expected = [
        (1, []),
        (2, []),
        (3, [FIRST] * 3_000),
        (None, ARTICLE),
        (None, ARTICLE),
    ]
    assert collect_sorted(extract_main_text(pages_df), "page_id", "blocks") == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []
