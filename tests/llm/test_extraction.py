"""Tests for main text extraction. The pages and URLs defined here are synthetic."""

import html
import re

import numpy as np
import pytest

from sluiceway.llm.extraction import (
    ROTATING_TEMPLATES,
    extract_main_text,
    build_suffix_array,
)
from sluiceway.llm.markup import FURNITURE, read_blocks
from sluiceway.llm.queries import page_texts
from sluiceway.llm.tables import CORPUS_SCHEMAS
from tests.llm.corpus import generate_text, read_sample_lookup, with_conflicting_columns
from tests.support.frames import make_df, sort_rows, collect_sorted

EXPECTED_BLOCKS = {
    "<p>a &amp;\n <b>b</b>c&#33;<p>d<br>e &lt;p&gt;": ["a & bc!", "d", "e <p>"],
    "<title>t</title><style>p{}</style><SCRIPT>'</p><p>x'</script>1 < 2": ["1 < 2"],
    '<!-- <p>x --><p title="a>b">kept</p></div><img src=x><!-- open': ["kept"],
    "<nav>m</nav><aside>s</aside><form>f</form><p>kept<footer>f</footer>": ["kept"],
    '<div class="top-ad">x</div><p id=cookieNotice>y<div class="load has-nav">kept': [
        "kept"
    ],
    '<ul><li class="ad">x<li>kept</ul><p hidden>y<p style="display: none">z': ["kept"],
    '<p><a href="/">Home</a> | <a href="/a">About</a><p>See <a>this</a> page': [
        "See this page"
    ],
    "<header>site</header>x<article><header><h1>T</h1></header><p>b</article>y": [
        "T",
        "b",
    ],
    '<main><p>b<section id="comments"><article>reader</article></section></main>': [
        "b"
    ],
    "<p>outside<article></article>": [],
    "<script>never closed": [],
    "<p>one <button>x</button>line": ["one line"],
    f"&#{'0' * 5000}65; &#{'9' * 5000};": ["A \ufffd"],
}


def make_pages_df(spark, rows):
    return make_df(spark, rows, CORPUS_SCHEMAS["pages"])


def make_non_semantic_page(site_seed, page_id, *blocks):
    """Build a page with no semantic tags to distinguish main content from boilerplate."""
    page_blocks = [
        generate_text(site_seed, 9),
        *blocks,
        f"{generate_text(site_seed + 1, 12)} page {page_id}",
    ]
    return "".join(f"<div>{block}</div>" for block in page_blocks)


@pytest.mark.parametrize("source", EXPECTED_BLOCKS, ids=range(len(EXPECTED_BLOCKS)))
def test_parses_content_blocks_from_html(source):
    content_blocks = [
        block for block, zone, _ in zip(*read_blocks(source)) if zone != FURNITURE
    ]
    assert content_blocks == EXPECTED_BLOCKS[source]


@pytest.mark.parametrize("depth", [1, 2, 5, 8])
def test_suffix_array_is_sorted_by_prefix(depth):
    tokens = np.random.default_rng(depth).integers(0, 3, 300)
    starts, intervals = build_suffix_array(tokens, depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in starts]
    assert prefixes == sorted(prefixes) and sorted(starts) == list(range(300))
    assert (
        len(set(prefixes)) == len(set(intervals)) == len(set(zip(prefixes, intervals)))
    )


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 4096], ids=["whole hosts", "cut hosts"]
)
def test_removes_blocks_repeated_within_host(spark, shard_bytes):
    rows, expected = [], []
    for page_id in range(100):
        blocks = [generate_text(100 + page_id), "Yes."]
        # Threshold boundary: one passage is on exactly half of the pages, another on one page fewer.
        blocks += [generate_text(7, 20)] * (page_id < 49)
        page_html = make_non_semantic_page(
            1, page_id, *blocks, *[generate_text(8, 20)] * (page_id % 2)
        )
        rows.append((page_id, f"https://user@Large.invalid:{page_id}/a", page_html))
        expected.append((page_id, "\n".join(blocks), 2 + page_id % 2))
    for page_id in (100, 101, 102):
        blocks = [generate_text(1, 9)] * (page_id == 100) + [
            generate_text(page_id + 100)
        ]
        rows.append(
            (
                page_id,
                "http://small.invalid",
                make_non_semantic_page(3, page_id, *blocks),
            )
        )
        expected.append((page_id, "\n".join(blocks), 2))
    extracted_df = extract_main_text(
        make_pages_df(spark, rows), shard_bytes=shard_bytes
    )
    assert (
        collect_sorted(extracted_df, "page_id", "text", "repeated_blocks") == expected
    )


@pytest.mark.parametrize(
    "shard_bytes", [8 << 20, 2 << 20, 1 << 16], ids=["whole", "two", "three"]
)
def test_removes_rotating_ads_only_at_page_edges(spark, shard_bytes):
    rows, expected = [], []
    for page_id in range(1000):
        # Each ad is on exactly 1% of the pages, and the closing passage on one page fewer.
        ad = generate_text(5000 + page_id % 100, 8)
        quote = generate_text(1, 20)
        closing = generate_text(2, 20)
        blocks = [
            generate_text(10 + page_id, 30),
            quote,
            generate_text(2000 + page_id, 30),
            closing,
        ]
        blocks = blocks[: 4 if page_id < 9 else 3 if page_id < 200 else 1]
        is_duplicate = page_id >= 950
        page_blocks = [
            ad,
            *([generate_text(3), generate_text(4, 30)] if is_duplicate else blocks),
        ]
        rows.append(
            (
                page_id,
                "//host.invalid",
                "".join(f"<div>{block}</div>" for block in page_blocks),
            )
        )
        expected.append(
            (
                page_id,
                "\n".join(page_blocks if is_duplicate else blocks),
                int(not is_duplicate),
            )
        )
    extracted_df = extract_main_text(
        make_pages_df(spark, rows), ROTATING_TEMPLATES, shard_bytes
    )
    assert (
        collect_sorted(extracted_df, "page_id", "text", "repeated_blocks") == expected
    )


def test_keeps_repeated_passages_in_same_element_as_unique_text(spark):
    rows, expected = [], []
    for page_id in range(60):
        ad = generate_text(500 + page_id % 6, 8)
        opening = generate_text(11, 20)
        closing = generate_text(12, 20)
        blocks = [opening] * (page_id % 4 == 0) + [generate_text(100 + page_id, 60)]
        blocks += [generate_text(200 + page_id)] * (page_id % 2) + [closing] * (
            page_id % 5 == 0
        )
        page_html = make_non_semantic_page(
            1, page_id, ad, "<p>" + "<p>".join(blocks), ad
        )
        rows.append((page_id, "//host.invalid", page_html))
        expected.append((page_id, "\n".join(blocks)))
    extracted_df = extract_main_text(make_pages_df(spark, rows), ROTATING_TEMPLATES)
    assert collect_sorted(extracted_df, "page_id", "text") == expected


def test_counts_containers_shared_by_adjacent_blocks():
    page_html = "<div>a</div><div><h1>b</h1><p><b>c<br>d<ul><li>e<li>f</ul></div>g"
    assert read_blocks(page_html).shared == [0, 0, 1, 1, 1, 2, 0]


def test_keeps_quoted_and_duplicated_article_text(spark):
    quote = generate_text(1, 60)
    donation_prompt = "Support our work with a small gift"
    pages = [
        ("one", [generate_text(10 + n, 200), *[quote] * (n < 15)], [donation_prompt])
        for n in range(20)
    ]
    pages += [
        ("two", [quote, generate_text(2), f"edit {n % 2 * n}"], []) for n in range(20)
    ]
    rows = [
        (n, f"//{host}.invalid", "<article><p>" + "<p>".join(content + boilerplate))
        for n, (host, content, boilerplate) in enumerate(pages)
    ]
    assert collect_sorted(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
    ) == [(n, "\n".join(content)) for n, (_, content, _) in enumerate(pages)]


@pytest.mark.parametrize(
    "body", ["<p>{}", "<article><p>{}</article>"], ids=["bare", "article"]
)
def test_removes_boilerplate_notice_inside_main_element(spark, body):
    # host -> (page count, pages showing the notice, words of unique content per page)
    hosts = {
        "small": (4, 4, 80),
        "half": (20, 10, 80),
        "short": (20, 20, 8),
        "few": (20, 9, 80),
    }
    notice = generate_text(1, 30)
    rows = []
    expected = []
    for host, (num_pages, num_with_notice, num_words) in hosts.items():
        for page_index in range(num_pages):
            page_id = len(rows)
            page_notice = notice * (page_index < num_with_notice)
            content = generate_text(100 + page_id, num_words)
            page_html = f"<main><div>{page_notice}</div>{body.format(content)}"
            rows.append((page_id, f"//{host}.invalid", page_html))
            expected.append(
                (
                    page_id,
                    (
                        f"{page_notice}\n{content}"
                        if page_notice and host == "few"
                        else content
                    ),
                )
            )
    assert (
        collect_sorted(extract_main_text(make_pages_df(spark, rows)), "page_id", "text")
        == expected
    )


def test_keeps_quote_in_article_inside_main_element(spark):
    notice = generate_text(1, 20)
    quote = generate_text(2, 20)
    html_prefix = f"<main><div>{notice}</div><article><p>{quote}<p>"
    rows = [
        (n, "//host.invalid", html_prefix + generate_text(10 + n)) for n in range(5)
    ]
    assert collect_sorted(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
    ) == [(n, f"{quote}\n{generate_text(10 + n)}") for n in range(5)]


def test_extracts_article_text_from_sample_pages(spark, corpus_dir):
    expected = []
    for page_id, page_html in read_sample_lookup(
        corpus_dir, "pages", "page_id", "html"
    ).items():
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, text, len(text)))
    assert collect_sorted(
        page_texts(spark, corpus_dir), "page_id", "text", "n_chars"
    ) == sorted(expected)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 60_000)
    cases = [
        (1, "//a.invalid", None, ""),
        (2, "//a.invalid", "", ""),
        (None, None, None, ""),
    ]
    cases += [
        (3, "//b.invalid", "<div>" * 20_000 + long_text, long_text),
        (4, "no host", "<p>x", "x"),
    ]
    cases += [(5, "//c.invalid", generate_text(1), generate_text(1))] * 4
    cases += [
        (n, None, f"{generate_text(2)}<p>{n}", f"{generate_text(2)}\n{n}")
        for n in range(6, 10)
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [case[:3] for case in cases])
    )
    extracted_df = extract_main_text(pages_df.withColumn("text", pages_df["score"]))
    assert collect_sorted(extracted_df) == sort_rows(
        (n, url, text, 0) for n, url, _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
