from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from backhaul.llm.html_blocks import PLAIN, parse_blocks
from backhaul.llm.main_text import (
    DEFAULT_WEIGHTS,
    find_max_subarray,
    score_blocks,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from backhaul.llm.queries import page_texts
from backhaul.llm.tables import read_corpus_table
from backhaul.runtime import create_local_df
from tests.llm.samples import create_data_dir, generate_text, add_conflicting_columns
from tests.support import collect_by_key, collect_records, get_sample_data_dir

PAGES_SCHEMA = "page_id long, url string, html string"


def plain_page(seed: int) -> tuple[str, str]:
    """Return a synthetic HTML page and its article text. No tag or attribute identifies the article."""
    blocks = [
        generate_text(seed * 10 + i, num_words)
        for i, num_words in enumerate([4, 70, 45, 2, 90, 1])
    ]
    menu = "".join(
        f"<li><a href='/{i}'>{generate_text(i, 2)}</a></li>" for i in range(6)
    )
    article = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    before, after = (
        f"<div>{generate_text(-seed - offset, 8 + seed % 7)}</div>"
        for offset in (10_000, 20_000)
    )
    return (
        f"<body><div><ul>{menu}</ul></div>{before}<div>{article}</div>{after}</body>",
        " ".join(blocks),
    )


@given(st.lists(st.integers(-9, 9)))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_fitted_weights_outperform_defaults_on_held_out_pages(spark):
    weights = fit_weights(
        create_local_df(
            spark, map(plain_page, range(1, 60)), "html string, known string"
        ),
        "known",
    )

    def count_exact_matches(candidate_weights) -> int:
        return sum(
            extract_page_text(html, candidate_weights) == article
            for html, article in map(plain_page, range(100, 120))
        )

    assert count_exact_matches(DEFAULT_WEIGHTS) < count_exact_matches(weights) == 20
    assert all(
        (weight > 0) == token.endswith("word")
        for (cue, token), weight in weights.items()
        if cue == PLAIN
    )


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>A &amp; B&#33;&nbsp; &lt;p&gt;\n<b>bo</b>ld<br>next<p>1 < 2",
            "A & B! <p> bold next 1 < 2",
        ),
        (
            "<title>T</title><script>x='</p>'</script><STYLE>p{}</STYLE><!-- <p>no --><a title='a>b'>this</a>",
            "this",
        ),
        (
            f"<header>{generate_text(1, 90)}</header><article><header><h1>Title</h1></header><p>Before <a href=x>a link</a>."
            f"<div class='ad-slot'><div>Buy</div> now</div><ul><li>one<li>two</ul><form>Join</form><p>End</p>"
            f"<section id=comments><article>{generate_text(2, 300)}</article></section></article><div>{generate_text(3, 200)}</div>",
            "Title Before a link. one two End",
        ),
        (
            "<body class=sidebar><div class=has-sidebar><p class=promo>Sale<p>Story<p hidden>no</div>",
            "Story",
        ),
        (
            "<form><nav>Menu</nav><main><p>A <svg><text>icon</text></svg>wrapped page</main></form>",
            "A wrapped page",
        ),
        ("<nav>Only a menu</nav><footer>and a footer", ""),
        ("<article>cut off &#" + "0" * 5000 + "65; <a href='", "cut off A"),
        ("<div>" * 5000 + "deep" + "</span>" * 5000, "deep"),
    ],
    ids=range(8),
)
def test_strips_markup_and_boilerplate(html, expected):
    assert extract_page_text(html, DEFAULT_WEIGHTS) == expected


@pytest.mark.parametrize(
    "html",
    [
        "<form id=aspnetForm><nav>Menu</nav><article><h1>Title</h1><p>One two</article><button>Send</button></form>",
        "<form id=aspnetForm><nav>Menu</nav><div><h1>Title</h1><p>One two</div></form>",
        "<div class=content-sidebar-wrap><article><h1>Title</h1><p>One two</article><div class=sidebar>More</div>",
        "<article class='post comments-open'><h1>Title</h1><p>One two</article><article class=comment>Nice</article>",
        "<article><p>Title<h2 id=social-history>One</h2><p>two</article>",
        "<article><p>Title<section id=related-work><h2>One</h2><p>two</section></article>",
        "<main><header><a>Home</a> <a>About</a></header><p>Title One two",
        "<main><header><a>Home</a><h1><a>Title</a></h1></header><p>One t<span hidden>x</span>wo",
    ],
)
def test_keeps_article_text_when_wrappers_and_headings_resemble_boilerplate(html):
    assert extract_page_text(html, DEFAULT_WEIGHTS) == "Title One two"


def test_max_subarray_returns_first_span_on_tie():
    assert find_max_subarray([2, -5, 1, 1, -2, 2]) == slice(0, 1)
    assert (
        extract_page_text("<div>first</div><div>second</div>", DEFAULT_WEIGHTS)
        == "first"
    )


def test_labels_can_override_default_cue_weights(spark):
    # Synthetic site that uses the "notice" class for its articles.
    pages = [
        (
            f"<nav>{generate_text(99, 30)}</nav><div class=notice>{generate_text(n, 60)}</div>",
            generate_text(n, 60),
        )
        for n in range(1, 9)
    ]
    weights, (html, article) = (
        fit_weights(
            create_local_df(spark, pages[1:], "html string, own string"), "own"
        ),
        pages[0],
    )
    assert (
        extract_page_text(html, DEFAULT_WEIGHTS),
        extract_page_text(html, weights),
    ) == ("", article)


def test_extraction_matches_brute_force_with_and_without_article_tags(spark):
    pages = read_corpus_table(spark, get_sample_data_dir("sf0.01"), "pages")
    actual = collect_by_key(page_texts(spark, get_sample_data_dir("sf0.01")), "page_id")
    weights = fit_weights(pages)

    for page in collect_records(pages):
        blocks = parse_blocks(page["html"])
        scores = score_blocks(blocks, weights)
        start, stop = max(
            combinations(range(len(scores) + 1), 2),
            key=lambda bounds: sum(scores[slice(*bounds)]),
        )
        expected = " ".join(block.text for block in blocks[start // 2 : stop // 2])
        assert (
            actual[page["page_id"]]["text"]
            == expected
            == extract_page_text(page["html"].replace("article>", "div>"), weights)
        )


def test_extraction_handles_edge_case_pages(spark, tmp_path):
    long_text = generate_text(4, 200_000)
    duplicate_row = (3, None, "<article><p>Hé 😀</p></article>")
    rows = [
        (1, "u", None),
        (None, "u", ""),
        duplicate_row,
        duplicate_row,
        (4, "u", f"<nav>x</nav><article>{long_text}"),
    ]
    pages = add_conflicting_columns(
        create_local_df(spark, rows, PAGES_SCHEMA)
    ).selectExpr("*", "1 AS text")

    assert Counter(
        map(
            tuple,
            page_texts(spark, create_data_dir(tmp_path, "pages", pages)).collect(),
        )
    ) == Counter(
        [
            (1, "u", "", 0),
            (None, "u", "", 0),
            *[(3, None, "Hé 😀", 4)] * 2,
            (4, "u", long_text, len(long_text)),
        ]
    )
    assert (
        list(collect_records(extract_main_text(pages, DEFAULT_WEIGHTS))[0])
        == pages.columns
    )
    assert fit_weights(pages.limit(0)) == DEFAULT_WEIGHTS
    assert extract_main_text(pages.limit(0), DEFAULT_WEIGHTS).isEmpty()
