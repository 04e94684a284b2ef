import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablemill.llm.html_text import (
    find_max_subarray,
    extract_main_text,
    fit_weights,
    label_by_markup,
    extract_page_text,
)
from tablemill.llm.jobs import page_texts
from tablemill.sources.files import read_table
from tests.support import assert_rows, rows

# All pages below are synthetic test data.
MENU = '<ul><li><a href="/a">Home</a><li><a href="/b">World news</a><li><a href="/c">About us</a></ul>'
FIRST_PARAGRAPH = "The river rose by two metres on Monday night."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, but the bridge is shut."
STORY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</p><p>End.</p>"
TOLD = f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} End."
TEASER = '<article><h3><a href="/d">Drought</a></h3><p>No rain since May.</p></article>'
PAGES = [
    (
        f"<header>Daily Paper{MENU}</header><main>{STORY}</main><aside><p>{SECOND_PARAGRAPH}</aside><footer>Imprint</footer>",
        TOLD,
    ),
    (
        f'<div id="x1">{MENU}</div><div>We use cookies, all right?</div><div>{STORY}</div><div>Since 1900</div>',
        TOLD,
    ),
    (
        f'<body class="has-sidebar comments-open"><form><div>{MENU}</div><article>{STORY}</article></form>',
        TOLD,
    ),
    (
        f'<div class="post">{STORY}</div><div id="userComments"><article><p>{FIRST_PARAGRAPH * 9}</p></article></div>',
        TOLD,
    ),
    (
        f'<article><p>One<div class="ad-slot">Buy{MENU}</div><p class=promo>Now<p>two<form>Mail</form>',
        "One two",
    ),
    (
        "<article><header><h1>Title</h1>By me</header><p>Text<span hidden>no</span><footer>Tags</footer>",
        "Title Text",
    ),
    (
        "<P title='a>b'>un<B>break</B>able<BR>caf&eacute;&#32;&amp;lt; \n 1 < 2&#x21;",
        "unbreakable café &lt; 1 < 2!",
    ),
    (
        '<title>No</title><style>p{}</style><script>s="</p><p>no"</script><!-- <p>no</p> --><p>Yes</div><a href="',
        "Yes",
    ),
    (
        f"<table><tr><td>{MENU}<td><div>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}</div></table>",
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    (
        f"<div><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div><div>End.</div></div><div>Since 1900</div>",
        TOLD,
    ),
    (
        f"<main><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</section>{MENU}<section><p>{SECOND_PARAGRAPH}<p>End.</main><p>Bye",
        TOLD,
    ),
    (
        f"<main><div>{STORY}</div><div>{f'<div><b>Ann</b><p>{FIRST_PARAGRAPH}</div>' * 4}</div></main>",
        TOLD,
    ),
    (
        f"<div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>End.</div></div><div><p>{FIRST_PARAGRAPH}</div>",
        TOLD,
    ),
    (
        f'<div class="content-sidebar-wrap"><article>{STORY}</article><div class="sidebar">More</div></div>',
        TOLD,
    ),
    (
        f'<div>{MENU}<div class="sidebar-right"><div>{STORY}</div><div class="sidebar">{TEASER}</div></div></div>',
        TOLD,
    ),
    (
        f'<form id="page"><div class="masthead"><h1>Daily Paper</h1></div><div>{STORY}</div></form>',
        TOLD,
    ),
    (
        f'<div class="side-layout">{STORY}</div><div id="comments"><article><p>{FIRST_PARAGRAPH * 9}</article></div>',
        TOLD,
    ),
    (f'<article class="post comments-open">{STORY}</article>', TOLD),
    (f"<body><nav>{MENU}<article>{STORY}</article></body>", TOLD),
    (f"<header>{MENU}<article>{STORY}", TOLD),
    (f"{TEASER}<article>{STORY}</article><div>{TEASER * 9}</div>", TOLD),
    (
        f"<article>{STORY}<section><article><b>Ann</b><p>{FIRST_PARAGRAPH * 5}</article></section></article>",
        TOLD,
    ),
    (f"<div>{STORY}</div><div>{TEASER}</div>", TOLD),
    (
        f'<div>{STORY}</div><div class="sidebar"><article><p>{FIRST_PARAGRAPH * 4}</article></div>',
        TOLD,
    ),
    (
        '<article><pre>x = 1 <span class="comment"># one</span></pre><video>Cannot play</video>',
        "x = 1 # one",
    ),
    (f"<p>caf&#{'0' * 200}233;", "café"),
    (
        f'<div class="masthead"><h1>Daily Paper</h1></div><div class="cookie-notice"><p>{SECOND_PARAGRAPH * 3}</div>',
        "",
    ),
    (f"<aside><article>{STORY}</article></aside>", ""),
    ("no markup at all", "no markup at all"),
    (f"<nav>{MENU}</nav><script>never closed <p>text", ""),
]


@pytest.fixture(scope="module")
def weights(spark, data_dir):
    return fit_weights(label_by_markup(read_table(spark, data_dir, "pages")))


@given(st.lists(st.integers(-5, 5)))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


@pytest.mark.parametrize(("page", "expected"), PAGES)
def test_extracts_text_from_unseen_layouts(weights, page, expected):
    assert extract_page_text(page, weights) == expected


@given(
    parts=st.lists(
        st.sampled_from(
            [
                *"<>/=\"' !-&#;",
                "p",
                "div",
                "script",
                "article",
                "a href",
                "x",
                "9" * 5000,
            ]
        )
    )
)
def test_handles_malformed_markup(weights, parts):
    text = extract_page_text("".join(parts), weights)
    assert text == " ".join(text.split())


def test_training_labels_determine_extracted_content(frame, weights):
    page = f"<div>{STORY}</div><div>Photo by a reader</div>"
    training_rows = [(page, f"{TOLD} Photo by a reader")] * 200 + [(None, None)]
    custom_weights = fit_weights(frame("html string, text string", training_rows))
    assert (
        extract_page_text(page, weights),
        extract_page_text(page, custom_weights),
    ) == (TOLD, f"{TOLD} Photo by a reader")
    assert all(
        (weight < 0) == kind.endswith("tag")
        for (_, kind), weight in custom_weights.items()
    )


def test_handles_edge_case_pages_and_empty_input(frame):
    long_page = f"<article>{STORY * 5000}</article>"
    nested_page = "<div>" * 50_000 + "deep"
    cases = [
        (None, ""),
        ("", ""),
        PAGES[0],
        PAGES[0],
        (long_page, " ".join([TOLD] * 5000)),
        (nested_page, "deep"),
    ]
    cases.append(
        (
            STORY
            + "<div><a href>a</a><a href>b</a><a href>c</a>" * 10_000
            + "</div>" * 10_000,
            TOLD,
        )
    )
    pages_df, empty_df = (
        frame("html string, Text int", [(page, 1) for page, _ in subset])
        for subset in (cases, [])
    )
    assert_rows(
        extract_main_text(pages_df, fit_weights(label_by_markup(pages_df))), cases
    )
    assert not rows(extract_main_text(empty_df, fit_weights(label_by_markup(empty_df))))


def test_page_texts_job_extracts_each_article(spark, data_dir, duck):
    def extract_article(page):
        return " ".join(
            html.unescape(
                re.sub(r"(?s)^.*<article>|</article>.*|<[^>]*>", " ", page or "")
            ).split()
        )

    pages = rows(duck("SELECT page_id, url, html FROM pages"))
    assert_rows(
        page_texts(spark, data_dir),
        [
            (page_id, url, extract_article(page), len(extract_article(page)))
            for page_id, url, page in pages
        ],
    )
