"""Extract a page's main text as the maximum-scoring subsequence of its tokens.

Words get positive scores and tags negative scores, using weights learned from labelled pages. A single scan finds
the span with the highest sum. Boilerplate within that span, such as an advert between two paragraphs, is removed.
See Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation" (2009).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm.html_tokens import (
    INLINE_TAGS,
    PROSE_TAGS,
    ElementContext,
    Token,
    tokenize_html,
    visible_text,
)
from tablemill.llm.texts import text_or_empty, map_text_batches
from tablemill.workspace import materialize

LABEL_SAMPLE_SIZE = 5_000

# A token's feature is its (zone, kind) pair. Pages with an article element use the zones "marked" and
# "unmarked". Other pages use "dense" for the container with the most prose and "sparse" for the rest.
Feature = tuple[str, str]
_WORD_KINDS = ("prose", "loose", "link")
_KINDS = (*_WORD_KINDS, "inline tag", "prose tag", "layout tag")
# Prior probability that a token is content, per zone, in _KINDS order.
_PRIORS = {
    "marked": (0.98, 0.98, 0.98, 0.98, 0.98, 0.98),
    "unmarked": (0.02, 0.02, 0.02, 0.02, 0.02, 0.02),
    "dense": (0.98, 0.9, 0.5, 0.9, 0.98, 0.5),
    "sparse": (0.2, 0.05, 0.02, 0.1, 0.3, 0.02),
}
_PROSE_WEIGHTS = {"prose": 1, "headline": 1, "loose": 1 / 3, "link": 0}
_HEADLINE_BONUS = 1.8
# Word weights for an article element with a headline, and for non-article text when only it has a headline.
_HEADED_ARTICLE, _HEADED_REST = 4, 0.5
_PRIOR_TOKENS = 20
_MIN_PROBABILITY = 0.005


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first contiguous slice with the maximum sum, or an empty slice if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, i + 1)
            best_sum = running_sum
    return best_span


def _token_sizes(tokens: list[Token]) -> list[int]:
    return [1 if token.tag else len(token.text.split()) for token in tokens]


def _classify_token(token: Token) -> str:
    if not token.tag:
        return "prose" if token.place.kind == "headline" else token.place.kind
    return (
        "inline tag"
        if token.tag in INLINE_TAGS
        else "prose tag" if token.tag in PROSE_TAGS else "layout tag"
    )


def _find_zones_by_markup(tokens: list[Token], sizes: list[int]) -> list[str] | None:
    """Assign zones based on the main article element, if any. Other articles are treated as teasers or comments."""
    prose_scores = Counter({0: 0})
    with_headline = set()
    for (tag, _, context), size in zip(tokens, sizes):
        if size and not tag and not context.furniture:
            prose_scores[context.article] += size * _PROSE_WEIGHTS[context.kind]
            if context.kind == "headline":
                with_headline.add(context.article)
    multipliers = dict.fromkeys(with_headline, _HEADED_ARTICLE) | {
        0: _HEADED_REST if with_headline == {0} else 0
    }
    main_id = max(
        prose_scores,
        key=lambda article_id: prose_scores[article_id]
        * multipliers.get(article_id, 1),
    )
    return (
        ["marked" if token.place.article == main_id else "unmarked" for token in tokens]
        if main_id
        else None
    )


def _has_main_content(tokens: list[Token]) -> bool:
    return any(
        context.in_main and not context.furniture and text.strip()
        for _, text, context in tokens
    )


def _find_zones_by_density(
    tokens: list[Token], sizes: list[int], main_only: bool = False
) -> list[str]:
    """Mark as dense the container with the most prose (in the page or its main element) and the headline above it.

    Words count fully towards their container and half towards its parent, to capture multi-section articles.
    """
    prose_scores = Counter({0: 0})
    paths = {}
    with_headline = set()
    for (tag, _, context), size in zip(tokens, sizes):
        if not tag and not context.furniture and (context.in_main or not main_only):
            for path, weight in [
                (context.containers, 1),
                (context.containers[:-1] or (0,), 0.5),
            ]:
                prose_scores[path[-1]] += size * weight * _PROSE_WEIGHTS[context.kind]
                paths.setdefault(path[-1], path)
            if context.kind == "headline":
                with_headline.add(context.containers[-1])
    densest = max(
        prose_scores,
        key=lambda node: prose_scores[node]
        * (_HEADLINE_BONUS if node in with_headline else 1),
    )
    headline_scope = paths.get(densest, ())[-2:]

    def is_dense(context: ElementContext) -> bool:
        if main_only and not context.in_main:
            return False
        return (
            densest in context.containers
            or context.kind == "headline"
            and context.containers[-1] in headline_scope
        )

    return ["dense" if is_dense(token.place) else "sparse" for token in tokens]


def _weights(counts: Mapping[Feature, tuple[int, int]]) -> dict[Feature, float]:
    """Compute feature weights from the smoothed content probability p: -log(1 - p) for words, log(p) for tags."""
    weights = {}
    for zone, priors in _PRIORS.items():
        for kind, prior in zip(_KINDS, priors):
            num_content, num_tokens = counts.get((zone, kind), (0, 0))
            probability = (num_content + _PRIOR_TOKENS * prior) / (
                num_tokens + _PRIOR_TOKENS
            )
            probability = min(max(probability, _MIN_PROBABILITY), 1 - _MIN_PROBABILITY)
            weights[zone, kind] = (
                -math.log(1 - probability)
                if kind in _WORD_KINDS
                else math.log(probability)
            )
    return weights


def extract_page_text(page: str, weights: Mapping[Feature, float]) -> str:
    """Extract the main text of one page. A boilerplate block of any size is penalized only for its first tag."""
    tokens = tokenize_html(page)
    sizes = _token_sizes(tokens)
    scores = []
    in_boilerplate = False
    zones = _find_zones_by_markup(tokens, sizes) or _find_zones_by_density(
        tokens, sizes, _has_main_content(tokens)
    )
    for token, size, zone in zip(tokens, sizes, zones):
        skip = token.place.furniture and (in_boilerplate or not token.tag)
        scores.append(0.0 if skip else size * weights[zone, _classify_token(token)])
        in_boilerplate = bool(token.place.furniture)
    return visible_text(tokens[find_max_subarray(scores)])


def _labelled_features(
    page: str, target_text: str
) -> Iterator[tuple[Feature, bool, int]]:
    """Yield (feature, label, size) for each token. Pages with article markup also train the density-based weights."""
    tokens, target_text = tokenize_html(page), " ".join(target_text.split())
    sizes = _token_sizes(tokens)
    matches = [
        not context.furniture and " ".join(text.split()) in target_text
        for _, text, context in tokens
    ]
    span = find_max_subarray(
        0 if token.tag else size if matched else -1
        for token, size, matched in zip(tokens, sizes, matches)
    )
    for zones in filter(
        None,
        [_find_zones_by_markup(tokens, sizes), _find_zones_by_density(tokens, sizes)],
    ):
        for i, (token, zone) in enumerate(zip(tokens, zones)):
            is_content = span.start <= i < span.stop and (matches[i] or bool(token.tag))
            # Tags that enclose the content do not affect its score, so exclude them from training.
            if is_content or not token.tag or zone in ("unmarked", "sparse"):
                yield (zone, _classify_token(token)), is_content, sizes[i]


def fit_weights(
    labelled: DataFrame, html_col: str = "html", text_col: str = "text"
) -> dict[Feature, float]:
    """Fit feature weights on pages labelled with their main text. Rows missing the HTML or the text are ignored."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content_counts = Counter()
        token_counts = Counter()
        for batch in batches:
            for page, target_text in zip(batch["html"], batch["text"]):
                for feature, is_content, size in _labelled_features(
                    page.as_py(), target_text.as_py()
                ):
                    content_counts[feature] += size * is_content
                    token_counts[feature] += size
        if token_counts:
            columns = [
                *map(list, zip(*token_counts)),
                list(content_counts.values()),
                list(token_counts.values()),
            ]
            yield pa.record_batch(columns, ["zone", "kind", "inside", "seen"])

    pairs = labelled.select(
        text_or_empty(html_col).alias("html"), text_or_empty(text_col).alias("text")
    )
    counts = pairs.filter("text <> ''").mapInArrow(
        count_features, "zone string, kind string, inside long, seen long"
    )
    totals = counts.groupBy("zone", "kind").sum("inside", "seen").collect()
    return _weights(
        {
            (zone, kind): (num_content, num_tokens)
            for zone, kind, num_content, num_tokens in totals
        }
    )


def label_by_markup(
    pages: DataFrame, html_col: str = "html", sample_size: int = LABEL_SAMPLE_SIZE
) -> DataFrame:
    """Build training data from an unlabelled crawl: each page's ``html`` and the ``text`` of its main article element.

    About ``sample_size`` pages are sampled by HTML hash and deduplicated. The text is empty for pages without a
    main article element.
    """

    def extract_article_text(page: str) -> str:
        tokens = tokenize_html(page)
        zones = _find_zones_by_markup(tokens, _token_sizes(tokens)) or []
        return visible_text(
            [token for token, zone in zip(tokens, zones) if zone == "marked"]
        )

    def label_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        return (
            [list(map(extract_article_text, batch.to_pylist()))] for batch in batches
        )

    html_df = pages.select(text_or_empty(html_col).alias("html"))
    sample_df = html_df.filter(
        F.pmod(F.xxhash64("html"), F.lit(max(html_df.count(), 1))) < sample_size
    ).distinct()
    return materialize(
        map_text_batches(sample_df, "html", label_batches, "text string")
    )


def extract_main_text(
    pages: DataFrame, weights: Mapping[Feature, float], html_col: str = "html"
) -> DataFrame:
    """Add or replace a ``text`` column with each page's main content as single-line plain text.

    The text is empty for null, empty or boilerplate-only pages. Ties go to the first span. Pages are processed in
    full and independently, so duplicates are preserved and empty input produces empty output.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        return (
            [[extract_page_text(page, weights) for page in batch.to_pylist()]]
            for batch in batches
        )

    return map_text_batches(pages, html_col, extract_batches, "text string")
