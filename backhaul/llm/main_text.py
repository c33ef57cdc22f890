"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words score positively and tags negatively, and one linear scan finds the span with the highest total. Every word on
the page is scored. Words under a cue, such as ``<nav>`` or the class name "ad", use a cue-specific weight; if it is
negative, they lower the span's score and are excluded from the output.

The weights are naive Bayes log-odds learned from labelled pages. ``<article>`` and ``<main>`` may supply the label, so
they are excluded from the features to avoid label leakage. They only act as a fixed prior during extraction: text
outside them is scored as boilerplate, and negative scores inside them are scaled to nearly zero.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.llm.batches import map_texts, sanitize_text
from backhaul.llm.html_blocks import (
    BOILERPLATE_CUES,
    HEADING,
    PLAIN,
    UNMARKED,
    Block,
    parse_blocks,
)

Feature = tuple[str, str]

_WEAKEST, _STRONGEST = 0.001, 10.0
_MIN_WORD_WEIGHT = 0.05
_BOILERPLATE_WORD_WEIGHT = -0.5
_WITHIN_LANDMARK = 1e-6
_PSEUDO_COUNT = 0.1
_PLAIN_WEIGHTS = {
    "word": 1,
    "link_word": 0.05,
    "text_tag": -0.1,
    "link_tag": -1,
    "container": -3,
    "furniture": -1,
}

# Prior weights, used before any training.
DEFAULT_WEIGHTS: dict[Feature, float] = {
    **{(PLAIN, token): weight for token, weight in _PLAIN_WEIGHTS.items()},
    **{
        (cue, token): _BOILERPLATE_WORD_WEIGHT
        for cue in sorted(BOILERPLATE_CUES)
        for token in ("word", "link_word")
    },
    (HEADING, "link_word"): _BOILERPLATE_WORD_WEIGHT,
}


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum slice using Kadane's algorithm, or an empty slice if no score is positive."""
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


def _count_block_tokens(block: Block) -> tuple[dict[Feature, int], dict[Feature, int]]:
    """Return the feature counts for a block's leading tags and for its words."""
    word_token, tag_token = (
        ("link_word", "link_tag") if block.mostly_links else ("word", "text_tag")
    )
    tag_counts = {
        tag_token: block.text_tags,
        "container": block.containers,
        "furniture": block.furniture,
    }
    cue = block.cue if (block.cue, word_token) in DEFAULT_WEIGHTS else PLAIN
    return {(PLAIN, token): count for token, count in tag_counts.items()}, {
        (cue, word_token): block.words
    }


def _strongest_landmark(blocks: Sequence[Block]) -> int:
    return max(
        (block.landmark for block in blocks if block.cue not in BOILERPLATE_CUES),
        default=UNMARKED,
    )


def score_blocks(
    blocks: Sequence[Block], weights: Mapping[Feature, float]
) -> list[float]:
    """Return a flat list with two scores per block: one for its leading tags, then one for its words."""
    landmark, scores = _strongest_landmark(blocks), []
    for block in blocks:
        tag_score, word_score = (
            sum([weights[feature] * count for feature, count in counts.items()])
            for counts in _count_block_tokens(block)
        )
        if landmark != UNMARKED:
            tag_score *= _WITHIN_LANDMARK if block.gap_landmark == landmark else 1
            in_landmark_score = max(word_score, word_score * _WITHIN_LANDMARK)
            word_score = (
                in_landmark_score
                if block.landmark == landmark
                else _BOILERPLATE_WORD_WEIGHT * block.words
            )
        scores += tag_score, word_score
    return scores


def extract_page_text(html: str, weights: Mapping[Feature, float]) -> str:
    """Return the text of the positively scored blocks in the page's highest-scoring span, joined by single spaces."""
    blocks = parse_blocks(html)
    scores = score_blocks(blocks, weights)
    span_indices = range(len(scores))[find_max_subarray(scores)]
    return " ".join(
        blocks[i // 2].text for i in span_indices if i % 2 and scores[i] > 0
    )


def _accumulate_token_counts(html: str, label: str | None, counts: Counter) -> None:
    """Add a page's tokens to ``counts``, keyed by (cue, token, is_content). Skip pages with no label or landmark.

    Each page is also counted with its cues removed, so the model learns to recognise unmarked boilerplate.
    """
    blocks = parse_blocks(html)
    if label is not None:
        content_mask = _align_blocks_to_label(blocks, label)
    elif landmark := _strongest_landmark(blocks):
        # Drop cued blocks inside the landmark, since it gives no reliable label for them.
        blocks = [
            block
            for block in blocks
            if block.landmark != landmark or block.cue == PLAIN
        ]
        content_mask = [block.landmark == landmark for block in blocks]
    else:
        return
    for block, is_content, follows_content in zip(
        blocks, content_mask, [False, *content_mask]
    ):
        for variant in block, block._replace(
            cue=PLAIN, containers=block.containers + block.furniture, furniture=0
        ):
            for feature_counts, in_content in zip(
                _count_block_tokens(variant),
                (is_content and follows_content, is_content),
            ):
                for feature, count in feature_counts.items():
                    counts[*feature, in_content] += count


def _align_blocks_to_label(blocks: Sequence[Block], label: str) -> list[bool]:
    """Return a mask of the blocks that appear in the labelled main text and fall within the best-matching span."""
    padded_label = f" {' '.join(label.split())} "
    matches = [f" {block.text} " in padded_label for block in blocks]
    best_span = find_max_subarray(
        [block.words if is_match else -1 for block, is_match in zip(blocks, matches)]
    )
    return [
        is_match and best_span.start <= i < best_span.stop
        for i, is_match in enumerate(matches)
    ]


def fit_weights(
    pages: DataFrame, label_col: str | None = None, prior_tokens: int = 20
) -> dict[Feature, float]:
    """Learn token weights from all labelled pages, collecting only a few hundred aggregated counts to the driver.

    A page's label is its main text in ``label_col``, falling back to its own ``<article>`` or ``<main>`` element.
    Each default weight acts as a prior worth ``prior_tokens`` observations of its feature, so its influence shrinks
    as the data grows.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for html, label in zip(batch["html"], batch["label"]):
                _accumulate_token_counts(html.as_py(), label.as_py(), counts)
        if counts:
            columns = [*map(list, zip(*counts)), list(counts.values())]
            yield pa.record_batch(columns, names=["cue", "token", "within", "count"])

    label_expr = F.col(label_col) if label_col else F.lit(None)
    labelled = pages.select(
        sanitize_text("html").alias("html"), label_expr.cast("string").alias("label")
    )
    partial_counts = labelled.mapInArrow(
        count_tokens, "cue string, token string, within boolean, count long"
    )
    counts = Counter(
        {
            tuple(key): total
            for *key, total in partial_counts.groupBy("cue", "token", "within")
            .sum()
            .collect()
        }
    )

    def blend_with_prior(feature: Feature, prior: float) -> float:
        support = counts[*feature, True] + counts[*feature, False]
        return (
            prior
            + (_log_odds(counts, *feature) - prior) * support / (support + prior_tokens)
            if support
            else prior
        )

    return {
        feature: blend_with_prior(feature, prior)
        for feature, prior in DEFAULT_WEIGHTS.items()
    }


def _log_odds(counts: Counter, cue: str, token: str) -> float:
    """Return a token's clipped log-odds of content versus boilerplate. Only words under a cue may take either sign."""

    def estimate_likelihood(in_content: bool) -> float:
        total = sum(counts[*feature, in_content] for feature in DEFAULT_WEIGHTS)
        return (counts[cue, token, in_content] + _PSEUDO_COUNT) / (
            total + _PSEUDO_COUNT * len(_PLAIN_WEIGHTS)
        )

    log_odds = math.log(estimate_likelihood(True) / estimate_likelihood(False))
    if _PLAIN_WEIGHTS[token] < 0:
        return min(max(log_odds, -_STRONGEST), -_WEAKEST)
    return min(
        max(log_odds, _MIN_WORD_WEIGHT if cue == PLAIN else _BOILERPLATE_WORD_WEIGHT),
        _STRONGEST,
    )


def extract_main_text(pages: DataFrame, weights: Mapping[Feature, float]) -> DataFrame:
    """Add ``text``, the main text of ``html`` with character references decoded and blocks joined by single spaces.

    Null, empty and boilerplate-only pages yield an empty string; long and malformed pages are parsed in full.
    Rows are processed independently without a shuffle, so nulls in other columns, duplicate rows and empty inputs pass
    through. Ties between spans go to the first. An existing ``text`` column is replaced; all other columns are kept.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(
                [extract_page_text(html, weights) for html in batch.to_pylist()],
                pa.string(),
            )
            for batch in batches
        )

    return pages.withColumn("text", map_texts("html", extract_batches, "string"))
