"""Document quality filtering: two fixed thresholds, then robust multivariate outlier detection per language and source.

All documents that pass the fixed thresholds contribute to the minimum covariance determinant (MCD) estimates for their
source, their language and the corpus. Bounded-size shards only provide the initial estimate: the concentration and
reweighting steps aggregate over each full stratum. Each source's estimate is then shrunk toward its language's, and
that toward the corpus's, with less shrinkage for larger strata. Documents are deduplicated on their statistics before
fitting, so heavily duplicated documents cannot dominate the estimates.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.llm.batches import to_list_array, map_texts, sanitize_text
from backhaul.llm.robust_covariance import (
    centre_and_covariance,
    centre_and_whitener,
    chi_square_cutoff,
    reweight_shell_moments,
    concentrate_shell_moments,
    robust_moments,
    compute_whitening_matrix,
)
from backhaul.llm.rows import digest, group_key, checkpoint_and_release_shuffle
from backhaul.llm.words import TokenizedTexts
from backhaul.operators.joins import lookup

SYMBOLS = "#*$%&|<>"

# Byte values included in each count. A code point is counted by its leading byte, which is never in 0x80..0xBF.
_COUNTED_BYTES = {
    "word_chars": [
        byte
        for byte in range(256)
        if chr(byte) not in string.whitespace and not 0x80 <= byte <= 0xBF
    ],
    "n_symbols": list(SYMBOLS.encode()),
    "n_punctuation": [ord(char) for char in string.punctuation if char not in SYMBOLS],
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_digits": list(string.digits.encode()),
}
STATISTICS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled_words",
)

# Feature expressions mapped to their minimum standard deviation. The arcsine square root transform stabilizes the
# variance of a proportion. Length is excluded because a long document is no worse than a short one.
_FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_punctuation / word_chars))": 0.05,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_digits / word_chars))": 0.13,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
    "asin(sqrt(n_doubled_words / n_words))": 0.08,
}
_DIMENSIONS = len(_FEATURES)

# Moment matrices are symmetric, so only the lower triangle is serialized.
_TRIL_INDICES = np.tril_indices(_DIMENSIONS + 1)
_ESTIMATE_SCHEMA = "centre array<double>, whitener array<double>"
_CORPUS = "corpus"
_CONCENTRATION_STEPS = 3
_BINS_PER_LOG_UNIT = 16


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and fitting parameters for quality filtering.

    A document is rejected outright if it has fewer than ``min_words`` words, or if over ``max_repeat_percent`` of its
    words are in repeated windows of ``repeat_window`` words. Otherwise it is an outlier if its distance is strictly
    above the cutoff with upper-tail probability ``tail`` for normally distributed features. A stratum of
    ``credible_size`` distinct documents gets the same weight as its parent stratum. Each task fits an initial estimate
    on about ``shard_rows`` documents.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    tail: float = 1e-6
    credible_size: int = 25
    shard_rows: int = 10_000
    seed: int = 0


def score_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, the Mahalanobis ``distance`` and ``kept`` for each row.

    ``distance`` is null only for rows that fail the fixed thresholds. Null or empty text has no words and fails; long
    texts are not truncated. A null language or source forms its own group. IDs may be null or duplicated, and identical
    rows get identical results. Other columns are ignored, and empty input gives empty output.
    """
    return _compute_quality_scores(docs, rules).select(
        "doc_id", *STATISTICS, "base_failed", "distance", "kept"
    )


def drop_rejected(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that ``score_documents`` keeps, unchanged and with all columns. Duplicate rows are preserved."""
    # A filter on `kept` would be pushed down, recomputing every feature once per term of the distance.
    rejected = checkpoint_and_release_shuffle(
        _compute_quality_scores(docs, rules)
        .selectExpr("IF(kept, NULL, address) AS address")
        .distinct()
    )
    keyed_docs = docs.select(
        _document_key().alias("address"), F.struct("*").alias("content")
    )
    return keyed_docs.join(rejected, "address", "left_anti").select("content.*")


def compute_text_statistics(texts: pa.Array, repeat_window: int) -> pa.StructArray:
    """Compute the ``STATISTICS`` for each text."""
    words = TokenizedTexts(texts)
    text_bytes = np.split(words.data, words.offsets[1:-1])
    histograms = np.array([np.bincount(text, minlength=256) for text in text_bytes])
    lines_per_text = [
        [line for line in text.tobytes().split(b"\n") if line.strip()]
        for text in text_bytes
    ]

    window_starts = np.flatnonzero(words.window_starts(repeat_window))
    window_hashes = (
        words.sequence_hashes(repeat_window) + words.owners.astype(np.uint64)
    )[window_starts]
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    is_repeated = np.zeros(len(window_hashes), bool)
    is_repeated[order[duplicate_indices]] = is_repeated[
        order[duplicate_indices + 1]
    ] = True

    columns = [
        words.counts,
        *[
            histograms[:, byte_values].sum(axis=1)
            for byte_values in _COUNTED_BYTES.values()
        ],
        [len(lines) for lines in lines_per_text],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        words.count_per_text(words.covered(window_starts[is_repeated], repeat_window)),
        words.count_per_text(
            words.window_starts(2) & (words.hashes == np.roll(words.hashes, -1))
        ),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in columns], STATISTICS
    )


def _document_key() -> Column:
    """Hash the columns that determine a document's score, plus the ID to avoid skew from duplicate texts."""
    return digest(
        F.concat(group_key("doc_id", "lang", "source"), sanitize_text("text"))
    )


def _features() -> Column:
    return F.array(*[F.expr(feature) / scale for feature, scale in _FEATURES.items()])


def _compute_quality_scores(docs: DataFrame, rules: QualityRules) -> DataFrame:
    metrics = _compute_document_metrics(docs, rules)
    estimates = _fit_estimates(metrics.filter("NOT base_failed"), rules)
    joined = lookup(metrics, estimates, "origin", salt_from="row_number")
    scored = _with_squared_distance(joined, F.when(~F.col("base_failed"), _features()))
    is_inlier = F.coalesce(
        F.col("squared") <= chi_square_cutoff(_DIMENSIONS, rules.tail), F.lit(False)
    )
    return scored.withColumns({"distance": F.sqrt("squared"), "kept": is_inlier})


def _with_squared_distance(df: DataFrame, features: Column) -> DataFrame:
    whitened_exprs = [
        " + ".join(
            f"whitener[{row * _DIMENSIONS + column}] * centred{column}"
            for column in range(row + 1)
        )
        for row in range(_DIMENSIONS)
    ]
    centred_exprs = [
        f"features[{axis}] - centre[{axis}] AS centred{axis}"
        for axis in range(_DIMENSIONS)
    ]
    centred = df.withColumn("features", features).selectExpr("*", *centred_exprs)
    return centred.withColumn(
        "squared", F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))
    )


def _compute_document_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    def compute_batch_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            compute_text_statistics(texts, rules.repeat_window) for texts in batches
        )

    metrics = docs.select(
        "doc_id",
        _document_key().alias("address"),
        group_key("lang").alias("language"),
        group_key("lang", "source").alias("origin"),
        map_texts(
            "text",
            compute_batch_statistics,
            ", ".join(f"{name} long" for name in STATISTICS),
        ).alias("statistics"),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < max(rules.min_words, 1)) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    flattened = metrics.select("*", "statistics.*").drop("statistics")
    return checkpoint_and_release_shuffle(
        flattened.withColumns(
            {"base_failed": base_failed, "row_number": F.monotonically_increasing_id()}
        )
    )


def _fit_estimates(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit the ``centre`` and flattened ``whitener`` used to score each ``origin`` (a language and source pair)."""
    distinct_stats = metrics.select("language", "origin", *STATISTICS).distinct()
    row_hash = F.xxhash64(F.lit(rules.seed), "origin", *STATISTICS)
    points = checkpoint_and_release_shuffle(
        distinct_stats.select(
            "language",
            "origin",
            row_hash.alias("ticket"),
            _features().alias("features"),
        )
    )
    strata = F.posexplode(F.array(F.lit(_CORPUS), "language", "origin")).alias(
        "level", "stratum"
    )
    stratum_points = points.select("ticket", "features", strata)
    stratum_sizes = checkpoint_and_release_shuffle(
        stratum_points.groupBy("stratum").count()
    )

    fits = _starts(stratum_points, stratum_sizes, rules)
    for step in range(_CONCENTRATION_STEPS + 1):
        fits = _refit(
            stratum_points, fits, stratum_sizes, is_last=step == _CONCENTRATION_STEPS
        )
    stratum_moments = checkpoint_and_release_shuffle(
        fits.join(stratum_sizes, "stratum").select("stratum", "count", "moments")
    )
    origin_strata = lookup(
        points.select("language", "origin").distinct().select("origin", strata),
        stratum_moments,
        "stratum",
        "origin",
    )
    hierarchy = F.sort_array(F.collect_list(F.struct("level", "count", "moments")))
    blended = origin_strata.groupBy("origin").agg(
        F.arrow_udf(lambda batch: _blend_estimates(batch, rules), _ESTIMATE_SCHEMA)(
            hierarchy
        ).alias("fit")
    )
    return checkpoint_and_release_shuffle(blended.select("origin", "fit.*"))


def _starts(
    stratum_points: DataFrame, stratum_sizes: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute each stratum's initial estimate by pooling the inliers of its random shards."""

    def fit_shard(table: pa.Table) -> pa.Table:
        points = (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _DIMENSIONS)
        )
        return pa.table(
            {
                "stratum": table["stratum"][:1],
                "moments": [robust_moments(points, rules.seed)[_TRIL_INDICES]],
            }
        )

    shard_id = F.pmod("ticket", F.ceil(F.col("count") / rules.shard_rows)).alias(
        "shard"
    )
    sharded = lookup(
        stratum_points, stratum_sizes, "stratum", "ticket", stratum_sizes
    ).select("stratum", shard_id, "features")
    shard_fits = sharded.groupBy("stratum", "shard").applyInArrow(
        fit_shard, "stratum string, moments array<double>"
    )
    sums_sql = ", ".join(
        f"sum(moments[{index}])" for index in range(len(_TRIL_INDICES[0]))
    )
    return _solve_fits(
        shard_fits.groupBy("stratum").agg(F.expr(f"array({sums_sql}) AS moments"))
    )


def _refit(
    stratum_points: DataFrame, fits: DataFrame, stratum_sizes: DataFrame, is_last: bool
) -> DataFrame:
    """Run one concentration step on all points, or reweight if ``is_last``. Tasks sum moments per distance bin."""

    def update_moments(strata: pa.Array) -> pa.Array:
        updated = []
        for bins in strata:
            bin_moments = _unpack_moment_matrices(bins.values.field("moments"))
            distances = bins.values.field("squared").to_numpy()
            updated.append(
                (
                    reweight_shell_moments(bin_moments, distances)
                    if is_last
                    else concentrate_shell_moments(bin_moments)
                )[_TRIL_INDICES]
            )
        return to_list_array(updated)

    scored = _with_squared_distance(
        lookup(stratum_points, fits, "stratum", "ticket", stratum_sizes),
        F.col("features"),
    )
    terms = ["1D", *(f"features[{axis}]" for axis in range(_DIMENSIONS))]
    sums_sql = ", ".join(
        f"sum({terms[row]} * {terms[column]})" for row, column in zip(*_TRIL_INDICES)
    )
    binned = scored.groupBy(
        "stratum",
        F.floor(F.log1p(F.col("squared") * 8) * _BINS_PER_LOG_UNIT).alias("shell"),
    ).agg(F.avg("squared").alias("squared"), F.expr(f"array({sums_sql}) AS moments"))
    sorted_bins = F.sort_array(F.collect_list(F.struct("shell", "squared", "moments")))
    return _solve_fits(
        binned.groupBy("stratum").agg(
            F.arrow_udf(update_moments, "array<double>")(sorted_bins).alias("moments")
        )
    )


def _solve_fits(fits: DataFrame) -> DataFrame:
    def compute_estimates(moments: pa.Array) -> pa.Array:
        return _estimates_to_arrow(
            map(centre_and_whitener, _unpack_moment_matrices(moments))
        )

    estimates = fits.withColumn(
        "fit", F.arrow_udf(compute_estimates, _ESTIMATE_SCHEMA)("moments")
    )
    return checkpoint_and_release_shuffle(
        estimates.select("stratum", "moments", "fit.*")
    )


def _blend_estimates(hierarchies: pa.Array, rules: QualityRules) -> pa.Array:
    """Compute a shrinkage estimate for each (corpus, language, source) hierarchy.

    Small samples are not robust to their own outliers, so a stratum's weight rises steeply around ``credible_size``. A
    rare language may legitimately differ from the corpus, so its covariance is widened along that difference to avoid
    penalizing its documents.
    """
    estimates = []
    for hierarchy in hierarchies:
        (centre, covariance), *child_estimates = map(
            centre_and_covariance,
            _unpack_moment_matrices(hierarchy.values.field("moments")),
        )
        shrinkage_weights = 1 / (
            1
            + (hierarchy.values.field("count").to_numpy()[1:] / rules.credible_size)
            ** 4
        )
        for (child_centre, child_covariance), shrinkage, is_language in zip(
            child_estimates, shrinkage_weights, (True, False)
        ):
            shift_covariance = is_language * np.outer(
                centre - child_centre, centre - child_centre
            )
            centre = child_centre + shrinkage * (centre - child_centre)
            covariance = child_covariance + shrinkage * (
                covariance + shift_covariance - child_covariance
            )
        estimates.append((centre, compute_whitening_matrix(covariance)))
    return _estimates_to_arrow(estimates)


def _unpack_moment_matrices(moments: pa.Array) -> np.ndarray:
    packed = moments.flatten().to_numpy().reshape(len(moments), -1)
    matrices = np.zeros((len(packed), _DIMENSIONS + 1, _DIMENSIONS + 1))
    matrices[:, *_TRIL_INDICES] = matrices[:, *_TRIL_INDICES[::-1]] = packed
    return matrices


def _estimates_to_arrow(estimates: Iterable[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    centres, whiteners = zip(*estimates)
    columns = [
        to_list_array(centres),
        to_list_array([whitener.ravel() for whitener in whiteners]),
    ]
    return pa.StructArray.from_arrays(columns, ["centre", "whitener"])
