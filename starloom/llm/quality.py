"""Quality filtering: two heuristic checks, then robust multivariate outlier detection per language and source.

Each document is mapped to a feature vector of transformed text statistics. A minimum covariance
determinant (MCD) estimate models each language and source without being skewed by low-quality
documents, and documents with too large a Mahalanobis distance are rejected. The statistics of a
short text are noisy, so its sampling variance is added to the covariance; the longer the text, the
more the fitted covariance dominates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    avg,
    col,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.llm.corpus import WORD_PATTERN, row_key, text_or_empty, extract_words
from starloom.llm.joins import null_safe_key, lookup, split_by_bitmap_filter
from starloom.llm.robust_distance import (
    chi_square_quantile,
    fit_mcd,
    reweight,
    shrink_toward_parents,
    add_noise_variance,
    with_squared_distance,
)
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_non_letters",
)
# ID of the cohort that contains all documents.
GLOBAL_COHORT = 0
# The ridge term is this fraction of the corpus's mean sampling variance, which is 1 / (4 n) for a sample of size n.
RIDGE_FRACTION = 0.25


class Feature(NamedTuple):
    """A feature's SQL ``formula``, sample size column (``units``) and per-text sampling variance (``chance``)."""

    formula: str
    units: str
    chance: str


# The arcsine square root transform stabilises the variance of a proportion. Capitals and digits cluster in
# whole words, so their sampling variance uses the word count. Repetition occurs by line and is never treated as noise.
FEATURES = (
    Feature("ln(word_chars / n_words)", "word_chars", "0.25D / n_words"),
    Feature("asin(sqrt(n_symbols / word_chars))", "word_chars", "0.25D / word_chars"),
    Feature("asin(sqrt(n_upper / word_chars))", "word_chars", "0.25D / n_words"),
    Feature("asin(sqrt(n_non_letters / word_chars))", "word_chars", "0.25D / n_words"),
    Feature("asin(sqrt(n_repeat_words / n_words))", "n_lines", "0D"),
    Feature("asin(sqrt(n_dup_lines / n_lines))", "n_lines", "0D"),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A document fails the heuristic checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated trigrams. The remaining documents are fitted
    with MCD support fraction ``support`` and rejected if their distance exceeds the ``coverage``
    quantile for a normal population. Each (language, source) model is shrunk towards its language
    model, which is shrunk towards the global model. Shrinkage is 50% at ``even_cohort`` distinct
    feature vectors, stronger for smaller cohorts and weaker for larger ones.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    coverage: float = 1 - 1e-8
    even_cohort: int = 20


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, the robust ``distance`` and ``kept`` for each row.

    A text that is null or has no words gets zero counts and fails the heuristic checks. Rows that
    fail them have a null distance. Feature vectors are deduplicated before fitting so that many
    copies cannot dominate the model; duplicate rows get the same result. Null languages and sources
    form their own cohorts.
    """
    return _apply_rules(docs, rules).select(
        "key.doc_id", *COUNT_COLUMNS, "base_failed", "distance", "kept"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, preserving duplicates."""
    rejected = materialize(_apply_rules(docs, rules).select("key", "kept")).filter(
        ~col("kept")
    )
    candidates, accepted = split_by_bitmap_filter(
        docs.select(row_key("lang", "source"), struct("*").alias("row")), rejected
    )
    return accepted.unionByName(candidates.join(rejected, "key", "left_anti")).select(
        "row.*"
    )


def _apply_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = col("n_words")
    base_failed = (n_words < max(rules.min_words, 1)) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    feature_cols = {
        f"x{i}": when(~base_failed, expr(feature.formula))
        for i, feature in enumerate(FEATURES)
    }
    text_stats = materialize(_compute_text_counts(docs)).withColumns(
        {"base_failed": base_failed, **feature_cols}
    )

    vectors, min_stddevs = _materialize_distinct_vectors(
        text_stats.filter(~base_failed), list(feature_cols)
    )
    points = vectors.select(
        explode(array("origin", "language", lit(GLOBAL_COHORT))).alias("cohort"),
        *feature_cols,
    )
    models = materialize(
        reweight(points, fit_mcd(points, min_stddevs, rules.support), min_stddevs)
    )
    language_models = shrink_toward_parents(
        models,
        models,
        _build_cohort_hierarchy(
            vectors, "language", lit(GLOBAL_COHORT), rules.even_cohort
        ),
    )
    origin_models = shrink_toward_parents(
        models,
        language_models,
        _build_cohort_hierarchy(vectors, "origin", col("language"), rules.even_cohort),
    )
    with_models = lookup(
        text_stats,
        origin_models.withColumnRenamed("cohort", "origin"),
        "origin",
        "left",
    )
    release_materialized(vectors, models)

    noise_variances = [
        f"if(base_failed, NULL, {feature.chance})" for feature in FEATURES
    ]
    distances = with_squared_distance(
        add_noise_variance(with_models, noise_variances), len(FEATURES)
    )
    is_inlier = col("squared_distance") <= chi_square_quantile(
        rules.coverage, len(FEATURES)
    )
    return distances.withColumns(
        {
            "distance": F.round(sqrt("squared_distance"), 6),
            "kept": ~base_failed & is_inlier,
        }
    )


def _materialize_distinct_vectors(
    text_stats: DataFrame, feature_cols: list[str]
) -> tuple[DataFrame, list[float]]:
    """Materialize each origin's distinct feature vectors and derive each feature's minimum standard deviation."""
    sample_size_cols = sorted({feature.units for feature in FEATURES})
    vectors = text_stats.groupBy("origin", "language", *feature_cols).agg(
        *[F.min(name).alias(name) for name in sample_size_cols]
    )
    vectors, variances = materialize_with_metrics(
        vectors, **{name: avg(0.25 / col(name)) for name in sample_size_cols}
    )
    # Round so that results do not depend on floating-point summation order.
    return vectors, [
        round(math.sqrt(RIDGE_FRACTION * (variances[feature.units] or 1)), 8)
        for feature in FEATURES
    ]


def _build_cohort_hierarchy(
    vectors: DataFrame, cohort_col: str, parent: Column, half_weight_size: int
) -> DataFrame:
    """Return each ``cohort`` with its ``parent`` and the weight given to its own model (``trust``).

    The weight initially grows quadratically with cohort size; otherwise a few low-quality documents
    could pass by defining their own model.
    """
    weight = 1 / (1 + (half_weight_size / count("*")) ** 2)
    return vectors.groupBy(col(cohort_col).alias("cohort")).agg(
        F.max(parent).alias("parent"), weight.alias("trust")
    )


def _compute_text_counts(docs: DataFrame) -> DataFrame:
    """Compute each text's ``COUNT_COLUMNS`` and its ``language`` and ``origin`` hashes, without a shuffle."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = docs.select(
        row_key("lang", "source"),
        xxhash64(null_safe_key("lang")).alias("language"),
        xxhash64(null_safe_key("lang", "source")).alias("origin"),
        text_or_empty(),
        extract_words(text_or_empty()).alias("words"),
    )
    prepared = tokenized.withColumn("windows", _sorted_trigrams(words)).withColumns(
        {
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            "n_repeat_words": _count_repeated_words(col("windows")),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": col("n_repeat_words"),
        "n_lines": size(lines),
        "n_upper": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
    }
    return prepared.select(
        "key",
        "language",
        "origin",
        *[counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS],
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams as (``words``, ``start``) structs, sorted so that duplicates are adjacent."""
    n_trigrams = greatest(size(words) - 2, lit(0))
    trigrams = arrays_zip(*[F.slice(words, start, n_trigrams) for start in (1, 2, 3)])
    starts = F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams)
    return sort_array(arrays_zip(trigrams.alias("words"), starts.alias("start")))


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the words covered by a repeated trigram. ``trigrams`` must be sorted."""

    def is_repeated(trigram: Column, index: Column) -> Column:
        previous = get(trigrams, index - 1)
        following = get(trigrams, index + 1)
        return (trigram["words"] == previous["words"]) | (
            trigram["words"] == following["words"]
        )

    word_positions = transform(
        F.filter(trigrams, is_repeated),
        lambda trigram: sequence(trigram["start"], trigram["start"] + 2),
    )
    return size(array_distinct(flatten(word_positions)))
