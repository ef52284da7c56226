"""Resample sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target is first filled with full copies of all its documents. For the remaining words,
each document gets an inclusion probability, and those that reach 1 are always selected. The rest
are ranked by random odds divided by inclusion odds, and the lowest-ranked form the sample. The sample
size is measured in words, like the target, so it is off by at most half a document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starloom.llm.corpus import WORD_PATTERN, doc_id, text_or_empty
from starloom.llm.joins import (
    null_safe_key,
    broadcast_or_skew_join,
    lookup,
    materialize_with_size,
)
from starloom.llm.prefix_sums import with_prefix_sums
from starloom.operators.ordering import add_row_numbers
from starloom.sources.scratch import materialize, materialize_with_metrics

RANDOM_BITS = 52


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling parameters for a data mixture.

    ``weights`` is either a mapping from source to weight (omitted sources get 0) or a sequence of weights
    cycled over the sources in code point order, nulls last. The total target is ``budget`` times the corpus
    word count. Each source is capped at ``max_copies`` times its own word count, and the excess is
    redistributed to the others by weight. A document's probability of an extra copy is proportional to its
    word count raised to ``size_exponent``: 0 samples uniformly, and higher values favor longer texts.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    size_exponent: float = 0.5
    seed: int = 0

    def weight(self, source: Column, source_index: Column) -> Column:
        """Return a source's weight, looked up by name or by its zero-based ``source_index``."""
        if not isinstance(self.weights, Mapping):
            return lit([float(weight) for weight in self.weights])[
                source_index % len(self.weights)
            ]
        named_weights = {
            name: float(weight)
            for name, weight in self.weights.items()
            if name is not None
        }
        weight_map = create_map(
            *[lit(item) for pair in named_weights.items() for item in pair]
        ).cast("map<string, double>")
        return coalesce(
            when(source.isNull(), self.weights.get(None)).otherwise(weight_map[source]),
            lit(0.0),
        )


def count_copies(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute how many copies of each row the mixture contains.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target`` and ``copies``.

    The random draw depends only on the seed, id and text, so results are deterministic under any
    partitioning. Rows with the same id and text tie and get the same number of copies, which can overshoot
    a target. Documents with no words get only their source's full copies, and a source with no words gets none.
    """
    doc_stats_df = materialize(docs.select(_measurement_columns(config)))
    return _add_copy_counts(doc_stats_df, doc_stats_df, config).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Repeat each row of ``docs`` the number of times given by :func:`count_copies`. Copies keep their id."""
    doc_stats_df = materialize(docs.select(_measurement_columns(config)))
    copy_counts_df = _add_copy_counts(
        docs.select(*_measurement_columns(config), struct("*").alias("row")),
        doc_stats_df,
        config,
    )
    return copy_counts_df.select(
        "row", explode(array_repeat(lit(0), col("copies")))
    ).select("row.*")


def _measurement_columns(config: MixtureConfig) -> list[Column]:
    hash_bits = shiftrightunsigned(
        xxhash64(lit(config.seed), doc_id(), text_or_empty()), 64 - RANDOM_BITS
    )
    return [
        doc_id(),
        col("source").cast("string").alias("source"),
        null_safe_key("source").alias("group"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size"),
        ((hash_bits + 0.5) / (1 << RANDOM_BITS)).alias("draw"),
    ]


def _add_copy_counts(
    df: DataFrame, doc_stats_df: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Add a ``copies`` column to ``df``.

    The sample is computed on the narrow ``doc_stats_df`` and applied to ``df`` as a per-source rank cutoff.
    """
    quotas_df, quota_bytes = materialize_with_size(
        _compute_quotas(doc_stats_df, config)
    )
    inclusion_prob = least(lit(1.0), col("scale") * F.pow("size", config.size_exponent))
    rank = when(
        col("size") > 0,
        try_divide(
            col("draw") * (1 - inclusion_prob), (1 - col("draw")) * inclusion_prob
        ),
    )

    ranked_df = broadcast_or_skew_join(
        doc_stats_df, quotas_df, "group", "inner", quota_bytes
    ).withColumn("rank", rank)
    candidates_df = ranked_df.select("number", "rank", "size", "sample_end").dropna()
    cutoffs_df = (
        with_prefix_sums(candidates_df, ["number", "rank"], "size")
        .filter(col("sum_before") + col("size") / 2 <= col("sample_end"))
        .groupBy("number")
        .agg(F.max("rank").alias("last_rank"))
    )
    is_sampled = coalesce(rank <= col("last_rank"), lit(False))
    with_quotas_df = lookup(df, quotas_df.join(cutoffs_df, "number", "left"), "group")
    return with_quotas_df.withColumn(
        "copies", col("whole_copies") + is_sampled.cast("int")
    )


def _compute_quotas(doc_stats_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's target, full copy count, and the probability ``scale`` for sampling the remainder.

    ``sample_end`` is the word offset at which a source's sample ends when all sampled sources are concatenated.
    Window partitions hold one row per distinct size within a source. The number of sources is unbounded.
    """
    sizes_df = doc_stats_df.groupBy("group", "source", "size").agg(
        F.sum("size").alias("words")
    )
    sizes_df, metrics = materialize_with_metrics(sizes_df, words=F.sum("words"))
    sources_df = _compute_targets(
        sizes_df, config, config.budget * (metrics["words"] or 0)
    )
    source_size = col("source_size")
    target = col("target")
    remainder = col("remainder")
    sources_df = (
        sources_df.withColumn(
            "whole_copies", floor(target / greatest(source_size, lit(1))).cast("int")
        )
        .withColumn(
            "remainder", greatest(target - col("whole_copies") * source_size, lit(0.0))
        )
        .withColumn("lined_up", when(remainder > 0, source_size).otherwise(0))
    )
    sources_df, source_bytes = materialize_with_size(
        with_prefix_sums(sources_df, ["number"], "lined_up")
        .withColumn("sample_end", when(remainder > 0, col("sum_before") + remainder))
        .select(
            "group",
            "number",
            "source_size",
            "target",
            "whole_copies",
            "remainder",
            "sample_end",
        )
    )
    sampling_weight = col("words") * F.pow("size", config.size_exponent)
    return (
        broadcast_or_skew_join(sizes_df, sources_df, "group", "inner", source_bytes)
        .withColumn(
            "scale",
            _water_filling_level(
                ["group"], col("words"), sampling_weight, col("remainder")
            ),
        )
        .groupBy(sources_df.columns)
        .agg(coalesce(F.max("scale"), lit(0.0)).alias("scale"))
    )


def _compute_targets(
    sizes_df: DataFrame, config: MixtureConfig, budget: float
) -> DataFrame:
    """Compute each source's index in code point order (``number``), ``source_size`` and ``target``.

    Uses iterative water-filling: the level (words per unit of weight) is raised until no more sources
    reach their cap. Each iteration computes two sums over the sources.
    """
    sources_df = sizes_df.groupBy("group", "source").agg(
        F.sum("words").alias("source_size")
    )
    sources_df = add_row_numbers(
        sources_df, [asc_nulls_last("source")], "number", after=-1
    )
    weight = config.weight(col("source"), col("number"))
    capacity = config.max_copies * col("source_size")
    level = 0.0
    while True:
        is_capped = capacity <= level * weight
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources_df.withColumn("target", least(level * weight, capacity))
        level = next_level


def _water_filling_level(
    group_cols: Sequence[str], capacity: Column, weight: Column, budget: Column
) -> Column:
    """Return a candidate water-filling level for each row.

    The maximum over a group is the level at which ``min(capacity, level * weight)`` sums to ``budget``.
    Each row's candidate assumes that exactly the rows with a lower saturation level are at capacity.
    """
    saturation_level = try_divide(capacity, weight)
    ascending_window = Window.partitionBy(*group_cols).orderBy(
        saturation_level.asc_nulls_last()
    )
    saturated_capacity = F.sum(capacity).over(ascending_window) - F.sum(capacity).over(
        ascending_window.rangeBetween(0, 0)
    )
    return try_divide(
        budget - saturated_capacity,
        F.sum(weight).over(
            Window.partitionBy(*group_cols).orderBy(saturation_level.desc())
        ),
    )
