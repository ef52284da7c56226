"""Cleaning and validation for staged records that describe a time interval."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    floor,
    lag,
    lead,
    lit,
    min_by,
    when,
)

from starloom.functions.logic import all_not_null, first_matching_label, is_true
from starloom.functions.text import concat_with_space, word
from starloom.operators.joins import (
    SPLIT_COL,
    HotKeys,
    keys_with_split,
    skew_join,
    with_group_aggregates,
)
from starloom.operators.rows import dedupe_keep_first, delete_where, update_where


def impute_from_dimension(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    col: str,
    value: Column,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls in ``col`` with ``value``, an expression over the dimension row joined by ``on``.

    The dimension's ``extra_cols`` are also added, saving later steps a second join. Tables from
    :func:`~starloom.operators.joins.co_partition` are joined without another shuffle.
    """
    join_keys = keys_with_split(df, [on])
    lookup_df = dim.select(*join_keys, value.alias("_known"), *extra_cols)
    joined = (
        df.join(lookup_df, join_keys, "left")
        if SPLIT_COL in join_keys
        else skew_join(df, lookup_df, join_keys, "left")
    )
    return joined.withColumn(col, coalesce(col, "_known")).select(
        *df.columns, *extra_cols
    )


def normalize_name_order(df: DataFrame, col: str, cond: Column) -> DataFrame:
    """Where ``cond`` holds, replace a name containing a space with its first two words swapped."""
    return update_where(
        df,
        cond & F.col(col).contains(" "),
        {col: concat_with_space(word(col, 2), word(col, 1))},
    )


def name_matches(name_col: str, word_cols: Sequence[str]) -> Column:
    """Return whether the leading words of ``name_col`` equal the values of ``word_cols``; never null."""
    padded_name = concat(name_col, lit(" " * len(word_cols)))
    prefix = concat_ws(" ", *word_cols, lit(""))
    return is_true(padded_name.startswith(prefix) & ~concat(*word_cols).contains(" "))


def flag_identity_mismatch(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    flag_col: str,
    name_col: str,
    word_cols: Sequence[str],
) -> DataFrame:
    """Set ``flag_col`` to 1 unless ``name_col`` matches ``word_cols`` of the dimension row joined by ``on``."""
    joined = skew_join(df, dim.select(on, *word_cols), on, "left")
    return update_where(
        joined, ~name_matches(name_col, word_cols), {flag_col: lit(1)}
    ).select(df.columns)


def is_invalid_interval(start: str, end: str) -> Column:
    """Return whether either bound is null or the start is after the end; never null."""
    return ~is_true(F.col(start) <= F.col(end))


def flag_invalid_interval(
    df: DataFrame, start: str, end: str, flag_col: str
) -> DataFrame:
    """Set ``flag_col`` to 1 where the interval is invalid. Equal bounds are valid."""
    return update_where(df, is_invalid_interval(start, end), {flag_col: lit(1)})


def derive_duration(
    df: DataFrame, start: str, end: str, cond: Column, output_col: str
) -> DataFrame:
    """Where ``cond`` holds, set ``output_col`` to the duration rounded to the nearest minute. Bounds are in seconds."""
    return update_where(
        df, cond, {output_col: floor((F.col(end) - F.col(start) + 30) / 60).cast("int")}
    )


def derive_day_part(
    df: DataFrame,
    col: str,
    ranges: Mapping[str, tuple[int, int]],
    default: str,
    cond: Column,
    output_col: str,
) -> DataFrame:
    """Where ``cond`` holds, set ``output_col`` to the label of the first range containing ``col``, else ``default``."""
    day_part = first_matching_label(
        {label: F.col(col).between(*bounds) for label, bounds in ranges.items()}
    )
    return update_where(df, cond, {output_col: day_part.otherwise(default)})


def merge_split_records(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    cond: Column,
    order_by: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Where ``cond`` holds, impute one missing bound from a donor row with the same non-null keys.

    The donor is the row with the lowest ``order_by`` that has the bound; its id is added as
    ``donor``. If both bounds are missing, the start is filled when available, otherwise the end.
    Donors come from group aggregates, which avoids a pairwise self-join. For ``hot_keys``, see
    :func:`~starloom.operators.joins.with_group_aggregates`.
    """
    aggregates = {}
    for bound, fill_col in ((start, "_start"), (end, "_end")):
        donor_id = when(F.col(bound).isNotNull(), F.col(order_by))
        aggregates |= {
            fill_col: min_by(bound, donor_id),
            f"{fill_col}_donor": F.min(donor_id),
        }
    is_eligible = is_true(cond) & all_not_null(keys)
    should_fill_start = (
        is_eligible & F.col(start).isNull() & F.col("_start").isNotNull()
    )
    should_fill_end = (
        is_eligible
        & F.col(end).isNull()
        & F.col("_end").isNotNull()
        & ~should_fill_start
    )
    merged = with_group_aggregates(df, keys, aggregates, hot_keys).withColumns(
        {
            start: when(should_fill_start, F.col("_start")).otherwise(F.col(start)),
            end: when(should_fill_end, F.col("_end")).otherwise(F.col(end)),
            "donor": when(should_fill_start, F.col("_start_donor")).when(
                should_fill_end, F.col("_end_donor")
            ),
        }
    )
    return merged.select(*df.columns, "donor")


def is_partial_interval(keys: Sequence[str], start: str, end: str) -> Column:
    """Return whether a row has no null keys and exactly one non-null bound."""
    return all_not_null(keys) & (F.col(start).isNull() != F.col(end).isNull())


def match_partial_intervals(
    partial_df: DataFrame, keys: Sequence[str], start: str, end: str, order_by: str
) -> DataFrame:
    """Pair each start-only record with the next record of its key, if that is end-only and strictly later.

    Records are first deduplicated on the keys and bounds. Both records in a pair get both bounds and
    each other's id as ``partner``; ``opens`` marks the start record. For times of day in seconds,
    deduplication leaves at most two rows per key and second, which bounds the window partition size.
    """
    deduped = dedupe_keep_first(partial_df, [*keys, start, end], order_by)
    window = Window.partitionBy(*keys).orderBy(coalesce(start, end), order_by)
    next_end = lead(end).over(window)
    previous_start = lag(start).over(window)
    matches_next = next_end > F.col(start)
    matches_previous = previous_start < F.col(end)
    return deduped.withColumns(
        {
            "opens": F.col(start).isNotNull(),
            "partner": when(matches_next, lead(order_by).over(window)).when(
                matches_previous, lag(order_by).over(window)
            ),
            start: when(matches_previous, previous_start).otherwise(F.col(start)),
            end: when(matches_next, next_end).otherwise(F.col(end)),
        }
    )


def pair_split_records(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    cond: Column,
    order_by: str,
) -> DataFrame:
    """Where ``cond`` holds, pair partial intervals chronologically, so separate intervals of a key are not merged."""
    is_partial = cond & is_partial_interval(keys, start, end)
    paired = match_partial_intervals(df.filter(is_partial), keys, start, end, order_by)
    return delete_where(df, is_partial).unionByName(paired.select(df.columns))
