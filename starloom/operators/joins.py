"""Skew-resistant joins for data in which one key holds a large share of the rows.

Adaptive query execution also splits skewed partitions, but not when a side comes directly from an
aggregation, which is the usual case here. Hot keys are therefore salted: their rows are distributed
over several splits, and only the matching rows on the other side are replicated. Small inputs, and
joins within Spark's broadcast threshold, use a plain join.

Hot keys are detected from a small sample of the key columns. The sample only affects partitioning;
every row contributes to the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starloom.operators.layout import (
    fits_broadcast,
    fits_in_task,
    get_hot_key_threshold,
    is_large,
    get_shuffle_partitions,
    estimate_task_count,
)
from starloom.sources.scratch import materialize

# Any key outside the 1,000 most frequent holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
# Expected number of sampled rows for a key right at the hot key threshold.
SAMPLES_PER_HOT_KEY = 100
# Splits are hashed to tasks at random, so use several per task to even out collisions.
SPLITS_PER_TASK = 4
# Emitting this many joined rows costs a task about as much as reading one input row.
OUTPUT_ROWS_PER_INPUT_ROW = 100
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 20
# Salt column that identifies the split of a key in pre-partitioned DataFrames.
SPLIT_COL = "_piece"

HotKeySource = DataFrame | Callable[[], Mapping[int, int]]


@dataclass(frozen=True)
class HotKeys:
    """A set of hot keys; ``pieces`` maps each one's ``key_hash`` value to its number of splits."""

    key_hash: Column
    pieces: Mapping[int, int] = field(default_factory=dict)

    @property
    def condition(self) -> Column:
        """Whether a row has a hot key; never null."""
        return self.key_hash.isin(list(self.pieces))

    @property
    def pieces_of_row(self) -> Column:
        """The number of splits for a row's key; 1 unless the key is hot."""
        if not self.pieces:
            return lit(1)
        splits_by_hash = F.expr(
            f"map({', '.join(f'{key}L, {count}' for key, count in self.pieces.items())})"
        )
        return when(self.condition, splits_by_hash[self.key_hash]).otherwise(1)

    def split(self, df: DataFrame) -> list[tuple[DataFrame, HotKeys]]:
        """Split ``df`` into non-hot rows and, if there are hot keys, hot rows, each paired with its hot keys."""
        non_hot = df.filter(~self.condition), HotKeys(self.key_hash)
        return (
            [non_hot, (df.filter(self.condition), self)] if self.pieces else [non_hot]
        )


def find_hot_keys(df: DataFrame, keys: Sequence[Column | str]) -> HotKeys:
    """Sample ``df`` to find the most frequent keys that have more rows than one task should process."""
    hot_threshold = get_hot_key_threshold(df.sparkSession)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    min_samples = min(SAMPLES_PER_HOT_KEY, hot_threshold)
    key_hash = xxhash64(*keys)
    sample_counts = (
        df.sample(min_samples / hot_threshold, seed=0)
        .groupBy(key_hash.alias("key"))
        .count()
    )
    top_keys = (
        sample_counts.filter(col("count") >= min_samples)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return HotKeys(
        key_hash,
        {
            key: SPLITS_PER_TASK * min(count // min_samples, num_partitions)
            for key, count in top_keys
        },
    )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of ``df``, so neither side is broadcast through the driver.

    Spark estimates a stored table's size from its files, and highly compressible data is many times larger in memory.
    """
    return df.hint("merge")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: HotKeySource | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run ``left.join(right, on, how)`` where the left side may have hot keys and the right side has none.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``left`` is expensive to compute,
    pass as ``like`` an upstream DataFrame with the same hot keys, or a function returning their split counts.
    If ``may_broadcast`` is false, :func:`force_shuffle_join` shuffles both sides regardless of estimated size.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported join type {how!r}")
    keys = _as_list(on)
    right = right if may_broadcast else force_shuffle_join(right)
    if not is_large(left) or (may_broadcast and fits_broadcast(right)):
        return left.join(right, keys, how)
    typed_keys = _cast_keys_like(left, keys)
    hot_keys = (
        HotKeys(xxhash64(*typed_keys), like())
        if callable(like)
        else find_hot_keys(like or left, typed_keys)
    )
    return _salted_join(left, hot_keys, right, HotKeys(hot_keys.key_hash), keys, how)


def id_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, right_row_count: int
) -> DataFrame:
    """Run ``left.join(right, on, how)`` on ids, which are never skewed, given an approximate ``right_row_count``.

    Ids compress so well that Spark would broadcast millions of them. If the right side does not fit in one
    task, both sides are repartitioned for a shuffle hash join, which streams the left side without sorting it.
    """
    if fits_in_task(left.sparkSession, right_row_count):
        return left.join(right, list(on), how)
    num_partitions = estimate_task_count(left.sparkSession, right_row_count)
    return left.repartition(num_partitions, *on).join(
        right.repartition(num_partitions, *on).hint("shuffle_hash"), list(on), how
    )


def co_partition(
    df: DataFrame, build_df: DataFrame, key: str, split_by: str, num_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``SPLIT_COL`` to both sides and repartition ``df`` once for a join and the aggregations that follow.

    Hot keys are split by the hash of ``split_by``, so rows with the same ``key`` and ``split_by`` stay together,
    and the matching ``build_df`` rows are replicated to every split. Joining or grouping on ``key`` via
    :func:`keys_with_split` does not shuffle ``df`` again. The join does not sort it either: each task builds a
    hash table from ``build_df``, so ``num_partitions`` must account for those rows too.
    """
    build_df = build_df.hint(
        "broadcast" if fits_broadcast(build_df) else "shuffle_hash"
    )
    num_splits = find_hot_keys(df, _cast_keys_like(df, [key])).pieces_of_row
    salted = df.withColumn(SPLIT_COL, pmod(F.hash(split_by), num_splits))
    return salted.repartition(num_partitions, key, SPLIT_COL), build_df.withColumn(
        SPLIT_COL, explode(sequence(lit(0), num_splits - 1))
    )


def repartition_groups(df: DataFrame, keys: Sequence[str], split_by: str) -> DataFrame:
    """Repartition ``df`` if it does not fit in one task, ahead of grouping by ``keys`` via :func:`keys_with_split`.

    Hot groups are split by the hash of ``split_by`` and yield one partial result per split, which the caller must merge.
    """
    row_count = df.count()
    if fits_in_task(df.sparkSession, row_count):
        return df
    salted = df.withColumn(
        SPLIT_COL, pmod(F.hash(split_by), find_hot_keys(df, keys).pieces_of_row)
    )
    return salted.repartition(
        estimate_task_count(df.sparkSession, row_count), *keys, SPLIT_COL
    )


def keys_with_split(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return ``keys``, plus ``SPLIT_COL`` if :func:`co_partition` or :func:`repartition_groups` added it to ``df``."""
    return [*keys, SPLIT_COL] if SPLIT_COL in df.columns else list(keys)


def fanout_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join, salting each key with too many input or output rows on its larger side."""
    keys, sides = _as_list(on), (left, right)
    if not any(map(is_large, sides)) or any(map(fits_broadcast, sides)):
        return left.join(right, keys)
    hot_threshold = get_hot_key_threshold(left.sparkSession)
    num_partitions = get_shuffle_partitions(left.sparkSession)
    fraction = min(SAMPLES_PER_HOT_KEY, hot_threshold) / hot_threshold
    key_hash = xxhash64(*_cast_keys_like(left, keys))
    samples = [
        side.sample(fraction, seed=i).select(
            key_hash.alias("key"), lit(i).alias("side")
        )
        for i, side in enumerate(sides)
    ]
    left_count, right_count = (count_if(col("side") == i) / fraction for i in range(2))
    cost = greatest(
        left_count, right_count, left_count * right_count / OUTPUT_ROWS_PER_INPUT_ROW
    )
    key_stats = (
        samples[0]
        .union(samples[1])
        .groupBy("key")
        .agg(left_count < right_count, (cost / hot_threshold).alias("tasks"))
    )
    splits_by_side = {}, {}
    for key, larger_side, required_tasks in (
        key_stats.filter("tasks >= 1").orderBy(desc("tasks")).take(MAX_HOT_KEYS)
    ):
        splits_by_side[larger_side][key] = SPLITS_PER_TASK * int(
            min(required_tasks, num_partitions)
        )
    return _salted_join(
        left,
        HotKeys(key_hash, splits_by_side[0]),
        right,
        HotKeys(key_hash, splits_by_side[1]),
        keys,
        "inner",
    )


def filter_by_keys(
    df: DataFrame,
    key: Column,
    keys_df: DataFrame,
    min_key_count: int = 0,
    max_row_count: float = inf,
) -> DataFrame:
    """Return the rows whose ``key`` is in the single column of ``keys_df``, dropping most others before any shuffle.

    A small key set is broadcast directly. A large one is broadcast as a Bloom filter of bounded size, and
    only the rows that pass it are shuffled for an exact comparison.

    Pass ``min_key_count`` and ``max_row_count`` if the row counts are known. This prevents a large key set from
    being treated as small because its files are, and skips the Bloom filter when there are at least as many keys as rows.
    """
    keyed = df.withColumn("_key", key)
    keys_df = keys_df.toDF("_key")
    has_many_keys = not fits_in_task(df.sparkSession, min_key_count)
    if not has_many_keys and not is_large(keys_df) and fits_broadcast(keys_df):
        return keyed.join(keys_df, "_key", "left_semi").select(df.columns)
    if has_many_keys and max_row_count <= min_key_count:
        return skew_join(keyed, keys_df.distinct(), "_key", may_broadcast=False).select(
            df.columns
        )
    key_hash = xxhash64("_key")
    word_index = pmod(shiftright(key_hash, 12), lit(BLOOM_FILTER_WORDS)).alias("_word")
    first_bit, second_bit = (
        F.expr(f"shiftleft(1L, int(shiftright(xxhash64(_key), {shift}) & 63))")
        for shift in (0, 6)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys_df.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    prefiltered = (
        keyed.select("*", word_index)
        .join(broadcast(bloom_filter), "_word")
        .filter(col("_bits").bitwiseAND(mask) == mask)
    )
    # Use an inner join: Spark would push a semi join below the Bloom filter, as it would any semi or anti join on the result.
    return skew_join(prefiltered, keys_df.distinct(), "_key", like=keyed).select(
        df.columns
    )


def filter_to_range(history: DataFrame, recent: DataFrame, column: str) -> DataFrame:
    """Filter ``history`` to the min/max range of ``column`` in ``recent``; the predicate is pushed down to the scan."""
    return history.filter(
        col(column).between(*recent.agg(F.min(column), F.max(column)).first())
    )


def join_lookups(
    df: DataFrame, lookups: Sequence[tuple[DataFrame, str]], how: str = "inner"
) -> DataFrame:
    """Join each (table, join key) lookup in turn, detecting hot keys in ``df`` rather than in the intermediate joins."""
    joined = df
    for lookup_df, join_key in lookups:
        joined = skew_join(
            joined,
            lookup_df,
            join_key,
            how,
            like=df if join_key in df.columns else None,
        )
    return joined


def mark_matches(
    df: DataFrame, keys_df: DataFrame, flag_col: str, like: HotKeySource | None = None
) -> DataFrame:
    """Add the boolean ``flag_col``: whether a row matches ``keys_df``, which must be distinct, on all its columns."""
    marked = skew_join(
        df, keys_df.withColumn(flag_col, lit(True)), keys_df.columns, "left", like
    )
    return marked.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the group's aggregates to every row, treating null keys as equal.

    Non-hot groups use a window, which costs one shuffle. Hot groups are aggregated across tasks and
    joined back with a salted join. To avoid an extra pass over ``df``, pass ``hot_keys`` detected in an
    upstream DataFrame on any subset of the keys.
    """
    hot_keys = hot_keys or find_hot_keys(df, keys)
    window_exprs = {
        name: expr.over(Window.partitionBy(*keys)) for name, expr in aggregates.items()
    }
    if not hot_keys.pieces:
        return df.withColumns(window_exprs)
    hot_df = materialize(df.filter(hot_keys.condition)).withColumn(
        "_group", struct(*keys)
    )
    aggregated = hot_df.groupBy("_group").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    hot_groups = find_hot_keys(hot_df, ["_group"])
    joined = _salted_join(
        hot_df, hot_groups, aggregated, HotKeys(hot_groups.key_hash), ["_group"], "left"
    )
    return (
        df.filter(~hot_keys.condition)
        .withColumns(window_exprs)
        .unionByName(joined.drop("_group"))
    )


@contextmanager
def repeated_join(left: DataFrame, key: str) -> Iterator[Callable[..., DataFrame]]:
    """Prepare a materialized table once for repeated joins in a loop, and yield ``join(right, how="inner")``.

    A large table is salted, partitioned, sorted and cached, so that each join shuffles only
    ``right``. If an executor is lost, its cached partitions are recomputed from the materialized table.
    """
    keys, no_hot_keys = [key], HotKeys(xxhash64(key))
    hot_keys = find_hot_keys(left, keys) if is_large(left) else no_hot_keys
    if hot_keys.pieces:
        left, keys = _with_salt(left, split=hot_keys, replicate=no_hot_keys), [
            key,
            "_salt",
        ]
    left = (
        left.repartition(*keys).sortWithinPartitions(*keys) if is_large(left) else left
    ).persist()

    def join(right: DataFrame, how: str = "inner") -> DataFrame:
        salted_right = (
            _with_salt(right, split=no_hot_keys, replicate=hot_keys)
            if hot_keys.pieces
            else right
        )
        return left.join(salted_right, keys, how).drop("_salt")

    try:
        yield join
    finally:
        left.unpersist()


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _cast_keys_like(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Cast the join keys to their types in ``df``, since equal keys hash equally only if their types match."""
    return [col(key).try_cast(df.schema[key].dataType.simpleString()) for key in keys]


def _salted_join(
    left: DataFrame,
    left_hot_keys: HotKeys,
    right: DataFrame,
    right_hot_keys: HotKeys,
    keys: list[str],
    how: str,
) -> DataFrame:
    if not left_hot_keys.pieces and not right_hot_keys.pieces:
        return left.join(right, keys, how)
    salted_left = _with_salt(left, split=left_hot_keys, replicate=right_hot_keys)
    salted_right = _with_salt(right, split=right_hot_keys, replicate=left_hot_keys)
    return salted_left.join(salted_right, [*keys, "_salt"], how).drop("_salt")


def _with_salt(df: DataFrame, split: HotKeys, replicate: HotKeys) -> DataFrame:
    # A row's ids and input partition are stable across task retries; the partition id distinguishes duplicate rows.
    id_cols = [name for name, dtype in df.dtypes if dtype == "bigint"]
    salt = (
        pmod(F.hash(spark_partition_id(), *id_cols), split.pieces_of_row)
        if split.pieces
        else lit(0)
    )
    salted = df.withColumn("_salt", salt)
    if not replicate.pieces:
        return salted
    return salted.withColumn(
        "_salt", explode(sequence("_salt", col("_salt") + replicate.pieces_of_row - 1))
    )
