"""Skew-aware operators match their standard equivalents and spread hot keys across tasks."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import asc_nulls_last, col, desc, spark_partition_id

from starloom.operators import movelog
from starloom.operators.joins import fanout_join, repeated_join, skew_join
from starloom.operators.layout import DEFAULT_HOT_KEY_ROWS, HOT_KEY_SETTING
from starloom.operators.ordering import (
    join_top_n,
    asof_join_forward,
    add_row_numbers,
    rank_in_groups,
    top_per_group,
)
from starloom.operators.replacements import compose_replacements
from starloom.plans.games import expected_sql as games_sql
from starloom.sources.tables import read_table
from tests.support.compare import assert_same_rows, run_sql, tuples_of

pytestmark = pytest.mark.usefixtures("as_if_huge")

KEYS = (
    ["hot"] * 120
    + [None] * 30
    + ["hot on the right"] * 2
    + ["unmatched"] * 20
    + list("abcdefgh") * 2
)
ROWS = list(enumerate(Random(1).sample(KEYS, len(KEYS))))


@pytest.fixture
def left(spark):
    return spark.createDataFrame(ROWS, "n bigint, key string")


@pytest.fixture
def right(spark):
    keys = ["hot"] * 8 + ["hot on the right"] * 40 + [None, "a", "b", "z"]
    return spark.createDataFrame(list(enumerate(keys)), "m bigint, key string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(left, right, how):
    assert tuples_of(skew_join(left, right, "key", how)) == tuples_of(
        left.join(right, "key", how)
    )


def test_fanout_join_matches_standard_join(left, right):
    assert tuples_of(fanout_join(left, right, "key")) == tuples_of(
        left.join(right, "key")
    )


def test_repeated_join_matches_standard_join(left, right):
    with repeated_join(left, "key") as join:
        for how in ("inner", "left"):
            assert tuples_of(join(right, how)) == tuples_of(
                left.join(right, "key", how)
            )


@pytest.mark.parametrize("hot_side_first", [True, False])
def test_duplicate_rows_of_a_hot_key_are_spread_across_tasks(
    spark, many_partitions, hot_side_first
):
    sides = [
        spark.range(0, 6400, numPartitions=16).select(
            (col("id") < 0).cast("int").alias("key")
        ),
        spark.range(3).toDF("key"),
    ]
    joined_df = fanout_join(*(sides if hot_side_first else reversed(sides)), "key")
    rows_per_task = Counter(tuples_of(joined_df.select(spark_partition_id())))
    assert rows_per_task.total() == 6400
    assert max(rows_per_task.values()) < 6400 / 2


def test_hot_key_from_a_single_partition_is_spread_across_tasks(spark, many_partitions):
    skewed_df = spark.range(0, 6400, numPartitions=1).withColumn(
        "key", (col("id") < 0).cast("int")
    )
    joined_df = skew_join(skewed_df, spark.range(3).toDF("key"), "key", "left")
    assert (
        max(Counter(tuples_of(joined_df.select(spark_partition_id()))).values())
        < 6400 / 3
    )


def test_row_numbers_are_consecutive_across_partitions(left, many_partitions):
    numbered_df = add_row_numbers(
        left, [asc_nulls_last("key"), desc("n")], "number", after=100
    )
    sorted_rows = sorted(ROWS, key=lambda row: (row[1] is None, row[1] or "", -row[0]))
    assert tuples_of(numbered_df, "number", "n") == [
        (number, n) for number, (n, _) in enumerate(sorted_rows, start=101)
    ]


def test_key_skewed_only_by_join_fanout_is_spread_across_tasks(spark, many_partitions):
    spark.conf.set(HOT_KEY_SETTING, DEFAULT_HOT_KEY_ROWS)
    left, right = (
        spark.range(6000).selectExpr(f"id AS {name}", "int(id < 0) AS key")
        for name in "ab"
    )
    rows_per_task = dict(
        tuples_of(fanout_join(left, right, "key").groupBy(spark_partition_id()).count())
    )
    assert sum(rows_per_task.values()) == 6000**2
    assert max(rows_per_task.values()) < 6000**2 / 2


def test_rank_and_top_n_per_group(left, many_partitions):
    groups = {
        key: [n for n, row_key in ROWS if row_key == key] for key in set(KEYS) - {None}
    }
    ranks = sorted(
        (key, n, rank, len(group))
        for key, group in groups.items()
        for rank, n in enumerate(group, start=1)
    )
    assert (
        tuples_of(
            rank_in_groups(left.dropna(), ["key"], ["n"], "rank"),
            "key",
            "n",
            "rank",
            "group_size",
        )
        == ranks
    )
    top_df = top_per_group(left.dropna(), ["key"], ["n"], 3)
    assert tuples_of(top_df, "key", "n", "rank_no") == [
        row[:3] for row in ranks if row[2] <= 3
    ]


def test_join_top_n_applies_per_row_limits(spark, left, many_partitions):
    limits = [("hot", 1), ("hot", 50), ("a", 9), ("missing", 2)]
    top_df = join_top_n(
        spark.createDataFrame(limits, "key string, wanted int"),
        left,
        "key",
        ["n"],
        col("wanted"),
    )
    expected = [
        (key, limit, n)
        for key, limit in limits
        for n in [n for n, row_key in ROWS if row_key == key][:limit]
    ]
    assert tuples_of(top_df) == sorted(expected)


def test_forward_asof_join_matches_across_blocks(left, many_partitions):
    matched_df = asof_join_forward(
        left, left.filter("n % 23 = 0"), ["key"], "n", "next"
    )
    matches = {
        n: [
            m for m, row_key in ROWS if key and row_key == key and m > n and m % 23 == 0
        ]
        for n, key in ROWS
    }
    assert tuples_of(matched_df, "n", "next.n") == [
        (n, candidates[0]) for n, candidates in matches.items() if candidates
    ]


def test_replacements_compose_across_pages(spark):
    rng = Random(2)
    requests = [
        (
            rng.choice("kkkj"),
            n,
            rng.choice("abcdefghijklmn"),
            rng.choice("abcdefghijklmn"),
        )
        for n in range(30)
    ]
    final_values = {(key, old): old for key, _, old, _ in requests}
    for key, _, old, new in requests:
        final_values = {
            start: new if (start[0], value) == (key, old) else value
            for start, value in final_values.items()
        }
    composed_df = compose_replacements(
        spark.createDataFrame(requests, "key string, n int, old string, new string"),
        "key",
        ["n"],
        page_size=5,
    )
    assert tuples_of(composed_df, "key", "old", "new") == sorted(
        (*start, value) for start, value in final_values.items() if value != start[1]
    )


def test_long_game_validation_matches_reference_sql(spark, tables_named):
    tables = tables_named("awkward")
    validated_df = movelog.validate_move_log(
        read_table(spark, tables, "game_moves"), long_game_rows=12
    )
    expected = run_sql(tables, games_sql.VALIDATED_MOVES)
    assert_same_rows(validated_df.select(expected.column_names), expected.to_pylist())
