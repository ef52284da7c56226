"""Reduce an ordered log of value replacements to a net old-to-new mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from starloom.operators.joins import skew_join
from starloom.operators.ordering import Order, rank_in_groups
from starloom.sources.scratch import materialize, materialize_with_metrics

PAGE_SIZE = 1000


def compose_replacements(
    requests: DataFrame, key: str, order_by: Order, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Given rows (``key``, old, new), map each old value to its final value after applying its key's requests in order.

    Later requests see the effect of earlier ones. Each key's requests are reduced one page at a time.
    The result of a page is itself a set of replacements, so adjacent pages are then merged with
    joins, halving the page count on each iteration.
    """
    ranked = rank_in_groups(requests, [key], order_by, "rank_no")
    pages = ranked.groupBy(
        key, floor((col("rank_no") - 1) / page_size).alias("page")
    ).agg(sort_array(collect_list(struct("rank_no", "old", "new"))).alias("steps"))

    def apply_replacements(old: Column) -> Column:
        new = aggregate(
            "steps",
            old,
            lambda value, step: when(value == step["old"], step["new"]).otherwise(
                value
            ),
        )
        return struct(old.alias("old"), new.alias("new"))

    mappings = pages.select(
        key, "page", inline(transform(array_distinct("steps.old"), apply_replacements))
    )
    mappings, metrics = materialize_with_metrics(mappings, last_page=F.max("page"))
    for _ in range((metrics["last_page"] or 0).bit_length()):
        mappings = materialize(_merge_adjacent_pages(mappings, key))
    return mappings.filter(col("old") != col("new")).drop("page")


def _merge_adjacent_pages(mappings: DataFrame, key: str) -> DataFrame:
    earlier, later = (
        mappings.filter(col("page") % 2 == parity).withColumn(
            "page", shiftright("page", 1)
        )
        for parity in (0, 1)
    )
    later_lookup = later.select(
        key, "page", col("old").alias("new"), col("new").alias("newest")
    )
    composed = skew_join(
        earlier, later_lookup, [key, "page", "new"], "left"
    ).withColumn("new", coalesce("newest", "new"))
    return composed.drop("newest").unionByName(
        later.join(earlier, [key, "page", "old"], "left_anti")
    )
