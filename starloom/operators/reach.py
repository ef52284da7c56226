"""Exact counts of a candidate's followers who have any of a set of traits, and top-k queries over those counts.

A *reach* is a sorted set of traits, and peers with identical traits form an equivalence *class*.
Joining every reach to every class is quadratic, so two optimizations are used. First, only candidates
that can be in a reach's top k are scored, using the threshold algorithm of Fagin, Lotem and Naor
("Optimal Aggregation Algorithms for Middleware", 2001). Second, a candidate with more follower
classes than the reach has subsets is scored by inclusion-exclusion over those subsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bit_count,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    getbit,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    size,
    when,
    xxhash64,
)

from starloom.operators.joins import fanout_join, skew_join
from starloom.operators.layout import spread
from starloom.operators.ordering import rank_in_groups
from starloom.operators.rows import select_as, union_all
from starloom.session import run_in_parallel
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

LOOKUP_KEYS = ["reach", "candidate_id"]
# Each iteration of the threshold algorithm multiplies the scan depth into the per-trait rankings by this factor.
DEPTH_GROWTH_FACTOR = 4
# Larger sets are compared directly, because all subsets of a set are enumerated in a single row.
MAX_SUBSET_TRAITS = 20


class SharedSupport:
    """Follower counts precomputed from ``follows`` (peer, candidate_id) and ``peer_traits`` (peer, traits).

    Candidates with at most ``class_threshold`` follower classes are always scored class by class.
    """

    def __init__(
        self, peer_traits: DataFrame, follows: DataFrame, class_threshold: int
    ) -> None:
        self._classes = materialize(
            skew_join(follows, peer_traits, "peer")
            .groupBy("traits", "candidate_id")
            .count()
        )
        max_set_size = least(floor(log2(F.count("*"))), lit(MAX_SUBSET_TRAITS))
        max_set_size = (
            when(F.count("*") > class_threshold, max_set_size)
            .otherwise(0)
            .alias("widest")
        )
        candidates = self._classes.groupBy("candidate_id").agg(
            F.sum("count").alias("most"), max_set_size
        )
        by_trait = self._classes.withColumn("trait", explode("traits")).groupBy(
            "trait", "candidate_id"
        )
        by_trait, order_by = by_trait.agg(F.sum("count").alias("score")), [
            desc("score"),
            "candidate_id",
        ]
        self._candidates, self._rankings = run_in_parallel(
            follows.sparkSession,
            lambda: materialize(candidates),
            lambda: materialize(rank_in_groups(by_trait, ["trait"], order_by, "place")),
        )

    def ceilings(self) -> DataFrame:
        """Return ``most``, the upper bound on each candidate's score for any reach."""
        return self._candidates.select("candidate_id", "most")

    def leaders(self, queries: DataFrame) -> DataFrame:
        """Return a superset of the top ``need`` scores for each distinct (reach, need), breaking ties by lowest id.

        Each iteration scores the new candidates in a prefix of each trait's ranking. An unseen candidate scores at
        most the sum of the prefixes' last scores, so a reach is complete once enough candidates beat that threshold.
        A single-trait reach needs no iteration, since the prefix of that trait's ranking is its result.
        """
        depth = 1
        margin = col("score") - col("ceiling")
        is_single_trait = size("reach") == 1
        initial_entries, metrics = materialize_with_metrics(
            self._heads(queries, depth), several=count_if(~is_single_trait)
        )
        score_dfs = [
            initial_entries.filter(is_single_trait).select(*LOOKUP_KEYS, "score")
        ]
        entries = initial_entries.filter(~is_single_trait)
        if not metrics["several"]:
            return score_dfs[0]
        while True:
            pairs = entries.select(LOOKUP_KEYS).distinct()
            score_dfs.append(
                materialize(
                    self.count(
                        pairs.join(union_all(score_dfs), LOOKUP_KEYS, "anti")
                        if depth > 1
                        else pairs
                    )
                )
            )
            is_cutoff = (col("place") == col("need") * depth) & (
                col("place") < col("group_size")
            )
            thresholds = entries.filter(is_cutoff).groupBy("reach", "need")
            thresholds = thresholds.agg(
                F.sum("score").alias("ceiling"), F.max("candidate_id").alias("last_id")
            )
            confirmed_count = count_if(
                (margin > 0) | ((margin == 0) & (col("candidate_id") <= col("last_id")))
            )
            progress = (
                union_all(score_dfs)
                .join(thresholds, "reach")
                .groupBy("reach", "need")
                .agg(confirmed_count.alias("safe"))
            )
            queries, metrics = materialize_with_metrics(
                progress.filter("safe < need").drop("safe")
            )
            release_materialized(entries)
            if not metrics["rows"]:
                return union_all(score_dfs)
            depth *= DEPTH_GROWTH_FACTOR
            entries = materialize(self._heads(queries, depth))

    def count(self, pairs: DataFrame) -> DataFrame:
        """Score distinct (reach, candidate_id) pairs by counting followers with any trait in the reach. Zeros may be omitted."""
        pairs, metrics = materialize_with_metrics(
            pairs, several=count_if(size("reach") > 1)
        )
        single_trait_pairs = pairs.filter(size("reach") == 1).withColumn(
            "trait", col("reach")[0]
        )
        single_trait_scores = single_trait_pairs.join(
            self._rankings, ["trait", "candidate_id"]
        ).select(*LOOKUP_KEYS, "score")
        if not metrics["several"]:
            return single_trait_scores

        pairs = skew_join(pairs, self._candidates.drop("most"), "candidate_id")
        helper_cols = {
            "narrow": size("reach") <= col("widest"),
            "pair": monotonically_increasing_id(),
        }
        multi_trait_pairs = spread(
            pairs.filter(size("reach") > 1), "reach"
        ).withColumns(helper_cols)
        multi_trait_pairs, metrics = materialize_with_metrics(
            multi_trait_pairs, narrow=count_if("narrow")
        )
        classes = skew_join(
            self._classes,
            multi_trait_pairs.select("candidate_id", "widest").distinct(),
            "candidate_id",
        )
        classes = classes.withColumn("narrow", size("traits") <= col("widest"))
        terms = [class_terms(multi_trait_pairs, classes)]
        if metrics["narrow"]:
            terms.append(
                subset_terms(
                    multi_trait_pairs.filter("narrow"), classes.filter("narrow")
                )
            )
        pair_scores = union_all(terms).groupBy("pair").agg(F.sum("term").alias("score"))
        return single_trait_scores.unionByName(
            multi_trait_pairs.join(pair_scores, "pair").select(*LOOKUP_KEYS, "score")
        )

    def _heads(self, queries: DataFrame, depth: int) -> DataFrame:
        ranking_sizes = self._rankings.filter("place = 1").select("trait", "group_size")
        query_traits = skew_join(
            queries.withColumn("trait", explode("reach")), ranking_sizes, "trait"
        )
        ranks = explode(sequence(lit(1), least("group_size", col("need") * depth)))
        lookups = query_traits.withColumn("place", ranks).drop("group_size")
        return skew_join(lookups, self._rankings, ["trait", "place"])


def class_terms(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Return one score ``term`` per ``pair`` and follower class of its candidate, unless both are ``narrow``."""
    narrow_join_key = explode(
        when(col("narrow"), lit([False])).otherwise(lit([False, True]))
    )
    pairs = select_as(pairs, "pair", *LOOKUP_KEYS, narrow=narrow_join_key)
    joined = fanout_join(
        pairs,
        classes.select("traits", "candidate_id", "narrow", "count"),
        ["candidate_id", "narrow"],
    )
    return select_as(
        joined,
        "pair",
        term=when(arrays_overlap("reach", "traits"), col("count")).otherwise(0),
    )


def subset_terms(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Count the followers with all traits of each subset of a ``pair``'s reach, negating the count for even-sized subsets."""
    join_keys = ["subset", "check", "candidate_id"]
    subset_counts = fanout_join(
        spread(classes, "traits"), _hash_subsets(classes, "traits"), "traits"
    )
    subset_counts = subset_counts.groupBy(join_keys).agg(F.sum("count").alias("count"))
    pair_subsets = fanout_join(pairs, _hash_subsets(pairs, "reach"), "reach").select(
        "pair", "sign", *join_keys
    )
    return select_as(
        skew_join(pair_subsets, subset_counts, join_keys),
        "pair",
        term=col("sign") * col("count"),
    )


def _hash_subsets(rows: DataFrame, set_col: str) -> DataFrame:
    """Hash each distinct set's non-empty subsets to 128 bits (subset, check), with ``sign`` 1 for odd sizes and -1 for even."""
    masks = explode(sequence(lit(1), expr(f"shiftleft(1, size({set_col})) - 1")))
    subset_elements = F.filter(set_col, lambda _, i: getbit("mask", i) == 1)
    subsets = (
        spread(rows.select(set_col).distinct(), set_col)
        .withColumn("mask", masks)
        .withColumn("chosen", subset_elements)
    )
    hash_cols = {"subset": xxhash64("chosen"), "check": xxhash64(lit(1), "chosen")}
    return materialize(
        select_as(subsets, set_col, **hash_cols, sign=bit_count("mask") % 2 * 2 - 1)
    )
