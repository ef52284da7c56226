"""Tests that rankings and counts stay exact when low thresholds route most data through the hub (high-degree) path."""

import re
from collections import Counter
from random import Random

import pytest

from starloom.operators import hubs, reach
from starloom.plans.social import expected_sql as social_sql
from starloom.plans.social.network import get_follow_pairs, read_graph
from tests.support.awkward import write_tables
from tests.support.compare import assert_same_rows, run_sql, tuples_of
from tests.support.plans import physical_plan, record_writes


@pytest.mark.parametrize(
    "name, hub_followers, broad_followees", [("awkward", 4, 6), ("sf0.01", 15, 14)]
)
def test_rankings_match_sql_with_low_hub_thresholds(
    spark, tables_named, name, hub_followers, broad_followees
):
    tables = tables_named(name)
    follows_df = get_follow_pairs(read_graph(spark, tables))
    assert_same_rows(
        hubs.top_co_followers(follows_df, 10, hub_followers),
        run_sql(tables, social_sql.CO_FOLLOWERS).to_pylist(),
    )
    recommendations_df = hubs.top_recommendations(
        follows_df, 10, hub_followers, broad_followees
    )
    assert_same_rows(
        recommendations_df, run_sql(tables, social_sql.RECOMMENDED_FOLLOWS).to_pylist()
    )


def test_audience_count_is_exact_for_items_with_many_owners(spark):
    rng = Random(3)
    ownerships, visits = (
        {
            (rng.randrange(40), min(rng.randrange(30), rng.randrange(30)))
            for _ in range(120)
        }
        for _ in range(2)
    )
    expected_counts = Counter(
        owner
        for owner, _ in {
            (owner, visitor)
            for owner, item in ownerships
            for visitor, visited_item in visits
            if visited_item == item
        }
    )
    edge_dfs = [
        spark.createDataFrame(list(edges), "src bigint, dst bigint")
        for edges in (ownerships, visits)
    ]
    assert tuples_of(hubs.count_audience(*edge_dfs, max_owners=4)) == sorted(
        expected_counts.items()
    )


def test_overlapping_hubs_and_universal_hub_avoid_all_pairs_comparison(
    spark, tmp_path, monkeypatch
):
    rng, users = Random(8), range(400)
    zipf_weights = [1 / rank for rank in range(1, 41)]
    followees = {
        user: {0, rng.choice(users), *rng.choices(range(1, 41), zipf_weights, k=4)}
        for user in users
    }
    edges = [
        (1000 * user + account, user, account, "FOLLOWS", None)
        for user in users
        for account in followees[user]
    ]
    tables = write_tables(
        tmp_path,
        social_nodes=[(user, "User", None, None) for user in users],
        social_edges=edges,
    )
    follows_df = get_follow_pairs(read_graph(spark, tables))
    overlap_dfs = []
    original_tail_overlaps = hubs.tail_overlaps
    monkeypatch.setattr(
        hubs,
        "tail_overlaps",
        lambda *args: overlap_dfs.append(original_tail_overlaps(*args))
        or overlap_dfs[-1],
    )

    assert_same_rows(
        hubs.top_co_followers(follows_df, 10, 8),
        run_sql(tables, social_sql.CO_FOLLOWERS).to_pylist(),
    )
    assert overlap_dfs[0].count() < len(users) ** 2 / 10
    recommendations_df = hubs.top_recommendations(follows_df, 10, 8)
    assert_same_rows(
        recommendations_df, run_sql(tables, social_sql.RECOMMENDED_FOLLOWS).to_pylist()
    )


def write_uniform_hub_graph(output_dir, num_users, each):
    """Write a graph where every user follows `each` of 40 equally popular hubs and a few also follow a random user."""
    rng = Random(num_users)
    follows = [
        (user, hub) for user in range(num_users) for hub in rng.sample(range(40), each)
    ]
    follows += [(user, rng.randrange(num_users)) for user in range(0, num_users, 9)]
    edges = [
        (edge_id, *endpoints, "FOLLOWS", None)
        for edge_id, endpoints in enumerate(follows)
    ]
    return write_tables(
        output_dir,
        social_nodes=[(user, "User", None, None) for user in range(num_users)],
        social_edges=edges,
    )


def record_row_counts(monkeypatch, module, *function_names):
    """Patch the named functions and return a list that records the row count of each DataFrame they return."""
    row_counts = []

    def wrap_with_count(func):
        return lambda *args: row_counts.append((df := func(*args)).count()) or df

    for name in function_names:
        monkeypatch.setattr(module, name, wrap_with_count(getattr(module, name)))
    return row_counts


def test_compared_pairs_scale_at_most_linearly_with_users_on_uniform_hubs(
    spark, tmp_path, monkeypatch, record_property
):
    row_counts = record_row_counts(monkeypatch, hubs, "subset_matches", "tail_overlaps")
    pair_counts = []
    for num_users in (2000, 4000):
        tables = write_uniform_hub_graph(tmp_path / str(num_users), num_users, each=8)
        ranked_df = hubs.top_co_followers(
            get_follow_pairs(read_graph(spark, tables)), 10
        )
        assert_same_rows(
            ranked_df, run_sql(tables, social_sql.CO_FOLLOWERS).to_pylist()
        )
        pair_counts.append(sum(row_counts) - sum(pair_counts))
    record_property("pairs", pair_counts)
    assert 0 < pair_counts[1] <= 2 * pair_counts[0] < 2000**2 / 2


def test_summed_terms_scale_near_linearly_with_users_on_uniform_hubs(
    spark, tmp_path, monkeypatch, record_property
):
    row_counts = record_row_counts(monkeypatch, reach, "subset_terms", "class_terms")
    term_counts = []
    for num_users in (500, 1000):
        tables = write_uniform_hub_graph(tmp_path / str(num_users), num_users, each=4)
        ranked_df = hubs.top_recommendations(
            get_follow_pairs(read_graph(spark, tables)), 10, hub_followers=16
        )
        assert_same_rows(
            ranked_df, run_sql(tables, social_sql.RECOMMENDED_FOLLOWS).to_pylist()
        )
        term_counts.append(sum(row_counts) - sum(term_counts))
    record_property("terms", term_counts)
    assert 0 < term_counts[1] < 2.8 * term_counts[0]


def test_support_is_counted_without_shuffling_user_candidate_pairs(
    spark, tables_named, configure, monkeypatch
):
    tables = tables_named("awkward")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    written_dfs = record_writes(spark, monkeypatch)
    ranked_df = hubs.top_recommendations(
        get_follow_pairs(read_graph(spark, tables)), 10
    )
    assert_same_rows(
        ranked_df, run_sql(tables, social_sql.RECOMMENDED_FOLLOWS).to_pylist()
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*", "".join(map(physical_plan, written_dfs))
    )
    assert exchange_inputs and not any(
        re.search(r"user_id#\w+, candidate_id#\w+, count#", columns)
        for columns in exchange_inputs
    )
