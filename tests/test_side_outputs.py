"""Tests for the side output tables that jobs write in addition to their returned result."""

from collections import Counter

import pytest
from pyspark.sql.functions import avg, count

from starloom.plans.games import audit
from starloom.plans.games import expected_sql as games_sql
from starloom.plans.gym import audits, models
from starloom.plans.gym import expected_sql as gym_sql
from starloom.plans.hotels import backlog, structure
from starloom.plans.social import changes
from starloom.sources.store import TableStore
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    read_table_rows,
    tuples_of,
)


@pytest.fixture
def awkward(tables_named):
    return tables_named("awkward")


@pytest.fixture
def run(spark, awkward, tmp_path):
    """Provide a function that runs a job and returns its result and a side output, which must be non-empty."""

    def run_job(job, table):
        result_df = job(spark, awkward, str(tmp_path))
        side_output_df = TableStore(spark, str(tmp_path)).read(table)
        assert not side_output_df.isEmpty()
        return result_df, side_output_df

    return run_job


def test_rejected_attempts_record_the_violated_rule(run, awkward):
    _, rejected_df = run(audit.game_log_audit, "rejected_attempts")
    expected = run_sql(
        awkward, f"FROM ({games_sql.VALIDATED_MOVES}) WHERE NOT accepted"
    )
    assert_same_rows(
        rejected_df.select("game_id", "seq", "reason"), expected.to_pylist()
    )


def test_invalid_hotel_requests_are_rejected_with_a_reason(run, awkward):
    def get_reason(request):
        fields = backlog.REQUIRED_REQUEST_FIELDS.get(request["request_kind"])
        return (
            "unknown_kind"
            if not fields
            else "missing_value" if None in map(request.get, fields) else None
        )

    _, rejected_df = run(backlog.hotel_request_replay, "rejected_requests")
    requests = read_table_rows(awkward, "hotel_requests")
    assert_same_rows(
        rejected_df,
        [
            {**request, "reason": get_reason(request)}
            for request in requests
            if get_reason(request)
        ],
    )


def test_edits_without_a_matching_comment_are_stored_as_unmatched(run, awkward):
    _, unmatched_df = run(changes.social_edit_comments, "unmatched_edits")
    sql = """FROM social_requests r WHERE request_kind = 'edit_comment' AND NOT EXISTS (
        FROM social_edges e JOIN social_nodes u ON u.node_id = src JOIN social_nodes p ON p.node_id = dst
        WHERE e.edge_type = 'COMMENTED' AND u.node_label = 'User' AND p.node_label = 'Photo'
          AND u.user_name = r.user_name AND p.filename = r.target_name)"""
    assert_same_rows(unmatched_df, run_sql(awkward, sql).to_pylist())


def test_findings_are_counted_per_rule(run):
    findings_df, rule_counts_df = run(
        structure.hotel_document_check, "findings_per_rule"
    )
    assert dict(tuples_of(rule_counts_df)) == Counter(
        row["rule_name"] for row in collect_rows(findings_df)
    )


def test_distinct_visits_keep_first_row_of_each_duplicate_group(run, awkward):
    _, distinct_df = run(audits.visit_duplicate_groups, "distinct_visits")
    assert_same_rows(
        distinct_df.select("v_id"),
        run_sql(awkward, gym_sql.DEDUPLICATED_VISITS).to_pylist(),
    )


def test_segment_centroids_equal_member_feature_means(run):
    members_df, centroids_df = run(models.member_segments, "segment_centres")
    means = [
        avg(name).alias(name) for name in members_df.columns if name.endswith("_share")
    ]
    assert_same_rows(
        centroids_df,
        collect_rows(
            members_df.groupBy("segment").agg(count("*").alias("members"), *means)
        ),
    )
