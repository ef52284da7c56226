"""Tests for gym jobs with no SQL equivalent: fuzzy matching, approximate aggregates and output file order."""

from pathlib import Path

import pyarrow.parquet as pq

from starloom.plans.gym import reports, review, steps
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    read_table_rows,
)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def test_member_suggestions_match_brute_force_search(spark, tables):
    members = {
        member["personal_code"]: member
        for member in read_table_rows(tables, "gym_members")
    }
    rows = [
        row
        for row in read_table_rows(tables, "staged_visits")
        if None not in (row["personal_code"], row["visitor_name"])
    ]
    fuzzy_matches = {
        unmatched_code: [
            (distance, member)
            for code, member in members.items()
            if (distance := edit_distance(unmatched_code.lower(), code.lower())) <= 1
        ]
        for unmatched_code in {row["personal_code"] for row in rows}.difference(members)
    }
    expected = []
    for row in rows:
        candidates = []
        for code_distance, member in fuzzy_matches.get(row["personal_code"], []):
            names = [
                template.format(**member).lower()
                for template in ("{last_name} {first_name}", "{first_name} {last_name}")
            ]
            name_distance = min(
                edit_distance(row["visitor_name"].lower(), name) for name in names
            )
            if name_distance <= 2:
                candidates.append((code_distance, name_distance, member["member_id"]))
        if candidates:
            best_match = dict(
                zip(("code_distance", "name_distance", "member_id"), min(candidates))
            )
            expected.append(
                {"v_id": row["v_id"], **best_match, "candidates": len(candidates)}
            )
    assert_same_rows(review.review_member_suggestions(spark, tables), expected)


def test_approx_distinct_members_are_within_tolerance(spark, tables):
    exact_rows = run_sql(
        tables,
        """SELECT gym_id, date_trunc('month', visit_date_key)::DATE AS month_start, count(*) AS visits,
                  count(DISTINCT member_id) AS members
           FROM visit_facts GROUP BY CUBE (gym_id, month_start) HAVING visits > 0""",
    ).to_pylist()
    approx_df = reports.gym_distinct_members_approx(spark, tables)
    assert_same_rows(approx_df.drop("members_estimate"), exact_rows)
    member_counts = {
        (row["gym_id"], row["month_start"]): row["members"] for row in exact_rows
    }
    for row in collect_rows(approx_df):
        exact_count = member_counts[row["gym_id"], row["month_start"]]
        assert abs(row["members_estimate"] - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_duration_quantiles_are_within_rank_tolerance(spark, tables):
    sql = "SELECT gym_id, day_part, count(*) AS visits, list(visit_duration) AS minutes FROM visit_facts GROUP BY ALL"
    groups = {
        (row["gym_id"], row["day_part"]): row
        for row in run_sql(tables, sql).to_pylist()
    }
    approx_df = reports.visit_duration_quantiles_approx(spark, tables)
    assert_same_rows(approx_df.drop(*reports.QUANTILES), groups.values())
    for row in collect_rows(approx_df):
        durations = groups[row["gym_id"], row["day_part"]]["minutes"]
        for column, quantile in reports.QUANTILES.items():
            assert row[column] in durations
            assert sum(value < row[column] for value in durations) <= (
                quantile + 0.002
            ) * len(durations)
            assert sum(value <= row[column] for value in durations) >= (
                quantile - 0.002
            ) * len(durations)


def test_listing_files_sorted_by_name_preserve_line_order(
    spark, tables, tmp_path, many_partitions
):
    listing_df = reports.fact_listing_export(spark, tables, str(tmp_path / "listing"))
    files = sorted(Path(tmp_path, "listing").glob("*.parquet"))
    line_numbers = [
        line_no
        for file in files
        for line_no in pq.read_table(file)["line_no"].to_pylist()
    ]
    assert line_numbers == list(range(1, listing_df.count() + 1))


def test_review_queue_is_written_in_arrival_order(
    spark, tables, tmp_path, many_partitions
):
    queue_df = review.visit_review_queue(spark, tables, str(tmp_path))
    files = sorted(tmp_path.rglob("*.parquet"))
    written_ids = [
        v_id
        for file in files
        for v_id in pq.ParquetFile(file).read()["v_id"].to_pylist()
    ]
    assert written_ids == sorted(row["v_id"] for row in collect_rows(queue_df))


def test_facts_round_trip_through_partitioned_table(spark, tables):
    assert_same_rows(
        steps.facts_saved_by_month(spark, tables).drop("visit_month"),
        read_table_rows(tables, "visit_facts"),
    )
