"""Edge-case tests for the cleaning rules. All names and personal codes are synthetic."""

from datetime import date

import pytest

from starloom.operators.constraints import check_constraints, primary_key
from starloom.operators.ordering import sort_rows
from starloom.plans.gym import rules
from starloom.plans.gym.rules import REVIEW_FLAG_COL
from starloom.sources.tables import SCHEMAS
from tests.support.compare import tuples_of

SECONDS_PER_HOUR = 3600


@pytest.fixture
def clean(spark):
    gyms_df = spark.createDataFrame(
        [(1, "whole", False), (2, "split", True)], SCHEMAS["gyms"]
    )
    members_df = spark.createDataFrame(
        [(1, "P", "Last", "First")], SCHEMAS["gym_members"]
    )

    def run(visits, clean_fn=rules.clean_merged):
        rows = [
            (v_id, 1, date(2025, 5, 5), *visit) for v_id, visit in enumerate(visits)
        ]
        return clean_fn(
            rules.to_staging(spark.createDataFrame(rows, SCHEMAS["staged_visits"])),
            members_df,
            gyms_df,
        )

    return run


def values(cleaned_df, column):
    return [value for _, value in tuples_of(cleaned_df, "v_id", column)]


def test_split_feed_swaps_name_order_including_backfilled_names(clean):
    cleaned_df = clean(
        [
            ("split", "P", name, "8:00", "9:00")
            for name in (None, "a b c", "a", "a  b", "First Last")
        ]
    )
    assert values(cleaned_df, "visitor_name") == [
        "First Last",
        "b a",
        "a",
        " a",
        "Last First",
    ]
    assert values(cleaned_df, REVIEW_FLAG_COL) == [1, 1, 1, 1, 0]


def test_same_day_visits_stay_separate_only_when_paired(clean):
    visits = [
        ("split", "P", "First Last", *times)
        for times in (("8:00", None), (None, "9:00"), ("18:00", None), (None, "19:00"))
    ]
    merged, paired = (
        tuples_of(clean(visits, clean_fn), "time_in", "time_out", REVIEW_FLAG_COL)
        for clean_fn in (rules.clean_merged, rules.clean_paired)
    )
    assert merged == [
        (8 * SECONDS_PER_HOUR, 9 * SECONDS_PER_HOUR, 0),
        (8 * SECONDS_PER_HOUR, 19 * SECONDS_PER_HOUR, 0),
        (18 * SECONDS_PER_HOUR, 9 * SECONDS_PER_HOUR, 1),
    ]
    assert paired == [
        (8 * SECONDS_PER_HOUR, 9 * SECONDS_PER_HOUR, 0),
        (18 * SECONDS_PER_HOUR, 19 * SECONDS_PER_HOUR, 0),
    ]


def test_partial_visits_with_null_personal_code_are_not_merged(clean):
    cleaned_df = clean(
        [
            ("split", None, "First Last", "8:00", None),
            ("split", None, "First Last", None, "9:00"),
        ]
    )
    assert tuples_of(cleaned_df, "time_in", "time_out") == [
        (None, 9 * SECONDS_PER_HOUR),
        (8 * SECONDS_PER_HOUR, None),
    ]


def test_row_missing_both_times_backfills_only_one_even_across_gyms(clean):
    cleaned_df = clean(
        [
            ("split", "P", "First Last", None, "late"),
            ("whole", "P", "Last First", "8:00", "9:00"),
        ]
    )
    assert tuples_of(cleaned_df, "v_id", "time_in", "time_out") == [
        (0, 8 * SECONDS_PER_HOUR, None),
        (1, 8 * SECONDS_PER_HOUR, 9 * SECONDS_PER_HOUR),
    ]


def test_duration_rounds_half_up_to_whole_minutes(clean):
    cleaned_df = clean(
        [
            ("whole", "P", "Last First", "8:00", time_out)
            for time_out in ("8:00", "8:01:29", "8:01:30", "8:02:30")
        ]
    )
    assert values(cleaned_df, "visit_duration") == [0, 1, 2, 3]


def test_times_between_day_part_ranges_default_to_evening(clean):
    cleaned_df = clean(
        [
            ("whole", "P", "Last First", time_in, "23:00")
            for time_in in ("10:00", "10:00:30", "10:01", "17:00", "17:00:01")
        ]
    )
    assert values(cleaned_df, "day_part") == [
        "Morning",
        "Evening",
        "Day",
        "Day",
        "Evening",
    ]


def test_primary_key_constraint_reports_nulls_and_all_duplicates(spark):
    df = spark.createDataFrame(
        list(enumerate(["a", "b", "b", None, None])), "id int, code string"
    )
    violations_df = check_constraints(
        {"cards": (df, "id")}, {"cards": {"pk": primary_key("code")}}
    )
    assert tuples_of(violations_df) == [("cards", "pk", n) for n in (1, 2, 3, 4)]


def test_sort_rows_puts_nulls_last(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "n int")
    assert [row.n for row in sort_rows(df, ["n"]).collect()] == [1, 2, None]
    assert [row.n for row in sort_rows(df, ["n"], limit=1).collect()] == [1]
