"""Tests for the scans, shuffles and joins in physical plans."""

import re
from collections import Counter

import pytest

from starloom.plans.gym import audits, members, reports, steps
from starloom.plans.hotels import rooms
from starloom.plans.hotels import steps as hotel_steps
from starloom.plans.orders import reports as order_reports
from starloom.plans.social import commands as social_commands
from starloom.sources import scratch
from tests.support.plans import physical_plan, record_writes


@pytest.fixture
def sample(tables_named):
    return tables_named("sf0.001")


@pytest.mark.parametrize(
    "job",
    [
        hotel_steps.documents_after_cancelling,
        hotel_steps.documents_after_replacing,
        rooms.hotel_free_rooms,
        rooms.hotel_monthly_occupancy,
    ],
)
def test_per_document_jobs_do_not_shuffle(spark, sample, as_if_huge, job):
    assert "Exchange" not in physical_plan(job(spark, sample))


@pytest.mark.parametrize("job", [rooms.hotel_double_bookings, rooms.hotel_free_rooms])
def test_room_jobs_prune_guests_and_notes_columns(spark, sample, job):
    schemas = re.findall(r"ReadSchema: .*", physical_plan(job(spark, sample)))
    assert schemas and not any(
        "guests" in schema or "notes" in schema for schema in schemas
    )


def test_edge_type_filters_are_pushed_down(spark, sample):
    plan = physical_plan(social_commands.social_followed_photos(spark, sample))
    assert "EqualTo(edge_type,FOLLOWS)" in plan and "EqualTo(edge_type,POSTED)" in plan


@pytest.mark.parametrize(
    "job",
    [
        steps.facts_after_insert,
        audits.card_sharing_visits,
        members.member_retention_cohorts,
        reports.gym_rolling_active_members,
        rooms.hotel_double_bookings,
        order_reports.order_top_parts,
    ],
)
def test_plans_avoid_cross_joins_python_udfs_and_single_partitions(
    spark, sample, monkeypatch, job
):
    df_class, plans = type(spark.range(1)), []
    get_writer = df_class.write.fget

    def recording_writer(df):
        plans.append(physical_plan(df))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(recording_writer))
    scratch.materialize(job(spark, sample))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition", "".join(plans)
    )


def test_script_on_large_graph_limits_take_calls_and_scratch_tables(
    spark, sample, as_if_huge, monkeypatch
):
    df_class, calls = type(spark.range(1)), Counter()
    for target, name in ((df_class, "take"), (scratch, "_read_back")):
        original = getattr(target, name)
        monkeypatch.setattr(
            target,
            name,
            lambda *args, func=original, name=name: calls.update([name]) or func(*args),
        )
    social_commands.social_script_run(spark, sample).collect()
    assert 0 < calls["take"] <= 4 and 0 < calls["_read_back"] <= 10


def test_fact_insert_cleans_visits_only_once(
    spark, tables_named, as_if_huge, monkeypatch
):
    tables = tables_named("awkward")
    df_class = type(spark.range(1))
    evaluated_dfs = record_writes(spark, monkeypatch)
    take = df_class.take
    monkeypatch.setattr(
        df_class, "take", lambda df, num: evaluated_dfs.append(df) or take(df, num)
    )
    scratch.materialize(steps.facts_after_insert(spark, tables))
    assert sum("Window" in physical_plan(df) for df in evaluated_dfs) == 1
