"""Tests that the task count of each load step scales with its row count, even with few shuffle partitions configured."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import broadcast, col, input_file_name, spark_partition_id

from starloom.operators import constraints
from starloom.operators.joins import SPLITS_PER_TASK, filter_by_keys
from starloom.operators.layout import (
    HOT_KEY_SETTING,
    LARGE_INPUT_SETTING,
    TASK_ROWS_SETTING,
)
from starloom.plans.gym import loads, queue, rules, warehouse
from starloom.plans.gym.dimensions import refresh_dimensions
from starloom.plans.gym.summary import ROWS_PER_PARTIAL_AGG, visit_summary_refresh
from starloom.plans.gym.withdrawal import visit_delivery_withdrawal
from starloom.sources.store import TableStore
from starloom.sources.tables import read_tables
from starloom.streaming.gym import visit_etl_stream
from tests.support.awkward import write_tables
from tests.support.compare import tuples_of
from tests.support.plans import sum_plan_metric, physical_plan, record_writes

VISITS, TASK_ROWS = 120, 30
# The members and their visits are synthetic test data.
MEMBERS = [(n, f"P{n}", "Name", "Name") for n in range(VISITS)]
GYMS = [(1, "Whole", False), (2, "Split", True)]
DAY = date(2025, 3, 5)


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure(LARGE_INPUT_SETTING, 0)
    configure(TASK_ROWS_SETTING, TASK_ROWS)
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def cleaned(monkeypatch):
    """Return a list that records the row count of each non-empty partition passed to `rules.validate`."""
    task_sizes, original_validate = [], rules.validate
    monkeypatch.setattr(
        rules,
        "validate",
        lambda df: task_sizes.extend(count_rows_per_task(df)) or original_validate(df),
    )
    return task_sizes


def visits(batch_no, gym="Whole", times=("9:00", "9:30")):
    return [
        (batch_no * VISITS + n, batch_no, DAY, gym, f"P{n}", "Name Name", *times)
        for n in range(VISITS)
    ]


def source(path, rows, members=MEMBERS):
    return write_tables(path, gyms=GYMS, gym_members=members, staged_visits=rows)


def count_rows_per_task(df):
    return [
        count
        for _, count in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]


def assert_task_sizes_balanced(task_sizes, total=VISITS):
    assert sum(task_sizes) == total
    assert max(task_sizes) < 1.5 * TASK_ROWS


def test_skewed_card_is_cleaned_in_balanced_tasks_without_splitting_days(
    spark, tmp_path, configure
):
    configure(HOT_KEY_SETTING, 10)
    daily_times = [("9:00", None), (None, "9:30"), ("9:00", None)]
    half_visits = [
        (n, 1, DAY + timedelta(n // 3), "Split", "P0", None, *daily_times[n % 3])
        for n in range(3 * VISITS)
    ]
    raw_df, *dimensions = read_tables(
        spark,
        source(tmp_path / "input", half_visits),
        "staged_visits",
        "gym_members",
        "gyms",
    )
    merged_df = rules.clean_merged(rules.to_staging(raw_df), *dimensions)
    expected = [(3 * n, 0, 30, 0) for n in range(VISITS)]
    assert (
        tuples_of(
            merged_df, "v_id", "member_id", "visit_duration", rules.REVIEW_FLAG_COL
        )
        == expected
    )
    assert_task_sizes_balanced(count_rows_per_task(merged_df))


def test_name_lookup_merge_and_deduplication_use_one_shuffle(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(HOT_KEY_SETTING, 10)
    skewed_visits = [
        (n, 1, DAY + timedelta(n), "Whole", "P0", "Name Name", "9:00", "9:30")
        for n in range(VISITS)
    ]
    tables = source(tmp_path / "input", skewed_visits)
    raw_df, members_df, gyms_df = read_tables(
        spark, tables, "staged_visits", "gym_members", "gyms"
    )
    merged_df = rules.clean_merged(
        rules.to_staging(raw_df), members_df, broadcast(gyms_df)
    )
    assert len(merged_df.collect()) == VISITS
    hot_key_replicas = 2 * SPLITS_PER_TASK - 1
    assert (
        sum_plan_metric(merged_df, "Exchange", "shuffleRecordsWritten")
        == VISITS + len(MEMBERS) + hot_key_replicas
    )


def test_large_batch_joins_small_fact_table_in_balanced_tasks(
    spark, folder, tmp_path, configure
):
    configure(LARGE_INPUT_SETTING, 1 << 30)
    loads.visit_etl_load(spark, source(tmp_path / "input", visits(1)), folder)
    store = TableStore(spark, folder)
    assert not store.buckets("fact_visit")
    rows_per_file_df = (
        warehouse.read_loaded_facts(store).groupBy(input_file_name()).count()
    )
    assert_task_sizes_balanced([count for _, count in rows_per_file_df.collect()])
    assert loads.visit_etl_load(
        spark, source(tmp_path / "resent", visits(2)), folder
    ).isEmpty()


def test_row_history_is_joined_in_balanced_tasks(spark, folder, tmp_path):
    loads.visit_etl_load(spark, source(tmp_path / "input", visits(1)), folder)
    history_df = warehouse.get_row_history(TableStore(spark, folder))
    assert (
        tuples_of(history_df, "first_pass", "last_pass", "fate")
        == [(1, 1, "loaded")] * VISITS
    )
    assert_task_sizes_balanced(count_rows_per_task(history_df))


def test_rows_retried_after_dimension_refresh_are_cleaned_in_balanced_tasks(
    spark, folder, tmp_path, cleaned
):
    loads.visit_etl_load(
        spark, source(tmp_path / "early", visits(1), members=[]), folder
    )
    later_tables = source(tmp_path / "later", visits(2)[:1])
    refresh_dimensions(spark, later_tables, folder)
    assert loads.visit_etl_load(spark, later_tables, folder).count() == VISITS
    assert_task_sizes_balanced(cleaned, 2 * VISITS)


def test_late_visit_halves_and_their_matches_are_cleaned_in_balanced_tasks(
    spark, folder, tmp_path, cleaned
):
    half_visits = visits(1, "Split", ("9:00", None)) + visits(
        2, "Split", (None, "9:30")
    )
    loaded_df = loads.visit_etl_incremental(
        spark, source(tmp_path / "input", half_visits), folder
    )
    assert tuples_of(loaded_df, "loaded_batch", "visit_duration") == [(2, 30)] * VISITS
    assert_task_sizes_balanced(cleaned, 2 * VISITS)


def test_streamed_batch_is_cleaned_in_balanced_tasks(spark, folder, tmp_path, cleaned):
    states_df = visit_etl_stream(spark, source(tmp_path / "input", visits(1)), folder)
    assert tuples_of(states_df, "state") == [("loaded",)] * VISITS
    assert_task_sizes_balanced(cleaned)


def test_batch_between_summary_refreshes_is_cleaned_in_balanced_tasks(
    spark, folder, tmp_path, cleaned
):
    summary_df = visit_summary_refresh(
        spark, source(tmp_path / "input", visits(1)), folder
    )
    assert tuples_of(summary_df, "refresh_no", "visits", "members") == [
        (1, VISITS, VISITS)
    ]
    assert_task_sizes_balanced(cleaned)


def test_route_uses_whole_stage_codegen(spark, monkeypatch):
    df = spark.range(10)
    written_dfs = record_writes(spark, monkeypatch)
    with TableStore(spark).transaction() as transaction:
        transaction.declare("low", df.schema)
        transaction.declare("even", df.schema)
        row_counts = transaction.route(df, {"low": df.id < 3, "even": df.id % 2 == 0})
    assert row_counts == {"rows": 8, "low": 3, "even": 5}
    assert "* Generate" in physical_plan(written_dfs[-1])


def test_filter_by_keys_scans_keys_once_for_filter_and_once_for_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    keys_df = spark.range(0, 1000, 10).mapInArrow(count_rows, "id bigint")
    assert tuples_of(filter_by_keys(spark.range(1000), col("id"), keys_df)) == list(
        zip(range(0, 1000, 10))
    )
    assert rows_read.value == 2 * 100


def test_rows_to_archive_are_cleaned_in_balanced_tasks(
    spark, folder, tmp_path, cleaned
):
    tables = source(tmp_path / "input", visits(1), members=[])
    assert (
        loads.review_queue_archive(spark, tables, folder, max_passes=1).count()
        == VISITS
    )
    assert_task_sizes_balanced(cleaned)


def test_key_constraints_are_checked_in_balanced_tasks(spark, monkeypatch):
    task_sizes = []
    monkeypatch.setattr(
        constraints,
        "require_none",
        lambda violations_df, _: task_sizes.extend(count_rows_per_task(violations_df)),
    )
    constraints.require_keys({"twice": spark.range(VISITS).union(spark.range(VISITS))})
    assert_task_sizes_balanced(task_sizes)


def test_withdrawal_replays_and_compares_in_balanced_tasks(
    spark, folder, tmp_path, cleaned
):
    tables = source(tmp_path / "input", visits(4) + visits(5))
    outcomes_df = visit_delivery_withdrawal(spark, tables, folder)
    assert tuples_of(outcomes_df.groupBy("outcome").count()) == [
        ("added", VISITS),
        ("removed", VISITS),
    ]
    assert_task_sizes_balanced(cleaned, 3 * VISITS)
    assert_task_sizes_balanced(count_rows_per_task(outcomes_df), 2 * VISITS)


def test_member_join_adds_no_sort(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = source(tmp_path / "input", visits(1))
    raw_df, members_df, gyms_df = read_tables(
        spark, tables, "staged_visits", "gym_members", "gyms"
    )
    merged_df = rules.clean_merged(
        rules.to_staging(raw_df), members_df, broadcast(gyms_df)
    )
    assert physical_plan(merged_df).count("- Sort (") == 1
    assert tuples_of(merged_df, "member_id", rules.REVIEW_FLAG_COL) == [
        (n, 0) for n in range(VISITS)
    ]


def test_member_join_partition_count_scales_with_member_table(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    member_rows = [
        (n, f"P{n}", "Name", "Name")
        for n in range(3 * TASK_ROWS * spark.sparkContext.defaultParallelism)
    ]
    tables = source(tmp_path / "input", visits(1)[:1], member_rows)
    raw_df, members_df, gyms_df = read_tables(
        spark, tables, "staged_visits", "gym_members", "gyms"
    )
    merged_df = rules.clean_merged(
        rules.to_staging(raw_df), members_df, broadcast(gyms_df)
    )
    assert tuples_of(merged_df, "member_id", rules.REVIEW_FLAG_COL) == [(0, 0)]
    assert merged_df.rdd.getNumPartitions() >= len(member_rows) / TASK_ROWS


def test_stream_does_not_broadcast_large_sets_of_day_keys_or_retried_ids(
    spark, folder, tmp_path, configure, monkeypatch
):
    configure(LARGE_INPUT_SETTING, 1 << 30)
    retry_dfs = []
    original_for_retry = queue.for_retry
    monkeypatch.setattr(
        queue,
        "for_retry",
        lambda df, pass_no: retry_dfs.append(df) or original_for_retry(df, pass_no),
    )
    half_visits = (
        visits(1, "Split", ("9:00", None)) + visits(2, "Split", (None, "9:30"))[1:]
    )
    next_day_visit = (
        0,
        2,
        DAY + timedelta(1),
        "Whole",
        "P0",
        "Name Name",
        "9:00",
        "9:30",
    )
    states_df = visit_etl_stream(
        spark, source(tmp_path / "input", [*half_visits, next_day_visit]), folder
    )
    assert "BroadcastHashJoin LeftSemi" not in physical_plan(
        retry_dfs[0]
    ) and "bit_or" not in physical_plan(retry_dfs[0])
    assert "Broadcast" not in physical_plan(states_df)
    assert tuples_of(retry_dfs[0], "v_id") == list(zip(range(VISITS + 1, 2 * VISITS)))
    expected = [("loaded", 1, 1), ("loaded", 2, VISITS - 1), ("review", 2, 1)]
    assert tuples_of(states_df.groupBy("state", "passes").count()) == expected


def test_skewed_gym_month_is_aggregated_in_balanced_tasks(
    spark, folder, tmp_path, configure, monkeypatch
):
    configure(HOT_KEY_SETTING, 10)
    facts = [(n, 1, n % 3, DAY, 30, "Morning") for n in range(VISITS)]
    tables = write_tables(
        tmp_path / "input", gyms=GYMS, gym_members=MEMBERS, visit_facts=facts
    )
    configure(LARGE_INPUT_SETTING, 1 << 30)
    written_dfs = record_writes(spark, monkeypatch)
    summary_df = visit_summary_refresh(spark, tables, folder)
    assert tuples_of(
        summary_df, "new_visits", "visits", "members", "total_minutes"
    ) == [(VISITS, VISITS, 3, 30 * VISITS)]
    partial_agg_df = next(df for df in written_dfs if "bitmap" in df.columns)
    assert_task_sizes_balanced(
        [count for (count,) in tuples_of(partial_agg_df, "visits")]
    )
    assert TableStore(spark, folder).read("summary_parts").count() == 1


def test_bitmaps_of_sparse_member_ids_are_merged_in_balanced_tasks(
    spark, folder, tmp_path, configure
):
    configure(TASK_ROWS_SETTING, TASK_ROWS * ROWS_PER_PARTIAL_AGG)
    facts = [(n, 1, n << 40, DAY, 30, "Morning") for n in range(VISITS)]
    summary_df = visit_summary_refresh(
        spark, write_tables(tmp_path / "input", gyms=GYMS, visit_facts=facts), folder
    )
    assert tuples_of(summary_df, "visits", "members") == [(VISITS, VISITS)]
    rows_per_file_df = (
        TableStore(spark, folder)
        .read("summary_parts")
        .groupBy(input_file_name())
        .count()
    )
    assert_task_sizes_balanced([count for _, count in rows_per_file_df.collect()])


def test_archiving_rewrites_queue_only_when_rows_are_archived(spark, folder, tmp_path):
    unpaired_visits = visits(1, "Split", ("9:00", None))
    loads.visit_etl_incremental(
        spark, source(tmp_path / "early", unpaired_visits), folder
    )
    store = TableStore(spark, folder)
    paths_before = store.paths("staging")
    with store.transaction() as transaction:
        warehouse.archive_exhausted_rows(transaction, max_passes=2)
    assert (
        store.paths("staging") == paths_before
        and store.read("review_archive").isEmpty()
    )

    newer_visit = (0, 2, DAY + timedelta(1), "Split", "P0", "Name Name", "9:00", None)
    later_tables = source(
        tmp_path / "later", [newer_visit, *visits(2, "Split", (None, "9:30"))[:1]]
    )
    archive_df = loads.review_queue_archive(spark, later_tables, folder, max_passes=2)
    assert tuples_of(archive_df, "v_id", rules.PASS_COUNT_COL) == [
        (v_id, 2) for v_id, *_ in unpaired_visits[1:]
    ]
    assert tuples_of(
        TableStore(spark, folder).read("staging"), "v_id", rules.PASS_COUNT_COL
    ) == [(0, 1)]
