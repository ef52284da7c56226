"""Tests for incremental loads, restarts and the persisted gym warehouse."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from starloom.operators.constraints import IntegrityError
from starloom.plans.gym import dimensions, intake, loads, queue, review, warehouse
from starloom.plans.gym.rules import REVIEW_FLAG_COL, PASS_COUNT_COL
from starloom.plans.gym.warehouse import FACT_VALUE_COLUMNS
from starloom.sources.deliveries import read_deliveries, write_deliveries
from starloom.sources.store import TableStore, publish_tables
from starloom.sources.tables import read_table
from starloom.streaming.gym import visit_etl_stream
from tests.support.awkward import write_tables
from tests.support.compare import assert_same_rows, read_table_rows, tuples_of
from tests.support.one_by_one import incremental_load

# Seed batches from FIXTURES.md, section 1, with placeholder names. The rows cover a range of data quality issues.
GYMS = [(1, "Gym_1", False), (2, "Gym_2", True)]
MEMBERS = [(n, f"P{n}", f"L{n}", f"F{n}") for n in range(1, 7)]
VISITS = [
    (1, 1, date(2025, 4, 1), "Gym_1", "P1", "L1 F1", "15:00", "13:00"),
    (2, 1, date(2025, 4, 3), "Gym_1", "P1", "L1 F1", "16:00", "17:00"),
    (3, 1, date(2025, 4, 3), "Gym_1", "P1", "L1 F1", "16:00", "17:00"),
    (4, 1, date(2025, 4, 4), "Gym_1", "P2", "L2 F2", "16:20", "18:10"),
    (5, 1, date(2025, 4, 4), "Gym_1", "P3", "L3 F3", "19:45", None),
    (6, 1, date(2025, 4, 4), "Gym_1", "P4", "L4 F4", "16:00", "15:00"),
    (7, 1, date(2025, 4, 2), "Gym_1", "P3", "L1 F1", "8:20", "9:30"),
    (8, 1, date(2025, 4, 3), "Gym_2", "P5", "F5 L5", "7:20", None),
    (9, 1, date(2025, 4, 3), "Gym_2", "P5", "F5 L5", None, "8:20"),
    (10, 1, date(2025, 4, 4), "Gym_2", "P6", "F6 L6", "18:30", None),
    (11, 1, date(2025, 4, 4), "Gym_2", "P6", "F6 L6", None, "19:50"),
    (12, 1, date(2025, 4, 4), "Gym_2", "P5", "F5 L5", "9:30", None),
    (13, 1, date(2025, 4, 1), "Gym_1", "P1", None, "7:00", "8:00"),
    (14, 2, date(2025, 4, 4), "Gym_1", "P3", "L3 F3", "19:45", "21:15"),
    (15, 2, date(2025, 4, 4), "Gym_2", "P5", "F5 L5", None, "10:40"),
    (16, 2, date(2025, 4, 5), "Gym_1", "P1", "L1 F1", "16:00", "17:00"),
]
CORRECTIONS_SCHEMA = (
    "v_id bigint, action string, visitor_name string, time_in int, time_out int"
)


@pytest.fixture
def small(spark, tmp_path):
    return write_tables(
        tmp_path / "input", gyms=GYMS, gym_members=MEMBERS, staged_visits=VISITS
    )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "warehouse")


def test_late_arriving_checkout_completes_visit_from_first_batch(spark, small, folder):
    first_batch_df = loads.visit_etl_incremental(spark, small, folder, batch_no=1)
    assert tuples_of(first_batch_df, "v_id", "visit_duration", "day_part") == [
        (2, 60, "Day"),
        (4, 110, "Day"),
        (8, 60, "Morning"),
        (10, 80, "Evening"),
        (13, 60, "Morning"),
    ]
    store = TableStore(spark, folder)
    assert store.get("pass_1") == {"loaded": 5, "review": 5, "unresolved": 0}
    assert tuples_of(
        queue.read_staged_rows(store), "v_id", REVIEW_FLAG_COL, PASS_COUNT_COL
    ) == [(n, 1, 1) for n in (1, 5, 6, 7, 12)]

    second_batch_df = loads.visit_etl_incremental(spark, small, folder, batch_no=2)
    assert tuples_of(second_batch_df, "v_id", "visit_duration", "day_part") == [
        (12, 70, "Morning"),
        (14, 90, "Evening"),
        (16, 60, "Day"),
    ]
    assert tuples_of(
        queue.read_staged_rows(TableStore(spark, folder)), "v_id", PASS_COUNT_COL
    ) == [(n, 2) for n in (1, 5, 6, 7)]


@pytest.mark.also_on("awkward+huge")
def test_incremental_load_matches_row_by_row_reference(spark, tables, folder):
    loaded, flagged, unresolved = incremental_load(tables)
    facts_df = loads.visit_etl_incremental(spark, tables, folder)
    assert_same_rows(
        facts_df.drop("visit_id").withColumnRenamed("loaded_batch", "last_batch"),
        loaded,
    )
    store = TableStore(spark, folder)
    assert_same_rows(
        queue.read_staged_rows(store).select(
            "v_id", col(PASS_COUNT_COL).alias("passes")
        ),
        flagged,
    )
    assert_same_rows(store.read("unresolved").select("v_id"), unresolved)

    visit_ids = [
        max(
            (fact["visit_id"] for fact in read_table_rows(tables, "visit_facts")),
            default=0,
        )
    ]
    visit_ids += [
        visit_id for *_, visit_id in tuples_of(facts_df, "loaded_batch", "visit_id")
    ]
    assert visit_ids == sorted(set(visit_ids))


def test_restarted_load_matches_uninterrupted_load(spark, tables, folder):
    loaded, flagged, _ = incremental_load(tables)
    assert_same_rows(
        loads.visit_etl_restart(spark, tables, folder).withColumnRenamed(
            PASS_COUNT_COL, "passes"
        ),
        flagged,
    )
    assert_same_rows(
        warehouse.read_loaded_facts(TableStore(spark, folder)).select(
            "v_id", *FACT_VALUE_COLUMNS
        ),
        loaded,
    )


def test_streaming_load_matches_row_by_row_reference(spark, tables):
    loaded, flagged, _ = incremental_load(tables)
    expected = [{**row, "state": "loaded"} for row in loaded]
    expected += [
        {**row, **dict.fromkeys(FACT_VALUE_COLUMNS), "state": "review"}
        for row in flagged
    ]
    assert_same_rows(visit_etl_stream(spark, tables), expected)


def test_archived_rows_are_not_reprocessed(spark, tables, folder):
    loaded, flagged, _ = incremental_load(tables, max_passes=2)
    archive_df = loads.review_queue_archive(spark, tables, folder, max_passes=2)
    store = TableStore(spark, folder)
    columns = ["v_id", "visitor_name", "time_in", "time_out"]
    assert_same_rows(
        archive_df.select(columns), [row for row in flagged if row["passes"] == 2]
    )
    assert_same_rows(
        queue.read_staged_rows(store).select(columns),
        [row for row in flagged if row["passes"] == 1],
    )
    assert_same_rows(
        warehouse.read_loaded_facts(store).select("v_id", *FACT_VALUE_COLUMNS), loaded
    )


def test_uncommitted_pass_is_not_visible_to_readers(spark, small, folder):
    store = warehouse.open_warehouse(spark, small, folder)
    warehouse.write_pass(
        store.transaction(), read_table(spark, small, "staged_visits"), {1}
    )
    assert TableStore(spark, folder).read("fact_visit").isEmpty()


def test_load_is_idempotent(spark, small, folder):
    initial_facts = tuples_of(loads.visit_etl_load(spark, small, folder))
    assert len(initial_facts) == 8
    assert loads.visit_etl_load(spark, small, folder).isEmpty()
    assert (
        tuples_of(
            warehouse.read_loaded_facts(TableStore(spark, folder)),
            "v_id",
            "visit_id",
            *FACT_VALUE_COLUMNS,
        )
        == initial_facts
    )
    assert tuples_of(
        queue.read_staged_rows(TableStore(spark, folder)), "v_id", PASS_COUNT_COL
    ) == [(n, 1) for n in (1, 5, 6, 7)]


def test_setup_stages_all_batches_and_overwrites_existing_warehouse(
    spark, small, folder
):
    initial_setup = tuples_of(loads.warehouse_setup(spark, small, folder))
    assert loads.visit_etl_incremental(spark, small, folder, batch_no=1).count() == 5
    expected_staged = [(n, 1) for n in (1, 5, 6, 7, 12)] + [
        (n, None) for n in (14, 15, 16)
    ]
    assert (
        tuples_of(
            queue.read_staged_rows(TableStore(spark, folder)), "v_id", PASS_COUNT_COL
        )
        == expected_staged
    )
    assert tuples_of(loads.warehouse_setup(spark, small, folder)) == initial_setup


def test_setup_rejects_duplicate_personal_code(spark, tmp_path, folder):
    tables = write_tables(
        tmp_path / "input", gym_members=[*MEMBERS, (9, "P1", "L9", "F9")]
    )
    with pytest.raises(IntegrityError, match="dim_member.personal_code"):
        loads.warehouse_setup(spark, tables, folder)
    assert not TableStore(spark, folder).has("dim_member")


def test_corrected_row_is_loaded_with_next_batch(spark, small, folder):
    loads.visit_etl_incremental(spark, small, folder, batch_no=1)
    store = TableStore(spark, folder)
    corrections_df = spark.createDataFrame(
        [(1, "update", "L1 F1", 46800, 54000), (6, "delete", None, None, None)],
        CORRECTIONS_SCHEMA,
    )
    merged_rows = tuples_of(review.merge_corrections(store, corrections_df))
    assert tuples_of(review.merge_corrections(store, corrections_df)) == merged_rows
    assert tuples_of(queue.read_staged_rows(store), "v_id", REVIEW_FLAG_COL) == [
        (1, 0),
        (5, 1),
        (7, 1),
        (12, 1),
    ]
    with pytest.raises(IntegrityError, match="corrections.v_id"):
        review.merge_corrections(store, corrections_df.union(corrections_df))
    with pytest.raises(IntegrityError, match="Unknown actions"):
        review.merge_corrections(
            store, corrections_df.withColumn("action", lit("ignore"))
        )
    assert (1, 120) in tuples_of(
        loads.visit_etl_incremental(spark, small, folder), "v_id", "visit_duration"
    )


def test_file_ingestion_skips_processed_batches_and_never_reuses_ids(
    spark, small, folder, tmp_path
):
    records_df = read_table(spark, small, "staged_visits").withColumnRenamed(
        "v_id", "source_no"
    )
    landing_dir = str(tmp_path / "inbox")
    write_deliveries(records_df.filter("batch_no = 1"), landing_dir)
    assert intake.stage_delivery_files(spark, landing_dir, folder).count() == 13
    assert intake.stage_delivery_files(spark, landing_dir, folder).isEmpty()
    assert tuples_of(TableStore(spark, folder).read("staging"), "v_id") == list(
        zip(range(1, 14))
    )

    publish_tables(spark, folder, staging=warehouse.empty_staging(spark))
    write_deliveries(
        records_df.filter("batch_no = 2").withColumn("time_in", lit("soon")),
        landing_dir,
    )
    staged_df = intake.stage_delivery_files(spark, landing_dir, folder)
    assert tuples_of(staged_df, "v_id", "time_in", "bad_time") == [
        (n, None, True) for n in (14, 15, 16)
    ]
    assert (14, "soon") in tuples_of(
        TableStore(spark, folder).read("intake_log"), "v_id", "unreadable_time_in"
    )


def test_staged_files_are_loaded_by_the_next_run(spark, small, folder, tmp_path):
    landing_dir = str(tmp_path / "inbox")
    write_deliveries(
        read_table(spark, small, "staged_visits").withColumnRenamed(
            "v_id", "source_no"
        ),
        landing_dir,
    )
    intake.stage_delivery_files(spark, landing_dir, folder)
    dimension_tables = write_tables(
        tmp_path / "dimensions", gyms=GYMS, gym_members=MEMBERS
    )
    loaded = tuples_of(
        loads.visit_etl_incremental(spark, dimension_tables, folder),
        "loaded_batch",
        "v_id",
    )
    assert loaded == [(1, n) for n in (2, 4, 8, 10, 13)] + [
        (2, n) for n in (12, 14, 16)
    ]


@pytest.mark.parametrize(
    "job", [dimensions.calendar_fill, dimensions.member_key_append]
)
def test_dimension_append_is_idempotent(spark, tables_named, folder, job):
    first_run_df = job(spark, tables_named("awkward"), folder)
    second_run_df = job(spark, tables_named("awkward"), folder)
    assert not first_run_df.filter("added").isEmpty()
    assert tuples_of(second_run_df) == tuples_of(
        first_run_df.withColumn("added", lit(False))
    )


def make_visit(v_id, batch_no, gym="Gym_1", member=2):
    """Return a valid staged visit row whose date is derived from its ID."""
    return (
        v_id,
        batch_no,
        date(2025, 5, 1 + v_id % 28),
        gym,
        f"P{member}",
        f"L{member} F{member}",
        "9:00",
        "9:45",
    )


@pytest.mark.parametrize("load", [loads.visit_etl_load, loads.visit_etl_paired_load])
def test_new_rows_in_completed_batch_are_loaded(spark, small, folder, tmp_path, load):
    max_visit_id = max(fact.visit_id for fact in load(spark, small, folder).collect())
    extended_tables = write_tables(
        tmp_path / "grown", staged_visits=[*VISITS, make_visit(0, 1), make_visit(30, 2)]
    )
    visit_ids = dict(
        tuples_of(load(spark, extended_tables, folder), "v_id", "visit_id")
    )
    assert list(visit_ids) == [0, 30] and max_visit_id < min(visit_ids.values()) < max(
        visit_ids.values()
    )
    store = TableStore(spark, folder)
    assert store.get("last_pass") == {
        "pass_no": 2,
        "taken": 2,
        "loaded": 2,
        "review": 4,
        "unresolved": 0,
    }
    history = tuples_of(
        warehouse.get_row_history(store), "v_id", "first_pass", "last_pass", "fate"
    )
    assert history[:4] == [
        (0, 2, 2, "loaded"),
        (1, 1, 2, "review"),
        (2, 1, 1, "loaded"),
        (3, 1, 1, "duplicate"),
    ]


def test_late_arriving_rows_of_completed_batch_are_queued_for_next_pass(
    spark, small, folder, tmp_path
):
    loads.visit_etl_incremental(spark, small, folder, batch_no=1)
    extended_tables = write_tables(
        tmp_path / "grown", staged_visits=[*VISITS, make_visit(30, 1)]
    )
    for _ in range(2):
        assert loads.visit_etl_incremental(
            spark, extended_tables, folder, batch_no=1
        ).isEmpty()
    assert TableStore(spark, folder).get("last_stragglers") == {"queued": 1}
    assert tuples_of(loads.visit_etl_incremental(spark, small, folder), "v_id") == [
        (12,),
        (14,),
        (16,),
        (30,),
    ]


def test_sparse_source_ids_get_surrogate_keys_just_above_existing_max(
    spark, folder, tmp_path
):
    source_ids = [-(2**63), 0, 2**63 - 1]
    existing_facts = [(2**62, 1, 1, date(2024, 3, 1), 10, "Day")]
    visits = [make_visit(v_id, 1) for v_id in source_ids]
    tables = write_tables(
        tmp_path / "input",
        gyms=GYMS,
        gym_members=MEMBERS,
        staged_visits=visits,
        visit_facts=existing_facts,
    )
    key_pairs = tuples_of(
        loads.visit_etl_load(spark, tables, folder), "v_id", "visit_id"
    )
    assert [v_id for v_id, _ in key_pairs] == source_ids
    assert len({key for _, key in key_pairs if 2**62 < key < 2**62 + 100}) == 3


def test_visits_for_new_member_and_gym_load_after_dimension_refresh(
    spark, small, folder, tmp_path
):
    initial_facts = tuples_of(
        loads.visit_etl_incremental(spark, small, folder),
        "v_id",
        "visit_id",
        *FACT_VALUE_COLUMNS,
    )
    updated_tables = write_tables(
        tmp_path / "later",
        gyms=[*GYMS, (3, "Annex", False)],
        gym_members=[*MEMBERS[1:5], (6, "P6", "Married", "F6"), (7, "P7", "L7", "F7")],
        staged_visits=[
            make_visit(30, 3, member=7),
            make_visit(31, 3, gym="Annex", member=1),
        ],
    )
    expected_changes = [
        ("dim_gym", 3, "inserted"),
        ("dim_member", 6, "changed"),
        ("dim_member", 7, "inserted"),
    ]
    assert (
        tuples_of(dimensions.refresh_dimensions(spark, updated_tables, folder))
        == expected_changes
    )
    assert TableStore(spark, folder).get("dim_member_refresh") == {
        "inserted": 1,
        "changed": 1,
    }
    loaded_df = loads.visit_etl_incremental(spark, updated_tables, folder)
    assert tuples_of(loaded_df, "v_id", "gym_id", "member_id") == [
        (30, 1, 7),
        (31, 3, 1),
    ]
    assert (
        tuples_of(
            TableStore(spark, folder).read("fact_visit"),
            "v_id",
            "visit_id",
            *FACT_VALUE_COLUMNS,
        )[:-2]
        == initial_facts
    )

    with pytest.raises(IntegrityError, match="dim_gym.gym_code"):
        dimensions.refresh_dimensions(
            spark, write_tables(tmp_path / "clash", gyms=[(4, "Annex", True)]), folder
        )
    assert TableStore(spark, folder).read("dim_gym").count() == 3


def test_codes_of_merged_members_resolve_to_surviving_member(spark, folder, tmp_path):
    members = [
        (n, code, "L2", "F2")
        for n, code in enumerate(["Pö222", "P222", "P22", "P2", "Q7777"], start=1)
    ]
    facts = [(n, 1, n, date(2024, 3, 1), 10, "Day") for n in (3, 4, 5, 99)]
    tables = write_tables(
        tmp_path / "input",
        gyms=GYMS,
        gym_members=members,
        visit_facts=facts,
        staged_visits=[make_visit(1, 1)],
    )
    merged_df = dimensions.member_duplicate_merge(spark, tables, folder)
    assert tuples_of(merged_df, "member_id", "kept_member_id", "facts_after") == list(
        zip(range(1, 6), [1, 1, 1, 1, 5], [2, 0, 0, 0, 1])
    )
    rerun_df = dimensions.member_duplicate_merge(spark, tables, folder)
    assert tuples_of(
        rerun_df, "member_id", "group_size", "facts_before", "facts_after"
    ) == [(1, 1, 2, 2), (5, 1, 1, 1)]
    assert dimensions.refresh_dimensions(spark, tables, folder).isEmpty()
    assert tuples_of(loads.visit_etl_load(spark, tables, folder), "member_id") == [(1,)]


def test_delivery_files_preserve_quotes_newlines_and_empty_strings(spark, tmp_path):
    # Synthetic names that cover CSV parsing edge cases.
    names = [
        None,
        "",
        " ",
        'say "hi"',
        '"',
        "a,b",
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        " pad ",
        "null",
        "Žoë",
    ]
    schema = "source_no bigint, visitor_name string, batch_no int"
    records_df = spark.createDataFrame(
        [(n, name, n % 2) for n, name in enumerate(names)], schema
    )
    write_deliveries(records_df, str(tmp_path))
    assert tuples_of(
        read_deliveries(spark, str(tmp_path), [0, 1], schema)
    ) == tuples_of(records_df)


def test_staging_schema_evolution_reads_new_columns_as_null_for_old_rows(spark, folder):
    store = publish_tables(spark, folder, staging=spark.range(1).toDF("v_id"))
    new_schema_df = spark.sql(
        f"SELECT 1L AS v_id, 2 AS {PASS_COUNT_COL}, 'Day' AS day_part, 30 AS visit_duration"
    )
    assert tuples_of(intake.upgrade_staging(store, new_schema_df)) == [
        (0, None, None, None),
        (1, 2, "Day", 30),
    ]
