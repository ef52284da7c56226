"""Tests that streams match the batch results however the input is split, and that micro-batch replay is idempotent."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import pmod, xxhash64

from starloom.plans.games import expected_sql as games_sql
from starloom.plans.gym import expected_sql as gym_sql
from starloom.plans.gym.rules import list_pairs
from starloom.plans.social import expected_sql as social_sql
from starloom.sources.store import TableStore, Transaction
from starloom.sources.tables import SCHEMAS, read_table
from starloom.streaming.counting import MONTH_COLUMN
from starloom.streaming.games import game_status_stream, keep_games_current
from starloom.streaming.gym import (
    gym_hourly_checkins_stream,
    keep_checkins_counted,
    keep_halves_paired,
    visit_half_pairing_stream,
)
from starloom.streaming.hotels import hotel_upsert_stream, keep_collection_current
from starloom.streaming.runner import read_inbox_stream
from starloom.streaming.social import social_trending_photos_stream
from tests.support import one_by_one
from tests.support.awkward import write_tables
from tests.support.compare import assert_matches_sql, assert_same_rows, tuples_of

CUTS = 3


@pytest.fixture
def awkward(tables_named):
    return tables_named("awkward")


@pytest.fixture
def run_with_crash(spark, awkward, tmp_path: Path, monkeypatch):
    """Return a runner that streams a table in arbitrary micro-batches and restarts after a simulated crash.

    The first run fails after the store commit but before Spark checkpoints its progress.
    """
    inbox, store_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("inbox", "store", "progress")
    )
    original_commit = Transaction.commit

    def commit_and_crash(transaction):
        original_commit(transaction)
        raise RuntimeError("made-up crash")

    def run(table, consume):
        df = read_table(spark, awkward, table)
        for batch_index in range(CUTS):
            batch_df = df.filter(pmod(xxhash64(*df.columns), CUTS) == batch_index)
            batch_df.coalesce(1).write.mode("append").parquet(inbox)
        stream_df = read_inbox_stream(spark, inbox, table, max_bytes=1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(Transaction, "commit", commit_and_crash)
            consume(stream_df, store_dir, checkpoint_dir)
        consume(stream_df, store_dir, checkpoint_dir)
        assert len(list(Path(store_dir, "_manifests").glob("*.json"))) == CUTS
        return TableStore(spark, store_dir)

    return run


def test_late_visit_halves_update_pairs(spark, awkward, run_with_crash):
    store = run_with_crash(
        "staged_visits", partial(keep_halves_paired, read_table(spark, awkward, "gyms"))
    )
    assert_matches_sql(list_pairs(store.read("halves")), awkward, gym_sql.HALF_PAIRS)


def test_duplicate_checkins_are_counted_once(spark, awkward, run_with_crash):
    store = run_with_crash(
        "staged_visits",
        partial(keep_checkins_counted, read_table(spark, awkward, "gyms")),
    )
    assert_matches_sql(
        store.read("hourly_checkins").drop(MONTH_COLUMN),
        awkward,
        gym_sql.HOURLY_CHECKINS,
    )


def test_late_moves_update_game_states(awkward, run_with_crash):
    assert_matches_sql(
        run_with_crash("game_moves", keep_games_current).read("games"),
        awkward,
        games_sql.GAME_STATES,
    )


def test_stale_exports_are_ignored_and_invalid_exports_are_quarantined_once(
    awkward, run_with_crash
):
    store = run_with_crash("hotel_feed", keep_collection_current)
    assert_same_rows(
        store.read("hotels"), one_by_one.get_latest_exports(awkward).values()
    )
    invalid_exports = [
        export
        for export in one_by_one.validate_exports(awkward)
        if export["status"] != "ok"
    ]
    assert_same_rows(store.read("quarantine"), invalid_exports)


def test_job_resumes_from_checkpoint_in_store_dir(spark, awkward, tmp_path):
    inbox = str(tmp_path / "inbox")
    store_dir = str(tmp_path / "store")
    for out_of_order_filter in ("batch_no > 1", "batch_no <= 1"):
        read_table(spark, awkward, "social_requests").filter(
            out_of_order_filter
        ).write.mode("append").parquet(inbox)
        trending_df = social_trending_photos_stream(spark, awkward, store_dir, inbox)
    assert_matches_sql(trending_df, awkward, social_sql.TRENDING_PHOTOS)


@pytest.mark.parametrize(
    "job",
    [
        game_status_stream,
        gym_hourly_checkins_stream,
        visit_half_pairing_stream,
        hotel_upsert_stream,
        social_trending_photos_stream,
    ],
)
def test_empty_inbox_returns_empty_result(spark, tables_named, tmp_path, job):
    assert job(spark, tables_named("empty"), None, str(tmp_path)).collect() == []


@pytest.mark.parametrize("job", [gym_hourly_checkins_stream, visit_half_pairing_stream])
def test_micro_batch_does_not_read_other_month_partitions(spark, tmp_path, job):
    tables = write_tables(tmp_path / "input", gyms=[(1, "G", True)])
    inbox = tmp_path / "in"
    store_dir = tmp_path / "store"
    days = [date(2025, 1, 9), date(2025, 2, 9)]

    def ingest_visit(day):
        row = (day.month, 1, day, "G", "card", "A B", "8:00", None)
        spark.createDataFrame([row], SCHEMAS["staged_visits"]).coalesce(1).write.mode(
            "append"
        ).parquet(str(inbox))
        return job(spark, tables, str(store_dir), str(inbox))

    ingest_visit(days[0])
    # Corrupt January's files while February is processed, so that any read of them fails.
    january_files = {
        file: file.read_bytes()
        for file in store_dir.rglob(f"{MONTH_COLUMN}=2025-01-01/*.parquet")
    }
    for file, content in january_files.items():
        file.write_bytes(bytes(len(content)))
    result_df = ingest_visit(days[1])
    for file, content in january_files.items():
        file.write_bytes(content)
    assert january_files and tuples_of(result_df, "visit_date") == list(zip(days))
