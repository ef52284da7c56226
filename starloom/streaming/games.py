"""Streaming job that maintains game state from move attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.operators.joins import skew_join
from starloom.operators.movelog import (
    build_board_snapshots,
    with_game_outcome,
    evaluate_attempts,
)
from starloom.sources.store import Transaction
from starloom.streaming.runner import (
    process_available_into_store,
    stream_table_to_store,
)


def keep_games_current(source: DataFrame, store_dir: str, checkpoint_dir: str) -> None:
    """Incrementally update the ``games`` table from a stream of move attempts.

    A late attempt can change which subsequent attempts are accepted, so all attempts are stored and
    each micro-batch replays the affected games. Attempts are sorted by ``game_id`` on write, so the
    scan can skip data outside the micro-batch's id range.
    """
    process_available_into_store(
        source, store_dir, checkpoint_dir, _replay_affected_games
    )


def _replay_affected_games(transaction: Transaction, batch: DataFrame) -> None:
    attempts = batch.drop("played_at").sortWithinPartitions("game_id")
    id_range = transaction.append(
        "attempts", attempts, low=F.min("game_id"), high=F.max("game_id")
    )
    attempts_in_range = transaction.read("attempts").filter(
        col("game_id").between(id_range["low"], id_range["high"])
    )
    affected_attempts = skew_join(
        attempts_in_range, batch.select("game_id").distinct(), "game_id", "left_semi"
    )
    rejected_count = (col("attempts") - col("moves")).alias("rejected")
    games = with_game_outcome(
        build_board_snapshots(evaluate_attempts(affected_attempts))
    )
    transaction.upsert(
        "games",
        games.select(
            "game_id", "last_seq", "moves", rejected_count, "board", "outcome"
        ),
        ["game_id"],
    )


def game_status_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Process moves, including late and duplicate ones, and return each game's final board and outcome."""
    arrival_expr = "unix_date(to_date(played_at))"
    return stream_table_to_store(
        spark,
        "game_moves",
        keep_games_current,
        input_dir,
        inbox_dir,
        output_dir,
        arrival_expr,
    ).read("games")
