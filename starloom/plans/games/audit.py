"""Audit and analytics jobs for game move logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, max_by, min_by, replace, when

from starloom.functions import boards
from starloom.operators.layout import materialize_if_large
from starloom.operators.movelog import (
    get_accepted_moves,
    build_board_snapshots,
    with_game_outcome,
    evaluate_attempts,
    validate_move_log,
)
from starloom.sources.store import publish_tables
from starloom.sources.tables import read_table

OUTCOME_COUNTS = {
    "x_wins": "X",
    "o_wins": "O",
    "draws": "draw",
    "unfinished": "in_progress",
}


def game_log_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay every game and write its final board and outcome, plus the rejected attempts with their reasons."""
    evaluated = materialize_if_large(
        evaluate_attempts(read_table(spark, input_dir, "game_moves"))
    )
    games = with_game_outcome(build_board_snapshots(evaluated)).drop(
        "last_seq", "board"
    )
    rejected = evaluated.filter(~col("accepted")).select(
        "game_id", "seq", "row_num", "col_num", "mark", "reason"
    )
    return publish_tables(
        spark, output_dir, boards=games, rejected_attempts=rejected
    ).read("boards")


def game_move_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag every attempt as accepted or rejected, with the reason and the game's running status."""
    validated = validate_move_log(read_table(spark, input_dir, "game_moves"))
    return validated.select("game_id", "seq", "accepted", "reason", "status")


def game_play_after_win(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find games that continued after a win, and flag whether their recorded winner changed as a result."""
    moves = get_accepted_moves(read_table(spark, input_dir, "game_moves"))
    return (
        moves.withColumn("winner", boards.winner(col("board")))
        .dropna(subset="winner")
        .groupBy("game_id")
        .agg(
            min_by("winner", "seq").alias("first_winner"),
            F.min("seq").alias("win_seq"),
            (count("*") - 1).cast("int").alias("moves_after"),
            max_by("winner", "seq").alias("final_winner"),
        )
        .filter(col("moves_after") > 0)
        .withColumn("winner_changed", col("first_winner") != col("final_winner"))
    )


def game_position_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build an opening book: game and outcome counts for each board position, up to symmetry."""
    board_counts = (
        get_accepted_moves(read_table(spark, input_dir, "game_moves"))
        .groupBy("board", "final_board")
        .count()
    )
    positions = board_counts.select(
        boards.canonicalize_board(col("board")).alias("board"),
        boards.outcome(col("final_board")).alias("outcome"),
        "count",
    )
    move_count = length(replace("board", lit(boards.EMPTY_CELL))).alias("moves")
    outcome_aggs = [
        F.sum(when(col("outcome") == outcome, col("count")).otherwise(0)).alias(name)
        for name, outcome in OUTCOME_COUNTS.items()
    ]
    return positions.groupBy("board", move_count).agg(
        F.sum("count").alias("games"), *outcome_aggs
    )


def final_boards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every game's final board without writing any output tables."""
    return build_board_snapshots(
        evaluate_attempts(read_table(spark, input_dir, "game_moves"))
    )
