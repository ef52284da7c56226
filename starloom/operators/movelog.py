"""Replay logs of attempted moves (game_id, seq, row_num, col_num, mark) for any number of games.

Whether an attempt is accepted depends on those accepted before it, but a game accepts at most nine.
Each game is therefore first reduced to ``plays``, an array of its accepted moves with the board after
each, and every attempt is then validated independently against that array. Play continues after a win.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_size,
    coalesce,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    last,
    lit,
    max_by,
    overlay,
    sort_array,
    struct,
    substr,
    try_element_at,
    when,
)

from starloom.functions import boards
from starloom.functions.boards import NUM_CELLS, EMPTY_BOARD, EMPTY_CELL
from starloom.functions.logic import first_matching_label, is_true
from starloom.operators.joins import skew_join
from starloom.operators.rows import update_where
from starloom.sources.scratch import materialize, materialize_with_metrics

# The messages shown to players.
GAME_OVER_MESSAGE = "Game is over! Start a new game."
NULL_MARK_MESSAGE = "Mark cannot be NULL"
INVALID_MARK_MESSAGE = "Mark must be X or O"
FIRST_MOVE_MESSAGE = "First move must be X"
WRONG_TURN_MESSAGE = "It's not your turn!"
OUT_OF_BOUNDS_MESSAGE = "Row and column numbers must be between 1 and 3"
CELL_OCCUPIED_MESSAGE = "Cell is already occupied."
IN_PROGRESS_MESSAGE = "Game in progress"
WIN_MESSAGE_SUFFIX = " wins! Start a new game."
DRAW_MESSAGE = "It's a draw! Start a new game."

# A game with more rows than this is never collected into a single array.
LONG_GAME_ROWS = 10_000


class _ReplayResult(NamedTuple):
    """The ``plays`` array at two grains: one row per game, and one row per distinct ``attempt``."""

    games: DataFrame
    attempts: DataFrame


def _empty_plays() -> Column:
    return array().cast("array<struct<seq: bigint, board: string>>")


def _current_board(plays: Column) -> Column:
    return coalesce(try_element_at(plays, lit(-1))["board"], lit(EMPTY_BOARD))


def _next_player(plays: Column) -> Column:
    return when(array_size(plays) % 2 == 0, "X").otherwise("O")


def _is_legal(attempt: Column, plays: Column) -> Column:
    return (attempt["player"] == _next_player(plays)) & (
        substr(_current_board(plays), attempt["cell"], lit(1)) == EMPTY_CELL
    )


def _apply_move(attempt: Column, plays: Column) -> Column:
    board = overlay(_current_board(plays), attempt["player"], attempt["cell"])
    return array_append(
        plays, struct(attempt["seq"].alias("seq"), board.alias("board"))
    )


def _replay_short_games(attempts: DataFrame) -> _ReplayResult:
    """Replay each game in a single pass by aggregating over its sorted array of attempts."""

    def apply_if_legal(plays: Column, attempt: Column) -> Column:
        return when(_is_legal(attempt, plays), _apply_move(attempt, plays)).otherwise(
            plays
        )

    logs = attempts.groupBy("game_id").agg(
        sort_array(collect_set("attempt")).alias("log")
    )
    games = logs.withColumn("plays", aggregate("log", _empty_plays(), apply_if_legal))
    return _ReplayResult(
        games.drop("log"),
        games.select("game_id", "plays", explode("log").alias("attempt")),
    )


def _replay_long_games(attempts: DataFrame, games: DataFrame) -> _ReplayResult:
    """Replay games iteratively, applying each game's earliest remaining legal attempt, for at most nine iterations."""
    attempts = materialize(attempts.distinct())
    attempt, plays = F.col("attempt"), F.col("plays")
    is_playable = _is_legal(attempt, plays) & ~is_true(
        attempt["seq"] <= array_max("plays.seq")
    )
    has_next_move = F.col("next").isNotNull()
    updated_plays = _apply_move(F.col("next"), plays)
    games = games.withColumn("plays", _empty_plays())
    for _ in range(NUM_CELLS):
        legal_attempts = skew_join(attempts, games, "game_id").filter(is_playable)
        next_moves = legal_attempts.groupBy("game_id").agg(F.min(attempt).alias("next"))
        updated_games = update_where(
            games.join(next_moves, "game_id", "left"),
            has_next_move,
            {"plays": updated_plays},
        )
        updated_games, metrics = materialize_with_metrics(
            updated_games, moved=count_if(has_next_move)
        )
        games = updated_games.drop("next")
        if not metrics["moved"]:
            break
    return _ReplayResult(games, skew_join(attempts, games, "game_id"))


def _replay_games(moves: DataFrame, long_game_rows: int) -> _ReplayResult:
    row = F.col("row_num")
    col = F.col("col_num")
    mark = F.col("mark")
    player = first_matching_label({"X": mark.isin("X", "x"), "O": mark.isin("O", "o")})
    cell = when(row.between(1, 3) & col.between(1, 3), (row - 1) * 3 + col)
    attempt = struct("seq", row, col, mark, player.alias("player"), cell.alias("cell"))
    attempts = moves.select("game_id", attempt.alias("attempt"))

    long_games = (
        moves.groupBy("game_id")
        .count()
        .filter(F.col("count") > long_game_rows)
        .select("game_id")
    )
    long_games, metrics = materialize_with_metrics(long_games)
    if not metrics["rows"]:
        return _replay_short_games(attempts)
    short_result = _replay_short_games(
        skew_join(attempts, long_games, "game_id", "left_anti")
    )
    long_result = _replay_long_games(
        skew_join(attempts, long_games, "game_id", "left_semi"), long_games
    )
    return _ReplayResult(*map(DataFrame.unionByName, short_result, long_result))


def get_accepted_moves(
    moves: DataFrame, long_game_rows: int = LONG_GAME_ROWS
) -> DataFrame:
    """Return one row per accepted move: game_id, seq, the resulting ``board`` and the game's ``final_board``."""
    games = _replay_games(moves, long_game_rows).games
    return games.select(
        "game_id", _current_board(F.col("plays")).alias("final_board"), inline("plays")
    )


def evaluate_attempts(
    moves: DataFrame, long_game_rows: int = LONG_GAME_ROWS
) -> DataFrame:
    """Return each distinct attempt with moves_before, accepted, reason (the first rule violated) and the resulting board."""
    seq = F.col("attempt.seq")
    prior_plays = F.col("before")
    prior_plays_expr = F.filter("plays", lambda play: play["seq"] < seq)
    attempts = _replay_games(moves, long_game_rows).attempts.withColumn(
        "before", prior_plays_expr
    )
    moves_before = array_size(prior_plays)
    is_wrong_player = F.col("attempt.player") != _next_player(prior_plays)
    is_accepted = is_true(_is_legal(F.col("attempt"), prior_plays))
    reason = first_matching_label(
        {
            GAME_OVER_MESSAGE: moves_before == NUM_CELLS,
            NULL_MARK_MESSAGE: F.col("attempt.mark").isNull(),
            INVALID_MARK_MESSAGE: F.col("attempt.player").isNull(),
            FIRST_MOVE_MESSAGE: is_wrong_player & (moves_before == 0),
            WRONG_TURN_MESSAGE: is_wrong_player,
            OUT_OF_BOUNDS_MESSAGE: ~F.col("attempt.row_num").between(1, 3)
            | ~F.col("attempt.col_num").between(1, 3),
            CELL_OCCUPIED_MESSAGE: ~is_accepted,
        }
    )
    return attempts.select(
        "game_id",
        seq,
        "attempt.row_num",
        "attempt.col_num",
        "attempt.mark",
        moves_before.alias("moves_before"),
        is_accepted.alias("accepted"),
        reason.alias("reason"),
        when(is_accepted, get("plays", moves_before)["board"])
        .otherwise(_current_board(prior_plays))
        .alias("board"),
    )


def validate_move_log(
    moves: DataFrame, long_game_rows: int = LONG_GAME_ROWS
) -> DataFrame:
    """Return each distinct attempt with ``accepted``, ``reason`` and the game's ``status`` after it.

    A rejected attempt's status is its reason. An accepted attempt reports a win or draw, or otherwise
    keeps the previous message, even an error. Attempts are aggregated per move first, so the window
    that forward-fills messages sees at most ten rows per game.
    """
    evaluated = evaluate_attempts(moves, long_game_rows)
    is_accepted = F.col("accepted")
    board = F.col("move.board")
    turns = evaluated.groupBy("game_id", "moves_before").agg(
        max_by("reason", when(~is_accepted, F.col("seq"))).alias("last_error"),
        F.max(when(is_accepted, struct(*evaluated.columns))).alias("move"),
    )
    latest_error = last("last_error", ignorenulls=True).over(
        Window.partitionBy("game_id").orderBy("moves_before")
    )
    outcome_message = coalesce(
        concat(boards.winner(board), lit(WIN_MESSAGE_SUFFIX)),
        when(~board.contains(EMPTY_CELL), DRAW_MESSAGE),
    )
    status = coalesce(outcome_message, latest_error, lit(IN_PROGRESS_MESSAGE))
    accepted_moves = turns.select("move.*", status.alias("status")).filter(is_accepted)
    return accepted_moves.unionByName(
        evaluated.filter(~is_accepted).withColumn("status", F.col("reason"))
    )


def build_board_snapshots(evaluated_attempts: DataFrame) -> DataFrame:
    """Return one row per game: attempts, last_seq, moves, last_mark, the final board and its three formatted rows."""
    move_count = F.col("moves")
    games = evaluated_attempts.groupBy("game_id").agg(
        count("*").alias("attempts"),
        F.max("seq").alias("last_seq"),
        count_if("accepted").cast("int").alias("moves"),
        max_by("board", "seq").alias("board"),
    )
    board_rows = {
        f"row{row_num}": row
        for row_num, row in enumerate(boards.format_rows(F.col("board")), start=1)
    }
    return games.withColumns(
        {
            "last_mark": first_matching_label(
                {"X": move_count % 2 == 1, "O": move_count > 0}
            ),
            **board_rows,
        }
    )


def with_game_outcome(snapshots: DataFrame) -> DataFrame:
    """Add each board's ``outcome``: X, O, draw or in_progress."""
    return snapshots.withColumn("outcome", boards.outcome(F.col("board")))
