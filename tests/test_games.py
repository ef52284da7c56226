"""Move log tests on hand-written games. Each move is encoded as row, column and mark."""

import pytest

from starloom.operators import movelog
from starloom.sources.scratch import materialize
from tests.support.compare import tuples_of

GAMES = {
    1: "11x 12o 22x 13o 33x",
    2: "11x 12o 13x 23o 21x 31o 22x 33o 32x 11o",
    3: "11o 11x 11o 55o 12x 12o",
    4: "21x 11o 22x 12o 23x 13o",
}


@pytest.fixture(scope="module")
def validated(spark):
    moves = [
        (game_id, seq, int(row), int(col), mark)
        for game_id in GAMES
        for seq, (row, col, mark) in enumerate(GAMES[game_id].split())
    ]
    log_df = spark.createDataFrame(
        moves + moves[:3],
        "game_id bigint, seq bigint, row_num int, col_num int, mark string",
    )
    return materialize(movelog.validate_move_log(log_df))


def collect_game_column(validated_df, game_id, column):
    return [
        value
        for _, value in tuples_of(
            validated_df.filter(validated_df.game_id == game_id), "seq", column
        )
    ]


def test_final_boards_and_outcomes(validated):
    assert tuples_of(
        movelog.with_game_outcome(movelog.build_board_snapshots(validated)),
        "game_id",
        "board",
        "row1",
        "outcome",
    ) == [
        (1, "XOO.X...X", "X | O | O", "X"),
        (2, "XOXXXOOXO", "X | O | X", "draw"),
        (3, "XO.......", "X | O |  ", "in_progress"),
        (4, "OOOXXX...", "O | O | O", "O"),
    ]


def test_accepted_move_keeps_previous_error_status(validated):
    first_error, *other_errors = errors = [
        movelog.FIRST_MOVE_MESSAGE,
        movelog.CELL_OCCUPIED_MESSAGE,
        movelog.OUT_OF_BOUNDS_MESSAGE,
        movelog.WRONG_TURN_MESSAGE,
    ]
    assert collect_game_column(validated, 3, "reason") == [
        first_error,
        None,
        *other_errors,
        None,
    ]
    assert collect_game_column(validated, 3, "status") == [
        first_error,
        *errors,
        errors[-1],
    ]


def test_full_board_ends_the_game(validated):
    assert collect_game_column(validated, 2, "status")[-3:] == [
        movelog.IN_PROGRESS_MESSAGE,
        movelog.DRAW_MESSAGE,
        movelog.GAME_OVER_MESSAGE,
    ]


def test_winning_line_in_upper_row_overrides_earlier_win(validated):
    assert collect_game_column(validated, 4, "status")[-2:] == [
        "X wins! Start a new game.",
        "O wins! Start a new game.",
    ]
