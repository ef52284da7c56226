"""Column expressions for tic-tac-toe boards, encoded as nine-character strings in row-major order."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, least, substring, translate, when

EMPTY_CELL = "."
NUM_CELLS = 9
EMPTY_BOARD = EMPTY_CELL * NUM_CELLS
# 1-based cell positions of the winning lines in the order they are checked: rows, columns, diagonals.
WINNING_LINES = (
    (1, 2, 3),
    (4, 5, 6),
    (7, 8, 9),
    (1, 4, 7),
    (2, 5, 8),
    (3, 6, 9),
    (1, 5, 9),
    (3, 5, 7),
)
ROTATE_90 = (7, 4, 1, 8, 5, 2, 9, 6, 3)
REFLECTION = (3, 2, 1, 6, 5, 4, 9, 8, 7)


def _split_cells(board: Column) -> dict[int, Column]:
    return {pos: substring(board, pos, 1) for pos in range(1, NUM_CELLS + 1)}


def _concat_cells(
    cells: dict[int, Column], positions: Iterable[int], separator: str = ""
) -> Column:
    return concat_ws(separator, *[cells[pos] for pos in positions])


def winner(board: Column) -> Column:
    """Return the mark (X or O) on the first winning line, or null if there is none."""
    cells = _split_cells(board)
    return coalesce(
        *[
            when(_concat_cells(cells, line).isin("XXX", "OOO"), cells[line[0]])
            for line in WINNING_LINES
        ]
    )


def outcome(board: Column) -> Column:
    """Return the winning mark if there is one, otherwise ``draw`` for a full board or ``in_progress``."""
    return coalesce(
        winner(board), when(board.contains(EMPTY_CELL), "in_progress").otherwise("draw")
    )


def format_rows(board: Column) -> list[Column]:
    """Format the three board rows for display, e.g. ``X |   | O``."""
    cells = _split_cells(translate(board, EMPTY_CELL, " "))
    return [_concat_cells(cells, line, " | ") for line in WINNING_LINES[:3]]


def canonicalize_board(board: Column) -> Column:
    """Return the lexicographically smallest of the board's rotations and reflections."""
    cells, variants = _split_cells(board), []
    positions = tuple(cells)
    for _ in range(4):
        positions = tuple(positions[pos - 1] for pos in ROTATE_90)
        variants += [
            _concat_cells(cells, positions),
            _concat_cells(cells, (positions[pos - 1] for pos in REFLECTION)),
        ]
    return least(*variants)
