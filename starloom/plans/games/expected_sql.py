"""Expected results of the game jobs, as independent reference queries in straightforward DuckDB SQL."""

_LINE_PATTERNS = (
    "###______",
    "___###___",
    "______###",
    "#__#__#__",
    "_#__#__#_",
    "__#__#__#",
    "#___#___#",
    "__#_#_#__",
)
_SYMMETRIES = (
    "123456789",
    "741852963",
    "987654321",
    "369258147",
    "321654987",
    "147258369",
    "789456123",
    "963852741",
)

_WINNER = "CASE {} END".format(
    " ".join(
        f"WHEN board LIKE '{line.replace('#', mark)}' THEN '{mark}'"
        for line in _LINE_PATTERNS
        for mark in "XO"
    )
)
_CANONICAL_BOARD = "least({})".format(
    ", ".join(
        " || ".join(f"board[{cell}]" for cell in symmetry) for symmetry in _SYMMETRIES
    )
)

# Each recursive step applies a game's next valid attempt: the correct player's mark on an empty cell.
_REPLAY = f"""WITH RECURSIVE attempts AS (
    SELECT DISTINCT game_id, seq, row_num, col_num, upper(mark) AS mark,
           CASE WHEN row_num BETWEEN 1 AND 3 AND col_num BETWEEN 1 AND 3 THEN 3 * (row_num - 1) + col_num END AS cell
    FROM game_moves
),
replay AS (
    SELECT DISTINCT game_id, 0 AS moves, NULL::BIGINT AS seq, '.........' AS board FROM attempts
    UNION ALL
    SELECT game_id, moves + 1, min(a.seq), arg_min(left(board, cell - 1) || mark || substr(board, cell + 1), a.seq)
    FROM replay r JOIN attempts a USING (game_id)
    WHERE (moves = 0 OR a.seq > r.seq) AND mark = if(moves % 2 = 0, 'X', 'O') AND board[cell] = '.'
    GROUP BY game_id, moves
),
states AS (SELECT *, {_WINNER} AS winner, lead(seq) OVER (PARTITION BY game_id ORDER BY moves) AS next_seq FROM replay),
games AS (
    SELECT game_id, attempts, last_seq, moves, board,
           CASE WHEN moves % 2 = 1 THEN 'X' WHEN moves > 0 THEN 'O' END AS last_mark,
           replace(concat_ws(' | ', board[1], board[2], board[3]), '.', ' ') AS row1,
           replace(concat_ws(' | ', board[4], board[5], board[6]), '.', ' ') AS row2,
           replace(concat_ws(' | ', board[7], board[8], board[9]), '.', ' ') AS row3,
           coalesce(winner, if(moves = 9, 'draw', 'in_progress')) AS outcome
    FROM states
    JOIN (SELECT game_id, count(*) AS attempts, max(seq) AS last_seq FROM attempts GROUP BY ALL) USING (game_id)
    WHERE next_seq IS NULL
)"""

FINAL_BOARDS = f"{_REPLAY} SELECT * EXCLUDE (outcome) FROM games"
AUDITED_GAMES = f"{_REPLAY} SELECT * EXCLUDE (last_seq, board) FROM games"
GAME_STATES = f"{_REPLAY} SELECT game_id, last_seq, moves, attempts - moves AS rejected, board, outcome FROM games"

VALIDATED_MOVES = f"""{_REPLAY},
judged AS (
    SELECT a.game_id, a.seq, CASE
        WHEN a.seq = next_seq THEN NULL
        WHEN moves = 9 THEN 'Game is over! Start a new game.'
        WHEN mark IS NULL THEN 'Mark cannot be NULL'
        WHEN mark NOT IN ('X', 'O') THEN 'Mark must be X or O'
        WHEN moves = 0 AND mark = 'O' THEN 'First move must be X'
        WHEN mark = if(moves % 2 = 0, 'O', 'X') THEN 'It''s not your turn!'
        WHEN row_num NOT BETWEEN 1 AND 3 OR col_num NOT BETWEEN 1 AND 3
            THEN 'Row and column numbers must be between 1 and 3'
        ELSE 'Cell is already occupied.' END AS reason
    FROM attempts a JOIN states s USING (game_id)
    WHERE (moves = 0 OR a.seq > s.seq) AND (next_seq IS NULL OR a.seq <= next_seq)
),
announced AS (
    SELECT j.*, coalesce(reason, winner || ' wins! Start a new game.',
                         if(moves = 9, 'It''s a draw! Start a new game.', NULL)) AS message
    FROM judged j LEFT JOIN states USING (game_id, seq)
)
SELECT game_id, seq, reason IS NULL AS accepted, reason,
       coalesce(last_value(message IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY seq), 'Game in progress') AS status
FROM announced
"""

PLAY_AFTER_WIN = f"""{_REPLAY}
SELECT game_id, winner AS first_winner, seq AS win_seq, g.moves - s.moves AS moves_after, outcome AS final_winner,
       winner <> outcome AS winner_changed
FROM (FROM states WHERE winner IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY game_id)) s
JOIN games g USING (game_id) WHERE g.moves > s.moves
"""

POSITION_STATS = f"""{_REPLAY}
SELECT p.board, p.moves, count(*) AS games, count(*) FILTER (outcome = 'X') AS x_wins,
       count(*) FILTER (outcome = 'O') AS o_wins, count(*) FILTER (outcome = 'draw') AS draws,
       count(*) FILTER (outcome = 'in_progress') AS unfinished
FROM (SELECT game_id, moves, {_CANONICAL_BOARD} AS board FROM replay WHERE moves > 0) p JOIN games USING (game_id)
GROUP BY ALL
"""
