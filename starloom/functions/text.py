"""String expressions for names. Words are delimited by single spaces and may be empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_union,
    concat,
    greatest,
    left,
    length,
    lit,
    sequence,
    substr,
    substring_index,
    transform,
    xxhash64,
)


def word(text: Column | str, position: int) -> Column:
    """Return the word at the 1-based ``position``, or an empty string if it is out of range."""
    # Avoid split_part, which compiles a regex for every row.
    padded = concat(text, lit(" " * (position - 1))) if position > 1 else text
    prefix = substring_index(padded, " ", position)
    return substring_index(prefix, " ", -1) if position > 1 else prefix


def concat_with_space(first: Column | str, second: Column | str) -> Column:
    """Concatenate two strings with a space. Returns null if either is null."""
    return concat(first, lit(" "), second)


def edit_distance_join_keys(text: Column) -> Column:
    """Return fuzzy join keys: hashes of ``text`` with a wildcard substituted or inserted at each position.

    Strings within edit distance 1 share a key, so candidate matches can be found with an equi-join.
    Hashes can collide, so verify the edit distance after the join.
    """

    def wildcard_hashes(width: int) -> Column:
        return transform(
            sequence(lit(0), greatest(length(text) - width, lit(0))),
            lambda pos: xxhash64(pos, left(text, pos), substr(text, pos + 1 + width)),
        )

    return array_union(wildcard_hashes(1), wildcard_hashes(0))
