"""Null-safe boolean helpers for nullable conditions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, when


def is_true(condition: Column) -> Column:
    """Evaluate ``condition`` with null treated as false, so the result is safe to negate."""
    return condition.eqNullSafe(True)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all of the columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )
