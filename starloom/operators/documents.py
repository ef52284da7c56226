"""Queries and updates on nested documents. They operate within a row, so they need no shuffle.

See :mod:`starloom.functions.nested` for paths. A ``predicate`` maps an array element to a boolean column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    posexplode,
    posexplode_outer,
    transform,
    when,
)

from starloom.functions.logic import is_true
from starloom.functions.nested import (
    ElementFunction,
    Path,
    exists_at_path,
    count_at_path,
    project_paths,
    transform_at_path,
)
from starloom.operators.rows import update_where


def find_nested(docs: DataFrame, path: Path, predicate: ElementFunction) -> DataFrame:
    """Return the full documents in which a single element at ``path`` satisfies every condition of ``predicate``."""
    return docs.filter(exists_at_path(path, predicate))


def project_nested(docs: DataFrame, paths: Sequence[Path]) -> DataFrame:
    """Select only the given top-level and nested fields, preserving the array structure."""
    return docs.select(*project_paths(paths))


def count_nested(
    docs: DataFrame, path: Path, keep_cols: Sequence[str], alias: str
) -> DataFrame:
    """Return ``keep_cols`` and the number of elements at ``path``."""
    return docs.select(*keep_cols, count_at_path(path).alias(alias))


def map_nested(
    docs: DataFrame, path: Path, func: ElementFunction, where: Column | None = None
) -> DataFrame:
    """Apply ``func`` to each element at ``path``, optionally only in documents matching ``where``."""
    updates = {path[0]: transform_at_path(path, lambda items: transform(items, func))}
    return (
        docs.withColumns(updates)
        if where is None
        else update_where(docs, where, updates)
    )


def pull_nested(docs: DataFrame, path: Path, predicate: ElementFunction) -> DataFrame:
    """Remove the elements matching ``predicate``. Emptied arrays are kept, and null arrays stay null."""
    return docs.withColumn(
        path[0],
        transform_at_path(
            path, lambda items: F.filter(items, lambda item: ~is_true(predicate(item)))
        ),
    )


def append_nested_text(
    docs: DataFrame,
    path: Path,
    predicate: ElementFunction,
    field: str,
    suffix: str,
    where: Column | None = None,
) -> DataFrame:
    """Append ``suffix`` to a field of the elements matching ``predicate``, treating null as an empty string."""

    def append_suffix(item: Column) -> Column:
        return when(
            predicate(item),
            item.withField(field, concat_ws("", item[field], lit(suffix))),
        ).otherwise(item)

    return map_nested(docs, path, append_suffix, where)


def replace_nested_value(
    docs: DataFrame, path: Path, old: object, new: object, where: Column | None = None
) -> DataFrame:
    """Replace every element equal to ``old`` with ``new``, preserving its position."""
    return map_nested(
        docs, path, lambda item: when(item == old, new).otherwise(item), where
    )


def update_first_match(
    docs: DataFrame, where: Column, update_func: Callable[..., DataFrame], order_by: str
) -> DataFrame:
    """Apply ``update_func(docs, where=...)`` to the matching document with the lowest ``order_by``, the id column."""
    first_id = docs.filter(where).agg(F.min(order_by)).first()[0]
    return (
        docs if first_id is None else update_func(docs, where=col(order_by) == first_id)
    )


def unnest(
    df: DataFrame, array_col: str, position_col: str, outer: bool = False
) -> DataFrame:
    """Explode an array of structs into one row per element, with its fields and zero-based position.

    With ``outer``, a row whose array is null or empty is kept, with null position and element fields.
    """
    explode = posexplode_outer if outer else posexplode
    parent_cols = [name for name in df.columns if name != array_col]
    return df.select(
        *parent_cols, explode(array_col).alias(position_col, "_item")
    ).select(*parent_cols, position_col, "_item.*")
