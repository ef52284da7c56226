"""Column expressions for nested arrays of structs, addressed by a *path* of field names (rooms, bookings, guests).

A null array is treated as empty, and a null element as a struct whose fields are all null. The first
name in a path refers to a top-level column, or to a field of ``root`` if provided.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    exists,
    flatten,
    lit,
    struct,
    transform,
    when,
)

from starloom.functions.logic import is_true

Path = Sequence[str]
ElementFunction = Callable[[Column], Column]


def _get_field(root: Column | None, name: str) -> Column:
    return col(name) if root is None else root[name]


def bind_once(value: Column, func: ElementFunction) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate every reference."""
    return transform(array(value), func)[0]


def list_size(items: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return coalesce(array_size(items), lit(0))


def exists_at_path(
    path: Path, pred: ElementFunction, root: Column | None = None
) -> Column:
    """Return whether any single element at ``path`` satisfies ``pred``. Never returns null."""
    first, *rest = path
    return is_true(
        exists(
            _get_field(root, first),
            (lambda element: exists_at_path(rest, pred, element)) if rest else pred,
        )
    )


def flatten_at_path(path: Path, root: Column | None = None) -> Column:
    """Flatten all elements at ``path`` into a single array. Never returns null."""
    first, *rest = path
    items = _get_field(root, first)
    if rest:
        items = flatten(
            transform(items, lambda element: flatten_at_path(rest, element))
        )
    return coalesce(items, array())


def count_at_path(
    path: Path, pred: ElementFunction | None = None, root: Column | None = None
) -> Column:
    """Count the elements at ``path``, optionally filtered by ``pred``."""
    items = flatten_at_path(path, root)
    return array_size(items if pred is None else F.filter(items, pred)).cast("bigint")


def transform_at_path(
    path: Path, func: ElementFunction, root: Column | None = None
) -> Column:
    """Return the path's first field with ``func`` applied to every array at ``path``, preserving all other fields."""
    first, *rest = path
    if not rest:
        return func(_get_field(root, first))
    return transform(
        _get_field(root, first),
        lambda element: element.withField(
            rest[0], transform_at_path(rest, func, element)
        ),
    )


def prune_fields(items: Column, paths: Sequence[Path]) -> Column:
    """Prune an array's non-null elements to the fields in ``paths``. An empty path selects the entire value."""
    if not all(paths):
        return items
    return transform(
        items,
        lambda element: when(
            element.isNotNull(), struct(*project_paths(paths, element))
        ),
    )


def project_paths(paths: Sequence[Path], root: Column | None = None) -> list[Column]:
    """Return one aliased column per distinct top-level field in ``paths``, pruned to the requested nested fields."""
    names = dict.fromkeys(path[0] for path in paths)
    return [
        prune_fields(
            _get_field(root, name), [path[1:] for path in paths if path[0] == name]
        ).alias(name)
        for name in names
    ]
