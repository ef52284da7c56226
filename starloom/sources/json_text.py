"""JSON helpers that run in Python on the executors because Spark has no built-in equivalent."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from json.scanner import py_make_scanner

from pyspark import cloudpickle
from pyspark.sql.types import ArrayType, DataType, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}
# The integer widths and parsed JSON types accepted by each Spark data type.
INTEGER_BITS = {"byte": 8, "short": 16, "integer": 32, "long": 64}
PYTHON_TYPES = {
    "struct": [dict],
    "array": [list],
    "string": [str],
    "boolean": [bool],
    **dict.fromkeys(INTEGER_BITS, [int]),
    **dict.fromkeys(["float", "double"], [int, float]),
}


def parse_json_object(text: bytes) -> dict | None:
    """Parse exactly one standard JSON object, of any nesting depth or number length; otherwise return ``None``."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def parse_float(literal: str) -> float:
        return max(-sys.float_info.max, min(float(literal), sys.float_info.max))

    def parse_int(literal: str) -> float:
        return int(literal) if len(literal) <= 40 else parse_float(literal)

    decoder = json.JSONDecoder(
        parse_int=parse_int, parse_float=parse_float, parse_constant=reject_constant
    )
    source = text.decode(errors="replace")
    recursion_limit = sys.getrecursionlimit()
    try:
        try:
            value = decoder.decode(source)
        except RecursionError:
            # The pure Python scanner keeps its frames on the heap, so the limit can safely scale with input length.
            decoder.scan_once = py_make_scanner(decoder)
            sys.setrecursionlimit(recursion_limit + 2 * len(source))
            value = decoder.decode(source)
    except ValueError:
        return None
    finally:
        sys.setrecursionlimit(recursion_limit)
    return value if isinstance(value, dict) else None


def iter_field_types(document: dict) -> Iterator[tuple[str, str]]:
    """Yield the path and JSON type of every value below the root."""
    stack = list(document.items())
    while stack:
        path, value = stack.pop()
        yield path, JSON_TYPES.get(type(value), "null")
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]


def parse_with_schema(text: bytes, schema: StructType) -> dict:
    """Parse JSON against a schema, returning the ``document`` without undeclared fields, or a ``problem`` code."""

    def conform_value(value: object, data_type: DataType) -> object:
        if value is None:
            return None
        bits = INTEGER_BITS.get(data_type.typeName())
        if type(value) not in PYTHON_TYPES[data_type.typeName()] or (
            bits and max(value, ~value).bit_length() >= bits
        ):
            raise TypeError(data_type)
        if isinstance(data_type, StructType):
            return {
                field.name: conform_value(value.get(field.name), field.dataType)
                for field in data_type
            }
        if isinstance(data_type, ArrayType):
            return [conform_value(element, data_type.elementType) for element in value]
        return value.encode(errors="replace") if isinstance(value, str) else value

    document = parse_json_object(text)
    try:
        return (
            {"problem": "malformed"}
            if document is None
            else {"document": conform_value(document, schema)}
        )
    except TypeError:
        return {"problem": "wrong_type"}
