"""JSON document readers and writers, strict parsing and schema discovery."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    raise_error,
    replace,
    schema_of_variant,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from starloom.functions.logic import first_matching_label, is_true
from starloom.sources.dumps import OBJECT_LIST_SYNTAX, split_dump_files
from starloom.sources.json_text import (
    iter_field_types,
    parse_json_object,
    parse_with_schema,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
OBJECT_START_PATTERN = r"^[ \t\r\n]*\{"
UNDECIDED = "undecided"
# The lowest limits of Spark's JSON parser. A number has up to three digit runs: integer, fraction and exponent.
PARSER_DEPTH = 1000
PARSER_NUMBER_DIGITS = 1000
PARSER_NAME_LENGTH = 50_000


def read_documents(
    spark: SparkSession, path: str, schema: str, multi_line: bool = False
) -> DataFrame:
    """Read JSON Lines or, with ``multi_line``, files of concatenated documents or arrays of documents.

    Nulls, empty arrays and array order are preserved. A schema mismatch or any text that is not a
    document fails the job. In both modes, large files are split across tasks.
    """
    options = {**STRICT_JSON_OPTIONS, "mode": "FAILFAST"}
    if not multi_line:
        return spark.read.schema(schema).options(**options).json(path)
    payload = coalesce(
        "payload", raise_error(concat(lit("Hidden or cut off: "), "file"))
    )
    documents = from_json(payload, ArrayType(StructType.fromDDL(schema)), options)
    return split_dump_files(spark, path, OBJECT_LIST_SYNTAX).select(inline(documents))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write UTF-8 JSON Lines to a new directory, including null fields."""
    docs.write.json(path, ignoreNullFields=False, encoding="UTF-8", lineSep="\n")


def parse_documents(rows: DataFrame, text: str, schema: str) -> DataFrame:
    """Strictly parse the ``text`` column without Python UDFs, adding ``problem`` and, where that is null, ``document``.

    The problem is ``malformed`` unless the text is exactly one JSON object, and ``wrong_type`` if a
    declared field at any depth has a non-null value of another type. Unknown fields are ignored. Spark's
    parser also rejects valid JSON that is deeply nested or has very long numbers, names or strings. Rows
    that may have hit these limits are marked ``UNDECIDED``; pass them to :func:`reparse_documents`.
    """
    declared_schema = StructType.fromDDL(schema)
    payload = col(text)
    # Spark rejects type mismatches for numbers, arrays and objects, but coerces any value to a string.
    # Reading string fields as variants first preserves their JSON type.
    variant_schema = _strings_as_variants(declared_schema).add("_misfit", "string")
    parsed = from_json(
        payload,
        variant_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_misfit"},
    )
    has_wrong_type = col("_parsed._misfit").isNotNull() | _has_non_string(
        col("_parsed"), declared_schema
    )
    needs_reparse = col("_problem").isNotNull() & _may_exceed_limits(payload)
    return (
        rows.withColumn("_parsed", when(_is_single_json_object(payload), parsed))
        .withColumn(
            "_problem",
            first_matching_label(
                {"malformed": col("_parsed").isNull(), "wrong_type": has_wrong_type}
            ),
        )
        .withColumn(
            "problem", when(needs_reparse, UNDECIDED).otherwise(col("_problem"))
        )
        .withColumn(
            "document",
            when(
                isnull("problem"),
                col("_parsed").dropFields("_misfit").cast(declared_schema),
            ),
        )
        .drop("_parsed", "_problem")
    )


def reparse_documents(rows: DataFrame, text: str, schema: str) -> DataFrame:
    """Parse like :func:`parse_documents`, but with a Python UDF that is slower and free of Spark's parser limits."""
    declared_schema = StructType.fromDDL(schema)
    result_schema = (
        StructType().add("problem", "string").add("document", declared_schema)
    )
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def parse_payloads(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [
                parse_with_schema(payload or b"", declared_schema)
                for payload in payloads.to_pylist()
            ],
            arrow_type,
        )

    return rows.withColumn("_verdict", parse_payloads(col(text).cast("binary"))).select(
        *rows.columns, "_verdict.*"
    )


def _may_exceed_limits(text: Column) -> Column:
    bracket_count = octet_length(text) - octet_length(
        replace(replace(text, lit("{")), lit("["))
    )
    has_long_number = text.rlike(f"[0-9]{{{PARSER_NUMBER_DIGITS // 4}}}")
    exceeds_threshold = (
        (octet_length(text) >= PARSER_NAME_LENGTH)
        | (bracket_count >= PARSER_DEPTH)
        | has_long_number
    )
    return (
        text.rlike(OBJECT_START_PATTERN)
        & btrim(text, lit(" \t\r\n")).endswith("}")
        & exceeds_threshold
    )


def _is_single_json_object(text: Column) -> Column:
    """Check for exactly one JSON object. The parser ignores trailing content, so parse an array ending in a sentinel."""
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"seal":"'), sentinel, lit('"}]'))
    elements = from_json(wrapped, "array<struct<seal: string>>", STRICT_JSON_OPTIONS)
    return is_true(
        text.rlike(OBJECT_START_PATTERN) & (get(elements, 1)["seal"] == sentinel)
    )


def _strings_as_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _strings_as_variants(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_as_variants(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type


def _has_non_string(value: Column, declared_type: DataType) -> Column:
    if isinstance(declared_type, StructType):
        return reduce(
            or_,
            (
                _has_non_string(value[field.name], field.dataType)
                for field in declared_type
            ),
        )
    if isinstance(declared_type, ArrayType):
        return exists(
            value, lambda element: _has_non_string(element, declared_type.elementType)
        )
    return (
        ~schema_of_variant(value).isin("STRING", "VOID")
        if isinstance(declared_type, StringType)
        else lit(False)
    )


def discover_fields(rows: DataFrame, text: str) -> DataFrame:
    """Count values and documents per field path and JSON type, skipping payloads that are not JSON objects.

    No built-in function traverses a document to arbitrary depth, so tasks compute partial counts per
    Arrow batch in Python and Spark sums them.
    """

    def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value_counts, payload_counts = Counter(), Counter()
            for payload in batch.column(0).to_pylist():
                field_counts = Counter(
                    iter_field_types(parse_json_object(payload) or {})
                )
                value_counts.update(field_counts)
                payload_counts.update(field_counts.keys())
            count_rows = [
                (
                    key[0].encode(errors="replace"),
                    key[1],
                    value_counts[key],
                    payload_counts[key],
                )
                for key in value_counts
            ]
            if count_rows:
                yield pa.record_batch(
                    list(map(list, zip(*count_rows))),
                    ["path", "json_type", "values", "payloads"],
                )

    payloads = rows.select(col(text).cast("binary")).dropna()
    partial_counts = payloads.mapInArrow(
        count_fields, "path binary, json_type string, values long, payloads long"
    )
    return partial_counts.groupBy(
        col("path").cast("string").alias("field_path"), "json_type"
    ).agg(
        F.sum("values").alias("value_count"), F.sum("payloads").alias("payload_count")
    )
