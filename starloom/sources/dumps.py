"""Parallel reader for dump files of concatenated JSON values, with a task count that scales with file size.

The parser state at an arbitrary byte (inside a string or not, nesting depth) cannot be determined
locally, so the files are read in two passes. First, each task summarises its pieces for both
possible string states. A cumulative sum over these summaries, one row per piece, gives each piece
its actual starting state. Each piece is then split independently, and only values that cross a
piece boundary are shuffled for reassembly.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    floor,
    least,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.operators.rows import select_as, union_all
from starloom.sources import dump_pieces, files
from starloom.sources.dump_pieces import (
    PIECE_KEY_FIELDS,
    PIECE_SCHEMA,
    RECORD_END,
    SUMMARY_SCHEMA,
    ValueSyntax,
)
from starloom.sources.scratch import materialize, materialize_with_metrics

ANY_VALUE_SYNTAX = ValueSyntax(b"{[", b"}]", b" \t\r\n")
OBJECT_LIST_SYNTAX = ValueSyntax(b"{", b"}", b" \t\r\n[],")
PIECE_BYTES = 8 << 20
MAX_PAYLOAD_BYTES = 256 << 20
BYTE_ORDER_MARK_BYTES = 3


def split_dump_files(
    spark: SparkSession,
    path: str,
    syntax: ValueSyntax = ANY_VALUE_SYNTAX,
    piece_bytes: int = PIECE_BYTES,
    max_payload_bytes: int = MAX_PAYLOAD_BYTES,
) -> DataFrame:
    """Split uncompressed UTF-8 files under ``path`` into JSON values, as (``file``, ``offset``, ``payload``) rows.

    Values may span or share lines, and a byte-order mark is skipped. With ``OBJECT_LIST_SYNTAX``,
    top-level arrays are split into their elements, so a file may be a single array of any size.

    No input is dropped silently. If the remainder of a file is truncated or does not start a value,
    it is returned as an extra, unparsable row; like any value, it is split across several rows if it
    exceeds ``max_payload_bytes``. A null payload flags a file with an unclosed top-level array,
    or a file or directory that Spark ignores because its name starts with ``_`` or ``.``.
    """
    lines = spark.read.text(path, lineSep=RECORD_END.decode(), recursiveFileLookup=True)
    records = select_as(
        lines,
        file="_metadata.file_path",
        file_size="_metadata.file_size",
        split="_metadata.file_block_start",
        value=col("value").cast("binary"),
    )
    summarise = partial(dump_pieces.summarise, piece_bytes=piece_bytes, syntax=syntax)
    states = _compute_piece_states(
        records.mapInArrow(summarise, from_arrow_schema(SUMMARY_SCHEMA))
    )
    states, metrics = materialize_with_metrics(
        states, packed=F.min(when(col("packed"), col("file")))
    )
    if metrics["packed"]:
        raise ValueError(
            f"{metrics['packed']} is compressed; unpack dump files before reading them"
        )

    pieces = records.mapInArrow(
        partial(dump_pieces.assemble, piece_bytes=piece_bytes),
        from_arrow_schema(PIECE_SCHEMA),
    )
    split_pieces = partial(dump_pieces.cut, syntax=syntax)
    schema = "file string, offset bigint, span bigint, bytes binary"
    parts = materialize(
        pieces.join(states, list(PIECE_KEY_FIELDS)).mapInArrow(split_pieces, schema)
    )
    parts = select_as(
        parts, "file", "offset", "span", payload=col("bytes").cast("string")
    )

    flagged_files = spark.createDataFrame(
        pa.table({"file": pa.array(files.list_hidden_paths(spark, path), pa.string())})
    )
    if syntax == OBJECT_LIST_SYNTAX:
        unclosed = (
            states.groupBy("file")
            .agg(F.sum("open_lists").alias("open_lists"))
            .filter("open_lists != 0")
        )
        flagged_files = flagged_files.union(unclosed.select("file"))
    complete_values = parts.filter("span IS NULL").drop("span")
    fragments = parts.filter("span IS NOT NULL")
    flagged_files = select_as(flagged_files, "file", offset=lit(0), payload=lit(None))
    return union_all(
        [complete_values, _concat_parts(fragments, max_payload_bytes), flagged_files]
    )


def _compute_piece_states(summaries: DataFrame) -> DataFrame:
    """Compute each piece's ``offset``, actual ``length`` and starting parser state.

    The state consists of ``in_string``, the nesting ``depth``, whether the file is already ``broken``, and
    the ``span`` id of the open value, which is the number of preceding pieces in which a value could start.
    """
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("split", "piece").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(value: Column) -> Column:
        return coalesce(F.sum(value.cast("bigint")).over(preceding_window), lit(0))

    # The reader strips a byte-order mark, and the last record's length includes a terminator that the file may lack.
    unread_bytes = col("file_size") - F.sum("length").over(file_window)
    bom_bytes = when(col("unread") > 0, BYTE_ORDER_MARK_BYTES).otherwise(0)
    min_depth = col("depth") + col("own.lowest")
    states = (
        summaries.withColumns(
            {"in_string": sum_preceding(col("quotes")) % 2 == 1, "unread": unread_bytes}
        )
        .withColumn(
            "own", when(col("in_string"), col("inside")).otherwise(col("outside"))
        )
        .withColumns(
            {
                "depth": sum_preceding(col("own.change")),
                "offset": bom_bytes + sum_preceding(col("length")),
            }
        )
        .withColumn(
            "broken",
            sum_preceding((min_depth < 0) | ((min_depth == 0) & col("own.stray"))) > 0,
        )
    )
    return select_as(
        states,
        *PIECE_KEY_FIELDS,
        *("offset", "in_string", "depth", "broken", "own.open_lists"),
        length=least("length", col("file_size") - col("offset")),
        span=sum_preceding(~col("broken") & (min_depth <= 0)),
        packed=~(col("unread") - bom_bytes).isin(0, -1),
    )


def _concat_parts(parts: DataFrame, max_bytes: int) -> DataFrame:
    span_starts = parts.groupBy("file", "span").agg(F.min("offset").alias("start"))
    chunk_index = floor((col("offset") - col("start")) / max_bytes).alias("portion")
    payload = array_join(
        sort_array(collect_list(struct("offset", "payload")))["payload"], ""
    )
    grouped = parts.join(span_starts, ["file", "span"]).groupBy(
        "file", "span", chunk_index
    )
    return grouped.agg(F.min("offset").alias("offset"), payload.alias("payload")).drop(
        "span", "portion"
    )
