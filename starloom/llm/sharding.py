"""Split documents into contiguous shards of nearly equal byte size using global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from starloom.llm.corpus import doc_id, text_or_empty
from starloom.llm.joins import lookup
from starloom.llm.prefix_sums import with_prefix_sums
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)


def assign_shards(
    docs: DataFrame, num_shards: int, payload: Column | None = None, slack: float = 0.05
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``payload``, and zero-based ``shard`` and ``slot`` within that shard.

    A document's size is its UTF-8 byte length plus one for a separator, so a null or empty text has
    size 1. Documents are sorted by text hash, then ID, which mixes the sources and makes duplicates
    adjacent. Shard boundaries are evenly spaced byte offsets, and each document is assigned by its
    midpoint. Every shard is within a tolerance of its target size: ``slack`` times that size, or the
    size of the largest document if greater. Each boundary may therefore shift by half the tolerance,
    and a duplicate group of any size is split only if a boundary is farther than that from both its ends.

    ``payload`` is passed through and defaults to the whole input row. Duplicate rows and rows without
    an ID get their own slots. With very few or very long documents, some shards may be empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    doc_sizes = docs.select(
        doc_id(),
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        xxhash64(text_or_empty()).alias("content"),
        (struct("*") if payload is None else payload).alias("payload"),
    )
    doc_sizes, metrics = materialize_with_metrics(
        doc_sizes, total=F.sum("size"), largest=F.max("size")
    )
    total_bytes = metrics["total"] or 1
    doc_offsets = materialize(
        with_prefix_sums(doc_sizes, ["content", "doc_id"], "size")
    )
    release_materialized(doc_sizes)

    duplicate_groups = (
        doc_offsets.groupBy("content")
        .agg(
            F.min("sum_before").alias("start"),
            F.sum("size").alias("bytes"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .drop("copies")
    )
    # Clamp duplicates near either end of their group to the same offset so that no shard boundary separates them.
    margin = (
        least(
            lit(float(max(metrics["largest"] or 0, slack * total_bytes / num_shards))),
            "bytes",
        )
        / 2
    )
    min_offset = col("start") + margin
    max_offset = col("start") + col("bytes") - margin
    midpoint = least(
        greatest(col("sum_before") + col("size") / 2, min_offset), max_offset
    )
    shard = least(floor(midpoint * num_shards / total_bytes), lit(num_shards - 1)).cast(
        "int"
    )
    sharded = lookup(doc_offsets, duplicate_groups, "content", "left").withColumn(
        "shard", shard
    )

    shard_starts = sharded.groupBy("shard").agg(F.min("rows_before").alias("first"))
    slot = (col("rows_before") - col("first")).alias("slot")
    return sharded.join(broadcast(shard_starts), "shard").select(
        "doc_id", "size", "shard", slot, "payload"
    )


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write (``slot``, ``document``) rows to new ``<path>/shard=N`` Parquet partitions, sorted by slot.

    A large shard is written by several tasks, each producing a file of consecutive slots.
    """
    assigned = assign_shards(docs, num_shards).select(
        "shard", "slot", col("payload").alias("document")
    )
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
