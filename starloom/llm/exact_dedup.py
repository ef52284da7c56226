"""Two-pass exact deduplication using a Bloom filter.

The first pass adds each text's hash to a blocked counting Bloom filter and keeps only the counters
that reach two. The second pass probes the filter map-side: a row with any counter below two is
guaranteed to be unique and skips the shuffle. Only the remaining candidates are shuffled and compared.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    least,
    lit,
    min_by,
    pmod,
    regexp_replace,
    sha2,
    shiftleft,
    shiftright,
    struct,
    try_sum,
    when,
    xxhash64,
)

from starloom.llm.corpus import doc_id, id_sort_key, text_or_empty
from starloom.llm.joins import lookup, split_by_bitmap_filter, bit_mask
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

# A block has four lanes, each packing fifteen 4-bit counters into a 64-bit sum. A hash selects one counter per lane.
NUM_LANES = 4
COUNTERS_PER_LANE = 15
COUNTER_BITS = 4
COUNTER_LOW_BIT_MASK = sum(
    1 << COUNTER_BITS * counter for counter in range(COUNTERS_PER_LANE)
)
ROWS_PER_BLOCK = 2
# Maximum broadcast filter size in 64-bit words. Duplicates beyond its capacity raise the false positive rate.
FILTER_WORDS = 1 << 22

# Matches any run of whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest() -> Column:
    """Return the hex SHA-256 digest of the whitespace-normalized text."""
    return sha2(
        regexp_replace(text_or_empty(), IRREGULAR_WHITESPACE_PATTERN, " "), 256
    ).alias("text_sha256")


def exact_duplicate_groups(
    docs_df: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Each duplicate group keeps its lowest id, nulls last. Null and empty texts are treated as equal.
    Fully duplicated rows all count toward ``group_size`` and, since they share an id, get the same ``kept`` flag.
    """
    hashed_df, metrics = materialize_with_metrics(
        docs_df.select(doc_id(), text_digest())
    )
    candidates_df, unique_df = _split_duplicate_candidates(
        hashed_df, metrics["rows"], filter_words
    )
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons_df = unique_df.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("bigint")}
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    result_df = lookup(candidates_df, groups_df, "text_sha256").unionByName(
        singletons_df
    )
    return result_df.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_duplicates(
    docs_df: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Deduplicate ``docs_df`` by text, keeping the row with the lowest id, nulls last.

    Null and empty texts are treated as equal, and fully duplicated rows are kept once. Ties between
    distinct rows with the same id and text are broken by a hash of the whole row. The filter runs on
    a materialized table of ids and hashes, so only candidate duplicates are hashed a second time.
    """
    hashed_df, metrics = materialize_with_metrics(
        docs_df.select(doc_id(), text_digest())
    )
    candidate_ids_df = materialize(
        _split_duplicate_candidates(hashed_df, metrics["rows"], filter_words)[0].select(
            "doc_id"
        )
    )
    release_materialized(hashed_df)
    candidates_df, unique_df = split_by_bitmap_filter(
        docs_df.select(doc_id(), text_or_empty(), struct("*").alias("row")),
        candidate_ids_df,
        "doc_id",
    )
    sort_key = id_sort_key(col("doc_id"), xxhash64(col("row").cast("string")))
    deduplicated_df = candidates_df.groupBy(text_digest()).agg(
        min_by("row", sort_key).alias("row")
    )
    return (
        unique_df.select("row")
        .unionByName(deduplicated_df.select("row"))
        .select("row.*")
    )


def _split_duplicate_candidates(
    hashed_df: DataFrame, row_count: int, filter_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate duplicates and rows whose hash is guaranteed to be unique."""
    block_id = pmod(xxhash64("text_sha256"), lit(row_count // ROWS_PER_BLOCK + 1))
    increments = [
        bit_mask(
            COUNTER_BITS
            * pmod(xxhash64("text_sha256", lit(lane)), lit(COUNTERS_PER_LANE))
        )
        for lane in range(NUM_LANES)
    ]
    filter_df = (
        _build_duplicate_filter(hashed_df.select("text_sha256"), block_id, increments)
        .groupBy((col("block") % filter_words).alias("word"))
        .agg(bit_or("bits").alias("bits"))
    )
    probed_df = hashed_df.withColumn("word", block_id % filter_words).join(
        broadcast(materialize(filter_df)), "word", "left"
    )
    is_candidate = (
        bit_count(coalesce("bits", lit(0)).bitwiseAND(_interleave_lanes(increments)))
        == NUM_LANES
    )
    return probed_df.filter(is_candidate).select(hashed_df.columns), probed_df.filter(
        ~is_candidate
    ).select(hashed_df.columns)


def _build_duplicate_filter(
    hashes_df: DataFrame, block_id: Column, increments: list[Column]
) -> DataFrame:
    """Return the blocks that may contain a duplicate hash, with a bit set in ``bits`` for each counter above one.

    If a block has enough rows that a counter may have overflowed, the bits of all its used counters are set.
    """
    lanes = []
    for increment in increments:
        counters = try_sum(increment)
        above_one = reduce(
            Column.bitwiseOR,
            [shiftright(counters, bit) for bit in range(1, COUNTER_BITS)],
        )
        cannot_overflow = count("*") < 1 << COUNTER_BITS
        lanes.append(
            when(cannot_overflow, above_one.bitwiseAND(COUNTER_LOW_BIT_MASK)).otherwise(
                bit_or(increment)
            )
        )
    bits = when(least(*lanes) != 0, _interleave_lanes(lanes))
    return hashes_df.groupBy(block_id.alias("block")).agg(bits.alias("bits")).dropna()


def _interleave_lanes(lanes: list[Column]) -> Column:
    """Interleave lanes into one 64-bit word. Each lane must use only the lowest bit of each counter."""
    return reduce(
        Column.bitwiseOR, [shiftleft(bits, lane) for lane, bits in enumerate(lanes)]
    )
