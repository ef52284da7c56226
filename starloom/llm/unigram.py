"""Word unigram model with add-one (Laplace) smoothing, used as a baseline for language models.

Every word in the training text is counted. A bounded number of the most frequent words are shipped
to the tasks for a map-side lookup. The remaining words are joined with the full count table; since
they are rare, that join has no hot keys.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    size,
    when,
)

from starloom.llm.batches import (
    BATCH_BYTES,
    Batches,
    limit_batch_size,
    split_lowercase_words,
    split_batches,
)
from starloom.llm.corpus import KEY_FIELD, row_key, text_or_empty
from starloom.operators.rows import select_as
from starloom.sources.scratch import materialize, materialize_with_metrics

# End-of-text token. It cannot collide with any word.
END_TOKEN = " "


def score_with_unigrams(
    docs: DataFrame, held_out: Column, frequent_words: int = 300_000
) -> DataFrame:
    """Return ``key`` (containing ``doc_id``), ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` per row.

    Tokens are the ASCII-lowercased words plus one end token. The model is trained on the rows that are
    not ``held_out``. Given ``N`` training tokens and a vocabulary of size ``V``, a token seen ``c`` times
    has probability ``(c + 1) / (N + V + 1)``; the score is the sum of the log10 probabilities. A null or
    empty text has only the end token, and duplicate rows are each counted. ``frequent_words`` limits
    the size of the map-side lookup table and does not affect the result.
    """
    limit_batch_size(docs.sparkSession)
    train_df = docs.filter(~coalesce(held_out, lit(False))).select(text_or_empty())
    counts = train_df.mapInArrow(_count_words, "word string, count bigint").groupBy(
        "word"
    )
    counts, metrics = materialize_with_metrics(
        counts.agg(F.sum("count").alias("count")),
        tokens=coalesce(F.sum("count"), lit(0)),
        texts=coalesce(F.sum(when(col("word") == END_TOKEN, col("count"))), lit(0)),
    )
    frequent = counts.filter(
        col("count") >= _frequent_word_threshold(counts, frequent_words)
    ).toArrow()

    schema = f"{KEY_FIELD}, n_words bigint, log_counts double, rare array<string>"
    doc_stats = docs.select(row_key(), text_or_empty()).mapInArrow(
        partial(_look_up_frequent_words, frequent=frequent), schema
    )
    doc_stats = materialize(
        doc_stats.withColumns(
            {"row": monotonically_increasing_id(), "n_rare": size("rare")}
        )
    )
    rare_stats = (
        doc_stats.select("row", explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        )
    )
    n_tokens = col("n_words") + 1
    log_counts = (
        col("log_counts") + col("rare_log_counts") + math.log10(metrics["texts"] + 1)
    )
    return select_as(
        doc_stats.join(rare_stats, "row", "left").fillna(
            0, ["rare_known", "rare_log_counts"]
        ),
        "key",
        n_tokens=n_tokens,
        n_known=col("n_words")
        - col("n_rare")
        + col("rare_known")
        + int(metrics["texts"] > 0),
        train_tokens=lit(metrics["tokens"]).cast("bigint"),
        base_score=log_counts
        - n_tokens * math.log10(metrics["tokens"] + metrics["rows"] + 1),
    )


def _frequent_word_threshold(counts: DataFrame, max_words: int) -> int:
    """Return the smallest power-of-two minimum count that selects at most ``max_words`` words."""
    total_words = 0
    for bit_length, n_words in sorted(
        counts.groupBy(length(F.bin("count"))).count().collect(), reverse=True
    ):
        total_words += n_words
        if total_words > max_words:
            return 1 << bit_length
    return 1


def _count_words(batches: Batches) -> Batches:
    for batch in split_batches(batches, size=BATCH_BYTES):
        word_counts = pc.value_counts(split_lowercase_words(batch["text"])[0])
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])
        yield pa.record_batch({"word": [END_TOKEN], "count": [batch.num_rows]})


def _look_up_frequent_words(batches: Batches, frequent: pa.Table) -> Batches:
    """For each text, sum ``log10(count + 1)`` over its frequent words and list the remaining words as ``rare``."""
    log_counts = np.append(np.log10(frequent["count"].to_numpy() + 1.0), 0.0)
    for batch in split_batches(batches, size=BATCH_BYTES):
        words, offsets = split_lowercase_words(batch["text"])
        vocab_indices = (
            pc.index_in(words, value_set=frequent["word"]).fill_null(-1).to_numpy()
        )
        rare_indices = np.flatnonzero(vocab_indices < 0)
        lengths = np.diff(offsets)
        sums = np.add.reduceat(log_counts[np.append(vocab_indices, -1)], offsets[:-1])
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_words": lengths,
                "log_counts": np.where(lengths > 0, sums, 0.0),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_indices, offsets).astype(np.int32),
                    words.take(rare_indices),
                ),
            }
        )
