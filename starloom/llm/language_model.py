"""Train a self-attention language model on a corpus and score every document with it.

Training runs for one epoch using iterative parameter mixing (McDonald et al., 2010): each model
replica trains on its own partition, and Spark averages the weight updates. The epoch is split into
rounds of increasing size, because replicas diverge fastest early in training. A task reads only a
materialized table and the round's weights, so a failed task is simply retried. Large rounds use
more replicas instead of longer tasks, which bounds the work lost to a failure.

Hashes of a row's id and text determine its round, its replica and its order within the partition,
so the model is independent of both the input layout and the cluster size.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftrightunsigned, xxhash64

from starloom.llm.attention import Architecture, AttentionModel, Trainer
from starloom.llm.batches import (
    Batches,
    to_binary_array,
    to_byte_buffer,
    limit_batch_size,
    split_batches,
)
from starloom.llm.corpus import KEY_FIELD, row_key, text_or_empty
from starloom.llm.subwords import Vocabulary
from starloom.sources.scratch import materialize

# Approximate tokens per replica in the first round, and the growth factor for each subsequent round.
FIRST_ROUND_IDS, GROWTH = 1 << 20, 8
# Approximate token limit per replica. Larger rounds are partitioned across more replicas.
MAX_IDS_PER_TASK = 1 << 26
SCORING_BATCH_BYTES = 2 << 20
# Sentinel sparse vector index at which each replica reports how many tokens it trained on.
TOTAL_COUNT_INDEX = -1

Rounds = Iterator[tuple[int, int, int]]


def score_with_attention(
    docs_df: DataFrame,
    held_out: Column,
    vocabulary: Vocabulary,
    architecture: Architecture = Architecture(),
    learning_rate: float = 0.08,
    replicas: int = 12,
) -> DataFrame:
    """Return ``key`` (which contains ``doc_id``), ``held_out``, ``n_subwords`` and ``score`` for every row.

    The model is trained on all rows that are not ``held_out``. The score is the base-10 log
    probability of the ASCII-lowercased text's subword tokens followed by an end-of-text token.
    Null or empty text is scored as that token alone. Identical texts get the same score, and
    training rows are not deduplicated. With no training rows, all tokens are equally likely.
    Training starts with ``replicas`` parallel replicas if there is enough text to fill each one's first round.
    """
    end_id = vocabulary.encoder().size
    id_type = np.min_scalar_type(end_id)
    limit_batch_size(docs_df.sparkSession)
    texts_df = docs_df.select(
        row_key(), coalesce(held_out, lit(False)).alias("held_out"), text_or_empty()
    )
    encode_fn = partial(_encode, vocabulary=vocabulary, end_id=end_id, id_type=id_type)
    encoded_df = materialize(
        texts_df.mapInArrow(encode_fn, f"{KEY_FIELD}, held_out boolean, ids binary")
    )

    train_df = encoded_df.filter(~col("held_out"))
    token_counts = np.zeros(end_id + 1)
    ids, totals = _sum_sparse_vectors(train_df, partial(_count_tokens, id_type=id_type))
    token_counts[ids] = totals
    model = AttentionModel(token_counts, architecture)
    _train(
        model,
        train_df,
        plan_training_rounds(int(token_counts.sum()), replicas),
        id_type,
        learning_rate,
    )

    schema = f"{KEY_FIELD}, held_out boolean, n_subwords bigint, score double"
    return encoded_df.mapInArrow(
        partial(_score_batches, model=model, id_type=id_type), schema
    )


def _train(
    model: AttentionModel,
    train_df: DataFrame,
    rounds: Rounds,
    id_type: np.dtype,
    learning_rate: float,
) -> None:
    hash_fraction = shiftrightunsigned(xxhash64("key"), 11) / (1 << 53)
    tokens_seen_per_replica = 0
    rounds = list(rounds)
    total_tokens = sum(end - start for start, end, _ in rounds)
    for start, end, replicas in rounds:
        steps_before = tokens_seen_per_replica // (
            model.shape.batch * model.shape.window
        )
        train_fn = partial(
            _train_replica,
            model=model,
            id_type=id_type,
            learning_rate=learning_rate,
            steps_before=steps_before,
        )
        round_df = train_df.filter(
            (hash_fraction >= start / total_tokens)
            & (hash_fraction < end / total_tokens)
        )
        partitioned_df = round_df.repartitionById(
            replicas, pmod(F.hash("key"), lit(replicas))
        )
        indices, sums = _sum_sparse_vectors(
            partitioned_df.sortWithinPartitions(xxhash64("key"), "key"), train_fn
        )
        is_weight = indices != TOTAL_COUNT_INDEX
        model.weights[indices[is_weight]] += sums[is_weight] / sums[~is_weight].sum()
        tokens_seen_per_replica += (end - start) // replicas


def plan_training_rounds(total: int, initial_replicas: int) -> Rounds:
    """Yield ``(start, end, replicas)`` for consecutive training rounds that cover all ``total`` tokens."""
    replicas = max(1, min(initial_replicas, total // FIRST_ROUND_IDS))
    start = 0
    tokens_per_replica = FIRST_ROUND_IDS
    while start < total:
        end = min(start + tokens_per_replica * replicas, total)
        yield start, end, max(replicas, math.ceil((end - start) / MAX_IDS_PER_TASK))
        start = end
        tokens_per_replica = tokens_per_replica * GROWTH


def _sum_sparse_vectors(
    encoded_df: DataFrame, map_fn: partial
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the sparse vectors from ``map_fn``. The collected result is bounded by the vocabulary or model size."""
    partials_df = encoded_df.select("ids").mapInArrow(
        map_fn, "place bigint, value double"
    )
    sums = partials_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return sums["place"].to_numpy(), sums["value"].to_numpy()


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch(
        {"place": indices, "value": vector[indices].astype(np.float64)}
    )


def _unpack_ids(
    batch: pa.RecordBatch, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(batch["ids"])
    return data.view(id_type), offsets // id_type.itemsize


def _encode(
    batches: Batches, vocabulary: Vocabulary, end_id: int, id_type: np.dtype
) -> Batches:
    encoder = vocabulary.encoder()
    for batch in split_batches(batches):
        ids, offsets = encoder.encode(pc.ascii_lower(batch["text"]), end_id)
        yield batch.drop_columns("text").append_column(
            "ids", to_binary_array(ids.astype(id_type), offsets)
        )


def _count_tokens(batches: Batches, id_type: np.dtype) -> Batches:
    for batch in split_batches(batches, "ids"):
        yield _to_sparse_batch(np.bincount(_unpack_ids(batch, id_type)[0]))


def _train_replica(
    batches: Batches,
    model: AttentionModel,
    id_type: np.dtype,
    learning_rate: float,
    steps_before: int,
) -> Batches:
    """Train one replica and yield its weight delta scaled by its token count, followed by that count."""
    trainer = Trainer(copy.copy(model), learning_rate, steps_before)
    num_tokens = 0
    for batch in split_batches(batches, "ids", SCORING_BATCH_BYTES):
        ids, _ = _unpack_ids(batch, id_type)
        trainer.learn(ids)
        num_tokens += len(ids)
    yield _to_sparse_batch((trainer.model.weights - model.weights) * float(num_tokens))
    yield pa.record_batch({"place": [TOTAL_COUNT_INDEX], "value": [float(num_tokens)]})


def _score_batches(
    batches: Batches, model: AttentionModel, id_type: np.dtype
) -> Batches:
    for batch in split_batches(batches, "ids", SCORING_BATCH_BYTES):
        ids, offsets = _unpack_ids(batch, id_type)
        scores = model.log_probabilities(ids, offsets) / math.log(10)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "held_out": batch["held_out"],
                "n_subwords": np.diff(offsets),
                "score": scores,
            }
        )
