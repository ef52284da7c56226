"""Test the attention model's gradients, probabilities and training on Spark, and the unigram baseline."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from starloom.llm import attention, language_model
from starloom.llm.attention import Architecture, AttentionModel, Trainer
from starloom.llm.batches import lengths_to_offsets
from starloom.llm.queries import MULTILINGUAL_VOCABULARY, language_model_report
from starloom.llm.subwords import Vocabulary
from starloom.llm.unigram import score_with_unigrams
from tests.llm.corpora import (
    as_multiset,
    ascii_lower,
    edge_case_rows,
    generate_text,
    table,
    split_words,
)

TOKEN_COUNTS = np.array([50.0, 0, 20, 9, 9, 0, 4, 3, 2, 1, 1, 7])


def random_model():
    model = AttentionModel(
        TOKEN_COUNTS, Architecture(width=5, window=6, overlap=2, batch=3)
    )
    model.weights = np.random.default_rng(1).normal(0, 0.7, len(model.weights))
    return model


def scores(model, *sequences):
    return model.log_probabilities(
        np.concatenate(sequences), lengths_to_offsets([*map(len, sequences)])
    )


def test_gradient_matches_finite_differences():
    model = random_model()
    inputs, targets = np.random.default_rng(2).integers(0, 11, (2, 4, 6))
    loss, gradient = model.gradient(inputs, targets)
    for i in range(len(gradient)):
        model.weights[i] += 1e-7
        assert (model.gradient(inputs, targets)[0] - loss) / 1e-7 == pytest.approx(
            gradient[i], abs=1e-5
        )
        model.weights[i] -= 1e-7


@pytest.mark.parametrize("length", [1, 3, 4, 5, 8, 21])
def test_continuation_probabilities_sum_to_prefix_probability(length):
    """This holds only if attention is causal and every token is scored exactly once."""
    model = random_model()
    prefix = np.random.default_rng(length).integers(0, len(TOKEN_COUNTS), length)
    continuation_scores = scores(
        model, *[[*prefix, next_id] for next_id in range(len(TOKEN_COUNTS))]
    )
    assert np.logaddexp.reduce(continuation_scores) == pytest.approx(
        scores(model, prefix)[0]
    )


def reference_log_probability(model, ids):
    """Compute a sequence's log probability with one forward pass per token, without batched windows or masks."""
    layers = model.layers(model.weights)
    architecture = model.shape
    symbols = model.symbol_of[ids]
    inputs = layers.embedding[[model.symbol_of[-1], *symbols[:-1]]]
    log_prob = 0.0

    def softmax(logits):
        return np.exp(logits - np.logaddexp.reduce(logits))

    for pos, symbol in enumerate(symbols):
        context = np.arange(
            max(
                pos
                - pos % (architecture.window - architecture.overlap)
                - architecture.overlap,
                0,
            ),
            pos + 1,
        )
        attention_output = (
            softmax(
                inputs[context] @ (inputs[pos] @ layers.query)
                + layers.distance_bias[pos - context]
            )
            @ inputs[context]
        )
        hidden = np.append(
            np.tanh(inputs[pos] @ layers.own + attention_output @ layers.attended)[:-1],
            1,
        )
        target_class = model._class_of[symbol]
        class_members = np.flatnonzero(model._class_of == target_class)
        within_class_prob = softmax(layers.members[class_members] @ hidden)[
            symbol - class_members[0]
        ]
        log_prob += math.log(
            softmax(layers.classes @ hidden)[target_class]
            * within_class_prob
            / sum(model.symbol_of == symbol)
        )
    return log_prob


def test_batched_scores_match_per_token_forward_pass():
    model = random_model()
    rng = np.random.default_rng(6)
    sequences = [
        rng.integers(0, len(TOKEN_COUNTS), length)
        for length in (1, 2, 4, 5, 6, 7, 13, 60)
    ]
    assert scores(model, *sequences) == pytest.approx(
        [reference_log_probability(model, ids) for ids in sequences]
    )


@pytest.mark.parametrize("spread", [3, 20])
def test_extreme_weights_saturate_instead_of_overflowing(spread):
    model = random_model()
    model.weights = (model.weights * spread).astype(np.float32)
    inputs, targets = np.random.default_rng(4).integers(0, 11, (2, 40, 6))
    assert np.isfinite(model.gradient(inputs, targets)[1]).all()
    assert np.isfinite(scores(model, *inputs)).all()


@pytest.mark.parametrize(
    ("power", "units_per_nat"), [(np.exp, 1.0), (np.exp2, 1 / math.log(2))]
)
def test_results_are_independent_of_exponential_base(monkeypatch, power, units_per_nat):
    model, (inputs, targets) = random_model(), np.random.default_rng(5).integers(
        0, 11, (2, 4, 6)
    )
    expected_scores = scores(model, *inputs)
    expected_gradient = model.gradient(inputs, targets)[1]
    monkeypatch.setattr(attention, "POWER", power)
    monkeypatch.setattr(attention, "UNITS_PER_NAT", units_per_nat)
    assert scores(model, *inputs) == pytest.approx(expected_scores)
    assert model.gradient(inputs, targets)[1] == pytest.approx(expected_gradient)


def test_attention_learns_dependencies_beyond_the_previous_token():
    # Each id from 0 to 3 is followed by the filler token 4, then by the same id offset by 5.
    first_ids = np.random.default_rng(3).integers(0, 4, 60_000)
    ids = np.column_stack(
        [first_ids, np.full_like(first_ids, 4), first_ids + 5]
    ).ravel()
    model = AttentionModel(
        np.bincount(ids, minlength=10).astype(float), Architecture(batch=10)
    )
    Trainer(model, 0.05, 0).learn(ids[3000:])
    assert scores(model, ids[:3000])[0] / 1000 > -1.25 * math.log(4)


@pytest.mark.parametrize("cores", [1, 6, 4000])
@pytest.mark.parametrize("total", [0, 1, 3 * 10**8, 2 * 10**10, 6 * 10**13])
def test_training_rounds_cover_all_subwords_with_bounded_task_size(total, cores):
    rounds = list(language_model.plan_training_rounds(total, cores))
    assert [*(start for start, _, _ in rounds), total] == [
        0,
        *(end for _, end, _ in rounds),
    ]
    assert all(
        0 < end - start <= replicas * language_model.MAX_IDS_PER_TASK
        for start, end, replicas in rounds
    )


def test_training_excludes_held_out_rows(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FIRST_ROUND_IDS", 4000)
    train_text = "the cat sat on the mat " * 8
    held_out_text = "mat the on sat cat the " * 8
    rows = [
        *enumerate([train_text] * 600),
        *enumerate([train_text.upper()] + [held_out_text] * 900, 1000),
        *edge_case_rows(3000),
    ]
    scored = language_model.score_with_attention(
        table(spark, rows),
        col("doc_id") >= 1000,
        Vocabulary(MULTILINGUAL_VOCABULARY),
        Architecture(batch=8),
    ).collect()
    by_id = {row.key.doc_id: row for row in scored}
    assert as_multiset([row.key.doc_id] for row in scored) == as_multiset(
        row[:1] for row in rows
    )
    assert all(-math.inf < row.score < 0 for row in scored)
    assert by_id[1000].score == pytest.approx(by_id[0].score, rel=1e-4)
    assert by_id[1000].score > by_id[1001].score / 5
    assert (by_id[9001].n_subwords, by_id[9001].score) == (
        1,
        pytest.approx(by_id[9002].score),
    )


def test_scores_are_independent_of_input_partitioning_and_order(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FIRST_ROUND_IDS", 3000)
    rng = Random(14)
    vocabulary = Vocabulary(MULTILINGUAL_VOCABULARY)
    rows = list(enumerate(generate_text(rng, 40) for _ in range(100)))

    def compute_scores(docs):
        is_held_out = col("doc_id") < 10
        architecture = Architecture(batch=8)
        scored = language_model.score_with_attention(
            docs, is_held_out, vocabulary, architecture, replicas=2
        )
        return dict(scored.select("key.doc_id", "score").collect())

    single_partition = table(spark, rows).coalesce(1)
    repartitioned = table(spark, rows[::-1]).repartition(3)
    assert compute_scores(repartitioned) == pytest.approx(
        compute_scores(single_partition), rel=1e-5
    )


def test_report_preserves_duplicate_and_null_id_documents(spark, tmp_path):
    rows = edge_case_rows(300)
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = language_model_report(spark, str(tmp_path)).select("doc_id", "n_tokens")
    assert as_multiset(report) == as_multiset(
        (row[0], len(split_words(row[1])) + 1) for row in rows
    )


@pytest.mark.parametrize("frequent_words", [0, 30, 10**6])
def test_unigram_scores_match_reference(spark, frequent_words):
    rng = Random(12)
    rows = [
        *enumerate(generate_text(rng, rng.randint(0, 80)).title() for _ in range(100)),
        *edge_case_rows(),
    ]
    tokenized_docs = [[*split_words(ascii_lower(row[1])), None] for row in rows]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokenized_docs)
        if row[0] not in range(30)
        for token in tokens
    )
    total, expected = counts.total(), []
    for row, tokens in zip(rows, tokenized_docs):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                row[0],
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                round(score, 4),
            )
        )
    scored = score_with_unigrams(
        table(spark, rows), col("doc_id").between(0, 29), frequent_words
    ).collect()
    assert as_multiset(
        (row.key.doc_id, *row[1:4], round(row.base_score, 4)) for row in scored
    ) == as_multiset(expected)
