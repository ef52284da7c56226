"""A small causal self-attention language model in NumPy, with manual backpropagation.

Each position embeds its subword and attends to itself and earlier positions, with a learned relative
position bias. One hidden layer combines the embedding with the attention output. The next subword is
predicted with a class-based softmax, first its frequency class and then the member (Goodman, 2001),
which gives exact probabilities at a cost of roughly the square root of the vocabulary size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import compress, pairwise, starmap
from typing import NamedTuple

import numpy as np
from numpy.lib.introspect import opt_func_info

from starloom.llm.batches import lengths_to_offsets, is_group_start, explode_indices

# np.exp2 is twice as fast as np.exp on CPUs where NumPy has a SIMD kernel for it, and half as fast on
# others. Logits are scaled to the base of the faster function; the probabilities are the same either way.
USE_EXP2 = any(
    "baseline" not in kernel["current"]
    for kernel in opt_func_info("^exp2$").get("exp2", {}).values()
)
POWER, UNITS_PER_NAT = (np.exp2, 1 / math.log(2)) if USE_EXP2 else (np.exp, 1.0)
# Clipping limits for output logits and for the two terms of an attention logit, so their exponentials fit in float32.
LARGEST_LOGIT, LARGEST_TERM = (bits * math.log(2) * UNITS_PER_NAT for bits in (86, 55))


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters: ``width`` is the size of every layer and ``window`` the context length in subwords.

    When scoring, each window includes the last ``overlap`` subwords of the previous window as context.
    ``batch`` is the number of windows per batch.
    """

    width: int = 8
    window: int = 32
    overlap: int = 8
    batch: int = 250


class Layers(NamedTuple):
    """Per-layer views into a flat vector of weights or gradients."""

    embedding: np.ndarray
    query: np.ndarray
    distance_bias: np.ndarray
    own: np.ndarray
    attended: np.ndarray
    classes: np.ndarray
    members: np.ndarray


class Activations(NamedTuple):
    """Forward pass outputs. Attention weights are ``odds``, shaped (window, key, query), times each query's ``scale``."""

    embedded: np.ndarray
    queries: np.ndarray
    odds: np.ndarray
    scale: np.ndarray
    context: np.ndarray
    hidden: np.ndarray


class AttentionModel:
    """A language model over token ids below ``len(counts)``. The last id serves as both the BOS and EOS token.

    Ids are remapped to symbols: observed ids by descending frequency, then one unknown symbol whose
    probability is split evenly among unseen ids. The untrained model predicts smoothed unigram frequencies.
    """

    def __init__(self, counts: np.ndarray, config: Architecture, seed: int = 0) -> None:
        if not 0 <= config.overlap < config.window:
            raise ValueError("The overlap must be shorter than the window")
        self.shape = config
        seen_ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        num_unseen = len(counts) - len(seen_ids)
        self.symbol_of = np.full(len(counts), len(seen_ids))
        self.symbol_of[seen_ids] = np.arange(len(seen_ids))
        priors = np.append(counts[seen_ids] + 1.0, [1.0] if num_unseen else [])
        priors /= priors.sum()
        self._log_ids = np.where(
            np.arange(len(priors)) < len(seen_ids), 0.0, math.log(max(num_unseen, 1))
        )

        # Binning by equal sums of square-root frequency balances the average cost of the two softmax levels.
        is_class_start = is_group_start(
            (np.cumsum(np.sqrt(priors)) - np.sqrt(priors)).astype(int)
        )
        self._class_of = (np.cumsum(is_class_start) - 1).astype(np.uint16)
        self._class_starts = np.append(np.flatnonzero(is_class_start), len(priors))
        self._distances = np.arange(config.window) - np.arange(config.window)[:, None]

        square = (config.width, config.width)
        per_symbol = (len(priors), config.width)
        per_class = (len(self._class_starts) - 1, config.width)
        self._shapes = Layers(
            per_symbol, square, (config.window,), square, square, per_class, per_symbol
        )
        self.weights = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        self._initialize(priors, np.random.default_rng(seed))

    def layers(self, vector: np.ndarray) -> Layers:
        """Split a flat weight or gradient vector into per-layer views."""
        offsets = lengths_to_offsets([math.prod(shape) for shape in self._shapes])
        return Layers(
            *(
                vector[start:end].reshape(shape)
                for (start, end), shape in zip(pairwise(offsets), self._shapes)
            )
        )

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text delimited by ``offsets``, scoring every token once."""
        window = self.shape.window
        overlap = self.shape.overlap
        symbols = self.symbol_of[ids]
        stride = window - overlap
        layers = self.layers(self.weights)
        inputs = np.roll(symbols, 1)
        inputs[offsets[:-1]] = self.symbol_of[-1]
        text_idx, window_idx = explode_indices(-(-np.diff(offsets) // stride))
        window_log_probs = np.zeros(len(text_idx))
        for batch_start in range(0, len(text_idx), self.shape.batch):
            batch = slice(batch_start, batch_start + self.shape.batch)
            start = offsets[text_idx[batch], None]
            end = offsets[text_idx[batch] + 1, None]
            positions = (
                start + window_idx[batch, None] * stride + np.arange(-overlap, stride)
            )
            hidden = self._forward(
                layers,
                inputs.take(positions, mode="clip"),
                overlap,
                blind=positions < start,
            ).hidden
            targets = symbols.take(positions[:, overlap:], mode="clip")
            log_probs = (
                self._predict(layers, hidden, targets.ravel())[0].reshape(targets.shape)
                - self._log_ids[targets]
            )
            window_log_probs[batch] = (log_probs * (positions[:, overlap:] < end)).sum(
                axis=1
            )
        return np.bincount(text_idx, window_log_probs, len(offsets) - 1)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the mean cross-entropy loss over windows of target symbols and its gradient w.r.t. the weights."""
        flat_grad = np.zeros_like(self.weights)
        layers = self.layers(self.weights)
        grads = self.layers(flat_grad)
        embedded, queries, exp_logits, scale, context, hidden = self._forward(
            layers, inputs
        )
        log_probs, d_hidden = self._predict(layers, hidden, targets.ravel(), grads)

        def flatten(values: np.ndarray) -> np.ndarray:
            return values.reshape(hidden.shape)

        d_preact = d_hidden * (1 - hidden * hidden)
        grads.own[:], grads.attended[:] = (
            flatten(embedded).T @ d_preact,
            flatten(context).T @ d_preact,
        )
        d_context = (d_preact @ layers.attended.T.copy()).reshape(
            embedded.shape
        ) * scale
        d_attn_logits = _dot_products(embedded, d_context)
        d_attn_logits -= np.einsum("bqd,bqd->bq", d_context, context)[:, None]
        d_attn_logits *= exp_logits
        num_windows, length = inputs.shape
        d_position_bias = _column_sums(d_attn_logits.reshape(num_windows, -1))
        grads.distance_bias[:length] = np.bincount(
            np.abs(self._distances[:length, :length]).ravel(), d_position_bias
        )

        d_queries = flatten(d_attn_logits.mT @ embedded)
        grads.query[:] = flatten(embedded).T @ d_queries
        d_embedded = d_preact @ layers.own.T.copy() + d_queries @ layers.query.T.copy()
        d_embedded += flatten(d_attn_logits @ queries)
        d_embedded += flatten(exp_logits @ d_context)
        for dim, values in enumerate(d_embedded.T):
            grads.embedding[:, dim] = np.bincount(
                inputs.ravel(), values, len(grads.embedding)
            )
        return -float(log_probs.mean()), flat_grad / targets.size

    def _initialize(self, priors: np.ndarray, rng: np.random.Generator) -> None:
        layers = self.layers(self.weights)
        width = self.shape.width
        layers.embedding[:] = rng.normal(0, 0.3, layers.embedding.shape)
        for matrix in (layers.query, layers.attended):
            matrix[:] = rng.normal(0, 0.5 / math.sqrt(width), matrix.shape)
        layers.own[:] = np.eye(width)
        layers.distance_bias[:] = (
            -np.log1p(np.abs(np.arange(self.shape.window) - 1)) * 1.5
        )
        class_priors = np.bincount(self._class_of, priors)
        layers.classes[:, -1] = np.log(class_priors)
        layers.members[:, -1] = np.log(priors / class_priors[self._class_of])

    def _forward(
        self,
        layers: Layers,
        inputs: np.ndarray,
        skip: int = 0,
        blind: np.ndarray | None = None,
    ) -> Activations:
        """Run the forward pass for window positions from ``skip`` onward. ``blind`` masks keys out of attention."""
        embedded = layers.embedding.take(inputs, axis=0)
        width = self.shape.width
        length = inputs.shape[1]
        query_inputs = embedded[:, skip:].reshape(-1, width)
        queries = (query_inputs @ layers.query).reshape(len(inputs), -1, width)
        exp_logits = _exp_logits(
            _dot_products(embedded, queries * UNITS_PER_NAT), LARGEST_TERM
        )
        distances = self._distances[:length, skip:length]
        exp_logits *= np.where(
            distances >= 0,
            _exp_logits(layers.distance_bias * UNITS_PER_NAT, LARGEST_TERM)[distances],
            0,
        )
        if blind is not None:
            exp_logits[blind] = 0
        scale = np.repeat(1 / _column_sums(exp_logits), width).reshape(queries.shape)
        context = (exp_logits.mT @ embedded) * scale
        hidden = np.tanh(
            query_inputs @ layers.own + context.reshape(-1, width) @ layers.attended
        )
        # Fix the last hidden unit at 1 so that its output weights act as biases.
        hidden[:, -1] = 1
        return Activations(embedded, queries, exp_logits, scale, context, hidden)

    def _predict(
        self,
        layers: Layers,
        hidden: np.ndarray,
        targets: np.ndarray,
        grads: Layers | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. Given ``grads``, also fill it and return the gradient w.r.t. ``hidden``."""
        classes = self._class_of[targets]
        order = np.argsort(classes, kind="stable")
        hidden = hidden.take(order, axis=0)
        class_range = np.array([0, len(layers.classes)])
        sizes = np.bincount(classes, minlength=len(layers.classes))
        hidden_t = np.ascontiguousarray(hidden.T) * UNITS_PER_NAT
        levels = (
            _GroupedSoftmax(
                layers.classes,
                hidden_t,
                classes[order],
                np.array([len(hidden)]),
                class_range,
            ),
            _GroupedSoftmax(
                layers.members, hidden_t, targets[order], sizes, self._class_starts
            ),
        )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        log_probs = (levels[0].scores + levels[1].scores)[inverse_order]
        if grads is None:
            return log_probs, None
        d_hidden = levels[0].backward(hidden, grads.classes) + levels[1].backward(
            hidden, grads.members
        )
        return log_probs, d_hidden.take(inverse_order, axis=0)


class _GroupedSoftmax:
    """One softmax per consecutive group of ``sizes`` input columns, over the weight rows delimited by ``offsets``.

    ``scores`` holds the log probabilities of ``targets``. The exponentiated logits of all groups share
    one buffer, so most of the work takes a single vectorized call regardless of the number of groups.
    """

    def __init__(
        self,
        weights: np.ndarray,
        hidden_t: np.ndarray,
        targets: np.ndarray,
        sizes: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        row_offsets = lengths_to_offsets(sizes)
        logit_offsets = lengths_to_offsets(sizes * np.diff(offsets))
        self._weights = weights
        self._odds = np.empty(logit_offsets[-1], weights.dtype)
        self._groups = []
        slices = (
            starmap(slice, pairwise(bounds.tolist()))
            for bounds in (row_offsets, offsets, logit_offsets)
        )
        for row_slice, weight_slice, logit_slice in compress(zip(*slices), sizes):
            logits = self._odds[logit_slice].reshape(
                -1, row_slice.stop - row_slice.start
            )
            np.matmul(weights[weight_slice], hidden_t[:, row_slice], out=logits)
            self._groups.append((row_slice, weight_slice, logits))
        base_indices = np.repeat(
            logit_offsets[:-1] - row_offsets[:-1] - offsets[:-1] * sizes, sizes
        )
        self._chosen = (
            base_indices + targets * np.repeat(sizes, sizes) + np.arange(len(targets))
        )
        # Hidden activations lie in [-1, 1], so the largest L1 norm of a weight row bounds the logits.
        bound = UNITS_PER_NAT * _column_sums(np.abs(weights).T).max()
        target_exp_logits = _exp_logits(self._odds, LARGEST_LOGIT, bound)[self._chosen]
        self._totals = np.concatenate(
            [_column_sums(exp_logits) for *_, exp_logits in self._groups]
        )
        self.scores = np.log(target_exp_logits) - np.log(self._totals)

    def backward(self, hidden: np.ndarray, d_weights: np.ndarray) -> np.ndarray:
        """Backpropagate the negative log likelihood, filling ``d_weights`` and returning the gradient w.r.t. ``hidden``."""
        self._odds[self._chosen] -= self._totals
        d_hidden = np.empty_like(hidden)
        scales = 1 / self._totals
        for row_slice, weight_slice, d_logits in self._groups:
            d_logits *= scales[row_slice]
            np.matmul(d_logits, hidden[row_slice], out=d_weights[weight_slice])
            np.matmul(d_logits.T, self._weights[weight_slice], out=d_hidden[row_slice])
        return d_hidden


class Trainer:
    """Adam optimizer (Kingma and Ba, 2015) with learning rate decay, resuming the schedule at ``steps_before``."""

    def __init__(
        self, model: AttentionModel, learning_rate: float, steps_before: int
    ) -> None:
        self.model = model
        self._learning_rate = learning_rate
        self._steps_before = steps_before
        self._steps = 0
        self._mean = np.zeros_like(model.weights)
        self._square = np.zeros_like(model.weights)
        self._random = np.random.default_rng(steps_before)

    def learn(self, ids: np.ndarray) -> None:
        """Train for one epoch on the token ids of concatenated texts, shuffling the windows."""
        config = self.model.shape
        targets = self.model.symbol_of[ids]
        inputs = np.roll(targets, 1)
        window = min(config.window, len(ids))
        starts = self._random.permutation(
            np.minimum(np.arange(0, len(ids), window), len(ids) - window)
        )
        for batch_starts in np.array_split(starts, -(-len(starts) // config.batch)):
            positions = batch_starts[:, None] + np.arange(window)
            self._step(self.model.gradient(inputs[positions], targets[positions])[1])

    def _step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # The epsilon terms keep the moment estimates of unused weights from decaying into slow subnormal floats.
        self._mean = 0.9 * self._mean + 0.1 * gradient + 1e-30
        self._square = 0.99 * self._square + 0.01 * gradient * gradient + 1e-14
        lr = self._learning_rate / math.sqrt(
            1 + (self._steps_before + self._steps) / 50
        )
        bias_correction = math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        self.model.weights = (
            self.model.weights
            - lr * bias_correction * self._mean / np.sqrt(self._square)
        )


def _dot_products(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return all key-query dot products within each window, shaped (window, key, query)."""
    return keys @ np.ascontiguousarray(queries.mT)


def _column_sums(matrices: np.ndarray) -> np.ndarray:
    """Sum over the second-to-last axis using a matrix product, which is twice as fast as ``sum``."""
    return np.ones(matrices.shape[-2], matrices.dtype) @ matrices


def _exp_logits(
    logits: np.ndarray, limit: float, bound: float | None = None
) -> np.ndarray:
    """Clip logits to ``limit`` and exponentiate in place. A known ``bound`` on their magnitude skips the min/max scan."""
    if (max(-logits.min(), logits.max()) if bound is None else bound) > limit:
        np.clip(logits, -limit, limit, out=logits)
    return POWER(logits, out=logits)
