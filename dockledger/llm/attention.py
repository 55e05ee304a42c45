"""A small causal self-attention language model in NumPy, with manual backpropagation.

A single masked attention layer with a learned relative position bias predicts a token's class from the preceding
tokens. Classes group tokens that follow similar tokens in the corpus, and within-class probabilities come from
corpus counts. This gives a normalized distribution over the full vocabulary at the cost of a small softmax.

Both softmaxes use a piecewise-linear approximation of exp (Schraudolph, 1999), which needs only a cast and an add on
any processor. Outputs are normalized by their own sum, so they add up to 1, and the gradients are exact for it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from dockledger.llm.arrays import lengths_to_offsets, segment_ids

POSITIONS_PER_BATCH = 4096
_CLUSTERING_ITERATIONS = 20
# Scores and biases are clipped to this magnitude so their exponentials fit in float32 without subtracting the max.
_MAX_SCORE = 25
_BITS_PER_NAT = 1 / math.log(2)


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. Tokens outside the ``embedded`` most frequent ones share embedding vectors."""

    width: int = 16
    context: int = 32
    overlap: int = 8
    classes: int = 64
    embedded: int = 4096

    def layout(self) -> dict[str, tuple[int, ...]]:
        """Return the shape of each weight tensor, in the order they are stored in the flat array."""
        square_shape = (self.width, self.width)
        return {
            "embedding": (self.embedded, self.width),
            "query_key": square_shape,
            "distance": (self.context,),
            "value": square_shape,
            "output": (self.width, self.classes),
            "prior": (self.classes,),
        }

    def views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Return named tensor views into a flat array of weights or gradients."""
        bounds = pairwise(accumulate(map(math.prod, self.layout().values()), initial=0))
        return {
            name: flat[slice(*span)].reshape(shape)
            for (name, shape), span in zip(self.layout().items(), bounds)
        }


def embedding_rows(counts: np.ndarray, config: ModelConfig) -> np.ndarray:
    """Map token ids to embedding rows by frequency rank. Rare tokens share the last quarter of the rows."""
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    return np.where(
        ranks < config.embedded,
        ranks,
        config.embedded - 1 - ranks % (config.embedded // 4),
    )


def _cluster_by_context(context_counts: np.ndarray, num_classes: int) -> np.ndarray:
    """Cluster embedding rows by preceding-token counts, iteratively assigning each to its most likely class.

    The first ``num_classes`` rows are pinned so that no class is empty. Rows with no counts keep their initial class.
    """
    rows = np.arange(len(context_counts))
    classes = rows % num_classes
    can_reassign = (rows >= num_classes) & context_counts.any(axis=1)
    for _ in range(_CLUSTERING_ITERATIONS):
        totals = np.eye(num_classes)[classes].T @ context_counts + 0.1
        classes[can_reassign] = (
            context_counts[can_reassign] @ np.log(totals.T / totals.sum(axis=1))
        ).argmax(axis=1)
    return classes


@dataclass(frozen=True)
class Vocabulary:
    """Each token's embedding row, class and within-class log probability (natural log), plus the class priors."""

    rows: np.ndarray
    classes: np.ndarray
    within_class: np.ndarray
    class_shares: np.ndarray

    @classmethod
    def from_counts(
        cls,
        counts: np.ndarray,
        config: ModelConfig,
        context_counts: np.ndarray | None = None,
    ) -> Vocabulary:
        """Build a vocabulary from training token counts and each embedding row's preceding-token counts.

        Smoothing gives unseen tokens a small probability. Without ``context_counts``, classes are assigned round-robin.
        """
        rows = embedding_rows(counts, config)
        token_probs = (counts + 0.1) / (counts + 0.1).sum()
        context_counts = (
            np.zeros((config.embedded, 1)) if context_counts is None else context_counts
        )
        classes = _cluster_by_context(context_counts, config.classes)[rows]
        class_probs = np.bincount(classes, token_probs)
        return cls(
            rows, classes, np.log(token_probs / class_probs[classes]), class_probs
        )


@dataclass(frozen=True)
class Batch:
    """A batch of token windows. ``owners`` holds each window's document index, and ``counted`` is the loss mask."""

    owners: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray


def windows(
    token_ids: np.ndarray,
    offsets: np.ndarray,
    context_len: int,
    overlap: int,
    shuffle_rng: np.random.Generator | None = None,
    batch_positions: int = POSITIONS_PER_BATCH,
) -> Iterator[Batch]:
    """Yield batches of sliding windows over EOS-terminated documents, so that every token is scored exactly once.

    Each window after a document's first starts with ``overlap`` context-only tokens. EOS also precedes a document's
    first token, and no scored target has another document in its context.
    """
    stride = context_len - overlap
    window_offsets = lengths_to_offsets(
        np.maximum(1, -(-(np.diff(offsets) - overlap) // stride))
    )
    doc_indices = segment_ids(window_offsets)
    window_indices = np.arange(len(doc_indices)) - window_offsets[doc_indices]
    order = (
        shuffle_rng.permutation(len(doc_indices))
        if shuffle_rng
        else np.arange(len(doc_indices))
    )
    doc_indices, window_indices = doc_indices[order], window_indices[order]
    starts = offsets[doc_indices] + window_indices * stride
    loss_starts = overlap * (window_indices > 0)
    loss_ends = np.minimum(offsets[doc_indices + 1] - starts, context_len)
    spans = sliding_window_view(
        np.concatenate(
            [token_ids[-1:], token_ids, np.zeros(context_len, token_ids.dtype)]
        ),
        context_len + 1,
    )
    prefix_masks = np.tri(context_len + 1, context_len, -1, bool)
    batch_size = max(1, batch_positions // context_len)
    for batch_slice in (
        slice(start, start + batch_size)
        for start in range(0, len(doc_indices), batch_size)
    ):
        tokens = spans[starts[batch_slice]]
        loss_mask = prefix_masks.take(
            loss_ends[batch_slice], axis=0
        ) & ~prefix_masks.take(loss_starts[batch_slice], axis=0)
        yield Batch(doc_indices[batch_slice], tokens[:, :-1], tokens[:, 1:], loss_mask)


def _float_bits(values: np.ndarray) -> np.ndarray:
    """Return a view that reinterprets floats as integers of the same width."""
    return values.view(f"i{values.itemsize}")


def _scale_scores(scores: np.ndarray) -> np.ndarray:
    """Scale scores, or the weights that produce them, to the float bit-pattern offsets that ``_fast_exp`` expects."""
    return scores * (_BITS_PER_NAT * 2.0 ** np.finfo(scores.dtype).nmant)


def _fast_exp(scaled: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Approximate ``exp(scores + bias)`` in place by adding ``_scale_scores`` offsets to the bit pattern of 1.0."""
    limit = _scale_scores(scaled.dtype.type(_MAX_SCORE))
    bits = _float_bits(scaled)
    if max(scaled.max(), -scaled.min()) > limit:
        np.clip(scaled, -limit, limit, out=scaled)
    np.copyto(bits.ravel(), scaled.ravel(), casting="unsafe")
    bits += _scale_scores(bias.clip(-_MAX_SCORE, _MAX_SCORE)).astype(
        bits.dtype
    ) + _float_bits(scaled.dtype.type(1))
    return scaled


def _fast_exp_grad(exp_values: np.ndarray) -> np.ndarray:
    """Compute the derivative of ``_fast_exp`` w.r.t. the base-2 score in place, by rounding down to a power of two."""
    bits = _float_bits(exp_values)
    bits &= -1 << np.finfo(exp_values.dtype).nmant
    return exp_values


def _repeat_along_rows(values: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """Repeat one value per row to fill ``shape``. Broadcasting along a short axis is several times slower."""
    return np.repeat(values, shape[-1]).reshape(shape)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis into a flat array. A matmul with ones is several times faster than ``sum``."""
    return values.reshape(-1, values.shape[-1]) @ np.ones(
        values.shape[-1], values.dtype
    )


@dataclass(frozen=True)
class _Activations:
    """Forward-pass cache. The large ``attention`` and ``odds`` stay unnormalized; smaller arrays are scaled instead."""

    embedded: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attention_scale: np.ndarray
    mixed: np.ndarray
    update: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    odds_sums: np.ndarray


class AttentionModel:
    """A single-layer attention model. ``flat`` holds all weights so they can be averaged and optimized as one array."""

    def __init__(
        self, config: ModelConfig, vocabulary: Vocabulary, flat_weights: np.ndarray
    ):
        self.shape = config
        self.vocabulary = vocabulary
        self.flat = flat_weights
        self._weights = config.views(flat_weights)
        relative_positions = np.subtract.outer(
            np.arange(config.context), np.arange(config.context)
        )
        self._distances = np.abs(relative_positions)
        self._causal = (relative_positions >= 0).astype(flat_weights.dtype)
        self._cells = np.arange(config.embedded * config.width).reshape(
            config.embedded, -1
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.shape, self.vocabulary, self.flat)

    @classmethod
    def untrained(
        cls,
        counts: np.ndarray,
        config: ModelConfig,
        seed: int = 0,
        context_counts: np.ndarray | None = None,
    ) -> AttentionModel:
        """Initialize a model with small random weights that approximately predicts the unigram distribution."""
        num_weights = sum(np.prod(shape) for shape in config.layout().values())
        flat_weights = (
            np.random.default_rng(seed).normal(0, 0.1, num_weights).astype(np.float32)
        )
        vocabulary = Vocabulary.from_counts(counts, config, context_counts)
        config.views(flat_weights)["prior"][:] = np.log(vocabulary.class_shares)
        return cls(config, vocabulary, flat_weights)

    def with_weights(self, flat_weights: np.ndarray) -> AttentionModel:
        """Return a model with the same config and vocabulary and the given weights."""
        return AttentionModel(self.shape, self.vocabulary, flat_weights)

    def _forward(self, input_rows: np.ndarray) -> _Activations:
        weights = self._weights
        batch_shape = (*input_rows.shape, self.shape.width)
        embeddings = weights["embedding"].take(input_rows.ravel(), axis=0)
        keys = np.ascontiguousarray(embeddings.reshape(batch_shape).transpose(0, 2, 1))
        queries = (embeddings @ weights["query_key"]).reshape(batch_shape)
        attention = _fast_exp(
            _scale_scores(queries) @ keys, weights["distance"].take(self._distances)
        )
        attention *= self._causal
        scale = _repeat_along_rows(1 / _row_sums(attention), embeddings.shape)
        attn_output = (attention @ embeddings.reshape(batch_shape)).reshape(
            embeddings.shape
        )
        attn_output *= scale
        update = attn_output @ weights["value"]
        update /= 1 + np.abs(update)
        hidden = embeddings + update
        scores = (hidden @ _scale_scores(weights["output"])).reshape(
            len(input_rows), -1
        )
        exp_scores = _fast_exp(
            scores, np.tile(weights["prior"], input_rows.shape[1])
        ).reshape(len(hidden), -1)
        return _Activations(
            embeddings,
            keys,
            queries,
            attention,
            scale,
            attn_output,
            update,
            hidden,
            exp_scores,
            _row_sums(exp_scores),
        )

    def _target_cells(self, batch: Batch) -> np.ndarray:
        """Return the index of each target's class in the flattened ``odds`` array."""
        return self.vocabulary.classes.take(
            batch.targets
        ).ravel() + self.shape.classes * np.arange(batch.targets.size)

    def log_chances(self, batch: Batch) -> np.ndarray:
        """Return each target's natural log probability, conditioned on the preceding tokens in its window."""
        cache = self._forward(self.vocabulary.rows.take(batch.inputs))
        class_log_probs = np.log(
            cache.odds.take(self._target_cells(batch)) / cache.odds_sums
        )
        return class_log_probs.reshape(
            batch.targets.shape
        ) + self.vocabulary.within_class.take(batch.targets)

    def gradient(self, batch: Batch) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood over the targets selected by the loss mask."""
        input_rows = self.vocabulary.rows.take(batch.inputs)
        target_indices = self._target_cells(batch)
        cache = self._forward(input_rows)
        weights = self._weights
        flat_gradients = np.zeros_like(self.flat)
        gradients = self.shape.views(flat_gradients)
        batch_shape = cache.queries.shape
        hidden_shape = cache.embedded.shape

        # The gradient of the class scores is ``d_scores`` multiplied row-wise by ``row_scale``.
        row_scale = batch.counted.ravel() / (
            cache.odds_sums * (int(np.count_nonzero(batch.counted)) / _BITS_PER_NAT)
        )
        target_exp = cache.odds.take(target_indices)
        d_scores = _fast_exp_grad(cache.odds)
        d_scores.put(
            target_indices,
            d_scores.take(target_indices) / target_exp * (target_exp - cache.odds_sums),
        )
        gradients["prior"][:] = row_scale @ d_scores
        row_scale = _repeat_along_rows(row_scale, hidden_shape)
        gradients["output"][:] = (d_scores.T @ (cache.hidden * row_scale)).T
        d_embeddings = d_scores @ weights["output"].T
        d_embeddings *= row_scale

        d_update = d_embeddings * np.square(1 - np.abs(cache.update))
        gradients["value"][:] = cache.mixed.T @ d_update
        d_attn_output = d_update @ weights["value"].T
        d_attn_output *= cache.attention_scale
        d_embeddings += (
            cache.attention.transpose(0, 2, 1) @ d_attn_output.reshape(batch_shape)
        ).reshape(hidden_shape)
        d_attn_output *= _BITS_PER_NAT
        d_attention = d_attn_output.reshape(batch_shape) @ cache.keys
        d_attention -= _row_sums(d_attn_output * cache.mixed).reshape(
            *input_rows.shape, 1
        )
        d_attention *= _fast_exp_grad(cache.attention)
        gradients["distance"][:] = np.bincount(
            self._distances.ravel(), d_attention.sum(axis=0).ravel()
        )

        d_queries = (d_attention @ cache.embedded.reshape(batch_shape)).reshape(
            hidden_shape
        )
        gradients["query_key"][:] = cache.embedded.T @ d_queries
        d_embeddings += (d_attention.transpose(0, 2, 1) @ cache.queries).reshape(
            hidden_shape
        )
        d_embeddings += d_queries @ weights["query_key"].T
        np.add.at(
            gradients["embedding"].ravel(),
            self._cells.take(input_rows, axis=0).ravel(),
            d_embeddings.ravel(),
        )
        return flat_gradients


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates a weight array in place."""

    def __init__(
        self,
        weights: np.ndarray,
        learning_rate: float,
        betas: tuple[float, float] = (0.9, 0.99),
    ):
        self._weights = weights
        self._rate = learning_rate
        self._decays = betas
        self._steps = 0
        self._sum = np.zeros_like(weights)
        self._squares = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimization step. ``gradient`` is used as a scratch buffer and overwritten."""
        self._steps += 1
        beta1, beta2 = self._decays
        # Keep the moment estimates of unused weights from decaying into subnormal floats, which are very slow.
        gradient += 1e-15
        self._sum *= beta1
        self._sum += gradient
        self._squares *= beta2
        self._squares += np.square(gradient, out=gradient)
        update = np.sqrt(self._squares, out=gradient)
        update += 1e-6
        np.divide(self._sum, update, out=update)
        update *= (
            self._rate
            * (1 - beta1)
            / (1 - beta1**self._steps)
            * math.sqrt((1 - beta2**self._steps) / (1 - beta2))
        )
        self._weights -= update
