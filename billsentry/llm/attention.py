"""A small causal self-attention model over subword tokens, with backpropagation, in NumPy.

One attention head and one hidden layer predict the *class* of the next token; within a class, token
probability is proportional to frequency. Tokens with similar preceding tokens share a class. This
class-factored softmax keeps the per-token cost low enough to train on and score a corpus on CPUs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from billsentry.llm.workers import expand_counts

# Number of hash buckets in the preceding-token histograms used to cluster similar tokens.
PROFILE_BUCKETS = 64

_CLUSTERING_STEPS = 12
_UNSEEN_COUNT = 0.01

# Clipping bounds that keep exponentials and their sums from overflowing or underflowing in float32.
_MAX_SCORE = 40.0
_MAX_LOGIT = 70.0


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions. Only the ``embedded`` most frequent tokens get their own embedding."""

    context: int = 16
    width: int = 16
    classes: int = 48
    embedded: int = 2048


class Vocabulary(NamedTuple):
    """Lookup arrays by token ID: embedding row, class and within-class log probability."""

    row: np.ndarray
    word_class: np.ndarray
    log_share: np.ndarray


class Windows(NamedTuple):
    """Input IDs, target IDs and loss mask (``counts``), indexed by window and position."""

    inputs: np.ndarray
    targets: np.ndarray
    counts: np.ndarray
    text: np.ndarray


def profile_cells(token_ids: np.ndarray) -> np.ndarray:
    """Return each token's flat index in a (token ID, preceding-token bucket) table.

    All documents must end with the same EOS token.
    """
    prev_buckets = (
        np.roll(token_ids, 1).astype(np.uint32) * np.uint32(0x9E3779B1) >> 16
    ) % PROFILE_BUCKETS
    return token_ids.astype(np.uint32) * PROFILE_BUCKETS + prev_buckets


def build_vocabulary(profiles: np.ndarray, shape: ModelShape) -> Vocabulary:
    """Cluster tokens into classes by their ``profile_cells`` counts.

    The most frequent tokens each seed a class and stay in it. Unseen tokens form the last class.
    """
    counts = profiles.sum(axis=1)
    ids_by_count = np.argsort(-counts, kind="stable")
    seen_ids = ids_by_count[: np.count_nonzero(counts)]
    word_class = np.full(len(counts), shape.classes - 1)
    centroids = profiles[seen_ids[: shape.classes - 1]]
    for _ in range(_CLUSTERING_STEPS if len(seen_ids) else 0):
        smoothed = centroids + 0.5
        log_likelihood = (
            profiles[seen_ids]
            @ np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T
        )
        word_class[seen_ids] = np.append(
            np.arange(len(centroids)), log_likelihood[len(centroids) :].argmax(axis=1)
        )
        centroids = (
            word_class[seen_ids] == np.arange(len(centroids))[:, None]
        ) @ profiles[seen_ids]
    counts = counts + _UNSEEN_COUNT
    embedding_rows = word_class.copy()
    embedding_rows[seen_ids[: shape.embedded]] = shape.classes + np.arange(
        min(len(seen_ids), shape.embedded)
    )
    return Vocabulary(
        embedding_rows,
        word_class,
        np.log(counts / np.bincount(word_class, counts)[word_class]),
    )


def build_windows(
    token_ids: np.ndarray, doc_offsets: np.ndarray, context: int, overlap: int = 0
) -> Windows:
    """Split documents into sliding context windows so that each token is scored exactly once.

    All documents must end with the same EOS token, from which each document's first token is
    predicted. A window repeats ``overlap`` positions from the previous one, as context only. Causal
    masking keeps a document's tokens from attending to positions past its end.
    """
    stride = context - overlap
    positions = np.arange(context)
    doc_index, window_index = expand_counts(
        np.maximum(1, -((overlap - np.diff(doc_offsets)) // stride))
    )
    start = doc_offsets[doc_index] + window_index * stride
    padded = np.concatenate(
        [token_ids[-1:], token_ids, np.zeros(context, token_ids.dtype)]
    )
    spans = np.lib.stride_tricks.sliding_window_view(padded, context + 1)[start]
    is_new = (positions >= overlap) | (window_index == 0)[:, None]
    is_in_doc = positions < (doc_offsets[doc_index + 1] - start)[:, None]
    return Windows(spans[:, :-1], spans[:, 1:], is_new & is_in_doc, doc_index)


class _Activations(NamedTuple):
    """Forward-pass activations. ``odds`` holds the exponentiated logits, one row per class."""

    rows: np.ndarray
    state: np.ndarray
    query: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    damping: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


class AttentionModel:
    """Forward and backward passes. ``weights`` is a flat vector so that models can be averaged.

    With a single head, the query and key projections only appear as a product, as do the value
    projection and the hidden layer. Each product is learned as one matrix.
    """

    def __init__(self, shape: ModelShape, vocabulary: Vocabulary) -> None:
        self.shape, self.vocabulary = shape, vocabulary
        projection_shape = (shape.width, shape.width)
        self._layout = {
            "embedding": (shape.classes + shape.embedded, shape.width),
            "position": (shape.context, shape.width),
            "query": projection_shape,
            "value": projection_shape,
            "hidden": projection_shape,
            "output": (shape.classes, shape.width),
        }
        embedding_shape = self._layout["embedding"]
        self._embedding_cells = np.arange(math.prod(embedding_shape)).reshape(
            embedding_shape
        )
        # Multiplicative causal mask with a recency bias: initial attention decays with distance.
        distance = np.subtract.outer(np.arange(shape.context), np.arange(shape.context))
        self._causal = np.float32(np.tril(1 / (1 + np.abs(distance))))

    def initial_weights(self, token_counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Initialize random weights, with the output bias set to predict class frequencies."""
        class_counts = np.bincount(
            self.vocabulary.word_class, token_counts, self.shape.classes
        )
        num_params = sum(map(math.prod, self._layout.values()))
        weights = np.random.default_rng(seed).normal(
            0, self.shape.width**-0.5, num_params
        )
        output = self._parts(weights)["output"]
        output[:] = 0
        output[:, 0] = np.log((class_counts + 1) / (class_counts + 1).mean())
        return weights.astype(np.float32)

    def log_probabilities(self, weights: np.ndarray, windows: Windows) -> np.ndarray:
        """Return the total natural log probability of each window's unmasked targets."""
        exp_logits = self._forward(self._parts(weights), windows.inputs).odds
        targets = windows.targets.ravel().astype(np.intp)
        target_exp = exp_logits.take(self._cells(targets))
        normalizer = np.ones(len(exp_logits), exp_logits.dtype) @ exp_logits
        log_probs = (
            np.log(target_exp)
            - np.log(normalizer)
            + self.vocabulary.log_share.take(targets)
        )
        return np.einsum(
            "wp,wp->w", log_probs.reshape(windows.counts.shape), windows.counts
        )

    def gradient(self, weights: np.ndarray, windows: Windows) -> np.ndarray:
        """The gradient of the mean negative log probability of the counting targets."""
        gradient = np.zeros_like(weights)
        params = self._parts(weights)
        grads = self._parts(gradient)
        (
            embedding_rows,
            state,
            query,
            attention,
            attended,
            softsign_denom,
            hidden,
            grad_logits,
        ) = self._forward(params, windows.inputs)
        loss_weights = windows.counts.ravel() / weights.dtype.type(
            np.count_nonzero(windows.counts)
        )
        # Convert the exponentiated logits to the cross-entropy gradient in place.
        grad_logits *= loss_weights / (
            np.ones(len(grad_logits), grad_logits.dtype) @ grad_logits
        )
        grad_logits.ravel()[self._cells(windows.targets.ravel())] -= loss_weights
        grads["output"][:] = grad_logits @ _flatten_positions(hidden)
        grad_hidden = (grad_logits.T @ params["output"]).reshape(state.shape)
        grad_hidden /= np.square(softsign_denom, out=softsign_denom)
        grads["hidden"][:] = _flatten_positions(state).T @ _flatten_positions(
            grad_hidden
        )
        grads["value"][:] = _flatten_positions(attended).T @ _flatten_positions(
            grad_hidden
        )

        grad_attended = _project(grad_hidden, params["value"].T)
        grad_scores = grad_attended @ state.mT
        grad_scores -= self._row_sums(grad_scores * attention)
        grad_scores *= attention
        grad_query = grad_scores @ state
        grads["query"][:] = (
            _flatten_positions(state).T
            @ _flatten_positions(grad_query)
            / self.shape.width
        )

        grad_state = _project(grad_hidden, params["hidden"].T)
        grad_state += _project(grad_query, params["query"].T / self.shape.width)
        grad_state += grad_scores.mT @ query
        grad_state += attention.mT @ grad_attended
        grads["position"][:] = grad_state.sum(axis=0)
        flat_indices = self._embedding_cells.take(embedding_rows.ravel(), axis=0)
        np.add.at(grads["embedding"].ravel(), flat_indices.ravel(), grad_state.ravel())
        return gradient

    def _forward(
        self, params: dict[str, np.ndarray], inputs: np.ndarray
    ) -> _Activations:
        embedding_rows = self.vocabulary.row.take(inputs)
        state = params["embedding"].take(embedding_rows, axis=0)
        state += params["position"]
        query = _project(state, params["query"] / self.shape.width)
        scores = query @ state.mT
        attention = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores), out=scores)
        attention *= self._causal
        attention /= self._row_sums(attention)
        attended = attention @ state
        hidden = _project(attended, params["value"])
        hidden += _project(state, params["hidden"])
        # The softsign x / (1 + |x|) is bounded like tanh, but needs no exponential.
        softsign_denom = np.abs(hidden)
        softsign_denom += 1
        hidden /= softsign_denom
        # Fix the first hidden unit at 1 so the first column of the output weights acts as a bias.
        hidden[..., 0], softsign_denom[..., 0] = 1, np.inf
        exp_logits = _exp_logits(params["output"], _flatten_positions(hidden))
        return _Activations(
            embedding_rows,
            state,
            query,
            attention,
            attended,
            softsign_denom,
            hidden,
            exp_logits,
        )

    def _row_sums(self, scores: np.ndarray) -> np.ndarray:
        """Broadcast each row's sum across the row. Matmul is by far the fastest for short rows."""
        return _project(scores, np.ones_like(self._causal, scores.dtype))

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        return self.vocabulary.word_class.take(targets) * len(targets) + np.arange(
            len(targets)
        )

    def _parts(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        views, start = {}, 0
        for name, shape in self._layout.items():
            views[name] = flat[start : (start := start + math.prod(shape))].reshape(
                shape
            )
        return views


class Adam:
    """Adam optimizer (Kingma and Ba) with inverse square root learning rate decay."""

    def __init__(self, weights: np.ndarray, learning_rate: float, steps: float) -> None:
        self.weights = weights.copy()
        self.steps = steps
        self._rate = learning_rate
        self._own_steps = 0
        self._sum = np.zeros_like(weights)
        self._squares = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one weight update. ``gradient`` is overwritten as a scratch buffer."""
        self.steps, self._own_steps = self.steps + 1, self._own_steps + 1
        # The epsilon keeps the moments of unused weights from decaying into slow subnormal floats.
        gradient += 1e-12
        self._sum *= 0.9
        self._sum += gradient
        self._squares *= 0.99
        self._squares += np.square(gradient, out=gradient)
        update = np.sqrt(self._squares, out=gradient)
        update += 1e-5
        np.divide(self._sum, update, out=update)
        bias_correction = math.sqrt(1 - 0.99**self._own_steps) / (
            1 - 0.9**self._own_steps
        )
        update *= bias_correction * self._rate / math.sqrt(1 + self.steps / 100)
        self.weights -= update


def _flatten_positions(vectors: np.ndarray) -> np.ndarray:
    """Flatten the window and position axes into a matrix with one row per position."""
    return vectors.reshape(-1, vectors.shape[-1])


def _project(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply each vector by a square matrix, using a single matmul for all windows."""
    return (_flatten_positions(vectors) @ np.ascontiguousarray(matrix)).reshape(
        vectors.shape
    )


def _exp_logits(output_weights: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    """Compute the exponentiated logits (unnormalized class probabilities)."""
    logits = output_weights @ hidden.T
    # Hidden activations lie in [-1, 1], so clipping is only needed when the weights are very large.
    if np.abs(output_weights).sum(axis=1).max() > _MAX_LOGIT:
        logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
    return np.exp(logits, out=logits)
