"""A small causal self-attention language model in numpy, with backpropagation and an optimiser.

The model predicts the class of the next token using one attention head with a learned relative
position bias and one feed-forward layer, both with residual connections. With a single head, the
key and output projections can be folded into the query and value projections, so they are omitted.

Activations have shape (features, tokens in the batch), because numpy is many times faster along a
long axis than a short one. Logits use base 2, also for speed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from termweave.llm.ragged import RaggedArray, ragged_arange

# Parameter arrays keyed by name; ``embedding`` must come first.
Weights = dict[str, np.ndarray]

# Softmax skips max subtraction when the sum of exponentials is within this factor of 1.
_MAX_SOFTMAX_SUM = 1e15
_LN_2 = math.log(2)


@dataclass(frozen=True)
class WindowBatch:
    """A batch of windows, each with its source ``row``, ``inputs`` and next-token ``targets``.

    ``scored`` is the loss mask, which excludes context and padding positions.
    """

    row: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    scored: np.ndarray


def iter_window_batches(
    tokens: RaggedArray,
    length: int,
    overlap: int,
    batch: int,
    shuffle_rng: np.random.Generator | None = None,
) -> Iterator[WindowBatch]:
    """Yield batches of sliding windows that score every token exactly once.

    Consecutive windows share ``overlap`` tokens. Every row must end with the same end-of-sequence
    token, which also serves as its beginning-of-sequence token.
    """
    stride = length - overlap
    window_indices = ragged_arange(
        np.maximum(1, -(-(tokens.lengths - overlap) // stride))
    )
    order = (
        shuffle_rng.permutation(len(window_indices.values))
        if shuffle_rng
        else slice(None)
    )
    rows = window_indices.owners()[order]
    starts = window_indices.values[order] * stride
    flat_starts = tokens.offsets[rows] + starts
    windows = sliding_window_view(
        np.pad(tokens.values, (1, length), "wrap"), length + 1
    )
    # Precompute a loss mask for each combination of context length and unpadded window length.
    positions = np.arange(length)
    valid_lengths = np.arange(length + 1)[:, None]
    masks = np.concatenate(
        [
            positions < valid_lengths,
            (positions < valid_lengths) & (positions >= overlap),
        ]
    )
    mask_ids = np.minimum(tokens.lengths[rows] - starts, length) + (starts > 0) * (
        length + 1
    )
    for batch_start in range(0, len(rows), batch):
        batch_slice = slice(batch_start, batch_start + batch)
        ids = windows[flat_starts[batch_slice]].astype(np.intp)
        yield WindowBatch(
            rows[batch_slice],
            ids[:, :-1],
            ids[:, 1:],
            masks.take(mask_ids[batch_slice], axis=0),
        )


def init_weights(
    vocab_size: int,
    class_priors: np.ndarray,
    embed_dim: int,
    window_length: int,
    seed: int,
) -> Weights:
    """Initialise weights to predict the class priors and attend mostly to recent tokens."""
    normal = np.random.default_rng(seed).normal
    weights = {
        "embedding": normal(0, 0.3, (vocab_size, embed_dim)),
        "distance_bias": -0.5 * np.log1p(np.arange(window_length)) ** 2 / _LN_2,
        "query": normal(0, 0.3 / embed_dim, (embed_dim, embed_dim)),
        "value": normal(0, embed_dim**-0.5, (embed_dim, embed_dim)),
        "expand": normal(0, embed_dim**-0.5, (2 * embed_dim, embed_dim)),
        "contract": normal(0, 0.5 * embed_dim**-0.5, (embed_dim, 2 * embed_dim)),
        "output": np.column_stack(
            [
                normal(0, 0.1 * embed_dim**-0.5, (len(class_priors), embed_dim)),
                np.log2(class_priors),
            ]
        ),
    }
    return {name: array.astype(np.float32) for name, array in weights.items()}


class ForwardPass:
    """A forward pass over a batch of windows, caching activations for backpropagation."""

    def __init__(self, weights: Weights, inputs: np.ndarray):
        self._weights = weights
        self._length = inputs.shape[1]
        self._inputs = inputs.ravel()
        self._embedded = weights["embedding"].take(self._inputs, axis=0)
        self._x = x = np.ascontiguousarray(self._embedded.T)
        queries = weights["query"] @ x
        bias = weights["distance_bias"]
        bias_factors = np.concatenate([np.exp2(bias - bias[0]), np.zeros(1, x.dtype)])
        # Unnormalised attention weights, with one row per key position in the window.
        self._attention, exp_sums = _softmax_terms(
            lambda: self._compare(x, queries),
            bias_factors.take(_causal_distances(self._length)),
        )
        self._attention_scale = 1 / exp_sums
        self._context = self._mix(x, self._attention)
        self._context *= self._attention_scale
        self._attended = weights["value"] @ self._context
        self._attended += x
        self._hidden = weights["expand"] @ self._attended
        np.maximum(self._hidden, np.zeros(len(exp_sums), x.dtype), out=self._hidden)
        # Append a row of ones to include the output bias in the matrix multiplication.
        self._final = np.empty((len(x) + 1, len(exp_sums)), x.dtype)
        self._final[-1] = 1
        np.add(weights["contract"] @ self._hidden, self._attended, out=self._final[:-1])
        self._odds, self._total_odds = _softmax_terms(
            lambda: weights["output"] @ self._final
        )

    def probabilities(self, classes: np.ndarray) -> np.ndarray:
        """Return the predicted probability of the given class at each position."""
        return (
            self._odds.take(_flat_class_indices(classes)) / self._total_odds
        ).reshape(classes.shape)

    def gradients(
        self, classes: np.ndarray, loss_mask: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the mean log loss gradients and the token ids of their ``embedding`` rows."""
        w, x = self._weights, self._x
        d_final, d_output = self._output_gradients(classes, loss_mask)
        d_hidden = w["contract"].T @ d_final
        d_hidden *= self._hidden > 0
        d_attended = w["expand"].T @ d_hidden
        d_attended += d_final
        d_scaled = d_attended * self._attention_scale
        d_weighted_sum = w["value"].T @ d_scaled
        # ``d_scores`` and ``d_queries`` omit the ln 2 factor, which is cheaper to apply downstream.
        d_scores = self._compare(x, d_weighted_sum)
        d_scores -= np.einsum("ij,ij->j", d_weighted_sum, self._context)
        d_scores *= self._attention
        d_queries = self._mix(x, d_scores)
        # Recomputing the transposed queries and ``d_weighted_sum`` is faster than copying them.
        query_projection = w["query"].T * _LN_2
        d_keys_values = self._spread(self._embedded @ query_projection, d_scores)
        d_keys_values += self._spread(d_scaled.T @ w["value"], self._attention)
        d_x = query_projection @ d_queries
        d_x += d_attended
        d_x += d_keys_values.T
        token_ids, d_embedding = _sum_by_token(self._inputs, d_x, len(w["embedding"]))
        d_pair_bias = np.ones(len(classes), x.dtype) @ d_scores.reshape(
            self._length, *classes.shape
        )
        d_distance_bias = np.bincount(
            _causal_distances(self._length).ravel(), d_pair_bias.ravel() * _LN_2
        )
        gradients = {
            "embedding": d_embedding,
            "distance_bias": d_distance_bias[: self._length].astype(x.dtype),
            "query": d_queries @ x.T * _LN_2,
            "value": d_attended @ self._context.T,
            "expand": d_hidden @ self._attended.T,
            "contract": d_final @ self._hidden.T,
            "output": d_output,
        }
        return gradients, token_ids

    def _output_gradients(
        self, classes: np.ndarray, loss_mask: np.ndarray
    ) -> list[np.ndarray]:
        """Compute output layer gradients, temporarily mutating ``_odds`` to avoid a copy."""
        target_indices = _flat_class_indices(classes)
        exp_logits = self._odds
        scale = loss_mask.ravel() / self._total_odds * (_LN_2 / int(loss_mask.sum()))
        target_exp_logits = exp_logits.take(target_indices)
        exp_logits.reshape(-1)[target_indices] = target_exp_logits - self._total_odds
        d_final = self._weights["output"][:, :-1].T @ exp_logits * scale
        d_output = exp_logits @ (self._final * scale).T
        exp_logits.reshape(-1)[target_indices] = target_exp_logits
        return [d_final, d_output]

    def _stacked(self, activations: np.ndarray) -> np.ndarray:
        """Return a view with one matrix per window."""
        return activations.reshape(len(activations), -1, self._length).swapaxes(0, 1)

    def _compare(self, keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Compute the dot product of each query with every key in its window."""
        scores = np.empty((self._length, keys.shape[1]), keys.dtype)
        transposed_keys = self._stacked(keys).swapaxes(1, 2)
        np.matmul(transposed_keys, self._stacked(queries), out=self._stacked(scores))
        return scores

    def _mix(self, values: np.ndarray, attention: np.ndarray) -> np.ndarray:
        """Compute the attention-weighted sum of the values in each query's window."""
        weighted_sum = np.empty_like(values)
        np.matmul(
            self._stacked(values),
            self._stacked(attention),
            out=self._stacked(weighted_sum),
        )
        return weighted_sum

    def _spread(self, query_rows: np.ndarray, attention: np.ndarray) -> np.ndarray:
        """Apply the transpose of ``_mix``; the input and output have one row per token."""
        by_window = query_rows.reshape(-1, self._length, query_rows.shape[1])
        return (self._stacked(attention) @ by_window).reshape(query_rows.shape)


class Adam:
    """Adam (Kingma and Ba, 2015) with sparse embedding updates, limited to the batch's tokens."""

    def __init__(self, weights: Weights):
        self.flat = flatten_weights(weights)
        self.weights = unflatten_weights(self.flat, weights)
        self._embedding = self.weights["embedding"]
        self._others = self.flat[self._embedding.size :]
        self._token_state = [
            self._embedding,
            *np.zeros((2, *self._embedding.shape), np.float32),
        ]
        self._other_state = [
            self._others,
            *np.zeros((2, len(self._others)), np.float32),
        ]
        self._n_steps = 0

    def step(self, gradients: Weights, token_ids: np.ndarray, rate: float) -> None:
        self._n_steps += 1
        # The first moment is not bias-corrected, which acts as a learning rate warm-up.
        rate *= (1 - 0.99**self._n_steps) ** 0.5
        _descend(
            *self._other_state,
            flatten_weights(gradients)[gradients["embedding"].size :],
            rate,
        )
        batch_state = [table.take(token_ids, axis=0) for table in self._token_state]
        _descend(*batch_state, gradients["embedding"], rate)
        row_dtype = f"V{self._embedding[0].nbytes}"
        for table, updated in zip(self._token_state, batch_state):
            table.view(row_dtype).put(token_ids, updated.view(row_dtype))


def flatten_weights(weights: Weights) -> np.ndarray:
    """Concatenate all weights into a new 1-D array."""
    return np.concatenate([array.ravel() for array in weights.values()])


def unflatten_weights(flat: np.ndarray, weights: Weights) -> Weights:
    """Invert ``flatten_weights``, returning views of ``flat`` shaped like ``weights``."""
    parts = RaggedArray.of_lengths(flat, [array.size for array in weights.values()])
    return {
        name: part.reshape(weights[name].shape) for name, part in zip(weights, parts)
    }


@cache
def _causal_distances(length: int) -> np.ndarray:
    """Return relative distances indexed by (key, query) position; future keys get ``length``."""
    distances = np.arange(length) - np.arange(length)[:, None]
    return np.where(distances >= 0, distances, length)


def _flat_class_indices(classes: np.ndarray) -> np.ndarray:
    return classes.ravel() * classes.size + np.arange(classes.size)


def _softmax_terms(
    compute_logits: Callable[[], np.ndarray], factors: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return base-2 softmax numerators, scaled by ``factors`` per window, and their column sums.

    Max subtraction is rarely needed for numerical stability, so it is only used as a fallback.
    """

    def exponentiate(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        np.exp2(values, out=values)
        if factors is not None:
            values *= factors.repeat(values.shape[1] // len(factors), axis=0).reshape(
                values.shape
            )
        return values, np.ones(len(values), values.dtype) @ values

    with np.errstate(over="ignore", invalid="ignore"):
        scores, exp_sums = exponentiate(compute_logits())
    if 1 / _MAX_SOFTMAX_SUM < exp_sums.min() and exp_sums.max() < _MAX_SOFTMAX_SUM:
        return scores, exp_sums
    scores = compute_logits()
    if factors is not None:
        scores[np.tile(factors == 0, scores.shape[1] // len(factors))] = -np.inf
    return exponentiate(scores - scores.max(axis=0))


def _descend(
    weights: np.ndarray,
    exp_avg: np.ndarray,
    exp_avg_sq: np.ndarray,
    gradient: np.ndarray,
    rate: float,
) -> None:
    exp_avg += 0.1 * (gradient - exp_avg)
    exp_avg_sq += 0.01 * (gradient * gradient - exp_avg_sq)
    weights -= rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)


def _sum_by_token(
    inputs: np.ndarray, features: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct token ids and their feature sums, in time independent of vocabulary size."""
    positions = np.arange(len(inputs))
    token_offsets = np.empty(vocab_size, np.intp)
    n_features = len(features)
    token_offsets[inputs] = positions
    token_ids = np.sort(inputs.compress(token_offsets[inputs] == positions))
    token_offsets[token_ids] = positions[: len(token_ids)] * n_features
    flat_indices = token_offsets[inputs] + np.arange(n_features)[:, None]
    sums = np.bincount(flat_indices.ravel(), features.ravel())
    return token_ids, sums.astype(features.dtype).reshape(-1, n_features)
