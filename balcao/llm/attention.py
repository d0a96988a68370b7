"""A single-layer, single-head causal self-attention network in NumPy, with backpropagation.

The network predicts the class of the next token from a context window. With one head, the query
and key projections only appear as a product, so they are fused into one matrix. All weights are
stored in one flat vector, which tasks can update and average as a whole.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np

from balcao.llm.batches import lengths_to_offsets, concat_ranges

# Clipping attention scores to this magnitude lets the softmax skip the max-subtraction pass.
_SCORE_LIMIT = 30.0


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: `inputs` embeddings of size `width`, and `classes` output classes."""

    inputs: int
    classes: int
    width: int
    window: int

    def views(self, flat_params: np.ndarray) -> dict[str, np.ndarray]:
        """Return the matrices by name, as views that share memory with `flat_params`."""
        shapes = self._matrices()
        parts = np.split(
            flat_params,
            lengths_to_offsets([prod(shape) for shape in shapes.values()])[1:-1],
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts)
        }

    def random_weights(self, seed: int) -> np.ndarray:
        """Return a randomly initialised flat weight vector."""
        size = sum(prod(shape) for shape in self._matrices().values())
        return np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)

    def _matrices(self) -> dict[str, tuple[int, int]]:
        projection_shape = (self.width, self.width)
        return {
            "embedding": (self.inputs, self.width),
            "position": (self.window, self.width),
            "query_key": projection_shape,
            "value": projection_shape,
            "output": (self.classes, self.width),
            "bias": (self.classes, 1),
        }


def iter_window_batches(
    lengths: np.ndarray, window_size: int, stride: int, batch: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of sliding windows over concatenated sequences as (positions, loss mask).

    Positions past the end of a window's sequence are masked out. Each position is scored exactly
    once, in the first window that covers it; later overlapping windows use it only as context.
    """
    overlap = window_size - stride
    offsets = lengths_to_offsets(lengths)
    window_counts = np.maximum(1, -((overlap - lengths) // stride))
    window_indices = concat_ranges(np.zeros_like(window_counts), window_counts)
    starts = np.repeat(offsets[:-1], window_counts) + window_indices * stride
    context_lengths = np.where(window_indices > 0, overlap, 0)
    valid_lengths = np.minimum(
        np.repeat(offsets[1:], window_counts) - starts, window_size
    )
    prefix_masks = np.tri(window_size + 1, window_size, -1, bool)
    for batch_start in range(0, len(starts), batch):
        rows = slice(batch_start, batch_start + batch)
        positions = starts[rows, None] + np.arange(window_size)
        loss_mask = prefix_masks.take(valid_lengths[rows], axis=0) & ~prefix_masks.take(
            context_lengths[rows], axis=0
        )
        yield np.minimum(positions, offsets[-1] - 1), loss_mask


class _Activations(NamedTuple):
    embedded: np.ndarray
    queries: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray


class Network:
    """A causal self-attention network. Its methods take one row of IDs per window."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray) -> None:
        self.shape = shape
        self.weights = weights
        self._matrix = shape.views(weights)
        self._ones = np.ones((shape.window, shape.window), weights.dtype)
        self._causal_mask = np.tril(self._ones)
        self._gradient = np.empty_like(weights)
        self._slope = shape.views(self._gradient)
        # Viewing adjacent embedding elements as a complex number lets us add two at a time.
        self._cell_type = np.float64 if shape.width % 2 else np.complex128
        packed = np.empty((shape.inputs, shape.width)).view(self._cell_type)
        self._cells_of_input = np.arange(packed.size).reshape(packed.shape)

    def log_probabilities(
        self, input_ids: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target in `loss_mask`, in row-major order.

        `targets` and `loss_mask` may cover only the last positions, leaving the rest as context.
        """
        exp_logits = self._class_odds(
            self._attend(input_ids, self.shape.window - targets.shape[1]).hidden
        )
        target_exp_logits = exp_logits.ravel().take(
            _flat_class_indices(targets.ravel())
        )
        return np.log(target_exp_logits / exp_logits.sum(axis=0))[loss_mask.ravel()]

    def gradient(
        self, input_ids: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the weight gradient of the mean negative log-likelihood over `loss_mask`."""
        grads = self._slope
        params = self._matrix
        activations = self._attend(input_ids)
        loss_weights = loss_mask.ravel().astype(self.weights.dtype)
        loss_weights /= loss_weights.sum()

        d_logits = self._class_odds(activations.hidden)
        d_logits *= loss_weights / d_logits.sum(axis=0)
        d_logits.ravel()[_flat_class_indices(targets.ravel())] -= loss_weights
        grads["output"][:] = d_logits @ activations.hidden
        grads["bias"][:, 0] = d_logits @ np.ones_like(loss_weights)

        d_embedded = d_logits.T @ params["output"]
        del d_logits
        d_embedded *= np.subtract(
            1,
            np.square(activations.hidden, out=activations.hidden),
            out=activations.hidden,
        )
        embedded = activations.embedded.reshape(d_embedded.shape)
        grads["value"][:] = activations.mixed.T @ d_embedded
        d_context = (d_embedded @ params["value"].T.copy()).reshape(
            activations.embedded.shape
        )
        d_scores = d_context @ activations.keys
        d_scores *= activations.attention
        d_scores -= self._row_sums(d_scores) * activations.attention
        d_queries = (d_scores @ activations.embedded).reshape(embedded.shape)
        grads["query_key"][:] = embedded.T @ d_queries
        d_embedded += d_queries @ params["query_key"].T.copy()
        d_windows = d_embedded.reshape(activations.embedded.shape)
        d_windows += d_scores.mT @ activations.queries
        d_windows += activations.attention.mT @ d_context

        grads["position"][:] = d_windows.sum(axis=0)
        grads["embedding"][:] = self._sums_by_input(input_ids, d_embedded)
        return self._gradient.copy()

    def _attend(self, input_ids: np.ndarray, query_start: int = 0) -> _Activations:
        """Run the causal self-attention forward pass for positions from `query_start` onwards."""
        embedded = self._matrix["embedding"].take(input_ids, axis=0)
        embedded += self._matrix["position"]
        query_inputs = embedded[:, query_start:]
        flat_inputs = query_inputs.reshape(-1, self.shape.width)
        queries = (flat_inputs @ self._matrix["query_key"]).reshape(query_inputs.shape)
        keys = embedded.mT.copy()
        attention = queries @ keys
        if max(attention.max(), -attention.min()) > _SCORE_LIMIT:
            attention.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=attention)
        np.exp(attention, out=attention)
        attention *= self._causal_mask[query_start:]
        attention /= self._row_sums(attention)
        context = (attention @ embedded).reshape(flat_inputs.shape)
        hidden = context @ self._matrix["value"]
        hidden += flat_inputs
        return _Activations(
            embedded, queries, keys, attention, context, np.tanh(hidden, out=hidden)
        )

    def _class_odds(self, hidden: np.ndarray) -> np.ndarray:
        """Return exponentiated logits, one column per position. `tanh` keeps them bounded."""
        logits = self._matrix["output"] @ hidden.T
        logits += self._matrix["bias"]
        return np.exp(logits, out=logits)

    def _row_sums(self, scores: np.ndarray) -> np.ndarray:
        """Broadcast each row's sum across it. For short rows, matmul is much faster than `sum`."""
        return (scores.reshape(-1, self.shape.window) @ self._ones).reshape(
            scores.shape
        )

    def _sums_by_input(self, input_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Scatter-add `rows` by input ID, returning one sum per embedding."""
        sums = np.zeros((self.shape.inputs, self.shape.width))
        indices = self._cells_of_input.take(input_ids, axis=0).ravel()
        updates = rows.astype(np.float64).view(self._cell_type).ravel()
        np.add.at(sums.view(self._cell_type).ravel(), indices, updates)
        return sums


def _flat_class_indices(classes: np.ndarray) -> np.ndarray:
    """Return the flat index of each position's class in a (classes, positions) matrix."""
    return classes * len(classes) + np.arange(len(classes))


class Adam:
    """The Adam optimiser (Kingma and Ba). Updates the weights in place."""

    def __init__(self, weights: np.ndarray, rate: float) -> None:
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # The offset keeps the moments of unused embeddings from decaying into slow subnormals.
        gradient = gradient + 1e-15
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-7)
