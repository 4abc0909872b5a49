"""A small causal self-attention language model in NumPy.

The model has one single-head attention layer, a learned relative position bias and a residual connection.
With one head, the query and key projections only appear as a product, as do the value and output
projections, so each pair is fused into one matrix. The output layer is a mixture: the network predicts
weights for component distributions over the full vocabulary. The result is exactly normalised, and the
cost per token scales with the number of components rather than the vocabulary size, which makes training
on a full corpus affordable.

The network is trained with AdaGrad, and the mixture components with online expectation maximisation.
"""

import platform
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

LEARNING_RATES = {
    "embedding": 0.25,
    "query": 0.05,
    "distance": 0.3,
    "value": 0.2,
    "residual": 0.2,
}

# Uniform smoothing weight, so that no token has zero probability.
UNIFORM_WEIGHT = 1e-4

# Logits are clipped to this magnitude so that the sum of their exponentials fits in float32.
_MAX_LOGIT = 30.0

# NumPy vectorises exp on x86. Elsewhere, approximate it as (1 + x / 1024) ** 1024 by squaring ten times.
_HAS_VECTOR_EXP = platform.machine().lower() in ("x86_64", "amd64")
_SQUARINGS = 10


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Windows of ``window`` tokens advance by ``stride``, and each predicts ``stride`` tokens."""

    width: int = 8
    mixtures: int = 32
    window: int = 16
    stride: int = 12

    def __post_init__(self):
        if not 0 < self.stride <= self.window or min(self.width, self.mixtures) < 1:
            raise ValueError(
                "All sizes must be positive, and the stride at most the window."
            )


class Windows(NamedTuple):
    """Rows of ``window + 1`` token ids. The last ``stride`` are targets; the ``counts`` mask is false for padding."""

    ids: np.ndarray
    counts: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Windows":
        return Windows(self.ids[rows], self.counts[rows])


class _ForwardPass(NamedTuple):
    """Forward pass activations.

    ``gates`` holds the mixture weights, and ``joint`` holds those weights times each component's probability
    of the target token. Both are unnormalised.
    """

    inputs: np.ndarray
    recent: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    gates: np.ndarray
    joint: np.ndarray


def overlapping_windows(
    texts: list[np.ndarray], end_id: int, shape: Architecture
) -> tuple[Windows, np.ndarray]:
    """Split tokenised texts into sliding windows, and return the windows and each window's text index.

    Every token of a text, plus a final ``end_id``, is a target exactly once. Windows never span texts,
    and each text is left-padded with ``end_id``.
    """
    left_padding = np.full(shape.window - shape.stride + 1, end_id, np.int32)
    right_padding = np.full(shape.stride, end_id, np.int32)
    stream = np.concatenate(
        [part for ids in texts for part in (left_padding, ids, right_padding)],
        dtype=np.int32,
    )
    lengths = np.array([*map(len, texts)])
    padded_lengths = lengths + len(left_padding) + len(right_padding)
    window_counts = lengths // shape.stride + 1

    text_indices = np.arange(len(texts)).repeat(window_counts)
    offsets = (
        np.arange(len(text_indices))
        - (window_counts.cumsum() - window_counts)[text_indices]
    ) * shape.stride
    ids = sliding_window_view(stream, shape.window + 1)[
        (padded_lengths.cumsum() - padded_lengths)[text_indices] + offsets
    ]
    return (
        Windows(
            ids, np.arange(shape.stride) <= (lengths[text_indices] - offsets)[:, None]
        ),
        text_indices,
    )


class AttentionModel:
    """Model parameters and optimiser accumulators, stored as named views of the flat ``state`` vector."""

    def __init__(
        self, vocabulary: int, shape: Architecture, state: np.ndarray | None = None
    ):
        self.vocabulary, self.shape = vocabulary, shape
        sizes = {
            "embedding": (vocabulary, shape.width),
            "query": (shape.width, shape.width),
            "distance": (shape.window,),
            "value": (shape.width, shape.mixtures),
            "residual": (shape.width, shape.mixtures),
        }
        sizes |= {f"{name}_squares": size for name, size in sizes.items()}
        sizes |= {"emitted": (vocabulary, shape.mixtures), "steps": (1,)}
        end_offsets = np.cumsum([np.prod(size) for size in sizes.values()])
        self.state = (
            np.zeros(end_offsets[-1], np.float32) if state is None else state.copy()
        )
        self.parts = {
            name: view.reshape(sizes[name])
            for name, view in zip(sizes, np.split(self.state, end_offsets))
        }
        if state is None:
            self._initialise()

        self._totals = self.parts["emitted"].sum(axis=0, dtype=np.float64)
        self._distances = np.arange(shape.window - shape.stride, shape.window)[
            :, None
        ] - np.arange(shape.window)

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the total natural log probability of each window's target tokens."""
        activations = self._forward(windows)
        mixture_probs = _row_sums(activations.joint) / _row_sums(activations.gates)
        likelihood = (
            1 - UNIFORM_WEIGHT
        ) * mixture_probs + UNIFORM_WEIGHT / self.vocabulary
        return (np.log(likelihood).reshape(windows.counts.shape) * windows.counts).sum(
            axis=1, dtype=np.float64
        )

    def learn(self, windows: Windows) -> None:
        """Run one training step on a batch of windows."""
        gradients, grad_inputs, responsibility = self.gradients(windows)
        rows, gradients["embedding"] = _sum_by_id(
            windows.ids[:, :-1].ravel(), grad_inputs, self.vocabulary
        )
        for name, gradient in gradients.items():
            index = rows if name == "embedding" else ...
            squared_grad_sum = self.parts[f"{name}_squares"][index] + gradient**2
            self.parts[f"{name}_squares"][index] = squared_grad_sum
            self.parts[name][index] -= (
                LEARNING_RATES[name] * gradient / np.sqrt(squared_grad_sum + 0.1)
            )

        # Weight updates by step number, so early estimates decay without rescaling the whole table.
        self.parts["steps"] += 1
        rows, emission_counts = _sum_by_id(
            windows.ids[:, -self.shape.stride :].ravel(),
            responsibility,
            self.vocabulary,
        )
        emission_counts *= self.parts["steps"][0]
        self.parts["emitted"][rows] += emission_counts
        self._totals += np.ones(len(rows), emission_counts.dtype) @ emission_counts

    def gradients(
        self, windows: Windows
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Return the parameter gradients, input gradients and per-token mixture responsibilities."""
        params = self.parts
        activations = self._forward(windows)
        batch_shape = (len(activations.inputs), self.shape.stride, -1)
        target_mask = windows.counts.reshape(-1, 1).astype(self.state.dtype)
        responsibility = np.multiply(
            activations.joint,
            target_mask / (_row_sums(activations.joint) + 1e-35),
            out=activations.joint,
        )
        grad_logits = np.multiply(
            activations.gates,
            target_mask / _row_sums(activations.gates),
            out=activations.gates,
        )
        grad_logits -= responsibility

        grad_context = (grad_logits @ params["value"].T).reshape(batch_shape)
        grad_scores = grad_context @ activations.inputs.swapaxes(1, 2)
        grad_scores -= _row_sums(
            grad_context * activations.context.reshape(batch_shape)
        )
        grad_scores *= activations.attention
        grad_queries = (grad_scores @ activations.inputs).reshape(-1, self.shape.width)
        grad_inputs = (
            activations.attention.swapaxes(1, 2) @ grad_context
            + grad_scores.swapaxes(1, 2) @ activations.queries
        )
        grad_recent = (
            grad_logits @ params["residual"].T + grad_queries @ params["query"].T
        )
        grad_inputs[:, -self.shape.stride :] += grad_recent.reshape(batch_shape)

        grad_distance = np.bincount(
            np.maximum(self._distances, 0).ravel(), grad_scores.sum(axis=0).ravel()
        )
        gradients = {
            "query": activations.recent.T @ grad_queries,
            "distance": grad_distance,
            "value": activations.context.T @ grad_logits,
            "residual": activations.recent.T @ grad_logits,
        }
        return gradients, grad_inputs.reshape(-1, self.shape.width), responsibility

    def _forward(self, windows: Windows) -> _ForwardPass:
        params = self.parts
        width = self.shape.width
        stride = self.shape.stride
        inputs = params["embedding"].take(windows.ids[:, :-1], axis=0)
        recent = inputs[:, -stride:].reshape(-1, width)
        queries = (recent @ params["query"]).reshape(-1, stride, width)
        causal_bias = np.exp(params["distance"])[self._distances] * (
            self._distances >= 0
        )
        attention = _unnormalised_softmax(queries @ inputs.swapaxes(1, 2))
        attention *= causal_bias
        attention *= 1 / _row_sums(attention)
        context = (attention @ inputs).reshape(-1, width)

        logits = recent @ params["residual"]
        logits += context @ params["value"]
        gates = _unnormalised_softmax(logits)
        joint = (
            params["emitted"]
            .take(windows.ids[:, -stride:], axis=0)
            .reshape(len(inputs), -1)
        )
        joint *= np.tile(1 / self._totals, stride).astype(joint.dtype)
        joint *= gates.reshape(joint.shape)
        return _ForwardPass(
            inputs,
            recent,
            queries,
            attention,
            context,
            gates,
            joint.reshape(gates.shape),
        )

    def _initialise(self) -> None:
        rng, params = np.random.default_rng(0), self.parts
        for name, std in (
            ("embedding", 0.3),
            ("query", 0.05),
            ("value", 0.1),
            ("residual", 0.5),
        ):
            params[name][:] = rng.normal(0, std, params[name].shape)
        params["distance"][:] = -0.5 * np.abs(np.arange(self.shape.window) - 1)
        params["emitted"][:] = rng.lognormal(-7, 1, params["emitted"].shape)


def _unnormalised_softmax(logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate ``logits`` in place to get unnormalised softmax weights."""
    weights = np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)
    if _HAS_VECTOR_EXP:
        return np.exp(weights, out=weights)
    weights *= 2.0**-_SQUARINGS
    weights += 1
    for _ in range(_SQUARINGS):
        np.square(weights, out=weights)
    return weights


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis, keeping the dimension. On a short axis, a matrix product is faster than a reduction."""
    length = values.shape[-1]
    return (values.reshape(-1, length) @ np.ones(length, values.dtype)).reshape(
        *values.shape[:-1], 1
    )


def _sum_by_id(
    ids: np.ndarray, values: np.ndarray, vocabulary: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the rows of ``values`` by id, and return the unique ids and their sums."""
    is_present = np.zeros(vocabulary, bool)
    id_to_row = np.empty(vocabulary, np.intp)
    is_present[ids] = True
    unique_ids = np.flatnonzero(is_present)
    id_to_row[unique_ids] = np.arange(len(unique_ids))
    # View adjacent column pairs as complex numbers to scatter-add two columns at a time.
    packed_values = (
        values
        if values.shape[1] % 2
        else values.view(np.result_type(values, np.complex64))
    )
    sums = np.zeros((len(unique_ids), packed_values.shape[1]), packed_values.dtype)
    scatter_indices = (
        np.arange(sums.size).reshape(sums.shape).take(id_to_row.take(ids), axis=0)
    )
    np.add.at(sums.ravel(), scatter_indices.ravel(), packed_values.ravel())
    return unique_ids, sums.view(values.dtype)
