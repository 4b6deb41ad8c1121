"""A bidirectional LSTM in NumPy for binary sequence labelling."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

Weights = dict[str, np.ndarray]

_STEPS_PER_BATCH = 16_384


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    width: int, embedding_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise a dense layer, an LSTM cell per direction (input, forget, output, candidate gates) and an output layer."""
    weights = {
        "embed": rng.normal(0, 0.2, (width, embedding_size)),
        "embed_bias": np.zeros(embedding_size),
        "input": rng.normal(
            0, embedding_size**-0.5, (2, embedding_size, 4 * hidden_size)
        ),
        "recurrent": rng.normal(
            0, hidden_size**-0.5, (2, hidden_size, 4 * hidden_size)
        ),
        "gate_bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size), (2, 1, 1)),
        "read": rng.normal(0, 0.1, embedding_size + 2 * hidden_size),
        "read_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over a batch padded to shape `(step, sequence)`. Both directions are computed together."""

    def __init__(self, weights: Weights, sequences: Sequence[np.ndarray]):
        self.weights = weights
        lengths = np.array([len(sequence) for sequence in sequences])
        steps = np.arange(lengths.max())[:, None]
        self.real = steps < lengths
        self._mirror = (
            np.where(self.real, lengths - 1 - steps, steps),
            np.arange(len(lengths)),
        )
        self._inputs = self.padded(sequences)
        self._embedded = np.maximum(
            self._inputs @ weights["embed"] + weights["embed_bias"], 0
        )
        self._both = np.stack([self._embedded, self._embedded[self._mirror]], axis=1)

        hidden_size = weights["recurrent"].shape[1]
        self._gates = self._both @ weights["input"] + weights["gate_bias"]
        self._cells, self._hidden = np.zeros(
            (2, len(steps) + 1, 2, len(lengths), hidden_size), self._gates.dtype
        )
        for step, gates in enumerate(self._gates):
            gates += self._hidden[step] @ weights["recurrent"]
            gates[..., : 3 * hidden_size] = _sigmoid(gates[..., : 3 * hidden_size])
            gates[..., 3 * hidden_size :] = np.tanh(gates[..., 3 * hidden_size :])
            in_gate, forget_gate, out_gate, candidate = (
                gates[..., start : start + hidden_size]
                for start in range(0, 4 * hidden_size, hidden_size)
            )
            self._cells[step + 1] = (
                forget_gate * self._cells[step] + in_gate * candidate
            )
            self._hidden[step + 1] = out_gate * np.tanh(self._cells[step + 1])
        self._states = np.concatenate(
            [self._embedded, self._hidden[1:, 0], self._hidden[1:, 1][self._mirror]],
            axis=-1,
        )
        self.logits = self._states @ weights["read"] + weights["read_bias"]

    def padded(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        result = np.zeros(self.real.shape + sequences[0].shape[1:], np.float32)
        for i, sequence in enumerate(sequences):
            result[: len(sequence), i] = sequence
        return result

    def gradients(self, labels: Sequence[np.ndarray]) -> Weights:
        """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
        weights = self.weights
        hidden_size = self._hidden.shape[-1]
        d_logits = (
            (_sigmoid(self.logits) - self.padded(labels)) * self.real / self.real.sum()
        ).astype(self.logits.dtype)
        d_skip, d_forward, d_backward = np.split(
            d_logits[..., None] * weights["read"],
            [-2 * hidden_size, -hidden_size],
            axis=-1,
        )
        d_lstm_outputs = np.stack([d_forward, d_backward[self._mirror]], axis=1)

        in_gate, forget_gate, out_gate, candidate = np.split(self._gates, 4, axis=-1)
        tanh_cells = np.tanh(self._cells[1:])
        gate_derivatives = [
            candidate * in_gate * (1 - in_gate),
            self._cells[:-1] * forget_gate * (1 - forget_gate),
            tanh_cells * out_gate * (1 - out_gate),
        ]
        d_gates = np.concatenate(
            [*gate_derivatives, in_gate * (1 - candidate**2)], axis=-1
        )
        dh_dc = out_gate * (1 - tanh_cells**2)
        d_hidden = d_cell = 0
        for step in reversed(range(len(d_gates))):
            d_hidden = d_hidden + d_lstm_outputs[step]
            d_cell = d_cell + d_hidden * dh_dc[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=-1)
            d_hidden = d_gates[step] @ weights["recurrent"].swapaxes(1, 2)
            d_cell = d_cell * forget_gate[step]

        d_lstm_inputs = d_gates @ weights["input"].swapaxes(1, 2)
        d_embedded = (
            d_skip + d_lstm_inputs[:, 0] + d_lstm_inputs[:, 1][self._mirror]
        ) * (self._embedded > 0)
        return {
            "embed": np.tensordot(self._inputs, d_embedded, ([0, 1], [0, 1])),
            "embed_bias": d_embedded.sum((0, 1)),
            "input": (self._both.swapaxes(2, 3) @ d_gates).sum(0),
            "recurrent": (self._hidden[:-1].swapaxes(2, 3) @ d_gates).sum(0),
            "gate_bias": d_gates.sum((0, 2))[:, None],
            "read": np.tensordot(d_logits, self._states, 2),
            "read_bias": d_logits.sum()[None],
        }


def _batch_by_length(
    sequences: Sequence[np.ndarray], max_batch_size: int
) -> Iterator[list[int]]:
    """Yield the indices of non-empty sequences, batched by length to reduce padding and bound memory use."""
    batch = []
    for i in sorted(range(len(sequences)), key=lambda i: len(sequences[i])):
        if batch and (
            len(batch) == max_batch_size
            or (len(batch) + 1) * len(sequences[i]) > _STEPS_PER_BATCH
        ):
            yield batch
            batch = []
        if len(sequences[i]):
            batch.append(i)
    if batch:
        yield batch


def fit(
    sequences: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
    epochs: int,
    rng: np.random.Generator,
) -> Weights:
    """Train with Adam, decaying the learning rate linearly from 0.01 to zero."""
    weights = init_weights(sequences[0].shape[1], 32, 16, rng)
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    batches = list(_batch_by_length(sequences, 24))
    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    for step, batch_index in enumerate(batch_order, 1):
        forward = ForwardPass(weights, [sequences[i] for i in batches[batch_index]])
        learning_rate = (
            0.01
            * (1 - (step - 1) / len(batch_order))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in forward.gradients(
            [labels[i] for i in batches[batch_index]]
        ).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                learning_rate
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return weights


def predict(weights: Weights, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
    predictions = [np.zeros(0, bool)] * len(sequences)
    for batch in _batch_by_length(sequences, 256):
        logits = ForwardPass(weights, [sequences[i] for i in batch]).logits
        for column, i in enumerate(batch):
            predictions[i] = logits[: len(sequences[i]), column] > 0
    return predictions
