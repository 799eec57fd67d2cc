"""NumPy implementation of a single-layer gated recurrent unit (Cho et al., 2014) with one output per time step.

Runs inside Spark tasks, on one bounded batch of sequences at a time.
"""

from collections.abc import Sequence

import numpy as np

HIDDEN_UNITS = 12
BATCH_SIZE = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3

# Caps each residual's gradient so that outliers, such as crop failures or data entry errors, cannot dominate.
HUBER_DELTA = 0.2


def init_weights(input_size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(
        0, 0.1, (input_size + HIDDEN_UNITS) * 3 * HIDDEN_UNITS + HIDDEN_UNITS
    )


def pad_sequences(
    sequences: Sequence[Sequence[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded array of shape (step, sequence, feature) and a mask of the non-padding steps."""
    lengths = np.array([len(sequence) for sequence in sequences])
    mask = np.arange(lengths.max()) < lengths[:, None]
    padded = np.zeros((*mask.shape, len(sequences[0][0])))
    padded[mask] = [step for sequence in sequences for step in sequence]
    return padded.swapaxes(0, 1), mask.T


def predict(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return the output at each time step, with shape (step, sequence). Outputs never depend on later steps."""
    return _forward(weights, inputs)[0]


def compute_gradient(
    weights: np.ndarray, inputs: np.ndarray, mask: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the gradient of the mean Huber loss between each non-padding output and its sequence's target."""
    _, w_hidden, w_output = _unpack_weights(weights)
    predictions, cache = _forward(weights, inputs)
    d_outputs = (
        np.clip(predictions - targets, -HUBER_DELTA, HUBER_DELTA) * mask / mask.sum()
    )

    gradient = np.zeros_like(weights)
    d_w_input, d_w_hidden, d_w_output = _unpack_weights(gradient)
    d_h = np.zeros((inputs.shape[1], HIDDEN_UNITS))
    for x, d_output, (h_prev, update, reset, candidate_h_proj, candidate, h) in zip(
        inputs[::-1], d_outputs[::-1], cache[::-1]
    ):
        d_w_output += d_output @ h
        d_h = d_h + np.outer(d_output, w_output)
        d_candidate = d_h * (1 - update) * (1 - candidate**2)
        d_gates = [
            d_h * (h_prev - candidate) * update * (1 - update),
            d_candidate * candidate_h_proj * reset * (1 - reset),
        ]
        d_h_proj = np.hstack([*d_gates, d_candidate * reset])
        d_w_input += x.T @ np.hstack([*d_gates, d_candidate])
        d_w_hidden += h_prev.T @ d_h_proj
        d_h = d_h * update + d_h_proj @ w_hidden.T
    return gradient


def train_adam(
    weights: np.ndarray,
    inputs: np.ndarray,
    mask: np.ndarray,
    targets: np.ndarray,
    num_updates: int,
    seed: int,
) -> np.ndarray:
    """Return the weights after ``num_updates`` Adam updates, or more if needed to cover every sequence."""
    num_sequences = len(targets)
    num_updates = max(num_updates, -(-num_sequences // BATCH_SIZE))
    batches = np.resize(
        np.random.default_rng(seed).permutation(num_sequences),
        (num_updates, min(BATCH_SIZE, num_sequences)),
    )
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step, batch in enumerate(batches, start=1):
        gradient = (
            compute_gradient(weights, inputs[:, batch], mask[:, batch], targets[batch])
            + WEIGHT_DECAY * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - LEARNING_RATE * (1 - (step - 1) / num_updates) * direction
    return weights


def _unpack_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the input-to-gate, hidden-to-gate and output weights as views into ``weights``."""
    gate_weights = weights[:-HIDDEN_UNITS].reshape(-1, 3 * HIDDEN_UNITS)
    return (
        gate_weights[:-HIDDEN_UNITS],
        gate_weights[-HIDDEN_UNITS:],
        weights[-HIDDEN_UNITS:],
    )


def _forward(weights: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    w_input, w_hidden, w_output = _unpack_weights(weights)
    h_prev = np.zeros((inputs.shape[1], HIDDEN_UNITS))
    cache = []
    for x in inputs:
        x_proj, h_proj = np.hsplit(x @ w_input, 3), np.hsplit(h_prev @ w_hidden, 3)
        update, reset = (
            0.5 + 0.5 * np.tanh((x_proj[gate] + h_proj[gate]) / 2) for gate in (0, 1)
        )
        candidate = np.tanh(x_proj[2] + reset * h_proj[2])
        h = update * h_prev + (1 - update) * candidate
        cache.append((h_prev, update, reset, h_proj[2], candidate, h))
        h_prev = h
    return np.array([h @ w_output for *_, h in cache]), cache
