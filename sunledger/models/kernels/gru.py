"""A gated recurrent unit (Cho et al., 2014) over the time slots of a day.

At each slot it takes the inverter's recent and long-term power for that slot, and predicts a correction to the recent
mean as a fraction of the peak. An untrained network thus forecasts the mean profile, and night slots stay at zero.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

HIDDEN_SIZE = 12
INPUT_SIZE = 8


class DayBatch(NamedTuple):
    """A batch of inverter days, normalized by each inverter's recent peak.

    Arrays have shape (slot, day) or (slot, feature, day), so each time step operates on contiguous memory.
    """

    inputs: np.ndarray
    mean: np.ndarray
    peak: np.ndarray
    scale: np.ndarray


def matrix(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Stack a column of equal-length arrays as the rows of a matrix, with NaN for missing values."""
    return np.array(list(arrays), dtype=float)


def encode(
    histories: Iterable[np.ndarray],
    irradiations: Iterable[np.ndarray],
    baselines: Iterable[np.ndarray],
) -> DayBatch:
    """Encode power histories (recent daily profiles, concatenated newest first) and the latest day's irradiation.

    The baseline profile is the mean of all earlier days. It imputes slots that are missing from every recent day.
    """
    irradiation = matrix(irradiations)
    baseline = np.nan_to_num(matrix(baselines))
    history = matrix(histories).reshape(len(irradiation), -1, irradiation.shape[1])
    is_observed = ~np.isnan(history)
    power = np.nan_to_num(history)
    scale = np.maximum(np.abs(power).max(axis=1), np.abs(baseline)).max(
        axis=1, initial=1.0
    )
    power /= scale[:, None, None]
    baseline /= scale[:, None]
    mean = np.where(
        is_observed.any(axis=1),
        power.sum(axis=1) / np.maximum(is_observed.sum(axis=1), 1),
        baseline,
    )
    peak = np.maximum(power.max(axis=1), baseline)
    deviations = np.where(is_observed, power - mean[:, None], 0.0)
    clipped_irradiation = np.clip(np.nan_to_num(irradiation), 0.0, 2.0)
    recent_deviations = deviations[:, 0], deviations[:, 1:2].sum(axis=1)
    features = [
        mean,
        peak,
        *recent_deviations,
        baseline - mean,
        is_observed.mean(axis=1),
        clipped_irradiation,
        np.ones_like(mean),
    ]
    return DayBatch(
        *map(
            np.ascontiguousarray,
            (np.moveaxis(np.stack(features), 2, 0), mean.T, peak.T),
        ),
        scale
    )


def initial_weights(seed: int) -> np.ndarray:
    gate_weights = np.random.default_rng(seed).normal(
        0.0, HIDDEN_SIZE**-0.5, (INPUT_SIZE + HIDDEN_SIZE) * 3 * HIDDEN_SIZE
    )
    return np.concatenate([gate_weights, np.zeros(HIDDEN_SIZE)])


def _unpack_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the input, recurrent and output weights as views of the flat weight vector."""
    gate_weights = weights[:-HIDDEN_SIZE].reshape(
        INPUT_SIZE + HIDDEN_SIZE, 3 * HIDDEN_SIZE
    )
    return gate_weights[:INPUT_SIZE], gate_weights[INPUT_SIZE:], weights[-HIDDEN_SIZE:]


def _forward(
    weights: np.ndarray, batch: DayBatch
) -> tuple[np.ndarray, np.ndarray, list]:
    w_input, w_hidden, w_output = _unpack_weights(weights)
    states = np.zeros((len(batch.inputs) + 1, HIDDEN_SIZE, len(batch.scale)))
    activations = []
    for inputs, state, next_state in zip(batch.inputs, states, states[1:]):
        input_proj = w_input.T @ inputs
        hidden_proj = w_hidden.T @ state
        gates = 0.5 + 0.5 * np.tanh(
            0.5 * (input_proj[:-HIDDEN_SIZE] + hidden_proj[:-HIDDEN_SIZE])
        )
        reset = gates[:HIDDEN_SIZE]
        update = gates[HIDDEN_SIZE:]
        candidate_proj = hidden_proj[-HIDDEN_SIZE:].copy()
        candidate = np.tanh(input_proj[-HIDDEN_SIZE:] + reset * candidate_proj)
        activations.append((state, reset, update, candidate_proj, candidate))
        np.add(candidate, update * (state - candidate), out=next_state)
    return batch.mean + batch.peak * (w_output @ states[1:]), states[1:], activations


def forecast(weights: np.ndarray, batch: DayBatch) -> np.ndarray:
    """Return predicted power with shape (day, slot), in the same units as the history."""
    return (_forward(weights, batch)[0] * batch.scale).T


def loss_and_gradient(
    weights: np.ndarray, batch: DayBatch, observed: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the Huber loss over observed slots, and its gradient by backpropagation through time."""
    predicted, states, activations = _forward(weights, batch)
    error = np.nan_to_num(predicted - observed.T / batch.scale)
    clipped_error = np.clip(error, -1.0, 1.0)
    d_output = clipped_error * batch.peak / error.size

    _, w_hidden, w_output = _unpack_weights(weights)
    gradient = np.zeros_like(weights)
    dw_input, dw_hidden, dw_output = _unpack_weights(gradient)
    dw_output += np.einsum("sd,shd->h", d_output, states)
    d_state = np.zeros_like(states[0])
    for slot in reversed(range(len(activations))):
        prev_state, reset, update, candidate_proj, candidate = activations[slot]
        d_state = d_state + d_output[slot] * w_output[:, None]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_proj = np.vstack([d_reset, d_update, d_candidate])
        dw_input += batch.inputs[slot] @ d_proj.T
        d_proj[-HIDDEN_SIZE:] *= reset
        dw_hidden += prev_state @ d_proj.T
        d_state = d_state * update + w_hidden @ d_proj
    return float(np.mean(clipped_error * (error - clipped_error / 2))), gradient


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015), which holds the weights it updates."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self._momentum = np.zeros_like(weights)
        self._energy = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._momentum = 0.8 * self._momentum + 0.2 * gradient
        self._energy = 0.999 * self._energy + 0.001 * gradient**2
        m_hat = self._momentum / (1 - 0.8**self._steps)
        v_hat = self._energy / (1 - 0.999**self._steps)
        self.weights = self.weights - learning_rate * m_hat / (np.sqrt(v_hat) + 1e-8)
