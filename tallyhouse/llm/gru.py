"""A bidirectional GRU for per-byte classification (Cho et al., 2014).

Batches are time-major: ``symbols`` has shape ``(time, batch)`` and holds byte values or ``PAD``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PAD = 256
_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


class Weights(NamedTuple):
    """Model parameters or their gradients. All except the bias are stored per direction."""

    inputs: np.ndarray  # (direction, gate, symbol, unit)
    recurrent: np.ndarray  # (direction, gate, unit, unit)
    outputs: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label, 1)


def init_weights(n_labels: int, hidden_size: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights. Padding zeroes the update gate, leaving the state unchanged."""
    inputs = rng.normal(0, 0.5, (2, 3, PAD + 1, hidden_size))
    inputs[:, _UPDATE] -= np.linspace(0, 3, hidden_size)
    inputs[:, _UPDATE, PAD] = -1e4
    recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
    outputs = rng.normal(0, hidden_size**-0.5, (2, n_labels, hidden_size))
    params = (inputs, recurrent, outputs, np.zeros((n_labels, 1)))
    return Weights(*(param.astype(np.float32) for param in params))


def _forward_steps(
    weights: Weights, direction: int, symbols: np.ndarray, states: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run the forward pass in one direction, filling ``states`` in place.

    Yields the previous state, gate activations and the candidate's recurrent term for each step.
    """
    order = _DIRECTIONS[direction]
    state = np.zeros_like(states[direction, 0])
    for step_symbols, new_state in zip(symbols[order], states[direction, order]):
        gates = weights.inputs[direction].take(step_symbols, axis=1)
        hidden_proj = state @ weights.recurrent[direction]
        sigmoid_gates = gates[:_CANDIDATE]
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        # Compute the sigmoid via tanh to avoid overflow.
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        update, reset, candidate = gates
        candidate += reset * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        np.subtract(candidate, state, out=new_state)
        new_state *= update
        new_state += state
        yield state, gates, hidden_proj[_CANDIDATE]
        state = new_state


def _allocate_states(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    return np.empty((2, *symbols.shape, weights.inputs.shape[-1]), weights.inputs.dtype)


def _softmax_layer(weights: Weights, states: np.ndarray) -> np.ndarray:
    flat_states = states.reshape(2, -1, states.shape[-1])
    scores = (
        weights.outputs[0] @ flat_states[0].T
        + weights.outputs[1] @ flat_states[1].T
        + weights.bias
    )
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores.reshape(-1, *states.shape[1:3])


def predict_position_probabilities(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return the label probabilities at each position, with shape ``(label, time, batch)``."""
    states = _allocate_states(weights, symbols)
    for direction in range(2):
        for _ in _forward_steps(weights, direction, symbols, states):
            pass
    return _softmax_layer(weights, states)


def _backprop_through_time(
    recurrent: np.ndarray,
    symbols: np.ndarray,
    activations: list,
    state_grads: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through one direction and return its input and recurrent weight gradients."""
    prev_states, gates, hidden_proj = map(np.stack, zip(*activations))
    update, reset, candidate = gates.swapaxes(0, 1)
    # Derivatives of the new state with respect to each gate's input and recurrent terms.
    d_candidate = update * (1 - candidate**2)
    d_update = (candidate - prev_states) * update * (1 - update)
    d_reset = d_candidate * hidden_proj * reset * (1 - reset)
    d_input = np.stack([d_update, d_reset, d_candidate])
    d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])

    grads = state_grads.copy()
    carry_gate = 1 - update
    recurrent_t = recurrent.swapaxes(1, 2).copy()
    for step in range(len(symbols) - 1, 0, -1):
        grads_via_gates = (d_hidden_proj[:, step] * grads[step]) @ recurrent_t
        grads[step - 1] += grads[step] * carry_gate[step] + grads_via_gates.sum(axis=0)

    hidden_size = prev_states.shape[-1]
    flat_indices = (
        symbols.astype(np.intp)[..., None] * hidden_size + np.arange(hidden_size)
    ).ravel()
    input_grads = [
        np.bincount(flat_indices, grad.ravel(), (PAD + 1) * hidden_size)
        for grad in d_input * grads
    ]
    return (
        np.reshape(input_grads, (3, PAD + 1, hidden_size)),
        prev_states.reshape(-1, hidden_size).T
        @ (d_hidden_proj * grads).reshape(3, -1, hidden_size),
    )


def compute_gradients(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy, using each sequence's label for all its bytes."""
    states = _allocate_states(weights, symbols)
    activations = [
        list(_forward_steps(weights, direction, symbols, states))
        for direction in range(2)
    ]
    logit_grads = _softmax_layer(weights, states)
    logit_grads[labels, :, np.arange(len(labels))] -= 1
    logit_grads *= (symbols != PAD) / np.count_nonzero(symbols != PAD)
    logit_grads = logit_grads.reshape(len(logit_grads), -1)
    state_grads = (logit_grads.T @ weights.outputs).reshape(states.shape)
    grads_by_direction = [
        _backprop_through_time(
            weights.recurrent[direction],
            symbols[order],
            activations[direction],
            state_grads[direction, order],
        )
        for direction, order in enumerate(_DIRECTIONS)
    ]
    input_grads, recurrent_grads = map(np.stack, zip(*grads_by_direction))
    output_grads = logit_grads @ states.reshape(2, -1, states.shape[-1])
    return Weights(
        input_grads,
        recurrent_grads,
        output_grads,
        logit_grads.sum(axis=1, keepdims=True),
    )


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    rates: Iterable[float],
) -> None:
    """Update ``weights`` in place with Adam, taking one step per ``(symbols, labels)`` batch."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (learning_rate, batch) in enumerate(zip(rates, batches), start=1):
        grads = compute_gradients(weights, *batch)
        clip_scale = 1 / max(1.0, sum(float((grad**2).sum()) for grad in grads) ** 0.5)
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad * clip_scale - m)
            v += 0.01 * ((grad * clip_scale) ** 2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
