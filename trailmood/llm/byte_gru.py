"""A bidirectional GRU for byte-level sequence labeling, implemented in NumPy.

Texts are batched as byte windows, one window per column, so each time step is a few vectorized
operations over many windows. Matrix multiplications also run one step at a time: larger ones would
be multithreaded, which makes them many times slower under CPU contention.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Padding token. Its update gate is closed, so it leaves the hidden state unchanged.
PAD = 256
_CLOSED_GATE_LOGIT = -30.0

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))

_STEPS_PER_VALIDATION = 50
_WINDOWS_PER_FORWARD_PASS = 192
# Minimum relative and absolute (nats) drop in validation loss; missing either counts as a plateau.
_LEAST_SHARE, _LEAST_NATS = 0.01, 0.003
_N_PLATEAUS, _SLOWDOWN = 3, 3


class Weights(NamedTuple):
    """Model parameters or their gradients. Axis 0 is the direction, except in ``bias``."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def init_weights(n_labels: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights. Each token has its own input embedding for every gate."""
    inputs = rng.normal(0, 0.1, (2, 3, PAD + 1, n_hidden))
    inputs[:, _UPDATE] -= 0.5
    inputs[:, _UPDATE, PAD] = _CLOSED_GATE_LOGIT
    recurrent = rng.normal(0, 0.3 / n_hidden**0.5, (2, 3, n_hidden, n_hidden))
    outputs = rng.normal(0, 0.1, (2, n_labels, n_hidden))
    params = (inputs, recurrent, outputs, np.zeros(n_labels))
    return Weights(*[param.astype(np.float32) for param in params])


def label_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (labels, steps, windows) for tokens of shape (steps, windows).

    All probabilities are 0 at padded positions.
    """
    states = [
        _forward_pass(weights, direction, windows[order])
        for direction, order in enumerate(_DIRECTIONS)
    ]
    return _apply_output_layer(weights, states, windows)


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean per-byte cross-entropy using backpropagation through time."""
    caches: list[list] = [[], []]
    states = [
        _forward_pass(weights, i, windows[order], caches[i])
        for i, order in enumerate(_DIRECTIONS)
    ]
    d_logits = _apply_output_layer(weights, states, windows)
    d_logits[labels, :, np.arange(len(labels))] -= (windows != PAD).T
    d_logits /= np.count_nonzero(windows != PAD)

    grads_by_direction = [
        _backward_pass(
            weights, i, windows[order], states[i], caches[i], d_logits[:, order]
        )
        for i, order in enumerate(_DIRECTIONS)
    ]
    return Weights(*map(np.stack, zip(*grads_by_direction)), d_logits.sum(axis=(1, 2)))


def mean_loss(weights: Weights, windows: np.ndarray, labels: np.ndarray) -> float:
    """Return the mean per-byte cross-entropy."""
    total_loss = 0.0
    for start in range(0, len(labels), _WINDOWS_PER_FORWARD_PASS):
        batch_slice = slice(start, start + _WINDOWS_PER_FORWARD_PASS)
        probs = label_probabilities(weights, windows[:, batch_slice])
        target_probs = np.take_along_axis(
            probs, labels[None, None, batch_slice], axis=0
        )[0]
        total_loss -= np.log(
            target_probs[windows[:, batch_slice] != PAD].clip(1e-30)
        ).sum(dtype=np.float64)
    return total_loss / np.count_nonzero(windows != PAD)


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    validation_data: tuple[np.ndarray, np.ndarray],
    learning_rate: float = 0.03,
) -> Weights:
    """Train on (windows, labels) batches using Adam, gradient clipping and early stopping.

    The learning rate is reduced whenever the validation loss plateaus, and the best weights are
    returned after the third plateau. The loss is bounded below, so no step limit is needed.
    """
    best_weights = weights
    best_loss = mean_loss(weights, *validation_data)
    n_plateaus = 0
    weights = Weights(*[param.copy() for param in weights])
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, batch in enumerate(batches, 1):
        grads = compute_gradients(weights, *batch)
        clip_divisor = max(1.0, sum(float((grad**2).sum()) for grad in grads) ** 0.5)
        bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        step_size = learning_rate / _SLOWDOWN**n_plateaus * bias_correction
        for param, grad, exp_avg, exp_avg_sq in zip(
            weights, grads, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad / clip_divisor - exp_avg)
            exp_avg_sq += 0.01 * ((grad / clip_divisor) ** 2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
        if step % _STEPS_PER_VALIDATION == 0:
            loss = mean_loss(weights, *validation_data)
            n_plateaus += not loss < best_loss - max(
                _LEAST_SHARE * best_loss, _LEAST_NATS
            )
            if loss < best_loss:
                best_weights = Weights(*[param.copy() for param in weights])
                best_loss = loss
            if n_plateaus == _N_PLATEAUS:
                break
    return best_weights


def _forward_pass(
    weights: Weights, direction: int, tokens: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the hidden state after each step, saving activations for backprop in ``cache``."""
    inputs = weights.inputs[direction]
    recurrent = weights.recurrent[direction]
    states = np.empty((*tokens.shape, inputs.shape[-1]), inputs.dtype)
    state = np.zeros_like(states[0])
    for step, step_tokens in enumerate(tokens):
        gates = inputs.take(step_tokens, axis=1, mode="clip")
        hidden_proj = state @ recurrent
        # The update and reset gates use (1 + tanh(x)) / 2, which equals sigmoid(2x).
        sigmoid_gates = gates[:_CANDIDATE]
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate = gates[_CANDIDATE]
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        if cache is not None:
            cache.append((state, gates, hidden_proj[_CANDIDATE]))
        delta = candidate - state
        delta *= gates[_UPDATE]
        state = np.add(state, delta, out=states[step])
    return states


def _backward_pass(
    weights: Weights,
    direction: int,
    tokens: np.ndarray,
    states: np.ndarray,
    cache: list,
    d_logits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the gradients of ``inputs``, ``recurrent`` and ``outputs`` for one direction."""
    recurrent = weights.recurrent[direction]
    d_logits = np.ascontiguousarray(d_logits.swapaxes(0, 1))
    d_state_from_output = d_logits.swapaxes(1, 2) @ weights.outputs[direction]
    d_gates = np.empty((3, *states.shape), states.dtype)
    d_recurrent = np.zeros_like(recurrent)
    d_state = np.zeros_like(states[0])
    for step in reversed(range(len(tokens))):
        prev_state, (update, reset, candidate), hidden_proj = cache[step]
        d_state = d_state + d_state_from_output[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * 2 * update * (1 - update)
        d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
        d_gates[:, step] = d_update, d_reset, d_candidate
        d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
        d_recurrent += prev_state.T @ d_hidden_proj
        d_state = d_state * (1 - update) + (
            d_hidden_proj @ recurrent.swapaxes(1, 2)
        ).sum(axis=0)

    order = np.argsort(tokens.ravel().astype(np.uint16), kind="stable")
    unique_tokens, starts = np.unique(tokens.ravel()[order], return_index=True)
    d_gates_by_token = d_gates.reshape(3, tokens.size, -1).take(order, axis=1)
    d_inputs = np.zeros_like(weights.inputs[direction])
    d_inputs[:, unique_tokens] = np.add.reduceat(d_gates_by_token, starts, axis=1)
    return d_inputs, d_recurrent, (d_logits @ states).sum(axis=0)


def _apply_output_layer(
    weights: Weights, states: list[np.ndarray], windows: np.ndarray
) -> np.ndarray:
    forward, backward = (
        w @ state.swapaxes(1, 2) for w, state in zip(weights.outputs, states)
    )
    scores = (forward + backward[::-1] + weights.bias[:, None]).swapaxes(0, 1)
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores *= (windows != PAD) / scores.sum(axis=0)
    return scores
