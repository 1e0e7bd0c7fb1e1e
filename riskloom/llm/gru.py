"""A bidirectional GRU (Cho et al., 2014) with attention pooling that outputs one logit per window.

Arrays are laid out as (step, direction, unit, window). Both directions are computed in one matrix
product, and every operation is vectorized over thousands of windows, so the loop over time steps
adds little overhead.
"""

from typing import NamedTuple

import numpy as np

from riskloom.llm.learning import Weights, random_weights, sigmoid


class _StepCache(NamedTuple):
    """Forward-pass values of one time step, saved for backpropagation."""

    inputs: np.ndarray
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


def init_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> Weights:
    return {
        "input": random_weights(rng, 2, 3 * hidden_size, input_size),
        "recurrent": 0.5 * random_weights(rng, 2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        # Row 0 projects hidden states to attention scores, and row 1 to readout values.
        "heads": random_weights(rng, 2, 2 * hidden_size),
        "bias": np.zeros(1, np.float32),
    }


def compute_window_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Compute logits for (step, feature, window) ``inputs``, attending only where ``mask`` is true."""
    return _attention_pool(weights, _compute_hidden_states(weights, inputs), mask)[0]


def compute_loss_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the windows' mean log loss with respect to the weights and inputs."""
    tape: list[_StepCache] = []
    states = _compute_hidden_states(weights, inputs, tape)
    logits, attention, readouts = _attention_pool(weights, states, mask)
    d_logits = (sigmoid(logits) - labels) / len(labels)
    d_readouts = attention * d_logits
    d_heads = np.stack(
        [d_readouts * (readouts + weights["bias"] - logits), d_readouts], axis=1
    )
    gradients = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "gate_bias")
    }
    gradients |= {
        "heads": (d_heads @ _transpose(states)).sum(axis=0),
        "bias": d_logits.sum(keepdims=True),
    }

    d_forward, d_backward = np.split(weights["heads"].T @ d_heads, 2, axis=1)
    d_inputs = np.zeros(inputs.shape, inputs.dtype)
    d_state = 0
    for t, step in reversed(list(enumerate(tape))):
        d_state = d_state + np.stack([d_forward[t], d_backward[~t]])
        d_candidate = d_state * (1 - step.update) * (1 - step.proposal**2)
        d_update = (
            d_state * (step.before - step.proposal) * step.update * (1 - step.update)
        )
        d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate(
            [d_update, d_reset, d_candidate * step.reset], axis=1
        )
        gradients["input"] += d_input_proj @ _transpose(step.inputs)
        gradients["recurrent"] += d_hidden_proj @ _transpose(step.before)
        gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
        for position, d_input in zip(
            (t, ~t), _transpose(weights["input"]) @ d_input_proj
        ):
            d_inputs[position] += d_input
        d_state = (
            d_state * step.update + _transpose(weights["recurrent"]) @ d_hidden_proj
        )
    return gradients, d_inputs


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, tape: list[_StepCache] | None = None
) -> np.ndarray:
    """Return the hidden states of both directions at every position, shaped (step, unit, window)."""
    num_steps, _, num_windows = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    states = np.empty((num_steps, 2 * hidden_size, num_windows), inputs.dtype)
    state = np.zeros((2, hidden_size, num_windows), inputs.dtype)
    for t in range(num_steps):
        step_inputs = inputs[[t, ~t]]
        input_proj = weights["input"] @ step_inputs
        hidden_proj = weights["recurrent"] @ state
        input_proj += weights["gate_bias"]
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate_hidden_proj = hidden_proj[:, -hidden_size:]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * candidate_hidden_proj
        )
        if tape is not None:
            tape.append(
                _StepCache(
                    step_inputs, state, update, reset, candidate_hidden_proj, candidate
                )
            )
        state = candidate + update * (state - candidate)
        states[t, :hidden_size], states[~t, hidden_size:] = state
    return states


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Attention-pool the per-step readouts. The readout is linear, so this equals pooling states first."""
    scores, readouts = (weights["heads"] @ states).transpose(1, 0, 2)
    scores = np.where(mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return (attention * readouts).sum(axis=0) + weights["bias"], attention, readouts


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(-1, -2)
