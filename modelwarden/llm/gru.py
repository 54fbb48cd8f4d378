"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

The network maps each window, a sequence of input vectors, to one logit (Cho et al., 2014; Yang et al., 2016). Arrays
have shape (step, direction, feature, window), so that every operation is vectorised across windows.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights, with signs chosen so a positive first feature increases attention and the logit."""

    def scaled_normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    input_weights = scaled_normal(2, 3 * hidden_size, input_size)
    input_weights[..., 0] = np.abs(input_weights[..., 0])
    return {
        "input": input_weights,
        "recurrent": scaled_normal(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": np.abs(scaled_normal(2 * hidden_size)),
        "output": np.abs(scaled_normal(2 * hidden_size)),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


@dataclass(frozen=True)
class ForwardPass:
    """Logits and activations cached for backpropagation. `gates` holds the reset, update and candidate terms."""

    logits: np.ndarray
    inputs: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    joined: np.ndarray
    attention: np.ndarray


def forward(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> ForwardPass:
    """Run the forward pass on `inputs` (step, feature, window), ignoring steps where `mask` (step, window) is false."""
    num_steps, _, num_windows = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    inputs, update_mask = _stack_directions(inputs, inputs), _stack_directions(
        mask, mask
    )[:, :, None].astype(inputs.dtype)
    states = np.zeros((num_steps + 1, 2, hidden_size, num_windows), inputs.dtype)
    gates = []
    for step in range(num_steps):
        input_proj = weights["input"] @ inputs[step]
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gate_values = sigmoid(
            input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
        )
        reset = gate_values[:, :hidden_size]
        update = gate_values[:, hidden_size:] * update_mask[step]
        gated_hidden = reset * hidden_proj[:, -hidden_size:]
        candidate = np.tanh(input_proj[:, -hidden_size:] + gated_hidden)
        np.add(states[step], update * (candidate - states[step]), out=states[step + 1])
        gates.append((reset, update, candidate, gated_hidden))

    concat_states = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = np.where(mask, weights["attention"] @ concat_states, -1e9)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ concat_states)).sum(axis=0) + weights[
        "output_bias"
    ]
    return ForwardPass(logits, inputs, gates, states, concat_states, attention)


def backward(
    weights: Weights, cache: ForwardPass, grad_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate `grad_logits` and return the loss gradients with respect to the weights and the inputs."""
    hidden_size = weights["recurrent"].shape[-1]
    grad_values = cache.attention * grad_logits
    grad_scores = grad_values * (
        weights["output"] @ cache.joined - (cache.logits - weights["output_bias"])
    )
    grad_concat = np.stack(
        [weights["output"], weights["attention"]], axis=1
    ) @ np.stack([grad_values, grad_scores], axis=1)
    grad_states = _stack_directions(
        grad_concat[:, :hidden_size], grad_concat[:, hidden_size:]
    )

    gradients = {name: np.zeros_like(value) for name, value in weights.items()}
    gradients["output"] += np.einsum("sfw,sw->f", cache.joined, grad_values)
    gradients["attention"] += np.einsum("sfw,sw->f", cache.joined, grad_scores)
    gradients["output_bias"] += grad_logits.sum()
    grad_inputs = np.empty_like(cache.inputs)
    grad_hidden = 0
    for step, (reset, update, candidate, gated_hidden) in reversed(
        list(enumerate(cache.gates))
    ):
        grad_hidden = grad_hidden + grad_states[step]
        gated_grad = grad_hidden * update
        grad_candidate = gated_grad * (1 - candidate * candidate)
        grad_update = gated_grad * (1 - update) * (candidate - cache.states[step])
        grad_gates = np.concatenate(
            [grad_candidate * gated_hidden * (1 - reset), grad_update, grad_candidate],
            axis=1,
        )
        gradients["input"] += grad_gates @ cache.inputs[step].mT
        gradients["gate_bias"] += grad_gates.sum(axis=2, keepdims=True)
        grad_inputs[step] = weights["input"].mT @ grad_gates
        grad_gates[:, -hidden_size:] *= reset
        gradients["recurrent"] += grad_gates @ cache.states[step].mT
        grad_hidden = grad_hidden - gated_grad + weights["recurrent"].mT @ grad_gates
    return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]


def _stack_directions(forward_seq: np.ndarray, backward_seq: np.ndarray) -> np.ndarray:
    return np.stack([forward_seq, backward_seq[::-1]], axis=1)
