"""Forward and backward passes for a bidirectional GRU with attention pooling.

The cell follows Cho et al. (2014) and the pooling follows Yang et al. (2016). Arrays have shape
(step, feature, window), so every operation is vectorized across windows.
"""

import numpy as np

from lakeload.llm.learning import Weights, sigmoid

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}
_PADDING_LOGIT = -1e4


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize weights for ``input_size`` features and ``hidden_size`` units per direction."""

    def init_matrix(rows: int, columns: int) -> np.ndarray:
        return rng.normal(0, columns**-0.5, (rows, columns))

    weights = {
        "attention": init_matrix(hidden_size, 2 * hidden_size),
        "context": init_matrix(1, hidden_size),
        "output": init_matrix(1, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = init_matrix(3 * hidden_size, input_size)
        weights[f"{direction}_state"] = init_matrix(3 * hidden_size, hidden_size) / 2
        weights[f"{direction}_bias"] = np.zeros((3 * hidden_size, 1))
    return {name: weight.astype(np.float32) for name, weight in weights.items()}


class ForwardPass:
    """A forward pass over a batch of windows. ``logits`` holds one value per window.

    The ``is_word`` mask is false at padded positions, so padding does not affect the output.
    """

    def __init__(
        self, weights: Weights, inputs: np.ndarray, is_word: np.ndarray
    ) -> None:
        self._weights, self._inputs = weights, inputs
        self._gates = {direction: [] for direction in _DIRECTIONS}
        mask = is_word.astype(inputs.dtype)
        self._states = np.concatenate(
            [self._recur(direction, mask) for direction in _DIRECTIONS], axis=1
        )
        self._keys = np.tanh(weights["attention"] @ self._states)
        scores = np.where(
            is_word, (weights["context"] @ self._keys)[:, 0], _PADDING_LOGIT
        )
        exp_scores = np.exp(scores - scores.max(axis=0))
        self._focus = exp_scores / exp_scores.sum(axis=0)
        self._pooled = np.einsum("tw,tfw->fw", self._focus, self._states)
        self.logits = (weights["output"] @ self._pooled)[0] + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the weight and input gradients."""
        weights = self._weights
        states = self._states
        attention = self._focus
        grad_pooled = weights["output"].T * grad_logits
        grad_attention = np.einsum("fw,tfw->tw", grad_pooled, states)
        grad_scores = (
            attention * (grad_attention - (attention * grad_attention).sum(axis=0))
        )[:, None]
        grad_keys = weights["context"].T * grad_scores * (1 - self._keys**2)
        grad_states = (
            attention[:, None] * grad_pooled + weights["attention"].T @ grad_keys
        )
        gradients = {
            "output": (self._pooled @ grad_logits)[None],
            "output_bias": grad_logits.sum(keepdims=True),
            "context": _outer_sum(grad_scores, self._keys),
            "attention": _outer_sum(grad_keys, states),
        }
        grad_inputs = sum(
            self._unroll(direction, grad, gradients)
            for direction, grad in zip(
                _DIRECTIONS, np.split(grad_states, 2, axis=1), strict=True
            )
        )
        return gradients, grad_inputs

    def _recur(self, direction: str, mask: np.ndarray) -> np.ndarray:
        order = _DIRECTIONS[direction]
        state_weights = self._weights[f"{direction}_state"]
        input_weights = self._weights[f"{direction}_input"]
        bias = self._weights[f"{direction}_bias"]
        units = state_weights.shape[1]
        states = np.empty((len(mask), units, mask.shape[1]), mask.dtype)
        state = np.zeros_like(states[0])
        for step in range(len(mask))[order]:
            input_proj = input_weights @ self._inputs[step] + bias
            state_proj = state_weights @ state
            gates = sigmoid(input_proj[units:] + state_proj[units:])
            reset = gates[:units]
            update = gates[units:] * mask[step]
            candidate = np.tanh(input_proj[:units] + reset * state_proj[:units])
            self._gates[direction].append(
                (step, state, reset, update, candidate, state_proj[:units])
            )
            state = states[step] = state + update * (candidate - state)
        return states

    def _unroll(
        self, direction: str, grad_states: np.ndarray, gradients: Weights
    ) -> np.ndarray:
        state_weights = self._weights[f"{direction}_state"]
        steps, units, windows = grad_states.shape
        grad_input_proj = np.empty((steps, 3 * units, windows), grad_states.dtype)
        grad_state_weights = np.zeros_like(state_weights)
        grad_carry = 0
        for step, prev_state, reset, update, candidate, state_proj in reversed(
            self._gates[direction]
        ):
            grad_state = grad_states[step] + grad_carry
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_reset = grad_candidate * state_proj * reset * (1 - reset)
            grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
            grad_input_proj[step] = np.concatenate(
                [grad_candidate, grad_reset, grad_update]
            )
            grad_state_proj = np.concatenate(
                [grad_candidate * reset, grad_reset, grad_update]
            )
            grad_state_weights += grad_state_proj @ prev_state.T
            grad_carry = grad_state * (1 - update) + state_weights.T @ grad_state_proj
        gradients[f"{direction}_state"] = grad_state_weights
        gradients[f"{direction}_input"] = _outer_sum(grad_input_proj, self._inputs)
        gradients[f"{direction}_bias"] = grad_input_proj.sum(axis=(0, 2))[:, None]
        return self._weights[f"{direction}_input"].T @ grad_input_proj


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.transpose(0, 2, 1)).sum(axis=0)
