"""A bidirectional gated recurrent unit (GRU) network that classifies each byte of a window.

Windows are the columns of a matrix of byte values, so one step advances all of them. Gates use
(1 + tanh) / 2, which equals the sigmoid of twice the input and is faster to compute.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Padding symbol after the end of a text. It saturates the update gate, leaving the state unchanged.
PAD = 256

_UPDATE, _RESET, _PROPOSAL = range(3)


@dataclass
class GRUDirection:
    """Weights for one GRU direction: `inputs[gate, symbol]`, `recurrent[gate]` and `output`."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray

    @classmethod
    def random(
        cls, hidden: int, classes: int, rng: np.random.Generator, dtype: type
    ) -> Self:
        inputs = rng.normal(0, 0.1, (3, PAD + 1, hidden))
        inputs[_UPDATE] += np.linspace(-0.5, 1.5, hidden)
        inputs[_UPDATE, PAD] = 1e3
        recurrent = rng.normal(0, 0.5 / np.sqrt(hidden), (3, hidden, hidden))
        output = rng.normal(0, 1 / np.sqrt(hidden), (classes, hidden))
        return cls(inputs.astype(dtype), recurrent.astype(dtype), output.astype(dtype))

    def run(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return states shaped (position, window, unit), filling `cache` for `gradients`."""
        states = np.empty((*symbols.shape, self.output.shape[1]), self.output.dtype)
        state = np.zeros_like(states[0])
        for position, row in enumerate(symbols):
            gates = self.inputs.take(row, axis=1)
            hidden_proj = state @ self.recurrent
            sigmoid_gates = gates[:_PROPOSAL]
            candidate = gates[_PROPOSAL]
            sigmoid_gates += hidden_proj[:_PROPOSAL]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += gates[_RESET] * hidden_proj[_PROPOSAL]
            np.tanh(candidate, out=candidate)
            if cache is not None:
                cache.append((state, gates, hidden_proj[_PROPOSAL]))
            state = np.subtract(state, candidate, out=states[position])
            state *= gates[_UPDATE]
            state += candidate
        return states

    def logits(self, states: np.ndarray) -> np.ndarray:
        """Return this direction's contribution to the logits, shaped (class, position, window)."""
        return (self.output @ states.reshape(-1, states.shape[2]).T).reshape(
            -1, *states.shape[:2]
        )

    def gradients(
        self,
        symbols: np.ndarray,
        states: np.ndarray,
        cache: list,
        grad_logits: np.ndarray,
    ) -> list[np.ndarray]:
        """Compute the weight gradients from `grad_logits` by backpropagation through time."""
        grad_from_output = np.tensordot(grad_logits, self.output, (0, 0))
        grad_gates = np.empty((3, *states.shape), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = 0
        for position in reversed(range(len(symbols))):
            prev_state, (update, reset, candidate), hidden_proj = cache[position]
            grad_state = grad_state + grad_from_output[position]
            grad_step = grad_gates[:, position]
            grad_step[_PROPOSAL] = grad_state * (1 - update) * (1 - candidate**2)
            grad_step[_UPDATE] = (
                grad_state * (prev_state - candidate) * 2 * update * (1 - update)
            )
            grad_step[_RESET] = (
                grad_step[_PROPOSAL] * hidden_proj * 2 * reset * (1 - reset)
            )
            grad_hidden_proj = grad_step.copy()
            grad_hidden_proj[_PROPOSAL] *= reset
            grad_recurrent += prev_state.T @ grad_hidden_proj
            grad_state = grad_state * update + (
                grad_hidden_proj @ self.recurrent.mT
            ).sum(axis=0)
        hidden = states.shape[2]
        flat_idx = (
            symbols[..., None].astype(np.intp) * hidden + np.arange(hidden)
        ).ravel()
        grad_inputs = [
            np.bincount(flat_idx, grad.ravel(), (PAD + 1) * hidden)
            for grad in grad_gates
        ]
        grad_output = np.tensordot(grad_logits, states, 2)
        return [np.reshape(grad_inputs, self.inputs.shape), grad_recurrent, grad_output]


@dataclass
class ByteTagger:
    forward: GRUDirection
    backward: GRUDirection

    @classmethod
    def random(
        cls, hidden: int, classes: int, seed: int = 0, dtype: type = np.float32
    ) -> Self:
        rng = np.random.default_rng(seed)
        return cls(
            *(GRUDirection.random(hidden, classes, rng, dtype) for _ in range(2))
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        directions = (self.forward, self.backward)
        return [
            weights
            for gru in directions
            for weights in (gru.inputs, gru.recurrent, gru.output)
        ]

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return probabilities shaped (class, position, window), with zeros at padded positions."""
        return self._softmax(
            symbols, self.forward.run(symbols), self.backward.run(symbols[::-1])
        )

    def gradients(self, symbols: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
        """Return each parameter's mean cross-entropy gradient for `classes[position, window]`."""
        forward_cache, backward_cache = [], []
        forward_states = self.forward.run(symbols, forward_cache)
        backward_states = self.backward.run(symbols[::-1], backward_cache)
        grad_logits = self._softmax(symbols, forward_states, backward_states)
        non_padding = symbols != PAD
        grad_logits[classes[non_padding], *np.nonzero(non_padding)] -= 1
        grad_logits /= np.count_nonzero(non_padding)
        return [
            *self.forward.gradients(
                symbols, forward_states, forward_cache, grad_logits
            ),
            *self.backward.gradients(
                symbols[::-1], backward_states, backward_cache, grad_logits[:, ::-1]
            ),
        ]

    def _softmax(
        self,
        symbols: np.ndarray,
        forward_states: np.ndarray,
        backward_states: np.ndarray,
    ) -> np.ndarray:
        scores = (
            self.forward.logits(forward_states)
            + self.backward.logits(backward_states)[:, ::-1]
        )
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= (symbols != PAD) / scores.sum(axis=0)
        return scores
