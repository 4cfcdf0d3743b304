"""A NumPy implementation of a bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

Shape notation: T time steps, W windows, D the two directions, G the reset gate, update gate and candidate,
H hidden units and C classes.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8. Its input weights stay zero, so the hidden state stays zero through leading padding.
PAD = 0xFF
ADAM_DECAYS = 0.9, 0.99
MAX_GRADIENT_NORM = 1.0


class ByteGru(NamedTuple):
    """GRU weights: ``inputs`` (G, D, byte, H), ``recurrent`` (G, D, H, H), ``output`` (D, C, H) and ``bias`` (C, 1)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_classes: int, n_hidden: int, rng: np.random.Generator
    ) -> "ByteGru":
        shapes = (
            (3, 2, 256, n_hidden),
            (3, 2, n_hidden, n_hidden),
            (2, n_classes, n_hidden),
            (n_classes, 1),
        )
        network = cls(
            *(
                rng.normal(0, 0.5 / n_hidden**0.5, shape).astype(np.float32)
                for shape in shapes
            )
        )
        # Bias the update gates towards keeping the state, so gradients propagate far back from the start of training.
        network.inputs[1] -= 0.5
        network.inputs[:, :, PAD] = 0
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities (T, C, W) for the input bytes (W, T), with zeros at padded positions."""
        return self._softmax(windows, (step[0] for step in self._run(windows)))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute the gradient of the mean per-byte cross-entropy loss by backpropagation through time."""
        states, gates, candidates, hidden_proj = map(np.stack, zip(*self._run(windows)))
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        d_logits = self._softmax(windows, states)
        valid_mask = windows.T != PAD
        d_logits[:, labels, np.arange(len(windows))] -= valid_mask
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1) / int(valid_mask.sum())
        d_from_output = d_logits.swapaxes(2, 3) @ self.output

        reset, update = gates.swapaxes(0, 1)
        candidate_deriv = update * (1 - candidates**2)
        reset_deriv = candidate_deriv * hidden_proj * 2 * reset * (1 - reset)
        update_deriv = (candidates - prev_states) * 2 * update * (1 - update)
        hidden_proj_deriv = np.stack(
            [reset_deriv, update_deriv, candidate_deriv * reset], axis=1
        )
        d_states, d_from_next = np.empty_like(states), 0
        for t in reversed(range(len(states))):
            d_states[t] = d_state = d_from_output[t] + d_from_next
            d_from_next = d_state * (1 - update[t]) + (
                d_state * hidden_proj_deriv[t] @ self.recurrent.mT
            ).sum(axis=0)

        d_input_proj = d_states[:, None] * np.stack(
            [reset_deriv, update_deriv, candidate_deriv], axis=1
        )
        rows = self._input_rows(windows).ravel()
        d_units = d_input_proj.reshape(-1, d_input_proj.shape[-1]).T
        d_inputs = np.stack(
            [np.bincount(rows, d, 3 * 2 * 256) for d in d_units], axis=1
        ).reshape(self.inputs.shape)
        d_inputs[:, :, PAD] = 0
        d_recurrent = (
            prev_states[:, None].mT @ (d_states[:, None] * hidden_proj_deriv)
        ).sum(axis=0)
        return ByteGru(
            d_inputs,
            d_recurrent,
            (d_logits @ states).sum(axis=0),
            d_logits[:, 0].sum(axis=(0, 2))[:, None],
        )

    def trained(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> "ByteGru":
        """Return a copy trained with one Adam step per learning rate, on successive (windows, labels) batches."""
        network = ByteGru(*(weights.copy() for weights in self))
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self] for _ in ADAM_DECAYS
        )
        beta1, beta2 = ADAM_DECAYS
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
            gradients = network.gradients(*batch)
            clip_factor = max(
                1,
                sum((gradient**2).sum() for gradient in gradients) ** 0.5
                / MAX_GRADIENT_NORM,
            )
            for weights, gradient, m, v in zip(
                network, gradients, first_moments, second_moments
            ):
                m += (1 - beta1) * (gradient / clip_factor - m)
                v += (1 - beta2) * ((gradient / clip_factor) ** 2 - v)
                weights -= (
                    lr * m / (1 - beta1**step) / (np.sqrt(v / (1 - beta2**step)) + 1e-8)
                )
        return network

    @staticmethod
    def _input_rows(windows: np.ndarray) -> np.ndarray:
        """Return each byte's row index into the flattened ``inputs``: (T, G, D, W), the second direction reversed."""
        bidirectional = np.stack([windows.T, windows.T[::-1]], axis=1)
        return np.add(
            bidirectional[:, None], 256 * np.arange(3 * 2).reshape(3, 2, 1), order="C"
        )

    def _run(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's new state (D, W, H), both gates, the candidate and the candidate's recurrent projection."""
        n_hidden = self.inputs.shape[-1]
        inputs = self.inputs.reshape(-1, n_hidden)
        state = np.zeros((2, len(windows), n_hidden), self.inputs.dtype)
        for rows in self._input_rows(windows):
            input_proj = inputs.take(rows, axis=0)
            hidden_proj = state @ self.recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            # (1 + tanh x) / 2 equals sigmoid(2x) and is much faster to compute.
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[0] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state = state + gates[1] * (candidate - state)
            yield state, gates, candidate, hidden_proj[2]

    def _softmax(self, windows: np.ndarray, states: Iterable[np.ndarray]) -> np.ndarray:
        direction_logits = np.stack([self.output @ state.mT for state in states])
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * ((windows.T != PAD) / exp_logits.sum(axis=1))[:, None]
