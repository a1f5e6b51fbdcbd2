"""A small bidirectional GRU (Cho et al., 2014) that labels every byte of a window.

The activation is softsign, ``x / (1 + |x|)``, which numpy computes four times as fast as ``tanh``. Arrays have shape
``[time, unit, window]``, so that every time step operates on long contiguous rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from linefill.llm.optimizer import Adam

# Token that pads a window past the end of its text. It leaves the hidden state unchanged and gets no label.
PADDING = 256
_DIRECTIONS = (slice(None), slice(None, None, -1))


@dataclass(frozen=True)
class ByteTagger:
    """GRU weights, forward direction first. Each direction's rows are its update gates, reset gates and candidates."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        units: int,
        n_labels: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "ByteTagger":
        """Initialize random weights, with the update gates biased towards keeping the previous hidden state."""
        inputs = rng.normal(0, 0.1, (2, 3 * units, PADDING + 1))
        inputs[:, :units] += 1
        inputs[:, :units, PADDING] = 1e20
        recurrent = rng.normal(0, units**-0.5, (2, 3 * units, units))
        outputs = rng.normal(0, units**-0.5, (2, n_labels, units))
        return cls(
            *(
                weights.astype(dtype)
                for weights in (inputs, recurrent, outputs, np.zeros((n_labels, 1)))
            )
        )

    def weights(self) -> list[np.ndarray]:
        """Return all weight arrays, in the same order as ``gradients``."""
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(
        self, tokens: np.ndarray, caches: Sequence[list | None] = (None, None)
    ) -> np.ndarray:
        """Return label probabilities as ``[time, label, window]`` for ``tokens[time, window]``; zero at padding."""
        logits = np.tile(self.bias, (len(tokens), 1, tokens.shape[1]))
        for direction, order in enumerate(_DIRECTIONS):
            self._run(direction, tokens[order], logits[order], caches[direction])
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits *= (tokens != PADDING)[:, None] / logits.sum(axis=1, keepdims=True)
        return logits

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, using each window's label at all its positions."""
        caches, mask = ([], []), tokens != PADDING
        d_logits = self.probabilities(tokens, caches)
        d_logits[:, labels, np.arange(len(labels))] -= mask
        d_logits /= mask.sum()
        grads_by_direction = (
            self._back_through_time(
                direction, tokens[order], d_logits[order], caches[direction]
            )
            for direction, order in enumerate(_DIRECTIONS)
        )
        return [
            *map(np.stack, zip(*grads_by_direction)),
            d_logits.sum(axis=(0, 2))[:, None],
        ]

    def train(
        self,
        next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        steps: int,
        lr: float = 0.1,
    ) -> None:
        """Train in place on ``steps`` batches of tokens and labels, with a linearly decaying learning rate."""
        optimizer = Adam(self.weights())
        for step in range(steps):
            optimizer.step(self.gradients(*next_batch()), lr * (1 - step / steps))

    def _run(
        self, direction: int, tokens: np.ndarray, logits: np.ndarray, cache: list | None
    ) -> None:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        outputs = self.outputs[direction]
        units = recurrent.shape[1]
        state = np.zeros((units, tokens.shape[1]), inputs.dtype)
        for step_tokens, step_logits in zip(tokens, logits):
            x_proj = inputs.take(step_tokens, axis=1)
            h_proj = recurrent @ state
            gates = x_proj[: 2 * units]
            candidate = x_proj[2 * units :]
            h_candidate = h_proj[2 * units :]
            gates += h_proj[: 2 * units]
            _activate_in_place(gates)
            gates *= 0.5
            gates += 0.5
            candidate += gates[units:] * h_candidate
            _activate_in_place(candidate)
            delta = state - candidate
            prev_state = state
            state = candidate + gates[:units] * delta
            step_logits += outputs @ state
            if cache is not None:
                cache.append((prev_state, state, gates, candidate, h_candidate, delta))

    def _back_through_time(
        self, direction: int, tokens: np.ndarray, d_logits: np.ndarray, cache: list
    ) -> tuple:
        prev_states, states, gates, candidate, h_candidate, delta = map(
            np.stack, zip(*cache)
        )
        update, reset = np.split(gates, 2, axis=1)
        # Local derivatives of each step's new state with respect to the candidate and gate pre-activations.
        d_candidate = (1 - update) * (1 - np.abs(candidate)) ** 2
        d_gates = (
            np.concatenate([delta, d_candidate * h_candidate], axis=1)
            * (1 - np.abs(2 * gates - 1)) ** 2
            / 2
        )
        d_x_proj = np.concatenate([d_gates, d_candidate], axis=1)
        d_h_proj = np.concatenate([d_gates, d_candidate * reset], axis=1)

        d_state_from_logits = self.outputs[direction].T @ d_logits
        d_state = np.zeros_like(states[0])
        for t in reversed(range(len(cache))):
            d_state += d_state_from_logits[t]
            d_state_tiled = np.concatenate([d_state] * 3)
            d_x_proj[t] *= d_state_tiled
            d_h_proj[t] *= d_state_tiled
            d_state = d_state * update[t] + self.recurrent[direction].T @ d_h_proj[t]

        grads_by_unit = d_x_proj.transpose(1, 0, 2).reshape(d_x_proj.shape[1], -1)
        flat_tokens = tokens.ravel()
        return (
            np.stack(
                [np.bincount(flat_tokens, row, PADDING + 1) for row in grads_by_unit]
            ),
            np.tensordot(d_h_proj, prev_states, axes=([0, 2], [0, 2])),
            np.tensordot(d_logits, states, axes=([0, 2], [0, 2])),
        )


def _activate_in_place(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale
