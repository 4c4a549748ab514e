"""A bidirectional GRU with attention pooling that maps each window of vectors to one logit.

Internal arrays have trailing axes (units, windows), preceded by a direction axis so both directions run together.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from rankloom.llm.arrays import sigmoid


class AttentiveGru(NamedTuple):
    """Model weights or their gradients. The first three stack the update, reset and candidate units per direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def initial(
        cls,
        input_size: int,
        hidden_size: int,
        rng: np.random.Generator,
        dtype=np.float32,
    ) -> "AttentiveGru":
        """Initialize random weights for ``input_size`` features and ``hidden_size`` units per direction."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(dtype)

        return cls(
            inputs=init_weights(2, 3 * hidden_size, input_size),
            recurrent=init_weights(2, 3 * hidden_size, hidden_size),
            bias=np.zeros((2, 3 * hidden_size, 1), dtype),
            attention=init_weights(2 * hidden_size),
            output=init_weights(2 * hidden_size),
            offset=np.zeros(1, dtype),
        )

    def run(self, vectors: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, Callable]:
        """Compute logits for ``vectors`` of shape (steps, windows, input_size), where ``mask`` is false for padding.

        Also returns the backward pass, which maps the loss gradient with respect to the logits to gradients for the
        weights and input vectors. Every window must contain at least one non-padding vector.
        """
        states, backprop_through_time = self._recur(vectors, mask)
        attn_scores = np.where(mask, self.attention @ states, -np.inf)
        attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
        attn_weights /= attn_weights.sum(axis=0)
        values = self.output @ states
        pooled = (attn_weights * values).sum(axis=0)

        def backward(grad_logits: np.ndarray) -> tuple[AttentiveGru, np.ndarray]:
            grad_values = grad_logits * attn_weights
            grad_scores = grad_values * (values - pooled)
            grad_states = (
                grad_values[:, None] * self.output[:, None]
                + grad_scores[:, None] * self.attention[:, None]
            )
            *gate_grads, grad_vectors = backprop_through_time(grad_states)
            pooling_grads = (
                np.einsum("tw,tuw->u", grad, states)
                for grad in (grad_scores, grad_values)
            )
            return (
                AttentiveGru(
                    *gate_grads, *pooling_grads, grad_logits.sum(keepdims=True)
                ),
                grad_vectors,
            )

        return pooled + self.offset, backward

    def _recur(
        self, vectors: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, Callable]:
        """Return both directions' hidden states, shaped (steps, 2 x hidden_size, windows), and the backward pass."""
        num_steps, num_windows, _ = vectors.shape
        hidden_size = self.recurrent.shape[-1]
        inputs = np.stack([vectors, vectors[::-1]], axis=1).mT
        step_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(
            vectors.dtype
        )
        states = np.zeros((num_steps + 1, 2, hidden_size, num_windows), vectors.dtype)
        cache = []
        for step in range(num_steps):
            input_proj = self.inputs @ inputs[step] + self.bias
            hidden_proj = self.recurrent @ states[step]
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            update, reset, candidate_proj = (
                gates[:, :hidden_size] * step_mask[step],
                gates[:, hidden_size:],
                hidden_proj[:, -hidden_size:],
            )
            candidate = np.tanh(input_proj[:, -hidden_size:] + reset * candidate_proj)
            states[step + 1] = states[step] + update * (candidate - states[step])
            cache.append((update, reset, candidate_proj, candidate))

        def backward(grad_states: np.ndarray) -> tuple[np.ndarray, ...]:
            grad_outputs = np.stack(
                [grad_states[:, :hidden_size], grad_states[::-1, hidden_size:]], axis=1
            )
            grad_input_proj, grad_hidden_proj = np.empty(
                (2, num_steps, 2, 3 * hidden_size, num_windows), vectors.dtype
            )
            grad_hidden = 0
            for step, (update, reset, candidate_proj, candidate) in reversed(
                list(enumerate(cache))
            ):
                grad_hidden = grad_hidden + grad_outputs[step]
                grad_candidate = grad_hidden * update * (1 - candidate**2)
                grad_update = (
                    grad_hidden * (candidate - states[step]) * update * (1 - update)
                )
                grad_reset = grad_candidate * candidate_proj * reset * (1 - reset)
                grad_input_proj[step] = np.concatenate(
                    [grad_update, grad_reset, grad_candidate], axis=1
                )
                grad_hidden_proj[step] = np.concatenate(
                    [grad_update, grad_reset, grad_candidate * reset], axis=1
                )
                grad_hidden = (
                    grad_hidden * (1 - update)
                    + self.recurrent.mT @ grad_hidden_proj[step]
                )
            grad_inputs = self.inputs.mT @ grad_input_proj
            return (
                (grad_input_proj @ inputs.mT).sum(axis=0),
                (grad_hidden_proj @ states[:-1].mT).sum(axis=0),
                grad_input_proj.sum(axis=(0, 3))[..., None],
                (grad_inputs[:, 0] + grad_inputs[::-1, 1]).mT,
            )

        return np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1), backward
