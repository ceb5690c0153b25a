"""A NumPy implementation of a bidirectional GRU (Cho et al., 2014) with attention pooling and backpropagation.

Inputs have shape (step, window, feature). States have shape (step, direction, unit, window), so one matrix product
updates both directions. The second direction processes the sequence in reverse.
"""

from dataclasses import dataclass

import numpy as np

from leaseframe.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(
    num_features: int, num_units: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. Rows of `input` and `recurrent` are ordered: update gate, reset gate, candidate."""
    weights = {
        "input": rng.normal(0, num_features**-0.5, (2, 3 * num_units, num_features)),
        "recurrent": rng.normal(
            0, 0.5 * num_units**-0.5, (2, 3 * num_units, num_units)
        ),
        "bias": np.zeros((2, 3 * num_units, 1)),
        "attention": np.zeros(2 * num_units),
        "output": rng.normal(0, 0.1, 2 * num_units),
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over a batch of windows. `mask` selects the steps to pool and must include one or more per window."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        for_learning: bool = False,
    ):
        num_steps, batch_size, _ = inputs.shape
        num_units = weights["recurrent"].shape[2]
        self._weights = weights
        self._inputs = inputs
        self._trace = []
        self._states = np.zeros((num_steps + 1, 2, num_units, batch_size), inputs.dtype)
        input_proj = np.empty((2, 3 * num_units, batch_size), inputs.dtype)
        for step in range(num_steps):
            state = self._states[step]
            np.matmul(weights["input"][0], inputs[step].T, out=input_proj[0])
            np.matmul(weights["input"][1], inputs[-1 - step].T, out=input_proj[1])
            input_proj += weights["bias"]
            recurrent_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * num_units] + recurrent_proj[:, : 2 * num_units]
            )
            update = gates[:, :num_units]
            reset = gates[:, num_units:]
            candidate_proj = recurrent_proj[:, 2 * num_units :]
            candidate = np.tanh(input_proj[:, 2 * num_units :] + reset * candidate_proj)
            self._states[step + 1] = state + update * (candidate - state)
            if for_learning:
                self._trace.append((update, reset, candidate_proj, candidate))
        self._hidden = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        attention = np.where(mask, weights["attention"] @ self._hidden, -np.inf)
        attention = np.exp(attention - attention.max(axis=0))
        self._attention, self._values = (
            attention / attention.sum(axis=0),
            weights["output"] @ self._hidden,
        )
        self.logits = (self._attention * self._values).sum(axis=0) + weights["offset"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute the gradients with respect to the weights and the inputs by backpropagation through time."""
        weights, hidden = self._weights, self._hidden
        num_steps = len(hidden)
        num_units = weights["recurrent"].shape[2]
        grad_values = self._attention * grad_logits
        grad_attention = grad_values * (self._values - self.logits + weights["offset"])
        grad_hidden = weights["output"][:, None] * grad_values[:, None]
        grad_hidden += weights["attention"][:, None] * grad_attention[:, None]
        grad_states = np.stack(
            [grad_hidden[:, :num_units], grad_hidden[::-1, num_units:]], axis=1
        )

        update, reset, candidate_proj, candidate = map(np.stack, zip(*self._trace))
        prev_states = self._states[:-1]
        candidate_deriv = update * (1 - candidate**2)
        gate_derivs = [
            (candidate - prev_states) * update * (1 - update),
            candidate_deriv * candidate_proj * reset * (1 - reset),
        ]
        grad_recurrent_proj = np.stack([*gate_derivs, candidate_deriv * reset], axis=2)
        recurrent_transposed = weights["recurrent"].transpose(0, 2, 1)
        carry_gate = 1 - update
        for step in reversed(range(num_steps)):
            grad_recurrent_proj[step] *= grad_states[step][:, None]
            if step:
                grad_states[step - 1] += grad_states[step] * carry_gate[step]
                grad_states[step - 1] += recurrent_transposed @ grad_recurrent_proj[
                    step
                ].reshape(2, 3 * num_units, -1)
        grad_recurrent_proj = grad_recurrent_proj.reshape(
            num_steps, 2, 3 * num_units, -1
        )
        grad_input_proj = np.concatenate(
            [grad_recurrent_proj[:, :, : 2 * num_units], grad_states * candidate_deriv],
            axis=2,
        )

        grad_inputs = grad_input_proj.transpose(0, 1, 3, 2) @ weights["input"]
        gradients = {
            "input": (
                grad_input_proj @ np.stack([self._inputs, self._inputs[::-1]], axis=1)
            ).sum(axis=0),
            "recurrent": (grad_recurrent_proj @ prev_states.transpose(0, 1, 3, 2)).sum(
                axis=0
            ),
            "bias": grad_input_proj.sum(axis=0).sum(axis=2, keepdims=True),
            "attention": np.einsum("suw,sw->u", hidden, grad_attention),
            "output": np.einsum("suw,sw->u", hidden, grad_values),
            "offset": grad_logits.sum(keepdims=True),
        }
        return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]


@dataclass
class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates `weights` in place."""

    weights: Weights

    def __post_init__(self) -> None:
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in self.weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step to the weights."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            self.weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
