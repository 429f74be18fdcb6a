"""A bidirectional GRU with attention pooling and backpropagation, implemented in NumPy.

The input has shape (steps, windows, features), and the output is one logit per window. Internally,
the two directions are stacked and windows are batched along the last axis, so a single matrix
multiplication advances all of them.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    num_features: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise small random weights, with rows ordered update, reset, candidate per direction."""
    shapes = {
        "input": (2, 3 * hidden_size, num_features),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "readout": (2, 2, hidden_size),
    }
    weights = {
        name: rng.normal(0, shape[2] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights["bias"] = np.zeros((2, 3 * hidden_size, 1))
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over a batch of windows, with the output stored in ``logits``."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, *, for_training: bool = False
    ):
        self._weights, self._gates = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1).swapaxes(2, 3)
        num_steps, batch_size, _ = inputs.shape
        hidden_size = weights["recurrent"].shape[2]
        self._states = np.zeros(
            (num_steps + 1, 2, hidden_size, batch_size), inputs.dtype
        )
        for step_input, state, next_state in zip(
            self._inputs, self._states, self._states[1:]
        ):
            input_proj = weights["input"] @ step_input
            input_proj += weights["bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate_proj = hidden_proj[:, -hidden_size:]
            candidate = np.tanh(input_proj[:, -hidden_size:] + reset * candidate_proj)
            np.add(candidate, update * (state - candidate), out=next_state)
            if for_training:
                self._gates.append((update, reset, candidate_proj, candidate))
        # The readout is linear, so it can be applied to each hidden state before pooling.
        readout = weights["readout"] @ self._states[1:]
        attention_scores, self._values = (readout[:, 0] + readout[::-1, 1]).swapaxes(
            0, 1
        )
        self._attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self.logits = (self._attention * self._values).sum(axis=0)

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients for weights and inputs."""
        weights, states = self._weights, self._states
        grad_values = self._attention * grad_logits
        grad_readout = np.stack(
            [grad_values * (self._values - self.logits), grad_values], axis=1
        )
        grad_readout = np.stack([grad_readout, grad_readout[::-1]], axis=1)
        grad_states = weights["readout"].mT @ grad_readout
        grad_input_proj = []
        grad_hidden_proj = []
        grad_state = 0
        for step, (update, reset, candidate_proj, candidate) in reversed(
            list(enumerate(self._gates))
        ):
            grad_state = grad_state + grad_states[step]
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_update = (
                grad_state * (states[step] - candidate) * update * (1 - update)
            )
            grad_reset = grad_candidate * candidate_proj * reset * (1 - reset)
            grad_input_proj.append(
                np.concatenate([grad_update, grad_reset, grad_candidate], axis=1)
            )
            grad_hidden_proj.append(
                np.concatenate(
                    [grad_update, grad_reset, grad_candidate * reset], axis=1
                )
            )
            grad_state = (
                grad_state * update + weights["recurrent"].mT @ grad_hidden_proj[-1]
            )
        grad_input_proj = np.array(grad_input_proj[::-1])
        grad_hidden_proj = np.array(grad_hidden_proj[::-1])
        grad_weights = {
            "input": (grad_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": (grad_hidden_proj @ states[:-1].mT).sum(axis=0),
            "readout": (grad_readout @ states[1:].mT).sum(axis=0),
            "bias": grad_input_proj.sum(axis=(0, 3))[..., None],
        }
        grad_inputs = grad_input_proj.mT @ weights["input"]
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }

    def descend(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimisation step."""
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
