"""Forward and backward passes of one network on one block of rows. Spark handles partitioning the rows."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np


class Scalers(NamedTuple):
    input_mean: np.ndarray
    input_std: np.ndarray
    output_mean: np.ndarray
    output_std: np.ndarray


class Layer(NamedTuple):
    """One layer's views into a flat parameter vector. ``beta`` and ``gamma`` are empty in the output layer."""

    weights: np.ndarray
    bias: np.ndarray
    beta: np.ndarray
    gamma: np.ndarray


@dataclass(frozen=True, eq=False)
class Emulator:
    """A dense network that maps named parameters to the log10 of a spectrum.

    Each unit computes the pre-activation s = weights . x + bias. Hidden units output
    (gamma + (1 - gamma) * sigmoid(beta * s)) * s; the output layer is linear. All trainable parameters live in
    the flat vector ``theta``, so gradients are summed, shipped and stored as one array.
    """

    kind: str
    input_names: tuple[str, ...]
    scalers: Scalers
    hidden_units: tuple[int, ...]
    theta: np.ndarray

    @classmethod
    def untrained(
        cls,
        kind: str,
        input_names: Sequence[str],
        scalers: Scalers,
        hidden_units: Sequence[int],
        seed: int,
    ) -> "Emulator":
        """Initialize a network that predicts the mean spectrum, with mildly non-linear hidden units."""
        rng = np.random.default_rng(seed)
        widths = [len(input_names), *hidden_units]
        parts = []
        for layer_idx, (n_inputs, n_units) in enumerate(pairwise(widths)):
            weight_std = (1.0 if layer_idx else 0.5) / np.sqrt(n_inputs)
            parts += [
                rng.normal(0, weight_std, n_units * n_inputs),
                rng.normal(0, 0.5, n_units),
            ]
            parts += [np.full(n_units, 1.0), np.full(n_units, 0.5)]
        parts.append(np.zeros((widths[-1] + 1) * len(scalers.output_mean)))
        return cls(
            kind,
            tuple(input_names),
            scalers,
            tuple(hidden_units),
            np.concatenate(parts),
        )

    @property
    def n_modes(self) -> int:
        return len(self.scalers.output_mean)

    @property
    def n_weights(self) -> int:
        """The number of weights and biases, excluding beta and gamma."""
        return self.theta.size - 2 * sum(self.hidden_units)

    def with_theta(self, theta: np.ndarray) -> "Emulator":
        return replace(self, theta=theta)

    def astype(self, dtype: type) -> "Emulator":
        """Return a copy of the network with ``theta`` cast to ``dtype``."""
        return self.with_theta(self.theta.astype(dtype))

    def layers(self, vector: np.ndarray | None = None) -> list[Layer]:
        """Split ``theta``, or another vector of the same shape, into writable per-layer views."""
        remaining = self.theta if vector is None else vector
        layers = []
        for n_inputs, n_units in pairwise(
            [len(self.input_names), *self.hidden_units, self.n_modes]
        ):
            weights, bias, beta, gamma, remaining = np.split(
                remaining, n_units * (n_inputs + np.arange(4))
            )
            layers.append(Layer(weights.reshape(n_units, n_inputs), bias, beta, gamma))
        return layers

    def features(self, inputs: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the last hidden layer's output. ``cache`` collects each layer's intermediates for backpropagation."""
        x = ((inputs - self.scalers.input_mean) / self.scalers.input_std).astype(
            self.theta.dtype
        )
        for layer in self.layers()[:-1]:
            s = x @ layer.weights.T
            s += layer.bias
            with np.errstate(over="ignore"):
                gate = -layer.beta * s
                np.exp(gate, out=gate)
            gate += 1
            np.divide(1, gate, out=gate)
            factor = (1 - layer.gamma) * gate
            factor += layer.gamma
            if cache is not None:
                cache.append((x, s, gate, factor))
            x = np.multiply(factor, s, out=s if cache is None else None)
        return x

    def read_out(self, features: np.ndarray) -> np.ndarray:
        output_layer = self.layers()[-1]
        s = features @ output_layer.weights.T
        s += output_layer.bias
        log_values = s.astype(np.result_type(s, self.scalers.output_std), copy=False)
        log_values *= self.scalers.output_std
        log_values += self.scalers.output_mean
        return log_values

    def log_predict(self, inputs: np.ndarray) -> np.ndarray:
        """Predict one log spectrum per input row. Columns must be in ``input_names`` order."""
        return self.read_out(self.features(inputs))

    def squared_error_gradient(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the sum of squared errors of the log predictions and its gradient. Both are additive across blocks."""
        cache = []
        features = self.features(inputs, cache)
        errors = self.read_out(features)
        errors -= targets
        squared_error = float(np.vdot(errors, errors))
        gradient = np.empty_like(self.theta)
        layers = self.layers()
        layer_grads = self.layers(gradient)

        errors *= 2 * self.scalers.output_std
        grad_s = errors.astype(self.theta.dtype, copy=False)
        np.matmul(grad_s.T, features, out=layer_grads[-1].weights)
        layer_grads[-1].bias[:] = grad_s.sum(axis=0)
        for layer_idx in reversed(range(len(cache))):
            (x, s, gate, factor), layer, layer_grad = (
                cache.pop(),
                layers[layer_idx],
                layer_grads[layer_idx],
            )
            # Reuse buffers that are no longer needed, as they are still in the CPU cache.
            grad_output = grad_s @ layers[layer_idx + 1].weights
            grad_s = np.multiply(factor, grad_output, out=factor)
            grad_gamma = np.multiply(grad_output, s, out=grad_output)
            grad_gamma *= 1 - gate
            layer_grad.gamma[:] = grad_gamma.sum(axis=0)
            grad_logit = np.multiply(grad_gamma, gate, out=grad_gamma)
            grad_logit *= 1 - layer.gamma
            layer_grad.beta[:] = np.multiply(grad_logit, s, out=s).sum(axis=0)
            grad_s += np.multiply(grad_logit, layer.beta, out=grad_logit)
            np.matmul(grad_s.T, x, out=layer_grad.weights)
            layer_grad.bias[:] = grad_s.sum(axis=0)
        return squared_error, gradient
