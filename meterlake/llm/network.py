"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BATCH_SIZE = 256
_TRAINING_STEPS = 2000
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.001
_TEMPERATURES = np.geomspace(0.125, 8, 121)


@dataclass
class Network:
    """Multilayer perceptron with standardized inputs, one ReLU hidden layer and a single output."""

    center: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        hidden_units: int = 64,
        seed: int = 0,
    ) -> Network:
        """Minimize cross-entropy with Adam. With fewer than two distinct labels, predict the smoothed label mean."""
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        log_odds = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
        network = cls(
            center=np.zeros(num_features),
            spread=np.ones(num_features),
            hidden_weights=rng.normal(
                0, num_features**-0.5, (num_features, hidden_units)
            ),
            hidden_bias=np.zeros(hidden_units),
            output_weights=np.zeros(hidden_units),
            output_bias=np.array([log_odds]),
        )
        if len(np.unique(labels)) > 1:
            network.center, network.spread = (
                features.mean(axis=0),
                features.std(axis=0) + 1e-3,
            )
            network._descend((features - network.center) / network.spread, labels, rng)
        return network

    def calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Select the temperature that minimizes cross-entropy on held-out examples.

        Uses Platt's target smoothing, since perfectly classified examples would drive the temperature to zero.
        """
        if len(np.unique(labels)) > 1:
            num_positives = labels.sum()
            num_negatives = (1 - labels).sum()
            targets = labels * (num_positives + 1) / (num_positives + 2) + (
                1 - labels
            ) / (num_negatives + 2)
            scaled_logits = self.logits(features) / _TEMPERATURES[:, None]
            losses = (np.logaddexp(0, scaled_logits) - targets * scaled_logits).sum(
                axis=1
            )
            self.temperature = float(_TEMPERATURES[losses.argmin()])

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (
            self._hidden((features - self.center) / self.spread) @ self.output_weights
            + self.output_bias
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)

    def _hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)

    def _descend(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        parameters = [
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]
        first_moments, second_moments = (
            [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
        )
        for step in range(1, _TRAINING_STEPS + 1):
            batch_idx = rng.integers(len(labels), size=_BATCH_SIZE)
            step_size = (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            gradients = self._gradients(inputs[batch_idx], labels[batch_idx])
            for parameter, gradient, m, v in zip(
                parameters, gradients, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                parameter -= step_size * m / (np.sqrt(v) + 1e-8)

    def _gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        hidden = self._hidden(inputs)
        grad_logits = (
            _sigmoid(hidden @ self.output_weights + self.output_bias) - labels
        ) / len(labels)
        grad_hidden = np.outer(grad_logits, self.output_weights) * (hidden > 0)
        return [
            inputs.T @ grad_hidden + _WEIGHT_DECAY * self.hidden_weights,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits + _WEIGHT_DECAY * self.output_weights,
            grad_logits.sum(keepdims=True),
        ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
