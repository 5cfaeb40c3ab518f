"""A two-layer neural network with temperature scaling, trained on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from dimkeeper.llm.training import prior_margin, sigmoid


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with standardised inputs, one hidden ReLU layer and a sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        *,
        hidden_size: int = 32,
        steps: int = 1500,
        batch_size: int = 128,
        learning_rate: float = 0.01,
        weight_decay: float = 0.002,
        seed: int = 0,
    ) -> MLPClassifier:
        """Minimise the logistic loss with Adam. If either class is missing, the model predicts the class prior."""
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        hidden_weights = rng.standard_normal((num_features, hidden_size)) / np.sqrt(
            num_features
        )
        weights = [
            hidden_weights,
            np.zeros(hidden_size),
            np.zeros(hidden_size),
            np.array([prior_margin(labels)]),
        ]
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(num_features), np.ones(num_features), weights)

        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-6, weights)
        inputs = (features - network.centre) / network.scale
        first_moments, second_moments = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_idx = rng.integers(len(labels), size=batch_size)
            activations, logits = network._forward(inputs[batch_idx])
            output_grad = (sigmoid(logits) - labels[batch_idx]) / batch_size
            hidden_grad = np.outer(output_grad, weights[2]) * (activations > 0)
            gradients = (
                inputs[batch_idx].T @ hidden_grad + weight_decay * weights[0],
                hidden_grad.sum(axis=0),
                output_grad @ activations + weight_decay * weights[2],
                output_grad.sum(),
            )
            for param, gradient, first_moment, second_moment in zip(
                weights, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                direction = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
                )
                param -= learning_rate * (1 - step / steps) * direction
        return network

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> MLPClassifier:
        """Return a copy with its temperature fitted on held-out data, or ``self`` if either class is missing.

        Labels are smoothed following Platt (1999); otherwise a perfectly classified sample would
        drive the temperature to zero.
        """
        num_positive = labels.sum()
        num_negative = len(labels) - labels.sum()
        if not (num_positive and num_negative):
            return self
        targets = np.where(
            labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        temperatures = np.geomspace(0.1, 10, 201)
        logits = self.margins(features) / temperatures[:, None]
        losses = (np.logaddexp(0, logits) - targets * logits).sum(axis=1)
        return replace(self, temperature=float(temperatures[losses.argmin()]))

    def margins(self, features: np.ndarray) -> np.ndarray:
        return self._forward((features - self.centre) / self.scale)[1]

    def chances(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.margins(features) / self.temperature)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        activations = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return activations, activations @ output_weights + output_bias
