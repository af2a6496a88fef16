"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_L2_PENALTY = 0.1
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron that standardizes its features, applies one ReLU hidden layer and outputs a logit."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of class 1 for each row."""
        hidden = np.maximum(
            (features - self.centre) / self.spread @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of class 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, *, n_hidden: int = 32, n_steps: int = 1500
) -> Network:
    """Train the network, holding out every fifth row to fit the temperature.

    Training is deterministic for the same rows in the same order. With no rows, the network always predicts 0.5.
    """
    n_features = features.shape[1]
    if not len(labels):
        return Network(
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros((n_features, 1)),
            *np.zeros((3, 1)),
        )
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    weights = _train_adam(
        (features[~is_holdout] - mean) / std, labels[~is_holdout], n_hidden, n_steps
    )
    network = Network(mean, std, *weights)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes log loss. Return 1 if there are no rows.

    Targets are smoothed with a pseudo-count (Platt, 1999) to avoid overconfidence on a small, error-free sample.
    """
    if not len(labels):
        return 1.0
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    losses = [
        (np.logaddexp(0, logits / temperature) - targets * logits / temperature).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def compute_gradients(
    weights: list[np.ndarray], features: np.ndarray, labels: np.ndarray, penalty: float
) -> list[np.ndarray]:
    """Return the gradients of mean log loss plus ``penalty / 2`` times the squared weights, in ``Network`` field order."""
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(features @ hidden_weights + hidden_bias, 0)
    error = (_sigmoid(hidden @ output_weights + output_bias) - labels) / len(labels)
    hidden_error = np.outer(error, output_weights) * (hidden > 0)
    return [
        features.T @ hidden_error + penalty * hidden_weights,
        hidden_error.sum(axis=0),
        error @ hidden + penalty * output_weights,
        error.sum(keepdims=True),
    ]


def _train_adam(
    features: np.ndarray, labels: np.ndarray, n_hidden: int, n_steps: int
) -> list[np.ndarray]:
    """Train with Adam (Kingma and Ba, 2015), decaying the learning rate to 0. Smaller datasets get a larger L2 penalty."""
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    weights = [
        rng.normal(0, n_features**-0.5, (n_features, n_hidden)),
        np.zeros(n_hidden),
        rng.normal(0, n_hidden**-0.5, n_hidden),
        np.zeros(1),
    ]
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    penalty = _L2_PENALTY / np.sqrt(len(labels))
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        step_size = (
            _LEARNING_RATE
            * (1 - step / n_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = compute_gradients(weights, features[batch], labels[batch], penalty)
        for weight, (first_moment, second_moment), gradient in zip(
            weights, moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
