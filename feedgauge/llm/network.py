"""A two-layer binary classifier with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 800
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
# L1 regularization strength (a Laplace prior on the weights), divided by the number of examples.
_SPARSITY = 0.5
_FOLDS = 4
_TEMPERATURES = np.geomspace(0.1, 10, 201)


class Network(NamedTuple):
    """An MLP with standardized inputs, one ReLU hidden layer and a linear output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def activations(
        self, inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardized inputs, hidden activations and uncalibrated logits."""
        standardized = (inputs - self.centre) / self.scale
        hidden_out = np.maximum(standardized @ self.hidden + self.hidden_bias, 0)
        return standardized, hidden_out, hidden_out @ self.output + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated positive-class probability for each row."""
        return _sigmoid(self.activations(inputs)[2] / self.temperature)


def train_network(inputs: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train on all examples and calibrate the temperature on out-of-fold predictions.

    If either class is missing, the network predicts the smoothed positive rate for every row.
    """
    network = _fit(inputs, labels, seed)
    if not network.output.any():
        return network
    folds = np.empty(len(labels), int)
    folds[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % _FOLDS
    logits = np.empty(len(labels))
    for fold in range(_FOLDS):
        held_out = folds == fold
        logits[held_out] = _fit(inputs[~held_out], labels[~held_out], seed).activations(
            inputs[held_out]
        )[2]
    return network._replace(temperature=fit_temperature(logits, labels))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes log loss.

    Labels are smoothed with one pseudo-count per class to avoid overconfidence when the classes
    are perfectly separated.
    """
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    losses = [
        np.sum(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit(inputs: np.ndarray, labels: np.ndarray, seed: int) -> Network:
    """Minimize the log loss with Adam."""
    (num_examples, dims), num_positives = inputs.shape, labels.sum()
    rng = np.random.default_rng(seed)
    network = Network(
        centre=np.zeros(dims),
        scale=np.ones(dims),
        hidden=rng.normal(size=(dims, _HIDDEN_UNITS)) / dims,
        hidden_bias=np.zeros(_HIDDEN_UNITS),
        output=np.zeros(_HIDDEN_UNITS),
        output_bias=np.log([(num_positives + 1) / (num_examples - num_positives + 1)]),
    )
    if num_positives in (0, num_examples):
        return network
    network = network._replace(
        centre=inputs.mean(axis=0, dtype=float),
        scale=inputs.std(axis=0) + 1e-3,
        output=np.resize([1.0, -1.0], _HIDDEN_UNITS) / np.sqrt(_HIDDEN_UNITS),
    )
    weights = (network.hidden, network.hidden_bias, network.output, network.output_bias)
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(num_examples, size=_BATCH_SIZE)
        standardized, hidden_out, logits = network.activations(inputs[batch])
        logit_grads = (_sigmoid(logits) - labels[batch]) / _BATCH_SIZE
        hidden_grads = np.outer(logit_grads, network.output) * (hidden_out > 0)
        gradients = (
            standardized.T @ hidden_grads
            + _SPARSITY / num_examples * np.sign(network.hidden),
            hidden_grads.sum(axis=0),
            logit_grads @ hidden_out
            + _SPARSITY / num_examples * np.sign(network.output),
            logit_grads.sum(keepdims=True),
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, (moment1, moment2) in zip(
            weights, gradients, moments, strict=True
        ):
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.001 * (gradient**2 - moment2)
            weight -= lr * moment1 / (np.sqrt(moment2) + 1e-8)
    return network
