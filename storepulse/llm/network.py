"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
TRAINING_STEPS = 3000
BATCH_SIZE = 128
LEARNING_RATE = 0.003
WEIGHT_DECAY = 0.003
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
MOMENTUM, SQUARE_MOMENTUM = 0.9, 0.999
# Every Nth row is held out from training to calibrate the temperature.
CALIBRATION_EVERY = 5
TEMPERATURES = np.geomspace(0.25, 16, 121)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a logit divided by ``temperature``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (features - self.mean) / self.scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss, with weight decay, for each array in ``weights``."""
        hidden_weights, _, output_weights, _ = self.weights
        inputs, hidden, logits = self._forward(features)
        output_error = (_sigmoid(logits) - labels) / len(labels)
        hidden_error = np.outer(output_error, output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_error + WEIGHT_DECAY * hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ output_error + WEIGHT_DECAY * output_weights,
            output_error.sum(keepdims=True),
        ]

    def _descend(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train the weights in place using Adam, decaying the learning rate linearly to zero."""
        moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in self.weights
        ]
        for step in range(1, TRAINING_STEPS + 1):
            batch = rng.integers(len(labels), size=BATCH_SIZE)
            lr = (
                LEARNING_RATE
                * (1 - step / TRAINING_STEPS)
                * np.sqrt(1 - SQUARE_MOMENTUM**step)
                / (1 - MOMENTUM**step)
            )
            gradients = self._gradients(features[batch], labels[batch])
            for weight, gradient, (first_moment, second_moment) in zip(
                self.weights, gradients, moments
            ):
                first_moment += (1 - MOMENTUM) * (gradient - first_moment)
                second_moment += (1 - SQUARE_MOMENTUM) * (gradient**2 - second_moment)
                weight -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)

    def _calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Return a copy with the temperature that minimises cross-entropy.

        Platt's label smoothing prevents overfitting to a small calibration set.
        """
        positives = labels.sum()
        negatives = (1 - labels).sum()
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        logits = self._forward(features)[-1] / TEMPERATURES[:, None]
        losses = (np.logaddexp(0, logits) - targets * logits).sum(axis=1)
        return replace(self, temperature=float(TEMPERATURES[losses.argmin()]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        return _sigmoid(self._forward(features)[-1] / self.temperature)

    @staticmethod
    def fit(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> "Network":
        """Train on pre-shuffled rows. If training data lacks either class, predict the smoothed positive rate."""
        n_features = features.shape[1]
        rng = np.random.default_rng(seed)
        prior_log_odds = np.log([(labels.sum() + 1) / ((1 - labels).sum() + 1)])
        hidden_weights = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
        weights = (
            hidden_weights,
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            prior_log_odds,
        )
        is_held_out = np.arange(1, len(labels) + 1) % CALIBRATION_EVERY == 0
        if len(set(labels[~is_held_out])) < 2:
            return Network(np.zeros(n_features), np.ones(n_features), weights)
        network = Network(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)
        network._descend(features[~is_held_out], labels[~is_held_out], rng)
        return (
            network._calibrated(features[is_held_out], labels[is_held_out])
            if is_held_out.any()
            else network
        )
