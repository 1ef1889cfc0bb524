"""A two-layer MLP for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

from leadflume.llm.descent import minimize

CALIBRATION_STRIDE = 5
BATCH_SIZE = 128
WEIGHT_DECAY = 1e-3
TEMPERATURE_GRID = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class MLPClassifier:
    """A binary classifier with mean-centered inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, features: np.ndarray) -> np.ndarray:
        """Compute hidden activations. `einsum` sums in a fixed order, so a row's result is independent of its batch."""
        return np.maximum(
            np.einsum("rf,fh->rh", features - self.centre, self.hidden_weights)
            + self.hidden_bias,
            0,
        )

    def logits(self, hidden: np.ndarray) -> np.ndarray:
        """Compute the uncalibrated log-odds of label 1 from the hidden activations."""
        return (hidden * self.output_weights).sum(axis=1) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(self.hidden(features)) / self.temperature)


def fit_mlp(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int = 32,
    steps: int = 2000,
    seed: int = 0,
) -> MLPClassifier:
    """Fit the weights on 80% of the rows and the temperature on a stratified 20% holdout. Rows must be in random order.

    With fewer than two distinct labels, return a constant model that predicts the smoothed label mean (0.5 for empty
    input).
    """
    n_features = features.shape[1]
    if len(np.unique(labels)) < 2:
        log_odds = np.log([(labels.sum() + 1) / ((1 - labels).sum() + 1)])
        return MLPClassifier(
            np.zeros(n_features),
            np.zeros((n_features, 1)),
            np.zeros(1),
            np.zeros(1),
            log_odds,
        )

    is_holdout = np.zeros(len(labels), bool)
    for class_mask in (labels < 0.5, labels >= 0.5):
        is_holdout[
            np.flatnonzero(class_mask)[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]
        ] = True
    model = _fit_weights(
        features[~is_holdout],
        labels[~is_holdout],
        hidden_units,
        steps,
        np.random.default_rng(seed),
    )
    logits = model.logits(model.hidden(features[is_holdout]))
    return replace(model, temperature=fit_temperature(logits, labels[is_holdout]))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid search for the temperature that minimizes cross-entropy. Return 1 for empty input.

    Labels are smoothed with one pseudo-count per class, since an error-free sample would push probabilities to 0 or 1.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    losses = [
        (np.logaddexp(0, logits / value) - targets * logits / value).sum()
        for value in TEMPERATURE_GRID
    ]
    return float(TEMPERATURE_GRID[np.argmin(losses)])


def _fit_weights(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int,
    steps: int,
    rng: np.random.Generator,
) -> MLPClassifier:
    means = features.mean(axis=0, dtype=float)

    def compute_gradients(*params: np.ndarray) -> list[np.ndarray]:
        model = MLPClassifier(means, *params)
        batch = rng.integers(len(labels), size=BATCH_SIZE)
        hidden = model.hidden(features[batch])
        errors = (_sigmoid(model.logits(hidden)) - labels[batch]) / BATCH_SIZE
        hidden_errors = np.outer(errors, model.output_weights) * (hidden > 0)
        return [
            np.einsum("rf,rh->fh", features[batch] - means, hidden_errors)
            + WEIGHT_DECAY * model.hidden_weights,
            hidden_errors.sum(axis=0),
            np.einsum("r,rh->h", errors, hidden) + WEIGHT_DECAY * model.output_weights,
            errors.sum(keepdims=True),
        ]

    initial_params = (
        rng.normal(0, len(means) ** -0.5, (len(means), hidden_units)),
        np.zeros(hidden_units),
        rng.normal(0, hidden_units**-0.5, hidden_units),
        np.zeros(1),
    )
    return MLPClassifier(
        means, *minimize(compute_gradients, initial_params, steps, rate=0.02)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
