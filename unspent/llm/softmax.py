"""Softmax and temperature scaling, shared by the text classifiers."""

import numpy as np

TEMPERATURES = np.geomspace(0.02, 50, 400)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises cross-entropy against ``labels``. Return 1 for empty input.

    The targets are smoothed with a pseudocount of one per class. Otherwise a perfectly classified
    sample would drive the temperature to zero and every score to 1.
    """
    n_rows, n_classes = logits.shape
    if not n_rows:
        return 1.0
    targets = (n_rows * np.eye(n_classes)[labels] + 1) / (n_rows + n_classes)
    target_logit_sum = (targets * logits).sum()
    losses = [
        np.logaddexp.reduce(logits / t, axis=1).sum() - target_logit_sum / t
        for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])
