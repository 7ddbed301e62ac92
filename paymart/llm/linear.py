"""Sparse logistic regression trained with follow-the-regularised-leader (proximal).

Every weight has its own learning rate, which falls with the gradients it has seen,
and an elastic-net penalty: weights that do not earn their L1 cost stay exactly zero,
so a model over a million hashed features is small enough to send to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Sparse:
    """Rows of (feature, value) pairs; row r is at ``offsets[r]:offsets[r + 1]``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def row(self, r: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.offsets[r], self.offsets[r + 1])
        return self.features[part], self.values[part]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(rows: Sparse, labels: np.ndarray, use: np.ndarray, classes: int, size: int,
          alpha: float = 0.1, l1: float = 0.5, l2: float = 1.0, passes: int = 3,
          seed: int = 1) -> np.ndarray:
    """Weights (size + 1, classes), learnt from the rows numbered in ``use``; the last row is
    the unpenalised intercept."""
    z = np.zeros((size + 1, classes))
    n = np.zeros((size + 1, classes))
    target = np.eye(classes)[labels]

    def weights(at: np.ndarray) -> np.ndarray:
        cost = np.where(at == size, 0.0, l1)[:, None]
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - cost, 0.0)
        return -shrunk / ((1.0 + np.sqrt(n[at])) / alpha + l2)

    random = np.random.default_rng(seed)
    for _ in range(passes):
        for r in random.permutation(use):
            features, values = rows.row(r)
            at, x = np.append(features, size), np.append(values, 1.0)
            w = weights(at)
            slope = x[:, None] * (softmax(x @ w) - target[r])
            grown = n[at] + slope ** 2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return np.concatenate([weights(at) for at in
                           np.array_split(np.arange(size + 1), 1 + size // 65536)])


def logits(rows: Sparse, use: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.array([weights[-1] + x @ weights[f] for f, x in map(rows.row, use)])


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of held-back logits under which their labels are likeliest."""
    choices = np.geomspace(0.05, 20, 121)
    loss = [-np.log(np.maximum(softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean()
            for t in choices]
    return float(choices[int(np.argmin(loss))])
