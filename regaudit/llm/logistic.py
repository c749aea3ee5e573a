"""Sparse multinomial logistic regression, trained online.

Follow-the-regularised-leader with an elastic-net penalty: features that do not help
keep a weight of exactly 0. A temperature, fitted on examples held out from training,
turns scores into calibrated probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Example = tuple[np.ndarray, np.ndarray]  # feature numbers and their values


@dataclass
class Model:
    classes: list[str]
    weights: np.ndarray  # features x classes
    temperature: float = 1.0
    prior: np.ndarray | float = 0.0  # log odds to add, where classes are rarer than in training

    def probabilities(self, example: Example) -> np.ndarray:
        features, values = example
        return softmax(values @ self.weights[features] / self.temperature + self.prior)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(examples: list[Example], labels: list[str], features: int, *, epochs: int = 4,
          alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> Model:
    """Fits a model on examples in their given order; every fifth one only calibrates it."""
    classes = sorted(set(labels))
    z = np.zeros((features, len(classes)))
    n = np.zeros_like(z)

    def weights(rows) -> np.ndarray:
        part = z[rows]
        return np.where(np.abs(part) > l1, (np.sign(part) * l1 - part)
                        / ((beta + np.sqrt(n[rows])) / alpha + l2), 0.0)

    target = np.array([classes.index(label) for label in labels], int)
    learn = [i for i in range(len(examples)) if i % 5]
    for _ in range(epochs):
        for i in learn or range(len(examples)):
            rows, values = examples[i]
            w = weights(rows)
            error = softmax(values @ w)
            error[target[i]] -= 1
            gradient = np.outer(values, error)
            z[rows] += gradient - (np.sqrt(n[rows] + gradient ** 2) - np.sqrt(n[rows])) / alpha * w
            n[rows] += gradient ** 2
    model = Model(classes, weights(slice(None)))
    held = [i for i in range(len(examples)) if not i % 5]
    if len(learn) and held:
        scores = np.stack([examples[i][1] @ model.weights[examples[i][0]] for i in held])
        loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(held)), target[held]] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.1, 10, 81), key=loss))
    return model
