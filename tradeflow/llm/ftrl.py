"""Follow-the-regularised-leader training of sparse linear classifiers.

The trainer sees one example at a time as (feature ids, values) and keeps the
per-coordinate state of FTRL-proximal. The elastic net (``l1`` and ``l2``)
leaves features that carry no evidence at exactly zero. It runs over bounded
samples only; scoring all rows is the caller's Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FtrlParams:
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 4
    seed: int = 7


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    dims: int,
    params: FtrlParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression; returns weights (dims, classes) and biases.

    ``targets`` holds one distribution over the classes per example, so soft
    labels are learned as they are.
    """
    classes = targets.shape[1]
    z, n = np.zeros((dims + 1, classes)), np.zeros((dims + 1, classes))

    def weights(rows: np.ndarray) -> np.ndarray:
        zr, nr = z[rows], n[rows]
        l1 = np.where(rows == dims, 0.0, params.l1)[:, None]
        shrunk = np.sign(zr) * l1 - zr
        return np.where(np.abs(zr) <= l1, 0.0, shrunk / ((params.beta + np.sqrt(nr)) / params.alpha + params.l2))

    order = np.random.default_rng(params.seed)
    for _ in range(params.epochs):
        for i in order.permutation(len(examples)):
            ids, values = examples[i]
            rows, x = np.append(ids, dims), np.append(values, 1.0)[:, None]
            w = weights(rows)
            g = x * (softmax((x * w).sum(axis=0)) - targets[i])
            old = n[rows]
            sigma = (np.sqrt(old + g * g) - np.sqrt(old)) / params.alpha
            z[rows] += g - sigma * w
            n[rows] = old + g * g
    w = weights(np.arange(dims + 1))
    return w[:dims], w[dims]
