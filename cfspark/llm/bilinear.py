"""A log-bilinear language model over a closed set of word classes, in numpy.

The two classes before a word, each scaled by weights of its position, predict
a vector; its product with a class's vector, plus the class's bias, is the
class's log-probability up to a constant.  Training by noise-contrastive
estimation tells the real next classes from classes drawn by frequency, which
needs no sum over all classes.  Afterwards the exact constant of every context
is computed by batched matrix products, so probabilities are normalised.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DIMENSIONS = 32
BATCH = 2048
NOISE = 64
STEP_SIZE = 0.1


@dataclass
class Bilinear:
    """Parameters: vectors of context classes and of predicted ones, position weights, biases."""

    context: np.ndarray
    target: np.ndarray
    position: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray) -> Bilinear:
        """A model that predicts each class by its share, whatever the context."""
        draw = np.random.default_rng(5)
        size = (len(shares), DIMENSIONS)
        return cls(
            draw.normal(0, 0.1, size).astype(np.float32),
            draw.normal(0, 0.1, size).astype(np.float32),
            np.ones((2, DIMENSIONS), dtype=np.float32),
            np.log(shares).astype(np.float32),
        )

    def pack(self) -> bytes:
        return b"".join(part.tobytes() for part in vars(self).values())

    @classmethod
    def unpack(cls, data: bytes, classes: int) -> Bilinear:
        flat = np.frombuffer(data, dtype=np.float32)
        sizes = [classes * DIMENSIONS, classes * DIMENSIONS, 2 * DIMENSIONS, classes]
        parts = np.split(flat.copy(), np.cumsum(sizes)[:-1])
        return cls(parts[0].reshape(-1, DIMENSIONS), parts[1].reshape(-1, DIMENSIONS), parts[2].reshape(2, -1), parts[3])

    def log_constants(self) -> np.ndarray:
        """Log of the sum over all classes, for every pair (class before last, last class)."""
        first, second = self.context * self.position[0], self.context * self.position[1]
        out = np.empty((len(self.bias), len(self.bias)), dtype=np.float32)
        for i, vector in enumerate(first):
            scores = (second + vector) @ self.target.T + self.bias
            top = scores.max(axis=1)
            out[i] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
        return out

    def log_probability(self, before: np.ndarray, last: np.ndarray, word: np.ndarray, constants: np.ndarray) -> np.ndarray:
        """Natural log of each word class's probability after its two predecessors."""
        predicted = self.context[before] * self.position[0] + self.context[last] * self.position[1]
        return np.einsum("ij,ij->i", predicted, self.target[word]) + self.bias[word] - constants[before, last]


def summed_rows(rows: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows that belong to each of ``size`` places."""
    flat = (at[:, None] * rows.shape[1] + np.arange(rows.shape[1])).ravel()
    return np.bincount(flat, weights=rows.ravel(), minlength=size * rows.shape[1]).reshape(size, -1)


class Trainer:
    """Noise-contrastive training steps with step sizes per parameter."""

    def __init__(self, model: Bilinear, shares: np.ndarray, seed: int):
        self.model, self.shares = model, shares
        self.cumulative = np.cumsum(shares) / shares.sum()
        self.draw = np.random.default_rng(seed)
        self.squares = [np.full(part.shape, 1e-4) for part in vars(model).values()]

    def learn(self, before: np.ndarray, last: np.ndarray, word: np.ndarray) -> None:
        """One pass over triples of classes, in batches."""
        for at in range(0, len(word), BATCH):
            self._step(before[at : at + BATCH], last[at : at + BATCH], word[at : at + BATCH])

    def _step(self, before: np.ndarray, last: np.ndarray, word: np.ndarray) -> None:
        model, n = self.model, len(self.shares)
        noise = np.minimum(np.searchsorted(self.cumulative, self.draw.random(NOISE)), n - 1)
        offset = model.bias - np.log(NOISE * self.shares)
        first, second = model.context[before], model.context[last]
        predicted = first * model.position[0] + second * model.position[1]
        real = np.einsum("ij,ij->i", predicted, model.target[word]) + offset[word]
        false = predicted @ model.target[noise].T + offset[noise]
        real = -1 / (1 + np.exp(np.clip(real, -30, 30)))
        false = 1 / (1 + np.exp(-np.clip(false, -30, 30)))
        on_predicted = real[:, None] * model.target[word] + false @ model.target[noise]
        gradients = [
            summed_rows(on_predicted * model.position[0], before, n) + summed_rows(on_predicted * model.position[1], last, n),
            summed_rows(real[:, None] * predicted, word, n) + summed_rows(false.T @ predicted, noise, n),
            np.stack([(on_predicted * first).sum(axis=0), (on_predicted * second).sum(axis=0)]),
            np.bincount(word, real, n) + np.bincount(noise, false.sum(axis=0), n),
        ]
        for part, gradient, squares in zip(vars(model).values(), gradients, self.squares):
            gradient /= len(word)
            squares += gradient**2
            part -= (STEP_SIZE * gradient / np.sqrt(squares)).astype(np.float32)
