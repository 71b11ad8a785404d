"""Document quality from a byte-level convolutional network.

Learned filters slide over the bytes of the whole document. Their responses are max-pooled in
overlapping chunks, a small layer turns each chunk into a few signals (such as table markup or
repeated words), and the strongest of each signal over all chunks make one probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmart.llm.texts import bound_batches

WIDTH, FILTERS, SIGNALS, HALF = 5, 16, 16, 32  # bytes a filter, filters, signals, half a chunk
_PART = 1 << 17


class QualityNet:
    """Parameters: ``table[j, byte]`` is what a byte at offset ``j`` adds to each filter."""

    def __init__(self, seed: int = 1):
        r = np.random.default_rng(seed)
        self.table = r.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.mix = r.normal(0, 0.3, (FILTERS, SIGNALS)).astype(np.float32)
        self.shift = np.full(SIGNALS, 0.1, np.float32)
        self.out = r.normal(0, 0.3, SIGNALS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.table, self.mix, self.shift, self.out, self.bias]

    def _chunks(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Filter responses by position, and their maxima in each chunk of two half chunks."""
        n = len(codes) - WIDTH + 1
        responses = self.table[0].take(codes[:n], axis=0)
        for j in range(1, WIDTH):
            responses += self.table[j].take(codes[j : n + j], axis=0)
        halves = responses.reshape(-1, HALF, FILTERS).max(axis=1)
        return responses, np.maximum(halves[:-1], halves[1:])

    @staticmethod
    def _codes(text: str | None) -> np.ndarray:
        """Bytes of the text, zero-padded to whole half chunks and two of them at least."""
        data = (text or "").encode("utf-8", "replace")
        halves = max(2, -(-len(data) // HALF))
        return np.frombuffer(data.ljust(halves * HALF + WIDTH - 1, b"\0"), np.uint8)

    def signals(self, codes: np.ndarray) -> np.ndarray:
        """Strongest of each signal over the whole document, read part by part."""
        best = np.zeros(SIGNALS, np.float32)
        last = len(codes) - WIDTH + 1 - HALF
        for at in range(0, last, _PART):
            part = codes[at : min(at + _PART, last) + HALF + WIDTH - 1]
            best = np.maximum(best, (self._chunks(part)[1] @ self.mix + self.shift).max(axis=0))
        return best

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.signals(self._codes(text)) @ self.out + self.bias[0]).astype(np.float64))))

    def gradients(self, codes: np.ndarray, label: int, into: list[np.ndarray]) -> None:
        """Add the gradients of the log loss for one document; only the winning places have any."""
        responses, chunks = self._chunks(codes)
        signals = chunks @ self.mix + self.shift
        winner = signals.argmax(axis=0)
        best = np.maximum(0, signals[winner, np.arange(SIGNALS)])
        slope = 1 / (1 + np.exp(-(best @ self.out + self.bias[0]))) - label
        table, mix, shift, out, bias = into
        out += slope * best
        bias += slope
        back = slope * self.out * (best > 0)
        shift += back
        mix += chunks[winner].T * back
        to_filters = self.mix.T * back[:, None]
        windows = responses[winner[:, None] * HALF + np.arange(2 * HALF)]
        places = winner[:, None] * HALF + windows.argmax(axis=1)
        filters = np.broadcast_to(np.arange(FILTERS), places.shape)
        for j in range(WIDTH):
            np.add.at(table[j], (codes[places + j], filters), to_filters)

    def fit(self, texts: Sequence[str], labels: Sequence[int], steps: int = 2400, batch: int = 16, rate: float = 0.01) -> QualityNet:
        """Adam on ``steps`` batches with as many good as bad documents on average."""
        r = np.random.default_rng(2)
        coded = [self._codes(t) for t in texts]
        wanted = np.asarray(labels)
        share = np.where(wanted == 1, 0.5 / max(1, (wanted == 1).sum()), 0.5 / max(1, (wanted == 0).sum()))
        order = r.choice(len(coded), steps * batch, p=share / share.sum())
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.parameters()]
        for step in range(1, steps + 1):
            grads = [np.zeros_like(p) for p in self.parameters()]
            for i in order[(step - 1) * batch : step * batch]:
                self.gradients(coded[i], wanted[i], grads)
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for p, g, (m, v) in zip(self.parameters(), grads, moments):
                g /= batch
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
        return self


def learn_quality(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, most: int = 2000, longest: int = 30_000) -> QualityNet:
    """Fit the network on about ``most`` labelled documents chosen by the hash of their key.

    Documents of over ``longest`` characters are left out of the fit (not of the scoring), so the
    sample that reaches the driver is bounded. Null labels and texts are left out too; without any
    label, or with one kind only, the network scores near its starting point.
    """
    labels = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("_label"))
    share = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.where(F.length(text) <= longest).select(key, text).join(chosen, key).orderBy(key, text).select(text, "_label").collect()
    return QualityNet().fit([r[0] for r in rows], [r[1] for r in rows]) if rows else QualityNet()


def quality_column(text: Column, net: QualityNet) -> Column:
    """Probability that a text is good; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([net.score(t) for t in texts], dtype="float64")

    return score(text)
