"""Text quality by a factorisation machine.

A text is described by its hashed words, by statistics of its structure in steps
(shares of capitals, digits and symbols, word and line lengths, repeated words
and lines) and by numeric metadata.  Each feature has a weight and a short
vector; the score adds the weights and the products of the vectors of every two
features.  With s the sum of a text's vectors, those products are half of s² less
the squares of the single vectors, so scoring takes time in proportion to the
features and not to their pairs.

Defined cases: a null text is scored as an empty one, null metadata as a value of
its own; if there is nothing to learn from, every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.samples import labelled_sample
from tripstar.llm.texts import text_column

WORDS = 1 << 15
STEPS = 24  # values of each statistic
FACTORS = 8


def _shares(content: bytes, words: list[bytes]) -> list[float]:
    """Statistics from 0 to 1."""
    size = max(1, len(content))
    letters = np.frombuffer(content, np.uint8)
    kinds = np.bincount(letters, minlength=256) / size
    lines = content.split(b"\n")
    capitals, small, digits = kinds[65:91].sum(), kinds[97:123].sum(), kinds[48:58].sum()
    symbols = kinds[33:127].sum() - capitals - small - digits
    return [
        capitals / max(1e-9, capitals + small),
        digits,
        symbols,
        kinds[128:].sum(),
        (kinds[44] + kinds[46]) * 5,
        kinds[33] * 5,
        kinds[124] * 5,
        min(1, len(content) / (1 + len(words)) / 20),
        len(set(words)) / max(1, len(words)),
        len(set(lines)) / len(lines),
        min(1, np.log1p(size / len(lines)) / 12),
        min(1, np.log1p(len(words)) / 12),
    ]


def features(content: bytes, *metadata: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of a text's features; its words together weigh as much as one statistic."""
    from zlib import crc32

    words = content.split()
    hashed, counts = np.unique(np.fromiter(map(crc32, words), np.uint32, len(words)) % WORDS, return_counts=True)
    values = np.log1p(counts)
    steps = [int(share * (STEPS - 1)) for share in _shares(content, words)]
    steps += [STEPS - 1 if x is None or x != x else int(min(STEPS - 2, np.log2(1 + abs(float(x))))) for x in metadata]
    of_steps = WORDS + np.arange(len(steps)) * STEPS + np.array(steps)
    values = np.append(values / max(1e-9, np.sqrt((values**2).sum())), np.ones(len(steps)))
    return np.append(hashed, of_steps).astype(np.int32), values.astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    metadata: tuple[str, ...]
    bias: float
    weights: np.ndarray  # a row per feature: its weight, then its vector

    def score(self, text: str = "text") -> Column:
        """The chance, from 0 to 1, that a text is good."""

        def start():
            def of(content: bytes, *metadata: float | None) -> float:
                numbers, values = features(content, *metadata)
                rows = self.weights[numbers] * values[:, None]
                total = rows.sum(axis=0)
                pairs = (total[1:] ** 2).sum() - (rows[:, 1:] ** 2).sum()
                return float(1 / (1 + np.exp(-np.clip(self.bias + total[0] + pairs / 2, -50, 50))))

            return of

        return text_column(text, "double", start, pa.float64(), *self.metadata)


def learn(
    docs: DataFrame,
    *,
    label: str,
    text: str = "text",
    key: str = "doc_id",
    metadata: tuple[str, ...] = ("n_chars",),
    rows_per_label: int = 4000,
    epochs: int = 12,
) -> QualityModel:
    """Learn from at most ``rows_per_label`` rows of each label (0 or 1), whose features are sent to the driver."""
    sample = labelled_sample(docs.select(key, text, label, *metadata), label, key, rows_per_label)

    def start():
        return lambda content, *more: b"".join(part.tobytes() for part in features(content, *more))

    vectors = text_column(text, "binary", start, pa.binary(), *metadata)
    rows = sample.select(F.col(label).cast("int").alias("label"), vectors.alias("x")).toPandas()
    y = rows["label"].to_numpy(np.float32)
    texts = [(np.frombuffer(x, np.int32, len(x) // 8), np.frombuffer(x, np.float32, offset=len(x) // 2)) for x in rows["x"]]
    chance = np.random.default_rng(0)
    weights = chance.normal(0, 0.02, (WORDS + STEPS * (12 + len(metadata)), 1 + FACTORS)).astype(np.float32)
    weights[:, 0] = 0
    bias, seen = 0.0, np.full_like(weights, 1e-3)
    for _ in range(epochs):
        order = chance.permutation(len(texts))
        for at in range(0, len(order), 64):
            some = order[at : at + 64]
            numbers = np.concatenate([texts[i][0] for i in some])
            values = np.concatenate([texts[i][1] for i in some])[:, None]
            sizes = [len(texts[i][0]) for i in some]
            rows_x = weights[numbers] * values
            total = np.add.reduceat(rows_x, np.cumsum([0, *sizes[:-1]]), axis=0)
            square = np.add.reduceat(rows_x[:, 1:] ** 2, np.cumsum([0, *sizes[:-1]]), axis=0)
            raw = bias + total[:, 0] + ((total[:, 1:] ** 2) - square).sum(axis=1) / 2
            off = (1 / (1 + np.exp(-np.clip(raw, -50, 50))) - y[some]) / len(some)
            slope = np.repeat(total, sizes, axis=0) - rows_x
            slope[:, 0] = 1
            slope *= values * np.repeat(off, sizes)[:, None]
            sums = np.zeros_like(weights)
            np.add.at(sums, numbers, slope)
            touched = np.unique(numbers)
            step = sums[touched] + 1e-6 * weights[touched]
            seen[touched] += step**2
            weights[touched] -= 0.1 * step / np.sqrt(seen[touched])
            bias -= 0.5 * float(off.sum())
    return QualityModel(tuple(metadata), bias, weights)
