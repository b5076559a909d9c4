"""Language of whole texts, by error-correcting output codes.

Every language has a codeword of bits that differs from all others in several
places.  For each bit a linear classifier over hashed byte n-grams tells which
side a text is on.  A text gets the language whose codeword has the smallest
loss, summed over bits, so a sure classifier counts more than a doubtful one and
a few wrong bits are made good.  If the two nearest codewords are about equally
near, the prediction is flagged as ambiguous.

Defined cases: a text that is null or has no letter is ``und`` with score 0; if
there is nothing to learn from, every text is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.samples import labelled_sample
from tripstar.llm.texts import text_column

UNKNOWN = "und"
FEATURES = 4096
GRAMS = (2, 3, 4)
PIECE = 1 << 20
#: Of the probability of the best language; below it a prediction is ambiguous.
SURE = 0.6
#: ASCII characters that aren't letters count as spaces.
LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def ngram_vector(content: bytes) -> np.ndarray | None:
    """Square roots of hashed n-gram counts, of length 1; None for a text without letters."""
    text = content.decode("utf-8", "ignore").lower()
    if not any(map(str.isalpha, text)):
        return None
    line = np.frombuffer(b" " + b" ".join(text.encode().translate(LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(line), PIECE):
        piece = line[at : at + PIECE + max(GRAMS) - 1]
        gram = piece
        for n in range(2, max(GRAMS) + 1):
            gram = (gram[:-1] << np.uint32(8)) | piece[n - 1 :]
            if n in GRAMS and len(gram):
                hashed = (gram * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(20)
                counts += np.bincount(hashed[:PIECE], minlength=FEATURES)
    root = np.sqrt(counts)
    return (root / max(1.0, float(np.sqrt(counts.sum())))).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language; all ways to split up to six languages, random ones for more."""
    if languages <= 6:
        splits = np.arange(1, max(2, 1 << max(0, languages - 1)))
        bits = splits[None, :] >> np.arange(languages)[:, None] & 1
    else:
        tries = np.random.default_rng(1).integers(0, 2, (200, languages, int(10 * np.log2(languages))))
        apart = [min((a != b).sum() for i, a in enumerate(t) for b in t[:i]) for t in tries[: max(1, 4000 // languages**2)]]
        bits = tries[int(np.argmax(apart))]
    return (2 * bits - 1).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, text: str = "text") -> Column:
        """A struct column: lang, score (0 to 1) and ambiguous."""

        def start():
            def of(content: bytes) -> dict:
                x = ngram_vector(content) if self.languages else None
                if x is None:
                    return {"lang": UNKNOWN, "score": 0.0, "ambiguous": True}
                sides = np.append(x, np.float32(1)) @ self.weights
                near = -np.logaddexp(0, -self.codes * sides).sum(axis=1)
                chance = np.exp(near - near.max())
                score = float(1 / chance.sum())
                return {"lang": self.languages[int(near.argmax())], "score": score, "ambiguous": score < SURE}

            return of

        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])
        return text_column(text, "lang string, score double, ambiguous boolean", start, kind)


def learn(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", key: str = "doc_id", rows_per_language: int = 1000, steps: int = 300
) -> LanguageModel:
    """Learn from at most ``rows_per_language`` labelled rows a language, whose n-grams are sent to the driver."""
    sample = labelled_sample(docs.select(key, text, lang), lang, key, rows_per_language)

    def start():
        def of(content: bytes) -> bytes | None:
            x = ngram_vector(content)
            return None if x is None else x.astype(np.float16).tobytes()

        return of

    vectors = sample.select(F.col(lang).alias("lang"), text_column(text, "binary", start, pa.binary()).alias("x"))
    rows = vectors.where("x IS NOT NULL").toPandas()
    languages = sorted(set(rows["lang"]))
    codes = codewords(len(languages))
    x = np.ones((len(rows), FEATURES + 1), np.float32)
    for i, content in enumerate(rows["x"]):
        x[i, :-1] = np.frombuffer(content, np.float16)
    y = codes[[languages.index(name) for name in rows["lang"]]] if len(rows) else np.zeros((0, codes.shape[1]))
    weights = np.zeros((FEATURES + 1, codes.shape[1]), np.float32)
    speed = np.zeros_like(weights)
    for _ in range(steps if len(rows) else 0):
        ahead = weights + 0.9 * speed
        slope = x.T @ (-y / (1 + np.exp(y * (x @ ahead)))) / len(rows) + 1e-5 * ahead
        speed = 0.9 * speed - 4 * slope.astype(np.float32)
        weights = weights + speed
    return LanguageModel(languages, codes, weights)
