"""Small made-up documents with odd rows, and their words as the operators see them."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sentence(seed: int, words: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdeilnorstu", k=chance.randint(2, 9))) for _ in range(words))


def documents(spark):
    """Long, short, empty, null, repeated and nearly equal texts, with columns whose names operators use too."""
    shared = sentence(0, 60)
    texts = [sentence(i, 80) for i in range(1, 30)]
    texts += [texts[0], texts[0] + " end", f"{sentence(50, 30)} {shared} {sentence(51, 30)}", f"{sentence(52, 9)}\n{shared}"]
    texts += [None, "", " \t\n", "123 !?", "Ünïcode wörds ÄÖ", "one", "one two", "a" * 50_000, sentence(60, 20_000)]
    rows = [(i, t, "en" if i % 7 else None, f"s{i % 3}" if i % 5 else None, None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA), {row[0]: row[1] for row in rows}
