"""Words of documents that repeat passages of benchmark items, by winnowing.

An item is contained where a document has ``span`` consecutive words of it, or
the whole item if it is shorter.  Both sides are reduced to fingerprints: of the
hashes of all ``gram``-word sequences, the smallest in every window of
``span - gram + 1`` sequences.  Two equal passages of ``span`` words hold equal
windows, so they have a fingerprint in common, and a shared passage is always
noticed.  Around each shared fingerprint the hits are extended to every passage
of ``span`` words that covers it and is in an item.

The items' fingerprints are kept in index files of a bounded size, on shared
storage.  Each task holds one of them at a time against a batch of its documents,
so the documents are never shuffled and no task needs all items in memory.

Words are runs of ASCII letters and digits and of all other characters outside
ASCII; A-Z count as a-z.

Defined cases: null texts have no words and no hits; items without words are
never found; items that share an id count as one, and items without an id mark
words but are not listed.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.storage import new_folder, read_file, write_file
from tripstar.llm.texts import text_column

#: Bytes of item texts in one index file, about.
INDEX_BYTES = 16 << 20
#: ASCII characters that are not in words become spaces, capitals small letters.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)


def word_hashes(content: bytes) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    words = content.translate(FOLD).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def sequences(words: np.ndarray, n: int, starts: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the ``n``-word sequences at ``starts``, or of all."""
    factors = np.random.default_rng(7).integers(1 << 63, size=n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if starts is None:
        size = max(0, len(words) - n + 1)
        return sum((words[i : i + size] * factors[i] for i in range(n)), np.zeros(size, np.uint64))
    return sum((words[starts + i] * factors[i] for i in range(n)), np.zeros(len(starts), np.uint64))


def winnowed(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of every window."""
    if len(grams) < window:
        return np.zeros(0, np.int64)
    smallest = np.lib.stride_tricks.sliding_window_view(grams, window).argmin(axis=1)
    return np.unique(smallest + np.arange(len(smallest)))


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in an ordered array, which must not be empty."""
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _index_items(path: str, span: int, gram: int):
    """Writes the index of one group of items: per passage length, fingerprints and passages."""

    def write(part: pd.DataFrame) -> pd.DataFrame:
        found: dict[int, list] = {}
        for number, content in enumerate(part["content"]):
            words = word_hashes(content or b"")
            if length := min(span, len(words)):
                k = min(gram, length)
                grams = sequences(words, k)
                passages = sequences(words, length)
                entry = grams[winnowed(grams, length - k + 1)], passages, np.full(len(passages), number)
                found.setdefault(length, []).append(entry)
        index = {"ids": np.array(["" if x is None else x for x in part["item"]], str)}
        for length, entries in found.items():
            prints, passages, numbers = (np.concatenate(x) for x in zip(*entries, strict=True))
            order = np.argsort(passages, kind="stable")
            index |= {f"prints{length}": np.unique(prints), f"passages{length}": passages[order], f"items{length}": numbers[order]}
        write_file(f"{path}/items-{part['block'].iloc[0]:06d}", _packed(index))
        return part[["block"]][:1]

    return write


def _packed(index: dict) -> bytes:
    from io import BytesIO

    np.savez(out := BytesIO(), **index)
    return out.getvalue()


def _unpacked(path: str) -> dict:
    from io import BytesIO

    return dict(np.load(BytesIO(read_file(path))))


def _mark_passages(words: np.ndarray, index: dict, gram: int, edges: np.ndarray, ids: set[str]) -> None:
    """Add a text's passages that are in an index: +1 and -1 to ``edges`` where they start and end, and their items."""
    for length in [int(name[6:]) for name in index if name.startswith("prints")]:
        k = min(gram, length)
        grams = sequences(words, k)
        at = winnowed(grams, length - k + 1)
        at = at[_among(grams[at], index[f"prints{length}"])] if len(at) else at
        if not len(at):
            continue
        starts = np.unique(at[:, None] - np.arange(length - k + 1))
        starts = starts[(starts >= 0) & (starts <= len(words) - length)]
        found, passages = sequences(words, length, starts), index[f"passages{length}"]
        known = _among(found, passages)
        np.add.at(edges, starts[known], 1)
        np.add.at(edges, starts[known] + length, -1)
        for passage in np.unique(found[known]):
            a, b = np.searchsorted(passages, passage, "left"), np.searchsorted(passages, passage, "right")
            ids.update(index["ids"][index[f"items{length}"][a:b]].tolist())


def benchmark_overlap(
    benchmark: DataFrame, *, span: int = 10, gram: int = 5, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> Column:
    """A struct column for documents: n_words, n_hit and items, the ids found, as strings in order."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("binary").alias("content"))
    size = items.agg(F.sum(F.length("content"))).first()[0] or 0
    blocks, path = size // INDEX_BYTES + 1, new_folder(benchmark.sparkSession, "items")
    blocked = items.withColumn("block", F.pmod(F.xxhash64("item", "content"), F.lit(blocks)))
    write = _index_items(path, span, gram)
    written = [f"{path}/items-{row[0]:06d}" for row in blocked.groupBy("block").applyInPandas(write, "block long").collect()]

    def start():
        load = lru_cache(maxsize=1)(_unpacked)

        def of(contents: list[bytes]) -> list[dict]:
            texts = [word_hashes(content) for content in contents]
            found = [(words, np.zeros(len(words) + 1, np.int32), set()) for words in texts]
            for path in written:
                index = load(path)
                for words, edges, ids in found:
                    _mark_passages(words, index, gram, edges, ids)
            return [
                {"n_words": len(words), "n_hit": int((np.cumsum(edges) > 0).sum()), "items": sorted(ids - {""})}
                for words, edges, ids in found
            ]

        return of

    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))])
    return text_column(text, "n_words long, n_hit long, items array<string>", start, kind, in_batches=True)
