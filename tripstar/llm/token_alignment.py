"""How two tokenizers cut the same texts: links between their tokens, by merging in lockstep.

Tokens of both sides end at certain bytes of the text.  Where two end together the
text is cut into groups, and the two tokens are linked.  So two models' token streams
can be compared, or one's predictions mapped to the other's vocabulary.

The ends of all texts of a batch are merged at once.  One array holds a pointer into
each side for every lane, which is a stretch of text of ``LANE_BYTES``, so long texts
have many lanes.  A step compares the ends that all pointers are at, emits a link where
they are equal, moves the pointer that is behind, or both, and drops finished lanes.

Texts are encoded as ordinary text: strings of special tokens have no special meaning.
Side A is a byte-level tokenizer and gets the text after a space, side B a piece model,
which adds that space itself.

Defined cases: null and empty texts have no tokens, nor have texts that B changes, so
that its bytes differ from A's.  Every row is aligned on its own, whatever its key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.token_store import WordEncoder

LANE_BYTES = 1024
#: Bytes of text that are aligned together.
BLOCK_BYTES = 1 << 20
#: A link's two ids are held in one number, A's above B's.
B_IDS = 1 << 32


class Pair:
    """Both tokenizers, the bytes of B's tokens and the sizes of A's."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece

        self.encode_a = WordEncoder(byte_level, "<u4")
        self.encode_a.tokenizer.encode_special_tokens = True
        vocabulary = self.encode_a.tokenizer.get_vocab()
        self.a_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for entry, number in vocabulary.items():
            self.a_sizes[number] = len(entry)  # every character stands for one byte
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.b_sizes = np.array(list(map(len, self.b_bytes)), np.int64)

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of both sides for each text; none for texts that can't be aligned."""
        none = np.zeros(0, np.int64)
        a, b = [], []
        for text, pieces in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            spaced = " " + text
            same = text and b"".join(map(self.b_bytes.__getitem__, pieces)) == spaced.encode()
            ids = np.frombuffer(self.encode_a(spaced), "<u4").astype(np.int64) if same else none
            same = same and self.a_sizes[ids].sum() == len(spaced.encode())
            a.append(ids if same else none)
            b.append(np.array(pieces, np.int64) if same else none)
        return a, b


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two rising arrays of ends at which they are equal.

    The last ends must be equal, or both arrays empty.
    """
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.arange(0, a[-1], LANE_BYTES) + 1
    at_a, at_b = np.searchsorted(a, first), np.searchsorted(b, first)
    stop = np.append(at_a[1:], len(a))
    links_a, links_b = [], []
    while len(at_a):
        going = at_a < stop
        if not going.all():
            at_a, at_b, stop = at_a[going], at_b[going], stop[going]
        end_a, end_b = a[at_a], b[at_b]
        equal = end_a == end_b
        links_a.append(at_a[equal])
        links_b.append(at_b[equal])
        at_b = at_b + (end_b <= end_a)
        at_a = at_a + (end_a <= end_b)
    return np.sort(np.concatenate(links_a)), np.sort(np.concatenate(links_b))


def _digits(ids: int) -> np.ndarray:
    """The decimal digits of each id and one more byte, filled up with zero bytes."""
    width = len(str(ids)) + 1
    return np.arange(ids).astype(f"S{width}").view(np.uint8).reshape(ids, width)


def _written(digits: np.ndarray, ids: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id's digits followed by a sign, and how many bytes they take."""
    text = digits[ids]
    sizes = (text > 0).sum(axis=1)
    text[np.arange(len(ids)), sizes] = signs
    return text, sizes + 1


class Alignment:
    """The aligned tokens of some texts: links, and the groups between them as text."""

    def __init__(self, pair: Pair, texts: list[str], a_digits: np.ndarray, b_digits: np.ndarray):
        a, b = pair.tokens(texts)
        self.n_a, self.n_b = np.array(list(map(len, a))), np.array(list(map(len, b)))
        a, b = np.concatenate(a), np.concatenate(b)
        # One text's bytes follow another's, so the ends rise over the whole batch.
        self.at_a, self.at_b = common_ends(np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b]))
        self.owners = np.searchsorted(np.cumsum(self.n_a), self.at_a, "right")
        self.pairs = a[self.at_a] * B_IDS + b[self.at_b]
        self.groups = self._groups(a, b, a_digits, b_digits)

    def _groups(self, a, b, a_digits, b_digits) -> list[str]:
        signs_a, signs_b = np.full(len(a), ord(",")), np.full(len(b), ord(","))
        signs_a[self.at_a], signs_b[self.at_b] = ord("|"), ord(";")
        text_a, sizes_a = _written(a_digits, a, signs_a)
        text_b, sizes_b = _written(b_digits, b, signs_b)
        # A group's tokens of B come after those of A, and before the next group's.
        group_a = np.searchsorted(self.at_a, np.arange(len(a)))
        group_b = np.searchsorted(self.at_b, np.arange(len(b)))
        place_a = np.arange(len(a)) + np.append(0, self.at_b + 1)[group_a]
        place_b = np.arange(len(b)) + (self.at_a + 1)[group_b]
        width = max(text_a.shape[1], text_b.shape[1])
        text, sizes = np.zeros((len(a) + len(b), width), np.uint8), np.zeros(len(a) + len(b), np.int64)
        text[place_a, : text_a.shape[1]], sizes[place_a] = text_a, sizes_a
        text[place_b, : text_b.shape[1]], sizes[place_b] = text_b, sizes_b
        written = text.tobytes().translate(None, b"\0").decode()
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(self.n_a + self.n_b))].tolist()
        return [written[start : max(start, end - 1)] for start, end in zip(ends[:-1], ends[1:], strict=True)]

    def columns(self) -> dict[str, pa.Array]:
        texts = len(self.n_a)
        order = np.lexsort((self.pairs, self.owners))
        pairs, owners = self.pairs[order], self.owners[order]
        first = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (owners[1:] != owners[:-1]))[: len(pairs)])
        times = np.diff(np.append(first, len(pairs)))
        offsets = pa.array(np.searchsorted(owners[first], np.arange(texts + 1)), pa.int32())
        n_links = pa.array(np.bincount(self.owners, minlength=texts))
        return {
            "n_a": pa.array(self.n_a),
            "n_b": pa.array(self.n_b),
            "n_groups": n_links,
            "n_links": n_links,
            "groups": pa.array(self.groups, pa.string()),
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs[first])),
            "times": pa.ListArray.from_arrays(offsets, pa.array(times)),
        }


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Keys and texts in parts of about ``BLOCK_BYTES``."""
    for batch in batches:
        texts, size, first = [], 0, 0
        for row, text in enumerate(batch.column("text"), 1):
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size > BLOCK_BYTES or row == len(batch):
                yield batch.column("key").slice(first, row - first), texts
                texts, size, first = [], 0, row


def align(docs: DataFrame, byte_level: str, pieces: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text's alignment: key, row, n_a, n_b, n_groups, n_links, groups, pairs, times.

    ``byte_level`` and ``pieces`` are the files of tokenizers A and B.  ``groups`` lists the
    ids of each group, as in ``a1,a2|b1;a3|b2,b3``.  ``pairs`` has the different links, as
    A's id * 2^32 + B's id, and ``times`` how often they occur.  ``row`` tells rows apart; it
    holds within one computation, so store the result before using it twice.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, row = Pair(byte_level, pieces), TaskContext.get().partitionId() << 40
        digits = _digits(len(pair.a_sizes)), _digits(len(pair.b_sizes))
        for keys, texts in _texts(batches):
            rows = pa.array(np.arange(row, row + len(texts)))
            row += len(texts)
            yield pa.RecordBatch.from_pydict({"key": keys, "row": rows} | Alignment(pair, texts, *digits).columns())

    counts = "n_a long, n_b long, n_groups long, n_links long"
    schema = f"key long, row long, {counts}, groups string, pairs array<long>, times array<long>"
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return docs.mapInArrow(merge, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair, links and best: how often the corpus links two ids, and whether B's id has no more frequent partner."""
    links = aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy("pairs").agg(F.sum("times").alias("links"))
    most = F.max("links").over(Window.partitionBy(F.col("pairs") % B_IDS))
    return links.select(F.col("pairs").alias("pair"), "links", (F.col("links") == most).alias("best"))
