"""Passages that repeat across documents, by content-defined chunks.

A passage is repeated where another document holds the same ``min_words`` words in a
row.  A gear hash rolls over the text, with white space reduced to single spaces, and
sums up the last few bytes.  Each sequence of ``min_words`` words is cut at that end of a
word in it where the hash is smallest, and a chunk is the stretch of text whose
sequences share a cut.  What the hash sees lies within the sequence, so equal sequences
have equal cuts, whatever is around them, and an inserted word moves only the cuts
near it.  The words before a cut are its anchor, by which chunks are compared.

Anchors that several documents have are looked at closer.  If all their chunks are
equal, the documents share them whole.  If not, each sequence of these chunks is
compared on its own, so a passage is found to its first and last word.  The document
with the smallest key keeps a sequence, the others can do without.

Only digests, keys and positions are shuffled, and once the texts in which chunks
differ.  Digests are counted in part before that, so a chunk that every document has
costs one row per task.

Words are parted by white space; how much of it does not matter.  In scripts written
without spaces every character is a word.  Other runs of more than ``LONG_WORD`` bytes,
such as encoded data, are cut where a gear hash of the last bytes is smallest.

Defined cases: null and empty texts have no passages, rows with a null key take no
part, rows that share a key are one document, and what repeats within a single
document is left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.storage import stored
from tripstar.llm.texts import text_column

ANCHOR_WORDS = 8
LONG_WORD = 64
#: Bytes of text that are looked at together.
BLOCK_BYTES = 1 << 18
GEAR = np.random.default_rng(3).integers(1 << 32, size=256, dtype=np.uint32)
FACTOR = 0x9E3779B97F4A7C15
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: First two bytes of characters that are words of their own: South-East Asian scripts, kana, ideographs, wide forms.
ALONE = np.zeros(1 << 16, bool)
for _first, _last in ((0xE0B8, 0xE0BF), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xEFA4, 0xEFAB), (0xEFBC, 0xEFBE), (0xF0A0, 0xF0AF)):
    ALONE[_first : _last + 1] = True
#: Keeps the first n of eight bytes.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def gear_hash(content: np.ndarray, shift: int = 2) -> np.ndarray:
    """At every byte, the sum of the gear values of the last ``32 / shift`` bytes, each moved up by its distance."""
    rolling, step = GEAR[content], 1
    while step * shift < 32:
        rolling[step:] += rolling[:-step] << np.uint32(step * shift)
        step *= 2
    return rolling


def _cuts(run: np.ndarray) -> np.ndarray:
    """Where to cut a long run of bytes: at characters whose gear hash is below those of the four bytes on each side."""
    rolling = np.where(run & 0xC0 == 0x80, 1 << 32, gear_hash(run).astype(np.int64))
    middle = rolling[4:-4]
    lowest = middle < 1 << 32
    for step in (-4, -3, -2, -1, 1, 2, 3, 4):
        lowest &= middle < rolling[4 + step : len(rolling) - 4 + step]
    return np.flatnonzero(lowest) + 4


def word_bounds(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and stop, in bytes."""
    text = np.frombuffer(content.replace(b"\xc2\xa0", b"  ").replace(b"\xe3\x80\x80", b"   "), np.uint8)
    if not len(text):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    blank = BLANK[text]
    edges = np.ones(len(text) + 1, bool)
    np.not_equal(blank[1:], blank[:-1], out=edges[1:-1])
    if text.max() >= 0xE0:
        wide = np.flatnonzero(text >= 0xE0)
        wide = wide[ALONE[text[wide].astype(np.int64) << 8 | text[wide + 1]]]
        edges[wide] = edges[wide + 3 + (text[wide] >= 0xF0)] = True
    at = np.flatnonzero(edges)
    if (long := np.flatnonzero(np.diff(at) > LONG_WORD)).size:
        for i in long[~blank[at[long]]]:
            edges[at[i] + _cuts(text[at[i] : at[i + 1]])] = True
        at = np.flatnonzero(edges)
    some = ~blank[at[:-1]]
    return at[:-1][some], at[1:][some]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(FACTOR)
    return values ^ (values >> np.uint64(29))


def word_digests(content: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    eight = np.ndarray(len(content) + 9, "<u8", content + bytes(16), 0, (1,))  # the eight bytes from each position on
    sizes = stops - starts
    digests = _mixed(eight[starts] & FIRST_BYTES[np.minimum(sizes, 8)]) + sizes.astype(np.uint64)
    more = np.flatnonzero(sizes > 8)
    digests[more] = _mixed(digests[more] ^ eight[starts[more] + 8] & FIRST_BYTES[np.minimum(sizes[more] - 8, 8)])
    for i in np.flatnonzero(sizes > 16).tolist():
        digests[i] = xxh3_64_intdigest(content[starts[i] : stops[i]])
    return _mixed(digests)


def sequences(words: np.ndarray, n: int) -> np.ndarray:
    """Rolling hashes of all sequences of ``n`` words."""
    size, done, width = len(words) - n + 1, 0, 1
    total = np.zeros(size, np.uint64)
    while done < n:
        if n & width:
            total += words[done : done + size] * np.uint64(pow(FACTOR, done, 1 << 64))
            done += width
        if done < n:
            words = words[:-width] + words[width:] * np.uint64(pow(FACTOR, width, 1 << 64))
            width *= 2
    return _mixed(total)


def gear_at_word_ends(content: np.ndarray, starts: np.ndarray, stops: np.ndarray, words: int) -> np.ndarray:
    """The gear hash at the end of every word, over a few bytes that lie within the last ``words`` words.

    Every word counts with one space before it, so ``words`` words have twice as many bytes or more.
    """
    sizes = stops - starts + 1
    ends = np.cumsum(sizes)
    spaced = content[np.arange(ends[-1]) + np.repeat(starts - 1 - ends + sizes, sizes)]
    spaced[ends - sizes] = 32
    return gear_hash(spaced, max(2, 1 << (16 // words - 1).bit_length()))[ends - 1]


def _cut_places(hashes: np.ndarray, window: int) -> np.ndarray:
    """Position of the smallest hash in every window, the first of equal ones."""
    lowest, width = hashes.astype(np.uint64) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64), 1
    while width < window:
        step = min(width, window - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batches in parts of about ``BLOCK_BYTES`` of text, and the texts of each."""
    for batch in batches:
        texts, size, first = [], 0, 0
        for row, text in enumerate(batch.column("text"), 1):
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size > BLOCK_BYTES or row == len(batch):
                yield batch.slice(first, row - first), texts
                texts, size, first = [], 0, row


class Chunks:
    """The chunks of some texts: arrays of words, of sequences (one at each word but the last) and of chunks."""

    def __init__(self, texts: list[bytes], n: int):
        joined = b"\n".join([*texts, b"\n\n\n"])  # room after a character that is cut off
        self.starts, self.stops = word_bounds(joined)
        bases = np.cumsum([0, *[len(text) + 1 for text in texts]])
        first_words = np.searchsorted(self.starts, bases)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(first_words))
        self.bases, self.first_words = bases[self.owners], first_words[self.owners]
        if len(self.starts) < n:
            self.sequences = self.anchors = np.zeros(0, np.uint64)
            self.first = self.end = np.zeros(0, np.int64)
            return
        words, k = word_digests(joined, self.starts, self.stops), min(ANCHOR_WORDS, n)
        grams, self.sequences = sequences(words, k), sequences(words, n)
        hashes = gear_at_word_ends(np.frombuffer(joined, np.uint8), self.starts, self.stops, k)
        at = _cut_places(hashes[k - 1 :], n - k + 1)
        within = self.owners[: len(at)] == self.owners[n - 1 :]
        edges = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (within[1:] != within[:-1])))
        whole = within[edges]
        self.first, self.end = edges[whole], np.append(edges[1:], len(at))[whole]
        self.anchors = grams[at[self.first]]
        places = (at - np.arange(len(at))).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        self.contents = (np.add.reduceat(self.sequences * places, edges) >> np.uint64(32))[whole]

    def rows(self, docs: pa.Array, first: np.ndarray, last: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
        """One row for each stretch of words from ``first`` to ``last``."""
        base, word = self.bases[first], self.first_words[first]
        places = {"word": first - word, "end_word": last + 1 - word, "start": self.starts[first] - base, "stop": self.stops[last] - base}
        columns = {name: pa.array(values.view(np.int64)) for name, values in (more | places).items()}
        return pa.RecordBatch.from_pydict({"doc": docs.take(pa.array(self.owners[first]))} | columns)


PLACES = "word long, end_word long, start long, stop long"


def _chunks(docs: DataFrame, n: int) -> DataFrame:
    """Every chunk: its anchor, a digest of its content and its place."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _blocks(batches):
            found = Chunks(texts, n)
            if len(found.first):
                last = found.end + n - 2
                yield found.rows(batch.column("doc"), found.first, last, anchor=found.anchors, content=found.contents)

    return docs.mapInArrow(find, f"doc long, anchor long, content long, {PLACES}")


def _sequences(docs: DataFrame, n: int) -> DataFrame:
    """Every sequence of the chunks whose anchors are in the column wanted: its digest and its place."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _blocks(batches):
            found = Chunks(texts, n)
            # An anchor that one document wants is wanted by all that have it.
            among = np.isin(found.anchors.view(np.int64), batch.column("wanted").flatten().to_numpy())
            sizes = (found.end - found.first)[among]
            if len(sizes):
                at = np.repeat(found.first[among] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                yield found.rows(batch.column("doc"), at, at + n - 1, digest=found.sequences[at])

    return docs.mapInArrow(find, f"doc long, digest long, {PLACES}")


def repeated_passages(docs: DataFrame, *, min_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every repeated passage of ``min_words`` or more: key, start, stop, words, removable, first_keys.

    Each word of a passage lies in ``min_words`` words in a row that one other
    document holds too.  Positions are in bytes of UTF-8.  removable lists the parts
    (start, stop, words) for which that document has a smaller key, and first_keys
    names these documents.  Where it is empty, the document is the one that keeps the
    passage.
    """
    docs = docs.where(F.col(key).isNotNull())
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    chunks = _chunks(docs, min_words)

    # Written first, so that the joins below have two plain shuffles and can split a very common chunk.
    holders = [F.min("doc").alias("first"), F.max("doc").alias("last")]
    shared = chunks.groupBy("anchor").agg(*holders, F.expr("min(content) = max(content)").alias("equal"))
    shared = stored(shared.where("first < last").drop("last"), "repeated-anchors")
    repeats = stored(chunks.drop("content").join(shared, "anchor"), "repeated-chunks")

    wanted = repeats.where("NOT equal").groupBy("doc").agg(F.collect_set("anchor").alias("wanted"))
    closer = stored(_sequences(docs.join(wanted, "doc"), min_words), "sequences")
    shared = closer.groupBy("digest").agg(*holders)
    shared = stored(shared.where("first < last").drop("last"), "repeated-sequences")
    closer = closer.join(shared, "digest")

    names = ["doc", "word", "end_word", "start", "stop", "first"]
    return _passages(repeats.where("equal").select(names).unionByName(closer.select(names))).withColumnRenamed("doc", key)


def _passages(repeats: DataFrame) -> DataFrame:
    """Joins repeated stretches that overlap, and among them those that earlier documents have."""
    earlier = F.expr("first < doc")
    order = Window.partitionBy("doc").orderBy("word")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ends = {"end": F.max("end_word").over(before), "earlier_end": F.max(F.when(earlier, F.col("end_word"))).over(before)}
    repeats = repeats.withColumns(ends).withColumns(
        {
            "run": F.sum(F.expr("int(coalesce(end <= word, true))")).over(order),
            "part": F.sum(F.when(earlier, F.expr("int(coalesce(earlier_end <= word, true))"))).over(order),
        }
    )
    span = [F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("word").alias("word"), F.max("end_word").alias("end_word")]
    parts = repeats.withColumn("part", F.when(earlier, F.col("part"))).groupBy("doc", "run", "part")
    parts = parts.agg(*span, F.collect_set(F.when(earlier, F.col("first"))).alias("firsts"))
    words = F.expr("end_word - word").alias("words")
    extra = F.when(F.col("part").isNotNull(), F.struct("start", "stop", words))
    runs = parts.groupBy("doc", "run").agg(
        *span,
        F.sort_array(F.collect_list(extra)).alias("removable"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("firsts")))).alias("first_keys"),
    )
    return runs.select("doc", "start", "stop", words, "removable", "first_keys")


def without_repeats(docs: DataFrame, passages: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the removable parts of the passages cut out of their texts."""
    cuts = passages.groupBy(key).agg(F.flatten(F.collect_list("removable")).alias("cuts"))
    cuts = cuts.where(F.size("cuts") > 0).withColumnRenamed(key, "cut_key")

    def start():
        def of(content: bytes, cuts: list[dict]) -> str:
            kept, at = [], 0
            for cut in sorted(cuts, key=lambda cut: cut["start"]):
                kept.append(content[at : cut["start"]])
                at = cut["stop"]
            return b"".join([*kept, content[at:]]).decode()

        return of

    rows = docs.select(F.struct("*").alias("doc"), F.col(key).alias("key"), F.col(text).alias("text"))
    rows = rows.join(cuts, F.col("key") == F.col("cut_key"), "left")
    shorter = rows.where("cuts IS NOT NULL").withColumn("text", text_column("text", "string", start, pa.string(), "cuts"))
    same = rows.where("cuts IS NULL")
    return shorter.unionByName(same).select(F.col("doc").withField(text, F.col("text")).alias("doc")).select("doc.*")
