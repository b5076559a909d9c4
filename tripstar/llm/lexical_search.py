"""Ranked search by words: the best documents for each item, by presence masks.

Every document is reduced once to its length and to the counts of those terms that
occur in any item.  Blocks of documents are then searched for all items, each in
memory and on its own:

1. Each term has a bitmap of the documents that hold it.  Turned round, the bitmaps of
   an item's terms give every document a mask of the terms it matches, and documents
   with the same mask form a group.
2. The greatest score that a group could have follows from its mask, from the highest
   count of each term in the block and from the group's shortest document.
3. Groups are scored by descending greatest score, until the best documents found are
   better than anything that is left.

The best of all blocks are merged by item.  Results are exact: no document is left out
unless others provably beat it.

Scores are whole numbers.  With N documents that have terms, L terms in all, and n
terms in a document, its length counts as ``m = 50 + 50 * n * N div L``.  A term that is
in df documents weighs ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``, and adds
``w * (10^9 * tf div (1000 * tf + 20 * m))`` where it occurs tf times.

Terms are runs of ASCII letters and digits and of all characters outside ASCII; A-Z
count as a-z.

Defined cases: null and empty texts have no terms, don't count as documents and are
never found.  Rows without a key take no part.  Rows that share a key are documents of
their own.  Rows that share an item's id, or have none, are one item.  Equal scores go
by key.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.decontaminate import FOLD
from tripstar.llm.storage import stored
from tripstar.llm.texts import text_column

#: Terms of items, counted per item, that are searched together; more items take further passes.
ITEM_TERMS = 20_000
#: Documents, and counts of terms in them, that are searched together.
BLOCK_DOCS = 1 << 14
BLOCK_COUNTS = 1 << 22
TERM = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"


def _item_terms(items: DataFrame, item: str, text: str) -> DataFrame:
    """(item, term): the different terms of each item."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    terms = F.explode(F.array_distinct(F.regexp_extract_all(folded, F.lit(TERM), 1)))
    return items.select(F.col(item).alias("item"), terms.alias("term")).distinct()


def term_counts(docs: DataFrame, terms: list[str], *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document with terms: doc, n, the numbers of those that are in ``terms``, and how often they occur."""
    numbers = {term.encode(): i for i, term in enumerate(terms)}

    def start():
        def of(content: bytes) -> dict:
            words = content.translate(FOLD).split()
            found = np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))
            found, times = np.unique(found[found >= 0], return_counts=True)
            return {"n": len(words), "terms": found, "times": times}

        return of

    kind = pa.struct([("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))])
    found = text_column(text, "n long, terms array<int>, times array<long>", start, kind)
    found = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), found.alias("found"))
    return found.select("doc", "found.*").where("n > 0")


class Block:
    """The counts of terms in some documents, by term, ready to be searched."""

    def __init__(self, docs: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray, weights: np.ndarray):
        self.docs, self.lengths = docs, lengths
        owners = np.repeat(np.arange(len(docs)), sizes)
        order = np.argsort(terms, kind="stable")
        terms, times, owners = terms[order].astype(np.int64), times[order], owners[order]
        #: Where each term's documents are in the arrays, in order of term and document.
        self.places = terms * len(docs) + owners
        self.scores = weights[terms] * (10**9 * times // (1000 * times + 20 * lengths[owners]))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, terms, times)
        self.bitmaps, self.weights = np.zeros((len(weights), (len(docs) + 7) // 8), np.uint8), weights
        for at in range(0, len(weights), 512):
            some = slice(*np.searchsorted(terms, [at, at + 512]))
            present = np.zeros((min(512, len(weights) - at), len(docs)), bool)
            present[terms[some] - at, owners[some]] = True
            self.bitmaps[at : at + 512] = np.packbits(present, axis=1)

    def best(self, terms: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of the ``count`` best documents for some terms."""
        terms = terms[self.most[terms] > 0]
        if not len(terms):
            return self.docs[:0], self.lengths[:0]
        present = np.unpackbits(self.bitmaps[terms], axis=1, count=len(self.docs))
        masks = np.packbits(present, axis=0)
        masks = np.pad(masks, ((0, -len(masks) % 8), (0, 0))).T.copy().view(np.uint64)
        # Documents by mask, the shortest first: those at ``first`` stand for their groups.
        order = np.lexsort((self.lengths, *masks.T))
        changes = (masks[order[1:]] != masks[order[:-1]]).any(axis=1)
        first = np.flatnonzero(np.append(True, changes))
        group = order[first]
        most, weights = self.most[terms].astype(float)[:, None], self.weights[terms].astype(float)[:, None]
        greatest = (present[:, group] * (weights * (1e9 * most / (1000 * most + 20 * self.lengths[group])))).sum(axis=0) + 1
        sizes = np.diff(np.append(first, len(order)))
        by_greatest = np.argsort(-greatest, kind="stable")
        greatest, first, sizes = greatest[by_greatest], first[by_greatest], sizes[by_greatest]
        ends = np.cumsum(sizes)

        found, scores, done, wanted = self.docs[:0], self.lengths[:0], 0, 4 * count
        while done < len(sizes) and not (len(scores) == count and greatest[done] < scores[-1]):
            upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + wanted, "right")))
            if len(scores) == count:  # no group below the last score taken so far can matter
                upto = min(upto, int(np.searchsorted(-greatest, -scores[-1], "right")))
            some = sizes[done:upto]
            members = order[np.repeat(first[done:upto] - np.cumsum(some) + some, some) + np.arange(some.sum())]
            places = terms[:, None] * len(self.docs) + members
            at = np.minimum(np.searchsorted(self.places, places), len(self.places) - 1)
            score = np.where(self.places[at] == places, self.scores[at], 0).sum(axis=0)
            found, scores = np.append(found, self.docs[members]), np.append(scores, score)
            best = np.lexsort((found, -scores))[:count]
            best = best[scores[best] > 0]
            found, scores, done, wanted = found[best], scores[best], upto, 2 * wanted
        return found, scores


def _blocks(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[Block]:
    """The documents of some batches, in blocks of a bounded size."""

    def block() -> Block:
        table = pa.Table.from_batches(held).combine_chunks()
        lists = table["terms"].combine_chunks(), table["times"].combine_chunks()
        sizes = lists[0].value_lengths().to_numpy(zero_copy_only=False)
        return Block(table["doc"].to_numpy(), table["length"].to_numpy(), sizes, *[x.flatten().to_numpy() for x in lists], weights)

    held, docs, counts = [], 0, 0
    for batch in batches:
        for at in range(0, len(batch), 1024):
            held.append(batch.slice(at, 1024))
            docs, counts = docs + len(held[-1]), counts + len(held[-1]["terms"].flatten())
            if docs >= BLOCK_DOCS or counts >= BLOCK_COUNTS:
                yield block()
                held, docs, counts = [], 0, 0
    if held:
        yield block()


def _ranked(found: DataFrame, count: int, *more: str) -> DataFrame:
    best = Window.partitionBy("item", *more).orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def _search(docs: DataFrame, terms: DataFrame, count: int, key: str, text: str) -> DataFrame:
    """The best documents for the items of one pass, whose terms fit into memory."""
    items: dict = {}
    for row in terms.collect():
        items.setdefault(row["item"], []).append(row["term"])
    vocabulary = sorted({term for found in items.values() for term in found})
    numbers = {term: i for i, term in enumerate(vocabulary)}
    wanted = [(item, np.array(sorted(numbers[term] for term in found))) for item, found in items.items()]

    counts = stored(term_counts(docs, vocabulary, key=key, text=text), "term-counts")
    n, total = counts.agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, weights) if wanted else ():
            found = [block.best(terms, count) for _, terms in wanted]
            sizes = [len(docs) for docs, _ in found]
            columns = {"number": np.repeat(np.arange(len(wanted)), sizes)}
            columns |= {"doc": np.concatenate([docs for docs, _ in found]), "score": np.concatenate([x for _, x in found])}
            yield pa.RecordBatch.from_pydict(columns)

    length = F.expr(f"50 + 50 * n * {n} div {total or 1}").alias("length")
    found = counts.select("doc", length, "terms", "times").mapInArrow(search, "number long, doc long, score long")
    kind = terms.schema["item"].dataType.simpleString()
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(wanted)], f"number long, item {kind}")
    return found.join(F.broadcast(names), "number")


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    count: int,
    *,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """item, rank, doc and score of the ``count`` best documents for each item."""
    terms = stored(_item_terms(items, item, item_text), "item-terms")
    passes = terms.count() // ITEM_TERMS + 1
    dealt = [terms.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i) for i in range(passes)]
    found = reduce(DataFrame.unionByName, [_search(docs, some, count, key, text) for some in dealt])
    # Merged in two steps, so that no task gets the finds of all blocks for an item.
    found = _ranked(found.withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(64))), count, "part")
    return _ranked(found, count).select("item", "rank", "doc", "score")
