"""Token ids of documents in binary shards, found by key through a perfect hash.

``write_tokens`` sorts the documents by key, encodes them and writes one raw
file of ids per partition, so the shards follow each other in key order.  An
index of minimal perfect hashes then maps every key to its shard and offset:

    ids-<shard>.bin    the ids, two or four bytes each, little-endian, no gaps
    index-<bucket>.npz the perfect hash of the keys in one hash bucket, and per
                       slot a fingerprint, the shard, the offset and the length;
                       also, in order, the further copies of keys written repeatedly

A lookup hashes the key once for its bucket, once for its slot, and compares the
stored fingerprint, however many documents there are.  ``read_tokens`` does that
for a table of keys; ``TokenStore.get`` for a single one.

Defined cases: a null or empty text has only the end id.  Rows that share a key
are runs of their own, and all are found.  Rows whose key is null are written, first, but can't be looked up.  Keys that were never
written are not found, but for one in four billion that matches a fingerprint.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from importlib.util import find_spec
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.llm import perfect_hash
from tripstar.llm.storage import WholeFile, file_system, read_file, write_file

KEYS_PER_BUCKET = 100_000
#: Ids handed on at once when shards are read.
BATCH_BYTES = 8 << 20


class WordEncoder:
    """Encodes whole texts with a tokenizer file of the ``tokenizers`` library.

    A byte-level tokenizer never joins a character with a space that follows it,
    so such a text is encoded word by word, and the ids of a word are kept for its
    next use.  The new words of a text are encoded in one call.  Texts with runs of
    white space or added tokens, and all texts of other tokenizers, are encoded in
    one piece.
    """

    def __init__(self, path: str, dtype: str, kept_words: int = 700_000):
        import re

        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype, self.kept_words, self.words = np.dtype(dtype), kept_words, {}
        spec = json.loads(self.tokenizer.to_str())
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not spec.get("normalizer")
        )
        added = [re.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self.whole = re.compile("|".join([r"\s ", *added]))
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))  # byte-level: a character for each byte

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def _each(self, words: list[str]) -> list[bytes]:
        """The ids of each word, from encoding all of them as one text."""
        ids = self._encode("".join(words))
        edges = np.append(0, np.cumsum(self.n_bytes[ids]))
        ends = np.cumsum([len(word.encode()) for word in words])
        at = np.searchsorted(edges[:-1], ends)
        if not np.array_equal(edges[at], ends):  # the vocabulary lacks some of the bytes
            return [self._encode(word).tobytes() for word in words]
        content, cuts = ids.tobytes(), [0, *(at * self.dtype.itemsize).tolist()]
        return [content[start:end] for start, end in pairwise(cuts)]

    def __call__(self, text: str) -> bytes:
        if not self.by_word or self.whole.search(text):
            return self._encode(text).tobytes()
        first, *rest = text.split(" ")
        ids = list(map(self.words.get, rest))
        new = [at for at, known in enumerate(ids) if known is None]
        start, *found = self._each([first, *[" " + rest[at] for at in new]])
        for at, content in zip(new, found, strict=True):
            ids[at] = content
            if len(self.words) < self.kept_words and len(rest[at]) < 100:
                self.words[rest[at]] = content
        return start + b"".join(ids)


@lru_cache(maxsize=2)
def kept_encoder(path: str, dtype: str) -> WordEncoder:
    """This Python worker's encoder, which keeps the words that earlier tasks have met."""
    return WordEncoder(path, dtype)


def task_encoder(path: str, dtype: str) -> WordEncoder:
    """The worker's kept encoder, or a new one where workers lack this package; both give the same ids."""
    if not find_spec("tripstar"):
        return WordEncoder(path, dtype)
    from tripstar.llm import token_store  # the worker's own copy, which stays loaded between tasks

    return token_store.kept_encoder(path, dtype)


@dataclass(frozen=True)
class TokenStore:
    """A folder written by ``write_tokens``."""

    folder: str
    dtype: str
    buckets: int

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        return cls(folder, **json.loads(read_file(f"{folder}/store.json")))

    def shard(self, number: int) -> str:
        return f"{self.folder}/ids-{number:06d}.bin"

    def index(self, bucket: int) -> str:
        return f"{self.folder}/index-{bucket:06d}.npz"

    def entries(self, spark: SparkSession) -> DataFrame:
        """Key, shard, start and n_tokens of every run, as written."""
        return spark.read.parquet(f"{self.folder}/entries")

    def find(self, keys: np.ndarray, bucket: int) -> tuple[np.ndarray, np.ndarray]:
        """The runs of keys of one bucket: for each, the position of its key in ``keys``, and its index entry."""
        with np.load(io.BytesIO(read_file(self.index(bucket)))) as index:
            found = index["entries"][perfect_hash.slots(keys, int(index["seed"]), index["marks"])]
            copied, copies = index["copied"], index["copies"]
        rows = np.flatnonzero(found["fingerprint"] == _fingerprint(keys))
        if not len(copied):
            return rows, found[rows]
        first = np.searchsorted(copied, keys)
        more = np.searchsorted(copied, keys, "right") - first
        at = np.repeat(first - np.cumsum(more) + more, more) + np.arange(more.sum())
        return np.append(rows, np.repeat(np.arange(len(keys)), more)), np.append(found[rows], copies[at])

    def get(self, key: int, copy: int = 0) -> np.ndarray | None:
        """The ids of one key, or None; ``copy`` counts the runs of a key written repeatedly."""
        keys = np.array([key], np.int64)
        bucket = int(_bucket(keys, self.buckets)[0])
        fs, path = file_system(self.index(bucket))
        if not fs.get_file_info(path).is_file or len(entries := self.find(keys, bucket)[1]) <= copy:
            return None
        entry = entries[copy]
        width = np.dtype(self.dtype).itemsize
        fs, path = file_system(self.shard(int(entry["shard"])))
        with fs.open_input_file(path) as file:
            return np.frombuffer(file.read_at(int(entry["n_tokens"]) * width, int(entry["start"]) * width), self.dtype)


ENTRY = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("start", "<u8"), ("n_tokens", "<u8")])


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (perfect_hash.mix(keys, -2) >> np.uint64(32)).astype(np.uint32)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (perfect_hash.mix(keys, -1) % np.uint64(buckets)).astype(np.int64)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    *,
    end_id: int,
    vocabulary: int,
    key: str = "doc_id",
    text: str = "text",
    by_key: bool = True,
) -> TokenStore:
    """Encode every whole text and write the shards and their index to ``folder``.

    ``end_id`` closes each document.  Ids take two bytes if the ``vocabulary``
    allows it, else four.  With ``by_key=False`` the documents keep the order that
    they come in, such as that of a shuffled mix.
    """
    spark = docs.sparkSession
    dtype = "<u2" if max(vocabulary - 1, end_id) < 1 << 16 else "<u4"
    store = TokenStore(folder, dtype, 1)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = task_encoder(tokenizer, dtype), np.array([end_id], dtype).tobytes()
        shard, file, keys, lengths = TaskContext.get().partitionId(), None, [], []
        for batch in batches:
            file = file or WholeFile(store.shard(shard))
            for doc, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(content.as_py() or "") + end
                file.write(ids)
                keys.append(doc)
                lengths.append(len(ids))
        if file:
            file.publish()
            tokens = np.array(lengths, np.int64) // np.dtype(dtype).itemsize
            columns = [pa.array(keys, pa.int64()), pa.array([shard] * len(keys), pa.int32())]
            columns += [pa.array(np.cumsum(tokens) - tokens), pa.array(tokens)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "shard", "start", "n_tokens"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    if by_key:
        rows = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    rows.mapInArrow(write, "key long, shard int, start long, n_tokens long").write.parquet(f"{folder}/entries")

    entries = store.entries(spark).where("key IS NOT NULL")
    store = TokenStore(folder, dtype, entries.count() // KEYS_PER_BUCKET + 1)

    def index(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["key", "shard", "start"])
        keys, bucket = part["key"].to_numpy(np.int64), int(part["bucket"].iloc[0])
        runs = np.zeros(len(keys), ENTRY)
        runs["fingerprint"] = _fingerprint(keys)
        for name in ("shard", "start", "n_tokens"):
            runs[name] = part[name]
        again = part["key"].duplicated().to_numpy()
        seed, marks = perfect_hash.build(keys[~again])
        slots = np.zeros((~again).sum(), ENTRY)
        slots[perfect_hash.slots(keys[~again], seed, marks)] = runs[~again]
        np.savez(content := io.BytesIO(), seed=seed, marks=marks, entries=slots, copied=keys[again], copies=runs[again])
        write_file(store.index(bucket), content.getvalue())
        return pd.DataFrame({"bucket": [bucket], "n": [len(keys)]})

    _with_bucket(entries, store.buckets).groupBy("bucket").applyInPandas(index, "bucket long, n long").agg(
        F.sum("n")
    ).collect()
    write_file(f"{folder}/store.json", json.dumps({k: v for k, v in asdict(store).items() if k != "folder"}).encode())
    return store


def _with_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("bucket", pa.array(_bucket(batch.column("key").to_numpy(), buckets)))

    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(add, f"{schema}, bucket long")


def read_tokens(store: TokenStore, keys: DataFrame) -> DataFrame:
    """The ids of every key of a one-column table, looked up through the index.

    Returns a row for each run of a key: key, shard, start (the ids before the run, in all shards), n_tokens
    and ids (binary: unsigned 32-bit little-endian).  Keys not found are left out.
    """
    spark = keys.sparkSession
    keys = keys.select(F.col(keys.columns[0]).cast("long").alias("key")).where("key IS NOT NULL")

    def find(part: pd.DataFrame) -> pd.DataFrame:
        rows, found = store.find(part["key"].to_numpy(np.int64), int(part["bucket"].iloc[0]))
        return part[["key"]].iloc[rows].assign(**{name: found[name].astype(np.int64) for name in ("shard", "start", "n_tokens")})

    width = np.dtype(store.dtype).itemsize

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, ids, size = batch.to_pandas(), [], 0
            for row, (shard, start, n) in enumerate(zip(part["shard"], part["start"], part["n_tokens"], strict=True)):
                if not row or shard != part["shard"].iloc[row - 1]:
                    fs, path = file_system(store.shard(shard))
                    file = fs.open_input_file(path)
                ids.append(np.frombuffer(file.read_at(n * width, start * width), store.dtype).astype("<u4").tobytes())
                size += len(ids[-1])
                if size > BATCH_BYTES or row == len(part) - 1:
                    done = batch.slice(row + 1 - len(ids), len(ids))
                    yield done.append_column("ids", pa.array(ids, pa.binary()))
                    ids, size = [], 0

    entry = "key long, shard long, start long, n_tokens long"
    found = _with_bucket(keys, store.buckets).groupBy("bucket").applyInPandas(find, entry)
    payload = found.repartition("shard").sortWithinPartitions("shard", "start").mapInArrow(read, entry + ", ids binary")
    totals = store.entries(spark).groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    bases = totals.select(F.col("shard").cast("long").alias("shard"), before.alias("base"))
    return payload.join(F.broadcast(bases), "shard").select(
        "key", "shard", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids"
    )
