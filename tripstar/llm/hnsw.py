"""Nearest neighbours of vectors, by small-world graphs of one shard each.

Equal vectors are indexed once.  The distinct ones are dealt to shards of a
bounded size, and each shard gets its own hierarchical navigable small-world
graph: every vector is linked to near ones in different directions, and a part of
them again in sparser layers above, where a search starts.  A shard's index is
one file of flat arrays on shared storage.  One task reads it, once, and searches it for
all queries as they stream past; the shards' nearest are merged.  Shards are as large as
a task's memory allows, so that queries meet few of them.

The graphs are built and searched for many vectors at once, with array
operations.  Distances in the result are Euclidean, in double precision.

Defined cases: vectors that are null, zero, empty or hold null or non-finite
components take no part; vectors are compared with those of their own length
only; a query is never its own neighbour; equal distances go by id.  Rows that share an
id are vectors of their own, so an id can be found twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from io import BytesIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.llm.storage import new_folder, read_file, stored, write_file

#: Part of a task's share of executor memory that a shard's vectors and links take.
SHARD_SHARE = 1 / 64
LINKS = 16  # per vector and layer; twice as many in the lowest
BREADTH = 64  # vectors that a search keeps in view
TOGETHER = 256  # vectors inserted or searched at once
AHEAD = 4  # vectors of each search whose links are followed in one step


def _near(vectors: np.ndarray, squares: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances, less the query's own square, of each query to its row of ids."""
    return squares[ids] - 2 * np.matmul(vectors[ids], queries[:, :, None])[:, :, 0]


def _search(vectors, squares, links, queries, entries, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids nearest to each query that its walk from ``entries`` finds, and their distances; -1 fills up."""
    n = len(queries)
    ids = np.full((n, breadth), -1, np.int64)
    far = np.full((n, breadth), np.inf, np.float32)
    ids[:, 0], far[:, :1] = entries, _near(vectors, squares, entries[:, None], queries)
    seen = np.zeros((n, len(vectors) + 1), bool)
    seen[np.arange(n), entries] = seen[:, -1] = True
    done = ids < 0
    rows = np.arange(n)
    while len(rows):
        open_far = np.where(done[rows], np.inf, far[rows])
        best = np.argpartition(open_far, min(AHEAD, breadth) - 1, axis=1)[:, :AHEAD]
        usable = np.isfinite(np.take_along_axis(open_far, best, 1))
        going = usable.any(axis=1)
        rows, best, usable = rows[going], best[going], usable[going]
        if not len(rows):
            break
        done[rows[:, None], best] = True
        found = np.where(usable[:, :, None], links[ids[rows[:, None], best]], -1).reshape(len(rows), -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[rows[:, None], found]] = -1
        seen[rows[:, None], found] = True
        found_far = np.where(found < 0, np.inf, _near(vectors, squares, found, queries[rows]))
        all_far = np.concatenate([far[rows], found_far], axis=1)
        keep = np.argpartition(all_far, breadth - 1, axis=1)[:, :breadth]
        far[rows] = np.take_along_axis(all_far, keep, 1)
        ids[rows] = np.take_along_axis(np.concatenate([ids[rows], found], axis=1), keep, 1)
        done[rows] = np.take_along_axis(np.concatenate([done[rows], found < 0], axis=1), keep, 1)
    return ids, far


def _spread(vectors: np.ndarray, centres: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of each row's ids: near its centre, and nearer to it than to those chosen before.

    Places that are left go to the nearest of the others.
    """
    apart = ((vectors[ids] - vectors[centres][:, None]) ** 2).sum(axis=2)
    apart[(ids < 0) | (ids == centres[:, None])] = np.inf
    order = np.argsort(apart, axis=1, kind="stable")
    ids, apart = np.take_along_axis(ids, order, 1), np.take_along_axis(apart, order, 1)
    points, rows = vectors[ids], np.arange(len(ids))
    squares = (points**2).sum(axis=2)
    chosen = np.zeros(ids.shape, bool)
    shaded = ~np.isfinite(apart)
    for _ in range(min(count, ids.shape[1])):
        free = ~(shaded | chosen)
        pick, any_free = free.argmax(axis=1), free.any(axis=1)
        if not any_free.any():
            break
        chosen[rows[any_free], pick[any_free]] = True
        between = squares + squares[rows, pick][:, None] - 2 * np.matmul(points, points[rows, pick][:, :, None])[:, :, 0]
        shaded |= any_free[:, None] & (between < apart)
    rank = np.where(chosen, 0, np.where(np.isfinite(apart), 1, 2))
    best = np.argsort(rank, axis=1, kind="stable")[:, :count]
    out = np.where(np.take_along_axis(rank, best, 1) < 2, np.take_along_axis(ids, best, 1), -1)
    return np.pad(out, ((0, 0), (0, count - out.shape[1])), constant_values=-1)


def build(vectors: np.ndarray) -> np.ndarray:
    """The graph's links: an array (layer, vector, link), the lowest layer first, -1 where there is none.

    Vectors are in random order, and the first ones form the upper layers, so
    every layer holds the beginning of the one below it.
    """
    n, squares = len(vectors), (vectors**2).sum(axis=1)
    sizes = [n]
    while sizes[-1] > 2 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    links = np.full((len(sizes), n, 2 * LINKS), -1, np.int32)
    for layer in reversed(range(len(sizes))):
        most = 2 * LINKS if layer == 0 else LINKS
        graph = links[layer]
        for at in range(0, sizes[layer], TOGETHER):
            new = np.arange(at, min(at + TOGETHER, sizes[layer]))
            among = np.broadcast_to(new, (len(new), len(new)))
            if at:
                entries = _descend(vectors, squares, links[layer + 1 :], vectors[new])
                found, _ = _search(vectors, squares, graph, vectors[new], entries, BREADTH)
                close = _near(vectors, squares, among, vectors[new])
                among = np.argpartition(close, min(most, len(new)) - 1, axis=1)[:, :most] + at
                among = np.concatenate([found, among], axis=1)
            graph[new, :most] = chosen = _spread(vectors, new, among, most)
            target, source = chosen.ravel(), np.repeat(new, most)
            target, source = target[target >= 0], source[target >= 0]
            order = np.lexsort((((vectors[target] - vectors[source]) ** 2).sum(axis=1), target))
            target, source = target[order], source[order]
            nodes, first = np.unique(target, return_index=True)
            nth = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
            back = np.full((len(nodes), most), -1)
            near = nth < most
            back[np.searchsorted(nodes, target[near]), nth[near]] = source[near]
            both = np.sort(np.concatenate([graph[nodes, :most], back], axis=1), axis=1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            graph[nodes, :most] = _spread(vectors, nodes, both, most)
    return links


def _descend(vectors, squares, upper, queries) -> np.ndarray:
    """Where to enter a layer: the nearest vector found in the layers above it."""
    entries = np.zeros(len(queries), np.int64)
    for graph in upper[::-1]:
        ids, far = _search(vectors, squares, graph, queries, entries, AHEAD)
        entries = ids[np.arange(len(ids)), far.argmin(axis=1)]
    return entries


def search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest vectors found for each query, -1 where there are fewer."""
    squares, out = (vectors**2).sum(axis=1), []
    for at in range(0, len(queries), TOGETHER):
        some = queries[at : at + TOGETHER]
        entries = _descend(vectors, squares, links[1:], some)
        ids, far = _search(vectors, squares, links[0], some, entries, max(BREADTH, 2 * count))
        out.append(np.take_along_axis(ids, np.argsort(far, axis=1, kind="stable")[:, :count], 1))
    return np.concatenate(out)


def shard_bytes(spark: SparkSession) -> int:
    """Size of the vectors and links of one shard, from the memory that executors have for each task."""
    conf, jvm = spark.sparkContext.getConf(), spark.sparkContext._jvm
    memory = jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(conf.get("spark.executor.memory", "1g"))
    return int(memory / int(conf.get("spark.executor.cores", "1")) * SHARD_SHARE)


def _index_shard(folder: str):
    """Writes the graph of one shard's vectors to a file."""

    def write(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id").sample(frac=1, random_state=0)
        vectors = np.stack(part["embedding"].to_numpy())  # as precise as the column
        links = build(vectors.astype(np.float32, copy=False))
        np.savez(content := BytesIO(), ids=part["vec_id"].to_numpy(np.int64), vectors=vectors, links=links)
        write_file(f"{folder}/{part['dims'].iloc[0]}-{part['shard'].iloc[0]}.npz", content.getvalue())
        return part[["dims", "shard"]][:1]

    return write


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_size: int | None = None,
) -> DataFrame:
    """query_id, rank, vec_id and score of the ``count`` nearest vectors found for each query.

    ``shard_size`` is the bytes of vectors and links in one shard; by default it follows from executor memory.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("embedding"))
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where("vec_id IS NOT NULL").where(finite & F.exists("embedding", lambda x: x != 0))

    # Of equal vectors only the first ids can be among the nearest, and one more if the query is one of them.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = usable(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1)
    rows = rows.withColumn("first_id", F.min("vec_id").over(Window.partitionBy("embedding")))
    rows = stored(rows.withColumn("dims", F.size("embedding")), "vectors")
    distinct = rows.where("copy = 1").select("dims", "vec_id", "embedding")
    size = distinct.agg(F.sum(4 * (F.col("dims") + 4 * LINKS))).first()[0] or 0
    shards = size // (shard_size or shard_bytes(vectors.sparkSession)) + 1
    distinct = distinct.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    folder = new_folder(vectors.sparkSession, "vector-index")
    index = stored(distinct.groupBy("dims", "shard").applyInPandas(_index_shard(folder), "dims int, shard long"), "shards")

    asked = usable(queries).select(F.col("vec_id").alias("query_id"), "embedding", F.size("embedding").alias("dims"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded, shard, single = None, {}, None
        for batch in batches:
            part = batch.to_pandas()
            for place, some in part.groupby(["dims", "shard"], sort=False):
                if place != loaded:
                    loaded, shard = place, dict(np.load(BytesIO(read_file(f"{folder}/{place[0]}-{place[1]}.npz"))))
                    single = shard["vectors"].astype(np.float32, copy=False)
                queries = np.stack(some["embedding"].to_numpy())
                found = search(single, shard["links"], queries.astype(np.float32), count + 1)
                which, at = np.nonzero(found >= 0)
                found = found[which, at]
                apart = shard["vectors"][found].astype(np.float64) - queries[which].astype(np.float64)
                columns = {"query_id": some["query_id"].to_numpy()[which], "first_id": shard["ids"][found]}
                yield pa.RecordBatch.from_pydict(columns | {"score": np.sqrt((apart**2).sum(axis=1))})

    # A row per query and shard, each shard's together.
    asked = asked.join(F.broadcast(index), "dims").repartition(index.count() or 1, "dims", "shard").sortWithinPartitions("dims", "shard")
    found = asked.select("query_id", "embedding", "dims", "shard").mapInArrow(find, "query_id long, first_id long, score double")
    merged = Window.partitionBy("query_id").orderBy("score", "first_id")
    found = found.withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= count + 1).drop("rank")
    found = found.join(rows.select("first_id", "vec_id"), "first_id").where("vec_id != query_id")
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count)
    return found.select("query_id", "rank", "vec_id", "score")
