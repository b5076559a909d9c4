"""A training mix of documents whose sources have the weights asked for.

``mix`` repeats or thins out whole documents so that every source's words come
near its target, deals them to output shards with the same expected make-up,
and gives each row its place in its shard.

1. ``source_targets`` shares the total by weight.  A source never gives more than
   ``repeats`` times its words; what is left over goes to the others by weight.
2. A source's documents fall into blocks of about ``block_words`` words by a hash
   of their key.  Its target makes an exact quota of blocks: all of them as often
   as they fit, then a part, the last one cut between two documents.
3. A splitting tree deals the quotas of all sources to the shards.  Each node has
   a number of blocks per source and halves its shards; block after block goes
   left with the chance (places left / blocks left), which draws the halves from
   the multivariate hypergeometric distribution: sums stay exact.
4. Every shard takes its number of blocks from each source's shuffled sequence,
   so no two shards draw the same one, and its rows are ordered by a hash.

All of it is DataFrame and SQL functions.  Equal input and ``seed`` give the same
mix.  Only counts reach the driver.

Defined cases: a null source is a source; sources without a weight, with weight 0
or without words are left out; null sizes count as 0; rows that share a key are
drawn together.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.storage import stored

#: Blocks that the documents fall into at most, about; a larger corpus has larger blocks.
MOST_BLOCKS = 1 << 20
#: Rows up to which a table of sources or blocks is sent to every executor.
BROADCAST_ROWS = 200_000


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def source_targets(sources: DataFrame, repeats: float) -> DataFrame:
    """Add ``target`` to (source, size, weight): the words each source gives to the mix.

    The weighted shares of the whole have one level, words per unit of weight.
    Sources are full in the order of the level at which they reach their limit,
    so the level is the first that its own source can still meet.
    """
    limit, full_at = F.col("size") * repeats, F.try_divide(F.col("size") * repeats, F.col("weight"))
    order = Window.orderBy(full_at.asc_nulls_last(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    levels = sources.withColumn("level", F.try_divide(left, F.sum("weight").over(rest)))
    levels = levels.withColumn("nth", F.row_number().over(order))
    level = F.min(F.when(F.col("level") <= full_at, F.struct("nth", "level"))).over(everything)["level"]
    share = F.coalesce(level * F.col("weight"), F.when(F.col("weight") > 0, limit), F.lit(0.0))
    return levels.withColumn("target", F.least(limit, share)).drop("level", "nth")


def _uniform(*columns) -> str:
    """SQL for a number from 0 to 1 that depends on the given SQL expressions."""
    return f"(shiftrightunsigned(xxhash64({', '.join(map(str, columns))}), 11) * {2.0**-53!r}D)"


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal (source_no, quota) to shards: (shard, source_no, quota) with equal shard totals, one block apart at most."""
    left = f"""aggregate(quotas,
        named_struct('blocks', blocks, 'places', blocks * (shards div 2) div shards, 'taken', CAST(array() AS array<bigint>)),
        (all, source) -> aggregate(sequence(1L, source.quota),
            named_struct('blocks', all.blocks, 'places', all.places, 'taken', 0L),
            (one, i) -> IF({_uniform(seed, "shard", "shards", "source.source_no", "i")} * one.blocks < one.places,
                named_struct('blocks', one.blocks - 1, 'places', one.places - 1, 'taken', one.taken + 1),
                named_struct('blocks', one.blocks - 1, 'places', one.places, 'taken', one.taken)),
            one -> named_struct('blocks', one.blocks, 'places', one.places, 'taken', array_append(all.taken, one.taken))),
        all -> all.taken)"""
    half = """named_struct('shard', {shard}, 'shards', {shards}, 'quotas', filter(zip_with(quotas, taken,
        (q, t) -> named_struct('source_no', q.source_no, 'quota', {quota})), q -> q.quota > 0))"""
    whole = "named_struct('shard', shard, 'shards', shards, 'quotas', quotas)"
    first = half.format(shard="shard", shards="shards div 2", quota="t")
    second = half.format(shard="shard + shards div 2", shards="shards - shards div 2", quota="q.quota - t")
    tree = quotas.where("quota > 0").agg(F.sort_array(F.collect_list(F.struct("source_no", "quota"))).alias("quotas"))
    tree = tree.select(F.lit(0).cast("long").alias("shard"), F.lit(shards).cast("long").alias("shards"), "quotas")
    for depth in range((shards - 1).bit_length()):
        if depth % 6 == 5:
            tree = tree.repartition("shard")  # the nodes of many shards are split by many tasks
        nodes = tree.withColumn("blocks", F.expr("aggregate(quotas, 0L, (sum, q) -> sum + q.quota)"))
        nodes = nodes.withColumn("taken", F.expr(f"IF(shards > 1, {left}, NULL)"))
        halves = F.expr(f"explode(IF(shards > 1, array({first}, {second}), array({whole})))")
        tree = nodes.select(halves.alias("node")).select("node.*")
    return tree.select("shard", F.explode("quotas").alias("q")).select("shard", "q.*")


def mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: str,
    repeats: int,
    key: str = "doc_id",
    source: str = "source",
    block_words: int = 250_000,
    shard_blocks: int = 8,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """The mixed rows, and (source, size, weight, target) per source.

    ``weights`` has one row (source, weight) per source.  The mix has the columns
    of ``docs`` and mix_shard and mix_order, which replace any of these names.
    """
    place = F.expr(_uniform(seed, f"`{key}`"))
    slim = docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), place.alias("place")
    )
    sizes = slim.groupBy("source").agg(F.sum("size").alias("size"))
    sizes = sizes.join(weights.select(F.col("source").alias("of"), "weight"), F.col("source").eqNullSafe(F.col("of")), "left")
    sizes = sizes.select("source", "size", F.coalesce("weight", F.lit(0)).alias("weight"))
    sources = source_targets(sizes, repeats).withColumns(
        {
            "source_no": F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("long"),
            "blocks": F.ceil(F.col("size") / F.greatest(F.lit(block_words), F.sum("size").over(Window.partitionBy()) / MOST_BLOCKS)),
            "full": F.floor(F.coalesce(F.try_divide("target", "size"), F.lit(0))),
        }
    )
    sources = stored(sources, "sources")
    known = _small(sources.where("size > 0").withColumnRenamed("source", "of").drop("size"), sources.count())
    in_source = F.col("source").eqNullSafe(F.col("of"))
    block = F.floor(F.col("place") * F.col("blocks"))

    # The last, partial round takes blocks in order up to the target, the last one in part.
    placed = slim.join(known, in_source).withColumn("block", block)
    blocks = placed.groupBy("source_no", "block").agg(
        F.sum("size").alias("words"), F.first("full").alias("full"), F.first(F.col("target")).alias("target"), F.first("blocks").alias("blocks")
    )
    totals = sources.select(F.col("source_no").alias("no"), "size")
    blocks = blocks.join(_small(totals, sources.count()), F.col("source_no") == F.col("no")).drop("no")
    before = F.sum("words").over(Window.partitionBy("source_no").orderBy("block")) - F.col("words")
    blocks = stored(blocks.withColumn("room", F.col("target") - F.col("full") * F.col("size") - before), "blocks")
    cut = blocks.where("room > 0 AND room < words").select("source_no", "block", "room")
    inside = placed.join(_small(cut, sources.count()), ["source_no", "block"])
    so_far = F.sum("size").over(Window.partitionBy("source_no", "block").orderBy("place", "key")) - F.col("size") / 2
    cut = inside.withColumn("so_far", so_far).where("so_far <= room").groupBy("source_no", "block")
    cut = cut.agg(F.max("place").alias("until"))
    last = blocks.where("room >= words").select("source_no", "block", F.col("full").alias("round"), F.lit(1.0).alias("until"))
    last = last.unionByName(cut.join(blocks, ["source_no", "block"]).select("source_no", "block", F.col("full").alias("round"), "until"))
    rounds = blocks.where("full > 0").select("source_no", "block", F.explode(F.expr("sequence(0L, full - 1)")).alias("round"))
    draws = rounds.withColumn("until", F.lit(1.0)).unionByName(last)
    shuffled = Window.partitionBy("source_no").orderBy("round", F.xxhash64(F.lit(seed), "round", "block"), "block")
    draws = stored(draws.withColumn("draw", F.row_number().over(shuffled).cast("long")), "draws")

    quotas = draws.groupBy("source_no").agg(F.count("*").alias("quota"))
    n_draws, words = draws.count(), sources.agg(F.sum("size")).first()[0] or 0
    # Larger blocks make shards of fewer, so that a shard's size stays the same as long as it can.
    shard_blocks = max(1, round(shard_blocks * block_words / max(block_words, words / MOST_BLOCKS)))
    dealt = split_quotas(quotas, max(1, ceil(n_draws / shard_blocks)), seed)
    until = F.sum("quota").over(Window.partitionBy("source_no").orderBy("shard"))
    dealt = dealt.withColumn("until", until).select(
        "source_no", "shard", F.explode(F.expr("sequence(until - quota + 1, until)")).alias("draw")
    )
    draws = draws.join(_small(dealt, n_draws), ["source_no", "draw"])
    draws = draws.select(F.col("source_no").alias("no"), F.col("block").alias("drawn"), "until", "round", "shard")

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("mix_shard", "mix_order")]).alias("doc"), F.col(source).alias("source"), place.alias("place"))
    rows = rows.join(known, in_source).withColumn("block", block)
    drawn = (F.col("source_no") == F.col("no")) & (F.col("block") == F.col("drawn")) & (F.col("place") <= F.col("until"))
    mixed = rows.join(_small(stored(draws, "dealt-draws"), n_draws), drawn).select(
        "doc.*", F.col("shard").alias("mix_shard"), F.xxhash64(F.lit(seed), "shard", "round", "place").alias("mix_order")
    )
    return mixed, sources.select("source", "size", "weight", "target")


def arranged(mixed: DataFrame) -> DataFrame:
    """The mix with each shard's rows together, in their shuffled order.

    With a fixed number of partitions the shards stay apart, so that many tasks can read them.
    """
    partitions = int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return mixed.repartition(partitions, "mix_shard").sortWithinPartitions("mix_shard", "mix_order")
