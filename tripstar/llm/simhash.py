"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has 64 bits; each is the majority, over all word shingles of the
text, of that bit of the shingle's hash.  Documents are linked if their
fingerprints differ in at most ``distance`` bits, and a group is what links
connect.

Links are found without comparing all pairs.  The fingerprint is cut into
``distance // 2 + 1`` segments, so of two linked fingerprints at least one
segment differs in one bit at most.  Every segment is indexed once for each of
its bits, with that bit left out; two segments at most one bit apart then have
such a variant in common.  Rows with equal variants are compared bit by bit.

A variant that many fingerprints share would make too many pairs.  Its members
are linked through the values around them instead: two fingerprints are within
the distance if and only if some value is within half of it from both, and all
that lie so close to one value are within the distance of the smallest of them.
One link each to that smallest one therefore keeps every group whole.

Joins are merge joins: the optimizer takes a table of variants to be as small as
the fingerprints that it is made from, and would send it whole to the driver.

Defined cases: a text without words has fingerprint 0 and is linked like any
other; copies of a text share a fingerprint, which is indexed once; a row with a
null id belongs to its group but never names it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.components import connected_components
from tripstar.llm.storage import stored
from tripstar.llm.texts import text_column

BITS = 64
#: Members of a variant up to which they are compared in pairs.
PAIRED = 12
#: Shingles hashed at once, which bounds the memory for a very long text.
PIECE = 1 << 16


def fingerprint(text: str, shingle: int) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""

    def start():
        from xxhash import xxh64_intdigest

        def of(content: bytes) -> int:
            words = content.lower().split()  # bytes: only A-Z change, only ASCII white space splits
            if not words:
                return 0
            line = b" ".join(words)
            ends = np.append(np.flatnonzero(np.frombuffer(line, np.uint8) == 32), len(line))
            last = ends[min(shingle, len(words)) - 1 :]
            first = np.append(0, ends[: len(last) - 1] + 1)
            ones = np.zeros(BITS, np.int64)
            for at in range(0, len(last), PIECE):
                spans = zip(first[at : at + PIECE].tolist(), last[at : at + PIECE].tolist(), strict=True)
                hashes = np.array([xxh64_intdigest(line[a:b], 42) for a, b in spans], "<u8")
                ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
            return int(np.packbits(2 * ones > len(last), bitorder="little").view("<i8")[0])

        return of

    return text_column(text, "long", start, pa.int64())


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs of ids that connect all fingerprints at most ``distance`` bits apart.

    ``prints`` has distinct values of ``print`` and one ``id`` for each.
    """
    # Each print makes dozens of variants, so its partitions must not be merged by their size before that.
    # Dealt by a hash of the print, as Spark leaves out a repartition by what rows are grouped by already.
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = prints.repartition(partitions, F.xxhash64("print"))
    segments = distance // 2 + 1
    variants = []
    for i in range(segments):
        segment = range(BITS * i // segments, BITS * (i + 1) // segments)
        mask = sum(1 << bit for bit in segment)
        variants += [F.col("print").bitwiseAND(F.lit(_signed(mask & ~(1 << bit)))) for bit in segment]
    index = prints.select("id", "print", F.posexplode(F.array(*variants)).alias("bit", "rest"))
    sizes = index.groupBy("bit", "rest").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(index.join(sizes.hint("merge"), ["bit", "rest"]), "shared-variants")

    members = shared.where(F.col("n") <= PAIRED).groupBy("bit", "rest")
    members = members.agg(F.collect_list(F.struct("print", "id")).alias("members"))
    near = F.expr(f"filter(members, m -> m.print > one.print AND bit_count(m.print ^ one.print) <= {distance})")
    pairs = members.select(F.explode("members").alias("one"), "members").select("one", F.explode(near).alias("other"))
    pairs = pairs.select(F.col("one.id").alias("a"), F.col("other.id").alias("b"))

    half = distance // 2
    flips = [
        F.struct(F.lit(_signed(sum(1 << bit for bit in bits))).alias("flip"), F.lit(n <= half).alias("close"))
        for n in range(distance - half + 1)
        for bits in combinations(range(BITS), n)
    ]
    crowded = shared.where(F.col("n") > PAIRED).select("id", "print").distinct()
    around = crowded.select("id", "print", F.explode(F.array(*flips)).alias("by"))
    around = around.select("id", F.col("print").bitwiseXOR(F.col("by.flip")).alias("value"), "by.close")
    centres = around.groupBy("value").agg(F.min(F.when(F.col("close"), F.col("id"))).alias("centre"), F.count("*").alias("n"))
    stars = around.join(centres.where("n > 1").hint("merge"), "value").where("id != centre").select("id", "centre")
    return pairs.union(stars).distinct()


def near_duplicates(
    docs: DataFrame, *, distance: int, shingle: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Key, fingerprint (16 hex digits) and component_id, the smallest key of its group, per document."""
    prints = stored(docs.select(F.col(key).alias("id"), fingerprint(text, shingle).alias("print")), "fingerprints")
    firsts = prints.groupBy("print").agg(F.min("id").alias("id"))
    groups = connected_components(links(firsts.where("id IS NOT NULL"), distance))
    firsts = firsts.join(groups.hint("merge"), F.col("id") == F.col("node"), "left")
    firsts = firsts.select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(firsts.hint("merge"), "print").select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
