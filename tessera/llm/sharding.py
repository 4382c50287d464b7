"""Cut a corpus into contiguous shards of nearly equal bytes, keeping equal texts together.

Documents are ordered by a hash of their text, so equal texts are neighbours and
form one atomic group. The capacity is the smallest for which filling shards in
that order needs no more than the wanted number; it is found by binary search with
a greedy check. The search reads sums over ranges of the hash, not the groups: only
ranges in which a cut could fall are summed more finely, until the answer is exact.
What reaches the driver is therefore bounded whatever the number of documents.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import written
from tessera.sources.tables import read_table

#: The order of groups is a hash of so many bits; ranges are split by STEP bits at a time.
BITS, STEP = 63, 10
#: Rows numbered by one task.
CELL_ROWS = 10_000


class Range(NamedTuple):
    """Hashes from ``first`` on: their summed size, and whether they are a single group."""

    first: int
    size: int
    single: bool


def fill(ranges: list[Range], ends: list[int], capacity: int, shards: int, split: bool) -> list[int]:
    """Where each shard ends, as a running size, when filled greedily up to ``capacity``.

    A single group above the capacity gets a shard of its own. ``split`` lets a cut
    fall anywhere inside a range of several groups: the most that finer ranges could
    allow. Without it ranges are whole: the least.
    """
    at, cuts = 0, []
    for _ in range(shards):
        k = bisect_right(ends, at + capacity)
        if k < len(ends):
            begin = ends[k - 1] if k else 0
            if split and not ranges[k].single:
                at += capacity
            elif begin > at:
                at = begin
            elif ranges[k].single:
                at = ends[k]
        else:
            at = ends[-1]
        cuts.append(at)
    return cuts


def smallest_capacity(ranges: list[Range], ends: list[int], shards: int, split: bool) -> int:
    low, high = 0, ends[-1]
    while low < high:
        middle = (low + high) // 2
        if fill(ranges, ends, middle, shards, split)[-1] >= ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def cut_points(sizes: DataFrame, shards: int) -> list[int]:
    """The hash at which each shard but the first begins, for rows of (group, size)."""

    def summed(rows: DataFrame, bits: int) -> list[Range]:
        block = F.shiftright("group", BITS - bits)
        found = rows.groupBy(block.alias("block")).agg(F.sum("size").alias("size"), F.min("group").alias("first"), F.max("group").alias("last")).collect()
        return [Range(r["first"], r["size"], r["first"] == r["last"]) for r in found]

    bits = STEP
    ranges = sorted(summed(sizes, bits))
    while ranges:
        ends = list(accumulate(r.size for r in ranges))
        least, most = (smallest_capacity(ranges, ends, shards, split) for split in (True, False))
        if least == most:
            cuts = fill(ranges, ends, most, shards, False)
            return [ranges[bisect_right(ends, c)].first if c < ends[-1] else 1 << BITS for c in cuts[:-1]]
        doubtful = set()
        for low, high in zip(fill(ranges, ends, least, shards, False), fill(ranges, ends, most, shards, True)):
            doubtful.update(k for k in range(bisect_right(ends, low), min(bisect_right(ends, high) + 1, len(ranges))) if not ranges[k].single)
        blocks = [ranges[k].first >> (BITS - bits) for k in doubtful]
        inside = sizes.filter(F.shiftright("group", BITS - bits).isin(blocks))
        bits = min(BITS, bits + STEP)
        ranges = sorted([r for k, r in enumerate(ranges) if k not in doubtful] + summed(inside, bits))
    return []


def contiguous_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Put each document into one of ``shards`` shards of nearly equal bytes.

    docs: doc_id, text. A document's size is the UTF-8 bytes of its text plus 1; a
    null text counts as an empty one. Equal texts share a shard; a group of copies
    larger than an even share gets a shard to itself. With few groups the last
    shards stay empty, as do all for an empty table. Returns doc_id, size,
    text_crc32, shard and slot, the row's place in its shard from 0.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = written(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                                F.shiftrightunsigned(F.xxhash64(text), 64 - BITS).alias("group")), "shard-sizes")
    shard = sum((F.when(F.col("group") >= F.lit(c), 1).otherwise(0) for c in cut_points(sizes, shards) if c < 1 << BITS), F.lit(0))
    placed = sizes.withColumn("shard", shard)
    cells = 1 + placed.count() // (shards * CELL_ROWS)
    placed = placed.withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.lit(cells)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "cell").count().select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    numbered = placed.withColumn("place", F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")) - 1)
    return numbered.join(offsets, ["shard", "cell"]).select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot"))


def even_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, with copies of a text in one shard."""
    return contiguous_shards(read_table(spark, tables, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
