"""Mix the sources of a corpus to target weights by balanced (cube-method) sampling.

Each document should be taken ``target / source size`` times on average. The whole
part of that number is certain; the fraction is an inclusion probability. The cube
method moves the vector of probabilities along directions that change neither the
expected documents nor the expected words of the source, until nearly all of them
are 0 or 1, so the totals hold without luck.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import written
from tessera.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Documents whose probabilities are moved together in one task.
GROUP_ROWS = 20_000
#: Documents of a source that are settled last, all together.
LANDED = 12
#: Up to so many sources, their targets are sent to every task instead of shuffling the documents.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target words of each source: shares by weight, none above ``most`` times its size.

    The excess of capped sources is shared anew by weight. With sources in order of
    size per weight, the capped ones come first, and the rest get one common level.
    The windows here run over one row per source, not over documents.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    ranked = by_source.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    everything, order = Window.partitionBy(), Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    total, total_weight = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0))) / (total_weight - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    levelled = ranked.withColumn("level", level).withColumn("fits", F.col("level") * F.col("weight") <= F.col("cap"))
    common = F.min(F.when(F.col("fits"), F.struct(F.col("cap") / F.col("weight"), F.col("level").alias("level")))).over(everything)["level"]
    return levelled.withColumn("common", common).select(
        "source", "source_size", "n_docs", F.coalesce(F.least(F.col("cap").cast("double"), F.col("common") * F.col("weight")), F.lit(0.0)).alias("target"))


def fly(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move probabilities along the null space of (1, size) until at most two are fractional."""
    chance, open_ = chance.tolist(), []
    size, draws = size.tolist(), iter(rng.random(len(chance) + 1).tolist())
    for k, p in enumerate(chance):
        if not 0 < p < 1:
            continue
        open_.append(k)
        if len(open_) < 3:
            continue
        a, b, c = open_
        move = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(move):
            move = (1, -1, 0)
        up = min((1 - chance[k]) / m if m > 0 else chance[k] / -m for k, m in zip(open_, move) if m)
        down = min(chance[k] / m if m > 0 else (1 - chance[k]) / -m for k, m in zip(open_, move) if m)
        step = up if next(draws) * (up + down) < down else -down
        for k, m in zip(open_, move):
            p = chance[k] + step * m
            chance[k] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
        open_ = [k for k in open_ if 0 < chance[k] < 1]
    return np.array(chance)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Settle the last few fractional probabilities: of all ways, the one nearest the words and documents they stand for."""
    left = np.flatnonzero((chance > 0) & (chance < 1))
    ways = (np.arange(1 << len(left))[:, None] >> np.arange(len(left)) & 1).astype(float)
    off = np.abs((ways - chance[left]) @ size[left]) + np.abs((ways - chance[left]).sum(1)) * size[left].mean() / 100 if len(left) else np.zeros(1)
    chance = chance.copy()
    chance[left] = ways[off.argmin()]
    return chance


def mover(seed: int, level: int, last: bool) -> Callable[[tuple, pa.Table], pa.Table]:
    """What one round does to the rows of one group; the last round leaves no fraction."""

    def move(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("size", "ascending")])
        chance, size = rows.column("chance").to_numpy(), rows.column("size").to_numpy()
        kept = np.flatnonzero((chance > 0) & (chance < 1))[-LANDED:] if last else []
        flown = np.delete(np.arange(len(chance)), kept)
        chance = chance.copy()
        chance[flown] = fly(chance[flown], size[flown], np.random.default_rng([seed, level, key[-1].as_py(), len(chance)]))
        return rows.set_column(rows.schema.get_field_index("chance"), "chance", pa.array(land(chance, size) if last else chance))

    return move


def balanced_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often to take each document so that each source comes near its target.

    docs: doc_id, source, size (words; not null). Returns those columns with
    source_size, target and copies (0 to ``most``). Sources are ranked by code point,
    null last. A source's documents are dealt into groups by a hash of their id;
    what each group leaves fractional is gathered and moved again, group size by
    group size, until one group holds it. Equal inputs give equal results. An empty
    table gives none; documents of size 0 are taken by the same rule; rows with
    equal ids and sizes are alike, so it doesn't matter which of them is taken.
    """
    targets = source_targets(docs, weights, most)
    largest, n_sources = docs.groupBy("source").count().agg(F.max("count"), F.count("*")).first()
    if n_sources <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    rated = (docs.join(targets, docs["source"].eqNullSafe(targets["source"])).drop(targets["source"])
             .withColumn("whole", F.floor(rate + 1e-9)).withColumn("chance", F.greatest(F.lit(0.0), rate - F.col("whole")))
             .withColumn("groups", F.ceil(F.col("n_docs") / GROUP_ROWS)).drop("n_docs"))
    columns = rated.columns
    groups, settled, level = (largest or 0) / GROUP_ROWS, None, 0
    while True:
        last = groups <= 1

        group = F.pmod(F.xxhash64("doc_id", F.lit(level)), F.greatest(F.lit(1), F.col("groups")))
        moved = rated.withColumn("group", group).groupBy("source", "group").applyInArrow(mover(seed, level, last), rated.withColumn("group", group).schema).select(columns)
        if last:
            settled = moved if settled is None else settled.unionByName(moved)
            return settled.withColumn("copies", (F.col("whole") + F.col("chance")).cast("int")).drop("whole", "chance", "groups")
        moved = written(moved, "mix-flight")
        fraction = (F.col("chance") > 0) & (F.col("chance") < 1)
        done = moved.filter(~fraction)
        settled = done if settled is None else settled.unionByName(done)
        groups, level = groups * 2 / GROUP_ROWS, level + 1
        rated = moved.filter(fraction).withColumn("groups", F.ceil(F.col("groups") * 2 / GROUP_ROWS))


def word_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and the number of words of each whole text (null: 0)."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, source, more) as the mix takes them: each document once, more often, or not at all."""
    sizes = written(word_counts(docs), "mix-sizes")
    copies = balanced_copies(sizes).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = docs.alias("d").join(copies.withColumnRenamed("doc_id", "taken_id").alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.taken_id")))
    times = F.explode(F.array_repeat(F.lit(0), F.col("c.copies")))
    return taken.select(F.struct("d.*").alias("row"), times).select("row.*")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The words that a mix of all documents, weighted 5, 2, 1 by source, takes from each."""
    sizes = written(word_counts(read_table(spark, tables, "documents")), "mix-sizes")
    return balanced_copies(sizes).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
