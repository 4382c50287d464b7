"""Product codes for vectors: each part of a vector is named by its nearest codebook entry.

Codebooks are learned by Lloyd's rounds in whole numbers, so results are exact and the
same on any cluster. From the second round on, most entries have stopped moving. A part
whose entry stayed where it was keeps its stored distance and is compared with the moved
entries only; a part whose entry moved is compared with all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import written

#: Components are rounded down to a multiple of one over this.
SCALE = 256
STATE = "vec_id bigint, label int, x array<bigint>, entry binary, distance array<bigint>"


class Codes(NamedTuple):
    """``rows`` (vec_id, label, x, entry: a byte per part, distance: squared, per part)
    and ``codebooks`` (part, entry, component)."""

    rows: DataFrame
    codebooks: np.ndarray


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, x): vectors without null, infinite or NaN components, in whole steps of 1/SCALE."""
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.filter(F.col("embedding").isNotNull() & usable).select(
        "vec_id", "label", F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE)).alias("x"))


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``x`` from each of ``entries``."""
    total = np.zeros((len(x), len(entries)), np.int64)
    for of_x, of_entries in zip(x.T, entries.T):
        gap = of_x[:, None] - of_entries
        total += gap * gap
    return total


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, distance) of the nearest of ``entries``, the first of equals."""
    far = squared_distances(x, entries)
    best = far.argmin(1)
    return best, far[np.arange(len(x)), best]


def reassign(x: np.ndarray, entry: np.ndarray, distance: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> None:
    """Update ``entry`` and ``distance`` in place after the ``moved`` ones of ``entries`` changed."""
    lost = moved[entry]
    entry[lost], distance[lost] = nearest(x[lost], entries)
    active, still = np.flatnonzero(moved), np.flatnonzero(~lost)
    if len(active) and len(still):
        best, far = nearest(x[still], entries[active])
        best = active[best]
        closer = (far < distance[still]) | ((far == distance[still]) & (best < entry[still]))
        entry[still[closer]], distance[still[closer]] = best[closer], far[closer]


def _parts(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """(part, row, component) of the vectors of ``batch``."""
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, parts, -1).transpose(1, 0, 2)


def _assigned(rows: DataFrame, old: np.ndarray | None, new: np.ndarray) -> DataFrame:
    """``rows`` with the nearest entry of ``new`` for each part; ``old`` are the codebooks they were last assigned by."""
    parts = len(new)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            x = _parts(batch, parts)
            if old is None:
                found = [nearest(x[p], new[p]) for p in range(parts)]
                entry, distance = (np.stack(f, 1) for f in zip(*found))
            else:
                entry = np.frombuffer(b"".join(batch.column("entry").to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
                distance = batch.column("distance").flatten().to_numpy().reshape(-1, parts).copy()
                for p in range(parts):
                    reassign(x[p], entry[:, p], distance[:, p], new[p], (old[p] != new[p]).any(1))
            listed = pa.ListArray.from_arrays(np.arange(0, distance.size + 1, parts, dtype=np.int32), distance.ravel())
            names = pa.array([bytes(row) for row in entry.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("vec_id", "label", "x")), names, listed],
                                             ["vec_id", "label", "x", "entry", "distance"])

    return written(rows.mapInArrow(assign, STATE), "vector-codes")


def _recentred(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its parts, rounded down; unused entries stay."""
    parts, size, width = codebooks.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts, size, width), np.int64), np.zeros((parts, size), np.int64)
        for batch in (b for b in batches if b.num_rows):
            entry = np.frombuffer(b"".join(batch.column("entry").to_pylist()), np.uint8).reshape(-1, parts)
            for p, x in enumerate(_parts(batch, parts)):
                np.add.at(total[p], entry[:, p], x)
                count[p] += np.bincount(entry[:, p], minlength=size)
        used = np.flatnonzero(count)
        sums = pa.array(list(total.reshape(-1, width)[used]), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count.ravel()[used]), sums], ["cell", "n", "total"])

    added = rows.select("x", "entry").mapInArrow(add_up, "cell bigint, n bigint, total array<bigint>").groupBy("cell").agg(
        F.sum("n").alias("n"), F.array(*(F.sum(F.get("total", F.lit(k))) for k in range(width))).alias("total"))
    moved = codebooks.copy().reshape(-1, width)
    # one row for each used entry
    for row in added.collect():
        moved[row["cell"]] = np.array(row["total"]) // row["n"]
    return moved.reshape(codebooks.shape)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codes:
    """Learn a codebook for each of ``parts`` equal parts, and name every part's nearest entry.

    vectors: vec_id, embedding (array of numbers), label; other columns are left out, as
    are vectors that are null, empty or have a null or non-finite component. The codebooks
    start as the vectors with the ``entries`` (256 at most) smallest ids, null ids last
    and equal ids by their components. Vectors must be as long as the first of these,
    and ``parts`` must divide that length; vectors of another length are left out.
    Repeated rows each count. Components may be up to 2**20 in size. Without vectors
    there are no rows and no codebooks.
    """
    whole = whole_vectors(vectors).filter(F.size("x") > 0)
    order = [F.col("vec_id").asc_nulls_last(), F.col("x")]
    first = whole.orderBy(*order).limit(1).collect()
    if not first:
        return Codes(vectors.sparkSession.createDataFrame([], STATE), np.zeros((parts, 0, 0), np.int64))
    length = len(first[0]["x"])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    whole = whole.filter(F.size("x") == length)
    start = np.array([r["x"] for r in whole.orderBy(*order).limit(entries).collect()], np.int64)
    codebooks = start.reshape(len(start), parts, -1).transpose(1, 0, 2)
    rows = _assigned(whole, None, codebooks)
    for _ in range(rounds):
        old, codebooks = codebooks, _recentred(rows, codebooks)
        rows = _assigned(rows, old, codebooks)
    return Codes(rows, codebooks)


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """The code of every vector of the embeddings table, with its error and that of its label."""
    rows, codebooks = compress(spark.read.parquet(f"{tables}/embeddings.parquet").withColumn("label", F.col("label").cast("int")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = rows.select("vec_id", "label", F.lower(F.hex("entry")).alias("code"),
                        F.aggregate("distance", F.lit(0).cast("bigint"), lambda a, d: a + d).alias("error"))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
