"""Result reuse: a keyed Parquet store of finished results, and atomic publishing.

A stored result is identified by a key that hashes everything the result
depends on (function version and inputs). A run joins its inputs to the store,
saves which of them are missing, computes those, and appends the new successful
results once. Failures are never stored, so they are retried by the next run. Results lie
in buckets by where their inputs belong, so a run over a few chunks reads a few buckets.

Publishing writes a complete output to a fresh folder and then records that
folder in a small pointer table; readers follow the pointer, so an output is
visible whole or not at all, and a stopped run leaves nothing half-visible.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

#: Folders of a stored table; a batch rewrites only those in which its rows lie.
BUCKETS = 64
POINTER_SCHEMA = "version bigint, path string"


def identity_key(version: Column | str, *parts: Column) -> Column:
    """A SHA-256 identity of a version string and the input columns."""
    v = F.lit(version) if isinstance(version, str) else version
    return F.sha2(F.to_json(F.struct(v.alias("v"), *[p.alias(f"p{i}") for i, p in enumerate(parts)])), 256)


def read_store(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored results at ``path`` (empty when nothing was stored yet)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def bucket_of(place: list[str]) -> Column:
    """One of BUCKETS numbers for each value of the ``place`` columns."""
    return F.pmod(F.xxhash64(*place), F.lit(BUCKETS)).cast("int")


class ResultStore(NamedTuple):
    """Finished results by ``key``, in a folder for each bucket of the ``place`` columns of their inputs."""

    path: str
    schema: str
    place: list[str]

    def near(self, inputs: DataFrame) -> DataFrame:
        """The stored results in the buckets of ``inputs``; no other bucket is read."""
        spark = inputs.sparkSession
        buckets = [r[0] for r in inputs.select(bucket_of(self.place)).distinct().collect()]
        stored = read_store(spark, self.path, f"{self.schema}, _bucket int")
        return stored.filter(F.col("_bucket").isin(buckets)).drop("_bucket").dropDuplicates(["key"])

    def add(self, results: DataFrame, inputs: DataFrame) -> None:
        """Append those results of ``inputs`` whose key is not stored yet, each once."""
        fresh = results.dropDuplicates(["key"]).join(self.near(inputs).select("key"), "key", "left_anti")
        placed = fresh.select(*StructType.fromDDL(self.schema).names, bucket_of(self.place).alias("_bucket"))
        placed.hint("rebalance", "_bucket").write.mode("append").partitionBy("_bucket").parquet(self.path)


def set_pointer(spark: SparkSession, pointer: str, target: str) -> None:
    """Make ``target`` what ``pointer`` names.

    Pointers only grow: a new row with the next version is added, and readers follow
    the highest. A write that stops midway leaves the previous target in force.
    """
    version = spark.read.schema(POINTER_SCHEMA).parquet(pointer).agg(F.max("version")).first()[0] if follow_pointer(spark, pointer) else 0
    spark.createDataFrame([(version + 1, target)], POINTER_SCHEMA).coalesce(1).write.mode("append").parquet(pointer)


def follow_pointer(spark: SparkSession, pointer: str) -> str | None:
    """What ``pointer`` names, or None if it was never set. Any other fault is raised."""
    try:
        rows = spark.read.schema(POINTER_SCHEMA).parquet(pointer)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows.agg(F.max_by("path", "version")).first()[0]


def publish(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` whole to a fresh folder under ``root`` and point ``name`` at it."""
    target = f"{root}/{name}-data/{uuid.uuid4().hex}"
    df.write.parquet(target)
    set_pointer(df.sparkSession, f"{root}/{name}-current", target)
    return target


def first_per_key(rows: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _bucket_paths(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    return json.loads(follow_pointer(spark, f"{root}/{name}-buckets") or "{}")


def upserted(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table that ``upsert`` has built under ``root``."""
    return spark.read.parquet(*_bucket_paths(spark, root, name).values())


def upsert(batch: DataFrame, root: str, name: str, key: list[str], order: list[Column], place: list[str] | None = None) -> DataFrame:
    """Merge ``batch`` into the table ``name`` under ``root`` and return the table.

    Per ``key`` the first row under ``order`` wins. When ``order`` is a total
    order on rows, the merge is associative and commutative: any split into
    batches, in any order, applied any number of times, gives the same table.

    The table lies in buckets by the ``place`` columns (those of the key if none are
    given). The buckets that the batch touches are written anew, and a pointer then names
    all current ones at once, so readers see a batch whole or not at all.
    """
    spark, bucket = batch.sparkSession, bucket_of(place or key)
    paths = _bucket_paths(spark, root, name)
    new = first_per_key(batch, key, order).withColumn("_bucket", bucket).cache()
    touched = [str(r[0]) for r in new.select("_bucket").distinct().collect()]
    if touched or not paths:
        target = f"{root}/{name}-data/{uuid.uuid4().hex}"
        old = [paths[b] for b in touched if b in paths]
        rows = new
        if old:
            rows = first_per_key(new.unionByName(spark.read.schema(batch.schema).parquet(*old).withColumn("_bucket", bucket)), key, order)
        if touched:
            rows.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(target)
            paths |= {b: f"{target}/_bucket={b}" for b in touched}
        else:
            # an empty table still has its columns
            batch.limit(0).write.parquet(target)
            paths["0"] = target
        set_pointer(spark, f"{root}/{name}-buckets", json.dumps(paths))
    new.unpersist()
    return upserted(spark, root, name)
