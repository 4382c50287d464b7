"""Durable, ordered text archives: one per dataset, read back line by line.

An archive stores a dataset's merged text as rows ``(pos, line)`` split at LF,
in Parquet, in a folder of its own. Spark's text writer would end every line
and loses order across part files, so the position is stored next to each
line; reading back never depends on how the files were split. Positions are
dense per dataset and are counted where the lines lie, so a dataset that
holds a large share of the lines is still written by many tasks.

Folders are named by a checksum of the dataset's id, as an id may be empty or hold
characters that a path can't. The id itself is stored with the lines and in a table of
contents, which tells where each archive lies.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.positions import dense_positions
from tessera.operators.reuse import follow_pointer, set_pointer

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("dataset_id", T.StringType()), T.StructField("pos", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("folder", T.StringType()),
])
CONTENTS_SCHEMA = "dataset_id string, archived_lines bigint, path string"


def folder_name(dataset_id: Column) -> Column:
    """A folder name for any dataset id."""
    return F.coalesce(F.sha2(dataset_id, 256), F.lit("none"))


def archive_rows(lines: DataFrame) -> DataFrame:
    """(dataset_id, pos, line): the text of each dataset split at LF with positions.

    ``lines`` holds ``(dataset_id, chunk_id, line_no, line)`` in that order (see
    ``in_order``); the text of a dataset is its lines joined by LF.
    """
    parts = lines.select("dataset_id", F.explode(F.split("line", "\n", -1)).alias("line"))
    return dense_positions(parts, ["dataset_id"]).select("dataset_id", "pos", "line")


def write_archive(lines: DataFrame, datasets: DataFrame, root: str) -> DataFrame:
    """Write one archive per dataset under ``root``, replacing any previous archive.

    ``lines`` are sorted by dataset, chunk and line number, as ``in_order`` saves them.

    The archive set is written to a fresh folder under ``root`` and then made
    current by a small pointer table, so a rewrite replaces every archive whole
    and a stopped write is never visible. ``datasets`` lists every dataset
    that gets an archive. One without lines has a folder with a single row that has
    no position, which readers leave out.
    Returns the table of contents, ``(dataset_id, archived_lines, path)``, as stored.
    """
    spark = lines.sparkSession
    target = f"{root.rstrip('/')}/archive-data/{uuid.uuid4().hex}"
    names = datasets.select("dataset_id").distinct()
    empty = names.join(lines.select("dataset_id").distinct(), "dataset_id", "left_anti").select(
        "dataset_id", F.lit(None).cast("long").alias("pos"), F.lit(None).cast("string").alias("line"))
    # each task writes contiguous runs of one or a few datasets
    rows = archive_rows(lines).unionByName(empty).withColumn("folder", folder_name(F.col("dataset_id")))
    rows.sortWithinPartitions("folder", "pos").write.partitionBy("folder").parquet(f"{target}/lines")
    written = spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{target}/lines").groupBy("dataset_id").agg(F.count("pos").alias("archived_lines"))
    path = F.concat(F.lit(f"{target}/lines/folder="), folder_name(F.col("dataset_id")))
    written.select("dataset_id", "archived_lines", path.alias("path")).write.parquet(f"{target}/contents")
    set_pointer(spark, f"{root.rstrip('/')}/archive-current", target)
    return archive_contents(spark, root)


def _current(spark: SparkSession, root: str) -> str:
    target = follow_pointer(spark, f"{root.rstrip('/')}/archive-current")
    if target is None:
        raise ValueError(f"no archive was written under {root}")
    return target


def archive_contents(spark: SparkSession, root: str) -> DataFrame:
    """``(dataset_id, archived_lines, path)`` of the current archive set under ``root``."""
    return spark.read.schema(CONTENTS_SCHEMA).parquet(f"{_current(spark, root)}/contents")


def read_archive(spark: SparkSession, root: str, dataset_id: str | None = None) -> DataFrame:
    """All lines of the current archives under ``root`` as ``(dataset_id, pos, line)``.

    With a ``dataset_id``, only that dataset's folder is read.
    """
    rows = spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{_current(spark, root)}/lines")
    if dataset_id is not None:
        rows = rows.filter(F.col("folder") == hashlib.sha256(dataset_id.encode()).hexdigest())
    return rows.filter(F.col("pos").isNotNull()).select("dataset_id", "pos", "line")
