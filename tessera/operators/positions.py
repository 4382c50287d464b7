"""Dense positions over ordered rows without putting a whole group on one task.

A per-group ``row_number()`` window sends every row of a group to one task,
which fails when one dataset holds a large share of the rows. Here the rows are
saved once, range-partitioned by (group, order) and sorted, so a hot group spans
many partitions. Each partition then numbers its rows as it reads them, and a small
table of where each group starts in each partition turns these numbers into
positions. That table has at most (partitions + groups) rows. It is written before it is
joined, so Spark knows its size: if it is small enough to broadcast, the rows themselves
are not moved again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import job_dir, saved, shuffle_partitions

#: Bits of a row's number that count within its partition; those above name the partition.
_WITHIN = 33


def in_order(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` sorted by ``order`` over all its partitions, and saved that way."""
    n = partitions or shuffle_partitions(df.sparkSession)
    return saved(df.repartitionByRange(n, *order).sortWithinPartitions(*order))


def dense_positions(rows: DataFrame, group: list[str], out: str = "pos") -> DataFrame:
    """Add ``out``: how many rows of its group come before each row.

    ``rows`` come from :func:`in_order`, whose order starts with ``group``, by steps that
    keep the order within each partition, such as filters, projections and explosions.
    """
    numbered = rows.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", _WITHIN))
    runs = numbered.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_size"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("_part", *group, (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first")).alias("_start"))
    path = job_dir(rows.sparkSession, "positions")
    starts.write.parquet(path)
    return (numbered.join(rows.sparkSession.read.schema(starts.schema).parquet(path), ["_part", *group])
            .withColumn(out, F.col("_row") + F.col("_start")).drop("_part", "_row", "_start"))
