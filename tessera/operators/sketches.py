"""Frequent values and distinct counts of columns with very many values.

Frequent values are counted exactly: partial counts are summed map-side, so a value
that makes up a third of all rows is one row per task in the shuffle.

Distinct counts use the DataSketches HLL aggregate built into Spark, which
merges partial sketches across tasks and is exact while a sketch is still in
its small list mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count: relative standard error 1.04 / 2**(16/2) = 0.4%
HLL_LG_K = 16


def heavy_hitters(values: DataFrame, col: str, share: float) -> DataFrame:
    """(value, count, total) for every value with count >= share * total rows.

    ``values`` must not hold NULLs in ``col``. Counts are exact.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    total = values.count()
    counted = values.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    return (counted.filter(F.col("count") >= F.lit(share * total))
            .withColumn("total", F.lit(total).cast("long")))


def distinct_estimate(col: Column | str) -> Column:
    """Mergeable HLL estimate of distinct non-NULL values (aggregate expression)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("double")
