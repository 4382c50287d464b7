"""Row enrichment: name joining with its length, and the log score.

Both are single projections of built-in expressions, so they fuse into the
scan's code-generated stage and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_names(first: Column, last: Column) -> Column:
    """First and last name joined by one space, exactly as stored; NULL if either is."""
    # concat (unlike concat_ws) yields NULL when a part is NULL
    return F.concat(first, F.lit(" "), last)


def name_length(name: Column) -> Column:
    """Length in Unicode code points."""
    return F.length(name).cast("int")


def name_sentence(name: Column, length: Column) -> Column:
    return F.format_string("'%s' has %d characters", name, length)


def describe_names(df: DataFrame, key: str, first: str, last: str) -> DataFrame:
    full = join_names(F.col(first), F.col(last))
    return (df.select(key, full.alias("full_name"))
            .withColumn("name_length", name_length(F.col("full_name")))
            .withColumn("sentence", F.when(F.col("full_name").isNotNull(),
                                           name_sentence(F.col("full_name"), F.col("name_length")))))


def log_score(x: Column) -> Column:
    """100 * ln(1 + x): -Infinity at -1, NaN below -1 or for NaN, NULL for NULL.

    ``log1p`` keeps precision near 0; Spark returns NULL at and below -1, so
    those cases are restored explicitly.
    """
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(x), F.lit(float("nan")))
            .when(x == -1.0, F.lit(float("-inf")))
            .when(x < -1.0, F.lit(float("nan")))
            .otherwise(F.log1p(x) * 100.0))
