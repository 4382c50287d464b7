"""Written intermediate tables: they cut lineage and outlive lost executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tessera.session import job_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under the shared working folder, and read back."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``written`` whose tables are deleted at the end; nothing may read them later."""
    made = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        made.append(job_dir(spark, name))
        df.write.parquet(made[-1])
        return spark.read.schema(df.schema).parquet(made[-1])

    try:
        yield keep
    finally:
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
