"""A Spark data sink that works on its rows and logs what it has done as it goes.

Calls to models and services are slow, cost money and give another answer each time. So a
task stores finished work every ``COMMIT_S`` seconds, in small Parquet files, instead of
when all its rows are done. A stopped job loses little more than the calls in flight, and
a task that is tried again takes up each row where it stopped.
"""

from __future__ import annotations

import concurrent.futures as cf
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from queue import Empty, SimpleQueue

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

COMMIT_S = 1.0

# What a row asks for and what is logged of it already; yields entries that belong together.
Work = Callable[[Row, list[dict]], Iterable[list[dict]]]


def _drained(made: SimpleQueue) -> list[dict]:
    entries = []
    while True:
        try:
            entries += made.get_nowait()
        except Empty:
            return entries


def work_and_log(rows: DataFrame, work: Work, log_path: str, schema: pa.Schema, key: str, concurrency: int) -> None:
    """Run ``work`` on every row, ``concurrency`` at a time in each task, and log its entries.

    ``key`` names the column by which entries belong to rows. The tasks write the log
    themselves, so ``log_path`` must lie in a file system that pyarrow opens: a folder that
    all machines share, HDFS, S3 or the like.
    """
    job = uuid.uuid4().hex

    class Writer(DataSourceWriter):
        def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
            files, folder = fs.FileSystem.from_uri(log_path)
            files.create_dir(folder)
            prefix = f"log-{job}-{TaskContext.get().partitionId()}-"
            known: dict[object, list[dict]] = {}
            # what an earlier attempt of this task has stored
            for found in files.get_file_info(fs.FileSelector(folder)):
                if found.base_name.startswith(prefix):
                    for entry in pq.read_table(found.path, filesystem=files, partitioning=None).to_pylist():
                        known.setdefault(entry[key], []).append(entry)
            made: SimpleQueue = SimpleQueue()

            def run(row: Row) -> None:
                for entries in work(row, known.get(row[key], [])):
                    made.put(entries)

            def store() -> None:
                entries = _drained(made)
                if entries:
                    name = f"{prefix}{uuid.uuid4().hex}.parquet"
                    # readers pass over names with a leading dot, so a file is seen whole or not at all
                    pq.write_table(pa.Table.from_pylist(entries, schema), f"{folder}/.{name}", filesystem=files)
                    files.move(f"{folder}/.{name}", f"{folder}/{name}")

            running, stored = set(), time.monotonic()
            with cf.ThreadPoolExecutor(max_workers=concurrency) as pool:
                while True:
                    running |= {pool.submit(run, row) for row in islice(iterator, concurrency - len(running))}
                    if not running:
                        break
                    done, running = cf.wait(running, COMMIT_S, cf.FIRST_COMPLETED)
                    for row in done:
                        row.result()
                    if time.monotonic() - stored >= COMMIT_S:
                        store()
                        stored = time.monotonic()
            store()
            return WriterCommitMessage()

    class Journal(DataSource):
        @classmethod
        def name(cls) -> str:
            return f"journal-{job}"

        def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
            return Writer()

    spark = rows.sparkSession
    spark.dataSource.register(Journal)
    # spread the work: each task runs its own bounded pool
    rows.repartition(spark.sparkContext.defaultParallelism, key).write.format(Journal.name()).mode("append").save()
