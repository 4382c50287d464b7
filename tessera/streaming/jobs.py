"""Structured Streaming jobs: continuous ingest, counting and search.

Every job reads its input table as a file stream and handles each micro-batch
in ``foreachBatch``. Progress lives in the streaming checkpoint, and every
write a batch makes is idempotent, so a batch that is replayed after a
restart changes nothing:

* upserts into curated tables merge by key with a total order on rows;
* per-batch results (partial counts, search hits) are written to a folder
  named by the batch id with overwrite, so a replay replaces its own output;
* the published output table is recomputed from those partials after every
  batch.

Counting jobs never drop late rows: there is no watermark on the counts, and
partial counts of late rows simply add to their (old) window. Distinct counts
(conversations per hour) are kept exact by storing (window, conv_id) pairs
per batch, not per-batch distinct counts. Cross-batch de-duplication of
delivered ids uses Spark's streaming ``dropDuplicates`` state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessera.functions.text import word_count
from tessera.functions.times import utc_hour
from tessera.operators import search as S
from tessera.operators.reuse import publish
from tessera.operators.runs import normalized_status
from tessera.plans.runs_jobs import merge_calls, merge_lines, stored_calls, stored_lines
from tessera.session import job_dir
from tessera.sources.tables import read_table, stream_table, table_path


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop."""
    writer = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def _read_partials(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _write_partial(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/partials/batch={batch_id}")


def _source(spark: SparkSession, source: str, name: str, files_per_batch: int | None) -> DataFrame:
    return stream_table(spark, source, name, files_per_batch)


# ------------------------------------------------------------------- counts

def stream_chunk_line_counts(spark: SparkSession, source: str, root: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Delivered rows and words per dataset and hour of loading."""
    stream = _source(spark, source, "chunk_lines", files_per_batch)
    schema = "dataset_id string, window_start timestamp, rows long, words long"

    def totals() -> DataFrame:
        p = _read_partials(spark, f"{root}/partials", schema)
        return p.groupBy("dataset_id", "window_start").agg(F.sum("rows").alias("rows"),
                                                           F.sum("words").alias("words"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("dataset_id", utc_hour("loaded_at").alias("window_start")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(word_count("line")), F.lit(0)).alias("words"))
        _write_partial(part, root, batch_id)
        publish(totals(), root, "output")

    run_available(stream, handle, f"{root}/checkpoint")
    return totals().select("dataset_id", "window_start", F.col("rows").cast("long"),
                           F.col("words").cast("long"))


def stream_chat_turn_counts(spark: SparkSession, source: str, root: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Turns and distinct conversations per hour of sending time."""
    stream = _source(spark, source, "chat_turns", files_per_batch)
    schema = "window_start timestamp, conv_id long, turns long"

    def totals() -> DataFrame:
        p = _read_partials(spark, f"{root}/partials", schema)
        return p.groupBy("window_start").agg(F.sum("turns").cast("long").alias("turns"),
                                             F.count_distinct("conv_id").cast("long").alias("conversations"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy(utc_hour("sent_at").alias("window_start"), "conv_id").agg(
            F.count(F.lit(1)).alias("turns"))
        _write_partial(part, root, batch_id)
        publish(totals(), root, "output")

    run_available(stream, handle, f"{root}/checkpoint")
    return totals()


def stream_task_failures(spark: SparkSession, source: str, root: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Failed and timed-out attempts per task in ten-minute windows of their end time."""
    stream = _source(spark, source, "task_attempts", files_per_batch).dropDuplicates(["attempt_id"])
    schema = "task string, window_start timestamp, failed long, timed_out long"

    def totals() -> DataFrame:
        p = _read_partials(spark, f"{root}/partials", schema)
        return p.groupBy("task", "window_start").agg(F.sum("failed").cast("long").alias("failed"),
                                                     F.sum("timed_out").cast("long").alias("timed_out"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = normalized_status()
        bad = batch.filter(F.col("ended_at").isNotNull() & s.isin("FAILED", "TIMED_OUT"))
        part = bad.groupBy("task", F.window("ended_at", "10 minutes")["start"].alias("window_start")).agg(
            F.count_if(s == "FAILED").alias("failed"), F.count_if(s == "TIMED_OUT").alias("timed_out"))
        _write_partial(part, root, batch_id)
        publish(totals(), root, "output")

    run_available(stream, handle, f"{root}/checkpoint")
    return totals()


# ------------------------------------------------------------- ingest / upsert

def stream_call_log_ingest(spark: SparkSession, source: str, root: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Upsert call-log deliveries into the call table, one row per call_id."""
    stream = _source(spark, source, "llm_calls", files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_calls(batch, f"{root}/table")

    run_available(stream, handle, f"{root}/checkpoint")
    return stored_calls(spark, f"{root}/table")


def stream_current_lines(spark: SparkSession, source: str, manifest_tables: str, root: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Validate deliveries as they arrive and upsert good rows into the curated table."""
    stream = _source(spark, source, "chunk_lines", files_per_batch)
    manifest = read_table(spark, manifest_tables, "chunk_manifest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_lines(batch, manifest, f"{root}/table")

    run_available(stream, handle, f"{root}/checkpoint")
    return stored_lines(spark, f"{root}/table")


def stream_search_docs(spark: SparkSession, source: str, docs_tables: str, root: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Answer search requests as they arrive; each batch's hits are written once."""
    stream = _source(spark, source, "doc_queries", files_per_batch)
    corpus = S.prepare_corpus(read_table(spark, docs_tables, "help_docs").select("doc_id", "title", "body"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        reqs = S.requests(batch, "query", "max_results").cache()
        reqs.filter(F.col("reason").isNotNull()).select("query_id", "query", "max_results", "reason") \
            .write.mode("overwrite").parquet(f"{root}/rejects/batch={batch_id}")
        S.batch_search(reqs, corpus, "query_id").write.mode("overwrite").parquet(
            f"{root}/results/batch={batch_id}")
        reqs.unpersist()

    run_available(stream, handle, f"{root}/checkpoint")
    return _read_partials(spark, f"{root}/results", "query_id long, doc_id long, rank int").select(
        "query_id", "doc_id", "rank")



# ------------------------------------------- the same jobs over a tables folder

def _table_glob(tables: str, name: str) -> str:
    """A glob matching exactly one table file; the file source needs a folder or a glob."""
    return table_path(tables, name)[:-1] + "[t]"


def chunk_line_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return stream_chunk_line_counts(spark, _table_glob(tables, "chunk_lines"),
                                    job_dir(spark, "stream_chunk_line_counts"))


def chat_turn_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return stream_chat_turn_counts(spark, _table_glob(tables, "chat_turns"),
                                   job_dir(spark, "stream_chat_turn_counts"))


def task_failures_job(spark: SparkSession, tables: str) -> DataFrame:
    return stream_task_failures(spark, _table_glob(tables, "task_attempts"),
                                job_dir(spark, "stream_task_failures"))


def call_log_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    return stream_call_log_ingest(spark, _table_glob(tables, "llm_calls"),
                                  job_dir(spark, "stream_call_log_ingest"))


def current_lines_job(spark: SparkSession, tables: str) -> DataFrame:
    return stream_current_lines(spark, _table_glob(tables, "chunk_lines"), tables,
                                job_dir(spark, "stream_current_lines"))


def search_docs_job(spark: SparkSession, tables: str) -> DataFrame:
    return stream_search_docs(spark, _table_glob(tables, "doc_queries"), tables,
                              job_dir(spark, "stream_search_docs"))
