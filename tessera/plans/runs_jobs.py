"""Jobs over orchestration logs (task attempts, model calls) and curated-table loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import lines as L
from tessera.operators import runs as R
from tessera.operators.reuse import upsert, upserted
from tessera.session import job_dir
from tessera.sources.tables import read_table


def cache_hit_report(spark: SparkSession, tables: str) -> DataFrame:
    return R.cache_hit_report(read_table(spark, tables, "task_attempts"))


def task_retry_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    return R.task_retry_outcomes(read_table(spark, tables, "task_attempts"))


def run_status_summary(spark: SparkSession, tables: str) -> DataFrame:
    return R.run_status_summary(read_table(spark, tables, "task_attempts"))


def task_duration_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return R.task_duration_quantiles(read_table(spark, tables, "task_attempts"))


def cache_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Did the cache do its work: what ran again needlessly, and which hits have no source."""
    return R.cache_audit(read_table(spark, tables, "task_attempts"))


def worker_pool_sizing(spark: SparkSession, tables: str, calls_per_worker: int = 10) -> DataFrame:
    """How many warm workers each task needed at the peak of each day."""
    return R.worker_pool_sizing(read_table(spark, tables, "task_attempts"), calls_per_worker)


def failing_items(spark: SparkSession, tables: str) -> DataFrame:
    """What still fails after all runs, since when, and which code version last worked."""
    return R.failing_items(read_table(spark, tables, "task_attempts"))


def memory_overrides(spark: SparkSession, tables: str) -> DataFrame:
    """The memory to give each item that was killed for lack of it."""
    return R.memory_overrides(read_table(spark, tables, "task_attempts"))


def research_fanout_time(spark: SparkSession, tables: str) -> DataFrame:
    """How long the topics of each research run took, and what more parallel calls would have saved."""
    return R.research_fanout_time(read_table(spark, tables, "llm_calls"))


def llm_token_usage(spark: SparkSession, tables: str) -> DataFrame:
    return R.llm_token_usage(read_table(spark, tables, "llm_calls"))


def call_retry_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    return R.call_retry_outcomes(read_table(spark, tables, "llm_calls"))


# -------------------------------------------------------------- curated loads

# Name of each stored table, its key, which row of a key it keeps, and what lies together.

def _calls() -> tuple:
    return "calls", ["call_id"], [F.col("call_id")]


def _curated() -> tuple:
    return "curated", L.LINE_KEY, [F.col("loaded_at").desc(), F.col("line").desc()], L.CHUNK_KEY


def merge_calls(batch: DataFrame, root: str) -> DataFrame:
    """Upsert call-log rows into the call table under ``root`` (one row per call_id)."""
    return upsert(R.call_table(batch), root, *_calls())


def stored_calls(spark: SparkSession, root: str) -> DataFrame:
    return upserted(spark, root, _calls()[0])


def stored_lines(spark: SparkSession, root: str) -> DataFrame:
    return upserted(spark, root, _curated()[0])


def load_call_log(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Ingest the call log (delivered at least once) into a call table keyed by call_id."""
    return merge_calls(read_table(spark, tables, "llm_calls"), root or job_dir(spark, "load_call_log"))


def validate_lines(batch: DataFrame, manifest: DataFrame) -> DataFrame:
    """Annotate deliveries with a rejection reason (NULL for good rows)."""
    reg = L.registered_chunks(manifest).withColumn("_reg", F.lit(True))
    reason = (F.when(F.col("line").isNull(), "null line")
              .when(F.col("line_no").isNull(), "null line_no")
              .when(F.col("line_no") < 0, "negative line_no")
              .when(F.col("_reg").isNull(), "unregistered chunk"))
    return batch.join(reg, L.CHUNK_KEY, "left").withColumn("reason", reason).drop("_reg")


def merge_lines(batch: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Quarantine bad deliveries of a batch and upsert the good ones into the curated table."""
    checked = validate_lines(batch, manifest).cache()
    bad = checked.filter(F.col("reason").isNotNull()).select(*L.LINE_KEY, "line", "loaded_at", "reason")
    # the quarantine is a set of rows: re-applying a batch adds nothing
    upsert(bad, root, "quarantine", bad.columns, [F.col("reason")], L.CHUNK_KEY)
    good = checked.filter(F.col("reason").isNull()).select(*L.LINE_KEY, "line", "loaded_at")
    out = upsert(good, root, *_curated())
    checked.unpersist()
    return out


def load_chunk_lines(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Validate deliveries, quarantine bad rows and merge the rest into the curated table."""
    return merge_lines(read_table(spark, tables, "chunk_lines"),
                       read_table(spark, tables, "chunk_manifest"),
                       root or job_dir(spark, "load_chunk_lines"))
