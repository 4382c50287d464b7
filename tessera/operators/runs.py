"""Orchestration logs: task attempts and model call logs.

Both logs are delivered at least once; a repeated delivery is an exact copy
of a row with the same id, so ``dropDuplicates([id])`` (a partial hash
aggregate) removes copies before anything is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import strip_whitespace
from tessera.functions.times import DAY, HOUR, utc_day

ITEM = ["run_id", "item_key"]
# Attempts that are equal in these do the same work.
WORK = ["task", "code_version", "input_hash"]
DONE = ["CACHED", "SUCCEEDED", "FAILED", "TIMED_OUT"]


def normalized_status(col: str = "status") -> Column:
    return F.upper(strip_whitespace(col))


def millis_between(start: str, end: str) -> Column:
    """Whole milliseconds from ``start`` to ``end``, rounded down (NULL if either is)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / 1000).cast("long")


def attempts(raw: DataFrame) -> DataFrame:
    """Task attempts with copies removed and the status normalized."""
    return raw.dropDuplicates(["attempt_id"]).withColumn("status", normalized_status())


def final_attempts(att: DataFrame) -> DataFrame:
    """Per item: its attempt count and its final attempt's task and status.

    The final attempt has the highest ``attempt``, ties to the latest
    ``started_at``, then the greatest ``attempt_id``.
    """
    order = F.struct("attempt", "started_at", "attempt_id")
    return att.groupBy(*ITEM).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("task", order).alias("final_task"),
        F.max_by("status", order).alias("final_status"),
        F.sum(millis_between("started_at", "ended_at")).alias("total_ms"))


def cache_hit_report(raw: DataFrame) -> DataFrame:
    att = attempts(raw)
    finals = final_attempts(att).select(*ITEM, "final_status")
    per_item = att.groupBy("task", "code_version", *ITEM).agg(F.count(F.lit(1)).alias("_attempts"))
    stats = per_item.join(finals, ITEM).groupBy("task", "code_version").agg(
        F.count(F.lit(1)).alias("items"), F.sum("_attempts").alias("attempts"),
        F.count_if(F.col("final_status") == "CACHED").alias("cached"),
        F.count_if(F.col("final_status").isin(DONE)).alias("_done"))
    return stats.select("task", "code_version", "items", "attempts", "cached",
                       F.when(F.col("_done") > 0, F.col("cached") / F.col("_done"))
                       .cast("double").alias("hit_rate"))


def task_retry_outcomes(raw: DataFrame) -> DataFrame:
    f = final_attempts(attempts(raw))
    ok = F.col("final_status").isin("SUCCEEDED", "CACHED")
    return f.select(*ITEM, F.col("final_task").alias("task"), "attempts", "final_status",
                    ok.alias("succeeded"), (ok & (F.col("attempts") > 1)).alias("rescued"),
                    F.coalesce(F.col("total_ms"), F.lit(0)).cast("long").alias("total_ms"))


def run_status_summary(raw: DataFrame) -> DataFrame:
    att = attempts(raw)
    f = final_attempts(att)
    s = F.col("final_status")
    items = f.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(s.isin("SUCCEEDED", "CACHED")).alias("succeeded"),
        F.count_if(s.isin("FAILED", "TIMED_OUT")).alias("failed"),
        F.count_if(~s.isin("SUCCEEDED", "CACHED", "FAILED", "TIMED_OUT")).alias("running"))
    times = att.groupBy("run_id").agg(F.count(F.lit(1)).alias("attempts"),
                                      F.min("started_at").alias("first_start"),
                                      F.max("ended_at").alias("last_end"))
    return items.join(times, "run_id").select("run_id", "items", "succeeded", "failed", "running",
                                              "attempts", "first_start", "last_end")


def task_duration_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 durations per task (rank error at most 1/accuracy)."""
    att = attempts(raw).filter(F.col("ended_at").isNotNull())
    ms = ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1000.0).alias("ms")
    q = F.percentile_approx(ms, [0.5, 0.95, 0.99], accuracy)
    return (att.groupBy("task").agg(F.count(F.lit(1)).alias("attempts"), q.alias("_q"))
            .select("task", "attempts", F.col("_q")[0].cast("double").alias("p50_ms"),
                    F.col("_q")[1].cast("double").alias("p95_ms"),
                    F.col("_q")[2].cast("double").alias("p99_ms")))


def cache_audit(raw: DataFrame) -> DataFrame:
    """Per task and code version: executions the cache should have saved, and hits without a source.

    The source of an attempt is another execution of the same work that had ended when
    it started. The two that ended first tell whether there is one, so no group of equal
    work is ever gathered.
    """
    att = attempts(raw)
    ran = (F.col("status") == "SUCCEEDED") & F.col("ended_at").isNotNull()
    hit = F.col("status") == "CACHED"
    place = F.row_number().over(Window.partitionBy(*WORK).orderBy("ended_at", "attempt_id"))
    first = (att.filter(ran).withColumn("_place", place).filter("_place <= 2")
             .groupBy(*WORK).agg(F.collect_list(F.struct("attempt_id", "ended_at")).alias("_first")))
    sourced = F.coalesce(F.exists("_first", lambda e: (e["attempt_id"] != F.col("attempt_id"))
                                  & (e["ended_at"] <= F.col("started_at"))), F.lit(False))
    marked = att.filter(ran | hit).join(first, WORK, "left").withColumn("_sourced", sourced)
    return marked.groupBy("task", "code_version").agg(
        F.count_if(ran).alias("executions"),
        F.count_if(ran & F.col("_sourced")).alias("avoidable"),
        F.coalesce(F.sum(F.when(ran & F.col("_sourced"), millis_between("started_at", "ended_at"))), F.lit(0)).alias("wasted_ms"),
        F.count_if(hit).alias("hits"),
        F.count_if(hit & ~F.col("_sourced")).alias("unexplained"))


def worker_pool_sizing(raw: DataFrame, calls_per_worker: int = 10) -> DataFrame:
    """Per task and UTC day: the most attempts running at one moment, and the workers they need.

    Attempts are cut at full hours. Each hour of a task can then be swept on its own, with
    those still running from before starting on the hour.
    """
    begin, end = F.unix_micros("started_at"), F.unix_micros("ended_at")
    hours = F.sequence(F.floor(begin / HOUR), F.floor((end - 1) / HOUR))
    cut = (attempts(raw).filter((F.col("ended_at") > F.col("started_at")) & (F.col("status") != "CACHED"))
           .select("task", begin.alias("begin"), end.alias("end"), F.explode(hours).alias("hour")))
    changes = F.array(F.struct(F.greatest("begin", F.col("hour") * HOUR).alias("at"), F.lit(1).alias("change")),
                      F.struct(F.least("end", (F.col("hour") + 1) * HOUR).alias("at"), F.lit(-1).alias("change")))
    moments = (cut.select("task", "hour", F.inline(changes)).groupBy("task", "hour", "at")
               .agg(F.sum("change").alias("change")))
    running = F.sum("change").over(Window.partitionBy("task", "hour").orderBy("at"))
    peaks = (moments.withColumn("running", running)
             .groupBy("task", F.date_from_unix_date(F.floor(F.col("hour") * HOUR / DAY).cast("int")).alias("day"))
             .agg(F.max(F.struct("running", (-F.col("at")).alias("before"))).alias("p")))
    return peaks.select("task", "day", F.col("p.running").alias("peak"),
                        F.timestamp_micros(-F.col("p.before")).alias("peak_at"),
                        F.ceil(F.col("p.running") / calls_per_worker).cast("long").alias("workers"))


def failing_items(raw: DataFrame) -> DataFrame:
    """Items (task, item_key) whose last attempt over all runs failed, since when and why.

    Attempts count in order of ``started_at``, then ``attempt_id``; those that neither
    succeeded nor failed don't count.
    """
    item = ["task", "item_key"]
    ok = F.col("status").isin("SUCCEEDED", "CACHED")
    at = F.struct("started_at", "attempt_id")
    ended = attempts(raw).filter(F.col("status").isin(DONE)).withColumn("_at", at)
    ends = ended.groupBy(*item).agg(F.max(F.when(ok, F.struct("_at", "code_version"))).alias("_good"),
                                    F.max(F.struct("_at", ok.alias("ok"), "run_id", "code_version", "error")).alias("_last"))
    since = ended.join(ends.filter(~F.col("_last.ok")), item).filter(F.col("_good").isNull() | (F.col("_at") > F.col("_good._at")))
    return since.groupBy(*item).agg(
        F.count(F.lit(1)).alias("failures"), F.min("started_at").alias("failing_since"), F.first("_last.run_id").alias("run_id"),
        F.first("_last.code_version").alias("code_version"), F.first("_last.error").alias("error"), F.first("_good.code_version").alias("good_version"))


def memory_overrides(raw: DataFrame) -> DataFrame:
    """Items killed for lack of memory, and the least larger memory with which each has succeeded.

    An item has few memory sizes, so its attempts are first counted by size.
    """
    item = ["task", "item_key"]
    sizes = attempts(raw).groupBy(*item, "memory_mb").agg(
        F.count_if(F.col("error") == "OOMKilled").alias("kills"), F.count_if(F.col("status") == "SUCCEEDED").alias("good"))
    items = sizes.groupBy(*item).agg(F.sum("kills").alias("kills"), F.max(F.when(F.col("kills") > 0, F.col("memory_mb"))).alias("killed_mb"),
                                     F.collect_set(F.when(F.col("good") > 0, F.col("memory_mb"))).alias("_good"))
    return items.filter("kills > 0").select(*item, "kills", "killed_mb",
                                            F.array_min(F.filter("_good", lambda m: m > F.col("killed_mb"))).alias("override_mb"))


# ------------------------------------------------------------------ call logs

def calls(raw: DataFrame) -> DataFrame:
    """Model calls with repeated deliveries removed."""
    return raw.dropDuplicates(["call_id"])


def model_name(col: str = "model") -> Column:
    return F.lower(strip_whitespace(col))


def call_ok(reply: str = "reply", error: str = "error") -> Column:
    return F.col(reply).isNotNull() & F.col(error).isNull()


def llm_token_usage(raw: DataFrame) -> DataFrame:
    c = calls(raw)
    return (c.groupBy(model_name().alias("model_name"), "step",
                      utc_day("started_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(~call_ok()).alias("failed"),
                 F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("long").alias("input_tokens"),
                 F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("long").alias("output_tokens")))


def call_retry_outcomes(raw: DataFrame) -> DataFrame:
    c = calls(raw)
    order = F.struct("attempt", "started_at", "call_id")
    return (c.groupBy("run_id", "question_id", "step", "topic_pos")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.bool_or(call_ok()).alias("replied"),
                 F.max_by(F.when(~call_ok(), F.col("error")), order).alias("last_error")))


def call_table(raw: DataFrame) -> DataFrame:
    """One row per call in the shape of the curated call table."""
    c = calls(raw)
    return c.select("call_id", "run_id", "question_id", "step", "topic_pos", "attempt", "reply",
                    model_name().alias("model_name"),
                    F.when(call_ok(), "ok").otherwise("failed").alias("status"),
                    millis_between("started_at", "finished_at").alias("latency_ms"))


def research_fanout_time(raw: DataFrame) -> DataFrame:
    """Per research run and question: how long all topics took, and how much of it the longest didn't need.

    A topic lasts from its first call's start to its last call's end, retries included.
    """
    question = ["run_id", "question_id"]
    topics = (calls(raw).filter(F.col("step") == "topic").groupBy(*question, "topic_pos")
              .agg(F.min("started_at").alias("begun"), F.max("finished_at").alias("done")).filter(F.col("done").isNotNull()))
    whole = topics.groupBy(*question).agg(F.count(F.lit(1)).alias("topics"), F.min("begun").alias("begun"), F.max("done").alias("done"),
                                          F.max(millis_between("begun", "done")).alias("longest_ms"))
    fanout = millis_between("begun", "done")
    return whole.select(*question, "topics", fanout.alias("fanout_ms"), "longest_ms", (fanout - F.col("longest_ms")).alias("avoidable_ms"))
