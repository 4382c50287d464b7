"""Calling external functions (models, services) over a table, repeatably.

A call function is supplied by the caller and runs on the executors, in a data sink that
logs as it goes: with a bounded thread pool for concurrency, a per-attempt deadline, and
up to ``retries + 1`` attempts per input. Every attempt becomes a row of the call log. The
log is read back before any result is used: calls are nondeterministic and cost money, so
none is repeated because Spark computes a partition again.
"""

from __future__ import annotations

import concurrent.futures as cf
import datetime as dt
import threading
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tessera.operators.journal import work_and_log
from tessera.operators.reuse import identity_key, read_store
from tessera.session import saved

# The stored log: who called, for what, and when the attempts were stored.
LOG = pa.schema([("run_id", pa.string()), ("step", pa.string()), ("key", pa.string()), ("input", pa.string()), ("attempt", pa.int32()),
                 ("output", pa.string()), ("error", pa.string()), ("logged_at", pa.timestamp("us", "UTC"))])
LOG_SCHEMA = "run_id string, step string, key string, input string, attempt int, output string, error string, logged_at timestamp"

CallFn = Callable[[str, int], str]


class Expired(Exception):
    """A call that took longer than its deadline."""


def within(timeout_s: float, fn: Callable, *args):
    """``fn(*args)``, or Expired after ``timeout_s``.

    The call has a thread of its own; one that hangs is left behind and holds up nothing.
    """
    result = cf.Future()

    def call() -> None:
        try:
            result.set_result(fn(*args))
        except BaseException as e:
            result.set_exception(e)

    threading.Thread(target=call, daemon=True).start()
    if not cf.wait([result], timeout_s).done:
        raise Expired(f"timeout after {timeout_s:g}s")
    return result.result()


def described(e: Exception) -> str:
    return str(e) if isinstance(e, Expired) else f"{type(e).__name__}: {e}"


def with_attempt(reply: Callable[[str], str]) -> CallFn:
    """Adapt ``reply(prompt)`` to the ``f(prompt, attempt)`` calling convention."""
    def call(prompt: str, _attempt: int) -> str:
        return reply(prompt)
    return call


def _attempts_for(fn: CallFn, key: str, prompt: str, retries: int, timeout_s: float) -> list[tuple]:
    rows = []
    for attempt in range(1, retries + 2):
        try:
            out = within(timeout_s, fn, prompt, attempt)
            if out is None:
                raise ValueError("empty reply")
            rows.append((key, prompt, attempt, str(out), None))
            break
        except Exception as e:  # the caller's function may raise anything
            rows.append((key, prompt, attempt, None, described(e)))
    return rows


def logged_calls(inputs: DataFrame, fn: CallFn, log_path: str, retries: int = 2,
                 timeout_s: float = 300.0, concurrency: int = 4, run_id: str | None = None,
                 step: str = "llm") -> DataFrame:
    """Call ``fn`` for every distinct input, add its attempts to the log, read them back.

    ``inputs`` has ``input`` (NULL inputs are skipped) and may have ``key``; equal
    inputs with different keys are called once each. Inputs already answered
    successfully in the log are not called again; of those that failed in an earlier
    run, only the latest run's attempts count. Returns the log rows of these inputs.
    """
    if retries < 0:
        raise ValueError("retries must be >= 0")
    spark = inputs.sparkSession
    keyed = inputs if "key" in inputs.columns else inputs.withColumn("key", call_key(F.col("input")))
    todo = keyed.filter(F.col("input").isNotNull()).select("key", "input").distinct()
    done = read_store(spark, log_path, LOG_SCHEMA).filter(F.col("output").isNotNull()).select("key").distinct()
    # what is missing must not change while the log grows
    missing = saved(todo.join(done, "key", "left_anti"))

    def work(row: Row, known: list[dict]) -> Iterator[list[dict]]:
        if not known:
            attempts = _attempts_for(fn, row["key"], row["input"], retries, timeout_s)
            at = dt.datetime.now(dt.timezone.utc)
            yield [dict(zip(LOG.names, (run_id, step, *attempt, at))) for attempt in attempts]

    if not missing.isEmpty():
        work_and_log(missing, work, log_path, LOG, "key", concurrency)
    latest = F.max("logged_at").over(Window.partitionBy("key"))
    return (read_store(spark, log_path, LOG_SCHEMA).join(todo.select("key"), "key", "left_semi")
            .withColumn("_latest", latest).filter(F.col("logged_at") == F.col("_latest")).drop("_latest", "logged_at"))


def call_key(prompt: Column, *asked_for: Column) -> Column:
    """The identity of a call: its prompt and, where equal prompts are asked apart, what for."""
    return identity_key("call", prompt, *asked_for)


def outcomes(log: DataFrame) -> DataFrame:
    """Per key: the successful output if any, else the last error; and attempts made.

    When the log holds several runs for a key, the latest successful one wins.
    """
    ok = F.col("output").isNotNull()
    return log.groupBy("key", "input").agg(
        F.max_by("output", F.when(ok, F.col("attempt"))).alias("value"),
        F.max_by("error", F.col("attempt")).alias("_last_error"),
        F.max("attempt").alias("_max"),
        F.min(F.when(ok, F.col("attempt"))).alias("_first_ok"),
    ).select("key", "input", "value",
             F.when(F.col("value").isNull(), F.col("_last_error")).alias("error"),
             F.coalesce("_first_ok", "_max").cast("int").alias("attempts"))


def call_each(inputs: DataFrame, fn: CallFn, log_path: str, retries: int = 2,
              timeout_s: float = 300.0, concurrency: int = 4) -> DataFrame:
    """``(input, value, error, attempts)`` for every distinct non-NULL input."""
    return outcomes(logged_calls(inputs, fn, log_path, retries, timeout_s, concurrency)).drop("key")


def replay(log: DataFrame, inputs: DataFrame) -> DataFrame:
    """Outputs for ``inputs(input)`` taken from a call log, without calling anything."""
    keyed = inputs.select("input").distinct().withColumn("key", call_key(F.col("input")))
    return keyed.join(outcomes(log).drop("input"), "key", "left").drop("key")
