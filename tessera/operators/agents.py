"""Tool-using agents over tables of conversations.

Messages are ``struct<role, blocks>`` where a block is
``struct<type, text, id, name, input_json>``: ``text`` blocks carry prose,
``tool_use`` blocks a tool request (id, name, JSON input) and ``tool_result``
blocks a tool's answer (``id`` is the request's id, ``text`` the result).

Where tools are Python functions, each conversation goes its own way: a task talks with
the model until the final answer and logs every reply with its tool results
(``converse``), and the runs are then read off the log. Recorded transcripts are read in
the same way (``run_results``). Where a tool is itself a Spark job, such as a batch search,
all unfinished conversations advance together (``run_agent``): one model step for all of
them, one batch of tool calls, and a checkpoint before the next round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from tessera.functions.text import strip_whitespace
from tessera.operators.calls import described, within
from tessera.operators.journal import work_and_log
from tessera.operators.reuse import read_store
from tessera.operators.tools import CALCULATOR_TOOLS, run_one, tool_runner
from tessera.session import saved
from tessera.sources.tables import BLOCK

MESSAGE = T.StructType([T.StructField("role", T.StringType()),
                        T.StructField("blocks", T.ArrayType(BLOCK))])
MAX_STEPS_REACHED = "max steps reached"
MISSING_REPLY = "missing reply at step "
#: Conversations that a task holds as Python objects at a time.
HELD = 100


def steps(raw: DataFrame) -> DataFrame:
    """Recorded agent steps with repeated copies removed."""
    return raw.dropDuplicates(["conv_id", "step"])


def text_of(blocks: Column) -> Column:
    """Concatenated text of the ``text`` blocks in order ('' if none, NULL if no blocks)."""
    texts = F.filter(blocks, lambda b: (b["type"] == "text") & b["text"].isNotNull())
    return F.array_join(F.transform(texts, lambda b: b["text"]), "")


def is_final(stop_reason: Column) -> Column:
    return F.coalesce(stop_reason != "tool_use", F.lit(True))


def final_text(raw: DataFrame) -> DataFrame:
    a = steps(raw).filter(F.col("role") == "assistant")
    return a.select("conv_id", "step", text_of(F.col("blocks")).alias("text"),
                    is_final(F.col("stop_reason")).alias("is_final"))


def explode_tool_calls(replies: DataFrame, key: list[str]) -> DataFrame:
    """One row per tool_use block: key, pos, call_id, name, input_json."""
    exploded = replies.select(*key, F.posexplode("blocks").alias("pos", "b")).filter(
        F.col("b.type") == "tool_use")
    return exploded.select(*key, F.col("pos").cast("int").alias("pos"),
                           F.col("b.id").alias("call_id"), F.col("b.name").alias("name"),
                           F.col("b.input_json").alias("input_json"))


ToolExecutor = Callable[[DataFrame, list[str]], DataFrame]


def python_tools(tools: dict | None = None) -> ToolExecutor:
    """Run tool calls with Python tool functions (default: the calculator tools)."""
    run = tool_runner(tools)

    def execute(calls: DataFrame, key: list[str]) -> DataFrame:
        # spread the calls over tasks before entering Python
        out = calls.repartition(*key).withColumn("_r", run(F.col("name"), F.col("input_json")))
        return out.select(*calls.columns, F.col("_r.value").alias("value"),
                          F.col("_r.result").alias("result"), F.col("_r.error").alias("error"))

    return execute


def tool_calls(replies: DataFrame, key: list[str], tools: dict | None = None,
               executor: ToolExecutor | None = None) -> DataFrame:
    """One row per tool_use block of ``replies`` with its outcome.

    ``replies`` has the ``key`` columns and ``blocks``. Output: key, pos,
    call_id, name, input_json, value, result, error.
    """
    execute = executor or python_tools(tools)
    return execute(explode_tool_calls(replies, key), key)


def run_tool_calls(raw: DataFrame) -> DataFrame:
    a = steps(raw).filter(F.col("role") == "assistant")
    return tool_calls(a, ["conv_id", "step"]).drop("input_json")


def gather_results(replies: DataFrame, calls: DataFrame, key: list[str]) -> DataFrame:
    """Per reply: its tool results in block order, or the first failure.

    Output: key, results (NULL on failure), error, n_calls (all blocks, as all run).
    """
    result = F.struct(F.lit("tool_result").alias("type"), F.col("call_id").alias("tool_use_id"),
                      F.col("result").alias("content"))
    per = calls.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("pos", result.alias("r")))).alias("_rs"),
        F.min_by("error", F.when(F.col("error").isNotNull(), F.col("pos"))).alias("error"),
        F.count(F.lit(1)).alias("n_calls"))
    empty = F.array().cast(T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()), T.StructField("tool_use_id", T.StringType()),
        T.StructField("content", T.StringType())])))
    joined = replies.select(*key).join(per, key, "left")
    return joined.select(
        *key,
        F.when(F.col("error").isNotNull(), F.lit(None))
        .otherwise(F.coalesce(F.transform("_rs", lambda x: x["r"]), empty)).alias("results"),
        "error",
        F.coalesce(F.col("n_calls"), F.lit(0)).cast("long").alias("n_calls"))


def collect_tool_results(raw: DataFrame) -> DataFrame:
    a = steps(raw).filter((F.col("role") == "assistant") & (F.col("stop_reason") == "tool_use"))
    key = ["conv_id", "step"]
    g = gather_results(a, tool_calls(a, key), key)
    return g.select(*key, "results", "error")


def tool_call_audit(raw: DataFrame) -> DataFrame:
    calls = run_tool_calls(raw)
    return calls.groupBy("name").agg(F.count(F.lit(1)).alias("calls"),
                                     F.count_if(F.col("error").isNotNull()).alias("failed"),
                                     F.count_distinct("conv_id").alias("conversations"))


def transcript_checks(raw: DataFrame) -> DataFrame:
    s = steps(raw)
    per = s.groupBy("conv_id").agg(
        F.bool_or((F.col("step") == 0) & (F.col("role") == "user")).alias("has_question"),
        F.max("step").alias("last_step"),
        F.max_by("stop_reason", "step").alias("last_stop"))
    present = (s.join(per.select("conv_id", "last_step"), "conv_id")
               .filter((F.col("step") >= 0) & (F.col("step") <= F.col("last_step")))
               .groupBy("conv_id").agg(F.count_distinct("step").alias("_present")))
    ids = (s.select("conv_id", F.explode("blocks").alias("b"))
           .filter((F.col("b.type") == "tool_use") & F.col("b.id").isNotNull())
           .groupBy("conv_id", F.col("b.id").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
           .filter("_n > 1").groupBy("conv_id").agg(F.count(F.lit(1)).alias("reused_ids")))
    return (per.join(present, "conv_id", "left").join(ids, "conv_id", "left")
            .select("conv_id", "has_question", "last_step",
                    (F.col("last_step") + 1 - F.coalesce("_present", F.lit(0))).cast("long").alias("gaps"),
                    F.coalesce("reused_ids", F.lit(0)).cast("long").alias("reused_ids"),
                    "last_stop"))


def grade_answers(runs: DataFrame, questions: DataFrame) -> DataFrame:
    """Whether the last number of each answer (conv_id, answer) is the result of the question (conv_id, question).

    Questions read 'What is (A + B) * K?' or 'Multiply A by K, then add B.'; others aren't graded.
    """
    number = "(-?[0-9]{1,6})"
    asked = strip_whitespace("question")
    part = lambda pattern, k: F.regexp_extract(asked, pattern, k).cast("double")
    bracketed = rf"^What is \({number} \+ {number}\) \* {number}\?$"
    spoken = rf"^Multiply {number} by {number}, then add {number}\.$"
    expected = (F.when(asked.rlike(bracketed), (part(bracketed, 1) + part(bracketed, 2)) * part(bracketed, 3))
                .when(asked.rlike(spoken), part(spoken, 1) * part(spoken, 2) + part(spoken, 3)))
    stated = F.try_element_at(F.regexp_extract_all("answer", F.lit(r"(-?[0-9]+(?:\.[0-9]+)?)"), 1), F.lit(-1)).cast("double")
    graded = runs.join(questions, "conv_id").select("conv_id", expected.alias("expected"), stated.alias("stated"))
    return graded.withColumn("correct", F.when(F.col("expected").isNotNull(),
                                               F.coalesce(F.col("stated") == F.col("expected"), F.lit(False))))


# --------------------------------------------------------------- chat memory

def chat_memory(turns: DataFrame) -> DataFrame:
    """Ordered, de-duplicated message history per conversation."""
    w = Window.partitionBy("conv_id", "turn").orderBy(F.col("received_at").desc(),
                                                       F.col("text").desc_nulls_last())
    kept = (turns.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("conv_id", "turn", F.lower(strip_whitespace("role")).alias("role"), "text"))
    return (kept.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("history"),
        F.max("turn").alias("_last"), F.count(F.lit(1)).alias("turns"),
        F.count_if((F.col("turn") >= 0)).alias("_in_range"))
        .select("conv_id", "history", "turns",
                (F.col("_last") + 1 - F.col("_in_range")).cast("long").alias("missing")))


def conversation_memory(conversations: DataFrame) -> DataFrame:
    """Ordered histories of the shared conversations table (exact copies count once)."""
    d = conversations.dropDuplicates()
    return d.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("history"),
        F.count(F.lit(1)).alias("turns"),
        F.sort_array(F.collect_set("role")).alias("roles"))


# ------------------------------------------------------------------ the loop

def question_message(text: Column) -> Column:
    block = F.struct(F.lit("text").alias("type"), text.alias("text"),
                     F.lit(None).cast("string").alias("id"), F.lit(None).cast("string").alias("name"),
                     F.lit(None).cast("string").alias("input_json"))
    return F.struct(F.lit("user").alias("role"), F.array(block).alias("blocks"))


def _results_message(results: Column) -> Column:
    blocks = F.transform(results, lambda r: F.struct(
        r["type"].alias("type"), r["content"].alias("text"), r["tool_use_id"].alias("id"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("input_json")))
    return F.struct(F.lit("user").alias("role"), blocks.alias("blocks"))


ReplyFn = Callable[[DataFrame, int], DataFrame]


def run_agent(questions: DataFrame, reply_fn: ReplyFn, max_steps: int, out_root: str,
              tools: dict | None = None, executor: ToolExecutor | None = None) -> DataFrame:
    """Run the model/tool loop for every conversation in ``questions``.

    ``questions``: (conv_id, question) or (conv_id, history) with a message
    array to start from. ``reply_fn(active, step)`` returns
    (conv_id, stop_reason, blocks, reply_error) for the model's reply at ``step``
    given the active rows (conv_id, history); a conversation without a row, or with
    a reply_error, ends there with that error. Finished rows are appended under ``out_root``/finished, tool
    calls under ``out_root``/tool_calls. Returns
    (conv_id, answer, steps, tool_calls, error).
    """
    spark = questions.sparkSession
    finished_path, tools_path = f"{out_root}/finished", f"{out_root}/tool_calls"
    schema = "conv_id long, answer string, steps long, tool_calls long, error string"
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(finished_path)
    start = (F.col("history") if "history" in questions.columns
             else F.array(question_message(F.col("question"))))
    active = questions.select("conv_id", start.alias("history"),
                              F.lit(0).cast("long").alias("tool_calls")).checkpoint()
    for step in range(1, max_steps + 1):
        if active.isEmpty():
            break
        replies = reply_fn(active.select("conv_id", "history"), step).select(
            "conv_id", "stop_reason", "blocks", "reply_error", F.lit(True).alias("_found"))
        j = active.join(replies, "conv_id", "left").cache()
        found, final = F.col("_found").isNotNull(), is_final(F.col("stop_reason"))
        done_now = j.filter(~found | final).select(
            "conv_id",
            F.when(found, text_of(F.col("blocks"))).alias("answer"),
            F.lit(step).cast("long").alias("steps"), "tool_calls",
            F.when(~found, F.lit(f"{MISSING_REPLY}{step}"))
            .otherwise(F.col("reply_error")).alias("error"))
        done_now.write.mode("append").parquet(finished_path)

        using = j.filter(found & ~final)
        calls = tool_calls(using.select("conv_id", "blocks"), ["conv_id"], tools, executor).cache()
        calls.withColumn("step", F.lit(step).cast("long")).write.mode("append").parquet(tools_path)
        g = gather_results(using.select("conv_id"), calls, ["conv_id"])
        after = using.join(g, "conv_id").withColumn("tool_calls", F.col("tool_calls") + F.col("n_calls"))
        failed = after.filter(F.col("error").isNotNull()).select(
            "conv_id", F.lit(None).cast("string").alias("answer"),
            F.lit(step).cast("long").alias("steps"), "tool_calls", "error")
        failed.write.mode("append").parquet(finished_path)
        ok = after.filter(F.col("error").isNull())
        if step == max_steps:
            ok.select("conv_id", F.lit(MAX_STEPS_REACHED).alias("answer"),
                      F.lit(step).cast("long").alias("steps"), "tool_calls",
                      F.lit(None).cast("string").alias("error")
                      ).write.mode("append").parquet(finished_path)
            active = ok.limit(0)
        else:
            reply_msg = F.struct(F.lit("assistant").alias("role"), F.col("blocks").alias("blocks"))
            active = ok.select("conv_id",
                               F.concat("history", F.array(reply_msg, _results_message(F.col("results"))))
                               .alias("history"), "tool_calls").checkpoint()
        j.unpersist()
        calls.unpersist()
    return spark.read.schema(schema).parquet(finished_path)


def reply_to(model: Callable[[list[dict]], dict], history: list[dict], retries: int, timeout_s: float) -> tuple:
    """(stop_reason, blocks, error) of the model's reply, or of the last of ``retries + 1`` failures."""
    for _ in range(retries + 1):
        try:
            reply = within(timeout_s, model, history)
            return reply.get("stop_reason"), [{f: b.get(f) for f in BLOCK.names} for b in reply.get("blocks", [])], None
        except Exception as e:  # the caller's model may raise anything
            error = described(e)
    return None, None, error


def model_replies(model: Callable[[list[dict]], dict], log_path: str, retries: int = 2,
                  timeout_s: float = 300.0) -> ReplyFn:
    """A reply function that asks a caller-supplied model for the next reply.

    ``model(history)`` gets the message list (dicts with role and blocks) and
    returns ``{"stop_reason": str, "blocks": [dict, ...]}``. It runs in Arrow
    batches on the executors, spread over all of them. A call that fails or takes
    longer than ``timeout_s`` is tried again up to ``retries`` times; then the
    conversation gets the last error. Every reply is appended to the model-call log at
    ``log_path`` and read back from there, so a recomputed partition never
    calls the model again for a step that was already logged.
    """
    schema = T.StructType([T.StructField("conv_id", T.LongType()),
                           T.StructField("stop_reason", T.StringType()),
                           T.StructField("blocks", T.ArrayType(BLOCK)),
                           T.StructField("reply_error", T.StringType())])
    replied = pa.schema([STEP_LOG.field(name) for name in schema.names])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, HELD):
                some = batch.slice(first, HELD).to_pylist()
                yield pa.RecordBatch.from_pylist([dict(zip(replied.names, (r["conv_id"], *reply_to(model, r["history"], retries, timeout_s)))) for r in some], replied)

    def reply_fn(active: DataFrame, n: int) -> DataFrame:
        spark = active.sparkSession
        spread = active.repartition(spark.sparkContext.defaultParallelism, "conv_id")
        (spread.mapInArrow(step, schema).withColumn("step", F.lit(n).cast("long"))
         .write.mode("append").parquet(log_path))
        logged = spark.read.parquet(log_path).filter(F.col("step") == n)
        return logged.dropDuplicates(["conv_id"]).drop("step")

    return reply_fn


# ----------------------------------------------------- conversations on their own

CALL = pa.struct([("pos", pa.int32()), ("call_id", pa.string()), ("name", pa.string()), ("input_json", pa.string()),
                  ("value", pa.float64()), ("result", pa.string()), ("error", pa.string())])
STEP_LOG = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("stop_reason", pa.string()),
                      ("blocks", pa.list_(pa.struct([(f.name, pa.string()) for f in BLOCK.fields]))),
                      ("reply_error", pa.string()), ("calls", pa.list_(CALL))])


def converse(questions: DataFrame, model: Callable[[list[dict]], dict], max_steps: int, log_path: str, tools: dict | None = None,
             retries: int = 2, timeout_s: float = 300.0, concurrency: int = 4) -> DataFrame:
    """Hold every conversation (conv_id, question) with ``model`` up to ``max_steps`` replies; return the log.

    No conversation waits for another. Each reply is logged with the results of its tool
    calls, and steps that ``log_path`` holds already aren't repeated, so a stopped run goes on
    where it was. A conversation ends with a reply that asks for no tools, a failed tool
    call, or a model that fails ``retries + 1`` times.
    """
    registry = dict(tools or CALCULATOR_TOOLS)

    def work(row: Row, known: list[dict]) -> Iterator[list[dict]]:
        logged = {entry["step"]: entry for entry in (*(s.asDict(recursive=True) for s in row["seen"] or ()), *known)}
        message = lambda role, blocks: {"role": role, "blocks": [dict.fromkeys(BLOCK.names) | b for b in blocks]}
        history = [message("user", [{"type": "text", "text": row["question"]}])]
        for step in range(1, max_steps + 1):
            entry = logged.get(step)
            if entry is None:
                stop_reason, blocks, error = reply_to(model, history, retries, timeout_s)
                asked = [(pos, b) for pos, b in enumerate(blocks or ()) if stop_reason == "tool_use" and b["type"] == "tool_use"]
                calls = [dict(zip(CALL.names, (pos, b["id"], b["name"], b["input_json"], *run_one(registry, b["name"], b["input_json"]))))
                         for pos, b in asked]
                entry = dict(zip(STEP_LOG.names, (row["conv_id"], step, stop_reason, blocks, error, calls)))
                yield [entry]
            if entry["stop_reason"] != "tool_use" or any(c["error"] is not None for c in entry["calls"]):
                return
            results = [{"type": "tool_result", "text": c["result"], "id": c["call_id"]} for c in entry["calls"]]
            history += [message("assistant", entry["blocks"]), message("user", results)]

    log = lambda: read_store(questions.sparkSession, log_path, from_arrow_schema(STEP_LOG))
    seen = log().groupBy("conv_id").agg(F.collect_list(F.struct(*STEP_LOG.names)).alias("seen"))
    work_and_log(saved(questions.join(seen, "conv_id", "left")), work, log_path, STEP_LOG, "conv_id", concurrency)
    return log().dropDuplicates(["conv_id", "step"])


def step_results(log: DataFrame) -> DataFrame:
    """The replies of ``converse`` in the form that ``run_results`` reads."""
    failed = F.filter("calls", lambda c: c["error"].isNotNull())
    return log.select("conv_id", "step", "stop_reason", "blocks", F.coalesce("reply_error", F.get(failed, F.lit(0))["error"]).alias("error"),
                      F.size("calls").cast("long").alias("n_calls"))


def recorded_results(raw: DataFrame, max_steps: int, calls_path: str) -> DataFrame:
    """The replies of recorded transcripts up to ``max_steps``, with their tool calls run anew and logged.

    Tools run for the unbroken row of tool-using replies from step 1 on.
    """
    said = steps(raw).filter((F.col("role") == "assistant") & F.col("step").between(1, max_steps))
    place = F.count_if(F.col("stop_reason") == "tool_use").over(Window.partitionBy("conv_id").orderBy("step"))
    reached = saved(said.withColumn("_place", place).filter(F.col("_place") >= F.col("step") - is_final(F.col("stop_reason")).cast("int")).drop("_place"))
    using, key = reached.filter(F.col("stop_reason") == "tool_use"), ["conv_id", "step"]
    tool_calls(using, key).write.mode("overwrite").parquet(calls_path)
    results = gather_results(using, using.sparkSession.read.parquet(calls_path), key).drop("results")
    return reached.join(results, key, "left").select(*key, "stop_reason", "blocks", "error", F.coalesce("n_calls", F.lit(0)).alias("n_calls"))


def run_results(questions: DataFrame, replies: DataFrame, max_steps: int) -> DataFrame:
    """(conv_id, answer, steps, tool_calls, error) for every question from all replies to it.

    replies: conv_id, step, stop_reason, blocks, error, n_calls. A run ends at its first final
    reply, failure or missing step, whatever comes later, or after ``max_steps``.
    """
    final = is_final(F.col("stop_reason"))
    reply = F.struct("step", (final | F.col("error").isNotNull()).alias("ends"), F.when(final & F.col("error").isNull(), text_of(F.col("blocks"))).alias("answer"),
                     "error", "n_calls")
    per = questions.select("conv_id").join(
        replies.groupBy("conv_id").agg(F.sort_array(F.collect_list(reply)).alias("_all")), "conv_id", "left")
    # steps are numbered from 1, so the first gap is where number and place part
    unbroken = F.filter(F.coalesce("_all", F.array().cast(per.schema["_all"].dataType)), lambda r, k: r["step"] == k + 1)
    per = per.select("conv_id", unbroken.alias("_all"))
    end = F.get(F.filter("_all", lambda r: r["ends"]), F.lit(0))
    per = per.select("conv_id", end.alias("_end"), F.filter("_all", lambda r: end.isNull() | (r["step"] <= end["step"])).alias("_all"))
    n = F.size("_all").cast("long")
    missing = F.col("_end").isNull() & (n < max_steps)
    return per.select(
        "conv_id", F.when(F.col("_end").isNotNull(), F.col("_end.answer")).when(~missing, F.lit(MAX_STEPS_REACHED)).alias("answer"),
        F.when(missing, n + 1).otherwise(n).alias("steps"),
        F.aggregate("_all", F.lit(0).cast("long"), lambda total, r: total + r["n_calls"]).alias("tool_calls"),
        F.when(missing, F.concat(F.lit(MISSING_REPLY), (n + 1).cast("string"))).otherwise(F.col("_end.error")).alias("error"))
