"""Reruns compute only what is new; calls, tools and agents outlive failures. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from tessera.operators import agents as A
from tessera.operators import chunks as C
from tessera.operators.calls import call_each, logged_calls, with_attempt
from tessera.operators.reuse import follow_pointer
from tessera.operators.runs import cache_hit_report, llm_token_usage
from tessera.operators.tools import CALCULATOR_TOOLS, run_one
from tessera.plans import text_jobs as J
from tessera.sources.archive import folder_name, read_archive
from tessera.sources.tables import SCHEMAS

AT = dt.datetime(2026, 3, 2)


def tables(spark, folder, lines, chunks=()):
    """A tables folder with these lines (dataset, chunk, line number, text), their chunks and further ones."""
    named = sorted({(d, c) for d, c, _, _ in lines} | set(chunks))
    spark.createDataFrame([(*c, 1, None, AT) for c in named], SCHEMAS["chunk_manifest"]).write.parquet(f"{folder}/chunk_manifest.parquet")
    spark.createDataFrame([(*r, AT) for r in lines], SCHEMAS["chunk_lines"]).write.parquet(f"{folder}/chunk_lines.parquet")
    return folder


def test_incremental_map_computes_only_new_lines(spark, scratch):
    lines = [("d", 0, k, f"word {k}") for k in range(4)]
    old = tables(spark, f"{scratch}/old", lines)
    new = tables(spark, f"{scratch}/new", [*lines[:3], ("d", 0, 3, "now three words")])
    run = lambda where, version: {r.line_no: (r.words, r.computed) for r in J.incremental_map(spark, where, version, f"{scratch}/store").collect()}
    assert run(old, "a") == {k: (2, True) for k in range(4)}
    assert run(old, "a") == {k: (2, False) for k in range(4)}
    assert run(old, "b") == {k: (2, True) for k in range(4)}
    assert run(new, "a") == {0: (2, False), 1: (2, False), 2: (2, False), 3: (3, True)}


def test_production_job_reuses_chunks_and_writes_log_and_reports(spark, scratch):
    text = "one two three four five six seven eight"
    lines = [("d", c, k, text) for c in range(5) for k in range(1000 if c == 4 else 10)]
    where = tables(spark, f"{scratch}/in", lines, [("none", 0)])

    def run(version):
        rows = {r.dataset_id: r for r in J.production_text_job(spark, where, version, f"{scratch}/out").collect()}
        assert (rows["d"].chunks, rows["d"].lines, rows["d"].words) == (5, 1040, 8320)
        assert rows["d"].note == "5 chunks, 1040 lines, 8320 words"
        log = spark.read.parquet(f"{scratch}/out/call_log").filter(F.col("version") == version)
        return rows, {(r.step, r.computed): r["count"] for r in log.filter("error is null").groupBy("step", "computed").count().collect()}

    rows, log = run("a")
    assert log == {("process_chunk", True): 5, ("summarize", True): 2, ("archive", True): 2, ("report", True): 2}
    assert run("a")[1][("process_chunk", False)] == 5
    assert ("process_chunk", False) not in run("b")[1]
    reports = spark.read.schema("value string, folder string").text(follow_pointer(spark, f"{scratch}/out/report-current"))
    names = spark.createDataFrame([("d",), ("none",)], "dataset_id string").withColumn("folder", folder_name(F.col("dataset_id")))
    assert reports.count() == 2
    written = {r.dataset_id: r.value for r in reports.join(names, "folder").collect()}
    assert set(written) == {"d", "none"} and written["d"].startswith("<h2>Production Pipeline Report</h2><p>5 chunks")
    failed = spark.read.parquet(f"{scratch}/out/call_log").filter("error is not null").first()
    assert (json.loads(failed.input), failed.error) == ({"dataset_id": "none", "chunk_id": 0}, "empty chunk")


def test_a_dataset_without_lines_has_an_archive(spark, scratch):
    where = tables(spark, f"{scratch}/in", [("d", 0, 0, "a\nb")], [("none", 0)])
    rows = {r.dataset_id: r for r in J.archive_text(spark, where, f"{scratch}/out").collect()}
    assert (rows["d"].archived_lines, rows["none"].archived_lines) == (2, 0)
    assert os.path.isdir(rows["none"].path)
    assert J.read_archive(spark, where, f"{scratch}/out").count() == 2


@pytest.mark.parametrize("name", ["", "x/y", "p=q:1%", "..", " ü*?"])
def test_archives_work_for_every_dataset_name(spark, scratch, name):
    where = tables(spark, f"{scratch}/in", [(name, 0, 0, "first"), (name, 0, 1, "a\nb"), ("other", 0, 0, "c")])
    rows = {r.dataset_id: r for r in J.archive_text(spark, where, f"{scratch}/out").collect()}
    assert {d: r.archived_lines for d, r in rows.items()} == {name: 3, "other": 1}
    assert sorted(tuple(r) for r in spark.read.parquet(rows[name].path).select("pos", "line").collect()) == [(0, "first"), (1, "a"), (2, "b")]
    assert sorted(tuple(r) for r in read_archive(spark, f"{scratch}/out", name).collect()) == [(name, 0, "first"), (name, 1, "a"), (name, 2, "b")]
    assert {r.dataset_id: r.first_line for r in J.core_text_job(spark, where, f"{scratch}/job").collect()} == {name: "FIRST", "other": "C"}


def test_many_aliases_expand(spark):
    codes = spark.range(12_000).select(F.concat(F.lit(":c"), "id", F.lit(":")).alias("alias"), F.concat(F.lit("<"), "id", F.lit(">")).alias("glyph"))
    lines = spark.createDataFrame([("a :c11999: :c1::c12000:",), ("",), (None,)], "line string")
    assert [r.line for r in C.expand_shortcodes(lines, codes).collect()] == ["a <11999> <1>:c12000:", "", None]
    assert C.expand_shortcodes(lines, codes.limit(0)).first().line == "a :c11999: :c1::c12000:"


def test_a_call_that_hangs_once_succeeds_next(spark, scratch):
    def slow_once(prompt, attempt):
        if attempt == 1:
            time.sleep(60)
        return "ok"

    start = time.time()
    rows = call_each(spark.createDataFrame([("p",), ("q",)], "input string"), slow_once, f"{scratch}/log", timeout_s=1, concurrency=1).collect()
    assert {(r.input, r.value, r.attempts) for r in rows} == {("p", "ok", 2), ("q", "ok", 2)}
    assert time.time() - start < 50


def test_a_log_names_its_run_and_holds_each_attempt_once(spark, scratch):
    def down(prompt):
        raise RuntimeError("down")

    prompts = spark.createDataFrame([("p",)], "input string")
    for run in ("r1", "r2"):
        rows = logged_calls(prompts, with_attempt(down), f"{scratch}/log", run_id=run).collect()
        assert sorted((r.run_id, r.step, r.attempt) for r in rows) == [(run, "llm", k) for k in (1, 2, 3)]


def test_finished_calls_outlive_a_stopped_job(spark, scratch):
    made = f"{scratch}/made"
    os.mkdir(made)

    def reply(prompt):
        name = f"{made}/{prompt}"
        with open(name, "a") as file:
            file.write("x")
        if prompt == "p9" and os.path.getsize(name) == 1:
            time.sleep(4)
            os._exit(1)  # the worker dies with its task, which isn't tried again here
        return prompt.upper()

    prompts = spark.createDataFrame([(f"p{k}",) for k in range(10)], "input string")
    with pytest.raises(Exception, match="crashed|exited"):
        logged_calls(prompts, with_attempt(reply), f"{scratch}/log", concurrency=20)
    done = {r.input for r in spark.read.parquet(f"{scratch}/log").collect()}
    rows = logged_calls(prompts, with_attempt(reply), f"{scratch}/log", concurrency=20).collect()
    assert {(r.input, r.output) for r in rows} == {(f"p{k}", f"P{k}") for k in range(10)}
    assert "p9" not in done and len(done) >= 5
    assert {p: os.path.getsize(f"{made}/{p}") for p in done} == dict.fromkeys(done, 1)


def planner(prompt):
    if prompt.startswith("List exactly"):
        return json.dumps(["same"] * int(prompt.split()[2]))
    return "broken" if "broken" in prompt else f"fact {len(prompt)}"


def test_a_failing_conversation_leaves_the_others(spark, scratch):
    def model(history):
        text = history[0]["blocks"][0]["text"]
        if text == "bad":
            raise RuntimeError("no reply")
        return {"stop_reason": "end_turn", "blocks": [{"type": "text", "text": text.upper()}]}

    asked = spark.createDataFrame([(1, "a"), (2, "bad"), (3, "c")], "conv_id long, question string")
    rows = A.run_agent(asked, A.model_replies(model, f"{scratch}/calls"), 5, scratch).collect()
    assert sorted((r.conv_id, r.answer, r.error) for r in rows) == [(1, "A", None), (2, None, "RuntimeError: no reply"), (3, "C", None)]


def test_conversations_go_on_where_they_stopped_and_wait_for_none(spark, scratch):
    asked = f"{scratch}/asked"
    os.mkdir(asked)

    def model(history):
        name = history[0]["blocks"][0]["text"]
        with open(f"{asked}/{name}", "a") as file:
            file.write(str(len(history)))
        if name == "stops" and len(history) == 5 and os.path.getsize(f"{asked}/{name}") == 3:
            time.sleep(4)
            os._exit(1)  # the worker dies with its task, which isn't tried again here
        if len(history) < 7 and name != "short":
            call = {"type": "tool_use", "id": f"c{len(history)}", "name": "add", "input_json": json.dumps({"a": len(history), "b": 1})}
            return {"stop_reason": "tool_use", "blocks": [call]}
        return {"stop_reason": "end_turn", "blocks": [{"type": "text", "text": f"{name} {history[-1]['blocks'][0]['text']}"}]}

    names = ["stops", *(f"c{k}" for k in range(8)), "short"]
    questions = spark.createDataFrame(list(enumerate(names)), "conv_id long, question string")
    hold = lambda: A.converse(questions, model, 5, f"{scratch}/log", concurrency=20)
    with pytest.raises(Exception, match="crashed|exited"):
        hold()
    kept = {(r.conv_id, r.step) for r in spark.read.parquet(f"{scratch}/log").collect()}
    assert {(0, 1), (0, 2), (9, 1)} <= kept and {(k, 4) for k in range(1, 9)} <= kept
    runs = {r.conv_id: r for r in A.run_results(questions, A.step_results(hold()), 5).collect()}
    assert {k: (r.answer, r.steps, r.tool_calls, r.error) for k, r in runs.items()} == {
        k: ("short short", 1, 0, None) if n == "short" else (f"{n} 6", 4, 3, None) for k, n in enumerate(names)}
    with open(f"{asked}/stops") as file:
        assert file.read() == "13557"


def test_a_recorded_run_ends_where_its_replies_do(spark):
    reply = lambda conv, step, stop="tool_use", error=None: (conv, step, stop, [("text", f"t{step}", None, None, None)], error, 2)
    rows = [reply(1, 1), reply(1, 2, "end_turn"), reply(1, 3), reply(2, 1), reply(2, 3, "end_turn"), reply(3, 1, error="bad"), reply(3, 2, "end_turn"),
            *(reply(4, k) for k in (1, 2, 3)), reply(6, 1, None)]
    replies = spark.createDataFrame(rows, f"conv_id long, step long, stop_reason string, blocks {SCHEMAS['agent_steps']['blocks'].dataType.simpleString()}, error string, n_calls long")
    runs = A.run_results(spark.range(1, 7).toDF("conv_id"), replies, 3).collect()
    assert {r.conv_id: tuple(r)[1:] for r in runs} == {
        1: ("t2", 2, 4, None), 2: (None, 2, 2, "missing reply at step 2"), 3: (None, 1, 2, "bad"), 4: (A.MAX_STEPS_REACHED, 3, 6, None),
        5: (None, 1, 0, "missing reply at step 1"), 6: ("t1", 1, 2, None)}


@pytest.mark.parametrize("given", ["[" * 100_000, json.dumps({"a": 10 ** 4000, "b": 10 ** 4000})])
def test_odd_tool_inputs_are_errors(given):
    value, text, error = run_one(CALCULATOR_TOOLS, "multiply", given)
    assert value is None and text is None and error


def test_days_are_utc_and_null_versions_are_a_group(spark):
    late = dt.datetime(2026, 3, 2, 1, tzinfo=dt.timezone.utc)
    calls = spark.createDataFrame([(1, "m", "plan", late, "r", None, 1, 2)],
                                  "call_id long, model string, step string, started_at timestamp, reply string, error string, input_tokens long, output_tokens long")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert llm_token_usage(calls).first().day == dt.date(2026, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    tasks = spark.createDataFrame([("t", None, "r", "i", "a1", 1, "cached", late, late), ("t", "v", "r", "j", "a2", 1, "failed", late, late)],
                                  "task string, code_version string, run_id string, item_key string, attempt_id string, attempt int, status string, started_at timestamp, ended_at timestamp")
    assert {(r.code_version, r["items"], r.attempts, r.hit_rate) for r in cache_hit_report(tasks).collect()} == {(None, 1, 1, 1.0), ("v", 1, 1, 0.0)}


def test_few_conversations_are_held_as_objects_at_a_time(spark, scratch):
    """A made-up model replies with the number of messages that its process holds."""
    def model(history):
        import gc
        counting = history[0]["blocks"][0]["text"] == "count"
        held = sum(type(o) is dict and "role" in o and "blocks" in o for o in gc.get_objects()) if counting else 0
        return {"stop_reason": "end_turn", "blocks": [{"type": "text", "text": str(held)}]}

    asked = spark.range(2000).selectExpr("id AS conv_id", "if(id % 400 = 0, 'count', 'hello') AS question").coalesce(1)
    start = asked.select("conv_id", F.array(A.question_message(F.col("question"))).alias("history"))
    replies = A.model_replies(model, f"{scratch}/calls")(start, 1).collect()
    assert len(replies) == 2000 and 0 < max(int(r["blocks"][0]["text"]) for r in replies) <= 2 * A.HELD
