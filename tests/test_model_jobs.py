"""Agents, searches and research runs, row by row. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tessera.plans import agent_jobs as A
from tessera.sources.tables import SCHEMAS, read_table

AT = dt.datetime(2026, 3, 2)


def text(value):
    return ("text", value, None, None, None)


def use(name, given, call_id="c"):
    return ("tool_use", None, call_id, name, given if isinstance(given, str) or given is None else json.dumps(given))


@pytest.fixture(scope="module")
def agent_tables(spark, tmp_path_factory):
    """Calculator conversations: right, wrong, stopped, failing in its second block, endless, and not a calculation."""
    folder = str(tmp_path_factory.mktemp("agents"))
    question = {1: " What is (12 + 8) * 3?\n", 2: "Multiply -4 by 5, then add 7.", 3: "What is (1 + 1) * 1?", 4: "What is (1 + 2) * 3?", 5: "Multiply 2 by 2, then add 2.", 6: "Hello?"}
    replies = {
        1: [("tool_use", [text("Adding."), use("add", {"a": 12, "b": 8})]), ("tool_use", [use("multiply", {"a": 20, "b": 3})]), ("end_turn", [text("The answer"), text(None), text(" is 60.")])],
        2: [("end_turn", [text("20 - 7 gives -13.5")])],
        3: [("tool_use", [use("add", {"a": 1, "b": 1}), use("add", {"a": 1.5, "b": 1})])],
        4: [("tool_use", [use("add", {"a": 1, "b": 2}), use("Add", {"a": 1, "b": 2}), use("add", {"a": "1", "b": 2})])],
        5: [("tool_use", [use("multiply", {"a": 2, "b": 2})])] * 6,
        6: [("max_tokens", [])],
    }
    rows = [(c, 0, "user", None, [text(q)], AT) for c, q in question.items()]
    rows += [(c, s, "assistant", stop, blocks, AT) for c, told in replies.items() for s, (stop, blocks) in enumerate(told, 1)]
    spark.createDataFrame(rows + rows[:3], SCHEMAS["agent_steps"]).write.parquet(f"{folder}/agent_steps.parquet")
    return folder


def test_calculator_conversations(spark, agent_tables):
    runs = {r.conv_id: (r.answer, r.steps, r.tool_calls, r.error) for r in A.calculator_agent_job(spark, agent_tables).collect()}
    assert runs == {
        1: ("The answer is 60.", 3, 2, None), 2: ("20 - 7 gives -13.5", 1, 0, None), 3: (None, 2, 2, "missing reply at step 2"),
        4: (None, 1, 3, "unknown tool: Add"), 5: ("max steps reached", 5, 5, None), 6: ("", 1, 0, None)}
    outputs = {r.conv_id: r.output for r in A.answer_or_error(spark, agent_tables).collect()}
    assert outputs == {k: a or e for k, (a, _, _, e) in runs.items()}
    assert [tuple(r) for r in A.missing_calculator_replies(spark, agent_tables).collect()] == [(3, 2, 2)]


def test_answers_are_graded(spark, agent_tables):
    rows = {r.conv_id: (r.expected, r.stated, r.correct) for r in A.grade_calculator_answers(spark, agent_tables).collect()}
    assert rows == {1: (60, 60, True), 2: (-13, -13.5, False), 3: (2, None, False), 4: (9, None, False), 5: (6, None, False), 6: (None, None, None)}


def test_tool_results_and_audit(spark, agent_tables):
    rows = {(r.conv_id, r.step): r for r in A.collect_tool_results(spark, agent_tables).collect()}
    assert [tuple(x) for x in rows[3, 1].results] == [("tool_result", "c", "2"), ("tool_result", "c", "2.5")]
    assert (rows[4, 1].results, rows[4, 1].error) == (None, "unknown tool: Add")
    audit = {r.name: (r.calls, r.failed, r.conversations) for r in A.tool_call_audit(spark, agent_tables).collect()}
    assert audit == {"add": (5, 1, 3), "multiply": (7, 0, 2), "Add": (1, 1, 1)}


SEARCHES = {
    '{"query": "CRON"}': ["a", None], '{"query": "cron", "max_results": 1}': ["a"], '{"query": "", "max_results": 9}': ["a", None, "c"],
    '{"query": "cron", "max_results": 0}': [], '{"query": "none"}': [], '{"query": "cron", "max_results": 99999999999999999999}': ["a", None],
    '{"query": "cron", "max_results": null}': None, '{"query": "cron", "max_results": true}': None, '{"query": "cron", "max_results": "3"}': None,
    '{"query": "cron", "max_results": 2.5}': None, '{"query": "cron", "max_results": -1}': None, '{"query": 3}': None, '{"max_results": 3}': None,
    '{"query": "cron", "page": 2}': None, '["query"]': None, '{"query": "cr': None, None: None}


def test_logged_searches_give_what_the_model_reads(spark, scratch):
    docs = [(1, "a", "runs Cron jobs"), (2, None, "cron"), (3, "c", None), (4, None, None)]
    spark.createDataFrame([(*d, None, AT) for d in docs], SCHEMAS["help_docs"]).write.parquet(f"{scratch}/help_docs.parquet")
    blocks = [text("Searching."), *(use("search_docs", given) for given in SEARCHES), use("search_docs ", {"query": "cron"})]
    calls = [(1, 0, 1, 1, "tool_use", blocks, None, AT)] * 2 + [(1, 0, 2, 1, "end_turn", blocks, None, AT), (1, 0, 3, 1, None, None, "down", AT)]
    spark.createDataFrame(calls, SCHEMAS["chat_calls"]).write.parquet(f"{scratch}/chat_calls.parquet")
    rows = {r.pos: r for r in A.chat_search_results(spark, scratch).collect()}
    assert sorted(rows) == list(range(1, len(SEARCHES) + 2))
    for pos, titles in enumerate([*SEARCHES.values(), None], 1):
        assert (None if rows[pos].results is None else [d.title for d in rows[pos].results]) == titles, blocks[pos]
        assert (rows[pos].error is None) == (titles is not None)
    assert rows[1].results[0].body == "runs Cron jobs"


def test_chat_answers_rest_on_the_documents_found(spark, scratch):
    def model(history):
        last = history[-1]["blocks"][-1]
        if last["type"] == "tool_result":
            return {"stop_reason": "end_turn", "blocks": [{"type": "text", "text": ", ".join(d["body"] for d in json.loads(last["text"]))}]}
        return {"stop_reason": "tool_use", "blocks": [{"type": "tool_use", "id": "s", "name": "search_docs", "input_json": json.dumps({"query": last["text"]})}]}

    spark.createDataFrame([(1, "a", "runs Cron jobs", None, AT)], SCHEMAS["help_docs"]).write.parquet(f"{scratch}/help_docs.parquet")
    turns = [(1, 0, " User", "cron", AT, AT), (2, 0, "user", "else", AT, AT)]
    spark.createDataFrame(turns, SCHEMAS["chat_turns"]).write.parquet(f"{scratch}/chat_turns.parquet")
    rows = A.chat_responses(spark, scratch, model).collect()
    assert sorted((r.conv_id, r.summary, r.error, r.attempts) for r in rows) == [(1, "runs Cron jobs", None, 2), (2, "", None, 2)]


def call(call_id, question, step, reply, pos=None, error=None):
    return (call_id, "r", question, step, pos, 1, "m", "p", reply, error, 0, 0, AT, AT)


@pytest.fixture()
def research_tables(spark, scratch):
    """Runs that stopped after the plan, after one finding, at the end, in a bad plan, and before they began."""
    questions = [(1, "one", 2), (2, "two", 2), (3, "three", 1), (4, "four", 2), (5, "five", 1), (6, None, 1), (7, "seven", -1), (8, "eight", 0)]
    calls = [call(1, 1, "plan", 'Sure: ["a", "b", "c"]'), call(2, 2, "plan", '["a", "a"]'), call(3, 2, "topic", "known", 1), call(4, 2, "synthesis", "too early"),
             call(5, 3, "plan", '["x"]'), call(6, 3, "topic", "fact", 0), call(7, 3, "synthesis", "done"), call(8, 4, "plan", '{"t": ["a"], "u": ["b"]}'),
             call(9, 5, "topic", "no plan", 0), call(10, 5, "plan", None, error="down"), call(11, 6, "plan", '["a"]'), call(12, 7, "plan", '["a"]')]
    spark.createDataFrame([(*q, "s", AT) for q in questions], SCHEMAS["research_questions"]).write.parquet(f"{scratch}/research_questions.parquet")
    spark.createDataFrame(calls, SCHEMAS["llm_calls"]).write.parquet(f"{scratch}/llm_calls.parquet")
    return scratch


def reply(prompt):
    return json.dumps([f"re {len(prompt)}"])
