"""Agent and chat jobs over ``agent_steps``, ``chat_turns`` and ``conversations``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import agents as A
from tessera.operators import chat as C
from tessera.operators import search as S
from tessera.session import job_dir
from tessera.sources.tables import read_table


def _steps(spark, tables):
    return read_table(spark, tables, "agent_steps")


def final_text(spark: SparkSession, tables: str) -> DataFrame:
    return A.final_text(_steps(spark, tables))


def run_tool_calls(spark: SparkSession, tables: str) -> DataFrame:
    return A.run_tool_calls(_steps(spark, tables))


def collect_tool_results(spark: SparkSession, tables: str) -> DataFrame:
    return A.collect_tool_results(_steps(spark, tables))


def tool_call_audit(spark: SparkSession, tables: str) -> DataFrame:
    return A.tool_call_audit(_steps(spark, tables))


def agent_transcript_checks(spark: SparkSession, tables: str) -> DataFrame:
    return A.transcript_checks(_steps(spark, tables))


def _questions(raw: DataFrame, user_only: bool) -> DataFrame:
    first = A.steps(raw).filter(F.col("step") == 0)
    if user_only:
        first = first.filter(F.col("role") == "user")
    return first.select("conv_id", A.text_of(F.col("blocks")).alias("question"))


def calculator_agent_job(spark: SparkSession, tables: str, max_steps: int = 5,
                         out: str | None = None) -> DataFrame:
    """Replay recorded calculator conversations, running the tool calls that they reach."""
    raw = _steps(spark, tables)
    root = out or job_dir(spark, "calculator_agent_job")
    return A.run_results(_questions(raw, user_only=False), A.recorded_results(raw, max_steps, f"{root}/tool_calls"), max_steps)


def missing_calculator_replies(spark: SparkSession, tables: str) -> DataFrame:
    """The replayed calculator conversations that lack a recorded reply, and at which step."""
    runs = calculator_agent_job(spark, tables)
    return runs.filter(F.startswith("error", F.lit(A.MISSING_REPLY))).select("conv_id", "steps", "tool_calls")


def grade_calculator_answers(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each calculator conversation ends on the right result."""
    return A.grade_answers(calculator_agent_job(spark, tables), _questions(_steps(spark, tables), user_only=False))


def answer_or_error(spark: SparkSession, tables: str) -> DataFrame:
    runs = calculator_agent_job(spark, tables)
    a = F.col("answer")
    return runs.select("conv_id", F.when(a.isNotNull() & (a != ""), a)
                       .otherwise(F.col("error")).alias("output"))


def agent_loop(spark: SparkSession, tables: str, model: Callable[[list[dict]], dict],
               max_steps: int = 5, out: str | None = None) -> DataFrame:
    """Run a tool-using agent with ``model`` for each recorded question."""
    root = out or job_dir(spark, "agent_loop")
    questions = _questions(_steps(spark, tables), user_only=True)
    log = A.converse(questions, model, max_steps, f"{root}/steps")
    runs = A.run_results(questions, A.step_results(log), max_steps)
    return runs.select("conv_id", "answer", "steps", "error")


def chat_memory(spark: SparkSession, tables: str) -> DataFrame:
    return A.chat_memory(read_table(spark, tables, "chat_turns"))


def conversation_memory_shared(spark: SparkSession, tables: str) -> DataFrame:
    return A.conversation_memory(read_table(spark, tables, "conversations"))


def chat_search_results(spark: SparkSession, tables: str) -> DataFrame:
    """The titles and bodies that each logged search of the chat agent gives its model to read."""
    key = ["conv_id", "turn", "step", "attempt"]
    replies = read_table(spark, tables, "chat_calls").dropDuplicates(key).filter(F.col("stop_reason") == "tool_use")
    corpus = S.prepare_corpus(read_table(spark, tables, "help_docs").select("doc_id", "title", "body"))
    found = C.run_searches(A.explode_tool_calls(replies, key), corpus)
    results = F.transform("found", lambda d: F.struct(d["title"].alias("title"), d["body"].alias("body")))
    return found.select(*key, "pos", "call_id", results.alias("results"), "error")


def chat_responses(spark: SparkSession, tables: str, model: Callable[[list[dict]], dict],
                   max_turns: int = 8, out: str | None = None) -> DataFrame:
    """Answer every conversation from its history with a model that may search the help docs."""
    root = out or job_dir(spark, "chat_responses")
    memory = A.chat_memory(read_table(spark, tables, "chat_turns"))
    corpus = S.prepare_corpus(read_table(spark, tables, "help_docs").select("doc_id", "title", "body"))
    return C.chat_responses(memory, corpus, A.model_replies(model, f"{root}/model_calls"), root, max_turns)
