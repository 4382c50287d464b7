"""A documentation chat agent whose search tool is a Spark batch search.

The model decides, per conversation, whether to call ``search_docs`` with a
JSON input ``{"query": str, "max_results": int}``. All search calls of one
round run together as one batch search over the help documents (the same
n-gram probe plan as ``search_docs_batch``), and each call's result is the
JSON list of its hits (doc_id, title, body) in rank order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.jsonlist import once, whole_json
from tessera.operators import agents as A
from tessera.operators import search as S
from tessera.operators.agents import MESSAGE

SEARCH_TOOL = "search_docs"
MAX_TURNS = 8
BAD_ARGUMENTS = "invalid arguments: expected a string query and, optionally, a max_results of 0 or more"


def search_arguments(input_json: Column) -> Column:
    """struct<query, max_results> of a search call's input; NULL if it isn't valid.

    Valid is a JSON object with a string ``query`` and, if given, an integer ``max_results``
    of 0 or more, and nothing else.
    """
    def checked(given: Column) -> Column:
        fields = F.map_keys(given.try_cast("map<string,variant>"))
        query, limit = (F.try_variant_get(given, f"$.{name}", "variant") for name in ("query", "max_results"))
        # whole numbers beyond 64 bits are decimals without a scale
        whole = F.schema_of_variant(limit).rlike(r"^(BIGINT|DECIMAL\((19|[23][0-9]),0\))$") & (limit.try_cast("decimal(38,0)") >= 0)
        valid = (F.array_contains(fields, "query") & (F.size(F.array_except(fields, F.array(F.lit("query"), F.lit("max_results")))) == 0)
                 & (F.schema_of_variant(query) == "STRING") & (~F.array_contains(fields, "max_results") | whole))
        asked = F.coalesce(limit.try_cast("bigint"), F.when(F.array_contains(fields, "max_results"), F.lit(2**63 - 1)))
        return F.when(valid, F.struct(query.cast("string").alias("query"), asked.alias("max_results")))

    return once(whole_json(input_json), checked)


def run_searches(calls: DataFrame, corpus: DataFrame) -> DataFrame:
    """Answer ``calls`` (name, input_json, more) by one batch search.

    Adds found (documents in order; NULL for an invalid call) and error.
    """
    args = F.when(F.col("name") == SEARCH_TOOL, search_arguments(F.col("input_json")))
    reqs = S.requests(calls.withColumn("_a", args).withColumn("_query", F.col("_a.query")).withColumn("_max", F.col("_a.max_results")),
                      "_query", "_max")
    found = reqs.join(S.found_documents(reqs, corpus), ["lq", "limit"], "left")
    error = (F.when(~F.col("name").eqNullSafe(SEARCH_TOOL), F.concat(F.lit("unknown tool: "), F.coalesce("name", F.lit("null"))))
             .when(F.col("_a").isNull(), F.lit(BAD_ARGUMENTS)))
    none = F.array().cast(found.schema["found"].dataType)
    return found.select(*calls.columns, F.when(error.isNull(), F.coalesce("found", none)).alias("found"), error.alias("error"))


def search_executor(corpus: DataFrame) -> A.ToolExecutor:
    """Execute ``search_docs`` tool calls of a round as one batch search."""
    def execute(calls: DataFrame, key: list[str]) -> DataFrame:
        return run_searches(calls, corpus).select(*calls.columns, F.lit(None).cast("double").alias("value"),
                                                  F.to_json("found").alias("result"), "error")
    return execute


def history_messages(memory: DataFrame) -> DataFrame:
    """(conv_id, history) as agent messages from a chat memory (turn, role, text)."""
    def to_message(t):
        role = F.when(t["role"] == "assistant", F.lit("assistant")).otherwise(F.lit("user"))
        block = F.struct(F.lit("text").alias("type"), F.coalesce(t["text"], F.lit("")).alias("text"),
                         F.lit(None).cast("string").alias("id"), F.lit(None).cast("string").alias("name"),
                         F.lit(None).cast("string").alias("input_json"))
        return F.struct(role.alias("role"), F.array(block).alias("blocks"))
    return memory.select("conv_id", F.transform("history", to_message).cast(T.ArrayType(MESSAGE)).alias("history"))


def chat_responses(memory: DataFrame, corpus: DataFrame, reply_fn: A.ReplyFn, out_root: str,
                   max_turns: int = MAX_TURNS) -> DataFrame:
    """Answer each conversation from its history: summary, error, attempts (model calls)."""
    start = history_messages(memory.filter(F.size("history") > 0))
    runs = A.run_agent(start, reply_fn, max_turns, out_root, executor=search_executor(corpus))
    return runs.select("conv_id", F.col("answer").alias("summary"), "error",
                       F.col("steps").alias("attempts"),
                       F.array().cast("array<string>").alias("charts"), F.lit("").alias("code"))

