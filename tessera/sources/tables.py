"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (instead of trusting whatever the files say)
keeps column types stable across deliveries and lets Parquet prune columns:
only the columns a job selects are read from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BLOCK = T.StructType([
    T.StructField("type", _S), T.StructField("text", _S), T.StructField("id", _S),
    T.StructField("name", _S), T.StructField("input_json", _S),
])

SCHEMAS: dict[str, T.StructType] = {
    "chunk_manifest": _schema(("dataset_id", _S), ("chunk_id", _L), ("n_lines", _L),
                              ("template", _S), ("registered_at", _TS)),
    "chunk_lines": _schema(("dataset_id", _S), ("chunk_id", _L), ("line_no", _L),
                           ("line", _S), ("loaded_at", _TS)),
    "people": _schema(("person_id", _L), ("first_name", _S), ("last_name", _S),
                      ("config", _S), ("created_at", _TS)),
    "score_values": _schema(("batch_id", _L), ("pos", _L), ("x", _D), ("recorded_at", _TS)),
    "help_docs": _schema(("doc_id", _L), ("title", _S), ("body", _S), ("section", _S),
                         ("updated_at", _TS)),
    "doc_queries": _schema(("query_id", _L), ("conv_id", _L), ("query", _S),
                           ("max_results", _I), ("asked_at", _TS)),
    "research_questions": _schema(("question_id", _L), ("question", _S), ("n", _I),
                                  ("submitted_by", _S), ("submitted_at", _TS)),
    "llm_calls": _schema(("call_id", _L), ("run_id", _S), ("question_id", _L), ("step", _S),
                         ("topic_pos", _I), ("attempt", _I), ("model", _S), ("prompt", _S),
                         ("reply", _S), ("error", _S), ("input_tokens", _L),
                         ("output_tokens", _L), ("started_at", _TS), ("finished_at", _TS)),
    "chat_turns": _schema(("conv_id", _L), ("turn", _L), ("role", _S), ("text", _S),
                          ("sent_at", _TS), ("received_at", _TS)),
    "chat_calls": _schema(("conv_id", _L), ("turn", _L), ("step", _L), ("attempt", _I), ("stop_reason", _S),
                          ("blocks", T.ArrayType(BLOCK)), ("error", _S), ("created_at", _TS)),
    "agent_steps": _schema(("conv_id", _L), ("step", _L), ("role", _S), ("stop_reason", _S),
                           ("blocks", T.ArrayType(BLOCK)), ("created_at", _TS)),
    "task_attempts": _schema(("attempt_id", _L), ("run_id", _S), ("task", _S), ("item_key", _S),
                             ("code_version", _S), ("input_hash", _S), ("attempt", _I),
                             ("status", _S), ("error", _S), ("memory_mb", _I),
                             ("started_at", _TS), ("ended_at", _TS)),
    "shortcodes": _schema(("alias", _S), ("glyph", _S)),
    # shared tables used by the document, customer, event and benchmark jobs
    "documents": _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S),
                         ("n_chars", _L)),
    "conversations": _schema(("conv_id", _L), ("turn", _L), ("role", _S), ("text", _S)),
    "benchmark": _schema(("item_id", _L), ("text", _S)),
    "events": _schema(("event_id", _L), ("ts", T.TimestampNTZType()), ("user_id", _L),
                      ("event_type", _S), ("value", _D), ("props", _S)),
    "customer": _schema(("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I),
                        ("c_acctbal", _D), ("c_mktsegment", _S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of one table as a stream, in file order."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
