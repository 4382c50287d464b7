"""Streaming jobs: batch equivalence, split arrivals and restarts."""

from __future__ import annotations

import os
import shutil

import pytest

from tessera.plans import runs_sql
from tessera.plans import search_sql
from tessera.sources.tables import read_table
from tessera.streaming import jobs as J
from tests.oracle import assert_same, duck

CASES = [
    (J.chunk_line_counts_job, runs_sql.STREAM_CHUNK_LINE_COUNTS_SQL),
    (J.chat_turn_counts_job, runs_sql.STREAM_CHAT_TURN_COUNTS_SQL),
    (J.task_failures_job, runs_sql.STREAM_TASK_FAILURES_SQL),
    (J.call_log_ingest_job, runs_sql.LOAD_CALL_LOG_SQL),
    (J.current_lines_job, runs_sql.LOAD_CHUNK_LINES_SQL),
    (J.search_docs_job, search_sql.SEARCH_DOCS_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch(spark, data_root, job, sql):
    tables = f"{data_root}/sf0.01"
    assert_same(job(spark, tables), duck(tables), sql)


def _land(spark, tables, name, folder, parts):
    """Split a table into ``parts`` files in arrival order, as a landing folder would hold."""
    df = read_table(spark, tables, name)
    df.repartition(parts).write.mode("overwrite").parquet(folder)


def test_restart_mid_stream_gives_the_batch_result(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    _land(spark, tables, "task_attempts", f"{scratch}/all", 4)
    files = sorted(p for p in os.listdir(f"{scratch}/all") if p.endswith(".parquet"))
    os.makedirs(landing)
    for f in files[:2]:
        shutil.copy(f"{scratch}/all/{f}", landing)
    J.stream_task_failures(spark, landing, root, files_per_batch=1)
    for f in files[2:]:
        shutil.copy(f"{scratch}/all/{f}", landing)
    # the restart reuses the checkpoint: earlier batches are neither lost nor repeated
    out = J.stream_task_failures(spark, landing, root, files_per_batch=1)
    assert_same(out, duck(tables), runs_sql.STREAM_TASK_FAILURES_SQL)


def test_call_log_replayed_batches_keep_one_row_per_call(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    landing = f"{scratch}/landing"
    _land(spark, tables, "llm_calls", landing, 3)
    out = J.stream_call_log_ingest(spark, landing, f"{scratch}/job", files_per_batch=1)
    assert_same(out, duck(tables), runs_sql.LOAD_CALL_LOG_SQL)
