"""Orchestration-log jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tessera.plans import runs_jobs as J
from tessera.plans import runs_sql as Q
from tests.oracle import assert_same, duck

CASES = [
    (J.cache_hit_report, Q.CACHE_HIT_REPORT_SQL),
    (J.cache_audit, Q.CACHE_AUDIT_SQL),
    (J.worker_pool_sizing, Q.WORKER_POOL_SIZING_SQL),
    (J.failing_items, Q.FAILING_ITEMS_SQL),
    (J.memory_overrides, Q.MEMORY_OVERRIDES_SQL),
    (J.research_fanout_time, Q.RESEARCH_FANOUT_TIME_SQL),
    (J.task_retry_outcomes, Q.TASK_RETRY_OUTCOMES_SQL),
    (J.run_status_summary, Q.RUN_STATUS_SUMMARY_SQL),
    (J.task_duration_quantiles, Q.TASK_DURATION_QUANTILES_SQL),
    (J.llm_token_usage, Q.LLM_TOKEN_USAGE_SQL),
    (J.call_retry_outcomes, Q.CALL_RETRY_OUTCOMES_SQL),
    (J.load_call_log, Q.LOAD_CALL_LOG_SQL),
    (J.load_chunk_lines, Q.LOAD_CHUNK_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)
