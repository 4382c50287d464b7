"""Search and enrichment jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tessera.plans import enrich_jobs as E
from tessera.plans import enrich_sql as EQ
from tessera.plans import search_jobs as S
from tessera.plans import search_sql as SQ
from tests.oracle import assert_same, duck

CASES = [
    (E.hello_names_job, EQ.HELLO_NAMES_JOB_SQL),
    (E.describe_customer_names, EQ.DESCRIBE_CUSTOMER_NAMES_SQL),
    (E.log_score_job, EQ.LOG_SCORE_JOB_SQL),
    (E.score_event_values, EQ.SCORE_EVENT_VALUES_SQL),
    (E.score_account_balances, EQ.SCORE_ACCOUNT_BALANCES_SQL),
    (S.search_docs, SQ.SEARCH_DOCS_SQL),
    (S.search_docs_batch, SQ.SEARCH_DOCS_BATCH_SQL),
    (S.search_hit_counts, SQ.SEARCH_HIT_COUNTS_SQL),
    (S.search_document_corpus, SQ.SEARCH_DOCUMENT_CORPUS_SQL),
    (S.top_queries, SQ.TOP_QUERIES_SQL),
    (S.approx_top_queries, SQ.APPROX_TOP_QUERIES_SQL),
    (S.approx_distinct_queries, SQ.APPROX_DISTINCT_QUERIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)
