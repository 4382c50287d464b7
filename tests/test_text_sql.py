"""Chunked-text jobs against their reference SQL at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from tessera.plans import text_jobs as J
from tessera.plans import text_sql as Q
from tests.oracle import assert_same, duck

CASES = [
    (J.count_words, Q.COUNT_WORDS_SQL),
    (J.uppercase_lines, Q.UPPERCASE_LINES_SQL),
    (J.chunk_line_history, Q.CHUNK_LINE_HISTORY_SQL),
    (J.text_summary_history, Q.TEXT_SUMMARY_HISTORY_SQL),
    (J.dedupe_chunk_lines, Q.DEDUPE_CHUNK_LINES_SQL),
    (J.current_manifest, Q.CURRENT_MANIFEST_SQL),
    (J.chunk_word_counts, Q.CHUNK_WORD_COUNTS_SQL),
    (J.tally_words, Q.TALLY_WORDS_SQL),
    (J.rebalance_heavy_chunks, Q.REBALANCE_HEAVY_CHUNKS_SQL),
    (J.merge_chunks, Q.MERGE_CHUNKS_SQL),
    (J.summarize_chunks, Q.SUMMARIZE_CHUNKS_SQL),
    (J.annotate_summary, Q.ANNOTATE_SUMMARY_SQL),
    (J.summary_report, Q.SUMMARY_REPORT_SQL),
    (J.first_line, Q.FIRST_LINE_SQL),
    (J.core_text_job, Q.CORE_TEXT_JOB_SQL),
    (J.reconcile_manifest, Q.RECONCILE_MANIFEST_SQL),
    (J.heavy_chunks, Q.HEAVY_CHUNKS_SQL),
    (J.late_line_deliveries, Q.LATE_LINE_DELIVERIES_SQL),
    (J.chunk_line_quality, Q.CHUNK_LINE_QUALITY_SQL),
    (J.generate_chunks, Q.GENERATE_CHUNKS_SQL),
    (J.append_chunks, Q.APPEND_CHUNKS_SQL),
    (J.document_text_summary, Q.DOCUMENT_TEXT_SUMMARY_SQL),
    (J.document_first_lines, Q.DOCUMENT_FIRST_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)
