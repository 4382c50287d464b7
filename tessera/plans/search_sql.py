"""Reference SQL (DuckDB dialect) for the search jobs: plain nested-loop matching."""

from tessera.plans.text_sql import WORD_RE

WS = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NORMALIZED = f"nullif(lower(regexp_replace(query, '^{WS}+|{WS}+$', '', 'g')), '')"

SEARCH_DOCS_SQL = """
SELECT doc_id, title, body, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY doc_id) AS rank FROM help_docs
  WHERE contains(lower(title), 'task') OR contains(lower(body), 'task'))
WHERE rank <= 3
"""

_REQUESTS = """
req AS (SELECT query_id, lower(query) AS lq, coalesce(max_results, 3)::BIGINT AS lim,
               (query IS NULL OR coalesce(max_results, 3) < 0) AS rej FROM doc_queries)
"""

SEARCH_DOCS_BATCH_SQL = f"""
WITH {_REQUESTS},
m AS (SELECT r.query_id, d.doc_id, r.lim,
             row_number() OVER (PARTITION BY r.query_id ORDER BY d.doc_id) AS rank
      FROM req r JOIN help_docs d
        ON NOT r.rej AND (contains(lower(d.title), r.lq) OR contains(lower(d.body), r.lq)))
SELECT query_id, doc_id, rank::INTEGER AS rank FROM m WHERE rank <= lim
"""

SEARCH_HIT_COUNTS_SQL = f"""
WITH {_REQUESTS},
h AS (SELECT r.query_id, count(d.doc_id) AS hits FROM req r LEFT JOIN help_docs d
        ON NOT r.rej AND (contains(lower(d.title), r.lq) OR contains(lower(d.body), r.lq))
      GROUP BY r.query_id)
SELECT r.query_id, CASE WHEN rej THEN NULL ELSE hits END::BIGINT AS hits,
       CASE WHEN rej THEN NULL ELSE least(hits, lim) END::BIGINT AS returned, rej AS rejected
FROM req r JOIN h USING (query_id)
"""

SEARCH_DOCUMENT_CORPUS_SQL = f"""
WITH req AS (SELECT item_id,
               lower(array_to_string(regexp_extract_all(coalesce(text, ''), '{WORD_RE}')[1:3], ' ')) AS lq
             FROM benchmark),
m AS (SELECT r.item_id, d.doc_id,
             row_number() OVER (PARTITION BY r.item_id ORDER BY d.doc_id) AS rank
      FROM req r JOIN documents d
        ON contains(lower(d.source), r.lq) OR contains(lower(d.text), r.lq))
SELECT item_id, doc_id, rank::INTEGER AS rank FROM m WHERE rank <= 3
"""

TOP_QUERIES_SQL = f"""
SELECT row_number() OVER (ORDER BY requests DESC, query)::INTEGER AS rank, query, requests FROM (
  SELECT {NORMALIZED} AS query, count(*)::BIGINT AS requests FROM doc_queries
  WHERE {NORMALIZED} IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20
"""

APPROX_TOP_QUERIES_SQL = f"""
WITH q AS (SELECT {NORMALIZED} AS query FROM doc_queries WHERE {NORMALIZED} IS NOT NULL)
SELECT query, count(*)::BIGINT AS requests FROM q GROUP BY query
HAVING count(*) >= 0.01 * (SELECT count(*) FROM q)
"""

APPROX_DISTINCT_QUERIES_SQL = f"""
WITH q AS (SELECT {NORMALIZED} AS query, CAST(asked_at AS DATE) AS day FROM doc_queries
           WHERE {NORMALIZED} IS NOT NULL)
SELECT day, count(DISTINCT query)::DOUBLE AS distinct_queries, count(*)::BIGINT AS requests
FROM q GROUP BY day
"""
