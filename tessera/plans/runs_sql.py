"""Reference SQL (DuckDB dialect) for the orchestration-log jobs."""

WS = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


ATTEMPTS_CTE = f"""
att AS (SELECT * REPLACE (upper({_strip('status')}) AS status)
        FROM (SELECT DISTINCT ON (attempt_id) * FROM task_attempts)),
fin AS (SELECT run_id, item_key, count(*) AS attempts,
               arg_max(task, (attempt, started_at, attempt_id)) AS task,
               arg_max(status, (attempt, started_at, attempt_id)) AS final_status,
               sum(floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000)) AS total_ms
        FROM att GROUP BY run_id, item_key)
"""

CACHE_HIT_REPORT_SQL = f"""
WITH {ATTEMPTS_CTE},
gi AS (SELECT DISTINCT task, code_version, run_id, item_key FROM att),
items AS (SELECT gi.task, gi.code_version, count(*) AS items,
                 count(*) FILTER (WHERE final_status = 'CACHED') AS cached,
                 count(*) FILTER (WHERE final_status IN ('CACHED','SUCCEEDED','FAILED','TIMED_OUT')) AS done
          FROM gi JOIN fin USING (run_id, item_key) GROUP BY ALL),
a AS (SELECT task, code_version, count(*) AS attempts FROM att GROUP BY ALL)
SELECT task, code_version, items::BIGINT AS items, attempts::BIGINT AS attempts, cached::BIGINT AS cached,
       CASE WHEN done > 0 THEN cached / done END::DOUBLE AS hit_rate
FROM items JOIN a USING (task, code_version)
"""

TASK_RETRY_OUTCOMES_SQL = f"""
WITH {ATTEMPTS_CTE}
SELECT run_id, item_key, task, attempts::BIGINT AS attempts, final_status,
       final_status IN ('SUCCEEDED','CACHED') AS succeeded,
       final_status IN ('SUCCEEDED','CACHED') AND attempts > 1 AS rescued,
       coalesce(total_ms, 0)::BIGINT AS total_ms
FROM fin
"""

RUN_STATUS_SUMMARY_SQL = f"""
WITH {ATTEMPTS_CTE},
i AS (SELECT run_id, count(*) AS items,
        count(*) FILTER (WHERE final_status IN ('SUCCEEDED','CACHED')) AS succeeded,
        count(*) FILTER (WHERE final_status IN ('FAILED','TIMED_OUT')) AS failed,
        count(*) FILTER (WHERE final_status NOT IN ('SUCCEEDED','CACHED','FAILED','TIMED_OUT')) AS running
      FROM fin GROUP BY run_id),
t AS (SELECT run_id, count(*) AS attempts, min(started_at) AS first_start, max(ended_at) AS last_end
      FROM att GROUP BY run_id)
SELECT run_id, items::BIGINT AS items, succeeded::BIGINT AS succeeded, failed::BIGINT AS failed,
       running::BIGINT AS running, attempts::BIGINT AS attempts, first_start, last_end
FROM i JOIN t USING (run_id)
"""

TASK_DURATION_QUANTILES_SQL = f"""
WITH {ATTEMPTS_CTE},
d AS (SELECT task, list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) / 1000.0)) AS ds
      FROM att WHERE ended_at IS NOT NULL GROUP BY task)
SELECT task, len(ds)::BIGINT AS attempts,
       ds[ceil(0.5 * len(ds))::BIGINT]::DOUBLE AS p50_ms,
       ds[ceil(0.95 * len(ds))::BIGINT]::DOUBLE AS p95_ms,
       ds[ceil(0.99 * len(ds))::BIGINT]::DOUBLE AS p99_ms
FROM d
"""

CALLS_CTE = "c AS (SELECT DISTINCT ON (call_id) * FROM llm_calls)"

LLM_TOKEN_USAGE_SQL = f"""
WITH {CALLS_CTE}
SELECT lower({_strip('model')}) AS model_name, step, CAST(started_at AS DATE) AS day,
       count(*)::BIGINT AS calls,
       count(*) FILTER (WHERE reply IS NULL OR error IS NOT NULL)::BIGINT AS failed,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens
FROM c GROUP BY ALL
"""

CALL_RETRY_OUTCOMES_SQL = f"""
WITH {CALLS_CTE}
SELECT run_id, question_id, step, topic_pos, count(*)::BIGINT AS attempts,
       bool_or(reply IS NOT NULL AND error IS NULL) AS replied,
       arg_max_null(CASE WHEN NOT (reply IS NOT NULL AND error IS NULL) THEN error END,
               (attempt, started_at, call_id)) AS last_error
FROM c GROUP BY ALL
"""

LOAD_CALL_LOG_SQL = f"""
WITH {CALLS_CTE}
SELECT call_id, run_id, question_id, step, topic_pos, attempt, reply,
       lower({_strip('model')}) AS model_name,
       CASE WHEN reply IS NOT NULL AND error IS NULL THEN 'ok' ELSE 'failed' END AS status,
       floor((epoch_us(finished_at) - epoch_us(started_at)) / 1000)::BIGINT AS latency_ms
FROM c
"""

LOAD_CHUNK_LINES_SQL = """
SELECT dataset_id, chunk_id, line_no, line, loaded_at FROM (
  SELECT l.*, row_number() OVER (PARTITION BY dataset_id, chunk_id, line_no
                                 ORDER BY loaded_at DESC, line DESC) AS rn
  FROM chunk_lines l SEMI JOIN (SELECT DISTINCT dataset_id, chunk_id FROM chunk_manifest) m
    USING (dataset_id, chunk_id)
  WHERE line IS NOT NULL AND line_no IS NOT NULL AND line_no >= 0)
WHERE rn = 1
"""

STREAM_CHUNK_LINE_COUNTS_SQL = """
SELECT dataset_id, date_trunc('hour', loaded_at)::TIMESTAMP AS window_start, count(*)::BIGINT AS rows,
       coalesce(sum(len(regexp_extract_all(line, '[^\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+'))), 0)::BIGINT AS words
FROM chunk_lines GROUP BY ALL
"""

STREAM_CHAT_TURN_COUNTS_SQL = """
SELECT date_trunc('hour', sent_at)::TIMESTAMP AS window_start, count(*)::BIGINT AS turns,
       count(DISTINCT conv_id)::BIGINT AS conversations
FROM chat_turns GROUP BY ALL
"""

STREAM_TASK_FAILURES_SQL = f"""
WITH a AS (SELECT task, ended_at, upper({_strip('status')}) AS s
           FROM (SELECT DISTINCT ON (attempt_id) * FROM task_attempts) WHERE ended_at IS NOT NULL)
SELECT task, time_bucket(INTERVAL 10 MINUTE, ended_at::TIMESTAMP) AS window_start,
       count(*) FILTER (WHERE s = 'FAILED')::BIGINT AS failed,
       count(*) FILTER (WHERE s = 'TIMED_OUT')::BIGINT AS timed_out
FROM a WHERE s IN ('FAILED', 'TIMED_OUT') GROUP BY ALL
"""

CACHE_AUDIT_SQL = f"""
WITH {ATTEMPTS_CTE},
ran AS (SELECT * FROM att WHERE status = 'SUCCEEDED' AND ended_at IS NOT NULL),
used AS (SELECT a.*, EXISTS (SELECT 1 FROM ran r WHERE r.task = a.task AND r.code_version = a.code_version
                             AND r.input_hash = a.input_hash AND r.attempt_id <> a.attempt_id
                             AND r.ended_at <= a.started_at) AS sourced
         FROM att a WHERE status = 'CACHED' OR status = 'SUCCEEDED' AND ended_at IS NOT NULL)
SELECT task, code_version, count(*) FILTER (status <> 'CACHED')::BIGINT AS executions,
       count(*) FILTER (status <> 'CACHED' AND sourced)::BIGINT AS avoidable,
       coalesce(sum(floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000)) FILTER (status <> 'CACHED' AND sourced), 0)::BIGINT AS wasted_ms,
       count(*) FILTER (status = 'CACHED')::BIGINT AS hits,
       count(*) FILTER (status = 'CACHED' AND NOT sourced)::BIGINT AS unexplained
FROM used GROUP BY task, code_version
"""

# At the peak's first moment an attempt starts, or the day does.
WORKER_POOL_SIZING_SQL = f"""
WITH {ATTEMPTS_CTE},
a AS (SELECT task, epoch_us(started_at) AS b, epoch_us(ended_at) AS e FROM att
      WHERE ended_at > started_at AND status <> 'CACHED'),
days AS (SELECT DISTINCT task, unnest(range(b // 86400000000, (e - 1) // 86400000000 + 1)) AS d FROM a),
moments AS (SELECT task, d, d * 86400000000 AS moment FROM days UNION SELECT task, b // 86400000000, b FROM a),
counted AS (SELECT m.task, m.d, m.moment, count(*) AS n FROM moments m
            JOIN a ON a.task = m.task AND a.b <= m.moment AND a.e > m.moment GROUP BY ALL),
best AS (SELECT task, d, max(n) AS peak, arg_max(moment, (n, -moment)) AS moment FROM counted GROUP BY task, d)
SELECT task, DATE '1970-01-01' + d::INTEGER AS day, peak::BIGINT AS peak, make_timestamp(moment) AS peak_at,
       ceil(peak / 10)::BIGINT AS workers
FROM best
"""

FAILING_ITEMS_SQL = f"""
WITH {ATTEMPTS_CTE},
e AS (SELECT *, status IN ('SUCCEEDED', 'CACHED') AS ok,
             row_number() OVER (PARTITION BY task, item_key ORDER BY started_at, attempt_id) AS n
      FROM att WHERE status IN ('SUCCEEDED', 'CACHED', 'FAILED', 'TIMED_OUT')),
g AS (SELECT task, item_key, max(n) AS last, coalesce(max(n) FILTER (ok), 0) AS good FROM e GROUP BY ALL)
SELECT e.task, e.item_key, count(*)::BIGINT AS failures, min(started_at) AS failing_since,
       max(run_id) FILTER (n = last) AS run_id, max(code_version) FILTER (n = last) AS code_version,
       max(error) FILTER (n = last) AS error,
       (SELECT max(code_version) FROM e x WHERE x.task = e.task AND x.item_key = e.item_key AND x.n = good) AS good_version
FROM e JOIN g USING (task, item_key) WHERE n > good AND last > good GROUP BY e.task, e.item_key, good
"""

MEMORY_OVERRIDES_SQL = f"""
WITH {ATTEMPTS_CTE},
k AS (SELECT task, item_key, count(*)::BIGINT AS kills, max(memory_mb) AS killed_mb FROM att WHERE error = 'OOMKilled' GROUP BY ALL)
SELECT task, item_key, kills, killed_mb, (SELECT min(memory_mb) FROM att a WHERE a.task = k.task AND a.item_key = k.item_key
                                          AND status = 'SUCCEEDED' AND memory_mb > killed_mb) AS override_mb
FROM k
"""

RESEARCH_FANOUT_TIME_SQL = """
WITH t AS (SELECT run_id, question_id, topic_pos, min(epoch_us(started_at)) AS b, max(epoch_us(finished_at)) AS e
           FROM llm_calls WHERE step = 'topic' GROUP BY ALL HAVING e IS NOT NULL)
SELECT run_id, question_id, count(*)::BIGINT AS topics, (max(e) - min(b)) // 1000 AS fanout_ms,
       max((e - b) // 1000) AS longest_ms, (max(e) - min(b)) // 1000 - max((e - b) // 1000) AS avoidable_ms
FROM t GROUP BY run_id, question_id
"""
