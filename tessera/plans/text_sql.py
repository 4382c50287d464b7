"""Reference SQL (DuckDB dialect) for the chunked-text jobs.

Each constant states what one job returns, over views named after the input
tables. The tests run the Spark job and the SQL on the same tables and compare
rows. DuckDB's ``upper`` does not apply full case mapping, so the statements
map the few characters whose upper case is longer (sharp s and the Latin
ligatures) before calling it.
"""

# A word: a maximal run of characters that are not white space.
WORD_RE = r"[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
# Text before the first line break of any kind.
FIRST_LINE_RE = r"^[^\n\r\x0B\x0C\x1C-\x1E\x{85}\x{2028}\x{2029}]*"


def _words(x: str) -> str:
    return f"len(regexp_extract_all({x}, '{WORD_RE}'))"


def _upper(x: str) -> str:
    # full upper-case mapping for characters whose upper case has more letters
    pairs = [("ß", "SS"), ("ﬀ", "FF"), ("ﬁ", "FI"), ("ﬂ", "FL"), ("ﬃ", "FFI"), ("ﬄ", "FFL"),
             ("ﬅ", "ST"), ("ﬆ", "ST")]
    out = x
    for a, b in pairs:
        out = f"replace({out}, '{a}', '{b}')"
    return f"upper({out})"


def _lfs(x: str) -> str:
    return f"(length({x}) - length(replace({x}, chr(10), '')))"


CURRENT_LINES_CTE = """
cur_all AS (
  SELECT dataset_id, chunk_id, line_no, line FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, chunk_id, line_no
                                 ORDER BY loaded_at DESC, line DESC) AS rn
    FROM chunk_lines WHERE line IS NOT NULL) WHERE rn = 1),
reg AS (SELECT DISTINCT dataset_id, chunk_id FROM chunk_manifest),
cur AS (SELECT c.* FROM cur_all c SEMI JOIN reg USING (dataset_id, chunk_id))
"""

CURRENT_REGISTRATION_CTE = """
creg AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY dataset_id, chunk_id) AS registrations,
           row_number() OVER (PARTITION BY dataset_id, chunk_id
             ORDER BY registered_at DESC, n_lines DESC NULLS LAST, template DESC NULLS LAST) AS rn
    FROM chunk_manifest) WHERE rn = 1)
"""

CHUNK_STATS_CTE = f"""
stats AS (
  SELECT dataset_id, chunk_id, count(*) AS n, sum({_lfs('line')}) AS lfs,
         sum({_words('line')}) AS words
  FROM cur GROUP BY ALL),
counts AS (
  SELECT r.dataset_id, r.chunk_id, coalesce(s.n, 0) AS lines, coalesce(s.lfs, 0) AS lfs,
         s.words AS words, CASE WHEN s.n IS NULL THEN 'empty chunk' END AS error
  FROM reg r LEFT JOIN stats s USING (dataset_id, chunk_id))
"""

SUMMARY_CTE = """
summary AS (
  SELECT dataset_id, count(*)::BIGINT AS chunks,
         greatest(1, coalesce(sum(lines + lfs), 0))::BIGINT AS lines,
         coalesce(sum(words), 0)::BIGINT AS words,
         count(*) FILTER (WHERE error IS NULL)::BIGINT AS tallied_chunks
  FROM counts GROUP BY dataset_id)
"""

COUNT_WORDS_SQL = f"""
SELECT dataset_id, chunk_id, line_no, {_words('line')}::BIGINT AS words FROM chunk_lines
"""

UPPERCASE_LINES_SQL = f"""
SELECT dataset_id, chunk_id, line_no, {_upper('line')} AS line FROM chunk_lines
"""

DEDUPE_CHUNK_LINES_SQL = """
SELECT dataset_id, chunk_id, line_no, line, loaded_at, deliveries FROM (
  SELECT *, count(*) OVER (PARTITION BY dataset_id, chunk_id, line_no) AS deliveries,
         row_number() OVER (PARTITION BY dataset_id, chunk_id, line_no
                            ORDER BY loaded_at DESC, line DESC NULLS LAST) AS rn
  FROM chunk_lines) WHERE rn = 1
"""

CURRENT_MANIFEST_SQL = f"""
WITH {CURRENT_REGISTRATION_CTE}
SELECT dataset_id, chunk_id, n_lines, template, registered_at, registrations::BIGINT AS registrations
FROM creg
"""

CHUNK_WORD_COUNTS_SQL = f"""
WITH {CURRENT_LINES_CTE}, {CHUNK_STATS_CTE}
SELECT dataset_id, chunk_id, lines::BIGINT AS lines, words::BIGINT AS words, error FROM counts
"""

TALLY_WORDS_SQL = f"""
WITH {CURRENT_LINES_CTE}, {CHUNK_STATS_CTE}
SELECT dataset_id, chunk_id, words::BIGINT AS words FROM counts WHERE error IS NULL
"""

REBALANCE_HEAVY_CHUNKS_SQL = f"""
WITH {CURRENT_LINES_CTE}, {CHUNK_STATS_CTE}
SELECT dataset_id, chunk_id, lines::BIGINT AS lines, words::BIGINT AS words, error,
       ceil(lines / 1000.0)::BIGINT AS slices FROM counts
"""

MERGE_CHUNKS_SQL = f"""
WITH {CURRENT_LINES_CTE},
texts AS (SELECT dataset_id, chunk_id, string_agg(line, chr(10) ORDER BY line_no) AS text
          FROM cur GROUP BY ALL)
SELECT r.dataset_id, r.chunk_id, coalesce(t.text, '') AS text
FROM reg r LEFT JOIN texts t USING (dataset_id, chunk_id)
"""

SUMMARIZE_CHUNKS_SQL = f"""
WITH {CURRENT_LINES_CTE}, {CHUNK_STATS_CTE}, {SUMMARY_CTE}
SELECT dataset_id, chunks, lines, words FROM summary
"""

ANNOTATE_SUMMARY_SQL = f"""
WITH {CURRENT_LINES_CTE}, {CHUNK_STATS_CTE}, {SUMMARY_CTE}
SELECT dataset_id, format('{{}} chunks, {{}} lines, {{}} words', chunks, lines, words) AS note
FROM summary
"""

SUMMARY_REPORT_SQL = f"""
WITH {CURRENT_LINES_CTE}, {CHUNK_STATS_CTE}, {SUMMARY_CTE}
SELECT dataset_id,
       '<h2>Production Pipeline Report</h2><p>' ||
       format('{{}} chunks, {{}} lines, {{}} words', chunks, lines, words) ||
       '</p><p>Archive: archive/' || dataset_id || '</p>' AS report
FROM summary
"""

FIRST_LINE_SQL = f"""
WITH {CURRENT_LINES_CTE},
firsts AS (SELECT dataset_id, arg_min(line, (chunk_id, line_no)) AS line FROM cur GROUP BY ALL)
SELECT d.dataset_id, regexp_extract(f.line, '{FIRST_LINE_RE}', 0) AS line
FROM (SELECT DISTINCT dataset_id FROM reg) d LEFT JOIN firsts f USING (dataset_id)
"""

CORE_TEXT_JOB_SQL = f"""
WITH cur_all AS (
  SELECT dataset_id, chunk_id, line_no, {_upper('line')} AS line FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, chunk_id, line_no
                                 ORDER BY loaded_at DESC, line DESC) AS rn
    FROM chunk_lines WHERE line IS NOT NULL) WHERE rn = 1),
reg AS (SELECT DISTINCT dataset_id, chunk_id FROM chunk_manifest),
cur AS (SELECT c.* FROM cur_all c SEMI JOIN reg USING (dataset_id, chunk_id)),
{CHUNK_STATS_CTE}, {SUMMARY_CTE},
firsts AS (SELECT dataset_id, arg_min(line, (chunk_id, line_no)) AS line FROM cur GROUP BY ALL)
SELECT s.dataset_id, s.chunks, s.lines, s.words, s.tallied_chunks,
       regexp_extract(f.line, '{FIRST_LINE_RE}', 0) AS first_line
FROM summary s LEFT JOIN firsts f USING (dataset_id)
"""

RECONCILE_MANIFEST_SQL = f"""
WITH {CURRENT_LINES_CTE}, {CURRENT_REGISTRATION_CTE},
delivered AS (SELECT dataset_id, chunk_id, count(*) AS n FROM cur_all GROUP BY ALL),
both_ AS (
  SELECT coalesce(r.dataset_id, d.dataset_id) AS dataset_id,
         coalesce(r.chunk_id, d.chunk_id) AS chunk_id,
         r.n_lines AS declared, coalesce(d.n, 0)::BIGINT AS delivered,
         r.chunk_id IS NOT NULL AS registered
  FROM creg r FULL OUTER JOIN delivered d USING (dataset_id, chunk_id))
SELECT dataset_id, chunk_id, declared, delivered,
  CASE WHEN NOT registered THEN 'unregistered'
       WHEN declared IS NULL OR declared < 0 THEN 'invalid'
       WHEN delivered = declared THEN 'ok'
       WHEN delivered = 0 THEN 'missing'
       WHEN delivered < declared THEN 'short'
       ELSE 'long' END AS status
FROM both_
"""

HEAVY_CHUNKS_SQL = f"""
WITH {CURRENT_LINES_CTE},
per_chunk AS (SELECT dataset_id, chunk_id, count(*) AS lines FROM cur GROUP BY ALL)
SELECT dataset_id, chunk_id, lines::BIGINT AS lines,
       (lines / sum(lines) OVER (PARTITION BY dataset_id))::DOUBLE AS share
FROM per_chunk QUALIFY lines >= 500
"""

LATE_LINE_DELIVERIES_SQL = f"""
WITH {CURRENT_REGISTRATION_CTE}
SELECT l.dataset_id, l.chunk_id, l.line_no, l.loaded_at,
       floor((epoch_us(l.loaded_at) - epoch_us(r.registered_at)) / 1000000)::BIGINT AS delay_s
FROM chunk_lines l JOIN creg r USING (dataset_id, chunk_id)
WHERE epoch_us(l.loaded_at) - epoch_us(r.registered_at) > 86400000000
"""

CHUNK_LINE_QUALITY_SQL = f"""
SELECT dataset_id, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE line IS NULL)::BIGINT AS null_lines,
  count(*) FILTER (WHERE line = '')::BIGINT AS empty_lines,
  count(*) FILTER (WHERE line <> '' AND {_words('line')} = 0)::BIGINT AS blank_lines,
  count(*) FILTER (WHERE contains(line, chr(13)))::BIGINT AS cr_lines,
  count(*) FILTER (WHERE contains(line, chr(10)))::BIGINT AS lf_lines,
  count(*) FILTER (WHERE length(line) > 10000)::BIGINT AS long_lines,
  (count(*) - count(DISTINCT (chunk_id, line_no)))::BIGINT AS repeated,
  max(length(line))::BIGINT AS max_chars
FROM chunk_lines GROUP BY dataset_id
"""

GENERATE_CHUNKS_SQL = f"""
WITH {CURRENT_REGISTRATION_CTE}
SELECT dataset_id, chunk_id, g.line_no::BIGINT AS line_no,
  replace(replace(replace(coalesce(template, 'chunk {{chunk}}, line {{line}}: {{text}} :sparkles:'),
    '{{chunk}}', chunk_id::VARCHAR), '{{line}}', g.line_no::VARCHAR), '{{text}}', 'hello from chunk work') AS line
FROM creg, LATERAL (SELECT unnest(range(0, greatest(coalesce(n_lines, 0), 0))) AS line_no) g
"""

APPEND_CHUNKS_SQL = f"""
WITH {CURRENT_LINES_CTE},
nxt AS (SELECT dataset_id, max(chunk_id) + 1 AS chunk_id FROM chunk_manifest GROUP BY ALL)
SELECT dataset_id, chunk_id, line_no, line FROM cur
UNION ALL
SELECT dataset_id, chunk_id, g.i::BIGINT AS line_no, 'extra line ' || g.i::VARCHAR AS line
FROM nxt, LATERAL (SELECT unnest(range(0, 1000)) AS i) g
"""

DOCUMENT_TEXT_SUMMARY_SQL = f"""
SELECT source, count(*)::BIGINT AS chunks,
  greatest(1, coalesce(sum({_lfs('text')} + 1), 0))::BIGINT AS lines,
  coalesce(sum({_words(_upper('text'))}), 0)::BIGINT AS words
FROM documents GROUP BY source
"""

DOCUMENT_FIRST_LINES_SQL = f"""
SELECT source, regexp_extract({_upper('arg_min(text, doc_id) FILTER (WHERE text IS NOT NULL)')},
                              '{FIRST_LINE_RE}', 0) AS line
FROM documents GROUP BY source
"""

CHUNK_LINE_HISTORY_SQL = """
WITH told AS (SELECT dataset_id, chunk_id, line_no, loaded_at, max(line) AS line FROM chunk_lines
              WHERE line IS NOT NULL GROUP BY ALL),
changed AS (SELECT * FROM told WINDOW w AS (PARTITION BY dataset_id, chunk_id, line_no ORDER BY loaded_at)
            QUALIFY lag(line) OVER w IS DISTINCT FROM line)
SELECT dataset_id, chunk_id, line_no, row_number() OVER w AS version, line, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY dataset_id, chunk_id, line_no ORDER BY loaded_at)
"""

# Every day is computed anew from the rows that had come in by its end.
TEXT_SUMMARY_HISTORY_SQL = f"""
WITH regs AS (SELECT dataset_id, chunk_id, min(registered_at)::DATE AS day FROM chunk_manifest GROUP BY ALL),
days AS (SELECT DISTINCT dataset_id, day FROM (
           SELECT dataset_id, registered_at::DATE AS day FROM chunk_manifest
           UNION ALL SELECT dataset_id, loaded_at::DATE FROM chunk_lines) d
         WHERE day >= (SELECT min(r.day) FROM regs r WHERE r.dataset_id = d.dataset_id)),
told AS (SELECT d.dataset_id, d.day, l.chunk_id, l.line, row_number() OVER (
           PARTITION BY d.dataset_id, d.day, l.chunk_id, l.line_no ORDER BY l.loaded_at DESC, l.line DESC) AS rn
         FROM days d JOIN chunk_lines l ON l.dataset_id = d.dataset_id AND l.loaded_at::DATE <= d.day
         JOIN regs r ON r.dataset_id = l.dataset_id AND r.chunk_id = l.chunk_id AND r.day <= d.day
         WHERE l.line IS NOT NULL),
texts AS (SELECT dataset_id, day, sum({_lfs('line')} + 1) AS lines, sum({_words('line')}) AS words FROM told WHERE rn = 1 GROUP BY ALL),
chunks AS (SELECT d.dataset_id, d.day, count(*) AS chunks FROM days d JOIN regs r ON r.dataset_id = d.dataset_id AND r.day <= d.day GROUP BY ALL)
SELECT dataset_id, day, chunks::BIGINT AS chunks, greatest(1, coalesce(lines, 0))::BIGINT AS lines, coalesce(words, 0)::BIGINT AS words
FROM chunks LEFT JOIN texts USING (dataset_id, day)
"""
