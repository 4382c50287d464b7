"""Reference SQL (DuckDB dialect) for prompt rendering, chat memory and transcript jobs."""

WS = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

RENDER_PROMPTS_SQL = """
SELECT question_id,
  'List exactly ' || n::VARCHAR || ' short research sub-topics for: ' || question ||
  '. Reply as a JSON array of strings, nothing else.' AS plan_prompt,
  'In two sentences, why do ' || question || ' belong on a workflow engine?' AS idea_prompt
FROM research_questions
"""

BENCHMARK_RESEARCH_PROMPTS_SQL = """
SELECT item_id, 'List exactly 3 short research sub-topics for: ' || text ||
  '. Reply as a JSON array of strings, nothing else.' AS prompt
FROM benchmark
"""

CHAT_MEMORY_SQL = f"""
WITH kept AS (
  SELECT conv_id, turn, lower(regexp_replace(role, '^{WS}+|{WS}+$', '', 'g')) AS role, text FROM (
    SELECT *, row_number() OVER (PARTITION BY conv_id, turn
                                 ORDER BY received_at DESC, text DESC NULLS LAST) AS rn
    FROM chat_turns) WHERE rn = 1)
SELECT conv_id,
  list({{'turn': turn, 'role': role, 'text': text}} ORDER BY turn) AS history,
  count(*)::BIGINT AS turns,
  (max(turn) + 1 - count(*) FILTER (WHERE turn >= 0))::BIGINT AS missing
FROM kept GROUP BY conv_id
"""

CONVERSATION_MEMORY_SHARED_SQL = """
WITH d AS (SELECT DISTINCT * FROM conversations)
SELECT conv_id,
  list({'turn': turn, 'role': role, 'text': text}
       ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS history,
  count(*)::BIGINT AS turns,
  list_sort(list(DISTINCT role) FILTER (WHERE role IS NOT NULL)) AS roles
FROM d GROUP BY conv_id
"""

FINAL_TEXT_SQL = """
WITH s AS (SELECT DISTINCT ON (conv_id, step) * FROM agent_steps)
SELECT conv_id, step,
  CASE WHEN blocks IS NULL THEN NULL ELSE
    array_to_string(list_transform(list_filter(blocks, lambda b: b.type = 'text' AND b.text IS NOT NULL),
                                   lambda b: b.text), '') END AS text,
  coalesce(stop_reason <> 'tool_use', true) AS is_final
FROM s WHERE role = 'assistant'
"""

AGENT_TRANSCRIPT_CHECKS_SQL = """
WITH s AS (SELECT DISTINCT ON (conv_id, step) * FROM agent_steps),
per AS (SELECT conv_id, bool_or(step = 0 AND role = 'user') AS has_question, max(step) AS last_step,
               arg_max_null(stop_reason, step) AS last_stop FROM s GROUP BY conv_id),
present AS (SELECT s.conv_id, count(DISTINCT s.step) AS n FROM s JOIN per USING (conv_id)
            WHERE s.step BETWEEN 0 AND per.last_step GROUP BY s.conv_id),
ids AS (SELECT conv_id, count(*) AS reused FROM (
          SELECT conv_id, b.id FROM (SELECT conv_id, unnest(blocks) AS b FROM s)
          WHERE b.type = 'tool_use' AND b.id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
        GROUP BY conv_id)
SELECT conv_id, has_question, last_step, (last_step + 1 - coalesce(present.n, 0))::BIGINT AS gaps,
       coalesce(ids.reused, 0)::BIGINT AS reused_ids, last_stop
FROM per LEFT JOIN present USING (conv_id) LEFT JOIN ids USING (conv_id)
"""
