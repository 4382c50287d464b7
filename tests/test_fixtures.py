"""Hand-built edge cases and brute-force checks for jobs without reference SQL."""

from __future__ import annotations

import json
import math
import time

import pytest
from pyspark.sql import functions as F
from tessera.functions.text import cut_at_line_break, upper_full, word_count
from tessera.operators import agents as A
from tessera.operators import chunks as C
from tessera.operators.calls import call_each
from tessera.operators.chat import search_arguments
from tessera.operators.enrich import describe_names, log_score
from tessera.operators.positions import dense_positions, in_order
from tessera.operators.tools import CALCULATOR_TOOLS, run_one
from tessera.plans import text_jobs as J
from tessera.sources.tables import SCHEMAS, read_table


def test_words_case_and_line_breaks(spark):
    df = spark.createDataFrame(
        [("a b",), ("",), (" \t",), (None,), ("​",), ("straße",), ("x y\nz",)], "t string")
    got = df.select(word_count("t").alias("w"), upper_full("t").alias("u"),
                    cut_at_line_break("t").alias("c")).collect()
    assert [r.w for r in got] == [2, 0, 0, None, 1, 1, 3]
    assert got[5].u == "STRASSE"
    assert got[6].c == "x"


def test_log_score_edges(spark):
    xs = [1.0, 2.0, 3.0, 10.0, 0.0, -1.0, -2.0, float("nan"), None]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    s = [r[0] for r in df.select(log_score(F.col("x"))).collect()]
    assert [round(v, 6) for v in s[:5]] == [69.314718, 109.861229, 138.629436, 239.789527, 0.0]
    assert s[5] == float("-inf") and math.isnan(s[6]) and math.isnan(s[7]) and s[8] is None


def test_names(spark):
    df = spark.createDataFrame([(1, "Ada", "Lovelace"), (2, "Io", None), (3, "🇪🇺", "x")],
                               "id long, f string, l string")
    got = {r.id: r for r in describe_names(df, "id", "f", "l").collect()}
    assert (got[1].full_name, got[1].name_length) == ("Ada Lovelace", 12)
    assert got[1].sentence == "'Ada Lovelace' has 12 characters"
    assert got[2].full_name is None and got[2].sentence is None
    assert got[3].name_length == 4


@pytest.mark.parametrize("name,args,result,error", [
    ("add", '{"a": 12, "b": 8}', "20", None),
    ("multiply", '{"a": 20, "b": 3}', "60", None),
    ("add", '{"a": 12.0, "b": 8}', "20.0", None),
    ("multiply", '{"a": 1e8, "b": 1e8}', "1e+16", None),
    ("multiply", '{"a": 3000, "b": 10000.0}', "30000000.0", None),
    ("divide", '{"a": 1, "b": 2}', None, "unknown tool: divide"),
    ("add", '{"a": true, "b": 2}', None, "invalid arguments: a and b must be numbers"),
    ("add", '{"a": 1}', None, "invalid arguments: expected exactly the fields a and b"),
    ("add", "{bad", None, "invalid arguments: invalid JSON"),
])
def test_calculator_tools(name, args, result, error):
    _, text, err = run_one(CALCULATOR_TOOLS, name, args)
    assert (text, err) == (result, error)


def _expand(text, aliases):
    """Brute force: left to right, longest alias first."""
    out, i = [], 0
    ordered = sorted(aliases, key=len, reverse=True)
    while i < len(text):
        for a in ordered:
            if text.startswith(a, i):
                out.append(aliases[a])
                i += len(a)
                break
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def test_expand_shortcodes_matches_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.01"
    codes = {r.alias: r.glyph for r in read_table(spark, tables, "shortcodes").collect()}
    # made-up lines for the test: overlapping and adjacent aliases, case and colon variants
    odd = [":x:rocket:", ":sparkle::sparkles:", ":SPARKLES:", "::fire::", ":+1::+1:", None, ""]
    lines = spark.createDataFrame([("d", 0, i, t) for i, t in enumerate(odd)],
                                  "dataset_id string, chunk_id long, line_no long, line string")
    real = read_table(spark, tables, "chunk_lines").select("dataset_id", "chunk_id", "line_no", "line")
    both = lines.unionByName(real)
    got = C.expand_shortcodes(both, read_table(spark, tables, "shortcodes")).collect()
    src = both.collect()
    assert len(got) == len(src)
    by_key = {}
    for r in src:
        by_key.setdefault((r.dataset_id, r.chunk_id, r.line_no), []).append(r.line)
    for r in got:
        expected = [None if x is None else _expand(x, codes) for x in by_key[(r.dataset_id, r.chunk_id, r.line_no)]]
        assert r.line in expected


def test_positions_are_dense_in_every_group(spark):
    """Made-up rows, a few of them to be split in up to three, most of them in one group."""
    rows = [("hot", c, l, (c * 7 + l) % 3 + 1) for c in range(40) for l in range(25)]
    rows += [("cold", c, 0, 2) for c in range(5)] + [("", 0, 0, 1)]
    df = spark.createDataFrame(rows, "g string, c long, l long, s long").repartition(3)
    parts = in_order(df, ["g", "c", "l"], partitions=7).selectExpr("*", "explode(sequence(1, s)) AS k")
    got = {(r.g, r.c, r.l, r.k): r.at for r in dense_positions(parts, ["g"], "at").collect()}
    total = {}
    for g, c, l, s in sorted(rows):
        for k in range(1, s + 1):
            assert got.pop((g, c, l, k)) == total.get(g, 0)
            total[g] = total.get(g, 0) + 1
    assert not got


def _write_tables(spark, folder, manifest_rows, line_rows=()):
    spark.createDataFrame(manifest_rows, SCHEMAS["chunk_manifest"]).write.parquet(f"{folder}/chunk_manifest.parquet")
    spark.createDataFrame(list(line_rows), SCHEMAS["chunk_lines"]).write.parquet(f"{folder}/chunk_lines.parquet")
    spark.createDataFrame([(":sparkles:", "✨")], SCHEMAS["shortcodes"]).write.parquet(f"{folder}/shortcodes.parquet")


def test_generated_default_run_gives_4_40_320(spark, scratch):
    import datetime as dt
    t = dt.datetime(2026, 3, 2)
    # four chunks of ten lines of eight words, plus a dataset using the default template
    template = "{chunk}-{line} {text} :sparkles: and more"
    rows = [("demo", c, 10, template, t) for c in range(4)] + [("plain", 0, 1, None, t)]
    _write_tables(spark, scratch, rows)
    got = {r.dataset_id: r for r in J.generated_text_job(spark, scratch).collect()}
    row = got["demo"]
    assert (row.chunks, row.lines, row.words, row.tallied_chunks) == (4, 40, 320, 4)
    assert row.first_line == "0-0 HELLO FROM CHUNK WORK ✨ AND MORE"
    assert got["plain"].first_line == "CHUNK 0, LINE 0: HELLO FROM CHUNK WORK ✨"


def test_tally_strict_fails_on_empty_chunk_and_counts_add_up(spark, scratch):
    import datetime as dt
    t = dt.datetime(2026, 3, 2)
    lines = [("d", 0, 0, "a b", t), ("d", 2, 0, "", t)]
    _write_tables(spark, scratch, [("d", 0, 1, None, t), ("d", 1, 0, None, t), ("d", 2, 1, None, t)], lines)
    tolerant = J.tally_words(spark, scratch, rejects_path=f"{scratch}/rej")
    assert sorted((r.chunk_id, r.words) for r in tolerant.collect()) == [(0, 2), (2, 0)]
    assert [r.chunk_id for r in spark.read.parquet(f"{scratch}/rej").collect()] == [1]
    with pytest.raises(ValueError, match="empty chunk"):
        J.tally_words(spark, scratch, strict=True, rejects_path=f"{scratch}/rej2")
    s = J.summarize_chunks(spark, scratch).first()
    assert (s.chunks, s.lines, s.words) == (3, 2, 2)


@pytest.mark.parametrize("text,valid", [('{"query":"a"}', True), (' {"query":"a","max_results":2}\n', True), ('{"query":"a"} xyz', False),
                                        ('{"query":"a"}}', False), ('{"query":"a"},1', False), ("", False), (None, False)])
def test_search_input_is_one_json_object(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(search_arguments(F.col("t")).alias("a")).first()
    assert (row.a is not None) == valid


def test_a_huge_chunk_is_made_by_many_tasks(spark):
    chunks = spark.createDataFrame([("d", 0, 25_001), ("d", 1, 10_000), ("d", 2, 1), ("d", 3, 0), ("d", 4, -1), ("d", 5, None)], "dataset_id string, chunk_id long, n long")
    rows = C.line_numbers(chunks, "n").withColumn("task", F.spark_partition_id())
    per = {r.chunk_id: r for r in rows.groupBy("chunk_id").agg(F.count("*").alias("n"), F.countDistinct("line_no").alias("different"), F.max("line_no").alias("last")).collect()}
    assert {c: (r.n, r.different, r.last) for c, r in per.items()} == {0: (25_001, 25_001, 25_000), 1: (10_000, 10_000, 9_999), 2: (1, 1, 0)}
    big = C.line_numbers(chunks.limit(1), "n", 100).groupBy(F.spark_partition_id()).count().collect()
    assert len(big) == 8 and max(r["count"] for r in big) < 6_000


def test_archive_round_trip(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    written = J.archive_text(spark, tables, root=f"{scratch}/arch")
    back = J.read_archive(spark, tables, root=f"{scratch}/arch")
    merged = {}
    for r in J.merge_chunks(spark, tables).collect():
        merged.setdefault(r.dataset_id, []).append((r.chunk_id, r.text))
    texts = {d: "\n".join(t for _, t in sorted(v) if t != "") for d, v in merged.items()}
    lines = {}
    for r in back.collect():
        lines.setdefault(r.dataset_id, []).append((r.pos, r.line))
    for d, text in texts.items():
        got = [x for _, x in sorted(lines.get(d, []))]
        assert got == (text.split("\n") if text else [])
        assert [p for p, _ in sorted(lines.get(d, []))] == list(range(len(got)))
    counts = {r.dataset_id: r.archived_lines for r in written.collect()}
    assert counts == {d: (len(t.split("\n")) if t else 0) for d, t in texts.items()}


def test_retries_and_attempts(spark, scratch):
    # made-up function for the test: fails twice, then succeeds
    def flaky(prompt, attempt):
        if attempt <= 2:
            raise RuntimeError("boom")
        return prompt.upper()

    def broken(prompt, attempt):
        raise RuntimeError("down")

    df = spark.createDataFrame([("a",), ("a",), (None,)], "input string")
    got = call_each(df, flaky, f"{scratch}/log").collect()
    assert [(r.input, r.value, r.error, r.attempts) for r in got] == [("a", "A", None, 3)]
    bad = call_each(df, broken, f"{scratch}/log2").first()
    assert (bad.value, bad.error, bad.attempts) == (None, "RuntimeError: down", 3)


def _scripted(history):
    """A made-up model for the test: add, then multiply, then answer."""
    results = [b["text"] for m in history for b in m["blocks"] if b["type"] == "tool_result"]
    if not results:
        return {"stop_reason": "tool_use", "blocks": [
            {"type": "tool_use", "id": "t1", "name": "add", "input_json": json.dumps({"a": 12, "b": 8})}]}
    if len(results) == 1:
        return {"stop_reason": "tool_use", "blocks": [
            {"type": "tool_use", "id": "t2", "name": "multiply",
             "input_json": json.dumps({"a": int(results[0]), "b": 3})}]}
    return {"stop_reason": "end_turn", "blocks": [{"type": "text", "text": results[-1]}]}


@pytest.mark.parametrize("max_steps,answer,steps", [(5, "60", 3), (2, "max steps reached", 2)])
def test_agent_loop_step_limit(spark, scratch, max_steps, answer, steps):
    q = spark.createDataFrame([(1, "What is (12 + 8) * 3?")], "conv_id long, question string")
    out = A.run_agent(q, A.model_replies(_scripted, f"{scratch}/calls"), max_steps, scratch).first()
    assert (out.answer, out.steps, out.error) == (answer, steps, None)


def test_search_examples(spark, scratch):
    from tessera.plans.search_jobs import search_docs
    rows = [(1, "Tasks", "Run a task", None, None), (2, "Triggers", "Use CRON schedules", None, None),
            (3, "Secrets", "Keep keys in a task secret", None, None), (4, None, "100% of _under", None, None)]
    spark.createDataFrame(rows, SCHEMAS["help_docs"]).write.parquet(f"{scratch}/help_docs.parquet")

    def ids(q, k=3):
        return [r.doc_id for r in search_docs(spark, scratch, q, k).orderBy("rank").collect()]

    assert ids("task") == [1, 3]
    assert ids("cron") == [2]
    assert ids("") == [1, 2, 3]
    assert ids("%") == [4] and ids("_u") == [4] and ids("a_") == []
    assert ids("task", 1) == [1]
    with pytest.raises(ValueError):
        search_docs(spark, scratch, "task", -1)



def test_approx_distinct_words_within_two_percent(spark, data_root):
    from tessera.plans.text_sql import CURRENT_LINES_CTE, WORD_RE
    from tests.oracle import duck
    tables = f"{data_root}/sf0.01"
    con = duck(tables)
    exact = dict(con.sql(f"""WITH {CURRENT_LINES_CTE}
        SELECT dataset_id, count(DISTINCT w) FROM (
          SELECT dataset_id, unnest(regexp_extract_all(line, '{WORD_RE}')) AS w FROM cur_all)
        GROUP BY dataset_id""").fetchall())
    got = {r.dataset_id: r.distinct_words for r in J.approx_distinct_words(spark, tables).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= (0 if n < 100 else 0.02 * n), (d, got[d], n)


def test_words_are_those_of_python(spark):
    kinds = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000] + ["\U0001F600", "\U00020000"]
    found = spark.createDataFrame([(f"a{c}b",) for c in kinds], "t string").select("t", word_count("t").alias("w")).collect()
    assert [r.t for r in found if r.w != len(r.t.split())] == []


def test_counting_words_takes_about_as_long_as_counting_ascii_ones(spark):
    texts = spark.range(200_000).select(F.concat(F.col("id").cast("string"), F.repeat(F.lit(" " + 60 * "x"), 3)).alias("t"))

    def seconds(words):
        begun = time.perf_counter()
        assert texts.agg(F.sum(words).alias("n")).first().n == 200_000 * 4
        return time.perf_counter() - begun

    plain, own = (min(seconds(words) for _ in range(3)) for words in (F.regexp_count("t", F.lit(r"\S+")), word_count("t")))
    assert own < 4 * plain
