"""Chunked-text jobs over ``chunk_manifest`` / ``chunk_lines`` (and documents).

Each public function takes ``(spark, tables)`` where ``tables`` is the folder
holding the input Parquet tables, plus keyword parameters, and returns a
DataFrame. Jobs that must leave durable outputs (archives, rejects, stored
results, call logs) write them under the session's shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import WORD, cut_at_line_break, lf_count, word_count
from tessera.operators import chunks as C
from tessera.operators import lines as L
from tessera.operators.positions import in_order
from tessera.operators.reuse import ResultStore, identity_key, publish, set_pointer, upsert
from tessera.operators.sketches import distinct_estimate
from tessera.session import job_dir, work_root
from tessera.sources import archive as A
from tessera.sources.tables import read_table


def _manifest(spark, tables):
    return read_table(spark, tables, "chunk_manifest")


def _lines(spark, tables):
    return read_table(spark, tables, "chunk_lines")


# ---------------------------------------------------------------- line tables

def dedupe_chunk_lines(spark: SparkSession, tables: str) -> DataFrame:
    return L.dedupe_chunk_lines(_lines(spark, tables))


def chunk_line_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each text that each chunk line has had, and when it was current."""
    return L.line_history(_lines(spark, tables))


def text_summary_history(spark: SparkSession, tables: str) -> DataFrame:
    """What each dataset's summary said at the end of every day with registrations or deliveries."""
    return L.summary_history(_manifest(spark, tables), _lines(spark, tables))


def current_manifest(spark: SparkSession, tables: str, table_path: str | None = None) -> DataFrame:
    """Current registration per chunk, upserted into a current-manifest table.

    Stored registrations that are later than those of this batch stay, and applying
    the same rows again changes nothing.
    """
    registered = _manifest(spark, tables)
    path = table_path or job_dir(spark, "current_manifest")
    order = [F.col("registered_at").desc(), F.col("n_lines").desc_nulls_last(), F.col("template").desc_nulls_last(), F.col("registrations").desc()]
    return upsert(L.current_manifest(registered), path, "manifest", L.CHUNK_KEY, order)


def reconcile_manifest(spark: SparkSession, tables: str) -> DataFrame:
    return L.reconcile_manifest(_manifest(spark, tables), _lines(spark, tables))


def heavy_chunks(spark: SparkSession, tables: str, threshold: int = 500) -> DataFrame:
    return L.heavy_chunks(_manifest(spark, tables), _lines(spark, tables), threshold)


def late_line_deliveries(spark: SparkSession, tables: str, lag_hours: int = 24) -> DataFrame:
    return L.late_line_deliveries(_manifest(spark, tables), _lines(spark, tables), lag_hours * 3600)


def chunk_line_quality(spark: SparkSession, tables: str) -> DataFrame:
    return L.chunk_line_quality(_lines(spark, tables))


# ------------------------------------------------------------- chunk operators

def generate_chunks(spark: SparkSession, tables: str, body: str = C.DEFAULT_BODY) -> DataFrame:
    return C.generate_chunks(_manifest(spark, tables), body)


def expand_shortcodes(spark: SparkSession, tables: str) -> DataFrame:
    lines = _lines(spark, tables).select(*L.LINE_KEY, "line")
    return C.expand_shortcodes(lines, read_table(spark, tables, "shortcodes"))


def uppercase_lines(spark: SparkSession, tables: str) -> DataFrame:
    return C.uppercase_lines(_lines(spark, tables).select(*L.LINE_KEY, "line"))


def count_words(spark: SparkSession, tables: str) -> DataFrame:
    return C.count_words(_lines(spark, tables))


def chunk_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    m = _manifest(spark, tables)
    return C.chunk_word_counts(m, L.registered_lines(m, _lines(spark, tables))).drop("lfs")


def tally_words(spark: SparkSession, tables: str, strict: bool = False,
                rejects_path: str | None = None) -> DataFrame:
    """Words per non-empty registered chunk; empty chunks go to a rejects table.

    In strict mode the run fails on the first empty chunk and returns nothing.
    """
    m = _manifest(spark, tables)
    counts = C.chunk_word_counts(m, L.registered_lines(m, _lines(spark, tables))).cache()
    accepted, rejected = C.split_tally(counts)
    path = rejects_path or job_dir(spark, "tally_words") + "/rejects"
    rejected.write.mode("overwrite").parquet(path)
    if strict:
        C.raise_on_rejects(spark.read.parquet(path))
    return accepted


def merge_chunks(spark: SparkSession, tables: str) -> DataFrame:
    m = _manifest(spark, tables)
    return C.merge_chunks(m, L.registered_lines(m, _lines(spark, tables)))


def summarize_chunks(spark: SparkSession, tables: str) -> DataFrame:
    return C.summarize_chunks(_manifest(spark, tables), _lines(spark, tables))


def annotate_summary(spark: SparkSession, tables: str) -> DataFrame:
    s = summarize_chunks(spark, tables)
    return s.select("dataset_id", C.summary_note(s.chunks, s.lines, s.words).alias("note"))


def summary_report(spark: SparkSession, tables: str, root: str = "archive",
                   out_path: str | None = None) -> DataFrame:
    """HTML summary per dataset naming its archive under ``root``; written as a table."""
    s = summarize_chunks(spark, tables)
    note = C.summary_note(s.chunks, s.lines, s.words)
    out = s.select("dataset_id", C.summary_report(
        note, F.concat(F.lit(root + "/"), F.col("dataset_id"))).alias("report"))
    path = out_path or job_dir(spark, "summary_report")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def first_line(spark: SparkSession, tables: str) -> DataFrame:
    return C.first_line(_manifest(spark, tables), _lines(spark, tables))


def archive_text(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Write each dataset's merged text as an ordered archive under ``root``."""
    m = _manifest(spark, tables)
    cur = in_order(L.registered_lines(m, _lines(spark, tables)).select(*L.LINE_KEY, "line"), L.LINE_KEY)
    target = root or job_dir(spark, "archive_text") + "/archive"
    return A.write_archive(cur, L.registered_chunks(m), target)


def read_archive(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Archive the datasets (when no ``root`` is given) and read them back by position."""
    if root is None:
        root = job_dir(spark, "read_archive") + "/archive"
        archive_text(spark, tables, root)
    return A.read_archive(spark, root)


def append_chunks(spark: SparkSession, tables: str, k: int = 1000) -> DataFrame:
    m = _manifest(spark, tables)
    return C.append_chunks(m, L.current_lines(_lines(spark, tables)), k)


def rebalance_heavy_chunks(spark: SparkSession, tables: str, max_lines: int = 1000) -> DataFrame:
    m = _manifest(spark, tables)
    return C.rebalance_heavy_chunks(m, L.registered_lines(m, _lines(spark, tables)), max_lines)


# --------------------------------------------------------------- documents

def document_text_summary(spark: SparkSession, tables: str) -> DataFrame:
    return C.document_text_summary(read_table(spark, tables, "documents"))


def document_first_lines(spark: SparkSession, tables: str) -> DataFrame:
    return C.document_first_lines(read_table(spark, tables, "documents"))


# ------------------------------------------------------------ end-to-end jobs

def _text_job(spark: SparkSession, manifest: DataFrame, upper: DataFrame, out: str) -> DataFrame:
    """Shared tail of the text jobs: tally, rejects, summary, archive, first line.

    ``upper`` holds the uppercased current lines of registered chunks. They are
    saved first, in the archive's order, as the tally, the archive and the summary all read them.
    """
    upper = in_order(upper.select(*L.LINE_KEY, "line"), L.LINE_KEY)
    counts = C.chunk_word_counts(manifest, upper)
    _, rejected = C.split_tally(counts)
    rejected.write.mode("overwrite").parquet(f"{out}/rejects")
    summary = C.summarize_counts(counts)
    archive_root = f"{out}/archive"
    A.write_archive(upper, L.registered_chunks(manifest), archive_root)
    firsts = (A.read_archive(spark, archive_root).filter(F.col("pos") == 0)
              .select("dataset_id", cut_at_line_break("line").alias("first_line")))
    return summary.join(firsts, "dataset_id", "left").select(
        "dataset_id", "chunks", "lines", "words", "tallied_chunks", "first_line")


def core_text_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Uppercase current lines, tally, summarize, archive and read back the first line."""
    m = _manifest(spark, tables)
    upper = C.uppercase_lines(L.registered_lines(m, _lines(spark, tables)))
    return _text_job(spark, m, upper, out or job_dir(spark, "core_text_job"))


def generated_text_job(spark: SparkSession, tables: str, body: str = C.DEFAULT_BODY,
                       out: str | None = None) -> DataFrame:
    """Generate lines from registrations, expand shortcodes, then run the text job."""
    m = _manifest(spark, tables)
    gen = C.generate_chunks(m, body)
    expanded = C.expand_shortcodes(gen, read_table(spark, tables, "shortcodes"))
    return _text_job(spark, m, C.uppercase_lines(expanded), out or job_dir(spark, "generated_text_job"))


# ------------------------------------------------- reuse, resume, incremental

CHUNK_RESULT_SCHEMA = ("key string, dataset_id string, chunk_id long, lines long, lfs long, "
                       "words long, version string")


def _digest(*columns: str):
    """The identity of a group's rows, in order."""
    return F.sha2(F.to_json(F.sort_array(F.collect_list(F.struct(*columns)))), 256).alias("_digest")


def _chunk_inputs(current: DataFrame, version: str, max_lines: int) -> DataFrame:
    """Per chunk with lines: the identity of its current lines under ``version``.

    It is made from those of slices, so that no group holds more than ``max_lines`` lines.
    """
    slices = current.groupBy(*L.CHUNK_KEY, F.floor(F.col("line_no") / max_lines).alias("_slice")).agg(_digest("line_no", "line"))
    per = slices.groupBy(*L.CHUNK_KEY).agg(_digest("_slice", "_digest"))
    return per.select(*L.CHUNK_KEY, identity_key(version, F.col("dataset_id"), F.col("chunk_id"),
                                                 F.col("_digest")).alias("key"))


def _chunk_work(current: DataFrame, todo: DataFrame, version: str, max_lines: int) -> DataFrame:
    """Count lines, LFs and words of the chunks in ``todo``, in slices of ``max_lines`` lines."""
    lines = current.join(todo.select(*L.CHUNK_KEY), L.CHUNK_KEY, "left_semi")
    sliced = lines.withColumn("_slice", F.floor(F.col("line_no") / max_lines))
    per_slice = sliced.groupBy(*L.CHUNK_KEY, "_slice").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(lf_count("line")).alias("lfs"),
        F.sum(word_count("line")).alias("words"))
    per_chunk = per_slice.groupBy(*L.CHUNK_KEY).agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("lfs").cast("long").alias("lfs"),
        F.sum("words").cast("long").alias("words"))
    return todo.join(per_chunk, L.CHUNK_KEY).select(
        "key", *L.CHUNK_KEY, "lines", "lfs", "words", F.lit(version).alias("version"))


def reusing_text_job(spark: SparkSession, tables: str, version: str, root: str,
                     max_lines: int = 1000, retries: int = 2) -> tuple[DataFrame, DataFrame]:
    """The core text job with stored chunk results, a call log and whole-or-nothing outputs.

    Chunk results are stored under ``root``/chunk_results keyed by version and
    the chunk's current lines; only chunks without a stored result are
    computed (in bounded slices), and the stage is retried up to ``retries``
    times. Rejects, the archive and the result rows are each written to a
    fresh folder and published by pointer, so a stopped run leaves nothing
    visible and a rerun produces them whole. Returns (rows, archive root).

    The call log under ``root``/call_log has a row per chunk and per dataset of each
    run: version, step, key, input, output, error, and whether this run computed it.
    """
    log_path = f"{root}/call_log"
    m = _manifest(spark, tables)
    upper = in_order(C.uppercase_lines(L.registered_lines(m, _lines(spark, tables))).select(*L.LINE_KEY, "line"), L.LINE_KEY)
    store = ResultStore(f"{root}/chunk_results", CHUNK_RESULT_SCHEMA, L.CHUNK_KEY)
    known = store.near(m).select("key", F.lit(False).alias("computed"))
    # what is missing must not change once results are stored
    inputs = (_chunk_inputs(upper, version, max_lines).join(known, "key", "left")
              .withColumn("computed", F.coalesce("computed", F.lit(True))).checkpoint())
    for attempt in range(retries + 1):
        try:
            todo = inputs.filter("computed").drop("computed")
            store.add(_chunk_work(upper, todo, version, max_lines), todo)
            break
        except Exception as fault:
            failed = [(version, "process_chunk", None, None, None, f"{type(fault).__name__}: {fault}", True)]
            spark.createDataFrame(failed, LOG_SCHEMA).write.mode("append").parquet(log_path)
            if attempt == retries:
                raise
    results = inputs.join(store.near(inputs).drop(*L.CHUNK_KEY), "key")
    counts = (L.registered_chunks(m).join(results.select("key", "computed", *L.CHUNK_KEY, "lines", "lfs", "words"),
                                          L.CHUNK_KEY, "left")
              .select("key", F.coalesce("computed", F.lit(False)).alias("computed"), *L.CHUNK_KEY, F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                      F.col("words"), F.when(F.col("lines").isNull(), F.lit(C.EMPTY_CHUNK)).alias("error"),
                      F.coalesce("lfs", F.lit(0)).cast("long").alias("lfs")))
    _log_step(counts, log_path, version, "process_chunk", L.CHUNK_KEY, ["lines", "words"])
    _, rejected = C.split_tally(counts)
    publish(rejected, root, "rejects")
    archive_root = f"{root}/archive-data/{uuid.uuid4().hex}"
    contents = A.write_archive(upper, L.registered_chunks(m), archive_root)
    firsts = (A.read_archive(spark, archive_root).filter(F.col("pos") == 0)
              .select("dataset_id", cut_at_line_break("line").alias("first_line")))
    rows = C.summarize_counts(counts).join(firsts, "dataset_id", "left").join(contents, "dataset_id").select(
        "dataset_id", "chunks", "lines", "words", "tallied_chunks", "first_line", F.col("path").alias("archive"))
    published = publish(rows, root, "rows")
    done = spark.read.parquet(published)
    _log_step(done, log_path, version, "summarize", ["dataset_id"], ["chunks", "lines", "words"])
    _log_step(done, log_path, version, "archive", ["dataset_id"], ["archive"])
    publish(spark.createDataFrame([(archive_root,)], "path string"), root, "archive")
    return done, archive_root


LOG_SCHEMA = "version string, step string, key string, input string, output string, error string, computed boolean"


def _log_step(rows: DataFrame, path: str, version: str, step: str, given: list[str], made: list[str]) -> None:
    """Log what a step made of each row; ``rows`` may have key, error and computed."""
    own = lambda name, other: F.col(name) if name in rows.columns else F.lit(other).cast("string" if other is None else "boolean")
    error = own("error", None)
    (rows.select(F.lit(version).alias("version"), F.lit(step).alias("step"), own("key", None).alias("key"),
                 F.to_json(F.struct(*given)).alias("input"), F.when(error.isNull(), F.to_json(F.struct(*made))).alias("output"),
                 error.alias("error"), own("computed", True).alias("computed")).write.mode("append").parquet(path))


def production_text_job(spark: SparkSession, tables: str, version: str = "v1",
                        root: str | None = None) -> DataFrame:
    """Core text job plus reuse of unchanged chunk results, a call log and an HTML report.

    The reports are HTML text, in a folder per dataset (see ``folder_name``) under the one that
    ``root``/report-current names.
    """
    root = root or f"{work_root(spark)}/production_text_job"
    rows, _ = reusing_text_job(spark, tables, version, root)
    note = C.summary_note(F.col("chunks"), F.col("lines"), F.col("words"))
    out = rows.select("dataset_id", "chunks", "lines", "words", "tallied_chunks", "first_line",
                      note.alias("note"), C.summary_report(note, F.col("archive")).alias("report"))
    target = f"{root}/report-data/{uuid.uuid4().hex}"
    out.select(A.folder_name(F.col("dataset_id")).alias("folder"), "report").write.partitionBy("folder").text(target)
    set_pointer(spark, f"{root}/report-current", target)
    _log_step(out, f"{root}/call_log", version, "report", ["dataset_id"], ["report"])
    return out


def resume_text_job(spark: SparkSession, tables: str, version: str = "v1",
                    root: str | None = None) -> DataFrame:
    """Restartable core text job: finished chunk results are kept, outputs publish whole."""
    rows, _ = reusing_text_job(spark, tables, version, root or f"{work_root(spark)}/resume_text_job")
    return rows.drop("archive")


def incremental_map(spark: SparkSession, tables: str, version: str = "words-v1",
                    store: str | None = None) -> DataFrame:
    """Word counts of current lines, computing only lines missing from the result store."""
    cur = L.current_lines(_lines(spark, tables)).select(*L.LINE_KEY, "line")
    keyed = cur.withColumn("key", identity_key(version, F.col("dataset_id"), F.col("chunk_id"),
                                               F.col("line_no"), F.col("line")))
    known = ResultStore(store or f"{work_root(spark)}/incremental_map/store", "key string, words long", L.CHUNK_KEY)
    # which results are new must not change once they are stored
    results = keyed.join(known.near(_lines(spark, tables)), "key", "left").select(
        "key", *L.LINE_KEY, F.coalesce("words", word_count("line")).alias("words"),
        F.col("words").isNull().alias("computed")).checkpoint()
    new = results.filter("computed")
    known.add(new, new)
    return results.drop("key")


def approx_distinct_words(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct words (case-sensitive) and exact word totals per dataset."""
    cur = L.current_lines(_lines(spark, tables))
    words = cur.select("dataset_id", F.explode(F.regexp_extract_all("line", F.lit(f"({WORD})"), 1)).alias("w"))
    return words.groupBy("dataset_id").agg(distinct_estimate("w").alias("distinct_words"),
                                           F.count(F.lit(1)).alias("words"))
