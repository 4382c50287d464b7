"""Chunk registrations and line deliveries: current rows, reconciliation, profiling.

Line deliveries arrive at least once and may be corrected later, so most jobs
start from the *current* line per (dataset_id, chunk_id, line_no): the delivery
with the latest ``loaded_at``. The dedupe is a window ``row_number() = 1`` on
that key; Spark plans it with a partial group limit before the shuffle, so
repeated deliveries are dropped map-side. The key includes ``chunk_id`` and
``line_no``, so a hot dataset spreads over many shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import WORD, lf_count, word_count
from tessera.functions.times import utc_day

LINE_KEY = ["dataset_id", "chunk_id", "line_no"]
CHUNK_KEY = ["dataset_id", "chunk_id"]


def latest_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per ``key`` under ``order`` (ties must be broken by ``order``)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def current_lines(lines: DataFrame) -> DataFrame:
    """Drop NULL lines, then keep the latest delivery per line (ties: greatest line)."""
    return latest_per_key(lines.filter(F.col("line").isNotNull()), LINE_KEY,
                          [F.col("loaded_at").desc(), F.col("line").desc()])


def line_history(lines: DataFrame) -> DataFrame:
    """Every text each line has had, with the time from which and until which it was current.

    Deliveries count by ``loaded_at``, of equal ones the greatest line; a delivery that
    repeats the text before it starts nothing new.
    """
    w = Window.partitionBy(*LINE_KEY).orderBy("loaded_at")
    told = lines.filter(F.col("line").isNotNull()).groupBy(*LINE_KEY, "loaded_at").agg(F.max("line").alias("line"))
    changed = told.withColumn("_before", F.lag("line").over(w)).filter(~F.col("_before").eqNullSafe(F.col("line")))
    return changed.select(*LINE_KEY, F.row_number().over(w).cast("long").alias("version"), "line",
                          F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(w).alias("valid_to"))


def summary_history(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Each dataset's chunks, lines and words at the end of every day on which it changed.

    Every new text of a line changes the totals by its difference from the text before, from
    the day on which both it and its chunk's registration are there. So the history
    is a running sum over days, and no day is computed from all rows before it.
    """
    chunks = manifest.groupBy(*CHUNK_KEY).agg(F.min("registered_at").alias("_at")).select(*CHUNK_KEY, utc_day("_at").alias("_registered"))
    begun = chunks.groupBy("dataset_id").agg(F.min("_registered").alias("_begun"))
    before = Window.partitionBy(*LINE_KEY).orderBy("version")
    change = lambda n: n - F.coalesce(F.lag(n).over(before), F.lit(0))
    texts = line_history(lines).select(*CHUNK_KEY, utc_day("valid_from").alias("_day"), change(lf_count("line") + 1).alias("lines"),
                                       change(word_count("line")).alias("words"))
    per_chunk_day = texts.groupBy(*CHUNK_KEY, "_day").agg(F.sum("lines").alias("lines"), F.sum("words").alias("words"))
    none = F.lit(0).cast("long")
    changes = (per_chunk_day.join(chunks, CHUNK_KEY).select("dataset_id", F.greatest("_day", "_registered").alias("day"), none.alias("chunks"), "lines", "words")
               .unionByName(chunks.select("dataset_id", F.col("_registered").alias("day"), F.lit(1).cast("long").alias("chunks"), none.alias("lines"), none.alias("words")))
               # days without a change count too
               .unionByName(manifest.select("dataset_id", utc_day("registered_at").alias("day")).distinct(), allowMissingColumns=True)
               .unionByName(lines.select("dataset_id", utc_day("loaded_at").alias("day")).distinct(), allowMissingColumns=True))
    daily = changes.groupBy("dataset_id", "day").agg(*(F.coalesce(F.sum(c), none).alias(c) for c in ("chunks", "lines", "words")))
    so_far = Window.partitionBy("dataset_id").orderBy("day")
    return (daily.join(begun, "dataset_id").filter(F.col("day") >= F.col("_begun"))
            .select("dataset_id", "day", F.sum("chunks").over(so_far).alias("chunks"),
                    F.greatest(F.lit(1), F.sum("lines").over(so_far)).alias("lines"), F.sum("words").over(so_far).alias("words")))


def registered_chunks(manifest: DataFrame) -> DataFrame:
    """Distinct (dataset_id, chunk_id) pairs that were registered at least once."""
    return manifest.select(*CHUNK_KEY).distinct()


def registered_lines(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Current lines that belong to registered chunks."""
    return current_lines(lines).join(registered_chunks(manifest), CHUNK_KEY, "left_semi")


def current_manifest(manifest: DataFrame) -> DataFrame:
    """One current registration per chunk, with the number of registrations.

    The winner is the latest ``registered_at``; ties keep the greatest
    ``n_lines`` and then the greatest ``template`` (NULL least). The result is
    a pure function of the set of rows, so applying the same rows again as an
    upsert changes nothing.
    """
    w = Window.partitionBy(*CHUNK_KEY)
    ranked = Window.partitionBy(*CHUNK_KEY).orderBy(
        F.col("registered_at").desc(), F.col("n_lines").desc_nulls_last(),
        F.col("template").desc_nulls_last())
    return (manifest.withColumn("registrations", F.count(F.lit(1)).over(w))
            .withColumn("_rn", F.row_number().over(ranked)).filter("_rn = 1")
            .select(*CHUNK_KEY, "n_lines", "template", "registered_at", "registrations"))


def dedupe_chunk_lines(lines: DataFrame) -> DataFrame:
    """One row per line key (NULL line_no is its own key) with its delivery count.

    The winner is the latest ``loaded_at``; ties keep the greatest line, NULL
    least. Nothing else is dropped. Running it again on its own output changes
    nothing but ``deliveries``.
    """
    w = Window.partitionBy(*LINE_KEY)
    ranked = Window.partitionBy(*LINE_KEY).orderBy(F.col("loaded_at").desc(),
                                                    F.col("line").desc_nulls_last())
    return (lines.withColumn("deliveries", F.count(F.lit(1)).over(w))
            .withColumn("_rn", F.row_number().over(ranked)).filter("_rn = 1")
            .select(*LINE_KEY, "line", "loaded_at", "deliveries"))


def chunk_line_stats(current: DataFrame) -> DataFrame:
    """Per chunk: kept lines, embedded LF characters and words of current lines."""
    return current.groupBy(*CHUNK_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(lf_count("line")).alias("lfs"),
        F.sum(word_count("line")).alias("words"))


def reconcile_manifest(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Declared against delivered line counts for every chunk seen in either table."""
    declared = current_manifest(manifest).select(*CHUNK_KEY, F.col("n_lines").alias("declared"),
                                                 F.lit(True).alias("_reg"))
    delivered = current_lines(lines).groupBy(*CHUNK_KEY).agg(
        F.count(F.lit(1)).alias("delivered"))
    both = declared.join(delivered, CHUNK_KEY, "full_outer")
    d, n = F.col("declared"), F.coalesce(F.col("delivered"), F.lit(0)).cast("long")
    status = (F.when(F.col("_reg").isNull(), "unregistered")
              .when(d.isNull() | (d < 0), "invalid")
              .when(n == d, "ok")
              .when(n == 0, "missing")
              .when(n < d, "short")
              .otherwise("long"))
    return both.select(*CHUNK_KEY, d.alias("declared"), n.alias("delivered"),
                       status.alias("status"))


def heavy_chunks(manifest: DataFrame, lines: DataFrame, threshold: int = 500) -> DataFrame:
    """Registered chunks with at least ``threshold`` current lines and their share."""
    per_chunk = registered_lines(manifest, lines).groupBy(*CHUNK_KEY).agg(
        F.count(F.lit(1)).alias("lines"))
    per_dataset = per_chunk.groupBy("dataset_id").agg(F.sum("lines").alias("_ds_lines"))
    return (per_chunk.filter(F.col("lines") >= threshold)
            .join(per_dataset, "dataset_id")
            .select(*CHUNK_KEY, "lines",
                    (F.col("lines") / F.col("_ds_lines")).cast("double").alias("share")))


def late_line_deliveries(manifest: DataFrame, lines: DataFrame,
                         lag_seconds: int = 24 * 3600) -> DataFrame:
    """Deliveries that arrived more than ``lag_seconds`` after their chunk's registration."""
    reg = current_manifest(manifest).select(*CHUNK_KEY, "registered_at")
    delay = (F.unix_micros("loaded_at") - F.unix_micros("registered_at"))
    return (lines.join(reg, CHUNK_KEY)
            .filter(delay > F.lit(int(lag_seconds) * 1_000_000))
            .select(*LINE_KEY, "loaded_at",
                    F.floor(delay / 1_000_000).cast("long").alias("delay_s")))


def chunk_line_quality(lines: DataFrame, long_line: int = 10_000) -> DataFrame:
    """Per dataset profile of raw deliveries (every row counted)."""
    line = F.col("line")
    words = F.regexp_count(line, F.lit(WORD))
    agg = lines.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(line.isNull()).alias("null_lines"),
        F.count_if(line == "").alias("empty_lines"),
        F.count_if((line != "") & (words == 0)).alias("blank_lines"),
        F.count_if(F.instr(line, "\r") > 0).alias("cr_lines"),
        F.count_if(F.instr(line, "\n") > 0).alias("lf_lines"),
        F.count_if(F.length(line) > long_line).alias("long_lines"),
        F.max(F.length(line)).cast("long").alias("max_chars"))
    # distinct (chunk_id, line_no) per dataset, NULL line_no counting as one value
    keys = (lines.select("dataset_id", "chunk_id", "line_no").distinct()
            .groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_keys")))
    return (agg.join(keys, "dataset_id")
            .select("dataset_id", "rows", "null_lines", "empty_lines", "blank_lines",
                    "cr_lines", "lf_lines", "long_lines",
                    (F.col("rows") - F.col("_keys")).alias("repeated"), "max_chars"))
