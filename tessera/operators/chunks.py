"""Chunked-text operators: generate, expand, uppercase, count, tally, merge, summarize.

A chunk is a set of rows ``(dataset_id, chunk_id, line_no, line)`` plus its
registration; empty chunks exist only in the registration table, so every
per-chunk result starts from the registered chunks and left-joins line stats.
Per-dataset results are sums of per-chunk partial aggregates; no operator ever
builds a dataset's merged text in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import (cut_at_line_break, fill_template, upper_full,
                                    word_count)
from tessera.operators.lines import (CHUNK_KEY, LINE_KEY, chunk_line_stats,
                                     current_manifest, registered_chunks, registered_lines)
from tessera.session import shuffle_partitions

# Line template used when a registration carries none.
DEFAULT_TEMPLATE = "chunk {chunk}, line {line}: {text} :sparkles:"
DEFAULT_BODY = "hello from chunk work"
EMPTY_CHUNK = "empty chunk"
#: Generated lines that a task makes in one go.
RANGE_LINES = 10_000


def line_numbers(chunks: DataFrame, n: str, range_lines: int = RANGE_LINES) -> DataFrame:
    """A row with ``line_no`` for each of the ``n`` lines of every chunk, none if it is null or below 1.

    A chunk is cut into ranges of ``range_lines`` lines, and these are dealt to all tasks
    before they are expanded, so no task makes the lines of one huge chunk alone.
    """
    lines = F.col(n)
    begun = chunks.filter(lines > 0).withColumn("_range", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((lines - 1) / range_lines))))
    first = F.col("_range") * range_lines
    # a given number of partitions is kept, however small the ranges are before they grow
    dealt = begun.repartition(shuffle_partitions(chunks.sparkSession), *CHUNK_KEY, "_range")
    return dealt.withColumn("line_no", F.explode(F.sequence(first, F.least(first + range_lines, lines) - 1))).drop("_range")


def generate_chunks(manifest: DataFrame, body: str = DEFAULT_BODY) -> DataFrame:
    """Lines 0..n_lines-1 of each chunk's current registration, from its template."""
    template = F.coalesce(F.col("template"), F.lit(DEFAULT_TEMPLATE))
    line = fill_template(template, {
        "chunk": F.col("chunk_id").cast("string"),
        "line": F.col("line_no").cast("string"),
        "text": F.lit(body),
    })
    return line_numbers(current_manifest(manifest), "n_lines").select(*LINE_KEY, line.alias("line"))


def compiled_shortcodes(shortcodes: DataFrame) -> DataFrame:
    """One row: a pattern that splits text into aliases and plain runs, and the glyph of each alias.

    Aliases are tried longest first, so at each position the longest alias
    wins; runs of characters that cannot start an alias are taken whole. Of
    several glyphs for an alias the greatest counts.
    """
    alias = F.col("alias")
    quoted = F.concat(F.lit(r"\Q"), F.replace(alias, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    codes = shortcodes.filter(alias != "").groupBy("alias").agg(F.max("glyph").alias("glyph"))
    packed = codes.agg(
        F.sort_array(F.collect_list(F.struct((-F.length(alias)).alias("o"), alias.alias("a"), quoted.alias("q")))).alias("all"),
        F.array_join(F.collect_set(F.format_string(r"\x{%x}", F.ascii(alias))), "").alias("starts"),
        F.map_from_entries(F.collect_list(F.struct("alias", "glyph"))).alias("_glyphs"))
    pattern = F.concat(F.lit("(?s)("), F.array_join(F.transform("all", lambda x: x["q"]), "|"),
                       F.lit("|[^"), F.col("starts"), F.lit("]+|.)"))
    return packed.select(F.when(F.size("all") > 0, pattern).otherwise("(?s)(.+)").alias("_pattern"), "_glyphs")


def expand_shortcodes(lines: DataFrame, shortcodes: DataFrame, col: str = "line") -> DataFrame:
    """Replace ``:alias:`` codes by glyphs, reading left to right, longest alias first.

    The alias table is compiled into a single row that every line gets, so the
    per-row work is a JVM regex split plus a map lookup per token. Inserted
    glyphs are not read again.
    """
    tokens = F.regexp_extract_all(F.col(col), F.col("_pattern"), 1)
    expanded = F.array_join(F.transform(tokens, lambda t: F.coalesce(F.try_element_at(F.col("_glyphs"), t), t)), "")
    return (lines.join(F.broadcast(compiled_shortcodes(shortcodes)))
            .withColumn(col, F.when(F.col(col).isNotNull(), expanded)).drop("_pattern", "_glyphs"))


def uppercase_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    return lines.withColumn(col, upper_full(col))


def count_words(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE_KEY, word_count("line").alias("words"))


def chunk_word_counts(manifest: DataFrame, current: DataFrame) -> DataFrame:
    """Lines and words per registered chunk; chunks without lines carry an error.

    ``current`` holds the current lines (already restricted to registered
    chunks or not; lines of unregistered chunks are ignored by the join).
    """
    stats = chunk_line_stats(current)
    joined = registered_chunks(manifest).join(stats, CHUNK_KEY, "left")
    empty = F.col("lines").isNull()
    return joined.select(
        *CHUNK_KEY,
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        F.when(~empty, F.col("words")).cast("long").alias("words"),
        F.when(empty, F.lit(EMPTY_CHUNK)).alias("error"),
        F.coalesce(F.col("lfs"), F.lit(0)).cast("long").alias("lfs"))


def split_tally(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split chunk counts into accepted rows and rejected chunks with their reason."""
    accepted = counts.filter(F.col("error").isNull()).select(*CHUNK_KEY, "words")
    rejected = counts.filter(F.col("error").isNotNull()).select(
        *CHUNK_KEY, F.col("error").alias("reason"))
    return accepted, rejected


def raise_on_rejects(rejected: DataFrame) -> None:
    """Strict mode: fail the run if any chunk was rejected."""
    first = rejected.select(*CHUNK_KEY, "reason").limit(1).collect()
    if first:
        r = first[0]
        raise ValueError(f"{r['reason']}: dataset {r['dataset_id']!r} chunk {r['chunk_id']}")


def merge_chunks(manifest: DataFrame, current: DataFrame) -> DataFrame:
    """Each registered chunk's lines in line order joined by LF ('' for none).

    The string is built per chunk, whose size registration bounds; datasets are
    never merged into one string here.
    """
    per_chunk = current.groupBy(*CHUNK_KEY).agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
    text = F.array_join(F.transform("_lines", lambda x: x["line"]), "\n")
    return (registered_chunks(manifest).join(per_chunk, CHUNK_KEY, "left")
            .select(*CHUNK_KEY, F.coalesce(text, F.lit("")).alias("text")))


def summarize_counts(counts: DataFrame) -> DataFrame:
    """Dataset summary from chunk counts (as returned by :func:`chunk_word_counts`).

    lines is the LF count of the merged text plus one: the kept lines plus
    their embedded LFs, or 1 when there are no lines.
    """
    return counts.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.greatest(F.lit(1), F.sum(F.col("lines") + F.col("lfs"))).cast("long").alias("lines"),
        F.coalesce(F.sum("words"), F.lit(0)).cast("long").alias("words"),
        F.count_if(F.col("error").isNull()).alias("tallied_chunks"))


def summarize_chunks(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    counts = chunk_word_counts(manifest, registered_lines(manifest, lines))
    return summarize_counts(counts).select("dataset_id", "chunks", "lines", "words")


def summary_note(chunks: Column, lines: Column, words: Column) -> Column:
    """'{chunks} chunks, {lines} lines, {words} words' in plain decimal."""
    return F.format_string("%d chunks, %d lines, %d words", chunks, lines, words)


def summary_report(note: Column, archive: Column) -> Column:
    """The per-dataset HTML report; values are inserted verbatim."""
    return F.concat(F.lit("<h2>Production Pipeline Report</h2><p>"), note,
                    F.lit("</p><p>Archive: "), archive, F.lit("</p>"))


def first_lines(current: DataFrame, group: str = "dataset_id",
                order: tuple[str, ...] = ("chunk_id", "line_no")) -> DataFrame:
    """The first line per group, cut at any line break (partial aggregation)."""
    return current.groupBy(group).agg(
        cut_at_line_break(F.min_by("line", F.struct(*order))).alias("line"))


def first_line(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    firsts = first_lines(registered_lines(manifest, lines))
    datasets = registered_chunks(manifest).select("dataset_id").distinct()
    return datasets.join(firsts, "dataset_id", "left")


def append_chunks(manifest: DataFrame, current: DataFrame, k: int) -> DataFrame:
    """Current lines of registered chunks plus one extra chunk per dataset.

    The extra chunk gets the next chunk_id after the dataset's largest
    registered one and ``k`` lines 'extra line {line_no}'.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    nxt = manifest.groupBy("dataset_id").agg((F.max("chunk_id") + 1).alias("chunk_id"))
    extra = line_numbers(nxt.withColumn("_n", F.lit(k).cast("long")), "_n").select(*LINE_KEY)
    extra = extra.withColumn("line", F.format_string("extra line %d", F.col("line_no")))
    kept = current.join(registered_chunks(manifest), CHUNK_KEY, "left_semi")
    return kept.select(*LINE_KEY, "line").unionByName(extra)


def rebalance_heavy_chunks(manifest: DataFrame, current: DataFrame,
                           max_lines: int = 1000) -> DataFrame:
    """Chunk word counts computed in slices of at most ``max_lines`` lines.

    A slice is a range of ``max_lines`` line numbers; since line numbers are
    unique within a chunk after deduplication, no slice holds more than
    ``max_lines`` lines. Slices are counted where their lines are, then summed per chunk, so one heavy chunk never lands on one task whole.
    """
    if max_lines <= 0:
        raise ValueError("max_lines must be positive")
    sliced = current.withColumn("_slice", F.floor(F.col("line_no") / max_lines))
    per_slice = sliced.groupBy(*CHUNK_KEY, "_slice").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(word_count("line")).alias("words"))
    per_chunk = per_slice.groupBy(*CHUNK_KEY).agg(F.sum("lines").alias("lines"),
                                                  F.sum("words").alias("words"))
    empty = F.col("lines").isNull()
    n = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    return (registered_chunks(manifest).join(per_chunk, CHUNK_KEY, "left")
            .select(*CHUNK_KEY, n.alias("lines"),
                    F.when(~empty, F.col("words")).cast("long").alias("words"),
                    F.when(empty, F.lit(EMPTY_CHUNK)).alias("error"),
                    F.ceil(n / F.lit(max_lines)).cast("long").alias("slices")))


def document_chunks(documents: DataFrame) -> DataFrame:
    """Documents as chunks: source is the dataset, doc_id the chunk, text one line."""
    return documents.select(F.col("source").alias("dataset_id"),
                            F.col("doc_id").alias("chunk_id"),
                            F.lit(0).cast("long").alias("line_no"),
                            F.col("text").alias("line"))


def document_text_summary(documents: DataFrame) -> DataFrame:
    """Chunks, lines and words per source with each document as one chunk."""
    text = upper_full("text")
    return documents.groupBy("source").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.greatest(F.lit(1), F.sum(F.when(text.isNotNull(),
                                          F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
                                          + 1))).cast("long").alias("lines"),
        F.coalesce(F.sum(word_count(text)), F.lit(0)).cast("long").alias("words"))


def document_first_lines(docs: DataFrame) -> DataFrame:
    """The uppercased first line of each source's first document that has a text.

    Ids are compared first, and only the texts of the winners are moved.
    """
    first = docs.groupBy("source").agg(F.min(F.when(F.col("text").isNotNull(), F.col("doc_id"))).alias("doc_id"))
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", cut_at_line_break("text").alias("line"))
    return first.join(texts, "doc_id", "left").groupBy("source").agg(upper_full(F.min("line")).alias("line"))