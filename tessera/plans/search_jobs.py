"""Help-document search jobs and search-log analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import first_words, lower_full, normalized_query
from tessera.functions.times import utc_day
from tessera.operators import search as S
from tessera.operators.sketches import distinct_estimate, heavy_hitters
from tessera.session import job_dir
from tessera.sources.tables import read_table


def _help_corpus(spark, tables):
    return S.prepare_corpus(read_table(spark, tables, "help_docs").select("doc_id", "title", "body"))


def search_docs(spark: SparkSession, tables: str, query: str | None = "task",
                max_results: int | None = S.DEFAULT_LIMIT) -> DataFrame:
    """The first ``max_results`` help documents, in doc_id order, containing ``query``."""
    if query is None:
        raise ValueError("query must not be NULL")
    if max_results is None or max_results < 0:
        raise ValueError("max_results must be a non-negative integer")
    found = (_help_corpus(spark, tables).filter(S.contains_text(lower_full(F.lit(query))))
             .orderBy("doc_id").limit(max_results))
    return found.select("doc_id", "title", "body",
                        F.row_number().over(Window.orderBy("doc_id")).cast("int").alias("rank"))


def search_docs_batch(spark: SparkSession, tables: str, rejects_path: str | None = None) -> DataFrame:
    """Every logged request answered up to its own limit; rejected requests are written out."""
    reqs = S.requests(read_table(spark, tables, "doc_queries"), "query", "max_results")
    path = rejects_path or job_dir(spark, "search_docs_batch") + "/rejects"
    reqs.filter(F.col("reason").isNotNull()).select("query_id", "query", "max_results", "reason") \
        .write.mode("overwrite").parquet(path)
    return S.batch_search(reqs, _help_corpus(spark, tables), "query_id")


def search_hit_counts(spark: SparkSession, tables: str) -> DataFrame:
    reqs = S.requests(read_table(spark, tables, "doc_queries"), "query", "max_results")
    return S.hit_counts(reqs, _help_corpus(spark, tables), "query_id")


def search_document_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """First three words of each benchmark item searched over documents titled by source."""
    docs = read_table(spark, tables, "documents").select(
        "doc_id", F.col("source").alias("title"), F.col("text").alias("body"))
    items = read_table(spark, tables, "benchmark").select(
        "item_id", first_words("text", 3).alias("query"))
    reqs = S.requests(items, "query", None)
    return S.batch_search(reqs, S.prepare_corpus(docs), "item_id")


def _normalized(spark, tables):
    q = read_table(spark, tables, "doc_queries")
    return q.select(normalized_query("query").alias("query"), "asked_at").filter(
        F.col("query").isNotNull())


def top_queries(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The k most requested normalized search texts (ties by text)."""
    counts = _normalized(spark, tables).groupBy("query").agg(F.count(F.lit(1)).alias("requests"))
    top = counts.orderBy(F.col("requests").desc(), F.col("query")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("query")))
                      .cast("int").alias("rank"), "query", "requests")


def approx_top_queries(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Normalized texts making up at least ``share`` of all requests, with their counts."""
    hh = heavy_hitters(_normalized(spark, tables).select("query"), "query", share)
    return hh.select("query", F.col("count").cast("long").alias("requests"))


def approx_distinct_queries(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct normalized texts per UTC day, with exact request counts."""
    q = _normalized(spark, tables).withColumn("day", utc_day("asked_at"))
    return q.groupBy("day").agg(distinct_estimate("query").alias("distinct_queries"),
                                F.count(F.lit(1)).alias("requests"))
