"""Name and score enrichment jobs over ``people``, ``score_values`` and shared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.enrich import describe_names, log_score
from tessera.session import job_dir
from tessera.sources.tables import read_table


def hello_names_job(spark: SparkSession, tables: str, out_path: str | None = None) -> DataFrame:
    """Full name, its length and a sentence per person; written to an output table."""
    people = read_table(spark, tables, "people")
    out = describe_names(people, "person_id", "first_name", "last_name")
    path = out_path or job_dir(spark, "hello_names_job")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def describe_customer_names(spark: SparkSession, tables: str) -> DataFrame:
    """Customer name and market segment joined as a full name with its length."""
    return describe_names(read_table(spark, tables, "customer"), "c_custkey", "c_name", "c_mktsegment")


def log_score_job(spark: SparkSession, tables: str, out_path: str | None = None) -> DataFrame:
    """Score every value; scores are written in (batch_id, pos) order."""
    values = read_table(spark, tables, "score_values")
    out = values.select("batch_id", "pos", "x", log_score(F.col("x")).alias("score"))
    path = out_path or job_dir(spark, "log_score_job")
    # a global sort range-partitions by (batch_id, pos): files are written in key order
    out.orderBy("batch_id", "pos").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_event_values(spark: SparkSession, tables: str) -> DataFrame:
    events = read_table(spark, tables, "events")
    return events.select(F.col("event_id").alias("pos"), F.col("value").alias("x"),
                         log_score(F.col("value")).alias("score"))


def score_account_balances(spark: SparkSession, tables: str) -> DataFrame:
    customer = read_table(spark, tables, "customer")
    return customer.select("c_custkey", F.col("c_acctbal").alias("x"),
                           log_score(F.col("c_acctbal")).alias("score"))
