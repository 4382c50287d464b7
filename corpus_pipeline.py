"""Turn a raw document table into a training mix in shards.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the columns of the documents table; the last returns where each goes.
Between stages the documents are written to Parquet and read again, so a stage
starts from a finished table whatever became of the executors that made it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, mixing, neardup, quality, sharding
from tessera.llm.storage import written
from tessera.session import hand_over_few_texts
from tessera.sources.tables import read_table

SHARDS = 16


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    hand_over_few_texts(spark)
    model = quality.train_on_labels(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.filter(quality.quality_score(model, F.col("text")) >= quality.KEEP_SCORE)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored as (row, doc), with a number of its own for each row.

    Ids may be missing or repeated, so the stages below decide on rows by these numbers.
    """
    hand_over_few_texts(docs.sparkSession)
    return written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc")), "numbered")


def _without(numbered: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents of ``numbered`` whose numbers aren't in ``rows`` (doc_id)."""
    return numbered.join(written(rows.select(F.col("doc_id").alias("row")), "left-out"), "row", "left_anti").select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first row of each group of near-duplicates, whatever their ids; rows without words are in no group."""
    numbered = _numbered(docs)
    groups = neardup.near_duplicates(numbered.select(F.col("row").alias("doc_id"), "doc.text"))
    return _without(numbered, groups.filter("doc_id <> component_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The rows that hold no passage of a benchmark item."""
    numbered = _numbered(docs)
    found = decontamination.contaminated_documents(numbered.select(F.col("row").alias("doc_id"), "doc.text"), read_table(spark, tables, "benchmark"))
    return _without(numbered, found.filter("n_hit > 0"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of their source takes them."""
    return mixing.mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The shard and slot of every row."""
    return sharding.contiguous_shards(docs, SHARDS)


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources to target weights", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table in the folder ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
