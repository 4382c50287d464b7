"""Case-insensitive literal substring search over a document corpus.

A document matches a query when the lower-cased query is a substring of the
lower-cased title or of the lower-cased body (never across both); results are
the matching documents with the smallest doc_ids.

Batch search reads each document once for many query texts: the texts are put into an
automaton (Aho-Corasick) that reports all of them in one pass over a document, so neither
documents nor their substrings are shuffled. An automaton holds a bounded amount of query
text; more texts are searched in several parts. Requests are deduplicated by query text
before matching and joined back afterwards, so a query text asked by a third of all
requests is matched once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import lower_full
from tessera.session import saved

DEFAULT_LIMIT = 3
#: Characters of query text in one automaton, which takes some 100 bytes for each.
PART_CHARS = 1_000_000
#: Matches that a task holds before it passes them on.
PAIRS = 100_000
# Parts in which the matches of one text are ranked first.
SALTS = 64


def prepare_corpus(docs: DataFrame) -> DataFrame:
    """(doc_id, title, body) with the lower-cased fields used for matching."""
    return docs.select("doc_id", "title", "body",
                       lower_full("title").alias("_lt"), lower_full("body").alias("_lb"))


def contains_text(lq: Column) -> Column:
    """Whether a prepared document holds the lower-cased text ``lq`` in one of its fields."""
    return (F.coalesce(F.contains(F.col("_lt"), lq), F.lit(False))
            | F.coalesce(F.contains(F.col("_lb"), lq), F.lit(False)))


def _scan(corpus: DataFrame, texts: list[str], most: list[int] | None = None) -> DataFrame:
    """(lq, doc_id) for the documents that hold one of the non-empty ``texts``.

    With ``most``, matches of a text beyond so many of smaller doc_ids in the same batch of documents may be left out.
    """
    shared = corpus.sparkSession.sparkContext.broadcast((texts, most))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, most = shared.value
        automaton = ahocorasick.Automaton()
        for k, text in enumerate(texts):
            automaton.add_word(text, k)
        automaton.make_automaton()
        known = pa.array(texts, pa.string())
        for batch in batches:
            batch, left = batch.take(pc.sort_indices(batch.column("doc_id"), null_placement="at_start")), list(most or ())
            pairs = lambda: pa.RecordBatch.from_arrays([known.take(pa.array(found, pa.int64())), batch.column("doc_id").take(pa.array(documents, pa.int64()))],
                                                       ["lq", "doc_id"])
            documents, found = [], []
            for at in range(batch.num_rows):
                fields = (batch.column(c)[at].as_py() for c in ("_lt", "_lb"))
                hits = {k for field in fields if field for _, k in automaton.iter(field)}
                if most:
                    hits = [k for k in hits if left[k] > 0]
                    for k in hits:
                        left[k] -= 1
                documents += [at] * len(hits)
                found += hits
                if len(found) >= PAIRS:
                    yield pairs()
                    documents, found = [], []
            yield pairs()

    return corpus.select("doc_id", "_lt", "_lb").mapInArrow(find, "lq string, doc_id bigint")


def match_texts(texts: DataFrame, corpus: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """(lq, doc_id) for every distinct lower-cased query text ``lq`` and its matches.

    If ``texts`` has a column ``most``, only so many matches of a text, those of the smallest
    doc_ids, are sure to be among them. Texts are searched in parts of about ``part_chars`` characters. The empty text is in
    every document with a title or a body.
    """
    lq = F.col("lq")
    limited = "most" in texts.columns
    asked = saved(texts.groupBy("lq").agg(F.max("most").alias("most")) if limited else texts.select("lq").distinct())
    chars = asked.agg(F.sum(F.length(lq))).first()[0] or 0
    parts = math.ceil(chars / part_chars)
    anything = corpus.filter(F.col("_lt").isNotNull() | F.col("_lb").isNotNull())
    found = anything.select(F.lit("").alias("lq"), "doc_id").join(asked.filter(lq == ""), "lq", "left_semi")
    for part in range(parts):
        some = asked.filter((lq != "") & (F.pmod(F.xxhash64(lq), F.lit(parts)) == part))
        held = some.collect()
        if held:
            found = found.unionByName(_scan(corpus, [r["lq"] for r in held], [r["most"] for r in held] if limited else None))
    return found


def ranked_matches(texts: DataFrame, corpus: DataFrame) -> DataFrame:
    """(lq, doc_id, rank) of the first ``most`` matches of each text (lq, most), smallest doc_id first.

    The matches of a common text are first cut down in parts, so that few are left to rank together.
    """
    part = Window.partitionBy("lq", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))).orderBy("doc_id")
    m = (match_texts(texts, corpus).join(texts, "lq").withColumn("_place", F.row_number().over(part))
         .filter(F.col("_place") <= F.col("most")).select("lq", "doc_id"))
    return m.withColumn("rank", F.row_number().over(
        Window.partitionBy("lq").orderBy("doc_id")).cast("int"))


def requests(df: DataFrame, query: str, limit: str | None) -> DataFrame:
    """Annotate search requests with ``lq``, ``limit`` and a reject reason."""
    lim = (F.coalesce(F.col(limit).cast("long"), F.lit(DEFAULT_LIMIT).cast("long"))
           if limit else F.lit(DEFAULT_LIMIT).cast("long"))
    reason = (F.when(F.col(query).isNull(), F.lit("null query"))
              .when(lim < 0, F.lit("negative limit")))
    return df.withColumn("lq", lower_full(query)).withColumn("limit", lim).withColumn("reason", reason)


def batch_search(reqs: DataFrame, corpus: DataFrame, key: str) -> DataFrame:
    """(key, doc_id, rank) for accepted requests, up to each request's own limit."""
    ok = reqs.filter(F.col("reason").isNull())
    texts = ok.groupBy("lq").agg(F.max("limit").alias("most"))
    ranked = ranked_matches(texts, corpus)
    return (ok.select(key, "lq", "limit").join(ranked, "lq")
            .filter(F.col("rank") <= F.col("limit"))
            .select(key, "doc_id", "rank"))


def hit_counts(reqs: DataFrame, corpus: DataFrame, key: str) -> DataFrame:
    """Per request: all matching documents, those returned under the limit, rejected flag."""
    ok = reqs.filter(F.col("reason").isNull())
    hits = match_texts(ok.select("lq").distinct(), corpus).groupBy("lq").agg(
        F.count(F.lit(1)).alias("_hits"))
    rejected = F.col("reason").isNotNull()
    h = F.coalesce(F.col("_hits"), F.lit(0)).cast("long")
    return (reqs.join(hits, "lq", "left")
            .select(key,
                    F.when(~rejected, h).alias("hits"),
                    F.when(~rejected, F.least(h, F.col("limit"))).cast("long").alias("returned"),
                    rejected.alias("rejected")))


def found_documents(reqs: DataFrame, corpus: DataFrame) -> DataFrame:
    """(lq, limit, found): the documents that answer each different request, in doc_id order.

    Requests for the same text and number of documents are answered once.
    """
    asked = reqs.filter(F.col("reason").isNull()).select("lq", "limit").distinct()
    ranked = ranked_matches(asked.groupBy("lq").agg(F.max("limit").alias("most")), corpus)
    hits = (asked.join(ranked, "lq").filter(F.col("rank") <= F.col("limit"))
            .join(corpus.select("doc_id", "title", "body"), "doc_id"))
    return hits.groupBy("lq", "limit").agg(F.sort_array(F.collect_list(F.struct("doc_id", "title", "body"))).alias("found"))
