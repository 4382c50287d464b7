"""Toxicity by example: a document is judged by the labelled documents most like it.

Documents are compared by the cosine of their TF-IDF weights, over the terms that
speak for toxicity. The examples lie in an inverted index in blocks, and for
each term the index knows its greatest weight in every block. These bound what a block can
reach, so the search opens the most promising blocks first and stops once no other can
hold a nearer example; what it finds is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bytewords import ALPHANUMERIC, LOWER, find_words, mix, pieces, prefix_hashes, utf8
from tessera.llm.storage import written
from tessera.sources.tables import read_table

#: Besides each word, its first so many bytes are terms, as words are inflected.
STEM_BYTES = (4, 5, 6)
BLOCK = 64
NEIGHBOURS = 10
TOXIC_SCORE = 0.5


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each word and stem of each whole text."""
    data, at = utf8(texts)
    words = find_words(data, at, ALPHANUMERIC)
    p, down = prefix_hashes(LOWER[data])
    found = [(words.text, words.hash)]
    for size in STEM_BYTES:
        long = words.end - words.start > size
        start = words.start[long]
        found.append((words.text[long], mix((p[start + size] - p[start]) * down[start] + np.uint64(size << 32))))
    return tuple(np.concatenate(x) for x in zip(*found))


class Found(NamedTuple):
    """Counts of known terms: those of text i are at first[i] to first[i + 1]."""

    first: np.ndarray
    term: np.ndarray
    count: np.ndarray


def known_terms(texts: pa.Array, vocabulary: np.ndarray) -> Found:
    """How often each text has each term of the sorted ``vocabulary``."""
    text, found = terms(texts)
    at = np.searchsorted(vocabulary, found)
    at[at == len(vocabulary)] = 0
    known = vocabulary[at] == found if len(vocabulary) else np.zeros(len(found), bool)
    pair, count = np.unique(text[known] * max(len(vocabulary), 1) + at[known], return_counts=True)
    text, term = np.divmod(pair, max(len(vocabulary), 1))
    return Found(np.searchsorted(text, np.arange(len(texts) + 1)), term, count)


class Examples:
    """Labelled examples in an inverted index with the greatest weight of each term in each block."""

    def __init__(self, ids: list[int], toxic: np.ndarray, rows: Found, rarity: np.ndarray):
        self.rarity = rarity
        vectors = [self.weigh(rows.term[a:b], rows.count[a:b]) for a, b in zip(rows.first, rows.first[1:])]
        # neighbours share their heaviest terms, so that few blocks can hold a near example
        order = sorted(range(len(ids)), key=lambda k: tuple(vectors[k][0][np.argsort(-vectors[k][1], kind="stable")]))
        self.ids, self.toxic = [ids[k] for k in order], toxic[order]
        term = np.concatenate([vectors[k][0] for k in order] or [np.zeros(0, np.int64)])
        weight = np.concatenate([vectors[k][1] for k in order] or [np.zeros(0)])
        row = np.repeat(np.arange(len(ids)), [len(vectors[k][0]) for k in order])
        self.blocks = -(-len(ids) // BLOCK)
        posting = np.argsort(term * max(len(ids), 1) + row)
        self.row, self.weight = row[posting], weight[posting]
        cell = term[posting] * self.blocks + self.row // BLOCK
        self.starts = np.searchsorted(cell, np.arange(len(rarity) * self.blocks + 1))
        self.greatest = np.zeros((len(rarity), self.blocks))
        np.maximum.at(self.greatest.reshape(-1), cell, self.weight)
        self.vectors = [vectors[k] for k in order]

    def weigh(self, term: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = (1 + np.log(count)) * self.rarity[term]
        return term, weight / (np.sqrt(weight @ weight) or 1.0)

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(example, cosine) of the ``k`` nearest examples that share a term, nearest first."""
        bounds = weight @ self.greatest[term]
        rows, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= (cosines[-1] if len(cosines) == k else 0):
                break
            score = np.zeros(BLOCK)
            for t, w in zip(term, weight):
                a, b = self.starts[t * self.blocks + block : t * self.blocks + block + 2]
                score[self.row[a:b] - block * BLOCK] += w * self.weight[a:b]
            hit = np.flatnonzero(score)
            rows, cosines = np.concatenate([rows, hit + block * BLOCK]), np.concatenate([cosines, score[hit]])
            best = np.argsort(-cosines, kind="stable")[:k]
            rows, cosines = rows[best], cosines[best]
        return rows, cosines

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """The toxic share of the examples, each weighted by its cosine; without any, 0."""
        return float(cosines @ self.toxic[rows] / cosines.sum()) if len(rows) else 0.0


class Judge(NamedTuple):
    """``vocabulary``: sorted term hashes; a vote of ``votes[i]`` means a chance of ``chances[i]``."""

    vocabulary: np.ndarray
    examples: Examples
    votes: np.ndarray
    chances: np.ndarray


def calibrate(examples: Examples, bins: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """(votes, chances): how often examples are toxic by the vote of the others, never falling."""
    votes = []
    for own, vector in enumerate(examples.vectors):
        rows, cosines = examples.nearest(*vector, NEIGHBOURS + 1) if len(vector[0]) else (np.zeros(0, np.int64), np.zeros(0))
        other = rows != own
        votes.append(examples.vote(rows[other][:NEIGHBOURS], cosines[other][:NEIGHBOURS]))
    if not votes:
        return np.zeros(1), np.zeros(1)
    bin_ = np.minimum((np.array(votes) * bins).astype(int), bins - 1)
    count, toxic, total = (np.bincount(bin_, w, bins) for w in (None, examples.toxic, votes))
    used = count > 0
    return total[used] / count[used], np.maximum.accumulate((toxic[used] + 0.5) / (count[used] + 1))


def telling_terms(examples: DataFrame, max_terms: int, by_chance: float) -> np.ndarray:
    """Sorted hashes of the terms that speak most for toxicity: at least half of the examples that have one are toxic."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches):
            text, found = terms(rows.column("text"))
            toxic = rows.column("toxic").to_numpy()
            # each term once a text: equal pairs have equal hashes
            _, once = np.unique(found ^ mix(text.astype(np.uint64)), return_index=True)
            term, own, n = np.unique(found[once], return_inverse=True, return_counts=True)
            bad = np.bincount(own, toxic[text[once]], len(term))
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n), pa.array(bad.astype(np.int64))], ["term", "n", "toxic"])

    n, bad = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < n:
        return np.zeros(0, np.uint64)
    counted = written(examples.mapInArrow(count, "term bigint, n bigint, toxic bigint").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")), "example-terms")
    # a likelihood ratio of G or more comes about by chance in about exp(-G / 2) of all terms
    least = 2 * math.log(max(1, counted.count()) / by_chance)
    surprise = lambda seen, share: F.when(seen > 0, 2 * seen * F.ln(seen / (F.col("n") * share))).otherwise(0.0)
    evidence = surprise(F.col("toxic"), bad / n) + surprise(F.col("n") - F.col("toxic"), 1 - bad / n)
    top = counted.filter("2 * toxic >= n").select("term", evidence.alias("evidence")).filter(F.col("evidence") >= least).orderBy(F.desc("evidence"), "term").limit(max_terms)
    return np.sort(np.array([r["term"] for r in top.collect()], np.int64).view(np.uint64))


def learn(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, max_terms: int = 2_000, by_chance: float = 1.0) -> Judge:
    """Index labelled documents: docs (doc_id, text), labels (doc_id, toxic 0 or 1).

    At most ``max_examples`` labels are used, chosen by a hash of their id, and at most
    ``max_terms`` terms, so the index is bounded; of these about ``by_chance`` mean nothing. Terms are weighted by their rarity in all
    of ``docs``. Null labels are left out; of several labels or texts with one id, the
    greatest and the first in order count. With labels of one kind only nothing tells
    documents apart, and all get the same score.
    """
    chosen = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("bigint").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # at most max_examples ids
    examples = texts.join(F.broadcast(chosen), "doc_id")
    vocabulary = telling_terms(examples, max_terms, by_chance)

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(vocabulary), np.int64), 0
        for rows in pieces(batches):
            total += np.bincount(known_terms(rows.column("text"), vocabulary).term, minlength=len(vocabulary))
            n += rows.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total))), pa.array(np.concatenate([[n], total]))], ["term", "n"])

    # one row for each term, and one for the number of documents
    spread_of = {r["term"]: r["n"] for r in texts.select("text").mapInArrow(spread, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    rarity = np.log((spread_of.get(-1, 0) + 1) / np.array([spread_of[k] for k in range(len(vocabulary))], float)) + 1e-9

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches):
            found = known_terms(rows.column("text"), vocabulary)
            listed = [pa.ListArray.from_arrays(found.first.astype(np.int32), pa.array(x)) for x in (found.term, found.count)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("toxic"), *listed], ["doc_id", "toxic", "term", "count"])

    rows = examples.mapInArrow(weigh, "doc_id bigint, toxic bigint, term array<bigint>, count array<bigint>").groupBy("doc_id").agg(
        F.min(F.struct("term", "count", "toxic")).alias("x")).orderBy("doc_id").collect()
    flat = lambda c: np.array([v for r in rows for v in r["x"][c]], np.int64)
    found = Found(np.cumsum([0, *(len(r["x"]["term"]) for r in rows)]), flat("term"), flat("count"))
    index = Examples([r["doc_id"] for r in rows], np.array([r["x"]["toxic"] for r in rows], float), found, rarity)
    return Judge(vocabulary, index, *calibrate(index))


def toxicity(judge: Judge, text: Column) -> Column:
    """struct<score, evidence>: the chance that each whole text is toxic, and the nearest examples with their cosines.

    Null and empty texts are judged as texts without any telling term.
    """

    @F.arrow_udf("score double, evidence array<struct<doc_id: bigint, cosine: double>>")
    def judged(texts: pa.Array) -> pa.Array:
        scores, evidence = [], []
        for part in pieces([pa.RecordBatch.from_arrays([texts], ["text"])]):
            found = known_terms(part.column("text"), judge.vocabulary)
            for a, b in zip(found.first, found.first[1:]):
                near = judge.examples.nearest(*judge.examples.weigh(found.term[a:b], found.count[a:b]), NEIGHBOURS) if a < b else ((), ())
                scores.append(judge.examples.vote(*near) if a < b else 0.0)
                evidence.append([{"doc_id": judge.examples.ids[r], "cosine": c} for r, c in zip(*near)])
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(np.interp(scores, judge.votes, judge.chances)), pa.array(evidence, kind)], ["score", "evidence"])

    return judged(text.cast("string"))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for toxicity by labelled examples that are not held out."""
    docs = read_table(spark, tables, "documents")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    judge = learn(docs, labels.filter(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(judge, F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC_SCORE).cast("int").alias("predicted"), "found.evidence")
