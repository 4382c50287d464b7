"""A quality classifier that learns from pairs: which of two documents is better.

By the Bradley-Terry model, the chance that document a beats b is the logistic of
the difference of their utilities. A utility here is linear in features of the
whole text, so the model is a logistic regression on feature differences. The
threshold is a quantile of the utilities: as many labelled documents fall below it
as are labelled bad. All labelled documents are learned from, in groups that tasks
work on side by side.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bytewords import NOT_SPACE, find_words, pieces, utf8
from tessera.llm.storage import written
from tessera.sources.tables import read_table

_B = np.arange(256)
_UPPER, _DIGIT, _WIDE = (_B >= 65) & (_B <= 90), (_B >= 48) & (_B <= 57), _B >= 128
_LETTER = _UPPER | ((_B >= 97) & (_B <= 122)) | _WIDE
_STOP = np.isin(_B, [ord(c) for c in ".,;:?'-"])
#: Kinds of bytes whose share of a text is a feature; the last kind is symbols.
_KINDS = (_UPPER, _DIGIT, _WIDE, _STOP, NOT_SPACE & ~(_LETTER | _DIGIT | _STOP))
KEEP_SCORE = 0.7
#: Labelled documents that are compared with each other in one task, and how many of each label at least.
GROUP_ROWS, LEAST_ROWS = 20_000, 100
GROUPS = pa.schema([("group", pa.int64()), *((c, pa.binary()) for c in ("good", "own", "x"))])


def features(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each whole text: sizes, kinds of bytes, and repetition."""
    data, at = utf8(texts)
    words = find_words(data, at, NOT_SPACE)
    summed = lambda flags, where: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[where])
    first = np.searchsorted(words.start, at)
    n_bytes, n_words = np.maximum(np.diff(at), 1), np.maximum(np.diff(first), 1)
    # distinct words of a text: each hash counts where it is first seen
    _, seen = np.unique(words.hash ^ (words.text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    distinct = np.bincount(words.text[seen], minlength=len(texts))
    same = np.zeros(len(words.hash), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    shares = [summed(kind[data], at) / n_bytes for kind in _KINDS]
    return np.column_stack([np.log(n_words), n_bytes / n_words / 10, distinct / n_words, np.log(n_words) * distinct / n_words, summed(same, first) / n_words,
                            *shares, *(np.sqrt(s) for s in shares)])


class Ranker(NamedTuple):
    """Utility = (features - mean) @ weights; documents from ``threshold`` on are good."""

    mean: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1; the threshold lies at KEEP_SCORE."""
        utility = (x - self.mean) @ self.weights - self.threshold + np.log(KEEP_SCORE / (1 - KEEP_SCORE))
        return 1 / (1 + np.exp(-np.clip(utility, -50, 50)))


def pack_group(rows: pa.Table) -> pa.Table:
    """The measured rows of one group in one row, in an order of their own."""
    x = np.array(rows.column("x").to_pylist(), float)
    good, own, place = (rows.column(c).to_numpy() for c in ("good", "own", "hash"))
    order = np.lexsort((*x.T, good, place))
    return pa.table({"group": rows.column("group")[:1], "good": [good[order].tobytes()], "own": [own[order].tobytes()], "x": [x[order].tobytes()]}, GROUPS)


class Labelled(NamedTuple):
    """One group of labelled documents; ``own`` are those that count in no other group."""

    number: int
    good: np.ndarray
    own: np.ndarray
    x: np.ndarray


def _each(groups: DataFrame, make: Callable[[Labelled], np.ndarray]) -> np.ndarray:
    """The sum of what ``make`` gives for each group, always added in the same order."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _unpacked(batches):
            yield pa.RecordBatch.from_pydict({"group": [group.number], "made": [make(group).astype(float).tobytes()]})

    made = groups.mapInArrow(work, "group bigint, made binary").collect()
    return np.sum([np.frombuffer(r["made"]) for r in sorted(made, key=lambda r: r["group"])], axis=0)


def _unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[Labelled]:
    for batch in batches:
        for k in range(batch.num_rows):
            good, own, x = (np.frombuffer(batch.column(c)[k].as_buffer(), kind) for c, kind in (("good", bool), ("own", bool), ("x", float)))
            yield Labelled(batch.column("group")[k].as_py(), good, own, x.reshape(len(good), -1))


def fit_ranker(groups: DataFrame, pairs: int = 100_000, steps: int = 30, penalty: float = 1e-3, seed: int = 0) -> Ranker:
    """Learn utilities from random pairs of a good and a bad row of each group by Newton's method.

    Every row is in as many pairs as the others of its label. With rows of one label
    only there are no pairs: every score is then 1 or 0.
    """
    n, n_good, *sums = _each(groups, lambda g: np.concatenate([[g.own.sum(), (g.own & g.good).sum()], g.x[g.own].sum(0), (g.x[g.own] ** 2).sum(0)]))
    size = len(sums) // 2
    if n_good in (0, n):
        return Ranker(np.zeros(size), np.zeros(size), -50.0 if n_good else 50.0)
    mean = np.array(sums[:size]) / n
    spread = np.sqrt(np.maximum(0, np.array(sums[size:]) / n - mean**2)) + 1e-9
    w = np.zeros(size)

    def slopes(group: Labelled) -> np.ndarray:
        """Number of pairs, slope and curvature at ``w``."""
        if group.good.all() or not group.good.any():
            return np.zeros(1 + size + size * size)
        rng = np.random.default_rng([seed, group.number])
        better, worse = (rng.permutation(np.resize(np.flatnonzero(side), max(pairs, len(group.good)))) for side in (group.good, ~group.good))
        gap = (group.x[better] - group.x[worse]) / spread
        lose = 1 / (1 + np.exp(np.clip(gap @ w, -50, 50)))
        return np.concatenate([[len(gap)], gap.T @ lose, ((gap * (lose * (1 - lose))[:, None]).T @ gap).ravel()])

    for _ in range(steps):
        met, *sums = _each(groups, slopes)
        slope, bend = np.array(sums[:size]) / met - penalty * w, np.reshape(sums[size:], (size, size)) / met + penalty * np.eye(size)
        move = np.linalg.solve(bend, slope)
        w = w + move
        if np.abs(move).max() < 1e-4:
            break
    return Ranker(mean, w / spread, _threshold(groups, mean, w / spread, n - n_good))


def _threshold(groups: DataFrame, mean: np.ndarray, weights: np.ndarray, n_bad: float) -> float:
    """The utility that ``n_bad`` of all rows lie below, to a thousandth."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _unpacked(batches):
            steps, rows = np.unique(np.floor(1000 * np.clip((group.x[group.own] - mean) @ weights, -50, 50)).astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_pydict({"step": steps, "n": rows})

    found = sorted(groups.mapInArrow(count, "step bigint, n bigint").groupBy("step").agg(F.sum("n").alias("n")).collect())
    steps, below = np.array([r["step"] for r in found]), np.cumsum([r["n"] for r in found])
    k = int(np.abs(below - n_bad).argmin())
    # within the gap that follows, by the share of good rows
    gap = steps[min(k + 1, len(steps) - 1)] - steps[k]
    return float(steps[k] + 0.5 + gap * (1 - n_bad / below[-1])) / 1000


def per_text(make, texts: pa.Array) -> np.ndarray:
    """``make`` applied to runs of texts of bounded size."""
    return np.concatenate([make(p.column("text")) for p in pieces([pa.RecordBatch.from_arrays([texts], ["text"])])] or [make(texts)])


def low_hash(doc_id: Column, share: float) -> Column:
    """Whether an id's hash is among the lowest ``share`` of all hashes."""
    return F.xxhash64(doc_id) <= F.lit(min(2**63 - 1, int((share - 0.5) * 2.0**64)))


def train(docs: DataFrame, labels: DataFrame, group_rows: int = GROUP_ROWS) -> Ranker:
    """Fit on all labelled rows: docs (doc_id, text), labels (doc_id, quality 0 or 1).

    They are compared in groups of about ``group_rows``. Rows of a rare label are in
    several groups, so that each has some to compare with.
    """

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(per_text(features, texts)), pa.list_(pa.float64()))

    known = labels.filter(F.col("quality").isNotNull()).select("doc_id", "quality")
    # a text's few numbers meet the labels, so that no text is moved
    sized = docs.select("doc_id", measured(F.col("text").cast("string")).alias("x"))
    rows = written(sized.join(known, "doc_id").select(F.xxhash64("doc_id").alias("hash"), (F.col("quality") == 1).alias("good"), "x"), "quality-features")
    counts = {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
    if not counts:
        size = features(pa.array([""])).shape[1]
        return Ranker(np.zeros(size), np.zeros(size), -50.0)
    n = math.ceil(sum(counts.values()) / group_rows)
    copies = {good: min(n, math.ceil(LEAST_ROWS * n / count)) for good, count in counts.items()}
    times = F.when(F.col("good"), F.lit(copies.get(True, 1))).otherwise(F.lit(copies.get(False, 1)))
    dealt = (rows.withColumn("copy", F.explode(F.sequence(F.lit(0), times - 1)))
             .select("hash", "good", "x", (F.col("copy") == 0).alias("own"), ((F.pmod("hash", F.lit(n)) + F.col("copy")) % n).cast("long").alias("group")))
    return fit_ranker(written(dealt.groupBy("group").applyInArrow(pack_group, "group bigint, good binary, own binary, x binary"), "quality-groups"))


def quality_score(model: Ranker, text: Column) -> Column:
    """The score of each whole text; null and empty texts are scored as texts without words."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(per_text(lambda t: model.score(features(t)), texts))

    return scored(text.cast("string"))


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Ranker:
    """A model of the labelled documents that are not held out."""
    return train(docs.filter(~held_out(F.col("doc_id"))), labels)


def rank_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for quality, and tell which were held out from training."""
    docs = read_table(spark, tables, "documents")
    model = train_on_labels(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
