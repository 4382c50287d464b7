"""Find benchmark passages in a corpus through a stored positional inverted index.

The corpus is cut into blocks of whole documents. Each block stores, for every
word in it, the sorted list of the word's positions. A test passage is looked up
block by block: its rarest word gives the candidate places, and the position
lists of its other words, shifted by their offset in the passage, are intersected
with them. Blocks are independent, so the search has no shuffle but one small
one, and one index answers any number of test sets.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bytewords import ALPHANUMERIC, find_words, pieces, utf8, word_hashes
from tessera.llm.storage import written
from tessera.sources.tables import read_table

INDEX_SCHEMA = "block string, doc_ids array<bigint>, n_words array<int>, terms binary, lengths binary, positions binary"
SPANS = "array<struct<first:bigint,end:bigint>>"
MATCH_SCHEMA = f"block string, place int, doc_id bigint, n_words bigint, spans {SPANS}, items array<string>, near_items array<string>"
#: Text in a block; each block is searched for every passage, so larger ones cost less.
BLOCK_BYTES = 4 << 20
#: Test items searched for at once; a larger test set is searched in several goes.
ITEMS_AT_ONCE = 20_000


def build_index(docs: DataFrame, gap: int) -> DataFrame:
    """Write the positional index of every whole text of ``docs`` (doc_id, text) and return it.

    One row is one block of documents. Positions count words, with ``gap`` positions
    left free between documents, so that no passage crosses them.
    """

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches, limit=BLOCK_BYTES):
            text, words = word_hashes(rows, ALPHANUMERIC)
            order = np.argsort(words, kind="stable")
            terms, lengths = np.unique(words[order], return_counts=True)
            places = (np.arange(len(order)) + gap * text)[order].astype(np.uint32)
            yield pa.RecordBatch.from_pydict({
                "block": [uuid.uuid4().hex], "doc_ids": [rows.column("doc_id").to_pylist()],
                "n_words": [np.bincount(text, minlength=rows.num_rows).astype(np.int32)],
                "terms": [terms.tobytes()], "lengths": [lengths.astype(np.uint32).tobytes()],
                "positions": [places.tobytes()]})

    return written(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(index, INDEX_SCHEMA), "positional-index")


def test_windows(items: list, size: int) -> tuple[list[str | None], np.ndarray, np.ndarray, np.ndarray]:
    """(ids, owner, hashes, lengths): each run of ``size`` words of an item, or the whole of a shorter one."""
    words = find_words(*utf8(pa.array([i["text"] for i in items], pa.large_string())), ALPHANUMERIC)
    rows = {}
    for k, own in enumerate(np.split(words.hash, np.searchsorted(words.text, np.arange(1, len(items))))):
        for first in range(max(1, len(own) - size + 1) if len(own) else 0):
            rows.setdefault((k, *own[first : first + size].tolist()))
    hashes, lengths = np.zeros((len(rows), size), np.uint64), np.zeros(len(rows), np.int64)
    for r, (_, *terms) in enumerate(rows):
        hashes[r, : len(terms)], lengths[r] = terms, len(terms)
    ids = [None if i["item_id"] is None else str(i["item_id"]) for i in items]
    return ids, np.array([k for k, *_ in rows], np.int64), hashes, lengths


def _near(postings: np.ndarray, term: np.ndarray, place: np.ndarray, slop: int) -> np.ndarray:
    """Whether each term occurs at most ``slop`` words from its place; postings are ``term << 32 | place``, sorted."""
    k = np.searchsorted(postings, term << 32 | np.maximum(place - slop, 0))
    return (k < len(postings)) & (postings[np.minimum(k, len(postings) - 1)] <= (term << 32 | place + slop))


def _intersect(sizes: np.ndarray, places: np.ndarray, passages: np.ndarray, lengths: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(passage, first place, exact) of all matches; a passage is a row of indexes of terms.

    All passages are matched together: the places of each one's rarest term are
    filtered by its next rarer term, and so on.
    """
    term = np.arange(passages.shape[1])
    rarest = np.argsort(np.where(term < lengths[:, None], sizes[passages], 1 << 40), axis=1, kind="stable")
    lead = np.take_along_axis(passages, rarest[:, :1], 1)[:, 0]
    ends = np.cumsum(sizes)
    passage = np.repeat(np.arange(len(passages)), sizes[lead])
    within = np.arange(len(passage)) - np.repeat(np.cumsum(sizes[lead]) - sizes[lead], sizes[lead])
    begin = places[(ends - sizes)[lead][passage] + within] - rarest[passage, 0]
    postings = np.repeat(np.arange(len(sizes)), sizes) << 32 | places
    exact = np.ones(len(begin), bool)
    for k in range(1, passages.shape[1]):
        offset = rarest[passage, k]
        own, unused = passages[passage, offset], k >= lengths[passage]
        near = unused | _near(postings, own, begin + offset, slop)
        exact = (exact & (unused | _near(postings, own, begin + offset, 0)))[near]
        passage, begin = passage[near], begin[near]
    return passage, begin, exact


def search(index: DataFrame, items: list, window: int, slop: int) -> DataFrame:
    """Per indexed document: its words, the spans of them that match, and the items that match exactly or nearly."""
    ids, owner, hashes, lengths = test_windows(items, window)
    gap = window + slop

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, doc_ids, n_words, *packed = (column[row] for column in batch.columns)
                terms, sizes, places = (np.frombuffer(b.as_py(), t) for b, t in zip(packed, (np.uint64, np.uint32, np.uint32)))
                n_words = np.array(n_words.as_py(), np.int64)
                starts = np.cumsum(n_words + gap) - n_words - gap
                ends = np.cumsum(sizes, dtype=np.int64)
                hit = np.zeros(int(n_words.sum()) + gap * len(n_words) + 1, np.int32)
                slot = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
                used = np.arange(window) < lengths[:, None]
                known = np.flatnonzero(((terms[slot] == hashes) | ~used).all(1)) if len(terms) else np.zeros(0, np.int64)
                passage, begin, whole = _intersect(sizes.astype(np.int64), places.astype(np.int64), slot[known], lengths[known], slop)
                # a near match may begin a little before its document
                passage, doc = known[passage], np.searchsorted(starts, np.maximum(begin + window, 0), "right") - 1
                np.add.at(hit, begin[whole], 1)
                np.add.at(hit, begin[whole] + lengths[passage[whole]], -1)
                near = set(zip(doc.tolist(), owner[passage].tolist()))
                exact = set(zip(doc[whole].tolist(), owner[passage[whole]].tolist()))
                edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hit) > 0, [0]]).astype(np.int8)))
                spans = [[] for _ in n_words]
                for first, end, d in zip(edges[::2], edges[1::2], np.searchsorted(starts, edges[::2], "right") - 1):
                    spans[d].append({"first": first - starts[d], "end": end - starts[d]})
                named = [[[] for _ in n_words] for _ in range(2)]
                for out, pairs in zip(named, (exact, near)):
                    for d, k in pairs:
                        if ids[k] is not None:
                            out[d].append(ids[k])
                yield pa.RecordBatch.from_pydict({
                    "block": [block.as_py()] * len(n_words), "place": pa.array(range(len(n_words)), pa.int32()),
                    "doc_id": pa.array(doc_ids.as_py(), pa.int64()), "n_words": n_words,
                    "spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                    "items": pa.array(named[0], pa.list_(pa.string())), "near_items": pa.array(named[1], pa.list_(pa.string()))})

    return index.mapInArrow(find, MATCH_SCHEMA)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 5) -> DataFrame:
    """Mark each document's words that lie in a passage of ``window`` words of a benchmark item.

    docs: doc_id, text; benchmark: item_id, text. An item of fewer words is one
    passage; one without words, or null, is none. A null or empty document has no
    words. Items that share an id count once; a null id is not listed. Returns a row per
    row of ``docs``: doc_id, n_words, n_hit, items (exact), near_items (all words of
    a passage at most ``slop`` places off).
    """
    index, parts, part = build_index(docs, window + slop), [], []
    for item in benchmark.select("item_id", F.col("text").cast("string")).toLocalIterator():
        part.append(item)
        if len(part) == ITEMS_AT_ONCE:
            parts.append(search(index, part, window, slop))
            part = []
    if part or not parts:
        parts.append(search(index, part, window, slop))
    found = reduce(DataFrame.unionByName, parts)
    if len(parts) > 1:
        joined = {c: F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near_items")}
        found = found.groupBy("block", "place", "doc_id", "n_words").agg(*joined.values())
    covered = F.aggregate(F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")), lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"), (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["first"]))).alias("n")), lambda a: a["n"])
    return found.select("doc_id", "n_words", covered.alias("n_hit"), *(F.array_sort(F.array_distinct(c)).alias(c) for c in ("items", "near_items")))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, how many of its words repeat passages of benchmark items, and which items."""
    found = contaminated_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))
