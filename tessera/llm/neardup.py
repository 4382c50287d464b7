"""Group documents whose five-word shingle sets have a Jaccard similarity of 0.75 or more.

Two such sets must share tokens among the rarest ones of each (its prefix). The
corpus is read once to count in how many documents each shingle occurs; shingles
travel packed as arrays, not as rows. Documents with too few shared shingles to have
any partner leave at once. The rest choose how far to lengthen their prefix: a longer
one costs more postings, but a partner must then share more of it, which leaves fewer
pairs to verify. Groups of many alike documents aren't spelled out as pairs: documents
are first linked to pivots, and only pairs that no chain of links joins yet are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bytewords import NOT_SPACE, find_words, mix, pieces, utf8, windows
from tessera.llm.components import components
from tessera.llm.storage import temporary, written
from tessera.session import shuffle_partitions
from tessera.sources.tables import read_table

WORDS = 5
PERCENT = 75
#: The longest extension of a prefix, and the cost of verifying a pair in postings read.
MOST_SHARED, VERIFY_COST = 8, 4


def shingle_sets(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct shingles of each text, in that order. A shorter text is one shingle."""
    words = find_words(*utf8(rows.column("text")), NOT_SPACE)
    first, h = windows(words, WORDS)
    text = words.text[first]
    counts = np.bincount(words.text, minlength=rows.num_rows)
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    begin = np.cumsum(counts) - counts
    whole = [int(mix(np.array([hash((*words.hash[begin[t] : begin[t] + counts[t]].tolist(),)) & (1 << 64) - 1], np.uint64))[0]) for t in short]
    text, h = np.concatenate([text, short]), np.concatenate([h, np.array(whole, np.uint64)])
    order = np.lexsort((h, text))
    text, h = text[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return text[new], h[new]


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and fingerprint of each document's shingle set."""
    for rows in pieces(batches):
        text, h = shingle_sets(rows)
        at = np.searchsorted(text, np.arange(rows.num_rows + 1))
        total = lambda v: np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(v)])[at]).view(np.int64)
        yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "n_shingles": np.diff(at), "print_a": total(h), "print_b": total(mix(h))})


def deal_tokens(find: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], parts: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tokens by part, packed: which documents, how many of each, and the rest of the hashes.

    ``find`` gives (text, hash) of the tokens of some rows, in text order.
    """

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches, limit=8 << 20):
            ids, texts, hashes, first = rows.column("doc_id").to_numpy(zero_copy_only=False), [], [], 0
            for part in pieces([rows]):
                text, h = find(part)
                texts.append(text + first)
                hashes.append(h)
                first += part.num_rows
            yield from _packed(ids, np.concatenate(texts), np.concatenate(hashes), parts)

    return deal


def _packed(ids: np.ndarray, text: np.ndarray, h: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    part = ((h >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    out = {"part": [], "docs": [], "counts": [], "tokens": []}
    for p, own in zip(*runs(part[order], order)):
        docs, counts = np.unique(text[own], return_counts=True)
        for name, value in zip(out, (int(p), ids[docs].astype(np.int64).tobytes(), counts.astype(np.uint32).tobytes(), h[own].astype(np.uint32).tobytes())):
            out[name].append(value)
    yield pa.RecordBatch.from_pydict({**out, "part": pa.array(out["part"], pa.int32())})


def runs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Values of each run of equal keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.split(values, starts[1:]) if len(keys) else []


def unpack(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(b.as_py(), kind) for b in table.column(name)] or [np.zeros(0, kind)])


def document_bucket(ids: np.ndarray, parts: int) -> np.ndarray:
    return (mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int32)


def find_shared(parts: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Of one part's tokens, those that occur twice or in two documents or more, dealt back to their documents."""

    def find(key: tuple, table: pa.Table) -> pa.Table:
        docs = np.repeat(unpack(table, "docs", np.int64), unpack(table, "counts", np.uint32))
        tokens = unpack(table, "tokens", np.uint32)
        order = np.argsort(tokens, kind="stable")
        new = np.flatnonzero(np.concatenate([[True], np.diff(tokens[order]) != 0])) if len(order) else np.zeros(0, np.int64)
        seen = np.diff(np.concatenate([new, [len(order)]])) if len(order) else new
        count = np.empty(len(order), np.int64)
        count[order] = np.repeat(seen, seen)
        shared = count > 1
        docs, tokens = docs[shared], tokens[shared]
        # frequency in steps of a quarter of a doubling is enough for an order
        rank = np.minimum(255, 4 * np.log2(count[shared])).astype(np.uint8)
        bucket = document_bucket(docs, parts)
        order = np.lexsort((docs, bucket))
        rows = []
        for b, own in zip(*runs(bucket[order], order)):
            ids, sizes = runs(docs[own], own)
            rows.append({"bucket": int(b), "part": key[0].as_py(), "docs": ids.tobytes(), "counts": np.array([len(s) for s in sizes], np.uint32).tobytes(),
                         "tokens": tokens[own].tobytes(), "ranks": rank[own].tobytes()})
        return pa.Table.from_pylist(rows, pa.schema([("bucket", pa.int32()), ("part", pa.int32()), *((c, pa.binary()) for c in ("docs", "counts", "tokens", "ranks"))]))

    return find


def _prefix(sizes: np.ndarray, n: int, need: int) -> tuple[int, int]:
    """(tokens in the prefix, how many of them a partner must share), the cheapest.

    ``sizes`` are the posting list lengths of a document's shared tokens, rarest first.
    Costs are those of meeting partners of its own size: each posting read, and the
    pairs to verify, as at most their sum over l documents can share l tokens.
    """
    shared = np.arange(1, min(MOST_SHARED, need) + 1)
    alike = max(0, len(sizes) - -(-2 * PERCENT * n // (100 + PERCENT)))
    postings = np.cumsum(sizes)[np.minimum(alike + shared, len(sizes)) - 1]
    best = int(np.argmin(postings + VERIFY_COST * postings / shared))
    return len(sizes) - need + 1 + best, best + 1


def _choose_prefixes(left: pa.Table, right: pa.Table) -> pa.Table:
    """Documents that can have a partner, with their shared tokens, rarest first, and their prefix."""
    docs = np.repeat(unpack(left, "docs", np.int64), unpack(left, "counts", np.uint32))
    parts = [len(b.as_py()) // 4 for b in left.column("tokens")]
    tokens = unpack(left, "tokens", np.uint32).astype(np.int64) | np.repeat(left.column("part").to_numpy().astype(np.int64), parts) << 32
    rank = unpack(left, "ranks", np.uint8)
    size = dict(zip(right.column("doc_id").to_pylist(), right.column("n_shingles").to_pylist()))
    order = np.lexsort((tokens, rank, docs))
    rows = []
    for doc, own in zip(*runs(docs[order], order)):
        n = size.get(int(doc), 0)
        need = -(-PERCENT * n // 100)
        if n and len(own) >= need:
            prefix, shared = _prefix(2.0 ** (rank[own] / 4), n, need)
            rows.append({"doc_id": int(doc), "n": n, "tokens": tokens[own], "prefix": prefix, "shared": shared, "alone": n - len(own)})
    return pa.Table.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("tokens", pa.list_(pa.int64())), ("prefix", pa.int32()), ("shared", pa.int32()), ("alone", pa.int64())]))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (a, b) of documents whose sets are similar enough."""
    side = lambda c: sets.select(F.col("doc_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("tokens").alias(f"tokens_{c}"))
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", common.alias("common"))
    return both.filter(100 * F.col("common") >= PERCENT * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _merged(postings: DataFrame) -> DataFrame:
    """Postings with one token for all that occur in the same documents, and their number as its weight.

    A passage that many documents share would otherwise bring them together once for each of its shingles.
    """
    lists = postings.groupBy("token").agg(F.count("*").alias("found"), F.bit_xor(F.xxhash64("doc_id")).alias("print"), F.bit_xor(F.hash("doc_id")).alias("check"))
    names = lists.filter("found > 1").select("token", "found", F.xxhash64("found", "print", "check").alias("list"))
    return postings.join(names, "token").groupBy("doc_id", F.col("list").alias("token")).agg(
        F.first("n").alias("n"), F.first("shared").alias("shared"), F.min("place").alias("place"), F.first("found").alias("found"), F.count("*").alias("weight"))


def _grouped(postings: DataFrame, links: DataFrame | None) -> DataFrame:
    """Postings with the component that their document is known to belong to, where tokens still meet others."""
    if links is None:
        known = postings.withColumn("component", F.col("doc_id"))
    else:
        known = postings.join(links.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    sizes = known.groupBy("token", "component").agg(F.count("*").alias("members"), F.min("doc_id").alias("first"))
    mixed = sizes.groupBy("token").agg(F.count("*").alias("met"), F.min("first").alias("pivot"), F.max_by("component", F.struct("members", "component")).alias("main"))
    return known.join(mixed.filter("met > 1").drop("met"), "token")


def _hubs(postings: DataFrame) -> DataFrame:
    """Postings with the document at their token that meets most others, which is likely the middle of its group."""
    reach = postings.groupBy("doc_id").agg(F.sum(F.col("weight") * F.col("found")).alias("reach"))
    hubs = postings.join(reach, "doc_id").groupBy("token").agg(F.max_by("doc_id", F.struct("reach", "doc_id")).alias("hub"))
    return postings.join(hubs, "token").filter("doc_id != hub")


def _nearest(met: DataFrame, pivot: str) -> DataFrame:
    """Each document (a) with the one in column ``pivot`` that it shares most shingles with (b)."""
    meeting = met.groupBy("doc_id", F.col(pivot).alias("b")).agg(F.sum("weight").alias("common"))
    return meeting.groupBy("doc_id").agg(F.max_by("b", F.struct("common", "b")).alias("b")).select(F.col("doc_id").alias("a"), "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates of each document (doc_id, text).

    Returns a row per row: doc_id, n_shingles, component_id, the smallest doc_id that
    links lead to. A null or empty text, or one of spaces, has no shingles and no
    links. Rows that share an id should be copies; one without an id gets no links but
    to equal texts. Words keep their case but for A-Z.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    measured = written(docs.mapInArrow(_measure, "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint"), "shingle-counts")
    alike = measured.filter("n_shingles > 0").groupBy("print_a", "print_b", "n_shingles").agg(F.min("doc_id").alias("root"))
    roots = alike.filter("root is not null").select(F.col("root").alias("doc_id"), "n_shingles")

    parts = max(64, shuffle_partitions(docs.sparkSession))
    dealt = docs.filter("doc_id is not null").mapInArrow(deal_tokens(shingle_sets, parts), "part int, docs binary, counts binary, tokens binary")
    shared = dealt.groupBy("part").applyInArrow(find_shared(parts), "bucket int, part int, docs binary, counts binary, tokens binary, ranks binary")

    @F.arrow_udf("int")
    def bucket(ids: pa.Array) -> pa.Array:
        return pa.array(document_bucket(ids.to_numpy(zero_copy_only=False).astype(np.int64), parts))

    with temporary(docs.sparkSession) as keep:
        sets = keep(shared.groupBy("bucket").cogroup(roots.withColumn("bucket", bucket("doc_id")).groupBy("bucket")).applyInArrow(
            _choose_prefixes, "doc_id bigint, n bigint, tokens array<bigint>, prefix int, shared int, alone bigint"), "shingle-sets")
        # a token's place counts the shingles of this document alone, which come first in its order
        postings = keep(_merged(sets.select("doc_id", "n", "shared", "alone", F.posexplode(F.slice("tokens", F.lit(1), F.col("prefix"))).alias("place", "token"))
                                   .withColumn("place", F.col("place") + F.col("alone")).drop("alone")), "postings")

        # each document to the first and to the best connected one that it shares most with
        near = _nearest(_grouped(postings, None).filter("doc_id > pivot"), "pivot").unionByName(_nearest(_hubs(postings), "hub")).distinct()
        links = keep(verified(near, sets), "pivot-links")

        # then whatever pairs no links join yet: of the documents at a token, all but its main component meet the others
        known = keep(_grouped(postings, components(links)).drop("pivot", "found"), "open-postings")
        few = known.filter("component != main").select("token", *(F.col(c).alias(f"{c}_a") for c in ("doc_id", "n", "shared", "place", "component")))
        # two sets of these sizes need so many common shingles, and so share enough of them this early in both
        common = F.ceil(PERCENT * (F.col("n") + F.col("n_a")) / (100 + PERCENT))
        least = F.least("shared", "shared_a")
        # of the shingles that a token stands for, at most so many come as early
        early = F.least("weight", F.col("n") - common + least - F.col("place"), F.col("n_a") - common + least - F.col("place_a"))
        met = few.join(known, "token").filter(
            (F.col("component_a") != F.col("component")) & ((F.col("component") == F.col("main")) | (F.col("doc_id_a") < F.col("doc_id")))
            & (100 * F.least("n", "n_a") >= PERCENT * F.greatest("n", "n_a"))
            & (early > 0))
        enough = (met.groupBy(F.least("doc_id_a", "doc_id").alias("a"), F.greatest("doc_id_a", "doc_id").alias("b"), least.alias("least"))
                  .agg(F.sum(early).alias("count")).filter("count >= least").select("a", "b"))
        groups = components(links.unionByName(verified(enough, sets)))

    return (measured.join(alike, ["print_a", "print_b", "n_shingles"], "left").join(groups, F.col("root") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "root", "doc_id").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables, "documents"))
