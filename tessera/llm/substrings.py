"""Remove long strings that an earlier document already has, to the byte.

Strings of ``length`` bytes that are equal also have the same smallest gram in them
(their anchor). Only anchors seen in two documents or more can belong to a repeat, so
the text around the others is left alone. Around the rest, stretches of text are sent
to the shard of their anchor, where all equal strings meet. Each shard sorts its
suffixes word by word, going on only with those that are still tied, and reads off
the ranks which suffixes share ``length`` bytes and the smallest document that has them.

Texts and stretches travel packed and compressed, many to a row. Copies of a whole text
are settled by its fingerprint beforehand, so a text that many documents have is
looked into once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bytewords import PIECE_BYTES, mix, pieces, prefix_hashes, utf8
from tessera.llm.neardup import deal_tokens, document_bucket, find_shared, runs, unpack
from tessera.llm.storage import written
from tessera.session import shuffle_partitions
from tessera.sources.tables import read_table

GRAM = 20
#: Bytes of text in each part, which a task holds in memory.
PART_BYTES = 16 << 20
#: Shards for each part of the texts; a shard's suffixes are sorted in memory.
SHARDS = 8
PACKED_TEXTS = "bucket int, docs binary, sizes binary, texts binary"
PACKED_STRETCHES = "shard int, docs binary, offsets binary, which binary, sizes binary, texts binary"
PACKED_SPANS = "bucket int, docs binary, firsts binary, ends binary"


def anchors(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first, last, anchor) of runs of string starts that have one anchor.

    Every ``length``-byte string inside a text belongs to one run; first and last are
    places in ``data``.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.astype(np.uint64)
    p, down = prefix_hashes(data)
    grams = (p[GRAM:] - p[:-GRAM]) * down[: len(data) - GRAM + 1]
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - GRAM + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(data) - length + 1], least[width - span :][: len(data) - length + 1])
    # a run begins where the place of the anchor changes and where a text begins
    new = np.ones(len(least), bool)
    np.not_equal(least[1:], least[:-1], out=new[1:])
    new[at[at < len(new)]] = True
    first = np.flatnonzero(new)
    text = np.searchsorted(at, first, "right") - 1
    last = np.minimum(np.append(first[1:], len(new)) - 1, at[1:][text] - length)
    inside = first <= last
    text, first, last = text[inside], first[inside], last[inside]
    return text, first, last, mix(grams[(least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)])


def rank_suffixes(data: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """For each place in ``start``, the rank of the ``length`` bytes from there: equal strings, equal ranks."""
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    word = lambda places: words[places].view(">u8").ravel().astype(np.uint64)
    key = word(start)
    order = np.argsort(key)
    new = np.ones(len(order), bool)
    new[1:] = np.diff(key[order]) != 0
    # the last word ends where the string does, and may overlap the one before
    for depth in (*range(8, length - 8, 8), length - 8):
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        group, key = np.cumsum(new)[tied], word(start[order[tied]] + depth)
        finer = np.lexsort((key, group))
        order[tied], key = order[tied][finer], key[finer]
        new[tied[1:]] |= np.diff(key) != 0
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new) - 1
    return rank


def _squeezed(data: bytes) -> bytes:
    """Compressed, after its length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _restored(column: pa.ChunkedArray) -> np.ndarray:
    packed = [v.as_py() for v in column]
    return np.frombuffer(b"".join(pa.decompress(v[8:], int.from_bytes(v[:8], "little"), "zstd", asbytes=True) for v in packed), np.uint8)


def _places(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _slices(data: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of several slices end to end."""
    at = _places(sizes)
    return data[np.repeat(begin - at[:-1], sizes) + np.arange(at[-1])]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in pieces(batches):
        data, at = utf8(rows.column("text"))
        whole = data.tobytes()
        prints = [hashlib.blake2b(whole[a:b], digest_size=16).digest() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "print": pa.array(prints, pa.binary()), "size": np.diff(at)})


def _pack_texts(parts: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches, limit=16 << 20):
            data, at = utf8(rows.column("text"))
            ids = rows.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            bucket = document_bucket(ids, parts)
            order = np.argsort(bucket, kind="stable")
            for b, own in zip(*runs(bucket[order], order)):
                sizes = np.diff(at)[own]
                yield pa.RecordBatch.from_pylist([{"bucket": int(b), "docs": ids[own].tobytes(), "sizes": sizes.tobytes(), "texts": _squeezed(_slices(data, at[own], sizes).tobytes())}],
                                                 pa.schema([("bucket", pa.int32()), ("docs", pa.binary()), ("sizes", pa.binary()), ("texts", pa.binary())]))

    return pack


def _stretches(parts: int, length: int):
    """Of a bucket's texts, the stretches around shared anchors, dealt to the anchors' shards."""

    def deal(flagged: pa.Table, texts: pa.Table) -> pa.Table:
        ids, at, data = unpack(texts, "docs", np.int64), _places(unpack(texts, "sizes", np.int64)), _restored(texts.column("texts"))
        tokens = [len(t.as_py()) // 4 for t in flagged.column("tokens")]
        known = unpack(flagged, "tokens", np.uint32).astype(np.uint64) | np.repeat(flagged.column("part").to_numpy().astype(np.uint64), tokens) << np.uint64(32)
        owner = np.repeat(unpack(flagged, "docs", np.int64), unpack(flagged, "counts", np.uint32))
        copies = owner[np.repeat(flagged.column("part").to_numpy() < 0, tokens)]
        known = np.sort(mix(known ^ mix(owner.view(np.uint64))))
        copies = np.unique(copies)
        out, begin = [], 0
        while begin < len(ids):
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + PIECE_BYTES, "right")) - 1)
            own, places = data[at[begin] : at[end]], at[begin : end + 1] - at[begin]
            text, first, last, anchor = anchors(own, places, length)
            token = anchor & np.uint64(0xFFFFFFFF) | (anchor >> np.uint64(32)) % np.uint64(parts) << np.uint64(32)
            doc = ids[begin:end][text]
            kept = _among(mix(token ^ mix(doc.view(np.uint64))), known) & ~_among(doc, copies)
            text, first, last, anchor, doc = text[kept], first[kept], last[kept], anchor[kept], doc[kept]
            shard = (mix(anchor) % np.uint64(SHARDS * parts)).astype(np.int32)
            key = stretch_keys(own, first, last + length)
            order = np.lexsort((key, shard))
            for s, rows in zip(*runs(shard[order], order)):
                # equal stretches are sent once
                _, lead, which = np.unique(key[rows], return_index=True, return_inverse=True)
                sizes = (last + length - first)[rows][lead]
                out.append({"shard": int(s), "docs": doc[rows].tobytes(), "offsets": (first - places[text])[rows].tobytes(), "which": which.astype(np.int64).tobytes(),
                            "sizes": sizes.tobytes(), "texts": _squeezed(_slices(own, first[rows][lead], sizes).tobytes())})
            begin = end
        return pa.Table.from_pylist(out, pa.schema([("shard", pa.int32()), *((c, pa.binary()) for c in ("docs", "offsets", "which", "sizes", "texts"))]))

    return deal


def stretch_keys(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    p, down = prefix_hashes(data)
    return mix((p[end] - p[first]) * down[first] + (end - first).astype(np.uint64))


def _match(parts: int, length: int):
    """Of one shard's stretches, the spans whose strings a smaller document has, dealt back to their documents."""

    def match(table: pa.Table) -> pa.Table:
        doc, offset = unpack(table, "docs", np.int64), unpack(table, "offsets", np.int64)
        counts = [len(v.as_py()) // 8 for v in table.column("sizes")]
        which = unpack(table, "which", np.int64) + np.repeat(_places(np.array(counts))[:-1], [len(v.as_py()) // 8 for v in table.column("docs")])
        data, sizes = _restored(table.column("texts")), unpack(table, "sizes", np.int64)
        at = _places(sizes)
        _, lead, same = np.unique(stretch_keys(data, at[:-1], at[1:]), return_index=True, return_inverse=True)
        which = same[which]
        data, at = _slices(data, at[lead], sizes[lead]), _places(sizes[lead])
        smallest = np.full(len(lead), np.iinfo(np.int64).max)
        np.minimum.at(smallest, which, doc)
        # the strings of each distinct stretch, and the first document that has them
        n = np.diff(at) - length + 1
        strings, owner = _places(n), np.repeat(np.arange(len(lead)), n)
        rank = rank_suffixes(data, np.arange(len(owner)) + (at[:-1] - strings[:-1])[owner], length)
        first_doc = np.full(len(rank), np.iinfo(np.int64).max)
        np.minimum.at(first_doc, rank, smallest[owner])
        # each document's strings, against the first document that has them
        row = np.repeat(np.arange(len(doc)), n[which])
        within = np.arange(len(row)) - np.repeat(_places(n[which])[:-1], n[which])
        gone = first_doc[rank][strings[which][row] + within] < doc[row]
        row, within = row[gone], within[gone]
        new = np.ones(len(row), bool)
        new[1:] = (np.diff(row) != 0) | (np.diff(within) != 1)
        closing = np.ones(len(row), bool)
        closing[:-1] = new[1:]
        ids, first, end = doc[row[new]], (offset[row] + within)[new], (offset[row] + within)[closing] + length
        bucket = document_bucket(ids, parts)
        order = np.argsort(bucket, kind="stable")
        return pa.Table.from_pylist([{"bucket": int(b), "docs": ids[o].tobytes(), "firsts": first[o].tobytes(), "ends": end[o].tobytes()} for b, o in zip(*runs(bucket[order], order))],
                                    pa.schema([("bucket", pa.int32()), ("docs", pa.binary()), ("firsts", pa.binary()), ("ends", pa.binary())]))

    return match


def _cut(length: int):
    """A bucket's texts without their spans."""

    def cut(spans: pa.Table, texts: pa.Table) -> pa.Table:
        ids, at, data = unpack(texts, "docs", np.int64), _places(unpack(texts, "sizes", np.int64)), _restored(texts.column("texts")).tobytes()
        doc, first, end = (unpack(spans, c, np.int64) for c in ("docs", "firsts", "ends"))
        order = np.lexsort((first, doc))
        doc, first, end = doc[order], first[order].tolist(), end[order].tolist()
        low, high = np.searchsorted(doc, ids), np.searchsorted(doc, ids, "right")
        out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for k in range(len(ids)):
            text, kept, done, n_spans = data[at[k] : at[k + 1]], [], 0, 0
            for a, b in zip(first[low[k] : high[k]], end[low[k] : high[k]]):
                # a copy of a whole text is one span without an end
                b = len(text) if b < 0 else b
                if b - a < length:
                    continue
                if a > done or not n_spans:
                    kept.append(text[done:a])
                    n_spans += 1
                done = max(done, b)
            left = b"".join([*kept, text[done:]])
            for name, value in zip(out, (len(text), len(text) - len(left), n_spans, left)):
                out[name].append(value)
        return pa.table({"doc_id": ids, **out}, pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")), ("kept", pa.binary())]))

    return cut


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Drop from each text (doc_id, text) every byte of a ``length``-byte string that a document of a smaller id has.

    Strings are judged on the texts as they came. A null or short text stays as it is,
    and a row without an id neither loses bytes nor takes them from others; rows that
    share an id take none from each other. Returns a row per row: doc_id, n_bytes,
    n_removed, n_spans and kept, the remaining bytes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = docs.filter("doc_id is not null")
    prints = written(known.mapInArrow(_fingerprints, "doc_id bigint, print binary, size bigint"), "fingerprints")
    # parts keep their size however large the corpus is
    parts = max(64, shuffle_partitions(docs.sparkSession), (prints.agg(F.sum("size")).first()[0] or 0) // PART_BYTES)

    def anchor_tokens(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        text, _, _, anchor = anchors(*utf8(rows.column("text")), length)
        return text, anchor

    @F.arrow_udf("int")
    def bucket(ids: pa.Array) -> pa.Array:
        return pa.array(document_bucket(ids.to_numpy(zero_copy_only=False).astype(np.int64), parts))

    @F.arrow_udf("binary")
    def packed(ids: pa.Array) -> pa.Array:
        return pa.array([i.to_bytes(8, "little", signed=True) for i in ids.to_pylist()], pa.binary())

    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).filter("first_id < last_id")
    copies = written(prints.join(firsts, "print").filter("doc_id > first_id").select(bucket("doc_id").alias("bucket"), packed("doc_id").alias("docs")).distinct(), "copies")

    dealt = known.mapInArrow(deal_tokens(anchor_tokens, parts), "part int, docs binary, counts binary, tokens binary")
    shared = dealt.groupBy("part").applyInArrow(find_shared(parts), "bucket int, part int, docs binary, counts binary, tokens binary, ranks binary").drop("ranks")
    one = F.lit(b"\x01\x00\x00\x00")
    flagged = shared.unionByName(copies.select("bucket", F.lit(-1).alias("part"), "docs", one.alias("counts"), one.alias("tokens")))
    texts = known.mapInArrow(_pack_texts(parts), PACKED_TEXTS)
    stretches = flagged.groupBy("bucket").cogroup(texts.groupBy("bucket")).applyInArrow(_stretches(parts, length), PACKED_STRETCHES)
    spans = stretches.groupBy("shard").applyInArrow(_match(parts, length), PACKED_SPANS)
    zero, open_end = F.lit(b"\x00" * 8), F.lit(b"\xff" * 8)
    spans = spans.unionByName(copies.select("bucket", "docs", zero.alias("firsts"), open_end.alias("ends")))
    left = spans.groupBy("bucket").cogroup(texts.groupBy("bucket")).applyInArrow(_cut(length), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    text, none = F.coalesce("text", F.lit("")), F.lit(0).cast("long")
    nameless = docs.filter("doc_id is null").select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), text.cast("binary").alias("kept"))
    return left.unionByName(nameless)


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What removing 50-byte strings of earlier documents leaves of every document."""
    left = remove_repeats(read_table(spark, tables, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
