"""Score documents by how well each token is predicted from both of its sides.

Tokens are words, cut to pieces where they are long; a character of a script with
three or more bytes a character is a token of its own, and so is every run of digits
or other signs. The vocabulary is every token of every document, with its count.

A small network sees the two tokens before and the two after a place and gives the
chances of the one in it; the sum of their logarithms over a text is its masked
pseudo-likelihood. The commonest tokens are symbols of the network's own. Rarer ones
share a symbol with those that end alike, and the vocabulary's counts tell how likely
each of them is among these. Hardly any window of five tokens occurs twice, so texts
are kept as rows of symbols, and the network is trained on all their windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bytewords import LOWER, mix, pieces, prefix_hashes, utf8
from tessera.llm.storage import written
from tessera.sources.tables import read_table

#: Characters of a word that make one token at most.
LETTERS = 6
#: Tokens on each side, symbols in all, and those of them that rarer tokens share by their endings.
SIDE, SYMBOLS, ENDINGS = 2, 1024, 256
#: The network first tells which group of symbols comes, then which symbol of the group.
GROUP = 32
HIDDEN = 24
_SHAPES = ((2 * SIDE * SYMBOLS, HIDDEN), (1, HIDDEN), (HIDDEN, SYMBOLS // GROUP), (1, SYMBOLS // GROUP), (SYMBOLS // GROUP, HIDDEN, GROUP), (SYMBOLS // GROUP, GROUP))
#: The copies of the network that tasks have trained are averaged in so many groups before the driver gets them.
GROUPS = 16
#: Most windows between two changes of the weights (fewer in small texts).
BATCH = 8192
#: Encoded text whose windows are mixed with each other in training.
MIXED_BYTES = 2 << 20
#: Tokens with an entry of their own in the vocabulary at most; each takes 14 bytes.
LISTED = 1 << 22

_SPACE, _LETTER, _DIGIT, _SIGN, _WIDE = range(5)


def _kinds() -> np.ndarray:
    """The kind of the character that a byte begins."""
    table = np.full(256, _SIGN, np.uint8)
    table[[0x20, *range(0x09, 0x0E)]] = _SPACE
    table[[*range(65, 91), *range(97, 123), *range(0x80, 0xE0)]] = _LETTER
    table[48:58] = _DIGIT
    table[0xE0:] = _WIDE
    return table


_KIND = _kinds()


class Vocabulary(NamedTuple):
    """The listed tokens by their hash, in order; their symbols, and their log-chances among the tokens of that symbol.

    ``other`` is the log-chance, by symbol, of a token that isn't listed, and ``spelled``
    whether it must be spelled out, as all tokens of that symbol are listed.
    """

    token: np.ndarray
    symbol: np.ndarray
    chance: np.ndarray
    other: np.ndarray
    spelled: np.ndarray


class Model(NamedTuple):
    vocabulary: Vocabulary
    weights: np.ndarray


def tokens(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, bytes, where each text's begin) of all tokens. A hash's lowest byte depends on the token's ending alone."""
    data, at = utf8(rows.column("text"))
    data = LOWER[data]
    first = np.flatnonzero((data & 0xC0) != 0x80)
    kind = _KIND[data[first]]
    begins = np.ones(len(first), bool)
    begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _WIDE)
    begins[np.searchsorted(first, at[:-1][at[:-1] < len(data)])] = True
    place = np.arange(len(first))
    within = place - np.maximum.accumulate(np.where(begins, place, 0))
    cut = np.flatnonzero(begins | (within % LETTERS == 0))
    start, end = first[cut], np.append(first[cut[1:]], len(data))
    real = kind[cut] != _SPACE
    start, end, later = start[real], end[real], within[cut[real]] > 0
    p, down = prefix_hashes(data)
    whole = mix((p[end] - p[start]) * down[start] + (end - start).astype(np.uint64) * np.uint64(2) + later)
    tail = np.maximum(start, end - 2)
    ending = mix((p[end] - p[tail]) * down[tail])
    return whole & ~np.uint64(255) | ending & np.uint64(255), end - start, np.searchsorted(start, at)


def count_tokens(docs: DataFrame) -> DataFrame:
    """(token, n) over every whole text."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, times, waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            every, where = np.unique(np.concatenate([seen, *(t for t, _ in waiting)]), return_inverse=True)
            return every, np.bincount(where, np.concatenate([times, *(n for _, n in waiting)]), len(every)).astype(np.int64)

        for rows in pieces(batches):
            waiting.append(np.unique(tokens(rows)[0], return_counts=True))
            if sum(len(t) for t, _ in waiting) > max(1 << 20, len(seen)):
                (seen, times), waiting = merged(), []
        seen, times = merged()
        for k in range(0, len(seen), 1 << 17):
            yield pa.RecordBatch.from_pydict({"token": seen[k : k + (1 << 17)].view(np.int64), "n": times[k : k + (1 << 17)]})

    return docs.select("text").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, most: int = LISTED) -> Vocabulary:
    """Give the commonest tokens symbols of their own, and the others those of their endings.

    At most ``most`` tokens are listed. The others have the lowest counts of all, so they
    hardly differ, and each gets the mean count of those with its ending.
    """
    # one row for each count that occurs
    spread = sorted(((r["n"], r["tokens"]) for r in counts.groupBy("n").agg(F.count("*").alias("tokens")).collect()), reverse=True)
    listed, least = 0, 1
    for n, tokens_ in spread:
        listed += tokens_
        if listed > most:
            least = n + 1
            break
    found = counts.filter(F.col("n") >= least).toArrow()
    token, n = found.column("token").to_numpy().view(np.uint64), found.column("n").to_numpy()
    order = np.argsort(token)
    token, n = token[order], n[order]
    symbol = (SYMBOLS - ENDINGS + (token & np.uint64(ENDINGS - 1))).astype(np.uint16)
    # symbol 0 lies outside a text
    common = np.argsort(-n, kind="stable")[: SYMBOLS - ENDINGS - 1]
    symbol[common] = np.arange(1, len(common) + 1)
    rare = symbol >= SYMBOLS - ENDINGS
    rest_n, rest = np.zeros(SYMBOLS), np.zeros(SYMBOLS)
    # one row for each ending
    for r in counts.filter(F.col("n") < least).groupBy(F.col("token").bitwiseAND(ENDINGS - 1).alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("tokens")).collect():
        rest_n[SYMBOLS - ENDINGS + r["ending"]], rest[SYMBOLS - ENDINGS + r["ending"]] = r["n"], r["tokens"]
    # as many new tokens are expected as there have been different ones
    kinds = np.maximum(1, np.bincount(symbol[rare], minlength=SYMBOLS) + rest)
    whole = np.bincount(symbol[rare], n[rare], SYMBOLS) + rest_n + kinds
    other = np.where(rest > 0, rest_n / np.maximum(rest, 1), kinds) / whole
    return Vocabulary(token, symbol, np.where(rare, np.log(n / whole[symbol]), 0).astype(np.float32), np.log(other), rest == 0)


def encode(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """doc_id, symbols (two bytes each), and the summed log-chances of the tokens among those of their symbols."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(known))

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Vocabulary(*shared.value)
        for rows in pieces(batches):
            token, size, at = tokens(rows)
            each, back = np.unique(token, return_inverse=True)
            where = np.minimum(np.searchsorted(own.token, each), max(0, len(own.token) - 1))
            found = own.token[where] == each if len(own.token) else np.zeros(len(each), bool)
            symbol = (SYMBOLS - ENDINGS + (each & np.uint64(ENDINGS - 1))).astype(np.uint16)
            chance, spelled = own.other[symbol], own.spelled[symbol] & ~found
            symbol[found], chance[found] = own.symbol[where[found]], own.chance[where[found]]
            # each byte of a token that is spelled out is as likely as any other
            chance = chance[back] - np.where(spelled[back], size * np.log(256), 0)
            total = np.concatenate([[0], np.cumsum(chance)])[at]
            symbols = pa.Array.from_buffers(pa.large_binary(), rows.num_rows, [None, pa.py_buffer((2 * at).astype(np.int64)), pa.py_buffer(symbol[back])])
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "symbols": symbols.cast(pa.binary()), "among": np.diff(total)})

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id bigint, symbols binary, among double")


def windows(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols around each place, the symbol in it, where each text's begin)."""
    texts = rows.column("symbols").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) // 2
    own = np.frombuffer(data, np.uint16)[at[0] : at[-1]] if data is not None and data.size else np.zeros(0, np.uint16)
    at = at - at[0]
    place = np.arange(len(own)) + SIDE * (1 + np.repeat(np.arange(len(texts)), np.diff(at)))
    padded = np.zeros(len(own) + SIDE * (len(texts) + 1), np.uint16)
    padded[place] = own
    return np.stack([padded[place + k] for k in range(-SIDE, SIDE + 1) if k]), own, at


def _unpacked(weights: np.ndarray) -> list[np.ndarray]:
    sizes = np.cumsum([np.prod(s) for s in _SHAPES])
    return [part.reshape(shape) for part, shape in zip(np.split(weights, sizes[:-1]), _SHAPES)]


def _settle(out: np.ndarray, each: np.ndarray, member: np.ndarray) -> np.ndarray:
    """The log-chance of each row's member; ``out`` is turned in place from scores to the gradient of the log-loss."""
    out -= out.max(1, keepdims=True)
    found = out[each, member]
    np.exp(out, out=out)
    total = out @ np.ones((out.shape[1], 1), out.dtype)
    out /= total
    out[each, member] -= 1
    return found - np.log(total[:, 0])


def predict(weights: np.ndarray, around: np.ndarray, own: np.ndarray, slope: np.ndarray | None = None) -> np.ndarray:
    """The log-chance of each place's symbol. Places come in the order of their symbols.

    The gradient of the mean log-loss is written to ``slope``, if given.
    """
    first, bias, groups, group_base, inner, inner_base = _unpacked(weights)
    hidden = np.repeat(bias, len(own), 0)
    for k, symbols in enumerate(around):
        hidden += first[k * SYMBOLS : (k + 1) * SYMBOLS].take(symbols, 0)
    np.tanh(hidden, out=hidden)
    each, group, member = np.arange(len(own)), own // GROUP, own % GROUP
    off = hidden @ groups
    off += group_base
    found = _settle(off, each, group)
    if slope is not None:
        d_first, d_bias, d_groups, d_group_base, d_inner, d_inner_base = _unpacked(slope)
        slope[:] = 0
        d_groups += hidden.T @ off
        d_group_base += off.sum(0)
        back = off @ groups.T
    ends = np.searchsorted(group, np.arange(SYMBOLS // GROUP + 1))
    for g in np.flatnonzero(np.diff(ends)):
        part = slice(ends[g], ends[g + 1])
        off = hidden[part] @ inner[g]
        off += inner_base[g]
        found[part] += _settle(off, each[: len(off)], member[part])
        if slope is not None:
            d_inner[g] = hidden[part].T @ off
            d_inner_base[g] = off.sum(0)
            back[part] += off @ inner[g].T
    if slope is not None:
        back *= 1 - hidden**2
        d_bias += back.sum(0)
        for k, symbols in enumerate(around):
            order = np.argsort(symbols, kind="stable")
            ranked = symbols[order]
            starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
            d_first[k * SYMBOLS + ranked[starts].astype(np.int64)] = np.add.reduceat(back[order], starts)
        slope /= len(own)
    return found


def fit(weights: np.ndarray, batches: Iterable[pa.RecordBatch], rate: float) -> tuple[np.ndarray, int]:
    """(weights, places read) after Adam's steps over all windows of some texts, mixed within each piece."""
    weights, slope, rng = weights.copy(), np.zeros_like(weights), np.random.default_rng(0)
    mean, square, step, read = np.zeros_like(weights), np.zeros_like(weights), 0, 0
    for rows in pieces(batches, "symbols", MIXED_BYTES):
        around, own, _ = windows(rows)
        mixed, size = rng.permutation(len(own)), min(BATCH, max(256, len(own) // 32))
        for k in range(0, len(own), size):
            chosen = mixed[k : k + size]
            chosen = chosen[np.argsort(own[chosen], kind="stable")]
            predict(weights, around[:, chosen], own[chosen], slope)
            step += 1
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weights -= np.float32(rate / (1 - 0.9**step) * np.sqrt(1 - 0.99**step)) * mean / (np.sqrt(square) + np.float32(1e-8))
        read += len(own)
    return weights, read


def fit_network(texts: DataFrame, steps: int = 8, passes: int = 1, rate: float = 0.01, seed: int = 0) -> np.ndarray:
    """The network's weights after training on all windows of encoded texts.

    In each of ``steps`` rounds, every task fits a copy of the network to its own texts, and
    the mean of the copies goes on. The texts are dealt out over the rounds in such a way
    that each is read ``passes`` times, however large the corpus is.
    """
    if not 1 <= passes <= steps:
        raise ValueError("passes must be from 1 to steps")
    rng = np.random.default_rng(seed)
    weights = np.concatenate([rng.normal(0, 0.1, np.prod(s)) if k % 2 == 0 else np.zeros(np.prod(s)) for k, s in enumerate(_SHAPES)]).astype(np.float32)
    average = lambda copies: (np.average([np.frombuffer(w, np.float32) for w, _ in copies], 0, [n for _, n in copies]).astype(np.float32), sum(n for _, n in copies))

    def averaged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean = None
        for w, n in ((w, n) for b in batches for w, n in zip(b.column("weights").to_pylist(), b.column("read").to_pylist())):
            mean = average([(w, n)] if mean is None else [(mean[0].tobytes(), mean[1]), (w, n)])
        if mean:
            yield pa.RecordBatch.from_pydict({"weights": [mean[0].tobytes()], "read": [mean[1]]})

    schema = "weights binary, read bigint"
    for step in range(steps):

        def fitted(batches: Iterable[pa.RecordBatch], weights: np.ndarray = weights, rate: float = rate * (1 - step / steps)) -> Iterator[pa.RecordBatch]:
            own, read = fit(weights, batches, rate)
            if read:
                yield pa.RecordBatch.from_pydict({"weights": [own.tobytes()], "read": [read]})

        turn = F.pmod(F.pmod(F.xxhash64("symbols"), F.lit(steps)) - step * passes, F.lit(steps))
        copies = texts.filter(turn < passes).select("symbols").mapInArrow(fitted, schema)
        found = copies.repartition(GROUPS).mapInArrow(averaged, schema).collect()
        if found:
            weights, _ = average([(r["weights"], r["read"]) for r in found])
    return weights


def train(docs: DataFrame, steps: int = 8, passes: int = 1) -> tuple[Model, DataFrame]:
    """(model, encoded texts) after counting all tokens of ``docs`` and fitting the network to all their windows."""
    known = vocabulary(written(count_tokens(docs), "token-counts"))
    texts = written(encode(docs, known), "encoded-texts")
    return Model(known, fit_network(texts, steps, passes)), texts


def score_encoded(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """``score`` for texts that are encoded already."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches, "symbols", 1 << 18):
            around, own, at = windows(rows)
            found, order = np.zeros(len(own) + 1), np.argsort(own, kind="stable")
            found[1 + order] = predict(weights, around[:, order], own[order])
            total = np.diff(np.cumsum(found)[at]) + rows.column("among").to_numpy()
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "n_tokens": np.diff(at), "log_likelihood": total})

    found = texts.mapInArrow(scored, "doc_id bigint, n_tokens bigint, log_likelihood double")
    return found.withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, log_likelihood and its mean of each whole text.

    A null or empty text has no tokens, a log-likelihood of 0 and a null mean.
    """
    return score_encoded(encode(docs, model.vocabulary), model.weights)


def pseudo_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Train on all documents, and score each of them."""
    model, texts = train(read_table(spark, tables, "documents"))
    return score_encoded(texts, model.weights)
