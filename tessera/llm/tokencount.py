"""Count the tokens of texts with a byte-pair vocabulary compiled to a transducer.

The vocabulary's merge rules say which two tokens may stand next to each other. That
makes the tokens of a word a function of its prefixes: each prefix ends in exactly one
token, found from the tokens that end earlier prefixes. The little that later letters
can depend on is a state; reading a letter leads to one next state and emits how many
tokens the longer prefix has more. States and transitions are compiled when a text
first needs them, and kept.

Texts are cut into chunks that are read side by side. What a chunk does is a map from
the state before it to the state after it and a number of tokens. From its first word
end on, that map is the same for every state before it, so all chunks are read at once
from there; their heads follow when the scan over the maps has told their states.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.quality import per_text
from tessera.sources.tables import read_table

#: Marks a byte that ends a word: it has symbols and tokens of its own.
LAST = 256
CHUNK = 128
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_WHITE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
#: First and last of the letters and numbers that came with Unicode 16, which Python's tables may lack.
_NEW_LETTERS = ((0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7D2, 0xA7D2), (0xA7D4, 0xA7D4), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65),
                (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
                (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF),
                (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0))
_NEW_NUMBERS = ((0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA))
#: Lower case that differs from Python's: no final sigma, and two capitals of Unicode 16.
_LOWER = {"\u03a3": "\u03c3", "\ua7cb": "\u0264", "\ua7dc": "\u019b"}


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """White space, letter, number or other, for every code point."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    for kind, ranges in ((_LETTER, _NEW_LETTERS), (_NUMBER, _NEW_NUMBERS)):
        for first, last in ranges:
            table[first : last + 1] = kind
    table[list(_WHITE)] = _SPACE
    return table


def word_symbols(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, character) of the words of a lower-case text: their bytes, the last of each marked.

    Words are runs of letters, single digits, runs of other characters, and the
    endings 's 't 'm 'd 're 've 'll where nothing but their apostrophe comes before.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = character_classes()[points]
    ends = np.ones(len(points), bool)
    ends[:-1] = (kind[1:] != kind[:-1]) | (kind[:-1] == _NUMBER)
    at = np.flatnonzero((points == 0x27) & ends & np.concatenate([[True], ends[:-1]])) if len(points) else []
    for k in at:
        tail = text[k + 1 : k + 3]
        size = 1 if tail[:1] in ("s", "t", "m", "d") else 2 if tail in ("re", "ve", "ll") else 0
        if size:
            ends[k : k + size] = False
            ends[k + size] = True
    width = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    symbols = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.int64)
    symbols[np.cumsum(width)[ends] - 1] += LAST
    kept = np.repeat(kind != _SPACE, width)
    return symbols[kept], np.repeat(np.arange(len(points)), width)[kept]


class Transducer:
    """A byte-pair vocabulary as a machine that reads symbols and emits token counts.

    A state lists what a later symbol could still complete: for each start of an
    unfinished token, where it stands in the vocabulary's trie, the token before it,
    and how many fewer tokens there were.
    """

    def __init__(self, spec: str) -> None:
        model = json.loads(spec)["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        rank = {a + b: k for k, (a, b) in enumerate(merges)}
        self.joined = {(ids[a], ids[b]): (rank[a + b], ids[a + b]) for a, b in merges}
        self.parts = {ids[a + b]: (rank[a + b], ids[a], ids[b]) for a, b in merges}
        byte = {c: b for b, c in _byte_characters().items()}
        self.trie, self.token, self.allowed = [{}], [-1], {}
        for text, token in ids.items():
            whole = text.endswith(suffix) and text != suffix
            letters = text[: -len(suffix)] if whole else text
            if not all(c in byte for c in letters) or token not in self.parts and len(letters) > 1:
                continue
            node = 0
            for k, c in enumerate(letters, 1):
                node = self._child(node, byte[c] + LAST * (whole and k == len(letters)))
            self.token[node] = token
        start = ((0, -1, 0),)
        self.states, self.number = [start], {start: 0}
        self.slots = 1 << 16
        self._clear()

    def _child(self, node: int, symbol: int) -> int:
        if symbol not in self.trie[node]:
            self.trie[node][symbol] = len(self.trie)
            self.trie.append({})
            self.token.append(-1)
        return self.trie[node][symbol]

    def _meets(self, a: int, b: int) -> bool:
        """Whether merging leaves token ``b`` right after token ``a``.

        Undoing merges, latest first, shows every pair that once met at their border;
        none of them may have a merge that would have come earlier than those undone.
        """
        left, right, before = a, b, (len(self.parts) + 1, 0)
        while True:
            merge = self.joined.get((left, right))
            if merge and (merge[0], 0) < before:
                return False
            undo_left, undo_right = self.parts.get(left, (-1, 0, 0)), self.parts.get(right, (-1, 0, 0))
            if undo_left[0] < 0 and undo_right[0] < 0:
                return True
            if undo_left[0] >= undo_right[0] and left != right or undo_right[0] < 0:
                before, left = (undo_left[0], 0), undo_left[2]
            else:
                before, right = (undo_right[0], 1), undo_right[1]

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """The next state, and how many tokens more there are after ``symbol``."""
        going, done = [], None
        for node, last, fewer in self.states[state]:
            child = self.trie[node].get(symbol)
            if child is None:
                continue
            token = self.token[child]
            if token >= 0 and done is None:
                if last >= 0 and (last, token) not in self.allowed:
                    self.allowed[last, token] = self._meets(last, token)
                if last < 0 or self.allowed[last, token]:
                    done = token, fewer + 1
            if self.trie[child]:
                going.append((child, last, fewer))
        token, more = done
        if symbol >= LAST:
            return 0, more
        after = (*((n, t, f - more) for n, t, f in going), (0, token, 0))
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
        return self.number[after], more

    def _clear(self) -> None:
        self.keys, self.next, self.more, self.used = np.full(self.slots, -1), np.zeros(self.slots, np.int32), np.zeros(self.slots, np.int8), 0

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        """Where each transition is kept, or the free slot where it would be."""
        at = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) & (self.slots - 1)
        off = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] >= 0))
        while len(off):
            at[off] = (at[off] + 1) & (self.slots - 1)
            off = off[(self.keys[at[off]] != keys[off]) & (self.keys[at[off]] >= 0)]
        return at

    def step(self, state: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(next states, tokens more), for many states at once."""
        keys = state * (2 * LAST) + symbol
        at = self._slot(keys)
        new = np.unique(keys[self.keys[at] < 0])
        if len(new):
            made = np.array([self._compile(*divmod(key, 2 * LAST)) for key in new.tolist()])
            if 3 * (self.used + len(new)) > self.slots:
                old = self.keys >= 0
                kept = self.keys[old], self.next[old], self.more[old]
                self.slots = 1 << int(6 * (self.used + len(new))).bit_length()
                self._clear()
                self._keep(*kept)
            self._keep(new, made[:, 0], made[:, 1])
            at = self._slot(keys)
        return self.next[at], self.more[at]

    def _keep(self, keys: np.ndarray, following: np.ndarray, more: np.ndarray) -> None:
        """Store transitions that aren't there yet; of those that want one slot, one at a time."""
        self.used += len(keys)
        while len(keys):
            at, first = np.unique(self._slot(keys), return_index=True)
            self.keys[at], self.next[at], self.more[at] = keys[first], following[first], more[first]
            keys, following, more = (np.delete(v, first) for v in (keys, following, more))

    def read(self, symbols: np.ndarray) -> np.ndarray:
        """Tokens more after each symbol of whole words, read in chunks side by side."""
        n_chunks = -(-len(symbols) // CHUNK)
        padded = np.full(n_chunks * CHUNK, LAST + ord("!"))
        padded[: len(symbols)] = symbols
        chunks = padded.reshape(n_chunks, CHUNK)
        out = np.zeros((CHUNK, n_chunks), np.int8)
        ends = chunks >= LAST
        head = np.where(ends.any(1), ends.argmax(1) + 1, CHUNK)
        by_place = np.ascontiguousarray(chunks.T)
        # the part of each map that no earlier state changes
        leaves = np.zeros(n_chunks, np.int64)
        for k in range(CHUNK):
            on = np.flatnonzero(head <= k)
            leaves[on], out[k, on] = self.step(leaves[on], by_place[k, on])
        # heads, in the order in which the states before them become known
        ready = np.flatnonzero(np.concatenate([[True], head[:-1] < CHUNK + (ends[:-1, -1])]))
        while len(ready):
            state = np.where(ready > 0, leaves[ready - 1], 0)
            for k in range(int(head[ready].max())):
                on = np.flatnonzero(head[ready] > k)
                state[on], out[k, ready[on]] = self.step(state[on], by_place[k, ready[on]])
            through = (head[ready] == CHUNK) & ~ends[ready, -1]
            leaves[ready[through]] = state[through]
            ready = ready[through] + 1
            ready = ready[ready < n_chunks]
        return out.T.reshape(-1)[: len(symbols)]


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself, or one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {**{b: chr(b) for b in plain}, **{b: chr(256 + k) for k, b in enumerate(rest)}}


@lru_cache(maxsize=1)
def compiled(spec: str) -> Transducer:
    """One transducer for all tasks of a worker, so that later texts find their transitions."""
    return Transducer(spec)


def count_tokens(texts: pa.Array, machine: Transducer, special: tuple[str, ...]) -> np.ndarray:
    """Tokens of each text. A special string counts one and parts the words around it."""
    joined, ends, extra = [], [], np.zeros(len(texts), np.int64)
    at = 0
    for k, text in enumerate(texts.to_pylist()):
        text = text or ""
        for s in special:
            if s in text:
                extra[k] += text.count(s)
                text = text.replace(s, " ")
        text = unicodedata.normalize("NFC", text)
        for upper, lower in _LOWER.items():
            text = text.replace(upper, lower)
        text = text.lower()
        joined += text, "\n"
        at += len(text) + 1
        ends.append(at)
    symbols, place = word_symbols("".join(joined))
    total = np.concatenate([[0], np.cumsum(machine.read(symbols), dtype=np.int64)])
    return np.diff(total[np.searchsorted(place, [0, *ends])]) + extra


def token_count(spec: str, text: Column) -> Column:
    """The number of tokens of each whole text (null: 0), without begin or end tokens.

    ``spec`` is the JSON of a tokenizer of this kind: lower case, white space dropped,
    byte-level pairs with a word-end suffix.
    """
    special = tuple(t["content"] for t in json.loads(spec)["added_tokens"])
    shared = SparkSession.getActiveSession().sparkContext.broadcast(spec)

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        machine = compiled(shared.value)
        return pa.array(per_text(lambda t: count_tokens(t, machine, special), texts))

    return counted(text.cast("string"))


def document_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is the vocabulary's file; by default the one in the folder TOKENIZER_DIR.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        spec = file.read()
    docs = read_table(spark, tables, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(spec, F.col("text")).alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > limit)
