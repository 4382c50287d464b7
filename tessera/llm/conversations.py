"""Repair of conversations whose turns are lost, repeated, cut short or out of order.

A sound conversation is an optional system turn and then pairs of a user and an assistant
turn, or nothing at all. Every other one is made sound by the cheapest edits: keep a turn,
give it another role, delete it, or insert an empty one. An audit spells these edits, a
letter each (K, R, D, I); of equally cheap audits the alphabetically least counts.

The search goes through the turns in order and keeps the best audit for each state of the
conversation. Audits share their beginnings as linked nodes. To compare two, it looks for
the node where they part: each node knows the nodes 1, 2, 4, ... edits before it and a
rolling checksum of all edits up to it. A long conversation is searched in pieces, on
many machines, from every state in which a piece may start; then the pieces are linked
in the same way.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
BLANK = r"\x20\x09-\x0D"

# States of a conversation: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that must come next in each state, but for an optional system turn at the start.
DUE = ("user", "user", "assistant", "user")
THEN = (USER, USER, ASSISTANT, USER)
IN_ORDER = {"su", "ua", "au"}

PATH = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
COUNTS = ("turns", "blank", "duplicate", "truncated", "illegal")
PIECES = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("piece", pa.int64()), *((c, pa.int64()) for c in COUNTS),
                    ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("first_initial", pa.string()), ("last_initial", pa.string()),
                    ("paths", pa.list_(PATH))])
AUDITS = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", *COUNTS[1:], "cost")), ("audit", pa.string())])
REPAIRED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])


def ddl(schema: pa.Schema) -> str:
    """The schema as Spark writes it."""
    kinds = {"int64": "bigint", "int32": "int", "string": "string"}
    return ", ".join(f"{f.name} {kinds[str(f.type)] if not pa.types.is_list(f.type) else 'array<struct<' + ', '.join(f'{g.name}: {kinds[str(g.type)]}' for g in PATH) + '>>'}"
                     for f in schema)


class Edits:
    """The last of a row of edits, linked to those before it."""

    __slots__ = ("text", "size", "sign", "back")

    def __init__(self, text: str = "", before: Edits | None = None):
        self.text, self.back = text, []
        self.size, self.sign = (0, 0) if before is None else (before.size + 1, zlib.crc32(text.encode(), before.sign))
        while before is not None:
            self.back.append(before)
            k = len(self.back) - 1
            before = before.back[k] if k < len(before.back) else None

    def first(self, size: int) -> Edits:
        """The node at which only ``size`` edits had been made."""
        node = self
        while node.size > size:
            node = node.back[(node.size - size).bit_length() - 1]
        return node

    def spelled(self) -> str:
        texts, node = [], self
        while node.size:
            texts.append(node.text)
            node = node.back[0]
        return "".join(reversed(texts))


def _parting(a: Edits, b: Edits, same: Callable[[Edits, Edits], bool]) -> tuple[Edits, Edits]:
    """The first nodes that differ in two rows of equally many edits."""
    for k in reversed(range(len(a.back))):
        if k < len(a.back) and not same(a.back[k], b.back[k]):
            a, b = a.back[k], b.back[k]
    return a, b


def precedes(a: Edits, b: Edits) -> bool:
    """Whether ``a`` is spelled before ``b``. Both grew from one node, so equal beginnings are the same nodes."""
    size = min(a.size, b.size)
    x, y = a.first(size), b.first(size)
    if x is y:
        return a.size < b.size
    one, other = _parting(x, y, lambda p, q: p.sign == q.sign)
    if one.back[0] is not other.back[0]:
        # two different beginnings have the same checksum
        one, other = _parting(x, y, lambda p, q: p is q)
    return one.text < other.text


def cheapest(ways: list[tuple[int, Edits, str]]) -> tuple[int, Edits] | None:
    """Of ways (cost, edits so far, further edits), the cheapest, and of equals the one spelled first."""
    if not ways:
        return None
    cost, best = min(w[0] for w in ways), None
    for _, before, text in (w for w in ways if w[0] == cost):
        node = Edits(text, before) if text else before
        if best is None or precedes(node, best):
            best = node
    return cost, best


Best = list[tuple[int, Edits] | None]


def with_inserts(best: Best) -> Best:
    """The best edits for each state when empty turns may be inserted here."""
    best = list(best)
    for state, sources in ((USER, (START, SYSTEM, ASSISTANT)), (ASSISTANT, (USER,))):
        own = [(*best[state], "")] if best[state] else []
        best[state] = cheapest(own + [(best[s][0] + INSERT, best[s][1], "I") for s in sources if best[s]])
    return best


def after_turn(best: Best, initial: str, bad: bool, unfinished: bool) -> Best:
    """The best edits for each state after one more turn; a ``bad`` one must go."""
    ways: list[list] = [[], [], [], []]
    for state, known in enumerate(with_inserts(best)):
        if known:
            cost, edits = known
            ways[state].append((cost + DELETE, edits, "D"))
            if not bad:
                cost += UNFINISHED * unfinished
                fits = initial == DUE[state][0]
                ways[THEN[state]].append((cost + RELABEL * (not fits), edits, "K" if fits else "R"))
                if state == START and initial == "s":
                    ways[SYSTEM].append((cost, edits, "K"))
    return [cheapest(w) for w in ways]


def begun(state: int) -> Best:
    return [(0, Edits()) if s == state else None for s in range(4)]


def marked_turns(turns: DataFrame) -> DataFrame:
    """Each turn without its text, but with what is wrong with it; ``repeats`` tells of an earlier equal turn."""
    text = F.col("text")
    rows = _filled(turns).select("conv_id", "turn", "role", "text_id", (~text.rlike(f"[^{BLANK}]")).alias("blank"),
                                 (~text.rlike(rf"[.!?][{BLANK}]*\z")).alias("unfinished"))
    told = rows.groupBy(*(F.col(c).alias(f"_{c}") for c in ("conv_id", "role", "text_id"))).agg(
        F.min(F.struct("turn")).alias("_first"), F.count("*").alias("_n")).filter("_n > 1")
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("role") == F.col("_role")) & (F.col("text_id") == F.col("_text_id"))
    later = F.coalesce(F.struct("turn") > F.col("_first"), F.lit(False))
    return rows.join(told, same, "left").select(*rows.columns, later.alias("repeats"))


def _filled(turns: DataFrame) -> DataFrame:
    """The turns with a space for null, and a checksum by which equal texts are known."""
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")).withColumn(
        "text_id", F.md5("text"))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _search_pieces(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Search the turns of a partition, which come in order, in pieces of at most ``length`` turns."""

    def pieces() -> Iterator[dict]:
        part, before, piece, lanes = TaskContext.get().partitionId(), None, None, {}
        number = 0

        def closed() -> dict:
            return piece | {"paths": [{"start": s, "end": e, "cost": way[0], "audit": way[1].spelled()}
                                      for s, best in lanes.items() for e, way in enumerate(best) if way]}

        for row in _rows(batches):
            same = before is not None and before["conv_id"] == row["conv_id"]
            if piece is None or not same or piece["length"] == length:
                if piece is not None:
                    yield closed()
                # the first conversation of a partition may have begun in the one before
                lanes = {s: begun(s) for s in (range(4) if before is None or same else (START,))}
                piece = {"conv_id": row["conv_id"], "part": part, "piece": number, **dict.fromkeys(COUNTS, 0), "length": 0,
                         "first_turn": None, "last_turn": None, "first_initial": row["role"][:1], "last_initial": None}
                number += 1
            duplicate = row["repeats"] or (same and all(before[c] == row[c] for c in ("turn", "role", "text_id")))
            initial, bad = row["role"][:1], row["blank"] or duplicate
            unfinished = not bad and row["unfinished"]
            piece["length"] += 1
            piece["blank"] += row["blank"]
            piece["duplicate"] += duplicate and not row["blank"]
            piece["truncated"] += unfinished
            piece["illegal"] += piece["last_initial"] is not None and piece["last_initial"] + initial not in IN_ORDER
            piece["last_initial"] = initial
            if row["turn"] is not None and row["turn"] != piece["last_turn"]:
                piece["turns"] += 1
                piece["last_turn"] = row["turn"]
                piece["first_turn"] = row["turn"] if piece["first_turn"] is None else piece["first_turn"]
            for start, best in lanes.items():
                lanes[start] = after_turn(best, initial, bad, unfinished)
            before = row
        if piece is not None:
            yield closed()

    return _batches(pieces(), PIECES)


def _link_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One audit for each conversation from its pieces, which come in order."""

    def audits() -> Iterator[dict]:
        for conv_id, pieces in groupby(_rows(batches), itemgetter("conv_id")):
            best, counts = begun(START), dict.fromkeys(COUNTS, 0)
            first_turn = last_turn = initial = None
            for piece in pieces:
                for c in COUNTS:
                    counts[c] += piece[c]
                counts["illegal"] += initial is not None and initial + piece["first_initial"] not in IN_ORDER
                initial = piece["last_initial"]
                if piece["last_turn"] is not None:
                    counts["turns"] -= piece["first_turn"] == last_turn
                    first_turn, last_turn = piece["first_turn"] if first_turn is None else first_turn, piece["last_turn"]
                best = [cheapest([(best[p["start"]][0] + p["cost"], best[p["start"]][1], p["audit"])
                                  for p in piece["paths"] if p["end"] == end and best[p["start"]]]) for end in range(4)]
            ended = with_inserts(best)
            cost, edits = cheapest([(*ended[s], "") for s in (START, ASSISTANT) if ended[s]])
            gaps = 0 if first_turn is None else last_turn - first_turn + 1 - counts.pop("turns")
            yield {"conv_id": conv_id, "gaps": gaps, **counts, "cost": cost, "audit": edits.spelled()}

    return _batches(audits(), AUDITS)


def audit_conversations(turns: DataFrame, piece_turns: int = 10_000) -> DataFrame:
    """The faults and the cheapest repair of each conversation.

    turns: conv_id, turn, role, text; other columns are left out. Turns count in order of
    ``turn``, nulls first, equal ones by role and then by a checksum of the text. A null
    role or text counts as one space, and turns without a conv_id as one conversation.
    The first fault of a turn counts: blank, duplicate (role and text came before in the
    conversation), truncated (its last character isn't one of ``.!?``). Blank and duplicate
    turns must be deleted. Returns conv_id, gaps (turn numbers missing between the first and
    the last), blank, duplicate, truncated, illegal (neighbours whose roles don't follow each
    other), cost and audit. An empty table has no conversations. At most ``piece_turns`` turns
    of a conversation are searched in one go; the result doesn't depend on it.
    """
    order = ["conv_id", "turn", "role", "text_id"]
    pieces = marked_turns(turns).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(lambda b: _search_pieces(b, piece_turns), ddl(PIECES))
    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece").mapInArrow(_link_pieces, ddl(AUDITS))


def _edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that the edits leave. Each conversation comes as its audit and then its turns in order."""

    def repaired() -> Iterator[dict]:
        for conv_id, rows in groupby(_rows(batches), itemgetter("conv_id")):
            audit, at, position, last = next(rows)["audit"], 0, 0, ""

            def due() -> str:
                return "assistant" if last == "u" else "user"

            for row in chain(rows, [None]):
                while at < len(audit) and audit[at] == "I":
                    role = due()
                    yield {"conv_id": conv_id, "position": position, "role": role, "text": "", "edit": "I"}
                    at, position, last = at + 1, position + 1, role[0]
                if row is not None:
                    edit = audit[at]
                    at += 1
                    if edit != "D":
                        role = row["role"] if edit == "K" else due()
                        yield {"conv_id": conv_id, "position": position, "role": role, "text": row["text"], "edit": edit}
                        position, last = position + 1, role[0]

    return _batches(repaired(), REPAIRED)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of each conversation after the edits of its audit, numbered by ``position``.

    Those of one conversation come together and in order, in one partition.
    """
    texts = _filled(turns).withColumn("audit", F.lit(None).cast("string"))
    both = texts.unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text_id")
    return ordered.mapInArrow(_edit, ddl(REPAIRED))


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:

    def digests() -> Iterator[dict]:
        for conv_id, rows in groupby(_rows(batches), itemgetter("conv_id")):
            sum_, joint = hashlib.sha256(), ""
            for row in rows:
                sum_.update(f"{joint}{row['role']}:{row['text']}".encode())
                joint = "\n"
            yield {"conv_id": conv_id, "sha256": sum_.hexdigest()}

    return _batches(digests(), DIGESTS)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation of ``repaired_turns`` as lines ``role:text``; empty ones have none.

    A checksum runs in order, so a conversation streams through one task, whatever its length.
    """
    return repaired.mapInArrow(_digest, ddl(DIGESTS))
