"""Conversation repair against a search that tries every edit; all chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tessera.llm import conversations
from tessera.llm.conversations import Edits, cheapest, precedes

TURNS = "conv_id bigint, turn bigint, role string, text string, audit string, part int"


def made_turns() -> list[tuple]:
    rng = random.Random(3)
    texts = ["Yes.", "No!", "", " \n", "cut off", "Why?", "Fine. ", None]
    rows = [(conv, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "tool", None, ""]), rng.choice(texts), "clash", 7)
            for conv in range(80) for _ in range(rng.randrange(1, 8))]
    return rows + [(None, 1, "user", "Hello.", "", 0)] + [(500, k, "user" if k % 3 else "assistant", f"{k}{'.' * (k % 7 > 0)}", "", 0) for k in range(60)]


def plain_repair(rows: list[tuple]) -> dict:
    """Best edits by brute force: the least (cost, audit) over all rows of edits, found state by state."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for _, t, r, x, *_ in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), hashlib.md5(r[2].encode()).hexdigest()))
    seen, faults = set(), []
    for _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    # every audit that leaves an allowed run of roles, as (cost, audit, roles)
    ways = {"": {(0, "", ())}}
    allowed = lambda roles: re.fullmatch("s?(ua)*u?", roles)

    def inserted(found):
        for _ in range(3):
            found |= {(c + 3, a + "I", r + ((w, ""),)) for c, a, r in found for w in ("user", "assistant") if allowed("".join(x[0][0] for x in r) + w[0])}
        return found

    found = {(0, "", ())}
    for (_, role, text), fault in zip(rows, faults):
        found, after = inserted(found), set()
        for c, a, r in found:
            after.add((c + 4, a + "D", r))
            if fault not in ("blank", "duplicate"):
                for new, edit, cost in ((role, "K", 0), ("user", "R", 3), ("assistant", "R", 3)):
                    if allowed("".join(x[0][:1] or "-" for x in (*r, (new, "")))):
                        after.add((c + cost + 3 * (fault == "truncated"), a + edit, r + ((new, text),)))
        # what can follow depends on the last role, and on whether there is one
        least = {}
        for way in after:
            key = way[2][-1][0][0] if way[2] else ""
            least[key] = min(least.get(key, way), way, key=lambda w: w[:2])
        found = set(least.values())
    cost, audit, left = min((w for w in inserted(found) if re.fullmatch("(s?(ua)+)?", "".join(r[0][0] for r in w[2]))), key=lambda w: w[:2])
    turns = {t for t, *_ in rows if t is not None}
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), "cost": cost, "audit": audit, "left": left}


@pytest.mark.parametrize("piece", [3, 10_000])
def test_audits_equal_an_exhaustive_search(spark, piece):
    rows = made_turns()
    turns = spark.createDataFrame(rows, TURNS).repartition(6)
    audits = conversations.audit_conversations(turns, piece)
    expected = {c: plain_repair([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    found = {r["conv_id"]: r.asDict() for r in audits.collect()}
    assert {c: {k: r[k] for k in expected[c] if k != "left"} for c, r in found.items()} == {c: {k: v for k, v in e.items() if k != "left"} for c, e in expected.items()}
    repaired = conversations.repaired_turns(turns, audits)
    left = {c: [] for c in expected}
    for r in sorted(repaired.collect(), key=lambda r: r["position"]):
        left[r["conv_id"]].append((r["role"], r["text"]))
    assert left == {c: list(e["left"]) for c, e in expected.items()}
    digests = {r["conv_id"]: r["sha256"] for r in conversations.conversation_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(map(":".join, rows)).encode()).hexdigest() for c, rows in left.items() if rows}


def test_no_turns(spark):
    turns = spark.createDataFrame([], TURNS)
    audits = conversations.audit_conversations(turns)
    assert audits.count() == 0 and conversations.repaired_turns(turns, audits).count() == 0


def test_trails_compare_as_their_spelling_even_with_equal_checksums(monkeypatch):
    rng = random.Random(1)
    for sign in (conversations.zlib.crc32, lambda text, before: 0):
        monkeypatch.setattr(conversations.zlib, "crc32", sign)
        nodes = {"": Edits()}
        for _ in range(3000):
            start = rng.choice(list(nodes))
            text = start + rng.choice("DIKR")
            nodes.setdefault(text, Edits(text[-1], nodes[start]))
        for _ in range(3000):
            a, b = rng.sample(list(nodes), 2)
            assert precedes(nodes[a], nodes[b]) == (a < b)
        assert nodes[max(nodes, key=len)].spelled() == max(nodes, key=len)
    assert cheapest([]) is None
