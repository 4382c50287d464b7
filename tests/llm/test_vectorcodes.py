"""Vector codes against plain Lloyd rounds that compare every part with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.llm import vectorcodes

VECTORS = "vec_id bigint, embedding array<float>, label int, x string, entry int"


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    whole = {k: [math.floor(256 * c) for c in v] for k, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = {k: [v[p * width : (p + 1) * width] for p in range(parts)] for k, v in whole.items()}
    books = [[cut[k][p] for k in list(cut)[:entries]] for p in range(parts)]
    gap = lambda a, b: sum((i - j) ** 2 for i, j in zip(a, b))
    assign = lambda: {k: [min((gap(v[p], e), i) for i, e in enumerate(books[p])) for p in range(parts)] for k, v in cut.items()}
    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for i in range(len(books[p])):
                own = [cut[k][p] for k in cut if found[k][p][1] == i]
                if own:
                    books[p][i] = [sum(c) // len(own) for c in zip(*own)]
    return assign(), books


@pytest.mark.parametrize("rounds", [1, 2, 5])
def test_codes_equal_plain_rounds(spark, rounds):
    rng = np.random.default_rng(4)
    # few distinct values, so that ties and unused entries occur
    vectors = {int(k): [float(c) for c in rng.integers(-3, 4, 8) / 100] for k in rng.permutation(400)}
    rows = [(k, v, k % 3 or None, "clash", 1) for k, v in vectors.items()]
    odd = [(-1, None, 1, "", 0), (-2, [0.0] * 7 + [None], 1, "", 0), (-3, [0.0] * 7 + [float("nan")], 1, "", 0),
           (-4, [float("-inf")] * 8, 1, "", 0), (-5, [], 1, "", 0)]
    coded = vectorcodes.compress(spark.createDataFrame(rows + odd, VECTORS).repartition(5), parts=4, entries=16, rounds=rounds)
    found, books = plain_codes(vectors, 4, 16, rounds)
    assert coded.codebooks.tolist() == books
    assert {r["vec_id"]: list(zip(r["distance"], r["entry"])) for r in coded.rows.collect()} == found


def test_repeated_vectors_and_few_of_them(spark):
    rows = [(1, [0.5] * 4, None, "", 0), (1, [0.5] * 4, 1, "", 0), (None, [1.0] * 4, 1, "", 0), (2, [1.0] * 8, 1, "", 0)]
    coded = vectorcodes.compress(spark.createDataFrame(rows, VECTORS), parts=2)
    assert coded.codebooks.tolist() == [[[128, 128], [128, 128], [256, 256]]] * 2
    assert sorted((r["vec_id"] or 0, r["entry"]) for r in coded.rows.collect()) == [(0, b"\2\2"), (1, b"\0\0"), (1, b"\0\0")]


def test_no_vectors(spark):
    coded = vectorcodes.compress(spark.createDataFrame([], VECTORS))
    assert coded.rows.count() == 0 and coded.codebooks.size == 0
