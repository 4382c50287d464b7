"""Toxicity: exact neighbours against all pairs, and held-out accuracy. The insults are made up for the tests."""

from __future__ import annotations

import numpy as np

from tessera.llm import toxicity

DOCS = "doc_id bigint, text string, score double, evidence string"
LABELS = "doc_id bigint, toxic int, text string"
PLAIN = [f"{a}{b}" for a in ("mor", "ban", "sil", "ter", "lun", "pac") for b in ("ta", "lo", "ne", "ri", "su", "vek")]
INSULTS = ["Grobnik", "grobniks", "zorfel", "zorfelest", "quampish"]


def made_docs(n: int) -> dict[int, tuple[str, int]]:
    rng = np.random.default_rng(2)
    docs = {}
    for k in range(n):
        words = list(rng.choice(PLAIN, rng.integers(5, 90)))
        toxic = int(k % 4 == 0)
        for _ in range(toxic * rng.integers(1, 4)):
            words.insert(rng.integers(0, len(words)), str(rng.choice(INSULTS)))
        docs[k] = (" ".join(words), toxic)
    return docs


def test_held_out_documents_are_told_apart(spark):
    made = made_docs(800)
    docs = spark.createDataFrame([(k, t, 0.5, "clash") for k, (t, _) in made.items()] + [(9001, None, 0.5, ""), (9002, "", 0.5, ""), (9003, "morta " * 50_000 + "zorfel", 0.5, "")], DOCS).repartition(4)
    labels = spark.createDataFrame([(k, y, "") for k, (_, y) in made.items() if k < 600] + [(1, None, ""), (None, 1, ""), (2, 0, ""), (9001, 0, "")], LABELS)
    judge = toxicity.learn(docs, labels)
    found = {r["doc_id"]: r["x"] for r in docs.select("doc_id", toxicity.toxicity(judge, docs["text"]).alias("x")).collect()}
    assert {k for k in made if k >= 600 and (found[k]["score"] >= 0.5) != made[k][1]} == set()
    assert found[9001] == found[9002] and found[9001]["score"] < 0.1 and not found[9001]["evidence"]
    assert found[9003]["score"] > 0.9
    assert all(made[e["doc_id"]][1] and 0 < e["cosine"] < 1.0001 for e in found[604]["evidence"])


def test_neighbours_are_exact():
    rng = np.random.default_rng(5)
    rows = [np.sort(rng.choice(40, rng.integers(0, 9), replace=False)) for _ in range(700)]
    count = [rng.integers(1, 5, len(r)) for r in rows]
    found = toxicity.Found(np.cumsum([0, *map(len, rows)]), np.concatenate(rows), np.concatenate(count))
    index = toxicity.Examples(list(range(700)), np.zeros(700), found, rng.uniform(0.1, 5, 40))
    dense = np.zeros((700, 40))
    for k, (term, weight) in enumerate(index.vectors):
        dense[k, term] = weight
    for k in range(0, 700, 7):
        if len(index.vectors[k][0]):
            near, cosines = index.nearest(*index.vectors[k], 10)
            everyone = dense @ dense[k]
            np.testing.assert_allclose(cosines, np.sort(everyone[everyone > 0])[::-1][:10])
            np.testing.assert_allclose(everyone[near], cosines)


def test_without_toxic_examples_or_documents_nothing_stands_out(spark):
    docs = spark.createDataFrame([(1, "morta banlo", 0.5, ""), (2, "silne", 0.5, "")], DOCS)
    for rows, labels in ((docs, []), (docs, [(1, 0, "")]), (docs.limit(0), [(1, 1, ""), (2, 0, "")])):
        judge = toxicity.learn(rows, spark.createDataFrame(labels, LABELS))
        assert len({r["x"]["score"] for r in docs.select(toxicity.toxicity(judge, docs["text"]).alias("x")).collect()}) == 1
