"""Batch search against a plain look into every document, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from tessera.operators import search as S


@pytest.mark.parametrize("part_chars", [4, 1_000_000])
def test_all_matches_are_found_in_one_pass(spark, part_chars):
    rng = random.Random(7)
    text = lambda n: "".join(rng.choice("aab%_ ßÉ🙂\n") for _ in range(n))
    docs = [(k, rng.choice([None, "", text(6)]), rng.choice([None, text(40)])) for k in range(60)] + [(99, "a" * 5000, None)]
    texts = {text(rng.randrange(0, 5)).lower() for _ in range(80)} | {"", "a", "aa", "aaa", "a" * 5000, "absent"}
    corpus = S.prepare_corpus(spark.createDataFrame(docs, "doc_id long, title string, body string").repartition(3))
    found = S.match_texts(spark.createDataFrame([(t,) for t in texts], "lq string"), corpus, part_chars)
    holds = lambda field, t: field is not None and t in field.lower()
    assert sorted(tuple(r) for r in found.collect()) == sorted((t, k) for t in texts for k, title, body in docs if holds(title, t) or holds(body, t))
    assert S.match_texts(corpus.select(corpus.title.alias("lq")).limit(0), corpus).count() == 0


def test_the_smallest_ids_answer_each_request(spark):
    corpus = S.prepare_corpus(spark.createDataFrame([(k, "Same title", None) for k in range(500)], "doc_id long, title string, body string"))
    asked = spark.createDataFrame([(1, "same", 3), (2, "SAME", 450), (3, "", 2), (4, "title", 0), (5, None, 1), (6, "same", -1), (7, "same", None)], "id long, q string, n int")
    found = {}
    for r in sorted(S.batch_search(S.requests(asked, "q", "n"), corpus, "id").collect(), key=lambda r: r["rank"]):
        found.setdefault(r["id"], []).append(r["doc_id"])
    assert found == {1: [0, 1, 2], 2: list(range(450)), 3: [0, 1], 7: [0, 1, 2]}


def test_matches_beyond_those_asked_for_are_left_out_early(spark):
    docs = spark.range(500).selectExpr("500 - id AS doc_id", "'an apple' AS title", "cast(null AS string) AS body")
    texts = spark.createDataFrame([("apple", 2), ("an", 3), ("pear", 3)], "lq string, most long")
    corpus = S.prepare_corpus(docs.coalesce(1))
    assert S.match_texts(texts, corpus).count() == 5
    assert {(r["lq"], r["doc_id"], r["rank"]) for r in S.ranked_matches(texts, corpus).collect()} == {("apple", 1, 1), ("apple", 2, 2), ("an", 1, 1), ("an", 2, 2), ("an", 3, 3)}
