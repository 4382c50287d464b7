"""Each corpus operator against a plain version of it, on small rows made up for the tests."""

from __future__ import annotations

import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (decontamination, divergence, licences, mixing, neardup, pseudolikelihood, quality, sharding,
                         substrings, tokencount)
from tessera.llm.bytewords import ALPHANUMERIC, word_hashes

DOCS = "doc_id bigint, text string, lang string, source string, size string, shard int, score double"
WORDS = "the quick brown fox jumps over a lazy dog while many small birds sing near an old stone bridge of grey rock".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def texts() -> dict[int, str | None]:
    """Made-up texts: prose, copies, near copies, ties, odd characters, empty and very long ones."""
    base = prose(1, 120)
    made = [None, "", "  \n ", "one", "One", base, base.upper(), base, base.replace("fox", "cat", 1), prose(2, 80) + "\n" + base[:200], prose(3, 30000),
            "it's ÀÉ 日本語 'LL 12<|endoftext|>", "x" * 5000, prose(2, 80), "Spam!! " * 60, "All rights reserved.\n" + prose(4, 60)]
    return dict(enumerate(made)) | {k: prose(k, 60) for k in range(20, 60)}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en" if k % 3 else None, None if k % 5 == 0 else f"s{k % 4}", "x", 1, 0.5) for k, t in texts().items()]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for k, t in texts().items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(t))
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = by_id(neardup.near_duplicates(docs))
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in found.items()} == {k: (len(sets[k]), group[k]) for k in sets}


def test_repeated_strings_match_every_window(docs):
    seen, expected = {}, {}
    for k, t in sorted(texts().items()):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if seen.setdefault(data[i : i + 50], k) < k:
                gone[i : i + 50] = True
        expected[k] = (len(data), int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    assert {k: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for k, r in by_id(substrings.remove_repeats(docs)).items()} == expected


def test_chosen_suffixes_are_ranked_by_their_next_bytes():
    data = np.random.default_rng(5).integers(97, 99, 3000).astype(np.uint8)
    data[1500:2500] = data[:1000]
    start = np.arange(0, 2900, 3)
    strings = [data[k : k + 50].tobytes() for k in start]
    order = {text: rank for rank, text in enumerate(sorted(set(strings)))}
    assert substrings.rank_suffixes(data, start, 50).tolist() == [order[text] for text in strings]


def test_benchmark_passages_are_found_exactly(spark, docs):
    items = [(1, " ".join(prose(30, 60).split()[5:25])), (2, "one"), (3, None), (None, ""), (4, "never seen words"), (1, prose(31, 12))]
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for k, t in items:
        w = re.findall(word, lowered(t))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(k))
    found = by_id(decontamination.contaminated_documents(docs, spark.createDataFrame(items, "item_id bigint, text string")))
    for k, t in texts().items():
        w, hit, own = re.findall(word, lowered(t)), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    own |= windows[tuple(w[i : i + n])]
        assert (found[k]["n_words"], found[k]["n_hit"], found[k]["items"]) == (len(w), len(hit), sorted(own))
    assert found[30]["n_hit"] >= 20


def test_near_passages_stay_within_one_document(spark):
    """Made-up texts: words of an item at the end of one document and the start of the next are no passage."""
    rows = [(1, "alpha beta"), (2, "gamma delta"), (3, "gamma some more words beta"), (4, "beta gamma")]
    items = spark.createDataFrame([(7, "beta gamma"), (8, "zero beta gamma")], "item_id bigint, text string")
    found = by_id(decontamination.contaminated_documents(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1), items))
    assert {k: (r["items"], r["near_items"]) for k, r in found.items()} == {1: ([], []), 2: ([], []), 3: ([], ["7"]), 4: (["7"], ["7"])}


def test_texts_in_languages_without_a_word_list_are_judged_by_characters(spark):
    rows = [(k, prose(k, 200), lang) for k, lang in enumerate(["en", None, "en", None, "en", None] * 5)]
    junk = " ".join(w + "##%%" for w in prose(77, 200).split())
    verdicts = by_id(divergence.judge(spark.createDataFrame([*rows, (100, junk, "en"), (101, junk, None)], "doc_id bigint, text string, lang string")))
    assert not verdicts[100]["kept"] and not verdicts[101]["kept"] and all(verdicts[k]["kept"] for k, *_ in rows)


def test_a_mix_keeps_any_columns(spark, docs):
    odd = docs.selectExpr("*", "1 AS taken_id", "2 AS _copy", "3 AS copies", "4 AS row")
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns and mixed.select("taken_id", "_copy", "copies", "row").distinct().collect() == [(1, 2, 3, 4)]


def test_token_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        counted = {r["doc_id"]: r["n"] for r in docs.select("doc_id", tokencount.token_count(file.read(), docs["text"]).alias("n")).collect()}
    library = Tokenizer.from_file(path)
    assert counted == {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in texts().items()}


def test_every_kind_of_character_counts_as_in_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        machine = tokencount.compiled(file.read())
    made = [f"1{chr(c)}'s" for c in [*range(1, 0xD800, 7), *range(0xA7C0, 0xA7DD), *range(0x10000, 0x20000, 11)]]
    library = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(made, add_special_tokens=False)]
    assert tokencount.count_tokens(pa.array(made), machine, ()).tolist() == library


def test_mix_comes_near_its_targets(docs):
    sizes = mixing.word_counts(docs)
    rows = mixing.balanced_copies(sizes).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts())
    assert {r["doc_id"]: r["copies"] for r in rows} == {r["doc_id"]: r["copies"] for r in mixing.balanced_copies(sizes.repartition(5)).collect()}
    assert all(0 <= r["copies"] <= 3 for r in rows)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    taken, largest = Counter(), Counter()
    for r in rows:
        taken[r["source"]] += r["copies"] * r["size"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    assert all(abs(taken[r["source"]] - r["target"]) <= largest[r["source"]] for r in rows)


def test_shards_are_the_smallest_possible(docs):
    rows = sharding.contiguous_shards(docs, 4).collect()
    size = {k: len((t or "").encode()) + 1 for k, t in texts().items()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {k: (size[k], zlib.crc32((t or "").encode())) for k, t in texts().items()}
    shard = {r["doc_id"]: r["shard"] for r in rows}
    assert shard[5] == shard[7] and shard[0] == shard[1]
    for s in set(shard.values()):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(v == s for v in shard.values())))
    totals = Counter()
    for k, s in shard.items():
        totals[s] += size[k]
    assert max(totals.values()) == size[10]  # the longest text has a shard to itself


def test_quality_rules_count_repetition(docs):
    found = by_id(divergence.judge(docs))
    for k, t in texts().items():
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        triples = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        times = Counter(triples)
        repeated = len({i + j for i, x in enumerate(triples) if times[x] > 1 for j in range(3)})
        assert (found[k]["n_words"], found[k]["word_chars"], found[k]["n_repeat_words"]) == (len(w), sum(map(len, w)), repeated)
    assert found[14]["base_failed"] and not found[14]["kept"] and found[0]["base_failed"]


def test_ranker_tells_held_out_documents_apart(spark):
    made = [(k, prose(k, 80) if k % 2 else " ".join(w + "$$%" for w in prose(k, 80).split())) for k in range(200)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(made, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)] + [(201, None)], "doc_id bigint, quality int")
    model = quality.train_on_labels(docs, labels)
    scored = docs.select("doc_id", quality.held_out(docs["doc_id"]).alias("held"), quality.quality_score(model, docs["text"]).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in scored)
    held = [r for r in scored if r["held"] and r["doc_id"] < 200]
    assert len(held) > 20 and np.mean([(r["s"] >= quality.KEEP_SCORE) == (r["doc_id"] % 2 == 1) for r in held]) > 0.9


def test_the_ranker_learns_from_the_lowest_hashes(spark):
    ids = spark.range(20_000)
    shares = ids.select(*(F.avg(quality.low_hash(ids["id"], s).cast("int")).alias(str(s)) for s in (0.0, 0.25, 0.9, 1.0, 7.0))).first().asDict()
    assert all(abs(found - min(1, float(s))) < 0.02 for s, found in shares.items()), shares
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('word ', repeat('x', cast(id % 50 AS int))) AS text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 50 > 25 AS int) AS quality")
    lowest = docs.orderBy(F.xxhash64("doc_id")).limit(200)
    model, few = quality.train(docs, labels, group_rows=200), quality.train(lowest, labels)
    measured = quality.features(pa.array([r["text"] for r in docs.collect()]))
    assert np.allclose(model.mean, measured.mean(0)) and not np.allclose(few.mean, measured.mean(0))
    # all 3000 rows are learned from, those of the lowest hashes and all others
    scored = docs.join(labels, "doc_id").select("quality", quality.quality_score(model, docs["text"]).alias("s")).collect()
    assert all((r["s"] >= quality.KEEP_SCORE) == (r["quality"] == 1) for r in scored)
    again = quality.train(docs.repartition(5), labels, group_rows=200)
    assert all(np.array_equal(a, b) for a, b in zip(model, again))
    nothing = quality.train(docs.limit(0), labels)
    assert docs.limit(1).select(quality.quality_score(nothing, docs["text"]).alias("s")).first()["s"] >= 0


def test_no_text_is_moved_to_meet_its_label(spark, monkeypatch, capsys):
    plans, stored = [], quality.written

    def explained(df, name):
        df.explain()
        plans.append(capsys.readouterr().out)
        return stored(df, name)

    monkeypatch.setattr(quality, "written", explained)
    docs = spark.createDataFrame([(k, prose(k, 20 + k)) for k in range(8)], "doc_id bigint, text string")
    quality.train(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 AS int) AS quality"))
    # a plan names each step before those that it takes its rows from
    assert 0 < plans[0].index("Join") < plans[0].index("ArrowEvalPython")


def test_words_are_hashed_in_little_memory():
    rows = pa.RecordBatch.from_pydict({"text": [prose(k, 1000) for k in range(800)]})
    word_hashes(rows.slice(0, 1), ALPHANUMERIC)
    tracemalloc.start()
    word_hashes(rows, ALPHANUMERIC)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 10 * rows.nbytes


def test_licences_are_named_and_prose_is_not(spark):
    made = [(1, "Intro\nReleased under the MIT License."), (2, None), (3, "The law of this land is under the version of the public"), (4, "All rights reserved."), (5, "")]
    found = by_id(licences.scan_licences(spark.createDataFrame(made, "doc_id bigint, text string")))
    assert {k: r["licence"] for k, r in found.items()} == {1: "MIT", 2: "unknown", 3: "unknown", 4: "reserved", 5: "unknown"}


def test_wrapped_notices_and_tags_are_licences(spark):
    gpl = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
           "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.")
    bsd = " * Redistribution and use in source and\n * binary forms, with or without\n * modification, are permitted provided that"
    made = [(1, gpl), (2, bsd), (3, "// SPDX-License-Identifier: MIT"), (4, "x = 1\n# SPDX-License-Identifier: GPL-3.0-only\n"), (5, "SPDX-License-Identifier: LicenseRef-MIT-like"),
            (6, "/* SPDX-License-Identifier: (MIT OR Apache-2.0) */"), (7, "The general terms of the work were\npublic, and all of it was free\nto use for any person")]
    found = by_id(licences.scan_licences(spark.createDataFrame(made, "doc_id bigint, text string")))
    assert {k: r["families"] for k, r in found.items()} == {1: ["GPL"], 2: ["BSD"], 3: ["MIT"], 4: ["GPL"], 5: [], 6: ["Apache", "MIT"], 7: []}
    assert found[1]["n_notices"] == 1
    for notice in (n for texts in licences.NOTICES.values() for n in texts):
        own = set(licences.terms(notice))
        assert sum(set(t.split()) <= licences.FUNCTION_WORDS for t in own) < 0.5 * len(own), notice


def test_licences_are_told_by_wordings_not_learned_from(spark):
    """Made-up and common wordings, none of them among the notices that the classifier learns from."""
    made = {"The MIT License (MIT)": "MIT", "This project is licensed under the terms of the MIT license.": "MIT", "GNU GENERAL PUBLIC LICENSE\nVersion 3": "GPL",
            "Text is available under the Creative Commons Attribution-ShareAlike License": "CC", "ISC License (ISC)": "ISC", "The code is released under the Eclipse Public License": "EPL",
            "This library is distributed under the Mozilla Public License 2.0": "MPL", "This work is not licensed under the MIT License": "unknown",
            "The tool was never released under the Apache License, Version 2.0": "unknown", "It isn't distributed under the GNU General Public License": "unknown",
            "The general public may see the eclipse for free in June": "unknown", "Her license to work as a driver was no longer available": "unknown"}
    assert not set(made) & {n for own in licences.NOTICES.values() for n in own}
    found = by_id(licences.scan_licences(spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string")))
    assert {t: found[k]["licence"] for k, t in enumerate(made)} == made


def test_prose_is_likelier_than_the_same_letters_shuffled(spark, docs):
    letters = np.array(list(prose(99, 200)))
    np.random.default_rng(0).shuffle(letters)
    held_out = spark.createDataFrame([(1, prose(99, 200)), (2, "".join(letters)), (3, None)], "doc_id bigint, text string")
    model, _ = pseudolikelihood.train(docs, steps=15, passes=15)
    found = by_id(pseudolikelihood.score(held_out, model))
    assert found[1]["mean_log_likelihood"] > found[2]["mean_log_likelihood"] + 0.3
    assert (found[3]["n_tokens"], found[3]["log_likelihood"], found[3]["mean_log_likelihood"]) == (0, 0, None)


def test_tokens_left_off_the_list_share_their_mean_count(spark):
    """A made-up vocabulary in which the list has room for the commonest tokens only."""
    rng = np.random.default_rng(1)
    counts = {int(t): int(n) for t, n in zip(rng.integers(-(2**62), 2**62, 3000), np.maximum(1, 9000 // np.arange(1, 3001)))}
    table = spark.createDataFrame(list(counts.items()), "token bigint, n bigint")
    whole, short = pseudolikelihood.vocabulary(table), pseudolikelihood.vocabulary(table, most=1500)
    assert len(whole.token) == len(counts) and 1000 < len(short.token) <= 1500
    place = np.searchsorted(whole.token, short.token)
    assert (whole.token[place] == short.token).all() and (whole.symbol[place] == short.symbol).all()
    np.testing.assert_allclose(whole.chance[place], short.chance, atol=1e-6)
    left = ~np.isin(whole.token, short.token)
    symbol = whole.symbol[left]
    for s in np.unique(symbol)[::16]:
        assert np.exp(short.other[s]) == pytest.approx(np.exp(whole.chance[left][symbol == s].astype(float)).mean(), rel=1e-5) and not short.spelled[s]


def test_order_of_words_and_letters_beyond_ascii_count(spark):
    """Made-up sentences: their words in any other order, or other Cyrillic words of the same length, are less likely."""
    parts = [("the old fox", "старая лиса"), ("sees a small bird", "видит малую птицу"), ("near the grey bridge", "возле серого моста"), ("and runs home", "и бежит домой")]
    rng = np.random.default_rng(0)
    told = lambda k, n=30: " ".join(parts[j][k] for j in rng.integers(0, len(parts), n))
    corpus = spark.createDataFrame([(i, told(i % 2)) for i in range(300)], "doc_id bigint, text string")
    model, _ = pseudolikelihood.train(corpus, passes=8)
    english, russian = told(0), told(1)
    held_out = [(1, english), (2, " ".join(rng.permutation(english.split()))), (3, russian), (4, russian.translate({ord(a): b for a, b in zip("аеиость", "ёюэыъфщ")}))]
    found = {k: r["mean_log_likelihood"] for k, r in by_id(pseudolikelihood.score(spark.createDataFrame(held_out, "doc_id bigint, text string"), model)).items()}
    assert found[1] > found[2] + 1 and found[3] > found[4] + 1, found


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id bigint, text string")
    for made in (neardup.near_duplicates(none), substrings.remove_repeats(none), decontamination.contaminated_documents(none, items), mixing.balanced_copies(mixing.word_counts(none)),
                 sharding.contiguous_shards(none, 4), divergence.judge(none), licences.scan_licences(none), pseudolikelihood.score(none, pseudolikelihood.train(none, steps=1)[0])):
        assert made.count() == 0


def test_rows_without_an_id_and_repeated_rows_each_get_a_result(spark):
    base, large = prose(5, 90), 2**60 + 1
    rows = [(None, base), (None, None), (large, base), (large, base), (large + 1, ""), (3, None), (4, prose(6, 70))]
    odd = spark.createDataFrame([(k, t, None, None, "x", 1, 0.5) for k, t in rows], DOCS).coalesce(1)
    items = spark.createDataFrame([(None, base), (7, " ".join(base.split()[:12]))], "item_id bigint, text string")
    model, _ = pseudolikelihood.train(odd, steps=1)
    for made in (neardup.near_duplicates(odd), substrings.remove_repeats(odd), decontamination.contaminated_documents(odd, items), mixing.balanced_copies(mixing.word_counts(odd)),
                 sharding.contiguous_shards(odd, 4), divergence.judge(odd), licences.scan_licences(odd), pseudolikelihood.score(odd, model)):
        assert Counter(r["doc_id"] for r in made.select("doc_id").collect()) == Counter(k for k, _ in rows), made.columns
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns and {r["doc_id"] for r in mixed.collect()} <= {k for k, _ in rows}
