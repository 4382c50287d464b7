"""Find licence notices in documents with a trained paragraph classifier.

Each line is a paragraph, and so are two or three lines in a row, as notices are often
wrapped. Its words and word pairs that occur in any known notice are
the features of a softmax regression over licence families and an unknown class; the
rest of its words count against it, by their number. A predicted family holds only if
the paragraph also has most of one of that family's notices. "Not licensed under ..." is
no notice: such pairs of words are features too. The chances are calibrated on notices
held out from training. Scoring is done in SQL functions; training, on the notices
below, takes a moment on the driver.
SPDX tags name their licences formally and are read as such.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.divergence import let
from tessera.sources.tables import read_table

UNKNOWN = "unknown"
#: Usual notices, headings and opening sentences of each family.
NOTICES = {
    "Apache": ("Licensed under the Apache License, Version 2.0", "This file is distributed under the Apache License 2.0",
               "you may not use this file except in compliance with the Apache License", "Apache License Version 2.0, January 2004",
               "This project is released under the Apache 2.0 license"),
    "BSD": ("Licensed under the BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Use of this source code is governed by a BSD-style license", "BSD 2-Clause License", "Distributed under the terms of the BSD License"),
    "CC": ("Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License", "Released under CC BY-SA 4.0",
           "Creative Commons Attribution-ShareAlike License", "Content is available under CC BY-SA 3.0"),
    "EPL": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "Eclipse Public License v1.0",
            "Licensed under the Eclipse Public License"),
    "GPL": ("This work is licensed under the GNU General Public License, version 3", "you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "Released under the GPL version 2", "GNU General Public License Version 3, 29 June 2007", "GNU Lesser General Public License", "GNU Affero General Public License",
            "Distributed under the GNU GPL v3"),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "Licensed under the ISC License", "The ISC License"),
    "MIT": ("Released under the MIT License", "Licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "The MIT License", "Distributed under the terms of the MIT license"),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License", "Mozilla Public License Version 2.0"),
    "public domain": ("This work is dedicated to the public domain under CC0 1.0", "This is free and unencumbered software released into the public domain",
                      "The author has placed this work in the public domain"),
    "reserved": ("All rights reserved", "Copyright all rights reserved", "No part of this publication may be reproduced without permission"),
}
#: Sentences with words of such notices that aren't any.
OTHERS = ("", "The driver lost his license under the new version of the law", "This work is distributed to the public in general", "Released under pressure, all the files are free",
          "The terms of the source are subject to change", "All the rights of the people were reserved for the few", "a copy of the form of the version is this",
          "He was granted permission to use any part of this", "to the and of in is it by for with under this all", "be may not use code is a free person",
          "The public was free to use the software for any purpose", "The author made the materials available to the public in June", "The eclipse was seen in general by the public",
          "We compared the MIT License with the Apache License and the GNU General Public License in class", "Creative people hold their commons in common",
          "Any person may copy the program for a fee", "The domain of the program is public work", "His fishing license was placed in the file")
#: How sentences around a notice begin.
BEFORE = ("", "copyright 2020 the authors ", "this project is ", "the code of our library is ", "you should know that ")
#: What turns a notice into its opposite when it stands before one of the verbs; "t" ends words like "isn't".
NEGATIONS, VERBS = ("not", "never", "t", "longer"), ("licensed", "released", "distributed", "available", "dedicated", "made", "governed")
#: Words of notices that any text has. No notice is made of them to a half, so a paragraph without other words of notices isn't one.
FUNCTION_WORDS = frozenset("a all and any are author be by can fee for forms from has in is it january june made may no not of or person the this to under with you".split())
#: Families by the first word of an SPDX licence identifier.
SPDX = {"apache": "Apache", "bsd": "BSD", "0bsd": "BSD", "cc": "CC", "epl": "EPL", "gpl": "GPL", "lgpl": "GPL", "agpl": "GPL", "isc": "ISC", "mit": "MIT", "mpl": "MPL",
        "cc0": "public domain", "unlicense": "public domain"}
#: Lines that a wrapped notice is looked for in at once.
WRAPPED = 3
_BREAK = "[^a-z0-9]+"


def terms(text: str) -> list[str]:
    words = [w for w in "".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split()]
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def _examples() -> list[tuple[int, str, int]]:
    """(notice, text, class): notices, alone and inside a sentence, their opposites, and sentences that aren't notices."""
    made, unknown = [], len(NOTICES)
    for c, own in enumerate(NOTICES.values()):
        for n in own:
            k = len(made)
            made += [(k, f"{before}{n}{after}", c) for before in BEFORE for after in ("", " see the file for details")]
            words = n.lower().split()
            made += [(k, " ".join([*words[:i], no, *words[i:]]), unknown) for i, w in enumerate(words) if w in VERBS for no in NEGATIONS]
    return made + [(len(made) + k, t, unknown) for k, t in enumerate(OTHERS) for _ in range(4)]


def _measured(texts: list[str], vocabulary: dict[str, int]) -> np.ndarray:
    """A row per text: which terms it has, and the share of its other terms."""
    x = np.zeros((len(texts), len(vocabulary) + 1))
    for row, found in zip(x, map(terms, texts)):
        row[[vocabulary[t] for t in found if t in vocabulary]] = 1
        row[-1] = sum(t not in vocabulary for t in found) / max(1, len(found))
    return x


def _fit(examples: list[tuple[int, str, int]], steps: int, rate: float, penalty: float) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """(column of each term, weights, biases) of a softmax regression."""
    unknown = len(NOTICES)
    known = {t for _, text, c in examples if c < unknown for t in terms(text)} & {t for own in NOTICES.values() for n in own for t in terms(n)}
    vocabulary = {t: k for k, t in enumerate(sorted(known | {f"{no} {verb}" for no in NEGATIONS for verb in VERBS}))}
    x, y = _measured([t for _, t, _ in examples], vocabulary), np.eye(unknown + 1)[[c for *_, c in examples]]
    w, b = np.zeros((x.shape[1], unknown + 1)), np.zeros(unknown + 1)
    for _ in range(steps):
        slope = (_chances(x @ w + b) - y) / len(x)
        w -= rate * (x.T @ slope + penalty * w)
        b -= rate * slope.sum(0)
    return vocabulary, w, b


def _chances(z: np.ndarray) -> np.ndarray:
    p = np.exp(z - z.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


@cache
def train(steps: int = 600, rate: float = 2.0, penalty: float = 1e-4, folds: int = 4) -> tuple[dict[str, list[float]], list[float], list[float]]:
    """(weights by term, weights of the share of other words, biases), each with one number per class.

    Each fold of the notices is judged by a model of the others. All weights are then divided
    by the number that makes those chances fit best, so that a chance of one half means
    as much for wordings that were not learned from.
    """
    examples, scores, classes = _examples(), [], []
    place = {k: i for i, k in enumerate(dict.fromkeys(k for k, *_ in examples))}
    for fold in range(folds):
        held = [e for e in examples if place[e[0]] % folds == fold]
        vocabulary, w, b = _fit([e for e in examples if place[e[0]] % folds != fold], steps, rate, penalty)
        scores.append(_measured([t for _, t, _ in held], vocabulary) @ w + b)
        classes += [c for *_, c in held]
    z, rows = np.concatenate(scores), np.arange(len(classes))
    heat = min(np.geomspace(0.25, 4, 33), key=lambda h: -np.log(_chances(z / h)[rows, classes] + 1e-12).sum())
    vocabulary, w, b = _fit(examples, steps, rate, penalty)
    w, b = w / heat, b / heat
    return {t: w[k].round(6).tolist() for t, k in vocabulary.items()}, w[-1].round(6).tolist(), b.round(6).tolist()


def _numbers(values: list[float]) -> Column:
    return F.array(*map(F.lit, values))


def notices(text: Column, min_chance: float, min_cover: float) -> Column:
    """An array of (family, chance, cover) for the paragraphs of a text that are licence notices."""
    weights, others, biases = train()
    classes = [*NOTICES, UNKNOWN]
    by_term = F.create_map(*(c for t, w in weights.items() for c in (F.lit(t), _numbers(w))))
    templates = F.array(*(F.array(*(F.array(*map(F.lit, sorted(set(terms(n))))) for n in NOTICES[c])) for c in NOTICES), F.array().cast("array<array<string>>"))
    single = {w for own in NOTICES.values() for n in own for w in terms(n) if " " not in w}

    def judged(words: Column) -> Column:
        pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
        return let(F.concat(words, F.filter(pairs, lambda p: p.isNotNull())), lambda found: let(F.array_distinct(F.filter(found, lambda t: t.isin(*weights))), lambda known: let(
            1 - F.size(F.filter(found, lambda t: t.isin(*weights))) / F.greatest(F.size(found), F.lit(1)), lambda rest: classed(known, rest))))

    def classed(known: Column, rest: Column) -> Column:
        start = F.zip_with(_numbers(biases), _numbers(others), lambda b, o: b + o * rest)
        total = F.aggregate(known, start, lambda sums, t: F.zip_with(sums, F.element_at(by_term, t), lambda a, b: a + b))
        return let(F.transform(total, F.exp), lambda odds: let(F.array_position(odds, F.array_max(odds)).cast("int"), lambda best: F.struct(
            F.element_at(F.array(*map(F.lit, classes)), best).alias("family"),
            (F.array_max(odds) / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b)).alias("chance"),
            F.coalesce(F.array_max(F.transform(F.element_at(templates, best), lambda t: F.size(F.array_intersect(known, t)) / F.size(t))), F.lit(0.0)).alias("cover"))))

    def tagged(words: Column) -> Column:
        names = F.array_distinct(F.filter(F.transform(words, lambda w: F.element_at(F.create_map(*(F.lit(x) for pair in SPDX.items() for x in pair)), F.substring_index(w, "-", 1))), lambda f: f.isNotNull()))
        return F.transform(names, lambda f: F.struct(f.alias("family"), F.lit(1.0).alias("chance"), F.lit(1.0).alias("cover")))

    def paragraphs(lines: Column) -> Column:
        """(first line, last line, words) of one to three lines in a row that may be a notice."""
        telling = F.transform(lines, lambda words: F.exists(words, lambda w: w.isin(*(single - FUNCTION_WORDS))))
        near = let(telling, lambda t: F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda k: F.exists(F.slice(t, k + 1, WRAPPED), lambda x: x)))
        joined = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(WRAPPED - 1)), lambda more: F.transform(near, lambda k: F.struct(
            k.alias("first"), (k + more).alias("last"), F.flatten(F.slice(lines, k + 1, more + 1)).alias("words")))))
        # with fewer than three words of notices it can't have most of one
        return F.filter(joined, lambda p: (F.size(F.get(lines, p["first"])) > 0) & (F.size(F.get(lines, p["last"])) > 0)
                        & (F.size(F.filter(p["words"], lambda w: w.isin(*single))) >= 3))

    lowered = F.lower(text)
    split = F.transform(F.split(lowered, "\n"), lambda line: F.filter(F.split(line, _BREAK), lambda w: w != ""))
    judgements = F.transform(let(split, paragraphs), lambda p: F.struct(p["first"].alias("first"), p["last"].alias("last"), judged(p["words"]).alias("notice")))
    holding = F.filter(judgements, lambda p: (p["notice"]["family"] != UNKNOWN) & (p["notice"]["chance"] >= min_chance) & (p["notice"]["cover"] >= min_cover))
    # the shortest come first, and a line belongs to one notice
    apart = F.aggregate(holding, F.filter(holding, lambda p: F.lit(False)), lambda taken, p: F.when(
        F.exists(taken, lambda t: (t["first"] <= p["last"]) & (p["first"] <= t["last"])), taken).otherwise(F.concat(taken, F.array(p))))
    tags = F.flatten(F.transform(F.regexp_extract_all(lowered, F.lit(r"spdx-license-identifier:([^\n]*)"), 1), lambda t: tagged(F.split(t, "[^a-z0-9.+-]+"))))
    return F.concat(F.transform(apart, lambda p: p["notice"]), tags)


def scan_licences(docs: DataFrame, min_chance: float = 0.5, min_cover: float = 0.6) -> DataFrame:
    """The licence notices of each document (doc_id, text).

    Returns a row per row: doc_id, n_notices, licence (the surest notice's family;
    of equals the first by name; "unknown" without one, as for null or empty texts),
    chance, and families, all that were found.
    """
    found = docs.select("doc_id", notices(F.coalesce("text", F.lit("")), min_chance, min_cover).alias("found"))
    best = F.element_at(F.array_sort(F.transform("found", lambda n: F.struct((-n["chance"]).alias("c"), n["family"].alias("family")))), 1)
    return found.select("doc_id", F.size("found").cast("long").alias("n_notices"), F.when(F.size("found") > 0, best["family"]).otherwise(UNKNOWN).alias("licence"),
                        F.when(F.size("found") > 0, -best["c"]).alias("chance"), F.array_sort(F.array_distinct(F.transform("found", lambda n: n["family"]))).alias("families"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licence family that each document states."""
    return scan_licences(read_table(spark, tables, "documents"))
