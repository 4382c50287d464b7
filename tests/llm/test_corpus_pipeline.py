"""The document pipeline on small tables made up for the tests."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tessera.llm import neardup
from tessera.session import BATCH_KEY, BATCH_TEXTS, work_root

WORDS = "the quick brown fox jumps over a lazy dog while many small birds sing near an old stone bridge of grey rock".split()
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row int, doc string"


def prose(seed: int, n: int = 80) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


LEAK = prose(900, 30)
#: Repeated rows, copies and a benchmark passage under missing and repeated ids, and rows without words.
ODD = [(1, prose(1)), (1, prose(1)), (None, prose(1)), (None, prose(2)), (None, prose(2) + " end"), (5, prose(5)), (5, prose(6)),
       (None, prose(7) + " " + LEAK), (8, LEAK + " " + prose(8)), (9, None), (9, None), (None, "")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("pipeline"))
    good = [(k, prose(k)) for k in range(100, 180)]
    bad = [(k, " ".join(w + "$$%" for w in prose(k).split())) for k in range(200, 260)]
    rows = [(k, t, "en", f"s{len(t or '') % 2}", len(t or ""), 7, "x") for k, t in [*ODD, *good, *bad]]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 200), 0) for k, _ in good + bad], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, LEAK)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def texts(df) -> Counter:
    return Counter(r["text"] for r in df.select("text").collect())


def test_one_document_of_each_group_stays_whatever_its_id(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").filter("doc_id is null or doc_id < 100")
    kept = corpus_pipeline.one_of_each(spark, docs, tables)
    assert kept.columns == docs.columns
    left = texts(kept)
    assert left.pop(prose(2), 0) + left.pop(prose(2) + " end", 0) == 1
    assert left == Counter([prose(1), prose(5), prose(6), prose(7) + " " + LEAK, LEAK + " " + prose(8), None, None, ""])


def test_benchmark_passages_leave_whatever_their_id(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.without_benchmarks(spark, docs, tables)
    assert kept.columns == docs.columns
    assert texts(docs) - texts(kept) == Counter([prose(7) + " " + LEAK, LEAK + " " + prose(8)])


def test_all_stages_run_on_odd_and_on_empty_tables(spark, tables, tmp_path):
    placed = corpus_pipeline.run(spark, tables).collect()
    ids = {r["doc_id"] for r in placed}
    assert len(ids & set(range(100, 180))) > 60 and not ids & {8, *range(200, 260)}
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_python_gets_few_texts_at_once(spark, tables):
    spark.conf.unset(BATCH_KEY)
    corpus_pipeline.one_of_each(spark, spark.read.parquet(f"{tables}/documents.parquet"), tables)
    sizes = spark.range(0, 5000, 1, 1).mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n bigint").collect()
    assert sum(r["n"] for r in sizes) == 5000 and max(r["n"] for r in sizes) <= BATCH_TEXTS


def test_a_group_meets_at_its_middle_and_leaves_no_tables(spark, monkeypatch):
    """Variants of one text that are each like it, and few like each other: not all pairs are compared."""
    base, compared, verified = [f"w{k}" for k in range(400)], [], neardup.verified
    monkeypatch.setattr(neardup, "verified", lambda pairs, sets: compared.append(pairs.count()) or verified(pairs, sets))
    rows = [(k, " ".join([*base[: 6 * k], *(f"x{k}-{n}" for n in range(22)), *base[6 * k + 22 :]])) for k in range(60)]
    groups = neardup.near_duplicates(spark.createDataFrame([*rows, (99, " ".join(base))], "doc_id bigint, text string")).collect()
    assert {r["component_id"] for r in groups} == {0} and len(groups) == 61
    assert sum(compared) < 200
    assert not list(Path(work_root(spark), "shingle-sets").glob("*"))
