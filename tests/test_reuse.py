"""Stored tables outlive a stopped write; reply lists are parsed strictly."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from tessera.operators import reuse


def test_a_failed_pointer_write_keeps_the_stored_rows(spark, scratch, monkeypatch):
    batch = lambda k: spark.createDataFrame([(k, "x")], "id bigint, v string")
    for k in (1, 2):
        reuse.upsert(batch(k), scratch, "t", ["id"], [F.col("v")])

    def stopped(*_):
        raise OSError("stopped while writing")

    with monkeypatch.context() as patch:
        patch.setattr(reuse, "set_pointer", stopped)
        with pytest.raises(OSError):
            reuse.upsert(batch(3), scratch, "t", ["id"], [F.col("v")])
    assert sorted(r["id"] for r in reuse.upsert(batch(4), scratch, "t", ["id"], [F.col("v")]).collect()) == [1, 2, 4]


def test_a_batch_rewrites_only_the_buckets_of_its_rows(spark, scratch):
    def merge(first, last, v):
        rows = spark.range(first, last).selectExpr("id", f"{v} AS v")
        return {r["id"]: r["v"] for r in reuse.upsert(rows, scratch, "t", ["id"], [F.col("v").desc()]).collect()}

    paths = lambda: json.loads(reuse.follow_pointer(spark, f"{scratch}/t-buckets"))
    assert merge(0, 0, 1) == {}
    assert merge(0, 500, 1) == dict.fromkeys(range(500), 1)
    before = paths()
    assert merge(5, 8, 2) == dict.fromkeys(range(500), 1) | {5: 2, 6: 2, 7: 2}
    assert 1 <= sum(before[b] != path for b, path in paths().items()) <= 3
    assert merge(7, 10, 0)[7] == 2
    before = paths()
    assert merge(0, 0, 9)[5] == 2 and paths() == before
    assert merge(50, 620, 3) == {k: 2 if k in (5, 6, 7) else 3 if k >= 50 else 1 for k in range(620)}


def test_a_small_run_reads_only_the_buckets_of_its_inputs(spark, scratch):
    store = reuse.ResultStore(f"{scratch}/store", "key string, n bigint", ["id"])
    results = lambda first, last: spark.range(first, last).selectExpr("id", "'k' || id AS key", "id * 2 AS n")
    assert store.near(results(0, 5)).count() == 0
    store.add(results(0, 300), results(0, 300))
    store.add(results(290, 310), results(290, 310))
    assert sorted(r.n for r in store.near(results(0, 310)).collect()) == [2 * k for k in range(310)]
    own = results(7, 8).select(reuse.bucket_of(["id"])).first()[0]
    for folder in os.listdir(f"{scratch}/store"):
        if folder.startswith("_bucket=") and folder != f"_bucket={own}":
            for name in os.listdir(f"{scratch}/store/{folder}"):
                if name.endswith(".parquet"):
                    with open(f"{scratch}/store/{folder}/{name}", "w") as file:
                        file.write("broken on purpose")
    assert {r.key: r.n for r in store.near(results(7, 8)).collect()}["k7"] == 14
