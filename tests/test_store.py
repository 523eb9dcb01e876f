"""Versioned result tables: a rerun replaces what readers see and deletes
nothing."""

from __future__ import annotations

import os
import tempfile

from panelcast.plans import forecast_store
from panelcast.sources import store


def test_rewrite_commits_a_new_version(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "t")
    first = store.write_table(spark.createDataFrame([(1, "a")], "k int, v string"), path, sort_keys=["k"])
    second = store.write_table(spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string"), path)
    assert store.latest_version(spark, path) == second != first
    assert sorted(r["k"] for r in store.read_table(spark, path).collect()) == [2, 3]
    assert os.path.isdir(os.path.join(path, first)) and os.path.isdir(os.path.join(path, second))


def test_partitioned_table_rewrites_only_given_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "p")
    schema = "k int, m string"
    store.write_partitions(spark.createDataFrame([(1, "a"), (2, "b")], schema), path, "m")
    before = store.partition_versions(spark, path)
    store.write_partitions(spark.createDataFrame([(3, "b")], schema), path, "m")
    after = store.partition_versions(spark, path)
    assert after["a"] == before["a"] and after["b"] != before["b"]
    rows = sorted(r["k"] for r in store.read_partitions(spark, path, "m", "k int").collect())
    assert rows == [1, 3]
    assert store.read_partitions(spark, os.path.join(path, "none"), "m", "k int").count() == 0


def test_forecasts_of_a_part_are_in_one_file(spark, tmp_path):
    names = spark.range(300).selectExpr("'P' AS province", "cast(id as string) AS county", "1 AS step", "current_date() AS ds", "0D AS yhat")
    forecast_store._write_forecasts(names.repartition(4), str(tmp_path / "forecasts"))
    files = [str(f.parent) for f in (tmp_path / "forecasts").glob("v*/_part=*/*.parquet")]
    assert len(files) == len(set(files)) > 32
