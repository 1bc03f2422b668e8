"""Clustered tables: a read for a few keys gives their rows and scans little else."""

import pytest
from pyspark.sql import functions as F
from codegram.session import new_run_dir
from codegram.sources import clustered


def scanned_rows(df):
    """Rows that the scans of a plan without shuffles have read."""
    rows = df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    counts = [leaves.apply(k).metrics().get("numOutputRows").get().value() for k in range(leaves.size())]
    return rows, sum(counts)


@pytest.mark.parametrize("folder_rows", [1_000_000, 5000])
def test_reading_few_keys_scans_few_rows(spark, monkeypatch, folder_rows):
    monkeypatch.setattr(clustered, "FOLDER_ROWS", folder_rows)
    rows = spark.range(40_000).select(F.xxhash64(F.floor(F.col("id") / 2)).alias("h1"), "id")
    table = clustered.write_clustered(rows, f"{new_run_dir(spark, 'clustered')}/t", 40_000, "h1", "id")
    keys = [r["h1"] for r in rows.where("id in (0, 777, 39999)").collect()]
    with clustered.single_keys(spark):
        found, scanned = scanned_rows(table.at(keys))
    assert sorted(r["id"] for r in found) == [0, 1, 776, 777, 39998, 39999]
    assert scanned <= 2 * len(keys) * clustered.PAGE_ROWS
    assert table.at(None).count() == 40_000


def test_few_keys(spark, monkeypatch):
    rows = spark.createDataFrame([(3,), (1,), (3,), (None,)], "k long")
    assert clustered.few_keys(rows, "k") == [1, 3]
    monkeypatch.setattr(clustered, "FEW_KEYS", 1)
    assert clustered.few_keys(rows, "k") is None


def test_many_keys_are_not_looked_up_one_by_one(spark):
    assert clustered.few_keys(spark.range(800), "id") is None
