"""Mining jobs and streams on small repositories written here (all sources are invented)."""

import tempfile

import pytest
from pyspark.sql import functions as F

from codegram.operators import mine as mn
from codegram.plans import mining_jobs, token_jobs
from codegram.streaming import incremental as inc

FILES = (
    "rev_id long, repo_ord long, branch string, commit_ord long, file_ord int, commit_hash string, "
    "file_name string, source string"
)


def java(method: str) -> str:
    return f"class A {{\n  @Deprecated\n  int {method}() {{\n    return 1;\n  }}\n}}"


@pytest.fixture(scope="module")
def history(spark):
    """25 repositories with one file each, and a commit with two files of the same name."""
    manifest = spark.createDataFrame([(k, f"o/r{k}") for k in range(25)], "repo_ord long, name string")
    rows = [(k, k, "dev" if k % 2 else "master", 1, 0, f"h{k}", "A.java", java(f"m{k}")) for k in range(25)]
    rows += [(100 + k, 3, "master", 2, k, "same", "Util.java", java(f"util{k}")) for k in range(2)]
    return manifest, spark.createDataFrame([*rows, rows[0]], FILES)


def test_whole_history_has_every_repository_and_branch(history):
    rows = mn.mine_methods(*history, limit=None, branch=None).collect()
    assert sorted(r["method_name"] for r in rows) == sorted([*[f"m{k}" for k in range(25)], "util0", "util1"])
    first = next(r for r in rows if r["method_name"] == "m0")
    assert first["code"] == "  @Deprecated\n  int m0() {\n    return 1;\n  }"
    assert first["commit_link"].endswith("o/r0/commit/h0")


def test_first_repositories_on_master(history):
    names = {r["method_name"] for r in mn.mine_methods(*history).collect()}
    assert names == {*[f"m{k}" for k in range(0, 20, 2)], "util0", "util1"}


def test_incremental_mining_loses_and_repeats_nothing(spark, history):
    manifest, files = history
    every = mn.mine_methods(manifest, files, limit=None, branch=None)
    mined = every.where(F.col("method_name").isin("m1", "m22", "util0"))
    out = tempfile.mkdtemp(prefix="mined-") + "/out"
    for _ in range(2):
        rows = mn.mine_incremental(manifest, files, mined, out).collect()
        expected = [f"m{k}" for k in range(25) if k not in (1, 22)] + ["util1"]
        assert sorted(r["method_name"] for r in rows) == sorted(expected)


def test_extraction_counts(history):
    _, files = history
    counts = mn.extraction_counts(files)
    overall = counts.where("level = 'overall'").first()
    assert (overall["revisions"], overall["rejected"], overall["methods"]) == (27, 0, 27)
    assert counts.where("level = 'repository' and repo_ord = 3").first()["methods"] == 3


def test_streams_read_a_folder_of_part_files(spark, data_dir):
    tables = tempfile.mkdtemp(prefix="tables-")
    for name in ("commit_files", "methods"):
        spark.read.parquet(f"{data_dir}/odd/{name}.parquet").repartition(5).write.parquet(f"{tables}/{name}.parquet")
    pairs = ((inc.stream_ingest_revisions_job, "rev_id"), (inc.stream_dedup_methods_job, "method_id"))
    for job, key in pairs:
        folder, file = (sorted(r[key] for r in job(spark, d).collect()) for d in (tables, f"{data_dir}/odd"))
        assert folder == file and len(set(file)) == len(file)


def test_unreadable_log_raises_and_leaves_the_counts(spark):
    store = tempfile.mkdtemp(prefix="store-")
    lines = spark.createDataFrame([(0, "a b")], "line_id long, line string")
    assert inc.merge_ngram_counts(spark, lines, "first", store)
    before = sorted(inc.read_ngram_counts(spark, store).collect())
    hidden = tempfile.mkdtemp(prefix="broken-")
    with open(f"{hidden}/log", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="Parquet"):
        inc.merge_ngram_counts(spark, lines, "second", hidden)
    assert sorted(inc.read_ngram_counts(spark, store).collect()) == before


def test_jobs_store_their_tables(spark, data_dir):
    counts = token_jobs.ngram_counts(spark, f"{data_dir}/sf0.001")
    assert counts.inputFiles() and all("/n=" in f for f in counts.inputFiles())
    assert any("/valid/" in f for f in mining_jobs.quarantine_revisions(spark, f"{data_dir}/odd").inputFiles())
