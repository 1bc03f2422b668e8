"""CSV round trips, JSON sinks, model reload and restartable ingestion."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from codegram.sources import csv_io
from codegram.sources import model_store as ms
from codegram.streaming import incremental as inc
from codegram.operators import ngrams as ng

# Made-up method text for the CSV tests, chosen for awkward characters.
AWKWARD = [
    "  lead and trail  ",
    "a,b",
    'say "hi"',
    'back\\"slash',
    "line1\nline2",
    "cr\r\nlf",
    "lone\rcr",
    "ends\\",
    "",
    None,
    "nan",
    "NA",
    "null",
    "\tindented\n\t\tdeeper",
]


def test_methods_csv_round_trip(spark):
    rows = [(f"h{i}", "F.java", f"m{i}", c, f"https://www.github.com/o/r/commit/h{i}") for i, c in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, "commit_hash string, file_name string, method_name string, code string, commit_link string")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    csv_io.write_methods_csv(df, path)
    back = {r["method_name"]: r["code"] for r in csv_io.read_methods_csv(spark, path).collect()}
    for i, c in enumerate(AWKWARD):
        assert back[f"m{i}"] == (c if c != "" else None)


def test_append_by_repository_writes_headers_per_file(spark):
    rows = [(r, "master", f"h{i}", "F.java", f"m{i}", "x", "l") for i, r in enumerate([1, 1, 2, 3])]
    df = spark.createDataFrame(rows, "repo_ord long, branch string, commit_hash string, file_name string, method_name string, code string, commit_link string")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    csv_io.append_by_repository(df, path)
    csv_io.append_by_repository(df.where(F.col("repo_ord") == 3), path)
    back = csv_io.read_methods_csv(spark, path, with_branch=True)
    assert back.count() == 5
    assert back.where(F.col("branch") == "Branch Name").count() == 0
    assert sorted(f for f in os.listdir(path) if not f.startswith(".")) == ["_SUCCESS", "repo_ord=1", "repo_ord=2", "repo_ord=3"]
    header = "Branch Name,Commit Hash,File Name,Method Name,Method Code,Commit Link"
    batches = {}
    for folder in ("repo_ord=1", "repo_ord=2", "repo_ord=3"):
        parts = [f for f in os.listdir(os.path.join(path, folder)) if f.endswith(".csv")]
        batches[folder] = len(parts)
        for part in parts:
            with open(os.path.join(path, folder, part), encoding="utf-8") as fh:
                assert fh.readline().rstrip("\n") == header
    assert batches["repo_ord=3"] == 2


def test_model_reload_matches(spark):
    corpus = spark.createDataFrame([(["a", "b"],), (["a", "c"],)], "tokens array<string>")
    counts = ng.ngram_counts(corpus, [3])
    perp = spark.createDataFrame([(3, 3, 3, 2.0, True)], "n int, eval_ngrams long, vocab_size long, perplexity double, is_best boolean")
    model = ms.Model(counts, ng.context_counts(counts), ng.vocabulary(corpus), perp)
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    observed = ms.save_model(model, path)
    back = ms.load_model(spark, path)
    ms.verify_reload(observed, back)
    assert observed["ngram_counts"][0] == 5
    tampered = ms.Model(back.ngram_counts.limit(3), back.context_counts, back.vocabulary, back.perplexity)
    with pytest.raises(AssertionError):
        ms.verify_reload(observed, tampered)
    assert back.best_n() == 3


def test_ingest_restart_adds_no_duplicates(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/odd/commit_files.parquet")
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-out-")
    first, second = files.where("rev_id % 2 = 0"), files.where("rev_id % 2 = 1")
    first.write.parquet(f"{src}/batch1")
    schema = files.schema

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(src)
        inc.ingest_revisions(stream, f"{work}/table", f"{work}/checkpoint")

    run()
    second.write.parquet(f"{src}/batch2")
    first.limit(50).write.parquet(f"{src}/batch3")
    run()
    run()
    table = inc.read_revisions_table(spark, f"{work}/table")
    expected = files.where(
        F.col("file_name").endswith(".java") & F.col("source").isNotNull() & (F.length("source") > 0)
    ).select("rev_id").distinct()
    assert table.count() == table.select("rev_id").distinct().count() == expected.count()


def test_merge_is_skipped_when_repeated(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/odd/token_lines.parquet")
    store = tempfile.mkdtemp(prefix="store-") + "/s"
    a, b = lines.where("line_id % 3 = 0"), lines.where("line_id % 3 <> 0")
    assert inc.merge_ngram_counts(spark, a, "a", store)
    assert inc.merge_ngram_counts(spark, b, "b", store)
    before = sorted(inc.read_ngram_counts(spark, store).collect())
    assert not inc.merge_ngram_counts(spark, a, "a", store)
    after = sorted(inc.read_ngram_counts(spark, store).collect())
    assert before == after
    whole = inc.batch_counts(lines)
    assert whole.count() == len(after)
    assert whole.agg(F.sum("ngram_count")).collect()[0][0] == sum(r["ngram_count"] for r in after)


def test_merge_rewrites_only_its_own_buckets(spark):
    store = tempfile.mkdtemp(prefix="store-")
    first = spark.createDataFrame([(1, "a b c d e f g h"), (2, "i j k l m n")], "line_id long, line string")
    second = spark.createDataFrame([(3, "a b")], "line_id long, line string")
    empty = second.where("false")
    assert all(inc.merge_ngram_counts(spark, rows, name, store) for name, rows in (("1", first), ("2", second), ("3", empty)))
    versions = spark.read.parquet(f"{store}/rows").groupBy("version").agg(F.count_distinct("bucket").alias("buckets"))
    written = {r["version"]: r["buckets"] for r in versions.collect()}
    assert written[2] <= 3 < written[1] and 3 not in written
    got = {(*r["context"], r["token"]): (r["ngram_count"], r["context_count"]) for r in inc.read_ngram_counts(spark, store).collect()}
    assert len(got) == 17
    assert got["<s>", "<s>", "a"] == (2, 3)
    assert got["a", "b", "c"] == got["a", "b", "</s>"] == (1, 2)


def test_stored_methods_hold_the_smallest_id_of_each_code(spark):
    """A smaller id that comes later replaces the stored row; other buckets stay as they are."""
    schema = "method_id long, code string"
    source, work = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-out-")
    first = [(k, f"code {k}") for k in range(10, 60)] + [(70, "code 11")]
    arrivals = [[(9, None)], first, [(3, "code 10"), (80, "code 12")], []]
    for number, rows in enumerate(arrivals):
        spark.createDataFrame(rows, schema).write.parquet(f"{source}/{number}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(source)
        inc.dedup_methods(stream, f"{work}/table", f"{work}/checkpoint")
    expected = {f"code {k}": k for k in range(10, 60)} | {"code 10": 3}
    stored = inc.read_dedup_table(spark, f"{work}/table").collect()
    assert {r["code"]: r["method_id"] for r in stored} == expected and len(stored) == 50
    versions = spark.read.parquet(f"{work}/table/rows").groupBy("version").agg(F.count_distinct("bucket").alias("buckets"))
    assert {r["version"]: r["buckets"] for r in versions.collect()}[3] <= 2
