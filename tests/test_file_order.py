"""Rows keep their numbers: file names with large numbers, appended files, and copies that lose their times."""

import os
import shutil

from codegram.session import new_run_dir
from codegram.sources import csv_io
from codegram.sources.listings import file_places, keep_file_order, read_text_corpus


def lines(spark, path):
    return {r["line_id"]: r["code"] for r in read_text_corpus(spark, str(path)).collect()}


def test_files_are_ordered_by_number(spark, tmp_path):
    names = ["part-00002.txt", "part-10001.txt", "part-100000.txt"]
    for k, name in enumerate(names):
        (tmp_path / name).write_text(f"{k}a\n\n{k}b\n")
        os.utime(tmp_path / name, (100 - k, 100 - k))
    assert lines(spark, tmp_path) == {0: "0a", 2: "0b", 3: "1a", 5: "1b", 6: "2a", 8: "2b"}


def test_appended_lines_change_no_earlier_number(spark):
    path = new_run_dir(spark, "text") + "/lines"
    rows = spark.range(30).selectExpr("concat('first ', id) as value")
    rows.repartition(4).write.text(path)
    before = lines(spark, path)
    assert len(before) == 30
    for word in ("second", "third"):
        spark.range(9).selectExpr(f"concat('{word} ', id) as value").repartition(3).write.mode("append").text(path)
    after = lines(spark, path)
    assert {k: v for k, v in after.items() if k < 30} == before
    assert {v.split()[0] for k, v in after.items() if 30 <= k < 39} == {"second"}
    assert sorted(after) == list(range(48))


def test_a_kept_order_outlasts_copies(spark, tmp_path):
    """The folder's own table decides, also when a copy gives all files new times in another order."""
    path = tmp_path / "old"
    for text in ("x", "y", "z"):
        spark.createDataFrame([(f"{text} {k}",) for k in range(4)], "value string").repartition(2).write.mode("append").text(str(path))
        keep_file_order(spark, str(path))
    before = lines(spark, path)
    assert [before[k].split()[0] for k in range(12)] == ["x"] * 4 + ["y"] * 4 + ["z"] * 4
    copy = tmp_path / "new"
    shutil.copytree(path, copy)
    files = sorted((r["place"], r["file"]) for r in file_places(spark, str(copy)).collect())
    for place, name in files:
        os.utime(copy / name, (1000 - place, 1000 - place))
    assert lines(spark, copy) == before


def test_methods_csv_keeps_its_order_over_appends(spark):
    path = new_run_dir(spark, "csv") + "/methods"
    columns = "commit_hash string, file_name string, method_name string, code string, commit_link string"

    def methods(start):
        rows = [("h", "F.java", f"m{k:02}", f"line\n{k}", "l") for k in range(start, start + 6)]
        return spark.createDataFrame(rows, columns).repartitionByRange(3, "method_name")

    csv_io.write_methods_csv(methods(0), path)
    csv_io.write_methods_csv(methods(6), path, mode="append")
    found = {r["method_id"]: r["method_name"] for r in csv_io.read_methods_csv_in_order(spark, path).collect()}
    assert found == {k: f"m{k:02}" for k in range(12)}
