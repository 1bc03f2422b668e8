"""The size of tasks and of batches stays the same however large the tables are."""

import pandas as pd

from codegram.operators import mine as mn
from codegram.operators import ngrams as ng
from codegram.plans import method_jobs as mj


def test_more_methods_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(mj, "LEXED_ROWS", 10)
    rows = spark.range(0, 1000, 1, 1)
    assert mj.dealt(rows).rdd.getNumPartitions() == 101


def test_more_items_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ng, "TASK_ITEMS", 10)
    corpus = spark.createDataFrame([(["a"] * 9,)] * 100, "tokens array<string>")
    assert ng.task_number(corpus) == 101


def test_scanner_gets_few_files_at_a_time(spark, monkeypatch):
    def sizes(span, carry, keep_all):
        def run(batches):
            for files in batches:
                yield pd.DataFrame({"rev_id": [len(files)], "method_ord": [1], "method_name": "", "code": "", "error": ""})

        return run

    monkeypatch.setattr(mn, "_extract_batches", sizes)
    files = spark.range(0, 1200, 1, 1).selectExpr("id as rev_id", "'class A {}' as source")
    found = [r["rev_id"] for r in mn.extract_methods(files, spread=False).collect()]
    assert sum(found) == 1200 and max(found) <= mn.BATCH_FILES
