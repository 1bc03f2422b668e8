"""What keeps training cheap on a large corpus: each row is prepared once, and few n-grams are shuffled."""

from codegram.operators import score
from codegram.plans.experiment import write_splits
from codegram.session import new_run_dir


def test_splitting_prepares_each_row_once(spark):
    prepared = spark.sparkContext.accumulator(0)

    def prepare(batches):
        for batch in batches:
            prepared.add(len(batch))
            yield batch

    corpus = spark.range(100).selectExpr("id AS line_id", "array('a') AS tokens")
    splits = write_splits(corpus.mapInPandas(prepare, corpus.schema), new_run_dir(spark, "prepared"))
    assert splits.count() == 100
    assert prepared.value == 100


def test_full_context_sets_still_drop_long_contexts(spark, monkeypatch):
    monkeypatch.setattr(score, "CONTEXT_WORDS", 256)
    held_out, other = ([f"{name}{i}" for i in range(3000)] for name in "ab")
    splits = spark.createDataFrame([("train", other), ("eval", held_out)], "split string, tokens array<string>")
    counts = score.heldout_counts(splits)
    assert counts.where("m > 0").count() == 8 * 3001
    assert counts.where("m = 0").count() < 3000
