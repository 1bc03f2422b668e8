"""N-grams of whole lines with held-out contexts, against counts made in plain Python."""

from collections import Counter

import pytest

from codegram.functions.text import END_MARK, START_MARK
from codegram.operators import heldout, score

TRAIN = [["a", "b c", "a", "b c", "d"], ["a", "b c", "a"], [], ["a"] * 12, ["x", "y"], ["a", "b c", "a", "b c", "d"], None]
SCORED = [["a", "b c", "d"], [], ["z", "a", "a"], ["a", "b c", "d"]]
ORDERS = [1, 2, 3, 6]


def grams(lines, n):
    for line in lines:
        if line is not None:
            items = [START_MARK] * (n - 1) + line + [END_MARK]
            yield from ((n, tuple(items[k : k + n - 1]), items[k + n - 1]) for k in range(len(line) + 1))


@pytest.mark.parametrize("run_items", [1, heldout.RUN_ITEMS])
def test_counts_of_heldout_contexts(spark, monkeypatch, run_items):
    monkeypatch.setattr(heldout, "RUN_ITEMS", run_items)
    rows = [("train", line) for line in TRAIN] + [("eval", line) for line in SCORED]
    splits = spark.createDataFrame(rows, "split string, tokens array<string>")
    found = score.heldout_counts(splits, ORDERS).collect()
    seen, asked = (Counter(g for n in ORDERS for g in grams(lines, n)) for lines in (TRAIN, SCORED))
    contexts = {gram[:2] for gram in asked}
    expected = Counter((n, t, seen[n, c, t], asked[n, c, t]) for n, c, t in seen | asked if (n, c) in contexts)
    assert Counter((r["n"], r["token"], r["c"], r["m"]) for r in found) == expected
    assert len({(r["n"], r["ctx"]) for r in found}) == len(contexts)


def test_equal_ngrams_of_a_task_leave_it_as_one_row(spark):
    lines = spark.createDataFrame([(["a", "b"],)] * 50, "tokens array<string>").coalesce(1)
    rows = heldout.gram_counts(lines, [2, 3], "tokens").collect()
    assert sorted((r["n"], r["token"], r["count"]) for r in rows) == [(n, t, 50) for n in (2, 3) for t in (END_MARK, "a", "b")]
