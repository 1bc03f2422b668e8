"""N-gram counts of many orders from one shuffle, against counts made in plain Python."""

from collections import Counter

from codegram.functions.text import END_MARK, START_MARK
from codegram.operators import ngrams as ng

LINES = [["a", "b c", "a", "b c", "d"], ["a", "b c", "a"], [], ["a"] * 12, ["a", "b c", "a", "b c", "d"]]


def expected(n):
    found = Counter()
    for line in LINES:
        items = [START_MARK] * (n - 1) + line + [END_MARK]
        found.update((n, tuple(items[k : k + n - 1]), items[k + n - 1]) for k in range(len(line) + 1))
    return found


def corpus(spark):
    return spark.createDataFrame([(line,) for line in LINES], "tokens array<string>")


def test_counts_of_short_and_long_orders(spark, monkeypatch):
    monkeypatch.setattr(ng, "TASK_ITEMS", 3)
    orders = [1, 2, 3, 4, 5, 6, 10]
    rows = ng.ngram_counts(corpus(spark), orders).collect()
    found = {(r["n"], tuple(r["context"]), r["token"]): r["ngram_count"] for r in rows}
    assert len(found) == len(rows)
    assert found == sum((expected(n) for n in orders), Counter())


def test_long_orders_are_shuffled_once(spark, capsys):
    tables = ng.ngram_counts_by_order(corpus(spark), [5, 10])
    for table in tables:
        table.explain()
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_contexts_are_summed_where_their_ngrams_were_counted(spark, capsys):
    orders = [3, 5, 10]
    for n, counts in zip(orders, ng.ngram_counts_by_order(corpus(spark), orders), strict=True):
        found = ng.context_counts(counts)
        if n > ng.NEAR_ITEMS:
            found.explain()
            assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
        own = Counter()
        for (_, context, _), number in expected(n).items():
            own[context] += number
        assert {tuple(r["context"]): r["context_count"] for r in found.collect()} == own
