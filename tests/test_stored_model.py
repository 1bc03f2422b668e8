"""Stored models put to use: scores of lines, completions of given prompts, the learning curve."""

import math
import os

import pytest

from codegram.operators import ngrams as ng
from codegram.operators import score
from codegram.plans import experiment as ex
from codegram.plans import model_jobs as jobs


@pytest.fixture(scope="module")
def run(spark):
    rows = [(i, [["a", "b", "c"], ["a", "b"], ["b", "a"], [], ["c"]][i % 5] + ["d"] * (i % 3)) for i in range(60)]
    corpus = spark.createDataFrame(rows, "line_id long, tokens array<string>")
    return ex.train_select_order(spark, corpus, orders=(3, 4))


def model_of(run):
    """Counts, context counts, order and vocabulary size by plain loops over the train lines."""
    n, counts, totals, vocabulary = run.best_n, {}, {}, set()
    for row in run.splits.where("split = 'train'").collect():
        vocabulary |= set(row["tokens"])
        for context, token in grams(row["tokens"], n):
            counts[context, token] = counts.get((context, token), 0) + 1
            totals[context] = totals.get(context, 0) + 1
    return n, counts, totals, len(vocabulary)


def grams(tokens, n):
    pad = ["<s>"] * (n - 1) + list(tokens) + ["</s>"]
    return [(tuple(pad[p - n + 1 : p]), pad[p]) for p in range(n - 1, len(pad))]


def test_line_scores_equal_plain_loops(spark, run):
    n, counts, totals, size = model_of(run)
    got = {r["line_id"]: r for r in ex.score_lines(run.model, run.splits).collect()}
    lines = run.splits.collect()
    assert len(got) == len(lines) == 60
    for line in lines:
        own = grams(line["tokens"], n)
        chances = [(counts.get(g, 0) + 1) / (totals.get(g[0], 0) + size) for g in own]
        row, worst = got[line["line_id"]], chances.index(min(chances))
        assert row["ngrams"] == len(own)
        assert row["unseen"] == sum(g not in counts for g in own)
        assert row["perplexity"] == pytest.approx(math.exp(-sum(map(math.log, chances)) / len(own)))
        assert (row["oddest_pos"], row["oddest_token"]) == (worst + 1, own[worst][1])


def test_given_prompts_get_draws_with_their_chances(spark, run):
    n, counts, totals, size = model_of(run)
    prompts = spark.createDataFrame([(7, ["a"]), (8, []), (9, ["a"]), (10, ["new"])], "line_id long, prompt array<string>")
    rows = ex.complete_prompts(run.model, prompts, max_tokens=3).collect()
    assert sorted(r["line_id"] for r in rows) == [7, 8, 9, 10]
    for row in rows:
        history = list(row["prompt"])
        assert len(row["drawn"]) == 3 or row["drawn"][-1] == "</s>"
        for token, chance in zip(row["drawn"], row["probabilities"], strict=True):
            context = tuple((["<s>"] * (n - 1) + history)[-(n - 1) :])
            expected = (counts.get((context, token), 0) + 1) / (totals.get(context, 0) + size + 1)
            assert chance == pytest.approx(expected)
            history.append(token)


def test_learning_curve_ends_at_the_full_model(spark, run):
    from codegram.operators import split as sp

    curve = score.learning_curve(sp.seeded_shuffle(run.splits), 48, run.vocab_size, run.best_n).orderBy("step").collect()
    assert [r["train_rows"] for r in curve] == [s * 48 // 10 for s in range(1, 11)]
    unseen = [r["unseen"] for r in curve]
    assert unseen == sorted(unseen, reverse=True)
    best = run.sweep.where("is_best").first()
    assert curve[-1]["perplexity"] == pytest.approx(best["perplexity"])


def test_training_from_the_csv_equals_training_from_the_table(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    rows = jobs.train_from_methods_csv(spark, tables).collect()
    assert sorted(r["n"] for r in rows) == list(ng.ORDERS)
    assert sum(r["is_best"] for r in rows) == 1
    kept = jobs.mj.cleaned(spark, tables).where("code <> ''").count()
    assert {r["train_methods"] + r["eval_methods"] + r["test_methods"] for r in rows} == {kept}
