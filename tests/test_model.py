"""Hand-computed model arithmetic, splits and sampling on rows built here."""

import hashlib
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from codegram.operators import ngrams as ng
from codegram.operators import score
from codegram.operators import split as sp

TRAIN = [["a", "b"], ["a", "c"], ["a", "b"]]


def corpus(spark, rows, split=None):
    data = [(i, r, split) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "line_id long, tokens array<string>, split string")


def heldout(spark, eval_rows, orders=(3,)):
    rows = corpus(spark, TRAIN, "train").unionByName(
        corpus(spark, eval_rows, "eval").withColumn("line_id", F.col("line_id") + 100)
    )
    result = score.sweep_heldout(rows, 3, orders).collect()
    return {r["n"]: r for r in result}


@pytest.mark.parametrize(
    "eval_rows, expected",
    [
        ([["a", "b"]], 5 ** (1 / 3)),
        ([["a", "z"]], 3.0),
        ([["a", "b"], ["a", "z"]], 135 ** (1 / 6)),
        ([[]], 6.0),
    ],
)
def test_heldout_perplexity_by_hand(spark, eval_rows, expected):
    for exact in (False, True):
        rows = corpus(spark, TRAIN, "train").unionByName(
            corpus(spark, eval_rows, "eval").withColumn("line_id", F.col("line_id") + 100)
        )
        got = score.sweep_heldout(rows, 3, [3], exact_keys=exact).collect()[0]
        assert got["perplexity"] == pytest.approx(expected, rel=1e-9)


def test_no_eval_rows_is_infinite(spark):
    rows = corpus(spark, TRAIN, "train")
    got = score.sweep_heldout(rows, 3, [3, 4]).collect()
    assert all(math.isinf(r["perplexity"]) and r["eval_ngrams"] == 0 for r in got)


def test_in_sample_perplexity_by_hand(spark):
    got = score.sweep_in_sample(corpus(spark, TRAIN), 3, [3]).collect()[0]
    assert got["ngrams"] == 9
    assert got["perplexity"] == pytest.approx(225 ** (1 / 9), rel=1e-9)


def test_tie_goes_to_smaller_order(spark):
    by_n = heldout(spark, [["a", "b"]], orders=range(3, 11))
    assert len({round(r["perplexity"], 9) for r in by_n.values()}) == 1
    rows = spark.createDataFrame([tuple(r) for r in by_n.values()], "n int, eval_ngrams long, vocab_size long, perplexity double")
    best = score.best_order(rows).collect()
    assert [r["n"] for r in best] == [3]


def test_counts_and_contexts_by_hand(spark):
    counts = ng.ngram_counts(corpus(spark, TRAIN), [3])
    got = {(tuple(r["context"]), r["token"]): r["ngram_count"] for r in counts.collect()}
    assert got == {
        (("<s>", "<s>"), "a"): 3,
        (("<s>", "a"), "b"): 2,
        (("<s>", "a"), "c"): 1,
        (("a", "b"), "</s>"): 2,
        (("a", "c"), "</s>"): 1,
    }
    ctx = {tuple(r["context"]): r["context_count"] for r in ng.context_counts(counts).collect()}
    assert ctx == {("<s>", "<s>"): 3, ("<s>", "a"): 3, ("a", "b"): 2, ("a", "c"): 1}


def test_count_sums_equal_tokens_plus_rows(spark):
    rows = [["x"] * k + ["y"] for k in range(7)] + [[]]
    counts = ng.ngram_counts(corpus(spark, rows)).groupBy("n").agg(F.sum("ngram_count").alias("s")).collect()
    expected = sum(len(r) for r in rows) + len(rows)
    assert {r["n"]: r["s"] for r in counts} == {n: expected for n in range(3, 11)}


@pytest.mark.parametrize(
    "n_rows, script, notebook",
    [(5, (4, 0, 1), (4, 0, 1)), (6, (4, 1, 1), (4, 0, 2)), (10, (8, 1, 1), (8, 1, 1)), (19, (15, 2, 2), (15, 1, 3))],
)
def test_split_sizes_by_rule(spark, n_rows, script, notebook):
    ids = spark.range(n_rows).withColumnRenamed("id", "line_id")
    for rule, expected in ((sp.SCRIPT_RULE, script), (sp.NOTEBOOK_RULE, notebook)):
        for fn in (sp.split_labels, sp.split_corpus):
            row = sp.split_sizes(fn(ids, rule=rule)).collect()[0]
            assert (row["train"], row["eval"], row["test"]) == expected


def test_ranks_do_not_depend_on_partitioning(spark):
    ids = spark.range(5000).withColumnRenamed("id", "line_id")
    one = {r["line_id"]: r["rank"] for r in sp.seeded_shuffle(ids.coalesce(1)).collect()}
    many = {r["line_id"]: r["rank"] for r in sp.seeded_shuffle(ids.repartition(13)).collect()}
    coarse = {r["line_id"]: r["rank"] for r in sp.seeded_shuffle(ids, digits=1).collect()}
    assert one == many == coarse
    assert sorted(one.values()) == list(range(5000))
    labels = {r["line_id"]: r["split"] for r in sp.split_labels(ids.repartition(7)).collect()}
    ranked = {r["line_id"]: r["split"] for r in sp.split_corpus(ids).collect()}
    assert labels == ranked


def sequential_completions(train_rows, prompts, n, max_tokens, k=1.0, seed=42):
    """The sampler written as one loop per prompt, straight from the model's definition."""
    counts = {}
    for row in train_rows:
        pad = ["<s>"] * (n - 1) + row + ["</s>"]
        for p in range(n - 1, len(pad)):
            key = tuple(pad[p - n + 1 : p])
            counts.setdefault(key, {})
            counts[key][pad[p]] = counts[key].get(pad[p], 0) + 1
    candidates = sorted({t for row in train_rows for t in row} | {"</s>"})
    w = len(candidates)
    out = {}
    for ti, prompt in prompts:
        history = list(prompt)
        for step in range(max_tokens):
            context = tuple((["<s>"] * (n - 1) + history)[-(n - 1) :])
            successors = counts.get(context, {})
            total = sum(successors.values())
            u = int(hashlib.md5(f"{seed}:{ti}:{step}".encode()).hexdigest()[:13], 16) / 2**52
            x = u * (total + k * w)
            if x < total:
                running = 0
                for token in sorted(successors):
                    running += successors[token]
                    if x < running:
                        break
            else:
                token = candidates[min(int((x - total) // k), w - 1)]
            out[(ti, step)] = (token, (successors.get(token, 0) + k) / (total + k * w))
            if token == "</s>":
                break
            history.append(token)
    return out


def test_invalid_parameters_fail_clearly(spark):
    rows = corpus(spark, TRAIN, "train")
    with pytest.raises(ValueError):
        score.sweep_heldout(rows, 0, [3])
    with pytest.raises(ValueError):
        score.sweep_heldout(rows, 3, [3], k=0)


def test_test_split_scored_like_eval(spark):
    rows = corpus(spark, TRAIN, "train").unionByName(
        corpus(spark, [["a", "b"], ["a", "z"]], "test").withColumn("line_id", F.col("line_id") + 100)
    )
    got = score.sweep_heldout(rows, 3, [3], scored_split="test").collect()[0]
    assert got["eval_ngrams"] == 6
    assert got["perplexity"] == pytest.approx(135 ** (1 / 6), rel=1e-9)
    untouched = score.sweep_heldout(rows, 3, [3]).collect()[0]
    assert untouched["eval_ngrams"] == 0 and math.isinf(untouched["perplexity"])
    with pytest.raises(ValueError):
        score.sweep_heldout(rows, 3, [3], scored_split="train")


@pytest.mark.parametrize("words", [1, score.CONTEXT_WORDS])
@pytest.mark.parametrize("exact_keys", [False, True])
def test_context_filter_changes_no_perplexity(spark, monkeypatch, words, exact_keys):
    """Neither a set that is full, which drops nothing, nor one that drops all foreign contexts does."""
    monkeypatch.setattr(score, "CONTEXT_WORDS", words)
    lines = [[f"t{(k * j) % 11}" for j in range(k % 9)] for k in range(200)]
    rows = corpus(spark, lines, "train").unionByName(corpus(spark, lines[3:30:4] + [["new", "t1"]], "eval"))
    size = len({t for line in lines for t in line})
    got = {r["n"]: (r["eval_ngrams"], r["perplexity"]) for r in score.sweep_heldout(rows, size, [2, 3], exact_keys=exact_keys).collect()}
    for n in (2, 3):
        counts, totals, logs = {}, {}, []
        for line in lines:
            pad = ["<s>"] * (n - 1) + line + ["</s>"]
            for p in range(n - 1, len(pad)):
                context = tuple(pad[p - n + 1 : p])
                counts[context, pad[p]] = counts.get((context, pad[p]), 0) + 1
                totals[context] = totals.get(context, 0) + 1
        for line in lines[3:30:4] + [["new", "t1"]]:
            pad = ["<s>"] * (n - 1) + line + ["</s>"]
            for p in range(n - 1, len(pad)):
                context = tuple(pad[p - n + 1 : p])
                logs.append(math.log((counts.get((context, pad[p]), 0) + 1) / (totals.get(context, 0) + size)))
        assert got[n] == (len(logs), pytest.approx(math.exp(-sum(logs) / len(logs))))


def test_in_sample_sweep_shuffles_contexts_of_long_orders_once(spark):
    train = [["a", "b", "c", "a", "b", "c", "d"], ["a", "b", "c", "a", "b"], ["d"], []]
    long = score.sweep_in_sample(corpus(spark, train), 4, [5, 7, 10])
    plan = long._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(" in plan
    assert not re.search(r"hashpartitioning\([^)]*ctx#", plan)
    found = score.sweep_in_sample(corpus(spark, train), 4, [3, 5, 7, 10])
    for row in found.collect():
        n, grams, contexts = row["n"], Counter(), Counter()
        for tokens in train:
            pad = ["<s>"] * (n - 1) + tokens + ["</s>"]
            for p in range(n - 1, len(pad)):
                grams[tuple(pad[p - n + 1 : p + 1])] += 1
                contexts[tuple(pad[p - n + 1 : p])] += 1
        logs = sum(c * math.log((c + 1) / (contexts[g[:-1]] + 4)) for g, c in grams.items())
        assert row["ngrams"] == sum(grams.values())
        assert row["perplexity"] == pytest.approx(math.exp(-logs / sum(grams.values())), rel=1e-9)
