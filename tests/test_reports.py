"""The written reports, compared with values written by hand and with a model computed by plain loops."""

import glob
import hashlib
import json
import math

import pytest

from codegram.plans import experiment as ex
from codegram.plans import model_jobs
from test_model import sequential_completions


def written(path):
    files = sorted(glob.glob(f"{path.removeprefix('file:')}/part-*.json"))
    return [json.loads(line) for name in files for line in open(name, encoding="utf-8")]


def perplexity(train, scored, n):
    """Add-one perplexity of the scored lines, by plain loops."""
    size, counts, totals, logs = len({t for line in train for t in line}), {}, {}, []

    def grams(line):
        pad = ["<s>"] * (n - 1) + line + ["</s>"]
        return [(tuple(pad[p - n + 1 : p]), pad[p]) for p in range(n - 1, len(pad))]

    for context, token in (g for line in train for g in grams(line)):
        counts[context, token] = counts.get((context, token), 0) + 1
        totals[context] = totals.get(context, 0) + 1

    def chance(context, token):
        return (counts.get((context, token), 0) + 1) / (totals.get(context, 0) + size)

    logs = [math.log(chance(*g)) for line in scored for g in grams(line)]
    return math.exp(-sum(logs) / len(logs)), chance


def test_experiment_files_equal_plain_loops(spark, monkeypatch):
    """Splits, choice of order, completions, last n-gram and both files, from a corpus small enough to do by hand."""
    rows = [(i, ["if", "x", ["y", "z"][i % 2], "then", f"v{i % 3}"][: 2 + i % 4]) for i in range(40)]
    order = sorted(rows, key=lambda r: (hashlib.md5(f"42:{r[0]}".encode()).hexdigest(), r[0]))
    train, held, test = ([t for _, t in order[a:b]] for a, b in ((0, 32), (32, 36), (36, 40)))
    scores = {n: perplexity(train, held, n)[0] for n in range(3, 11)}
    n = min(scores, key=lambda k: (round(math.log(scores[k]), 9), k))
    chance = perplexity(train, held, n)[1]
    drawn = sequential_completions(train, [(k, t[: n - 1]) for k, t in enumerate(test)], n, 20)

    runs = []
    train_run = ex.train_select_order
    monkeypatch.setattr(ex, "train_select_order", lambda *a, **k: runs.append(train_run(*a, **k)) or runs[-1])
    corpus = spark.createDataFrame(rows, "line_id long, tokens array<string>")
    predictions = {r["test_index"]: r["steps"] for r in model_jobs._experiment(spark, corpus, "line_id").collect()}
    steps = {k: [drawn[key] for key in sorted(drawn) if key[0] == k] for k in range(4)}
    assert {k: [t for t, _ in v] for k, v in predictions.items()} == {str(k): [t for t, _ in v] for k, v in steps.items()}
    for k, own in steps.items():
        assert [float(p) for _, p in predictions[str(k)]] == pytest.approx([p for _, p in own], abs=6e-5)

    [report] = written(f"{runs[0].run_dir}/report")
    assert report["model"]["n"] == n
    assert report["model"]["all_perplexities"] == {str(k): pytest.approx(v) for k, v in scores.items()}
    assert report["model"]["evaluation_perplexity"] == pytest.approx(scores[n])
    assert [c["test_index"] for c in report["completions"]] == [0, 1, 2, 3]
    for record, tokens in zip(report["completions"], test, strict=True):
        predicted = [t for t, _ in steps[record["test_index"]] if t != "</s>"]
        history = tokens[: n - 1] + predicted
        last = history[-n:] if len(history) >= n else None
        assert record["initial_context"] == tokens[: n - 1]
        assert record["ground_truth_continuation"] == tokens[n - 1 :]
        assert record["predicted_completion"] == predicted
        assert record["predicted_ngram"] == last
        expected = last and pytest.approx(chance(tuple(last[:-1]), last[-1]))
        assert record["predicted_probability"] == expected
