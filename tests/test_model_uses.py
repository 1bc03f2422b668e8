"""Suggestions, smoothing, transfer between repositories and method versions, against plain loops."""

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from codegram.operators import mine, smoothing, suggest
from codegram.operators import ngrams as ng
from codegram.operators.transfer import perplexity_across_groups
from codegram.plans import model_jobs as jobs
from codegram.session import new_run_dir

LINES = [f"if a{k % 3} then {'b' * (k % 4 + 1)} end {'x y ' * (k % 2)}".split()[: 1 + k % 8] for k in range(90)]


def grams(line, n):
    pad = ["<s>"] * (n - 1) + list(line) + ["</s>"]
    return [(tuple(pad[p - n + 1 : p]), pad[p]) for p in range(n - 1, len(pad))]


def counted(lines, n):
    """Counts of n-grams, by context."""
    found = defaultdict(Counter)
    for line in lines:
        for context, token in grams(line, n):
            found[context][token] += 1
    return found


def first_tokens(counts, length=5):
    return sorted(counts, key=lambda t: (-counts[t], t))[:length]


@pytest.fixture(scope="module")
def parts():
    return {"train": [*LINES[:60], []], "eval": [*LINES[60:75], ["new", "a1"]], "test": [*LINES[75:], ["if", "new"], []]}


@pytest.fixture(scope="module")
def splits(spark, parts):
    rows = [(split, line) for split, lines in parts.items() for line in lines]
    return spark.createDataFrame(rows, "split string, tokens array<string>")


def test_suggestions_are_the_most_frequent_tokens(spark, parts):
    train = spark.createDataFrame([(t,) for t in parts["train"]], "tokens array<string>")
    counts = ng.ngram_counts(train, [3])
    found = suggest.suggestions(counts.drop("n"), ng.context_counts(counts).drop("n"), 17, length=2).collect()
    expected = {}
    for context, own in counted(parts["train"], 3).items():
        for place, token in enumerate(first_tokens(own, 2), 1):
            expected[context, place] = (token, pytest.approx((own[token] + 1) / (own.total() + 17)))
    assert {(tuple(r["context"]), r["position"]): (r["token"], r["probability"]) for r in found} == expected


def test_hit_rates(spark, splits, parts):
    found = {r["n"]: tuple(r)[1:] for r in suggest.hit_rates(splits, new_run_dir(spark, "hits"), [3, 4], length=2).collect()}
    for n in (3, 4):
        model, rates = counted(parts["train"], n), Counter()
        for context, token in (g for line in parts["test"] for g in grams(line, n)):
            first = first_tokens(model[context], 2) if context in model else []
            rates.update(positions=1, known=context in model, top1=token in first[:1], top2=token in first)
        assert found[n] == tuple(rates[c] for c in ("positions", "known", "top1", "top2"))
    none = suggest.hit_rates(splits.where("split = 'train'"), new_run_dir(spark, "hits"), [3]).collect()
    assert [tuple(r) for r in none] == [(3, 0, 0, 0, 0)]


def test_smoothing_comes_near_the_lowest_perplexity(spark, splits, parts):
    size = len({t for line in parts["train"] for t in line})
    rows = {r["n"]: r for r in smoothing.tune_smoothing(splits, size, new_run_dir(spark, "smooth"), [2, 3, 6]).collect()}

    def perplexity(n, k):
        model = counted(parts["train"], n)
        logs = [
            math.log((model[c][t] + k) / (model[c].total() + k * size)) if c in model else -math.log(size)
            for line in parts["eval"]
            for c, t in grams(line, n)
        ]
        return math.exp(-sum(logs) / len(logs))

    for n, row in rows.items():
        lowest = min(perplexity(n, 10 ** (-9 + x / 40)) for x in range(361))
        assert 1e-9 <= row["smoothing"] <= 1 and row["perplexity"] <= 1.001 * lowest
        assert row["perplexity"] == pytest.approx(perplexity(n, row["smoothing"]))
        assert row["perplexity_at_one"] == pytest.approx(perplexity(n, 1))
    assert [r["n"] for r in rows.values() if r["is_best"]] == [min(rows, key=lambda n: rows[n]["perplexity"])]
    with pytest.raises(ValueError, match="eval split is empty"):
        smoothing.tune_smoothing(splits.where("split = 'train'"), size, new_run_dir(spark, "smooth"))


def test_each_group_is_scored_by_a_model_of_the_others(spark):
    rows = [(f"r{k % 7 % 3}", line) for k, line in enumerate(LINES)] + [("r0", ["only", "here"]), ("r3", [])]
    corpus = spark.createDataFrame(rows, "repo string, tokens array<string>")
    found = {r["repo"]: tuple(r)[1:] for r in perplexity_across_groups(corpus, "repo").collect()}
    for repo in {r for r, _ in rows}:
        own, others = [t for r, t in rows if r == repo], [t for r, t in rows if r != repo]
        model, size = counted(others, 3), len({t for line in others for t in line})
        chances = [(model[c][t], (model[c][t] + 1) / (model[c].total() + size)) for line in own for c, t in grams(line, 3)]
        expected = math.exp(-sum(math.log(p) for _, p in chances) / len(chances))
        assert found[repo] == (len(own), len(chances), size, sum(c == 0 for c, _ in chances), pytest.approx(expected))
    [alone] = perplexity_across_groups(corpus.where("repo = 'r1'"), "repo").collect()
    assert alone["vocab_size"] == 0 and alone["perplexity"] is None and alone["unseen"] == alone["ngrams"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_method_versions(spark, data_dir, scale):
    files = spark.read.parquet(f"{data_dir}/{scale}/commit_files.parquet")
    master = files.where("branch = 'master'")
    methods = mine.extract_methods(mine.java_revisions(master)).where("error is null").toPandas()
    meta = master.drop("source").toPandas().drop_duplicates("rev_id")
    rows = methods.merge(meta, on="rev_id").sort_values(["commit_ord", "file_ord", "rev_id"])
    rows["code"] = rows.code.str.replace("\r\n", "\n").str.replace("\r", "\n")
    expected = {}
    for key, own in rows.groupby(["repo_ord", "file_path", "method_name", "code"]):
        first = own.iloc[0]
        link = f"https://www.github.com/{first.repo}/commit/{first.commit_hash}"
        expected[key] = (first.rev_id, own.iloc[-1].rev_id, own.rev_id.nunique(), link)
    found = mine.method_versions(files.union(files.limit(50))).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == expected and len(found) == len(expected) > 50


def test_jobs_keep_their_laws(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rates = jobs.suggestion_hit_rate(spark, tables).orderBy("n").collect()
    assert [r["n"] for r in rates] == list(range(3, 11)) and len({r["positions"] for r in rates}) == 1
    assert all(r["top1"] <= r["top5"] <= r["known"] <= r["positions"] for r in rates)
    swept = {r["n"]: r["perplexity"] for r in jobs.train_select_order_tokens(spark, tables).collect()}
    for r in jobs.tune_smoothing(spark, tables).collect():
        assert r["perplexity_at_one"] == pytest.approx(swept[r["n"]]) and r["perplexity"] <= 1.001 * swept[r["n"]]
    lists = jobs.next_token_suggestions(spark, tables).toPandas()
    lists["context"] = lists.context.map(tuple)
    for _, own in lists.sort_values("position").groupby("context"):
        assert own.position.tolist() == list(range(1, len(own) + 1)) and len(own) <= 5
        assert own.probability.is_monotonic_decreasing
    repos = jobs.perplexity_across_repos(spark, tables).toPandas()
    assert len(repos) == repos.repo.nunique() > 1 and pd.notna(repos.perplexity).all()
