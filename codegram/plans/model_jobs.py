"""Model, scoring and completion jobs, plus the file round trips.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  The
pre-tokenized corpus is ``token_lines``; the code corpus is the cleaned,
lexed ``methods``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegram.operators import generate as gen
from codegram.operators import ngrams as ng
from codegram.operators import clean as cl
from codegram.operators import score, smoothing, suggest, transfer
from codegram.operators import split as sp
from codegram.operators import tokens as tk
from codegram.plans import experiment as ex
from codegram.plans import method_jobs as mj
from codegram.plans import token_jobs as tj
from codegram.session import materialize, new_run_dir
from codegram.sources import csv_io, model_store, reports
from codegram.sources.tables import read_methods


def _token_run(spark: SparkSession, tables_dir: str) -> ex.TrainedRun:
    return ex.train_select_order(spark, tj.corpus(spark, tables_dir))


def train_select_order_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, eval_ngrams, vocab_size, perplexity, is_best) read back from the saved model."""
    return _token_run(spark, tables_dir).sweep


def best_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, perplexity) of the chosen order."""
    return score.best_order(_token_run(spark, tables_dir).sweep)


def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, perplexity, is_best): the per-order table of the saved, reloaded, checked model."""
    return _token_run(spark, tables_dir).sweep.select("n", "perplexity", "is_best")


def evaluate_in_sample_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, ngrams, vocab_size, perplexity) trained and scored on the whole corpus."""
    corpus = materialize(tj.corpus(spark, tables_dir), f"{new_run_dir(spark, 'in-sample')}/corpus")
    vocab_size = ng.vocabulary(corpus).count()
    return score.sweep_in_sample(corpus, vocab_size)


def ngram_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, pos, probability) of every order-3 eval n-gram under the train counts."""
    splits = ex.write_splits(tj.corpus(spark, tables_dir), new_run_dir(spark, "scored"))
    train = splits.where(F.col("split") == "train")
    counts = ng.ngram_counts(train, [3]).drop("n")
    contexts = ng.context_counts(counts.withColumn("n", F.lit(3))).drop("n")
    vocab_size = ng.vocabulary(train).count()
    grams = ng.padded_ngrams(splits.where(F.col("split") == "eval"), 3)
    return score.ngram_probability(grams, counts, contexts, vocab_size).select("line_id", "pos", "probability")


def completion_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(test_index, line_id, prompt, ground_truth) of the first 100 test rows."""
    run = _token_run(spark, tables_dir)
    return gen.completion_prompts(run.splits, run.best_n)


def _best_counts(run: ex.TrainedRun) -> DataFrame:
    return run.model.ngram_counts.where(F.col("n") == run.best_n).drop("n")


def next_token_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(test_index, token, probability) for every prompt and candidate token."""
    run = _token_run(spark, tables_dir)
    prompts = gen.completion_prompts(run.splits, run.best_n).checkpoint(eager=True)
    candidates = ng.candidate_tokens(run.model.vocabulary)
    return gen.next_token_distribution(prompts, _best_counts(run), candidates, run.best_n)


def sample_next_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(test_index, step, context, token, probability): one draw per prompt."""
    run = _token_run(spark, tables_dir)
    done = ex.complete(run, max_tokens=1)
    return done.steps


def generate_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(test_index, step, context, token, probability) of up to 20 draws per prompt."""
    return ex.complete(_token_run(spark, tables_dir)).steps


def test_split_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, eval_perplexity, test_ngrams, vocab_size, test_perplexity) of the chosen order."""
    return ex.test_perplexity(_token_run(spark, tables_dir))


def completion_token_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, prompts, steps, matched_steps, accuracy): completion steps equal to the ground truth."""
    run = _token_run(spark, tables_dir)
    done = ex.complete(run)
    return gen.completion_accuracy(done.steps, done.prompts).select(
        F.lit(run.best_n).cast("int").alias("n"), "*"
    )


def completion_token_accuracy_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, perplexity, is_best, prompts, steps, matched_steps, accuracy) for every order 3..10.

    The same first test rows completed by each order's model, so orders can be
    compared by completion quality beside their held-out perplexity.
    """
    run = _token_run(spark, tables_dir)
    done = ex.complete_by_order(run)
    accuracy = gen.completion_accuracy(done.steps, done.prompts, by_order=True)
    return run.sweep.select("n", "perplexity", "is_best").join(accuracy, "n", "left")


def last_ngram_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(test_index, predicted_ngram, predicted_probability), unrescaled."""
    run = _token_run(spark, tables_dir)
    done = ex.complete(run)
    return ex.completion_records(run, done).select("test_index", "predicted_ngram", "predicted_probability")


def completion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON report (model summary plus one record per prompt), read back."""
    run = _token_run(spark, tables_dir)
    done = ex.complete(run)
    path = f"{run.run_dir}/report"
    reports.write_report_json(run.sweep, ex.completion_records(run, done), path)
    return spark.read.json(path)


def write_predictions_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions JSON (test index to token and four-decimal probability) and steps JSON, read back."""
    run = _token_run(spark, tables_dir)
    done = ex.complete(run)
    reports.write_steps_json(done.steps, f"{run.run_dir}/steps")
    path = f"{run.run_dir}/predictions"
    reports.write_predictions_json(done.steps, path)
    return spark.read.json(path)


def _experiment(spark: SparkSession, corpus: DataFrame, id_col: str) -> DataFrame:
    run = ex.train_select_order(spark, corpus, id_col=id_col)
    done = ex.complete(run, id_col=id_col)
    path = f"{run.run_dir}/predictions"
    reports.write_predictions_json(done.steps, path)
    reports.write_report_json(run.sweep, ex.completion_records(run, done), f"{run.run_dir}/report")
    return spark.read.json(path)


def run_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From corpus to saved model and written predictions, for the mined methods and the tokenized lines.

    Returns both files of predictions, read back, with the ``corpus`` each is from.
    """
    methods = _experiment(spark, mj.code_corpus(spark, tables_dir), "method_id")
    lines = _experiment(spark, tj.corpus(spark, tables_dir), "line_id")
    return methods.withColumn("corpus", F.lit("methods")).unionByName(
        lines.withColumn("corpus", F.lit("token_lines")), allowMissingColumns=True
    )


def train_from_methods_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the methods CSV, then clean, tokenize, split and train from that file alone.

    Returns each order's perplexity with the sizes of the splits and the vocabulary.
    """
    path = new_run_dir(spark, "csv-training") + "/methods_csv"
    columns = ("method_id", "commit_hash", "file_name", "method_name", "code", "commit_link")
    csv_io.write_methods_csv(read_methods(spark, tables_dir, *columns).orderBy("method_id"), path)
    records = csv_io.read_methods_csv_in_order(spark, path).select("method_id", "code")
    run = ex.train_select_order(spark, tk.tokenize_code(cl.clean_corpus(records)), id_col="method_id")
    sizes = sp.split_sizes(run.splits).select(*[F.col(s).alias(f"{s}_methods") for s in ("train", "eval", "test")])
    return run.sweep.crossJoin(F.broadcast(sizes)).select(
        "n", "train_methods", "eval_methods", "test_methods", "vocab_size", "perplexity", "is_best"
    )


def _stored_model(spark: SparkSession, run: ex.TrainedRun) -> model_store.Model:
    return model_store.load_model(spark, f"{run.run_dir}/model")


def complete_given_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, prompt, drawn, probabilities): the second half of every test line, drawn from the stored model."""
    run = _token_run(spark, tables_dir)
    half = F.slice("tokens", F.lit(1), F.floor(F.size("tokens") / 2).cast("int"))
    prompts = run.splits.where(F.col("split") == "test").select("line_id", half.alias("prompt"))
    return ex.complete_prompts(_stored_model(spark, run), prompts)


def score_methods_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line its split, perplexity under the stored model, unseen n-grams and least likely token."""
    run = _token_run(spark, tables_dir)
    scores = ex.score_lines(_stored_model(spark, run), run.splits)
    return run.splits.select("line_id", "split").join(scores, "line_id")


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(step, n, train_rows, unseen, perplexity) as the training part grows to its full size in ten steps."""
    run = _token_run(spark, tables_dir)
    train_rows = sp.split_sizes(run.splits).first()["train"]
    return score.learning_curve(sp.seeded_shuffle(run.splits), train_rows, run.vocab_size, run.best_n)


def next_token_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(context, position, token, probability): the stored model as a table of the five likeliest next tokens."""
    run = _token_run(spark, tables_dir)
    model = _stored_model(spark, run)
    counts, contexts = (t.where(F.col("n") == run.best_n).drop("n") for t in (model.ngram_counts, model.context_counts))
    candidates = ng.candidate_tokens(model.vocabulary).count()
    return materialize(suggest.suggestions(counts, contexts, candidates), f"{run.run_dir}/suggestions")


def suggestion_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, positions, known, top1, top5): how often the next token of the test lines is among the suggestions."""
    run_dir = new_run_dir(spark, "hit-rate")
    return suggest.hit_rates(ex.write_splits(tj.corpus(spark, tables_dir), run_dir), run_dir)


def tune_smoothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, smoothing, perplexity, perplexity_at_one, is_best): the best smoothing constant of each order."""
    run_dir = new_run_dir(spark, "smoothing")
    splits = ex.write_splits(tj.corpus(spark, tables_dir), run_dir)
    vocab_size = ng.vocabulary(splits.where(F.col("split") == "train")).count()
    return smoothing.tune_smoothing(splits, vocab_size, run_dir)


def perplexity_across_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(repo, methods, ngrams, vocab_size, unseen, perplexity): each repository under a model of all others."""
    run_dir = new_run_dir(spark, "across-repos")
    corpus = tk.tokenize_code(mj.cleaned(spark, tables_dir, ("repo",))).select("repo", "tokens")
    return transfer.perplexity_across_groups(materialize(corpus, f"{run_dir}/corpus"), "repo")


def token_lines_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stripped, non-blank lines written as a 'Method Code' CSV and read back."""
    path = new_run_dir(spark, "token_csv") + "/methods_csv"
    csv_io.write_code_csv(tj.read_token_lines(spark, tables_dir), path)
    return csv_io.read_code_csv(spark, path)


def methods_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The methods written as the five-column CSV and read back."""
    path = new_run_dir(spark, "methods_csv") + "/methods_csv"
    csv_io.write_methods_csv(read_methods(spark, tables_dir, "commit_hash", "file_name", "method_name", "code", "commit_link"), path)
    return csv_io.read_methods_csv(spark, path)


def append_methods_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The methods appended one repository at a time with a branch column, read back."""
    path = new_run_dir(spark, "methods_append") + "/methods_csv"
    columns = ("method_id", "repo_ord", "branch", "commit_hash", "file_name", "method_name", "code", "commit_link")
    rows = read_methods(spark, tables_dir, *columns)
    csv_io.append_by_repository(rows, path, with_branch=True, order="method_id")
    return csv_io.read_methods_csv(spark, path, with_branch=True)

