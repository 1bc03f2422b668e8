"""The training run: split, sweep of orders, best model saved, completions.

``train_select_order`` takes any tokenized corpus (pre-tokenized lines or
lexed Java methods), writes its splits once as a table so every later stage
reads the same rows without recomputing the shuffle, trains and scores all
orders in one plan, saves the best order's model as tables and checks the
reload.  ``complete`` samples completions for the first test rows and builds
the reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegram.operators import generate as gen
from codegram.operators import ngrams as ng
from codegram.operators import score
from codegram.operators import split as sp
from codegram.sources import model_store as ms
from codegram.session import materialize, new_run_dir


@dataclass
class TrainedRun:
    run_dir: str
    splits: DataFrame
    sweep: DataFrame
    model: ms.Model
    best_n: int
    vocab_size: int


def write_splits(corpus: DataFrame, run_dir: str, id_col: str = "line_id", rule: str = sp.SCRIPT_RULE) -> DataFrame:
    """Label the corpus with its split, write it once and read it back.

    Labelling reads the corpus three times, so its rows are stored first:
    cleaning and tokenizing them takes longer than all the rest.
    """
    stored = materialize(corpus, f"{run_dir}/corpus")
    return materialize(sp.split_labels(stored, id_col=id_col, rule=rule), f"{run_dir}/corpus_splits")


def train_select_order(
    spark: SparkSession,
    corpus: DataFrame,
    id_col: str = "line_id",
    orders=ng.ORDERS,
    k: float = score.SMOOTHING,
    rule: str = sp.SCRIPT_RULE,
    exact_keys: bool = False,
    run_dir: str | None = None,
) -> TrainedRun:
    """Split, sweep orders, pick the best, save its model and verify the reload."""
    run_dir = run_dir or new_run_dir(spark, "train")
    splits = write_splits(corpus.select(id_col, "tokens"), run_dir, id_col, rule)
    sizes = sp.split_sizes(splits).collect()[0]
    if sizes["eval"] == 0:
        raise ValueError(
            f"the eval split is empty (corpus of {sizes['train'] + sizes['test']} rows); "
            "at least 6 rows are needed to select an order"
        )
    train = splits.where(F.col("split") == "train")
    vocab = ng.vocabulary(train)
    vocab_size = vocab.count()
    rows = score.sweep_heldout(splits, vocab_size, orders, k, exact_keys=exact_keys).collect()
    sweep = score.mark_best(
        spark.createDataFrame(rows, "n int, eval_ngrams long, vocab_size long, perplexity double")
    )
    marked = sweep.collect()
    best = [r for r in marked if r["is_best"]]
    if not best:
        raise ValueError("no order has a finite held-out perplexity")
    best_n = int(best[0]["n"])
    perplexity = spark.createDataFrame(
        marked, "n int, eval_ngrams long, vocab_size long, perplexity double, is_best boolean"
    )
    counts = ng.ngram_counts(train, [best_n])
    trained = ms.Model(counts, None, vocab, perplexity)
    model_dir = f"{run_dir}/model"
    observed = ms.save_model(trained, model_dir)
    reloaded = ms.load_model(spark, model_dir)
    ms.verify_reload(observed, reloaded)
    return TrainedRun(run_dir, splits, reloaded.perplexity, reloaded, best_n, int(vocab_size))


@dataclass
class Completions:
    prompts: DataFrame
    steps: DataFrame
    completions: DataFrame
    candidates: DataFrame


def complete(
    run: TrainedRun,
    id_col: str = "line_id",
    limit: int = gen.PROMPT_LIMIT,
    max_tokens: int = gen.MAX_TOKENS,
    k: float = score.SMOOTHING,
) -> Completions:
    """Prompts from the first test rows, then batched sampling with the best model."""
    n = run.best_n
    counts = run.model.ngram_counts.where(F.col("n") == n).drop("n")
    prompts = gen.completion_prompts(run.splits, n, limit, id_col).checkpoint(eager=True)
    candidates = ng.candidate_tokens(run.model.vocabulary)
    steps, completions = gen.generate_completions(prompts, counts, candidates, n, k, max_tokens)
    return Completions(prompts, steps, completions, candidates)


def complete_prompts(
    model: ms.Model,
    prompts: DataFrame,
    id_col: str = "line_id",
    max_tokens: int = gen.MAX_TOKENS,
    k: float = score.SMOOTHING,
    seed: int = gen.DRAW_SEED,
) -> DataFrame:
    """Complete any table of (id, prompt) with a stored model; adds ``drawn`` and ``probabilities``.

    Ids are unique; there may be as many prompts as the corpus has lines.  The
    same seed gives the same draws.
    """
    n = model.best_n()
    counts = model.ngram_counts.where(F.col("n") == n).drop("n")
    rows = prompts.select(F.col(id_col).alias("test_index"), "prompt")
    steps = gen.generate_steps(rows, counts, ng.candidate_tokens(model.vocabulary), n, k, max_tokens, seed)
    return gen.join_steps(rows, steps).withColumnRenamed("test_index", id_col)


def score_lines(model: ms.Model, corpus: DataFrame, id_col: str = "line_id", k: float = score.SMOOTHING) -> DataFrame:
    """Score each line of (id, tokens) with a stored model: see :func:`codegram.operators.score.line_scores`."""
    n = model.best_n()
    counts = model.ngram_counts.where(F.col("n") == n)
    contexts = model.context_counts.where(F.col("n") == n)
    grams = ng.padded_ngrams(corpus, n, id_col)
    scored = score.ngram_probability(grams, counts, contexts, model.vocabulary.count(), k)
    return score.line_scores(scored, id_col)


def complete_by_order(
    run: TrainedRun,
    id_col: str = "line_id",
    orders=ng.ORDERS,
    limit: int = gen.PROMPT_LIMIT,
    max_tokens: int = gen.MAX_TOKENS,
    k: float = score.SMOOTHING,
) -> Completions:
    """The first test rows completed by the model of every order, in one batched loop.

    Each order's prompt is the row's first n-1 tokens; all orders' train
    counts come from one aggregation, and all (order, prompt) pairs advance
    through the same rounds.
    """
    train = run.splits.where(F.col("split") == "train")
    counts = score.keyed_counts(train, orders)
    prompts = gen.completion_prompts_by_order(run.splits, orders, limit, id_col).checkpoint(eager=True)
    candidates = ng.candidate_tokens(run.model.vocabulary)
    steps, completions = gen.generate_completions(prompts, counts, candidates, None, k, max_tokens, by_order=True)
    return Completions(prompts, steps, completions, candidates)


def completion_records(run: TrainedRun, done: Completions, k: float = score.SMOOTHING) -> DataFrame:
    """One record per prompt: prompt, ground truth, prediction, last n-gram and its probability."""
    n = run.best_n
    counts = run.model.ngram_counts.where(F.col("n") == n).drop("n")
    contexts = run.model.context_counts.where(F.col("n") == n).drop("n")
    last = gen.last_ngram_probability(done.completions, counts, contexts, n, run.vocab_size, k)
    return (
        done.prompts.join(done.completions, "test_index")
        .join(last, "test_index", "left")
        .select(
            "test_index",
            F.col("prompt").alias("initial_context"),
            F.col("ground_truth").alias("ground_truth_continuation"),
            F.col("completion").alias("predicted_completion"),
            "predicted_ngram",
            "predicted_probability",
        )
    )


def test_perplexity(run: TrainedRun, k: float = score.SMOOTHING) -> DataFrame:
    """(n, eval_perplexity, test_ngrams, vocab_size, test_perplexity) of the chosen order.

    The final held-out check: the chosen order, still trained on the train
    split alone (it is not refitted on train plus eval), scored on the test
    split that took no part in choosing it.  One plan over train and test
    rows of that single order, aggregated like the selection sweep.
    """
    tested = score.sweep_heldout(run.splits, run.vocab_size, [run.best_n], k, scored_split="test")
    chosen = run.sweep.where(F.col("is_best")).select("n", F.col("perplexity").alias("eval_perplexity"))
    return chosen.join(F.broadcast(tested), "n").select(
        "n",
        "eval_perplexity",
        F.col("eval_ngrams").alias("test_ngrams"),
        "vocab_size",
        F.col("perplexity").alias("test_perplexity"),
    )
