"""The smoothing constant with the lowest held-out perplexity, for every order.

The log-likelihood of held-out text is  sum ln(c + k) - sum ln(C + kV)  over its
n-grams.  It needs only how many of them have each n-gram count c and each
context count C, which are two short tables however large the corpus is.

If k grows by a factor, the perplexity changes by that factor at most.  So a
grid of constants comes within half its step of the lowest perplexity, wherever
that is.  A coarse grid leaves few stretches that can hold it; those are
searched with the fine one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codegram.operators.ngrams import ORDERS
from codegram.operators.score import heldout_counts, mark_best
from codegram.session import materialize

LEAST, MOST = 1e-9, 1.0
COARSE_STEP = 0.1
#: Natural logarithm of the factor by which a result may miss the lowest perplexity, times two.
FINE_STEP = 0.0019


def _grid(low: float, high: float, step: float) -> list[float]:
    """Logarithms from ``low`` to ``high``, both included, at most ``step`` apart."""
    count = max(math.ceil((high - low) / step), 1)
    return [*[low + (high - low) * i / count for i in range(count)], high]


def _log_perplexities(counts: DataFrame, trials: list[tuple[int, float]], vocab_size: int) -> list[tuple[int, float, float]]:
    """(n, log k, log perplexity) of each trial (n, log k)."""
    tried = counts.sparkSession.createDataFrame(trials, "n int, log_k double")
    k = F.exp("log_k")
    part = F.when(F.col("of_context"), -F.log(F.col("count") + k * F.lit(float(vocab_size)))).otherwise(F.log(F.col("count") + k))
    scored = F.sum(F.when(~F.col("of_context"), F.col("m")))
    found = counts.join(F.broadcast(tried), "n").groupBy("n", "log_k").agg((-F.sum(F.col("m") * part) / scored).alias("loss"))
    return [(r["n"], r["log_k"], r["loss"]) for r in found.collect()]


def tune_smoothing(splits: DataFrame, vocab_size: int, run_dir: str, orders: Iterable[int] = ORDERS) -> DataFrame:
    """(n, smoothing, perplexity, perplexity_at_one, is_best), the constant between ``LEAST`` and ``MOST``.

    The perplexity is at most 1.001 times the lowest that a constant in this
    range gives.
    """
    grams = materialize(heldout_counts(splits, orders), f"{run_dir}/eval-counts")
    contexts = grams.groupBy("n", "ctx").agg(F.sum("c").alias("c"), F.sum("m").alias("m"))
    tables = [
        table.where("m > 0").groupBy("n", F.col("c").alias("count")).agg(F.sum("m").alias("m")).withColumn("of_context", F.lit(of))
        for table, of in ((grams, False), (contexts, True))
    ]
    counts = materialize(tables[0].unionByName(tables[1]), f"{run_dir}/count-frequencies")
    low, high = math.log(LEAST), math.log(MOST)
    coarse = _log_perplexities(counts, [(n, x) for n in orders for x in _grid(low, high, COARSE_STEP)], vocab_size)
    if not coarse:
        raise ValueError("the eval split is empty, so no smoothing constant can be chosen")
    lowest = {n: min(loss for m, _, loss in coarse if m == n) for n in {n for n, *_ in coarse}}
    fine = {
        (n, x)
        for n, at, loss in coarse
        if loss - COARSE_STEP / 2 <= lowest[n]
        for x in _grid(max(low, at - COARSE_STEP / 2), min(high, at + COARSE_STEP / 2), FINE_STEP)
    }
    tried = coarse + _log_perplexities(counts, sorted(fine), vocab_size)
    rows = []
    for n in sorted(lowest):
        loss, at = min((loss, x) for m, x, loss in tried if m == n)
        at_one = next(loss for m, x, loss in coarse if m == n and x == high)
        rows.append((n, min(max(math.exp(at), LEAST), MOST), math.exp(loss), math.exp(at_one)))
    columns = "n int, smoothing double, perplexity double, perplexity_at_one double"
    return mark_best(splits.sparkSession.createDataFrame(rows, columns))
