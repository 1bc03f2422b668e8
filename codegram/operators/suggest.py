"""The most likely next tokens of each context, and how often they are right.

A list holds the tokens counted most often after a context, equal counts in
code-point order.  Spark keeps only the first few of each context in every task
before it shuffles, so a context that nearly every token follows stays small.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codegram.operators.ngrams import ORDERS
from codegram.operators.score import SMOOTHING, heldout_counts, probability
from codegram.session import materialize

LIST_LENGTH = 5


def _first_tokens(counts: DataFrame, keys: list[str], count: str, length: int) -> DataFrame:
    """The ``length`` most frequent tokens for each key, with their ``position`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(count), "token")
    return counts.withColumn("position", F.row_number().over(order)).where(F.col("position") <= length)


def suggestions(
    counts: DataFrame, contexts: DataFrame, candidates: int, length: int = LIST_LENGTH, k: float = SMOOTHING
) -> DataFrame:
    """(context, position, token, probability) for every context of one order.

    ``counts`` is (context, token, ngram_count), ``contexts`` (context,
    context_count), and ``candidates`` the number of tokens that may follow.
    """
    first = _first_tokens(counts, ["context"], "ngram_count", length)
    chance = probability(F.col("ngram_count"), F.col("context_count"), k, candidates)
    return first.join(contexts, "context").select("context", "position", "token", chance.alias("probability"))


def hit_rates(splits: DataFrame, run_dir: str, orders: Iterable[int] = ORDERS, length: int = LIST_LENGTH) -> DataFrame:
    """(n, positions, known, top1, top<length>) over all n-grams of the test split.

    ``known`` counts those whose context occurs in the train split, ``top1``
    those whose token is suggested first, and the last those whose token is on
    the list.
    """
    orders = list(orders)
    counts = materialize(heldout_counts(splits, orders, scored_split="test"), f"{run_dir}/test-counts")
    contexts = counts.groupBy("n", "ctx").agg(F.sum("c").alias("c"), F.sum("m").alias("m"))
    totals = contexts.groupBy("n").agg(
        F.sum("m").alias("positions"), F.sum(F.when(F.col("c") > 0, F.col("m"))).alias("known")
    )
    hits = _first_tokens(counts.where("c > 0"), ["n", "ctx"], "c", length).groupBy("n").agg(
        F.sum(F.when(F.col("position") == 1, F.col("m"))).alias("top1"), F.sum("m").alias(f"top{length}")
    )
    rows = splits.sparkSession.createDataFrame([(int(n),) for n in orders], "n int")
    found = rows.join(F.broadcast(totals), "n", "left").join(F.broadcast(hits), "n", "left")
    return found.select("n", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in found.columns[1:]])
