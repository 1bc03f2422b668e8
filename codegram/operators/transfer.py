"""How well a model carries over to a group of texts that it has not seen.

Each group is scored by a model of all other groups.  No such model is ever
built: its counts are the counts of everything less those of the group itself,
so one pass over all groups scores them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codegram.functions.hashing import wide_key
from codegram.operators.ngrams import padded_ngrams


def perplexity_across_groups(corpus: DataFrame, group: str, n: int = 3, k: float = 1.0) -> DataFrame:
    """(group, methods, ngrams, vocab_size, unseen, perplexity) from (group, tokens).

    ``vocab_size`` counts the distinct tokens of the other groups, and
    ``unseen`` the n-grams that they don't hold.  The perplexity is null if they
    have no tokens.  Windows span the groups that share an n-gram or a context,
    one row for each.
    """
    grams = padded_ngrams(corpus, n, id_col=group).select(group, wide_key(F.col("context")).alias("ctx"), "token")
    own = grams.groupBy(group, "ctx", "token").agg(F.count("*").alias("own"))
    others = F.sum("own").over(Window.partitionBy("ctx", "token")) - F.col("own")
    contexts = (
        own.withColumn("others", others)
        .groupBy(group, "ctx")
        .agg(
            F.sum("own").alias("own"),
            F.sum(F.col("own") * F.log(F.col("others") + F.lit(k))).alias("log_counts"),
            F.sum(F.when(F.col("others") == 0, F.col("own")).otherwise(0)).alias("unseen"),
        )
        .withColumn("others", F.sum("own").over(Window.partitionBy("ctx")) - F.col("own"))
    )
    tokens = corpus.select(group, F.explode("tokens").alias("token")).distinct()
    holders = tokens.groupBy("token").agg(F.count("*").alias("groups"), F.min(group).alias(group))
    alone = holders.where("groups = 1").groupBy(group).agg(F.count("*").alias("alone"))
    sizes = corpus.groupBy(group).agg(F.count("*").alias("methods")).join(alone, group, "left")
    sizes = sizes.crossJoin(F.broadcast(holders.agg(F.count("*").alias("tokens"))))
    sizes = sizes.select(group, "methods", (F.col("tokens") - F.coalesce("alone", F.lit(0))).alias("vocab_size"))
    size = F.col("vocab_size")
    # Without other tokens there is no model; the constant only keeps the logarithm defined.
    spread = F.log(F.col("others") + F.lit(k) * F.when(size > 0, size).otherwise(1))
    return (
        contexts.join(sizes, group)
        .groupBy(group, "methods", "vocab_size")
        .agg(
            F.sum("own").alias("ngrams"),
            F.sum("unseen").alias("unseen"),
            F.sum(F.col("log_counts") - F.col("own") * spread).alias("_log"),
        )
        .select(
            group, "methods", "ngrams", "vocab_size", "unseen",
            F.when(size > 0, F.exp(-F.col("_log") / F.col("ngrams"))).alias("perplexity"),
        )
    )
