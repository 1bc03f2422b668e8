"""Add-k n-gram probabilities, perplexity sweeps and order selection.

p(token | context) = (c + k) / (C + k*V), with c the n-gram count, C the
context count and V the vocabulary size; missing counts are 0 and there is no
backoff.  Perplexity is exp(-mean ln p) over all scored n-gram occurrences.

The held-out sweep needs no join.  Train and eval n-grams of every order are
aggregated together on ``(n, context key, token)`` into (c, m), m the number
of eval occurrences; a second aggregation on ``(n, context key)`` yields
C = sum c, and, since ln p = ln(c + k) - ln(C + kV), the eval log-likelihood
of a context is  sum m*ln(c + k) - (sum m)*ln(C + kV).  Both aggregations are
partial (map-side combined), so the all-start context that begins every row
never lands in one task as one row per corpus row.  Contexts are keyed by a
128-bit hash of the array (two independent 64-bit hashes); ``exact_keys``
groups by the arrays themselves.

Only contexts of the eval split matter, and most train contexts of the higher
orders aren't among them.  Bit sets of the hashes of eval contexts, of bounded
size, one for each order, go to every task.  Where a context isn't an eval
context, no longer one is.  So a train item is counted only for the orders below
the first whose set lacks its context, and full sets of long contexts are backed
up by those of short ones.  What they let through by chance changes no result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codegram.functions.hashing import wide_key
from codegram.operators.heldout import context_sets, gram_counts
from codegram.operators.ngrams import NEAR_ITEMS, ORDERS, gram_context, gram_rows, padded, task_number

SMOOTHING = 1.0
TIE_DECIMALS = 9
LOG_DECIMALS = "decimal(18,12)"
FREQUENT_KEYS = 1000
#: Rows of 64 bits in the set of contexts of an order, so at most 8 MB of values each.
CONTEXT_WORDS = 1 << 19


def _check_params(k: float, vocab_size: int) -> None:
    if not k > 0:
        raise ValueError("the smoothing constant k must be positive")
    if vocab_size <= 0:
        raise ValueError("the training split has no tokens, so the vocabulary is empty")


def probability(c: Column, big_c: Column, k: float, vocab_size: Column | int) -> Column:
    v = F.lit(vocab_size) if isinstance(vocab_size, int) else vocab_size
    return (c.cast("double") + F.lit(k)) / (big_c.cast("double") + F.lit(k) * v.cast("double"))


def frequent_rows(table: DataFrame, count_col: str) -> DataFrame:
    """The rows of a count table that hold at least 1/``FREQUENT_KEYS`` of the total, so at most that many."""
    total = table.agg(F.sum(count_col)).first()[0] or 0
    return table.where(F.col(count_col) * FREQUENT_KEYS >= total)


def with_count(grams: DataFrame, table: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Left join of n-grams to a count table on ``keys`` (``context`` among them); absent keys count 0.

    Every line has the all-start context, so frequent keys are looked up in a
    broadcast table.  Their rows then go on under a context that is one item
    too long to match, which spreads them over all tasks of the join.
    """
    table = table.select(*keys, count_col)
    known = F.broadcast(frequent_rows(table, count_col).withColumnRenamed(count_col, "_known"))
    own = F.xxhash64(*grams.columns).cast("string")
    away = F.when(F.col("_known").isNotNull(), F.array_append("context", own)).otherwise(F.col("context"))
    rows = grams.join(known, keys, "left").withColumn("_context", away)
    others = [k for k in keys if k != "context"]
    found = table.withColumnRenamed("context", "_context")
    return rows.join(found, ["_context", *others], "left").select(
        *grams.columns, F.coalesce("_known", count_col, F.lit(0)).alias(count_col)
    )


def ngram_probability(
    grams: DataFrame, counts: DataFrame, contexts: DataFrame, vocab_size: int, k: float = SMOOTHING
) -> DataFrame:
    """Adds ``ngram_count`` and ``probability`` to scored n-grams (…, context, token).

    ``counts`` is (context, token, ngram_count) and ``contexts`` is
    (context, context_count), both of one order.
    """
    _check_params(k, vocab_size)
    scored = with_count(grams, counts, ["context", "token"], "ngram_count")
    scored = with_count(scored, contexts, ["context"], "context_count")
    chance = probability(F.col("ngram_count"), F.col("context_count"), k, vocab_size)
    return scored.withColumn("probability", chance).drop("context_count")


def line_scores(scored: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Per line: n-grams, how many are unseen in training, perplexity, and the least likely token.

    Takes (id, pos, token, ngram_count, probability).  Logarithms are summed as
    decimals, so equal lines score equally in whatever order rows arrive.
    """
    mean = F.sum(F.log("probability").cast(LOG_DECIMALS)).cast("double") / F.count("pos")
    oddest = F.min(F.struct("probability", "pos", "token"))
    return (
        scored.groupBy(id_col)
        .agg(
            F.count("pos").alias("ngrams"),
            F.count_if(F.col("ngram_count") == 0).alias("unseen"),
            F.exp(-mean).alias("perplexity"),
            oddest.alias("_oddest"),
        )
        .withColumns({"oddest_pos": F.col("_oddest.pos"), "oddest_token": F.col("_oddest.token")})
        .drop("_oddest")
    )


def learning_curve(
    ranked: DataFrame, train_rows: int, vocab_size: int, n: int, steps: int = 10, k: float = SMOOTHING
) -> DataFrame:
    """(step, n, train_rows, unseen, perplexity) as the training part grows in ``steps`` equal steps.

    ``ranked`` is (tokens, split, rank).  Each eval n-gram is scored at every
    step under the counts of the train rows with rank < floor(step * train_rows
    / steps).  All steps come from one aggregation, with a count per step.
    """
    _check_params(k, vocab_size)
    ends = [s * train_rows // steps for s in range(1, steps + 1)]
    is_train = F.col("split") == "train"
    rows = ranked.where(F.col("split").isin("train", "eval")).select(
        F.when(is_train, F.col("rank")).alias("_rank"), (~is_train).cast("long").alias("_ev"), "tokens"
    )
    grams = _keyed_grams(rows, [n], "tokens", ["_rank", "_ev"], False)
    seen = [F.count_if(F.col("_rank") < end).alias(f"c{s}") for s, end in enumerate(ends)]
    per_gram = grams.groupBy("ctx", "token").agg(F.sum("_ev").alias("m"), *seen)
    m = F.col("m")
    sums = []
    for s in range(steps):
        c = F.col(f"c{s}")
        sums += [
            F.sum(c).alias(f"C{s}_all"),
            F.sum(m * F.log(c + F.lit(k))).alias(f"A{s}"),
            F.sum(F.when(c == 0, m).otherwise(0)).alias(f"U{s}"),
        ]
    per_ctx = per_gram.groupBy("ctx").agg(F.sum("m").alias("M"), *sums).where(F.col("M") > 0)
    kv = float(k) * float(vocab_size)
    points = F.array(*[
        F.struct(
            F.lit(s + 1).alias("step"),
            F.lit(ends[s]).cast("long").alias("train_rows"),
            F.col(f"U{s}").alias("unseen"),
            (F.col(f"A{s}") - F.col("M") * F.log(F.col(f"C{s}_all") + F.lit(kv))).alias("ll"),
        )
        for s in range(steps)
    ])
    return (
        per_ctx.select("M", F.inline(points))
        .groupBy("step", "train_rows")
        .agg(F.sum("unseen").alias("unseen"), F.exp(-F.sum("ll") / F.sum("M")).alias("perplexity"))
        .select("step", F.lit(n).alias("n"), "train_rows", "unseen", "perplexity")
    )


def _keyed_grams(corpus: DataFrame, orders: list[int], tokens_col: str, flag_cols: list[str], exact_keys: bool) -> DataFrame:
    """(flags..., n, ctx, token) for all orders; ctx is the context or its 128-bit key."""
    n = F.col("n")
    base = corpus.select(
        *flag_cols, F.col(tokens_col).alias("_t"), F.explode(F.array(*[F.lit(o) for o in orders])).alias("n")
    ).select(*flag_cols, "n", padded(F.col("_t"), n).alias("_pad"))
    ctx = gram_context(n)
    key = ctx if exact_keys else wide_key(ctx)
    return gram_rows(base, flag_cols + ["n"], n).select(*flag_cols, "n", key.alias("ctx"), "token")


def keyed_counts(train: DataFrame, orders: Iterable[int] = ORDERS, tokens_col: str = "tokens") -> DataFrame:
    """(h1, h2, token, ngram_count) of all orders; contexts of different orders have different keys."""
    grams = _keyed_grams(train, list(orders), tokens_col, [], False).select("ctx.*", "token")
    return grams.groupBy("h1", "h2", "token").agg(F.count(F.lit(1)).alias("ngram_count"))


def _placed_items(corpus: DataFrame, n: int, tokens_col: str) -> DataFrame:
    """(near, items, token): each item of each row with hashes of the n-1 items before it.

    Rows are dealt by ``near``, the key of the last few of those.  Equal
    contexts of any longer order are then in one task already, so all of these
    orders are counted after one shuffle of one row for each item.
    Shorter contexts are in several tasks, which combine most of them.
    """
    marked = corpus.select(padded(F.col(tokens_col), n).alias("_pad"))
    hashed = marked.select("_pad", F.transform("_pad", lambda item: F.xxhash64(item)).alias("_hashes"))
    items = F.slice("_hashes", F.col("_p0") - n + 2, n - 1)
    rows = hashed.select("_hashes", F.posexplode("_pad").alias("_p0", "_item")).where(F.col("_p0") >= n - 1)
    rows = rows.select(items.alias("items"), F.xxhash64("_item").alias("token"))
    return rows.select(F.xxhash64(F.slice("items", -NEAR_ITEMS, NEAR_ITEMS)).alias("near"), "items", "token").repartition(
        task_number(corpus, tokens_col), "near"
    )


def _items(corpus: DataFrame, n: int, tokens_col: str, exact_keys: bool) -> DataFrame:
    """(before, token): each item of each row and the n-1 items before it, hashed unless ``exact_keys``."""
    marked = corpus.select(padded(F.col(tokens_col), n).alias("_items"))
    hashed = F.col("_items") if exact_keys else F.transform("_items", lambda item: F.xxhash64(item))
    rows = marked.select("_items", hashed.alias("_pad")).select("_pad", F.posexplode("_items").alias("_p0", "token"))
    return rows.where(F.col("_p0") >= n - 1).select(gram_context(F.lit(n)).alias("before"), "token")


def _context_bit(n: int, number: int) -> tuple[Column, Column]:
    """(word, bit): the place of an item's context of order ``n`` in the bit sets, of which this order has that ``number``."""
    key = F.xxhash64(_context(F.lit(n)))
    return F.pmod(key, F.lit(CONTEXT_WORDS)) + number * CONTEXT_WORDS, F.pmod(F.shiftright(key, 32), F.lit(64)).cast("int")


def _context(n: Column) -> Column:
    """The last n-1 of the items ``before``."""
    return F.slice("before", F.size("before") - n + 2, n - 1)


def _shared_orders(items: DataFrame, others: DataFrame, orders: list[int]) -> DataFrame:
    """Add ``n``: a row for each order in which ``others`` has the item's context too, and by chance some more."""
    places = [_context_bit(n, i) for i, n in enumerate(orders)]
    bits = others.select(F.inline(F.array(*[F.struct(word.alias("word"), bit.alias("bit")) for word, bit in places])))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    held = F.broadcast(bits.groupBy("word").agg(F.bit_or(one).alias("bits")))
    found, shared = items, F.lit(len(orders))
    for i, (word, bit) in reversed([*enumerate(places)]):
        own = held.select(F.col("word").alias(f"_word{i}"), F.col("bits").alias(f"_bits{i}"))
        found = found.join(own, word == F.col(f"_word{i}"), "left")
        shared = F.when(F.coalesce(F.getbit(f"_bits{i}", bit), F.lit(0)) == 0, i).otherwise(shared)
    every = F.array(*[F.lit(n) for n in orders])
    return found.select(*items.columns, F.explode(F.slice(every, F.lit(1), shared)).alias("n"))


def heldout_counts(
    corpus_splits: DataFrame,
    orders: Iterable[int] = ORDERS,
    tokens_col: str = "tokens",
    split_col: str = "split",
    exact_keys: bool = False,
    scored_split: str = "eval",
) -> DataFrame:
    """(n, ctx, token, c, m): train and held-out occurrences of every n-gram whose context is held out.

    Some n-grams of other contexts come along, with ``m`` of 0.  The held-out
    part is read when this is called, so the corpus is best stored.
    """
    if scored_split == "train":
        raise ValueError("the scored split must differ from the training split")
    orders = sorted(set(orders))
    if not exact_keys:
        train, scored = (corpus_splits.where(F.col(split_col) == split) for split in ("train", scored_split))
        sets = context_sets(scored, orders, tokens_col, CONTEXT_WORDS * 8)
        none, count = F.lit(0).cast("long"), F.col("count")
        grams = gram_counts(train, orders, tokens_col, sets).withColumns({"c": count, "m": none}).unionByName(
            gram_counts(scored, orders, tokens_col).withColumns({"c": none, "m": count})
        )
        summed = grams.groupBy("n", "h1", "h2", "token").agg(F.sum("c").alias("c"), F.sum("m").alias("m"))
        return summed.select("n", F.struct("h1", "h2").alias("ctx"), "token", "c", "m")
    train, scored = (
        _items(corpus_splits.where(F.col(split_col) == split), max(orders), tokens_col, exact_keys)
        for split in ("train", scored_split)
    )
    every = F.explode(F.array(*[F.lit(n) for n in orders])).alias("n")
    items = _shared_orders(train, scored, orders).withColumn("_ev", F.lit(0)).unionByName(
        scored.select("*", every, F.lit(1).alias("_ev"))
    )
    context = _context(F.col("n"))
    grams = items.select("n", (context if exact_keys else wide_key(context)).alias("ctx"), "token", "_ev")
    return grams.groupBy("n", "ctx", "token").agg(F.sum(1 - F.col("_ev")).alias("c"), F.sum("_ev").alias("m"))


def sweep_heldout(
    corpus_splits: DataFrame,
    vocab_size: int,
    orders: Iterable[int] = ORDERS,
    k: float = SMOOTHING,
    tokens_col: str = "tokens",
    split_col: str = "split",
    exact_keys: bool = False,
    scored_split: str = "eval",
) -> DataFrame:
    """(n, eval_ngrams, vocab_size, perplexity): train on 'train', score ``scored_split``.

    ``scored_split`` is 'eval' for order selection and 'test' for the final
    held-out check of the chosen order.  Orders without scored n-grams get
    +infinity.
    """
    orders = list(orders)
    _check_params(k, vocab_size)
    per_gram = heldout_counts(corpus_splits, orders, tokens_col, split_col, exact_keys, scored_split)
    per_ctx = (
        per_gram.groupBy("n", "ctx")
        .agg(
            F.sum("c").alias("C"),
            F.sum(F.col("m") * F.log(F.col("c").cast("double") + F.lit(k))).alias("A"),
            F.sum("m").alias("M"),
        )
        .where(F.col("M") > 0)
    )
    kv = float(k) * float(vocab_size)
    per_order = per_ctx.groupBy("n").agg(
        F.sum(F.col("A") - F.col("M") * F.log(F.col("C").cast("double") + F.lit(kv))).alias("_ll"),
        F.sum("M").alias("_m"),
    )
    return _order_table(corpus_splits.sparkSession, orders, per_order, vocab_size)


def _order_table(spark, orders: list[int], per_order: DataFrame, vocab_size: int) -> DataFrame:
    order_rows = spark.createDataFrame([(int(o),) for o in orders], "n int")
    joined = order_rows.join(F.broadcast(per_order), "n", "left")
    m = F.coalesce(F.col("_m"), F.lit(0)).cast("long")
    return joined.select(
        F.col("n").cast("int").alias("n"),
        m.alias("eval_ngrams"),
        F.lit(int(vocab_size)).cast("long").alias("vocab_size"),
        F.when(m > 0, F.exp(-F.col("_ll") / m)).otherwise(F.lit(math.inf)).alias("perplexity"),
    )


def sweep_in_sample(
    corpus: DataFrame, vocab_size: int, orders: Iterable[int] = ORDERS, k: float = SMOOTHING, tokens_col: str = "tokens"
) -> DataFrame:
    """(n, ngrams, vocab_size, perplexity) trained and scored on the same rows.

    From the counts alone: every n-gram occurrence is scored, so the
    log-likelihood of a context is sum c*ln(c + k) - C*ln(C + kV).  The corpus
    is read several times, so it is best stored.
    """
    orders = list(orders)
    _check_params(k, vocab_size)

    def contexts_of(grams: DataFrame, *keys: str) -> DataFrame:
        per_gram = grams.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("c"))
        log_counts = F.sum(F.col("c") * F.log(F.col("c").cast("double") + F.lit(k)))
        return per_gram.groupBy(*keys).agg(F.sum("c").alias("C"), log_counts.alias("A")).select("n", "C", "A")

    if max(orders) <= NEAR_ITEMS:
        parts = [contexts_of(_keyed_grams(corpus.select(tokens_col), orders, tokens_col, [], False), "n", "ctx")]
    else:
        placed, parts = _placed_items(corpus, max(orders), tokens_col), []
        for n in orders:
            context = wide_key(F.slice("items", -(n - 1), n - 1) if n > 1 else F.array().cast("array<long>")).alias("ctx")
            keys = ["near"] * (n > NEAR_ITEMS) + ["n", "ctx"]
            parts.append(contexts_of(placed.select("near", F.lit(n).alias("n"), context, "token"), *keys))
    per_ctx = reduce(DataFrame.unionByName, parts)
    kv = float(k) * float(vocab_size)
    per_order = per_ctx.groupBy("n").agg(
        F.sum(F.col("A") - F.col("C") * F.log(F.col("C").cast("double") + F.lit(kv))).alias("_ll"),
        F.sum("C").alias("_m"),
    )
    return _order_table(corpus.sparkSession, orders, per_order, vocab_size).withColumnRenamed("eval_ngrams", "ngrams")


def mark_best(sweep: DataFrame) -> DataFrame:
    """Adds ``is_best``: the lowest finite perplexity, smaller n on ties.

    Perplexities whose natural logs agree to nine decimals tie, so summation
    noise cannot break a true tie.  The window spans the handful of order
    rows only.
    """
    finite = F.col("perplexity") < F.lit(math.inf)
    key = F.when(finite, F.round(F.log("perplexity"), TIE_DECIMALS))
    w = Window.orderBy(F.asc_nulls_last("_key"), F.asc("n"))
    return (
        sweep.withColumn("_key", key)
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("is_best", (F.col("_rn") == 1) & F.col("_key").isNotNull())
        .drop("_key", "_rn")
    )


def best_order(sweep: DataFrame) -> DataFrame:
    """One row (n, perplexity); raises when no order has a finite perplexity."""
    marked = mark_best(sweep).where("is_best").select("n", "perplexity")
    rows = marked.collect()
    if not rows:
        raise ValueError("no order has a finite held-out perplexity: the eval split is empty")
    return marked
