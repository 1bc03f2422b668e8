"""Padded n-grams, count tables and the vocabulary.

A row of L tokens is padded with n-1 start marks and one end mark and yields
L+1 n-grams; none crosses rows.  N-grams come from ``posexplode`` over the
padded row: each item at padded position p >= n-1 is predicted from the
n-1 items before it, read with ``slice``.  Inside whole-stage code
generation the padded array is referenced, not copied, per output row, so the
work per row is linear in its length.  Contexts stay arrays, so tokens
containing spaces are never confused.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codegram.functions.text import END_MARK, START_MARK

ORDERS = tuple(range(3, 11))
#: Items before a token that decide where it is counted, for orders with more items than that.
NEAR_ITEMS = 4
#: About how many items a task counts, so that their n-grams stay in memory.
TASK_ITEMS = 500_000


def padded(tokens: Column, n: Column | int) -> Column:
    n_col = F.lit(n) if isinstance(n, int) else n
    return F.concat(F.array_repeat(F.lit(START_MARK), n_col - 1), tokens, F.array(F.lit(END_MARK)))


def gram_rows(df: DataFrame, keep: list[str], n: Column) -> DataFrame:
    """Explode ``_pad`` into (keep..., n?, _p0, token); rows before position n-1 dropped."""
    return df.select(*keep, "_pad", F.posexplode("_pad").alias("_p0", "token")).where(F.col("_p0") >= n - 1)


def gram_context(n: Column) -> Column:
    """The n-1 items before the exploded item (empty for n = 1)."""
    return F.slice(F.col("_pad"), F.col("_p0") - n + 2, n - 1)


def padded_ngrams(corpus: DataFrame, n: int = 3, id_col: str = "line_id", tokens_col: str = "tokens") -> DataFrame:
    """(id, pos, context, token) for every padded n-gram of order ``n``; pos from 1."""
    if n < 1:
        raise ValueError("n must be at least 1")
    nl = F.lit(n)
    base = corpus.select(F.col(id_col), padded(F.col(tokens_col), n).alias("_pad"))
    return gram_rows(base, [id_col], nl).select(
        F.col(id_col),
        (F.col("_p0") - nl + 2).cast("int").alias("pos"),
        gram_context(nl).alias("context"),
        "token",
    )


def padded_ngrams_all_orders(
    corpus: DataFrame, orders: Iterable[int] = ORDERS, tokens_col: str = "tokens", keep: Iterable[str] = ()
) -> DataFrame:
    """(keep..., n, pos, context, token) for every order in ``orders``."""
    orders = list(orders)
    if not orders or min(orders) < 1:
        raise ValueError("orders must be positive")
    keep = list(keep)
    n = F.col("n")
    base = corpus.select(
        *keep, F.col(tokens_col).alias("_t"), F.explode(F.array(*[F.lit(o) for o in orders])).alias("n")
    ).select(*keep, "n", padded(F.col("_t"), n).alias("_pad"))
    return gram_rows(base, keep + ["n"], n).select(
        *keep, "n", (F.col("_p0") - n + 2).cast("int").alias("pos"), gram_context(n).alias("context"), "token"
    )


def task_number(corpus: DataFrame, tokens_col: str = "tokens") -> int:
    """How many tasks count the n-grams of a corpus, so that each gets about ``TASK_ITEMS`` items at most."""
    items = corpus.agg(F.sum(F.size(tokens_col) + 1)).first()[0] or 0
    return max(items // TASK_ITEMS + 1, corpus.sparkSession.sparkContext.defaultParallelism)


def ngram_counts_by_order(
    train: DataFrame, orders: Iterable[int] = ORDERS, tokens_col: str = "tokens"
) -> list[DataFrame]:
    """Tables (n, context, token, ngram_count), one for each order.

    Each item is shuffled once for all orders, to the task of the last
    ``NEAR_ITEMS`` items before it.  Equal contexts of orders with more items
    than that are then in one task, which counts them there.  Their tables have
    the key of those items as ``near``.  Counts of shorter contexts are added
    up across tasks.  ``train`` is read twice, so it is best stored.
    """
    orders = list(dict.fromkeys(orders))
    count = F.count(F.lit(1)).alias("ngram_count")
    if len(orders) == 1 or max(orders) <= NEAR_ITEMS:
        grams = [padded_ngrams_all_orders(train, [n], tokens_col) for n in orders]
        return [g.groupBy("n", "context", "token").agg(count) for g in grams]
    grams = padded_ngrams(train.select(F.lit(0).alias("_id"), tokens_col), max(orders), "_id", tokens_col)
    near = F.xxhash64(F.slice("context", -NEAR_ITEMS, NEAR_ITEMS)).alias("near")
    placed = grams.select(near, "context", "token").repartition(task_number(train, tokens_col), "near")
    tables = []
    for n in orders:
        context = F.slice("context", -(n - 1), n - 1) if n > 1 else F.array().cast("array<string>")
        keys = ["near"] * (n > NEAR_ITEMS) + ["n", "context", "token"]
        own = placed.select("near", F.lit(n).alias("n"), context.alias("context"), "token")
        tables.append(own.groupBy(*keys).agg(count))
    return tables


def ngram_counts(train: DataFrame, orders: Iterable[int] = ORDERS, tokens_col: str = "tokens") -> DataFrame:
    """(n, context, token, ngram_count) with exact array keys: see :func:`ngram_counts_by_order`."""
    orders = list(orders)
    if not orders or min(orders) < 1:
        raise ValueError("orders must be positive")
    tables = ngram_counts_by_order(train, orders, tokens_col)
    return reduce(DataFrame.unionByName, [t.select("n", "context", "token", "ngram_count") for t in tables])


def context_counts(counts: DataFrame) -> DataFrame:
    """(n, context, context_count): the sum of n-gram counts per context.

    Counts with a column ``near``, which depends on the context alone, are
    summed in the tasks that hold them.
    """
    near = [c for c in counts.columns if c == "near"]
    summed = counts.groupBy(*near, "n", "context").agg(F.sum("ngram_count").cast("long").alias("context_count"))
    return summed.drop("near")


def vocabulary(train: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Distinct training tokens, before padding."""
    return train.select(F.explode(tokens_col).alias("token")).distinct()


def candidate_tokens(vocab: DataFrame) -> DataFrame:
    """Vocabulary plus the end mark, numbered 0..W-1 in code-point order."""
    end = vocab.sparkSession.range(1).select(F.lit(END_MARK).alias("token"))
    tokens = vocab.select("token").unionByName(end).distinct()
    return dense_index(tokens, "token", "token_index")


def dense_index(df: DataFrame, order_col: str, out_col: str) -> DataFrame:
    """Number the distinct values of ``order_col`` 0..N-1 in ascending order.

    The values are range-partitioned and sorted within partitions, then
    checkpointed so the partitioning is fixed.  Each partition's offset is the
    running sum of the partition sizes (a table of one row per partition), and
    a row's index is that offset plus its position in the partition, read from
    ``monotonically_increasing_id`` (partition index in the upper bits, row
    position in the lower 33).  No task sees more than one range.  Strings
    compare by UTF-8 bytes, which is code-point order.
    """
    from pyspark.sql import Window

    from codegram.session import work_root

    work_root(df.sparkSession)
    ranged = df.select(order_col).repartitionByRange(order_col).sortWithinPartitions(order_col).checkpoint(eager=True)
    with_pos = ranged.select(
        order_col,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    sizes = with_pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        with_pos.join(F.broadcast(offsets), "_part")
        .select((F.col("_off") + local).cast("long").alias(out_col), order_col)
    )
