"""Seeded shuffle and exact 80/10/10 splits without a global sort.

Rows are ordered by ``(md5('<seed>:<id>'), id)``.  Because the digest is
uniform, its leading hex digits spread rows evenly over ``16**digits``
buckets.  A bucket's offset is the running sum of the bucket counts, computed
on the small bucket table (at most ``16**digits`` rows, broadcast to every
task).  A row's global rank is its bucket offset plus its position inside the
bucket, so the only sort is per bucket.

For splitting, most buckets fall entirely on one side of a cut and need no
rank at all; only the rows of the (at most two) buckets that straddle a cut
are ranked, so the corpus itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codegram.functions.hashing import hex_prefix_bucket, shuffle_key

SEED = 42
BUCKET_DIGITS = 4

SCRIPT_RULE = "script"
NOTEBOOK_RULE = "notebook"


def _keyed(corpus: DataFrame, id_col: str, seed: int, digits: int) -> DataFrame:
    key = shuffle_key(seed, F.col(id_col))
    return corpus.withColumn("_key", key).withColumn("_bucket", hex_prefix_bucket(F.col("_key"), digits))


def _cuts(total: F.Column, rule: str) -> tuple[F.Column, F.Column]:
    train_end = F.floor(total * 8 / 10).cast("long")
    if rule == SCRIPT_RULE:
        eval_end = F.floor(total * 9 / 10).cast("long")
    elif rule == NOTEBOOK_RULE:
        eval_end = train_end + F.floor(total / 10).cast("long")
    else:
        raise ValueError(f"unknown cut rule {rule!r}; use 'script' or 'notebook'")
    return train_end, eval_end


def bucket_offsets(keyed: DataFrame, rule: str = SCRIPT_RULE) -> DataFrame:
    """Per bucket: rows, offset of its first row, corpus size and the two cuts.

    The window here runs over the bucket table only, which has at most
    ``16**digits`` rows whatever the corpus size.
    """
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = counts.select(
        "_bucket",
        "_rows",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).cast("long").alias("_lo"),
        F.sum("_rows").over(everything).cast("long").alias("_total"),
    )
    train_end, eval_end = _cuts(F.col("_total"), rule)
    return offsets.withColumn("_train_end", train_end).withColumn("_eval_end", eval_end)


def _label(rank: F.Column) -> F.Column:
    return (
        F.when(rank < F.col("_train_end"), F.lit("train"))
        .when(rank < F.col("_eval_end"), F.lit("eval"))
        .otherwise(F.lit("test"))
    )


def seeded_shuffle(
    corpus: DataFrame, id_col: str = "line_id", seed: int = SEED, digits: int = BUCKET_DIGITS
) -> DataFrame:
    """Adds ``rank``: the 0-based position in the seeded shuffle."""
    keyed = _keyed(corpus, id_col, seed, digits)
    offsets = bucket_offsets(keyed)
    within = Window.partitionBy("_bucket").orderBy("_key", id_col)
    return (
        keyed.join(F.broadcast(offsets), "_bucket")
        .withColumn("rank", F.col("_lo") + F.row_number().over(within) - 1)
        .drop("_key", "_bucket", "_rows", "_lo", "_total", "_train_end", "_eval_end")
    )


def split_corpus(
    corpus: DataFrame,
    id_col: str = "line_id",
    rule: str = SCRIPT_RULE,
    seed: int = SEED,
    digits: int = BUCKET_DIGITS,
) -> DataFrame:
    """Adds ``rank`` and ``split`` (train / eval / test) at exact positions."""
    keyed = _keyed(corpus, id_col, seed, digits)
    offsets = bucket_offsets(keyed, rule)
    within = Window.partitionBy("_bucket").orderBy("_key", id_col)
    ranked = keyed.join(F.broadcast(offsets), "_bucket").withColumn(
        "rank", F.col("_lo") + F.row_number().over(within) - 1
    )
    return ranked.withColumn("split", _label(F.col("rank"))).drop(
        "_key", "_bucket", "_rows", "_lo", "_total", "_train_end", "_eval_end"
    )


def split_labels(
    corpus: DataFrame,
    id_col: str = "line_id",
    rule: str = SCRIPT_RULE,
    seed: int = SEED,
    digits: int = BUCKET_DIGITS,
) -> DataFrame:
    """Adds ``split`` only; ranks just the rows of buckets that straddle a cut.

    Buckets wholly inside one split are labelled from their offsets with a
    broadcast join; the rest (at most two buckets, about ``2 / 16**digits`` of
    the rows) go through a per-bucket window.  No exchange carries the bulk
    of the corpus.
    """
    keyed = _keyed(corpus, id_col, seed, digits)
    offsets = bucket_offsets(keyed, rule)
    lo, hi = F.col("_lo"), F.col("_lo") + F.col("_rows")
    whole = (
        F.when(hi <= F.col("_train_end"), F.lit("train"))
        .when((lo >= F.col("_train_end")) & (hi <= F.col("_eval_end")), F.lit("eval"))
        .when(lo >= F.col("_eval_end"), F.lit("test"))
    )
    joined = keyed.join(F.broadcast(offsets.withColumn("_whole", whole)), "_bucket")
    inner = joined.where(F.col("_whole").isNotNull()).withColumn("split", F.col("_whole"))
    within = Window.partitionBy("_bucket").orderBy("_key", id_col)
    edge = (
        joined.where(F.col("_whole").isNull())
        .withColumn("_rank", F.col("_lo") + F.row_number().over(within) - 1)
        .withColumn("split", _label(F.col("_rank")))
        .drop("_rank")
    )
    drop = ("_key", "_bucket", "_rows", "_lo", "_total", "_train_end", "_eval_end", "_whole")
    return inner.drop(*drop).unionByName(edge.drop(*drop))


def split_sizes(splits: DataFrame, split_col: str = "split") -> DataFrame:
    """One row: rows in train, eval and test."""
    s = F.col(split_col)
    return splits.agg(
        F.count_if(s == "train").cast("long").alias("train"),
        F.count_if(s == "eval").cast("long").alias("eval"),
        F.count_if(s == "test").cast("long").alias("test"),
    )
