"""Mix sources to target weights.

A source's weight is its share of all tokens raised to an exponent, normalised.
Exponent 1 keeps the shares, 0 makes all sources equal.  The exponent is found
by bisection: the flattest mix that repeats no source more often than allowed,
or the mix with a given entropy.

The weights become a training order.  Documents fall into blocks by a hash of
their key.  Each pass over a source takes its blocks in a new order, and the
last pass stops where the source's token budget is spent.  A document's
position is the part of its source's budget spent before it, so documents
sorted by position hold every source at its weight all along.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codegram.llm.tables import Work, broadcast_up_to

#: Blocks of each source.  They bound every window below, whatever the source's size.
BLOCKS = 4096
#: Exponents tried at once: each job makes as many bisection steps as log2 of this plus one.
TRIALS = 31
BROADCAST_BYTES = 1 << 25
TOKENS = r"[^\x20\x09-\x0D]+"


def _weigh(totals: DataFrame, exponents: list[float]) -> list:
    """For each exponent the normaliser, the entropy, and the extremes of log(weight / tokens)."""
    power = F.exp(F.col("exponent") * F.log("share"))
    trials = F.explode(F.array(*[F.lit(e) for e in exponents])).alias("exponent")
    ratio = (F.col("exponent") - 1) * F.log("share")
    return (
        totals.select("share", trials)
        .groupBy("exponent")
        .agg(
            F.sum(power).alias("norm"),
            (F.log(F.sum(power)) - F.sum(power * F.col("exponent") * F.log("share")) / F.sum(power)).alias("entropy"),
            F.max(ratio).alias("most"),
            F.min(ratio).alias("least"),
        )
        .orderBy("exponent")
        .collect()
    )


def find_exponent(totals: DataFrame, passes: float, entropy: float | None = None, places: int = 20) -> float:
    """The exponent between 0 and 1 for ``totals`` with a column ``share``.

    Without ``entropy``, the smallest exponent at which the most repeated source
    is used at most ``passes`` times as often as the least repeated one.  With
    it, the one whose weights have that entropy in nats, or the nearest end.
    """
    low, high, steps = 0.0, 1.0, 0
    while steps < places:
        exponents = [low + (high - low) * k / (TRIALS + 1) for k in range(TRIALS + 2)]
        found = _weigh(totals, exponents)
        if entropy is None:
            flat = [math.exp(r["most"] - r["least"]) > passes for r in found]
        else:
            flat = [r["entropy"] > entropy for r in found]
        above = sum(flat)
        if above in (0, len(found)):
            return exponents[0] if above == 0 else exponents[-1]
        low, high = exponents[above - 1], exponents[above]
        steps += (TRIALS + 1).bit_length() - 1
    return high


def _places(key: str) -> dict:
    """Block of a document and its place in it, from 0 to 1."""
    spread = F.xxhash64(F.lit("place"), F.col(key))
    return {
        "mix_block": F.pmod(F.xxhash64(F.lit("block"), F.col(key)), F.lit(BLOCKS)),
        "mix_place": F.shiftrightunsigned(spread, 11) * F.lit(2.0**-53),
    }


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    passes: float = 2.0,
    entropy: float | None = None,
    budget: int | None = None,
) -> DataFrame:
    """``docs`` as often as the mix uses them, with ``mix_pass``, ``mix_position`` and ``mix_weight``.

    ``budget`` is the number of tokens of the whole mix; a source's part of it
    is met to within one document.  By default it is the smallest at which
    every document is used at least once, and no source more than ``passes``
    times.  Tokens are words plus one for each document.

    A null source is a source of its own.  Null and empty texts count one
    token.  Rows that repeat a key stand at the same place.  An empty table
    gives an empty mix.  Columns named like the added ones are replaced.
    """
    work = Work(docs.sparkSession, "mix")
    docs = docs.drop("mix_pass", "mix_position", "mix_weight", "mix_block", "mix_place")
    tokens = F.coalesce(F.regexp_count(F.col(text), F.lit(TOKENS)), F.lit(0)) + 1
    measured = work.keep(
        docs.select(
            F.col(source).alias("source"),
            tokens.cast("long").alias("tokens"),
            *[place.alias(name) for name, place in _places(key).items()],
        )
    )
    blocks = work.keep(measured.groupBy("source", "mix_block").agg(F.sum("tokens").alias("tokens")))
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("total"))
    whole = totals.agg(F.sum("total").alias("t")).first()["t"]
    if whole is None:
        kinds = {"mix_pass": "int", "mix_position": "double", "mix_weight": "double"}
        return docs.withColumns({n: F.lit(None).cast(k) for n, k in kinds.items()})
    totals = work.keep(totals.withColumn("share", F.col("total") / whole))

    exponent = find_exponent(totals, passes, entropy)
    chosen = _weigh(totals, [exponent])[0]
    # Tokens of the mix at which the source with the least weight for its size is used once.
    spend = float(budget) if budget is not None else whole * chosen["norm"] / math.exp(chosen["least"])
    weight = F.exp(exponent * F.log("share")) / chosen["norm"]
    own = F.round(spend * weight).cast("long")
    if budget is None:
        own = F.greatest(own, "total")  # rounding must not leave out a document
    plan = totals.select("source", "total", weight.alias("mix_weight"), own.alias("own"))

    by_order = Window.partitionBy("source", "mix_pass").orderBy(F.xxhash64("source", "mix_pass", "mix_block"), "mix_block")
    last = F.floor((F.col("own") - 1) / F.col("total")).cast("int")
    ordered = (
        blocks.join(plan, blocks["source"].eqNullSafe(plan["source"])).drop(plan["source"])
        .where("own > 0")
        .select("*", F.explode(F.sequence(F.lit(0), last)).alias("mix_pass"))
        .withColumn("before", F.sum("tokens").over(by_order) - F.col("tokens") + F.col("mix_pass") * F.col("total"))
        .where("before < own")
        .withColumn("left", F.col("own") - F.col("before"))
    )
    ordered = work.keep(ordered)
    # Where the budget ends inside a block, the block is used up to the last document that still fits.
    cut = ordered.where("left < tokens").select(F.col("source").alias("s"), F.col("mix_block").alias("b"), "left")
    running = Window.partitionBy("source", "mix_block").orderBy("mix_place").rangeBetween(Window.unboundedPreceding, 0)
    inside = measured["source"].eqNullSafe(F.col("s")) & (F.col("mix_block") == F.col("b"))
    ends = (
        measured.join(broadcast_up_to(cut, BROADCAST_BYTES), inside)
        .withColumn("used", F.sum("tokens").over(running))
        .where("used <= left")
        .groupBy("s", "b")
        .agg(F.max("mix_place").alias("until"))
    )
    same = ordered["source"].eqNullSafe(F.col("s")) & (ordered["mix_block"] == F.col("b"))
    until = F.when(F.col("left") >= F.col("tokens"), 1.0).otherwise(F.coalesce("until", F.lit(-1.0)))
    steps = work.keep(
        ordered.join(ends, same, "left").select(
            F.col("source").alias("mix_source"),
            F.col("mix_block").alias("mix_of"),
            "mix_pass",
            "mix_weight",
            until.alias("mix_until"),
            (F.col("before") / F.col("own")).alias("mix_from"),
            (F.col("tokens") / F.col("own")).alias("mix_length"),
        )
    )
    placed = docs.withColumns(_places(key))
    near = placed[source].eqNullSafe(F.col("mix_source")) & (F.col("mix_block") == F.col("mix_of"))
    return (
        placed.join(broadcast_up_to(steps, BROADCAST_BYTES), near)
        .where("mix_place <= mix_until")
        .select(
            *docs.columns,
            "mix_pass",
            (F.col("mix_from") + F.col("mix_place") * F.col("mix_length")).alias("mix_position"),
            "mix_weight",
        )
    )


def shuffled_places(key: str = "doc_id") -> Column:
    """Places that mix the rows of a stored table evenly, each copy of a document at its own.

    Every part of the order then holds the sources at their weights in the
    table.  A place follows from the key and from where the row is stored, so a
    task that is run again gives the same ones.
    """
    return F.xxhash64(F.lit("mixed"), F.col(key), F.monotonically_increasing_id())
