"""Toxicity scores from two class-conditional Kneser-Ney models.

Both models predict the next byte of a word from the bytes before it, one
trained on toxic texts and one on ordinary ones.  They share their lower-order
counts, so a run of bytes that neither has seen costs both the same and leaves
the comparison to the contexts that they know.  A word's score is the
difference of its two log-likelihoods; a text's evidence is the sum over its
words divided by their number, and the strongest words in it.  A logistic
curve fitted on labelled texts turns the evidence into a score from 0 to 1.

Every run seen in training counts.  The common ones go to all tasks, which
settle most words at once; words with a rarer run are scored by a join with the
table of the rest, which may grow with the training texts.  A bitmap of that
table tells most runs that training never saw from rare ones without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codegram.llm.tables import Work, map_texts
from codegram.llm.words import Texts, batch_runs, distinct_words, row_runs

ORDER = 6
DISCOUNT = 0.75
#: About how many runs of bytes, the most frequent ones, every task holds; all others are looked up by a join.
COMMON_RUNS = 1 << 21
#: Size of the bitmap of the other runs, as a power of two.  More runs make more needless look-ups, not other scores.
BITMAP = 27
#: Labelled texts, at most, that the logistic curve is fitted on.
FIT_ROWS = 50_000
FEATURES = 3
PART_BYTES = 1 << 20


#: What tasks find out about a text: sums over its settled words, and what is left to look up.
FOUND = (
    "total double, words long, highest double, strong double, open array<long>, "
    "missing array<struct<word: long, at: int, run: long, context: long, rest: double, known: double>>"
)


class Common(NamedTuple):
    """Log-likelihood differences of the common byte runs and contexts, both by sorted hash, and a bitmap of the others."""

    runs: np.ndarray
    run_scores: np.ndarray
    contexts: np.ndarray
    context_scores: np.ndarray
    others: np.ndarray


class Model(NamedTuple):
    """The common runs and contexts, tables (key, score) of all others, and the logistic curve."""

    common: Common
    runs: DataFrame
    contexts: DataFrame
    curve: np.ndarray


def _byte_runs(words: pa.Array) -> Iterator[tuple[np.ndarray, Texts, np.ndarray, np.ndarray]]:
    """For each byte of the words and the end of each: its word, and where its run starts and ends.

    Words come in parts, so that the arrays stay small however many there are.
    """
    for rows in row_runs(words, PART_BYTES):
        yield _runs_of(words.slice(rows.start, rows.stop - rows.start), rows.start)


def _runs_of(words: pa.Array, number: int) -> tuple[np.ndarray, Texts, np.ndarray, np.ndarray]:
    marked = pc.binary_join_element_wise(" ", words.cast(pa.string()), "")
    texts = Texts(marked)
    sizes = texts.ends - texts.starts
    owner = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(owner)) + 1 + owner
    return owner + number, texts, np.maximum(texts.starts[owner], at - ORDER + 1), at + 1


def _count_runs(labelled: DataFrame) -> DataFrame:
    """How often each run of bytes occurs in toxic and in ordinary texts."""
    names = ["run", "context", "lower", "lower_context"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_runs(batches, "text", 1 << 24):
            distinct, words, bounds = distinct_words(pc.utf8_lower(batch.column("text")))
            toxic = np.repeat(batch.column("toxic").to_numpy(zero_copy_only=False), np.diff(bounds)) == 1
            seen = [np.bincount(words[side], minlength=len(distinct)) for side in (toxic, ~toxic)]
            for owner, texts, start, end in _byte_runs(distinct):
                ranges = (start, end), (start, end - 1), (start + 1, end), (start + 1, end - 1)
                keys = [texts.range_hashes(a, b) for a, b in ranges]
                _, first, inverse = np.unique(keys[0], return_index=True, return_inverse=True)
                sums = [np.bincount(inverse, s[owner], len(first)).astype(np.int64) for s in seen]
                columns = [pa.array(k[first].view(np.int64)) for k in keys] + [pa.array(s) for s in sums]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "toxic", "ordinary"])

    kinds = ", ".join(f"{n} long" for n in [*names, "toxic", "ordinary"])
    counted = map_texts(labelled, count, kinds, rows=5000)
    return counted.groupBy(*names).agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _differences(work: Work, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log-likelihood difference of each run, and of an unseen byte after each context; ``common`` marks the common ones."""
    held = lambda count: F.greatest(count - DISCOUNT, F.lit(0.0))
    lower = runs.groupBy("lower", "lower_context").agg(F.count("*").alias("before"))
    totals = lower.groupBy("lower_context").agg(F.sum("before").alias("all_before"), F.count("*").alias("followers"))
    shared = (held(F.col("before")) + DISCOUNT * F.col("followers") / 256) / F.col("all_before")
    lower = lower.join(totals, "lower_context").select("lower", "lower_context", shared.alias("shared"))

    sums, back_off = [], {}
    for side in ("toxic", "ordinary"):
        seen = F.sum(side)
        sums += [seen.alias(f"{side}_all")]
        kinds = F.sum((F.col(side) > 0).cast("int"))
        back_off[side] = F.when(seen > 0, DISCOUNT * kinds / seen).otherwise(1.0)
        sums += [back_off[side].alias(f"{side}_rest")]
    contexts = work.keep(runs.groupBy("context").agg(*sums))

    def likelihood(side: str) -> Column:
        own = F.when(F.col(f"{side}_all") > 0, held(F.col(side)) / F.col(f"{side}_all")).otherwise(0.0)
        return F.log(own + F.col(f"{side}_rest") * F.col("shared"))

    whole = contexts.agg(F.sum("toxic_all").alias("toxic"), F.sum("ordinary_all").alias("ordinary")).first()
    share = lambda suffix: F.greatest(*[F.col(side + suffix) / max(whole[side] or 0, 1) for side in ("toxic", "ordinary")])
    count, least = runs.count(), -1.0
    if count > COMMON_RUNS:
        least = runs.agg(F.percentile_approx(share(""), 1 - COMMON_RUNS / count)).first()[0]
    scored = runs.join(contexts, "context").join(lower, ["lower", "lower_context"])
    difference = likelihood("toxic") - likelihood("ordinary")
    rest = F.log("toxic_rest") - F.log("ordinary_rest")
    return (
        scored.select(F.col("run").alias("key"), difference.alias("score"), (share("") > least).alias("common")),
        contexts.select(F.col("context").alias("key"), rest.alias("score"), (share("_all") > least).alias("common")),
    )


def _bitmap(keys: DataFrame) -> np.ndarray:
    """One bit for each value of the first ``BITMAP`` bits of a key, set if a key has it."""
    first = f"shiftrightunsigned(key, {64 - BITMAP})"
    place, bit = F.expr(f"shiftrightunsigned({first}, 6)"), F.expr(f"shiftleft(1L, cast({first} & 63 as int))")
    found = keys.groupBy(place.alias("place")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(1 << BITMAP - 6, np.int64)
    bits[found["place"].to_numpy(np.int64)] = found["bits"]
    return bits.view(np.uint64)


def _may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely not among those of the bitmap."""
    first = keys.view(np.uint64) >> np.uint64(64 - BITMAP)
    return (bits[first >> np.uint64(6)] >> (first & np.uint64(63)) & np.uint64(1)).astype(bool)


def _look_up(keys: np.ndarray, scores: np.ndarray, wanted: np.ndarray, missing: np.ndarray) -> np.ndarray:
    if not len(keys):
        return missing
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, scores[at], missing)


def _settle(column: pa.Array, common: Common) -> list[pa.Array]:
    """The columns ``FOUND`` of each text.

    A word is open if one of its runs or contexts may be among the rare ones.
    Those runs are listed once, with the text in which the word comes first.
    """
    distinct, words, bounds = distinct_words(pc.utf8_lower(column))
    by_word, keys, is_open = np.zeros(len(distinct)), np.zeros(len(distinct), np.int64), np.zeros(len(distinct), bool)
    empty = pc.equal(distinct, "").to_numpy(zero_copy_only=False)
    kinds = (np.int64, np.int32, np.int64, np.int64, np.float64)
    missing = [[np.empty(0, kind)] for kind in kinds]
    for owner, texts, start, end in _byte_runs(distinct):
        part = slice(owner[0], owner[-1] + 1)
        context, run = (texts.range_hashes(start, e).view(np.int64) for e in (end - 1, end))
        score = _look_up(common.runs, common.run_scores, run, np.full(len(owner), np.nan))
        left = np.flatnonzero(np.isnan(score) & ~empty[owner])
        rest = _look_up(common.contexts, common.context_scores, context[left], np.full(len(left), np.nan))
        rare = _may_hold(common.others, run[left]) | np.isnan(rest) & _may_hold(common.others, context[left])
        rest = np.nan_to_num(rest)
        score[left[~rare]] = rest[~rare]
        left, rest = left[rare], rest[rare]
        by_word[part] = np.bincount(owner - owner[0], np.nan_to_num(score))
        keys[part] = texts.range_hashes(texts.starts, texts.ends).view(np.int64)
        is_open[owner[left]] = True
        at = (end[left] - texts.starts[owner[left] - owner[0]]).astype(np.int32)
        for column_parts, values in zip(missing, (owner[left], at, run[left], context[left], rest), strict=True):
            column_parts.append(values)
    by_word[empty] = 0

    own, later = np.where(is_open, 0.0, by_word)[words], is_open[words]
    total = lambda values: np.diff(np.concatenate(([0.0], np.cumsum(values)))[bounds])
    highest = np.maximum.reduceat(np.append(own, 0.0), bounds[:-1]) if len(own) else np.zeros(len(column))
    highest[np.diff(bounds) == 0] = 0
    open_ends = np.concatenate(([0], np.cumsum(later)))[bounds].astype(np.int32)
    owner, at, run, context, rest = (np.concatenate(m) for m in missing)
    first = np.flatnonzero(np.diff(np.maximum.accumulate(words), prepend=-1))
    missing_ends = np.searchsorted(first[owner], bounds).astype(np.int32)
    listed = {"word": keys[owner], "at": at, "run": run, "context": context, "rest": rest, "known": by_word[owner]}
    return [
        pa.array(total(own)),
        pa.array(np.diff(bounds).astype(np.int64)),
        pa.array(np.maximum(highest, 0)),
        pa.array(total(np.where(own >= 1, own, 0))),
        pa.ListArray.from_arrays(pa.array(open_ends), pa.array(keys[words[later]])),
        pa.ListArray.from_arrays(
            pa.array(missing_ends), pa.StructArray.from_arrays([pa.array(v) for v in listed.values()], names=list(listed))
        ),
    ]


def _with_evidence(work: Work, docs: DataFrame, model: Model) -> DataFrame:
    """The columns of ``docs`` other than ``text``, with the evidence of each text.

    That is its mean word score, highest word score, and the mean of scores of
    one nat or more.
    """
    rest = [c for c in docs.columns if c != "text"]
    common, names = model.common, [*rest, "total", "words", "highest", "strong", "open", "missing"]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_runs(batches, "text", 1 << 24):
            columns = [*[batch.column(c) for c in rest], *_settle(batch.column("text"), common)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in rest)
    found = map_texts(docs.select(*rest, "text"), settle, f"{kinds}, {FOUND}", rows=5000)
    found = work.keep(found.withColumn("row", F.monotonically_increasing_id()))

    missing = found.select(F.inline("missing")).dropDuplicates(["word", "at"])
    missing = missing.join(model.runs.toDF("run", "of_run"), "run", "left")
    missing = missing.join(model.contexts.toDF("context", "of_context"), "context", "left")
    own = F.max("known") + F.sum(F.coalesce("of_run", "of_context", "rest"))
    scored = missing.groupBy("word").agg(own.alias("own"))
    late = found.select("row", F.explode("open").alias("word")).join(scored, "word").groupBy("row")
    late = late.agg(
        F.sum("own").alias("late_total"),
        F.max("own").alias("late_highest"),
        F.sum(F.when(F.col("own") >= 1, F.col("own")).otherwise(0.0)).alias("late_strong"),
    )
    number = F.greatest("words", F.lit(1))
    whole = lambda name: F.col(name) + F.coalesce(f"late_{name}", F.lit(0.0))
    evidence = whole("total") / number, F.greatest("highest", "late_highest"), whole("strong") / number
    return found.join(late, "row", "left").select(*rest, *[e.alias(f"e{k}") for k, e in enumerate(evidence)])


def _curve(curve: np.ndarray) -> Column:
    """The score from the columns of the evidence."""
    mean, scale, weights = np.split(curve, [FEATURES, 2 * FEATURES])
    sums = F.lit(float(weights[0]))
    for k in range(FEATURES):
        sums += (F.col(f"e{k}") - float(mean[k])) / float(scale[k]) * float(weights[k + 1])
    return 1 / (1 + F.exp(-sums))


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps; with one class only, its share is the score."""
    if not len(toxic):
        return np.concatenate((np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES + 1)))
    mean, scale = evidence.mean(axis=0), evidence.std(axis=0) + 1e-9
    x = np.column_stack((np.ones(len(toxic)), (evidence - mean) / scale))
    weights = np.zeros(FEATURES + 1)
    ridge = np.diag([1e-3] + [1.0] * FEATURES)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - ridge @ weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
    return np.concatenate((mean, scale, weights))


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> Model:
    """Fit the models on rows with ``toxic`` 1 or 0; others are left out.

    Four fifths of the rows give the counts, the rest the curve, of which at
    most ``FIT_ROWS`` are used, chosen by a hash of their key.
    """
    work = Work(labelled.sparkSession, "toxicity")
    part = F.xxhash64(F.lit("curve"), F.col(key))
    rows = labelled.where(F.col(toxic).isin(0, 1)).select(
        F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(toxic).cast("int").alias("toxic"), part.alias("part")
    )
    for_curve = F.pmod("part", F.lit(5)) == 0
    runs = work.keep(_count_runs(rows.where(~for_curve).select("text", "toxic")))
    tables = [work.keep(t) for t in _differences(work, runs)]
    common = [t.where("common").select("key", "score").toPandas().sort_values("key") for t in tables]
    others = [t.where("not common").select("key", "score") for t in tables]
    arrays = [t[c].to_numpy() for t in common for c in ("key", "score")]
    bare = Model(Common(*arrays, _bitmap(others[0].union(others[1]))), *others, np.empty(0))
    sample = _with_evidence(work, rows.where(for_curve), bare).orderBy("part").limit(FIT_ROWS).toPandas()
    evidence = sample[[f"e{k}" for k in range(FEATURES)]].to_numpy(float)
    return bare._replace(curve=_fit_curve(evidence, sample["toxic"].to_numpy(float)))


def toxicity_scores(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` and ``predicted`` for every row; only the text is looked at.

    Null and empty texts have no evidence and get the score of that.  Repeated
    rows get equal scores.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    scored = _with_evidence(Work(docs.sparkSession, "toxicity-scores"), rows, model).select("id", _curve(model.curve).alias("score"))
    return scored.select(F.col("id").alias(key), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
