"""Cleaning operators for mined methods.

The chain runs in a fixed order: drop missing code, keep the first row of
each exact code string, keep ASCII-only code, keep lengths inside the
interpolated 5th..95th percentile band, drop getter and setter matches.  The
percentiles are taken after the ASCII filter and before the accessor filter;
that order changes the band, so it is kept.

ASCII and accessor tests depend on the code string alone, so filtering before
or after the dedup gives the same rows.  The chain finds out which rows survive
from narrow rows, a 128-bit hash of the code, its length and the id, and then
fetches the text of those alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codegram.functions.hashing import wide_key
from codegram.functions.javalex import strip_java_comments
from codegram.functions.text import ACCESSOR, has_accessor, is_ascii

LOWER_PERCENTILE = 5
UPPER_PERCENTILE = 95
BOUND_DECIMALS = 6


def drop_null_code(df: DataFrame, code_col: str = "code") -> DataFrame:
    return df.where(F.col(code_col).isNotNull())


def dedup_exact(df: DataFrame, id_col: str = "method_id", code_col: str = "code", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per exact code string: the one with the smallest id.

    Case, white space, line ends and comments all count.  ``carry`` columns
    are taken from that same row (``min_by``).  Partial aggregation collapses
    repeated code map-side, so a code string copied into a third of all rows
    costs one row per task in the shuffle.
    """
    aggs = [F.min(id_col).alias(id_col)] + [F.min_by(c, F.col(id_col)).alias(c) for c in carry]
    return drop_null_code(df, code_col).groupBy(code_col).agg(*aggs).select(id_col, code_col, *carry)


def filter_ascii(df: DataFrame, code_col: str = "code") -> DataFrame:
    """Rows whose code is present and has only code points below 128."""
    return df.where(F.col(code_col).isNotNull() & is_ascii(F.col(code_col)))


def length_bounds(
    df: DataFrame, code_col: str = "code", lower: float = LOWER_PERCENTILE, upper: float = UPPER_PERCENTILE
) -> DataFrame:
    """One row (lower_bound, upper_bound): interpolated percentiles of code length.

    ``percentile`` is exact (linear interpolation at p/100*(N-1)); its
    partial state is a map from length to frequency, bounded by the number
    of distinct lengths.  Bounds are rounded to six decimals so float noise
    in the interpolation cannot move an integer length across a bound.
    """
    return _bounds(df, F.length(F.col(code_col)), lower, upper)


def _bounds(df: DataFrame, length: Column, lower: float = LOWER_PERCENTILE, upper: float = UPPER_PERCENTILE) -> DataFrame:
    return df.agg(
        F.round(F.percentile(length, lower / 100.0), BOUND_DECIMALS).alias("lower_bound"),
        F.round(F.percentile(length, upper / 100.0), BOUND_DECIMALS).alias("upper_bound"),
    )


def filter_length_outliers(
    df: DataFrame, code_col: str = "code", lower: float = LOWER_PERCENTILE, upper: float = UPPER_PERCENTILE
) -> DataFrame:
    """Rows whose length lies inside the band, with ``length`` and both bounds added.

    The bounds are a one-row aggregate joined to every row by broadcast.
    """
    bounds = length_bounds(df, code_col, lower, upper)
    with_len = df.withColumn("length", F.length(F.col(code_col)))
    return with_len.crossJoin(F.broadcast(bounds)).where(
        (F.col("length") >= F.col("lower_bound")) & (F.col("length") <= F.col("upper_bound"))
    )


def filter_accessors(df: DataFrame, code_col: str = "code", pattern: str = ACCESSOR) -> DataFrame:
    """Drop rows where a getter or setter followed by a block occurs anywhere."""
    return df.where(F.col(code_col).isNotNull() & ~has_accessor(F.col(code_col), pattern))


def distinct_code(df: DataFrame, id_col: str = "method_id", code_col: str = "code", **flags: Column) -> DataFrame:
    """One row for each exact code string: (id, length, flags...), the id the smallest one.

    ``flags`` are conditions on the code.  Equal code is found by its hash, so
    no text is shuffled.
    """
    code = F.col(code_col)
    rows = drop_null_code(df, code_col).select(
        id_col, wide_key(code).alias("_key"), F.length(code).alias("length"), *[f.alias(n) for n, f in flags.items()]
    )
    carried = [F.any_value(c).alias(c) for c in ("length", *flags)]
    return rows.groupBy("_key").agg(F.min(id_col).alias(id_col), *carried).drop("_key")


def clean_corpus(df: DataFrame, id_col: str = "method_id", code_col: str = "code", carry: tuple[str, ...] = ()) -> DataFrame:
    """The whole chain; returns (id, code, carry...) of surviving methods.  Ids are unique."""
    distinct = distinct_code(filter_ascii(df, code_col), id_col, code_col)
    inside = F.col("length").between(F.col("lower_bound"), F.col("upper_bound"))
    kept = distinct.crossJoin(F.broadcast(_bounds(distinct, F.col("length")))).where(inside).select(id_col)
    return filter_accessors(df.select(id_col, code_col, *carry).join(kept, id_col), code_col)


def cleaning_funnel(df: DataFrame, id_col: str = "method_id", code_col: str = "code") -> DataFrame:
    """Rows left after each stage of the chain, in stage order, with the band bounds.

    All counts come from one aggregation over the deduplicated rows plus one
    count of the input; the band bounds are the one-row aggregate of
    :func:`length_bounds`.
    """
    code = F.col(code_col)
    spark = df.sparkSession
    totals = df.agg(F.count(F.lit(1)).alias("input"), F.count(code).alias("non_null"))
    deduped = distinct_code(df, id_col, code_col, plain=is_ascii(code), accessor=has_accessor(code))
    ascii_rows = deduped.where("plain")
    flagged = ascii_rows.crossJoin(F.broadcast(_bounds(ascii_rows, F.col("length"))))
    in_band = F.col("length").between(F.col("lower_bound"), F.col("upper_bound"))
    later = flagged.agg(
        F.count(F.lit(1)).alias("ascii"),
        F.count_if(in_band).alias("length_band"),
        F.count_if(in_band & ~F.col("accessor")).alias("accessors"),
        F.max("lower_bound").alias("lower_bound"),
        F.max("upper_bound").alias("upper_bound"),
    )
    dedup_count = deduped.agg(F.count(F.lit(1)).alias("dedup"))
    row = totals.crossJoin(dedup_count).crossJoin(later).collect()[0]
    lo, hi = row["lower_bound"], row["upper_bound"]
    stages = [
        ("input", row["input"], None),
        ("non_null", row["non_null"], None),
        ("dedup", row["dedup"], None),
        ("ascii", row["ascii"], None),
        ("length_band", row["length_band"], (lo, hi)),
        ("accessors", row["accessors"], (lo, hi)),
    ]
    out, prev = [], None
    for i, (name, rows, band) in enumerate(stages):
        removed = 0 if prev is None else prev - rows
        out.append((i, name, int(rows), int(removed), band[0] if band else None, band[1] if band else None))
        prev = rows
    return spark.createDataFrame(
        out, "stage_ord int, stage string, rows bigint, removed bigint, lower_bound double, upper_bound double"
    )


def strip_comments(df: DataFrame, code_col: str = "code", out_col: str = "code_no_comments") -> DataFrame:
    """Adds the Java code with comments removed (literals kept)."""
    return df.withColumn(out_col, strip_java_comments(F.col(code_col)))
