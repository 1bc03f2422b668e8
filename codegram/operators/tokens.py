"""Corpus reading and tokenization operators.

Pre-tokenized corpora are split on white-space runs; Java source goes through
the native lexer of :mod:`codegram.functions.javalex`.  All paths are JVM
expressions (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codegram.functions import javalex
from codegram.functions.text import collapse_ws, strip_ws, ws_tokens


def spread(df: DataFrame, factor: int = 2) -> DataFrame:
    """Round-robin an input that has fewer partitions than the cluster has cores.

    A small table stored as one row group would otherwise be tokenized and
    exploded by one task; large inputs already have enough splits and are
    left alone, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores * factor)
    return df


def read_token_lines(lines: DataFrame, id_col: str = "line_id", text_col: str = "line") -> DataFrame:
    """One row per line whose stripped text is not empty: (line_id, code)."""
    code = strip_ws(F.col(text_col))
    return (
        spread(lines).select(F.col(id_col).alias("line_id"), code.alias("code"))
        .where(F.col("code").isNotNull() & (F.length("code") > 0))
    )


def tokenize_whitespace(corpus: DataFrame, id_col: str = "line_id", code_col: str = "code") -> DataFrame:
    """(id, tokens, token_count): maximal runs of non-white-space characters."""
    return corpus.select(
        F.col(id_col),
        ws_tokens(F.col(code_col)).alias("tokens"),
    ).withColumn("token_count", F.size("tokens"))


def token_corpus(lines: DataFrame) -> DataFrame:
    """The pre-tokenized corpus: (line_id, tokens, token_count)."""
    return tokenize_whitespace(read_token_lines(lines))


def normalize_whitespace(df: DataFrame, code_col: str = "code", out_col: str = "normalized") -> DataFrame:
    """Collapse every white-space run to one space and strip both ends."""
    return df.withColumn(out_col, collapse_ws(F.col(code_col)))


def tokenize_code(df: DataFrame, code_col: str = "code", tokens_col: str = "tokens") -> DataFrame:
    """Normalize white space, then lex as Java; adds tokens and token_count."""
    return (
        df.withColumn(tokens_col, javalex.java_tokens(collapse_ws(F.col(code_col))))
        .withColumn("token_count", F.size(tokens_col))
    )


def token_count_summary(df: DataFrame, count_col: str = "token_count") -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max.

    Quartiles use exact ``percentile`` (linear interpolation at p*(count-1)),
    whose partial aggregates are value->frequency maps, so memory is bounded by
    the number of distinct counts, not rows.
    """
    c = F.col(count_col)
    return df.agg(
        F.count(c).alias("count"),
        F.avg(c.cast("double")).alias("mean"),
        F.stddev_samp(c.cast("double")).alias("std"),
        F.min(c).cast("long").alias("min"),
        F.percentile(c, 0.25).alias("p25"),
        F.percentile(c, 0.5).alias("p50"),
        F.percentile(c, 0.75).alias("p75"),
        F.max(c).cast("long").alias("max"),
    )
