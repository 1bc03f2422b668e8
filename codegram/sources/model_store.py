"""The n-gram model as four Parquet tables, and a checked reload.

A model folder holds ``ngram_counts`` (partitioned by order), ``context_counts``
(partitioned by order), ``vocabulary`` and ``perplexity`` (one row per order,
with ``is_best``).  Reload returns the same four DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass
class Model:
    ngram_counts: DataFrame
    context_counts: DataFrame | None
    vocabulary: DataFrame
    perplexity: DataFrame

    def best_n(self) -> int:
        rows = self.perplexity.where("is_best").select("n").collect()
        if not rows:
            raise ValueError("the model has no best order")
        return int(rows[0]["n"])


def _checksum_columns(df: DataFrame):
    cols = [F.col(c) for c in sorted(df.columns)]
    return (F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*cols)).alias("h"))


def save_model(model: Model, path: str) -> dict[str, tuple[int, int]]:
    """Write the four tables; returns each table's (rows, hash) observed while writing.

    The checksums ride along the write jobs (``DataFrame.observe``), so no
    table is computed twice.  When ``model.context_counts`` is None it is
    derived from the n-gram counts just written rather than recounted.
    """
    from codegram.operators.ngrams import context_counts

    spark = model.ngram_counts.sparkSession
    observations = {}

    def write(name: str, df: DataFrame, by_order: bool) -> None:
        obs = Observation(name)
        writer = df.observe(obs, *_checksum_columns(df)).write.mode("overwrite")
        if by_order:
            writer = writer.partitionBy("n")
        writer.parquet(f"{path}/{name}")
        got = obs.get
        observations[name] = (int(got["rows"]), int(got["h"] or 0))

    write("ngram_counts", model.ngram_counts, True)
    contexts = model.context_counts
    if contexts is None:
        written = spark.read.parquet(f"{path}/ngram_counts").select(F.col("n").cast("int"), "context", "token", "ngram_count")
        contexts = context_counts(written)
    write("context_counts", contexts, True)
    write("vocabulary", model.vocabulary, False)
    write("perplexity", model.perplexity.coalesce(1), False)
    return observations


def load_model(spark: SparkSession, path: str) -> Model:
    counts = spark.read.parquet(f"{path}/ngram_counts").select(
        F.col("n").cast("int"), "context", "token", "ngram_count"
    )
    contexts = spark.read.parquet(f"{path}/context_counts").select(F.col("n").cast("int"), "context", "context_count")
    vocab = spark.read.parquet(f"{path}/vocabulary").select("token")
    perp = spark.read.parquet(f"{path}/perplexity").select("n", "eval_ngrams", "vocab_size", "perplexity", "is_best")
    return Model(counts, contexts, vocab, perp)


def table_checksum(df: DataFrame) -> tuple[int, int]:
    """(rows, XOR of row hashes): equal for equal sets of distinct rows."""
    row = df.agg(*_checksum_columns(df)).collect()[0]
    return int(row["rows"]), int(row["h"] or 0)


def verify_reload(observed: dict[str, tuple[int, int]], reloaded: Model) -> None:
    """Raise when a reloaded table differs from what the write observed."""
    for name, expected in observed.items():
        df = getattr(reloaded, name)
        if table_checksum(df) != expected:
            raise AssertionError(f"reloaded {name} differs from the trained table")
