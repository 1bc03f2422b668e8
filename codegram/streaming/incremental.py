"""Streaming ingestion and incremental count maintenance.

* ``ingest_revisions`` -- Structured Streaming over newly mined revision
  files: Java files with source pass, and a micro-batch drops revisions that
  earlier batches have stored.  Each batch writes its own ``batch_id=`` folder
  with overwrite and looks only at the folders of others, so a replayed batch
  replaces its own output.
* ``dedup_methods`` -- every micro-batch is merged into a stored table with one
  row per exact code string, which keeps the smallest method_id, also if it
  arrives last.
* ``merge_ngram_counts`` -- batches of corpus lines are counted and added to a
  stored count table.

Both merges rewrite only the buckets whose keys the batch holds, and skip a
batch that they find in the store's log, so a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegram.operators import ngrams as ng
from codegram.operators import revisions as rv
from codegram.operators import tokens as tk
from codegram.session import new_run_dir
from codegram.sources.tables import read_if_written, read_table, table_path
from codegram.streaming.buckets import BUCKETS, BucketStore

METHODS = "method_id long, code string"
COUNTS = "context array<string>, token string, ngram_count long"


def _stored_before(batch: DataFrame, target: str, batch_id: int) -> DataFrame | None:
    """What batches before this one have stored."""
    stored = read_if_written(batch.sparkSession, target)
    return None if stored is None else stored.where(F.col("batch_id") < batch_id)


def _run(stream: DataFrame, write, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_revisions(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Run the revision ingest until the available input is consumed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["rev_id"])
        before = _stored_before(batch, target, batch_id)
        if before is not None:
            fresh = fresh.join(before.select("rev_id"), "rev_id", "left_anti")
        fresh.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    accepted = stream.where(rv.is_java_with_source(F.col("file_name"), F.col("source")))
    _run(accepted.select("rev_id", "repo_ord", "commit_hash", "file_name", "mined_at"), write, checkpoint)


def read_revisions_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).drop("batch_id")


def dedup_methods(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Run the streaming dedup until the available input is consumed."""

    def smallest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("bucket", "code").agg(F.min("method_id").alias("method_id"))

    def write(batch: DataFrame, batch_id: int) -> None:
        BucketStore(batch.sparkSession, target, METHODS).merge(batch.select("method_id", "code"), "code", str(batch_id), smallest)

    _run(stream.where(F.col("code").isNotNull()), write, checkpoint)


def read_dedup_table(spark: SparkSession, target: str) -> DataFrame:
    return BucketStore(spark, target, METHODS).read().select("method_id", "code")


def batch_counts(lines: DataFrame, n: int = 3) -> DataFrame:
    """(context, token, ngram_count) of one batch of corpus lines."""
    grams = ng.padded_ngrams(tk.token_corpus(lines), n)
    return grams.groupBy("context", "token").agg(F.count(F.lit(1)).alias("ngram_count"))


def merge_ngram_counts(
    spark: SparkSession, lines: DataFrame, batch_id: str, store: str, n: int = 3, buckets: int = BUCKETS
) -> bool:
    """Merge one batch into the store; False when the batch was merged before."""

    def added(rows: DataFrame) -> DataFrame:
        return rows.groupBy("bucket", "context", "token").agg(F.sum("ngram_count").alias("ngram_count"))

    return BucketStore(spark, store, COUNTS, buckets).merge(batch_counts(lines, n), "context", batch_id, added)


def read_ngram_counts(spark: SparkSession, store: str) -> DataFrame:
    """(context, token, ngram_count, context_count) over all merged batches."""
    counts = BucketStore(spark, store, COUNTS).read()
    contexts = counts.groupBy("context").agg(F.sum("ngram_count").alias("context_count"))
    return counts.join(contexts, "context").select(
        "context", "token", F.col("ngram_count").cast("long"), F.col("context_count").cast("long")
    )


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema, files_per_batch: int = 1000) -> DataFrame:
    """A stream of the files of a table, which may be one file or a folder that more files come to."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    path = table_path(tables_dir, name)
    file_name = path.rsplit("/", 1)[-1]
    if any(f.endswith(f"/{file_name}") for f in spark.read.schema(schema).parquet(path).inputFiles()):
        return reader.option("pathGlobFilter", file_name).parquet(tables_dir)  # a stream's path is a folder
    return reader.parquet(path)


def stream_ingest_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the revisions table as a stream; returns the revisions table."""
    run = new_run_dir(spark, "ingest")
    schema = read_table(spark, tables_dir, "commit_files").schema
    stream = table_stream(spark, tables_dir, "commit_files", schema)
    ingest_revisions(stream, f"{run}/revisions", f"{run}/checkpoint")
    return read_revisions_table(spark, f"{run}/revisions")


def stream_dedup_methods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the methods table as a stream; returns (method_id, code)."""
    run = new_run_dir(spark, "dedup_stream")
    schema = read_table(spark, tables_dir, "methods").select("method_id", "code").schema
    stream = table_stream(spark, tables_dir, "methods", schema).select("method_id", "code")
    dedup_methods(stream, f"{run}/table", f"{run}/checkpoint")
    return read_dedup_table(spark, f"{run}/table")


def update_ngram_counts_job(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Merge the corpus in hash batches of lines, then re-merge one (skipped); returns the counts."""
    run = new_run_dir(spark, "ngram_store")
    lines = read_table(spark, tables_dir, "token_lines").select("line_id", "line")
    bucket = F.pmod(F.xxhash64("line_id"), F.lit(batches))
    for b in range(batches):
        merge_ngram_counts(spark, lines.where(bucket == b), f"lines-{b}", run)
    merge_ngram_counts(spark, lines.where(bucket == 0), "lines-0", run)
    return read_ngram_counts(spark, run)
