"""A stored table that batches are merged into by key, a few buckets at a time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegram.session import materialize, new_run_dir
from codegram.sources.tables import read_if_written

BUCKETS = 64


@dataclass
class BucketStore:
    """Rows dealt to ``buckets`` buckets by a hash of their key; the number stays the same for a store.

    Merge number v writes the buckets it touches, old rows and new ones
    combined, to ``rows/version=<v>/bucket=<b>``, and then logs the batch with
    those buckets in one file.  A stop in between leaves the log as it was, and
    the retry writes version v again.  Readers take each bucket as the last
    logged merge left it.
    """

    spark: SparkSession
    path: str
    columns: str
    buckets: int = BUCKETS

    def read(self) -> DataFrame:
        """The stored rows, with their ``bucket``."""
        log = self.spark.read.parquet(f"{self.path}/log").where(F.col("bucket").isNotNull())
        latest = log.groupBy("bucket").agg(F.max("version").alias("version"))
        rows = self.spark.read.schema(f"{self.columns}, version int, bucket int").parquet(f"{self.path}/rows")
        return rows.join(F.broadcast(latest), ["version", "bucket"]).drop("version")

    def merge(self, batch: DataFrame, key: str, batch_id: str, combine: Callable[[DataFrame], DataFrame]) -> bool:
        """Merge a batch; False if it was merged before.

        ``combine`` takes rows of both the store and the batch, with their
        ``bucket``, and returns what the store should hold for them.
        """
        log, version = read_if_written(self.spark, f"{self.path}/log"), 1
        if log is not None:
            if not log.where(F.col("batch_id") == batch_id).isEmpty():
                return False
            version += log.agg(F.max("version")).first()[0]
        bucket = F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")
        merged = materialize(batch.withColumn("bucket", bucket), f"{new_run_dir(self.spark, 'batch')}/rows")
        touched = [row["bucket"] for row in merged.select("bucket").distinct().collect()]
        if log is not None:
            merged = self.read().where(F.col("bucket").isin(touched)).unionByName(merged)
        combine(merged).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(
            f"{self.path}/rows/version={version}"
        )
        entries = [(batch_id, version, b) for b in touched or [None]]
        entries = self.spark.createDataFrame(entries, "batch_id string, version int, bucket int")
        entries.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return True
