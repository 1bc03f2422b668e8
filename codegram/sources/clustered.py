"""Tables of which a few keys can be read without reading the rest.

Rows are sorted by a 64-bit hash key and written in small pages, in folders by
the key's leading bits.  A read for given keys opens only their folders, and in
those only the pages whose range of keys holds one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The most keys that a read looks up one by one.  Each is tested on every page, so with more of them
#: it is faster to read the whole table.
FEW_KEYS = 100
PAGE_ROWS = 1000
FOLDER_ROWS = 1_000_000
MOST_FOLDER_BITS = 12
IN_LIST = "spark.sql.parquet.pushdown.inFilterThreshold"


@dataclass
class ClusteredTable:
    """A written table, its key column, and how many leading bits of the key name its folders."""

    table: DataFrame
    key: str
    bits: int

    def at(self, keys: list[int] | None) -> DataFrame:
        """The rows with one of the keys, or all for None; run what reads them under :func:`single_keys`."""
        if keys is None:
            return self.table.drop("folder")
        folders = sorted({key >> (64 - self.bits) if self.bits else 0 for key in keys})
        return self.table.where(F.col("folder").isin(folders) & F.col(self.key).isin(keys)).drop("folder")


def write_clustered(
    df: DataFrame, path: str, rows: int, key: str, *then: str, dealt: bool = False
) -> ClusteredTable:
    """Write ``df`` of about ``rows`` rows, sorted by ``key`` and, among equal keys, by ``then``.

    A key that holds much of the table is spread over tasks by ``then``.  With
    ``rows`` of 0, for keys that aren't hashes, there is one folder.  Rows that are
    ``dealt`` to tasks by ranges of the key already stay in their tasks.
    """
    bits = min((rows // FOLDER_ROWS).bit_length(), MOST_FOLDER_BITS)
    folder = F.shiftright(key, 64 - bits).cast("int") if bits else F.lit(0)
    order = ("folder", key, *then)
    placed = df.withColumn("folder", folder)
    placed = (placed if dealt else placed.repartitionByRange(*order)).sortWithinPartitions(*order)
    placed.write.partitionBy("folder").option("parquet.page.row.count.limit", PAGE_ROWS).parquet(path)
    return ClusteredTable(df.sparkSession.read.parquet(path), key, bits)


def few_keys(df: DataFrame, column: str) -> list[int] | None:
    """The distinct values of a column, nulls aside, or None if they are more than ``FEW_KEYS``."""
    found = df.select(column).where(F.col(column).isNotNull()).distinct().limit(FEW_KEYS + 1).collect()
    return None if len(found) > FEW_KEYS else sorted(r[0] for r in found)


@contextmanager
def single_keys(spark: SparkSession) -> Iterator[None]:
    """While this holds, Parquet scans test pages for each key of a list, not for the list's range alone."""
    before = spark.conf.get(IN_LIST)
    spark.conf.set(IN_LIST, FEW_KEYS)
    try:
        yield
    finally:
        spark.conf.set(IN_LIST, before)
