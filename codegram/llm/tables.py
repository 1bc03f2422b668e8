"""Table helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from codegram.session import materialize, new_run_dir

__all__ = ["Work", "broadcast_up_to", "empty_table", "map_texts", "whole_groups"]

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


class Work:
    """Numbered intermediate tables of one run in the shared work folder.

    A table that is written and read back cuts the lineage: a lost executor
    costs the tasks since the last table, not the whole job.
    """

    def __init__(self, spark, name: str):
        self.path = new_run_dir(spark, name)
        self.count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.count += 1
        return materialize(df, f"{self.path}/{self.count}")


def map_texts(df: DataFrame, function, schema, rows: int = 1000) -> DataFrame:
    """``df.mapInArrow`` in batches of at most ``rows`` rows.

    Spark's own default of 10,000 rows makes batches of tens of megabytes when
    they hold whole texts, in the worker and again in the executor.  The number
    is a setting of the session, which stays until the next call.  A worker gives
    back its unused memory after each task, as it may stand idle afterwards.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    df.sparkSession.conf.set(BATCH_ROWS, rows)
    return df.mapInArrow(run, schema)


def empty_table(spark, schema: str) -> DataFrame:
    """A table of these columns without rows."""
    fields = StructType.fromDDL(schema)
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def broadcast_up_to(df: DataFrame, most: int, *variable: str) -> DataFrame:
    """``df`` marked for broadcast if it takes at most ``most`` bytes; otherwise as it is, to be shuffled.

    Rows count with 64 bytes, and with the lengths of the ``variable`` columns
    of strings or bytes.
    """
    sizes = [F.coalesce(F.sum(F.octet_length(c)), F.lit(0)) for c in variable]
    rows, *lengths = df.agg(F.count("*"), *sizes).first()
    return F.broadcast(df) if 64 * rows + sum(lengths) <= most else df


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by a non-null integer ``key`` so that no group is cut.

    Yields tables with the row offsets of their groups (one more than groups).
    Only the batch at hand and the group that is still open are held.
    """
    open_rows: list[pa.RecordBatch] = []

    def close(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table.column(key).to_numpy()
        return table, np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = pc.equal(keys, keys[-1]).to_numpy(zero_copy_only=False)
        cut = int(np.argmax(last))
        if open_rows and keys[-1].as_py() == open_rows[-1].column(key)[-1].as_py():
            open_rows.append(batch)
            continue
        parts = [*open_rows, batch.slice(0, cut)] if cut else open_rows
        if parts:
            yield close(parts)
        open_rows = [batch.slice(cut)]
    if open_rows:
        yield close(open_rows)
