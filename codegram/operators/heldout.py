"""N-grams of whole lines, counted for the contexts of a held-out part.

A task hashes the contexts of all orders together: the key of a context is that
of the next shorter one and one more item.  Bit sets of the held-out contexts,
of bounded size, one for each order, go to every task.  Where a context isn't
held out, no longer one is, so an item is dropped from there on.  What the sets
let through by chance are counts of contexts that nobody asks for.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codegram.operators.ngrams import padded

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: About how many items are hashed at once; each takes some hundred bytes.
RUN_ITEMS = 1 << 19
#: Bytes of the bit sets in one row.
PART_BYTES = 1 << 16
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _extend(keys: np.ndarray, items: np.ndarray, factor: int) -> np.ndarray:
    """The keys of sequences that are one item longer."""
    mixed = (keys + items) * np.uint64(factor)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(29))


def _runs(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array | None]]:
    """(items, at, tokens): hashes of some lines' padded items, the places of those to predict, and their tokens."""
    for batch in batches:
        start, ends = 0, batch.column("items").offsets.to_numpy()
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + RUN_ITEMS, side="right")) - 1)
            lines = batch.slice(start, stop - start)
            items = lines.column("items").flatten().to_numpy().view(np.uint64)
            predicted = np.ones(len(items), bool)
            predicted[(ends[start:stop] - ends[start])[:, None] + np.arange(longest - 1)] = False
            tokens = lines.column("tokens").flatten() if "tokens" in batch.schema.names else None
            yield items, np.flatnonzero(predicted), tokens
            start = stop


def _contexts(
    items: np.ndarray, at: np.ndarray, orders: list[int], sets: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(number of the order, rows, h1, h2): the contexts of the items ``at`` places, those in the ``sets`` if given."""
    rows, depth = np.arange(len(at)), 0
    h1, h2 = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
    for number, n in enumerate(orders):
        for back in range(depth + 1, n):
            before = items[at - back]
            h1, h2 = (_extend(h, before, factor) for h, factor in zip((h1, h2), FACTORS, strict=True))
        depth = n - 1
        if sets is not None:
            byte, bit = _places(h1, sets.shape[1])
            held = (sets[number][byte] >> bit) & 1 == 1
            rows, at, h1, h2 = rows[held], at[held], h1[held], h2[held]
        yield number, rows, h1, h2


def _places(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The byte and the bit of each key in a set of ``size`` bytes."""
    place = keys % np.uint64(size * 8)
    return (place >> np.uint64(3)).astype(np.int64), (place & np.uint64(7)).astype(np.uint8)


def _lines(corpus: DataFrame, longest: int, tokens_col: str) -> DataFrame:
    """(items, tokens): hashes of each line with all its marks, and the tokens to predict."""
    known = corpus.where(F.col(tokens_col).isNotNull()).select(F.col(tokens_col).alias("_t"))
    items = F.transform(padded(F.col("_t"), longest), lambda item: F.xxhash64(item))
    return known.select(items.alias("items"), padded(F.col("_t"), 1).alias("tokens"))


def context_sets(scored: DataFrame, orders: list[int], tokens_col: str, size: int) -> np.ndarray:
    """Bit sets of ``size`` bytes with the contexts of each order, a row for each."""
    longest = max(orders)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = np.zeros((len(orders), size), np.uint8)
        for items, at, _ in _runs(batches, longest):
            for number, _, h1, _ in _contexts(items, at, orders):
                byte, bit = _places(h1, size)
                for b in range(8):
                    sets[number][byte[bit == b]] |= np.uint8(1 << b)
        flat = sets.ravel()
        for part in range(0, len(flat), PART_BYTES):
            bits = flat[part : part + PART_BYTES]
            if bits.any():
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([bits.tobytes()])], names=["part", "bits"])

    def unite(parts: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce([np.frombuffer(b.as_buffer(), np.uint8) for b in parts.column("bits")])
        return pa.table({"part": parts.column("part")[:1], "bits": pa.array([bits.tobytes()])})

    schema = "part long, bits binary"
    marked = _lines(scored, longest, tokens_col).select("items").mapInArrow(mark, schema)
    sets = np.zeros(len(orders) * size, np.uint8)
    for row in marked.groupBy("part").applyInArrow(unite, schema).collect():
        sets[row["part"] : row["part"] + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return sets.reshape(len(orders), size)


def gram_counts(corpus: DataFrame, orders: list[int], tokens_col: str, sets: np.ndarray | None = None) -> DataFrame:
    """(n, h1, h2, token, count): the n-grams of ascending ``orders``, those with contexts in the ``sets`` if given.

    Equal n-grams of nearby lines are counted together; their counts are still to be summed.
    """
    longest = max(orders)
    shared = None if sets is None else corpus.sparkSession.sparkContext.broadcast(sets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items, at, tokens in _runs(batches, longest):
            for number, rows, h1, h2 in _contexts(items, at, orders, shared and shared.value):
                own = items[at[rows]]
                order = np.argsort(_extend(h1 ^ h2, own, FACTORS[0]))
                columns = [c[order] for c in (h1, h2, own)]
                differs = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
                first = np.flatnonzero(np.append(len(order) > 0, differs)[: len(order)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(first), orders[number], np.int32)),
                        *[pa.array(c[first].view(np.int64)) for c in columns[:2]],
                        tokens.take(pa.array(rows[order[first]])),
                        pa.array(np.diff(first, append=len(order))),
                    ],
                    names=["n", "h1", "h2", "token", "count"],
                )

    return _lines(corpus, longest, tokens_col).mapInArrow(count, "n int, h1 long, h2 long, token string, count long")
