"""Find benchmark items inside documents.

An item is looked for in windows as long as itself, and compared with them on
weighted word shingles, the weight being how often a shingle occurs.  A window
can only be similar enough if a certain number of its shingles are the item's.
An index from shingles to items counts them, first in the whole document, then
by window, so that no similar window is missed and few others are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from codegram.llm.tables import Work, broadcast_up_to, empty_table, map_texts
from codegram.llm.words import Texts, shingle_hashes, text_runs

#: Items compared in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 4096
BROADCAST_BYTES = 1 << 25


class ItemIndex:
    """Benchmark items with their shingles, and for each shingle the items that hold it."""

    def __init__(self, items: list[tuple], width: int):
        texts = Texts(pa.array([t for _, t in items], pa.large_string()), lower=True)
        starts, ends = texts.words()
        first, words = texts.first_words(starts), texts.range_hashes(starts, ends)
        own = [words[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        long_enough = [k for k, w in enumerate(own) if len(w) >= width]
        own = [own[k] for k in long_enough]
        self.width = width
        self.keys = [items[k][0] for k in long_enough]
        self.sizes = np.array([len(w) for w in own], np.int64)
        self.shingles = [shingle_hashes(w, width) for w in own]
        self.all_shingles = np.unique(np.concatenate(self.shingles)) if own else np.empty(0, np.uint64)
        #: Numbers of each item's distinct shingles in ``all_shingles``.
        self.codes = [np.searchsorted(self.all_shingles, np.unique(s)) for s in self.shingles]
        codes = np.concatenate(self.codes) if own else np.empty(0, np.int64)
        order = np.argsort(codes, kind="stable")
        self.members = np.repeat(np.arange(len(own)), [len(c) for c in self.codes])[order]
        self.heads = np.searchsorted(codes[order], np.arange(len(self.all_shingles) + 1))

    def shared(self, codes: np.ndarray) -> np.ndarray:
        """For each item, how many of these shingles are among its own."""
        values, times = np.unique(codes, return_counts=True)
        begin, count = self.heads[values], self.heads[values + 1] - self.heads[values]
        at = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return np.bincount(self.members[at], np.repeat(times, count), len(self.keys))


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared weight over united weight of two lists of shingles."""
    values, inverse = np.unique(np.concatenate((a, b)), return_inverse=True)
    in_a = np.bincount(inverse[: len(a)], minlength=len(values))
    in_b = np.bincount(inverse[len(a) :], minlength=len(values))
    return float(np.minimum(in_a, in_b).sum() / np.maximum(in_a, in_b).sum())


def _search(
    shingles: np.ndarray, hits: np.ndarray, codes: np.ndarray, index: ItemIndex, least: float
) -> dict[int, tuple[float, int]]:
    """Best (similarity, first word) for each item found in one text; ``hits`` are the places of known shingles, ``codes`` their numbers."""
    found: dict[int, tuple[float, int]] = {}
    lengths = index.sizes - index.width + 1
    # Two lists of n shingles that share k have a similarity of k / (2n - k).
    needed = np.maximum(np.ceil(2 * lengths * least / (1 + least) - 1e-6), 1)
    for item in np.flatnonzero((index.shared(codes) >= needed) & (lengths <= len(shingles))).tolist():
        length = int(lengths[item])
        own = hits[np.isin(codes, index.codes[item])]
        windows = np.arange(max(0, int(own[0]) - length + 1), min(int(own[-1]), len(shingles) - length) + 1)
        inside = np.searchsorted(own, windows + length) - np.searchsorted(own, windows)
        best = (0.0, 0)
        for window in windows[inside >= needed[item]].tolist():
            there = shingles[window : window + length]
            share = weighted_similarity(there, index.shingles[item])
            rank = share, int((there == index.shingles[item]).sum())
            if share >= least and rank > best:
                best, found[item] = rank, (share, window)
    return found


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    width: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """One row per document and item found in it: both keys, ``first_word``, ``n_words`` and ``similarity``.

    The place is that of the most similar window, and among equals of the one
    with the most shingles in the same place as in the item.  Items are taken to the
    tasks in passes of bounded size.  Texts that are null or have fewer words
    than a shingle match nothing, on either side.  Repeated documents or items
    give a row for each pair; null keys stay null.  If both keys have the same
    name, that of the item gets ``benchmark_`` before it.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_key).alias("item"), F.col(item_text).alias("text"))
    kinds = [frame.schema[c].dataType.simpleString() for frame, c in ((rows, "id"), (items, "item"))]
    item_type = to_arrow_type(items.schema["item"].dataType)
    schema = f"id {kinds[0]}, item {kinds[1]}, first_word long, n_words long, similarity double"

    def one_pass(index: ItemIndex) -> DataFrame:
        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for part, texts in text_runs(batch, "text", lower=True):
                    starts, ends = texts.words()
                    first, words = texts.first_words(starts), texts.range_hashes(starts, ends)
                    shingles = shingle_hashes(words, index.width)
                    at = np.searchsorted(index.all_shingles, shingles)
                    hits = np.flatnonzero(index.all_shingles[np.minimum(at, len(index.all_shingles) - 1)] == shingles)
                    owner = np.searchsorted(first, hits, side="right") - 1
                    for doc in np.unique(owner).tolist():
                        own, mine = slice(int(first[doc]), int(first[doc + 1]) - index.width + 1), hits[owner == doc]
                        mine = mine[mine < own.stop]
                        found = _search(shingles[own], mine - own.start, at[mine], index, similarity) if len(mine) else {}
                        row = batch.column("id")[part.start + doc].as_py()
                        out += [(row, index.keys[i], w, int(index.sizes[i]), s) for i, (s, w) in found.items()]
                names = ["id", "item", "first_word", "n_words", "similarity"]
                types = [batch.schema.field("id").type, item_type, pa.int64(), pa.int64(), pa.float64()]
                if out:
                    columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

        return map_texts(rows, match, schema)

    found = empty_table(docs.sparkSession, schema)
    listed = ((row["item"], row["text"]) for row in items.toLocalIterator())
    while block := list(islice(listed, ITEMS_PER_PASS)):
        index = ItemIndex(block, width)
        if index.keys:
            found = found.union(one_pass(index))
    return found.toDF(key, item_key if item_key != key else f"benchmark_{item_key}", *found.columns[2:])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text", **options
) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found.

    Whether a row goes depends on its text alone: keys may be null or repeated,
    equal texts share their fate, and a null text stays.  Without benchmark
    items every row stays.
    """
    work = Work(docs.sparkSession, "decontaminated")
    texts = docs.select(F.sha2(text, 256).alias("digest"), F.col(text).alias("text"))
    items = benchmark.select(F.lit(0).alias("item_id"), F.col(item_text).alias("text"))
    found = work.keep(benchmark_matches(texts, items, "digest", **options).select("digest").distinct())
    held = broadcast_up_to(found, BROADCAST_BYTES, "digest")
    return docs.join(held, F.sha2(docs[text], 256) == held["digest"], "left_anti")
