"""Ranked lexical search with the best position algorithm.

``build_index`` cuts the documents into segments of bounded size and stores,
for each segment and term, which documents hold the term and how often.
``search`` reads only the lists of the terms asked for.  In each segment it
orders every list by impact, the part of a score that one occurrence count in
one document is worth, and looks for the best documents of each item:

* It reads the lists from their best positions on.  The best position of a list
  is the end of the unbroken run of positions seen so far.
* Every new document is looked up in all other lists, which gives its whole
  score, and marks its positions there as seen too.
* No unseen document can score more than the impacts that follow the best
  positions add up to.  The search stops once that sum lies strictly below the
  k-th best score, so that documents of equal score are never missed.

The best documents of all segments together are the best of all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from codegram.llm.tables import Work, empty_table, map_texts, whole_groups
from codegram.llm.words import Texts, distinct_words

SEGMENT_BYTES = 1 << 24
#: Text of the items that are searched for in one pass over the index.
ITEM_BYTES = 1 << 22
FIRST_READ = 64
INDEX = "segment long, term string, documents long, occurrences long, places binary, counts binary"


def _plain_bytes() -> np.ndarray:
    """Maps digits, letters and bytes of other alphabets to themselves in lower case, all else to a blank."""
    table = np.full(256, ord(" "), np.uint8)
    for first, last in ("09", "az"):
        table[ord(first) : ord(last) + 1] = np.arange(ord(first), ord(last) + 1)
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[128:] = np.arange(128, 256)
    return table


PLAIN = _plain_bytes()


def term_counts(column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of some texts, and each (term, text, occurrences), ordered by term and text."""
    texts = Texts(column)
    offsets = np.append(texts.starts, len(texts.data))
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(PLAIN[texts.data]))
    terms, words, bounds = distinct_words(plain)
    places = np.repeat(np.arange(len(texts)), np.diff(bounds))
    real = pc.greater(pc.binary_length(terms), 0).to_numpy(zero_copy_only=False)[words]
    pairs = words[real].astype(np.int64) * max(len(texts), 1) + places[real]
    pairs, counts = np.unique(pairs, return_counts=True)
    return terms, *np.divmod(pairs, max(len(texts), 1)), counts


def _binaries(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Cut an array into byte strings at ``starts``, the last of which is its end."""
    ends = (starts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _segment_rows(segment: int, keys: np.ndarray, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """The lists of one segment; the row without a term holds the keys and lengths of its documents."""
    terms, numbers, places, counts = term_counts(texts)
    lengths = np.bincount(places, counts, len(keys)).astype(np.int64)
    firsts = np.flatnonzero(np.diff(numbers, prepend=-1))
    starts = np.append(firsts, len(numbers))
    names = ["segment", "term", "documents", "occurrences", "places", "counts"]
    whole = np.array([0, len(keys)])
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([segment]),
            pa.array([""]),
            pa.array([int((lengths > 0).sum())]),
            pa.array([int(lengths.sum())]),
            _binaries(keys, whole),
            _binaries(lengths, whole),
        ],
        names=names,
    )
    if len(firsts):
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(firsts), segment)),
                terms.take(pa.array(numbers[firsts])).cast(pa.string()),
                pa.array(np.diff(starts)),
                pa.array(np.add.reduceat(counts, firsts)),
                _binaries(places.astype(np.int32), starts),
                _binaries(counts.astype(np.int32), starts),
            ],
            names=names,
        )


def build_index(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Index the whole texts of ``docs`` at ``path`` and return the index.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A
    to Z in lower case.  Null texts have none.  Rows with a null key are left
    out, rows that repeat a key are documents of their own.  Keys are integers.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        held, size = [], 0

        def close() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            texts = table.column("text").cast(pa.large_string()).combine_chunks()
            return _segment_rows(segment, table.column("key").to_numpy(), texts)

        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= SEGMENT_BYTES:
                yield from close()
                held, size, segment = [], 0, segment + 1
        if sum(b.num_rows for b in held):
            yield from close()

    map_texts(rows, index, INDEX).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


@dataclass
class ImpactList:
    """The documents of a segment that hold a term, in ascending order, with their impacts.

    ``order`` lists them by falling impact, and ``position`` is each one's place in that order.
    """

    docs: np.ndarray
    impacts: np.ndarray
    order: np.ndarray
    position: np.ndarray

    @classmethod
    def of(cls, docs: np.ndarray, counts: np.ndarray, spread: np.ndarray) -> ImpactList:
        counts = counts.astype(np.int64)
        impacts = 1_000_000_000 * counts // (1000 * counts + 8 * spread[docs])
        order = np.argsort(-impacts, kind="stable")
        position = np.empty_like(order)
        position[order] = np.arange(len(order))
        return cls(docs, impacts, order, position)


def best_documents(
    lists: list[ImpactList], weights: list[int], keys: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest positive sums of weighted impacts, smaller keys first among equals."""
    known = np.zeros(len(keys), bool)
    seen = [np.zeros(len(own.docs), bool) for own in lists]
    best = [0] * len(lists)
    top, scores = np.empty((2, 0), np.int64)
    read = FIRST_READ
    while True:
        ahead = [own.docs[own.order[at : at + read]] for own, at in zip(lists, best, strict=True)]
        fresh = np.zeros(len(keys), bool)
        fresh[np.concatenate([*ahead, np.empty(0, np.int32)])] = True
        new = np.flatnonzero(fresh & ~known).astype(np.int32)
        known |= fresh
        sums, unseen = np.zeros(len(new), np.int64), 0
        for number, (own, weight) in enumerate(zip(lists, weights, strict=True)):
            at = np.minimum(np.searchsorted(own.docs, new), len(own.docs) - 1)
            held = own.docs[at] == new
            at = at[held]
            sums[held] += weight * own.impacts[at]
            seen[number][own.position[at]] = True
            rest = seen[number][best[number] :]
            run = int(rest.argmin()) if len(rest) else 0
            best[number] += len(rest) if len(rest) and rest[run] else run
            if best[number] < len(own.docs):
                unseen += weight * int(own.impacts[own.order[best[number]]])
        top, scores = np.concatenate((top, new)), np.concatenate((scores, sums))
        first = np.lexsort((keys[top], -scores))[:k]
        first = first[scores[first] > 0]
        top, scores = top[first], scores[first]
        if unseen == 0 or (len(top) == k and unseen < scores[-1]):
            return keys[top], scores
        read *= 4


def _weights(lists: DataFrame, documents: int) -> dict[str, int]:
    """The weight of every term asked for that some document holds."""
    often = lists.where("term != ''").groupBy("term").agg(F.sum("documents").alias("documents")).collect()
    return {r["term"]: math.floor(1000 * math.log((2 * documents + 2) / (2 * r["documents"] + 1))) for r in often}


def _search_items(index: DataFrame, items: list, kind: DataType, documents: int, terms: int, k: int) -> DataFrame:
    """The best documents of each segment for some items of (key, text): (number, item, doc, score)."""
    spark = index.sparkSession
    names, numbers, places, times = term_counts(pa.array([i[1] for i in items], pa.string()))
    names = names.to_pylist()
    asked = spark.createDataFrame([("",), *[(n,) for n in names if n]], "term string")
    lists = index.join(F.broadcast(asked), "term", "left_semi")
    weights = _weights(lists, documents)
    wanted: list[list[tuple[str, int]]] = [[] for _ in items]
    for number, place, count in zip(numbers.tolist(), places.tolist(), times.tolist(), strict=True):
        if weights.get(names[number], 0) > 0:
            wanted[place].append((names[number], weights[names[number]] * count))
    ids = [i[0] for i in items]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "segment"):
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                part = table.slice(begin, end - begin)
                own = dict(zip(part.column("term").to_pylist(), range(begin, end), strict=True))
                stored, counted = table.column("places"), table.column("counts")
                keys = np.frombuffer(stored[own[""]].as_buffer(), np.int64)
                lengths = np.frombuffer(counted[own[""]].as_buffer(), np.int64)
                spread = 25 + 75 * lengths * documents // terms
                lists = {
                    term: ImpactList.of(
                        np.frombuffer(stored[row].as_buffer(), np.int32),
                        np.frombuffer(counted[row].as_buffer(), np.int32),
                        spread,
                    )
                    for term, row in own.items()
                    if term
                }
                rows = [[], [], []]
                for number, query in enumerate(wanted):
                    here = [(lists[t], w) for t, w in query if t in lists]
                    if here:
                        found, scores = best_documents([x for x, _ in here], [w for _, w in here], keys, k)
                        for out, more in zip(rows, (np.full(len(found), number), found, scores), strict=True):
                            out.append(more)
                if rows[0]:
                    number, found, scores = map(np.concatenate, rows)
                    item = pa.array([ids[n] for n in number.tolist()], to_arrow_type(kind))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(number), item, pa.array(found), pa.array(scores)], names=["number", "item", "doc", "score"]
                    )

    grouped = lists.repartition("segment").sortWithinPartitions("segment")
    return grouped.mapInArrow(find, f"number long, item {kind.simpleString()}, doc long, score long")


def search(
    index: DataFrame, items: DataFrame, k: int = 10, item_key: str = "item_id", text: str = "text", doc_key: str = "doc_id"
) -> DataFrame:
    """The ``k`` best documents of every item: (item, ``rank`` from 1, document, ``score``).

    Scores are whole numbers: the sum over the item's terms, repeats included,
    of the term's weight, which falls with the number of documents that hold it,
    times its impact in the document, which grows with its count and falls with
    the document's length.  Only scores above 0 count, and of equal scores the
    smaller document key comes first.

    An item without terms, or whose terms no document holds, has no rows.  Items
    that repeat a key each get their own ranks.  Item keys are integers or
    strings.
    """
    spark = index.sparkSession
    work = Work(spark, "search")
    kind = items.schema[item_key].dataType
    documents, terms = index.where("term = ''").agg(F.sum("documents"), F.sum("occurrences")).first()
    size = items.agg(F.sum(F.octet_length(text))).first()[0]
    none = f"{item_key} {kind.simpleString()}, rank int, {doc_key} long, score long"
    if not documents or not size:
        return empty_table(spark, none)
    passes = math.ceil(size / ITEM_BYTES)
    dealt = items.select(item_key, text).withColumn("pass", F.pmod(F.xxhash64(item_key, text), F.lit(passes)))
    found = empty_table(spark, none)
    for number in range(passes):
        chosen = dealt.where(F.col("pass") == number).select(item_key, text).collect()
        if not chosen:
            continue
        best = _search_items(index, [tuple(r) for r in chosen], kind, documents, terms, k)
        order = Window.partitionBy("number").orderBy(F.desc("score"), "doc")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked = ranked.select(F.col("item").alias(item_key), "rank", F.col("doc").alias(doc_key), "score")
        found = found.union(work.keep(ranked))
    return found
