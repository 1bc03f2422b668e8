"""Remove long strings that occur more than once anywhere in a corpus.

Texts are bytes, and a byte goes if a string of ``length`` bytes around it also
starts somewhere else.

Each window of ``length`` bytes has an anchor, the shorter string in it with the
lowest hash.  Equal windows have equal anchors, so only stretches of text with a
common anchor can share a window.  Equal stretches are counted, not compared.
Unequal ones with a common anchor are searched for common windows in a
Burrows-Wheeler transform: starting from single bytes, intervals of equal
prefixes are extended backwards, breadth first, which yields the common prefix
lengths of neighbouring suffixes in increasing order.  The search stops at
``length``; neighbours whose prefix is not settled by then share a window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codegram.llm.tables import Work, broadcast_up_to, map_texts, whole_groups
from codegram.llm.words import Texts, text_runs

ANCHOR = 32
#: Bytes of stretches that are transformed together.
TRANSFORM_BYTES = 1 << 17
#: Common prefixes shorter than this are told by comparing keys; longer ones are derived.
KEY_BYTES = 7
#: Anchors with more unequal stretches than this are compared by hashes of their windows.
CROWDED = 2048
BROADCAST_BYTES = 1 << 25


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, in time that doesn't depend on the width."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def stretches(texts: Texts, length: int) -> dict[str, np.ndarray]:
    """Runs of window starts with the same anchor: text, first start, number of windows, and hashes."""
    counts = np.maximum(texts.ends - texts.starts - length + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    if not len(text):
        return {n: np.empty(0, np.int64) for n in ("text", "start", "windows", "anchor", "stretch")}
    start = np.arange(len(text)) + np.repeat(texts.starts - (np.cumsum(counts) - counts), counts)
    at = np.arange(len(texts.data) - ANCHOR + 1)
    hashes = texts.range_hashes(at, at + ANCHOR)
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    anchor = (_lowest(ranked, length - ANCHOR + 1)[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1))
    windows = np.diff(np.append(first, len(anchor)))
    begin = start[first]
    return {
        "text": text[first],
        "start": begin - texts.starts[text[first]],
        "windows": windows,
        "anchor": hashes[anchor[first]].view(np.int64),
        "stretch": texts.range_hashes(begin, begin + windows + length - 1).view(np.int64),
    }


def sorted_suffixes(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Order the suffixes of strings laid end to end, each closed by a separator of its own.

    ``ends`` gives for each byte the place of the separator after it.  Returns
    the places in order, the row of each place, and which rows differ from the
    row above in their first ``KEY_BYTES`` bytes.  Suffixes that agree in
    ``length`` bytes or more may share a row, the first of theirs.
    """
    size, width = len(data), min(KEY_BYTES, length)
    left = ends - np.arange(size)
    keys = np.zeros(size, np.int64)
    padded = np.append(data, np.zeros(width, np.uint8)).astype(np.int64) + 1
    for k in range(width):
        keys = (keys << 9) | np.where(left > k, padded[k : k + size], 0)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    heads = np.append(True, ordered[1:] != ordered[:-1])
    early = heads | (left[order] < width)
    row = np.empty(size, np.int64)
    row[order] = np.maximum.accumulate(np.where(heads, np.arange(size), 0))
    while width < length:
        # Sort rows that still agree by the rows of what follows their common prefix.
        rows = np.flatnonzero(~(heads & np.append(heads[1:], True)))
        places = order[rows]
        after = np.where(left[places] >= width, row[np.minimum(places + width, size - 1)] + 1, 0)
        keys = row[places] * (size + 1) + after
        by_key = np.argsort(keys, kind="stable")
        places, keys = places[by_key], keys[by_key]
        order[rows] = places
        heads[rows] = new = np.append(True, keys[1:] != keys[:-1])[: len(rows)]
        row[places] = rows[np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))]
        width *= 2
    # Equal suffixes that end before that are told apart by their separators.
    closed = order[left[order] < width]
    own = np.empty(size, np.int64)
    own[order] = np.arange(size)
    row[closed] = own[closed]
    return order, row, early


def shared_windows(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which places start ``length`` bytes that also start elsewhere (see ``sorted_suffixes``)."""
    size = len(data)
    order, row, early = sorted_suffixes(data, ends, length)
    # The transform: the byte before each suffix.  A string's first byte has a separator before it.
    before = np.where(ends[order - 1] == order - 1, np.int16(-1), data[order - 1].astype(np.int16))
    before[order == 0] = -1
    extended = row[order - 1].astype(np.int32)
    by_byte = np.argsort(before, kind="stable")
    previous = np.full(size, -1, np.int32)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    previous[before == -1] = size

    # A row is settled once its common prefix with the row above is known to be shorter than the level.
    settled = np.append(early, True)
    new, turn = np.flatnonzero(early), np.empty(size, np.int32)
    for _ in range(min(KEY_BYTES, length), length):
        if not len(new):
            break
        bounds = np.flatnonzero(settled)
        span = bounds[np.searchsorted(bounds, new, side="right")] - new
        rows = np.arange(int(span.sum())) + np.repeat(new - (np.cumsum(span) - span), span)
        # The first row of each byte in an interval opens an interval that is one byte longer.
        new = extended[rows[previous[rows] < np.repeat(new, span)]]
        new = new[~settled[new]]
        turn[new] = np.arange(len(new))
        new = new[turn[new] == np.arange(len(new))]
        settled[new] = True
    alike = np.flatnonzero(~settled[:size])
    shared = np.zeros(size, bool)
    shared[order[alike]] = shared[order[alike - 1]] = True
    return shared


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate(([0], flags.view(np.int8), [0])))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _compare(pieces: DataFrame, length: int) -> DataFrame:
    """Windows that unequal stretches with the same anchor share: ``anchor``, ``stretch``, ``first``, ``last``."""
    names = ["anchor", "stretch", "first", "last"]

    def transform(table: pa.Table) -> pa.RecordBatch:
        joined = table.column("piece").combine_chunks()
        sizes = np.diff(np.frombuffer(joined.buffers()[1], np.int32)[joined.offset : joined.offset + len(joined) + 1])
        whole = b"\xff".join([*joined.to_pylist(), b""])
        data = np.frombuffer(whole, np.uint8)
        stops = np.cumsum(sizes + 1) - 1
        shared = shared_windows(data, np.repeat(stops, sizes + 1), length)
        first, last = _runs(shared)
        home = np.searchsorted(stops, first)
        begin = stops[home] - sizes[home]
        columns = [table.column(n).to_numpy()[home] for n in names[:2]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, first - begin, last - begin)], names=names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "anchor"):
            sizes = np.concatenate(([0], np.cumsum(table.column("windows").to_numpy() + length)))
            start = 0
            for stop in range(1, len(bounds)):
                last = stop == len(bounds) - 1
                if last or sizes[bounds[stop + 1]] - sizes[bounds[start]] > TRANSFORM_BYTES:
                    yield transform(table.slice(bounds[start], bounds[stop] - bounds[start]))
                    start = stop

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        compare, "anchor long, stretch long, first long, last long"
    )


def _compare_crowded(work: Work, pieces: DataFrame, length: int, windows: int) -> DataFrame:
    """The same as ``_compare`` by 64-bit hashes of all windows, however many stretches an anchor has.

    Hashes travel as packed arrays in buckets of bounded size.
    """
    buckets = max(1, -(-windows // 500_000))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part in range(0, batch.num_rows, 4096):
                own = batch.slice(part, 4096)
                count = own.column("windows").to_numpy()
                pieces = own.column("piece").to_pylist()
                texts = Texts.of_bytes(pieces)
                offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(texts.starts, count) + offset
                found = np.stack(
                    (
                        texts.range_hashes(at, at + length).view(np.int64),
                        np.repeat(own.column("anchor").to_numpy(), count),
                        np.repeat(own.column("stretch").to_numpy(), count),
                        offset,
                    ),
                    axis=1,
                )
                bucket = (found[:, 0].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                for chunk in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                    if len(chunk):
                        rows.append((int(bucket[chunk[0]]), found[chunk].tobytes()))
            if rows:
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.binary()), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["bucket", "packed"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "bucket"):
            packed = table.column("packed").to_pylist()
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                found = np.frombuffer(b"".join(packed[begin:end]), np.int64).reshape(-1, 4)
                found = found[np.argsort(found[:, 0], kind="stable")]
                same = found[1:, 0] == found[:-1, 0]
                found = found[np.concatenate((same, [False])) | np.concatenate(([False], same))]
                columns = [found[:, 1], found[:, 2], found[:, 3], found[:, 3] + 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c.copy()) for c in columns], names=["anchor", "stretch", "first", "last"]
                )

    spreaded = pieces.mapInArrow(spread, "bucket long, packed binary")
    return spreaded.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        gather, "anchor long, stretch long, first long, last long"
    )


def _find(work: Work, rows: DataFrame, length: int) -> DataFrame:
    """Window starts to remove, by row: ``id``, ``first`` and ``last`` (exclusive)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_runs(batch, "text"):
                found = stretches(texts, length)
                ids = batch.column("id").take(pa.array(found.pop("text") + part.start))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.values())], names=["id", *found])

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist(), strict=True):
                data = text.encode()
                for w in wanted:
                    piece = data[w["start"] : w["start"] + w["windows"] + length - 1]
                    out.append((w["anchor"], w["stretch"], w["windows"], piece))
            if out:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "stretch", "windows", "piece"])

    every = work.keep(map_texts(rows, cut, "id string, start long, windows long, anchor long, stretch long"))
    again = every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    every = work.keep(every.join(again, "anchor"))
    distinct = work.keep(
        every.groupBy("anchor", "stretch").agg(
            F.count("*").alias("copies"), F.min(F.struct("id", "start", "windows")).alias("place")
        )
    )
    unequal = distinct.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = distinct.join(unequal, "anchor").select(
        F.col("place.id").alias("id"), F.struct("anchor", "stretch", "place.start", "place.windows", "kinds").alias("w")
    )
    places = wanted.groupBy("id").agg(F.collect_list("w").alias("wanted"))
    crowded = wanted.where(F.col("w.kinds") > CROWDED).agg(F.sum("w.windows").alias("n")).first()["n"]

    def pieces(side: str) -> DataFrame:
        chosen = places.withColumn("wanted", F.expr(f"filter(wanted, w -> w.kinds {side} {CROWDED})"))
        chosen = chosen.where(F.size("wanted") > 0)
        return rows.join(chosen, "id").select("text", "wanted").mapInArrow(
            slices, "anchor long, stretch long, windows long, piece binary"
        )

    shared = _compare(pieces("<="), length)
    if crowded:
        shared = shared.union(_compare_crowded(work, pieces(">"), length, crowded))
    whole = distinct.where("copies > 1").select(
        "anchor", "stretch", F.lit(0).cast("long").alias("first"), F.col("place.windows").alias("last")
    )
    found = work.keep(
        shared.union(whole).groupBy("anchor", "stretch").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )
    hits = every.join(found, ["anchor", "stretch"]).select("id", "start", F.explode("spans").alias("span"))
    return hits.select("id", F.expr("start + span.first").alias("first"), F.expr("start + span.last").alias("last"))


def _join_ranges(hits: DataFrame, length: int) -> DataFrame:
    """The ranges of bytes that the windows cover, joined where they touch and packed, by ``id``."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, "text"):
            ids = table.column("id").combine_chunks()
            other = pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)
            bounds = np.concatenate(([0], np.flatnonzero(other) + 1, [len(ids)]))
            first = table.column("first").to_numpy()
            last = table.column("last").to_numpy() + length - 1
            out = []
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                reach = np.maximum.accumulate(last[begin:end])
                apart = np.flatnonzero(first[begin + 1 : end] > reach[:-1]) + 1
                starts = first[begin:end][np.append(0, apart)]
                out.append(np.stack((starts, reach[np.append(apart - 1, end - begin - 1)]), axis=1).tobytes())
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(bounds[:-1])), pa.array(out, pa.binary())], names=["id", "ranges"]
            )

    sorted_hits = hits.withColumn("text", F.xxhash64("id")).repartition("text").sortWithinPartitions("text", "id", "first")
    return sorted_hits.mapInArrow(join, "id string, ranges binary")


def remove_long_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200
) -> DataFrame:
    """One row per document: ``key``, ``kept``, ``n_bytes``, ``n_removed`` and ``spans``.

    ``kept`` holds the UTF-8 bytes that stay, concatenated; they may start or
    end inside a character.  ``spans`` lists the removed ranges of bytes, as
    long as they can be, with their ends exclusive.  Matches never cross texts.

    Null and empty texts have no bytes.  Rows that repeat a key with the same
    text are copies of each other like any others; a key should not stand for
    different texts.  Null keys are allowed for one text at most.
    """
    work = Work(docs.sparkSession, "long-repeats")
    rows = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    hits = _find(work, rows.select("id", "text"), length)
    hits = work.keep(_join_ranges(hits, length))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            out = []
            for content, found in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                data = np.frombuffer(content.encode(), np.uint8)
                gone = np.zeros(len(data), bool)
                ranges = np.frombuffer(found or b"", np.int64).reshape(-1, 2).tolist()
                for begin, end in ranges:
                    gone[begin:end] = True
                removed = [{"start": begin, "end": end} for begin, end in ranges]
                out.append((data[~gone].tobytes(), len(data), int(gone.sum()), removed))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.list_(span))
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)] if out else []
            if out:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), *columns], names=["key", "kept", "n_bytes", "n_removed", "spans"]
                )

    kind = rows.schema["key"].dataType.simpleString()
    return (
        rows.join(broadcast_up_to(hits, BROADCAST_BYTES, "ranges"), "id", "left")
        .select("key", "text", "ranges")
        .mapInArrow(remove, f"key {kind}, kept binary, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>")
        .withColumnRenamed("key", key)
    )
