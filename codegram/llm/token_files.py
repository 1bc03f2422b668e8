"""Token files: concatenated token ids with Elias-Fano document boundaries.

A file holds segments, one row each, in ascending key order: the ids of some
hundred documents as one little-endian array, and where each document ends in
it.  The ends ascend, so they are stored as an Elias-Fano sequence: the low
bits of each packed, the high bits as gaps in a bit string.  That takes about
two bits more than log2(ids / documents) for each document, where a table of
offsets takes 64.  The place of every 256th high bit is stored as well, so that
any end is found from there without decoding the others.

Segments are Parquet rows.  Spark commits them as a whole, any store that Spark
reaches can hold them, and a lost task leaves no partial file behind.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codegram.llm.tables import map_texts
from codegram.llm.words import batch_runs, distinct_words

SEGMENT_TOKENS = 1 << 20
#: The most documents, and about the most bytes of text, that a task encodes at once.  Their words and ids take
#: some ten times as much memory as the text.
ENCODED_ROWS = 4_000
ENCODED_BYTES = 1 << 23
SAMPLE = 256
#: Bytes of high bits that a search reads at once.
STEP = 64


class EliasFano:
    """An ascending sequence of non-negative integers, packed.

    ``sampled`` holds the place of every ``SAMPLE``-th set bit of ``high`` in four bytes.
    """

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, sampled: bytes):
        self.count, self.low_bits, self.low, self.high, self.sampled = count, low_bits, low, high, sampled

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        count = len(values)
        if not count:
            return cls(0, 0, b"", b"", b"")
        low_bits = max(0, int(int(values[-1]) // count).bit_length() - 1)
        places = np.arange(low_bits)
        low = np.packbits(((values[:, None] >> places) & 1).astype(np.uint8).ravel(), bitorder="little")
        high = np.zeros((int(values[-1]) >> low_bits) + count, np.uint8)
        ones = (values >> low_bits) + np.arange(count)
        high[ones] = 1
        sampled = ones[::SAMPLE].astype("<u4").tobytes()
        return cls(count, low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes(), sampled)

    def _low(self, index: np.ndarray) -> np.ndarray:
        bits = np.frombuffer(self.low, np.uint8)
        at = index[:, None] * self.low_bits + np.arange(self.low_bits)
        return (((bits[at >> 3] >> (at & 7)) & 1).astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def select(self, index: int) -> int:
        """The value at ``index``: count set bits from the sampled place before it, a few bytes at a time."""
        at = int(np.frombuffer(self.sampled, "<u4")[index // SAMPLE])
        left, byte = index % SAMPLE, at >> 3
        skip = at & 7
        while True:
            bits = np.unpackbits(np.frombuffer(self.high, np.uint8, min(STEP, len(self.high) - byte), byte), bitorder="little")
            ones = np.flatnonzero(bits[skip:]) + skip
            if left < len(ones):
                return ((byte * 8 + int(ones[left]) - index) << self.low_bits) + int(self._low(np.array([index]))[0])
            left, byte, skip = left - len(ones), byte + STEP, 0

    def values(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[: self.count]
        index = np.arange(self.count)
        return ((ones - index) << self.low_bits) + self._low(index)


def _encode_words(tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the words one after another, and how many each has.

    Words go to the tokenizer in runs, held apart by one of its special tokens,
    which saves most of the cost of a call for each word.
    """
    special = [(str(t), i) for i, t in tokenizer.get_added_tokens_decoder().items() if t.special]
    mark, mark_id = special[0] if special else (None, None)
    if mark is None or any(mark in w for w in words):
        found = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.int64), np.array([len(ids) for ids in found], np.int64)
    runs = [mark.join([*words[i : i + 64], ""]) for i in range(0, len(words), 64)]
    found = tokenizer.encode_batch_fast(runs, add_special_tokens=False)
    ids = np.concatenate([np.array(e.ids, np.int64) for e in found]) if found else np.empty(0, np.int64)
    ends = np.flatnonzero(ids == mark_id)
    return ids[ids != mark_id], np.diff(ends, prepend=-1) - 1


def _joined(ids: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The ids of a sequence of words, given those of all distinct ones."""
    starts, count = np.cumsum(sizes) - sizes, sizes[words]
    index = np.repeat((starts[words] - (np.cumsum(count) - count)).astype(np.int32), count)
    index += np.arange(len(index), dtype=np.int32)
    return ids[index]


def _encode_distinct(tokenizer, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_encode_words``, but words that differ only in case or a closing mark share the work.

    That holds where the tokenizer lowers its text, and where it parts letters
    from marks before it looks for pieces; it is asked for both.
    """
    forms = words
    if tokenizer.normalizer and tokenizer.normalizer.normalize_str(ascii_uppercase) == ascii_lowercase:
        forms = pc.ascii_lower(words)
        for token in tokenizer.get_added_tokens_decoder().values():  # these are matched as written
            forms = pc.if_else(pc.match_substring(forms, token.content), words, forms)
    closing = [m for m in ".," if tokenizer.pre_tokenizer and len(tokenizer.pre_tokenizer.pre_tokenize_str("a" + m)) == 2]
    marks = np.zeros(len(words), np.int64)
    for number, mark in enumerate(closing, 1):
        ends = pc.match_substring_regex(forms, f"[a-z]\\{mark}$")
        marks[ends.to_numpy(zero_copy_only=False)] = number
    cut = pc.utf8_slice_codeunits(forms, 0, -1)
    coded = pc.if_else(pa.array(marks > 0), cut, forms).dictionary_encode()
    ids, sizes = _encode_words(tokenizer, [*coded.dictionary.to_pylist(), "", *closing])
    parts = np.stack((coded.indices.to_numpy(), marks + len(coded.dictionary)), axis=1)
    return _joined(ids, sizes, parts.ravel()), sizes[parts].sum(axis=1)


def encode_texts(tokenizer, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by ``end_id``, and how many each has with it.

    Each distinct word is encoded once.  This equals encoding whole texts for
    tokenizers that drop white space and never join across it.
    """
    distinct, words, bounds = distinct_words(texts)
    ids, sizes = _encode_distinct(tokenizer, distinct)
    ids, sizes = np.append(ids, end_id).astype(np.int32), np.append(sizes, 1)
    words = np.insert(words, bounds[1:], len(sizes) - 1)
    ends = bounds[1:] + np.arange(1, len(bounds))
    return _joined(ids, sizes, words), np.diff(np.cumsum(sizes[words])[ends - 1], prepend=0)


def write_token_file(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    order: Column | None = None,
) -> None:
    """Encode every text and write the ids to ``path`` in ascending key order, or in that of ``order``.

    ``tokenizer_file`` is a JSON file of the tokenizers library whose
    pre-tokenizer drops white space; it is read on the driver and travels with
    the tasks.  Ids take two bytes each if the vocabulary allows, else four.
    A null or empty text is one end id.  Null keys come first, rows that repeat
    a key stay next to each other, and an empty table gives an empty file.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        kind = np.dtype("<u2" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batch_runs(batches, "text", ENCODED_BYTES):
            ids, sizes = encode_texts(tokenizer, batch.column("text"), end_id)
            ends = np.cumsum(sizes)
            start = 0
            while start < len(ends):
                base = int(ends[start - 1]) if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, base + SEGMENT_TOKENS, side="right")))
                own = ends[start:stop] - base
                packed = EliasFano.encode(own)
                row = {
                    "shard": shard,
                    "before": before,
                    "tokens": int(own[-1]),
                    "id_bytes": kind.itemsize,
                    "ids": ids[base : int(ends[stop - 1])].astype(kind).tobytes(),
                    "keys": batch.column("id").slice(start, stop - start),
                    "low_bits": packed.low_bits,
                    "low": packed.low,
                    "high": packed.high,
                    "sampled": packed.sampled,
                }
                keys = pa.ListArray.from_arrays(pa.array([0, stop - start], pa.int32()), row.pop("keys"))
                names = ["shard", "before", "tokens", "id_bytes", "ids", "low_bits", "low", "high", "sampled"]
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), *[pa.binary()] * 3]
                columns = [pa.array([row[n]], k) for n, k in zip(names, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*columns, keys], names=[*names, "keys"])
                before += int(own[-1])
                start = stop

    place = F.col(key) if order is None else order
    rows = docs.select(place.alias("place"), F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    segments = map_texts(
        rows.repartitionByRange("place").sortWithinPartitions("place").select("id", "text"),
        encode,
        "shard int, before long, tokens long, id_bytes int, ids binary, low_bits int, low binary, high binary, sampled binary, "
        f"keys array<{kind}>",
        rows=ENCODED_ROWS,  # each batch encodes its distinct words once
    )
    segments.write.option("compression", "zstd").parquet(path)


def read_token_file(spark: SparkSession, path: str, key: str = "doc_id", keys: list | None = None) -> DataFrame:
    """Every document of a token file, or those with the given ``keys``: ``key``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids in all documents before it; ``ids`` holds its
    ids, the end id included, as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    # One row for each writing task: their sums give where each task's ids begin.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = segments.groupBy("shard").agg(F.sum("tokens").alias("tokens"))
    shards = shards.select("shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset"))
    if keys is not None:
        segments = segments.where(F.exists("keys", lambda k: k.isin(keys)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                width = row["id_bytes"].as_py()
                ids = np.frombuffer(row["ids"].as_buffer(), f"<u{width}")
                held = row["keys"].values
                packed = EliasFano(len(held), *[row[n].as_py() for n in ("low_bits", "low", "high", "sampled")])
                if keys is None:
                    ends = packed.values()
                    starts = np.concatenate(([0], ends[:-1]))
                else:
                    chosen = np.flatnonzero(pc.is_in(held, pa.array(keys, held.type)).to_numpy(zero_copy_only=False))
                    held = held.take(pa.array(chosen))
                    ends = np.array([packed.select(k) for k in chosen.tolist()], np.int64)
                    starts = np.array([packed.select(k - 1) if k else 0 for k in chosen.tolist()], np.int64)
                    ids = np.concatenate([ids[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
                sizes = ends - starts
                bounds = pa.array(np.concatenate(([0], np.cumsum(sizes))) * 4, pa.int32())
                blobs = pa.Array.from_buffers(pa.binary(), len(held), [None, bounds.buffers()[1], pa.py_buffer(ids.astype("<u4"))])
                offset = row["offset"].as_py() + row["before"].as_py()
                yield pa.RecordBatch.from_arrays(
                    [held, pa.array(starts + offset), pa.array(sizes), blobs],
                    names=[key, "start", "n_tokens", "ids"],
                )

    kind = segments.schema["keys"].dataType.elementType.simpleString()
    return segments.join(F.broadcast(shards), "shard").mapInArrow(
        decode, f"`{key}` {kind}, start long, n_tokens long, ids binary"
    )
