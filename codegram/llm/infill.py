"""Fill-in-the-middle training texts.

A text is cut into a prefix, a middle and a suffix, and written with the middle
last, so that a model learns to fill gaps.  Cuts are drawn in characters, while
texts are stored as UTF-8 bytes.  To turn one into the other, ``Characters``
records only the exceptions: where characters of more than one byte stand and
how many bytes they take beyond the first.  Between two of them a byte is a
character, so a place is found with one search in that short list and a sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codegram.llm.tables import map_texts
from codegram.llm.words import Texts, text_runs

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = "<[PSM]>"


class Characters:
    """Converts between places counted in characters and in bytes of UTF-8 data."""

    def __init__(self, data: np.ndarray):
        leads = np.flatnonzero(data >= 0xC0)
        more = 1 + (data[leads] >= 0xE0).astype(np.int64) + (data[leads] >= 0xF0)
        self.excess = np.concatenate(([0], np.cumsum(more)))
        self.byte = leads
        self.character = leads - self.excess[:-1]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        """Where the characters start, in bytes."""
        return places + self.excess[np.searchsorted(self.character, places)]

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        """How many characters stand before places in bytes that are starts of characters."""
        return places - self.excess[np.searchsorted(self.byte, places)]


def _pieces(texts: Texts, places: np.ndarray) -> Iterator[list[bytes]]:
    """The bytes of each text between its places, one row of places for each text."""
    data = texts.data.tobytes()
    for row in places.tolist():
        yield [data[a:b] for a, b in zip(row[:-1], row[1:], strict=True)]


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    percent: int = 90,
    suffix_first: int = 20,
) -> DataFrame:
    """One row per document: ``key``, ``n`` characters, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of those
    in the form ``spm`` (suffix, prefix, middle), the others as ``psm``.  The
    rest stays ``plain``, without sizes, and so do empty texts and those that
    hold one of the marks.  All choices follow from the key and the seed, so
    rows that repeat a key are cut alike.  A null text is empty, a null key
    counts as an empty one.  Other columns are not looked at.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), *drawn)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, texts in text_runs(batch, "text"):
                part = batch.slice(run.start, run.stop - run.start)
                index = Characters(texts.data)
                starts, ends = index.to_characters(texts.starts), index.to_characters(texts.ends)
                n = ends - starts
                h1, h2, h3, h4 = (part.column(f"h{k}").to_numpy() for k in (1, 2, 3, 4))
                cuts = np.sort(np.stack((h1 % (n + 1), h2 % (n + 1)), axis=1), axis=1)
                marked = pc.match_substring_regex(part.column("text"), MARK).fill_null(False)
                plain = (n == 0) | (h3 % 100 >= percent) | marked.to_numpy(zero_copy_only=False)
                form = np.where(plain, "plain", np.where(h4 % 100 < suffix_first, "spm", "psm"))
                places = np.column_stack((texts.starts, index.to_bytes(starts[:, None] + cuts), texts.ends))
                p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
                output = [
                    b"".join(
                        (before, middle, after) if kind == "plain"
                        else (p, before, s, after, m, middle) if kind == "psm"
                        else (s, after, p, before, m, middle)
                    )
                    for kind, (before, middle, after) in zip(form.tolist(), _pieces(texts, places), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key"),
                        pa.array(n),
                        pa.array(form.tolist(), pa.string()),
                        pa.array(cuts[:, 0], mask=plain),
                        pa.array(cuts[:, 1] - cuts[:, 0], mask=plain),
                        pa.array(output, pa.binary()).cast(pa.string()),
                    ],
                    names=[key, "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return map_texts(rows, rearrange, schema)


def restore(rearranged: DataFrame) -> DataFrame:
    """Add ``restored``, the text as it was, to rows that hold ``form`` and ``output``.

    A rearranged text held no mark of its own, so the marks part its pieces without doubt.
    """
    output, form = F.col("output"), F.col("form")
    from_psm = F.regexp_replace(output, f"(?s)^{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)$", "$1$3$2")
    from_spm = F.regexp_replace(output, f"(?s)^{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)$", "$2$3$1")
    return rearranged.withColumn(
        "restored", F.when(form == "psm", from_psm).when(form == "spm", from_spm).otherwise(output)
    )
