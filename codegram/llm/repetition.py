"""Quality rules on repetition: how much of a text stands inside repeated passages.

Words are hashed with a rolling sum over the bytes of a batch.  Runs of several
lengths are compared within each text; the characters of words that lie in a
run found twice or more are the text's repetition coverage at that length.
Repeated lines are measured likewise.  A text fails when a coverage is above
its limit, or when it is too short or mostly made of repeated three-word runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from codegram.llm.tables import map_texts
from codegram.llm.words import Texts, mix, shingle_hashes, text_runs

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Largest share of word characters inside runs of so many words that occur twice or more.
COVERAGE_LIMITS = {5: 0.50, 10: 0.50}
#: Largest share of word characters on lines that repeat an earlier line.
LINE_LIMIT = 0.30

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(twice, keys)
    return twice[np.minimum(at, len(twice) - 1)] == keys


def _covered(window_starts: np.ndarray, width: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a window of ``width`` words at one of the starts."""
    edges = np.zeros(count + 1, np.int32)
    np.add.at(edges, window_starts, 1)
    np.add.at(edges, window_starts + width, -1)
    return np.cumsum(edges[:-1]) > 0


def measure(texts: Texts, widths: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Counts and covered characters for each text; the shortest run has three words."""
    starts, ends = texts.words()
    first = texts.first_words(starts)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    total = lambda per_word: np.diff(np.concatenate(([0], np.cumsum(per_word, dtype=np.int64)))[first])

    is_symbol = np.zeros(256, np.int8)
    is_symbol[list(SYMBOLS.encode())] = 1
    symbols = np.concatenate(([0], np.cumsum(is_symbol[texts.data], dtype=np.int64)))
    points = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80, dtype=np.int64)))
    chars = points[ends] - points[starts]
    out = {
        "n_words": np.diff(first),
        "word_chars": total(chars),
        "n_symbols": symbols[texts.ends] - symbols[texts.starts],
    }

    hashes = texts.range_hashes(starts, ends)
    scope = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))
    # A longer run can only repeat where its first three words do.
    candidates = np.arange(max(0, len(hashes) - 2))
    for width in (3, *sorted(set(widths) - {3})):
        candidates = candidates[candidates + width <= len(hashes)]
        candidates = candidates[owner[candidates] == owner[candidates + width - 1]]
        if width == 3:
            keys = shingle_hashes(hashes, 3)[candidates]
        else:
            keys = np.zeros(len(candidates), np.uint64)
            for k in range(width):
                keys = mix(keys + hashes[candidates + k])
        candidates = candidates[_repeated(keys ^ scope[owner[candidates]])]
        inside = _covered(candidates, width, len(hashes))
        if width == 3:
            out["n_repeat_words"] = total(inside)
        out[f"chars_in_{width}"] = total(inside * chars)

    line_ends = np.flatnonzero(texts.data == 10)
    line_starts = np.concatenate(([0], line_ends[:-1] + 1)) if len(line_ends) else line_ends
    word_at = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    full = word_at[0] < word_at[1]
    line_starts, line_ends, word_at = line_starts[full], line_ends[full], (word_at[0][full], word_at[1][full])
    home = np.searchsorted(texts.starts, line_starts, side="right") - 1
    keys = texts.range_hashes(line_starts, line_ends) ^ scope[home]
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    line_chars = np.concatenate(([0], np.cumsum(chars)))
    line_chars = line_chars[word_at[1]] - line_chars[word_at[0]]
    out["n_dup_lines"] = np.bincount(home[again], minlength=len(texts))
    out["chars_in_lines"] = np.bincount(home[again], line_chars[again], minlength=len(texts))
    return out


def repetition_report(
    docs: DataFrame,
    text: str = "text",
    coverage_limits: dict[int, float] | None = None,
    line_limit: float = LINE_LIMIT,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
) -> DataFrame:
    """``docs`` with the counts of every text and the verdict ``kept``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``coverage_<width>``, ``coverage_lines``,
    ``base_failed`` and ``kept``; columns of these names in ``docs`` are
    replaced.  A null or empty text has no words, so it fails on length.
    Every row is judged by its own text alone: repeated rows get equal results,
    and an empty table gives an empty one.
    """
    limits = dict(COVERAGE_LIMITS if coverage_limits is None else coverage_limits)
    shares = [f"coverage_{width}" for width in sorted(limits)] + ["coverage_lines"]
    added = [*COUNTS, *shares, "base_failed", "kept"]
    rest = docs.drop(*added)
    names = rest.columns
    kinds = ", ".join(
        [f"{c} long" for c in COUNTS] + [f"{c} double" for c in shares] + ["base_failed boolean", "kept boolean"]
    )
    schema = StructType([*rest.schema, *StructType.fromDDL(kinds)])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_runs(batch, text):
                found = measure(texts, tuple(limits))
                chars = np.maximum(found["word_chars"], 1)
                covered = [found[f"chars_in_{width}"] / chars for width in sorted(limits)]
                covered.append(found["chars_in_lines"] / chars)
                failed = (found["n_words"] < min_words) | (
                    100 * found["n_repeat_words"] > max_repeated_percent * found["n_words"]
                )
                kept = ~failed
                for share, limit in zip(covered, [limits[w] for w in sorted(limits)] + [line_limit], strict=True):
                    kept &= share <= limit
                columns = [batch.column(c).slice(rows.start, rows.stop - rows.start) for c in names]
                columns += [pa.array(found[c], pa.int64()) for c in COUNTS]
                columns += [pa.array(c, pa.float64()) for c in covered] + [pa.array(failed), pa.array(kept)]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *added])

    return map_texts(rest, judge, schema)


def drop_repetitive(docs: DataFrame, text: str = "text", **limits) -> DataFrame:
    """The rows of ``docs`` that pass the repetition rules, with their own columns."""
    return repetition_report(docs, text, **limits).where(F.col("kept")).select(*docs.columns)
