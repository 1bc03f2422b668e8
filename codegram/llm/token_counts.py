"""Word-piece token counts without building the pieces.

Greedy longest match takes the longest vocabulary entry at each place of a
word.  The vocabulary becomes a trie.  Each node also knows where to go on when
no longer entry fits (its failure link) and how many tokens are complete by
then, so that every byte of a word is read once.  All distinct words of a batch
move through the trie together, one byte at a time.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from codegram.llm.tables import map_texts
from codegram.llm.words import batch_runs, distinct_words

ROOT = 0
NONE = -1
#: Words with more bytes are counted one by one, so that a few long ones don't hold up a batch.
LONG_WORD = 128


class PieceCounter:
    """The automaton of a vocabulary; ``word_start`` stands before each word and may begin an entry."""

    def __init__(self, vocabulary: Iterable[bytes], word_start: bytes = b" "):
        children: list[dict[int, int]] = [{}]
        ends = [False]
        for entry in vocabulary:
            node = ROOT
            for byte in entry:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(False)
                node = children[node][byte]
            ends[node] = node != ROOT
        self.word_start = word_start
        self.link, self.popped = self._links(children, ends)
        # Only nodes with children need a row of next nodes; the first row, for all others, leads nowhere.
        self.row = np.zeros(len(children), np.int32)
        inner = [node for node, below in enumerate(children) if below]
        self.row[inner] = np.arange(1, len(inner) + 1)
        self.edges = np.array([(self.row[n], b, c) for n in inner for b, c in children[n].items()], np.int32).reshape(-1, 3)

    @staticmethod
    def _links(children: list[dict[int, int]], ends: list[bool]) -> tuple[np.ndarray, np.ndarray]:
        """Failure link of each node, and how many tokens are complete when it is followed."""
        link, popped = np.full(len(children), NONE, np.int32), np.zeros(len(children), np.int32)
        level = [ROOT]
        while level:
            below = []
            for node in level:
                for byte, child in children[node].items():
                    below.append(child)
                    if ends[child]:
                        link[child], popped[child] = ROOT, 1
                        continue
                    at, count = int(link[node]), int(popped[node])
                    while at != NONE and byte not in children[at]:
                        count += int(popped[at])
                        at = int(link[at])
                    if at != NONE:
                        link[child], popped[child] = children[at][byte], count
            level = below
        return link, popped

    def table(self) -> np.ndarray:
        """Next node by row and byte."""
        table = np.full((int(self.row.max()) + 1, 256), NONE, np.int32)
        table[self.edges[:, 0], self.edges[:, 1]] = self.edges[:, 2]
        return table

    def _count_one(self, word: bytes, table: np.ndarray) -> int:
        node, count = ROOT, 0
        for byte in self.word_start + word:
            while (after := table[self.row[node], byte]) == NONE:
                if self.link[node] == NONE:
                    return 1
                count += int(self.popped[node])
                node = self.link[node]
            node = after
        while node != ROOT:
            if self.link[node] == NONE:
                return 1
            count += int(self.popped[node])
            node = self.link[node]
        return count

    def count(self, words: pa.Array, table: np.ndarray) -> np.ndarray:
        """Tokens of each word: none for an empty one, one for a word that the vocabulary can't spell."""
        words = words.cast(pa.large_binary())
        sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset :]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        counts, node = np.zeros(len(words), np.int64), np.zeros(len(words), np.int32)
        order = np.argsort(-sizes, kind="stable")
        order = order[np.searchsorted(-sizes[order], -LONG_WORD) : np.searchsorted(-sizes[order], 0)]
        known = np.ones(len(words), bool)

        def follow(moving: np.ndarray) -> np.ndarray:
            """Follow the failure links of the words; return those that have one."""
            known[moving] = links = self.link[node[moving]] != NONE
            moving = moving[links]
            counts[moving] += self.popped[node[moving]]
            node[moving] = self.link[node[moving]]
            return moving

        def step(moving: np.ndarray, byte: np.ndarray) -> None:
            while len(moving):
                after = table[self.row[node[moving]], byte]
                fits = after != NONE
                node[moving[fits]] = after[fits]
                byte = byte[~fits & (self.link[node[moving]] != NONE)]
                moving = follow(moving[~fits])

        for byte in self.word_start:
            step(order[known[order]], np.full(int(known[order].sum()), byte))
        for at in range(int(sizes[order[0]]) if len(order) else 0):
            live = order[: np.searchsorted(-sizes[order], -at)]
            live = live[known[live]]
            step(live, data[bounds[live] + at])
        moving = order[known[order]]
        while len(moving := moving[node[moving] != ROOT]):
            moving = follow(moving)
        counts[~known] = 1
        for k in np.flatnonzero(sizes >= LONG_WORD):
            counts[k] = self._count_one(words[int(k)].as_py(), table)
        return counts


def read_ranked_vocabulary(path: str) -> list[bytes]:
    """Entries of a vocabulary file with one base64 entry and its rank on each line."""
    with open(path, "rb") as file:
        return [base64.b64decode(line.split()[0]) for line in file if line.strip()]


def token_counts(docs: DataFrame, vocabulary: Iterable[bytes], text: str = "text") -> DataFrame:
    """``docs`` without its texts, with ``n_words`` and ``n_tokens``.

    Words are parted by ASCII white space; each is matched with one space
    before it.  A word that the vocabulary can't spell counts one token; null
    and empty texts have none.  Each row is counted by itself, so repeated rows
    get equal counts.  Columns named like the added ones are replaced.
    """
    counter = PieceCounter(vocabulary)
    rest = [c for c in docs.columns if c not in (text, "n_words", "n_tokens")]
    schema = StructType([*docs.select(*rest).schema, *StructType.fromDDL("n_words long, n_tokens long")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = counter.table()
        for batch in batch_runs(batches, text):
            distinct, words, bounds = distinct_words(batch.column(text))
            tokens = counter.count(distinct, table)
            full = pc.binary_length(distinct).to_numpy(zero_copy_only=False) > 0
            sums = [np.diff(np.concatenate(([0], np.cumsum(n[words], dtype=np.int64)))[bounds]) for n in (full, tokens)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in rest], *map(pa.array, sums)], names=[*rest, "n_words", "n_tokens"]
            )

    return map_texts(docs.select(*rest, text), count, schema, rows=10_000)
