"""Near-duplicate groups by a chosen-path set similarity join.

A document is the set of its word shingles.  Documents with equal sets are one
class at once; only one of a class goes on.  Independent trees then branch the
classes: at a node, one or two coordinates of the min-wise signature are chosen
(1/threshold on average), and each class moves to the child of the token it has
there.  Pairs above the threshold are expected to stay together on as many
paths as they split, all others thin out.  A node that has become small is
compared exhaustively: first by signature, to set aside classes that are far
from all others, then by exact set sizes.  Links join into components.

The chance that a pair stays together falls with every branching, so a node
that is still large after ``MAX_DEPTH`` of them is left to another way, which
loses no pair by chance: its documents are dealt into blocks, which links the
bulk of a group of near copies, and then those that aren't linked yet meet at
their rarest shingles.  Two similar sets share at least one of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codegram.llm.tables import Work, broadcast_up_to, map_texts, whole_groups
from codegram.llm.words import BASE, mix, shingle_hashes, text_runs

SIGNATURE = 64
TREES = 8
MAX_DEPTH = 8
NODE_ROWS = 4096
NODE_SHINGLES = 8_000_000
#: Standard deviations below the threshold at which a signature still counts as near.
MARGIN = 5
BROADCAST_BYTES = 1 << 25


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in ASCII lower case.

    A text of fewer words than ``width`` has its whole word sequence as its one
    shingle; one without words, or null, has none.
    """
    batch = pa.RecordBatch.from_arrays([column], names=["text"])
    for _, texts in text_runs(batch, "text", lower=True):
        starts, ends = texts.words()
        first = texts.first_words(starts)
        words = texts.range_hashes(starts, ends)
        shingles = shingle_hashes(words, width)
        for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if end - begin >= width:
                found = np.sort(shingles[begin : end - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif end > begin:
                yield shingle_hashes(words[begin:end], end - begin)
            else:
                yield words[:0]


def _signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Min-wise signatures, one row of 32-bit values for each non-empty set."""
    out = np.empty((len(offsets), SIGNATURE), np.int32)
    seeds = mix(np.arange(1, 2 * SIGNATURE + 1, dtype=np.uint64) * np.uint64(BASE))
    for k in range(SIGNATURE):
        ranks = ((shingles ^ seeds[k]) * (seeds[SIGNATURE + k] | np.uint64(1))) >> np.uint64(32)
        out[:, k] = np.minimum.reduceat(ranks.astype(np.uint32), offsets).view(np.int32)
    return out


def _digests(shingles: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit digests of each non-empty set, whatever the order of its members."""
    return (
        np.add.reduceat(shingles, offsets).view(np.int64),
        np.add.reduceat(mix(shingles ^ np.uint64(BASE)), offsets).view(np.int64),
    )


def _describe(docs: DataFrame, width: int) -> DataFrame:
    """For each document the size, digests and signature of its set (nulls for an empty one)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                sets = list(shingle_sets(part.column("text"), width))
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                first, second = np.zeros((2, len(sets)), np.int64)
                marks = np.zeros((len(sets), SIGNATURE), np.int32)
                if len(full):
                    shingles = np.concatenate(sets)
                    offsets = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
                    first[full], second[full] = _digests(shingles, offsets)
                    marks[full] = _signatures(shingles, offsets)
                ends = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * SIGNATURE)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(sizes),
                        pa.array(first),
                        pa.array(second),
                        pa.ListArray.from_arrays(ends, pa.array(marks.ravel())),
                    ],
                    names=["id", "n", "d1", "d2", "marks"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return map_texts(docs, describe, f"id {kind}, n long, d1 long, d2 long, marks array<int>")


def _branch(frontier: DataFrame, threshold: float) -> DataFrame:
    """Move every row (node, id, n, marks) to the children of its node that hold its tokens."""
    chosen = [F.pmod(F.xxhash64("node", F.lit(k)), F.lit(SIGNATURE)).cast("int") for k in (1, 2)]
    twice = F.pmod(F.xxhash64("node", F.lit(3)), F.lit(1_000_000)) < int(1e6 * (1 / threshold - 1))
    children = [F.xxhash64("node", c, F.element_at("marks", c + 1)) for c in chosen]
    below = F.when(twice & (chosen[0] != chosen[1]), F.array(*children)).otherwise(F.array(children[0]))
    return frontier.select(F.explode(below).alias("node"), "id", "n")


def _small_nodes(
    work: Work, classes: DataFrame, threshold: float, trees: int
) -> tuple[list[DataFrame], DataFrame | None]:
    """Rows (node, id) of the nodes to compare, and the ids in nodes that stayed too large, if any.

    Nodes with equal members are kept once.
    """
    marks = classes.select("id", "n", "marks")
    roots = F.explode(F.transform(F.sequence(F.lit(1), F.lit(trees)), lambda t: F.xxhash64(t)))
    frontier = work.keep(_branch(marks.select(roots.alias("node"), "*"), threshold))
    found = []
    for depth in range(1, MAX_DEPTH + 1):
        sizes = work.keep(
            frontier.groupBy("node")
            .agg(
                F.count("*").alias("rows"),
                F.sum("n").alias("weight"),
                F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members"),
            )
            .where("rows > 1")
        )
        fits = (F.col("rows") <= NODE_ROWS) & (F.col("weight") <= NODE_SHINGLES)
        small = sizes.where(fits).groupBy("rows", "members").agg(F.min("node").alias("node")).select("node")
        found.append(work.keep(frontier.join(small, "node").select("node", "id")))
        large = sizes.where(~fits).select("node")
        if large.isEmpty():
            return found, None
        kept = frontier.join(large, "node").select("node", "id")
        if depth < MAX_DEPTH:
            frontier = work.keep(_branch(kept.join(marks, "id"), threshold))
    blocks = sizes.where(~fits).select(
        "node",
        F.ceil(F.greatest(F.col("rows") * 2 / NODE_ROWS, F.col("weight") * 2 / NODE_SHINGLES)).alias("blocks"),
    )
    dealt = frontier.join(blocks, "node")
    block = F.pmod(F.xxhash64("node", "id"), "blocks")
    found.append(work.keep(dealt.select(F.xxhash64("node", block).alias("node"), "id")))
    return found, work.keep(dealt.select("id").distinct())


def _rare_nodes(work: Work, docs: DataFrame, classes: DataFrame, roots: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (node, id) that bring every pair of similar sets of different ``roots`` together.

    Shingles are ordered by how many of the sets hold them.  Of two similar
    sets, the first shingle that they share stands early in both, in the smaller
    one even earlier.  So the sets that hold a shingle early are a group, unless
    they are all linked already.  A group that is too large is cut into blocks,
    and the few sets that matter go to all of them: those outside the group's
    largest component, or else those that can be the smaller set of a pair.  If
    both are many, every two blocks meet instead.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = list(shingle_sets(part.column("text"), width))
                digests = part.column("d1").to_pylist()
                sets = [s if int(s.sum(dtype=np.uint64).view(np.int64)) == d else s[:0] for s, d in zip(sets, digests, strict=True)]
                ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
                shingles = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("id"), shingles], names=["id", "shingles"])

    texts = docs.join(broadcast_up_to(classes, BROADCAST_BYTES), "id")
    sets = map_texts(texts, unpack, "id long, shingles array<long>")
    held = work.keep(sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")))
    often = work.keep(held.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1"))
    own = Window.partitionBy("id")
    # Shingles of one set alone come first; they take places but bring nothing together.
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("often", "shingle"))
    early = F.col("n") - F.floor((F.col("n") * percent + 99) / 100) + 1
    earlier = F.col("n") - F.ceil(F.col("n") * (2 * percent) / (100 + percent) - 1e-6) + 1
    placed = held.join(often, "shingle").withColumn("place", place).where(F.col("place") <= early)
    placed = placed.select("shingle", "id", "n", (F.col("place") <= earlier).alias("smaller"))
    placed = work.keep(placed.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")))

    parts = placed.groupBy("shingle", "root").agg(
        F.count("*").alias("rows"), F.sum("n").alias("weight"), F.count_if("smaller").alias("smaller")
    )
    groups = parts.groupBy("shingle").agg(
        F.sum("rows").alias("rows"),
        F.sum("weight").alias("weight"),
        F.sum("smaller").alias("smallest"),
        F.max_by("root", "rows").alias("main"),
        (F.sum("rows") - F.max("rows")).alias("outside"),
    )
    half = NODE_ROWS // 2
    blocks = F.ceil(F.greatest(F.col("rows") / half, F.col("weight") * 2 / NODE_SHINGLES))
    fits = (F.col("rows") <= NODE_ROWS) & (F.col("weight") <= NODE_SHINGLES)
    groups = groups.where("outside > 0 and smallest > 0").withColumn("blocks", F.when(fits, 1).otherwise(blocks))
    everywhere = F.when(F.col("outside") <= half, F.col("root") != F.col("main")).otherwise(F.col("smaller"))
    in_pairs = (F.col("blocks") > 1) & (F.col("outside") > half) & (F.col("smallest") > half)
    block = F.pmod(F.xxhash64("id"), "blocks")
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    pairs = F.transform(all_blocks, lambda other: F.least(block, other) * F.col("blocks") + F.greatest(block, other))
    nodes = placed.join(groups.select("shingle", "main", "outside", "smallest", "blocks"), "shingle").select(
        "shingle", "id", F.explode(F.when(in_pairs, pairs).when(everywhere, all_blocks).otherwise(F.array(block))).alias("block")
    )
    nodes = work.keep(nodes.select(F.xxhash64("shingle", "block").alias("node"), "id"))
    members = F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members")
    sizes = nodes.groupBy("node").agg(F.count("*").alias("rows"), members).where("rows > 1")
    return nodes.join(sizes.groupBy("rows", "members").agg(F.min("node").alias("node")).select("node"), "node")


def components_of(adjacent: np.ndarray) -> Iterator[np.ndarray]:
    """Connected components of a boolean adjacency matrix, as ascending positions."""
    left = np.ones(len(adjacent), bool)
    for start in range(len(adjacent)):
        if not left[start]:
            continue
        left[start] = False
        member, edge = [np.array([start])], np.array([start])
        while len(edge):
            edge = np.flatnonzero(adjacent[edge].any(axis=0) & left)
            left[edge] = False
            member.append(edge)
        yield np.sort(np.concatenate(member))


def _near_by_signature(nodes: DataFrame, least: int) -> DataFrame:
    """Split nodes into groups whose signatures agree in ``least`` places along a chain; drop lone members."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "node"):
            ids = table.column("id").to_numpy()
            marks = table.column("marks").combine_chunks().flatten().to_numpy().reshape(len(ids), SIGNATURE)
            groups, members = [], []
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = marks[begin:end]
                equal = np.zeros((end - begin, end - begin), np.uint8)
                for k in range(SIGNATURE) if end - begin > 16 else ():
                    equal += own[:, k, None] == own[None, :, k]
                if end - begin <= 16:
                    equal = (own[:, None] == own[None]).sum(axis=2)
                for part in components_of(equal >= least):
                    if len(part) > 1:
                        found = np.sort(ids[begin:end][part])
                        group = mix(found.view(np.uint64) * np.uint64(BASE)).sum(dtype=np.uint64)
                        groups.append(np.full(len(found), group).view(np.int64))
                        members.append(found)
            if groups:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(groups)), pa.array(np.concatenate(members))], names=["node", "id"]
                )

    return nodes.repartition("node").sortWithinPartitions("node").mapInArrow(split, "node long, id long")


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have ``100 * shared >= percent * united``, from exact counts."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often > 1
    position = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], position[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    step = 4096
    edges = np.searchsorted(column, np.arange(0, int(shared.sum()) + step, step))
    for k, (begin, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        block = np.zeros((len(sets), min(step, int(shared.sum()) - k * step)), np.float32)
        block[owner[begin:end], column[begin:end] - k * step] = 1
        both += block @ block.T
    both = both.astype(np.int64)
    return 100 * both >= percent * (sizes[:, None] + sizes[None] - both)


def _exact_links(docs: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the full sets of each group; one row (id, root) for each member linked to a smaller id."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [[], [], []]
                wanted = zip(
                    part.column("id").to_pylist(),
                    part.column("d1").to_pylist(),
                    part.column("nodes").to_pylist(),
                    shingle_sets(part.column("text"), width),
                    strict=True,
                )
                for key, digest, nodes, found in wanted:
                    if len(found) and int(found.sum(dtype=np.uint64).view(np.int64)) == digest:
                        for node in nodes:
                            for out, value in zip(rows, (node, key, found.tobytes()), strict=True):
                                out.append(value)
                kinds = (pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(r, k) for r, k in zip(rows, kinds, strict=True)], names=["node", "id", "shingles"]
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "node"):
            ids, packed = table.column("id").to_numpy(), table.column("shingles")
            member, root = [], []
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                sets = [np.frombuffer(packed[i].as_buffer(), np.uint64) for i in range(begin, end)]
                for part in components_of(linked(sets, percent)):
                    found = np.unique(ids[begin:end][part])
                    member.append(found[1:])
                    root.append(np.full(len(found) - 1, found[0]))
            if member:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(member)), pa.array(np.concatenate(root))], names=["id", "root"]
                )

    per_doc = groups.groupBy("id", "d1").agg(F.collect_set("node").alias("nodes"))
    texts = docs.join(broadcast_up_to(per_doc, BROADCAST_BYTES), "id")
    sets = map_texts(texts, expand, "node long, id long, shingles binary")
    return sets.repartition("node").sortWithinPartitions("node").mapInArrow(compare, "id long, root long")


def connected(work: Work, links: DataFrame) -> DataFrame:
    """Rows (id, root) with the smallest id that each linked id can reach.

    Every round takes the smallest label around each id and then that label's
    own label, so the number of rounds grows with the logarithm of the longest
    chain in practice.
    """
    links = links.where("id != root").distinct()
    edges = work.keep(links.union(links.select("root", "id")).toDF("id", "other"))
    labels = work.keep(edges.groupBy("id").agg(F.least("id", F.min("other")).alias("root")))
    while True:
        near = edges.join(labels.toDF("other", "root"), "other").groupBy("id").agg(F.min("root").alias("near"))
        lower = labels.join(near, "id").select("id", F.least("root", "near").alias("root"), F.col("root").alias("old"))
        hop = lower.select(F.col("id").alias("root"), F.col("root").alias("next"))
        after = work.keep(lower.join(hop, "root").select("id", F.col("next").alias("root"), "old"))
        labels = after.select("id", "root")
        if after.where("root != old").isEmpty():
            return labels


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 80,
    trees: int = TREES,
) -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when ``percent`` or more of their united shingles
    of ``width`` words are shared.  ``component_id`` is the smallest key that a
    document reaches over links, itself included, and ``kept`` marks that
    document.  Keys are integers.

    Texts that are null, empty or without words have no shingles and no links.
    Rows with a null key take no part: their component is null and they are
    kept.  Rows that repeat a key get one result each.  Other columns are not
    looked at.
    """
    work = Work(docs.sparkSession, "near-dups")
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    described = work.keep(_describe(rows, width))
    same = ["n", "d1", "d2"]
    first = described.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("first"))
    classes = work.keep(
        first.join(described.where("n > 0"), same).where("id = first").dropDuplicates(["id", *same])
        .select("id", *same, "marks")
    )
    threshold = percent / 100
    least = int(SIGNATURE * threshold - MARGIN * (SIGNATURE * threshold * (1 - threshold)) ** 0.5)

    def links_in(nodes: list[DataFrame]) -> DataFrame:
        near = [_near_by_signature(n.join(classes.select("id", "marks"), "id"), least) for n in nodes]
        groups = reduce(DataFrame.union, near).distinct().join(classes.select("id", "d1"), "id")
        return work.keep(_exact_links(rows, work.keep(groups), width, percent))

    nodes, crowded = _small_nodes(work, classes, threshold, trees)
    links = links_in(nodes)
    roots = connected(work, links)
    if crowded is not None:
        crowded = work.keep(crowded.join(classes.select("id", "d1"), "id"))
        links = links.union(links_in([_rare_nodes(work, rows, crowded, roots, width, percent)]))
        roots = connected(work, links)

    firsts = first.join(roots.toDF("first", "root"), "first", "left")
    firsts = firsts.select(*same, F.coalesce("root", "first").alias("root"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    return (
        described.drop("marks")
        .join(firsts, same, "left")
        .select(
            F.col("id").alias(key),
            F.col("n").alias("n_shingles"),
            component.alias("component_id"),
            F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without those that are near copies of a document with a smaller key."""
    work = Work(docs.sparkSession, "near-dups-dropped")
    groups = near_duplicate_groups(docs, key, text, **options)
    dropped = work.keep(groups.where("not kept").select(key).distinct())
    return docs.join(broadcast_up_to(dropped, BROADCAST_BYTES), key, "left_anti").select(*docs.columns)
