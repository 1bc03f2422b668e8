"""Groups of similar texts that stay too large to compare in full, against a comparison of all pairs.

The texts are made up: versions of one template.
"""

import random

import pytest

from codegram.llm import near_dups

WIDTH, PERCENT = 3, 85


def version(rng, words, own):
    """The template with runs of words of its own in ``own`` places."""
    found = list(words)
    for k in rng.sample(range(0, len(words), 8), own):
        found[k : k + 3] = [f"o{rng.randrange(10**9)}" for _ in range(3)]
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    template = [f"t{k}" for k in range(240)]
    near = [version(rng, template, 1) for _ in range(120)]
    apart = [version(rng, template, rng.randint(6, 12)) for _ in range(150)]
    pairs = [[*own[:-2], "x", "y"] for own in apart[:25]]
    edges = [version(rng, template, k % 5 + 1) for k in range(60)]
    found = [" ".join(t) for t in [*near, *apart, *pairs, *edges]]
    rng.shuffle(found)
    return found


def components(texts):
    sets = []
    for text in texts:
        own = text.split()
        sets.append({tuple(own[k : k + WIDTH]) for k in range(len(own) - WIDTH + 1)})
    root = list(range(len(texts)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, x in enumerate(sets):
        for b in range(a):
            if 100 * len(x & sets[b]) >= PERCENT * len(x | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {k: top(k) for k in range(len(texts))}


@pytest.mark.parametrize(("rows", "shingles"), [(64, near_dups.NODE_SHINGLES), (4096, 9000)])
def test_no_link_is_lost_in_crowded_nodes(spark, texts, monkeypatch, rows, shingles):
    monkeypatch.setattr(near_dups, "NODE_ROWS", rows)
    monkeypatch.setattr(near_dups, "NODE_SHINGLES", shingles)
    monkeypatch.setattr(near_dups, "MAX_DEPTH", 2)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_dups.near_duplicate_groups(docs, width=WIDTH, percent=PERCENT)
    expected = components(texts)
    assert len(set(expected.values())) > 50
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected


def test_every_pair_meets_where_no_text_is_linked_yet(spark, monkeypatch):
    """Pairs of texts made of parts that more texts share than a node holds."""
    monkeypatch.setattr(near_dups, "NODE_ROWS", 8)
    rng = random.Random(5)
    texts = []
    for _ in range(40):
        words = [f"w{slot}-{side}-{k}" for slot in range(12) for side in [rng.randrange(2)] for k in range(10)]
        texts += [" ".join([*words, end]) for end in ("x", "y")]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    classes = near_dups._describe(docs, WIDTH).select("id", "d1")
    roots = spark.createDataFrame([], "id long, root long")
    nodes = near_dups._rare_nodes(near_dups.Work(spark, "rare"), docs, classes, roots, WIDTH, 95)
    held = {}
    for row in nodes.collect():
        held.setdefault(row["id"], set()).add(row["node"])
    apart = [k for k in range(0, len(texts), 2) if not held.get(k, set()) & held.get(k + 1, set())]
    assert apart == []
