"""Search, web archives and infill texts against plain Python versions, on rows made up for these tests."""

import base64
import glob
import gzip
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from codegram.llm import jobs, search as search_module
from codegram.llm.infill import Characters, fill_in_middle, restore
from codegram.llm.search import ImpactList, best_documents, build_index, search
from codegram.llm.web_archive import read_archive, resolve_revisits, write_archive
from codegram.session import new_run_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_by_hand(docs, items, k=10):
    """Every item against every document, straight from the formula."""
    held = [(key, Counter(terms(text))) for key, text in docs if key is not None]
    held = [(key, own, sum(own.values())) for key, own in held if own]
    count, total = len(held), sum(n for _, _, n in held)
    often = Counter(term for _, own, _ in held for term in own)
    found = []
    for item, text in items:
        scores = []
        for key, own, n in held:
            m = 25 + (75 * n * count) // total
            score = 0
            for term in terms(text):
                if own[term]:
                    w = math.floor(1000 * math.log((2 * count + 2) / (2 * often[term] + 1)))
                    score += w * ((10**9 * own[term]) // (1000 * own[term] + 8 * m))
            if score > 0:
                scores.append((-score, key))
        found += [(item, r, key, -score) for r, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(3)
    words = ["The", "the", "of", "é-tude", "naïve", "x1", "B2b", "日本", "a_b"] + [f"w{k}" for k in range(60)]
    texts = [" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(1, 80))) for _ in range(300)]
    texts += [None, "", " \n", "...", "İX", texts[0], texts[0], texts[1].upper(), " ".join(words * 500)]
    return [(k * 7 % 1000, t) for k, t in enumerate(texts)] + [(None, "w1 w2"), (7, "w1 w1 again")]


@pytest.mark.parametrize("small", [False, True])
def test_search_equals_the_formula(spark, documents, small, monkeypatch):
    """Also with many small segments and several passes over the items."""
    if small:
        monkeypatch.setattr(search_module, "SEGMENT_BYTES", 2000)
        monkeypatch.setattr(search_module, "ITEM_BYTES", 500)
    rng = random.Random(4)
    items = [(k, " ".join((rng.choice(documents)[1] or "").split()[:12])) for k in range(40)]
    items += [(90, None), (91, "..."), (92, "unknownword"), (93, "w1 w1 w1"), (94, "THE the"), (94, "w59")]
    docs = spark.createDataFrame(documents, "doc_id long, text string").withColumn("score", F.lit("other"))
    index = build_index(docs, f"{new_run_dir(spark, 'index')}/lists")
    found = search(index, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == ranked_by_hand(documents, items)


def test_search_stops_early_and_misses_no_tie():
    """A rare term decides; equal scores at the end of a long list go to the smallest keys."""
    spread = np.full(50_000, 100)
    common = ImpactList.of(np.arange(50_000, dtype=np.int32), np.ones(50_000, np.int32), spread)
    rare = ImpactList.of(np.array([7, 49_000], np.int32), np.array([2, 2], np.int32), spread)
    keys = np.arange(50_000)[::-1].copy()
    found, scores = best_documents([common, rare], [1, 900], keys, 3)
    assert found.tolist() == [999, 49_992, 0] and scores[0] == scores[1] > scores[2]


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    index = build_index(docs, f"{new_run_dir(spark, 'index')}/lists")
    assert search(index, items).collect() == []
    full = build_index(items.withColumnRenamed("item_id", "doc_id"), f"{new_run_dir(spark, 'index')}/lists")
    assert search(full, items.limit(0)).collect() == []


PAGES = [
    (5, "http://a/5", "<p>same</p>"),
    (3, "http://a/3", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (4, "http://a/ 4\r\nX: y", "é" * 3000),
    (6, "http://a/6", None),
    (7, "http://a/7", ""),
    (8, "http://a/8", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\r\nWARC/1.1\r\nWARC/1.1\r\n"),
    (10, "http://a/10", "WARC/1.1\r\n"),
    (11, "http://a/11", "\r\n\r\n\r\n"),
    (12, "http://a/12", "z" * 300_000),
]


def archived(spark, rows, **options):
    path = f"{new_run_dir(spark, 'archive')}/records"
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path, **options)
    return path, resolve_revisits(read_archive(spark, path)).collect()


@pytest.mark.parametrize("least", [0, 12])
def test_archive_round_trip(spark, least):
    path, found = archived(spark, PAGES, least_bytes=least)
    expected = {}
    for key, _, html in PAGES:
        data = (html or "").encode()
        first = min(k for k, _, h in PAGES if (h or "") == (html or ""))
        repeated = first != key and len(data) >= least
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        kept = None if repeated else data
        expected[str(key)] = (len(data), digest, "revisit" if repeated else "response", str(first) if repeated else None, kept)
    columns = ("payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
    assert {r["key"]: tuple(r[c] for c in columns) for r in found} == expected
    assert len({r["record_id"] for r in found}) == len(PAGES)
    assert next(r["uri"] for r in found if r["key"] == "4") == "http://a/%204%20%20X:%20y"

    whole = b"".join(gzip.open(f).read() for f in glob.glob(f"{path.removeprefix('file:')}/*.gz"))
    while whole:  # the files follow the format: each record has the length that it states
        head, _, rest = whole.partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\nWARC-Type: re")
        size = int(re.search(rb"\r\nContent-Length: (\d+)$", head)[1])
        assert rest[size : size + 4] == b"\r\n\r\n"
        whole = rest[size + 4 :]


def test_archive_of_odd_tables(spark):
    """Repeated rows are kept; a null key is never the one that others refer to."""
    assert archived(spark, [])[1] == []
    rows = [(2, "u", "same"), (2, "u", "same"), (None, "n", "same"), (None, None, "alone")]
    found = sorted((str(r["key"]), r["record_type"], r["refers_to"]) for r in archived(spark, rows)[1])
    assert found == [("2", "response", None), ("2", "response", None), ("None", "response", None), ("None", "revisit", "2")]


def test_damaged_archive_is_an_error(spark, tmp_path):
    path, _ = archived(spark, PAGES[:1])
    data = b"".join(gzip.open(f).read() for f in glob.glob(f"{path.removeprefix('file:')}/*.gz"))
    (tmp_path / "part.warc").write_bytes(data.replace(b"<p>same", b"<p>SAME"))
    with pytest.raises(Exception, match="damaged"):
        read_archive(spark, str(tmp_path)).collect()


TEXTS = [None, "", "a", "é", "日本語 text", "ab😀cd" * 50, "has <S> mark", "line\nline\r\n" * 9, "<", "<P", "x" * 100_000 + "é"]


def test_infill_equals_plain_python(spark):
    rows = [(k, TEXTS[k % len(TEXTS)]) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit(1))
    found = restore(fill_in_middle(docs)).collect()
    assert len(found) == len(rows)
    forms = Counter()
    for r in found:
        text = rows[r["doc_id"]][1] or ""
        digest = hashlib.sha256(f"1:{r['doc_id']}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
        a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
        form = "plain" if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90 else "spm" if h4 % 100 < 20 else "psm"
        output = {
            "plain": text,
            "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}",
            "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}",
        }[form]
        sizes = (None, None) if form == "plain" else (a, b - a)
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == (len(text), form, *sizes, output)
        assert r["restored"] == text
        forms[form] += 1
    assert min(forms[f] for f in ("plain", "psm", "spm")) > 20


def test_infill_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "abc"), (1, "abc"), (1, "abc")], "doc_id int, text string")
    found = [tuple(r) for r in restore(fill_in_middle(docs)).collect()]
    assert len(found) == 3 and len(set(found)) == 2 and {r[-1] for r in found} == {"abc"}
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_places_in_characters_and_bytes():
    text = "aé日😀z" * 7 + "end"
    index = Characters(np.frombuffer(text.encode(), np.uint8))
    places = np.arange(len(text) + 1)
    in_bytes = np.array([len(text[:k].encode()) for k in places])
    assert index.to_bytes(places).tolist() == in_bytes.tolist()
    assert index.to_characters(in_bytes).tolist() == places.tolist()


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_jobs_return_their_digests(spark, tables):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for r in jobs.infill_texts_of_documents(spark, tables).collect():
        assert r["restored_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    found = jobs.archive_of_pages(spark, tables).collect()
    assert sorted(r["page_id"] for r in found) == sorted(pages)
    for r in found:
        assert r["payload_bytes"] == len(pages[r["page_id"]])
        assert (r["refers_to"] is None) == (r["record_type"] == "response")
        assert r["refers_to"] is None or pages[r["refers_to"]] == pages[r["page_id"]]
