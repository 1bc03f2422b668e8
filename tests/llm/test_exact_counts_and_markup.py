"""Cases where hashes, patterns and markup could mislead the corpus operators, on texts made up for these tests."""

import random
import re
import time
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from codegram.llm import secrets
from codegram.llm.html_text import UNSEEN, visible_text
from codegram.llm.jobs import tokenizer_file
from codegram.llm.repetition import repetition_report
from codegram.llm.token_files import EliasFano, read_token_file, write_token_file
from codegram.session import new_run_dir

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def folded(letters, length):
    """Two different strings whose polynomial hashes agree at every point, modulo any power of two up to 2**64."""
    a, b = letters
    while len(a) < length:
        a, b = a + b, b + a
    return a, b


def test_different_long_lines_are_not_taken_as_equal(spark):
    a, b = folded("ab", 1024)
    texts = [f"{a}\n{b}", f"{a}\n{b}\n{a}", f"{a} x {b} {b} x {a}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_dup_lines"], r["n_repeat_words"]) for r in repetition_report(rows).collect()}
    assert found == {0: (0, 0), 1: (1, 0), 2: (0, 0)}


def coverage(text, width):
    """The share of word characters in word runs of this width that occur twice or more."""
    words = [w for w in SPACE.split(text) if w]
    runs = Counter(tuple(words[k : k + width]) for k in range(len(words) - width + 1))
    inside = {k + j for k in range(len(words) - width + 1) if runs[tuple(words[k : k + width])] > 1 for j in range(width)}
    return sum(len(words[k]) for k in inside) / max(sum(map(len, words)), 1)


def test_coverage_equals_plain_counting(spark):
    rng = random.Random(8)
    texts = ["", "é é é é é é é é é é é"]
    for _ in range(60):
        lines = [" ".join(rng.choices(["a", "bé", "ccc", "d-d", "日本"], k=rng.randint(0, 14))) for _ in range(4)]
        texts.append("\n".join(rng.choices(lines, k=rng.randint(1, 9))))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in repetition_report(rows).collect():
        text = texts[r["doc_id"]]
        for width in (5, 10):
            assert r[f"coverage_{width}"] == pytest.approx(coverage(text, width))
        seen, again = set(), 0
        for line in text.split("\n"):
            own = sum(len(w) for w in SPACE.split(line))
            again += own * (line in seen)
            seen.add(line)
        assert r["coverage_lines"] == pytest.approx(again / max(sum(len(w) for w in SPACE.split(text)), 1))


def base_spans(text):
    """The three basic kinds of secrets, found character by character."""
    found, lower = [], re.sub("[A-Z]", lambda m: m[0].lower(), text)
    names = ("password", "passwd", "secret", "token", "apikey", "api_key")
    value = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")

    def run(at, allowed):
        while at < len(text) and text[at] in allowed:
            at += 1
        return at

    def assigned(at):
        name = next((n for n in names if lower.startswith(n, at)), None)
        if name is None:
            return None
        at += len(name)
        at += text[at : at + 1] in ("'", '"')
        at = run(at, " ")
        if text[at : at + 1] not in (":", "="):
            return None
        at = run(at + 1, " ")
        at += text[at : at + 1] in ("'", '"')
        end = run(at, value)
        return (end, end - at >= 12) if end > at else None

    def spelled(prefix, allowed, least):
        def match(at):
            end = run(at + len(prefix), allowed) if text.startswith(prefix, at) else 0
            return (end, end - at >= least) if end > at + len(prefix) else None

        return match

    capitals, hexadecimal = set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), set("0123456789abcdef")
    for number, match in enumerate((assigned, spelled("AKIA", capitals, 18), spelled("", hexadecimal, 16))):
        at = 0
        while at < len(text):
            hit = match(at)
            if hit and hit[1]:
                found.append((at, number, hit[0]))
            at = hit[0] if hit else at + 1
    return sorted(found)


def test_base_spans_equal_a_plain_scan():
    rng = random.Random(9)
    parts = ["password", "Token", "api_key", "apikey", "SECRET", "=", ":", " ", '"', "'", "AKIA", "0123456789abcdef", "XYZ0123456789", "é", "/+", "\n", "q"]
    hits = 0
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        expected = base_spans(text)
        assert secrets.find_spans(text, secrets.RULES[:3]) == expected, text
        hits += len(expected)
    assert hits > 1000


def test_secret_rules_take_linear_time():
    for piece in ("eyJ", "eyJa.", "-----BEGIN ", "password ", "AKIA", "gho_", "token=", "0f", "api_key '"):
        began = time.process_time()
        secrets.find_spans(piece * (1_000_000 // len(piece)), secrets.RULES)
        assert time.process_time() - began < 5, piece


def test_stray_quotes_and_short_comments_hide_nothing():
    assert visible_text("<p class=it's>Hello</p><p>world</p>") == "Hello\n\nworld"
    assert visible_text('<p title="a"">Hello</p><p>world</p>') == "Hello\n\nworld"
    assert visible_text("<!-->seen<p>x</p>") == "seen\n\nx"
    assert visible_text("<!--->seen<!-- no > no --!>too") == "seentoo"
    assert visible_text('<p title = "a > b" id=\'>\'>x</p>') == "x"


def test_cells_keep_their_blocks_and_columns():
    layout = "<table><tr><td><h1>Head</h1><p>One</p><ul><li>x<li>y</ul></td></tr></table>"
    assert visible_text(layout) == "Head\n\nOne\n\n- x\n- y"
    beside = "<table><tr><td>a<br>b<td>c</tr><tr><td>d<td>e</table>"
    assert visible_text(beside) == "a  c\nb\nd  e"
    high = "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g<td>h</table>"
    assert visible_text(high) == "a  b  c\n   d  e\nf  g  h"


class Words(HTMLParser):
    """All words outside elements that are never shown, by the standard library's parser."""

    def __init__(self):
        super().__init__()
        self.hidden, self.text = 0, []

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in UNSEEN
        self.text.append(" ")

    def handle_endtag(self, tag):
        self.hidden -= tag in UNSEEN and self.hidden > 0
        self.text.append(" ")

    def handle_data(self, data):
        self.text.append("" if self.hidden else data)


def test_words_of_pages_equal_those_of_another_parser(spark, data_dir):
    pages = [r["html"] for r in spark.read.parquet(f"{data_dir}/odd/pages.parquet").select("html").collect() if r["html"]]
    plain = [p for p in pages if not re.search("hidden|display", p)]
    assert len(plain) > 20
    for page in plain:
        parser = Words()
        parser.feed(page)
        parser.close()
        letters = re.compile(r"[^\W\d_]+")
        assert Counter(letters.findall(visible_text(page))) == Counter(letters.findall("".join(parser.text)))


def test_token_file_mixes_sources_and_parts_copies(spark, tmp_path):
    rows = [(k, f"text {k}", "big" if k < 600 else "small") for k in range(700)]
    mixed = spark.createDataFrame(rows + rows[600:], "doc_id long, text string, source string").orderBy("doc_id")
    mixed.write.parquet(str(tmp_path / "mixed"))
    places = corpus_pipeline.token_file(spark, spark.read.parquet(str(tmp_path / "mixed")), "").orderBy("start").collect()
    order = [r["doc_id"] for r in places]
    assert sorted(order) == sorted([*range(700), *range(600, 700)])
    assert sum(a == b for a, b in zip(order, order[1:])) <= 3
    for k in range(0, 800, 200):
        assert 25 <= sum(d >= 600 for d in order[k : k + 200]) <= 75


def test_pipeline_keeps_the_columns_and_the_clean_documents(spark, data_dir):
    """Every stage but the last returns the columns it got; an empty table goes through all stages."""
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, rows, f"{data_dir}/sf0.001")
            assert after.columns == docs.columns, name
        assert corpus_pipeline.STAGES[-1][1](spark, rows, "").count() == rows.count()


def test_ends_are_found_from_sampled_places():
    rng = random.Random(12)
    for count, most in ((1, 1), (255, 3), (256, 900), (257, 10**6), (3000, 40)):
        values = np.cumsum([rng.choice((0, 1, rng.randint(0, most))) for _ in range(count)])
        packed = EliasFano.encode(values)
        assert packed.values().tolist() == values.tolist() == [packed.select(k) for k in range(count)]


def test_single_documents_of_a_token_file(spark):
    docs = spark.createDataFrame([(k, f"text {k} " * (k % 7)) for k in range(900)], "doc_id long, text string")
    path = f"{new_run_dir(spark, 'tokens')}/file"
    write_token_file(docs, path, tokenizer_file("word_bpe_49k.json"), 2)
    whole = {r["doc_id"]: r for r in read_token_file(spark, path).collect()}
    chosen = [0, 7, 300, 301, 899, 5000]
    assert {r["doc_id"]: r for r in read_token_file(spark, path, keys=chosen).collect()} == {k: whole[k] for k in chosen[:-1]}
