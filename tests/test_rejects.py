"""Rejected revisions of the method scanner, checked against scanning each file directly."""

from codegram.operators import mine as mn
from codegram.operators.javascan import Rejected, method_spans

GOOD = "class A {\n    int f() {\n        return 1;\n    }\n}\n"
UNBALANCED = "class B {\n    void g() {\n        if (x) {\n    }\n"
OPEN_STRING = 'class C {\n    void h() { String s = "open; }\n}\n'
OPEN_COMMENT = "class D { /* never closed\n    void k() {} }\n"
NO_TYPE = "void f() { }\n"

COLUMNS = (
    "rev_id long, repo_ord long, repo string, commit_ord long, file_ord int, commit_hash string, "
    "file_path string, file_name string, source string"
)


def files(spark):
    rows = [
        (1, 7, "o/a", 1, 0, "h1", "src/A.java", "A.java", GOOD),
        (2, 7, "o/a", 1, 1, "h1", "src/B.java", "B.java", UNBALANCED),
        (2, 7, "o/a", 1, 1, "h1", "src/B.java", "B.java", UNBALANCED),
        (3, 7, "o/a", 2, 0, "h2", "src/C.java", "C.java", OPEN_STRING),
        (4, 9, "o/b", 1, 0, "h3", "D.java", "D.java", OPEN_COMMENT),
        (5, 9, "o/b", 1, 1, "h3", "E.java", "E.java", NO_TYPE),
        (6, 9, "o/b", 2, 0, "h4", "notes.txt", "notes.txt", UNBALANCED),
        (7, 9, "o/b", 2, 1, "h4", "F.java", "F.java", None),
        (8, 9, "o/b", 2, 2, "h4", "G.java", "G.java", ""),
        (9, 9, "o/b", 3, 0, "h5", "B.JAVA", "B.JAVA", UNBALANCED),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def brute_rejects(rows):
    out = {}
    for r in rows:
        if not r.file_name.endswith(".java") or not r.source:
            continue
        try:
            method_spans(r.source)
        except Rejected as err:
            out[r.rev_id] = str(err)
    return out


def test_rejects_equal_direct_scan(spark):
    df = files(spark)
    got = {r["rev_id"]: r for r in mn.extraction_rejects(df).collect()}
    expected = brute_rejects(df.collect())
    assert {k: v["reason"] for k, v in got.items()} == expected
    assert set(expected) == {2, 3, 4, 5}
    assert got[2]["source_chars"] == len(UNBALANCED) and got[2]["repo"] == "o/a"


def test_rejects_per_repo_totals(spark):
    df = files(spark)
    rows = mn.rejects_per_repo(df, mn.extraction_rejects(df)).collect()
    by_key = {(r["repo_ord"], r["reason"]): r for r in rows}
    assert sum(r["revisions"] for r in rows) == 4
    a = [r for r in rows if r["repo_ord"] == 7]
    assert {r["java_revisions"] for r in a} == {3} and {r["rejected"] for r in a} == {2}
    b = [r for r in rows if r["repo_ord"] == 9]
    assert {r["java_revisions"] for r in b} == {2} and {r["rejected"] for r in b} == {2}
    assert by_key[(9, "no type declaration")]["revisions"] == 1
