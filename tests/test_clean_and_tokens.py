"""Cleaning filters, white space, Java tokens and comment removal on rows built here."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from codegram.functions.text import collapse_ws, ws_tokens
from codegram.operators import clean as cl


def methods(spark, codes):
    return spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "method_id long, code string")


@pytest.mark.parametrize(
    "code, dropped",
    [
        ("int getX() {", True),
        ("void setX(int v)\n{", True),
        ("void f() { if (a.getX()) { } }", True),
        ("int getX() throws E {", False),
        ("int getX ( ) {", False),
        ("boolean isX() {", False),
        ("void setX(int a,\n int b) {", False),
        ("void resetX() {", False),
        ("int GetX() {", False),
        ("int _getX() {", False),
        ("x = getValue() {", True),
    ],
)
def test_accessor_filter_cases(spark, code, dropped):
    kept = cl.filter_accessors(methods(spark, [code])).count()
    assert kept == (0 if dropped else 1)


def test_length_band_by_hand(spark):
    df = methods(spark, ["x" * k for k in range(1, 21)])
    bounds = cl.length_bounds(df).collect()[0]
    assert (bounds["lower_bound"], bounds["upper_bound"]) == (1.95, 19.05)
    assert cl.filter_length_outliers(df).count() == 18
    assert cl.filter_length_outliers(methods(spark, ["abc"] * 5)).count() == 5
    assert cl.filter_length_outliers(methods(spark, ["a", "abc"])).count() == 0


def test_dedup_keeps_smallest_id_and_is_idempotent(spark):
    codes = ["b", "a", "b", " b", "b\r\n", None, "nan", "NA", "", "a"]
    df = spark.createDataFrame([(10 - i, c) for i, c in enumerate(codes)], "method_id long, code string")
    once = cl.dedup_exact(df)
    got = {r["code"]: r["method_id"] for r in once.collect()}
    assert got == {"b": 8, "a": 1, " b": 7, "b\r\n": 6, "nan": 4, "NA": 3, "": 2}
    assert sorted(cl.dedup_exact(once).collect()) == sorted(once.collect())


def test_ascii_filter(spark):
    df = methods(spark, ["plain\t\r\n\x01", "café", "", None, "\U0001f600"])
    assert sorted(r["method_id"] for r in cl.filter_ascii(df).collect()) == [0, 2]


def test_white_space_class_matches_python(spark):
    every = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
    assert len(every) == 29
    text = f"{every}a{every}b c d{every}"
    row = spark.createDataFrame([(text,)], "t string").select(
        collapse_ws(F.col("t")).alias("n"), ws_tokens(F.col("t")).alias("w")
    ).collect()[0]
    assert row["n"] == " ".join(text.split())
    assert row["w"] == text.split()


TOKEN_CASES = [
    ("a == b && i++", ["a", "=", "=", "b", "&", "&", "i", "+", "+"]),
    ('s = "hi there";', ["s", "=", '"', "hi there", '"', ";"]),
    ('s = "";', ["s", "=", '"', '"', ";"]),
    ('s = "a\\"b";', ["s", "=", '"', "a", '\\"', "b", '"', ";"]),
    ("c = ' ';", ["c", "=", "' '", ";"]),
    ("int a; // note return a;", ["int", "a", ";", "// note return a;"]),
    ("/* c */ x", ["/* c */", "x"]),
    ("@Override void f()", ["@Override", "void", "f", "(", ")"]),
    ("1.5f 10f 0x1F 7L", ["1.5f", "10", "f", "0x1F", "7L"]),
    ("x -> y::z", ["x", "-", ">", "y", ":", ":", "z"]),
    ("<s>", ["<", "s", ">"]),
    ("08 0L .5 1e3 1f", ["0", "8", "0", "L", ".5", "1e3", "1f"]),
]


def exact_java_tokens(normalized):
    """The installed Pygments Java lexer over Arrow batches (one lexer per batch)."""
    @pandas_udf("array<string>")
    def _lex(texts: pd.Series) -> pd.Series:
        from pygments.lexers import get_lexer_by_name

        lexer = get_lexer_by_name("java")

        def one(text):
            if text is None:
                return None
            return [v.strip() for _, v in lexer.get_tokens(text) if v.strip() != ""]

        return texts.map(one)

    return _lex(normalized)


def test_clean_chain_steps_are_idempotent(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/odd/methods.parquet").select("method_id", "code")
    cleaned = cl.clean_corpus(df)
    again = cl.filter_accessors(cl.filter_ascii(cl.dedup_exact(cleaned)))
    assert again.count() == cleaned.count()
