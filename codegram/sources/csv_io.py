"""The miner's CSV formats: write, append and read back unchanged.

Headers use the spaced names of the extraction CSV.  Values round-trip byte
for byte (outer spaces, quotes, commas, backslashes, CR and LF): quotes are
doubled, white space is never trimmed, and multi-line fields are read with
``multiLine``.  An empty code is written as an empty field, so it reads back
null, like a missing one; the texts 'nan', 'NA' and 'null' stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from codegram.sources.listings import keep_file_order, numbered

FIVE = (
    ("commit_hash", "Commit Hash"),
    ("file_name", "File Name"),
    ("method_name", "Method Name"),
    ("code", "Method Code"),
    ("commit_link", "Commit Link"),
)
BRANCH = ("branch", "Branch Name")
CODE_ONLY = (("code", "Method Code"),)


def _writer(df: DataFrame, mode: str):
    return (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("lineSep", "\n")
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with its own column names, values unchanged."""
    _writer(df, "overwrite").csv(path)


def _reader(spark: SparkSession, columns) -> DataFrameReader:
    schema = ", ".join(f"`{header}` string" for _, header in columns)
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
    )


def _columns(with_branch: bool):
    return ((BRANCH,) if with_branch else ()) + FIVE


def to_csv_frame(df: DataFrame, columns) -> DataFrame:
    return df.select(*[F.col(name).alias(header) for name, header in columns])


def from_csv_frame(df: DataFrame, columns) -> DataFrame:
    return df.select(*[F.col(f"`{header}`").alias(name) for name, header in columns])


def write_methods_csv(df: DataFrame, path: str, with_branch: bool = False, mode: str = "overwrite") -> None:
    """Write the five-column (or, with the branch, six-column) methods CSV, and the order of its files."""
    _writer(to_csv_frame(df, _columns(with_branch)), mode).csv(path)
    keep_file_order(df.sparkSession, path)


def read_methods_csv(spark: SparkSession, path: str, with_branch: bool = False) -> DataFrame:
    cols = _columns(with_branch)
    return from_csv_frame(_reader(spark, cols).csv(path), cols)


def read_methods_csv_in_order(spark: SparkSession, path: str, id_col: str = "method_id") -> DataFrame:
    """The five columns and ``id_col``, each record's place in the files from 0, as training needs an id."""
    names = [name for name, _ in FIVE]
    records = _reader(spark, FIVE).csv(path).select(*[F.col(f"`{header}`").alias(name) for name, header in FIVE], "_metadata")
    return numbered(records, id_col, path).select(id_col, *names)


def append_by_repository(
    df: DataFrame, path: str, with_branch: bool = True, repo_col: str = "repo_ord", order: str | None = None
) -> None:
    """Append each repository's rows as its own batch of files; every file has its header.

    A repository's batch goes to ``path/<repo_col>=<value>/``, the layout
    a reader of ``path`` discovers on its own, and a later append adds new
    files beside the earlier ones.  One job writes every batch in repository
    order: rows are range-partitioned on ``repo_col`` and, so that a large
    repository spreads over tasks, on ``order``.
    """
    cols = _columns(with_branch)
    by = [repo_col] if order is None else [repo_col, order]
    df = df.repartitionByRange(*by).sortWithinPartitions(*by)
    frame = df.select(F.col(repo_col), *[F.col(name).alias(header) for name, header in cols])
    _writer(frame, "append").partitionBy(repo_col).csv(path)


def write_code_csv(df: DataFrame, path: str, code_col: str = "code") -> None:
    """One-column CSV with header 'Method Code'."""
    _writer(df.select(F.col(code_col).alias("Method Code")), "overwrite").csv(path)


def read_code_csv(spark: SparkSession, path: str) -> DataFrame:
    return from_csv_frame(_reader(spark, CODE_ONLY).csv(path), CODE_ONLY)
