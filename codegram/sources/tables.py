"""Parquet table readers for the corpus tables.

Each reader selects only the columns its callers need, so the scan's
ReadSchema stays narrow and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLES = ("repo_manifest", "commits", "commit_files", "methods", "token_lines")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was ever written there.

    Any other failure to read is raised: taking it for an empty table would
    make a job repeat or overwrite earlier work.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_methods(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    df = read_table(spark, tables_dir, "methods")
    return df.select(*(columns or ("method_id", "code")))


def read_token_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "token_lines").select("line_id", "line")


def read_commit_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "commit_files")


def read_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "commits")


def read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "repo_manifest")
