"""Text files whose order matters: a corpus with one method per line, and the list of repositories.

Rows are numbered by their place in the files, so the order of the files must
last.  Their names alone don't give it: Spark numbers the files of every append
from 0 again, and as text ``part-100000`` precedes ``part-10001``.  Files are
therefore taken write by write, and those of one write by number.  A folder can
also keep the order in a table of its own, which holds even if its files are
copied and lose their times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codegram.functions.text import strip_ws
from codegram.operators.revisions import GITHUB, number_in_order
from codegram.sources.tables import read_if_written

#: The folder of that table; readers skip names that begin with an underscore.
ORDER_FOLDER = "_order"
LONGEST_NUMBER = 20


def natural_order(name: Column) -> Column:
    """Names with all numbers padded with zeros, so that they sort by value."""
    padded = F.regexp_replace(name, r"(\d+)", "0" * LONGEST_NUMBER + "$1")
    return F.regexp_replace(padded, rf"\d*(\d{{{LONGEST_NUMBER}}})", "$1")


def _file(path: Column) -> Column:
    """A file's name with the partition folders it is in."""
    return F.regexp_extract(path, r"((?:[^/=]+=[^/]*/)*[^/]+)$", 1)


def file_places(spark: SparkSession, path: str) -> DataFrame:
    """(file, place, kept) of the data files at ``path``, places from 0.

    First come the files whose places the folder keeps.  The others follow by
    the time at which their write finished its first file, then by number.  The
    contents aren't read.  Spark's driver lists all files for any read, so the
    table is small enough for one task.
    """
    found = spark.read.format("binaryFile").load(path).select(
        _file(F.col("_metadata.file_path")).alias("file"), F.col("_metadata.file_modification_time").alias("time")
    )
    kept = read_if_written(spark, f"{path}/{ORDER_FOLDER}")
    if kept is None:
        kept = spark.createDataFrame([], "file string, place long")
    files = found.join(kept.withColumnRenamed("place", "kept"), "file", "left")
    write = F.regexp_extract("file", r"part-\d+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})", 1)
    files = files.withColumn("write", F.when(F.col("kept").isNull(), write))
    files = files.withColumn("began", F.min("time").over(Window.partitionBy("write")))
    new = Window.partitionBy(F.col("kept").isNull()).orderBy("began", "write", natural_order(F.col("file")))
    after = F.coalesce(F.max("kept").over(Window.partitionBy()), F.lit(-1))
    place = F.coalesce("kept", after + F.row_number().over(new))
    return files.select("file", place.cast("long").alias("place"), F.col("kept").isNotNull().alias("kept"))


def keep_file_order(spark: SparkSession, path: str) -> None:
    """Store the places of the files in folder ``path`` that have no stored place yet."""
    new = file_places(spark, path).where("not kept").select("file", "place")
    new.coalesce(1).write.mode("append").parquet(f"{path}/{ORDER_FOLDER}")


def numbered(rows: DataFrame, column: str, path: str) -> DataFrame:
    """Number rows read from ``path`` by their place: by file, part of the file, and row, from 0."""
    places = file_places(rows.sparkSession, path).select(F.col("file").alias("_name"), F.col("place").alias("_file"))
    placed = rows.select(
        "*",
        _file(F.col("_metadata.file_path")).alias("_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    placed = placed.join(F.broadcast(places), "_name")
    return number_in_order(placed, ["_file", "_block", "_row"], column)


def read_text_corpus(spark: SparkSession, path: str) -> DataFrame:
    """(line_id, code): the lines of a text that aren't blank, stripped.

    ``line_id`` is a line's place among all lines, blank ones counted, so it
    doesn't depend on how the reading is divided, and text added at the end
    changes no earlier id.  A line ends at LF, CR LF or a lone CR.
    """
    lines = numbered(spark.read.text(path), "line_id", path)
    return lines.select("line_id", strip_ws(F.col("value")).alias("code")).where(F.length("code") > 0)


def read_repo_list(spark: SparkSession, path: str) -> DataFrame:
    """(position, repo, url): the column ``name`` of a CSV with a header, in file order.

    Names are kept as written; an empty one is null.  Other columns may come,
    go and move.
    """
    records = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    named = numbered(records.select(F.col("name").alias("repo"), "_metadata"), "position", path)
    return named.select("position", "repo", F.concat(F.lit(GITHUB), F.col("repo")).alias("url"))
