"""From raw documents to a token file: the stages of the training-data pipeline.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the input tables.  Its result is written as Parquet and read back
as the next stage's input, so a lost executor never costs more than one stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codegram.llm.decontaminate import drop_contaminated
from codegram.llm.jobs import token_places
from codegram.llm.mixing import mix_sources, shuffled_places
from codegram.llm.near_dups import drop_near_duplicates
from codegram.llm.repetition import drop_repetitive
from codegram.llm.tables import Work
from codegram.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are too short or mostly repetition."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat small sources, up to twice, so that large ones weigh less; every document stays."""
    return mix_sources(docs).select(*docs.columns)


def token_file(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token file with sources and copies mixed throughout; return each document's place in it."""
    return token_places(spark, docs, shuffled_places())


STAGES = [
    ("quality", quality),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixture", mixture),
    ("token file", token_file),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; return the places in the token file."""
    docs = read_table(spark, tables_dir, "documents")
    work = Work(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, tables_dir))
    return docs
