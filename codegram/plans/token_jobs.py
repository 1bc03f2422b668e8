"""Jobs over the pre-tokenized corpus table ``token_lines``.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; the
corpus is the table's lines stripped of outer white space, blank lines
dropped, and split on white-space runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegram.operators import ngrams as ng
from codegram.operators import split as sp
from codegram.operators import tokens as tk
from codegram.session import materialize, new_run_dir
from codegram.sources.listings import keep_file_order, read_text_corpus
from codegram.sources.tables import read_token_lines_table


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.token_corpus(read_token_lines_table(spark, tables_dir))


def read_token_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, code): stripped non-blank lines."""
    return tk.read_token_lines(read_token_lines_table(spark, tables_dir))


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, tokens, token_count)."""
    return corpus(spark, tables_dir)


def token_count_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of tokens per line."""
    return tk.token_count_summary(corpus(spark, tables_dir))


def seeded_shuffle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, rank) of the seed-42 shuffle."""
    return sp.seeded_shuffle(corpus(spark, tables_dir).select("line_id")).select("line_id", "rank")


def split_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, rank, split) with the script's cut rule."""
    return sp.split_corpus(corpus(spark, tables_dir).select("line_id")).select("line_id", "rank", "split")


def split_corpus_notebook_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, split) with the notebook's cut rule."""
    return sp.split_labels(corpus(spark, tables_dir).select("line_id"), rule=sp.NOTEBOOK_RULE).select(
        "line_id", "split"
    )


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of train / eval / test sizes."""
    return sp.split_sizes(sp.split_labels(corpus(spark, tables_dir).select("line_id")))


def corpus_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, tokens, token_count, split)."""
    return sp.split_labels(corpus(spark, tables_dir))


def padded_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, pos, context, token) of order 3 over the whole corpus."""
    return ng.padded_ngrams(corpus(spark, tables_dir), 3)


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_splits(spark, tables_dir).where(F.col("split") == "train")


def ngram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, context, token, ngram_count) of the train split, n = 3..10, stored by order and read back."""
    run = new_run_dir(spark, "ngram-counts")
    train = materialize(_train(spark, tables_dir), f"{run}/train")
    counts = materialize(ng.ngram_counts(train), f"{run}/counts", partition_by="n")
    return counts.select("n", "context", "token", "ngram_count")


def context_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, context, context_count) of the train split, n = 3..10."""
    train = materialize(_train(spark, tables_dir), f"{new_run_dir(spark, 'context-counts')}/train")
    return reduce(DataFrame.unionByName, [ng.context_counts(counts) for counts in ng.ngram_counts_by_order(train)])


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(token): distinct train tokens."""
    return ng.vocabulary(_train(spark, tables_dir))


def candidate_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(token_index, token): vocabulary plus the end mark, in code-point order."""
    return ng.candidate_tokens(ng.vocabulary(_train(spark, tables_dir)))


def import_text_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, code): the corpus written as plain text, loaded from there and stored as a table."""
    run = new_run_dir(spark, "text-corpus")
    read_token_lines_table(spark, tables_dir).orderBy("line_id").select("line").write.text(f"{run}/text")
    keep_file_order(spark, f"{run}/text")
    return materialize(read_text_corpus(spark, f"{run}/text"), f"{run}/corpus")
