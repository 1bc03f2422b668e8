"""Jobs over the mined methods table ``methods``.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs
that must leave a table behind write it under the session's work folder and
return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegram.operators import clean as cl
from codegram.operators import score
from codegram.operators import tokens as tk
from codegram.operators import ngrams as ng
from codegram.functions.javalex import java_tokens, strip_java_comments
from codegram.functions.text import collapse_ws
from codegram.plans import experiment as ex
from codegram.session import materialize, new_run_dir
from codegram.sources.tables import read_methods

#: About how many methods one task splits into tokens.
LEXED_ROWS = 20_000


def methods(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return tk.spread(read_methods(spark, tables_dir, *(columns or ("method_id", "code"))))


def dealt(rows: DataFrame) -> DataFrame:
    """Methods in even tasks of about ``LEXED_ROWS`` at most, as splitting them into tokens takes long."""
    return rows.repartition(max(rows.count() // LEXED_ROWS + 1, rows.sparkSession.sparkContext.defaultParallelism * 2))


def dedup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(method_id, code): the first row of each exact code string."""
    return cl.dedup_exact(methods(spark, tables_dir))


def filter_ascii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(method_id, code) written entirely in ASCII."""
    return cl.filter_ascii(methods(spark, tables_dir))


def filter_length_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(method_id, length, lower_bound, upper_bound) inside the 5..95 percentile band."""
    kept = cl.filter_length_outliers(cl.drop_null_code(methods(spark, tables_dir)))
    return kept.select("method_id", F.col("length").cast("int"), "lower_bound", "upper_bound")


def filter_accessors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(method_id, code) without getter or setter matches."""
    return cl.filter_accessors(methods(spark, tables_dir))


def strip_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(method_id, code, code_no_comments)."""
    return cl.strip_comments(cl.drop_null_code(methods(spark, tables_dir)))


def normalize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(method_id, normalized)."""
    return tk.normalize_whitespace(cl.drop_null_code(methods(spark, tables_dir))).select("method_id", "normalized")


def tokenize_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(method_id, tokens, token_count) of every method with code."""
    return tk.tokenize_code(cl.drop_null_code(methods(spark, tables_dir))).select("method_id", "tokens", "token_count")


def cleaned(spark: SparkSession, tables_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    return cl.clean_corpus(methods(spark, tables_dir, "method_id", "code", *carry), carry=carry)


def clean_methods_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(method_id, code) after the cleaning chain, written as a table and read back."""
    path = new_run_dir(spark, "cleaned") + "/methods"
    cleaned(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left and removed by each stage of the chain."""
    return cl.cleaning_funnel(methods(spark, tables_dir))


def methods_per_repo_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(repo_ord, mined, kept) per repository."""
    all_rows = methods(spark, tables_dir, "method_id", "code", "repo_ord")
    mined = all_rows.groupBy("repo_ord").agg(F.count(F.lit(1)).alias("mined"))
    kept = cl.clean_corpus(all_rows, carry=("repo_ord",)).groupBy("repo_ord").agg(F.count(F.lit(1)).alias("kept"))
    return mined.join(kept, "repo_ord", "left").select(
        "repo_ord", "mined", F.coalesce("kept", F.lit(0)).cast("long").alias("kept")
    )


def duplicate_code_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(first_method_id, copies, repos) for code strings emitted two or more times."""
    rows = cl.drop_null_code(methods(spark, tables_dir, "method_id", "code", "repo_ord"))
    groups = rows.groupBy("code").agg(
        F.min("method_id").alias("first_method_id"),
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("repo_ord").alias("repos"),
    )
    return groups.where(F.col("copies") >= 2).select("first_method_id", "copies", F.col("repos").cast("long"))


def evaluate_in_sample_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, ngrams, vocab_size, perplexity): training perplexity on all methods with code."""
    tokenized = tk.tokenize_code(cl.drop_null_code(dealt(read_methods(spark, tables_dir)))).select("tokens")
    corpus = materialize(tokenized, f"{new_run_dir(spark, 'in-sample-code')}/corpus")
    vocab_size = ng.vocabulary(corpus).count()
    return score.sweep_in_sample(corpus, vocab_size)


def token_count_summary_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of Java tokens per cleaned method."""
    return tk.token_count_summary(tk.tokenize_code(cleaned(spark, tables_dir)))


def strip_comments_then_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(method_id, tokens, token_count): cleaned methods, comments removed, then lexed."""
    df = cleaned(spark, tables_dir)
    tokens = java_tokens(collapse_ws(strip_java_comments(F.col("code"))))
    return df.select("method_id", tokens.alias("tokens")).withColumn("token_count", F.size("tokens"))


def code_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(method_id, tokens): cleaned methods lexed as Java."""
    return tk.tokenize_code(cleaned(spark, tables_dir)).select("method_id", "tokens")


def train_select_order_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-order held-out perplexity of the cleaned, lexed methods, best order marked."""
    return ex.train_select_order(spark, code_corpus(spark, tables_dir), id_col="method_id").sweep
