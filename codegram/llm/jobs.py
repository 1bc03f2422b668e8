"""Jobs that apply the corpus operators to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codegram.llm import secrets
from codegram.llm.decontaminate import benchmark_matches
from codegram.llm.html_text import extract_text
from codegram.llm.infill import fill_in_middle, restore
from codegram.llm.long_repeats import remove_long_repeats
from codegram.llm.mixing import mix_sources
from codegram.llm.near_dups import near_duplicate_groups
from codegram.llm.repetition import repetition_report
from codegram.llm.search import build_index, search
from codegram.llm.tables import Work, broadcast_up_to
from codegram.llm.token_counts import read_ranked_vocabulary, token_counts
from codegram.llm.token_files import read_token_file, write_token_file
from codegram.llm.toxicity import toxicity_scores, train
from codegram.llm.web_archive import read_archive, resolve_revisits, write_archive
from codegram.session import new_run_dir
from codegram.sources.tables import read_table

END_ID = 2
BROADCAST_BYTES = 1 << 25


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repetition_report(docs).drop("text")


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document, on three-word shingles at 85 percent."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicate_groups(docs, width=3, percent=85)


def secrets_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of the basic ones."""
    docs = read_table(spark, tables_dir, "documents")
    ledger = f"{new_run_dir(spark, 'secret-ledger')}/findings"
    found = secrets.scan_versions(docs, ledger, path="doc_id")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in secrets.BASE_KINDS]
    counts = [
        (F.size(kinds) - rest).cast("long").alias(f"n_{kind}")
        for kind, rest in zip(secrets.BASE_KINDS, counts, strict=True)
    ]
    spans = F.col("spans")
    base = secrets.spans_text(spans, secrets.BASE_KINDS)
    return found.select(
        "doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), secrets.spans_text(spans).alias("spans"), "blob"
    )


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_places(spark: SparkSession, docs: DataFrame, order: Column | None = None) -> DataFrame:
    """Write ``docs`` as one token file; return each document's place and checksum as read back."""
    path = f"{new_run_dir(spark, 'token-file')}/segments"
    write_token_file(docs, path, tokenizer_file("word_bpe_49k.json"), END_ID, order=order)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_file_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and checksum of every document in the token file of ``documents``."""
    return token_places(spark, read_table(spark, tables_dir, "documents"))


def benchmark_items_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items occur in which documents, and where."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return benchmark_matches(docs, benchmark)


def mixture_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training order of all documents: one row for each use of a document in the mix."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")


def token_counts_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts(docs, read_ranked_vocabulary(tokenizer_file("byte_bpe_50k.tiktoken")))


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labelled ones."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    marked = labels.where(~held_out & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = train(docs.select("doc_id", "text").join(broadcast_up_to(marked, BROADCAST_BYTES), "doc_id"))
    scores = toxicity_scores(docs, model)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))


def long_repeats_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats strings of 200 bytes, and a digest of what stays."""
    found = remove_long_repeats(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def documents_for_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by its words."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    index = build_index(docs, f"{new_run_dir(spark, 'search-index')}/lists")
    return search(index, benchmark)


def archive_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as a web archive and return each page's record as read back."""
    work = Work(spark, "page-archive")
    path = f"{work.path}/archive"
    write_archive(read_table(spark, tables_dir, "pages"), path)
    records = resolve_revisits(work.keep(read_archive(spark, path).drop("payload")))
    return records.select(
        F.col("key").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def infill_texts_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for filling gaps, with digests of the result and of the text rebuilt from it."""
    found = restore(fill_in_middle(read_table(spark, tables_dir, "documents")))
    digests = [F.sha2(column, 256).alias(f"{column}_sha256") for column in ("output", "restored")]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
