"""Every job with reference SQL is compared with it, on the small scale and on the odd tables."""

import pytest

from codegram.plans import method_jobs as mj
from codegram.plans import mining_jobs as mn
from codegram.plans import model_jobs as md
from codegram.plans import oracles as sql
from codegram.plans import token_jobs as tj
from codegram.streaming import incremental as inc
from compare import compare

CASES = {
    "dedup_exact": (mj.dedup_exact, sql.DEDUP_EXACT),
    "filter_ascii": (mj.filter_ascii, sql.FILTER_ASCII),
    "filter_length_outliers": (mj.filter_length_outliers, sql.FILTER_LENGTH_OUTLIERS),
    "filter_accessors": (mj.filter_accessors, sql.FILTER_ACCESSORS),
    "normalize_whitespace": (mj.normalize_whitespace, sql.NORMALIZE_WHITESPACE),
    "clean_methods_corpus": (mj.clean_methods_corpus, sql.CLEAN_METHODS_CORPUS),
    "cleaning_funnel": (mj.cleaning_funnel, sql.CLEANING_FUNNEL),
    "methods_per_repo_cleaned": (mj.methods_per_repo_cleaned, sql.METHODS_PER_REPO_CLEANED),
    "duplicate_code_groups": (mj.duplicate_code_groups, sql.DUPLICATE_CODE_GROUPS),
    "tokenize_whitespace": (tj.tokenize_whitespace, sql.TOKENIZE_WHITESPACE),
    "token_count_summary": (tj.token_count_summary, sql.TOKEN_COUNT_SUMMARY),
    "read_token_lines": (tj.read_token_lines, sql.READ_TOKEN_LINES),
    "seeded_shuffle": (tj.seeded_shuffle, sql.SEEDED_SHUFFLE),
    "split_corpus": (tj.split_corpus, sql.SPLIT_CORPUS),
    "split_corpus_notebook_rule": (tj.split_corpus_notebook_rule, sql.SPLIT_CORPUS_NOTEBOOK_RULE),
    "split_sizes": (tj.split_sizes, sql.SPLIT_SIZES),
    "padded_ngrams": (tj.padded_ngrams, sql.PADDED_NGRAMS),
    "ngram_counts": (tj.ngram_counts, sql.NGRAM_COUNTS),
    "context_counts": (tj.context_counts, sql.CONTEXT_COUNTS),
    "vocabulary": (tj.vocabulary, sql.VOCABULARY),
    "candidate_tokens": (tj.candidate_tokens, sql.CANDIDATE_TOKENS),
    "ngram_probability": (md.ngram_probability, sql.NGRAM_PROBABILITY),
    "train_select_order_tokens": (md.train_select_order_tokens, sql.TRAIN_SELECT_ORDER_TOKENS),
    "evaluate_in_sample_tokens": (md.evaluate_in_sample_tokens, sql.EVALUATE_IN_SAMPLE_TOKENS),
    "best_order": (md.best_order, sql.BEST_ORDER),
    "test_split_perplexity": (md.test_split_perplexity, sql.TEST_SPLIT_PERPLEXITY),
    "completion_prompts": (md.completion_prompts, sql.COMPLETION_PROMPTS),
    "token_lines_to_csv": (md.token_lines_to_csv, sql.TOKEN_LINES_TO_CSV),
    "methods_csv_round_trip": (md.methods_csv_round_trip, sql.METHODS_CSV_ROUND_TRIP),
    "append_methods_csv": (md.append_methods_csv, sql.APPEND_METHODS_CSV),
    "read_repo_manifest": (mn.read_repo_manifest, sql.READ_REPO_MANIFEST),
    "first_repos": (mn.first_repos, sql.FIRST_REPOS),
    "repo_urls": (mn.repo_urls, sql.REPO_URLS),
    "commit_links": (mn.commit_links, sql.COMMIT_LINKS),
    "filter_java_files": (mn.filter_java_files, sql.FILTER_JAVA_FILES),
    "scan_master_history": (mn.scan_master_history, sql.SCAN_MASTER_HISTORY),
    "dedup_redelivered_revisions": (mn.dedup_redelivered_revisions, sql.DEDUP_REDELIVERED_REVISIONS),
    "quarantine_revisions": (mn.quarantine_revisions, sql.QUARANTINE_REVISIONS),
    "revision_counts_per_repo": (mn.revision_counts_per_repo, sql.REVISION_COUNTS_PER_REPO),
    "commit_history_summary": (mn.commit_history_summary, sql.COMMIT_HISTORY_SUMMARY),
    "stream_ingest_revisions": (inc.stream_ingest_revisions_job, sql.STREAM_INGEST_REVISIONS),
    "stream_dedup_methods": (inc.stream_dedup_methods_job, sql.DEDUP_EXACT),
    "update_ngram_counts_incremental": (inc.update_ngram_counts_job, sql.UPDATE_NGRAM_COUNTS_INCREMENTAL),
}

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, data_dir, name, scale):
    job, query = CASES[name]
    tables = f"{data_dir}/{scale}"
    ok, message = compare(job(spark, tables), tables, query)
    assert ok, message
