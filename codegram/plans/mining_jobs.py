"""Jobs over the repository list, commit history and file revisions.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegram.operators import mine as mn
from codegram.operators import revisions as rv
from codegram.operators.tokens import spread
from codegram.session import materialize, new_run_dir, work_root
from codegram.sources import csv_io
from codegram.sources.listings import read_repo_list
from codegram.sources.tables import read_commit_files, read_commits, read_manifest, read_methods


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_commit_files(spark, tables_dir))


def read_repo_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(repo_ord, repo): every listed name as stored."""
    return rv.read_repo_manifest(read_manifest(spark, tables_dir))


def first_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(repo_ord, repo) of the first 20 listed rows."""
    return rv.first_repos(read_manifest(spark, tables_dir))


def repo_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(repo_ord, url) the miner clones from."""
    return rv.repo_urls(read_manifest(spark, tables_dir))


def commit_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(rev_id, commit_link) per distinct revision."""
    return rv.commit_links(_files(spark, tables_dir).select("rev_id", "repo", "commit_hash"))


def filter_java_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(rev_id, repo_ord, commit_ord, file_ord, file_name) of Java files with source."""
    return rv.filter_java_files(_files(spark, tables_dir))


def scan_master_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(seq, rev_id, repo_ord, commit_ord, file_ord, file_name) on master of the first 20 repositories."""
    revs = rv.scan_history(read_manifest(spark, tables_dir), _files(spark, tables_dir))
    numbered = rv.number_in_order(revs, ["repo_ord", "commit_ord", "file_ord", "rev_id"], "seq")
    return numbered.select("seq", "rev_id", "repo_ord", "commit_ord", "file_ord", "file_name")


def dedup_redelivered_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per revision with its copy count, written as a table and read back."""
    path = new_run_dir(spark, "revisions") + "/deduplicated"
    rv.dedup_redelivered_revisions(_files(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(rev_id, status, repeats); 'ok' revisions go to a valid table, the rest to quarantine."""
    run = new_run_dir(spark, "quarantine")
    files = _files(spark, tables_dir)
    status = materialize(rv.revision_status(files), f"{run}/status")
    for name, test in (("valid", "status = 'ok'"), ("quarantine", "status != 'ok'")):
        chosen = status.where(test)
        files.join(chosen, "rev_id").dropDuplicates(["rev_id"]).write.parquet(f"{run}/{name}")
    valid, quarantine = (spark.read.parquet(f"{run}/{name}") for name in ("valid", "quarantine"))
    return valid.unionByName(quarantine).select("rev_id", "status", "repeats")


def revision_counts_per_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(repo_ord, delivered, revisions, java, deleted)."""
    return rv.revision_counts_per_repo(_files(spark, tables_dir))


def commit_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits, merges, files changed and time span per first-listed repository on master."""
    return rv.commit_history_summary(read_manifest(spark, tables_dir), read_commits(spark, tables_dir))


def extract_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(rev_id, method_ord, method_name, code, error) for every Java revision with source."""
    revs = mn.java_revisions(_files(spark, tables_dir))
    return mn.extract_methods(revs, spread=False)


def extraction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Methods per revision, per repository and overall."""
    return mn.extraction_counts(_files(spark, tables_dir))


def extraction_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(rev_id, repo_ord, repo, commit_hash, file_path, source_chars, reason) per rejected Java revision."""
    return mn.extraction_rejects(_files(spark, tables_dir))


def extraction_rejects_per_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(repo_ord, repo, java_revisions, rejected, reason, revisions): rejects per repository and reason."""
    work_root(spark)
    files = _files(spark, tables_dir)
    rejects = mn.extraction_rejects(files).checkpoint(eager=True)
    return mn.rejects_per_repo(files, rejects)


def mine_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method table of the first 20 repositories' master history, written as CSV and parquet."""
    run = new_run_dir(spark, "mined")
    mined = mn.mine_methods(read_manifest(spark, tables_dir), _files(spark, tables_dir))
    mined.write.mode("overwrite").parquet(f"{run}/methods")
    table = spark.read.parquet(f"{run}/methods")
    csv_io.write_methods_csv(table, f"{run}/methods_csv")
    return table


def mine_methods_with_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Methods of every branch of every listed repository, appended one repository at a time to one CSV folder with a branch column."""
    run = new_run_dir(spark, "mined_branches")
    mined = mn.mine_methods(read_manifest(spark, tables_dir), _files(spark, tables_dir), limit=None, branch=None)
    mined = mined.checkpoint(eager=True)
    folder = f"{run}/methods_csv"
    csv_io.append_by_repository(mined, folder, with_branch=True, order="method_id")
    return csv_io.read_methods_csv(spark, folder, with_branch=True)


def mine_methods_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume mining: extract only revisions absent from the methods table and append them.

    Progress (the mined revision keys) is recorded beside the output, so a
    second run over the same input appends nothing.
    """
    run = new_run_dir(spark, "mined_incremental")
    done = read_methods(spark, tables_dir, "repo_ord", "commit_hash", "file_name", "method_name", "code")
    return mn.mine_incremental(read_manifest(spark, tables_dir), _files(spark, tables_dir), done, run)


def import_repo_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(position, repo, url) of the repository list, written as CSV and read from there."""
    path = f"{new_run_dir(spark, 'repo-list')}/repositories_csv"
    listed = read_manifest(spark, tables_dir).orderBy("repo_ord").select("stars", "name", "default_branch")
    csv_io.write_csv(listed, path)
    return read_repo_list(spark, path)


def current_java_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Java files on master as they are now, stored as a table that the miner can read."""
    path = f"{new_run_dir(spark, 'current-sources')}/sources"
    return materialize(rv.current_sources(read_commit_files(spark, tables_dir)), path)


def mine_method_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every method on master once, with the commit that wrote it, stored as a table."""
    path = f"{new_run_dir(spark, 'method-versions')}/versions"
    return materialize(mn.method_versions(_files(spark, tables_dir)), path)
