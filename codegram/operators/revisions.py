"""Checks and selections over repository history and file revisions.

A restarted miner appends whole revisions again, so every count here is
taken over distinct ``rev_id``: each aggregation first collapses a revision's
copies (partial aggregation makes that cheap), then counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GITHUB = "https://www.github.com/"
FIRST_REPOS = 20
MASTER = "master"


def repo_urls(manifest: DataFrame) -> DataFrame:
    """(repo_ord, url): the web address of each listed name, exactly as stored."""
    return manifest.select("repo_ord", F.concat(F.lit(GITHUB), F.col("name")).alias("url"))


def read_repo_manifest(manifest: DataFrame) -> DataFrame:
    """(repo_ord, repo): every listed row, names untouched."""
    return manifest.select("repo_ord", F.col("name").alias("repo"))


def first_repos(manifest: DataFrame, limit: int | None = FIRST_REPOS) -> DataFrame:
    """(repo_ord, repo) of the ``limit`` first listed rows (a top-k, not a sample), or of all if None."""
    repos = read_repo_manifest(manifest)
    return repos if limit is None else F.broadcast(repos.orderBy("repo_ord").limit(limit))


def commit_link(repo: Column, commit_hash: Column) -> Column:
    return F.concat(F.lit(GITHUB), repo, F.lit("/commit/"), commit_hash)


def is_java_with_source(file_name: Column, source: Column) -> Column:
    return file_name.endswith(".java") & source.isNotNull() & (F.length(source) > 0)


def distinct_revisions(files: DataFrame, *columns: str) -> DataFrame:
    """One row per rev_id with the given columns (all copies of a revision are equal)."""
    return files.groupBy("rev_id").agg(*[F.any_value(c).alias(c) for c in columns if c != "rev_id"])


def commit_links(files: DataFrame) -> DataFrame:
    """(rev_id, commit_link) per distinct revision."""
    return distinct_revisions(
        files.select("rev_id", commit_link(F.col("repo"), F.col("commit_hash")).alias("commit_link")), "commit_link"
    )


def filter_java_files(files: DataFrame) -> DataFrame:
    """Distinct revisions of '.java' files with non-empty source.

    The source column is only tested, never carried, so the dedup shuffle
    moves narrow rows.
    """
    java = files.where(is_java_with_source(F.col("file_name"), F.col("source")))
    return distinct_revisions(
        java.select("rev_id", "repo_ord", "commit_ord", "file_ord", "file_name"),
        "repo_ord",
        "commit_ord",
        "file_ord",
        "file_name",
    )


def dedup_redelivered_revisions(files: DataFrame) -> DataFrame:
    """One row per rev_id with its values and ``copies``, the deliveries seen."""
    return files.groupBy("rev_id").agg(
        F.any_value("commit_id").alias("commit_id"),
        F.any_value("repo_ord").alias("repo_ord"),
        F.any_value("file_path").alias("file_path"),
        F.any_value("change_type").alias("change_type"),
        F.any_value("mined_at").alias("mined_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def revision_status(files: DataFrame) -> DataFrame:
    """(rev_id, status, repeats): 'not_java', 'no_source' or 'ok' per revision."""
    status = (
        F.when(~F.col("file_name").endswith(".java"), F.lit("not_java"))
        .when(F.col("source").isNull() | (F.length("source") == 0), F.lit("no_source"))
        .otherwise(F.lit("ok"))
    )
    return (
        files.select("rev_id", status.alias("status"))
        .groupBy("rev_id")
        .agg(F.any_value("status").alias("status"), (F.count(F.lit(1)) - 1).alias("repeats"))
    )


def revision_counts_per_repo(files: DataFrame) -> DataFrame:
    """(repo_ord, delivered, revisions, java, deleted) per repository."""
    per_rev = files.groupBy("rev_id").agg(
        F.any_value("repo_ord").alias("repo_ord"),
        F.count(F.lit(1)).alias("_copies"),
        F.max(is_java_with_source(F.col("file_name"), F.col("source")).cast("int")).alias("_java"),
        F.max((F.col("change_type") == "DELETE").cast("int")).alias("_deleted"),
    )
    return per_rev.groupBy("repo_ord").agg(
        F.sum("_copies").cast("long").alias("delivered"),
        F.count(F.lit(1)).alias("revisions"),
        F.sum("_java").cast("long").alias("java"),
        F.sum("_deleted").cast("long").alias("deleted"),
    )


def commit_history_summary(manifest: DataFrame, commits: DataFrame, limit: int = FIRST_REPOS, branch: str = MASTER) -> DataFrame:
    """Per first-listed repository: commits, merges, files changed, first and last commit time."""
    repos = first_repos(manifest, limit).select("repo_ord")
    on_branch = commits.where(F.col("branch") == branch).join(F.broadcast(repos), "repo_ord")
    return on_branch.groupBy("repo_ord").agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_if(F.size("parent_hashes") >= 2).alias("merges"),
        F.sum("files_changed").cast("long").alias("files_changed"),
        F.min("committed_at").alias("first_commit"),
        F.max("committed_at").alias("last_commit"),
    )


def scan_history(
    manifest: DataFrame, files: DataFrame, limit: int = FIRST_REPOS, branch: str | None = MASTER, columns: tuple[str, ...] = ()
) -> DataFrame:
    """Distinct revisions of the first listed repositories on ``branch`` (any when None).

    The repository list is at most ``limit`` rows and is broadcast; the branch
    test is pushed to the Parquet scan.
    """
    repos = first_repos(manifest, limit).select("repo_ord")
    rows = files if branch is None else files.where(F.col("branch") == branch)
    rows = rows.join(F.broadcast(repos), "repo_ord")
    keep = ("repo_ord", "commit_ord", "file_ord", "file_name") + tuple(c for c in columns if c not in ("rev_id",))
    keep = tuple(dict.fromkeys(keep))
    return distinct_revisions(rows.select("rev_id", *keep), *keep)


def number_in_order(df: DataFrame, order_cols: list[str], out_col: str) -> DataFrame:
    """Add a 0-based position in the order of ``order_cols`` (a unique key).

    Range-partitions on the key (the partitioner samples, so a repository
    holding a third of the rows spreads over many ranges), sorts within
    ranges and checkpoints to fix the layout.  Positions come from partition
    offsets (one row per partition) plus ``monotonically_increasing_id``
    within the partition; no task holds more than one range.
    """
    from codegram.session import work_root

    work_root(df.sparkSession)
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    with_pos = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    sizes = with_pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return with_pos.join(F.broadcast(offsets), "_part").withColumn(out_col, (F.col("_off") + local).cast("long")).drop(
        "_part", "_mono", "_off"
    )


def current_sources(files: DataFrame, branch: str = MASTER) -> DataFrame:
    """The last revision of each Java file on a branch that still has source, and how many revisions it had.

    Only keys are compared to find the last revision; sources are fetched for
    those alone.
    """
    own = files.where(F.col("branch") == branch)
    last = F.max(F.struct("commit_ord", "file_ord", "rev_id"))["rev_id"]
    files_now = own.groupBy("repo_ord", "file_path").agg(
        last.alias("rev_id"), F.count_distinct("rev_id").alias("revisions")
    )
    java = own.where(is_java_with_source(F.col("file_name"), F.col("source")))
    found = java.join(files_now.select("rev_id", "revisions"), "rev_id").dropDuplicates(["rev_id"])
    return found.select("repo_ord", "file_path", "rev_id", "commit_hash", "file_name", "source", "revisions")
