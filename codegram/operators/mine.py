"""Method mining: file revisions to a method table with provenance.

Extraction is the one per-file step that needs imperative code (a token
scanner, :mod:`codegram.operators.javascan`); it runs in ``mapInPandas`` over
Arrow batches of (rev_id, source), after the revisions are filtered to Java
files with source, deduplicated and spread over tasks.  Everything around it
(selection, dedup, numbering, links, counts, appends) is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codegram.functions.hashing import wide_key
from codegram.operators import javascan
from codegram.operators import revisions as rv
from codegram.operators.javascan import Rejected, method_spans
from codegram.sources.tables import read_if_written

#: Files that a Python worker holds at a time, whatever the size of its task.
BATCH_FILES = 500
METHOD_SCHEMA = "method_ord int, method_name string, code string, error string"

# The scanner is plain Python on the standard library.  Pickling its module by
# value sends it with each task, so executors run it without an installed copy
# of this package.
cloudpickle.register_pickle_by_value(javascan)


def _extract_batches(span: str, carry: tuple[str, ...], keep_all: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row, source in enumerate(pdf["source"]):
                try:
                    found = [(row, *method, None) for method in method_spans(source, span)]
                except Rejected as err:
                    found = [(row, None, None, None, str(err))]
                except RecursionError:
                    found = [(row, None, None, None, "nesting too deep")]
                out += found or [(row, None, None, None, None)] * keep_all
            methods = pd.DataFrame(out, columns=["_row", "method_ord", "method_name", "code", "error"])
            own = pdf[["rev_id", *carry]].iloc[methods.pop("_row").astype("int64")].reset_index(drop=True)
            yield pd.concat([own, methods.astype({"method_ord": "Int32"})], axis=1)

    return run


def extract_methods(
    revisions: DataFrame,
    span: str = "whole",
    partitions: int | None = None,
    spread: bool = True,
    carry: tuple[str, ...] = (),
    keep_all: bool = False,
) -> DataFrame:
    """(rev_id, carry..., method_ord, method_name, code, error) per method, or one error row per rejected file.

    ``revisions`` holds (rev_id, source, carry...), one row per revision.  The
    ``carry`` columns go through the scanner with the source, so that no later
    join has to fetch them; they aren't null.  With ``keep_all`` a file without
    methods gives a row too, with neither a method nor an error.  With
    ``spread`` the rows are round-robined first so that a hot repository or
    a few huge files do not pile into the tasks that happened to read them;
    input from :func:`java_revisions` is already spread by its dedup shuffle
    and is scanned where it lies.  The session's Arrow batch size is set to
    ``BATCH_FILES``, as batches of thousands of whole files, with the methods
    found in them, take gigabytes in every worker.
    """
    if span not in ("whole", "lines"):
        raise ValueError("span must be 'whole' or 'lines'")
    src = revisions.select("rev_id", *carry, "source")
    if spread:
        src = src.repartition(partitions or scan_partitions(revisions.sparkSession))
    revisions.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_FILES)
    carried = "".join(f"{name} {src.schema[name].dataType.simpleString()}, " for name in carry)
    return src.mapInPandas(_extract_batches(span, carry, keep_all), f"rev_id long, {carried}{METHOD_SCHEMA}")


def scan_partitions(spark) -> int:
    """Tasks for the scanner: the shuffle setting, and at least two per core."""
    try:
        configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        configured = 0
    return max(configured, spark.sparkContext.defaultParallelism * 2)


def java_revisions(files: DataFrame, *columns: str, partitions: int | None = None) -> DataFrame:
    """Distinct revisions of Java files with source: (rev_id, source, columns...).

    One shuffle does both the dedup and the spreading: rows move once, hashed
    on rev_id (unique per revision, so a hot repository spreads evenly), and
    the per-revision aggregation runs on that partitioning without a second
    exchange.  The scanner then reads the revisions where they lie.
    """
    java = files.where(rv.is_java_with_source(F.col("file_name"), F.col("source")))
    spread = java.select("rev_id", "source", *columns).repartition(
        partitions or scan_partitions(files.sparkSession), "rev_id"
    )
    return rv.distinct_revisions(spread, "source", *columns)


def extraction_rejects(files: DataFrame) -> DataFrame:
    """(rev_id, repo_ord, repo, commit_hash, file_path, source_chars, reason) per rejected revision.

    The Java revisions with source that the scanner could not split into
    methods (unterminated literal or comment, unbalanced brackets, no type
    declaration, nesting too deep), each once, with the scanner's reason.
    """
    carry = ("repo_ord", "repo", "commit_hash", "file_path")
    revs = java_revisions(files, *carry).withColumn("source_chars", F.length("source"))
    found = extract_methods(revs, spread=False, carry=(*carry, "source_chars"))
    return found.where(F.col("error").isNotNull()).select("rev_id", *carry, "source_chars", F.col("error").alias("reason"))


def rejects_per_repo(files: DataFrame, rejects: DataFrame) -> DataFrame:
    """(repo_ord, repo, java_revisions, rejected, reason, revisions) per repository and reason.

    ``java_revisions`` and ``rejected`` are the repository's totals, repeated
    on each of its reason rows, so a reader sees each reason's share.
    """
    java = rv.filter_java_files(files).groupBy("repo_ord").agg(F.count(F.lit(1)).alias("java_revisions"))
    by_reason = rejects.groupBy("repo_ord", "reason").agg(
        F.any_value("repo").alias("repo"), F.count(F.lit(1)).alias("revisions")
    )
    totals = by_reason.groupBy("repo_ord").agg(F.sum("revisions").alias("rejected"))
    return by_reason.join(totals, "repo_ord").join(java, "repo_ord", "left").select(
        "repo_ord",
        "repo",
        F.coalesce("java_revisions", F.lit(0)).cast("long").alias("java_revisions"),
        F.col("rejected").cast("long").alias("rejected"),
        "reason",
        F.col("revisions").cast("long").alias("revisions"),
    )


def extraction_counts(files: DataFrame) -> DataFrame:
    """Methods found per revision, per repository and overall; zeros included.

    (level, repo_ord, rev_id, revisions, rejected, methods) with level
    'revision', 'repository' or 'overall'.
    """
    found = extract_methods(java_revisions(files, "repo_ord"), spread=False, carry=("repo_ord",), keep_all=True)
    per_rev = found.groupBy("repo_ord", "rev_id").agg(
        F.count("method_ord").alias("methods"), F.max(F.col("error").isNotNull().cast("long")).alias("rejected")
    )
    levels = [[F.col("repo_ord"), F.col("rev_id")], [F.col("repo_ord")], []]
    level = F.when(F.grouping("repo_ord") == 1, "overall").when(F.grouping("rev_id") == 1, "repository")
    counted = per_rev.groupingSets(levels, "repo_ord", "rev_id").agg(
        level.otherwise("revision").alias("level"),
        F.count("methods").alias("revisions"),
        F.coalesce(F.sum("rejected"), F.lit(0)).alias("rejected"),
        F.coalesce(F.sum("methods"), F.lit(0)).alias("methods"),
    )
    return counted.select("level", "repo_ord", "rev_id", "revisions", "rejected", "methods")


def mine_methods(
    manifest: DataFrame,
    files: DataFrame,
    limit: int | None = rv.FIRST_REPOS,
    branch: str | None = rv.MASTER,
    span: str = "whole",
) -> DataFrame:
    """Method table of the first listed repositories' history on ``branch`` (None: all of either).

    (method_id, repo_ord, branch, commit_hash, file_name, method_name, code,
    commit_link); method_id follows (repo_ord, commit_ord, file_ord, rev_id,
    method_ord), the order a history walker writes rows in.  The link uses
    the listed name, as the walker clones from it.
    """
    repos = rv.first_repos(manifest, limit)
    rows = files if branch is None else files.where(F.col("branch") == branch)
    rows = rows.join(repos.select("repo_ord"), "repo_ord")
    carry = ("repo_ord", "branch", "commit_ord", "file_ord", "commit_hash", "file_name")
    found = extract_methods(java_revisions(rows, *carry), span, spread=False, carry=carry)
    joined = found.where(F.col("error").isNull()).join(repos, "repo_ord")
    numbered = rv.number_in_order(
        joined.select(
            "repo_ord", "commit_ord", "file_ord", "rev_id", "method_ord", "branch", "commit_hash", "file_name",
            "method_name", "code", rv.commit_link(F.col("repo"), F.col("commit_hash")).alias("commit_link"),
        ),
        ["repo_ord", "commit_ord", "file_ord", "rev_id", "method_ord"],
        "method_id",
    )
    return numbered.select(
        "method_id", "repo_ord", "branch", "commit_hash", "file_name", "method_name", "code", "commit_link", "rev_id"
    )


def method_versions(files: DataFrame, branch: str = rv.MASTER) -> DataFrame:
    """Each version of a method once, with the first and last revision of its file that hold it.

    (repo_ord, file_path, method_name, code, first_rev_id, last_rev_id,
    revisions, commit_link).  Code has LF line ends and is otherwise compared
    exactly, by its hash.  A version that vanishes and comes back is one row.
    """
    carry = ("repo_ord", "file_path", "commit_ord", "file_ord", "repo", "commit_hash")
    revs = java_revisions(files.where(F.col("branch") == branch), *carry)
    found = extract_methods(revs, spread=False, carry=carry).where(F.col("error").isNull())
    code = F.regexp_replace("code", "\r\n?", "\n")
    place = F.struct("commit_ord", "file_ord", "rev_id", rv.commit_link(F.col("repo"), F.col("commit_hash")).alias("link"))
    found = found.select("repo_ord", "file_path", "method_name", code.alias("code"), "rev_id", place.alias("place"))
    versions = found.groupBy("repo_ord", "file_path", "method_name", wide_key(F.col("code")).alias("_key")).agg(
        F.any_value("code").alias("code"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.count_distinct("rev_id").alias("revisions"),
    )
    return versions.select(
        "repo_ord", "file_path", "method_name", "code",
        F.col("first.rev_id").alias("first_rev_id"), F.col("last.rev_id").alias("last_rev_id"),
        "revisions", F.col("first.link").alias("commit_link"),
    )


def _method_identity() -> Column:
    """A digest of a method's name and text that white space doesn't change."""
    return F.sha2(F.concat_ws("\n", "method_name", F.regexp_replace("code", r"\s+", "")), 256)


def mine_incremental(
    manifest: DataFrame,
    files: DataFrame,
    mined: DataFrame,
    out_dir: str,
    limit: int | None = None,
    branch: str | None = None,
    span: str = "whole",
) -> DataFrame:
    """Append methods of revisions not yet mined to ``out_dir``; return the appended rows.

    ``mined`` is earlier output: repo_ord, commit_hash, file_name, method_name
    and code.  It settles a revision whose base name is the only one of its
    commit.  Where files of one commit share a base name, all are scanned and
    only methods that ``mined`` lacks are appended.  Revisions found in
    ``out_dir/methods`` (appended by an earlier, possibly interrupted, run) or
    in ``out_dir/progress`` are left out.  Methods are appended before
    progress, so a stop between the two writes repeats no method.
    """
    spark = manifest.sparkSession
    repos = rv.first_repos(manifest, limit)
    rows = files if branch is None else files.where(F.col("branch") == branch)
    rows = rows.join(repos.select("repo_ord"), "repo_ord")
    carry = ("repo_ord", "branch", "commit_ord", "file_ord", "commit_hash", "file_name")
    revs = java_revisions(rows, *carry)
    name = ["repo_ord", "commit_hash", "file_name"]
    keys = files.where(rv.is_java_with_source(F.col("file_name"), F.col("source"))).select("rev_id", *name).distinct()
    settled = keys.groupBy(*name).agg(F.count("*").alias("files")).where("files = 1")
    settled = settled.join(mined.select(*name).distinct(), name, "left_semi")
    fresh = revs.join(settled, name, "left_anti")
    for sub in ("methods", "progress"):
        seen = read_if_written(spark, f"{out_dir}/{sub}")
        if seen is not None:
            fresh = fresh.join(seen.select("rev_id").distinct(), "rev_id", "left_anti")
    fresh = fresh.checkpoint(eager=True)
    found = extract_methods(fresh, span, spread=False, carry=carry).where(F.col("error").isNull())
    new_rows = found.join(repos, "repo_ord").select(
        "rev_id", "method_ord", "repo_ord", "branch", "commit_hash", "file_name", "method_name", "code",
        rv.commit_link(F.col("repo"), F.col("commit_hash")).alias("commit_link"),
    )
    known = mined.select(*name, _method_identity().alias("identity")).distinct()
    new_rows = new_rows.withColumn("identity", _method_identity()).join(known, [*name, "identity"], "left_anti")
    new_rows.drop("identity").write.mode("append").parquet(f"{out_dir}/methods")
    fresh.select("rev_id").write.mode("append").parquet(f"{out_dir}/progress")
    return spark.read.parquet(f"{out_dir}/methods")
