"""Files whose order matters, and the current state of repositories, against plain Python."""

import re

import pandas as pd
import pytest

from codegram.plans import mining_jobs, token_jobs


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_text_corpus_keeps_line_places(spark, tables):
    lines = pd.read_parquet(f"{tables}/token_lines.parquet").sort_values("line_id").line
    every = re.split(r"\r\n|\r|\n", "".join(line + "\n" for line in lines))[:-1]
    expected = {k: line.strip() for k, line in enumerate(every) if line.strip()}
    assert {r["line_id"]: r["code"] for r in token_jobs.import_text_corpus(spark, tables).collect()} == expected


def test_repo_list_keeps_order_and_names(spark, tables):
    names = pd.read_parquet(f"{tables}/repo_manifest.parquet").sort_values("repo_ord").name
    expected = [(k, n or None, f"https://www.github.com/{n}" if n else None) for k, n in enumerate(names)]
    assert sorted(tuple(r) for r in mining_jobs.import_repo_list(spark, tables).collect()) == expected


def test_current_sources(spark, tables):
    files = pd.read_parquet(f"{tables}/commit_files.parquet")
    files = files[files.branch == "master"].drop_duplicates("rev_id")
    expected = {}
    for (repo, path), own in files.groupby(["repo_ord", "file_path"]):
        last = own.sort_values(["commit_ord", "file_ord", "rev_id"]).iloc[-1]
        if last.file_name.endswith(".java") and last.source:
            expected[repo, path] = (last.rev_id, last.source, len(own))
    found = mining_jobs.current_java_sources(spark, tables).collect()
    assert {(r["repo_ord"], r["file_path"]): (r["rev_id"], r["source"], r["revisions"]) for r in found} == expected
    assert len(found) == len(expected)
