"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a self-contained query over the input tables registered as
views under their own names (``methods``, ``token_lines``, ``commit_files``,
``commits``, ``repo_manifest``).  They are written for clarity, not speed,
and the tests compare every job with its query.
"""

from __future__ import annotations

# The white-space class of str.isspace(), as an RE2 character-class body.
WS = r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# Getter or setter followed by a block (RE2 has no look-behind, so the
# preceding character is matched instead).
ACCESSOR = rf"(^|[^A-Za-z0-9_])[gs]et[A-Z][A-Za-z0-9_]*\([^\n]*\)[{WS}]*\{{"

NON_ASCII = r"[^\x{00}-\x{7f}]"

TOKEN_CORPUS = rf"""
lines AS (
  SELECT line_id, regexp_replace(line, '\A[{WS}]+|[{WS}]+\z', '', 'g') AS code
  FROM token_lines
),
corpus AS (
  SELECT line_id, code, regexp_extract_all(code, '[^{WS}]+') AS tokens
  FROM lines WHERE code IS NOT NULL AND code <> ''
),
ranked AS (
  SELECT line_id, tokens,
         CAST(row_number() OVER (ORDER BY md5('42:' || CAST(line_id AS VARCHAR)), line_id) - 1 AS BIGINT) AS rank,
         count(*) OVER () AS total
  FROM corpus
),
splits AS (
  SELECT line_id, tokens, rank,
         CASE WHEN rank < (8 * total) // 10 THEN 'train'
              WHEN rank < (9 * total) // 10 THEN 'eval' ELSE 'test' END AS split
  FROM ranked
)"""

ALL_ORDERS_GRAMS = """
orders AS (SELECT CAST(unnest(range(3, 11)) AS INTEGER) AS n),
padded AS (
  SELECT s.line_id, s.split, o.n,
         list_concat(list_transform(range(o.n - 1), lambda x: '<s>'), s.tokens, ['</s>']) AS pad,
         len(s.tokens) AS l
  FROM splits s CROSS JOIN orders o
),
grams AS (
  SELECT line_id, split, n, pos, pad[pos : pos + n - 2] AS context, pad[pos + n - 1] AS token
  FROM (SELECT *, unnest(range(1, l + 2)) AS pos FROM padded)
)"""

SWEEP = f"""
WITH {TOKEN_CORPUS},
{ALL_ORDERS_GRAMS},
counts AS (SELECT n, context, token, count(*) AS c FROM grams WHERE split = 'train' GROUP BY ALL),
ctx AS (SELECT n, context, sum(c) AS cc FROM counts GROUP BY ALL),
vocab AS (SELECT count(DISTINCT t) AS v FROM (SELECT unnest(tokens) AS t FROM splits WHERE split = 'train')),
scored AS (
  SELECT g.n, ln((coalesce(c.c, 0) + 1.0) / (coalesce(x.cc, 0) + (SELECT v FROM vocab))) AS lp
  FROM grams g
  LEFT JOIN counts c ON c.n = g.n AND c.context = g.context AND c.token = g.token
  LEFT JOIN ctx x ON x.n = g.n AND x.context = g.context
  WHERE g.split = 'eval'
),
per_order AS (
  SELECT o.n, CAST(count(s.lp) AS BIGINT) AS eval_ngrams,
         CASE WHEN count(s.lp) > 0 THEN exp(-avg(s.lp)) ELSE CAST('inf' AS DOUBLE) END AS perplexity
  FROM orders o LEFT JOIN scored s ON s.n = o.n GROUP BY o.n
),
sweep AS (
  SELECT n, eval_ngrams, CAST((SELECT v FROM vocab) AS BIGINT) AS vocab_size, perplexity,
         (row_number() OVER (ORDER BY CASE WHEN perplexity < CAST('inf' AS DOUBLE) THEN round(ln(perplexity), 9) END NULLS LAST, n) = 1
          AND perplexity < CAST('inf' AS DOUBLE)) AS is_best
  FROM per_order
)"""

TRAIN_SELECT_ORDER_TOKENS = SWEEP + "\nSELECT n, eval_ngrams, vocab_size, perplexity, is_best FROM sweep"

SAVE_AND_RELOAD_MODEL = SWEEP + "\nSELECT n, perplexity, is_best FROM sweep"

BEST_ORDER = SWEEP + "\nSELECT n, perplexity FROM sweep WHERE is_best"

TEST_SPLIT_PERPLEXITY = SWEEP + """,
best AS (SELECT n, perplexity FROM sweep WHERE is_best),
tested AS (
  SELECT g.n, ln((coalesce(c.c, 0) + 1.0) / (coalesce(x.cc, 0) + (SELECT v FROM vocab))) AS lp
  FROM grams g
  JOIN best b ON b.n = g.n
  LEFT JOIN counts c ON c.n = g.n AND c.context = g.context AND c.token = g.token
  LEFT JOIN ctx x ON x.n = g.n AND x.context = g.context
  WHERE g.split = 'test'
)
SELECT b.n, b.perplexity AS eval_perplexity, CAST(count(t.lp) AS BIGINT) AS test_ngrams,
       CAST((SELECT v FROM vocab) AS BIGINT) AS vocab_size,
       CASE WHEN count(t.lp) > 0 THEN exp(-avg(t.lp)) ELSE CAST('inf' AS DOUBLE) END AS test_perplexity
FROM best b LEFT JOIN tested t ON t.n = b.n
GROUP BY b.n, b.perplexity"""

EVALUATE_IN_SAMPLE_TOKENS = f"""
WITH {TOKEN_CORPUS},
everything AS (SELECT line_id, tokens, rank, 'train' AS split FROM splits),
{ALL_ORDERS_GRAMS.replace("FROM splits s CROSS JOIN", "FROM everything s CROSS JOIN")},
counts AS (SELECT n, context, token, count(*) AS c FROM grams GROUP BY ALL),
ctx AS (SELECT n, context, sum(c) AS cc FROM counts GROUP BY ALL),
vocab AS (SELECT count(DISTINCT t) AS v FROM (SELECT unnest(tokens) AS t FROM corpus)),
scored AS (
  SELECT g.n, ln((c.c + 1.0) / (x.cc + (SELECT v FROM vocab))) AS lp
  FROM grams g
  JOIN counts c ON c.n = g.n AND c.context = g.context AND c.token = g.token
  JOIN ctx x ON x.n = g.n AND x.context = g.context
)
SELECT n, CAST(count(*) AS BIGINT) AS ngrams, CAST((SELECT v FROM vocab) AS BIGINT) AS vocab_size,
       exp(-avg(lp)) AS perplexity
FROM scored GROUP BY n"""

READ_TOKEN_LINES = f"WITH {TOKEN_CORPUS}\nSELECT line_id, code FROM corpus"

TOKEN_LINES_TO_CSV = f"WITH {TOKEN_CORPUS}\nSELECT code FROM corpus"

TOKENIZE_WHITESPACE = f"WITH {TOKEN_CORPUS}\nSELECT line_id, tokens, CAST(len(tokens) AS INTEGER) AS token_count FROM corpus"

TOKEN_COUNT_SUMMARY = f"""
WITH {TOKEN_CORPUS},
c AS (SELECT len(tokens) AS k FROM corpus)
SELECT CAST(count(k) AS BIGINT) AS count, avg(k) AS mean, stddev_samp(k) AS std, CAST(min(k) AS BIGINT) AS min,
       quantile_cont(k, 0.25) AS p25, quantile_cont(k, 0.5) AS p50, quantile_cont(k, 0.75) AS p75,
       CAST(max(k) AS BIGINT) AS max
FROM c"""

SEEDED_SHUFFLE = f"WITH {TOKEN_CORPUS}\nSELECT line_id, rank FROM ranked"

SPLIT_CORPUS = f"WITH {TOKEN_CORPUS}\nSELECT line_id, rank, split FROM splits"

SPLIT_CORPUS_NOTEBOOK_RULE = f"""
WITH {TOKEN_CORPUS}
SELECT line_id,
       CASE WHEN rank < (8 * total) // 10 THEN 'train'
            WHEN rank < (8 * total) // 10 + total // 10 THEN 'eval' ELSE 'test' END AS split
FROM ranked"""

SPLIT_SIZES = f"""
WITH {TOKEN_CORPUS}
SELECT CAST(count(*) FILTER (WHERE split = 'train') AS BIGINT) AS train,
       CAST(count(*) FILTER (WHERE split = 'eval') AS BIGINT) AS eval,
       CAST(count(*) FILTER (WHERE split = 'test') AS BIGINT) AS test
FROM splits"""

PADDED_NGRAMS = f"""
WITH {TOKEN_CORPUS},
padded AS (
  SELECT line_id, list_concat(['<s>', '<s>'], tokens, ['</s>']) AS pad, len(tokens) AS l FROM corpus
)
SELECT line_id, CAST(pos AS INTEGER) AS pos, pad[pos : pos + 1] AS context, pad[pos + 2] AS token
FROM (SELECT *, unnest(range(1, l + 2)) AS pos FROM padded)"""

NGRAM_COUNTS = f"""
WITH {TOKEN_CORPUS},
{ALL_ORDERS_GRAMS}
SELECT n, context, token, CAST(count(*) AS BIGINT) AS ngram_count FROM grams WHERE split = 'train' GROUP BY ALL"""

CONTEXT_COUNTS = f"""
WITH {TOKEN_CORPUS},
{ALL_ORDERS_GRAMS}
SELECT n, context, CAST(count(*) AS BIGINT) AS context_count FROM grams WHERE split = 'train' GROUP BY ALL"""

VOCABULARY = f"""
WITH {TOKEN_CORPUS}
SELECT DISTINCT unnest(tokens) AS token FROM splits WHERE split = 'train'"""

CANDIDATE_TOKENS = f"""
WITH {TOKEN_CORPUS},
cand AS (
  SELECT DISTINCT token FROM (
    SELECT unnest(tokens) AS token FROM splits WHERE split = 'train' UNION ALL SELECT '</s>'
  )
)
SELECT CAST(row_number() OVER (ORDER BY token) - 1 AS BIGINT) AS token_index, token FROM cand"""

NGRAM_PROBABILITY = f"""
WITH {TOKEN_CORPUS},
padded AS (
  SELECT line_id, split, list_concat(['<s>', '<s>'], tokens, ['</s>']) AS pad, len(tokens) AS l FROM splits
),
grams AS (
  SELECT line_id, split, pos, pad[pos : pos + 1] AS context, pad[pos + 2] AS token
  FROM (SELECT *, unnest(range(1, l + 2)) AS pos FROM padded)
),
counts AS (SELECT context, token, count(*) AS c FROM grams WHERE split = 'train' GROUP BY ALL),
ctx AS (SELECT context, sum(c) AS cc FROM counts GROUP BY ALL),
vocab AS (SELECT count(DISTINCT t) AS v FROM (SELECT unnest(tokens) AS t FROM splits WHERE split = 'train'))
SELECT g.line_id, CAST(g.pos AS INTEGER) AS pos,
       (coalesce(c.c, 0) + 1.0) / (coalesce(x.cc, 0) + (SELECT v FROM vocab)) AS probability
FROM grams g
LEFT JOIN counts c ON c.context = g.context AND c.token = g.token
LEFT JOIN ctx x ON x.context = g.context
WHERE g.split = 'eval'"""

COMPLETION_PROMPTS = SWEEP + """,
best AS (SELECT n FROM sweep WHERE is_best),
firsts AS (
  SELECT line_id, tokens, CAST(row_number() OVER (ORDER BY rank) - 1 AS INTEGER) AS test_index
  FROM splits WHERE split = 'test' ORDER BY rank LIMIT 100
)
SELECT test_index, line_id,
       tokens[1 : (SELECT n FROM best) - 1] AS prompt,
       tokens[(SELECT n FROM best) : len(tokens)] AS ground_truth
FROM firsts"""

UPDATE_NGRAM_COUNTS_INCREMENTAL = f"""
WITH {TOKEN_CORPUS},
padded AS (
  SELECT line_id, list_concat(['<s>', '<s>'], tokens, ['</s>']) AS pad, len(tokens) AS l FROM corpus
),
grams AS (
  SELECT pad[pos : pos + 1] AS context, pad[pos + 2] AS token
  FROM (SELECT *, unnest(range(1, l + 2)) AS pos FROM padded)
),
counts AS (SELECT context, token, CAST(count(*) AS BIGINT) AS ngram_count FROM grams GROUP BY ALL)
SELECT context, token, ngram_count, CAST(sum(ngram_count) OVER (PARTITION BY context) AS BIGINT) AS context_count
FROM counts"""

DEDUP_EXACT = """
SELECT min(method_id) AS method_id, code FROM methods WHERE code IS NOT NULL GROUP BY code"""

FILTER_ASCII = f"""
SELECT method_id, code FROM methods WHERE code IS NOT NULL AND NOT regexp_matches(code, '{NON_ASCII}')"""

FILTER_LENGTH_OUTLIERS = """
WITH m AS (SELECT method_id, length(code) AS len FROM methods WHERE code IS NOT NULL),
b AS (SELECT round(quantile_cont(len, 0.05), 6) AS lo, round(quantile_cont(len, 0.95), 6) AS hi FROM m)
SELECT method_id, CAST(len AS INTEGER) AS length, lo AS lower_bound, hi AS upper_bound
FROM m, b WHERE len >= lo AND len <= hi"""

FILTER_ACCESSORS = f"""
SELECT method_id, code FROM methods WHERE code IS NOT NULL AND NOT regexp_matches(code, '{ACCESSOR}')"""

NORMALIZE_WHITESPACE = f"""
SELECT method_id,
       regexp_replace(regexp_replace(code, '[{WS}]+', ' ', 'g'), '\\A +| +\\z', '', 'g') AS normalized
FROM methods WHERE code IS NOT NULL"""

CLEAN_CHAIN = f"""
deduped AS (
  SELECT min(method_id) AS method_id, arg_min(repo_ord, method_id) AS repo_ord, code
  FROM methods WHERE code IS NOT NULL GROUP BY code
),
ascii AS (SELECT * FROM deduped WHERE NOT regexp_matches(code, '{NON_ASCII}')),
bounds AS (
  SELECT round(quantile_cont(length(code), 0.05), 6) AS lo, round(quantile_cont(length(code), 0.95), 6) AS hi
  FROM ascii
),
banded AS (SELECT a.* FROM ascii a, bounds b WHERE length(a.code) >= b.lo AND length(a.code) <= b.hi),
cleaned AS (SELECT * FROM banded WHERE NOT regexp_matches(code, '{ACCESSOR}'))"""

CLEAN_METHODS_CORPUS = f"WITH {CLEAN_CHAIN}\nSELECT method_id, code FROM cleaned"

CLEANING_FUNNEL = f"""
WITH {CLEAN_CHAIN},
stages AS (
  SELECT 0 AS stage_ord, 'input' AS stage, (SELECT count(*) FROM methods) AS rows, NULL AS lo, NULL AS hi
  UNION ALL SELECT 1, 'non_null', (SELECT count(*) FROM methods WHERE code IS NOT NULL), NULL, NULL
  UNION ALL SELECT 2, 'dedup', (SELECT count(*) FROM deduped), NULL, NULL
  UNION ALL SELECT 3, 'ascii', (SELECT count(*) FROM ascii), NULL, NULL
  UNION ALL SELECT 4, 'length_band', (SELECT count(*) FROM banded), (SELECT lo FROM bounds), (SELECT hi FROM bounds)
  UNION ALL SELECT 5, 'accessors', (SELECT count(*) FROM cleaned), (SELECT lo FROM bounds), (SELECT hi FROM bounds)
)
SELECT CAST(stage_ord AS INTEGER) AS stage_ord, stage, CAST(rows AS BIGINT) AS rows,
       CAST(coalesce(lag(rows) OVER (ORDER BY stage_ord) - rows, 0) AS BIGINT) AS removed,
       CAST(lo AS DOUBLE) AS lower_bound, CAST(hi AS DOUBLE) AS upper_bound
FROM stages"""

METHODS_PER_REPO_CLEANED = f"""
WITH {CLEAN_CHAIN},
mined AS (SELECT repo_ord, count(*) AS mined FROM methods GROUP BY repo_ord),
kept AS (SELECT repo_ord, count(*) AS kept FROM cleaned GROUP BY repo_ord)
SELECT m.repo_ord, CAST(m.mined AS BIGINT) AS mined, CAST(coalesce(k.kept, 0) AS BIGINT) AS kept
FROM mined m LEFT JOIN kept k USING (repo_ord)"""

DUPLICATE_CODE_GROUPS = """
SELECT min(method_id) AS first_method_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT repo_ord) AS BIGINT) AS repos
FROM methods WHERE code IS NOT NULL GROUP BY code HAVING count(*) >= 2"""

METHODS_CSV_ROUND_TRIP = """
SELECT commit_hash, file_name, method_name, nullif(code, '') AS code, commit_link FROM methods"""

APPEND_METHODS_CSV = """
SELECT nullif(branch, '') AS branch, commit_hash, file_name, method_name, nullif(code, '') AS code, commit_link
FROM methods"""

READ_REPO_MANIFEST = "SELECT repo_ord, name AS repo FROM repo_manifest"

FIRST_REPOS = "SELECT repo_ord, name AS repo FROM repo_manifest ORDER BY repo_ord LIMIT 20"

REPO_URLS = "SELECT repo_ord, 'https://www.github.com/' || name AS url FROM repo_manifest"

COMMIT_LINKS = """
SELECT DISTINCT rev_id, 'https://www.github.com/' || repo || '/commit/' || commit_hash AS commit_link
FROM commit_files"""

JAVA_WITH_SOURCE = "ends_with(file_name, '.java') AND source IS NOT NULL AND source <> ''"

FILTER_JAVA_FILES = f"""
SELECT DISTINCT rev_id, repo_ord, commit_ord, file_ord, file_name FROM commit_files WHERE {JAVA_WITH_SOURCE}"""

STREAM_INGEST_REVISIONS = f"""
SELECT DISTINCT rev_id, repo_ord, commit_hash, file_name, mined_at FROM commit_files WHERE {JAVA_WITH_SOURCE}"""

SCAN_MASTER_HISTORY = """
WITH r AS (SELECT repo_ord FROM repo_manifest ORDER BY repo_ord LIMIT 20),
revs AS (
  SELECT DISTINCT rev_id, repo_ord, commit_ord, file_ord, file_name
  FROM commit_files JOIN r USING (repo_ord) WHERE branch = 'master'
)
SELECT CAST(row_number() OVER (ORDER BY repo_ord, commit_ord, file_ord, rev_id) - 1 AS BIGINT) AS seq,
       rev_id, repo_ord, commit_ord, file_ord, file_name
FROM revs"""

DEDUP_REDELIVERED_REVISIONS = """
SELECT rev_id, any_value(commit_id) AS commit_id, any_value(repo_ord) AS repo_ord, any_value(file_path) AS file_path,
       any_value(change_type) AS change_type, any_value(mined_at) AS mined_at, CAST(count(*) AS BIGINT) AS copies
FROM commit_files GROUP BY rev_id"""

QUARANTINE_REVISIONS = """
SELECT rev_id,
       any_value(CASE WHEN NOT ends_with(file_name, '.java') THEN 'not_java'
                      WHEN source IS NULL OR source = '' THEN 'no_source' ELSE 'ok' END) AS status,
       CAST(count(*) - 1 AS BIGINT) AS repeats
FROM commit_files GROUP BY rev_id"""

REVISION_COUNTS_PER_REPO = f"""
SELECT repo_ord, CAST(count(*) AS BIGINT) AS delivered, CAST(count(DISTINCT rev_id) AS BIGINT) AS revisions,
       CAST(count(DISTINCT rev_id) FILTER (WHERE {JAVA_WITH_SOURCE}) AS BIGINT) AS java,
       CAST(count(DISTINCT rev_id) FILTER (WHERE change_type = 'DELETE') AS BIGINT) AS deleted
FROM commit_files GROUP BY repo_ord"""

COMMIT_HISTORY_SUMMARY = """
WITH r AS (SELECT repo_ord FROM repo_manifest ORDER BY repo_ord LIMIT 20)
SELECT c.repo_ord, CAST(count(*) AS BIGINT) AS commits,
       CAST(count(*) FILTER (WHERE len(parent_hashes) >= 2) AS BIGINT) AS merges,
       CAST(sum(files_changed) AS BIGINT) AS files_changed,
       min(committed_at) AS first_commit, max(committed_at) AS last_commit
FROM commits c JOIN r USING (repo_ord) WHERE branch = 'master' GROUP BY c.repo_ord"""
