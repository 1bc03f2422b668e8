"""codegram: source-code corpora and n-gram language models on Spark.

The package turns repository history into a corpus of Java methods, cleans and
tokenizes it, splits it reproducibly, trains add-k smoothed n-gram models for a
range of orders, selects the order with the lowest held-out perplexity and
samples code completions.  Every step is a DataFrame-to-DataFrame function, and
models are stored as ordinary tables.

Layout:

* ``functions`` -- column expressions (white space, patterns, hashing, lexing).
* ``sources``   -- readers and writers (Parquet tables, CSV, text).
* ``operators`` -- DataFrame operators (cleaning, tokens, splits, n-grams,
  scoring, generation, mining, revision checks).
* ``plans``     -- whole jobs that read the input tables from a folder.
* ``streaming`` -- incremental and streaming ingestion.
"""

__version__ = "0.1.0"
