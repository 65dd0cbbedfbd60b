"""opinio: customer-review analytics on Apache Spark.

The package turns merchant lists and fetched review pages into typed tables,
merges new reviews incrementally, audits and repairs data quality, detects
review languages, labels reviews through batch inference with a caller-supplied
model, and reports per merchant.  Every operator is a DataFrame-to-DataFrame
function so Catalyst can prune, push down and fuse the work.

Layout:
  functions/  Column expressions (white space, rounding, timestamps, JSON).
  sources/    Readers and writers: tables, lead CSV files, fetched pages.
  operators/  Validation, language detection, merges, enrichment, quality,
              reports and approximate statistics.
  plans/      Multi-step jobs that chain operators and store their results.
  streaming/  Structured Streaming forms of the incremental jobs.
  jobs        One callable per job, taking (spark, tables_dir).
"""

__version__ = "0.1.0"
