"""Jobs on lasting tables: uploads of lead files, and the whole cycle from leads to the overview."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from opinio import schemas
from opinio.operators import enrich, merge, quality, reports
from opinio.plans import enrichment, ingest
from opinio.plans.store import ReviewStore
from opinio.plans.versions import StoredTable
from opinio.session import materialize, store_table
from opinio.sources.leads import accepted_leads, read_csv_files


def upload_files(spark: SparkSession, paths: list[str], table: StoredTable) -> DataFrame:
    """Append the leads of all good CSV files at ``paths`` to ``table`` in one commit; report each file.

    A file with a count that isn't a whole number, or without data, adds nothing.
    Nothing is deduplicated, so uploading a file again adds its rows again.
    Returns ``file`` (its path), ``file_name``, ``status`` (``loaded``, ``bad_integer`` or
    ``empty``) and ``rows_added``.
    """
    files, parsed = read_csv_files(spark, paths)
    parsed = materialize(parsed, "lead-rows")
    counts = parsed.groupBy("file").agg(F.count("*").alias("n"), F.count("error").alias("n_bad"))
    status = F.when(F.col("n").isNull(), "empty").when(F.col("n_bad") > 0, "bad_integer").otherwise("loaded")
    added = F.when(F.col("status") == "loaded", F.col("n")).otherwise(0).cast("long")
    report = materialize(
        files.join(counts, "file", "left").withColumn("status", status)
        .select("file", F.substring_index("file", "/", -1).alias("file_name"), "status", added.alias("rows_added")),
        "lead-report",
    )
    good = report.where("status = 'loaded'")
    if not good.isEmpty():
        table.append(parsed.join(good, "file", "left_semi").select(*schemas.LEAD_COLUMNS))
    return report


def insert_from_pages(reviews: StoredTable, raw_pages: DataFrame, profiles: DataFrame, work_dir: str) -> DataFrame:
    """Append the reviews of fetched pages whose keys ``reviews`` lacks; returns them.

    Rejected page reviews and counts per domain are stored under ``work_dir``.
    """
    candidates, rejected, stats = ingest.incoming_reviews(raw_pages, profiles, work_dir)
    rejected.write.parquet(f"{work_dir}/rejected_page_reviews")
    stats.write.parquet(f"{work_dir}/ingest_stats")
    candidates = store_table(candidates, f"{work_dir}/candidates")
    stored = ReviewStore(reviews.spark, f"{work_dir}/none", base=reviews.read())
    return reviews.append(ingest.unseen_reviews(candidates, stored))


def label_pending(reviews: StoredTable, model: Callable[[str], str], work_dir: str, min_interval_s: float = 0.0) -> DataFrame:
    """Let ``model`` label all pending reviews, and store the table; returns the failed batches with their errors.

    Each task waits ``min_interval_s`` seconds between two calls.
    """
    prepared = enrichment.prepare(reviews.read(), work_dir)
    replies = enrichment.call_model(prepared.prompts, model, work_dir, min_interval_s=min_interval_s)
    failed = store_table(enrich.failed_batches(prepared.batches, replies), f"{work_dir}/failed_batches")
    reviews.replace(enrich.apply_replies(reviews.read(), prepared.batches, replies))
    return failed


def refresh_merchants(
    leads: StoredTable, reviews: StoredTable, lead_files: DataFrame, raw_pages: DataFrame, profiles: DataFrame,
    model: Callable[[str], str], work_dir: str, as_of: str = merge.AS_OF, min_interval_s: float = 0.0,
) -> DataFrame:
    """Upload leads, ingest the pages of merchants due for it, repair, label, and report the merchants.

    Every stage commits a version of its table, and the next one reads the latest.  After
    a stop, reviews and labels already stored aren't inserted or asked for again; lead
    files are, so a caller repeats a stopped run with the files not yet uploaded.  Reports go
    to ``work_dir``: ``rejected_files``, ``rejected_page_reviews``, ``ingest_stats``, ``report_before``,
    ``report_after`` (the repair) and ``failed_batches``.
    """
    accepted, rejected = accepted_leads(lead_files)
    rejected.write.parquet(f"{work_dir}/rejected_files")
    leads.append(accepted)

    due = merge.stale_domains(leads.read(), reviews.read(), as_of)
    insert_from_pages(reviews, raw_pages.join(due, "domain", "left_semi"), profiles, work_dir)

    quality.quality_report(reviews.read(), as_of).write.parquet(f"{work_dir}/report_before")
    repaired = reviews.replace(quality.repair_reviews(reviews.read()))
    quality.post_repair_report(repaired, as_of).write.parquet(f"{work_dir}/report_after")

    label_pending(reviews, model, work_dir, min_interval_s)
    return reports.merchant_overview(reviews.read(), leads.read())
