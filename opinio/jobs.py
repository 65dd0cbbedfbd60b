"""One job per report or transformation, each taking (spark, tables_dir).

``tables_dir`` is a folder holding the stored tables as ``<name>.parquet``.
Each job reads what it needs, runs the operators and returns the result as a
lazy DataFrame; jobs with side effects (stored tables, quarantines, logs)
write them under a fresh folder of the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinio import schemas
from opinio.operators import (
    approx, benchmarks, enrich, erasure, history, labels, language, merchants, merge, quality, replies, reports, sentiment, surges,
    themes, updates, validation,
)
from opinio.plans import audit, enrichment, ingest, refresh
from opinio.plans.store import ReviewStore
from opinio.plans.versions import StoredTable
from opinio.session import materialize, new_work_dir, store_table, use_utc
from opinio.sources import leads as leads_source, pages, refetch, tables
from opinio.sources.tables import load, read_reviews, write_reviews
from opinio.streaming import incremental, runtime


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, "reviews")


def _leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "leads")


# ---------------------------------------------------------------- reports

def domain_review_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.domain_review_totals(_reviews(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rating_distribution(_reviews(spark, tables_dir))


def language_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.language_distribution(_reviews(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_trend(_reviews(spark, tables_dir))


def merchant_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.merchant_overview(_reviews(spark, tables_dir), _leads(spark, tables_dir))


def merchant_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.merchant_scorecard(merchant_overview(spark, tables_dir))


def sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sentiment_distribution(merchant_overview(spark, tables_dir))


def category_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_breakdown(_reviews(spark, tables_dir))


def monthly_reply_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_reply_rate(_reviews(spark, tables_dir))


def category_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_trend(_reviews(spark, tables_dir))


def recent_pain_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recent_pain_points(_reviews(spark, tables_dir))


def pain_point_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pain_point_cards(_reviews(spark, tables_dir))


def review_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.review_details(_reviews(spark, tables_dir))


def review_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.review_cards(_reviews(spark, tables_dir))


def filter_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.filter_reviews(reports.review_details(_reviews(spark, tables_dir), sort=False))


def filter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.filter_counts(reports.review_details(_reviews(spark, tables_dir), sort=False))


def call_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.call_brief(_reviews(spark, tables_dir), _leads(spark, tables_dir))


def industry_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmarks.industry_benchmark(_reviews(spark, tables_dir), _leads(spark, tables_dir))


def merchant_reply_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmarks.merchant_reply_gap(_reviews(spark, tables_dir), load(spark, tables_dir, "company_replies"))


def pain_point_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return themes.pain_point_themes(_reviews(spark, tables_dir))


def predict_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.predict_sentiment(_reviews(spark, tables_dir))


# ---------------------------------------------------------------- quality

def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(_reviews(spark, tables_dir))


def post_repair_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.post_repair_report(_reviews(spark, tables_dir))


def merchant_data_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.merchant_data_health(_reviews(spark, tables_dir))


def duplicate_review_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_review_groups(_reviews(spark, tables_dir))


def label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.label_audit(_reviews(spark, tables_dir))


def clamp_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.clamp_ratings(_reviews(spark, tables_dir))


def null_old_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_old_dates(_reviews(spark, tables_dir))


def reconcile_has_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reconcile_has_text(_reviews(spark, tables_dir))


def drop_empty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.drop_empty_rows(_reviews(spark, tables_dir))


def repair_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair and store the table in a new location; return the stored rows."""
    return audit.store_repaired(_reviews(spark, tables_dir), new_work_dir(spark, "repair") + "/reviews")


def audit_and_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report before, store the repaired table, return the report after."""
    return audit.audit_and_repair(_reviews(spark, tables_dir), new_work_dir(spark, "audit")).after


def repair_fixpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair until settled; the pass count is logged with the stored passes."""
    work = new_work_dir(spark, "fixpoint")
    table, passes = audit.repair_fixpoint(_reviews(spark, tables_dir), work)
    spark.createDataFrame([(passes,)], "passes int").write.parquet(f"{work}/passes")
    return table


# ---------------------------------------------------------------- merges

def stale_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.stale_domains(_leads(spark, tables_dir), _reviews(spark, tables_dir))


def domain_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.domain_freshness(_leads(spark, tables_dir), _reviews(spark, tables_dir))


def _append_inserts(spark: SparkSession, tables_dir: str, merger) -> DataFrame:
    store = ReviewStore(spark, new_work_dir(spark, "reviews"), base=_reviews(spark, tables_dir))
    staging = load(spark, tables_dir, "review_staging")
    inserted = merger(store.keys_near(staging), staging)
    return store.read_part(store.append(inserted))


def insert_new_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the insert-only merge's new rows to the store; return them."""
    return _append_inserts(spark, tables_dir, merge.insert_new_reviews)


def insert_new_reviews_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _append_inserts(spark, tables_dir, merge.insert_new_reviews_compat)


def dedupe_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return merge.dedupe_labels(load(spark, tables_dir, "label_staging"))


def _store_merged(spark: SparkSession, tables_dir: str, compat: bool) -> DataFrame:
    merged = merge.merge_labels(
        _reviews(spark, tables_dir), load(spark, tables_dir, "label_staging"), compat=compat
    )
    path = new_work_dir(spark, "labelled") + "/reviews"
    write_reviews(merged, path)
    return read_reviews(spark, path).select(*schemas.REVIEW_COLUMNS)


def merge_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge staged labels and store the updated table in a new location."""
    return _store_merged(spark, tables_dir, compat=False)


def merge_labels_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store_merged(spark, tables_dir, compat=True)


def refresh_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring stored reviews up to date with staged copies; store the table in a new location."""
    path = new_work_dir(spark, "refreshed") + "/reviews"
    write_reviews(updates.refresh_reviews(_reviews(spark, tables_dir), load(spark, tables_dir, "review_staging")), path)
    return read_reviews(spark, path).select(*schemas.REVIEW_COLUMNS)


def remove_duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the table with one row per key in a new location, and the number of rows removed beside it."""
    work, reviews = new_work_dir(spark, "deduplicated"), _reviews(spark, tables_dir)
    write_reviews(updates.remove_duplicate_reviews(reviews), f"{work}/reviews")
    kept = read_reviews(spark, f"{work}/reviews").select(*schemas.REVIEW_COLUMNS)
    spark.createDataFrame([(reviews.count() - kept.count(),)], "rows_removed long").write.parquet(f"{work}/report")
    return kept


# ---------------------------------------------------------------- pages

def _raw_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, "raw_pages")


def _page_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.explode_page_reviews(pages.trim_page_sequence(_raw_pages(spark, tables_dir)))


def extract_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_payload(_raw_pages(spark, tables_dir))


def trim_page_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.trim_page_sequence(_raw_pages(spark, tables_dir))


def explode_page_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _page_reviews(spark, tables_dir).drop("fetched_at", "review_json")


def clean_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.clean_review_text(_page_reviews(spark, tables_dir))


def parse_publish_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.parse_publish_dates(_page_reviews(spark, tables_dir))


def validate_page_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome per page review; rejected ones are quarantined with their JSON."""
    path = new_work_dir(spark, "outcomes")
    stored = materialize(_page_reviews(spark, tables_dir), "page-reviews")
    validation.rejected_page_reviews(stored).write.parquet(f"{path}/rejected_page_reviews")
    return validation.validate_page_reviews(stored)


def rejected_page_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rejected page reviews to a stored table and return it."""
    path = new_work_dir(spark, "quarantine") + "/rejected_page_reviews"
    return store_table(validation.rejected_page_reviews(_page_reviews(spark, tables_dir)), path)


def normalize_page_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.normalize_page_reviews(_page_reviews(spark, tables_dir))


def ingest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw_pages(spark, tables_dir)
    kept = pages.trim_page_sequence(raw)
    return validation.ingest_stats(kept, pages.explode_page_reviews(kept), raw)


# ---------------------------------------------------------------- language

def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on all samples and store the profile table, cutting its lineage."""
    path = new_work_dir(spark, "language") + "/profiles"
    return store_table(language.fit_language_profiles(load(spark, tables_dir, "language_samples")), path)


def fit_language_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profiles(spark, tables_dir)


def detect_review_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    normal = validation.normalize_page_reviews(_page_reviews(spark, tables_dir))
    out = language.detect_language(normal, _profiles(spark, tables_dir), validation.PAGE_KEY)
    return out.select(*validation.PAGE_KEY, "language")


def language_holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language.holdout_accuracy(load(spark, tables_dir, "language_samples"))


# ---------------------------------------------------------------- enrichment

def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, "enrich_batches")


def _replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "model_replies")


def pending_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.pending_reviews(_reviews(spark, tables_dir))


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.assign_batches(enrich.pending_reviews(_reviews(spark, tables_dir), sort=False))


def render_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.render_prompts(_batches(spark, tables_dir))


def run_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label the stored batches with the rule-based model; store the replies."""
    prompts = enrich.render_prompts(_batches(spark, tables_dir))
    return enrichment.call_model(prompts, enrich.rule_based_model, new_work_dir(spark, "model")).drop("error")


def parse_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return enrich.parse_replies(_replies(spark, tables_dir))


def align_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.align_labels(_batches(spark, tables_dir), _replies(spark, tables_dir))


def failed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.failed_batches(_batches(spark, tables_dir), _replies(spark, tables_dir))


def enrichment_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store batch membership and prompts of all pending reviews; return prompts."""
    return enrichment.prepare(_reviews(spark, tables_dir), new_work_dir(spark, "prepare")).prompts


def enrichment_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment.apply(
        _reviews(spark, tables_dir), _batches(spark, tables_dir), _replies(spark, tables_dir),
        new_work_dir(spark, "apply"),
    )


def enrichment_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment.resume(
        _reviews(spark, tables_dir), _batches(spark, tables_dir), _replies(spark, tables_dir)
    )


def enrichment_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every pending review with the rule-based model, end to end."""
    return enrichment.run(_reviews(spark, tables_dir), enrich.rule_based_model, new_work_dir(spark, "run"))


def enrichment_until_settled(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, _ = enrichment.until_settled(
        _reviews(spark, tables_dir), enrich.rule_based_model, new_work_dir(spark, "settle")
    )
    return table


def repair_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the reviews with repaired labels, between two stored audits of label values; return the stored rows."""
    work, given = new_work_dir(spark, "labels"), _reviews(spark, tables_dir)
    store_table(quality.label_audit(given), f"{work}/audit_before")
    write_reviews(labels.repair_labels(given), f"{work}/reviews")
    repaired = read_reviews(spark, f"{work}/reviews").select(*schemas.REVIEW_COLUMNS)
    store_table(quality.label_audit(repaired), f"{work}/audit_after")
    return repaired


def review_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every version of each review seen so far."""
    return materialize(history.review_history(_reviews(spark, tables_dir), load(spark, tables_dir, "review_staging")), "history")


def erase_reviewers(spark: SparkSession, tables_dir: str, requests: DataFrame, folder: str | None = None) -> DataFrame:
    """Store all tables that name reviewers without the people in ``requests``; report what each request removed.

    ``requests`` has ``domain`` and ``reviewer_name``.  The tables go to ``folder``, which must be new,
    with ``unreadable_pages``: pages that may still hold names, as their data can't be read.
    """
    use_utc(spark)
    folder = folder or new_work_dir(spark, "erasure")
    given = {name: load(spark, tables_dir, name) for name in [*erasure.NAMED, erasure.PAGES]}
    requests = materialize(erasure.clean_requests(requests), "erasure-requests")
    report = materialize(erasure.erasure_report(given, requests), "erasure-report")
    for name, left in erasure.erase(given, requests).items():
        store_table(left, tables.table_path(folder, name))
    store_table(erasure.unreadable_pages(given[erasure.PAGES]), tables.table_path(folder, "unreadable_pages"))
    return report


def complaint_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surges.complaint_surges(_reviews(spark, tables_dir))


# ---------------------------------------------------------------- leads

def consolidate_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one row per merchant as a table ``leads`` of a new folder, where reports can read it."""
    return store_table(merchants.consolidate_leads(_leads(spark, tables_dir)), tables.table_path(new_work_dir(spark, "merchants"), "leads"))


def parse_lead_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every uploaded file; store per-file outcomes (empty uploads, bad integers)."""
    files = load(spark, tables_dir, "lead_files")
    parsed = leads_source.parse_lead_files(files)
    leads_source.file_outcomes(files, parsed).write.parquet(new_work_dir(spark, "lead-outcomes"))
    return parsed


def lead_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every accepted lead file to a stored copy of the leads table.

    Rejected files and their reasons are stored beside the appended rows.
    """
    work = new_work_dir(spark, "leads")
    files = load(spark, tables_dir, "lead_files")
    rows, rejected = leads_source.accepted_leads(files)
    rejected.write.parquet(f"{work}/rejected_files")
    appended = store_table(rows, f"{work}/appended")
    return leads_source.append_leads(_leads(spark, tables_dir), appended)


def append_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``lead_upload``, but fails, after storing the report, when no uploaded file holds data."""
    updated = lead_upload(spark, tables_dir)
    if leads_source.parse_lead_files(load(spark, tables_dir, "lead_files")).isEmpty():
        raise ValueError("no uploaded lead file holds data")
    return updated


# ---------------------------------------------------------------- ingest

def _ingest_inputs(spark: SparkSession, tables_dir: str):
    work = new_work_dir(spark, "ingest")
    store = ReviewStore(spark, f"{work}/reviews", base=_reviews(spark, tables_dir))
    return work, store, _raw_pages(spark, tables_dir), _profiles(spark, tables_dir)


def review_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest fetched pages into a store over the reviews table; return inserted rows."""
    work, store, raw, profiles = _ingest_inputs(spark, tables_dir)
    return ingest.ingest(raw, profiles, store, work).inserted


def ingest_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest with a run stopped before its commit, then resumed and repeated.

    The stopped run's rows stay invisible; the resumed run goes on from its
    stored candidates and inserts every new key once; a further run must insert
    nothing.  Returns the final table.
    """
    work, store, raw, profiles = _ingest_inputs(spark, tables_dir)
    ingest.ingest(raw, profiles, store, work, commit=False)
    ingest.ingest(raw, profiles, store, work)
    again = ingest.ingest(raw, profiles, store, work).inserted
    if not again.isEmpty():
        raise RuntimeError("a repeated ingest inserted rows")
    return store.read()


def pages_to_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest fetched pages, then report the merchant overview of the updated table."""
    work, store, raw, profiles = _ingest_inputs(spark, tables_dir)
    ingest.ingest(raw, profiles, store, work)
    return reports.merchant_overview(store.read(), _leads(spark, tables_dir))


def pages_to_refetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refetch.pages_to_refetch(_raw_pages(spark, tables_dir))


def company_reply_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Append the replies of fetched pages to the reply table kept in ``folder``; return those that were new.

    Without a folder, a new one starts from the stored table.
    """
    found = replies.page_replies(_page_reviews(spark, tables_dir))
    given = load(spark, tables_dir, "company_replies").select(*replies.REPLY_COLUMNS)
    table = _lasting(spark, folder or new_work_dir(spark, "replies"), "company_replies", given.schema, given)
    return table.append(replies.unseen_replies(found, table.read()))


def _lasting(spark: SparkSession, folder: str, name: str, schema, rows: DataFrame) -> StoredTable:
    """The lasting table ``name`` in ``folder``, which starts as ``rows`` if nothing is stored there."""
    table = StoredTable(spark, f"{folder}/{name}", schema)
    if not table.versions():
        table.replace(rows)
    return table


def merchant_refresh(spark: SparkSession, tables_dir: str, folder: str | None = None, model=enrich.rating_model) -> DataFrame:
    """Run the whole cycle on the leads and reviews kept in ``folder``, and report the merchants.

    Without a folder, a new one starts from the stored tables.
    """
    raw, work = _raw_pages(spark, tables_dir), new_work_dir(spark, "refresh")
    folder = folder or f"{work}/tables"
    return refresh.refresh_merchants(
        _lasting(spark, folder, "leads", schemas.LEADS, _leads(spark, tables_dir)),
        _lasting(spark, folder, "reviews", schemas.REVIEWS, _reviews(spark, tables_dir)),
        load(spark, tables_dir, "lead_files"), raw, _profiles(spark, tables_dir), model, work,
    )


# ---------------------------------------------------------------- approximate

def approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_reviewers(_reviews(spark, tables_dir))


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_text_length_quantiles(_reviews(spark, tables_dir))


def approx_top_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_domains(_reviews(spark, tables_dir))


# ---------------------------------------------------------------- tables

def table_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the namespace, register the stored leads and reviews in place, set up again.

    The second setup must change neither schemas nor rows.
    """
    use_utc(spark)
    work = new_work_dir(spark, "setup")
    database = "opinio_" + work.rsplit("-", 1)[-1][:12]
    stored = {t: tables.table_path(tables_dir, t) for t in ("leads", "reviews")}
    tables.create_tables(spark, database, f"{work}/warehouse", stored)
    before = {t: spark.table(f"`{database}`.`{t}`").count() for t in stored}
    described = tables.create_tables(spark, database, f"{work}/warehouse", stored)
    after = {t: spark.table(f"`{database}`.`{t}`").count() for t in stored}
    if before != after:
        raise RuntimeError("table setup changed stored rows")
    return described


def write_reviews_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store reviews partitioned by month and read the stored table back."""
    path = new_work_dir(spark, "partitioned") + "/reviews"
    tables.write_reviews(_reviews(spark, tables_dir), path)
    return tables.read_reviews(spark, path)


def add_label_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.add_label_columns(load(spark, tables_dir, "review_staging"))


def conform_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep rows with every required field; quarantine the rest with their gaps."""
    good, bad = tables.conform(_reviews(spark, tables_dir))
    bad.write.parquet(new_work_dir(spark, "conform") + "/quarantine")
    return good


def export_reviews_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write reviews as JSON lines and return the JSON text of each row."""
    reviews = tables.as_reviews(_reviews(spark, tables_dir))
    path = new_work_dir(spark, "export") + "/reviews_json"
    tables.write_json_lines(reviews, path)
    return tables.export_json(reviews)


# ---------------------------------------------------------------- streams

def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return runtime.table_stream(spark, tables_dir, name, load(spark, tables_dir, name).schema)


def stream_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.monthly_trend(_stream(spark, tables_dir, "reviews"), new_work_dir(spark, "trend"))


def stream_ingest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.ingest_stats(_stream(spark, tables_dir, "raw_pages"), new_work_dir(spark, "stats"))


def stream_staging_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "staging")
    store = ReviewStore(spark, f"{work}/reviews", base=_reviews(spark, tables_dir))
    return incremental.staging_insert(_stream(spark, tables_dir, "review_staging"), store, work)


def stream_reply_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge streamed replies and store the updated reviews table."""
    work = new_work_dir(spark, "replies")
    merged = incremental.reply_merge(
        _stream(spark, tables_dir, "model_replies"), _batches(spark, tables_dir),
        _reviews(spark, tables_dir), work,
    )
    write_reviews(merged, f"{work}/reviews_out")
    return read_reviews(spark, f"{work}/reviews_out").select(*schemas.REVIEW_COLUMNS)


def stream_page_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "page_stream")
    store = ReviewStore(spark, f"{work}/reviews", base=_reviews(spark, tables_dir))
    return incremental.page_ingest(
        _stream(spark, tables_dir, "raw_pages"), _profiles(spark, tables_dir), store, work
    )
