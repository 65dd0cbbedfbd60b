"""Streams over shuffled, split input equal their batch jobs; job round trips."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import rows_of, same_bag, sql_rows
from opinio import jobs, schemas
from opinio.operators import  language, merge, reports, validation
from opinio.plans import ingest
from opinio.plans.store import ReviewStore
from opinio.session import new_work_dir
from opinio.sources import tables
from opinio.sources.tables import load
from opinio.streaming import incremental, runtime


def _split_stream(spark, df, parts=5):
    """The rows of ``df`` in random order, split over several files, as a stream."""
    folder = tempfile.mkdtemp(prefix="opinio-stream-")
    df.orderBy(F.rand(7)).repartition(parts).write.mode("overwrite").parquet(f"{folder}/t")
    return runtime.folder_stream(spark, f"{folder}/t", df.schema)


def test_stream_monthly_trend_equals_batch(spark, tables_dir):
    reviews = load(spark, tables_dir, "reviews")
    got = incremental.monthly_trend(_split_stream(spark, reviews), new_work_dir(spark, "t-trend"))
    assert same_bag(rows_of(got), rows_of(reports.monthly_trend(reviews)))


def test_stream_ingest_stats_equals_batch(spark, tables_dir):
    raw = load(spark, tables_dir, "raw_pages")
    got = incremental.ingest_stats(_split_stream(spark, raw), new_work_dir(spark, "t-stats"))
    assert same_bag(rows_of(got), rows_of(jobs.ingest_stats(spark, tables_dir)))


def test_stream_staging_insert_equals_batch(spark, tables_dir):
    staging = load(spark, tables_dir, "review_staging")
    work = new_work_dir(spark, "t-staging")
    store = ReviewStore(spark, f"{work}/reviews", base=load(spark, tables_dir, "reviews"))
    got = incremental.staging_insert(_split_stream(spark, staging), store, work)
    want = merge.insert_new_reviews(load(spark, tables_dir, "reviews"), staging)
    assert same_bag(rows_of(got), rows_of(want))


def test_stream_page_ingest_equals_batch_ingest(spark, tables_dir):
    raw = load(spark, tables_dir, "raw_pages")
    profiles = jobs._profiles(spark, tables_dir)
    work = new_work_dir(spark, "t-pages")
    store = ReviewStore(spark, f"{work}/reviews", base=load(spark, tables_dir, "reviews"))
    got = incremental.page_ingest(_split_stream(spark, raw), profiles, store, work)
    work2 = new_work_dir(spark, "t-pages-batch")
    store2 = ReviewStore(spark, f"{work2}/reviews", base=load(spark, tables_dir, "reviews"))
    want = ingest.ingest(raw, profiles, store2, work2).inserted
    assert same_bag(rows_of(got), rows_of(want))


def test_review_ingest_matches_sql_except_language(spark, tables_dir):
    got = jobs.review_ingest(spark, tables_dir)
    cols = [c for c in schemas.REVIEW_CORE_COLUMNS if c != "language"]
    want = sql_rows(tables_dir, ingest.REVIEW_INGEST_WITHOUT_LANGUAGE_SQL)
    assert same_bag(rows_of(got.select(*cols)), want)
    codes = {r.lang for r in load(spark, tables_dir, "language_samples").select("lang").distinct().collect()}
    for r in got.select("text", "language").collect():
        if r.text is None or len(r.text) <= 20:
            assert r.language is None
        else:
            assert r.language in codes | {None}


def test_ingest_restart_inserts_each_key_once(spark, tables_dir):
    final = jobs.ingest_restart(spark, tables_dir)
    stored = load(spark, tables_dir, "reviews")
    inserted = jobs.review_ingest(spark, tables_dir)
    cols = [c for c in schemas.REVIEW_COLUMNS if c != "language"]
    assert final.count() == stored.count() + inserted.count()
    assert same_bag(rows_of(final.select(*cols)), rows_of(stored.select(*cols).unionByName(inserted.select(*cols))))


def test_language_quality(spark, tables_dir):
    samples = load(spark, tables_dir, "language_samples")
    acc = jobs.language_holdout_accuracy(spark, tables_dir).collect()
    assert sum(r.n_correct for r in acc) >= 0.95 * sum(r.n_scored for r in acc)
    profiles = language.fit_language_profiles(samples)
    long_ = samples.filter(F.length("text") > language.MIN_CHARS)
    detected = language.detect_language(long_, profiles, ["sample_id"], out_col="det")
    hits = detected.filter(F.col("det") == F.col("lang")).count()
    assert hits >= 0.95 * long_.count()
    again = language.detect_language(long_, profiles, ["sample_id"], out_col="det")
    assert sorted(rows_of(detected.select("sample_id", "det"))) == sorted(rows_of(again.select("sample_id", "det")))


def test_language_length_gate(spark, tables_dir):
    profiles = language.fit_language_profiles(load(spark, tables_dir, "language_samples"))
    df = spark.createDataFrame([(1, "a" * 20), (2, "the service was great today"), (3, None)], "k long, text string")
    got = {r.k: r.language for r in language.detect_language(df, profiles, ["k"]).collect()}
    assert got[1] is None and got[3] is None and got[2] is not None


def test_export_json_round_trip(spark, tables_dir):
    reviews = tables.as_reviews(load(spark, tables_dir, "reviews"))
    exported = tables.export_json(reviews)
    back = exported.select(F.from_json("json", schemas.REVIEWS, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}).alias("r")).select("r.*")
    assert same_bag(rows_of(back), rows_of(reviews))
    sample = json.loads(exported.first().json)
    assert set(sample) == set(schemas.REVIEW_COLUMNS)


def test_partitioned_store_round_trip(spark, tables_dir):
    got = jobs.write_reviews_partitioned(spark, tables_dir)
    want = sql_rows(tables_dir, tables.WRITE_REVIEWS_PARTITIONED_SQL)
    assert same_bag(rows_of(got), want)


def test_table_setup_is_idempotent(spark, tables_dir):
    got = rows_of(jobs.table_setup(spark, tables_dir))
    assert same_bag(got, sql_rows(tables_dir, tables.TABLE_SETUP_SQL))


def test_conform_quarantines_missing_fields(spark, tables_dir):
    good, bad = tables.conform(load(spark, tables_dir, "reviews"))
    assert good.count() + bad.count() == load(spark, tables_dir, "reviews").count()
    for r in bad.select("missing_fields").collect():
        assert r.missing_fields and set(r.missing_fields) <= set(schemas.REQUIRED_REVIEW_COLUMNS)


def test_streams_resume_from_checkpoint(spark, tables_dir):
    """Drain part of the input, add the rest as new files, drain again, finish."""
    staging = load(spark, tables_dir, "review_staging")
    reviews = load(spark, tables_dir, "reviews")
    folder = tempfile.mkdtemp(prefix="opinio-resume-")
    shuffled = staging.orderBy(F.rand(3)).repartition(4)
    first, second = shuffled.randomSplit([0.5, 0.5], seed=11)
    first.write.parquet(f"{folder}/in/a")
    work = new_work_dir(spark, "t-resume")
    source = f"{folder}/in/*"
    incremental.drain_staging(runtime.folder_stream(spark, source, staging.schema), work)
    second.write.parquet(f"{folder}/in/b")
    incremental.drain_staging(runtime.folder_stream(spark, source, staging.schema), work)
    store = ReviewStore(spark, f"{work}/reviews", base=reviews)
    got = incremental.finish_staging(store, work)
    want = merge.insert_new_reviews(reviews, staging)
    assert same_bag(rows_of(got), rows_of(want))
    assert incremental.finish_staging(store, work).count() == 0


def test_trend_stream_resumes_with_late_rows(spark, tables_dir):
    reviews = load(spark, tables_dir, "reviews")
    folder = tempfile.mkdtemp(prefix="opinio-trend-")
    recent = reviews.filter("date_published >= '2024-01-01'")
    late = reviews.filter("date_published < '2024-01-01' OR date_published IS NULL")
    recent.write.parquet(f"{folder}/in/a")
    work = new_work_dir(spark, "t-trend-resume")
    incremental.monthly_trend(runtime.folder_stream(spark, f"{folder}/in/*", reviews.schema), work).count()
    late.write.parquet(f"{folder}/in/b")
    got = incremental.monthly_trend(runtime.folder_stream(spark, f"{folder}/in/*", reviews.schema), work)
    assert same_bag(rows_of(got), rows_of(reports.monthly_trend(reviews)))
