"""Reports over a few reviews made up for the tests, with expected rows stated by hand."""

import datetime as dt
from pyspark.sql.types import StructField, StructType

from opinio import schemas
from opinio.operators import merge, quality, reports

NULLABLE = StructType([StructField(f.name, f.dataType) for f in schemas.REVIEWS.fields])


def at(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def table(spark, *changes):
    """One review per argument, which states where it differs from the usual one."""
    usual = dict(domain="a.example", text="some text", star_rating=5, date_published=at(2024, 5, 1),
                 company_replied=False, has_text=True, scraped_at=at(2024, 6, 1))
    return spark.createDataFrame([tuple((usual | c).get(n) for n in schemas.REVIEW_COLUMNS) for c in changes], NULLABLE)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_scrape_of_exactly_seven_days_ago_is_fresh(spark):
    leads = spark.createDataFrame([("a.example",), ("b.example",), ("c.example",)], "domain string")
    reviews = table(spark, dict(scraped_at=at(2026, 6, 24)), dict(domain="b.example", scraped_at=at(2026, 6, 23, 23, 59, 59, 999999)))
    assert rows(merge.stale_domains(leads, reviews)) == [("b.example",), ("c.example",)]


def test_rating_shares_round_half_up(spark):
    reviews = table(spark, *[{}] * 15, dict(star_rating=1), dict(star_rating=6), dict(star_rating=None))
    assert rows(reports.rating_distribution(reviews)) == [("a.example", 5, 15, 93.8), ("a.example", 1, 1, 6.3)]


def test_missing_and_unknown_languages_are_one(spark):
    reviews = table(spark, dict(language=None), dict(language="unknown"), dict(language="en"), dict(language="en"), dict(text=None))
    assert rows(reports.language_distribution(reviews)) == [("en", 2, 50.0), ("unknown", 2, 50.0)]


def test_trend_includes_both_ends_of_its_range(spark):
    dates = at(2014, 12, 31, 23, 59, 59), at(2015, 1, 1), at(2026, 7, 1), at(2026, 7, 1, 0, 0, 1), None
    trend = reports.monthly_trend(table(spark, *(dict(date_published=d) for d in dates)))
    assert rows(trend) == [("a.example", "2026-07", 1, 1, 5.0, 0), ("a.example", "2015-01", 1, 1, 5.0, 0)]


def test_stored_categories_count_whatever_they_are(spark):
    reviews = table(spark, dict(category="pricing"), dict(category="pricing"), dict(category="shipping"), {})
    assert rows(reports.category_breakdown(reviews)) == [("a.example", "pricing", 2, 66.7), ("a.example", "shipping", 1, 33.3)]


def test_latest_pain_points_come_first_and_undated_last(spark):
    bad = lambda point, date: dict(sentiment="negative", pain_point=point, date_published=date)
    reviews = table(spark, bad("old", at(2024, 5, 1)), bad("new", at(2024, 5, 3)), bad("undated", None), bad(None, at(2024, 5, 4)))
    top = lambda k: rows(reports.recent_pain_points(reviews, k=k).orderBy("rank").select("rank", "pain_point"))
    assert top(10) == [(1, "new"), (2, "old"), (3, "undated")]
    assert top(1) == [(1, "new")]


def test_filters_show_rated_reviews_of_known_sentiment(spark):
    details = reports.review_details(table(
        spark, dict(sentiment="positive"), dict(sentiment="mixed"), dict(sentiment="neutral", star_rating=None), {}
    ))
    assert rows(reports.filter_reviews(details).select("sentiment")) == [("positive",)]
    assert rows(reports.filter_counts(details)) == [("a.example", 1, 4)]


def test_audit_lists_labels_outside_the_value_sets(spark):
    reviews = table(spark, dict(sentiment="mixed", category="shipping"), dict(sentiment="positive", category="shipping"), {})
    assert sorted(rows(quality.label_audit(reviews))) == [("category", "shipping", 2), ("sentiment", "mixed", 1)]
