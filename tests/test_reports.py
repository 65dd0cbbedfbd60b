"""Reports agree with their reference SQL and keep their sort orders."""

import pytest

from conftest import rows_of, same_bag, sql_rows
from opinio import jobs
from opinio.operators import reports

ORDERED = {
    "domain_review_totals": reports.DOMAIN_REVIEW_TOTALS_SQL,
    "rating_distribution": reports.RATING_DISTRIBUTION_SQL,
    "language_distribution": reports.LANGUAGE_DISTRIBUTION_SQL,
    "monthly_trend": reports.MONTHLY_TREND_SQL,
    "merchant_overview": reports.MERCHANT_OVERVIEW_SQL,
    "category_breakdown": reports.CATEGORY_BREAKDOWN_SQL,
    "category_trend": reports.CATEGORY_TREND_SQL,
    "monthly_reply_rate": reports.MONTHLY_REPLY_RATE_SQL,
}
UNORDERED = {
    "merchant_scorecard": reports.MERCHANT_SCORECARD_SQL,
    "sentiment_distribution": reports.SENTIMENT_DISTRIBUTION_SQL,
    "recent_pain_points": reports.RECENT_PAIN_POINTS_SQL,
    "pain_point_cards": reports.PAIN_POINT_CARDS_SQL,
    "review_cards": reports.REVIEW_CARDS_SQL,
    "filter_reviews": reports.FILTER_REVIEWS_SQL,
    "filter_counts": reports.FILTER_COUNTS_SQL,
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_report_matches_sql(spark, tables_dir, name):
    got = rows_of(getattr(jobs, name)(spark, tables_dir))
    want = sql_rows(tables_dir, ORDERED[name])
    assert got == want


@pytest.mark.parametrize("name", sorted(UNORDERED))
def test_report_matches_sql(spark, tables_dir, name):
    got = rows_of(getattr(jobs, name)(spark, tables_dir))
    want = sql_rows(tables_dir, UNORDERED[name])
    assert same_bag(got, want)


def test_review_details_order(spark, tables_dir):
    got = rows_of(jobs.review_details(spark, tables_dir))
    want = sql_rows(tables_dir, reports.REVIEW_DETAILS_SQL)
    assert same_bag(got, want)
    keys = [(r[0], r[3], r[1]) for r in got]
    for a, b in zip(keys, keys[1:]):
        assert a[0] < b[0] or (a[0] == b[0] and (a[1] > b[1] or (a[1] == b[1] and (a[2] is None or (b[2] is not None and a[2] <= b[2])))))


def test_one_domain_equals_all_domain_rows(spark, tables_dir):
    from opinio.sources.tables import load

    reviews = load(spark, tables_dir, "reviews")
    domain = reviews.filter("domain IS NOT NULL").groupBy("domain").count().orderBy("count", ascending=False).first().domain
    for op in (reports.category_breakdown, reports.recent_pain_points, reports.review_details, reports.review_cards):
        one = rows_of(op(reviews, domain))
        every = [r for r in rows_of(op(reviews)) if r[0] == domain]
        assert same_bag(one, every)
