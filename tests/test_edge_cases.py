"""Hand-built edge cases for the column functions and row-level operators."""

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from opinio import schemas
from opinio.functions import clean_text, parse_iso_timestamp, percent, rounded_ratio
from opinio.operators import merge, quality, reports
from opinio.operators.numbering import number_rows
from opinio.sources import pages
from opinio.operators import validation

UTC = dt.timezone.utc


def _review(**kw):
    row = {c: None for c in schemas.REVIEW_COLUMNS}
    row.update(company_replied=False, scraped_at=dt.datetime(2026, 6, 1))
    row.update(kw)
    return row


NULLABLE_REVIEWS = StructType([StructField(f.name, f.dataType, True) for f in schemas.REVIEWS.fields])
NULLABLE_PAGES = schemas.RAW_PAGES


def _reviews(spark, rows):
    return spark.createDataFrame([_review(**r) for r in rows], NULLABLE_REVIEWS)


def test_clean_text_strips_unicode_space(spark):
    df = spark.createDataFrame([("\t\n ",), ("  a b 　",), (None,), ("",)], "s string")
    assert [r[0] for r in df.select(clean_text("s")).collect()] == [None, "a b", None, None]


def test_iso_timestamps(spark):
    texts = ["2024-03-01T10:00:00+02:00", "2024-02-30T00:00:00Z", "2024", "", None,
             "2024-03-01", "2024-03-01 10:00:00.1234567Z", "2024-03-01T10:00", "not-a-date",
             "2024-03-01T25:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_iso_timestamp("s")).collect()]
    assert got[0] == dt.datetime(2024, 3, 1, 8, 0)
    assert got[1:5] == [None, None, None, None]
    assert got[5] == dt.datetime(2024, 3, 1)
    assert got[6] == dt.datetime(2024, 3, 1, 10, 0, 0, 123456)
    assert got[7:] == [None, None, None]


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(201, 200), (1, 8), (3995, 1000), (2994, 1000), (5, 0), (-1, 8)], "n long, d long")
    got = [tuple(r) for r in df.select(rounded_ratio("n", "d", 2), percent("n", "d")).collect()]
    assert [g[0] for g in got] == [1.01, 0.13, 4.0, 2.99, None, -0.13]
    assert got[1][1] == 12.5


def test_overview_ratios_count_unlabelled_rows(spark):
    rows = [dict(domain="a", star_rating=5, sentiment="positive"),
            dict(domain="a", star_rating=1, sentiment="negative"),
            dict(domain="a", star_rating=3), dict(domain="a", star_rating=4)]
    leads = spark.createDataFrame([("a", "A", "", "", None, None)] * 2, schemas.LEADS)
    out = reports.merchant_overview(_reviews(spark, rows), leads).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.positive_ratio, r.negative_ratio, r.neutral_ratio, r.avg_rating) == (25.0, 25.0, 0.0, 3.25)


def test_scorecard_bands(spark):
    df = spark.createDataFrame(
        [("a", "A", 4.0, 1, 0.0, 0.0), ("b", "B", 3.0, 1, 0.0, 0.0), ("c", "C", 2.99, 1, 0.0, 0.0),
         ("d", "D", None, 1, 0.0, 0.0)],
        "domain string, company_name string, avg_rating double, total_reviews long, reply_ratio double, negative_ratio double",
    )
    bands = {r.domain: r.band for r in reports.merchant_scorecard(df).collect()}
    assert bands == {"a": "high", "b": "medium", "c": "low", "d": None}


def test_repairs_in_order_and_idempotent(spark):
    old = dt.datetime(2005, 6, 1)
    rows = [dict(domain="a", star_rating=0, date_published=dt.datetime(2020, 1, 1), text="  ", has_text=True),
            dict(date_published=old),  # empty once the old date is nulled
            dict(domain="b", star_rating=9, date_published=dt.datetime(2030, 1, 1), text="x", has_text=None)]
    once = quality.repair_reviews(_reviews(spark, rows))
    got = sorted(once.collect(), key=lambda r: r.domain)
    assert [(r.domain, r.star_rating, r.has_text) for r in got] == [("a", 1, False), ("b", 5, None)]
    assert once.agg(quality.rows_changed_by_repair(once).alias("n")).first().n == 0
    assert sorted(map(tuple, quality.repair_reviews(once).collect())) == sorted(map(tuple, got))


def test_duplicate_count_counts_null_dates(spark):
    df = _reviews(spark, [dict(domain="a")])
    assert quality.quality_report(df).first().double_candidates == 1


def test_insert_merge_null_names(spark):
    when = dt.datetime(2024, 1, 1)
    staged = spark.createDataFrame(
        [("a", None, "t", 5, when, None, False, None, True, when, 1, 1)],
        "domain string, title string, text string, star_rating long, date_published timestamp, "
        "reviewer_name string, company_replied boolean, language string, has_text boolean, "
        "scraped_at timestamp, page_number int, position int",
    )
    target = _reviews(spark, [])
    first = merge.insert_new_reviews(target, staged)
    assert first.count() == 1
    assert merge.insert_new_reviews(target.unionByName(first), staged).count() == 0
    again = merge.insert_new_reviews_compat(target.unionByName(first), staged)
    assert again.count() == 1


def test_label_merge_replaces_all_four_together(spark):
    when = dt.datetime(2024, 1, 1)
    target = _reviews(spark, [
        dict(domain="a", date_published=when, reviewer_name="x", category="billing"),
        dict(domain="a", date_published=when, reviewer_name="y", sentiment="positive", category="pricing"),
    ])
    labels = spark.createDataFrame(
        [("a", when, "x", "negative", None, "p", None, 1, 1),
         ("a", when, "x", "positive", "other", None, None, 2, 1),
         ("a", when, "y", "negative", "other", None, None, 1, 2)],
        "domain string, date_published timestamp, reviewer_name string, sentiment string, "
        "category string, pain_point string, insight string, batch_id long, position int",
    )
    got = {r.reviewer_name: r for r in merge.merge_labels(target, labels).collect()}
    assert (got["x"].sentiment, got["x"].category, got["x"].pain_point) == ("negative", None, "p")
    assert (got["y"].sentiment, got["y"].category) == ("positive", "pricing")


def test_number_rows_matches_sorted_order(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k")).repartition(7)
    got = number_rows(df, [F.col("k")], "n").collect()
    assert sorted((r.k, r.n) for r in got) == [(k, k + 1) for k in range(5000)]


def test_page_extraction_and_trimming(spark):
    def page(reviews):
        return '<html><script id="__NEXT_DATA__" type="application/json">\n' + json.dumps(
            {"props": {"pageProps": {"reviews": reviews}}}) + "\n</script></html>"

    good = {"rating": 5, "dates": {"publishedDate": "2024-01-01T00:00:00Z"}, "consumer": {"displayName": " A "},
            "reply": {}, "text": "  "}
    when = dt.datetime(2024, 1, 1)
    raw = spark.createDataFrame([
        (1, "d", 1, 200, page([good]), when),
        (1, "d", 2, 200, page([]), when),
        (1, "d", 3, 200, page([good, dict(good, rating="5"), dict(good, rating=5.0), dict(good, rating=True),
                                dict(good, dates=None)]), when),
        (1, "d", 4, 404, page([good]), when),
        (1, "d", 5, 200, page([good]), when),
    ], schemas.RAW_PAGES)
    kept = pages.trim_page_sequence(raw)
    assert sorted(r.page_number for r in kept.collect()) == [1, 2, 3]
    reviews = pages.explode_page_reviews(kept)
    outcomes = {(r.page_number, r.position): r.reject_reason for r in validation.validate_page_reviews(reviews).collect()}
    assert outcomes == {(1, 1): None, (3, 1): None, (3, 2): "rating", (3, 3): "rating", (3, 4): "rating", (3, 5): "date"}
    normal = validation.normalize_page_reviews(reviews).filter("page_number = 1").first()
    assert (normal.reviewer_name, normal.text, normal.has_text, normal.company_replied) == ("A", None, False, True)


STAGED = (
    "domain string, title string, text string, star_rating long, date_published timestamp, "
    "reviewer_name string, company_replied boolean, language string, has_text boolean, "
    "scraped_at timestamp, page_number int, position int"
)


def test_compat_merge_takes_every_copy_of_the_first_page(spark):
    when = dt.datetime(2024, 1, 1)

    def staged(title, page, pos, name="x"):
        return ("a", title, "t", 5, when, name, False, None, True, when, page, pos)

    incoming = spark.createDataFrame(
        [staged("p1a", 1, 1), staged("p1b", 1, 2), staged("p2", 2, 1),
         staged("n1", 1, 3, None), staged("n2", 2, 2, None)], STAGED)
    target = _reviews(spark, [])
    compat = sorted(r.title for r in merge.insert_new_reviews_compat(target, incoming).collect())
    assert compat == ["n1", "n2", "p1a", "p1b"]
    exact = sorted(r.title for r in merge.insert_new_reviews(target, incoming).collect())
    assert exact == ["n1", "p1a"]


def test_card_texts(spark):
    rows = [dict(domain="a", star_rating=None, date_published=dt.datetime(2026, 6, 5), reviewer_name=None,
                 sentiment="negative", pain_point="Late", text="", company_replied=True)]
    card = reports.pain_point_cards(_reviews(spark, rows)).first()
    assert card.heading == "None/5 — None (Jun 2026)"
    assert (card.pain_line, card.insight_line) == ("Pain point: Late", "Insight: None")
    review = reports.review_cards(_reviews(spark, rows)).first()
    assert (review.day_text, review.text_display, review.category_display, review.replied_display) == (
        "05 Jun 2026", "_No review text_", "—", "Yes")
