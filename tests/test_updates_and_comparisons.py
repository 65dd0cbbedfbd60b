"""Review updates, reply reports, predictions and themes: SQL on stored tables, and invented rows with stated results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from conftest import duck, rows_of, same_bag, sql_rows
from opinio import jobs, schemas
from opinio.operators import benchmarks, quality, replies, reports, sentiment, themes, updates

DAY = dt.datetime(2026, 1, 5)
HOURS = lambda n: DAY + dt.timedelta(hours=n)


def review(domain="a", title="t", text="x", stars=1, published=DAY, name="Ann", replied=False, scraped=DAY, labels=(None,) * 4):
    return (domain, title, text, stars, published, name, replied, "en", True, scraped, *labels)


def stored_form(schema):
    """The schema as read from files, where any column may be NULL."""
    return StructType([StructField(f.name, f.dataType) for f in schema])


def table(spark, *rows):
    return spark.createDataFrame(rows, stored_form(schemas.REVIEWS))


@pytest.mark.parametrize("name,sql", [
    ("refresh_reviews", updates.REFRESH_REVIEWS_SQL),
    ("remove_duplicate_reviews", updates.REMOVE_DUPLICATE_REVIEWS_SQL),
    ("merchant_reply_gap", benchmarks.MERCHANT_REPLY_GAP_SQL),
    ("industry_benchmark", benchmarks.INDUSTRY_BENCHMARK_SQL),
    ("company_reply_ingest", replies.COMPANY_REPLY_INGEST_SQL),
    ("call_brief", reports.CALL_BRIEF_SQL),
])
def test_matches_sql(spark, tables_dir, name, sql):
    got, want = rows_of(getattr(jobs, name)(spark, tables_dir)), sql_rows(tables_dir, sql)
    assert len(got) == len(want) > 0
    assert same_bag(got, want)


LABELS = ("negative", "billing", "p", "i")


def test_newer_copies_replace_and_edited_texts_lose_their_labels(spark):
    core = stored_form(schemas.REVIEW_CORE).add("page_number", "integer").add("position", "integer")
    incoming = spark.createDataFrame([(*r[:10], page, position) for r, page, position in [
        (review(name="edited", text="new", scraped=HOURS(2)), 1, 1), (review(name="edited", text="older", scraped=HOURS(1)), 1, 2),
        (review(name="answered", replied=True, scraped=DAY), 1, 3), (review(name="stale", text="old", scraped=HOURS(-1)), 1, 4),
        (review(name=None, text="second", scraped=DAY), 2, 1), (review(name=None, text="first", scraped=DAY), 1, 9),
        (review(name="", text="empty name", scraped=DAY), 1, 9),
    ]], core)
    stored = table(
        spark, *(review(name=n, labels=LABELS) for n in ("edited", "edited", "answered", "stale")), review(domain=None, name="edited", labels=LABELS),
        review(published=None, name="edited", labels=LABELS),
    )
    once = updates.refresh_reviews(stored, incoming)
    assert sorted((str(r.domain), str(r.reviewer_name), r.text, r.company_replied, r.sentiment, r.published is None) for r in once.withColumn("published", F.col("date_published")).collect()) == [
        ("None", "edited", "x", False, "negative", False), ("a", "", "empty name", False, None, False), ("a", "None", "first", False, None, False),
        ("a", "answered", "x", True, "negative", False), ("a", "edited", "new", False, None, False), ("a", "edited", "new", False, None, False),
        ("a", "edited", "x", False, "negative", True), ("a", "stale", "x", False, "negative", False),
    ]
    assert same_bag(rows_of(updates.refresh_reviews(once, incoming)), rows_of(once))


def test_one_copy_stays_and_keeps_its_labels(spark):
    stored = table(
        spark, review(name=None, scraped=HOURS(1)), review(name="", scraped=HOURS(5), labels=LABELS), review(name="", scraped=HOURS(7), labels=LABELS),
        review(name="ann"), review(name="Ann", scraped=HOURS(3)), review(name="Ann", text="later", scraped=HOURS(4)),
        review(published=None), review(published=None),
    )
    once = updates.remove_duplicate_reviews(stored)
    assert sorted((r.reviewer_name, r.scraped_at, r.sentiment) for r in once.where("date_published is not null").collect()) == [
        ("", HOURS(5), "negative"), ("Ann", HOURS(3), None), ("ann", DAY, None),
    ]
    assert once.where("date_published is null").count() == 2 and quality.duplicate_review_groups(once).isEmpty()
    assert same_bag(rows_of(updates.remove_duplicate_reviews(once)), rows_of(once))


def test_first_reply_counts_from_the_review(spark):
    bad = LABELS
    stored = table(
        spark, review(name="early", labels=bad), review(name="edited", labels=bad), review(name="edited", labels=bad), review(name=None, labels=bad),
        review(name="open", labels=bad), review(name="happy", labels=("positive", None, None, None)), review(domain="b", name="x", labels=bad),
        review(name="no time", labels=bad),
    )
    answers = [("early", -1), ("early", 5), ("edited", 9), ("edited", 2), (None, 4), ("", 1), ("happy", 1), ("no time", None)]
    given = spark.createDataFrame(
        [("a", DAY, n, "text", None if h is None else HOURS(h)) for n, h in answers],
        "domain string, date_published timestamp, reviewer_name string, reply_text string, replied_at timestamp",
    )
    got = {r.domain: tuple(r)[1:] for r in benchmarks.merchant_reply_gap(stored, given).collect()}
    assert got == {"a": (5, 3, 4.0), "b": (1, 0, None)}  # 5, 2 and 4 hours


def test_medians_of_groups_of_any_size(spark):
    rows = [("hot", i * i) for i in range(1001)] + [("even", 1), ("even", 4), ("one", 7), (None, 3), (None, 3)]
    got = {r.g: r.median for r in benchmarks.exact_medians(spark.createDataFrame(rows, "g string, v long").repartition(6), "g", "v").collect()}
    assert got == {"hot": 250_000.0, "even": 2.5, "one": 7.0, None: 3.0}


def test_merchants_share_ranks_in_every_industry_they_name(spark):
    stored = table(spark, *(review(domain=d, stars=s, replied=r) for d, s, r in [
        ("a", 5, True), ("a", 3, False), ("b", 4, False), ("c", 2, True), ("c", None, True), ("d", None, True), ("e", 5, True)]))
    leads = spark.createDataFrame([(d, d, i, None, None, None) for d, i in [
        ("a", "toys"), ("a", "toys"), ("a", "books"), ("b", "toys"), ("c", "toys"), ("d", "toys"), ("e", " "), ("e", None)]], schemas.LEADS)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in benchmarks.industry_benchmark(stored, leads).collect()}
    mean = pytest.approx(10 / 3)
    assert got == {
        ("toys", "a"): (3, 4.0, 50.0, mean, 50.0, 1), ("toys", "b"): (3, 4.0, 0.0, mean, 50.0, 1), ("toys", "c"): (3, 2.0, 100.0, mean, 50.0, 3),
        ("books", "a"): (1, 4.0, 50.0, 4.0, 50.0, 1),
    }


def test_replies_enter_once_and_edits_beside_them(spark, small_dir, tmp_path):
    json = '{"rating":5,"dates":{"publishedDate":"2026-01-05"},"reply":%s}'
    bodies = [
        '{"message":" thanks ","publishedDate":"2026-01-06T00:00:00Z"}', '{"message":"thanks","publishedDate":"2026-01-06"}', '{"message":"Thanks","publishedDate":"2026-01-06"}',
        "{}", "null", '"text"', '{"message":5,"publishedDate":"soon"}', '{"message":7,"publishedDate":"2026-01-07"}', '{"message":"no time"}',
    ]
    pages = spark.createDataFrame(
        [("a", "5", "2026-01-05", " ", json % b) for b in bodies] + [("a", "9", "2026-01-05", None, json % bodies[0])],
        "domain string, rating_json string, published string, display_name string, review_json string",
    )
    found = replies.page_replies(pages)
    assert {(r.reviewer_name, r.reply_text, r.replied_at) for r in found.collect()} == {
        (None, "thanks", HOURS(24)), (None, "Thanks", HOURS(24)), (None, None, HOURS(48)), (None, "no time", None)}
    assert replies.unseen_replies(found, found.where("reply_text = 'thanks' or reply_text is null")).count() == 2
    assert jobs.company_reply_ingest(spark, small_dir, str(tmp_path)).count() > 0
    assert jobs.company_reply_ingest(spark, small_dir, str(tmp_path)).isEmpty()


def test_predictions_are_as_good_as_the_rating_and_repeat(spark, tables_dir):
    got = jobs.predict_sentiment(spark, tables_dir)
    rated = duck(tables_dir).execute("""
        SELECT sum(most) FROM (SELECT star_rating, max(n) AS most FROM (
          SELECT star_rating, sentiment, count(*) AS n FROM reviews
          WHERE trim(text) <> '' AND sentiment IN ('positive', 'negative', 'neutral') GROUP BY ALL) GROUP BY ALL)""").fetchone()[0]
    known = got.where(F.col("sentiment").isin(schemas.SENTIMENTS))
    assert known.where("predicted = sentiment").count() >= rated - 0.05 * known.count()
    shuffled = sentiment.predict_sentiment(jobs.load(spark, tables_dir, "reviews").repartition(7))
    assert same_bag(rows_of(got), rows_of(shuffled))


def test_words_decide_where_ratings_do_not_and_own_labels_never(spark):
    good, bad = ("positive", None, None, None), LABELS
    rows = [review(text=f"lovely parcel {i}", stars=None, labels=good) for i in range(60)] + [review(text=f"awful parcel {i}", stars=None, labels=bad) for i in range(60)]
    # A text that always comes with the wrong label is still read by its words.
    rows += [review(text="awful parcel", stars=None, labels=good)] * 10 + [review(text="lovely", title=None, stars=None, labels=("mixed", None, None, None)), review(text=" ")]
    got = sentiment.predict_sentiment(table(spark, *rows)).withColumn("n", F.lit(1)).groupBy("sentiment", "predicted").count().collect()
    assert {tuple(r) for r in got} == {("positive", "positive", 60), ("negative", "negative", 60), ("positive", "negative", 10), ("mixed", "positive", 1)}
    assert {r.predicted for r in sentiment.predict_sentiment(table(spark, review())).collect()} <= set(schemas.SENTIMENTS)


def test_themes_join_wordings_with_a_telling_word(spark):
    said = [
        ("a", "The card was charged twice", 3), ("a", "They charge me two times", 1), ("a", "Charging errors", 1), ("a", "The parcel came late", 2),
        ("a", "Late again", 1), ("b", "The parcel came late", 1), ("b", "The app is slow", 2), ("b", "!!!", 1), ("b", " ", 5),
    ]
    rows = [review(domain=d, labels=("negative", None, p, None)) for d, p, n in said for _ in range(n)]
    got = themes.pain_point_themes(table(spark, *rows, review(labels=("positive", None, "The card was charged twice", None)))).collect()
    assert sorted((r.domain, r.rank, r.theme, r.reviews, r.pain_points) for r in got) == [
        ("a", 1, "The card was charged twice", 5, 3), ("a", 2, "The parcel came late", 3, 2),
        ("b", 1, "The app is slow", 2, 1), ("b", 2, "!!!", 1, 1), ("b", 3, "The parcel came late", 1, 1),
    ]
    assert next(r for r in got if r.domain == "a" and r.rank == 2).examples == ["The parcel came late", "Late again"]
