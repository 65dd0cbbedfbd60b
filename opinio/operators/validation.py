"""Validation and normalisation of embedded page reviews.

Works on the rows of ``explode_page_reviews``.  A review is accepted when its
rating is a JSON integer from 1 to 5 and its publication date is valid
ISO-8601; the first failing check names the rejection.  Accepted reviews are
projected into the stored review columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from opinio.functions import clean_text, parse_iso_timestamp
from opinio.functions.text import strip_sql
from opinio.sources.pages import PAGE_REVIEWS_CTE, review_fields

INTEGER_JSON = r"^-?[0-9]+$"
PAGE_KEY = ["crawl_id", "page_number", "position"]


def clean_review_text(page_reviews: DataFrame) -> DataFrame:
    """Title, text and reviewer name stripped of white space, blank to NULL."""
    return page_reviews.select(
        *PAGE_KEY,
        clean_text("title").alias("title"),
        clean_text("text").alias("text"),
        clean_text("display_name").alias("reviewer_name"),
    )


def parse_publish_dates(page_reviews: DataFrame) -> DataFrame:
    """The publication text of each page review and its UTC timestamp."""
    return page_reviews.select(
        *PAGE_KEY, "published", parse_iso_timestamp("published").alias("date_published")
    )


def star_rating(rating_json="rating_json"):
    """The rating when it is a JSON integer from 1 to 5, else NULL."""
    r = F.col(rating_json) if isinstance(rating_json, str) else rating_json
    value = r.try_cast("long")
    return F.when(r.rlike(INTEGER_JSON) & value.between(1, 5), value)


def review_accepted(review_json) -> F.Column:
    """Whether one embedded review (as JSON text) passes validation."""
    fields = review_fields(review_json)
    return F.coalesce(
        star_rating(fields["rating_json"]).isNotNull()
        & parse_iso_timestamp(fields["published"]).isNotNull(),
        F.lit(False),
    )


def with_validation(page_reviews: DataFrame) -> DataFrame:
    """Add star_rating, date_published, accepted and reject_reason."""
    rating = star_rating()
    date = parse_iso_timestamp("published")
    reason = F.when(rating.isNull(), F.lit("rating")).when(date.isNull(), F.lit("date"))
    return page_reviews.withColumns({
        "star_rating": rating,
        "date_published": date,
        "reject_reason": reason,
    }).withColumn("accepted", F.col("reject_reason").isNull())


def validate_page_reviews(page_reviews: DataFrame) -> DataFrame:
    """Accepted flag and rejection reason of every page review."""
    return with_validation(page_reviews).select(
        "crawl_id", "domain", "page_number", "position", "accepted", "reject_reason"
    )


def rejected_page_reviews(page_reviews: DataFrame) -> DataFrame:
    """Every rejected page review with its reason and its JSON text."""
    return (
        with_validation(page_reviews)
        .filter(~F.col("accepted"))
        .select("crawl_id", "domain", "page_number", "position", "reject_reason", "review_json")
    )


def normalize_page_reviews(page_reviews: DataFrame) -> DataFrame:
    """Accepted page reviews in the stored review columns, stamped with fetch time."""
    text = clean_text("text")
    return (
        with_validation(page_reviews)
        .filter(F.col("accepted"))
        .select(
            *PAGE_KEY,
            "domain",
            clean_text("title").alias("title"),
            text.alias("text"),
            "star_rating",
            "date_published",
            clean_text("display_name").alias("reviewer_name"),
            F.col("has_reply").alias("company_replied"),
            text.isNotNull().alias("has_text"),
            F.col("fetched_at").alias("scraped_at"),
        )
    )


def ingest_stats(pages: DataFrame, page_reviews: DataFrame, domains: DataFrame) -> DataFrame:
    """Per crawled domain: pages kept, reviews accepted and skipped.

    ``domains`` lists every crawled domain so one whose crawls keep no page
    still gets a row of zeros.  Both counts are aggregated per domain before
    the joins.
    """
    read = pages.groupBy("domain").agg(F.count(F.lit(1)).alias("pages_read"))
    checked = with_validation(page_reviews).groupBy("domain").agg(
        F.count_if(F.col("accepted")).alias("reviews_accepted"),
        F.count_if(~F.col("accepted")).alias("reviews_skipped"),
    )
    zero = F.lit(0).cast("long")
    return (
        domains.select("domain").distinct()
        .join(read, "domain", "left")
        .join(checked, "domain", "left")
        .select(
            "domain",
            F.coalesce("pages_read", zero).alias("pages_read"),
            F.coalesce("reviews_accepted", zero).alias("reviews_accepted"),
            F.coalesce("reviews_skipped", zero).alias("reviews_skipped"),
        )
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a ``raw_pages`` view, built on the page CTEs.


_ISO_SQL = r"'^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?$'"


def date_sql(col: str) -> str:
    parts = [f"regexp_extract({col}, {_ISO_SQL}, {i})" for i in range(1, 5)]
    normal = (
        f"{parts[0]} || ' ' || CASE WHEN {parts[1]} = '' THEN '00:00:00' ELSE {parts[1]} END"
        f" || '.' || rpad(substr({parts[2]}, 1, 6), 6, '0')"
        f" || CASE WHEN {parts[3]} IN ('', 'Z') THEN '+00:00' ELSE {parts[3]} END"
    )
    return (
        f"CASE WHEN regexp_matches({col}, {_ISO_SQL}) "
        f"THEN try_strptime({normal}, '%Y-%m-%d %H:%M:%S.%f%z') END"
    )


def clean_sql(col: str) -> str:
    return f"nullif({strip_sql(col)}, '')"


CHECKED_CTE = PAGE_REVIEWS_CTE + f""",
checked AS (
  SELECT *,
    CASE WHEN regexp_full_match(rating_json, '-?[0-9]+')
          AND try_cast(rating_json AS BIGINT) BETWEEN 1 AND 5
         THEN try_cast(rating_json AS BIGINT) END AS star_rating,
    {date_sql('published')} AS date_published
  FROM page_reviews
), outcomes AS (
  SELECT *,
    CASE WHEN star_rating IS NULL THEN 'rating' WHEN date_published IS NULL THEN 'date' END AS reject_reason
  FROM checked
)"""

CLEAN_REVIEW_TEXT_SQL = (
    "WITH " + PAGE_REVIEWS_CTE + f"\nSELECT crawl_id, page_number, position, {clean_sql('title')} AS title, "
    f"{clean_sql('text')} AS text, {clean_sql('display_name')} AS reviewer_name FROM page_reviews"
)

PARSE_PUBLISH_DATES_SQL = (
    "WITH " + PAGE_REVIEWS_CTE + f"\nSELECT crawl_id, page_number, position, published, "
    f"{date_sql('published')} AS date_published FROM page_reviews"
)

VALIDATE_PAGE_REVIEWS_SQL = (
    "WITH " + CHECKED_CTE + "\nSELECT crawl_id, domain, page_number, position, "
    "reject_reason IS NULL AS accepted, reject_reason FROM outcomes"
)

REJECTED_PAGE_REVIEWS_SQL = (
    "WITH " + CHECKED_CTE + "\nSELECT crawl_id, domain, page_number, position, reject_reason, "
    "review_json FROM outcomes WHERE reject_reason IS NOT NULL"
)

NORMALIZE_PAGE_REVIEWS_SQL = (
    "WITH " + CHECKED_CTE + f"""
SELECT crawl_id, page_number, position, domain, {clean_sql('title')} AS title,
       {clean_sql('text')} AS text, star_rating, date_published,
       {clean_sql('display_name')} AS reviewer_name, has_reply AS company_replied,
       {clean_sql('text')} IS NOT NULL AS has_text, fetched_at AS scraped_at
FROM outcomes WHERE reject_reason IS NULL"""
)

INGEST_STATS_SQL = (
    "WITH " + CHECKED_CTE + """,
pages_read AS (SELECT domain, count(*) AS pages_read FROM kept GROUP BY domain),
checked_counts AS (
  SELECT domain, count(*) FILTER (WHERE reject_reason IS NULL) AS reviews_accepted,
         count(*) FILTER (WHERE reject_reason IS NOT NULL) AS reviews_skipped
  FROM outcomes GROUP BY domain)
SELECT d.domain, coalesce(p.pages_read, 0) AS pages_read,
       coalesce(j.reviews_accepted, 0) AS reviews_accepted,
       coalesce(j.reviews_skipped, 0) AS reviews_skipped
FROM (SELECT DISTINCT domain FROM raw_pages) d
LEFT JOIN pages_read p ON p.domain = d.domain
LEFT JOIN checked_counts j ON j.domain = d.domain"""
)
