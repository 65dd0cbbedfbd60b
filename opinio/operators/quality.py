"""Data-quality audit and repair of the reviews table.

The audits are one aggregation each: every measure is a conditional count or
an extreme, computed with partial aggregation in a single scan.  The four
repairs are row-wise projections (plus one filter) that Catalyst collapses
into one pass, applied in a fixed order: clamp ratings, null old dates,
reconcile the text flag, drop empty rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from opinio import schemas
from opinio.functions import has_content
from opinio.functions.text import strip_sql

AS_OF = "2026-07-01 00:00:00"
DATE_FLOOR = "2010-01-01 00:00:00"


def _ts(text: str) -> Column:
    return F.to_timestamp(F.lit(text))


def duplicate_count() -> Column:
    """Row count minus distinct keys, NULL domain or name read as ''.

    ``count_distinct`` skips keys with a NULL date, so every NULL-date row
    counts as a duplicate candidate.
    """
    return F.count(F.lit(1)) - F.count_distinct(
        F.coalesce(F.col("domain"), F.lit("")),
        F.col("date_published"),
        F.coalesce(F.col("reviewer_name"), F.lit("")),
    )


def quality_report(reviews: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Seventeen measures of missing, out-of-range, inconsistent and duplicate data."""
    rating, date = F.col("star_rating"), F.col("date_published")
    flag, text, title = F.col("has_text"), F.col("text"), F.col("title")
    return reviews.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("domain").isNull()).alias("null_domains"),
        F.count_if(rating.isNull()).alias("null_ratings"),
        F.count_if((rating < 1) | (rating > 5)).alias("out_of_range"),
        F.count_if(rating < 1).alias("rating_b1"),
        F.count_if(rating > 5).alias("rating_a5"),
        F.min(rating).alias("min_rating"),
        F.max(rating).alias("max_rating"),
        F.count_if(date.isNull()).alias("null_dates"),
        F.count_if(date > _ts(as_of)).alias("future_dates"),
        F.count_if(date < _ts(DATE_FLOOR)).alias("past_dates"),
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
        F.count_if(text.isNull() & title.isNull()).alias("empty_rev"),
        F.count_if(flag & text.isNull()).alias("mismatch"),
        F.count_if((flag == F.lit(False)) & text.isNotNull()).alias("inv_mismatch"),
        duplicate_count().alias("double_candidates"),
    )


_DOUBLE_CANDIDATES_SQL = (
    "count(*) - count(DISTINCT (coalesce(domain, ''), date_published, coalesce(reviewer_name, ''))) "
    "FILTER (WHERE date_published IS NOT NULL)"
)

QUALITY_REPORT_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE domain IS NULL) AS null_domains,
       count(*) FILTER (WHERE star_rating IS NULL) AS null_ratings,
       count(*) FILTER (WHERE star_rating < 1 OR star_rating > 5) AS out_of_range,
       count(*) FILTER (WHERE star_rating < 1) AS rating_b1,
       count(*) FILTER (WHERE star_rating > 5) AS rating_a5,
       min(star_rating) AS min_rating,
       max(star_rating) AS max_rating,
       count(*) FILTER (WHERE date_published IS NULL) AS null_dates,
       count(*) FILTER (WHERE date_published > TIMESTAMPTZ '2026-07-01 00:00:00+00') AS future_dates,
       count(*) FILTER (WHERE date_published < TIMESTAMPTZ '2010-01-01 00:00:00+00') AS past_dates,
       min(date_published) AS min_date,
       max(date_published) AS max_date,
       count(*) FILTER (WHERE text IS NULL AND title IS NULL) AS empty_rev,
       count(*) FILTER (WHERE has_text AND text IS NULL) AS mismatch,
       count(*) FILTER (WHERE has_text = false AND text IS NOT NULL) AS inv_mismatch,
       {_DOUBLE_CANDIDATES_SQL} AS double_candidates
FROM reviews
"""


def _text_rule() -> Column:
    """What has_text should say: the text is present and not blank."""
    return has_content("text")


def post_repair_report(reviews: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """The eight measures that stay meaningful after repair."""
    rating, date, flag = F.col("star_rating"), F.col("date_published"), F.col("has_text")
    return reviews.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(rating.isNull()).alias("null_ratings"),
        F.count_if((rating < 1) | (rating > 5)).alias("out_of_range"),
        F.count_if(date.isNull()).alias("null_dates"),
        F.count_if(date > _ts(as_of)).alias("future_dates"),
        F.count_if(date < _ts(DATE_FLOOR)).alias("past_dates"),
        F.count_if(flag.isNotNull() & (flag != _text_rule())).alias("mismatch"),
        duplicate_count().alias("double_candidates"),
    )


POST_REPAIR_REPORT_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE star_rating IS NULL) AS null_ratings,
       count(*) FILTER (WHERE star_rating < 1 OR star_rating > 5) AS out_of_range,
       count(*) FILTER (WHERE date_published IS NULL) AS null_dates,
       count(*) FILTER (WHERE date_published > TIMESTAMPTZ '2026-07-01 00:00:00+00') AS future_dates,
       count(*) FILTER (WHERE date_published < TIMESTAMPTZ '2010-01-01 00:00:00+00') AS past_dates,
       count(*) FILTER (WHERE has_text IS NOT NULL
                        AND has_text <> coalesce({strip_sql('text')} <> '', false)) AS mismatch,
       {_DOUBLE_CANDIDATES_SQL} AS double_candidates
FROM reviews
"""


def duplicate_review_groups(reviews: DataFrame) -> DataFrame:
    """Every dated review key held by at least two rows, with its copies."""
    return (
        reviews.filter(F.col("date_published").isNotNull())
        .groupBy(
            F.coalesce(F.col("domain"), F.lit("")).alias("domain"),
            F.col("date_published"),
            F.coalesce(F.col("reviewer_name"), F.lit("")).alias("reviewer_name"),
        )
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


DUPLICATE_REVIEW_GROUPS_SQL = """
SELECT coalesce(domain, '') AS domain, date_published, coalesce(reviewer_name, '') AS reviewer_name,
       count(*) AS copies
FROM reviews
WHERE date_published IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) >= 2
"""


def label_audit(reviews: DataFrame) -> DataFrame:
    """Stored label values outside the allowed sentiment and category sets."""
    pairs = reviews.select(
        F.explode(F.array(
            F.struct(F.lit("sentiment").alias("column_name"), F.col("sentiment").alias("value"),
                     (~F.col("sentiment").isin(schemas.SENTIMENTS)).alias("bad")),
            F.struct(F.lit("category").alias("column_name"), F.col("category").alias("value"),
                     (~F.col("category").isin(schemas.CATEGORIES)).alias("bad")),
        )).alias("p")
    ).select("p.*")
    return (
        pairs.filter(F.col("value").isNotNull() & F.col("bad"))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def _in_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


LABEL_AUDIT_SQL = f"""
SELECT 'sentiment' AS column_name, sentiment AS value, count(*) AS n_rows
FROM reviews WHERE sentiment IS NOT NULL AND sentiment NOT IN ({_in_list(schemas.SENTIMENTS)})
GROUP BY sentiment
UNION ALL
SELECT 'category', category, count(*)
FROM reviews WHERE category IS NOT NULL AND category NOT IN ({_in_list(schemas.CATEGORIES)})
GROUP BY category
"""


# ---------------------------------------------------------------- repairs

def clamp_ratings(reviews: DataFrame) -> DataFrame:
    """Ratings below 1 become 1, above 5 become 5; NULL stays NULL."""
    r = F.col("star_rating")
    fixed = F.when(r < 1, F.lit(1).cast("long")).when(r > 5, F.lit(5).cast("long")).otherwise(r)
    return reviews.withColumn("star_rating", fixed)


def null_old_dates(reviews: DataFrame, floor: str = DATE_FLOOR) -> DataFrame:
    """Publication dates strictly before the floor become NULL."""
    d = F.col("date_published")
    return reviews.withColumn("date_published", F.when(~(d < _ts(floor)) | d.isNull(), d))


def reconcile_has_text(reviews: DataFrame) -> DataFrame:
    """A non-NULL has_text becomes 'text is present and not blank'."""
    flag = F.col("has_text")
    return reviews.withColumn("has_text", F.when(flag.isNotNull(), _text_rule()))


EMPTY_ROW_COLUMNS = ["domain", "date_published", "star_rating", "text", "title"]


def drop_empty_rows(reviews: DataFrame) -> DataFrame:
    """Delete rows whose domain, date, rating, text and title are all NULL."""
    return reviews.dropna(how="all", subset=EMPTY_ROW_COLUMNS)


def repair_reviews(reviews: DataFrame) -> DataFrame:
    """The four repairs in their fixed order, as one fused projection."""
    return drop_empty_rows(reconcile_has_text(null_old_dates(clamp_ratings(reviews))))


def rows_changed_by_repair(reviews: DataFrame) -> Column:
    """Aggregate: how many rows one more repair pass would change or delete.

    Every repair is row-wise, so a pass leaves the table unchanged as a bag
    exactly when it changes no row; this counts that in one scan.
    """
    r, d, flag = F.col("star_rating"), F.col("date_published"), F.col("has_text")
    changes = (
        (r < 1) | (r > 5)
        | (d < _ts(DATE_FLOOR))
        | (flag.isNotNull() & (flag != _text_rule()))
    )
    empty = F.lit(True)
    for c in EMPTY_ROW_COLUMNS:
        empty = empty & F.col(c).isNull()
    return F.count_if(F.coalesce(changes, F.lit(False)) | empty)


CLAMP_RATINGS_SQL = """
SELECT * REPLACE (CASE WHEN star_rating < 1 THEN 1 WHEN star_rating > 5 THEN 5
                       ELSE star_rating END AS star_rating)
FROM reviews
"""

NULL_OLD_DATES_SQL = """
SELECT * REPLACE (CASE WHEN date_published < TIMESTAMPTZ '2010-01-01 00:00:00+00' THEN NULL
                       ELSE date_published END AS date_published)
FROM reviews
"""

RECONCILE_HAS_TEXT_SQL = f"""
SELECT * REPLACE (CASE WHEN has_text IS NOT NULL
                       THEN coalesce({strip_sql('text')} <> '', false) END AS has_text)
FROM reviews
"""

DROP_EMPTY_ROWS_SQL = """
SELECT * FROM reviews
WHERE NOT (domain IS NULL AND date_published IS NULL AND star_rating IS NULL
           AND text IS NULL AND title IS NULL)
"""

REPAIR_REVIEWS_SQL = f"""
WITH r AS (
  SELECT * REPLACE (
    CASE WHEN star_rating < 1 THEN 1 WHEN star_rating > 5 THEN 5 ELSE star_rating END AS star_rating,
    CASE WHEN date_published < TIMESTAMPTZ '2010-01-01 00:00:00+00' THEN NULL
         ELSE date_published END AS date_published,
    CASE WHEN has_text IS NOT NULL THEN coalesce({strip_sql('text')} <> '', false) END AS has_text)
  FROM reviews
)
SELECT * FROM r
WHERE NOT (domain IS NULL AND date_published IS NULL AND star_rating IS NULL
           AND text IS NULL AND title IS NULL)
"""

AUDIT_AND_REPAIR_SQL = (
    "WITH repaired AS (" + REPAIR_REVIEWS_SQL + ")\n"
    + POST_REPAIR_REPORT_SQL.replace("FROM reviews", "FROM repaired")
)


def merchant_data_health(reviews: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per merchant: how much of its data is stale, unlabelled or faulty.

    One row per non-NULL domain: total_rows; pending_labels (labelling
    backlog: sentiment NULL with text present and not blank); bad_ratings
    (NULL or outside 1-5); undated (NULL date or before 2010); future_dated
    (after as_of); duplicate_rows (rows minus distinct dated keys, so
    undated rows count too); last_scraped.  Sorted by pending_labels
    descending, then domain.  One aggregation; the distinct count is planned
    per (domain, key) with partial aggregation.
    """
    rating, date = F.col("star_rating"), F.col("date_published")
    return (
        reviews.filter(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("sentiment").isNull() & F.coalesce(F.col("has_text"), F.lit(False))
                       & has_content("text")).alias("pending_labels"),
            F.count_if(rating.isNull() | (rating < 1) | (rating > 5)).alias("bad_ratings"),
            F.count_if(date.isNull() | (date < _ts(DATE_FLOOR))).alias("undated"),
            F.count_if(date > _ts(as_of)).alias("future_dated"),
            (F.count(F.lit(1)) - F.count_distinct(date, F.coalesce(F.col("reviewer_name"), F.lit(""))))
            .alias("duplicate_rows"),
            F.max("scraped_at").alias("last_scraped"),
        )
        .orderBy(F.desc("pending_labels"), "domain")
    )


MERCHANT_DATA_HEALTH_SQL = f"""
SELECT domain,
       count(*) AS total_rows,
       count(*) FILTER (WHERE sentiment IS NULL AND coalesce(has_text, false)
                        AND coalesce({strip_sql('text')} <> '', false)) AS pending_labels,
       count(*) FILTER (WHERE star_rating IS NULL OR star_rating < 1 OR star_rating > 5) AS bad_ratings,
       count(*) FILTER (WHERE date_published IS NULL
                        OR date_published < TIMESTAMPTZ '2010-01-01 00:00:00+00') AS undated,
       count(*) FILTER (WHERE date_published > TIMESTAMPTZ '2026-07-01 00:00:00+00') AS future_dated,
       count(*) - count(DISTINCT (date_published, coalesce(reviewer_name, '')))
                  FILTER (WHERE date_published IS NOT NULL) AS duplicate_rows,
       max(scraped_at) AS last_scraped
FROM reviews
WHERE domain IS NOT NULL
GROUP BY domain
ORDER BY pending_labels DESC, domain
"""
