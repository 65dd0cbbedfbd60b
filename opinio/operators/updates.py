"""Updates of stored reviews: newer copies, and removal of repeated ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from opinio import schemas
from opinio.operators.merge import key_match
from opinio.sources.tables import add_label_columns, as_reviews

#: Columns that a newer copy of a review brings.
RENEWED = ["title", "text", "star_rating", "company_replied", "language", "has_text", "scraped_at"]
#: Labels describe these; when one changes they no longer hold.
LABELLED = ["title", "text", "star_rating"]


def newest_copies(incoming: DataFrame) -> DataFrame:
    """One row per review key: the latest ``scraped_at``, then the first by page and position."""
    order = F.struct((-F.unix_micros("scraped_at")).alias("_age"), "page_number", "position", *schemas.REVIEW_CORE_COLUMNS)
    best = incoming.groupBy(*(F.col(c).alias(f"_{c}") for c in schemas.REVIEW_KEY)).agg(F.min(order).alias("_best"))
    return best.select(*(f"_best.{c}" for c in schemas.REVIEW_CORE_COLUMNS))


def refresh_reviews(reviews: DataFrame, incoming: DataFrame) -> DataFrame:
    """The reviews table after newer copies replaced stored reviews and unseen ones were added.

    A stored row scraped later than the copy stays as it is.  Where title, text or
    rating change, the labels become NULL, so that the review is labelled again.

    Incoming keys are few beside the stored ones, so Spark can broadcast them and
    leave the stored rows where they are; the second join then meets only keys found.
    """
    newest = newest_copies(incoming)
    stored = as_reviews(reviews)
    new = newest.select(*(F.col(c).alias(f"_{c}") for c in schemas.REVIEW_CORE_COLUMNS))
    same = (F.col("domain") == F.col("_domain")) & (F.col("date_published") == F.col("_date_published"))
    met = stored.join(new, same & F.col("reviewer_name").eqNullSafe(F.col("_reviewer_name")), "left")
    take = F.coalesce(F.col("_scraped_at") >= F.col("scraped_at"), F.lit(False))
    changed = F.lit(False)
    for c in LABELLED:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_{c}"))
    value = {c: F.when(take, F.col(f"_{c}")).otherwise(F.col(c)) for c in RENEWED}
    value |= {c: F.when(~(take & changed), F.col(c)) for c in schemas.LABEL_COLUMNS}
    updated = met.select(*(value.get(c, F.col(c)).alias(c) for c in schemas.REVIEW_COLUMNS))

    keys = reviews.select(*schemas.REVIEW_KEY)
    found = keys.join(newest.select(*schemas.REVIEW_KEY), key_match(keys, newest), "left_semi").distinct()
    return updated.unionByName(add_label_columns(newest.join(found, key_match(newest, found), "left_anti")))


def remove_duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review key; a missing domain or name counts as an empty one.

    A labelled copy stays before others, then the one scraped first.  Rows
    without a publication date have no key and all stay.
    """
    stored = as_reviews(reviews)
    order = F.struct(F.col("sentiment").isNull().alias("_open"), F.col("scraped_at").alias("_scraped"), *schemas.REVIEW_COLUMNS)
    keys = F.coalesce("domain", F.lit("")).alias("_domain"), "date_published", F.coalesce("reviewer_name", F.lit("")).alias("_name")
    kept = stored.where("date_published is not null").groupBy(*keys).agg(F.min(order).alias("_kept"))
    return kept.select(*(f"_kept.{c}" for c in schemas.REVIEW_COLUMNS)).unionByName(stored.where("date_published is null"))


# ---------------------------------------------------------------- reference SQL

_CORE = ", ".join(schemas.REVIEW_CORE_COLUMNS)
_NULLS_FIRST = lambda columns: ", ".join(f"{c} NULLS FIRST" for c in columns)
_TAKE = "n.scraped_at >= r.scraped_at"
_CHANGED = " OR ".join(f"r.{c} IS DISTINCT FROM n.{c}" for c in LABELLED)
_VALUES = ", ".join(
    f"CASE WHEN {_TAKE} THEN n.{c} ELSE r.{c} END AS {c}" if c in RENEWED
    else f"CASE WHEN {_TAKE} AND ({_CHANGED}) THEN NULL ELSE r.{c} END AS {c}" if c in schemas.LABEL_COLUMNS
    else f"r.{c}"
    for c in schemas.REVIEW_COLUMNS
)
_MATCH = "r.domain = n.domain AND r.date_published = n.date_published AND r.reviewer_name IS NOT DISTINCT FROM n.reviewer_name"

REFRESH_REVIEWS_SQL = f"""
WITH newest AS (
  SELECT {_CORE} FROM (
    SELECT *, row_number() OVER (PARTITION BY domain, date_published, reviewer_name
                                 ORDER BY scraped_at DESC, page_number, position, {_NULLS_FIRST(schemas.REVIEW_CORE_COLUMNS)}) AS rn
    FROM review_staging) WHERE rn = 1
)
SELECT {_VALUES} FROM reviews r LEFT JOIN newest n ON {_MATCH}
UNION ALL
SELECT {_CORE}, NULL, NULL, NULL, NULL FROM newest n WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE {_MATCH})
"""

REMOVE_DUPLICATE_REVIEWS_SQL = f"""
SELECT {", ".join(schemas.REVIEW_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY coalesce(domain, ''), date_published, coalesce(reviewer_name, '')
                               ORDER BY sentiment IS NULL, scraped_at, {_NULLS_FIRST(schemas.REVIEW_COLUMNS)}) AS rn
  FROM reviews)
WHERE rn = 1 OR date_published IS NULL
"""
