"""Incremental joins and merges on the review key.

The key is (domain, date_published, reviewer_name).  By default two NULL
names are equal (a null-safe equi-join, which Spark still plans as a hash or
sort-merge join on the coalesced key).  The ``compat`` forms reproduce merges
that compare names with plain ``=``, so a NULL name never matches.

All joins are equi-joins on the full key, so a merchant holding a large share
of the rows is still spread over many partitions by date and name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from opinio import schemas
from opinio.sources.tables import add_label_columns

AS_OF = "2026-07-01 00:00:00"


def key_match(left: DataFrame, right: DataFrame, null_safe: bool = True) -> Column:
    """Join condition on the review key; names compared null-safely by default."""
    cond = (left["domain"] == right["domain"]) & (
        left["date_published"] == right["date_published"]
    )
    if null_safe:
        return cond & left["reviewer_name"].eqNullSafe(right["reviewer_name"])
    return cond & (left["reviewer_name"] == right["reviewer_name"])


# ---------------------------------------------------------------- freshness

def _last_scrapes(reviews: DataFrame) -> DataFrame:
    return (
        reviews.filter(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.max("scraped_at").alias("last_scraped"), F.count(F.lit(1)).alias("review_rows"))
    )


def domain_freshness(leads: DataFrame, reviews: DataFrame, as_of: str = AS_OF,
                     days: int = 7) -> DataFrame:
    """Per distinct lead domain: latest scrape, stored rows and whether it is stale.

    Reviews are aggregated to one row per domain before the join.
    """
    edge = F.to_timestamp(F.lit(as_of)) - F.make_dt_interval(F.lit(days))
    last = F.col("last_scraped")
    return (
        leads.select("domain").distinct()
        .join(_last_scrapes(reviews), "domain", "left")
        .select(
            "domain",
            "last_scraped",
            F.coalesce(F.col("review_rows"), F.lit(0).cast("long")).alias("review_rows"),
            (last.isNull() | (last < edge)).alias("stale"),
        )
    )


def stale_domains(leads: DataFrame, reviews: DataFrame, as_of: str = AS_OF,
                  days: int = 7) -> DataFrame:
    """Lead domains never scraped or last scraped before as_of minus ``days``."""
    return (
        domain_freshness(leads, reviews, as_of, days)
        .filter(F.col("stale"))
        .select("domain")
        .orderBy("domain")
    )


DOMAIN_FRESHNESS_SQL = """
WITH l AS (SELECT DISTINCT domain FROM leads),
r AS (SELECT domain, max(scraped_at) AS last_scraped, count(*) AS review_rows
      FROM reviews WHERE domain IS NOT NULL GROUP BY domain)
SELECT l.domain, r.last_scraped, coalesce(r.review_rows, 0) AS review_rows,
       (r.last_scraped IS NULL OR r.last_scraped < TIMESTAMPTZ '2026-06-24 00:00:00+00') AS stale
FROM l LEFT JOIN r ON l.domain = r.domain
"""

STALE_DOMAINS_SQL = (
    "SELECT domain FROM (" + DOMAIN_FRESHNESS_SQL + ") WHERE stale ORDER BY domain"
)


# ---------------------------------------------------------------- inserts

def first_per_key(rows: DataFrame, order: list[str], columns: list[str]) -> DataFrame:
    """One row per review key (NULL names in one group), first by ``order``.

    A grouped ``min`` over a struct that leads with the ordering columns
    picks the first row.  Unlike a window over the key it aggregates
    partially before the shuffle, so a key repeated across a large share of
    the rows costs one row per task, not one task.  Ties on ``order`` fall
    to the smallest remaining columns.
    """
    rest = [c for c in columns if c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    return rows.groupBy(*[F.col(c).alias(f"_k_{c}") for c in schemas.REVIEW_KEY]).agg(best).select(
        *[F.col(f"_first.{c}").alias(c) for c in columns]
    )


def insert_new_reviews(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert-only merge: incoming rows whose key the target lacks.

    Among new rows sharing a key only the first by page_number, position is
    inserted.  The output is the rows to append, with NULL labels; stored
    rows are never touched.
    """
    firsts = first_per_key(incoming, ["page_number", "position"], schemas.REVIEW_CORE_COLUMNS)
    keys = target.select(*schemas.REVIEW_KEY)
    new = firsts.join(keys, key_match(firsts, keys), "left_anti")
    return add_label_columns(new.select(*schemas.REVIEW_CORE_COLUMNS)).select(
        *schemas.REVIEW_COLUMNS
    )


INSERT_NEW_REVIEWS_SQL = """
WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY domain, date_published, reviewer_name
                                 ORDER BY page_number, position, title NULLS FIRST, text NULLS FIRST,
                                          star_rating NULLS FIRST, company_replied NULLS FIRST,
                                          language NULLS FIRST, has_text NULLS FIRST,
                                          scraped_at NULLS FIRST) AS rn
    FROM review_staging) WHERE rn = 1
)
SELECT f.domain, f.title, f.text, f.star_rating, f.date_published, f.reviewer_name,
       f.company_replied, f.language, f.has_text, f.scraped_at,
       CAST(NULL AS VARCHAR) AS sentiment, CAST(NULL AS VARCHAR) AS category,
       CAST(NULL AS VARCHAR) AS pain_point, CAST(NULL AS VARCHAR) AS insight
FROM firsts f
WHERE NOT EXISTS (
  SELECT 1 FROM reviews r
  WHERE r.domain = f.domain AND r.date_published = f.date_published
    AND r.reviewer_name IS NOT DISTINCT FROM f.reviewer_name)
"""


def insert_new_reviews_compat(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert-only merge as page-by-page merges with plain ``=`` behave.

    A row with a NULL key part always enters.  Otherwise a key enters when no
    target row has it; all its copies on its earliest page enter together.
    """
    full_key = (
        F.col("domain").isNotNull() & F.col("date_published").isNotNull()
        & F.col("reviewer_name").isNotNull()
    )
    keyless = incoming.filter(~full_key)
    keyed = incoming.filter(full_key)
    # The earliest page of each key, by a partial aggregation, then every
    # row of that key on that page by a semi-join.
    first_pages = keyed.groupBy(*schemas.REVIEW_KEY).agg(F.min("page_number").alias("page_number"))
    earliest = keyed.join(first_pages, schemas.REVIEW_KEY + ["page_number"], "left_semi")
    keys = target.select(*schemas.REVIEW_KEY)
    new = earliest.join(keys, key_match(earliest, keys, null_safe=False), "left_anti")
    out = new.unionByName(keyless)
    return add_label_columns(out.select(*schemas.REVIEW_CORE_COLUMNS)).select(
        *schemas.REVIEW_COLUMNS
    )


INSERT_NEW_REVIEWS_COMPAT_SQL = """
WITH keyed AS (
  SELECT * FROM (
    SELECT *, min(page_number) OVER (PARTITION BY domain, date_published, reviewer_name) AS first_page
    FROM review_staging
    WHERE domain IS NOT NULL AND date_published IS NOT NULL AND reviewer_name IS NOT NULL)
  WHERE page_number = first_page
), picked AS (
  SELECT * FROM keyed k WHERE NOT EXISTS (
    SELECT 1 FROM reviews r WHERE r.domain = k.domain AND r.date_published = k.date_published
      AND r.reviewer_name = k.reviewer_name)
  UNION ALL
  SELECT *, NULL FROM review_staging
  WHERE domain IS NULL OR date_published IS NULL OR reviewer_name IS NULL
)
SELECT domain, title, text, star_rating, date_published, reviewer_name, company_replied,
       language, has_text, scraped_at,
       CAST(NULL AS VARCHAR) AS sentiment, CAST(NULL AS VARCHAR) AS category,
       CAST(NULL AS VARCHAR) AS pain_point, CAST(NULL AS VARCHAR) AS insight
FROM picked
"""


# ---------------------------------------------------------------- labels

LABEL_STAGING_COLUMNS = schemas.REVIEW_KEY + schemas.LABEL_COLUMNS + ["batch_id", "position"]


def dedupe_labels(labels: DataFrame) -> DataFrame:
    """One label row per key: the smallest (batch_id, position).

    A grouped ``min`` over a struct that leads with (batch_id, position) picks
    the row without a sort, and partial aggregation keeps repeated keys
    map-side.
    """
    ordered = F.struct(
        F.col("batch_id"), F.col("position"),
        *[F.col(c) for c in schemas.LABEL_COLUMNS],
    )
    return (
        labels.groupBy(*schemas.REVIEW_KEY)
        .agg(F.min(ordered).alias("_best"))
        .select(
            *schemas.REVIEW_KEY,
            *[F.col(f"_best.{c}").alias(c) for c in schemas.LABEL_COLUMNS],
            F.col("_best.batch_id").alias("batch_id"),
            F.col("_best.position").alias("position"),
        )
    )


DEDUPE_LABELS_SQL = """
SELECT domain, date_published, reviewer_name, sentiment, category, pain_point, insight,
       batch_id, position
FROM (
  SELECT *, row_number() OVER (PARTITION BY domain, date_published, reviewer_name
                               ORDER BY batch_id, position, sentiment NULLS FIRST, category NULLS FIRST,
                                        pain_point NULLS FIRST, insight NULLS FIRST) AS rn
  FROM label_staging) WHERE rn = 1
"""


def merge_labels(target: DataFrame, labels: DataFrame, compat: bool = False) -> DataFrame:
    """Update-only merge: unlabelled matching rows take all four labels together.

    Only rows whose sentiment is NULL and whose domain and date are known can
    change, so only they are joined; all others pass through without a shuffle.  Labels are first reduced
    to one row per key, so the left join never multiplies rows; a matched
    row takes the label row's four values, NULLs included.
    """
    best = dedupe_labels(labels).select(
        *[F.col(c).alias(f"_l_{c}") for c in schemas.REVIEW_KEY + schemas.LABEL_COLUMNS],
        F.lit(True).alias("_matched"),
    )
    cond = (F.col("domain") == F.col("_l_domain")) & (
        F.col("date_published") == F.col("_l_date_published")
    )
    if compat:
        cond = cond & (F.col("reviewer_name") == F.col("_l_reviewer_name"))
    else:
        cond = cond & F.col("reviewer_name").eqNullSafe(F.col("_l_reviewer_name"))
    can_match = F.expr("sentiment is null and domain is not null and date_published is not null")
    done = target.filter(~can_match)
    open_rows = target.filter(can_match)
    joined = open_rows.join(best, cond, "left")
    take = F.coalesce(F.col("_matched"), F.lit(False))
    out = []
    for c in target.columns:
        if c in schemas.LABEL_COLUMNS:
            out.append(F.when(take, F.col(f"_l_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return done.unionByName(joined.select(*out))


def _merge_labels_sql(name_match: str) -> str:
    return f"""
WITH best AS ({DEDUPE_LABELS_SQL})
SELECT r.domain, r.title, r.text, r.star_rating, r.date_published, r.reviewer_name,
       r.company_replied, r.language, r.has_text, r.scraped_at,
       CASE WHEN b.domain IS NOT NULL AND r.sentiment IS NULL THEN b.sentiment ELSE r.sentiment END AS sentiment,
       CASE WHEN b.domain IS NOT NULL AND r.sentiment IS NULL THEN b.category ELSE r.category END AS category,
       CASE WHEN b.domain IS NOT NULL AND r.sentiment IS NULL THEN b.pain_point ELSE r.pain_point END AS pain_point,
       CASE WHEN b.domain IS NOT NULL AND r.sentiment IS NULL THEN b.insight ELSE r.insight END AS insight
FROM reviews r LEFT JOIN best b
  ON r.domain = b.domain AND r.date_published = b.date_published AND {name_match}
"""


MERGE_LABELS_SQL = _merge_labels_sql("r.reviewer_name IS NOT DISTINCT FROM b.reviewer_name")
MERGE_LABELS_COMPAT_SQL = _merge_labels_sql("r.reviewer_name = b.reviewer_name")
