"""Versions of reviews over time: what each one said, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from opinio import schemas

#: What visitors see of a review; a change makes a new version.
CONTENT = ["title", "text", "star_rating", "company_replied"]


def review_history(reviews: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per review and version: ``valid_from`` its first sighting, ``valid_to`` the next version's.

    Both tables hold sightings of reviews at ``scraped_at``.  Of several at the same
    time the incoming one counts, by page and position.  Content that comes back after a change
    is a new version.  Stored rows without a domain or date have no key and are left out.

    Repeated sightings are dropped by an aggregation with a partial step; the windows
    then run over the moments at which one single review was seen.
    """
    place = lambda kind, page, position: (F.lit(kind).alias("_kind"), page.cast("int").alias("_page"), position.cast("int").alias("_position"))
    columns = [*schemas.REVIEW_KEY, "scraped_at", F.struct(*CONTENT).alias("content")]
    seen = reviews.where("domain is not null and date_published is not null").select(*columns, *place(1, F.lit(None), F.lit(None)))
    seen = seen.unionByName(incoming.select(*columns, *place(0, F.col("page_number"), F.col("position"))))
    first = F.min(F.struct("_kind", "_page", "_position", "content"))["content"].alias("content")
    one = seen.groupBy(*schemas.REVIEW_KEY, "scraped_at").agg(first)
    in_time = Window.partitionBy(*schemas.REVIEW_KEY).orderBy("scraped_at")
    changes = one.withColumn("_before", F.lag("content").over(in_time)).where(~F.col("content").eqNullSafe(F.col("_before")))
    return changes.select(
        *schemas.REVIEW_KEY, F.row_number().over(in_time).cast("long").alias("version"), *(f"content.{c}" for c in CONTENT),
        F.col("scraped_at").alias("valid_from"), F.lead("scraped_at").over(in_time).alias("valid_to"),
    )


# ---------------------------------------------------------------- reference SQL

_KEY, _CONTENT = ", ".join(schemas.REVIEW_KEY), ", ".join(CONTENT)
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in CONTENT)

REVIEW_HISTORY_SQL = f"""
WITH seen AS (
  SELECT {_KEY}, scraped_at, {_CONTENT}, 1 AS kind, NULL AS page, NULL AS position FROM reviews
  WHERE domain IS NOT NULL AND date_published IS NOT NULL
  UNION ALL SELECT {_KEY}, scraped_at, {_CONTENT}, 0, page_number, position FROM review_staging
), one AS (
  SELECT *, row_number() OVER (PARTITION BY {_KEY}, scraped_at
    ORDER BY kind, page NULLS FIRST, position NULLS FIRST, {", ".join(f"{c} NULLS FIRST" for c in CONTENT)}) AS rn FROM seen
), marked AS (
  SELECT *, row_number() OVER w = 1 OR {_CHANGED} AS changed FROM one WHERE rn = 1
  WINDOW w AS (PARTITION BY {_KEY} ORDER BY scraped_at)
)
SELECT {_KEY}, row_number() OVER w AS version, {_CONTENT}, scraped_at AS valid_from, lead(scraped_at) OVER w AS valid_to
FROM marked WHERE changed WINDOW w AS (PARTITION BY {_KEY} ORDER BY scraped_at)
"""
