"""Review ingest: fetched pages to newly inserted review rows.

One plan over all crawls: keep each crawl's page sequence, explode and
validate the embedded reviews, clean them, detect their language, keep the
first row per review key (by the crawl's first fetch, then page, then
position), drop keys already stored, and append the rest to the store.
Rejected page reviews go to a quarantine table and per-domain page and review
counts are stored beside them.

The append is restart-safe (see ``ReviewStore``): a run stopped before its
commit leaves no visible rows, and because the inserted rows are "incoming
minus stored", a repeated run after a committed one inserts nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from opinio import schemas
from opinio.operators import language, validation
from opinio.operators.reports import MERCHANT_OVERVIEW_SQL
from opinio.operators.validation import CHECKED_CTE, clean_sql
from opinio.operators.merge import first_per_key, key_match
from opinio.plans.store import ReviewStore, committed_folders
from opinio.session import store_table
from opinio.sources import pages
from opinio.sources.tables import add_label_columns


def incoming_reviews(raw_pages: DataFrame, profiles: DataFrame,
                     work_dir: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(new candidate reviews with language, rejected page reviews, ingest stats).

    With ``work_dir`` the exploded page reviews are stored once and the
    three results are derived from the stored copy, so the page payloads
    are parsed a single time per run.
    """
    kept = pages.trim_page_sequence(raw_pages)
    page_reviews = pages.explode_page_reviews(kept)
    if work_dir is not None:
        page_reviews = store_table(page_reviews, f"{work_dir}/page_reviews")
    normal = validation.normalize_page_reviews(page_reviews)
    detected = language.detect_language(normal, profiles, validation.PAGE_KEY)
    crawl_start = raw_pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("_crawl_start"))
    ranked = detected.join(crawl_start, "crawl_id")
    candidates = first_per_key(
        ranked, ["_crawl_start", "page_number", "position", "crawl_id"], schemas.REVIEW_CORE_COLUMNS
    )
    rows = add_label_columns(candidates).select(*schemas.REVIEW_COLUMNS)
    rejected = validation.rejected_page_reviews(page_reviews)
    stats = validation.ingest_stats(kept, page_reviews, raw_pages)
    return rows, rejected, stats


def new_reviews(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates whose key (NULL names equal) no stored review has."""
    keys = stored.select(*schemas.REVIEW_KEY)
    return candidates.join(keys, key_match(candidates, keys), "left_anti")


def unseen_reviews(candidates: DataFrame, store: ReviewStore) -> DataFrame:
    """Candidates absent from the store, comparing only with stored keys of their months."""
    return new_reviews(candidates, store.keys_near(candidates))


@dataclass
class IngestRun:
    inserted: DataFrame
    part: str | None


def ingest(raw_pages: DataFrame, profiles: DataFrame, store: ReviewStore, work_dir: str,
           commit: bool = True) -> IngestRun:
    """Insert the unseen reviews of ``raw_pages`` into ``store``.

    ``work_dir`` belongs to one input.  A run on it after a stop goes on from
    the candidates, if the stopped run had stored them: pages are then not
    parsed again.

    With ``commit=False`` the rows are written but the part is left without
    its commit marker, as a run stopped before committing leaves it;
    readers ignore it.
    """
    finished = committed_folders(store.spark, f"{work_dir}/candidates")
    if finished:
        candidates = store.spark.read.schema(schemas.REVIEWS).parquet(finished[0])
    else:
        run = uuid.uuid4().hex
        candidates, rejected, stats = incoming_reviews(raw_pages, profiles, f"{work_dir}/{run}")
        rejected.write.parquet(f"{work_dir}/{run}/rejected_page_reviews")
        stats.write.parquet(f"{work_dir}/{run}/ingest_stats")
        candidates = store_table(candidates, f"{work_dir}/candidates/{run}")
    inserted = unseen_reviews(candidates, store)
    part = store.append(inserted, "ingest") if commit else store.append_uncommitted(inserted, "ingest")
    return IngestRun(store.read_part(part), part)


# ---------------------------------------------------------------- reference SQL
# The merchant overview after an ingest, over views of the stored tables.
# Language plays no part in the overview, so the inserted rows are stated
# without it.

INSERTED_REVIEWS_CTE = CHECKED_CTE + f""",
normal AS (
  SELECT crawl_id, page_number, position, domain, {clean_sql('title')} AS title,
         {clean_sql('text')} AS text, star_rating, date_published,
         {clean_sql('display_name')} AS reviewer_name, has_reply AS company_replied,
         {clean_sql('text')} IS NOT NULL AS has_text, fetched_at AS scraped_at
  FROM outcomes WHERE reject_reason IS NULL
), starts AS (SELECT crawl_id, min(fetched_at) AS crawl_start FROM raw_pages GROUP BY crawl_id),
firsts AS (
  SELECT * FROM (
    SELECT n.*, row_number() OVER (PARTITION BY domain, date_published, reviewer_name
                                   ORDER BY s.crawl_start, page_number, position, n.crawl_id,
                                            title NULLS FIRST, text NULLS FIRST) AS rn
    FROM normal n JOIN starts s ON s.crawl_id = n.crawl_id) WHERE rn = 1
), inserted AS (
  SELECT f.* FROM firsts f WHERE NOT EXISTS (
    SELECT 1 FROM reviews r WHERE r.domain = f.domain AND r.date_published = f.date_published
      AND r.reviewer_name IS NOT DISTINCT FROM f.reviewer_name)
)"""

PAGES_TO_OVERVIEW_SQL = (
    "WITH " + INSERTED_REVIEWS_CTE + """,
updated AS (
  SELECT domain, star_rating, sentiment, company_replied FROM reviews
  UNION ALL
  SELECT domain, star_rating, NULL, company_replied FROM inserted
)
""" + MERCHANT_OVERVIEW_SQL.replace("FROM reviews WHERE", "FROM updated WHERE").replace("WITH d AS", ", d AS")
)

REVIEW_INGEST_WITHOUT_LANGUAGE_SQL = (
    "WITH " + INSERTED_REVIEWS_CTE
    + "\nSELECT domain, title, text, star_rating, date_published, reviewer_name, company_replied, "
    "has_text, scraped_at FROM inserted"
)
