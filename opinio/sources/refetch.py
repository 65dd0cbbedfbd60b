"""Pages that must be fetched again, as an error hides their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from opinio.operators.enrich import whole_json
from opinio.session import allow_repeated_fields, materialize
from opinio.sources import pages


def pages_to_refetch(raw_pages: DataFrame) -> DataFrame:
    """Per crawl, kept pages whose data is no valid JSON, and the page at which an error ended the crawl.

    A crawl ends truly at a page that is not found, or that was fetched and holds no
    data.  Any other end is ``cut_off``: no such page, another status, or no body.

    Page bodies are read once; what follows uses a few stored columns per page.
    """
    allow_repeated_fields(raw_pages.sparkSession)
    latest = pages.latest_fetches(raw_pages).withColumn("payload", pages.page_payload()).select(
        "crawl_id", "page_number", pages.ends_sequence("payload").alias("ends"), whole_json(F.col("payload")).isNull().alias("broken"),
        ((F.col("status_code") == 404) | ((F.col("status_code") == 200) & F.col("html").isNotNull())).alias("true_end"),
    )
    latest = materialize(latest, "page-states")
    crawls = raw_pages.groupBy("crawl_id").agg(F.min("domain").alias("domain"))
    broken = pages.kept_pages(latest).where("broken").select("crawl_id", "page_number", F.lit("unreadable").alias("reason"))
    ends = pages.crawl_cutoffs(pages.page_marks(latest))
    # A crawl without any page from 1 on has no cutoff: its first page is missing.
    ends = crawls.select("crawl_id").join(ends, "crawl_id", "left").select("crawl_id", F.coalesce("cutoff", F.lit(1)).alias("page_number"))
    cut = ends.join(latest.where("true_end"), ["crawl_id", "page_number"], "left_anti").withColumn("reason", F.lit("cut_off"))
    return broken.unionByName(cut).join(crawls, "crawl_id").select("crawl_id", "domain", F.col("page_number").cast("int"), "reason")


# ---------------------------------------------------------------- reference SQL

PAGES_TO_REFETCH_SQL = "WITH " + pages.KEPT_PAGES_CTE + """,
crawls AS (SELECT crawl_id, min(domain) AS domain FROM raw_pages GROUP BY crawl_id),
next AS (
  SELECT c.crawl_id, (coalesce(max(k.page_number), 0) + 1)::INTEGER AS page_number
  FROM crawls c LEFT JOIN kept k ON k.crawl_id = c.crawl_id GROUP BY c.crawl_id
), listed AS (
  SELECT crawl_id, page_number, 'unreadable' AS reason FROM kept WHERE NOT json_valid(payload)
  UNION ALL
  SELECT n.crawl_id, n.page_number, 'cut_off' FROM next n
  LEFT JOIN latest l ON l.crawl_id = n.crawl_id AND l.page_number = n.page_number
  WHERE NOT coalesce(l.status_code = 404 OR (l.status_code = 200 AND l.html IS NOT NULL), false)
)
SELECT l.crawl_id, c.domain, l.page_number, l.reason FROM listed l JOIN crawls c ON c.crawl_id = l.crawl_id
"""
