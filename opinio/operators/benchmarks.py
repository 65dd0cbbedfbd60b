"""Comparisons between merchants, and how fast they answer complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from opinio import schemas
from opinio.functions import strip_ws
from opinio.functions.text import strip_sql
from opinio.operators.merge import key_match
from opinio.operators.numbering import number_rows

HOUR = 3_600_000_000  # in microseconds


def exact_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """The exact median of ``value`` (a whole number, not NULL) per ``group``: ``group, median``.

    Rows are numbered by group and value over all tasks, so a group of any size
    is spread; only the one or two middle rows of each group are then joined.
    """
    numbered = number_rows(values.select(group, value), [F.col(group), F.col(value)], "_n")
    spans = numbered.groupBy(F.col(group).alias("_group")).agg(F.min("_n").alias("_first"), F.max("_n").alias("_last"))
    middle = F.expr("_n in ((_first + _last) div 2, (_first + _last + 1) div 2)")
    return numbered.join(spans, F.col(group).eqNullSafe(F.col("_group"))).where(middle).groupBy(group).agg(F.avg(value).alias("median"))


def merchant_reply_gap(reviews: DataFrame, replies: DataFrame) -> DataFrame:
    """Per merchant: negative reviews, those answered, and the median hours to the first reply.

    Repeated reviews count once.  Replies without a time or from before the
    review are ignored.
    """
    negative = reviews.where("sentiment = 'negative' and domain is not null and date_published is not null").select(*schemas.REVIEW_KEY).distinct()
    # The publication time is part of the key, so early replies go before the join.
    first = replies.where("replied_at >= date_published").groupBy(*schemas.REVIEW_KEY).agg(F.min("replied_at").alias("replied_at"))
    gap = (F.unix_micros("replied_at") - F.unix_micros(negative["date_published"])).alias("gap")
    met = negative.join(first, key_match(negative, first), "left").select(negative["domain"], gap)
    medians = exact_medians(met.where("gap is not null"), "domain", "gap")
    counts = met.groupBy("domain").agg(F.count("*").alias("negative_reviews"), F.count("gap").alias("answered"))
    return counts.join(medians, "domain", "left").select("domain", "negative_reviews", "answered", (F.col("median") / HOUR).alias("median_hours"))


def industry_benchmark(reviews: DataFrame, leads: DataFrame) -> DataFrame:
    """Each rated merchant's average rating and reply rate beside those of its industry.

    A merchant belongs to every industry that its leads name.  Reviews shrink to one
    row per merchant before anything is joined, so an industry holds one row per merchant.
    """
    merchants = reviews.where("domain is not null").groupBy("domain").agg(
        F.avg("star_rating").alias("avg_rating"), (F.count_if("company_replied") * 100 / F.count("*")).alias("reply_ratio")
    ).where("avg_rating is not null")
    named = leads.where(strip_ws("industry") != "").select("industry", "domain").distinct()
    industry = Window.partitionBy("industry")
    return merchants.join(named, "domain").select(
        "industry", "domain", F.count("*").over(industry).alias("merchants"), "avg_rating", "reply_ratio",
        F.avg("avg_rating").over(industry).alias("industry_rating"), F.avg("reply_ratio").over(industry).alias("industry_reply_ratio"),
        F.rank().over(industry.orderBy(F.desc("avg_rating"))).cast("long").alias("rating_rank"),
    )


# ---------------------------------------------------------------- reference SQL

MERCHANT_REPLY_GAP_SQL = f"""
WITH negative AS (
  SELECT DISTINCT domain, date_published, reviewer_name FROM reviews
  WHERE sentiment = 'negative' AND domain IS NOT NULL AND date_published IS NOT NULL
), gaps AS (
  SELECT n.domain, n.date_published, n.reviewer_name, min(epoch_us(c.replied_at) - epoch_us(c.date_published)) AS gap
  FROM negative n LEFT JOIN company_replies c
    ON n.domain = c.domain AND n.date_published = c.date_published AND n.reviewer_name IS NOT DISTINCT FROM c.reviewer_name
   AND c.replied_at >= c.date_published
  GROUP BY ALL
)
SELECT domain, count(*) AS negative_reviews, count(gap) AS answered, median(gap) / {HOUR}.0 AS median_hours FROM gaps GROUP BY domain
"""

INDUSTRY_BENCHMARK_SQL = f"""
WITH merchants AS (
  SELECT domain, avg(star_rating) AS avg_rating, 100 * count(*) FILTER (WHERE company_replied) / count(*) AS reply_ratio
  FROM reviews WHERE domain IS NOT NULL GROUP BY domain HAVING count(star_rating) > 0
), named AS (SELECT DISTINCT industry, domain FROM leads WHERE {strip_sql('industry')} <> '')
SELECT industry, domain, count(*) OVER i AS merchants, avg_rating, reply_ratio, avg(avg_rating) OVER i AS industry_rating,
       avg(reply_ratio) OVER i AS industry_reply_ratio, rank() OVER (PARTITION BY industry ORDER BY avg_rating DESC) AS rating_rank
FROM merchants JOIN named USING (domain) WINDOW i AS (PARTITION BY industry)
"""
