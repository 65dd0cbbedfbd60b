"""Weeks in which merchants got far more bad reviews than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from opinio import schemas

SINCE, UNTIL = "2015-01-01 00:00:00", "2026-07-01 00:00:00"
#: Weeks that say what is usual, and the fewest complaints of a surge.
USUAL_WEEKS, FEWEST = 8, 3
#: A Monday from which weeks are numbered.
_MONDAY = "1970-01-05"


def weekly_complaints(reviews: DataFrame) -> DataFrame:
    """Complaints per merchant, week and category: ``domain, week, category, n``.

    The row with a NULL category counts all complaints of the week.  A complaint is a
    review rated 2 or less; its copies count once, under each category that they name.
    """
    bad = reviews.where("star_rating <= 2").groupBy(*schemas.REVIEW_KEY).agg(F.collect_set("category").alias("_named"))
    every = F.concat(F.array(F.lit(None).cast("string")), F.col("_named"))
    return bad.select("domain", _week("date_published").alias("week"), F.explode(every).alias("category")).groupBy(
        "domain", "week", "category").agg(F.count("*").alias("n"))


def _week(time: str):
    """Number of the week that ``time`` lies in, from Monday to Sunday."""
    return F.floor(F.date_diff(F.to_date(time), F.lit(_MONDAY).cast("date")) / 7)


def complaint_surges(reviews: DataFrame, since: str = SINCE, until: str = UNTIL) -> DataFrame:
    """One row per surge: weeks in succession with more than twice the complaints of the eight weeks before each.

    A merchant's first eight weeks can't surge.  Reviews shrink to weekly counts
    before any window or join, so a merchant holds one row per week and category.
    """
    dated = reviews.where("domain is not null").where(F.col("date_published").between(F.lit(since).cast("timestamp"), F.lit(until).cast("timestamp")))
    first = dated.groupBy("domain").agg(_week(F.min("date_published")).alias("_first"))
    weekly = weekly_complaints(dated)
    before = Window.partitionBy("domain").orderBy("week").rangeBetween(-USUAL_WEEKS, -1)
    totals = weekly.where("category is null").withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    high = totals.where((F.col("n") >= FEWEST) & (USUAL_WEEKS * F.col("n") > 2 * F.col("_before"))).join(first, "domain")
    # Weeks in direct succession have the same distance to their row number.
    run = (F.col("week") - F.row_number().over(Window.partitionBy("domain").orderBy("week"))).alias("run")
    weeks = high.where(F.col("week") >= F.col("_first") + USUAL_WEEKS).select("domain", "week", "n", "_before", run)
    topics = (
        weekly.where("category is not null").join(weeks.select("domain", "week", "run"), ["domain", "week"])
        .groupBy("domain", "run", "category").agg(F.sum("n").alias("n"))
        .groupBy("domain", "run").agg(F.min(F.struct(-F.col("n"), F.col("category")))["category"].alias("top_category"))
    )
    surges = weeks.groupBy("domain", "run").agg(
        F.min("week").alias("_from"), F.max("week").alias("_to"), F.sum("n").alias("complaints"),
        (F.min_by("_before", "week") / USUAL_WEEKS).alias("usual"),
    )
    day = lambda week: F.date_add(F.lit(_MONDAY).cast("date"), (F.col(week) * 7).cast("int"))
    return surges.join(topics, ["domain", "run"], "left").select(
        "domain", day("_from").alias("first_week"), day("_to").alias("last_week"), "complaints", "usual", "top_category")


# ---------------------------------------------------------------- reference SQL

COMPLAINT_SURGES_SQL = f"""
WITH dated AS (
  SELECT *, date_trunc('week', date_published)::DATE AS week FROM reviews
  WHERE domain IS NOT NULL AND date_published BETWEEN '{SINCE}' AND '{UNTIL}'
), complaints AS (SELECT DISTINCT domain, week, date_published, reviewer_name FROM dated WHERE star_rating <= 2),
weekly AS (SELECT domain, week, count(*) AS n FROM complaints GROUP BY domain, week),
compared AS (
  SELECT w.domain, w.week, any_value(w.n) AS n, coalesce(sum(p.n), 0) / 8.0 AS usual
  FROM weekly w LEFT JOIN weekly p ON p.domain = w.domain AND p.week BETWEEN w.week - 56 AND w.week - 7 GROUP BY w.domain, w.week
), high AS (
  SELECT c.*, c.week - 7 * (row_number() OVER (PARTITION BY c.domain ORDER BY c.week))::INTEGER AS run
  FROM compared c JOIN (SELECT domain, min(week) AS first FROM dated GROUP BY domain) f ON f.domain = c.domain
  WHERE n >= 3 AND n > 2 * usual AND c.week >= f.first + 56
), topics AS (
  SELECT domain, run, category, row_number() OVER (PARTITION BY domain, run ORDER BY count(*) DESC, category) AS rn
  FROM (SELECT DISTINCT h.domain, h.run, d.date_published, d.reviewer_name, d.category
        FROM high h JOIN dated d ON d.domain = h.domain AND d.week = h.week WHERE d.star_rating <= 2 AND d.category IS NOT NULL)
  GROUP BY domain, run, category
)
SELECT h.domain, min(h.week) AS first_week, max(h.week) AS last_week, sum(h.n)::BIGINT AS complaints,
       arg_min(h.usual, h.week) AS usual, any_value(t.category) AS top_category
FROM high h LEFT JOIN topics t ON t.domain = h.domain AND t.run = h.run AND t.rn = 1 GROUP BY h.domain, h.run
"""
