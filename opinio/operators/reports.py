"""Per-merchant reports over the reviews table.

Every report covers all merchants in one job and always carries a ``domain``
column; passing ``domain=...`` restricts it with a Column predicate that
Parquet can push down.  Averages round to 2 places and percentages to 1,
half away from zero on the exact ratio of integers.  Aggregation happens
before any join, so a join only ever sees one row per merchant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from opinio.functions import month_text, percent, rounded_ratio

AS_OF = "2026-07-01 00:00:00"
TREND_SINCE = "2015-01-01 00:00:00"


def _ts(text: str):
    return F.to_timestamp(F.lit(text))


def _for_domain(reviews: DataFrame, domain: str | None) -> DataFrame:
    scoped = reviews.filter(F.col("domain").isNotNull())
    if domain is not None:
        scoped = scoped.filter(F.col("domain") == F.lit(domain))
    return scoped


def _avg_rating():
    return rounded_ratio(F.sum("star_rating"), F.count("star_rating"), 2)


# ---------------------------------------------------------------- summaries

def domain_review_totals(reviews: DataFrame) -> DataFrame:
    """Per merchant with at least one rating: counts, average, texts, replies."""
    flag, text = F.col("has_text"), F.col("text")
    return (
        reviews.filter(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("total_reviews"),
            F.count("star_rating").alias("reviews_with_rating"),
            F.count_if(F.col("star_rating").isNull()).alias("missing_ratings"),
            _avg_rating().alias("avg_rating"),
            F.count_if(flag & text.isNotNull()).alias("reviews_with_text"),
            F.count_if((flag == F.lit(False)) | text.isNull()).alias("reviews_without_text"),
            F.count_if(F.col("company_replied")).alias("company_replies"),
        )
        .filter(F.col("reviews_with_rating") > 0)
        .orderBy(F.desc("total_reviews"), "domain")
    )


DOMAIN_REVIEW_TOTALS_SQL = """
SELECT domain,
       count(*) AS total_reviews,
       count(star_rating) AS reviews_with_rating,
       count(*) FILTER (WHERE star_rating IS NULL) AS missing_ratings,
       ((200 * sum(star_rating) + count(star_rating)) // (2 * count(star_rating))) / 100.0 AS avg_rating,
       count(*) FILTER (WHERE has_text AND text IS NOT NULL) AS reviews_with_text,
       count(*) FILTER (WHERE has_text = false OR text IS NULL) AS reviews_without_text,
       count(*) FILTER (WHERE company_replied) AS company_replies
FROM reviews
WHERE domain IS NOT NULL
GROUP BY domain
HAVING count(star_rating) > 0
ORDER BY total_reviews DESC, domain
"""


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Per merchant and rating 1-5: count and share of the merchant's rated rows."""
    counts = (
        reviews.filter(F.col("domain").isNotNull() & F.col("star_rating").between(1, 5))
        .groupBy("domain", "star_rating")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    per_domain = F.sum("count").over(Window.partitionBy("domain"))
    return counts.select(
        "domain", "star_rating", "count",
        percent(F.col("count"), per_domain).alias("percentage_per_domain"),
    ).orderBy("domain", F.desc("star_rating"))


RATING_DISTRIBUTION_SQL = """
WITH c AS (
  SELECT domain, star_rating, count(*) AS count
  FROM reviews
  WHERE domain IS NOT NULL AND star_rating BETWEEN 1 AND 5
  GROUP BY domain, star_rating
)
SELECT domain, star_rating, count,
       ((2000 * count + sum(count) OVER (PARTITION BY domain))
        // (2 * sum(count) OVER (PARTITION BY domain))) / 10.0 AS percentage_per_domain
FROM c
ORDER BY domain, star_rating DESC
"""


def language_distribution(reviews: DataFrame) -> DataFrame:
    """Languages of reviews with text (NULL read as 'unknown') and their shares.

    The global share is a window over the grouped rows only, one per language.
    """
    counts = (
        reviews.filter(F.col("has_text") & F.col("text").isNotNull())
        .groupBy(F.coalesce(F.col("language"), F.lit("unknown")).alias("language"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "language", "count", percent(F.col("count"), total).alias("percentage_of_total")
    ).orderBy(F.desc("count"), "language")


LANGUAGE_DISTRIBUTION_SQL = """
WITH c AS (
  SELECT coalesce(language, 'unknown') AS language, count(*) AS count
  FROM reviews
  WHERE has_text AND text IS NOT NULL
  GROUP BY coalesce(language, 'unknown')
)
SELECT language, count,
       ((2000 * count + sum(count) OVER ()) // (2 * sum(count) OVER ())) / 10.0 AS percentage_of_total
FROM c
ORDER BY count DESC, language
"""


def monthly_trend(reviews: DataFrame, as_of: str = AS_OF, since: str = TREND_SINCE) -> DataFrame:
    """Per merchant and calendar month between ``since`` and ``as_of`` inclusive."""
    return (
        reviews.filter(
            F.col("domain").isNotNull()
            & F.col("date_published").between(_ts(since), _ts(as_of))
        )
        .groupBy("domain", month_text("date_published").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_reviews"),
            F.count("star_rating").alias("reviews_with_rating"),
            _avg_rating().alias("avg_rating"),
            F.count_if(F.col("star_rating").isNull()).alias("missing_ratings"),
        )
        .orderBy("domain", F.desc("month"))
    )


MONTHLY_TREND_SQL = """
SELECT domain,
       strftime(date_published AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*) AS total_reviews,
       count(star_rating) AS reviews_with_rating,
       CASE WHEN count(star_rating) > 0 THEN
         ((200 * sum(star_rating) + count(star_rating)) // (2 * count(star_rating))) / 100.0 END AS avg_rating,
       count(*) FILTER (WHERE star_rating IS NULL) AS missing_ratings
FROM reviews
WHERE domain IS NOT NULL
  AND date_published >= TIMESTAMPTZ '2015-01-01 00:00:00+00'
  AND date_published <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
GROUP BY 1, 2
ORDER BY domain, month DESC
"""


# ---------------------------------------------------------------- overview

def merchant_overview(reviews: DataFrame, leads: DataFrame) -> DataFrame:
    """Per merchant and company name: totals, average, sentiment and reply shares.

    Reviews are aggregated per domain first (partial aggregation absorbs hot
    merchants), then joined to the distinct (domain, company_name) lead pairs,
    so repeated lead rows never multiply counts.
    """
    sentiment = F.col("sentiment")
    per_domain = (
        reviews.filter(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("total_reviews"),
            F.sum("star_rating").alias("_rating_sum"),
            F.count("star_rating").alias("_rated"),
            F.count_if(sentiment == "positive").alias("_pos"),
            F.count_if(sentiment == "negative").alias("_neg"),
            F.count_if(sentiment == "neutral").alias("_neu"),
            F.count_if(F.col("company_replied")).alias("total_replies"),
        )
    )
    names = leads.select("domain", "company_name").distinct()
    total = F.col("total_reviews")
    return (
        per_domain.join(names, "domain", "left")
        .select(
            "domain",
            "company_name",
            "total_reviews",
            rounded_ratio(F.col("_rating_sum"), F.col("_rated"), 2).alias("avg_rating"),
            percent(F.col("_pos"), total).alias("positive_ratio"),
            percent(F.col("_neg"), total).alias("negative_ratio"),
            percent(F.col("_neu"), total).alias("neutral_ratio"),
            "total_replies",
            percent(F.col("total_replies"), total).alias("reply_ratio"),
        )
        .orderBy(F.desc("total_reviews"), "domain", "company_name")
    )


MERCHANT_OVERVIEW_SQL = """
WITH d AS (
  SELECT domain,
         count(*) AS total_reviews,
         sum(star_rating) AS rating_sum,
         count(star_rating) AS rated,
         count(*) FILTER (WHERE sentiment = 'positive') AS pos,
         count(*) FILTER (WHERE sentiment = 'negative') AS neg,
         count(*) FILTER (WHERE sentiment = 'neutral') AS neu,
         count(*) FILTER (WHERE company_replied) AS total_replies
  FROM reviews WHERE domain IS NOT NULL GROUP BY domain
), n AS (SELECT DISTINCT domain, company_name FROM leads)
SELECT d.domain, n.company_name, total_reviews,
       CASE WHEN rated > 0 THEN ((200 * rating_sum + rated) // (2 * rated)) / 100.0 END AS avg_rating,
       ((2000 * pos + total_reviews) // (2 * total_reviews)) / 10.0 AS positive_ratio,
       ((2000 * neg + total_reviews) // (2 * total_reviews)) / 10.0 AS negative_ratio,
       ((2000 * neu + total_reviews) // (2 * total_reviews)) / 10.0 AS neutral_ratio,
       total_replies,
       ((2000 * total_replies + total_reviews) // (2 * total_reviews)) / 10.0 AS reply_ratio
FROM d LEFT JOIN n ON d.domain = n.domain
ORDER BY total_reviews DESC, d.domain, n.company_name
"""


def merchant_scorecard(overview: DataFrame, domain: str | None = None) -> DataFrame:
    """Headline figures and a band on the rounded average rating."""
    if domain is not None:
        overview = overview.filter(F.col("domain") == F.lit(domain))
    avg = F.col("avg_rating")
    band = (
        F.when(avg >= 4, F.lit("high"))
        .when(avg >= 3, F.lit("medium"))
        .when(avg.isNotNull(), F.lit("low"))
    )
    return overview.select(
        "domain", "company_name", "avg_rating", "total_reviews", "reply_ratio",
        "negative_ratio", band.alias("band"),
    )


MERCHANT_SCORECARD_SQL = (
    "WITH o AS (" + MERCHANT_OVERVIEW_SQL.replace(
        "ORDER BY total_reviews DESC, d.domain, n.company_name", "") + ")\n"
    """SELECT domain, company_name, avg_rating, total_reviews, reply_ratio, negative_ratio,
       CASE WHEN avg_rating >= 4 THEN 'high' WHEN avg_rating >= 3 THEN 'medium'
            WHEN avg_rating IS NOT NULL THEN 'low' END AS band
FROM o
"""
)


def sentiment_distribution(overview: DataFrame, domain: str | None = None) -> DataFrame:
    """The three sentiment ratios as rows, with each one's share of their sum."""
    if domain is not None:
        overview = overview.filter(F.col("domain") == F.lit(domain))
    total = F.col("positive_ratio") + F.col("neutral_ratio") + F.col("negative_ratio")
    withtotal = overview.select(
        "domain", "company_name", "positive_ratio", "neutral_ratio", "negative_ratio",
        total.alias("_sum"),
    )
    stacked = withtotal.select(
        "domain", "company_name", "_sum",
        F.explode(F.array(
            F.struct(F.lit("Positive").alias("sentiment"), F.col("positive_ratio").alias("percentage")),
            F.struct(F.lit("Neutral").alias("sentiment"), F.col("neutral_ratio").alias("percentage")),
            F.struct(F.lit("Negative").alias("sentiment"), F.col("negative_ratio").alias("percentage")),
        )).alias("s"),
    )
    return stacked.select(
        "domain", "company_name", "s.sentiment", "s.percentage",
        F.when(F.col("_sum") != 0, F.col("s.percentage") / F.col("_sum")).alias("share"),
    )


SENTIMENT_DISTRIBUTION_SQL = (
    "WITH o AS (" + MERCHANT_OVERVIEW_SQL.replace(
        "ORDER BY total_reviews DESC, d.domain, n.company_name", "") + "),\n"
    """s AS (
  SELECT domain, company_name, 'Positive' AS sentiment, positive_ratio AS percentage,
         positive_ratio + neutral_ratio + negative_ratio AS total FROM o
  UNION ALL
  SELECT domain, company_name, 'Neutral', neutral_ratio,
         positive_ratio + neutral_ratio + negative_ratio FROM o
  UNION ALL
  SELECT domain, company_name, 'Negative', negative_ratio,
         positive_ratio + neutral_ratio + negative_ratio FROM o
)
SELECT domain, company_name, sentiment, percentage,
       CASE WHEN total <> 0 THEN percentage / total END AS share
FROM s
"""
)


# ---------------------------------------------------------------- drill-downs

def category_breakdown(reviews: DataFrame, domain: str | None = None) -> DataFrame:
    """Per merchant and stored category: count and share of categorised rows."""
    counts = (
        _for_domain(reviews, domain)
        .filter(F.col("category").isNotNull())
        .groupBy("domain", "category")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    per_domain = F.sum("count").over(Window.partitionBy("domain"))
    return counts.select(
        "domain", "category", "count", percent(F.col("count"), per_domain).alias("ratio")
    ).orderBy("domain", F.desc("count"), "category")


CATEGORY_BREAKDOWN_SQL = """
WITH c AS (
  SELECT domain, category, count(*) AS count
  FROM reviews
  WHERE domain IS NOT NULL AND category IS NOT NULL
  GROUP BY domain, category
)
SELECT domain, category, count,
       ((2000 * count + sum(count) OVER (PARTITION BY domain))
        // (2 * sum(count) OVER (PARTITION BY domain))) / 10.0 AS ratio
FROM c
ORDER BY domain, count DESC, category
"""


def recent_pain_points(reviews: DataFrame, domain: str | None = None, k: int = 10) -> DataFrame:
    """Per merchant, the k most recent negative reviews that carry a pain point.

    ``row_number() <= k`` over a per-domain window is planned as a
    WindowGroupLimit, which keeps only k rows per domain before the shuffle,
    so a hot merchant never sends all its rows to one task.
    """
    order = Window.partitionBy("domain").orderBy(
        F.col("date_published").desc_nulls_last(),
        F.col("reviewer_name").asc_nulls_first(),
        F.col("pain_point").asc_nulls_first(),
        F.col("insight").asc_nulls_first(),
        F.col("star_rating").asc_nulls_first(),
    )
    return (
        _for_domain(reviews, domain)
        .filter((F.col("sentiment") == "negative") & F.col("pain_point").isNotNull())
        .select("domain", "pain_point", "insight", "star_rating", "date_published", "reviewer_name")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("domain", "rank", "pain_point", "insight", "star_rating", "date_published",
                "reviewer_name")
    )


RECENT_PAIN_POINTS_SQL = """
SELECT * FROM (
  SELECT domain,
         CAST(row_number() OVER (PARTITION BY domain ORDER BY date_published DESC NULLS LAST,
              reviewer_name ASC NULLS FIRST, pain_point ASC NULLS FIRST,
              insight ASC NULLS FIRST, star_rating ASC NULLS FIRST) AS INTEGER) AS rank,
         pain_point, insight, star_rating, date_published, reviewer_name
  FROM reviews
  WHERE domain IS NOT NULL AND sentiment = 'negative' AND pain_point IS NOT NULL
) WHERE rank <= 10
"""


def pain_point_cards(reviews: DataFrame, domain: str | None = None, k: int = 10) -> DataFrame:
    """Display text of the recent pain points: heading and two label lines."""
    ranked = recent_pain_points(reviews, domain, k)
    none = F.lit("None")
    heading = F.when(
        F.col("date_published").isNotNull(),
        F.concat(
            F.coalesce(F.col("star_rating").cast("string"), none),
            F.lit("/5 — "),
            F.coalesce(F.col("reviewer_name"), none),
            F.lit(" ("),
            F.date_format("date_published", "MMM yyyy"),
            F.lit(")"),
        ),
    )
    return ranked.select(
        "domain", "rank", heading.alias("heading"),
        F.concat(F.lit("Pain point: "), F.col("pain_point")).alias("pain_line"),
        F.concat(F.lit("Insight: "), F.coalesce(F.col("insight"), none)).alias("insight_line"),
    )


PAIN_POINT_CARDS_SQL = (
    "WITH r AS (" + RECENT_PAIN_POINTS_SQL + ")\n"
    """SELECT domain, rank,
       CASE WHEN date_published IS NOT NULL THEN
         coalesce(CAST(star_rating AS VARCHAR), 'None') || '/5 — ' || coalesce(reviewer_name, 'None')
         || ' (' || strftime(date_published AT TIME ZONE 'UTC', '%b %Y') || ')' END AS heading,
       'Pain point: ' || pain_point AS pain_line,
       'Insight: ' || coalesce(insight, 'None') AS insight_line
FROM r
"""
)


def call_brief(reviews: DataFrame, leads: DataFrame, as_of: str = "2026-07-01 00:00:00", days: int = 90) -> DataFrame:
    """Per merchant, what to know before a sales call.

    Its names, the average rating of the last ``days`` and of as many days before
    them, the main topic of complaints and the latest pain point.
    """
    known = reviews.where("domain is not null")
    end = F.to_timestamp(F.lit(as_of))
    edges = [end - F.make_dt_interval(F.lit(n * days)) for n in range(3)]

    def rating(newest: int) -> Column:
        inside = (F.col("date_published") > edges[newest + 1]) & (F.col("date_published") <= edges[newest])
        stars = F.when(inside, F.col("star_rating"))
        return rounded_ratio(F.sum(stars), F.count(stars), 2)

    complaint = F.col("sentiment") == "negative"
    totals = known.groupBy("domain").agg(
        F.count("*").alias("total_reviews"), rating(0).alias("recent_rating"), rating(1).alias("earlier_rating"),
        F.count_if(complaint).alias("complaints"),
    )
    topics = known.where(complaint & F.col("category").isNotNull()).groupBy("domain", "category").agg((-F.count("*")).alias("less"))
    top = topics.groupBy("domain").agg(F.min(F.struct("less", "category")).alias("top"))
    latest = recent_pain_points(known, k=1).select("domain", "pain_point", "insight")
    names = leads.groupBy("domain").agg(F.sort_array(F.collect_set("company_name")).alias("company_names"))
    return names.join(totals, "domain").join(top, "domain", "left").join(latest, "domain", "left").select(
        "domain", "company_names", "total_reviews", "recent_rating", "earlier_rating", "complaints", F.col("top.category").alias("top_category"),
        F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_category_complaints"), "pain_point", "insight",
    )


CALL_BRIEF_SQL = f"""
WITH names AS (SELECT domain, list(DISTINCT company_name ORDER BY company_name) AS company_names FROM leads GROUP BY domain),
dated AS (
  SELECT *, CASE WHEN date_published > TIMESTAMPTZ '2026-04-02 00:00:00+00' AND date_published <= TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 'recent'
                 WHEN date_published > TIMESTAMPTZ '2026-01-02 00:00:00+00' AND date_published <= TIMESTAMPTZ '2026-04-02 00:00:00+00' THEN 'earlier' END AS period
  FROM reviews
), sums AS (
  SELECT domain, count(*) AS total_reviews, count(*) FILTER (WHERE sentiment = 'negative') AS complaints,
         sum(star_rating) FILTER (WHERE period = 'recent') AS rs, count(star_rating) FILTER (WHERE period = 'recent') AS rn,
         sum(star_rating) FILTER (WHERE period = 'earlier') AS es, count(star_rating) FILTER (WHERE period = 'earlier') AS en
  FROM dated GROUP BY domain
), topics AS (
  SELECT domain, category, count(*) AS n, row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, category) AS place
  FROM reviews WHERE sentiment = 'negative' AND category IS NOT NULL GROUP BY domain, category
), latest AS (SELECT domain, pain_point, insight FROM ({RECENT_PAIN_POINTS_SQL}) WHERE rank = 1)
SELECT s.domain, company_names, total_reviews, CASE WHEN rn > 0 THEN (200 * rs + rn) // (2 * rn) / 100.0 END AS recent_rating,
       CASE WHEN en > 0 THEN (200 * es + en) // (2 * en) / 100.0 END AS earlier_rating, complaints, t.category AS top_category,
       coalesce(t.n, 0) AS top_category_complaints, l.pain_point, l.insight
FROM sums s JOIN names USING (domain) LEFT JOIN topics t ON t.domain = s.domain AND place = 1 LEFT JOIN latest l ON l.domain = s.domain
"""


DETAIL_COLUMNS = [
    "domain", "reviewer_name", "star_rating", "date_published", "title", "text",
    "sentiment", "category", "pain_point", "insight", "company_replied", "language",
]


def review_details(reviews: DataFrame, domain: str | None = None, sort: bool = True) -> DataFrame:
    """Every dated review of each merchant, newest first."""
    details = (
        _for_domain(reviews, domain)
        .filter(F.col("date_published").isNotNull())
        .select(*DETAIL_COLUMNS)
    )
    if sort:
        details = details.orderBy(
            "domain", F.desc("date_published"), F.col("reviewer_name").asc_nulls_first()
        )
    return details


REVIEW_DETAILS_SQL = """
SELECT domain, reviewer_name, star_rating, date_published, title, text, sentiment, category,
       pain_point, insight, company_replied, language
FROM reviews
WHERE domain IS NOT NULL AND date_published IS NOT NULL
ORDER BY domain, date_published DESC, reviewer_name ASC NULLS FIRST
"""


def review_cards(reviews: DataFrame, domain: str | None = None) -> DataFrame:
    """Display fields of every dated review, with placeholders for gaps."""
    dash = F.lit("—")
    return review_details(reviews, domain, sort=False).select(
        "domain", "reviewer_name", "star_rating", "date_published", "title",
        F.date_format("date_published", "dd MMM yyyy").alias("day_text"),
        F.coalesce(F.nullif("text", F.lit("")), F.lit("_No review text_")).alias("text_display"),
        F.coalesce(F.nullif("category", F.lit("")), dash).alias("category_display"),
        F.coalesce(F.nullif("language", F.lit("")), dash).alias("language_display"),
        F.when(F.col("company_replied"), F.lit("Yes")).otherwise(F.lit("No")).alias("replied_display"),
    )


REVIEW_CARDS_SQL = """
SELECT domain, reviewer_name, star_rating, date_published, title,
       strftime(date_published AT TIME ZONE 'UTC', '%d %b %Y') AS day_text,
       coalesce(nullif(text, ''), '_No review text_') AS text_display,
       coalesce(nullif(category, ''), '—') AS category_display,
       coalesce(nullif(language, ''), '—') AS language_display,
       CASE WHEN company_replied THEN 'Yes' ELSE 'No' END AS replied_display
FROM reviews
WHERE domain IS NOT NULL AND date_published IS NOT NULL
"""

DEFAULT_SENTIMENTS = ("positive", "neutral", "negative")


def _shown(sentiments, min_rating: int, replied_only: bool):
    cond = F.col("star_rating") >= F.lit(min_rating)
    if sentiments is not None:
        cond = cond & F.col("sentiment").isin(list(sentiments))
    if replied_only:
        cond = cond & F.col("company_replied")
    return F.coalesce(cond, F.lit(False))


def filter_reviews(details: DataFrame, sentiments=DEFAULT_SENTIMENTS, min_rating: int = 1,
                   replied_only: bool = False) -> DataFrame:
    """Keep the review details the drill-down filters show."""
    return details.filter(_shown(sentiments, min_rating, replied_only))


FILTER_REVIEWS_SQL = """
SELECT domain, reviewer_name, star_rating, date_published, title, text, sentiment, category,
       pain_point, insight, company_replied, language
FROM reviews
WHERE domain IS NOT NULL AND date_published IS NOT NULL
  AND sentiment IN ('positive', 'neutral', 'negative') AND star_rating >= 1
"""


def filter_counts(details: DataFrame, sentiments=DEFAULT_SENTIMENTS, min_rating: int = 1,
                  replied_only: bool = False) -> DataFrame:
    """Per merchant: rows the filters show out of all its review details."""
    return details.groupBy("domain").agg(
        F.count_if(_shown(sentiments, min_rating, replied_only)).alias("shown"),
        F.count(F.lit(1)).alias("total"),
    )


FILTER_COUNTS_SQL = """
SELECT domain,
       count(*) FILTER (WHERE sentiment IN ('positive', 'neutral', 'negative') AND star_rating >= 1) AS shown,
       count(*) AS total
FROM reviews
WHERE domain IS NOT NULL AND date_published IS NOT NULL
GROUP BY domain
"""


def category_trend(reviews: DataFrame, as_of: str = AS_OF, since: str = TREND_SINCE) -> DataFrame:
    """Per merchant, calendar month and stored category: count and monthly share.

    Rows with non-NULL domain and category, dated between ``since`` and
    ``as_of`` inclusive.  ``share`` is the percentage of the merchant's
    categorised reviews of that month, 1 place, half away from zero.  Sorted
    by domain, month descending, count descending, then category.  The share
    window runs over aggregated rows, a few per merchant and month.
    """
    counts = (
        reviews.filter(
            F.col("domain").isNotNull() & F.col("category").isNotNull()
            & F.col("date_published").between(_ts(since), _ts(as_of))
        )
        .groupBy("domain", month_text("date_published").alias("month"), "category")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    per_month = F.sum("count").over(Window.partitionBy("domain", "month"))
    return counts.select(
        "domain", "month", "category", "count", percent(F.col("count"), per_month).alias("share")
    ).orderBy("domain", F.desc("month"), F.desc("count"), "category")


CATEGORY_TREND_SQL = """
WITH c AS (
  SELECT domain, strftime(date_published AT TIME ZONE 'UTC', '%Y-%m') AS month, category, count(*) AS count
  FROM reviews
  WHERE domain IS NOT NULL AND category IS NOT NULL
    AND date_published >= TIMESTAMPTZ '2015-01-01 00:00:00+00'
    AND date_published <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
  GROUP BY 1, 2, 3
)
SELECT domain, month, category, count,
       ((2000 * count + sum(count) OVER (PARTITION BY domain, month))
        // (2 * sum(count) OVER (PARTITION BY domain, month))) / 10.0 AS share
FROM c
ORDER BY domain, month DESC, count DESC, category
"""


def monthly_reply_rate(reviews: DataFrame, as_of: str = AS_OF, since: str = TREND_SINCE) -> DataFrame:
    """Per merchant and calendar month: reviews, company replies and reply rate.

    Rows with non-NULL domain dated between ``since`` and ``as_of``
    inclusive; ``reply_rate`` is 100 x replies / reviews, 1 place, half away
    from zero.  Sorted by domain, then month descending.
    """
    return (
        reviews.filter(
            F.col("domain").isNotNull() & F.col("date_published").between(_ts(since), _ts(as_of))
        )
        .groupBy("domain", month_text("date_published").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_reviews"),
            F.count_if(F.col("company_replied")).alias("replies"),
        )
        .withColumn("reply_rate", percent(F.col("replies"), F.col("total_reviews")))
        .orderBy("domain", F.desc("month"))
    )


MONTHLY_REPLY_RATE_SQL = """
SELECT domain, strftime(date_published AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*) AS total_reviews,
       count(*) FILTER (WHERE company_replied) AS replies,
       ((2000 * count(*) FILTER (WHERE company_replied) + count(*)) // (2 * count(*))) / 10.0 AS reply_rate
FROM reviews
WHERE domain IS NOT NULL
  AND date_published >= TIMESTAMPTZ '2015-01-01 00:00:00+00'
  AND date_published <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
GROUP BY 1, 2
ORDER BY domain, month DESC
"""
