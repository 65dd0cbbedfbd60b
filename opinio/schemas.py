"""Declared schemas of the stored tables and the staging loads."""

from pyspark.sql.types import (
    BooleanType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

LEADS = StructType([
    StructField("domain", StringType(), False),
    StructField("company_name", StringType(), False),
    StructField("industry", StringType()),
    StructField("country", StringType()),
    StructField("employee_count", LongType()),
    StructField("year_founded", LongType()),
])

LEAD_COLUMNS = [f.name for f in LEADS.fields]

LABEL_COLUMNS = ["sentiment", "category", "pain_point", "insight"]

# The first ten review columns: what ingest produces and staging loads carry.
REVIEW_CORE = StructType([
    StructField("domain", StringType(), False),
    StructField("title", StringType()),
    StructField("text", StringType()),
    StructField("star_rating", LongType(), False),
    StructField("date_published", TimestampType(), False),
    StructField("reviewer_name", StringType()),
    StructField("company_replied", BooleanType(), False),
    StructField("language", StringType()),
    StructField("has_text", BooleanType(), False),
    StructField("scraped_at", TimestampType(), False),
])

REVIEWS = StructType(
    REVIEW_CORE.fields + [StructField(c, StringType()) for c in LABEL_COLUMNS]
)

REVIEW_CORE_COLUMNS = [f.name for f in REVIEW_CORE.fields]
REVIEW_COLUMNS = [f.name for f in REVIEWS.fields]
REQUIRED_REVIEW_COLUMNS = [f.name for f in REVIEW_CORE.fields if not f.nullable]

# The logical key of a review.  Names may be NULL; two NULL names are equal.
REVIEW_KEY = ["domain", "date_published", "reviewer_name"]

SENTIMENTS = ["positive", "negative", "neutral"]
CATEGORIES = [
    "customer_support", "pricing", "ease_of_use", "integrations", "reliability",
    "onboarding", "features", "billing", "performance", "other",
]

# One label object of a model reply.
LABEL_OBJECT = StructType([StructField(c, StringType()) for c in LABEL_COLUMNS])

RAW_PAGES = StructType([
    StructField("crawl_id", LongType()),
    StructField("domain", StringType()),
    StructField("page_number", IntegerType()),
    StructField("status_code", IntegerType()),
    StructField("html", StringType()),
    StructField("fetched_at", TimestampType()),
])
