"""Company replies embedded in fetched page reviews, with their text and time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from opinio.functions import clean_text, parse_iso_timestamp
from opinio.functions.text import strip_sql
from opinio.operators.validation import CHECKED_CTE, clean_sql, date_sql, with_validation

REPLY_COLUMNS = ["domain", "date_published", "reviewer_name", "reply_text", "replied_at"]


def page_replies(page_reviews: DataFrame) -> DataFrame:
    """The distinct replies to accepted page reviews that have a text or a time."""
    reply = F.try_variant_get(F.try_parse_json("review_json"), "$.reply", "variant")
    message = F.try_variant_get("_reply", "$.message", "variant")
    text = F.when(F.schema_of_variant(message) == "STRING", F.try_variant_get("_reply", "$.message", "string"))
    return (
        with_validation(page_reviews).where("accepted").withColumn("_reply", reply)
        .where(F.schema_of_variant("_reply").startswith("OBJECT"))
        .select(
            "domain", "date_published", clean_text("display_name").alias("reviewer_name"), clean_text(text).alias("reply_text"),
            parse_iso_timestamp(F.try_variant_get("_reply", "$.publishedDate", "string")).alias("replied_at"),
        )
        .where("reply_text is not null or replied_at is not null").distinct()
    )


def unseen_replies(replies: DataFrame, stored: DataFrame) -> DataFrame:
    """Replies of which ``stored`` has no equal row; NULLs are equal.

    An edited reply differs from the stored one, so it counts as unseen.
    """
    same = reduce(lambda a, b: a & b, (replies[c].eqNullSafe(stored[c]) for c in REPLY_COLUMNS))
    return replies.join(stored, same, "left_anti")


# ---------------------------------------------------------------- reference SQL

COMPANY_REPLY_INGEST_SQL = "WITH " + CHECKED_CTE + f""",
found AS (
  SELECT domain, date_published, {clean_sql('display_name')} AS reviewer_name,
         CASE WHEN json_type(review_json, '$.reply.message') = 'VARCHAR'
              THEN nullif({strip_sql("json_extract_string(review_json, '$.reply.message')")}, '') END AS reply_text,
         json_extract_string(review_json, '$.reply.publishedDate') AS reply_published
  FROM outcomes WHERE reject_reason IS NULL AND json_type(review_json, '$.reply') = 'OBJECT'
), dated AS (SELECT domain, date_published, reviewer_name, reply_text, {date_sql('reply_published')} AS replied_at FROM found)
SELECT DISTINCT * FROM dated WHERE reply_text IS NOT NULL OR replied_at IS NOT NULL
EXCEPT
SELECT {", ".join(REPLY_COLUMNS)} FROM company_replies
"""
