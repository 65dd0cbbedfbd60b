"""Repair of stored labels that reports would not count."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

from opinio import schemas
from opinio.functions import strip_ws
from opinio.functions.text import WHITESPACE, strip_sql
from opinio.operators.merchants import lower_ascii
from opinio.sources.tables import as_reviews

_GAP = f"[{re.escape(WHITESPACE)}-]+"


def label_form(c: str) -> Column:
    """A label as the allowed values are written: lower case, words joined by underscores."""
    return F.regexp_replace(lower_ascii(strip_ws(c)), _GAP, "_")


def repair_labels(reviews: DataFrame) -> DataFrame:
    """Reviews with labels that are all allowed values or NULL; no row is added or lost.

    A review whose sentiment can't be read loses all labels and so waits for new
    ones.  Unknown categories become ``other``.  Only negative reviews keep a pain point.
    """
    sentiment, category = label_form("sentiment"), label_form("category")
    readable = F.col("sentiment").isNull() | sentiment.isin(schemas.SENTIMENTS)
    known = F.when(category.isin(schemas.CATEGORIES), category).when(category != "", F.lit("other"))
    pain = F.when(F.coalesce(sentiment == "negative", F.lit(True)), F.col("pain_point"))
    repaired = {"sentiment": sentiment, "category": known, "pain_point": pain, "insight": F.col("insight")}
    return as_reviews(reviews).withColumns({c: F.when(readable, value) for c, value in repaired.items()})


# ---------------------------------------------------------------- reference SQL

_FORM = lambda c: (
    f"regexp_replace(lower({strip_sql(c)}), '[\\x09-\\x0D\\x1C-\\x20\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}"
    f"\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}-]+', '_', 'g')"
)
_ALLOWED = lambda values: ", ".join(f"'{v}'" for v in values)

REPAIR_LABELS_SQL = f"""
WITH read AS (SELECT *, {_FORM("sentiment")} AS s, {_FORM("category")} AS c FROM reviews),
judged AS (SELECT *, s IS NULL OR s IN ({_ALLOWED(schemas.SENTIMENTS)}) AS readable FROM read)
SELECT {", ".join(schemas.REVIEW_CORE_COLUMNS)},
       CASE WHEN readable THEN s END AS sentiment,
       CASE WHEN NOT readable OR c IS NULL OR c = '' THEN NULL WHEN c IN ({_ALLOWED(schemas.CATEGORIES)}) THEN c ELSE 'other' END AS category,
       CASE WHEN readable AND (s IS NULL OR s = 'negative') THEN pain_point END AS pain_point,
       CASE WHEN readable THEN insight END AS insight
FROM judged
"""
