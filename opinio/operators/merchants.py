"""One row per merchant from a lead list that only ever grows."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from opinio.functions import strip_ws
from opinio.functions.text import strip_sql

TEXTS = ["company_name", "industry", "country"]
NUMBERS = ["employee_count", "year_founded"]


def lower_ascii(c: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def consolidate_leads(leads: DataFrame) -> DataFrame:
    """Per merchant, the value of each column that most of its rows hold, and its other names.

    Domains that differ only in case or outer white space are one merchant.  NULL
    and blank values don't count; the smallest of equally frequent ones is taken.

    Equal values are counted before they meet per merchant, so a merchant with
    very many rows costs one row per distinct value.
    """
    vote = lambda c: F.struct(
        F.lit(c).alias("name"),
        (F.nullif(strip_ws(c), F.lit("")) if c in TEXTS else F.lit(None).cast("string")).alias("text"),
        (F.col(c).cast("long") if c in NUMBERS else F.lit(None).cast("long")).alias("number"),
    )
    votes = leads.select(lower_ascii(strip_ws("domain")).alias("domain"), F.explode(F.array(*map(vote, TEXTS + NUMBERS))).alias("v"))
    counts = votes.where("domain <> ''").groupBy("domain", "v.name", "v.text", "v.number").agg(F.count("*").alias("n"))
    # The largest count first, then the smallest value; rows without a value give no candidate.
    best = lambda c, value: F.min(F.when((F.col("name") == c) & F.col(value).isNotNull(), F.struct(-F.col("n"), F.col(value))))[value].alias(c)
    merchants = counts.groupBy("domain").agg(
        *(best(c, "text") for c in TEXTS), *(best(c, "number") for c in NUMBERS),
        F.collect_set(F.when(F.col("name") == "company_name", F.col("text"))).alias("_names"),
    )
    others = F.sort_array(F.filter("_names", lambda x: x != F.col("company_name")))
    return merchants.select("domain", *TEXTS, *NUMBERS, others.alias("other_names"))


# ---------------------------------------------------------------- reference SQL

_CLEAN = [f"nullif({strip_sql(c)}, '') AS {c}" for c in TEXTS] + NUMBERS
_RANKED = ",\n".join(
    f"""best_{c} AS (
  SELECT domain, {c}, row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, {c}) AS rn
  FROM clean WHERE {c} IS NOT NULL GROUP BY domain, {c})"""
    for c in TEXTS + NUMBERS
)
_JOINS = "\n".join(f"LEFT JOIN best_{c} ON best_{c}.domain = m.domain AND best_{c}.rn = 1" for c in TEXTS + NUMBERS)

CONSOLIDATE_LEADS_SQL = f"""
WITH clean AS (
  SELECT translate({strip_sql("domain")}, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS domain, {", ".join(_CLEAN)}
  FROM leads WHERE {strip_sql("domain")} <> ''
), {_RANKED}
SELECT m.domain, {", ".join(f"best_{c}.{c}" for c in TEXTS + NUMBERS)},
       coalesce((SELECT list(company_name ORDER BY company_name) FROM best_company_name o WHERE o.domain = m.domain AND o.rn > 1), []) AS other_names
FROM (SELECT DISTINCT domain FROM clean) m
{_JOINS}
"""
