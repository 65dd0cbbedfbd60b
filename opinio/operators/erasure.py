"""Erase people's reviews on request, from stored tables and from fetched pages."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from opinio.functions import strip_ws
from opinio.operators.enrich import whole_json
from opinio.session import allow_repeated_fields
from opinio.sources.pages import OPENING_TAG, payload_text

#: Tables with a column ``reviewer_name``; a table of pages is searched too.
NAMED = ["reviews", "review_staging", "enrich_batches", "label_staging", "company_replies"]
PAGES = "raw_pages"

_decode = json.JSONDecoder(strict=False).raw_decode


def _next(text: str, at: int) -> int:
    """The first place from ``at`` on that is no white space."""
    while text[at] in " \t\r\n":
        at += 1
    return at


def _member(text: str, at: int, name: str) -> int:
    """Where the value of ``name`` starts in the object that starts at ``at``; the last one counts."""
    found, at = -1, _next(text, at + 1)
    while text[at] != "}":
        key, at = _decode(text, at)
        start = _next(text, _next(text, at) + 1)
        at = _next(text, _decode(text, start)[1])
        found = start if key == name else found
        at = _next(text, at + 1) if text[at] == "," else at
    return found


def without_reviews(html: str, positions) -> str:
    """The page without the elements at ``positions`` (from 0) of its review list; all else stays as written."""
    at = _next(html, html.index(">", html.index(OPENING_TAG)) + 1)
    for name in ("props", "pageProps", "reviews"):
        at = _member(html, at, name)
    kept, start, i, place = [], at, _next(html, at + 1), 0
    while html[i] != "]":
        end = _decode(html, i)[1]
        if place not in positions:
            kept.append(html[i:end])
        i, place = _next(html, end), place + 1
        i = _next(html, i + 1) if html[i] == "," else i
    return f"{html[:start]}[{','.join(kept)}{html[i:]}"


# Without Arrow, Python gets a hundred pages at a time instead of thousands, so that it needs little memory.
@F.udf(StringType(), useArrow=False)
def _cut(html: str, positions: list[int]) -> str:
    return without_reviews(html, set(positions))


def _page_data() -> Column:
    """The data of a page as VARIANT; NULL without data or when it isn't valid JSON."""
    return whole_json(F.nullif(payload_text("html"), F.lit("")))


def unreadable_pages(raw_pages: DataFrame) -> DataFrame:
    """Pages whose data is no valid JSON, so that names in it can't be found."""
    allow_repeated_fields(raw_pages.sparkSession)
    return raw_pages.where((payload_text("html") != "") & _page_data().isNull()).drop("html")


def _page_names(raw_pages: DataFrame) -> DataFrame:
    """One row per embedded review: ``domain, name, body`` (a digest of the page) and ``position``."""
    allow_repeated_fields(raw_pages.sparkSession)
    elements = F.try_variant_get(_page_data(), "$.props.pageProps.reviews", "array<variant>")
    names = F.transform(elements, lambda e: F.try_variant_get(e, "$.consumer.displayName", "string"))
    rows = raw_pages.select("domain", F.sha2("html", 256).alias("body"), F.posexplode(names).alias("position", "name"))
    return rows.withColumn("name", strip_ws("name"))


def clean_requests(requests: DataFrame) -> DataFrame:
    """Distinct ``domain, reviewer_name``, names stripped; requests without a domain or a name are left out."""
    return requests.select("domain", strip_ws("reviewer_name").alias("reviewer_name")).where("domain is not null and reviewer_name <> ''").distinct()


def erase(tables: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """The tables without the rows, and the pages without the reviews, of the people in ``requests``.

    Both parts of a request must match exactly, but for white space around names.
    Pages that change are found by a digest of their text; equal pages change alike.
    """
    wanted = clean_requests(requests).select(F.col("domain").alias("_domain"), F.col("reviewer_name").alias("_name"))
    left = {}
    for name in NAMED:
        table = tables[name]
        left[name] = table.join(wanted, (table["domain"] == F.col("_domain")) & (strip_ws(table["reviewer_name"]) == F.col("_name")), "left_anti")
    named = _page_names(tables[PAGES])
    cuts = named.join(wanted, (named["domain"] == F.col("_domain")) & (named["name"] == F.col("_name"))).groupBy(
        F.col("domain").alias("_domain"), "body").agg(F.collect_set("position").alias("_cuts"))
    pages = tables[PAGES]
    changed = pages.join(cuts, (pages["domain"] == F.col("_domain")) & (F.sha2("html", 256) == F.col("body")))
    changed = changed.withColumn("html", _cut("html", "_cuts")).select(*pages.columns)
    same = pages.join(cuts, F.col("domain").eqNullSafe(F.col("_domain")) & F.sha2("html", 256).eqNullSafe(F.col("body")), "left_anti")
    return left | {PAGES: same.unionByName(changed)}


def erasure_report(tables: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Per request, how many rows of each table, and reviews in pages, are those of the person.

    Rows are counted per person before they meet the requests.
    """
    found = [tables[t].select("domain", strip_ws("reviewer_name").alias("reviewer_name"), F.lit(t).alias("held_by")) for t in NAMED]
    found.append(_page_names(tables[PAGES]).select("domain", F.col("name").alias("reviewer_name"), F.lit(PAGES).alias("held_by")))
    counts = reduce(DataFrame.unionByName, found).groupBy("domain", "reviewer_name").agg(
        *(F.count(F.when(F.col("held_by") == t, 1)).alias(t) for t in [*NAMED, PAGES]))
    return clean_requests(requests).join(counts, ["domain", "reviewer_name"], "left").fillna(0, [*NAMED, PAGES])
