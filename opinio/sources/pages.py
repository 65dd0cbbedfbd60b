"""Fetched review pages: payload extraction, crawl trimming and explosion.

A review page carries its data as JSON inside
``<script id="__NEXT_DATA__" ...>...</script>``.  The page-by-page fetch
stops at the first page that is missing, not found, without that element or
with an empty JSON object, so ``trim_page_sequence`` keeps exactly the pages
such a fetch would have stored.

Trimming needs, per crawl, the first page that ends the sequence or is
missing.  That is found with aggregations on the narrow (crawl_id,
page_number, ends) columns only; the raw page bodies are shuffled once, to
pick each page's latest fetch, and stored with their payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from opinio.functions.text import quote_numbers, unquote_numbers
from opinio.session import allow_repeated_fields, materialize


# The start of the opening tag of the element that holds the page data.
OPENING_TAG = '<script id="__NEXT_DATA__"'
# A JSON object with no keys; JSON white space is space, tab, CR and LF.
EMPTY_OBJECT = r"^[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*$"

PAGE_SCHEMA = "struct<props:struct<pageProps:struct<reviews:array<string>>>>"


def payload_text(html) -> F.Column:
    """Body of the first ``__NEXT_DATA__`` script element, '' when absent.

    Plain substring search (``locate``) rather than a lazy regular
    expression: it scans each page once and is several times faster on
    large pages.
    """
    h = F.col(html) if isinstance(html, str) else html
    tag = F.call_function("locate", F.lit(OPENING_TAG), h)
    start = F.call_function("locate", F.lit(">"), h, tag) + 1
    end = F.call_function("locate", F.lit("</script>"), h, start)
    body = F.call_function("substring", h, start, end - start)
    return F.when((tag > 0) & (start > 1) & (end > 0), body).otherwise(F.lit(""))


def page_payload() -> F.Column:
    """The page-data JSON text of a fetched page, NULL for 404 or no element."""
    return F.when(F.col("status_code") != 404, F.nullif(payload_text("html"), F.lit("")))


def extract_payload(raw_pages: DataFrame) -> DataFrame:
    """Add ``payload``: the page-data JSON text, NULL for 404 or no element."""
    return raw_pages.select(
        "crawl_id", "domain", "page_number", "status_code", "fetched_at",
        page_payload().alias("payload"),
    )


def latest_fetches(raw_pages: DataFrame) -> DataFrame:
    """One row per (crawl_id, page_number): the latest fetch, ties by html, then status."""
    w = Window.partitionBy("crawl_id", "page_number").orderBy(
        F.col("fetched_at").desc(), F.col("html").asc_nulls_first(), "status_code"
    )
    return raw_pages.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def ends_sequence(payload) -> F.Column:
    """A page ends its crawl when it has no payload or an empty JSON object."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return p.isNull() | p.rlike(EMPTY_OBJECT)


def page_marks(keys: DataFrame) -> DataFrame:
    """Per (crawl_id, page number q): whether q is present, ends the crawl, or is wanted.

    Each present page marks itself and its successor; a number that is only
    wanted is a gap.  One aggregation on the composite key, with partial
    aggregation, so even one huge crawl spreads over many tasks.  Page numbers
    below 1 belong to no crawl and are left out.
    """
    marks = keys.filter("page_number >= 1").select(
        "crawl_id",
        F.explode(F.array(
            F.struct(F.col("page_number").alias("q"), F.lit(True).alias("present"),
                     F.coalesce(F.col("ends"), F.lit(False)).alias("ends")),
            F.struct((F.col("page_number") + 1).alias("q"), F.lit(False).alias("present"),
                     F.lit(False).alias("ends")),
        )).alias("m"),
    ).select("crawl_id", "m.*")
    return marks.groupBy("crawl_id", "q").agg(
        F.max("present").alias("present"), F.max("ends").alias("ends")
    )


def crawl_cutoffs(marks: DataFrame) -> DataFrame:
    """Per crawl, the first page number that is not kept.

    The smaller of the first ending page and the first gap; 1 when page 1
    is missing.
    """
    return marks.groupBy("crawl_id").agg(
        F.min(F.when(F.col("present"), F.col("q"))).alias("_first"),
        F.min(F.when(F.col("present") & F.col("ends"), F.col("q"))).alias("_end"),
        F.min(F.when(~F.col("present"), F.col("q"))).alias("_gap"),
    ).select(
        "crawl_id",
        F.when(F.col("_first") != 1, F.lit(1))
        .otherwise(F.least(F.col("_end"), F.col("_gap")))
        .alias("cutoff"),
    )


def kept_pages(pages: DataFrame) -> DataFrame:
    """The rows of ``pages`` that a page-by-page fetch would have kept.

    ``pages`` holds crawl_id, page_number and ends, one row per page; other
    columns are carried along.  The side joined has one row per crawl.
    """
    cutoffs = crawl_cutoffs(page_marks(pages.select("crawl_id", "page_number", "ends")))
    return pages.join(cutoffs, "crawl_id").filter(
        (F.col("page_number") >= 1) & (F.col("page_number") < F.col("cutoff"))
    ).drop("cutoff")


def trim_page_sequence(raw_pages: DataFrame) -> DataFrame:
    """Per crawl, the pages from 1 up to (excluding) the first ending page.

    Each page's latest fetch is picked once and stored with its payload.  The
    cutoffs come from a read of the narrow columns of that table and hold one
    row per crawl, which adaptive execution broadcasts while they are small.
    """
    latest = materialize(
        extract_payload(latest_fetches(raw_pages))
        .withColumn("ends", ends_sequence("payload"))
        .drop("status_code"),
        "latest-pages",
    )
    return kept_pages(latest).select("crawl_id", "domain", "page_number", "fetched_at", "payload")


def page_review_texts(payload) -> F.Column:
    """The raw JSON texts of the review array of a payload, NULL when absent.

    The parser stops after the first value, so the payload is read inside an
    array, which text after its object breaks.  Numbers keep their written form.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    page = F.get(F.from_json(F.concat(F.lit("["), quote_numbers(p), F.lit("]")), f"array<{PAGE_SCHEMA}>"), F.lit(0))
    return F.when(p.rlike(r"\}[ \t\r\n]*\z"), F.transform(page["props"]["pageProps"]["reviews"], unquote_numbers))


def _element_json(text, value) -> F.Column:
    """An element's JSON text; ``text`` lacks the quotes of strings and is NULL for null."""
    return F.when(F.is_variant_null(value), F.lit("null")).when(
        F.schema_of_variant(value) == "STRING", F.to_json(value)
    ).otherwise(text)


REVIEW_FIELDS = ["rating_json", "title", "text", "published", "display_name", "has_reply"]


def review_fields(review_json, parsed=None) -> dict[str, F.Column]:
    """Raw fields of one embedded review, from its JSON text.

    The element is read as a VARIANT (``parsed``, parsed here when not
    given), which keeps JSON types: ``rating_json`` is the rating in JSON
    form, so ``5``, ``"5"``, ``5.0`` and ``true`` stay distinguishable for
    validation.
    """
    e = F.col(review_json) if isinstance(review_json, str) else review_json
    v = F.try_parse_json(e) if parsed is None else parsed
    rating = F.try_variant_get(v, "$.rating", "variant")
    kind = F.schema_of_variant(rating)
    rating_json = (
        F.when(rating.isNull() | F.is_variant_null(rating), F.lit(None).cast("string"))
        .when(kind.isin("STRING", "BIGINT", "BOOLEAN"), F.to_json(rating))
        # Fractions keep their written form (5.0, 5e0), which VARIANT normalises.
        .otherwise(unquote_numbers(F.get_json_object(quote_numbers(e), "$.rating")))
    )
    reply = F.try_variant_get(v, "$.reply", "variant")
    return {
        "rating_json": rating_json,
        "title": F.try_variant_get(v, "$.title", "string"),
        "text": F.try_variant_get(v, "$.text", "string"),
        "published": F.try_variant_get(v, "$.dates.publishedDate", "string"),
        "display_name": F.try_variant_get(v, "$.consumer.displayName", "string"),
        "has_reply": reply.isNotNull() & ~F.is_variant_null(reply),
    }


def explode_page_reviews(pages: DataFrame) -> DataFrame:
    """One row per element of ``props.pageProps.reviews`` of each kept page.

    The payload is parsed into VARIANTs inside the generator (ahead of
    ``posexplode``), so the parse happens once per page even when later
    filters and projections read several fields.
    """
    allow_repeated_fields(pages.sparkSession)
    values = F.try_variant_get(F.try_parse_json("payload"), "$.props.pageProps.reviews", "array<variant>")
    elems = pages.select(
        "crawl_id", "domain", "page_number", "fetched_at",
        F.posexplode(F.transform(
            F.arrays_zip(page_review_texts("payload").alias("text"), values.alias("v")),
            lambda e: F.struct(_element_json(e["text"], e["v"]).alias("review_json"), e["v"].alias("v")),
        )).alias("_pos", "_r"),
    )
    fields = review_fields(F.col("_r.review_json"), F.col("_r.v"))
    return elems.select(
        "crawl_id", "domain", "page_number",
        (F.col("_pos") + 1).cast("int").alias("position"),
        *[fields[name].alias(name) for name in REVIEW_FIELDS],
        "fetched_at",
        F.col("_r.review_json").alias("review_json"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a ``raw_pages`` view stating what the operators
# above return; the page trimming is written with windows instead of the
# cutoff joins, as an independent formulation.

_PAYLOAD_SQL = (
    "CASE WHEN status_code <> 404 THEN nullif(regexp_extract(html, "
    "'(?s)<script id=\"__NEXT_DATA__\"[^>]*>(.*?)</script>', 1), '') END"
)

EXTRACT_PAYLOAD_SQL = f"""
SELECT crawl_id, domain, page_number, status_code, fetched_at, {_PAYLOAD_SQL} AS payload
FROM raw_pages
"""

KEPT_PAGES_CTE = f"""
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY crawl_id, page_number
                                 ORDER BY fetched_at DESC, html ASC NULLS FIRST, status_code) AS rn
    FROM raw_pages) WHERE rn = 1
), with_payload AS (
  SELECT crawl_id, domain, page_number, fetched_at, {_PAYLOAD_SQL} AS payload FROM latest
), marked AS (
  SELECT *,
    row_number() OVER (PARTITION BY crawl_id ORDER BY page_number) AS seq,
    bool_or(payload IS NULL OR regexp_matches(payload, '^[ \\t\\r\\n]*\\{{[ \\t\\r\\n]*\\}}[ \\t\\r\\n]*$'))
      OVER (PARTITION BY crawl_id ORDER BY page_number ROWS UNBOUNDED PRECEDING) AS ended
  FROM with_payload WHERE page_number >= 1
), kept AS (
  SELECT crawl_id, domain, page_number, fetched_at, payload FROM marked
  WHERE seq = page_number AND NOT ended
)"""

TRIM_PAGE_SEQUENCE_SQL = "WITH " + KEPT_PAGES_CTE + "\nSELECT * FROM kept"

PAGE_REVIEWS_CTE = KEPT_PAGES_CTE + """,
arrays AS (
  SELECT crawl_id, domain, page_number, fetched_at,
         json_extract(payload, '$.props.pageProps.reviews') AS reviews
  FROM kept WHERE json_valid(payload)
), elements AS (
  SELECT crawl_id, domain, page_number, fetched_at,
         unnest(json_extract(reviews, '$[*]')) AS e,
         generate_subscripts(json_extract(reviews, '$[*]'), 1) AS position
  FROM arrays WHERE json_type(reviews) = 'ARRAY'
), page_reviews AS (
  SELECT crawl_id, domain, page_number, CAST(position AS INTEGER) AS position,
         CASE WHEN coalesce(json_type(e, '$.rating'), 'NULL') <> 'NULL'
              THEN json_extract(e, '$.rating')::VARCHAR END AS rating_json,
         json_extract_string(e, '$.title') AS title,
         json_extract_string(e, '$.text') AS text,
         json_extract_string(e, '$.dates.publishedDate') AS published,
         json_extract_string(e, '$.consumer.displayName') AS display_name,
         coalesce(json_type(e, '$.reply'), 'NULL') <> 'NULL' AS has_reply,
         fetched_at, e::VARCHAR AS review_json
  FROM elements
)"""

EXPLODE_PAGE_REVIEWS_SQL = (
    "WITH " + PAGE_REVIEWS_CTE + "\nSELECT crawl_id, domain, page_number, position, rating_json, "
    "title, text, published, display_name, has_reply FROM page_reviews"
)
