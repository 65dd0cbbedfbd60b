"""Streaming jobs over stored tables read as file streams.

* the monthly trend keeps its running counts in the state store (update mode)
  and logs each micro-batch's changed groups; the latest logged row per group
  is its final value.  Replies keep, per batch, the earliest usable one.
* ingest stats, staged inserts and page ingest keep no state: they log their
  rows durably, epoch by epoch, and finish with a batch step over the log.
  Whether a page is kept depends on every page of its crawl, which only the
  complete log can tell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from opinio import schemas
from opinio.functions import month_text, rounded_ratio
from opinio.operators import enrich, merge
from opinio.operators.reports import AS_OF, TREND_SINCE
from opinio.operators.validation import review_accepted
from opinio.plans import ingest
from opinio.plans.store import ReviewStore
from opinio.session import allow_repeated_fields, materialize
from opinio.sources import pages
from opinio.sources.tables import add_label_columns
from opinio.streaming.runtime import drain, latest_state, read_log

# Staged reviews as the stream logs them.
STAGED = StructType([*schemas.REVIEW_CORE.fields, StructField("page_number", IntegerType()), StructField("position", IntegerType())])


def _ts(text: str):
    return F.to_timestamp(F.lit(text))


def monthly_trend(stream: DataFrame, work_dir: str, as_of: str = AS_OF,
                  since: str = TREND_SINCE) -> DataFrame:
    """Per merchant and month: running counts and rating sums, late rows included."""
    spark = stream.sparkSession
    agg = (
        stream.filter(F.col("domain").isNotNull() & F.col("date_published").between(_ts(since), _ts(as_of)))
        .groupBy("domain", month_text("date_published").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_reviews"),
            F.count("star_rating").alias("reviews_with_rating"),
            F.sum("star_rating").alias("rating_sum"),
            F.count_if(F.col("star_rating").isNull()).alias("missing_ratings"),
        )
    )
    schema = drain(agg, f"{work_dir}/log", f"{work_dir}/checkpoint", "update")
    final = latest_state(read_log(spark, f"{work_dir}/log", schema), ["domain", "month"])
    return final.select(
        "domain", "month", "total_reviews", "reviews_with_rating",
        rounded_ratio(F.col("rating_sum"), F.col("reviews_with_rating"), 2).alias("avg_rating"),
        "missing_ratings",
    ).orderBy("domain", F.desc("month"))


def ingest_stats(stream: DataFrame, work_dir: str) -> DataFrame:
    """Per domain: pages kept, reviews accepted and skipped, from streamed pages.

    Each fetched row is summarised on arrival (payload end marker, accepted
    and total reviews, all computed per row with array functions) and logged,
    so the stream keeps no state.  Once drained, each page's latest fetch is
    picked from the log, and trimming runs on these small rows.
    """
    spark = stream.sparkSession
    allow_repeated_fields(spark)
    elements = pages.page_review_texts("payload")
    per_row = stream.select(
        "crawl_id", "domain", "page_number", "html",
        (-F.unix_micros("fetched_at")).alias("neg_fetched"),
        F.when(F.col("status_code") != 404, F.nullif(pages.payload_text("html"), F.lit(""))).alias("payload"),
    ).select(
        "crawl_id", "domain", "page_number", "neg_fetched", "html",
        pages.ends_sequence("payload").alias("ends"),
        F.coalesce(F.array_size(elements), F.lit(0)).alias("n_reviews"),
        F.coalesce(F.array_size(F.filter(elements, review_accepted)), F.lit(0)).alias("n_accepted"),
    )
    schema = drain(per_row, f"{work_dir}/log", f"{work_dir}/checkpoint")
    # Fetches of the same time go by their html, as in the batch job.
    latest = F.min(F.struct("neg_fetched", "html", "domain", "ends", "n_reviews", "n_accepted")).alias("s")
    final = materialize(
        read_log(spark, f"{work_dir}/log", schema).groupBy("crawl_id", "page_number").agg(latest)
        .select("crawl_id", "page_number", "s.domain", "s.ends", "s.n_reviews", "s.n_accepted"),
        "page-summaries",
    )
    zero = F.lit(0).cast("long")
    counts = pages.kept_pages(final).groupBy("domain").agg(
        F.count(F.lit(1)).alias("pages_read"),
        F.sum("n_accepted").cast("long").alias("reviews_accepted"),
        F.sum(F.col("n_reviews") - F.col("n_accepted")).cast("long").alias("reviews_skipped"),
    )
    return final.select("domain").distinct().join(counts, "domain", "left").select(
        "domain",
        F.coalesce("pages_read", zero).alias("pages_read"),
        F.coalesce("reviews_accepted", zero).alias("reviews_accepted"),
        F.coalesce("reviews_skipped", zero).alias("reviews_skipped"),
    )


def drain_staging(stream: DataFrame, work_dir: str) -> None:
    """Log streamed staged rows durably.

    Can be run again on the same ``work_dir`` after a stop or when new
    files arrive: it resumes from the checkpoint.
    """
    drain(stream.select(*STAGED.names), f"{work_dir}/log", f"{work_dir}/checkpoint")


def finish_staging(store: ReviewStore, work_dir: str) -> DataFrame:
    """Append the first logged row of each key that the store lacks; return them."""
    spark = store.spark
    logged = read_log(spark, f"{work_dir}/log", STAGED)
    firsts = merge.first_per_key(logged, ["page_number", "position"], schemas.REVIEW_CORE_COLUMNS)
    keys = store.keys_near(firsts)
    new = firsts.join(keys, merge.key_match(firsts, keys), "left_anti")
    inserted = add_label_columns(new.select(*schemas.REVIEW_CORE_COLUMNS)).select(*schemas.REVIEW_COLUMNS)
    return store.read_part(store.append(inserted, "staged"))


def staging_insert(stream: DataFrame, store: ReviewStore, work_dir: str) -> DataFrame:
    """Insert-only merge of streamed staged reviews into ``store``; return inserts.

    Once drained, the first row of each review key by page and position is
    picked, keys already stored are dropped and the rest are appended as one
    committed part.
    """
    drain_staging(stream, work_dir)
    return finish_staging(store, work_dir)


def reply_merge(stream: DataFrame, batches: DataFrame, reviews: DataFrame, work_dir: str) -> DataFrame:
    """Apply streamed model replies to stored batches; return the merged reviews.

    Each reply is parsed on arrival and joined to the static batch sizes;
    the state keeps per batch the earliest usable reply (ties: smaller text).
    """
    spark = stream.sparkSession
    sizes = batches.groupBy("batch_id").agg(F.count(F.lit(1)).cast("int").alias("n_rows"))
    usable = enrich.reply_arrays(stream).join(sizes, "batch_id").filter(F.size("labels") >= F.col("n_rows"))
    state = usable.groupBy("batch_id").agg(F.min(F.struct("replied_at", "response", "labels")).alias("w"))
    schema = drain(state.select("batch_id", "w"), f"{work_dir}/log", f"{work_dir}/checkpoint", "update")
    winners = latest_state(read_log(spark, f"{work_dir}/log", schema), ["batch_id"])
    labels = winners.select("batch_id", F.posexplode("w.labels").alias("_pos", "_l")).select(
        "batch_id", (F.col("_pos") + 1).cast("int").alias("position"),
        *[F.col(f"_l.{c}").alias(c) for c in schemas.LABEL_COLUMNS],
    )
    aligned = batches.select("batch_id", "position", *schemas.REVIEW_KEY).join(labels, ["batch_id", "position"])
    return merge.merge_labels(reviews, aligned)


def drain_pages(stream: DataFrame, work_dir: str) -> None:
    """Log streamed page rows durably, resuming from the checkpoint on re-runs."""
    drain(stream, f"{work_dir}/log", f"{work_dir}/checkpoint", "append")


def finish_pages(profiles: DataFrame, store: ReviewStore, work_dir: str) -> DataFrame:
    """Run the ingest over every logged page row; return the inserted reviews."""
    logged = read_log(store.spark, f"{work_dir}/log", schemas.RAW_PAGES)
    last = logged.agg(F.max("epoch")).first()[0]  # a longer log is another input
    return ingest.ingest(logged.drop("epoch"), profiles, store, f"{work_dir}/ingest-{last}").inserted


def page_ingest(stream: DataFrame, profiles: DataFrame, store: ReviewStore, work_dir: str) -> DataFrame:
    """Ingest streamed page rows into ``store`` once drained; return inserts."""
    drain_pages(stream, work_dir)
    return finish_pages(profiles, store, work_dir)

