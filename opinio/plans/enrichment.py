"""Enrichment jobs: prepare batches, call the model, apply replies, resume.

Batch membership and prompts are stored before any model call, and replies
are stored before they are parsed, so a stopped run resumes from what is on
disk: applying the stored usable replies and listing what is still pending
gives the next run's batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from opinio import schemas
from opinio.operators import enrich
from opinio.session import store_table
from opinio.sources.tables import read_reviews, write_reviews

PROMPTS_AT_ONCE = 100


@dataclass
class Prepared:
    batches: DataFrame
    prompts: DataFrame


def prepare(reviews: DataFrame, work_dir: str, instructions: str = enrich.INSTRUCTIONS,
            size: int = enrich.BATCH_SIZE) -> Prepared:
    """Number the pending reviews into batches, render prompts, store both."""
    batches = enrich.assign_batches(enrich.pending_reviews(reviews, sort=False, stored_name=True), size)
    stored = store_table(batches, f"{work_dir}/batches")
    prompts = store_table(enrich.render_prompts(stored, instructions), f"{work_dir}/prompts")
    return Prepared(stored, prompts)


def call_model(prompts: DataFrame, model: Callable[[str], str], work_dir: str,
               partitions: int | None = None,
               min_interval_s: float = 0.0) -> DataFrame:
    """Call the model once per prompt and store the raw replies.

    Python gets ``PROMPTS_AT_ONCE`` prompts at a time, so that its memory doesn't grow with their number.
    """
    conf, rows = prompts.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(rows)
    conf.set(rows, PROMPTS_AT_ONCE)
    try:
        return store_table(enrich.run_model(prompts, model, partitions, min_interval_s), f"{work_dir}/replies")
    finally:
        conf.set(rows, before)


def apply(reviews: DataFrame, batches: DataFrame, replies: DataFrame, work_dir: str) -> DataFrame:
    """Merge the usable replies into reviews; store the table and failed batches."""
    spark = reviews.sparkSession
    enrich.failed_batches(batches, replies).write.parquet(f"{work_dir}/failed_batches")
    write_reviews(enrich.apply_replies(reviews, batches, replies), f"{work_dir}/reviews")
    return read_reviews(spark, f"{work_dir}/reviews").select(*schemas.REVIEW_COLUMNS)


def resume(reviews: DataFrame, batches: DataFrame, replies: DataFrame,
           size: int = enrich.BATCH_SIZE) -> DataFrame:
    """Reviews still pending after the stored replies, numbered as next batches."""
    applied = enrich.apply_replies(reviews, batches, replies)
    return enrich.assign_batches(enrich.pending_reviews(applied, sort=False), size)


def run(reviews: DataFrame, model: Callable[[str], str], work_dir: str,
        partitions: int | None = None, min_interval_s: float = 0.0) -> DataFrame:
    """Label all pending reviews end to end; return the stored updated table."""
    prepared = prepare(reviews, work_dir)
    replies = call_model(prepared.prompts, model, work_dir, partitions, min_interval_s)
    return apply(reviews, prepared.batches, replies, work_dir)


def until_settled(reviews: DataFrame, model: Callable[[str], str], work_dir: str,
                  partitions: int | None = None, min_interval_s: float = 0.0) -> tuple[DataFrame, int]:
    """Repeat rounds until nothing is pending or a round labels nothing.

    Each round re-batches what is still pending, so reviews of failed
    batches are retried in new batches.  Returns the table and round count.
    """
    current = reviews
    rounds = 0
    pending = enrich.pending_reviews(current, sort=False).count()
    while pending:
        rounds += 1
        current = run(current, model, f"{work_dir}/round_{rounds}", partitions, min_interval_s)
        still = enrich.pending_reviews(current, sort=False).count()
        if still == pending:
            break
        pending = still
    return current, rounds
