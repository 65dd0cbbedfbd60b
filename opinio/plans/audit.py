"""Audit, repair and fixpoint jobs over the reviews table.

Repairs never rewrite the table they read: the repaired table goes to a new
location, written partitioned by month, and later steps read it back.  That
written table also cuts the lineage, so a lost executor recomputes from the
stored copy rather than from the raw table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from opinio import schemas
from opinio.operators import quality
from opinio.session import store_table
from opinio.sources.tables import read_reviews, write_reviews


@dataclass
class AuditResult:
    before: DataFrame
    after: DataFrame
    repaired: DataFrame
    repaired_path: str


def store_repaired(reviews: DataFrame, path: str) -> DataFrame:
    """Repair, write to ``path`` and return the stored rows."""
    write_reviews(quality.repair_reviews(reviews), path)
    return read_reviews(reviews.sparkSession, path).select(*schemas.REVIEW_COLUMNS)


def audit_and_repair(reviews: DataFrame, work_dir: str, as_of: str = quality.AS_OF) -> AuditResult:
    """Report, repair, store, and report the remaining faults.

    The before-repair report is materialised to the work folder first so it
    describes the table exactly as it was read.
    """
    before = store_table(quality.quality_report(reviews, as_of), f"{work_dir}/report_before")
    repaired_path = f"{work_dir}/reviews_repaired"
    repaired = store_repaired(reviews, repaired_path)
    after = store_table(quality.post_repair_report(repaired, as_of), f"{work_dir}/report_after")
    return AuditResult(before=before, after=after, repaired=repaired, repaired_path=repaired_path)


def repair_fixpoint(reviews: DataFrame, work_dir: str) -> tuple[DataFrame, int]:
    """Repeat the repair until a pass changes nothing; return the table and pass count.

    The pass that changes nothing counts too, so a clean table takes one.  One
    aggregation counts the rows a pass would change, so no pair of tables is
    diffed.
    """
    current, n = reviews, 1
    while True:
        changed = current.agg(quality.rows_changed_by_repair(current).alias("n")).first()["n"]
        if changed or n == 1:
            current = store_repaired(current, f"{work_dir}/pass_{n}")
        if not changed:
            return current, n
        n += 1
