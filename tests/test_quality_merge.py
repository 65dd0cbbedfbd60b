"""Audits, repairs and merges agree with their reference SQL."""

import pytest

from conftest import rows_of, same_bag, sql_rows
from opinio import jobs
from opinio.operators import merge, quality

CASES = {
    "quality_report": quality.QUALITY_REPORT_SQL,
    "post_repair_report": quality.POST_REPAIR_REPORT_SQL,
    "duplicate_review_groups": quality.DUPLICATE_REVIEW_GROUPS_SQL,
    "label_audit": quality.LABEL_AUDIT_SQL,
    "clamp_ratings": quality.CLAMP_RATINGS_SQL,
    "null_old_dates": quality.NULL_OLD_DATES_SQL,
    "reconcile_has_text": quality.RECONCILE_HAS_TEXT_SQL,
    "drop_empty_rows": quality.DROP_EMPTY_ROWS_SQL,
    "repair_reviews": quality.REPAIR_REVIEWS_SQL,
    "repair_fixpoint": quality.REPAIR_REVIEWS_SQL,
    "audit_and_repair": quality.AUDIT_AND_REPAIR_SQL,
    "domain_freshness": merge.DOMAIN_FRESHNESS_SQL,
    "insert_new_reviews": merge.INSERT_NEW_REVIEWS_SQL,
    "insert_new_reviews_compat": merge.INSERT_NEW_REVIEWS_COMPAT_SQL,
    "dedupe_labels": merge.DEDUPE_LABELS_SQL,
    "merge_labels": merge.MERGE_LABELS_SQL,
    "merge_labels_compat": merge.MERGE_LABELS_COMPAT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables_dir, name):
    got = rows_of(getattr(jobs, name)(spark, tables_dir))
    want = sql_rows(tables_dir, CASES[name])
    assert len(got) == len(want)
    assert same_bag(got, want)


def test_merchant_data_health_sorted(spark, tables_dir):
    got = rows_of(jobs.merchant_data_health(spark, tables_dir))
    assert got == sql_rows(tables_dir, quality.MERCHANT_DATA_HEALTH_SQL)


def test_stale_domains_sorted(spark, tables_dir):
    got = rows_of(jobs.stale_domains(spark, tables_dir))
    assert got == sql_rows(tables_dir, merge.STALE_DOMAINS_SQL)
