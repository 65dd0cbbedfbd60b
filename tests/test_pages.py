"""Page extraction, trimming, validation and normalisation agree with SQL."""

import json

import pytest

from conftest import rows_of, same_bag, sql_rows
from opinio import jobs
from opinio.operators import validation
from opinio.sources import pages

CASES = {
    "extract_payload": pages.EXTRACT_PAYLOAD_SQL,
    "trim_page_sequence": pages.TRIM_PAGE_SEQUENCE_SQL,
    "explode_page_reviews": pages.EXPLODE_PAGE_REVIEWS_SQL,
    "clean_review_text": validation.CLEAN_REVIEW_TEXT_SQL,
    "parse_publish_dates": validation.PARSE_PUBLISH_DATES_SQL,
    "validate_page_reviews": validation.VALIDATE_PAGE_REVIEWS_SQL,
    "normalize_page_reviews": validation.NORMALIZE_PAGE_REVIEWS_SQL,
    "ingest_stats": validation.INGEST_STATS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables_dir, name):
    got = rows_of(getattr(jobs, name)(spark, tables_dir))
    want = sql_rows(tables_dir, CASES[name])
    assert len(got) == len(want)
    assert same_bag(got, want)


def test_rejected_reviews_match_sql(spark, tables_dir):
    def norm(rows):
        return [r[:-1] + (json.dumps(json.loads(r[-1]), sort_keys=True) if r[-1] else None,) for r in rows]
    got = norm(rows_of(jobs.rejected_page_reviews(spark, tables_dir)))
    want = norm(sql_rows(tables_dir, validation.REJECTED_PAGE_REVIEWS_SQL))
    assert same_bag(got, want)
