"""Physical plans: pruning, pushdown, partial aggregation, no Python, no one-task windows."""

import pytest

from opinio import jobs
from opinio.operators import merge, reports
from opinio.sources.tables import load


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_overview_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(jobs.merchant_overview(spark, small_dir))
    assert "text" not in plan.split("ReadSchema")[0] or "text:" not in plan
    assert "title:" not in plan and "text:" not in plan
    assert "PushedFilters: [IsNotNull(domain)]" in plan


def test_domain_filter_is_pushed_to_the_scan(spark, small_dir):
    reviews = load(spark, small_dir, "reviews")
    plan = plan_of(reports.category_breakdown(reviews, domain="shop.example"))
    assert "EqualTo(domain,shop.example)" in plan


def test_pain_points_limit_before_shuffle(spark, small_dir):
    plan = plan_of(jobs.recent_pain_points(spark, small_dir))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", [
    "merchant_overview", "domain_review_totals", "rating_distribution", "monthly_trend",
    "category_breakdown", "recent_pain_points", "dedupe_labels",
    "insert_new_reviews_compat", "stale_domains", "filter_counts",
])
def test_no_single_partition_exchange_over_reviews(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert "SinglePartition" not in plan


def test_global_audit_aggregates_partially_first(spark, small_dir):
    plan = plan_of(jobs.quality_report(spark, small_dir))
    single = plan.index("Exchange SinglePartition")
    assert "partial_count" in plan[single:]


def test_label_merge_joins_only_unlabelled_rows(spark, small_dir):
    reviews = load(spark, small_dir, "reviews")
    plan = plan_of(merge.merge_labels(reviews, load(spark, small_dir, "label_staging")))
    assert "isnull(sentiment" in plan and "isnotnull(sentiment" in plan
