"""Properties over generated review rows: idempotence, row counts, partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql.types import StructField, StructType

from conftest import rows_of, same_bag
from opinio import schemas
from opinio.operators import merge, quality, reports

NULLABLE = StructType([StructField(f.name, f.dataType, True) for f in schemas.REVIEWS.fields])

texts = st.one_of(st.none(), st.sampled_from(["", "  ", " \t", "good", " fine ", "Très bien !"]))
names = st.one_of(st.none(), st.sampled_from(["", "Ann", "Bo", "ann"]))
dates = st.one_of(
    st.none(),
    st.sampled_from([dt.datetime(2005, 6, 1), dt.datetime(2012, 6, 1), dt.datetime(2024, 1, 1),
                     dt.datetime(2030, 6, 1)]),
)
row = st.fixed_dictionaries({
    "domain": st.one_of(st.none(), st.sampled_from(["a.example", "b.test"])),
    "title": texts,
    "text": texts,
    "star_rating": st.one_of(st.none(), st.integers(-1, 10)),
    "date_published": dates,
    "reviewer_name": names,
    "company_replied": st.booleans(),
    "language": st.sampled_from([None, "en", "fr"]),
    "has_text": st.one_of(st.none(), st.booleans()),
    "scraped_at": st.just(dt.datetime(2026, 6, 1)),
    "sentiment": st.sampled_from([None, "positive", "negative", "Positive"]),
    "category": st.sampled_from([None, "billing", "other"]),
    "pain_point": st.sampled_from([None, "late"]),
    "insight": st.sampled_from([None, "faster"]),
})

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, rows, parts=1):
    return spark.createDataFrame([tuple(r[c] for c in schemas.REVIEW_COLUMNS) for r in rows], NULLABLE).repartition(parts)


@SETTINGS
@given(st.lists(row, max_size=30))
def test_repair_is_idempotent(spark, rows):
    once = quality.repair_reviews(_df(spark, rows))
    assert same_bag(rows_of(quality.repair_reviews(once)), rows_of(once))


@SETTINGS
@given(st.lists(row, max_size=30), st.lists(row, max_size=10))
def test_label_merge_keeps_rows_and_repeats_are_no_ops(spark, rows, label_rows):
    target = _df(spark, rows)
    labels = _df(spark, label_rows).filter("domain IS NOT NULL AND date_published IS NOT NULL").selectExpr(
        "domain", "date_published", "reviewer_name", "sentiment", "category", "pain_point", "insight",
        "CAST(1 AS BIGINT) AS batch_id", "CAST(1 AS INT) AS position")
    once = merge.merge_labels(target, labels)
    assert once.count() == target.count()
    assert same_bag(rows_of(merge.merge_labels(once, labels)), rows_of(once))


@SETTINGS
@given(st.lists(row, max_size=40), st.integers(1, 5))
def test_reports_do_not_depend_on_partitioning(spark, rows, parts):
    one, many = _df(spark, rows, 1), _df(spark, rows, parts)
    for op in (reports.domain_review_totals, reports.rating_distribution, quality.quality_report,
               quality.merchant_data_health, quality.duplicate_review_groups):
        assert same_bag(rows_of(op(one)), rows_of(op(many)))


@SETTINGS
@given(st.lists(row, max_size=30))
def test_duplicate_groups_account_for_double_candidates(spark, rows):
    df = _df(spark, rows)
    groups = quality.duplicate_review_groups(df).collect()
    undated = sum(1 for r in rows if r["date_published"] is None)
    expected = quality.quality_report(df).first().double_candidates
    assert sum(g.copies - 1 for g in groups) + undated == expected
