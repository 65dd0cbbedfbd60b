"""Merchant lists, label repair, versions, surges, refetches and erasure.  All rows and names here are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from conftest import rows_of, same_bag, sql_rows
from opinio import jobs, schemas
from opinio.operators import erasure, history, labels, merchants, quality, surges
from opinio.sources import refetch
from opinio.sources.tables import load

DAY = dt.datetime(2026, 1, 5)  # a Monday


@pytest.mark.parametrize("name,sql", [
    ("consolidate_leads", merchants.CONSOLIDATE_LEADS_SQL),
    ("repair_labels", labels.REPAIR_LABELS_SQL),
    ("review_history", history.REVIEW_HISTORY_SQL),
    ("complaint_surges", surges.COMPLAINT_SURGES_SQL),
    ("pages_to_refetch", refetch.PAGES_TO_REFETCH_SQL),
])
def test_matches_sql(spark, tables_dir, name, sql):
    got, want = rows_of(getattr(jobs, name)(spark, tables_dir)), sql_rows(tables_dir, sql)
    assert len(got) == len(want) > 0
    assert same_bag(got, want)


def table(spark, rows):
    """Reviews from ``(name, days after DAY, changed columns)``."""
    base = dict(domain="a", title="t", text="x", star_rating=1, company_replied=False, language="en", has_text=True, scraped_at=DAY)
    full = [{**dict.fromkeys(schemas.REVIEW_COLUMNS), **base, "reviewer_name": n, "date_published": DAY + dt.timedelta(days=d), **more} for n, d, more in rows]
    schema = StructType([StructField(f.name, f.dataType) for f in schemas.REVIEWS])
    return spark.createDataFrame([tuple(r[c] for c in schemas.REVIEW_COLUMNS) for r in full], schema)


def test_one_row_per_merchant(spark):
    leads = spark.createDataFrame([
        (" Shop.Example ", "Shop", "Retail", None, 5, 2001), ("shop.example", "Shop ", "", "DE", 7, None), ("SHOP.example", "A Shop", None, "AT", None, None),
        (" ", "Nobody", None, None, 1, 1), ("ÄB.example", " ", None, None, None, None),
    ], "domain string, company_name string, industry string, country string, employee_count long, year_founded long")
    once = merchants.consolidate_leads(leads)
    assert sorted(map(tuple, once.collect())) == [
        ("shop.example", "Shop", "Retail", "AT", 5, 2001, ["A Shop"]), ("Äb.example", None, None, None, None, None, [])]
    again = merchants.consolidate_leads(once)
    assert same_bag(rows_of(again.drop("other_names")), rows_of(once.drop("other_names")))


def test_labels_become_readable_or_open(spark):
    cases = {
        "spelt": (" Negative", "Ease of-Use ", "p", "i"), "happy": ("POSITIVE", "delivery", "p", "i"), "odd": ("angry", "billing", "p", "i"),
        "blank": ("", "billing", "p", "i"), "open": (None, " ", "p", "i"),
    }
    given = table(spark, [(n, 0, dict(zip(schemas.LABEL_COLUMNS, v))) for n, v in cases.items()])
    once = labels.repair_labels(given)
    assert {r.reviewer_name: tuple(r[c] for c in schemas.LABEL_COLUMNS) for r in once.collect()} == {
        "spelt": ("negative", "ease_of_use", "p", "i"), "happy": ("positive", "other", None, "i"),
        "odd": (None,) * 4, "blank": (None,) * 4, "open": (None, None, "p", "i"),
    }
    assert quality.label_audit(once).isEmpty() and same_bag(rows_of(labels.repair_labels(once)), rows_of(once))


def test_returning_content_is_a_new_version(spark):
    at = lambda n: DAY + dt.timedelta(days=n)
    stored = table(spark, [(None, 0, {"scraped_at": at(n), "text": text}) for n, text in [(1, "x"), (2, "x"), (3, "y"), (5, "x"), (5, "x")]]
                   + [("", 0, {}), ("dateless", 0, {"date_published": None})])
    incoming = table(spark, [(None, 0, {"scraped_at": at(3), "text": "z"}), (None, 0, {"scraped_at": at(3), "text": "later page"})])
    incoming = incoming.withColumns({"page_number": F.when(F.col("text") == "z", 1).otherwise(2), "position": F.lit(1)})
    got = [(r.version, r.text, r.valid_from, r.valid_to) for r in history.review_history(stored, incoming).where("reviewer_name is null").orderBy("version").collect()]
    assert got == [(1, "x", at(1), at(3)), (2, "z", at(3), at(5)), (3, "x", at(5), None)]
    assert history.review_history(stored, incoming).count() == 4


def test_surge_of_complaints(spark):
    week = lambda n, names, **more: [(name, 7 * n, more) for name in names]
    rows = [
        *week(0, "a", star_rating=5), *week(3, "abcd"),  # four complaints, but within the first eight weeks
        *week(8, "abc", category="billing"), *week(8, "a", category="pricing"),  # above twice 4 / 8, copies count once
        *week(9, "abcd", category="pricing"), *week(11, "ab"),
    ]
    assert [tuple(r) for r in surges.complaint_surges(table(spark, rows)).collect()] == [
        ("a", dt.date(2026, 3, 2), dt.date(2026, 3, 9), 7, 0.5, "pricing")]


def page(data, before="<html>"):
    text = data if isinstance(data, str) else json.dumps(data)
    return f'{before}<script id="__NEXT_DATA__" type="application/json">{text}</script></html>'


def test_pages_hidden_by_errors(spark):
    good, empty = page({"props": {}}), page("{}")
    rows = [
        (1, 1, 200, good), (1, 2, 404, None),  # a true end
        (2, 1, 200, page("{broken")), (2, 2, 503, None),
        (3, 2, 200, good),  # page 1 is missing
        (4, 1, 200, good), (4, 2, 200, empty), (5, 1, 200, None), (6, 0, 200, good), (7, 1, 200, good),
    ]
    raw = spark.createDataFrame([(c, f"d{c}", p, s, h, DAY) for c, p, s, h in rows], schemas.RAW_PAGES)
    assert sorted((r.crawl_id, r.page_number, r.reason) for r in refetch.pages_to_refetch(raw).collect()) == [
        (2, 1, "unreadable"), (2, 2, "cut_off"), (3, 1, "cut_off"), (5, 1, "cut_off"), (6, 1, "cut_off"), (7, 2, "cut_off")]


def test_page_without_some_reviews_keeps_the_rest_as_written():
    text = '{"reviews": [0], "props" : {"a":1e2,"pageProps":{"reviews": [ {"n":"]"} , 1.50,{"b":[2]} ], "z": "é\\u00e9"}}}'
    cut = lambda *positions: erasure.without_reviews(page(text), positions)
    assert cut(0) == page(text.replace(' {"n":"]"} , 1.50,{"b":[2]} ', '1.50,{"b":[2]}'))
    assert cut(0, 1, 2) == page(text.replace(' {"n":"]"} , 1.50,{"b":[2]} ', ""))


def test_erased_people_are_gone_and_others_stay(spark, small_dir, tmp_path):
    wanted = load(spark, small_dir, "reviews").where("domain is not null and trim(reviewer_name) <> ''").select("domain", F.concat(F.lit(" "), "reviewer_name").alias("reviewer_name")).limit(20)
    wanted = spark.createDataFrame(wanted.collect() + [("nowhere", "Nobody"), (None, "Ann")], "domain string, reviewer_name string")
    first, second = (f"{tmp_path}/{n}" for n in ("first", "second"))
    report = {(r.domain, r.reviewer_name): r for r in jobs.erase_reviewers(spark, small_dir, wanted, first).collect()}
    assert report["nowhere", "Nobody"].reviews == 0 and (None, "Ann") not in report
    for name in erasure.NAMED:
        lost = sum(r[name] for r in report.values())
        assert load(spark, first, name).count() == load(spark, small_dir, name).count() - lost
    assert load(spark, first, "raw_pages").count() == load(spark, small_dir, "raw_pages").count()
    again = jobs.erase_reviewers(spark, first, wanted, second).collect()
    assert not any(r[t] for r in again for t in [*erasure.NAMED, erasure.PAGES])


def test_python_gets_few_pages_at_once(spark, small_dir):
    tables = {name: load(spark, small_dir, name) for name in [*erasure.NAMED, erasure.PAGES]}
    wanted = spark.createDataFrame([("a.example", "Ann")], "domain string, reviewer_name string")
    plan = erasure.erase(tables, wanted)[erasure.PAGES]._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
