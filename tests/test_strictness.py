"""Inputs that must be refused, or kept whole, with expected rows stated by hand.

Replies, pages, lead lines and reviews here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from opinio import schemas
from opinio.functions import parse_iso_timestamp
from opinio.plans.store import ReviewStore
from opinio.session import new_work_dir
from opinio.sources import leads, pages, tables
from opinio.streaming.runtime import drain, read_log, table_stream

LABEL = '{"sentiment": "positive", "category": "other", "pain_point": null, "insight": null}'


def review(name, **changes):
    row = dict(domain="a.example", title="t", text="some text", star_rating=5, date_published=dt.datetime(2024, 5, 1),
               reviewer_name=name, company_replied=False, language="en", has_text=True, scraped_at=dt.datetime(2024, 6, 1))
    return tuple((row | changes).get(c) for c in schemas.REVIEW_COLUMNS)


@pytest.mark.parametrize("after, n", [("", 1), (" \n", 1), (" x", None), ("{}", None)])
def test_payload_is_one_json_object(spark, after, n):
    payload = '{"props":{"pageProps":{"reviews":[{"rating":5}]}}}' + after
    found = spark.createDataFrame([(payload,)], "payload string").select(pages.page_review_texts("payload")).first()[0]
    assert (None if found is None else len(found)) == n


def test_date_ends_with_its_text(spark):
    df = spark.createDataFrame([("2024-01-01",), ("2024-01-01\n",)], "d string")
    assert [r[0] for r in df.select(parse_iso_timestamp("d").isNull()).collect()] == [False, True]


def test_page_zero_is_no_page_of_a_crawl(spark):
    keys = spark.createDataFrame([(1, 0, False), (1, 1, False), (1, 2, False), (1, 3, True)], "crawl_id long, page_number int, ends boolean")
    assert sorted(r.page_number for r in pages.kept_pages(keys).collect()) == [1, 2]


def test_long_quoted_field(spark):
    name = "x" * 100_000
    line = f'a,"{name} ""b"", c",d'
    fields = spark.createDataFrame([(line,)], "line string").select(leads.split_csv_line("line")).first()[0]
    assert fields == ["a", f'{name} "b", c', "d"]


def test_insert_dates_of_years_zero_and_ten_thousand(spark):
    rows = spark.createDataFrame([("0001-01-01T00:00:00+05:00",), ("9999-12-31T23:59:59-05:00",)], "d string")
    plain = spark.createDataFrame([review("n")], schemas.REVIEWS)
    rows = plain.drop("date_published").crossJoin(rows.select(parse_iso_timestamp("d").alias("date_published"))).select(*schemas.REVIEW_COLUMNS)
    store = ReviewStore(spark, new_work_dir(spark, "far-dates"), base=rows)
    assert store.keys_near(rows).count() == 2


def test_hot_merchant_is_written_by_several_tasks(spark):
    rows = spark.createDataFrame([review(f"r{i}", date_published=dt.datetime(2024, 5, 1 + i % 28)) for i in range(3000)], schemas.REVIEWS)
    path = new_work_dir(spark, "hot")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tables.write_reviews(rows, path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.parquet(path).select(F.input_file_name()).distinct().count() > 4
    assert tables.read_reviews(spark, path).count() == 3000


def test_stream_reads_a_table_of_part_files(spark):
    folder = new_work_dir(spark, "parts")
    rows = spark.createDataFrame([review(f"r{i}") for i in range(40)], schemas.REVIEWS)
    rows.repartition(4).write.parquet(f"{folder}/reviews.parquet")
    schema = drain(table_stream(spark, folder, "reviews", schemas.REVIEWS), f"{folder}/log", f"{folder}/mark")
    assert read_log(spark, f"{folder}/log", schema).count() == 40


def test_page_elements_are_kept_as_json(spark):
    elements = ['{"rating": 5, "title": "a", "title": "b"}', '"abc"', "null", "7", '{"rating": 5.0}']
    payload = '{"props": {"pageProps": {"reviews": [' + ", ".join(elements) + "]}}}"
    page = spark.createDataFrame(
        [(1, "a.example", 1, dt.datetime(2024, 5, 1), payload)], "crawl_id long, domain string, page_number int, fetched_at timestamp, payload string"
    )
    rows = pages.explode_page_reviews(page).orderBy("position").collect()
    assert [(r.rating_json, r.title) for r in rows] == [("5", "b"), (None, None), (None, None), (None, None), ("5.0", None)]
    assert [json.loads(r.review_json) for r in rows] == [json.loads(e) for e in elements]


def test_csv_upload_adds_whole_files_to_a_lasting_table(spark, tmp_path):
    table, header = str(tmp_path / "leads"), "company_name, domain,employee_count\n"
    files = {"good": '"Shop, ""A""",a.example, 12 \n', "more": "B,b.example,\n", "bad": "C,c.example,3\nD,d.example,many\n", "empty": ""}
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text(header + lines)
    leads.upload_csv(spark, str(tmp_path / "good.csv"), table)
    for name in ("bad", "empty"):
        with pytest.raises(ValueError):
            leads.upload_csv(spark, str(tmp_path / f"{name}.csv"), table)
    leads.upload_csv(spark, str(tmp_path / "more.csv"), table)
    stored = spark.read.parquet(table).orderBy("domain").select("domain", "company_name", "industry", "employee_count").collect()
    assert [tuple(r) for r in stored] == [("a.example", 'Shop, "A"', "", 12), ("b.example", "B", "", None)]
