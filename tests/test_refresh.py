"""Lasting tables, lead uploads by path, and the whole merchant cycle."""

import datetime as dt

import pytest
from opinio import jobs, schemas
from opinio.plans import refresh
from opinio.plans.ingest import REVIEW_INGEST_WITHOUT_LANGUAGE_SQL
from opinio.plans.versions import StoredTable
from opinio.session import new_work_dir
from opinio.sources import leads

DAY = dt.datetime(2026, 1, 5)


def lead_rows(spark, *names):
    return spark.createDataFrame([(n, n, None, None, None, None) for n in names], schemas.LEADS)


def test_versions_last_and_ignore_stopped_runs(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), schemas.LEADS)
    assert table.read().collect() == [] and table.versions() == []
    table.append(lead_rows(spark, "a"))
    table.append(lead_rows(spark, "b", "b"))
    # What stopped runs leave: data without a version, and a version without its marker.
    lead_rows(spark, "x").write.parquet(f"{tmp_path}/data/000000000003-stopped")
    (tmp_path / "versions" / "000000000003").mkdir()
    later = StoredTable(spark.newSession(), str(tmp_path), schemas.LEADS)
    assert sorted(r.domain for r in later.read().collect()) == ["a", "b", "b"]
    later.replace(later.read().where("domain = 'b'"))
    assert later.versions() == [1, 2, 4]
    assert [r.domain for r in table.read().collect()] == ["b", "b"]
    assert [r.domain for r in table.read(1).collect()] == ["a"]


def test_csv_files_load_whole_or_not_at_all(spark, tmp_path):
    # Invented lead files.
    header = "company_name,domain,country,industry,year_founded,employee_count\n"
    files = {
        "good one+1%20.csv": "﻿" + header + '"Two\nlines, ""Inc"".", a.example ,,,,+12\n\n"' + "long " * 50_000 + '",b.example,,,1999,\n',
        "bad.csv": header + "C,c.example,,,,1\nC,c.example,,,,many\n",
        "header.csv": header,
        "nothing.csv": "",
        "crlf.csv": header.replace("\n", "\r\n") + "D,d.example,,retail,,\r\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    table = StoredTable(spark, new_work_dir(spark, "leads"), schemas.LEADS)
    paths = [str(tmp_path / n) for n in files]
    got = {r.file_name: (r.status, r.rows_added) for r in refresh.upload_files(spark, paths, table).collect()}
    assert got == {
        "good one+1%20.csv": ("loaded", 2), "bad.csv": ("bad_integer", 0), "header.csv": ("empty", 0), "nothing.csv": ("empty", 0), "crlf.csv": ("loaded", 1),
    }
    assert table.versions() == [1]
    rows = {r.domain: r for r in table.read().collect()}
    assert set(rows) == {"a.example", "b.example", "d.example"} and rows["d.example"].industry == "retail"
    assert rows["a.example"].company_name == 'Two\nlines, "Inc".' and rows["a.example"].employee_count == 12
    assert rows["b.example"].company_name == ("long " * 50_000).strip() and rows["b.example"].year_founded == 1999
    refresh.upload_files(spark, [paths[0], paths[1]], table)
    assert table.read().count() == 5


def test_failed_batches_carry_their_error(spark):
    table = StoredTable(spark, new_work_dir(spark, "reviews"), schemas.REVIEWS)
    table.replace(spark.createDataFrame([("a", "t", "x", 1, DAY, None, False, "en", True, DAY, None, None, None, None)], schemas.REVIEWS))

    def broken(prompt):
        raise OSError("no line")

    failed = refresh.label_pending(table, broken, new_work_dir(spark, "labels")).collect()
    assert [(r.n_rows, r.reason, r.error) for r in failed] == [(1, "unparsable", "OSError: no line")]
    assert table.read().where("sentiment is null").count() == 1


def test_a_second_refresh_goes_on_from_the_stored_tables(spark, small_dir, tmp_path):
    jobs.merchant_refresh(spark, small_dir, str(tmp_path)).collect()
    reviews, lead_table = (StoredTable(spark, f"{tmp_path}/{n}", s) for n, s in (("reviews", schemas.REVIEWS), ("leads", schemas.LEADS)))
    n, n_leads, unread = reviews.read().count(), lead_table.read().count(), jobs.load(spark, small_dir, "leads").count()
    jobs.merchant_refresh(spark, small_dir, str(tmp_path)).collect()
    assert reviews.read().count() == n
    assert lead_table.read().count() - n_leads == n_leads - unread
