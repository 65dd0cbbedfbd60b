"""Lead file parsing and whole-file acceptance agree with their SQL."""

import pytest

from conftest import rows_of, same_bag, sql_rows
from opinio import jobs
from opinio.sources import leads


@pytest.mark.parametrize("name,sql", [
    ("parse_lead_files", leads.PARSE_LEAD_FILES_SQL),
    ("lead_upload", leads.LEAD_UPLOAD_SQL),
    ("append_leads", leads.LEAD_UPLOAD_SQL),
])
def test_matches_sql(spark, tables_dir, name, sql):
    got = rows_of(getattr(jobs, name)(spark, tables_dir))
    want = sql_rows(tables_dir, sql)
    assert len(got) == len(want)
    assert same_bag(got, want)


def test_quoting_padding_and_bad_counts(spark):
    # Invented upload lines for the test.
    lines = [
        ("a.csv", 1, "company_name,domain,industry,country,employee_count,year_founded"),
        ("a.csv", 2, '"The ""Best"" Shop, Inc.", shop.example ,\tretail , ,12,'),
        ("a.csv", 3, ""),
        ("b.csv", 1, "domain,company_name,industry,country,employee_count,year_founded"),
        ("b.csv", 2, "x.example,X,,,many,1999"),
        ("c.csv", 1, "domain,company_name,industry,country,employee_count,year_founded"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    parsed = {r.file_name: r for r in leads.parse_lead_files(df).collect()}
    a = parsed["a.csv"]
    assert (a.domain, a.company_name, a.industry, a.country) == ("shop.example", 'The "Best" Shop, Inc.', "retail", "")
    assert (a.employee_count, a.year_founded, a.error) == (12, None, None)
    assert parsed["b.csv"].error == "bad_integer"
    rows, rejected = leads.accepted_leads(df)
    assert [r.domain for r in rows.collect()] == ["shop.example"]
    assert {r.file_name: r.reason for r in rejected.collect()} == {"b.csv": "bad_integer", "c.csv": "empty_upload"}
