"""Uploaded lead files: CSV parsing by header name and whole-file acceptance.

Lead files arrive as rows of (file_name, line_no, line).  Each physical line
is one CSV record: fields are comma-separated, a field may be double-quoted,
and ``""`` inside quotes stands for one quote.  Line 1 names the six lead
columns in any order, so every data line is bound to columns through its
file's header.  Splitting uses one regular expression per line, entirely in
the JVM; the header is joined back by file name.

A file is accepted only when it has at least one data line and every
integer field reads as an optional sign and ASCII digits (or is blank); an
accepted file is appended whole and a rejected one not at all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from opinio import schemas
from opinio.functions import strip_ws
from opinio.functions.text import strip_sql as _strip
from opinio.session import materialize

# One field after a leading comma: a quoted field or a run of non-commas.
# The possessive quantifiers keep long fields off the matcher's stack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
INTEGER_TEXT = r"^[+-]?[0-9]+$"
TEXT_COLUMNS = ["domain", "company_name", "industry", "country"]
INT_COLUMNS = ["employee_count", "year_founded"]


def split_csv_line(line) -> Column:
    """Array of the unquoted fields of one CSV line."""
    l = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), l), F.lit(FIELD_PATTERN), 1)

    def unquote(f):
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(
            F.call_function("substring", f, F.lit(2), F.length(f) - 2), '""', '"'
        )
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def _typed_columns(field: Callable[[str], Column]) -> list[Column]:
    """The lead columns and ``error`` from the text ``field`` gives for each column name."""
    cols = [F.coalesce(strip_ws(field(c)), F.lit("")).alias(c) for c in TEXT_COLUMNS]
    bad = F.lit(False)
    for c in INT_COLUMNS:
        text = strip_ws(field(c))
        blank = text.isNull() | (text == "")
        good = text.rlike(INTEGER_TEXT) & text.try_cast("long").isNotNull()
        cols.append(F.when(~blank & good, text.try_cast("long")).alias(c))
        bad = bad | (~blank & ~F.coalesce(good, F.lit(False)))
    return [*cols, F.when(bad, F.lit("bad_integer")).alias("error")]


def parse_lead_files(lead_files: DataFrame) -> DataFrame:
    """Typed lead rows by header name, with ``error`` marking bad integers."""
    fields = lead_files.select("file_name", "line_no", "line", split_csv_line("line").alias("fields"))
    headers = fields.filter(F.col("line_no") == 1).select(
        "file_name", F.transform("fields", lambda h: strip_ws(h)).alias("header")
    )
    data = fields.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    bound = data.join(headers, "file_name")

    def field(name: str) -> Column:
        idx = F.array_position(F.col("header"), F.lit(name)).cast("int")
        return F.when(idx > 0, F.try_element_at(F.col("fields"), idx))

    return bound.select("file_name", "line_no", *_typed_columns(field))


def file_outcomes(lead_files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per uploaded file: data lines, bad lines, and the rejection reason."""
    files = lead_files.select("file_name").distinct()
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("error").isNotNull()).alias("bad_lines"),
    )
    zero = F.lit(0).cast("long")
    return files.join(counts, "file_name", "left").select(
        "file_name",
        F.coalesce("data_lines", zero).alias("data_lines"),
        F.coalesce("bad_lines", zero).alias("bad_lines"),
    ).withColumn(
        "reason",
        F.when(F.col("data_lines") == 0, F.lit("empty_upload"))
        .when(F.col("bad_lines") > 0, F.lit("bad_integer")),
    )


def accepted_leads(lead_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lead rows of accepted files, outcomes of rejected files)."""
    parsed = parse_lead_files(lead_files)
    outcomes = file_outcomes(lead_files, parsed)
    ok = outcomes.filter(F.col("reason").isNull()).select("file_name")
    rows = parsed.join(ok, "file_name", "left_semi").select(*schemas.LEAD_COLUMNS)
    return rows, outcomes.filter(F.col("reason").isNotNull())


def append_leads(leads: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The leads table after appending ``new_rows``; nothing is deduplicated."""
    return leads.select(*schemas.LEAD_COLUMNS).unionByName(new_rows.select(*schemas.LEAD_COLUMNS))


#: Columns read of a CSV file; the lead columns may stand anywhere among them.
MOST_COLUMNS = 64


def read_csv_files(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """(all files, parsed lead rows) of the CSV files at ``paths``, which may be folders or patterns.

    The first record of each file names its columns, in any order.  A quoted field
    may hold commas, line breaks and doubled quotes.  Records are in the form
    ``parse_lead_files`` gives, with ``file``, the path, in place of name and line.
    """
    # Spark gives paths in URL form, but leaves the plus sign as it is, and writes local ones in two ways.
    plain = lambda url: F.replace(F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B"))), F.lit(":///"), F.lit(":/")).alias("file")
    names = [f"_{i}" for i in range(MOST_COLUMNS)]
    read = spark.read.csv(
        paths, schema=", ".join(f"{n} string" for n in names), multiLine=True, quote='"', escape='"', encoding="UTF-8",
        maxCharsPerColumn=-1,
    )
    # Empty files give no records, so files are taken from their list.
    files = spark.createDataFrame([(f,) for f in read.inputFiles()], "url string").select(plain("url"))
    records = read.select(plain("_metadata.file_path"), F.monotonically_increasing_id().alias("place"), F.array(*names).alias("fields"))
    # A file is read by one task in its order, so its header has the smallest place.
    records = materialize(records, "lead-records")
    headers = records.groupBy("file").agg(F.min_by("fields", "place").alias("header"), F.min("place").alias("first"))
    headers = headers.withColumn("header", F.transform("header", lambda h: strip_ws(F.ltrim(h, F.lit("\ufeff")))))
    data = records.join(headers, "file").where("place > first")
    at = lambda name: F.array_position("header", F.lit(name)).cast("int")
    parsed = data.select("file", *_typed_columns(lambda c: F.when(at(c) > 0, F.try_element_at("fields", at(c)))))
    return files, parsed


def upload_csv(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Append the leads of the CSV at ``path`` to the stored leads table ``target``; return that table.

    The first line names the columns in any order; quoted fields may hold line breaks.
    A file without data lines, or with a count that isn't a whole number,
    raises ``ValueError`` and adds nothing.
    """
    lines = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"')
    lines = lines.toDF(*(c.strip() for c in lines.columns))
    parsed = lines.select(*_typed_columns(lambda c: F.col(c) if c in lines.columns else F.lit(None).cast("string")))
    n_lines, n_bad = parsed.agg(F.count("*"), F.count("error")).first()
    if not n_lines:
        raise ValueError(f"{path} holds no leads")
    if n_bad:
        raise ValueError(f"{n_bad} lines of {path} hold a count that is not a whole number")
    parsed.select(*schemas.LEAD_COLUMNS).write.mode("append").parquet(target)
    return spark.read.schema(schemas.LEADS).parquet(target)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a ``lead_files`` view (and ``leads`` for appends).



_FIELDS_SQL = (
    "list_transform(regexp_extract_all(',' || line, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
    "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
    "THEN replace(f[2:length(f) - 1], '\"\"', '\"') ELSE f END)"
)


def _bind(name: str) -> str:
    return f"CASE WHEN list_position(header, '{name}') > 0 THEN fields[list_position(header, '{name}')] END"


PARSED_LEADS_CTE = f"""
split AS (SELECT file_name, line_no, line, {_FIELDS_SQL} AS fields FROM lead_files),
headers AS (SELECT file_name, list_transform(fields, lambda h: {_strip('h')}) AS header FROM split WHERE line_no = 1),
bound AS (
  SELECT s.file_name, s.line_no,
         {", ".join(f"coalesce({_strip(_bind(c))}, '') AS {c}" for c in TEXT_COLUMNS)},
         {", ".join(f"{_strip(_bind(c))} AS {c}_text" for c in INT_COLUMNS)}
  FROM split s JOIN headers h ON s.file_name = h.file_name
  WHERE s.line_no > 1 AND s.line <> ''
), parsed AS (
  SELECT file_name, line_no, {", ".join(TEXT_COLUMNS)},
         {", ".join(f"CASE WHEN regexp_full_match({c}_text, '[+-]?[0-9]+') THEN try_cast({c}_text AS BIGINT) END AS {c}" for c in INT_COLUMNS)},
         CASE WHEN {" OR ".join(f"(coalesce({c}_text, '') <> '' AND try_cast(CASE WHEN regexp_full_match({c}_text, '[+-]?[0-9]+') THEN {c}_text END AS BIGINT) IS NULL)" for c in INT_COLUMNS)}
              THEN 'bad_integer' END AS error
  FROM bound
)"""

PARSE_LEAD_FILES_SQL = "WITH " + PARSED_LEADS_CTE + "\nSELECT * FROM parsed"

LEAD_UPLOAD_SQL = "WITH " + PARSED_LEADS_CTE + """,
ok AS (
  SELECT file_name FROM parsed GROUP BY file_name HAVING count(*) FILTER (WHERE error IS NOT NULL) = 0
)
SELECT domain, company_name, industry, country, employee_count, year_founded FROM leads
UNION ALL
SELECT domain, company_name, industry, country, employee_count, year_founded
FROM parsed WHERE file_name IN (SELECT file_name FROM ok)
"""
