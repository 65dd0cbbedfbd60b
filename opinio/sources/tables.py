"""Stored tables: loading, partitioned writes, JSON export and setup.

Plain Parquet has no MERGE or UPDATE, so every repair and merge returns a new
DataFrame that is written to a fresh location; appends add files to an
existing folder.  Overwriting the folder being read is never done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from opinio import schemas
from opinio.functions import month_text


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def add_label_columns(df: DataFrame) -> DataFrame:
    """Append the four nullable label columns where they are missing."""
    missing = [c for c in schemas.LABEL_COLUMNS if c not in df.columns]
    if not missing:
        return df
    return df.withColumns({c: F.lit(None).cast("string") for c in missing})


def as_reviews(df: DataFrame) -> DataFrame:
    """Project to the fourteen review columns in declared order and types."""
    df = add_label_columns(df)
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.REVIEWS.fields]
    )


def micros_timestamps(spark: SparkSession) -> None:
    """Store times as microseconds, which files can be searched by; Parquet's default encoding is INT96."""
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def write_reviews(reviews: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store reviews partitioned by month of publication.

    Rows are range-partitioned on (month, domain, rating) and then by date and a
    hash of the review, so even one merchant's busy month is spread over many
    tasks, and sorted within each task so Parquet min/max statistics cluster by
    domain and rating.
    """
    spark = reviews.sparkSession
    micros_timestamps(spark)
    staged = as_reviews(reviews).withColumn("published_month", month_text("date_published"))
    (
        staged.repartitionByRange(
            "published_month", "domain", "star_rating", "date_published", F.xxhash64("reviewer_name", "title", "text")
        )
        .sortWithinPartitions("published_month", "domain", "star_rating")
        .write.mode(mode)
        .partitionBy("published_month")
        .parquet(path)
    )


STORED_REVIEWS_SCHEMA = (
    ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.REVIEWS.fields)
    + ", published_month string"
)


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_reviews``, partition column last."""
    return spark.read.schema(STORED_REVIEWS_SCHEMA).parquet(path)


def export_json(df: DataFrame) -> DataFrame:
    """One JSON object per row: ISO-8601 UTC timestamps and explicit nulls."""
    return df.select(
        F.to_json(
            F.struct(*[F.col(c) for c in df.columns]),
            {
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
                "ignoreNullFields": "false",
            },
        ).alias("json")
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, timestamps ISO-8601 and NULLs kept."""
    (
        df.write.mode("errorifexists")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
        .option("ignoreNullFields", "false")
        .json(path)
    )


def conform(df: DataFrame, schema=schemas.REVIEW_CORE) -> tuple[DataFrame, DataFrame]:
    """Check rows against a declared schema with required fields.

    Returns (conforming rows in declared columns, quarantined rows with a
    ``missing_fields`` array naming the required fields that are NULL).
    Empty input gives two empty frames.
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    typed = df.select(*cols)
    required = [f.name for f in schema.fields if not f.nullable]
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
        lambda x: x.isNotNull(),
    )
    tagged = typed.withColumn("missing_fields", missing)
    good = tagged.filter(F.size("missing_fields") == 0).drop("missing_fields")
    bad = tagged.filter(F.size("missing_fields") > 0)
    return good, bad


def _ddl(schema) -> str:
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" + ("" if f.nullable else " NOT NULL")
        for f in schema.fields
    )


def create_tables(spark: SparkSession, database: str, location: str,
                  existing: dict[str, str] | None = None) -> DataFrame:
    """Create the namespace and both tables when absent; add missing label columns.

    ``existing`` maps a table name to the folder of data already stored for
    it; such a table is registered in place (no copy) with the declared
    schema.  Tables that already exist, and their rows, are left untouched;
    a reviews table without the four label columns gets them appended as
    nullable strings (a catalog change only).  Returns one row per declared
    column: table_name, column_name, data_type, position, required.
    """
    existing = existing or {}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, schema in (("leads", schemas.LEADS), ("reviews", schemas.REVIEWS)):
        where = f" LOCATION '{existing[name]}'" if name in existing else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(schema)}) USING parquet{where}"
        )
    present = {c.name for c in spark.catalog.listColumns(f"{database}.reviews")}
    absent = [c for c in schemas.LABEL_COLUMNS if c not in present]
    if absent:
        cols = ", ".join(f"`{c}` string" for c in absent)
        spark.sql(f"ALTER TABLE `{database}`.`reviews` ADD COLUMNS ({cols})")
    return describe_tables(spark, database)


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Declared columns of the leads and reviews tables, from the catalog."""
    declared = {"leads": schemas.LEADS, "reviews": schemas.REVIEWS}
    rows = []
    for name, schema in declared.items():
        required = {f.name for f in schema.fields if not f.nullable}
        for pos, col in enumerate(spark.catalog.listColumns(f"{database}.{name}"), start=1):
            rows.append((name, col.name, col.dataType, pos, col.name in required))
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, data_type string, position int, required boolean",
    )


# ---------------------------------------------------------------- reference SQL

ADD_LABEL_COLUMNS_SQL = """
SELECT *, CAST(NULL AS VARCHAR) AS sentiment, CAST(NULL AS VARCHAR) AS category,
       CAST(NULL AS VARCHAR) AS pain_point, CAST(NULL AS VARCHAR) AS insight
FROM review_staging
"""

CONFORM_STAGING_SQL = """
SELECT domain, title, text, star_rating, date_published, reviewer_name, company_replied,
       language, has_text, scraped_at
FROM reviews
WHERE domain IS NOT NULL AND star_rating IS NOT NULL AND date_published IS NOT NULL
  AND company_replied IS NOT NULL AND has_text IS NOT NULL AND scraped_at IS NOT NULL
"""

WRITE_REVIEWS_PARTITIONED_SQL = """
SELECT *, strftime(date_published AT TIME ZONE 'UTC', '%Y-%m') AS published_month FROM reviews
"""


def _declared_rows() -> str:
    rows = []
    for name, schema in (("leads", schemas.LEADS), ("reviews", schemas.REVIEWS)):
        for pos, f in enumerate(schema.fields, start=1):
            rows.append(
                f"('{name}', '{f.name}', '{f.dataType.simpleString()}', {pos}, {str(not f.nullable).lower()})"
            )
    return ",\n  ".join(rows)


TABLE_SETUP_SQL = f"""
SELECT table_name, column_name, data_type, CAST(position AS INTEGER) AS position, required
FROM (VALUES
  {_declared_rows()}
) AS t(table_name, column_name, data_type, position, required)
"""
