"""Prepare a training corpus from a table of documents, stage by stage.

Each stage takes all rows that the one before it kept, and its result is written
as Parquet before the next one reads it.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from opinio.llm.decontaminate import benchmark_hits, is_contaminated
from opinio.llm.line_dedup import dedup_lines
from opinio.llm.mixing import mix_sources
from opinio.llm.ngram_join import jaccard_components
from opinio.llm.toxicity import fit_grammar, score_toxicity
from opinio.session import materialize
from opinio.sources.tables import load


#: Columns that stages read.  All others pass through under names that no stage uses.
READ = ("doc_id", "text", "source")


def _apart(docs: DataFrame) -> DataFrame:
    """Rename the columns that no stage reads, so that none clashes with a stage's own."""
    return docs.toDF(*(c if c in READ else f"own_{c}" for c in docs.columns))


def _back(result: DataFrame, docs: DataFrame, *more: str) -> DataFrame:
    """The columns of ``docs`` under their names, and ``more``."""
    return result.select(*(F.col(c if c in READ else f"own_{c}").alias(c) for c in docs.columns), *more)


def _with_row_id(docs: DataFrame) -> DataFrame:
    """Store a ``row_id`` with each row, as a ``doc_id`` can be NULL or repeat."""
    return materialize(_apart(docs).withColumn("row_id", F.monotonically_increasing_id()), "rows")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the grammar learned from the labelled ones finds toxic.

    A NULL or empty text is never toxic; repeated rows share their fate.
    """
    grammar = fit_grammar(docs, load(spark, sf_dir, "labels"), F.lit(True))
    return _back(score_toxicity(_apart(docs), grammar).where("toxicity < 0.5"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines, and documents that consist of nothing else.

    Documents that lose no line are kept whatever they hold, a NULL text included.
    """
    left = F.expr("n_dropped = 0") | F.rlike("text", F.lit(r"[^\x20\x09-\x0D]"))
    return _back(dedup_lines(_apart(docs)).where(left), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies: five-word shingles that overlap by 80%.

    The first has the smallest ``doc_id``, NULL before all others.  Documents without words are kept.
    """
    rows = _with_row_id(docs)
    groups = jaccard_components(rows.select(F.col("row_id").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("row_id"), "component_id").join(rows.select("row_id", "doc_id"), "row_id")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_id")).alias("first"))
    return _back(rows.join(first.select("first.row_id"), "row_id", "left_semi"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more; NULL and empty texts are kept."""
    hits = benchmark_hits(_apart(docs), load(spark, sf_dir, "benchmark"))
    return _back(hits.where(~is_contaminated(F.col("n_words"), F.col("n_hit"))), docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a mix weighted by source takes, with the number of their ``copies``.

    Documents without words are never taken.
    """
    docs = docs.drop("copies")
    rows = _with_row_id(docs)
    taken = mix_sources(rows).where("copies > 0").select("row_id", "copies")
    return _back(rows.join(taken, "row_id"), docs, "copies")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
