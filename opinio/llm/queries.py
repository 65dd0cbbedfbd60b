"""The operators of this subpackage applied to whole stored tables.

Each function takes a session and the folder of the tables and returns one
result per row of its table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from opinio.llm.decontaminate import benchmark_hits, is_contaminated
from opinio.llm.groups import add_group_value
from opinio.llm.host_quality import judge_documents
from opinio.llm.language_spans import fit_languages, label_languages
from opinio.llm.licenses import scan_licenses
from opinio.llm.line_dedup import dedup_lines
from opinio.llm.manifest import build_manifest, digest_of, fold, siblings
from opinio.llm.mixing import mix_sources
from opinio.llm.ngram_join import jaccard_components
from opinio.llm.packing import pack_documents
from opinio.llm.toxicity import fit_grammar, score_toxicity
from opinio.llm.url_reputation import judge_urls
from opinio.llm.vector_codes import encode, fit_codebooks
from opinio.llm.warc import mark_revisits, read_archives, write_archives
from opinio.session import materialize, new_work_dir
from opinio.sources.tables import load


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near copies: sets of four-word shingles that overlap by 85% or more."""
    return jaccard_components(load(spark, tables, "documents"), n=4, percent=85)


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document consists of benchmark passages of 13 words, and of which items."""
    docs = load(spark, tables, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, load(spark, tables, "benchmark"), window=13)
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix weighted 1, 2, 3 by source takes from each document."""
    mixed = mix_sources(load(spark, tables, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block each page by url rules, else by its host's reputation."""
    judged = judge_urls(
        load(spark, tables, "pages"), allow=["com/", "www.example.com/en/"], block=["example.com/en/", "net/es/", "net/fr/"]
    )
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_rate")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document, and whether it and its source pass the quality rules."""
    judged = judge_documents(load(spark, tables, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source", "host_rate"
    )


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = scan_licenses(load(spark, tables, "documents"))
    text = lambda c: F.concat_ws(",", c).alias(c)
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", text("base_labels"), text("labels"), "score")


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's record."""
    folder = new_work_dir(spark, "warc")
    files = write_archives(mark_revisits(load(spark, tables, "pages")), folder)
    return read_archives(files, folder, with_data=False).where("last").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), (F.col("chunk_no") + 1).alias("n_chunks"),
    )


def unique_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    return dedup_lines(load(spark, tables, "documents").select("doc_id", "text"))


def _fold(n: int):
    """A fixed fold of 0 to ``n`` - 1 for each document."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Main language of every document, learned on two of three folds."""
    docs = load(spark, tables, "documents")
    profile = fit_languages(docs.where(F.coalesce(_fold(3) != 1, F.lit(False))), F.col("doc_id"))
    found = label_languages(docs.select("doc_id", "text"), profile)
    return found.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned on four of five folds."""
    docs = load(spark, tables, "documents").select("doc_id", "text")
    grammar = fit_grammar(docs, load(spark, tables, "labels"), _fold(5) != 0)
    return score_toxicity(docs, grammar).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector as eight bytes, with its error and that of all vectors with its label."""
    vectors = load(spark, tables, "embeddings").select("vec_id", "label", "embedding")
    books = fit_codebooks(vectors, "vec_id", "embedding", parts=8, entries=16, rounds=6)
    coded = materialize(encode(vectors, "embedding", books), "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel())).encode()).hexdigest()
    return add_group_value(coded, "label", F.sum("error").alias("label_error")).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids.

    The folder of the tokenizer file is named by the environment variable ``TOKENIZER_DIR``.
    """
    docs = load(spark, tables, "documents").select("doc_id", "text")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), window=2048, end=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Prove every document against one root, after line breaks were removed from about half of them.

    Only documents that the removal changed may fail.
    """
    docs = load(spark, tables, "documents")
    columns = "doc_id", "source", "lang", "n_chars"
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", digest_of(*columns, "text").alias("leaf"), digest_of(*columns, altered).alias("found"))
    proven = build_manifest(leaves, group="source", order="doc_id").withColumn("folded_root", fold("found", "proof"))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings("proof"), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
