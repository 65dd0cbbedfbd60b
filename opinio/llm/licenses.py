"""Find license notices: fixed phrases, and text blocks that hold most of a notice.

Notices and blocks are sets of words.  Blocks are overlapping runs of a text's words,
across line breaks, each long enough to hold the longest notice wherever it starts.
A block matches a notice when a run of about the notice's length
holds a given share of the notice's words.  Words are ordered by how many
documents hold them; a block that matches must hold one of the notice's rarest
words, its prefix, so only such blocks are joined and then checked for length,
position and exact overlap.  All work is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from opinio.llm.beta import fold_ascii
from opinio.session import materialize

#: Phrases that name a license by themselves, in words.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Sentences with which texts declare their license.
NOTICES = (
    ("apache-2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)

#: A notice may be spread over this many times its own length in words.
SPREAD = 1.25

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """The words of a text, each after one space, and a last space; NULL is empty."""
    return F.regexp_replace(F.concat(F.lit(" "), fold_ascii(F.coalesce(text, F.lit(""))), F.lit(" ")), GAP, " ")


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def phrase_places(plain: Column, phrases: dict[str, str] = PHRASES) -> dict[str, Column]:
    """Number of places of the phrases, first and last start in words, and labels."""
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in phrases.items():
        there = F.contains(plain, F.lit(f" {phrase} "))
        parts = F.split(plain, f" {phrase}(?= )")
        counts.append(F.when(there, F.size(parts) - 1).otherwise(0).cast("long"))
        firsts.append(F.when(there, _spaces(F.get(parts, F.lit(0)))))
        lasts.append(F.when(there, _spaces(plain) - _spaces(F.element_at(parts, -1)) - len(phrase.split())))
        labels.append(F.when(there, F.lit(label)))
    return {
        "n_base": sum(counts[1:], counts[0]),
        "first_word": F.array_min(F.array(*firsts)),
        "last_word": F.array_max(F.array(*lasts)),
        "base_labels": F.sort_array(F.array_distinct(F.array_compact(F.array(*labels)))),
    }


def scan_licenses(docs: DataFrame, notices=NOTICES, percent: int = 90) -> DataFrame:
    """Label each row of ``docs`` (doc_id, text) with the licenses that it declares.

    Returns ``doc_id, n_words, n_base, first_word, last_word``, the arrays
    ``base_labels`` and ``labels``, and ``score``: the largest share of a notice's words
    that one block holds, 1 for a phrase, 0 without a label.  A NULL or empty text
    has no words and no label.  Rows that repeat a ``doc_id`` are judged one by one.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    # Words that a notice may be spread over; a short notice may hold one foreign word.
    notices = [(i, label, sorted(set(text.split())), math.ceil(SPREAD * len(text.split()))) for i, (label, text) in enumerate(notices)]
    longest = max((spread for *_, spread in notices), default=1)
    known = F.array(*(F.lit(w) for w in sorted({w for _, _, ws, _ in notices for w in ws})))
    plain = docs.select("doc_id", "text", plain_words(F.col("text")).alias("plain"))
    held = plain.select(F.explode(F.array_intersect(F.split("plain", " "), known)).alias("word"))
    found = dict(held.groupBy("word").count().collect())  # no more rows than words in the notices
    table, rare = [], set()
    for i, label, own, spread in notices:
        own.sort(key=lambda w: (found.get(w, 0), w))
        needed = -(-percent * len(own) // 100)
        table += [(w, i, label, own, needed, place, spread) for place, w in enumerate(own[: len(own) - needed + 1])]
        rare |= set(own[: len(own) - needed + 1])
    prefix = F.array(*map(F.lit, sorted(rare)))
    # Each run of words as long as the widest notice lies within one of these blocks.
    every = F.split(F.trim("plain"), " ")
    runs = F.transform(F.sequence(F.lit(1), F.size(every), F.lit(longest)), lambda i: F.slice(every, i, 2 * longest))
    blocks = F.filter(runs, lambda x: F.arrays_overlap(x, prefix))
    some = F.rlike("plain", F.lit(" (?:" + "|".join(sorted(rare)) + ") "))
    base = materialize(
        plain.select(
            F.monotonically_increasing_id().alias("row_id"), "doc_id", (_spaces(F.col("plain")) - 1).alias("n_words"),
            *(c.alias(k) for k, c in phrase_places(F.col("plain")).items()), F.when(some, blocks).alias("blocks"),
        ),
        "license-blocks",
    )
    wanted = spark.createDataFrame(table, "word string, notice int, label string, own array<string>, needed int, place int, spread int")
    candidates = base.select("row_id", F.explode("blocks").alias("block")).withColumn("word", F.explode(F.array_intersect("block", prefix)))
    # The largest overlap of the notice with a run of the block that is no longer than the notice may be spread.
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("block") - F.col("spread") + 1))
    shared = F.array_max(F.transform(starts, lambda i: F.size(F.array_intersect(F.slice("block", i, F.col("spread")), F.col("own")))))
    matched = (
        candidates.join(F.broadcast(wanted), "word")
        # The block must be long enough, and so must the notice from this word on.
        .where("size(block) >= needed and size(own) - place >= needed")
        .where("size(array_intersect(block, own)) >= needed").withColumn("shared", shared).where("shared >= needed")
        .groupBy("row_id").agg(F.collect_set("label").alias("_found"), F.max(F.col("shared") / F.size("own")).alias("_share"))
    )
    labels = F.sort_array(F.array_union("base_labels", F.coalesce("_found", F.array().cast("array<string>"))))
    score = F.when(F.size("base_labels") > 0, F.lit(1.0)).otherwise(F.coalesce("_share", F.lit(0.0)))
    return base.drop("blocks").join(matched, "row_id", "left").select(*base.drop("row_id", "blocks").columns, labels.alias("labels"), score.alias("score"))
