"""Operators on small tables with odd rows, against plain Python or expected rows.

All texts, pages and labels are made up for the tests.
"""

import hashlib
import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from opinio.llm.decontaminate import benchmark_hits
from opinio.llm.host_quality import judge_documents
from opinio.llm.language_spans import fit_languages, label_languages
from opinio.llm.licenses import scan_licenses
from opinio.llm.mixing import mix_sources, source_targets
from opinio.llm.toxicity import clause_weight, fit_grammar, one_of_each_text, score_toxicity
from opinio.llm.url_reputation import judge_urls
from opinio.llm.warc import mark_revisits, read_archives, write_archives
from opinio.session import new_work_dir

DOCS = "doc_id long, text string, source string, lang string, n_words int"
ODD = [
    (1, None, None, None, 0), (2, "", "a", None, 0), (3, " \n\t", "a", "xx", 0), (None, "one two", None, "en", 0),
    (4, "Ü é\x00 ! " * 5000, "b", "fr", 0), (4, "Ü é\x00 ! " * 5000, "b", "fr", 0), (5, "x" * 300_000, "b", "en", 0),
]


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), (None, 50), ("c", 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # Weights: a 1, b 2, c 3, NULL 1.  b and c stop at 30 and 0; a and NULL share 130.
    assert got == pytest.approx({"a": 65.0, "b": 30.0, "c": 0.0, None: 65.0})


def test_mix_meets_its_targets_and_repeats(spark, odd):
    rows = [(i, "w " * (1 + i * 7 % 40), f"s{i % 3}", None, 0) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    first, again = (sorted(mix_sources(d).select("doc_id", "copies").collect()) for d in (docs, docs.repartition(5)))
    assert first == again
    taken = mix_sources(docs).groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("size").alias("most"))
    assert all(abs(r.taken - r.target) <= r.most for r in taken.collect())
    assert mix_sources(odd).where("copies > 3 or (size = 0 and copies > 0)").isEmpty() and mix_sources(odd).count() == len(ODD)
    assert mix_sources(odd.limit(0)).isEmpty()


def test_benchmark_hits(spark, odd):
    items = spark.createDataFrame([(7, " ".join(f"W{i}" for i in range(20))), (8, "One, two"), (9, None), (10, "!"), (8, "One, two")], "item_id long, text string")
    text = "a b " + " ".join(f"w{i}" for i in range(3, 18)) + " c one two"
    docs = odd.union(spark.createDataFrame([(6, text, None, None, 0)], DOCS))
    got = {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in benchmark_hits(docs, items).collect()}
    assert got >= {(6, 20, 17, ("7", "8")), (None, 2, 2, ("8",)), (1, 0, 0, ()), (4, 10_000, 0, ())}
    assert {r.n_hit for r in benchmark_hits(odd, items.limit(0)).collect()} == {0}


def test_url_rules_and_reputation(spark):
    urls = [None, "no scheme", "http://A.com", "http://a.com/x?y", "ftp://b.example.com/en/1#t", "http://www.example.com/en/", "x://a://b/c"]
    urls += [f"http://casino.example.org/{i}" for i in range(40)] + [f"http://fine.example.org/{i}" for i in range(40)]
    pages = spark.createDataFrame([(i, u, "<p>" + "text " * 100, "old") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, ["com/", "www.example.com/en/"], ["example.com/en/"]).collect()}
    assert [got[i] for i in range(7)] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.com", "", None, "allow"), ("a.com", "/x", "com/", "allow"),
        ("b.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"), ("a:", "//b/c", None, "allow"),
    ]
    assert {got[i][3] for i in range(7, 47)} == {"block"} and {got[i][3] for i in range(47, 87)} == {"allow"}
    assert judge_urls(pages.limit(0), ["com/"], []).isEmpty()


def test_quality_measures(spark, odd):
    text = "a b c d e f\na b c d e g\n# *\n# *\n \n"
    docs = odd.union(spark.createDataFrame([(6, text, "c", None, 0)], DOCS))
    got = {r.doc_id: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) for r in judge_documents(docs).collect()}
    assert got[6] == (16, 16, 4, 1, 10, True)
    assert got[1] == got[2] == got[3] == (0, 0, 0, 0, 0, True) and got[5] == (1, 300_000, 0, 0, 0, True)
    assert got[4][4] == 15_000 and judge_documents(odd.limit(0)).isEmpty()


def test_license_notices(spark, odd):
    text = "Intro\nReleased UNDER the  MIT-License. under the mit license\nThis work is licensed under the GNU General Public License, version 3."
    docs = odd.union(spark.createDataFrame([(6, text, None, None, 0)], DOCS))
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in scan_licenses(docs).collect()}
    assert got[6] == (2, 2, 6, ["mit"], ["gpl-3", "mit"]) and got[1] == got[4] == (0, None, None, [], [])
    assert scan_licenses(odd.limit(0)).isEmpty()


def test_license_notices_across_lines(spark):
    own = {"mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
    ), "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."}
    rows = [
        (1000 * k + 10 * width + before, "\n".join(["some other line"] * before + textwrap.wrap(text, width, initial_indent="# ", subsequent_indent="# ")) + "\nmore", label)
        for k, (label, text) in enumerate(own.items()) for width in (20, 40, 72) for before in range(7)
    ]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, label string")).collect()
    assert sorted((r.doc_id, r.labels) for r in got) == sorted((i, [label]) for i, _, label in rows)


def test_archives_round_trip(spark):
    big = "é\r\nWARC/1.1\r\n\r\n" * 200_000
    rows = [(1, "http://a/\r\nx", big), (2, None, big), (3, "u", None), (4, "u", ""), (5, "u", "small"), (6, "u", "small")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_work_dir(spark, "test-warc")
    chunks = read_archives(write_archives(mark_revisits(pages), folder), folder).collect()
    last = {c.record_id: c for c in chunks if c.last}
    for i, _, html in rows:
        data, end = (html or "").encode(), last[str(i)]
        assert (end.payload_bytes, end.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        if i != 1:
            own = sorted((c.chunk_no, bytes(c.data)) for c in chunks if c.record_id == str(i))
            assert b"".join(d for _, d in own) == data
    assert {i: (c.record_type, c.refers_to) for i, c in last.items()} == {
        "1": ("revisit", "2"), **{str(i): ("response", None) for i in range(2, 7)}
    }
    none = read_archives(write_archives(mark_revisits(pages.limit(0)), folder), folder)
    assert none.isEmpty()


def test_language_spans(spark, odd):
    one, two = "the quick brown fox and the lazy dog there", "el zorro marrón salta sobre aquel perro año"
    docs = spark.createDataFrame([(i, t, None, lang, 0) for i, (t, lang) in enumerate([(one, "en"), (two, "es")] * 5)], DOCS)
    profile = fit_languages(docs, F.col("doc_id"))
    mixed = odd.union(spark.createDataFrame([(6, f"{one} {one} {two}", None, None, 0), (7, "12 !", None, None, 0), (8, "я и ты", None, None, 0)], DOCS))
    got = {r.doc_id: r for r in label_languages(mixed, profile).collect()}
    assert got[6].lang_pred == "en" and [(s.start, s.stop, s.lang) for s in got[6].spans] == [(0, 18, "en"), (18, 26, "es")]
    assert [got[i].lang_pred for i in (1, 2, 3, 7)] == ["und"] * 4 and got[8].lang_pred in ("en", "es")
    assert {r.lang_pred for r in label_languages(mixed, fit_languages(docs.limit(0), F.col("doc_id"))).collect()} == {"und"}


def test_toxicity_learns_insults(spark, odd):
    text = lambda i, bad: f"start{i} a{i * 7 % 50} b{i} {'you grobnik and zlotnik ' if bad else ''}c{i} calm words here end{i}"
    docs = spark.createDataFrame([(i, text(i, i % 4 == 0), None, None, 0) for i in range(200)], DOCS)
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 120, (F.col("doc_id") % 4 == 0).cast("int")).alias("toxic"))
    grammar = fit_grammar(docs, labels, F.lit(True))
    got = score_toxicity(docs.union(odd), grammar)
    assert got.where("doc_id % 4 = 0 and doc_id >= 8 and toxicity < 0.5 or doc_id % 4 <> 0 and toxicity >= 0.5").isEmpty()
    empty = fit_grammar(docs, labels.limit(0), F.lit(True))
    assert empty.insults == {} and score_toxicity(odd, empty).where("toxicity >= 0.5").isEmpty()


def test_toxicity_learns_behind_a_shared_header_and_from_texts_without_words(spark):
    header = "menu home about contact imprint cookies " * 4
    rng = random.Random(4)
    body = lambda: " ".join(f"w{rng.randrange(3000)}" for _ in range(80))
    docs = spark.createDataFrame([(i, header + body() + (" you grobnik" if i % 4 == 0 else "") + " " + header) for i in range(120)] + [(200 + i, t) for i, t in enumerate(["", "a", "?!"] * 9)], "doc_id long, text string")
    labels = docs.select("doc_id", ((F.col("doc_id") % 4 == 0) & (F.col("doc_id") < 200)).cast("int").alias("toxic"))
    assert any("grobnik".startswith(w.rstrip("*")) for w in fit_grammar(docs, labels, F.lit(True)).insults)


def test_near_copies_of_a_text_teach_once(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(200)) for _ in range(20)]
    rows = [(i * 10 + k, t.replace(t.split()[k * 9], "new")) for i, t in enumerate(texts) for k in range(6)]
    left = {r.doc_id for r in one_of_each_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i // 10 for i in left} == set(range(20)) and len(left) < 26


def test_clause_transducers():
    insults = {"grobnik": 1.0}
    weigh = lambda text: clause_weight(text.split(), insults)
    assert [weigh(t) for t in ["a grobnik", "you grobnik", "you are not a grobnik", "he said you grobnik", "i will kill all of you"]] == pytest.approx([1, 1.5, 0.75, 1.05, 1.5])


def test_scattered_words_are_no_license_notice(spark):
    film = "The film was released last year under a contract that the studio calls its license to print money said an MIT student"
    rows = [(1, film), (2, " ".join(["word"] * 500) + " released under our MIT license"), (3, "released\n# under the new MIT license")]
    got = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [], 2: [], 3: ["mit"]}


def test_small_documents_make_up_for_a_large_one(spark):
    """A source with one very large document still gives the words that it should."""
    sizes = [("a", 900), *[("a", n) for n in range(1, 60)], *[("b", 100)] * 50, *[(None, 70)] * 40]
    rows = [(i, "w " * n, source) for i, (source, n) in enumerate(sizes)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in mixed.groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.min("size").alias("least")).collect():
        assert abs(r.taken - r.target) <= max(r.least, 0.02 * r.target)
