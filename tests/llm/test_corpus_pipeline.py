"""Stages of the corpus pipeline on small tables.  All texts are made up for the tests."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_mix_returns_the_documents_it_takes(spark):
    # One source holds nearly all words, so most of its documents are left out.
    rows = [(i, f"{i} " * 20, "a") for i in range(100)] + [(None, "n " * 20, "b"), (7, None, "b"), (7, "b " * 20, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.mix(spark, docs, "").collect()
    assert {(r.doc_id, r.text, r.source) for r in got} <= set(rows)
    assert 0 < len(got) < len(rows) and all(r.copies > 0 for r in got)
    assert {(r.doc_id, r.text, r.copies) for r in got if r.source == "b"} == {(None, "n " * 20, 3), (7, "b " * 20, 3)}


def test_a_document_stays_while_words_are_left(spark):
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, line("a", 500)), (2, line("a", 500) + "\n" + line("own", 30)), (3, line("a", 500) + "\n \t"), (4, ""), (5, None)]
    got = corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {tuple(r) for r in got} == {rows[0], (2, line("own", 30)), (4, ""), (5, None)}


def test_one_row_stays_of_each_group(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(1, text("a")), (1, text("a")), (2, text("b")), (2, text("a")), (None, text("c")), (None, text("c")), (3, text("c")), (4, None), (4, None)]
    got = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    want = [(1, text("a")), (2, text("b")), (None, text("c")), (4, None), (4, None)]
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(want, key=str)


def test_stages_keep_columns_that_bear_their_own_names(spark, tmp_path):
    names = ("row_key", "n_lines", "n_words", "n_hit", "items", "evidence", "toxicity", "row_id", "copies_before")
    passage = " ".join(f"item{i}" for i in range(20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    bad = lambda i: "you grobnik " if i % 3 == 0 else ""
    rows = [(i, f"{bad(i)}text{i} with{i} words{i} of{i} its{i} own{i}", "a") for i in range(60)] + [(90, passage, "a"), (91, None, "a"), (92, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")).where("doc_id < 45").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns + (["copies"] if name.startswith("mixing") else [])
        found = got.collect()
        assert all(r[n] == f"{n}{r.doc_id}" for r in found for n in names)
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
        kept[name] = {r.doc_id for r in found}
    everything = {r[0] for r in rows}
    assert kept["toxicity"] == everything - set(range(0, 60, 3))
    assert kept["benchmark decontamination"] == everything - {90}
    assert kept["n-gram Jaccard join"] == everything and kept["line dedup"] == everything
    result = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert result == everything - set(range(0, 60, 3)) - {90, 91, 92}
