"""Vector codes against a plain Python version of the rules."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from opinio.llm import queries
from opinio.llm.groups import add_group_value
from opinio.llm.vector_codes import encode, fit_codebooks


def plain(rows, parts, entries, rounds, scale=4096):
    """Code and error of each vector, and the codebooks, with every distance computed."""
    kept = sorted((i, [math.floor(scale * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def near(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            mine = [[] for _ in books[p]]
            for c in cut.values():
                mine[near(c[p], books[p])[1]].append(c[p])
            books[p] = [[sum(col) // len(m) for col in zip(*m)] if m else e for m, e in zip(mine, books[p])]
    found = {i: [near(c[p], books[p]) for p in range(parts)] for i, c in cut.items()}
    return {i: (bytes(n for _, n in f).hex(), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.fixture(scope="module")
def vectors():
    draw = random.Random(3)
    rows = [(i, [draw.choice([0.5, -0.25, draw.gauss(0, 0.1)]) for _ in range(12)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(100)]  # repeated vectors tie
    return rows + [(-1, None), (-2, [0.1] * 11 + [None]), (-3, [float("nan")] * 12), (-4, [float("inf")] + [0.0] * 11)]


def test_codes_equal_a_full_search(spark, vectors):
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors], "id long, v array<double>, code string").repartition(5)
    books = fit_codebooks(table, "id", "v", parts=4, entries=9, rounds=3)
    expected, plain_books = plain(vectors, 4, 9, 3)
    assert books.entries.tolist() == plain_books
    assert {r.id: (r.code.hex(), r.error) for r in encode(table, "v", books).collect()} == expected


def test_few_vectors_other_lengths_and_empty_tables(spark):
    table = spark.createDataFrame([(2, [1.0, 2.0]), (1, [3.0, 4.0]), (5, [1.0])], "id long, v array<float>")
    books = fit_codebooks(table, "id", "v", parts=2)
    assert {r.id: r.code for r in encode(table, "v", books).collect()} == {1: b"\0\0", 2: b"\1\1", 5: None}
    none = table.limit(0)
    assert encode(none, "v", fit_codebooks(none, "id", "v")).collect() == []


def test_group_values_reach_large_small_and_null_groups(spark):
    rows = spark.createDataFrame([(1, 5), (1, 6), (1, 7), (1, 8), (2, 1), (None, 2), (None, 3)], "g int, x int")
    got = add_group_value(rows, "g", F.sum("x").alias("total"), most=2).collect()
    assert sorted((r.x, r.total) for r in got) == [(1, 1), (2, 5), (3, 5), (5, 26), (6, 26), (7, 26), (8, 26)]


def test_stored_vectors(spark, small_dir):
    """All columns of the query on a stored table, recomputed in plain Python."""
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    expected, books = plain([(r.vec_id, r.embedding) for r in rows], 8, 16, 6)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    by_label = {}
    for r in rows:
        if r.vec_id in expected:
            by_label[r.label] = by_label.get(r.label, 0) + expected[r.vec_id][1]
    got = {tuple(r) for r in queries.vector_codes(spark, small_dir).collect()}
    assert got == {(r.vec_id, *expected[r.vec_id], by_label[r.label], digest) for r in rows if r.vec_id in expected}
