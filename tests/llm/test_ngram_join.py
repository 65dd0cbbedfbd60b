"""The n-gram join against a brute-force comparison of all pairs."""

import random
import re

from opinio.llm.ngram_join import jaccard_components


def gram_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n, percent):
    sets = [gram_set(text, n) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = lambda i: min(rows[j][0] for j in range(len(rows)) if group[j] == group[i])
    return sorted((rows[i][0], len(sets[i]), ids(i)) for i in range(len(rows)))


def near_copies(seed):
    """Random word rows made for this test: a group of edited copies, exact copies and unrelated texts."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(60))
    shared = [word() for _ in range(9)]
    texts = []
    for _ in range(6):
        base = [word() for _ in range(rng.choice([5, 60, 120]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(20)] + shared) for _ in range(20)]
    texts += [None, "", " \t\n", "One", "one", "one two", "ONE  two\n", "é É", "x" * 700_000]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_match_all_pairs(spark):
    rows = near_copies(1)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for n, percent in ((4, 85), (5, 80)):
        assert sorted(map(tuple, jaccard_components(docs, n, percent).collect())) == brute_force(rows, n, percent)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, size int")
    assert jaccard_components(docs).collect() == []
    rows = [(2, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, jaccard_components(docs).collect()), key=str)
    assert got == sorted([(2, 2, 2), (2, 2, 2), (None, 2, 2), (3, 0, 3)], key=str)
