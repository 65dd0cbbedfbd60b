"""Line deduplication against a comparison of all pairs of lines."""

import random
import re

from opinio.llm.line_dedup import dedup_lines


def split_words(line):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), line))


def edits(a, b):
    """Word edit distance by dynamic programming."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        old, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            old, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, old + (x != y))
    return row[-1]


def brute_force(rows, least_words, least_near):
    lines = [(i, k, line, split_words(line)) for i, text in sorted(rows) if text is not None for k, line in enumerate(text.split("\n"))]
    out = {i: None if text is None else [] for i, text in rows}
    for at, (i, _, line, own) in enumerate(lines):
        bound = lambda other: max(1, min(len(own), len(other)) // 20)
        same = any(
            own == other
            or (min(len(own), len(other)) >= least_near and abs(len(own) - len(other)) <= bound(other) and edits(own, other) <= bound(other))
            for *_, other in lines[:at]
        )
        if len(own) < least_words or not same:
            out[i].append(line)
    return {i: None if x is None else "\n".join(x) for i, x in out.items()}


def edited_lines(seed):
    """Random lines made for this test, with copies that have words changed, added or left out."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "é", "Dd", "eee", "ff"]) + rng.choice("xyz")
    base = [[word() for _ in range(rng.choice([1, 4, 5, 9, 10, 11, 30]))] for _ in range(25)]
    texts = []
    for _ in range(50):
        lines = []
        for _ in range(rng.randrange(1, 7)):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(line) + 1)
                line[at : at + rng.choice([0, 1])] = rng.choice([[], [word()]])
            lines.append(rng.choice([" ", "  ", "\t"]).join(line))
        texts.append("\n".join(lines))
    return list(enumerate([*texts, None, "", "\n\n", "x " * 50_000]))


def test_lines_match_all_pairs(spark):
    rows = edited_lines(3)
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == brute_force(rows, 1, 10)
    assert len(got) == len(rows)


def test_long_lines_match_all_pairs(spark):
    # Random lines made for this test; copies have up to a fourteenth of their words edited.
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(300)}"
    base = [[word() for _ in range(n)] for n in (38, 39, 40, 41, 59, 60, 61, 80, 147, 200) for _ in range(2)]
    rows = []
    for i in range(240):
        line = list(rng.choice(base))
        for _ in range(rng.randrange(len(line) // 14 + 1)):
            at = rng.randrange(len(line) + 1)
            line[at : at + rng.choice([0, 1, 1])] = rng.choice([[], [word()], [word()]])
        rows.append((i, " ".join(line)))
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == brute_force(rows, 1, 10)


def test_lines_around_one_long_passage_match_all_pairs(spark):
    # Made for this test: lines that share a passage of 60 words, some in copies with edits, and edited copies of one line.
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(400)}"
    passage, base, rows = [word() for _ in range(60)], [word() for _ in range(100)], []
    for i in range(120):
        around = [word() for _ in range(rng.choice([2, 4, 20, 30]))]
        for _ in range(rng.randrange(1, 4)):
            line = around[: len(around) // 2] + passage + around[len(around) // 2 :]
            for _ in range(rng.randrange(5)):
                line[rng.randrange(len(line))] = word()
            rows.append(line)
        line = list(base)
        for _ in range(rng.randrange(9)):
            line[rng.randrange(100)] = word()
        rows.append(line)
    rows = [(i, " ".join(line)) for i, line in enumerate(rows)]
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == brute_force(rows, 1, 10)


def test_other_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e", 7), (1, "A b c d e", 8)], "doc_id long, text string, n_lines int")
    assert sorted(map(tuple, dedup_lines(docs).collect()), key=str) == [(1, "", 1, 1), (None, "a b c d e", 1, 0)]
    assert dedup_lines(docs.limit(0)).collect() == []


def test_short_lines_are_compared_and_blank_ones_stay(spark):
    docs = spark.createDataFrame([(1, "Read more\n\none"), (2, "read  MORE\n\ntwo\n \none")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in dedup_lines(docs).collect()} == {1: "Read more\n\none", 2: "\ntwo\n "}
