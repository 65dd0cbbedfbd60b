"""Remove lines that repeat an earlier line of the corpus, exactly or but for a few words.

One word in twenty may differ, and one word in shorter lines.  Most lines are like
no other, so they are set aside first, by hashes that near lines must share.

* Up to 40 words, one edit is allowed.  Of two such lines, either the first or
  the last half is the same.  Lines that share a half give their deletion
  neighbourhood: the hash of themselves and of themselves without each one of
  their words.  Two lines within one edit share such a hash.
* From 40 words on, each run of 13 words is marked by the smallest hash of the
  five-word runs in it.  An edit changes at most 13 runs, and the others keep their
  marks.  So a line with too many marks of its own is like no other.  The rest are
  compared with the least edited earlier line of their group, and then with the
  lines that share one of their rarest pairs of neighbouring words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import BooleanType

from opinio.llm import words
from opinio.session import materialize

_ORDER = ("doc_id", "row_key", "line_no")
#: One word in so many may differ.
ONE_IN = 20
#: Lines of so many words or more may differ in several words.
LONG = 2 * ONE_IN
#: Words in a marked run, and in the runs that are hashed for it.
SPAN, GRAM = 13, 5
#: The low bits of a key hold the number of runs that a mark stands for, 0 for half a line.
BITS = 4


class _Sums:
    """Hashes of any run of a block's words from running sums."""

    def __init__(self, hashes: np.ndarray):
        self.up, self.down = words.word_powers(len(hashes) + 1)
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * self.up[: len(hashes)], out=self.sums[1:])

    def run(self, a, b):
        """Hash of the words from ``a`` up to ``b``."""
        return (self.sums[b] - self.sums[a]) * self.down[a]


def _lines(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of a text column, and the row of each."""
    split = pc.split_pattern(column.fill_null(""), "\n")
    return split.flatten(), np.repeat(np.arange(len(column)), np.diff(np.asarray(split.offsets)))


def _marks(hashes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the lines from words ``a`` to ``b``, each with its number of runs, and the line of each."""
    if not len(a):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    low = words.runs(hashes, GRAM) >> np.uint64(BITS) << np.uint64(BITS)
    smallest = np.lib.stride_tricks.sliding_window_view(low, SPAN - GRAM + 1).min(1)
    count = b - a - SPAN + 1
    line = np.repeat(np.arange(len(a)), count)
    mark = smallest[np.arange(len(line)) + np.repeat(a - (np.cumsum(count) - count), count)]
    begin = np.flatnonzero(np.r_[True, (mark[1:] != mark[:-1]) | (line[1:] != line[:-1])])
    length, most = np.diff(np.r_[begin, len(mark)]), (1 << BITS) - 1
    pieces = -(-length // most)
    weight = np.full(pieces.sum(), most)
    weight[np.cumsum(pieces) - 1] = length - (pieces - 1) * most
    begin = np.repeat(begin, pieces)
    return mark[begin] + weight.astype(np.uint64), line[begin]


def _word_lines(texts: pa.Array, least: int) -> Iterator[tuple]:
    """Lines of ``least`` words or more, block by block: row, number in the text, word hashes, their sums, and first and last word."""
    lines, row = _lines(texts)
    number = np.arange(len(row)) - np.searchsorted(row, row)
    for block in words.blocks(lines, words.SPACED):
        some = np.flatnonzero(np.diff(block.first) >= least)
        own = block.lo + some
        yield row[own], number[own], block.hashes, _Sums(block.hashes), block.first[some], block.first[some + 1]


def _hash_of(sums: _Sums, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of whole lines, which name them."""
    return words.signed(words.mix(sums.run(a, b) + (b - a).astype(np.uint64)))


def _hash_lines(least_words: int):
    """The place, name and size of every line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, number, _, sums, a, b in _word_lines(batch.column(2), least_words):
                own = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(own), batch.column(1).take(own), pa.array(number, pa.int32()),
                        pa.array(_hash_of(sums, a, b)), pa.array(b - a, pa.int32()),
                    ],
                    [*_ORDER, "line", "n_words"],
                )

    return run


def _hash_keys(least_near: int):
    """The keys that near lines share, with the runs each stands for (0 for half a line)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, hashes, sums, a, b in _word_lines(batch.column(0), least_near):
                line, once = np.unique(_hash_of(sums, a, b), return_index=True)
                a, b = a[once], b[once]
                n = b - a
                short, long = np.flatnonzero(n <= LONG), np.flatnonzero(n >= LONG)
                keys, owner = [], [*[short] * 4]
                for length in (n[short], n[short] - 1):
                    half, lo, hi = length // 2, a[short], b[short]
                    salt = length.astype(np.uint64) * np.uint64(2)
                    keys += [words.mix(sums.run(lo, lo + half) + salt), words.mix(sums.run(hi - (length - half), hi) + salt + np.uint64(1))]
                keys = [k >> np.uint64(BITS) << np.uint64(BITS) for k in keys]
                marks, of = _marks(hashes, a[long], b[long])
                flat = words.signed(np.concatenate([*keys, marks]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(line[np.concatenate([*owner, long[of]])]), pa.array(flat >> BITS), pa.array(flat & ((1 << BITS) - 1))],
                    ["line", "key", "runs"],
                )

    return run


def _neighbourhood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each line without one word (``place``), and of the whole line (place -1)."""
    for batch in batches:
        for block in words.blocks(batch.column(1), words.SPACED):
            sums, first = _Sums(block.hashes), block.first
            n = np.diff(first)
            a, b = np.repeat(first[:-1], n), np.repeat(first[1:], n)
            i = np.arange(len(block.hashes))
            cut = sums.run(a, i) + sums.run(i + 1, b) * sums.up[i - a]
            line = np.asarray(batch.column(0))[block.lo : block.hi]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(words.signed(words.mix(np.r_[cut, sums.run(first[:-1], first[1:])]))),
                    pa.array(np.r_[i - a, np.full(len(n), -1)], pa.int32()), pa.array(np.r_[np.repeat(line, n), line]),
                ],
                ["variant", "place", "line"],
            )


def _word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each two neighbouring words of a line, each once."""
    for batch in batches:
        for block in words.blocks(batch.column(1), words.SPACED):
            pair, row = words.shingles(block, 2)
            order = np.lexsort((pair, row))
            pair, row = pair[order], row[order]
            once = np.r_[True, (pair[1:] != pair[:-1]) | (row[1:] != row[:-1])][: len(pair)]
            pair, row = pair[once], row[once]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + block.lo)), pa.array(words.signed(pair))], ["line", "pair"])


def within_edits(a: list[str], b: list[str], most: int) -> bool:
    """Whether ``most`` words changed, added or left out turn one line into the other."""
    n, shift = len(a), len(b) - len(a)
    reach: dict[int, int] = {}  # per shift of b against a: how far a is matched with this many edits
    for edits in range(most + 1):
        further = {}
        for c in range(max(-edits, shift - most + edits), min(edits, shift + most - edits) + 1):
            i = max(reach.get(c, -2) + 1, reach.get(c - 1, -2), reach.get(c + 1, -2) + 1) if edits else 0
            if i < 0:
                continue
            i = min(i, n, len(b) - c)
            while i < n and i + c < len(b) and a[i] == b[i + c]:
                i += 1
            further[c] = i
        if further.get(shift, -1) >= n:
            return True
        reach = further
    return False


@F.pandas_udf(BooleanType())
def _is_near(one: pd.Series, other: pd.Series) -> pd.Series:
    """Whether two lines differ in one word, or in no more than one in twenty."""
    fold = lambda x: x.encode().translate(_FOLD).split()
    pairs = ((fold(a), fold(b)) for a, b in zip(one, other))
    return pd.Series([within_edits(a, b, max(1, min(len(a), len(b)) // ONE_IN)) for a, b in pairs], dtype=bool)


_FOLD = bytes(b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256))


def _one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Lines (line, first, content) that seem one edit away from an earlier one: line, other."""
    variants = texts.select("line", "content").mapInArrow(_neighbourhood, "variant long, place int, line long").where("variant is not null").repartition("variant")
    ends = variants.groupBy("variant").agg(F.min("line").alias("one"), F.max("line").alias("other"), F.min("place").alias("least"))
    met = variants.join(ends.where("one < other and least >= -1").select("variant"), "variant")
    variants = materialize(met.join(texts.select("line", "first"), "line"), "near-variants")
    # A changed word is the one left out of both lines at the same place; an added one is left out of one line only.
    entry = F.min(F.struct("first", "line"))
    changed = variants.where("place >= 0").groupBy("variant", "place").agg(entry.alias("early"))
    longer = variants.where("place >= 0").groupBy("variant").agg(entry.alias("early")).withColumn("place", F.lit(-1))
    shorter = variants.where("place < 0").groupBy("variant").agg(entry.alias("early"))
    return (
        variants.join(changed.unionByName(longer), ["variant", "place"]).select("line", "first", "early")
        .union(variants.where("place >= 0").join(shorter, "variant").select("line", "first", "early"))
        .where("early.first < first").select("line", F.col("early.line").alias("other")).distinct()
    )


def _near_lines(docs: DataFrame, firsts: DataFrame, least_near: int) -> DataFrame:
    """Distinct lines that are near an earlier one: line."""
    # Both uses of the keys read all three columns, so that they share one shuffle.
    keys = docs.select("text").mapInArrow(_hash_keys(least_near), "line long, key long, runs long").where("key is not null").repartition("key")
    ends = keys.groupBy("key").agg(F.min("line").alias("one"), F.max("line").alias("other"), F.min("runs").alias("least"))
    met = materialize(keys.join(ends.where("one < other and least >= 0").select("key"), "key").distinct(), "near-keys")
    # So many runs must be the same in a near line.
    needed = F.expr(f"n_words - {SPAN - 1} - {SPAN} * (n_words div {ONE_IN})")
    some = (
        met.groupBy("line").agg((F.min("runs") == 0).alias("short"), F.sum("runs").alias("same"))
        .join(firsts.select("line", "first", "n_words"), "line")
        .withColumn("long", (F.col("n_words") >= LONG) & (F.col("same") >= needed)).where("short or long")
    )
    wanted = some.groupBy(F.col("first.row_key").alias("row_key")).agg(F.collect_list(F.struct("line", "first", "n_words", "short", "long", "same")).alias("wanted"))
    texts = materialize(
        docs.select("row_key", "text").dropDuplicates(["row_key"]).join(wanted, "row_key")
        .withColumn("parts", F.split("text", "\n")).select("parts", F.explode("wanted").alias("w"))
        .select("w.*", F.get("parts", F.col("w.first.line_no")).alias("content")),
        "near-lines",
    )
    content = texts.select("line", "content")

    def near(pairs: DataFrame) -> DataFrame:
        # Stored first, so that a few pairs don't shuffle all lines.
        pairs = materialize(pairs, "near-pairs")
        heads = content.toDF("other", "earlier").join(pairs.select("other").distinct(), "other", "left_semi")
        both = pairs.join(content, "line").join(heads, "other")
        return both.where(_is_near("content", "earlier")).select("line").distinct()

    def pairs_of(lines: DataFrame) -> DataFrame:
        return lines.select("line", "content").mapInArrow(_word_pairs, "line long, pair long")

    # An edit changes two pairs of neighbouring words at most, so a line with more pairs of its own is like no other.
    long = texts.where("long")
    own = pairs_of(long).groupBy("pair").agg(F.count("*").alias("found"), F.min("line").alias("line")).where("found = 1").groupBy("line").agg(F.count("*").alias("own_pairs"))
    changed = F.expr(f"2 * (n_words div {ONE_IN})")
    alike = materialize(long.join(own, "line", "left").where(F.coalesce("own_pairs", F.lit(0)) <= changed).drop("own_pairs"), "near-alike")
    marks = met.where("runs > 0").join(alike.select("line", "first", "n_words", "same"), "line")
    earlier = F.expr(f"early.first < first and abs(n_words - early.n_words) <= least(n_words, early.n_words) div {ONE_IN}")
    pair = ("line", F.col("early.line").alias("other"))
    # Most near lines are near the earlier line with one of their marks that has the fewest runs of its own: in a
    # group of near copies, the one with the fewest edits.  Only the others are compared with more lines.
    before = Window.partitionBy("key").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    least_own = F.min(F.struct((F.col("n_words") - F.col("same")).alias("own"), "first", "line", "n_words")).over(before)
    heads = marks.withColumn("early", least_own)
    found = materialize(
        near(_one_edit_pairs(texts.where("short")).union(heads.where(earlier).select(*pair).distinct())), "near-found"
    )
    # A near line has one of any so many pairs; those in the fewest lines lead to the fewest others.
    rest = materialize(alike.join(found, "line", "left_anti"), "near-rest")
    wanted = materialize(pairs_of(rest), "near-rest-pairs")
    pairs = materialize(pairs_of(alike).join(wanted.select("pair").distinct(), "pair", "left_semi"), "near-word-pairs")
    counted = wanted.join(pairs.groupBy("pair").agg(F.count("*").alias("found")), "pair").join(rest.select("line", "first", "n_words"), "line")
    rarest = Window.partitionBy("line").orderBy("found", "pair")
    leads = counted.withColumn("place", F.row_number().over(rarest)).where((F.col("place") <= changed + 1) & (F.col("found") > 1))
    others = pairs.join(alike.select("line", "first", "n_words"), "line").select("pair", F.struct("first", "line", "n_words").alias("early"))
    return found.union(near(leads.join(others, "pair").where(earlier).select(*pair).distinct()))


def dedup_lines(docs: DataFrame, least_words: int = 1, least_near: int = 10) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) each line that an earlier line resembles.

    Earlier means a smaller ``doc_id`` (NULL first), or a smaller place in the same
    text.  Lines of ``least_words`` words or more are compared exactly, ignoring the
    case of A-Z and the white space between words; those of ``least_near`` or more
    also match a line with one word changed, added or left out, or one word in
    twenty of the shorter line.  Lines of fewer words, such as blank ones, stay.  Returns the columns of ``docs`` with the new ``text``, ``n_lines``
    (before) and ``n_dropped``; columns of these names are replaced.  A NULL text stays NULL.  Rows equal in ``doc_id`` and ``text`` count as
    one document.
    """
    added = ("row_key", "n_lines", "n_dropped")
    docs = docs.drop(*added).withColumn("row_key", F.xxhash64("doc_id", "text"))
    lines = materialize(
        docs.select(F.col("doc_id").cast("long"), "row_key", "text").mapInArrow(
            _hash_lines(least_words), "doc_id long, row_key long, line_no int, line long, n_words int"
        ),
        "lines",
    )
    firsts = materialize(
        lines.groupBy("line").agg(F.min(F.struct(*_ORDER)).alias("first"), F.count("*").alias("found"), F.any_value("n_words").alias("n_words")),
        "first-lines",
    )
    near = _near_lines(docs, firsts, max(least_words, least_near)).withColumn("near", F.lit(True))
    marked = firsts.where("found > 1").select("line", "first").join(near, "line", "full")
    repeated = F.col("near").isNotNull() | (F.struct(*_ORDER) != F.col("first"))
    drops = lines.drop("n_words").join(marked, "line").where(repeated).groupBy("row_key").agg(F.collect_set("line_no").alias("_drops"))
    parts = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "_drops")
    shorter = F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")
    return docs.join(drops, "row_key", "left").select(
        *(F.when(F.col("_drops").isNull(), F.col("text")).otherwise(shorter).alias("text") if c == "text" else c for c in docs.columns if c != "row_key"),
        F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"), F.coalesce(F.size("_drops"), F.lit(0)).alias("n_dropped"),
    )
