"""Mix sources to target weights by pivotal dependent rounding.

A source that should give 1.4 times its words needs every document once and
0.4 copies more.  Such fractions become whole copies in pairs: of two
documents, words move at random from one to the other until one of them has a
whole number of copies.  The words of the pair stay the same and so do the
expected copies of each document.  What a pair leaves unfinished meets the next
document, so a group of any size leaves at most one document undecided.  The
undecided ones meet in larger groups, level by level, up to one per source.
That one is rounded to the nearer number of copies, and small documents of its
source change theirs to make up for the words gained or lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from opinio.llm.counts import add_word_count
from opinio.session import materialize

#: Documents in a group of the first level, on average, and undecided ones in each later group.
FAN_IN = 50_000
_EDGE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Share the words of all sources by weight: ``source, source_size, target``.

    ``sizes`` has one row per source with ``source`` and ``source_size``.  Sources
    in code point order, NULL last, take the ``weights`` in turn.  No target
    exceeds ``most`` times its source's size; what is over goes to the others by
    weight until none is above.  The windows here run over one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))
    # Sources reach their limit in the order of limit to weight; before each one, see what a unit of weight would get.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    unit = weighted.withColumn("unit", left / weight_left)
    full = most * F.col("source_size") <= F.col("unit") * F.col("weight")
    level = F.max(F.when(~full, F.col("unit"))).over(everything)
    return unit.select(
        "source", "source_size",
        F.when(full | level.isNull(), most * F.col("source_size")).otherwise(level * F.col("weight")).cast("double").alias("target"),
    )


def _meet(first, second):
    """Move words between two undecided documents until one has a whole number of copies."""
    gain = min(first.size * (1 - first.part), second.size * second.part)
    loss = min(first.size * first.part, second.size * (1 - second.part))
    moved = gain if second.luck * (gain + loss) < loss else -loss
    parts = first.part + moved / first.size, second.part - moved / second.size
    parts = (round(p) if abs(p - round(p)) < _EDGE else p for p in parts)
    return [row._replace(part=float(p)) for row, p in zip((first, second), parts)]


def _settle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Round the rows of one task, sorted by group; only one undecided row is held at a time."""
    held = None
    for frame in frames:
        out = []
        for row in frame.itertuples(index=False):
            if held and held.group != row.group:
                out.append((*held, False))
                held = None
            if held is None:
                held = row
                continue
            pair = _meet(held, row)
            out += [(*x, True) for x in pair if x.part in (0, 1)]
            held = next((x for x in pair if x.part not in (0, 1)), None)
        yield pd.DataFrame(out, columns=[*frame.columns, "decided"])
    if held:
        yield pd.DataFrame([(*held, False)], columns=[*held._fields, "decided"])


def _make_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Give documents of one source, largest first, a copy less or more until its words are nearest to the plan."""
    over, chosen = float(rows["over"].iloc[0]), []
    for row in rows.sort_values(["size", "draw"], ascending=False).itertuples(index=False):
        if 0 < row.size <= abs(over):
            over -= row.size if over > 0 else -row.size
            chosen.append((row.row_id, 1.0 - row.part))
    return pd.DataFrame(chosen, columns=["row_id", "changed"])


def _finish(settled: DataFrame, last: DataFrame) -> DataFrame:
    """Round the one undecided document of each source, and make up for its words with decided ones.

    Only documents marked ``spare`` may change, about ``FAN_IN`` per source at most.
    """
    last = last.withColumn("rounded", (F.col("part") >= 0.5).cast("double"))
    over = last.select(F.col("group").alias("_group"), (F.col("size") * (F.col("rounded") - F.col("part"))).alias("over"))
    spare = settled.where("spare").join(over, F.col("group") == F.col("_group"))
    useful = spare.where(F.col("size") <= F.abs("over")).where((F.col("part") == 1) == (F.col("over") > 0))
    changed = useful.groupBy("group").applyInPandas(_make_up, "row_id long, changed double")
    decided = settled.join(changed, "row_id", "left").select("row_id", F.coalesce("changed", "part").alias("part"))
    return decided.union(last.select("row_id", "rounded"))


def _round_parts(rows: DataFrame, n_groups: int, seed: int) -> DataFrame:
    """Round ``part`` of every row to 0 or 1, level by level: row_id, part.

    ``rows`` has ``row_id, draw`` (a hash of the document), ``source, size, part``
    and ``spare``, whether the document may change to make up for the last one.
    """
    schema = "row_id long, draw long, size double, part double, spare boolean, luck double, `group` string, decided boolean"
    in_source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = rows.withColumn("group", F.concat(F.pmod("draw", F.lit(n_groups)).cast("string"), F.lit(" "), in_source))
    settled, level = None, 0
    while True:
        luck = F.pmod(F.xxhash64("draw", F.lit(seed), F.lit(level)), F.lit(1 << 30)) / F.lit(float(1 << 30))
        step = materialize(
            # Largest first: what stays undecided is then a small document.
            rows.select("row_id", "draw", "size", "part", "spare", luck.alias("luck"), "group")
            .repartition("group").sortWithinPartitions("group", F.desc("size"), "draw")
            .mapInPandas(_settle, schema),
            "mix-level",
        )
        # In the last level, a source has one group, numbered 0.
        own = F.concat(F.lit("0 "), F.split("group", " ", 2)[1]).alias("group")
        done = step.where("decided").select("row_id", "draw", "size", "part", "spare", own)
        settled = done if settled is None else settled.union(done)
        rows, level = step.where("not decided"), level + 1
        if n_groups == 1:
            return _finish(settled, rows)
        n_groups = -(-n_groups // FAN_IN)
        name = F.split("group", " ", 2)
        rows = rows.withColumn("group", F.concat((name[0].cast("long") % n_groups).cast("string"), F.lit(" "), name[1]))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0, seed: int = 0) -> DataFrame:
    """Mix ``docs`` (doc_id, text, source) so that sources share all words by weight.

    Returns one row per input row: ``row_id`` (as in ``docs``, where it must be
    unique, else the row's name in this run), ``doc_id, source, size`` (words), ``source_size, target`` and ``copies``, the times the
    mix takes the document.  The words taken from a source differ from its
    target by less than one document, and by one of its smallest where it has many.  A NULL text has size 0 and no copies; a
    NULL source is a source of its own.  Choices depend on ``doc_id``, the sizes
    and ``seed`` alone, so reruns agree.  An empty table gives an empty result.
    """
    row_id = F.col("row_id") if "row_id" in docs.columns else F.monotonically_increasing_id().alias("row_id")
    sizes = materialize(
        add_word_count(docs.select("doc_id", "source", "text", row_id), "size"),
        "mix-sizes",
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    largest = totals.agg(F.max("n_docs")).first()[0] or 0
    groups = F.ceil(F.col("n_docs") / FAN_IN).alias("_groups")
    targets = source_targets(totals.drop("n_docs"), weights, most).withColumnRenamed("source", "_source")
    targets = targets.join(totals.select(F.col("source").alias("_own"), groups), F.col("_source").eqNullSafe(F.col("_own"))).drop("_own")
    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    planned = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("whole", F.floor(ratio + _EDGE)).withColumn("part", ratio - F.col("whole"))
    )
    draw = F.xxhash64("doc_id", "size")
    rounded = _round_parts(
        planned.where(F.col("part") > _EDGE).select(
            "row_id", draw.alias("draw"), "source", F.col("size").cast("double"), "part",
            (F.pmod(F.xxhash64(draw), F.col("_groups")) == 0).alias("spare"),
        ),
        max(1, -(-largest // FAN_IN)), seed,
    )
    return planned.drop("part", "_groups").join(rounded, "row_id", "left").select(
        "row_id", "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.coalesce("part", F.lit(0.0))).cast("long").alias("copies"),
    )
