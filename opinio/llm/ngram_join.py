"""Jaccard self-join of documents on word n-grams, with prefix filtering.

Two documents link when the sets of their word n-grams have a Jaccard
similarity of at least the threshold.  The join runs in four steps:

1. One pass over the texts counts, per document, the n-grams that no other
   document holds.  A document with too many of them can link with nothing and
   leaves the join here; in most corpora few documents remain.
2. Documents with equal sets collapse into one set.  N-grams are ordered by
   rarity, and each set keeps a prefix: so many of its rarest n-grams that any
   linked pair must share one of them.
3. Sets sharing a prefix n-gram are compared once per pair, after the length,
   positional and suffix filters, by the exact overlap of their sets.
4. A group of thousands of near copies would give millions of pairs that say
   the same thing.  So each n-gram's sets are first compared with one pivot, the
   set with the fewest edits.  Pairs connected by then are not compared again,
   and what a set shares with its pivot rules out most of the others exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from opinio.llm import words
from opinio.llm.graph import components
from opinio.session import materialize

#: Parts of the hash space hold about this many bytes of text each.
PART_BYTES = 24 << 20
SEVERAL = 65535  # marks an n-gram that several documents of a block hold

_PACKED = "part int, block long, ids binary, sizes binary, sets binary, hashes binary, owners binary"
_COUNTS = "block long, ids binary, sizes binary, sets binary, alone binary"


def _document_sets(block: words.Block, n: int):
    """Distinct n-grams of each row sorted by hash: hashes, rows, set sizes and set fingerprints."""
    h, row = words.shingles(block, n, whole_if_short=True)
    order = np.lexsort((row, h)) if len(h) < 2 else np.argsort(h, kind="stable")
    h, row = h[order], row[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    h, row = h[new], row[new]
    rows = block.hi - block.lo
    size = np.bincount(row, minlength=rows).astype(np.int64)
    print_ = np.zeros(rows, np.uint64)
    np.add.at(print_, row, words.mix(h + np.uint64(1)))
    return h, row, size, words.mix(print_ + size.astype(np.uint64))


def _pack(n: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).cast(pa.int64())
            for block in words.blocks(batch.column(1), words.SPACED):
                h, row, size, sets = _document_sets(block, n)
                own = ids.slice(block.lo, block.hi - block.lo)
                known = np.asarray(own.is_valid())
                own = np.asarray(own.fill_null(0)).astype(np.int64)
                # The same block gets the same name when a lost task runs again.
                name = words.mix(sets + own.view(np.uint64) * np.uint64(3))
                name = int(words.signed(words.mix(np.cumsum(name, dtype=np.uint64)))[-1])
                first = np.flatnonzero(np.r_[True, h[1:] != h[:-1]]) if len(h) else np.zeros(0, int)
                many = np.diff(np.r_[first, len(h)]) > 1
                h, owner = h[first], row[first].astype(np.uint16)
                owner[many] = SEVERAL
                part = (h >> np.uint64(64 - bits)).astype(np.int64)
                cuts = np.r_[np.flatnonzero(np.r_[True, part[1:] != part[:-1]]), len(h)] if len(h) else [0]
                low = (h >> np.uint64(32 - bits)).astype(np.uint32)
                out = [(-1 - abs(name) % (1 << bits), name, np.r_[own, known].tobytes(), size.tobytes(), sets.tobytes(), None, None)]
                out += [
                    (int(part[a]), name, None, None, None, low[a:b].tobytes(), owner[a:b].tobytes())
                    for a, b in zip(cuts[:-1], cuts[1:])
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), [pa.int32(), pa.int64()] + [pa.binary()] * 5)],
                    ["part", "block", "ids", "sizes", "sets", "hashes", "owners"],
                )

    return run


def _find_alone(table: pa.Table) -> pa.Table:
    """Count, per document of each block, the n-grams of one part that are found nowhere else."""
    names = ["block", "ids", "sizes", "sets", "alone"]
    if table.column("part")[0].as_py() < 0:
        return table.select(names[:4]).append_column("alone", pa.nulls(len(table), pa.binary()))
    block = table.column("block").to_pylist()
    hashes = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("hashes")]
    owners = [np.frombuffer(x.as_buffer(), np.uint16) for x in table.column("owners")]
    ends = np.cumsum([len(x) for x in hashes])
    h, owner = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(h)
    h = h[order]
    differs = np.r_[True, h[1:] != h[:-1], True]
    alone = np.sort(order[differs[1:] & differs[:-1]])
    alone = alone[owner[alone] != SEVERAL]
    cuts = np.searchsorted(alone, np.r_[0, ends])
    counts = [np.bincount(owner[alone[a:b]]).astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
    none = pa.nulls(len(block), pa.binary())
    return pa.table([pa.array(block, pa.int64()), none, none, none, pa.array(counts, pa.binary())], names)


def _sum_alone(table: pa.Table) -> pa.Table:
    """Join a block's counts with its documents: id, set size, fingerprint and lone n-grams."""
    total = np.zeros(words.BLOCK_ROWS, np.int64)
    for x in table.column("alone").drop_null():
        part = np.frombuffer(x.as_buffer(), np.int32)
        total[: len(part)] += part
    out = []
    for ids, sizes, sets in zip(*(table.column(c).drop_null() for c in ("ids", "sizes", "sets"))):
        size = np.frombuffer(sizes.as_buffer(), np.int64)
        own = np.frombuffer(ids.as_buffer(), np.int64)
        own, known = own[: len(size)], own[len(size) :].astype(bool)
        out.append(
            pa.table({
                "doc_id": pa.array(own, mask=~known), "n_shingles": size,
                "set_id": np.frombuffer(sets.as_buffer(), np.int64), "alone": total[: len(size)],
            })
        )
    return pa.concat_tables(out)


def _explode_sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = np.asarray(batch.column(1))
            for block in words.blocks(batch.column(0), words.SPACED):
                h, row, size, sets = _document_sets(block, n)
                order = np.argsort(row, kind="stable")
                h, ends = words.signed(h[order]), np.r_[0, np.cumsum(size)]
                keep = np.flatnonzero(words.signed(sets) == wanted[block.lo : block.hi])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.signed(sets)[keep]), pa.array([h[ends[i] : ends[i + 1]] for i in keep], pa.list_(pa.int64()))],
                    ["set_id", "grams"],
                )

    return run


def digest_documents(docs: DataFrame, n: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its set's size, fingerprint and lone n-grams.

    Lone n-grams are counted through their hashes, shortened to 32 bits and
    the part's number.  An accidental match can only keep a document in the
    join that would have left it.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(6, int(size // PART_BYTES).bit_length())
    packed = docs.select("doc_id", "text").mapInArrow(_pack(n, bits), _PACKED)
    return (
        packed.groupBy("part").applyInArrow(_find_alone, _COUNTS)
        .groupBy("block").applyInArrow(_sum_alone, "doc_id long, n_shingles long, set_id long, alone long")
    )


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest n-grams of each set that other sets share: gram, set_id, size, lone, place."""
    grams = sets.select("set_id", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    found = grams.groupBy("gram").agg(F.count("*").alias("found")).where("found > 1")
    ordered = (
        grams.join(found, "gram").groupBy("set_id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("found", "gram"))).alias("shared"))
        .withColumn("lone", F.col("size") - F.size("shared"))
        # ceil(percent * size / 100) n-grams must be shared, so one of the first size - that + 1 is.
        .withColumn("length", F.expr(f"size - (({percent} * size + 99) div 100) + 1 - lone").cast("int"))
        .where("length > 0")
    )
    return ordered.select(
        "set_id", "size", "lone", F.posexplode(F.slice("shared", 1, F.col("length"))).alias("at", "g")
    ).select(F.col("g.gram").alias("gram"), "set_id", "size", "lone", (F.col("at") + F.col("lone")).alias("place"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sets are similar enough, after the filters on lengths, places and suffixes."""
    close = pairs.where(
        f"100 * least(a_size, b_size) >= {percent} * greatest(a_size, b_size)"
        # With the n-gram at these places, no more than this can be shared:
        " and (100 + {0}) * (least(a_place, b_place) + least(a_size - a_place, b_size - b_place))"
        " >= {0} * (a_size + b_size)".format(percent)
    ).select("a", "b").distinct()
    side = lambda x, what: sets.select(F.col("set_id").alias(x), F.size("grams").alias(f"{x}_n"), F.col(what).alias(f"{x}_{what}"))
    enough = f"(100 + {percent}) * {{}} >= {percent} * (a_n + b_n)"
    suffix = "aggregate(zip_with(a_spread, b_spread, (x, y) -> least(x, y)), 0, (s, x) -> s + x)"
    likely = close.join(side("a", "spread"), "a").join(side("b", "spread"), "b").where(enough.format(suffix)).select("a", "b")
    return (
        likely.join(side("a", "grams"), "a").join(side("b", "grams"), "b")
        .where(enough.format("size(array_intersect(a_grams, b_grams))")).select("a", "b")
    )


def _compare_pivots(prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare each set with the pivots of its prefix n-grams: set_id, pivot, size, shared, linked, extra.

    A pivot is the set with the fewest n-grams of its own.  In a group of near
    copies it has the fewest edits, so most others link with it.  ``extra`` are the
    set's n-grams that the pivot lacks.
    """
    pivots = prefixes.groupBy("gram").agg(
        F.count("*").alias("members"), F.min(F.struct("lone", F.xxhash64("set_id"), "set_id")).alias("first")
    ).where("members > 1").select("gram", F.col("first.set_id").alias("pivot"))
    met = prefixes.join(pivots, "gram").where("set_id <> pivot").select("set_id", "pivot").distinct()
    own = sets.select("set_id", "grams")
    shared, size = F.size(F.array_intersect("grams", "others")), F.size("grams")
    return met.join(own, "set_id").join(own.toDF("pivot", "others"), "pivot").select(
        "set_id", "pivot", size.alias("size"), shared.alias("shared"),
        ((100 + percent) * shared >= percent * (size + F.size("others"))).alias("linked"),
        F.array_except("grams", "others").alias("extra"),
    )


def _merge(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Unite the groups of linked sets (a, b)."""
    of = lambda x: groups.select(F.col("set_id").alias(x), F.col("group").alias(f"{x}_group"))
    merged = components(links.join(of("a"), "a").join(of("b"), "b").select(F.col("a_group").alias("a"), F.col("b_group").alias("b")))
    return materialize(
        groups.join(merged.withColumnRenamed("node", "group"), "group", "left").select("set_id", F.coalesce("label", "group").alias("group")),
        "ngram-groups",
    )


def _connect(prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of the sets that link with another one: set_id, group."""
    groups = materialize(prefixes.select("set_id", F.col("set_id").alias("group")).distinct(), "ngram-groups")
    compared = materialize(_compare_pivots(prefixes, sets, percent), "ngram-pivots")
    groups = _merge(groups, compared.where("linked").select(F.col("set_id").alias("a"), F.col("pivot").alias("b")))
    # A set x that comes near its best pivot p without linking shares more with another set y than with p
    # only if y holds one of the n-grams that p lacks.  Any other y can link with x only if it is so small
    # that what x and p share is enough.
    best = compared.groupBy("set_id").agg(F.max(F.struct("shared", "linked", "size", "extra")).alias("p"))
    beside = best.where("not p.linked and 2 * p.shared >= p.size").select(
        "set_id", F.expr(f"p.shared * (100 + {percent}) div {percent} - p.size").alias("most"), "p.size", "p.shared", "p.extra"
    )
    members = materialize(prefixes.join(groups, "set_id").join(beside.select("set_id", "most"), "set_id", "left"), "ngram-members")
    still_open = members.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("gram")
    columns = ("set_id", "group", "size", "place", "most")
    side = lambda df, x: df.select("gram", *(F.col(c).alias(f"{x}_{c}") for c in columns))
    rest = members.join(still_open, "gram")
    pairs = side(rest, "a").join(side(rest, "b"), "gram").where(
        "a_set_id < b_set_id and a_group <> b_group and b_size <= coalesce(a_most, b_size) and a_size <= coalesce(b_most, a_size)"
    )
    # The n-grams that the pivots lack may stand anywhere in the other set.  Of x's, rarest first, y must hold
    # one so early that it and those after it can make up for what x doesn't share with p.
    anywhere = groups.join(sets.select("set_id", F.size("grams").alias("size"), "grams"), "set_id").select(
        "set_id", "group", "size", F.explode("grams").alias("gram"), F.lit(0).alias("place"), F.lit(None).cast("long").alias("most")
    )
    extra = beside.select("set_id", "size", "shared", F.explode("extra").alias("gram"))
    held = anywhere.groupBy("gram").agg(F.count("*").alias("found"))
    ranked = extra.join(held, "gram").groupBy("set_id", "size", "shared").agg(
        F.sort_array(F.collect_list(F.struct("found", "gram"))).alias("all")
    ).select("set_id", "size", F.lit(0).alias("place"), (F.col("shared") + F.size("all")).alias("reach"), F.posexplode("all").alias("at", "g"))
    late = ranked.where("g.found > 1").join(groups, "set_id").select(
        F.col("g.gram").alias("gram"), "set_id", "group", "size", "place", F.expr(f"(reach - at) * (100 + {percent}) div {percent} - size").alias("most")
    )
    more = side(late, "a").join(side(anywhere, "b"), "gram").where("a_group <> b_group and b_size <= a_most")
    found = pairs.unionByName(more).select(
        F.least("a_set_id", "b_set_id").alias("a"), F.greatest("a_set_id", "b_set_id").alias("b"), "a_size", "b_size", "a_place", "b_place"
    )
    return _merge(groups, _verified(found, sets, percent))


def jaccard_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word ``n``-gram sets overlap by ``percent`` or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored.  Returns one row per input row: ``doc_id``, ``n_shingles`` (size of
    its set) and ``component_id``, the smallest ``doc_id`` reachable through
    links, its own included.  A text of fewer than ``n`` words is one n-gram.  A
    NULL, empty or blank text has an empty set and links with nothing.  Rows
    that repeat a ``doc_id`` are judged by their own texts; a NULL ``doc_id``
    takes the component of its text and never names one.  An empty table gives
    an empty result.
    """
    digests = materialize(digest_documents(docs, n), "ngram-digests")
    able = "n_shingles > 0 and 100 * (n_shingles - alone) >= {} * n_shingles".format(percent)
    left = digests.where(able)
    # One text stands for all documents with the same set.
    stands = left.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    texts = (
        docs.select("doc_id", "text").join(stands, "doc_id").select("text", "set_id")
        .mapInArrow(_explode_sets(n), "set_id long, grams array<long>")
    )
    cells = F.expr("transform(sequence(0, 15), i -> size(filter(grams, g -> (g & 15) = i)))")
    sets = materialize(texts.dropDuplicates(["set_id"]).withColumn("spread", cells), "ngram-sets")
    prefixes = materialize(_prefixes(sets, percent), "ngram-prefixes")
    groups = _connect(prefixes, sets, percent)
    placed = left.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    first = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return placed.join(first, "group").select("doc_id", "n_shingles", "component_id").union(
        digests.where(f"not ({able})").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )
