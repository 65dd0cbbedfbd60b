"""Find benchmark passages in documents by a prefix-filtered containment join.

Every benchmark item is cut into windows of consecutive words.  A document
contains a window when all its words follow one another there, so it must hold
each of the window's shingles.  Shingles are ordered by how often the corpus
holds them, and each window is looked up by its rarest one alone: its prefix.
Where a document has that shingle, the window's length and the shingle's place
in it give the only possible position, which is then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from opinio.llm import words
from opinio.session import materialize

SHINGLE = 5
#: Windows sent to every task at a time, at most.
WINDOWS_PER_PASS = 200_000
_FILTER_BITS = 20


def _windows(window: int):
    """Per distinct window and item: its hash, length, and the hashes of its shingles in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(1), words.ALNUM):
                rows = {name: [] for name in ("item_id", "window", "length", "shingles")}
                for i in range(block.hi - block.lo):
                    own = block.hashes[block.first[i] : block.first[i + 1]]
                    if not len(own):
                        continue
                    length = min(window, len(own))
                    k = min(SHINGLE, length)
                    parts = words.signed(words.runs(own, k))
                    for at, h in enumerate(words.signed(words.runs(own, length))):
                        rows["item_id"].append(batch.column(0)[block.lo + i].as_py())
                        rows["window"].append(int(h))
                        rows["length"].append(length)
                        rows["shingles"].append(parts[at : at + length - k + 1])
                yield pa.RecordBatch.from_pydict(
                    rows, pa.schema({"item_id": pa.int64(), "window": pa.int64(), "length": pa.int32(), "shingles": pa.list_(pa.int64())})
                )

    return run


def _lookup(keys: np.ndarray):
    """A test for membership in sorted ``keys``; a bit table rejects most values first."""
    mask = np.uint64((1 << _FILTER_BITS) - 1)
    seen = np.zeros(1 << _FILTER_BITS, bool)
    seen[keys.view(np.uint64) & mask] = True

    def find(h: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(seen[h & mask])
        place = np.searchsorted(keys, words.signed(h[at]))
        return at[keys[np.minimum(place, len(keys) - 1)] == words.signed(h[at])]

    return find


def _count(keys, sizes):
    """Occurrences of the shingles ``keys``, each of one of ``sizes`` words, in the texts of one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = keys.value
        find, total = _lookup(known), np.zeros(len(known), np.int64)
        for batch in batches:
            for block in words.blocks(batch.column(0), words.ALNUM):
                for k in sizes:
                    h, _ = words.shingles(block, k)
                    np.add.at(total, np.searchsorted(known, words.signed(h[find(h)])), 1)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(known[some]), pa.array(total[some])], ["shingle", "found"])

    return run


def _match(table, holders):
    """Add to each row its number of words, the spans hit and the items found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, items = table.value, holders.value  # prefix, shingle size, place of the prefix, length, window
        by_size = []
        for k in np.unique(windows["k"]):
            own = np.sort(windows[windows["k"] == k], order="prefix")
            by_size.append((int(k), own, _lookup(own["prefix"])))
        for batch in batches:
            n_words, spans, found = [], [], []
            for block in words.blocks(batch.column(batch.schema.get_field_index("text")), words.ALNUM):
                hits: dict[int, list] = {}
                for k, own, find in by_size:
                    if len(block.hashes) < k:
                        continue
                    h = words.runs(block.hashes, k)
                    at = find(h)
                    a, b = (np.searchsorted(own["prefix"], words.signed(h[at]), side) for side in ("left", "right"))
                    at, which = np.repeat(at, b - a), np.concatenate([np.arange(x, y) for x, y in zip(a, b)] or [np.zeros(0, int)])
                    row = np.searchsorted(block.first, at, "right") - 1
                    start = at - own["place"][which]
                    fits = (start >= block.first[row]) & (start + own["length"][which] <= block.first[row + 1])
                    for r, s, w in zip(row[fits], start[fits], which[fits]):
                        length = int(own["length"][w])
                        if words.signed(words.runs(block.hashes[s : s + length], length))[0] == own["window"][w]:
                            hits.setdefault(int(r), []).append((int(s - block.first[r]), length, int(own["window"][w])))
                n_words.append(np.diff(block.first))
                for r in range(block.hi - block.lo):
                    own_hits = sorted(hits.get(r, ()))
                    spans.append([{"start": s, "stop": s + n} for s, n, _ in own_hits])
                    found.append(sorted({item for *_, w in own_hits for item in items.get(w, ())}))
            counts = np.concatenate(n_words) if n_words else np.zeros(0, np.int64)
            span = pa.struct({"start": pa.int64(), "stop": pa.int64()})
            old = {c: batch.column(batch.schema.get_field_index(c)) for c in batch.schema.names}
            if "_spans" in old:  # an earlier pass, over other windows
                spans = [a + b for a, b in zip(old["_spans"].to_pylist(), spans)]
                found = [sorted({*a, *b}) for a, b in zip(old["_items"].to_pylist(), found)]
            old |= {"_n_words": pa.array(counts, pa.int64()), "_spans": pa.array(spans, pa.list_(span)), "_items": pa.array(found, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays(list(old.values()), list(old))

    return run


def covered(spans: Column) -> Column:
    """Number of places that the half-open spans (start, stop) cover together."""
    state = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("reached"))
    step = lambda s, x: F.struct(
        (s["total"] + F.greatest(F.lit(0), x["stop"] - F.greatest(x["start"], s["reached"]))).alias("total"),
        F.greatest(s["reached"], x["stop"]).alias("reached"),
    )
    return F.aggregate(F.array_sort(spans), state, step, lambda s: s["total"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Per row of ``docs``, how much of its text are passages of ``benchmark``.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``.  Words
    are runs of ASCII letters and digits and non-ASCII characters, A-Z
    lower-cased.  A window is ``window`` consecutive words of an item; an item of
    fewer words is one window.  Returns the columns of ``docs`` with
    ``n_words``, ``n_hit`` (words inside a window found) and ``items`` (the
    ``item_id``s with such windows, as sorted text); columns of these names are
    replaced.  NULL or empty texts and items have no words and match nothing;
    an item without an id counts towards ``n_hit`` only.

    Windows go to every task, ``WINDOWS_PER_PASS`` at a time; a larger benchmark
    makes further passes over the same rows.
    """
    spark = docs.sparkSession
    cut = benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(
        _windows(window), "item_id long, window long, length int, shingles array<long>"
    ).dropDuplicates(["item_id", "window"])
    cut = materialize(cut, "benchmark-windows")
    n_passes = -(-cut.count() // WINDOWS_PER_PASS)
    base = docs.drop("_n_words", "_spans", "_items", "n_words", "n_hit", "items")
    extra = "_n_words long, _spans array<struct<start: long, stop: long>>, _items array<string>"
    schema = lambda df: ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if not f.name.startswith("_")), extra])
    out = base
    for turn in range(max(1, n_passes)):
        mine = cut.where(F.pmod("window", F.lit(max(1, n_passes))) == turn).toPandas()
        keys = np.unique(np.concatenate([*mine["shingles"], np.zeros(0, np.int64)])).astype(np.int64)
        sizes = sorted({min(SHINGLE, n) for n in mine["length"]})
        found = {}
        if len(keys):
            counts = base.select("text").mapInArrow(_count(spark.sparkContext.broadcast(keys), sizes), "shingle long, found long")
            found = {r[0]: r[1] for r in counts.groupBy("shingle").agg(F.sum("found")).collect()}
        table = np.zeros(len(mine), [("prefix", "i8"), ("k", "i4"), ("place", "i4"), ("length", "i4"), ("window", "i8")])
        for i, (length, parts, w) in enumerate(zip(mine["length"], mine["shingles"], mine["window"])):
            place = min(range(len(parts)), key=lambda j: (found.get(parts[j], 0), parts[j]))
            table[i] = parts[place], min(SHINGLE, length), place, length, w
        holders: dict[int, list[str]] = {}
        for w, item in zip(mine["window"], mine["item_id"]):
            if item == item and item is not None:
                holders.setdefault(int(w), []).append(str(int(item)))
        send = spark.sparkContext.broadcast
        out = out.mapInArrow(_match(send(np.unique(table)), send(holders)), schema(out))
    return out.select(
        *base.columns, F.col("_n_words").alias("n_words"), covered(F.col("_spans")).alias("n_hit"), F.col("_items").alias("items")
    )


def is_contaminated(n_words: Column, n_hit: Column, percent: int = 5) -> Column:
    """Whether benchmark passages make up ``percent`` or more of a text."""
    return (n_hit > 0) & (100 * n_hit >= percent * n_words)
