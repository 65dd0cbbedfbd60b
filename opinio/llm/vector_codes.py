"""Compress vectors to one byte per part: the number of the nearest entry in the part's codebook.

Vectors are scaled to whole numbers, so results are exact and the same on any
cluster.  Codebooks are refined in rounds: every part goes to its nearest entry,
and each entry becomes the mean of its parts.

The nearest entry is found by equal-average search.  The squared distance of two
parts is at least the squared gap between their component sums, divided by the
number of components.  Entries are sorted by sum and tried outward from the sum of
the part, until that bound strictly exceeds the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

#: Scaled components are clamped to this size either way, so that squared distances fit 64 bits.
LARGEST = 1 << 26


class Codebooks(NamedTuple):
    entries: np.ndarray  # part, entry, position within the part
    scale: int


def usable(vector: str) -> Column:
    """Whether a vector has only finite components and isn't NULL itself."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~odd


def _parts(vectors: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    """Scaled vectors of equal length: vector, part, position."""
    flat = np.asarray(vectors.flatten(), np.float64)
    whole = np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(-1, parts, width)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest of ``entries`` for each point (the lowest of equals), and the squared distance."""
    k, width = entries.shape
    sums, own = entries.sum(1), points.sum(1)
    order = np.argsort(sums, kind="stable")
    sums = sums[order]
    best, index = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), k)
    todo, above = np.arange(len(points)), np.searchsorted(sums, own)
    below = above - 1
    while len(todo):
        down = np.where(below >= 0, own[todo] - sums[below], np.inf)
        up = np.where(above < k, sums[above % k] - own[todo], np.inf)
        gap = np.minimum(down, up)
        # The margin covers rounding: at worst an entry is tried in vain.
        go = gap * gap <= best[todo].astype(float) * width * (1 + 1e-9)
        todo, below, above, lower = todo[go], below[go], above[go], (down <= up)[go]
        entry = order[np.where(lower, below, above % k)]
        apart = points[todo] - entries[entry]
        distance = np.einsum("ij,ij->i", apart, apart)
        better = (distance < best[todo]) | ((distance == best[todo]) & (entry < index[todo]))
        best[todo[better]], index[todo[better]] = distance[better], entry[better]
        below, above = below - lower, above + ~lower
    return index, best


def _sums(books: Codebooks):
    """Component sums and counts of the parts nearest to each entry, one task's vectors at a time."""
    n_parts, k, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((n_parts, k, width), np.int64), np.zeros((n_parts, k), np.int64)
        for batch in batches:
            points = _parts(batch.column(0), n_parts, width, books.scale)
            for part in range(n_parts):
                index, _ = nearest(points[:, part], books.entries[part])
                np.add.at(totals[part], index, points[:, part])
                counts[part] += np.bincount(index, minlength=k)
        part, entry, place = np.nonzero(np.broadcast_to(counts[:, :, None] > 0, totals.shape))
        columns = part, entry, place, totals[part, entry, place], counts[part, entry]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "place", "total", "n"])

    return run


def fit_codebooks(
    rows: DataFrame, key: str, vector: str, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> Codebooks:
    """Codebooks for ``parts`` equal consecutive parts of the vectors in column ``vector``.

    They start as the parts of the vectors with the smallest ``key`` (NULL last,
    equal keys by vector), and there are fewer entries if there are fewer vectors.
    Unusable vectors and those of another length than the first are left out.
    Entries that no part is nearest to stay as they are.  An empty table gives
    empty codebooks.  The driver holds the codebooks only.
    """
    good = rows.where(usable(vector)).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    order = F.col("key").asc_nulls_last(), F.col("vector")
    first = good.orderBy(*order).limit(1).collect()
    if not first:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    length = len(first[0].vector)
    if not length or length % parts or entries > 256:
        raise ValueError(f"{parts} equal parts of {length} components and {entries} entries (at most 256) are not possible")
    good = good.where(F.size("vector") == length)
    start = pa.array([list(r.vector) for r in good.orderBy(*order).limit(entries).collect()])
    books = Codebooks(_parts(start, parts, length // parts, scale).swapaxes(0, 1).copy(), scale)
    for _ in range(rounds):
        sums = good.select("vector").mapInArrow(_sums(books), "part long, entry long, place long, total long, n long")
        means = sums.groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        new = books.entries.copy()
        for r in means.collect():
            new[r.part, r.entry, r.place] = int(r.total) // r.n
        books = Codebooks(new, scale)
    return books


def encode(rows: DataFrame, vector: str, books: Codebooks) -> DataFrame:
    """Replace column ``vector`` by ``code``, one byte per part, and ``error``, the squared distance in all.

    Columns named ``code`` or ``error`` are replaced too.  Unusable vectors are left out; one of
    another length than the codebooks' has a NULL code and error.
    """
    n_parts, _, width = books.entries.shape
    rows = rows.where(usable(vector)).drop(*({"code", "error"} - {vector}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(vector)
            fits = np.asarray(batch.column(at).value_lengths()) == n_parts * width
            points = _parts(batch.column(at).filter(pa.array(fits)), n_parts, width, books.scale)
            codes, errors = np.zeros((len(points), n_parts), np.uint8), np.zeros(len(points), np.int64)
            for part in range(n_parts):
                index, distance = nearest(points[:, part], books.entries[part])
                codes[:, part] = index
                errors += distance
            place = pa.array(np.cumsum(fits) - 1, mask=~fits)
            code = pa.FixedSizeBinaryArray.from_buffers(pa.binary(n_parts), len(points), [None, pa.py_buffer(codes)]).cast(pa.binary())
            left = [i for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in left), code.take(place), pa.array(errors).take(place)],
                [*(batch.schema.names[i] for i in left), "code", "error"],
            )

    schema = StructType([f for f in rows.schema if f.name != vector]).add("code", BinaryType()).add("error", LongType())
    return rows.mapInArrow(run, schema)
