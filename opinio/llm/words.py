"""Vectorised words, shingles and their hashes over Arrow string columns.

Word separators are ASCII bytes in every scheme used here, so texts are cut on
their UTF-8 bytes without decoding.  Memory stays bounded: rows are handled in
blocks of a few megabytes of text, and a single longer text is hashed in
slices, keeping eight bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE = 1 << 19
BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 1 << 14

_UPPER = slice(ord("A"), ord("Z") + 1)


def _table(separators) -> np.ndarray:
    """Byte table: 0 for separators, else the byte with A-Z lower-cased."""
    table = np.arange(256, dtype=np.uint8)
    table[_UPPER] += 32
    table[list(separators)] = 0
    return table


# Words are runs of anything but space and tab to carriage return.
SPACED = _table([0x20, *range(0x09, 0x0E)])
# NUL is a word character there; it takes the code of an upper-case letter, free after folding.
SPACED[0] = ord("A")
# Words are runs of ASCII letters, digits and all non-ASCII characters.
ALNUM = _table([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_rng = np.random.Generator(np.random.PCG64(20240607))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[0] = 0
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_POWERS: list[np.ndarray] = []


def word_powers(n: int = SLICE) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the odd hash base modulo 2**64, and their inverses."""
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS.clear()
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(max(n, SLICE), base, dtype=np.uint64)
            steps[0] = 1
            _POWERS.append(np.multiply.accumulate(steps))
    return _POWERS[0], _POWERS[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Block(NamedTuple):
    """Words of the rows ``lo`` to ``hi`` of a column."""

    lo: int
    hi: int
    hashes: np.ndarray  # one per word
    first: np.ndarray  # index of each row's first word, and the number of words
    starts: np.ndarray  # byte offset of each word in ``data``
    data: np.ndarray  # folded bytes of the block, 0 at separators
    offsets: np.ndarray  # byte offset of each row in ``data``, and its length


def _spans(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + BLOCK_BYTES, side="right")) - 1
        hi = min(n, max(lo + 1, hi), lo + BLOCK_ROWS)
        yield lo, hi
        lo = hi


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and bytes of a string column; NULL counts as empty."""
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def blocks(column: pa.Array, table: np.ndarray) -> Iterator[Block]:
    """Cut a string column into blocks of hashed words."""
    offsets, raw = utf8(column)
    for lo, hi in _spans(offsets):
        own = offsets[lo : hi + 1] - offsets[lo]
        data = table[raw[offsets[lo] : offsets[hi]]]
        inside = data != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = own[:-1][own[:-1] < len(data)]
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        yield Block(lo, hi, hash_runs(data, starts), np.searchsorted(starts, own), starts, data, own)


def hash_runs(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash the bytes from each start to the next one; separators add nothing."""
    up, down = word_powers()
    out = np.zeros(len(starts), np.uint64)
    for at in range(0, len(data), SLICE):
        part = data[at : at + SLICE]
        a, b = np.searchsorted(starts, [at, at + len(part)])
        values = _BYTE[part] * up[: len(part)]
        if b > a:
            cuts = starts[a:b] - at
            out[a:b] = np.add.reduceat(values, cuts) * down[cuts]
            head = values[: cuts[0]]
        else:
            head = values
        if a and len(head):  # a word that began in an earlier slice goes on
            back = (at - int(starts[a - 1])) % (1 << 64)
            shift = np.array([pow(_BASE, back, 2**64)], np.uint64)
            out[a - 1 : a] += head.sum(dtype=np.uint64, keepdims=True) * shift
    return mix(out)


def shingles(block: Block, k: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``k`` words of a row, with the row's number in the block.

    With ``whole_if_short``, a row of fewer words, but not none, gives its
    whole sequence as one shingle.
    """
    count = np.diff(block.first)
    total = len(block.hashes)
    row = np.repeat(np.arange(len(count), dtype=np.int32), count)
    if total >= k:
        h = runs(block.hashes, k)
        keep = row[: total - k + 1] == row[k - 1 :]
        h, row = h[keep], row[: total - k + 1][keep]
    else:
        h, row = np.zeros(0, np.uint64), np.zeros(0, np.int32)
    if whole_if_short:
        parts, rows = [h], [row]
        for m in range(1, k):
            short = np.flatnonzero(count == m)
            if len(short):
                parts.append(runs(block.hashes, m)[block.first[short]])
                rows.append(short.astype(np.int32))
        h, row = np.concatenate(parts), np.concatenate(rows)
    return h, row


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` words from each place on; the length is part of the hash."""
    n = len(hashes) - k + 1
    out = np.full(max(n, 0), _PLACE[63 - k % 32], np.uint64)
    for j in range(k if n > 0 else 0):
        out += hashes[j : j + n] * _PLACE[j]
    return mix(out)


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's BIGINT."""
    return h.view(np.int64)
