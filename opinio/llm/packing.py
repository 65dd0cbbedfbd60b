"""Pack tokenised documents into training sequences of one length with little padding.

Every block of texts is packed where it is read, so nothing is shuffled and a lost
task is simply repeated.  A document longer than a sequence first fills whole ones;
what is left of it is packed like a short document:

1. Lengths are counted in steps of a fraction of the sequence, and all combinations
   of up to four steps that fill a sequence are listed.
2. Non-negative least squares finds how often to use each combination so that
   together they use up the counted lengths.
3. The rounded combinations are filled with documents, the last one by best fit.
   What remains is packed greedily by best fit.  A document is cut only where no
   other one comes close enough to the end of a sequence.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, combinations_with_replacement, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructType

from opinio.llm import words

#: Length steps in a sequence, and the most steps in a combination.
STEPS, DEPTH = 64, 4
#: Bytes of text packed together, and distinct words tokenised at once.
BLOCK_BYTES, BLOCK_WORDS = 16 << 20, 1 << 14


@lru_cache(2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # a special token's name in a text is ordinary text
    return tokenizer


def token_ids(texts: pa.Array, path: str, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by ``end``, and their number per text.

    Every distinct word is tokenised once, so the tokenizer must treat white
    space as nothing but a border between words.
    """
    split = pc.split_pattern_regex(texts.fill_null(""), r"[ \t-\r]+")
    flat = split.flatten().dictionary_encode()
    ids, sizes = [], []
    for at in range(0, len(flat.dictionary), BLOCK_WORDS):
        part = flat.dictionary.slice(at, BLOCK_WORDS).to_pylist()
        coded = _tokenizer(path).encode_batch([part], is_pretokenized=True, add_special_tokens=False)[0]
        ids.append(np.array(coded.ids, np.int32))
        sizes.append(np.bincount(np.array(coded.word_ids, np.int64), minlength=len(part)))
    ids, sizes = np.concatenate([*ids, [end]]).astype("<u4"), np.concatenate([*sizes, [1]])
    # The end of a text counts as one more word.
    borders = np.asarray(split.offsets, np.int64) - split.offsets[0].as_py()
    word = np.insert(np.asarray(flat.indices, np.int64), borders[1:], len(flat.dictionary))
    size, begin = sizes[word], (np.cumsum(sizes) - sizes)[word]
    total = np.r_[0, np.cumsum(size)]
    tokens = ids[np.arange(total[-1]) + np.repeat(begin - total[:-1], size)]
    return tokens, np.diff(total[borders + np.arange(len(borders))])


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with up to ``BLOCK_BYTES`` of text; a longer text is alone."""
    ends, lo = words.utf8(texts)[0], 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + BLOCK_BYTES, side="right")) - 1)
        yield lo, hi
        lo = hi


@lru_cache(1)
def _combinations() -> tuple[list[tuple[int, ...]], np.ndarray]:
    """Combinations of steps that fill a sequence, and how often each (column) uses each step (row)."""
    fills = [
        (*c, STEPS - sum(c)) for n in range(DEPTH) for c in combinations_with_replacement(range(1, STEPS), n)
        if STEPS - sum(c) >= max(c, default=1)
    ]
    uses = np.zeros((STEPS, len(fills)))
    for column, fill in enumerate(fills):
        np.add.at(uses[:, column], np.array(fill) - 1, 1)
    return fills, uses


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Non-negative x with the smallest |a x - b|, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * len(b)):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max() < 1e-6 * (1 + b.max()):
            break
        active[gain.argmax()] = True
        while True:
            at = np.flatnonzero(active)
            best = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            low = best <= 0
            if not low.any():
                break
            step = (x[at][low] / (x[at][low] - best[low] + 1e-300)).min()
            x[at] += step * (best - x[at])
            active[at[low & (x[at] <= 1e-9)]] = False
            x[~active] = 0
            if not active.any():
                return x
        x[at] = best
    return x


def pack_lengths(lengths: np.ndarray, window: int, spare: int) -> np.ndarray:
    """Pieces (document, start, length, sequence, offset) of documents with these ``lengths``, in order.

    Every sequence is full but for at most ``spare`` tokens; the last ones may be
    shorter, with lengths that are powers of two.
    """
    whole, rest = lengths // window, lengths % window
    document = np.repeat(np.arange(len(lengths)), whole)
    start = (np.arange(len(document)) - np.repeat(np.cumsum(whole) - whole, whole)) * window
    n_full = len(document)
    full = np.stack([document, start, np.full(n_full, window), np.arange(n_full), np.zeros(n_full, np.int64)], 1)

    waiting: list[list[tuple[int, int]]] = [[] for _ in range(window + 1)]
    held = 0  # bit n: a piece of n tokens waits

    def put(length: int, piece: tuple[int, int]) -> None:
        nonlocal held
        waiting[length].append(piece)
        held |= 1 << length

    def take(most: int) -> tuple[int, tuple[int, int] | None]:
        """The longest waiting piece of at most so many tokens."""
        nonlocal held
        length = (held & ((2 << most) - 1)).bit_length() - 1
        if length < 1:
            return 0, None
        piece = waiting[length].pop()
        if not waiting[length]:
            held ^= 1 << length
        return length, piece

    for i in np.flatnonzero(rest)[::-1].tolist():
        put(int(rest[i]), (i, int(lengths[i] - rest[i])))
    fills, uses = _combinations()
    step = -(-window // STEPS)
    counts = np.bincount(-(-rest[rest > 0] // step), minlength=STEPS + 1)[1:].astype(float)
    times = np.floor(least_squares(uses, counts) + 0.5).astype(int)
    plans = chain.from_iterable(repeat([step * s for s in sorted(fills[c])[::-1]], times[c]) for c in np.flatnonzero(times))

    left, sequence, out = int(rest.sum()), n_full, []
    while left:
        size = window if left >= window else 1 << (left.bit_length() - 1)
        plan, gap = next(plans, []), size
        for most in chain(plan[:-1], repeat(size)):
            length, piece = take(min(most, gap))
            if piece is None:
                if most < size:
                    continue
                if gap <= spare and size == window:
                    break
                length, (i, at) = take(window)
                put(length - gap, (i, at + gap))
                length, piece = gap, (i, at)
            out.append((*piece, length, sequence, size - gap))
            gap -= length
            left -= length
            if not gap:
                break
        sequence += 1
    pieces = np.concatenate([full, np.array(out, np.int64).reshape(-1, 5)])
    return pieces[np.lexsort((pieces[:, 1], pieces[:, 0]))]


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end: int = 1, spare: int = 8) -> DataFrame:
    """Tokenise column ``text`` of ``docs`` and place every token in a sequence of ``window`` tokens.

    Each document gets the id ``end`` after its last token, so a NULL or empty
    text has one token.  Returns one row per piece of a document: the other
    columns of ``docs``, ``start`` and ``length`` in tokens, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and the piece's ``offset``
    there; columns of these names are replaced.  At most ``spare`` tokens of a
    sequence stay empty.  The last sequences of a block of texts may be shorter;
    their lengths are powers of two.  Repeated rows are packed each for itself; an empty
    table gives an empty result.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    The tokenizer must ignore white space other than as a border between words.
    """
    added = {"start": LongType(), "length": LongType(), "ids": BinaryType(), "doc_tokens": LongType(), "sequence_id": LongType(), "offset": LongType()}
    docs = docs.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for lo, hi in _blocks(batch.column(at)):
                rows = batch.slice(lo, hi - lo)
                tokens, lengths = token_ids(rows.column(at), tokenizer, end)
                row, start, length, own, offset = pack_lengths(lengths, window, spare).T
                # In this order the pieces are the tokens as they lie.
                border = np.r_[0, np.cumsum(length * 4)].astype(np.int32)
                ids = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(border), pa.py_buffer(tokens)])
                numbers = {"start": start, "length": length, "doc_tokens": lengths[row], "sequence_id": own + sequence, "offset": offset}
                other = rows.select([n for n in rows.schema.names if n != "text"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*other.columns, *(ids if n == "ids" else pa.array(np.ascontiguousarray(numbers[n])) for n in added)],
                    [*other.schema.names, *added],
                )
                sequence += int(own.max()) + 1

    schema = StructType([f for f in docs.schema if f.name != "text"])
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return docs.mapInArrow(run, schema)
