"""Packed documents: every token once, full sequences, and ids as the tokenizer gives them."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from opinio.llm import queries
from opinio.llm.packing import least_squares, pack_documents, pack_lengths, token_ids

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole_text_ids(texts):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


# Made-up texts: odd white space, combining and joining characters, and the names of special tokens.
ODD = [None, "", " \n", "Don't  STOP\x0b\x0cnow", "é ́e ΣΑΣ x y 12,345", "<|endoftext|> a<|endoftext|>b", "日本語 🎉🎉 \x00 \x85z", "ÀÉ " * 3000]


def check(lengths, window, spare):
    """Every token lies in one piece, and sequences have no gaps and little padding; returns the padding."""
    pieces = pack_lengths(np.array(lengths, np.int64), window, spare)
    places, sequences = defaultdict(list), defaultdict(list)
    for document, start, length, sequence, offset in pieces.tolist():
        places[document].append((start, length))
        sequences[sequence].append((offset, length))
    for groups, ends in ((places, dict(enumerate(lengths))), (sequences, None)):
        for key, parts in groups.items():
            at = 0
            for start, length in sorted(parts):
                assert start == at and length > 0
                at += length
            assert at == ends[key] if ends else window - spare <= at <= window or at & (at - 1) == 0
    assert sorted(places) == list(range(len(lengths)))
    return len(pieces) - len(lengths)


@pytest.mark.parametrize("lengths", [[1], [7] * 500, [64 * 3 + 1] * 9, [33] * 40 + [1] * 3, list(range(1, 200)), [63, 63, 2]])
def test_sequences_are_full(lengths):
    check(lengths, 64, 1)
    check(lengths, 64, 0)


def test_few_documents_are_cut():
    draw = random.Random(5)
    lengths = [min(2047, int(draw.lognormvariate(6, 0.8)) + 1) for _ in range(5000)]
    assert check(lengths, 2048, 8) < 0.03 * len(lengths)


def test_least_squares_finds_exact_counts():
    a = np.array([[1.0, 0, 2, 1], [0, 1, 1, 0], [3, 0, 0, 1]])
    x = least_squares(a, a @ [2.0, 5, 0, 1])
    assert (x >= 0).all() and np.allclose(a @ x, a @ [2.0, 5, 0, 1])
    assert np.allclose(least_squares(np.eye(2), np.array([3.0, -4])), [3, 0])


def test_words_give_the_ids_of_whole_texts():
    column = pa.array(["skipped", *ODD])[1:]
    ids, sizes = token_ids(column, PATH, 1)
    assert np.split(ids, np.cumsum(sizes)[:-1])[4].tolist() == whole_text_ids(ODD)[4]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == whole_text_ids(ODD)


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(i // 2, t, "kept") for i, t in enumerate(ODD)], "doc_id int, text string, start string")
    got = pack_documents(docs, PATH, window=256).collect()
    by_doc = defaultdict(int)
    for r in got:
        assert len(r.ids) == 4 * r.length
        by_doc[r.doc_id] += r.length
    sizes = [len(x) for x in whole_text_ids(ODD)]
    assert by_doc == {i: sizes[2 * i] + sizes[2 * i + 1] for i in range(4)}
    assert pack_documents(docs.limit(0), PATH).collect() == []


def test_stored_documents(spark, small_dir):
    """Checksums, starts and offsets of the query on a stored table."""
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    ids = dict(zip(docs, whole_text_ids(docs.values())))
    places, sequences = defaultdict(int), defaultdict(list)
    for r in sorted(queries.packed_documents(spark, small_dir).collect(), key=lambda r: (r.doc_id, r.start)):
        assert r.start == places[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        places[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert places == {i: len(x) for i, x in ids.items()}
    for parts in sequences.values():
        assert all(sum(n for o, n in parts if o < offset) == offset for offset, _ in parts)
        assert 2040 <= (total := sum(n for _, n in parts)) <= 2048 or total & (total - 1) == 0
