"""Label the languages of mixed texts, word by word.

A word's letters belong to scripts, which leave only some languages possible.
Each of these scores the word by its letter triples, as counted in labelled
texts.  A Viterbi search then finds the best sequence of languages, in which
each change of language costs a penalty, so single odd words don't break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from opinio.llm import words
from opinio.llm.sampling import bounded_sample

UNKNOWN = "und"
CODES = 1 << 16

# First bytes of UTF-8 characters by script, from U+0041 on.
SCRIPTS = (
    ("latin", 0x41, 0x5A), ("latin", 0x61, 0x7A), ("latin", 0xC3, 0xC9), ("greek", 0xCE, 0xCF), ("cyrillic", 0xD0, 0xD3),
    ("armenian", 0xD4, 0xD5), ("hebrew", 0xD6, 0xD7), ("arabic", 0xD8, 0xDB), ("indic", 0xE0, 0xE0), ("kana", 0xE3, 0xE3),
    ("han", 0xE4, 0xE9), ("hangul", 0xEA, 0xED),
)
NAMES = ["none", *dict.fromkeys(name for name, *_ in SCRIPTS)]
_SCRIPT_OF = np.zeros(256, np.uint8)
for _name, _low, _high in SCRIPTS:
    _SCRIPT_OF[_low : _high + 1] = NAMES.index(_name)


class Profile(NamedTuple):
    """What is known of the languages: names, log chances of letter triples, and the scripts in use."""

    langs: list[str]
    weights: np.ndarray  # language, triple
    scripts: np.ndarray  # language, script: whether it is in use


def _triples(data: np.ndarray) -> np.ndarray:
    """Code of the three bytes around each place."""
    d = np.zeros(len(data) + 2, np.uint32)
    d[1:-1] = data
    code = d[:-2] * np.uint32(0x9E3779B1) + d[1:-1] * np.uint32(0x85EBCA6B) + d[2:] * np.uint32(0xC2B2AE35)
    return ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)


def _word_scripts(block: words.Block) -> np.ndarray:
    """Highest-numbered script of each word's letters; 0 for a word without letters."""
    if not len(block.starts):
        return np.zeros(0, np.uint8)
    return np.maximum.reduceat(_SCRIPT_OF[block.data], block.starts)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter triples and scripts (codes from CODES on) by language."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.asarray(batch.column(0).to_pylist(), object)
        for lang in set(langs):
            own = total.setdefault(lang, np.zeros(CODES + len(NAMES), np.int64))
            for block in words.blocks(batch.column(1).filter(pa.array(langs == lang)), words.SPACED):
                own[:CODES] += np.bincount(_triples(block.data)[block.data != 0], minlength=CODES)
                own[CODES:] += np.bincount(_word_scripts(block), minlength=len(NAMES))
    for lang, own in total.items():
        some = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(own[some])], ["lang", "code", "found"])


def fit_languages(docs: DataFrame, key: Column, per_lang: int = 4000, rare_script: float = 0.01) -> Profile:
    """Fit a profile on at most about ``per_lang`` rows of ``docs`` (text, lang) of each language.

    Rows without a text or ``lang`` are ignored.  ``key`` decides which rows are used.
    """
    sample = bounded_sample(docs.where("text is not null"), "lang", key, per_lang).select("lang", "text").repartition(8)
    found = sample.mapInArrow(_count_features, "lang string, code long, found long").groupBy("lang", "code").agg(F.sum("found").alias("found")).toPandas()
    langs = sorted(found["lang"].unique())
    counts = np.zeros((len(langs), CODES + len(NAMES)))
    counts[[langs.index(x) for x in found["lang"]], found["code"].astype(int)] = found["found"]
    chance = counts[:, :CODES] + 0.1
    scripts = counts[:, CODES:] >= rare_script * np.maximum(1, counts[:, CODES:].sum(axis=1, keepdims=True))
    weights = np.log(chance / chance.sum(axis=1, keepdims=True)) if len(langs) else chance
    return Profile(langs, (weights - weights.mean(axis=0) if len(langs) else weights).astype(np.float32), scripts)


def _word_scores(block: words.Block, profile: Profile) -> np.ndarray:
    """Score of each word in each language."""
    out = np.zeros((len(block.starts), len(profile.langs)), np.float32)
    if not len(block.starts):
        return out
    codes, inside = _triples(block.data), block.data != 0
    for i, weights in enumerate(profile.weights):
        out[:, i] = np.add.reduceat(np.where(inside, weights[codes], np.float32(0)), block.starts)
    script = _word_scripts(block)
    out[script == 0] = 0  # numbers and signs belong to any language
    usable = profile.scripts[:, script].T
    out[~usable & usable.any(axis=1, keepdims=True)] = -100
    return out


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word when each change within a row costs ``penalty``.

    All rows advance together, one word at a time; the longest come first.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    start, length = first[:-1][order], length[order]
    path = np.zeros(len(scores), np.int16)
    came = np.zeros(len(scores), np.int16)  # best language up to the word before
    stays = np.zeros(scores.shape, bool)
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
    for t, n in enumerate(active):
        at, now = start[:n] + t, best[:n]
        top = now.argmax(axis=1)
        jump = now[np.arange(n), top][:, None] - np.float32(penalty)
        came[at], stays[at] = top, now >= jump
        best[:n] = np.maximum(now, jump) + scores[at]
    state = best.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = start[:n] + t
        path[at] = state[:n]
        state[:n] = np.where(stays[at, state[:n]], state[:n], came[at])
    return path


def _has_letter(column: pa.Array, block: words.Block) -> np.ndarray:
    """Whether each row has a letter; only rows without A-Z need a closer look."""
    ascii_letter = np.r_[0, np.cumsum((block.data >= ord("a")) & (block.data <= ord("z")))]
    has = ascii_letter[block.offsets[1:]] > ascii_letter[block.offsets[:-1]]
    for i in np.flatnonzero(~has):
        has[i] = any(map(str.isalpha, column[block.lo + int(i)].as_py() or ""))
    return has


def label_languages(docs: DataFrame, profile: Profile, penalty: float = 12.0) -> DataFrame:
    """Label the languages of each row of ``docs`` (text).

    Returns the columns of ``docs`` without ``text``, and ``lang_pred``, the language of
    most words, its share of them as ``score``, and ``spans``: runs of words (from 0)
    with their language.  A NULL text, or one without a letter, is ``und`` with score 0
    and no spans, and so is every text if the profile has no languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(profile))
    docs = docs.drop("lang_pred", "score", "spans")
    span = pa.struct({"start": pa.int64(), "stop": pa.int64(), "lang": pa.string()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profile(*shared.value)
        names = np.asarray([*known.langs, UNKNOWN], object)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            left = [c for i, c in enumerate(batch.columns) if i != at]
            left_names = [c for i, c in enumerate(batch.schema.names) if i != at]
            for block in words.blocks(batch.column(at), words.SPACED):
                rows = block.hi - block.lo
                has = _has_letter(batch.column(at), block) & bool(known.langs)
                row = np.repeat(np.arange(rows), np.diff(block.first))
                path = best_path(_word_scores(block, known), block.first, penalty) if known.langs else np.zeros(len(row), np.int16)
                counted = _word_scripts(block) > 0
                if not counted.all():
                    counted |= ~np.isin(row, row[counted])  # letters of other scripts only
                votes = np.zeros((rows, len(names)))
                np.add.at(votes, (row[counted], path[counted]), 1)
                top, total = votes.argmax(axis=1), np.maximum(1, votes.sum(axis=1))
                share = np.where(has, votes.max(axis=1) / total, 0.0)
                new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (path[1:] != path[:-1])]) if len(row) else np.zeros(0, int)
                stop = np.r_[new[1:], len(row)] if len(new) else new
                keep = has[row[new]]
                new, stop = new[keep], stop[keep]
                own = block.first[row[new]]
                spans = pa.StructArray.from_arrays([pa.array(new - own), pa.array(stop - own), pa.array(names[path[new]], pa.string())], fields=list(span))
                edges = np.searchsorted(row[new], np.arange(rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(c.slice(block.lo, rows) for c in left), pa.array(names[np.where(has, top, len(names) - 1)], pa.string()),
                        pa.array(share), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), spans),
                    ],
                    [*left_names, "lang_pred", "score", "spans"],
                )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(run, ", ".join([*fields, "lang_pred string, score double, spans array<struct<start: long, stop: long, lang: string>>"]))
