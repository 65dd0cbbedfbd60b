"""Score toxic speech with a weighted grammar of clauses.

Five small transducers read a clause word by word: insults and threats write a
weight, targets raise it, negation and reported speech lower it.  Each passes
its words on to the next.  A document's score grows with the
clauses that match, not with single words.  The insults are learned from
labelled documents: words, or beginnings of words, that toxic documents share
and clean ones lack.  One automaton finds them in the texts, so the grammar
runs only where a clause can match.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from opinio.llm import words
from opinio.llm.sampling import bounded_sample
from opinio.session import materialize

# Closed word classes of the grammar in English, German, French and Spanish.
THREATS = frozenset("kill murder strangle stab umbringen töten erwürgen tuer étrangler poignarder matar estrangular apuñalar".split())
TARGETS = frozenset("you your you're yourself du dich dir dein ihr euch tu toi vous votre tú usted ustedes vosotros".split())
NEGATIONS = frozenset("not never isn't aren't don't nicht kein keine niemals jamais aucun nunca jamás".split())
REPORTS = frozenset("said says quoted called wrote sagte schrieb zitierte dit écrit cité dijo escribió citó".split())

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.,;:!?|\n]")
PREFIXES = (4, 5, 6)  # lengths of word beginnings


class Grammar(NamedTuple):
    """Learned insults (a final ``*`` marks a beginning) with weights, and the evidence at which a text counts as toxic."""

    insults: dict[str, float]
    cut: float


def _features(text: str) -> set[str]:
    own = {w for w in WORD.findall(text.lower()) if len(w) > 2}
    return own | {f"{w[:n]}*" for w in own for n in PREFIXES if len(w) > n}


Tokens = Iterator[tuple[str, float]]


def insult(tokens: Tokens, insults: dict[str, float]) -> Tokens:
    """Write the weight of each learned insult."""
    for word, weight in tokens:
        found = insults.get(word) or max((insults.get(f"{word[:n]}*", 0.0) for n in PREFIXES if len(word) > n), default=0.0)
        yield word, weight + found


def threat(tokens: Tokens) -> Tokens:
    """Give a target among the four words after a threat the weight 1."""
    left = 0
    for word, weight in tokens:
        left = 5 if word in THREATS else max(0, left - 1)
        if left and word in TARGETS:
            left, weight = 0, 1.0
        yield word, weight


def aim(tokens: Tokens) -> Tokens:
    """Raise all weights of a clause that names a target."""
    held = list(tokens)
    factor = 1.5 if any(word in TARGETS for word, _ in held) else 1.0
    return ((word, factor * weight) for word, weight in held)


def deny(tokens: Tokens) -> Tokens:
    """Halve the weights of a negation and of the three words after it."""
    left = 0
    for word, weight in tokens:
        left = 4 if word in NEGATIONS else max(0, left - 1)
        yield word, weight * (0.5 if left else 1.0)


def report(tokens: Tokens) -> Tokens:
    """Lower the weights from a verb of reported speech on."""
    heard = False
    for word, weight in tokens:
        heard = heard or word in REPORTS
        yield word, weight * (0.7 if heard else 1.0)


def clause_weight(clause: list[str], insults: dict[str, float]) -> float:
    """The total weight that the composed transducers write for the words of a clause."""
    start = insult(((word, 0.0) for word in clause), insults)
    return sum(weight for _, weight in reduce(lambda tokens, step: step(tokens), (threat, aim, deny, report), start))


def _automaton(insults: dict[str, float]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in [*insults, *THREATS]:
        found.add_word(word.rstrip("*"), (len(word.rstrip("*")), word.endswith("*")))
    found.make_automaton()
    return found


def text_evidence(text: str | None, insults: dict[str, float], found: ahocorasick.Automaton) -> float:
    """Total weight of the clauses of a whole text that the grammar matches."""
    text, total, done = (text or "").lower(), 0.0, -1
    for last, (size, begins) in found.iter(text):
        start = last - size + 1
        if start <= done or (start and text[start - 1].isalpha()) or (not begins and text[last + 1 : last + 2].isalpha()):
            continue
        low = done + 1
        for x in CLAUSE_END.finditer(text, low, start):
            low = x.end()
        end = CLAUSE_END.search(text, last + 1)
        done = end.start() if end else len(text)
        total += clause_weight(WORD.findall(text, low, done), insults)
    return total


def one_of_each_text(texts: DataFrame) -> DataFrame:
    """Leave out near copies among ``texts`` (doc_id, text): of each group, mostly one stays, that with the smallest ``doc_id``.

    Texts are compared by pairs of smallest hashes of their three-word runs.  Two texts
    share one of the four pairs with a chance of 99.9% if nine tenths of their runs
    are the same, and of 4% if a tenth is.
    """
    salts = np.random.default_rng(7).integers(1, 2**63, 8, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = np.full((batch.num_rows, len(salts)), np.iinfo(np.uint64).max)
            for block in words.blocks(batch.column("text"), words.ALNUM):
                hashes, row = words.shingles(block, 3, whole_if_short=True)
                for i, salt in enumerate(salts):
                    np.minimum.at(least[:, i], row + block.lo, words.mix(hashes ^ salt))
            keys = words.mix(least[:, ::2] * np.uint64(3) + least[:, 1::2])
            column = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * keys.shape[1], pa.int32()), pa.array(words.signed(keys.ravel())))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "_keys"])

    left = texts.mapInArrow(run, StructType([*texts.schema, StructField("_keys", ArrayType(LongType()))]))
    for i in range(len(salts) // 2):
        first = F.min_by(F.struct(*left.columns), F.struct("doc_id", "text")).alias("row")
        left = left.groupBy(F.col("_keys")[i]).agg(first).select("row.*")
    return left.drop("_keys")


def fit_grammar(docs: DataFrame, labels: DataFrame, usable: Column, per_label: int = 4000, most_candidates: int = 20_000) -> Grammar:
    """Learn insults from at most about ``per_label`` toxic and as many clean documents.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, toxic`` (0 or 1), and ``usable`` says,
    from ``doc_id``, which may be used.  The most frequent ``most_candidates`` words and
    beginnings of toxic documents are considered.  Without toxic documents no
    insults are learned.
    """
    known = labels.where(usable & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = materialize(bounded_sample(known, "toxic", F.col("doc_id"), per_label), "toxic-labels")  # small by its bound
    known_texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    sample = materialize(one_of_each_text(known_texts).select("text", "toxic").repartition(8), "toxic-sample")

    def features(only: set[str] | None):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                own = (_features(text) for text in frame["text"])
                yield pd.DataFrame({"feature": [f for x in own for f in sorted(x if only is None else x & only)]}, dtype="object")

        return run

    toxic, clean = sample.where("toxic = 1"), sample.where("toxic = 0")
    n_toxic, n_clean = toxic.count(), clean.count()
    often = toxic.mapInPandas(features(None), "feature string").groupBy("feature").count().where("count > 2").orderBy(F.desc("count"), "feature")
    bad = dict(often.limit(most_candidates).collect())
    good = dict(clean.mapInPandas(features(set(bad)), "feature string").groupBy("feature").count().collect())
    odds = {f: math.log((n + 0.5) / (n_toxic + 1)) - math.log((good.get(f, 0) + 0.5) / (n_clean + 1)) for f, n in bad.items()}
    names = {f for f, x in odds.items() if x > 3 and good.get(f, 0) * n_toxic <= 0.02 * bad[f] * n_clean}
    insults = _cover([_features(t) & names for (t,) in toxic.select("text").toLocalIterator()], bad)
    scored = score_toxicity(sample, Grammar(insults, 1.0)).select("evidence", "toxic").toPandas()
    rate = dict(known.groupBy("toxic").count().collect())
    return Grammar(insults, _best_cut(scored, rate))


def _cover(texts: list[set[str]], support: dict[str, int], times: int = 4, least: int = 3) -> dict[str, float]:
    """Pick features, those of most documents first, until each document has ``times`` of them.

    Words that merely come along in copies of one toxic text add nothing new
    and stay out.
    """
    holders: dict[str, list[int]] = {}
    for i, own in enumerate(texts):
        for f in own:
            holders.setdefault(f, []).append(i)
    least = max(least, len(texts) // 200)
    missing, picked = np.full(len(texts), times), {}
    # A word and its beginnings count once: the one in most documents, or else the longest.
    for f in sorted(holders, key=lambda f: (-support[f], -len(f), f)):
        stem = f.rstrip("*")
        if any(stem.startswith(p.rstrip("*")) or p.startswith(stem) for p in picked):
            continue
        own = holders[f]
        if (missing[own] > 0).sum() >= least:
            missing[own] -= 1
            picked[f] = 1.0
    return picked


def _best_cut(scored: pd.DataFrame, rate: dict[int, int]) -> float:
    """The evidence that best parts toxic from clean documents, at their true shares."""
    if scored["toxic"].nunique() < 2:
        return 1.0
    weight = scored["toxic"].map({k: rate[k] / n for k, n in scored["toxic"].value_counts().items()})
    levels = np.unique(scored["evidence"].round(6))
    middles = [(a + b) / 2 for a, b in zip(levels[:-1], levels[1:])] or [1.0]
    right = np.array([weight[(scored["evidence"] > c) == (scored["toxic"] == 1)].sum() for c in middles])
    best = np.flatnonzero(right >= right.max() * (1 - 1e-9))
    return float(middles[best[len(best) // 2]])


def score_toxicity(docs: DataFrame, grammar: Grammar, sharpness: float = 3.0) -> DataFrame:
    """Add ``evidence`` and ``toxicity`` (0 to 1, 0.5 at the learned cut) to ``docs`` (text).

    Whole texts are read; a NULL or empty one has no evidence.  Columns of these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grammar.insults)
    state: dict = {}

    def evidence(texts: pd.Series) -> pd.Series:
        if "found" not in state:
            state["found"] = _automaton(shared.value)
        return texts.map(lambda t: text_evidence(t, shared.value, state["found"]), na_action=None).astype("float64")

    read = F.pandas_udf(evidence, "double")
    return docs.drop("evidence", "toxicity").withColumn("evidence", read("text")).withColumn(
        "toxicity", 1 / (1 + F.exp(-sharpness * (F.col("evidence") / grammar.cut - 1)))
    )
