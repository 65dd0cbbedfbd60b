"""Quality rules judged per document and per host.

Each text is measured by simple rules.  The failures are added up per host (the
document's ``source``), and a host's failure rate is shrunk by an empirical beta
prior, so a small host is not condemned for a few bad pages.  Documents of
hosts that fail even at the lower bound are dropped along with those that fail
themselves.  All work is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from opinio.llm.beta import lower_bound, posterior, prior_strength
from opinio.session import materialize

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"


def repeated_words(words: Column, window: int = 5) -> Column:
    """How many words stand in windows of ``window`` words that occur twice or more.

    Each window becomes one number, its hash above its place; after sorting, equal
    windows are neighbours.  The hash keeps all bits that the places leave.
    """
    n = F.size(words) - (window - 1)
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    # 2**bits is above the number of places.
    packed = lambda h, bits: F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: _high(F.xxhash64(*(F.get(h, i + j) for j in range(window))), bits).bitwiseOR(i.cast("long")),
    )
    return F.when(n < 2, F.lit(0).cast("long")).otherwise(_with(hashed, lambda h: _with(F.length(F.bin(n)), lambda bits: _with(
        F.sort_array(packed(h, bits)), lambda s: _covered(_places(s, bits, n), window)))))


def _high(x: Column, bits: Column) -> Column:
    """``x`` with its lowest ``bits`` bits cleared."""
    return F.call_function("shiftleft", F.call_function("shiftright", x, bits), bits)


def _with(value: Column, use) -> Column:
    """Compute ``value`` once and use it by name."""
    return F.get(F.transform(F.array(value), use), 0)


def _places(s: Column, bits: Column, n: Column) -> Column:
    """Sorted places of the packed windows that equal a neighbour."""
    same = lambda x, i, j: F.coalesce(_high(x, bits) == _high(F.get(s, i + j), bits), F.lit(False))
    twice = F.filter(s, lambda x, i: same(x, i, 1) | same(x, i, -1))
    return F.sort_array(F.transform(twice, lambda x: x - _high(x, bits)))


def _covered(places: Column, window: int) -> Column:
    """Words covered by windows that start at the sorted ``places``."""
    return _with(places, lambda p: F.aggregate(
        F.transform(p, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(p, i + 1) - x, F.lit(window))).cast("long")),
        F.lit(0).cast("long"), lambda a, b: a + b))


def measure_text(text: Column) -> dict[str, Column]:
    """The measures of a text; a NULL text is empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


def judge_documents(docs: DataFrame, least_words: int = 10, most_repeated: int = 20, z: float = 1.64, limit: float = 0.5) -> DataFrame:
    """Keep or drop each row of ``docs`` (doc_id, text, source) by its own rules and its host's.

    Returns ``doc_id, source``, the measures, ``base_failed``, ``host_rate`` and
    ``kept``.  A document fails with fewer than ``least_words`` words or with more
    than ``most_repeated`` percent of its words in repeated windows.  A host is
    judged by these failures and by texts that are mostly symbols or repeated
    lines.  A NULL source is a host of its own.
    """
    measured = materialize(docs.select("doc_id", "source", *(c.alias(k) for k, c in measure_text(F.col("text")).items())), "quality")
    failed = F.expr(f"n_words < {least_words} or 100 * n_repeat_words > {most_repeated} * n_words")
    judged = measured.withColumn("base_failed", failed)
    bad = F.expr("base_failed or 10 * n_symbols > word_chars or 3 * n_dup_lines > n_words")
    hosts = judged.groupBy("source").agg(F.count("*").alias("n"), F.count_if(bad).alias("failed"))
    mean, strength = prior_strength(hosts)
    rate = posterior(F.col("n"), F.col("failed"), F.lit(mean), strength)
    hosts = hosts.select(F.col("source").alias("_host"), rate.alias("host_rate"), (lower_bound(rate, F.col("n") + strength, z) > limit).alias("_bad"))
    return judged.join(hosts, F.col("source").eqNullSafe(F.col("_host"))).select(
        *judged.columns, "host_rate", (~F.col("base_failed") & ~F.col("_bad")).alias("kept")
    )
