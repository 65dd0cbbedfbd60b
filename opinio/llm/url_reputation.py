"""Judge urls by rules, and elsewhere by the reputation of their hosts.

A host with few pages says little about itself, so its failure rate is shrunk
towards that of its registered domain, which leans on its public suffix, which
leans on all pages.  Each level's prior is a beta distribution fitted to the
spread of the rates below it.  A host is blocked when even the lower bound of
its posterior failure rate is high.  All work is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from opinio.llm.beta import fold_ascii, lower_bound, posterior, prior_strength
from opinio.session import materialize

#: Words in a url that mark a page as failed.
BAD_URL_WORDS = ("adult", "ads", "bets", "betting", "casino", "payday", "pills", "poker", "porn", "spam", "xxx")

#: Public suffixes of two labels; any other suffix is the host's last label.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "com.cn", "com.mx", "org.au", "org.uk")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(fold_ascii(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (host, then path) that fits: the host or a subdomain, and the path's start."""
    found = None
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.lit(rule)) if found is None else found.when(fits, F.lit(rule))
    return found if found is not None else F.lit(None).cast("string")


def page_failed(host: Column, path: Column, html: Column, least_chars: int = 200) -> Column:
    """Label a page as failed by a bad word in its url or by next to no text."""
    words = F.split(F.concat(host, fold_ascii(path)), r"[^a-z0-9]+")
    shown = F.regexp_replace(F.coalesce(html, F.lit("")), r"<(?:script|style)[^>]*+>[^<]*+|<[^>]*+>|\s++", "")
    return F.arrays_overlap(words, F.array(*map(F.lit, BAD_URL_WORDS))) | (F.length(shown) < least_chars)


def host_reputation(pages: DataFrame, z: float = 1.64, limit: float = 0.5) -> DataFrame:
    """Judge each host of ``pages`` (host, failed) by its shrunk failure rate.

    Returns one row per host: ``host, n_pages, bad_rate, bad_rate_low, bad_host``.  A
    NULL outcome is no observation; a host without any takes the rate of the
    level above.  Pages are counted per host before anything else, so a host
    with most of the pages costs one row per task.
    """
    label = F.substring_index("host", ".", -2)
    suffix = F.when(label.isin(*LONG_SUFFIXES), label).otherwise(F.substring_index("host", ".", -1))
    # Stored, as each level reads the counts several times and the pages are costly to label.
    counts = materialize(pages.groupBy("host").agg(F.count("failed").alias("n"), F.count_if("failed").alias("failed")), "host-counts")
    hosts = (
        counts.withColumn("suffix", suffix)
        .withColumn("domain", F.when(label.isin(*LONG_SUFFIXES), F.substring_index("host", ".", -3)).otherwise(label))
    )
    levels = {
        "suffix": hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("failed").alias("failed")),
        "domain": hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("failed").alias("failed")),
        "host": hosts,
    }
    above, mean = None, None
    for name, level in levels.items():
        overall, strength = prior_strength(level)
        if above is None:
            level, mean = level.withColumn("mean", F.lit(overall)), "mean"
        else:
            level = level.join(above, above.columns[0])
        rate = posterior(F.col("n"), F.col("failed"), F.col("mean"), strength)
        above = level.select(name, *(["n"] if name == "host" else []), rate.alias("mean"))
    low = lower_bound(F.col("mean"), F.col("n") + strength, z)
    return above.select(
        "host", F.col("n").alias("n_pages"), F.col("mean").alias("bad_rate"), low.alias("bad_rate_low"), (low > limit).alias("bad_host")
    )


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str]) -> DataFrame:
    """Add ``host, path, rule, verdict, bad_rate`` to ``pages`` (url, html).

    The longest rule that fits decides.  Without one, the page is blocked if its
    host's reputation is bad.  A NULL url, or one without ``://``, has an empty
    host and path; such pages share one reputation.  Columns of ``pages`` with the
    names added are replaced.
    """
    added = ("host", "path", "rule", "verdict", "bad_rate")
    split = pages.drop(*added).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    known = host_reputation(split.select("host", page_failed(F.col("host"), F.col("path"), F.col("html")).alias("failed")))
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    verdict = F.when(F.col("rule").isin(*allow), "allow").when(F.col("rule").isNotNull() | F.col("bad_host"), "block").otherwise("allow")
    return ruled.join(known.select("host", "bad_rate", "bad_host"), "host", "left").select(
        *[c for c in split.columns if c not in added], "host", "path", "rule", verdict.alias("verdict"), "bad_rate"
    )
