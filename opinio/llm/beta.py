"""Empirical beta priors for failure rates of groups, as DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A prior counts as much as this many observations, at least and at most.
LEAST_STRENGTH, MOST_STRENGTH = 1.0, 1000.0


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave all other characters alone."""
    return F.translate(text, UPPER, LOWER)


def prior_strength(rates: DataFrame, n: str = "n", failed: str = "failed") -> tuple[float, float]:
    """Mean failure rate over all observations and the strength of its beta prior.

    ``rates`` has one row per group with ``n`` observations, ``failed`` of them
    bad.  The strength follows from the spread of the groups' rates beyond what
    chance gives (method of moments).  Without observations: rate 0, least strength.
    """
    total, bad = rates.agg(F.sum(n), F.sum(failed)).first()
    if not total:
        return 0.0, LEAST_STRENGTH
    mean = bad / total
    spread, chance = rates.where(F.col(n) > 0).agg(
        F.sum(F.col(n) * F.pow(F.col(failed) / F.col(n) - mean, 2)) / total, F.count("*") * mean * (1 - mean) / total
    ).first()
    extra = spread - chance
    strength = MOST_STRENGTH if extra <= 0 else mean * (1 - mean) / extra - 1
    return float(mean), float(min(MOST_STRENGTH, max(LEAST_STRENGTH, strength)))


def posterior(n: Column, failed: Column, mean, strength: float) -> Column:
    """Failure rate shrunk towards ``mean``, which counts as ``strength`` observations."""
    return (failed + mean * strength) / (n + strength)


def lower_bound(rate: Column, weight: Column, z: float) -> Column:
    """Rate minus ``z`` posterior standard deviations; ``weight`` is observations plus strength."""
    return rate - z * F.sqrt(rate * (1 - rate) / (weight + 1))
