"""Empirical Bayes shrinkage for rates: groups with few documents are shrunk toward a prior mean,
with the prior strength estimated from the between-group variance.

A ``groups`` DataFrame has one row per group, with its document count ``n`` and its ``hits``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide

# Prior strength bounds, as pseudo-counts of documents. The cap lets groups with thousands of
# documents outweigh the prior even when there is no between-group variance.
_WEAKEST, _STRONGEST = 2.0, 1000.0
_LARGE_GROUP_SIZE = 20


def mean_rate(groups: DataFrame) -> float:
    """Return the unweighted mean of the group rates, so no large group dominates the prior."""
    return groups.agg(coalesce(avg(col("hits") / col("n")), lit(0.5))).first()[0]


def estimate_prior_strength(groups: DataFrame, mean: Column) -> float:
    """Estimate ``alpha + beta`` of the beta prior around ``mean`` by the method of moments.

    The variance of a group's rate is ``mean * (1 - mean) * (1 / n + (1 - 1 / n) * rho)``, where
    ``rho = 1 / (alpha + beta + 1)`` is the overdispersion. Small groups are dominated by sampling
    noise, so they get less weight; large groups are weighted about equally.
    """
    rate = col("hits") / col("n")
    sampling_var = 1 / col("n")
    observed_var = try_divide((rate - mean) ** 2, mean * (1 - mean))
    weight = (1 - sampling_var) / (sampling_var + 1 / _LARGE_GROUP_SIZE) ** 2
    excess_var, max_excess_var = (
        F.sum(weight * (var - sampling_var)) for var in (observed_var, 1)
    )
    rho = groups.agg(try_divide(excess_var, max_excess_var)).first()[0]
    if rho is None or rho <= 0:
        return _STRONGEST
    return min(max(1 / rho - 1, _WEAKEST), _STRONGEST)


def posterior_mean_rate(
    hits: Column, n: Column, mean: Column, strength: float
) -> Column:
    """Return the posterior mean of a rate, given the prior's ``mean`` and ``strength``."""
    return (hits + strength * mean) / (n + strength)
