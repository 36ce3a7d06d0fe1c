"""Column expressions for the beta distribution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, java_method, lit, sequence, when

# Apache Commons Math ships with every Spark distribution.
_COMMONS_BETA = "org.apache.commons.math3.special.Beta"
_BISECTION_STEPS = 30


def beta_quantile(probability: float, alpha: Column, beta: Column) -> Column:
    """Compute the beta distribution's quantile (inverse CDF) at ``probability`` by bisection."""

    def cdf(x: Column) -> Column:
        result = java_method(lit(_COMMONS_BETA), lit("regularizedBeta"), x, alpha, beta)
        return result.cast("double")

    def bisect(low: Column, step: Column) -> Column:
        midpoint = low + F.pow(lit(0.5), step)
        return when(cdf(midpoint) <= probability, midpoint).otherwise(low)

    quantile = aggregate(sequence(lit(1), lit(_BISECTION_STEPS)), lit(0.0), bisect)
    return when(alpha.isNotNull() & beta.isNotNull(), quantile)
