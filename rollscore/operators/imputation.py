"""Empirical Bayes estimates for recent registrants.

Voting in a single eligible election does not imply 100% turnout. Short histories are shrunk toward
a beta prior, fitted by the method of moments to established voters of the same party. Parties
without a usable prior fall back to the overall prior across all established voters.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from rollscore.functions.sql_text import quote
from rollscore.operators.history import profiles, with_history
from rollscore.operators.relational import left_join_groups
from rollscore.operators.scoring import ScoreModel, drop_internal_columns
from rollscore.operators.selection import validate_and_filter_voters
from rollscore.sources.folders import materialize
from rollscore.spec import ScoringSpec

log = logging.getLogger(__name__)

# Tolerance for rejecting a prior strength that is positive only due to floating-point error.
_MIN_PRIOR_STRENGTH = 1e-12


def with_party_history(voters: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Add the history columns, ``party`` and the ``recent`` flag to a voter file."""
    return _with_party_and_recent(
        with_history(validate_and_filter_voters(voters, spec), spec), spec
    )


def observed_rate() -> Column:
    """Return the observed turnout rate, or null if the voter has no eligible elections."""
    return try_divide("n_voted", "n_eligible")


def posterior_mean(
    successes: Column, alpha_col: str = "alpha", beta_col: str = "beta"
) -> Column:
    """Return the beta posterior mean given ``successes`` in ``n_eligible`` elections."""
    return (col(alpha_col) + successes) / expr(f"{alpha_col} + {beta_col} + n_eligible")


def aggregate_record_counts(history: DataFrame, *by: Column) -> DataFrame:
    """Count ``records`` per ``party``, ``recent``, ``n_eligible``, ``n_voted`` and ``by``."""
    grouped = history.groupBy("party", "recent", "n_eligible", "n_voted", *by)
    return grouped.agg(count("*").alias("records"))


def party_priors(counts: DataFrame, value: Column) -> DataFrame:
    """Fit each party's beta prior on ``value``, weighting rows by ``records``.

    Returns ``party``, its ``established`` and ``recent`` voter counts, ``alpha``, ``beta`` and
    ``prior_source``. The last three are null if neither the party nor the overall prior is usable.
    """
    observed = counts.withColumn("_value", when(~col("recent"), value))
    moments = observed.rollup("party").agg(
        expr("grouping(party) = 1 AS overall"),
        expr("sum(IF(recent, 0, records)) AS established"),
        expr("sum(IF(recent, records, 0)) AS recent"),
        expr("sum(_value * records) AS total"),
        expr("sum(_value * _value * records) AS squares"),
        expr("min(_value) < max(_value) AS varies"),
    )
    fitted = materialize(_prior_from_moments(moments))
    fallback = fitted.where("overall").select("prior").scalar()
    priors = fitted.where("NOT overall").withColumn(
        "prior", coalesce("prior", fallback)
    )
    return priors.select("party", "established", "recent", "prior.*")


def with_prior(df: DataFrame, priors: DataFrame) -> DataFrame:
    """Add the ``alpha`` and ``beta`` of each row's party."""
    return left_join_groups(df, priors.select("party", "alpha", "beta"), ["party"])


def impute_rates(voters: DataFrame, spec: ScoringSpec) -> tuple[DataFrame, DataFrame]:
    """Score a voter file and add ``imputed_turnout_rate`` and ``score_source``.

    The rate is the posterior mean for recent registrants and the observed rate otherwise.
    Returns the scored rows and the fitted priors.
    """
    return impute_history(
        with_history(validate_and_filter_voters(voters, spec), spec), spec
    )


def impute_history(
    history: DataFrame, spec: ScoringSpec
) -> tuple[DataFrame, DataFrame]:
    """Like ``impute_rates``, for a DataFrame that already has the history columns."""
    scored, counts, _ = _score_by_party(history, spec)
    return with_imputed_rate(scored, counts, spec)


def with_imputed_rate(
    df: DataFrame, counts: DataFrame, spec: ScoringSpec, log_prefix: str = "imputation"
) -> tuple[DataFrame, DataFrame]:
    """Impute turnout from ``n_eligible`` and ``n_voted``, given profile counts per party."""
    priors = _fit_priors(counts, spec, observed_rate(), log_prefix)
    output_col = "imputed_turnout_rate"
    successes = col("n_voted")
    return (
        _with_estimate(df, spec, priors, output_col, observed_rate(), successes),
        priors,
    )


def impute_scores(voters: DataFrame, spec: ScoringSpec) -> tuple[DataFrame, DataFrame]:
    """Score a voter file and add ``imputed_score`` and ``score_source``.

    The prior is fitted on the normalized score, and a recent registrant's observed score is
    weighted by their number of eligible elections. Null scores occur in cohorts where no voter
    earned points, and are treated as 0. Returns the scored rows and the fitted priors.
    """
    scored, counts, model = _score_by_party(
        with_history(validate_and_filter_voters(voters, spec), spec), spec
    )
    observed_score = coalesce("normalized_turnout", lit(0.0))
    priors = _fit_priors(model.score(counts), spec, observed_score, "imputation")
    successes = observed_score * col("n_eligible")
    return (
        _with_estimate(
            scored, spec, priors, "imputed_score", observed_score, successes
        ),
        priors,
    )


def is_recent(spec: ScoringSpec) -> Column:
    """Return whether a voter has fewer than ``spec.min_eligible`` eligible elections."""
    return col("n_eligible") < spec.min_eligible


def _score_by_party(
    history: DataFrame, spec: ScoringSpec
) -> tuple[DataFrame, DataFrame, ScoreModel]:
    """Return the scored voters, the profile counts per party and the fitted model.

    Profile counts are computed in one scan and reused for both the model and the priors.
    """
    counts = materialize(profiles(history, spec.calendar, quote(spec.party_column)))
    model = ScoreModel.fit_profiles(counts, spec.calendar)
    return drop_internal_columns(model.score(history), spec.calendar), counts, model


def _fit_priors(
    counts: DataFrame, spec: ScoringSpec, value: Column, log_prefix: str
) -> DataFrame:
    priors = party_priors(_with_party_and_recent(counts, spec), value)
    if not priors.where("alpha IS NULL AND recent > 0").isEmpty():
        log.warning(
            "%s: the records with %d or more eligible elections give no usable prior; "
            "recent registrants get no estimate",
            log_prefix,
            spec.min_eligible,
        )
    return priors


def _with_party_and_recent(df: DataFrame, spec: ScoringSpec) -> DataFrame:
    return df.withColumns(
        {"party": col(quote(spec.party_column)), "recent": is_recent(spec)}
    )


def _prior_from_moments(moments: DataFrame) -> DataFrame:
    fitted = moments.selectExpr(
        "*",
        "try_divide(total, established) AS mean",
        "try_divide(squares - total * mean, established - 1) AS variance",
        "try_divide(mean * (1 - mean), variance) - 1 AS strength",
    )
    prior = struct(
        expr("mean * strength AS alpha"),
        expr("(1 - mean) * strength AS beta"),
        expr("IF(overall, 'overall', 'party') AS prior_source"),
    )
    is_valid = col("varies") & (col("strength") > _MIN_PRIOR_STRENGTH)
    return fitted.select(
        "overall",
        "party",
        "established",
        "recent",
        when(is_valid, prior).alias("prior"),
    )


def _with_estimate(
    df: DataFrame,
    spec: ScoringSpec,
    priors: DataFrame,
    output_col: str,
    observed: Column,
    successes: Column,
) -> DataFrame:
    """Add the estimate and its source. Prior columns are aliased to avoid name collisions."""
    lookup = priors.selectExpr("party AS _party", "alpha AS _alpha", "beta AS _beta")
    keyed = df.withColumn("_party", col(quote(spec.party_column)))
    posterior = posterior_mean(successes, "_alpha", "_beta")
    estimate_cols = {
        output_col: when(is_recent(spec), posterior).otherwise(observed),
        "score_source": when(is_recent(spec), "imputed").otherwise("observed"),
    }
    return (
        left_join_groups(keyed, lookup, ["_party"])
        .withColumns(estimate_cols)
        .drop(*lookup.columns)
    )
