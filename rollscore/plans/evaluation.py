"""Jobs that backtest the score and measure its sensitivity to individual elections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from rollscore.functions.cells import is_one_of
from rollscore.functions.sql_text import date_literal
from rollscore.functions.voters import score_band
from rollscore.operators import imputation
from rollscore.operators.history import profiles, with_history
from rollscore.operators.ranking import compute_auc
from rollscore.operators.relational import join_lookup, with_join_hint
from rollscore.operators.scoring import score_profiles
from rollscore.operators.sensitivity import compute_leave_one_out_scores
from rollscore.sources.folders import materialize
from rollscore.sources.parameters import create_local_df
from rollscore.sources.warehouse import ROLL, read_voters
from rollscore.spec import ScoringSpec


def election_sensitivity(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Measure how much scores change when each election is excluded from the calendar."""
    variants = compute_leave_one_out_scores(read_voters(spark, data_dir, spec), spec)
    compared_count_sql = "sum(IF(change IS NULL, 0, records))"
    score_lost_sql = "full_score IS NOT NULL AND reduced_score IS NULL"
    change_stats = (
        variants.withColumn("change", expr("abs(reduced_score - full_score)"))
        .groupBy("left_out")
        .agg(
            expr(f"{compared_count_sql} AS compared"),
            expr(
                f"try_divide(sum(change * records), {compared_count_sql}) AS mean_change"
            ),
            expr("max(change) AS max_change"),
            expr(f"sum(IF({score_lost_sql}, records, 0)) AS scores_lost"),
        )
    )
    elections = create_local_df(
        spark, enumerate(spec.calendar.names), "left_out int, election string"
    )
    report = join_lookup(
        elections,
        with_join_hint(change_stats, at_most=len(spec.calendar)),
        ["left_out"],
    )
    return report.drop("left_out").fillna(0, ["compared", "scores_lost"])


def backtest_score_bands(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Score with the latest election held out, and report its actual turnout per score band."""
    bands = (
        _score_holdout_profiles(spark, data_dir, spec)
        .groupBy(score_band().alias("band"))
        .agg(
            expr("sum(positives + negatives) AS records"),
            expr("sum(positives) AS positives"),
            expr("sum(normalized_turnout * (positives + negatives)) AS score_total"),
        )
    )
    return bands.where("records > 0").selectExpr(
        "band",
        "records",
        "positives",
        "score_total / records AS mean_score",
        "positives / records AS actual_rate",
    )


def backtest_score_ranking(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Compare the AUC of the scores and the raw vote count on the held-out latest election."""
    scored_profiles = _score_holdout_profiles(spark, data_dir, spec)
    return compute_auc(
        scored_profiles, ["normalized_turnout", "weighted_turnout", "n_voted"]
    )


def backtest_imputation(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Compare AUC with and without imputation for recent registrants on the latest election."""
    imputed, _ = imputation.impute_scores(
        read_voters(spark, data_dir, spec), _training_spec(spec)
    )
    eval_columns = {"outcome": _holdout_label(spec), "records": lit(1)}
    recent_voters = imputed.where(imputation.is_recent(spec)).withColumns(eval_columns)
    return compute_auc(
        _with_label_counts(recent_voters), ["imputed_score", "normalized_turnout"]
    )


def backtest_history_length(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Report prediction error by history length, for tuning ``min_eligible``.

    For each number of eligible elections, returns the mean squared error of three predictors of a
    vote in the latest election: the observed rate, the party's prior mean and the posterior mean.
    """
    history = imputation.with_party_history(
        read_voters(spark, data_dir, spec), _training_spec(spec)
    )
    counts = materialize(
        imputation.aggregate_record_counts(
            history, _holdout_label(spec).alias("outcome")
        )
    )
    priors = imputation.party_priors(counts, imputation.observed_rate())

    def mean_squared_error(rate: Column) -> Column:
        squared_error = F.pow(rate - col("outcome").cast("int"), 2)
        return F.sum(squared_error * col("records")) / F.sum("records")

    labeled_counts = imputation.with_prior(counts.where("outcome IS NOT NULL"), priors)
    return labeled_counts.groupBy("n_eligible").agg(
        F.sum("records").alias("records"),
        mean_squared_error(imputation.observed_rate()).alias("own_error"),
        mean_squared_error(expr("alpha / (alpha + beta)")).alias("prior_error"),
        mean_squared_error(imputation.posterior_mean(col("n_voted"))).alias(
            "blended_error"
        ),
    )


def _training_spec(spec: ScoringSpec) -> ScoringSpec:
    return spec.before(spec.calendar[-1].held_on)


def _holdout_label(spec: ScoringSpec) -> Column:
    """Return whether the voter voted in the latest election; null if not registered by then."""
    holdout = spec.calendar[-1]
    voted_sql = is_one_of(holdout.name, spec.voted_values)
    return expr(
        f"IF(registered_on <= {date_literal(holdout.held_on)}, {voted_sql}, NULL)"
    )


def _with_label_counts(labeled_counts: DataFrame) -> DataFrame:
    return labeled_counts.selectExpr(
        "*",
        "IF(outcome, records, 0) AS positives",
        "IF(NOT outcome, records, 0) AS negatives",
    )


def _score_holdout_profiles(
    spark: SparkSession, data_dir: str, spec: ScoringSpec
) -> DataFrame:
    """Score profiles with the latest election held out, and add its label counts."""
    train_spec = _training_spec(spec)
    history = with_history(read_voters(spark, data_dir, spec), train_spec)
    profile_counts = profiles(
        history, train_spec.calendar, _holdout_label(spec).alias("outcome")
    )
    return _with_label_counts(score_profiles(profile_counts, train_spec.calendar))
