"""Imputation and modeling jobs that estimate unobserved voting behavior."""

from __future__ import annotations

import logging
import posixpath
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rollscore.functions.beta import beta_quantile
from rollscore.functions.voters import year_of_birth
from rollscore.models import regression
from rollscore.models.beta_binomial import fit_priors
from rollscore.models.propensity import PropensityModel
from rollscore.models.segments import with_segments
from rollscore.operators import imputation
from rollscore.operators.relational import left_join_groups
from rollscore.sources.folders import materialize, new_scratch_path
from rollscore.sources.published import get_output_table
from rollscore.sources.warehouse import GENERAL, ROLL, read_voters
from rollscore.spec import ScoringSpec

log = logging.getLogger(__name__)


def score_and_impute_voters(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    output: str | None = None,
) -> DataFrame:
    """Publish each voter's score and turnout rate, imputing the rate for recent registrants.

    A voter is recent if eligible for fewer than ``spec.min_eligible`` elections.
    """
    imputed, _ = imputation.impute_rates(read_voters(spark, data_dir, spec), spec)
    scores = imputed.select(
        "record_id",
        "n_eligible",
        "n_voted",
        "normalized_turnout",
        "imputed_turnout_rate",
        "score_source",
    )
    return get_output_table(spark, output, "imputed-rates").publish(scores)


def impute_normalized_score(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Compute ``imputed_score``, which ranks all voters on the normalized score's scale.

    Established voters keep their own score. A recent registrant's score is shrunk towards those
    of their party's established voters; fewer eligible elections mean stronger shrinkage.
    """
    imputed, _ = imputation.impute_scores(read_voters(spark, data_dir, spec), spec)
    return imputed.select(
        "record_id",
        "n_eligible",
        "n_voted",
        "normalized_turnout",
        "imputed_score",
        "score_source",
    )


def party_turnout_priors(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Return the turnout rate prior applied to each party's recent registrants."""
    counts = imputation.aggregate_record_counts(
        _load_party_history(spark, data_dir, spec)
    )
    return imputation.party_priors(counts, imputation.observed_rate())


def imputed_rate_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    coverage: float = 0.9,
) -> DataFrame:
    """Compute a central credible interval for each recent registrant's imputed rate.

    Bounds are computed once per ``(party, n_eligible, n_voted)`` rather than once per voter.
    """
    history = _load_party_history(spark, data_dir, spec)
    join_keys = ["party", "n_eligible", "n_voted"]
    counts = materialize(imputation.aggregate_record_counts(history))
    priors = imputation.party_priors(counts, imputation.observed_rate())
    posterior_params = expr("alpha + n_voted"), expr("beta + n_eligible - n_voted")
    bounds = imputation.with_prior(counts.where("recent"), priors).select(
        *join_keys,
        beta_quantile((1 - coverage) / 2, *posterior_params).alias("rate_low"),
        beta_quantile((1 + coverage) / 2, *posterior_params).alias("rate_high"),
    )
    intervals = left_join_groups(
        history.where("recent"), materialize(bounds), join_keys
    )
    return intervals.select(
        "record_id", "n_eligible", "n_voted", "rate_low", "rate_high"
    )


def fit_party_priors(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Fit each party's turnout rate prior to its established voters by maximum likelihood."""
    return fit_priors(
        imputation.aggregate_record_counts(
            _load_party_history(spark, data_dir, spec)
        ).where("NOT recent")
    )


def fit_propensity_and_difficulty(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    output: str | None = None,
) -> DataFrame:
    """Estimate voter propensities, comparable across cohorts, and publish election difficulties."""
    history = _load_party_history(spark, data_dir, spec)
    model = PropensityModel.fit(history, spec.calendar)
    get_output_table(spark, output, "difficulties").publish(
        model.difficulties.hint("rebalance")
    )
    return model.predict(history).select(
        "record_id", "n_eligible", "n_voted", "propensity"
    )


def learn_next_election_vote(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    output: str | None = None,
) -> DataFrame:
    """Train on the second-to-last general election and predict who votes in the last one.

    The model is saved to a new subdirectory of ``output`` and reloaded to make the predictions.
    """
    voters = read_voters(spark, data_dir, spec)
    train_features, test_features = (
        regression.build_vote_features(voters, spec, election, GENERAL)
        for election in spec.calendar.of_kind(GENERAL)[-2:]
    )
    model_path = posixpath.join(
        output or new_scratch_path(spark, "vote-model"), f"model-{uuid.uuid4().hex}"
    )
    regression.fit_vote_model(train_features).save(model_path)
    log.info("the model is saved in %s", model_path)
    predictions = regression.predict_vote(PipelineModel.load(model_path), test_features)
    return predictions.select("record_id", "probability", "voted")


def learn_recent_registrant_rate(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Train on established voters' party, age and county, and predict all voters' turnout rates."""
    extra_columns = {
        "year_of_birth": year_of_birth(spec),
        "observed_rate": imputation.observed_rate(),
    }
    voters = regression.with_rate_features(
        _load_party_history(spark, data_dir, spec).withColumns(extra_columns)
    )
    model = regression.fit_rate_model(voters.where("NOT recent"))
    predictions = regression.predict_rate(model, voters)
    return predictions.select("record_id", "recent", "observed_rate", "predicted_rate")


def segment_voters(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL, segments: int = 6
) -> DataFrame:
    """Cluster voters by voting patterns that a single score cannot distinguish."""
    segmented = with_segments(
        _load_party_history(spark, data_dir, spec), spec.calendar, segments
    )
    return segmented.select("record_id", "n_voted", "segment", "distance")


def _load_party_history(
    spark: SparkSession, data_dir: str, spec: ScoringSpec
) -> DataFrame:
    return imputation.with_party_history(read_voters(spark, data_dir, spec), spec)
