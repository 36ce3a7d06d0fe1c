"""Regression models that predict turnout from voter features.

Voters with identical features are aggregated into one weighted training row, so the solver iterates
over a small table. Categorical features are hashed, so parties and counties are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, year

from rollscore.elections import Calendar, Election
from rollscore.functions.cells import is_one_of
from rollscore.functions.election_sets import VoteBitset
from rollscore.functions.sql_text import quote, total
from rollscore.operators.history import with_history
from rollscore.operators.relational import join_lookup
from rollscore.sources.folders import materialize
from rollscore.spec import ScoringSpec

HASHED_FEATURES = 2**14
# Ridge penalty, in units of voters: a category with far fewer members gets a near-zero coefficient.
SHRINKAGE = 25.0
AGE_BAND_YEARS = 5
# Ages outside this range come from placeholder or mistyped birth dates.
PLAUSIBLE_AGES = (16, 105)

_RATE_FEATURES = ("party", "birth_band", "county")
_VOTE_FEATURES = (
    "habit",
    "habit_in_kind",
    "last_of_kind",
    "newcomer",
    "age",
    "party",
    "county",
)


def with_rate_features(voters: DataFrame) -> DataFrame:
    """Add the rate model's features to rows with ``party``, ``year_of_birth`` and ``county_id``."""
    return voters.selectExpr(
        "*",
        f"string(int(year_of_birth) div {AGE_BAND_YEARS}) AS birth_band",
        "string(county_id) AS county",
    )


def fit_rate_model(examples: DataFrame) -> PipelineModel:
    """Fit a linear regression of ``observed_rate`` on the output of ``with_rate_features``."""
    weighted_examples = examples.groupBy(*_RATE_FEATURES).agg(
        avg("observed_rate").alias("label"), count("*").alias("weight")
    )
    return _fit_pipeline(
        LinearRegression(solver="l-bfgs"),
        materialize(weighted_examples),
        _RATE_FEATURES,
    )


def predict_rate(model: PipelineModel, voters: DataFrame) -> DataFrame:
    """Add ``predicted_rate``, clipped to [0, 1], to the output of ``with_rate_features``."""
    rate = expr("greatest(0D, least(1D, prediction))")
    return model.transform(voters).withColumn("predicted_rate", rate)


def build_vote_features(
    voters: DataFrame, spec: ScoringSpec, election: Election, kind: str
) -> DataFrame:
    """Build point-in-time features and the ``voted`` label for voters registered for ``election``.

    Features are relative to the election, so a model trained on one applies to the next of the same
    ``kind``. To avoid leakage, the election's own column is used only for ``voted``.
    """
    past_spec = spec.before(election.held_on)
    votes = VoteBitset(past_spec.calendar)
    same_kind_elections = past_spec.calendar.of_kind(kind)
    last_vote = (
        votes.cleaned(same_kind_elections[-1]) if same_kind_elections else "int(NULL)"
    )
    age = election.held_on.year - year(spec.dob_format.parse(spec.dob_column))
    registered = with_history(voters, past_spec).where(
        col("registered_on") <= election.held_on
    )
    min_age, max_age = PLAUSIBLE_AGES
    # Numeric features are scaled up relative to one-hot categories, so they are penalized much less.
    return registered.withColumn("_age", age).selectExpr(
        "record_id",
        f"{quote(spec.id_column)} AS voter_id",
        f"4 * {_log_odds(votes, past_spec.calendar)} AS habit",
        f"4 * {_log_odds(votes, same_kind_elections)} AS habit_in_kind",
        f"coalesce(2 * {last_vote} - 1, 0) AS last_of_kind",
        f"4 * int({last_vote} IS NULL) AS newcomer",
        f"IF(_age BETWEEN {min_age} AND {max_age}, (_age - 50) div {AGE_BAND_YEARS}, 0) AS age",
        f"{quote(spec.party_column)} AS party",
        "string(county_id) AS county",
        f"{is_one_of(election.name, spec.voted_values)} AS voted",
    )


def build_vote_training_set(examples: DataFrame) -> DataFrame:
    """Group ``build_vote_features`` rows by features and label, with the row count as ``weight``.

    A county with no votes is treated as a missing upload. Its rows set ``lost_upload`` and null out
    the county, so that the model does not underpredict its voters in the next election.
    """
    grouped = examples.groupBy(*_VOTE_FEATURES, expr("double(voted) AS label"))
    weighted_examples = materialize(grouped.agg(count("*").alias("weight")))
    upload_flags = weighted_examples.groupBy("county").agg(
        expr("4 * int(max(label) = 0) AS lost_upload")
    )
    flagged = join_lookup(weighted_examples, upload_flags, ["county"])
    return flagged.withColumn("county", expr("IF(lost_upload = 0, county, NULL)"))


def fit_vote_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``voted`` on the full output of ``build_vote_features``."""
    return _fit_pipeline(
        LogisticRegression(),
        build_vote_training_set(examples),
        (*_VOTE_FEATURES, "lost_upload"),
    )


def predict_vote(model: PipelineModel, voters: DataFrame) -> DataFrame:
    """Add the vote ``probability`` to ``build_vote_features`` rows, assuming no missing uploads."""
    predictions = model.transform(voters.withColumn("lost_upload", lit(0)))
    return predictions.withColumn("probability", vector_to_array("probability")[1])


def _log_odds(votes: VoteBitset, elections: Calendar) -> str:
    """Return the SQL for a voter's smoothed log odds of voting in the given elections."""
    n_voted = votes.size(among=elections)
    n_eligible = total(f"int({votes.eligible(election)})" for election in elections)
    return f"ln(({n_voted} + 1) / ({n_eligible} - {n_voted} + 1))"


def _fit_pipeline(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    feature_columns: Sequence[str],
) -> PipelineModel:
    # Two featureless rows with negligible weight give even odds when there is no training data.
    prior_rows = examples.sparkSession.range(0, 2, numPartitions=1)
    prior_rows = prior_rows.selectExpr("double(id) AS label", "1e-6 AS weight")
    training = examples.unionByName(prior_rows, allowMissingColumns=True)
    total_weight = training.agg(F.sum("weight")).first()[0]
    estimator.setParams(
        weightCol="weight",
        regParam=SHRINKAGE / total_weight,
        standardization=False,
        tol=1e-5,
    )
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=HASHED_FEATURES
    )
    return Pipeline(stages=[hasher, estimator]).fit(training)
