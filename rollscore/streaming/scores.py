"""Streaming jobs that maintain weights, cohort maxima, scores and registrations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollscore.operators.history import (
    unpivot_elections,
    profile_columns,
    profiles,
    compute_turnout,
    with_history,
)
from rollscore.operators.roll import IS_REMOVAL, get_latest_updates
from rollscore.operators.scoring import (
    SCORE_COLUMNS,
    ScoreModel,
    registration_cohort,
    create_weights_df,
)
from rollscore.operators.selection import filter_parties
from rollscore.sources import warehouse
from rollscore.sources.folders import materialize
from rollscore.sources.parameters import collect_parameter_rows
from rollscore.sources.published import PublishedTable, get_output_table
from rollscore.sources.warehouse import ROLL
from rollscore.spec import ScoringSpec
from rollscore.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream,
    run_micro_batches,
)
from rollscore.streaming.sinks import UpsertTable, appended, newest, publish_once


def stream_election_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each election's turnout rate and weight as voter records arrive."""
    table = get_output_table(spark, output, "election-rates", pace.keep_versions)
    rates = compute_turnout(
        _read_history_stream(spark, data_dir, spec, pace), spec.calendar
    )
    weights = rates.where("eligible > 0").selectExpr("*", "1 - rate AS weight")
    run_micro_batches(weights, "complete", partial(publish_once, table), table, pace)
    return newest(table, weights.schema)


def stream_cohort_maxima(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each cohort's maximum weighted turnout as new records change the weights.

    The state holds a count per profile. Each batch recomputes the weights and maxima from these
    counts, covering all records seen so far without rereading them.
    """
    table = get_output_table(spark, output, "cohort-maxima", pace.keep_versions)
    profiles_table = table.child("profiles")

    def write_batch(profile_counts: DataFrame, batch_id: int) -> None:
        saved_counts = publish_once(profiles_table, profile_counts, batch_id)
        maxima = ScoreModel.fit_profiles(saved_counts, spec.calendar).maxima
        publish_once(
            table, maxima.withColumnRenamed("cohort_size", "records"), batch_id
        )

    history = _read_history_stream(spark, data_dir, spec, pace)
    run_micro_batches(
        profiles(history, spec.calendar), "complete", write_batch, table, pace
    )
    return newest(
        table, "effective_reg_date date, records bigint, max_weighted_turnout float"
    )


def stream_score_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    refit: bool = False,
) -> DataFrame:
    """Deduplicate incoming new and changed registrations and score them with a saved model.

    The model is fitted to the full voter file on the first run, and again if ``refit`` is set. The
    updates are not part of the training data, so their scores may exceed 1.
    """
    table = get_output_table(spark, output, "update-scores")
    weights = table.child("weights")
    maxima = table.child("maxima")
    if refit or not maxima.versions:
        history = with_history(warehouse.read_voters(spark, data_dir, spec), spec)
        profile_counts = materialize(profiles(history, spec.calendar))
        _save_model(
            ScoreModel.fit_profiles(profile_counts, spec.calendar), weights, maxima
        )

    updates = _read_update_stream(spark, data_dir, spec, pace).where(
        f"NOT {IS_REMOVAL}"
    )
    history = with_history(filter_parties(updates, spec), spec)
    id_cols = ["update_id", "voter_id"]
    deduped = deduplicate_stream(
        history.select(*id_cols, *profile_columns(spec.calendar))
    )
    scores = (
        _load_model(spec, weights, maxima)
        .score(deduped)
        .select(*id_cols, *SCORE_COLUMNS)
    )
    run_micro_batches(scores, "update", partial(publish_once, table), table, pace)
    return appended(table, scores.schema)


def stream_latest_registrations(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each voter's latest registration, handling late and duplicate updates.

    Removed voters remain as tombstones marked ``removed``, so an older update cannot restore them.
    """
    output_table = get_output_table(spark, output, "registrations")
    updates = _read_update_stream(spark, data_dir, spec, pace)
    registrations = get_latest_updates(updates, ["county_id", "party", "reg_date"])
    sink = UpsertTable(output_table, registrations.schema, ["voter_id"])
    run_micro_batches(registrations, "update", sink.upsert, output_table, pace)
    return sink.read()


def _save_model(
    model: ScoreModel, weights: PublishedTable, maxima: PublishedTable
) -> None:
    """Save the weights, then the maxima under the same version as the model's commit marker."""
    weights.publish(
        unpivot_elections(model.weights, model.calendar, keep=[], weight=model.weight)
    )
    maxima.publish(model.maxima, weights.versions[-1])


def _load_model(
    spec: ScoringSpec, weights: PublishedTable, maxima: PublishedTable
) -> ScoreModel:
    saved_weights = dict(collect_parameter_rows(weights.read(maxima.versions[-1])))
    if saved_weights.keys() != set(spec.calendar.names):
        raise ValueError(
            f"the saved model is for other elections, {sorted(saved_weights)}; refit it"
        )
    weights_df = create_weights_df(
        weights.spark, [saved_weights[name] for name in spec.calendar.names]
    )
    return ScoreModel(
        spec.calendar, weights_df, maxima.read(), registration_cohort(spec.calendar)
    )


def _read_history_stream(
    spark: SparkSession, data_dir: str, spec: ScoringSpec, pace: Pace
) -> DataFrame:
    schema = warehouse.voter_schema(spec)
    voters = warehouse.stream_table(
        spark, data_dir, "voter_file", schema, pace.files_per_batch
    )
    return with_history(filter_parties(voters, spec), spec)


def _read_update_stream(
    spark: SparkSession, data_dir: str, spec: ScoringSpec, pace: Pace
) -> DataFrame:
    schema = warehouse.update_schema(spec)
    updates = warehouse.stream_table(
        spark, data_dir, "roll_updates", schema, pace.files_per_batch
    )
    return warehouse.with_standard_roles(updates, spec)
