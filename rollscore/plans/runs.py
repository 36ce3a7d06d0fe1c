"""Config-driven runs, each producing a scored table or a rejection reason."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from datetime import date
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, get_json_object, lit

from rollscore import errors
from rollscore.config import RunConfig
from rollscore.functions.cells import is_one_of
from rollscore.operators.relational import union_all
from rollscore.plans.run_batches import (
    Run,
    RunOptions,
    RunOutcome,
    process_batch,
    quarantine,
)
from rollscore.sources.deliveries import DeliveryStore, LineArchive
from rollscore.sources.parameters import create_local_df
from rollscore.sources.published import PublishedTable, get_output_table
from rollscore.sources.warehouse import ROLL, read_table

log = logging.getLogger(__name__)

# Requested runs are sorted by input key pattern and processed in batches of this size.
RUNS_PER_BATCH = 64
PLAIN_RUN = RunOptions()
IMPUTED_BY_BIRTH_YEAR = RunOptions(cohort="year_of_birth", impute=True)

Config = str | Mapping[str, Any]


def score_run(
    store: DeliveryStore,
    config: Config,
    today: date,
    table: PublishedTable,
    options: RunOptions = PLAIN_RUN,
) -> DataFrame:
    """Validate and score one config's input files, and return the published table.

    Warnings are logged. Malformed lines are skipped and written to the ``quarantine`` child table.

    Raises:
        RunRefused: If the config or its files fail validation, in which case nothing is published.
    """
    run_config = RunConfig.parse(config, today)
    run = Run(f"{run_config.bucket}/{run_config.key_pattern}", run_config, table)
    (outcome,) = process_batch(table.spark, store, [run], options)
    if outcome.refusal:
        raise outcome.refusal
    if outcome.broken_lines is not None:
        for row in _malformed_line_warnings(outcome.broken_lines).toLocalIterator():
            log.warning("%s: %s", run.subject, errors.RunWarning(*row))
    return table.read()


def process_runs(
    spark: SparkSession,
    store: DeliveryStore,
    configs: Mapping[int, Config],
    today: date,
    tables: PublishedTable | None = None,
    options: RunOptions = PLAIN_RUN,
) -> dict[int, RunOutcome]:
    """Validate multiple runs and, if ``tables`` is given, score those that pass.

    A rejected run does not block the others.
    """
    valid_configs, outcomes = _parse_configs(configs, today)
    runs = [
        Run(f"run {run_id}", config, tables and tables.child(f"run={run_id}"))
        for run_id, config in valid_configs.items()
    ]
    outcomes.update(zip(valid_configs, process_batch(spark, store, runs, options)))
    for run_id, outcome in sorted(outcomes.items()):
        if outcome.refusal:
            log.warning(
                "run %d is refused as %s: %s", run_id, outcome.verdict, outcome.refusal
            )
    return outcomes


def run_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = ROLL.today,
    output: str | None = None,
) -> DataFrame:
    """Validate every requested run against its files and report whether it would be rejected.

    The published table also has a ``reason`` column describing what to fix for each rejection.
    """
    rows = []
    for run_id, outcome in _iter_run_outcomes(spark, data_dir, today):
        audit = outcome.audit
        reason = str(outcome.refusal) if outcome.refusal else None
        counts = (audit.rows_read, audit.rows_kept) if audit else (None, None)
        rows.append((run_id, outcome.verdict, *counts, reason))
    schema = "run_id bigint, verdict string, rows_read bigint, rows_kept bigint, reason string"
    verdicts = create_local_df(spark, rows, schema).hint("rebalance")
    return get_output_table(spark, output, "verdicts").publish(verdicts).drop("reason")


def run_warnings(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = ROLL.today,
    output: str | None = None,
) -> DataFrame:
    """List non-fatal issues that silently affect each run, and quarantine its malformed lines.

    Any valid config may produce ``no_party_list``, ``empty_party_list`` and ``unused_key``. A run
    that passes validation may also produce ``broken_lines``, ``unreadable_reg_date`` and
    ``zero_turnout``, with the number of lines or voters in ``affected``.
    """
    tables = get_output_table(spark, output, "run-warnings")
    rows = []
    file_warnings = []
    for run_id, outcome in _iter_run_outcomes(spark, data_dir, today):
        rows += [(run_id, *warning) for warning in outcome.warnings]
        if not outcome.refusal and outcome.broken_lines is not None:
            quarantine(tables.child(f"run={run_id}"), outcome)
            file_warnings.append(
                _with_run_id(run_id, _malformed_line_warnings(outcome.broken_lines))
            )
    schema = "run_id bigint, warning string, subject string, affected bigint"
    return union_all([create_local_df(spark, rows, schema), *file_warnings])


def score_configured_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = ROLL.today,
    output: str | None = None,
) -> DataFrame:
    """Score every requested run that passes validation, and publish a full table for each."""
    score_schema = (
        "effective_reg_date string, weighted_turnout float, normalized_turnout double"
    )
    return _score_and_union_runs(
        get_output_table(spark, output, "runs"),
        data_dir,
        today,
        PLAIN_RUN,
        score_schema,
    )


def impute_configured_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = ROLL.today,
    output: str | None = None,
) -> DataFrame:
    """Score every valid run by birth-year cohort, and impute turnout rates for short histories."""
    score_schema = (
        "n_eligible int, n_voted int, weighted_turnout float, normalized_turnout double, "
        "imputed_turnout_rate double, score_source string"
    )
    tables = get_output_table(spark, output, "imputed-runs")
    return _score_and_union_runs(
        tables, data_dir, today, IMPUTED_BY_BIRTH_YEAR, score_schema
    )


def missing_columns_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the configured columns missing from each input file, using only the headers."""
    archive = _load_archive(spark, data_dir)
    missing = [
        archive.delivery(config.bucket, config.key_pattern)
        .missing_columns(config.spec.columns)
        .selectExpr(
            f"bigint({run_id}) AS run_id",
            "*",
            f"{is_one_of('column_name', config.spec.calendar.names)} AS is_election",
        )
        for configs in _iter_config_batches(spark, data_dir)
        for run_id, config in _parse_configs(configs, ROLL.today)[0].items()
    ]
    schema = "run_id bigint, file_key string, column_name string, is_election boolean"
    return union_all([create_local_df(spark, [], schema), *missing])


def _score_and_union_runs(
    tables: PublishedTable, data_dir: str, today: date, options: RunOptions, scores: str
) -> DataFrame:
    """Score all runs and union the results. ``scores`` is the DDL schema of the score columns."""
    voter_schema = "run_id bigint, voter_id string, party string, year_of_birth string"
    empty_df = create_local_df(tables.spark, [], f"{voter_schema}, {scores}")
    scored = [
        _with_run_id(run_id, outcome.scores).select(*empty_df.columns)
        for run_id, outcome in _iter_run_outcomes(
            tables.spark, data_dir, today, tables, options
        )
        if outcome.scores is not None
    ]
    return union_all([empty_df, *scored])


def _iter_run_outcomes(
    spark: SparkSession,
    data_dir: str,
    today: date,
    tables: PublishedTable | None = None,
    options: RunOptions = PLAIN_RUN,
) -> Iterator[tuple[int, RunOutcome]]:
    archive = _load_archive(spark, data_dir)
    for configs in _iter_config_batches(spark, data_dir):
        yield from process_runs(spark, archive, configs, today, tables, options).items()


def _malformed_line_warnings(lines: DataFrame) -> DataFrame:
    counts = lines.groupBy("file_key").agg(count("*").alias("affected"))
    return counts.selectExpr(
        "'broken_lines' AS warning", "file_key AS subject", "affected"
    )


def _with_run_id(run_id: int, df: DataFrame) -> DataFrame:
    return df.withColumn("run_id", lit(run_id).cast("long"))


def _parse_configs(
    configs: Mapping[int, Config], today: date
) -> tuple[dict[int, RunConfig], dict[int, RunOutcome]]:
    """Return the valid configs and a rejection outcome for each invalid one, keyed by run id."""
    valid_configs, rejected = {}, {}
    for run_id, config in configs.items():
        try:
            valid_configs[run_id] = RunConfig.parse(config, today)
        except errors.InvalidConfigError as error:
            rejected[run_id] = RunOutcome(error)
    return valid_configs, rejected


def _load_archive(spark: SparkSession, data_dir: str) -> LineArchive:
    return LineArchive(read_table(spark, data_dir, "voter_csv_lines"))


def _iter_config_batches(
    spark: SparkSession, data_dir: str
) -> Iterator[dict[int, str]]:
    configs = read_table(spark, data_dir, "run_configs").select("run_id", "config")
    key_pattern = get_json_object("config", "$.voter_file.key_pattern")
    rows = (
        configs.hint("rebalance")
        .sortWithinPartitions(key_pattern, "run_id")
        .toLocalIterator()
    )
    while batch := dict(islice(rows, RUNS_PER_BATCH)):
        yield batch
