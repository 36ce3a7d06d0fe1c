"""Validate and score a batch of configured runs, reusing work across runs.

Shared input files are parsed once, and runs that differ only in their party filter are audited in
one pass. Each run's verdict, weights and cohort maxima are derived from the small audit table.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rollscore import errors
from rollscore.config import RunConfig
from rollscore.elections import Calendar, Election
from rollscore.errors import RunWarning
from rollscore.functions.voters import year_of_birth
from rollscore.operators import checks
from rollscore.operators.imputation import with_imputed_rate
from rollscore.operators.relational import union_all
from rollscore.operators.scoring import (
    BIRTH_YEAR,
    REGISTRATION_DAY,
    derived_columns,
    score_sheet,
)
from rollscore.operators.selection import filter_parties
from rollscore.runtime import run_concurrently
from rollscore.sources.deliveries import Delivery, DeliveryStore
from rollscore.sources.folders import materialize
from rollscore.sources.published import PublishedTable
from rollscore.spec import ScoringSpec

log = logging.getLogger(__name__)

# Supported cohorts for score normalization.
COHORTS = {
    "effective_reg_date": None,
    "year_of_birth": BIRTH_YEAR,
    "reg_date": REGISTRATION_DAY,
}

# (bucket, key pattern)
_SourceKey = tuple[str, str]


@dataclass(frozen=True)
class RunOptions:
    """Scoring options set outside the run config.

    Attributes:
        cohort: One of ``COHORTS``.
        impute: Whether to add ``n_eligible``, ``n_voted``, ``imputed_turnout_rate`` and
            ``score_source``.
        num_valid: The rate is imputed for voters with fewer eligible elections than this.
    """

    cohort: str = "effective_reg_date"
    impute: bool = False
    num_valid: int = 6

    def __post_init__(self) -> None:
        if self.cohort not in COHORTS:
            raise ValueError(f"the cohort must be one of {list(COHORTS)}")


@dataclass(frozen=True)
class Run:
    """A validated config with its log label and, if it should be scored, an output table."""

    subject: str
    config: RunConfig
    table: PublishedTable | None = None

    @property
    def files(self) -> _SourceKey:
        """The bucket and key pattern of the run's input files."""
        return self.config.bucket, self.config.key_pattern


@dataclass(frozen=True)
class RunOutcome:
    """The result of one run.

    Attributes:
        refusal: The error that caused the run to be rejected, if any.
        warnings: Config warnings, plus data warnings if the run passed validation.
        audit: The data quality results, if the run reached the audit stage.
        broken_lines: The ``file_key`` and ``line`` of each malformed line, if any.
        scores: The published scores, if requested. Role columns here are always named ``voter_id``,
            ``party``, ``dob`` and ``reg_date``; the published table keeps the source column names.
    """

    refusal: errors.RunRefused | None = None
    warnings: Sequence[RunWarning] = ()
    audit: checks.Audit | None = None
    broken_lines: DataFrame | None = None
    scores: DataFrame | None = None

    @property
    def verdict(self) -> str:
        """``ok``, or the reason code for the rejection."""
        return self.refusal.verdict if self.refusal else "ok"


def process_batch(
    spark: SparkSession, store: DeliveryStore, runs: Sequence[Run], options: RunOptions
) -> list[RunOutcome]:
    """Validate runs and score those that pass and have an output table.

    A rejected run does not block the others.
    """
    sources = _load_sources(spark, store, runs)
    source_errors = [
        sources[run.files].refusal(run.config.spec.columns) for run in runs
    ]
    readable_runs = [run for run, error in zip(runs, source_errors) if not error]

    def get_profile_key(run: Run) -> tuple[_SourceKey, ScoringSpec]:
        return run.files, replace(run.config.spec, parties=None)

    def build_profiles(key: tuple[_SourceKey, ScoringSpec]) -> DataFrame:
        voters = sources[key[0]].voters(key[1])
        canonical_spec = _with_canonical_names(key[1])
        with_birth_year = voters.withColumn(
            BIRTH_YEAR.column, year_of_birth(canonical_spec)
        )
        group_columns = [cohort.column] if (cohort := COHORTS[options.cohort]) else []
        return materialize(
            checks.audit_profiles(with_birth_year, canonical_spec, *group_columns)
        )

    profile_keys = list(dict.fromkeys(map(get_profile_key, readable_runs)))
    profiles = dict(
        zip(profile_keys, run_concurrently(spark, build_profiles, profile_keys))
    )
    audit_inputs = [
        (profiles[get_profile_key(run)], _with_canonical_names(run.config.spec))
        for run in readable_runs
    ]
    audits = dict(zip(readable_runs, checks.summarize_audits(audit_inputs)))

    def process_run(index: int) -> RunOutcome:
        run = runs[index]
        if source_errors[index]:
            return RunOutcome(source_errors[index], run.config.warnings)
        outcome = _validate_run(run, sources[run.files], audits[run])
        if outcome.refusal or run.table is None:
            return outcome
        quarantine(run.table, outcome)
        scores = _score_run(
            run,
            sources[run.files],
            profiles[get_profile_key(run)],
            audits[run],
            options,
        )
        return replace(outcome, scores=scores)

    outcomes = run_concurrently(spark, process_run, range(len(runs)))
    for run, outcome in zip(runs, outcomes):
        for warning in outcome.warnings:
            log.warning("%s: %s", run.subject, warning)
    return outcomes


def quarantine(table: PublishedTable, outcome: RunOutcome) -> None:
    """Publish a run's malformed lines to the ``quarantine`` child table.

    If there are none but an earlier version exists, publish an empty version to supersede it.
    """
    quarantine_table = table.child("quarantine")
    if outcome.broken_lines is not None:
        quarantine_table.publish(outcome.broken_lines)
    elif quarantine_table.versions:
        quarantine_table.publish(quarantine_table.read().limit(0))


@dataclass(frozen=True)
class _Source:
    """The parsed files matching one key pattern.

    Attributes:
        missing: Maps each of ``columns`` missing from any file to the key of the first such file.
        lines: The materialized data lines, with columns named by their position in ``columns``.
            None if no run can read them.
        broken: The number of malformed lines.
    """

    columns: list[str]
    has_files: bool
    missing: Mapping[str, str]
    lines: DataFrame | None = None
    broken: int = 0

    def refusal(self, names: Sequence[str]) -> errors.RunRefused | None:
        if not self.has_files:
            return errors.NoMatchingFilesError("no file matches voter_file.key_pattern")
        messages = [
            f"{self.missing[name]} lacks {name}"
            for name in names
            if name in self.missing
        ]
        return errors.MissingColumnsError("; ".join(messages)) if messages else None

    def voters(self, spec: ScoringSpec) -> DataFrame:
        """Return the well-formed rows with canonical column names.

        Source column names may differ only in case, or collide with columns added by scoring. They
        are restored in messages and in the published table.
        """
        indices = map(self.columns.index, [*spec.role_columns, *spec.calendar.names])
        valid_rows = self.lines.where("broken_line IS NULL").select(
            *(f"column_{i}" for i in indices)
        )
        return valid_rows.toDF(*_with_canonical_names(spec).columns)

    def broken_lines(self) -> DataFrame:
        malformed = self.lines.where("broken_line IS NOT NULL")
        return malformed.selectExpr("file_key", "broken_line AS line")


def _load_sources(
    spark: SparkSession, store: DeliveryStore, runs: Sequence[Run]
) -> dict[_SourceKey, _Source]:
    """Validate all headers in one job, then parse the deliveries that at least one run can read."""
    columns_by_source: dict[_SourceKey, list[list[str]]] = {}
    for run in runs:
        columns_by_source.setdefault(run.files, []).append(run.config.spec.columns)
    if not columns_by_source:
        return {}
    deliveries = [store.delivery(*key) for key in columns_by_source]
    column_lists = list(columns_by_source.values())
    sources = _check_headers(
        deliveries, [list(dict.fromkeys(sum(lists, []))) for lists in column_lists]
    )
    readable_indices = [
        n
        for n, source in enumerate(sources)
        if not all(map(source.refusal, column_lists[n]))
    ]

    def parse_source(n: int) -> _Source:
        column_mapping = {
            f"column_{i}": name for i, name in enumerate(sources[n].columns)
        }
        return replace(
            sources[n], lines=materialize(deliveries[n].parsed_lines(column_mapping))
        )

    if parsed := dict(
        zip(readable_indices, run_concurrently(spark, parse_source, readable_indices))
    ):
        malformed = union_all(
            source.broken_lines().selectExpr(f"{n} AS n")
            for n, source in parsed.items()
        )
        malformed_counts = dict(malformed.groupBy("n").count().collect())
        for n, source in parsed.items():
            sources[n] = replace(source, broken=malformed_counts.get(n, 0))
    return dict(zip(columns_by_source, sources))


def _check_headers(
    deliveries: Sequence[Delivery], columns: Sequence[list[str]]
) -> list[_Source]:
    # Each file also emits a sentinel row with a null column name to mark the delivery as non-empty.
    findings = union_all(
        delivery.missing_columns(names)
        .unionByName(delivery.headers.select("file_key"), allowMissingColumns=True)
        .withColumn("n", lit(n))
        for n, (delivery, names) in enumerate(zip(deliveries, columns))
    )
    missing_by_delivery: list[dict] = [{} for _ in deliveries]
    for n, name, file_key in (
        findings.groupBy("n", "column_name").agg(F.min("file_key")).collect()
    ):
        missing_by_delivery[n][name] = file_key
    return [
        _Source(names, None in missing, missing)
        for names, missing in zip(columns, missing_by_delivery)
    ]


def _validate_run(run: Run, source: _Source, audit: checks.Audit) -> RunOutcome:
    spec = run.config.spec
    log.info(
        "%s: the elections in order are %s", run.subject, ", ".join(spec.calendar.names)
    )
    audit = audit.renamed(dict(zip(audit.eligible, spec.calendar.names)))
    audit.report(run.subject)
    if source.broken:
        log.warning("%s: %d broken lines are left out", run.subject, source.broken)
    error = next(iter(audit.faults()), None)
    warnings = list(run.config.warnings)
    if not error:
        warnings += [
            RunWarning("zero_turnout", e, audit.eligible[e]) for e in audit.zero_turnout
        ]
        if invalid_count := audit.bad_reg_dates:
            warnings.append(
                RunWarning("unreadable_reg_date", spec.reg_date_column, invalid_count)
            )
    return RunOutcome(
        error, warnings, audit, source.broken_lines() if source.broken else None
    )


def _score_run(
    run: Run,
    source: _Source,
    profiles: DataFrame,
    audit: checks.Audit,
    options: RunOptions,
) -> DataFrame:
    spec = run.config.spec
    canonical_spec = replace(
        _with_canonical_names(spec), min_eligible=options.num_valid
    )
    model = checks.fit_audited(profiles, canonical_spec, audit, COHORTS[options.cohort])
    scored = score_sheet(
        source.voters(spec), canonical_spec, model=model, counts=options.impute
    )
    if options.impute:
        scored, _ = with_imputed_rate(
            scored,
            filter_parties(profiles, canonical_spec),
            canonical_spec,
            run.subject,
        )
    names = [*spec.role_columns, *spec.calendar.names, *derived_columns(spec.calendar)]
    published = run.table.publish(
        scored.toDF(*_disambiguate_names([*names, *scored.columns[len(names) :]]))
    )
    return published.toDF(*scored.columns)


def _with_canonical_names(spec: ScoringSpec) -> ScoringSpec:
    elections = (
        Election(day, f"election_{i:05d}") for i, day in enumerate(spec.calendar.dates)
    )
    return replace(
        spec,
        calendar=Calendar(elections),
        id_column="voter_id",
        party_column="party",
        dob_column="dob",
        reg_date_column="reg_date",
    )


def _disambiguate_names(names: Sequence[str]) -> list[str]:
    """Resolve case-insensitive name collisions by appending underscores to the earlier name."""
    seen: dict[str, str] = {}
    for name in reversed(names):
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(reversed(seen.values()))
