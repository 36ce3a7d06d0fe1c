"""Data quality checks on a voter file, and staging for scoring.

Rows are compared by a 128-bit digest of the columns that scoring reads, so duplicate detection
shuffles only a few numbers per row.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, pmod, struct

from rollscore import errors
from rollscore.functions.election_sets import VoteBitset
from rollscore.functions.sql_text import array_sql, quote, quote_all
from rollscore.functions.voters import has_invalid_dob, year_of_birth
from rollscore.operators.history import profile_columns, with_history
from rollscore.operators.relational import SALTS, evaluate_once, hot_key_salt, union_all
from rollscore.operators.scoring import Grouping, ScoreModel
from rollscore.operators.selection import (
    filter_parties,
    party_filter_condition,
    require_columns,
)
from rollscore.sources.folders import materialize
from rollscore.spec import ScoringSpec

log = logging.getLogger(__name__)

_DIGEST_COLUMNS = ("_digest_0", "_digest_1")


@dataclass(frozen=True)
class Audit:
    """Results of the data quality checks that determine whether a voter file can be scored.

    All fields except ``rows_read`` cover only the rows that pass the party filter. ``eligible`` and
    ``voted`` hold counts per election, in calendar order.
    """

    rows_read: int
    rows_kept: int
    surplus_copies: int
    bad_dobs: int
    bad_reg_dates: int
    eligible: Mapping[str, int]
    voted: Mapping[str, int]

    @property
    def no_eligible_voter(self) -> list[str]:
        """The elections with no eligible voters."""
        return [name for name, eligible in self.eligible.items() if not eligible]

    @property
    def zero_turnout(self) -> list[str]:
        """The elections with eligible voters but no votes."""
        return [
            name
            for name, voted in self.voted.items()
            if self.eligible[name] and not voted
        ]

    @property
    def weights(self) -> list[float]:
        """The abstention rate of each election, or 0 if it has no eligible voters."""
        return [
            1 - self.voted[name] / n if n else 0.0 for name, n in self.eligible.items()
        ]

    def faults(self) -> list[errors.RunRefused]:
        """Return the validation errors that reject the file, most fundamental first."""
        if self.rows_kept == 0:
            return [
                errors.EmptyInputError(
                    f"none of the {self.rows_read} rows read is left to score"
                )
            ]
        failures: list[errors.RunRefused] = []
        if self.surplus_copies:
            failures.append(
                errors.DuplicateRowsError(
                    f"{self.surplus_copies} rows repeat another row"
                )
            )
        if self.bad_dobs:
            failures.append(
                errors.InvalidBirthDatesError(
                    f"{self.bad_dobs} birth dates are invalid"
                )
            )
        if self.no_eligible_voter:
            elections = ", ".join(self.no_eligible_voter)
            failures.append(
                errors.NoEligibleVotersError(f"nobody is eligible for {elections}")
            )
        return failures

    def report(self, log_prefix: str) -> None:
        """Log the row counts, and a warning for each issue found."""
        _log_counts(log_prefix, self.rows_read, self.rows_kept)
        for failure in self.faults():
            log.warning("%s: %s", log_prefix, failure)
        if self.zero_turnout:
            log.warning(
                "%s: nobody voted in %s", log_prefix, ", ".join(self.zero_turnout)
            )

    def renamed(self, name_mapping: Mapping[str, str]) -> Audit:
        """Return a copy with the elections renamed according to ``name_mapping``."""
        return replace(
            self,
            eligible={
                name_mapping[name]: count for name, count in self.eligible.items()
            },
            voted={name_mapping[name]: count for name, count in self.voted.items()},
        )


def audit(voters: DataFrame, spec: ScoringSpec) -> Audit:
    """Run all checks on a voter file.

    Raises:
        MissingColumns: If the file lacks a column required by the spec.
    """
    return summarize_audits([(audit_profiles(voters, spec), spec)])[0]


def audit_and_fit(voters: DataFrame, spec: ScoringSpec) -> tuple[Audit, ScoreModel]:
    """Audit a voter file and fit a model to the rows of the spec's parties, in a single scan."""
    profiles = materialize(audit_profiles(voters, spec))
    (audit_result,) = summarize_audits([(profiles, spec)])
    return audit_result, fit_audited(profiles, spec, audit_result)


def audit_profiles(voters: DataFrame, spec: ScoringSpec, *by: str) -> DataFrame:
    """Count records and quality issues by profile, party and the ``by`` columns, in a single scan.

    The result works with any party filter, since duplicates always have the same party.
    """
    require_columns(voters.columns, spec.columns)
    history = with_history(with_quality_flags(voters, spec), spec)
    flagged = history.withColumn("_bad_reg_date", isnull("registered_on"))
    group_columns = [
        spec.party_column,
        "_bad_reg_date",
        *profile_columns(spec.calendar),
        *by,
    ]
    return count_quality_issues(flagged, list(dict.fromkeys(group_columns)))


def summarize_audits(files: Sequence[tuple[DataFrame, ScoringSpec]]) -> list[Audit]:
    """Summarize ``audit_profiles`` outputs in one aggregation, each for its spec's parties."""
    if not files:
        return []
    combined = union_all(
        profiles.selectExpr(
            f"{file_idx} AS file",
            "records",
            f"int({party_filter_condition(spec)}) AS kept",
            "surplus_copies",
            "bad_dobs",
            "int(_bad_reg_date) * records AS bad_reg_dates",
            f"{array_sql(map(VoteBitset(spec.calendar).cleaned, spec.calendar), 'INT')} AS cleaned",
        )
        for file_idx, (profiles, spec) in enumerate(files)
    )
    election_indices = range(max(len(spec.calendar) for _, spec in files))

    def count_per_election(condition: str) -> str:
        sums = (
            f"sum(IF(get(cleaned, {i}) {condition}, kept * records, 0))"
            for i in election_indices
        )
        return array_sql(sums, "BIGINT")

    count_columns = ("records", "surplus_copies", "bad_dobs", "bad_reg_dates")
    sums = ["sum(records)", *(f"sum(kept * {column})" for column in count_columns)]
    agg_exprs = map(
        expr, [*sums, count_per_election(">= 0"), count_per_election("= 1")]
    )
    totals = {
        file_idx: values
        for file_idx, *values in combined.groupBy("file").agg(*agg_exprs).collect()
    }
    zero_totals = [*[0] * len(sums), *[[0] * len(election_indices)] * 2]
    audits = []
    for file_idx, (_, spec) in enumerate(files):
        *counts, eligible, voted = totals.get(file_idx, zero_totals)
        names = spec.calendar.names
        audits.append(
            Audit(*counts, dict(zip(names, eligible)), dict(zip(names, voted)))
        )
    return audits


def fit_audited(
    profiles: DataFrame,
    spec: ScoringSpec,
    audit_result: Audit,
    cohort: Grouping | None = None,
) -> ScoreModel:
    """Fit a model to the spec's parties in ``audit_profiles`` output, using the audit's weights."""
    filtered = filter_parties(profiles, spec)
    return ScoreModel.fit_maxima(filtered, spec.calendar, audit_result.weights, cohort)


def versions(
    records: DataFrame, spec: ScoringSpec, output_columns: Sequence[str]
) -> DataFrame:
    """Group the records that are identical in all columns that scoring reads.

    Returns each group's ``output_columns``, ``copies``, ``first_record_id`` and ``last_record_id``.
    """
    return (
        records.withColumns(_row_digests(spec))
        .groupBy(*_DIGEST_COLUMNS, *quote_all(output_columns))
        .agg(
            F.count("*").alias("copies"),
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
        )
        .drop(*_DIGEST_COLUMNS)
    )


def find_conflict_candidates(
    records: DataFrame, compare_columns: Sequence[str]
) -> DataFrame:
    """Drop the voter ids whose records all match on ``compare_columns``, in a single shuffle.

    Hot ids are salted across tasks. No task sees all their records, so those are always kept.
    """
    salted = records.withColumn(
        "_salt", hot_key_salt(records, ["voter_id"], ["record_id"])
    )
    id_window = Window.partitionBy("voter_id", "_salt")
    version = struct(*quote_all(compare_columns))
    counted = salted.withColumn("_records", F.count("*").over(id_window))
    return (
        counted.where("_records > 1 OR _salt IS NOT NULL")
        .withColumn(
            "_differ", F.min(version).over(id_window) < F.max(version).over(id_window)
        )
        .where("_differ OR _salt IS NOT NULL")
        .drop("_salt", "_records", "_differ")
    )


def stage_voters(
    voters: DataFrame,
    spec: ScoringSpec,
    store: Callable[[DataFrame], DataFrame],
    log_prefix: str,
) -> DataFrame:
    """Store the required columns for the spec's parties, adding ``year_of_birth`` and ``problem``.

    ``problem`` is ``duplicate`` for all but the first occurrence of a row, else ``bad_dob`` for an
    invalid birth date, else null. Logs the row counts. The file is scanned twice.
    """
    columns = ["record_id", *spec.columns]
    require_columns(voters.columns, columns)
    projected = voters.select(*quote_all(columns))
    observation = Observation()
    # Salt every row so that a heavily duplicated one does not become a hot key in either step.
    join_keys = {**_row_digests(spec), "_salt": pmod(F.hash("record_id"), lit(SALTS))}
    digest_window = Window.partitionBy(*_DIGEST_COLUMNS)
    duplicate_groups = (
        filter_parties(projected, spec)
        .withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(F.min("record_id").alias("_first"), F.max("record_id").alias("_last"))
        .withColumn("_first", F.min("_first").over(digest_window))
        .where("_first < _last")
    )
    filtered = filter_parties(
        projected.observe(observation, F.count("*").alias("rows")), spec
    )
    joined = filtered.withColumns(join_keys).join(
        duplicate_groups, list(join_keys), "left"
    )
    problem_sql = """
        CASE WHEN record_id > _first THEN 'duplicate'
             WHEN year_of_birth IS NULL THEN 'bad_dob' END"""
    with_birth_year = evaluate_once(joined, year_of_birth=year_of_birth(spec))
    staged = store(
        with_birth_year.selectExpr(
            *quote_all(columns), "year_of_birth", f"{problem_sql} AS problem"
        )
    )
    if rows_kept := staged.count():
        _log_counts(log_prefix, observation.get["rows"], rows_kept)
    else:
        # Spark prunes a plan that turns out to be empty, along with its observed metrics.
        _log_counts(log_prefix, voters.count(), 0)
        log.warning("%s: no row is left for the parties %s", log_prefix, spec.parties)
    return staged


def with_quality_flags(voters: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Add the invalid birth date flag and row digests required by ``count_quality_issues``."""
    return evaluate_once(voters, _bad_dob=has_invalid_dob(spec), **_row_digests(spec))


def count_quality_issues(flagged: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``records``, ``surplus_copies`` and ``bad_dobs`` by columns that duplicates agree on."""
    group_columns = quote_all(by)
    digest_counts = flagged.groupBy(*_DIGEST_COLUMNS, *group_columns, "_bad_dob").agg(
        F.count("*").alias("_copies")
    )
    return digest_counts.groupBy(*group_columns).agg(
        expr("sum(_copies) AS records"),
        expr("sum(_copies - 1) AS surplus_copies"),
        expr("sum(IF(_bad_dob, _copies, 0)) AS bad_dobs"),
    )


def _row_digests(spec: ScoringSpec) -> dict[str, Column]:
    """Return two independent row hashes. ``xxhash64`` skips nulls, so each value gets a null flag."""
    hash_args = ", ".join(
        f"isnull({quote(name)}), {quote(name)}" for name in spec.columns
    )
    return {
        name: expr(f"xxhash64({seed}, {hash_args})")
        for seed, name in enumerate(_DIGEST_COLUMNS)
    }


def _log_counts(log_prefix: str, rows_read: int, rows_kept: int) -> None:
    log.info(
        "%s: %d rows read, %d after the party filter", log_prefix, rows_read, rows_kept
    )
