"""Reports on data quality issues in the voter file and their impact on scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr

from rollscore.functions.cells import is_missing, is_one_of, is_recorded
from rollscore.functions.election_sets import VoteBitset
from rollscore.functions.sql_text import date_literal, quote, text_literal, total
from rollscore.functions.voters import count_elections_since
from rollscore.operators import checks
from rollscore.operators.history import unpivot_elections, compute_turnout, with_history
from rollscore.operators.relational import join_lookup, evaluate_once, with_join_hint
from rollscore.sources.folders import materialize
from rollscore.sources.parameters import create_local_df
from rollscore.sources.warehouse import ROLL, read_roll, read_table, read_voters
from rollscore.spec import ScoringSpec


def audit_voter_file(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Return a one-row pre-scoring audit: row counts, validation errors and anomalous elections."""
    audit = checks.audit(read_table(spark, data_dir, "voter_file"), spec)
    counts = audit.rows_read, audit.rows_kept, audit.surplus_copies, audit.bad_dobs
    return create_local_df(
        spark,
        [(*counts, ",".join(audit.no_eligible_voter), ",".join(audit.zero_turnout))],
        "rows_read bigint, rows_kept bigint, surplus_copies bigint, bad_dobs bigint, "
        "no_eligible_voter string, zero_turnout string",
    )


def duplicate_voter_rows(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """List the groups of duplicate rows that cause a run to reject the voter file."""
    versions = checks.versions(
        read_voters(spark, data_dir, spec), spec, ["voter_id", "party"]
    )
    duplicates = versions.where("copies > 1")
    return duplicates.select(
        "first_record_id", "last_record_id", "voter_id", "party", "copies"
    )


def conflicting_voter_ids(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Find ids with conflicting records, which pass the duplicate check and get multiple scores."""
    records = read_voters(spark, data_dir, spec).where("voter_id IS NOT NULL")
    compared_columns = sorted(set(spec.columns) - {spec.id_column})
    candidates = checks.find_conflict_candidates(records, compared_columns)
    versions = checks.versions(candidates, spec, ["voter_id", *compared_columns])

    def build_conflict_expr(name: str) -> str:
        column = quote(name)
        differs = f"min({column}) < max({column}) OR count({column}) BETWEEN 1 AND count(*) - 1"
        return f"IF({differs}, {text_literal(name)}, NULL)"

    conflict_exprs = ", ".join(map(build_conflict_expr, compared_columns))
    conflicts = versions.groupBy("voter_id").agg(
        F.sum("copies").alias("records"),
        count("*").alias("versions"),
        F.max("last_record_id").alias("newest_record_id"),
        expr(f"concat_ws(',', {conflict_exprs})").alias("differing_columns"),
    )
    return conflicts.where("versions > 1")


def party_filter_report(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Report how many rows filtering on each party would keep, and whether they pass validation."""
    flagged = checks.with_quality_flags(
        read_roll(spark, data_dir, "voter_file", spec), spec
    )
    party_counts = materialize(checks.count_quality_issues(flagged, by=["party"]))
    return party_counts.select(
        "party",
        "records",
        (col("records") / party_counts.agg(F.sum("records")).scalar()).alias("share"),
        "surplus_copies",
        "bad_dobs",
        expr("surplus_copies = 0 AND bad_dobs = 0 AS passes"),
    )


def date_quality_by_county(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Count missing, invalid and future dates per county.

    ``votes_lost`` counts the votes on records without a valid registration date.
    """
    agg_exprs = [expr("count(*) AS records")]
    for field, parsed in (("dob", "born_on"), ("reg_date", "registered_on")):
        agg_exprs += [
            expr(f"count_if({is_missing(field)}) AS {field}_missing"),
            expr(
                f"count_if({is_recorded(field)} AND {parsed} IS NULL) AS {field}_invalid"
            ),
            expr(f"count_if({parsed} > {date_literal(spec.today)}) AS {field}_future"),
        ]
    vote_count = total(
        f"int({is_one_of(name, spec.voted_values)})" for name in spec.calendar.names
    )
    agg_exprs.append(
        expr(f"sum(IF(registered_on IS NULL, {vote_count}, 0)) AS votes_lost")
    )
    voters = _with_parsed_dates(read_voters(spark, data_dir, spec), spec)
    return voters.groupBy("county_id").agg(*agg_exprs)


def vote_code_profile(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Count records by election and vote code to reveal codes silently treated as non-votes."""
    voters = read_voters(spark, data_dir, spec)
    unpivoted = unpivot_elections(
        voters, spec.calendar, keep=[], code=lambda election: quote(election.name)
    )
    category_expr = f"""
        CASE WHEN {is_one_of("code", spec.voted_values)} THEN 'vote'
             WHEN {is_missing("code")} THEN 'missing'
             ELSE 'other_record' END"""
    code_counts = unpivoted.groupBy("election", "code").agg(count("*").alias("records"))
    return code_counts.withColumn("meaning", expr(category_expr))


def county_zero_turnout(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Find elections with zero turnout in a county, which indicates a lost or miscoded upload."""
    votes = VoteBitset(spec.calendar)
    county_turnout = materialize(
        compute_turnout(
            with_history(read_voters(spark, data_dir, spec), spec),
            spec.calendar,
            by=["county_id"],
            recorded=lambda e: f"count_if({votes.eligible(e)} AND {is_recorded(e.name)})",
        )
    )
    election_totals = county_turnout.groupBy("election").agg(
        F.sum("eligible").alias("all_eligible"), F.sum("voted").alias("all_voted")
    )
    zero_turnout = county_turnout.where("eligible > 0 AND voted = 0")
    return join_lookup(
        zero_turnout,
        with_join_hint(election_totals, at_most=len(spec.calendar)),
        ["election"],
    ).selectExpr(
        "county_id",
        "election",
        "eligible",
        "recorded",
        "try_divide(all_voted, all_eligible - eligible) AS rate_elsewhere",
    )


def history_before_registration(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """List records whose history predates registration, and count the eligible elections gained."""
    has_record = " OR ".join(map(is_recorded, spec.calendar.names))
    history = with_history(read_voters(spark, data_dir, spec).where(has_record), spec)
    elections_gained = col("n_eligible") - count_elections_since(
        "registered_on", spec.calendar
    )
    return history.where("effective_reg_date < registered_on").select(
        "record_id",
        "voter_id",
        "registered_on",
        "effective_reg_date",
        datediff("registered_on", "effective_reg_date").alias("days_earlier"),
        elections_gained.alias("elections_gained"),
    )


def approx_placeholder_dates(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL, one_in: int = 200
) -> DataFrame:
    """Find likely placeholders: dates making up at least ``1 / one_in`` of a field's valid values.

    Dates have low cardinality, so each task shuffles few rows and exact counts are cheap.
    """
    voters = _with_parsed_dates(read_voters(spark, data_dir, spec), spec)
    dates = voters.selectExpr(
        "stack(2, 'dob', born_on, 'reg_date', registered_on) AS (field, frequent_date)"
    ).where("frequent_date IS NOT NULL")
    counts = materialize(
        dates.groupBy("field", "frequent_date").agg(count("*").alias("records"))
    )
    totals = counts.groupBy("field").agg(F.sum("records").alias("valid_records"))
    counts_with_totals = join_lookup(
        counts, with_join_hint(totals, at_most=2), ["field"]
    )
    return counts_with_totals.where(col("records") * one_in >= col("valid_records"))


def _with_parsed_dates(voters: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Add the parsed dates ``born_on`` and ``registered_on``, null where missing or invalid."""
    with_dob = evaluate_once(voters, born_on=spec.dob_format.parse("dob"))
    return evaluate_once(with_dob, registered_on=spec.reg_date_format.parse("reg_date"))
