"""Jobs that build score-based targeting lists and summaries for field operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from rollscore.elections import Election
from rollscore.functions.cells import MISSING_TEXT, is_one_of
from rollscore.functions.voters import SCORE_BANDS, normalize_address
from rollscore.operators.condensed import condense, score_condensed
from rollscore.operators.history import profiles, with_history
from rollscore.operators.ranking import with_running_total
from rollscore.operators.relational import (
    join_lookup,
    broadcast_or_salted_join,
    salted_join,
    evaluate_once,
    hot_keys,
    latest,
    left_join_groups,
    with_join_hint,
)
from rollscore.operators.roll import get_latest_ballots
from rollscore.operators.scoring import ScoreModel, score, score_profiles
from rollscore.sources.folders import materialize
from rollscore.sources.published import get_output_table
from rollscore.sources.warehouse import (
    CURRENT_ELECTION,
    GENERAL,
    ROLL,
    read_table,
    read_voters,
)
from rollscore.spec import ScoringSpec


def score_rollup_by_area(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Roll up scores by precinct, county, state and overall, to prioritize field work."""
    precinct_totals = (
        _compute_scores(spark, data_dir, spec)
        .groupBy("county_id", "precinct")
        .agg(
            count("*").alias("records"),
            count("normalized_turnout").alias("scored"),
            F.sum("normalized_turnout").alias("score_total"),
        )
    )
    level_expr = """
        CASE WHEN grouping(state) = 1 THEN 'all'
             WHEN grouping(county_id) = 1 THEN 'state'
             WHEN grouping(precinct) = 1 THEN 'county'
             ELSE 'precinct' END"""
    return (
        precinct_totals.join(
            read_table(spark, data_dir, "counties"), "county_id", "left"
        )
        .rollup("state", "county_id", "precinct")
        .agg(
            expr(f"{level_expr} AS level"),
            expr("sum(records) AS records"),
            expr("sum(scored) AS scored"),
            expr("try_divide(sum(score_total), sum(scored)) AS mean_score"),
        )
        .select(
            "level", "state", "county_id", "precinct", "records", "scored", "mean_score"
        )
    )


def forecast_precinct_turnout(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Forecast precinct turnout for staffing, using the latest general election as the baseline.

    Voters registered as of today are counted once, using their latest record. A voter's probability
    of voting is the baseline turnout rate of those in the same score decile before that election,
    or the overall rate if that decile was empty. Unlike scores, ranks stay comparable as elections
    are added. ``standard_deviation`` assumes that voters are independent, so it excludes correlated
    swings in turnout.
    """
    baseline = spec.calendar.of_kind(GENERAL)[-1]
    records = read_voters(spark, data_dir, spec).selectExpr(
        "*",
        "IF(voter_id IS NULL, record_id, NULL) AS _nameless",
        f"int({is_one_of(baseline.name, spec.voted_values)}) AS _voted",
    )
    dedup_keys = ["voter_id", "_nameless"]
    condensed = condense(
        records, spec, [*dedup_keys, "record_id", "county_id", "precinct", "_voted"]
    )
    voters = materialize(latest(condensed, dedup_keys, ["record_id"]))

    baseline_voters = voters.where(col("registered_on") <= baseline.held_on)
    baseline_deciles = _with_decile(
        score_condensed(baseline_voters, spec, spec.calendar.before(baseline.held_on))
    )
    decile_rates = baseline_deciles.groupBy("tenth").agg(avg("_voted").alias("rate"))
    current_deciles = _with_decile(
        score_condensed(voters.where(col("registered_on") <= spec.today), spec)
    )
    return (
        join_lookup(
            current_deciles,
            with_join_hint(decile_rates, at_most=SCORE_BANDS + 1),
            ["tenth"],
        )
        .withColumn(
            "chance", coalesce("rate", baseline_voters.agg(avg("_voted")).scalar())
        )
        .groupBy("county_id", "precinct")
        .agg(
            expr("count(*) AS registered"),
            expr("sum(chance) AS expected_votes"),
            expr("sqrt(sum(chance * (1 - chance))) AS standard_deviation"),
        )
    )


def top_voters_per_precinct(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL, voters: int = 25
) -> DataFrame:
    """Return the highest-scoring voters in each precinct, for recruiting volunteers.

    Spark also applies the limit before the shuffle, so a very large precinct does not cause skew.
    """
    rank_window = Window.partitionBy("county_id", "precinct").orderBy(
        desc("normalized_turnout"), desc("weighted_turnout"), "record_id"
    )
    return (
        _compute_scores(spark, data_dir, spec)
        .where(
            "county_id IS NOT NULL AND precinct IS NOT NULL AND normalized_turnout IS NOT NULL"
        )
        .select(
            "county_id",
            "precinct",
            row_number().over(rank_window).alias("position"),
            "record_id",
            "voter_id",
            "weighted_turnout",
            "normalized_turnout",
        )
        .where(col("position") <= voters)
    )


def score_percentiles(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Compute the exact percentile of each score, both overall and within the voter's county."""
    history = with_history(read_voters(spark, data_dir, spec), spec)
    profile_counts = materialize(profiles(history, spec.calendar, "county_id"))
    model = ScoreModel.fit_profiles(profile_counts, spec.calendar)
    area_scores = model.score(profile_counts).selectExpr(
        "stack(2, true, bigint(NULL), false, county_id) AS (overall, county_id)",
        "normalized_turnout",
        "records",
    )
    score_cdf = materialize(
        _cumulative_score_counts(area_scores, ["overall", "county_id"]).selectExpr(
            "overall",
            "county_id",
            "normalized_turnout",
            "running_total / group_total AS share",
        )
    )
    overall = score_cdf.where("overall").selectExpr(
        "normalized_turnout", "share AS overall_percentile"
    )
    by_county = score_cdf.where("NOT overall").selectExpr(
        "county_id", "normalized_turnout", "share AS county_percentile"
    )
    percentiles = materialize(join_lookup(by_county, overall, ["normalized_turnout"]))
    join_keys = ["county_id", "normalized_turnout"]
    ranked = broadcast_or_salted_join(
        model.score(history), percentiles, join_keys, spread_by=["record_id"]
    )
    return ranked.select(
        "record_id",
        "county_id",
        "normalized_turnout",
        "overall_percentile",
        "county_percentile",
    )


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    percents: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Compute score quantiles for each party, for sizing target groups.

    A quantile is the lowest score with at least ``pct`` percent of the party at or below it.
    Counting profiles is exact and takes one scan, whereas a quantile sketch would take two.
    """
    history = with_history(read_voters(spark, data_dir, spec), spec)
    scored = score_profiles(profiles(history, spec.calendar, "party"), spec.calendar)
    return (
        _cumulative_score_counts(scored, ["party"])
        .withColumn("pct", explode(lit(list(percents))))
        .where("100 * running_total >= pct * group_total")
        .groupBy("party", "pct")
        .agg(
            F.max("group_total").alias("scored"),
            F.min("normalized_turnout").alias("cut_score"),
        )
    )


def household_scores(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Aggregate scores by normalized address, for mailings and door-to-door lists."""
    scored = evaluate_once(
        _compute_scores(spark, data_dir, spec), household=normalize_address("address")
    )
    sort_key = (
        "IF(normalized_turnout IS NULL, NULL, struct(-normalized_turnout, record_id))"
    )
    return (
        scored.where(~col("household").isin("", MISSING_TEXT))
        .groupBy("county_id", "precinct", "household")
        .agg(
            count("*").alias("records"),
            avg("normalized_turnout").alias("mean_score"),
            F.max("normalized_turnout").alias("max_score"),
            expr(f"min_by(record_id, {sort_key})").alias("best_record_id"),
        )
    )


def likely_voter_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    top_probability: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Sample voters for polling, each with probability ``top_probability`` times their score.

    Sampling uses a hash of the record ID, so it is deterministic across runs and retries.
    """
    uniform_hash = shiftrightunsigned(xxhash64("record_id", lit(seed)), 11) / float(
        2**53
    )
    probability = col("normalized_turnout") * top_probability
    return (
        _compute_scores(spark, data_dir, spec)
        .select("record_id", "normalized_turnout", probability.alias("probability"))
        .where(uniform_hash < col("probability"))
        .selectExpr("*", "1 / probability AS design_weight")
    )


def ballot_chase_list(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    election: Election = CURRENT_ELECTION,
    middling: tuple[float, float] = (0.2, 0.8),
    output: str | None = None,
) -> DataFrame:
    """List voters in the ``middling`` score range with no counted ballot before election day.

    The list is written as CSV, partitioned by county.
    """
    before_election = expr(f"received_at < TIMESTAMP '{election.held_on} 00:00:00 UTC'")
    ballots = read_table(spark, data_dir, "ballot_records").where(before_election)
    latest_ballots = get_latest_ballots(ballots, [election.name]).selectExpr(
        "voter_id", f"{is_one_of('vote_code', spec.voted_values)} AS counted"
    )
    score_col, (lower_bound, upper_bound) = col("normalized_turnout"), middling
    records = read_voters(spark, data_dir, spec)
    targets = score(records, spec).where(
        (score_col >= lower_bound) & (score_col < upper_bound)
    )
    skewed_keys = hot_keys(records, "voter_id")
    chase_list = materialize(
        salted_join(
            targets,
            latest_ballots,
            ["voter_id"],
            spread_by=["record_id"],
            hot=skewed_keys,
        )
        .where("counted IS NOT TRUE")
        .selectExpr(
            "record_id",
            "voter_id",
            "county_id",
            "normalized_turnout",
            "IF(counted IS NULL, 'none', 'not_counted') AS ballot_status",
        )
    )
    # Rebalance to write one file per small county while still splitting very large counties.
    rebalanced = chase_list.hint("rebalance", "county_id")
    get_output_table(spark, output, "chase-list").publish_csv(
        rebalanced, folder_by=["county_id"]
    )
    return chase_list


def _compute_scores(spark: SparkSession, data_dir: str, spec: ScoringSpec) -> DataFrame:
    return score(read_voters(spark, data_dir, spec), spec)


def _with_decile(scored: DataFrame) -> DataFrame:
    """Add the score decile as ``tenth``. Ties use their average rank, and null scores get null."""
    decile_expr = (
        f"{SCORE_BANDS} * (2 * running_total - records) DIV (2 * group_total) AS tenth"
    )
    cumulative_counts = _cumulative_score_counts(
        scored.withColumn("records", lit(1)), []
    )
    deciles = materialize(
        cumulative_counts.selectExpr("normalized_turnout", decile_expr)
    )
    return left_join_groups(scored, deciles, ["normalized_turnout"])


def _cumulative_score_counts(
    scored_profiles: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each group's distinct scores, with the number of records at or below each score."""
    scored = scored_profiles.where("normalized_turnout IS NOT NULL")
    counts = scored.groupBy(*by, "normalized_turnout").agg(
        F.sum("records").alias("records")
    )
    return with_running_total(counts, by, "normalized_turnout", "records")
