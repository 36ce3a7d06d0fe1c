"""Validate fitted and approximate results against brute force or by held-out accuracy."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from rollscore import PublishedTable
from rollscore.plans import estimates, evaluation, feeds, targeting
from rollscore.sources.warehouse import ROLL
from tests import brute_force
from tests.compare import collect_by_key, collect_dicts, run_sql, collect_sorted_tuples
from tests.made_up import ELECTION_COLUMNS, voter, warehouse


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(data_dir):
    return brute_force.score_records_by_id(data_dir)


def column(rows, name):
    return np.array([row[name] for row in rows], float)


def test_credible_intervals_exclude_five_percent_per_tail(spark, data_dir, records):
    priors = collect_by_key(estimates.party_turnout_priors(spark, data_dir), "party")
    intervals = collect_by_key(
        estimates.imputed_rate_intervals(spark, data_dir), "record_id"
    )
    assert intervals.keys() == {
        key for key, row in records.items() if row["n_eligible"] < 6
    }
    distinct_intervals = {
        (records[key]["party"], *list(row.values())[1:])
        for key, row in intervals.items()
    }
    for party, eligible, voted, low, high in distinct_intervals:
        alpha = priors[party]["alpha"] + voted
        beta = priors[party]["beta"] + eligible - voted
        samples = np.random.default_rng(0).beta(alpha, beta, 100_000)
        for bound, quantile in ((low, 0.05), (high, 0.95)):
            assert np.mean(samples < bound - 1e-6) < quantile + 0.004
            assert np.mean(samples < bound + 1e-6) > quantile - 0.004


def test_fitted_prior_likelihood_matches_or_beats_grid_search(spark, data_dir, records):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def mean_log_likelihood(counts, a, b):
        terms = (count * log_beta(a + y, b + n - y) for (n, y), count in counts.items())
        return sum(terms) / counts.total() - log_beta(a, b)

    established = defaultdict(Counter)
    for row in records.values():
        if row["n_eligible"] >= 6:
            established[row["party"]][row["n_eligible"], row["n_voted"]] += 1
    fitted = collect_by_key(estimates.fit_party_priors(spark, data_dir), "party")
    assert fitted.keys() == established.keys()
    grid = np.geomspace(0.01, 1000, 50)
    for party, counts in established.items():
        fit = fitted[party]
        best = mean_log_likelihood(counts, fit["alpha"], fit["beta"])
        assert (fit["established"], fit["log_likelihood"]) == (
            counts.total(),
            pytest.approx(best),
        )
        assert (
            max(mean_log_likelihood(counts, a, b) for a in grid for b in grid)
            < best + 1e-6
        )


def test_propensities_match_per_voter_reference_fit(spark, data_dir, records, output):
    votes = column(records.values(), "votes")
    ability, difficulty = np.zeros(len(votes)), np.zeros(len(ELECTION_COLUMNS))

    def compute_residuals():
        return np.nan_to_num(votes - 1 / (1 + np.exp(difficulty - ability[:, None])))

    for _ in range(400):
        ability += (compute_residuals().sum(axis=1) - ability) / (
            len(ELECTION_COLUMNS) / 4 + 1
        )
        probabilities = np.where(np.isnan(votes), 0, votes - compute_residuals())
        curvature = (probabilities * (1 - probabilities)).sum(axis=0) + 1
        difficulty -= (compute_residuals().sum(axis=0) + difficulty) / curvature

    result_df = estimates.fit_propensity_and_difficulty(spark, data_dir, output=output)
    fitted = collect_by_key(result_df, "record_id")
    propensities = [fitted[key]["propensity"] for key in records]
    assert propensities == pytest.approx(1 / (1 + np.exp(-ability)), rel=1e-4)
    published = dict(collect_sorted_tuples(PublishedTable(spark, output).read()))
    assert published == pytest.approx(dict(zip(ELECTION_COLUMNS, difficulty)), abs=1e-4)


def test_segments_have_lower_inertia_than_vote_count_baseline(spark, data_dir, records):
    rows = collect_dicts(estimates.segment_voters(spark, data_dir))
    assert len(rows) == sum(row["n_eligible"] > 0 for row in records.values())
    votes = column((records[row["record_id"]] for row in rows), "votes")
    vectors = np.where(np.isnan(votes), np.nanmean(votes, axis=0), votes)

    def compute_squared_distances(labels):
        centroids = {
            label: vectors[labels == label].mean(axis=0) for label in set(labels)
        }
        return ((vectors - [centroids[label] for label in labels]) ** 2).sum(axis=1)

    segments = column(rows, "segment")
    assert set(segments) == set(range(6))
    assert column(rows, "distance") == pytest.approx(
        compute_squared_distances(segments)
    )
    assert (
        compute_squared_distances(segments).sum()
        < 0.9 * compute_squared_distances(column(rows, "n_voted").clip(0, 5)).sum()
    )


def test_vote_model_beats_vote_count_baseline_on_later_election(
    spark, sample_dir, tmp_path
):
    records = brute_force.score_records_by_id(sample_dir)
    rows = collect_dicts(
        estimates.learn_next_election_vote(spark, sample_dir, output=str(tmp_path))
    )
    vote_matrix = [
        [records[row["record_id"]][e] in ROLL.voted_values for e in ELECTION_COLUMNS]
        for row in rows
    ]
    *past_votes, voted = np.transpose(vote_matrix)
    assert list(voted) == [row["voted"] for row in rows]
    model_auc = brute_force.compute_auc(column(rows, "probability"), voted)
    assert model_auc > brute_force.compute_auc(np.sum(past_votes, axis=0), voted)
    assert list(tmp_path.glob("model-*/metadata"))


def test_vote_model_has_no_target_leakage(spark, odd_dir, tmp_path):
    voters = brute_force.read_table_rows(odd_dir, "voter_file")
    masked_dir = warehouse(
        tmp_path, voter_file=[{**row, ELECTION_COLUMNS[-1]: None} for row in voters]
    )
    original_predictions, masked_predictions = (
        dict(
            collect_sorted_tuples(
                estimates.learn_next_election_vote(spark, d), "record_id", "probability"
            )
        )
        for d in (odd_dir, masked_dir)
    )
    assert original_predictions == pytest.approx(masked_predictions)


def test_rate_model_generalizes_from_established_to_recent_voters(spark, sample_dir):
    rows = collect_dicts(estimates.learn_recent_registrant_rate(spark, sample_dir))
    observed = column(rows, "observed_rate")
    predicted = column(rows, "predicted_rate")
    established = column(rows, "recent") == 0
    held_out = ~established & ~np.isnan(observed)
    assert ((predicted >= 0) & (predicted <= 1)).all()
    assert np.mean((observed - predicted)[established] ** 2) < np.var(
        observed[established]
    )
    assert np.corrcoef(observed[held_out], predicted[held_out])[0, 1] > 0


def test_imputation_improves_auc_for_recent_registrants(spark, sample_dir):
    auc = dict(
        collect_sorted_tuples(
            evaluation.backtest_imputation(spark, sample_dir), "predictor", "auc"
        )
    )
    assert auc["imputed_score"] > auc["normalized_turnout"] > 0.5


def test_imputation_returns_null_and_logs_without_established_voters(
    spark, tmp_path, caplog
):
    data_dir = warehouse(tmp_path, voter_file=[voter(1, gen_20241022="Y"), voter(2)])
    scored_df = estimates.score_and_impute_voters(
        spark, data_dir, spec=replace(ROLL, min_eligible=13)
    )
    assert (
        collect_sorted_tuples(scored_df, "imputed_turnout_rate", "score_source")
        == [(None, "imputed")] * 2
    )
    assert "13 or more eligible elections give no usable prior" in caplog.text


def test_sampling_is_proportional_to_score_and_order_independent(
    spark, data_dir, records, tmp_path
):
    sampled = collect_by_key(
        targeting.likely_voter_sample(spark, data_dir), "record_id"
    )
    probabilities = {
        key: 0.2 * (row["normalized_turnout"] or 0) for key, row in records.items()
    }
    for key, row in sampled.items():
        assert (
            row["probability"]
            == pytest.approx(probabilities[key])
            == 1 / row["design_weight"]
        )
    for is_likely in (True, False):
        stratum = {
            key for key, prob in probabilities.items() if (prob > 0.1) == is_likely
        }
        expected = sum(probabilities[key] for key in stratum)
        assert abs(len(stratum & sampled.keys()) - expected) < 4 * math.sqrt(expected)

    reversed_dir = warehouse(tmp_path, voter_file=list(records.values())[::-1])
    assert (
        collect_by_key(targeting.likely_voter_sample(spark, reversed_dir), "record_id")
        == sampled
    )


def test_distinct_voters_are_estimated_within_three_percent(spark, data_dir):
    sql = """
        SELECT ['election_county', 'election', 'county', 'all'][grouping(election, county_id) + 1],
               election, county_id, count(*), count(DISTINCT voter_id)
        FROM ballot_records SEMI JOIN elections USING (election)
        WHERE voter_id IS NOT NULL GROUP BY CUBE (election, county_id)"""
    exact = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    estimated = collect_sorted_tuples(feeds.approx_distinct_voters(spark, data_dir))
    expected = pytest.approx({row[:-1]: row[-1] for row in exact}, rel=0.03)
    assert {row[:-1]: row[-1] for row in estimated} == expected
