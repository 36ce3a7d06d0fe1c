"""Test jobs against hand-calculated results on small voter rolls."""

from collections import Counter
from dataclasses import replace
from datetime import date
from operator import itemgetter

import pytest

from rollscore import Calendar
from rollscore.models import regression
from rollscore.plans import estimates, evaluation, feeds, persons, scores, targeting
from rollscore.sources.published import PublishedTable
from rollscore.sources.warehouse import GENERAL, ROLL, read_table
from tests import brute_force
from tests.compare import collect_sorted_tuples
from tests.made_up import make_ballot, update, voter, warehouse

EARLY = "gen_20201020"
LATE = "gen_20221018"
LATEST = "gen_20241022"
SPEC = replace(ROLL, calendar=Calendar.from_names([EARLY, LATE]), min_eligible=2)
# EARLY has weight 1/4 and LATE 2/5. Voters 1 to 4 share a cohort, with weighted sums 13/20, 13/20,
# 5/20 and 0, and turnout rates 1, 1, 1/2 and 0. Voter 5 is in a separate cohort.
VOTERS = [
    voter(1, **{EARLY: "Y", LATE: "Y", LATEST: "Y"}),
    voter(2, county_id=2, **{EARLY: "Y", LATE: "Y"}),
    voter(3, county_id=2, **{EARLY: "Y"}),
    voter(4, **{EARLY: "N"}),
    voter(5, reg_date="1/1/2022", **{LATE: "Y", LATEST: "Y"}),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    links = [{"old_voter_id": "0000000004", "new_voter_id": "gone"}]
    links += [{"old_voter_id": "0000000005", "new_voter_id": "gone"}]
    return warehouse(
        tmp_path_factory.mktemp("hand"), voter_file=VOTERS, voter_id_links=links
    )


def collect_in_record_order(df, column):
    return [value for _, value in collect_sorted_tuples(df, "record_id", column)]


def test_weights_and_maxima_are_computed_per_county(spark, data_dir):
    scored_df = scores.score_within_counties(spark, data_dir, spec=SPEC)
    assert collect_in_record_order(scored_df, "weighted_turnout") == pytest.approx(
        [5 / 6, 1 / 2, 0, 0, 1 / 3]
    )
    assert collect_in_record_order(scored_df, "normalized_turnout") == [1, 1, 0, 0, 1]


def test_percentile_is_fraction_at_or_below_score(spark, data_dir):
    ranked_df = targeting.score_percentiles(spark, data_dir, spec=SPEC)
    assert collect_in_record_order(ranked_df, "overall_percentile") == [
        1,
        1,
        2 / 5,
        1 / 5,
        1,
    ]
    assert collect_in_record_order(ranked_df, "county_percentile") == [
        1,
        1,
        1 / 2,
        1 / 3,
        1,
    ]


def test_recent_registrant_score_shrinks_toward_established_mean(spark, tmp_path):
    # Both elections have weight 1/3. Scores 1, 1/2 and 1/2 give prior mean 2/3 and strength 5/3.
    votes = enumerate(["YY", "YN", "NY"])
    voters = [voter(n, **{EARLY: early, LATE: late}) for n, (early, late) in votes]
    voters += [
        voter(n, reg_date="1/1/2022", **{LATE: late}) for n, late in enumerate("YYN", 3)
    ]
    data_dir = warehouse(tmp_path, voter_file=voters)
    imputed_df = estimates.impute_normalized_score(spark, data_dir, spec=SPEC)
    expected = [1, 1 / 2, 1 / 2, 19 / 24, 19 / 24, 5 / 12]
    assert collect_in_record_order(imputed_df, "imputed_score") == pytest.approx(
        expected
    )


def test_backtest_errors_by_history_length(spark, data_dir):
    # The rates have mean 5/8 and variance 11/48, so the prior's strength is 1/44.
    spec = SPEC.with_calendar(Calendar.from_names([EARLY, LATE, LATEST]))
    short_history, long_history = collect_sorted_tuples(
        evaluation.backtest_history_length(spark, data_dir, spec=spec)
    )
    assert short_history == pytest.approx((1, 1, 0, 9 / 64, (3 / 8 / 45) ** 2))
    assert long_history[:4] == pytest.approx((2, 4, 5 / 16, 21 / 64))


def test_linked_person_is_scored_once_from_merged_history(spark, data_dir):
    # Across the four resolved persons, both elections have weight 1/4.
    scored_df = persons.score_linked_persons(spark, data_dir, spec=SPEC)
    rows = collect_sorted_tuples(
        scored_df, "person_id", "records", "normalized_turnout"
    )
    assert [row[1:] for row in rows] == [(1, 1), (1, 1), (1, 0.5), (2, 0.5)]


def test_refresh_uses_latest_registration_per_person(spark, tmp_path, output):
    data_dir = warehouse(
        tmp_path,
        voter_file=[voter(1, voter_id="a"), voter(2, voter_id="b", **{EARLY: "Y"})],
        roll_updates=[
            update(1, "a", "remove"),
            update(2, "c", reg_date="1/1/2025", county_id=3),
        ],
        ballot_records=[
            make_ballot(1, "c"),
            make_ballot(2, "a", election="run_20250610"),
        ],
        voter_id_links=[
            {"old_voter_id": "a", "new_voter_id": new_id} for new_id in "bc"
        ],
    )
    columns = (
        "person_id",
        "voter_id",
        "county_id",
        "registrations",
        "n_eligible",
        "n_voted",
    )
    for _ in range(2):
        feeds.refresh_current_scores(spark, data_dir, output=output)
        published_df = PublishedTable(spark, output).read()
        assert collect_sorted_tuples(published_df, *columns) == [
            ("a", "c", 3, 2, 16, 2)
        ]


def test_update_cutoff_is_end_of_election_day(spark, tmp_path):
    data_dir = warehouse(
        tmp_path,
        voter_file=[voter(1, voter_id="left"), voter(2, voter_id="stays")],
        roll_updates=[
            update(1, "left", "remove", hour=47),
            update(2, "stays", "remove", hour=48),
        ],
        ballot_records=[
            make_ballot(1, "left"),
            make_ballot(2, "stays"),
            make_ballot(3, "stays", "R", hour=1),
        ],
    )
    rolls_df = feeds.rebuild_election_day_rolls(spark, data_dir).where(
        "election = 'mun_20250513'"
    )
    rows = collect_sorted_tuples(rolls_df, "voter_id", "on_roll", "voted", "party")
    assert rows == [("left", False, True, None), ("stays", True, False, "AMBER")]


def test_vote_training_set_includes_every_record(spark, tmp_path):
    duplicate_id_rows = [voter(n, voter_id="same", **{LATE: "Y"}) for n in range(30)]
    null_id_rows = [voter(n, voter_id=None) for n in range(30, 50)]
    lost_upload_rows = [voter(n, county_id=2) for n in range(50, 57)]
    data_dir = warehouse(
        tmp_path, voter_file=duplicate_id_rows + null_id_rows + lost_upload_rows
    )
    voters_df = read_table(spark, data_dir, "voter_file")
    features_df = regression.build_vote_features(
        voters_df, ROLL, SPEC.calendar[-1], GENERAL
    )
    rows = collect_sorted_tuples(
        regression.build_vote_training_set(features_df),
        "label",
        "lost_upload",
        "weight",
    )
    assert rows == [(0, 0, 20), (0, 4, 7), (1, 0, 30)]


def test_forecast_from_2022_beats_flat_rate_baseline_in_2024(spark, sample_dir):
    election_date = ROLL.calendar[-1].held_on
    forecast_df = targeting.forecast_precinct_turnout(
        spark, sample_dir, spec=replace(ROLL.before(election_date), today=election_date)
    )
    records = sorted(
        brute_force.read_table_rows(sample_dir, "voter_file"),
        key=itemgetter("record_id"),
    )
    registered, votes = Counter(), Counter()
    for row in {row["voter_id"] or row["record_id"]: row for row in records}.values():
        if (
            brute_force.parse_date(row["reg_date"], "%m/%d/%Y") or date.max
        ) <= election_date:
            registered[row["county_id"], row["precinct"]] += 1
            votes[row["county_id"], row["precinct"]] += row[LATEST] in ROLL.voted_values
    rows = {row[:2]: row[2:] for row in collect_sorted_tuples(forecast_df)}
    assert {precinct: row[0] for precinct, row in rows.items()} == registered
    flat_rate = sum(row[1] for row in rows.values()) / registered.total()
    forecast_error = sum(
        (rows[precinct][1] - votes[precinct]) ** 2 for precinct in rows
    )
    assert forecast_error < sum(
        (flat_rate * registered[p] - votes[p]) ** 2 for p in rows
    )
