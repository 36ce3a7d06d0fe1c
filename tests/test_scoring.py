"""Test the scoring rules on tables small enough to verify by hand or by brute force."""

import random
from dataclasses import replace
from datetime import date, timedelta

import pytest

from rollscore import (
    Calendar,
    DateFormat,
    Grouping,
    ScoringSpec,
    impute_rates,
    impute_scores,
    score,
    score_sheet,
)
from rollscore.functions.sql_text import quote_all
from rollscore.operators import scoring
from rollscore.operators.long_history import score_ballots
from rollscore.sources.parameters import create_local_df
from tests import brute_force, made_up
from tests.compare import collect_by_key, collect_sorted_tuples

SPEC = ScoringSpec(
    calendar=Calendar.from_dates(
        {"late": date(2022, 11, 8), "early": date(2020, 11, 3)}
    ),
    voted_values=("Y",),
    today=date(2025, 7, 1),
)


def create_string_df(spark, columns, rows):
    return create_local_df(
        spark, rows, ", ".join(f"{name} string" for name in quote_all(columns))
    )


def build_score_sheet(spark, spec=SPEC, **voters):
    """Score voters given as id=(registration date, "early" vote code, "late" vote code)."""
    rows = [(None, voter_id, "A", *values) for voter_id, values in voters.items()]
    return collect_by_key(
        score_sheet(create_string_df(spark, spec.columns, rows), spec), spec.id_column
    )


def cleaned(rows):
    return {
        voter_id: (row["early_cleaned"], row["late_cleaned"])
        for voter_id, row in rows.items()
    }


def test_low_turnout_elections_weigh_more_and_scores_are_normalized_by_cohort(spark):
    rows = build_score_sheet(
        spark,
        both=("1/1/2000", "Y", "Y"),
        only_late=("1/1/2000", "N", "Y"),
        newcomer=("1/1/2000", None, "Y"),
        never=("1/1/2000", "null", None),
    )
    assert rows["only_late"] == {
        "dob": None,
        "voter_id": "only_late",
        "party": "A",
        "reg_date": "1/1/2000",
        "early": "N",
        "late": "Y",
        "year_of_birth": "2007",
        "effective_reg_date": "11/03/2020",
        "early_cleaned": 0,
        "late_cleaned": 1,
        "early_weighted": 0.0,
        "late_weighted": 0.25,
        "weighted_turnout": 0.25,
        "normalized_turnout": 0.25,
    }
    assert (rows["both"]["early_weighted"], rows["both"]["normalized_turnout"]) == (
        0.75,
        1,
    )
    assert rows["newcomer"]["normalized_turnout"] == 1
    assert rows["never"]["effective_reg_date"] == "07/01/2025"
    assert rows["never"]["normalized_turnout"] is None


def test_eligibility_starts_at_registration_or_first_history_record(spark):
    rows = build_score_sheet(
        spark,
        on_the_day=("11/8/2022", None, None),
        a_day_late=("11/9/2022", None, None),
        moved=("1/1/2024", "", "y"),
        unreadable=("unknown", "Y", "Y"),
        missing=(None, "Y", "Y"),
    )
    assert cleaned(rows) == {
        "on_the_day": (None, 0),
        "a_day_late": (None, None),
        "moved": (0, 0),
        "unreadable": (None, None),
        "missing": (None, None),
    }


def test_missing_iso_registration_date_falls_back_to_vote_history(spark):
    spec = replace(SPEC, reg_date_format=DateFormat("%Y-%m-%d"))
    rows = build_score_sheet(
        spark, spec, missing=("null", None, "Y"), unreadable=("", None, "Y")
    )
    assert cleaned(rows) == {"missing": (None, 1), "unreadable": (None, None)}
    assert rows["missing"]["effective_reg_date"] == "2022-11-08"


def test_year_only_registration_format_groups_cohorts_by_year(spark):
    calendar = Calendar.from_dates(
        {"early": date(2020, 3, 3), "late": date(2020, 11, 3)}
    )
    spec = replace(SPEC, calendar=calendar, reg_date_format=DateFormat("%Y"))
    rows = build_score_sheet(
        spark,
        spec,
        both=("2024", "Y", "Y"),
        one=("2024", None, "Y"),
        no=("2000", "", ""),
    )
    assert cleaned(rows)["one"] == (0, 1)
    assert rows["one"]["effective_reg_date"] == "2020"
    assert rows["one"]["normalized_turnout"] == pytest.approx(1 / 3)


def test_null_voted_value_counts_only_when_eligible(spark):
    spec = replace(SPEC, voted_values=(None,))
    rows = build_score_sheet(
        spark, spec, blank=("1/1/2021", None, None), text=("1/1/2000", "null", "Y")
    )
    assert cleaned(rows) == {"blank": (None, 1), "text": (0, 0)}
    assert rows["blank"]["weighted_turnout"] == 0.5


def test_column_names_and_values_are_escaped_in_sql(spark):
    vote_code = "it's ${env:HOME} \\"
    election_columns = ["vh.a `b`", "n_eligible"]
    calendar = Calendar.from_dates(dict(zip(election_columns, SPEC.calendar.dates)))
    spec = replace(
        SPEC,
        calendar=calendar,
        voted_values=(vote_code,),
        reg_date_column="registered_on",
    )
    rows = build_score_sheet(
        spark,
        spec,
        voter=("1/1/2000", vote_code, vote_code),
        other=("1/1/2000", "N", "N"),
    )
    assert (rows["voter"]["registered_on"], rows["voter"]["n_eligible"]) == (
        "1/1/2000",
        vote_code,
    )
    assert [rows["voter"][f"{name}_weighted"] for name in election_columns] == [
        0.5,
        0.5,
    ]


def test_non_string_columns_are_read_as_strings(spark):
    iso_format = DateFormat("%Y-%m-%d")
    spec = replace(
        SPEC, voted_values=("1",), dob_format=iso_format, reg_date_format=iso_format
    )
    rows = [
        (date(1970, 3, 4), vote, "A", date(2021, 1, 1), None, vote) for vote in (0, 1)
    ]
    schema = "dob date, voter_id int, party string, reg_date date, early int, late int"
    scored_df = score_sheet(create_local_df(spark, rows, schema), spec)
    assert collect_sorted_tuples(scored_df, "year_of_birth", "late_weighted") == [
        ("1970", 0),
        ("1970", 0.5),
    ]


def test_empty_calendar_yields_null_normalized_turnout(spark):
    row = build_score_sheet(spark, SPEC.with_calendar(Calendar()), voter=("1/1/2000",))[
        "voter"
    ]
    assert (row["weighted_turnout"], row["normalized_turnout"]) == (0, None)


def test_custom_cohort_column_groups_nulls_together(spark):
    rows = [
        (None, "1", None, "1/1/2000", "Y", "Y"),
        (None, "2", None, "1/1/2000", "Y", "N"),
        (None, "3", "A", "1/1/2000", "N", "Y"),
        (None, "4", "B", "1/1/2000", "N", "N"),
    ]
    scored_df = score(
        create_string_df(spark, SPEC.columns, rows), SPEC, cohort=Grouping("party")
    )
    scores = collect_sorted_tuples(scored_df, "voter_id", "normalized_turnout")
    assert scores == [("1", 1), ("2", 0.5), ("3", 1), ("4", None)]


def test_party_filter_applies_to_scores_and_weights(spark):
    votes = {"1": ("A", "Y"), "2": ("A", "N"), "3": ("a", "N"), "4": (None, "N")}
    rows = [
        (None, voter_id, party, "1/1/2000", vote, None)
        for voter_id, (party, vote) in votes.items()
    ]
    scored_df = score(
        create_string_df(spark, SPEC.columns, rows), replace(SPEC, parties=("A",))
    )
    assert collect_sorted_tuples(scored_df, "voter_id", "weighted_turnout") == [
        ("1", 0.5),
        ("2", 0),
    ]


@pytest.mark.parametrize("elections", [63, 130])
def test_wide_and_long_formats_match_brute_force_on_large_calendar(spark, elections):
    rng = random.Random(elections)
    dates = {
        f"e{i}": date(1990, 1, 1) + timedelta(90 * (i // 2)) for i in range(elections)
    }
    spec = SPEC.with_calendar(Calendar.from_dates(dates))
    voters = []
    for record_id in range(elections + 1):
        votes = {
            name: rng.choice(["Y", "N", None])
            for name in spec.calendar.names[record_id:]
        }
        reg_date = rng.choice(["1/1/1980", "1/1/1999", "1/1/2024", "1/1/2024", "?"])
        voters.append(made_up.voter(record_id, reg_date=reg_date, **votes))
    ballots = [
        made_up.make_ballot(0, voter["voter_id"], voter[name], election=name)
        for voter in voters
        for name in dates.keys() & voter.keys()
    ]

    columns = (
        "voter_id",
        "n_eligible",
        "n_voted",
        "weighted_turnout",
        "normalized_turnout",
    )
    expected = [tuple(map(row.get, columns)) for row in brute_force.score(voters, spec)]
    wide_df = create_string_df(
        spark, spec.columns, [list(map(v.get, spec.columns)) for v in voters]
    )
    assert (
        collect_sorted_tuples(score(wide_df.repartition(3), spec), *columns) == expected
    )
    long_df = spark.createDataFrame(made_up.table("ballot_records", ballots))
    assert (
        collect_sorted_tuples(score_ballots(wide_df, long_df, spec), *columns)
        == expected
    )


def test_registration_cutoff_is_start_of_election_day(spark):
    rows = build_score_sheet(
        spark,
        replace(SPEC, reg_date_format=DateFormat("%c")),
        midnight=("Tue Nov  3 00:00:00 2020", None, None),
        morning=("Tue Nov  3 10:00:00 2020", None, None),
        recorded=("Tue Nov  3 10:00:00 2020", "Y", None),
    )
    assert cleaned(rows) == {
        "midnight": (0, 0),
        "morning": (None, 0),
        "recorded": (1, 0),
    }
    assert rows["recorded"]["effective_reg_date"] == "Tue Nov  3 00:00:00 2020"


def test_empty_party_list_keeps_all_voters_and_logs_warning(spark, caplog):
    assert (
        len(
            build_score_sheet(
                spark, replace(SPEC, parties=()), one=("1/1/2000", "Y", "Y")
            )
        )
        == 1
    )
    assert "the party list is empty" in caplog.text


def test_profile_preaggregation_does_not_change_scores(spark, monkeypatch):
    voters = {
        f"v{n}": (f"1/1/{2018 + n % 5}", "YN"[n % 2], "YYN"[n % 3]) for n in range(40)
    }
    expected = build_score_sheet(spark, **voters)
    monkeypatch.setattr(scoring, "MAX_PROFILES", 0)
    assert build_score_sheet(spark, **voters) == expected


@pytest.mark.parametrize("impute", [impute_rates, impute_scores])
def test_imputation_preserves_input_columns_with_colliding_names(spark, impute):
    spec = replace(SPEC, party_column="side")
    colliding_columns = ["alpha", "beta", "party", "recent"]
    rows = [(None, "1", "A", "1/1/2000", "Y", "N", *colliding_columns)]
    imputed_df, _ = impute(
        create_string_df(spark, [*spec.columns, *colliding_columns], rows), spec
    )
    assert collect_sorted_tuples(imputed_df, *colliding_columns) == [
        tuple(colliding_columns)
    ]
    assert not [name for name in imputed_df.columns if name.startswith("_")]
