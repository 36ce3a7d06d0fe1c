"""Test that date parsing is strict and consistent between Spark and Python."""

from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollscore.functions.dates import US_DATE, DateFormat, to_utc_date
from rollscore.sources.parameters import create_local_df
from tests.brute_force import parse_date

CASES = {
    "%m/%d/%Y": {
        "1/2/1980": date(1980, 1, 2),
        "01/02/1980": date(1980, 1, 2),
        "2/29/2000": date(2000, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "1/1/0001": date(1, 1, 1),
        "12/31/9999": date(9999, 12, 31),
        **dict.fromkeys(
            ["2/29/1900", "02/30/1980", "0/1/1980", "13/1/1980", "1/1/0000"]
        ),
        **dict.fromkeys(["1/2/80", "1/2/19800", "001/2/1980", "1/2/+1980", "1/2/١٩٨٠"]),
        **dict.fromkeys(
            ["", "null", "1/2/1980 ", " 1/2/1980", "1/2/1980\n", "1980-01-02"]
        ),
    },
    "%Y-%m-%d": {
        "1980-1-2": date(1980, 1, 2),
        **dict.fromkeys(["1980", "1980-01", "1980-01-02T00:00", "-1980-01-02"]),
    },
    "%d-%b-%y": {
        "2-jAN-68": date(2068, 1, 2),
        "02-Jan-69": date(1969, 1, 2),
        "29-Feb-00": date(2000, 2, 29),
        "29-Feb-72": date(1972, 2, 29),
        **dict.fromkeys(["29-Feb-69", "2-January-69", "2-Jan-1969", "2-ſep-69"]),
    },
    "%Y": {"1999": date(1999, 1, 1), **dict.fromkeys(["99", "0000", "1999 "])},
    "%Y%m%d": {"19801102": date(1980, 11, 2), "19801302": None},
    "%B %d, %Y": {"may 5, 2001": date(2001, 5, 5), "May  5, 2001": None},
    "%d.%m.%Y %H:%M": {"2.1.1980 23:59": date(1980, 1, 2), "2x1x1980 23:59": None},
    "%Y-%j": {
        "2024-366": date(2024, 12, 31),
        "2024-5": date(2024, 1, 5),
        **dict.fromkeys(["2023-366", "2024-000", "9999-366"]),
    },
    "%Y %U %w": {
        "2024 42 2": date(2024, 10, 22),
        **dict.fromkeys(["2024 00 0", "2024 53 0"]),
    },
    "%x": {
        "10/22/24": date(2024, 10, 22),
        "1/2/69": date(1969, 1, 2),
        "1/2/1969": None,
    },
    "%c": {
        "Wed Oct  2 10:00:00 2024": date(2024, 10, 2),
        "Wed Oct  2 25:00:00 2024": None,
    },
}


def parsed(spark, date_format, texts):
    df = create_local_df(spark, zip(texts), "`a.text` string")
    return dict(df.select("`a.text`", date_format.parse("a.text")).collect())


@pytest.mark.parametrize("pattern", CASES)
def test_parsing_requires_full_match_and_valid_date(spark, pattern):
    date_format = DateFormat(pattern)
    expected = CASES[pattern]
    assert {text: date_format.read(text) for text in expected} == expected
    assert parsed(spark, date_format, [*expected, None]) == {**expected, None: None}


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.from_regex(r"[ 01]?[0-9]/[0-3]?[0-9]/[0-9]{3,5}", fullmatch=True),
        min_size=40,
    )
)
def test_spark_agrees_with_the_standard_library(spark, texts):
    assert parsed(spark, US_DATE, texts) == {
        t: parse_date(t, US_DATE.pattern) for t in texts
    }


@pytest.mark.parametrize(
    "pattern", ["%y%j", "%Y %U %w", "%Y-%W-%u", "%A, week %W of %Y", "%c"]
)
def test_dates_round_trip_over_28_year_calendar_cycle(spark, pattern):
    date_format = DateFormat(pattern)
    days = (date(2000, 1, 1) + timedelta(offset) for offset in range(28 * 366))
    expected = {day.strftime(pattern): day for day in days}
    assert {text: date_format.read(text) for text in expected} == expected
    assert parsed(spark, date_format, expected) == expected


@given(st.dates())
def test_us_date_round_trips(day):
    assert US_DATE.read(US_DATE.write(day)) == day


@pytest.mark.parametrize(
    "pattern", ["%Q", "%Y-%", "%Y/%y", "%m %b", "%Y %U", "%Y %j %d"]
)
def test_rejects_invalid_format(pattern):
    with pytest.raises(ValueError, match="date format"):
        DateFormat(pattern)


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [datetime(2025, 1, 1), datetime(1969, 12, 31, 23, 59, 59, 999_999)]
    rows = [[ts.replace(tzinfo=timezone.utc)] for ts in timestamps]
    days = (
        create_local_df(spark, rows, "at timestamp").select(to_utc_date("at")).collect()
    )
    assert [day for (day,) in days] == [ts.date() for ts in timestamps]
