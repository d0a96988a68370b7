from datetime import date

from balcao import Period
from balcao.functions.dates import truncate_to_hour, in_period, parse_utc, weekday_name
from balcao.vocabulary import WEEKDAYS
from tests.support.frames import evaluate
from tests.support.shop import parse_timestamp


def test_parse_utc_converts_iso_timestamps_to_utc(spark):
    cases = {
        "2026-01-05": "2026-01-05 00:00:00",
        "  2026-01-05 14:30:00 ": "2026-01-05 14:30:00",
        "2026-01-05T14:30:00.25": "2026-01-05 14:30:00.250",
        "2026-01-05T14:30:00Z": "2026-01-05 14:30:00",
        "2026-01-05T23:30:00-03:00": "2026-01-06 02:30:00",
        "2026-01-05 01:00:00.5+05:30": "2026-01-04 19:30:00.500",
        # This time falls in a daylight saving gap in the session time zone.
        "2018-11-04 00:30:00": "2018-11-04 00:30:00",
    }
    parsed = evaluate(spark, parse_utc("text"), "text string", zip(cases))
    assert parsed == [parse_timestamp(expected) for expected in cases.values()]


def test_parse_utc_returns_null_for_invalid_input(spark):
    inputs = [
        None,
        "",
        "ontem",
        "05/01/2026",
        "2026",
        "2026-1-5",
        "2026-02-30",
        "2026-01-05 14:30",
        "2026-01-05 24:00:00",
        "2026-01-05Z",
        "2026-01-05\n",
        "2026-01-05 14:30:00+25:00",
    ]
    assert evaluate(spark, parse_utc("text"), "text string", zip(inputs)) == len(
        inputs
    ) * [None]


def test_weekday_names_start_on_sunday(spark):
    days = [date(2025, 12, day) for day in range(14, 21)]
    assert evaluate(
        spark, weekday_name("day", WEEKDAYS), "day date", zip(days)
    ) == list(WEEKDAYS)


def test_truncate_to_hour_ignores_session_time_zone(spark):
    rows = zip(
        [
            parse_timestamp("2018-11-04 00:59:59.999999"),
            parse_timestamp("2025-12-31 23:00:00"),
        ]
    )
    truncated = evaluate(spark, truncate_to_hour("time"), "time timestamp_ntz", rows)
    assert truncated == [
        parse_timestamp("2018-11-04 00:00:00"),
        parse_timestamp("2025-12-31 23:00:00"),
    ]


def test_in_period_includes_both_bounds(spark):
    period = Period(date(2026, 1, 2), date(2026, 1, 3))
    days = range(1, 5)
    rows = [(date(2026, 1, day),) for day in days]
    assert evaluate(spark, in_period("day", period), "day date", rows) == [
        False,
        True,
        True,
        False,
    ]
