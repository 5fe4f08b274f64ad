from datetime import date, datetime
from functools import partial

import pytest

from coverbook.functions.times import completed_years, parse_day, parse_instant, utc_day
from coverbook.periods import shift_months
from coverbook.schemas import DATE
from tests.support.awkward import INVALID_TIMESTAMPS
from tests.support.expressions import evaluate_expression
from tests.support.settings import settings


@pytest.mark.parametrize("parser_policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
@pytest.mark.parametrize("parse", [parse_day, parse_instant])
def test_invalid_or_malformed_timestamps_parse_to_null(spark, parse, parser_policy):
    texts = [
        *INVALID_TIMESTAMPS,
        "2017-3-1 1:00:00",
        "2017-13-01 10:00:00",
        "2017-03-01 10:00:60",
    ]
    with settings(spark, {"spark.sql.legacy.timeParserPolicy": parser_policy}):
        assert evaluate_expression(spark, parse, texts) == dict.fromkeys(texts)


def test_parse_day_extracts_date_from_timestamp(spark):
    expected = {
        "2016-02-29 23:59:59": date(2016, 2, 29),
        "9999-12-31 00:00:00": date.max,
    }
    assert evaluate_expression(spark, parse_day, expected) == expected


def test_timestamps_use_utc_regardless_of_session_time_zone(spark):
    # In Los Angeles, this local time is in the DST gap, and the UTC instant is on the previous day.
    text = "2017-03-12 02:30:00"
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert evaluate_expression(spark, parse_instant, [text])[text] == datetime(
            2017, 3, 12, 2, 30
        )
        days = evaluate_expression(
            spark, lambda value: utc_day(parse_instant(value)), [text]
        )
        assert days[text] == date(2017, 3, 12)


def test_age_increments_on_birthday(spark):
    expected = {
        date(1988, 1, 2): 30,
        date(1988, 1, 3): 29,
        date(2018, 1, 2): 0,
        date(2018, 1, 3): None,
        None: None,
    }
    compute_age = partial(completed_years, on=date(2018, 1, 2))
    assert evaluate_expression(spark, compute_age, expected, DATE) == expected


def test_shift_months_preserves_month_end():
    assert shift_months(date(2017, 6, 30), 6) == date(2017, 12, 31)
    assert shift_months(date(2017, 8, 30), -6) == date(2017, 2, 28)
    assert shift_months(date(2017, 1, 15), -1) == date(2016, 12, 15)
