from datetime import date, datetime

import pytest

from tests.support import assert_rows_equal
from watchgrain.functions import dates
from watchgrain.functions.dates import DayRange


def test_day_range_is_inclusive_and_spans_months(spark):
    day_range = DayRange.parse("20220429", "20220502")
    expected = [
        date(2022, 4, 29),
        date(2022, 4, 30),
        date(2022, 5, 1),
        date(2022, 5, 2),
    ]
    assert (len(day_range), day_range.days()) == (4, expected)
    assert_rows_equal(day_range.calendar(spark), zip(expected))
    assert len(DayRange.parse("20220401", "20220401")) == 1
    assert len(DayRange.of_month("202402")) == 29


def test_day_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before the start"):
        DayRange.parse("20220502", "20220429")


@pytest.mark.parametrize(
    "text", ["20220431", "2022041", "2022-04-01", "20220401\n", "２０２２０４０１", ""]
)
def test_parse_day_rejects_invalid_input(text):
    with pytest.raises(ValueError, match="not a valid"):
        dates.parse_day(text)


@pytest.mark.parametrize("text", ["202213", "202200", "20226", "2022-06"])
def test_parse_month_rejects_invalid_input(text):
    with pytest.raises(ValueError, match="not a valid"):
        dates.parse_month(text)


def test_month_arithmetic_crosses_year_boundaries(spark):
    shifted = [dates.shift_month("202201", offset) for offset in (-1, 11, 12)]
    assert shifted == ["202112", "202212", "202301"]
    months_df = spark.createDataFrame([("202112",)], "year_month string")
    assert_rows_equal(
        months_df.select(dates.add_months("year_month", 1)), [("202201",)]
    )


def test_timestamp_ntz_conversions_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_timestamp = datetime(2022, 3, 13, 2, 30, 0, 1)
    timestamps = [
        dst_gap_timestamp,
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime(9999, 1, 1),
    ]
    df = spark.createDataFrame(list(zip(timestamps)), "at timestamp_ntz")
    micros = dates.timestamp_ntz_to_micros("at")
    expected = [
        ((ts - datetime(1970, 1, 1)) // datetime.resolution, ts) for ts in timestamps
    ]
    assert_rows_equal(
        df.select(micros, dates.micros_to_timestamp_ntz(micros)), expected
    )
