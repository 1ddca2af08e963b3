from datetime import date, datetime

from pyspark.sql.functions import lit

from millrace.functions import clock

# DST starts on this date in the session time zone, skipping from 02:00 to 03:00.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def test_seconds_between_uses_wall_clock_time(table):
    df = table(
        [(DST_GAP_TIME, datetime(2024, 3, 10, 3, 10))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    durations_df = df.select(
        clock.seconds_between("a", "b"), clock.seconds_between("b", "a")
    )
    assert tuple(durations_df.first()) == (2_400, -2_400)


def test_epoch_seconds_round_trip(table):
    timestamps = [
        DST_GAP_TIME,
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(9999, 1, 1),
    ]
    df = table([(timestamp,) for timestamp in timestamps], "t timestamp_ntz")
    round_trip_df = df.select(clock.from_epoch_seconds(clock.to_epoch_seconds("t")))
    assert [row[0] for row in round_trip_df.collect()] == timestamps


def test_epoch_year_uses_utc(table):
    df = table([(-1,), (0,), (1_514_764_799,), (1_514_764_800,), (None,)], "s long")
    years = [row[0] for row in df.select(clock.epoch_year("s")).collect()]
    assert years == [1969, 1970, 2017, 2018, None]


def test_hours_of_month_ignores_dst(spark):
    hours = (
        spark.range(1).select(clock.hours_of_month(lit(date(2024, 3, 1)))).first()[0]
    )
    assert len(set(hours)) == 31 * 24
    assert DST_GAP_TIME.replace(minute=0) in hours


def test_calendar_date_returns_null_for_invalid_dates(table):
    date_parts = [
        (2020, 2, 29),
        (2021, 2, 29),
        (2020, 0, 1),
        (0, 1, 1),
        (10_000, 1, 1),
        (None, 1, 1),
    ]
    df = table(date_parts, "y int, m int, d int").select(
        clock.calendar_date("y", "m", "d")
    )
    assert [row[0] for row in df.collect()] == [date(2020, 2, 29)] + [None] * 5
