"""Series, statistics and sequence jobs on a few made-up readings, with results worked out by hand.

The readings cross a year's end and hold an exact repeat, two ids at one instant, a
reading without values, values equal to the limits and a gap of a day.
"""

import datetime as dt
import tempfile

import pandas as pd
import pytest

from aqlake.plans import site_sequences, site_series
from aqlake.schemas import MEASURES

READINGS = [
    # id, time, site, nox, no2, pm10
    (1, "2020-12-31 22:10:00", 1, 50, 210, 60),
    (2, "2020-12-31 23:50:00", 1, 70, 190, 40),
    (3, "2020-12-31 23:50:00", 1, 70, 230, None),
    (4, "2021-01-01 00:00:00", 1, 30, 200, 50),
    (4, "2021-01-01 00:00:00", 1, 30, 200, 50),
    (5, "2021-01-01 02:30:00", 1, None, None, None),
    (6, "2021-01-01 04:00:00", 1, 70, 100, None),
    (7, "2021-01-02 06:00:00", 1, 20, 104, 51),
    (8, "2021-01-02 04:59:59", 2, 5, None, 10),
    (9, "2021-01-02 05:00:00", 2, 5, 7, None),
    (10, "2021-01-02 07:00:00", 3, None, 9, None),
    (11, "2021-01-02 07:00:00", 3, None, 9, None),
]

OLD_YEAR, NEW_YEAR, SECOND = dt.date(2020, 12, 31), dt.date(2021, 1, 1), dt.date(2021, 1, 2)


def at(day: dt.date, hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, minute, second)


@pytest.fixture(scope="module")
def folder():
    root = tempfile.mkdtemp(prefix="aqlake-series-")
    rows = [{"object_id2": i, "date_time": f"{time}+00:00", "site_id": site, "object_id": None,
             **dict.fromkeys(MEASURES), "nox": nox, "no2": no2, "pm10": pm10}
            for i, time, site, nox, no2, pm10 in READINGS]
    raw = pd.DataFrame(rows, columns=["object_id2", "date_time", "site_id", "object_id", *MEASURES])
    raw.astype({name: "float64" for name in ("object_id", *MEASURES)}).to_parquet(f"{root}/raw_readings.parquet", index=False)
    return root


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def expect(df, columns, rows):
    assert rows_of(df, *columns.split()) == sorted(rows, key=str)


def test_daily_summary_ends_days_at_midnight(spark, folder):
    expect(site_series.daily_site_summary(spark, folder),
           "site_id day readings no2_count no2_min no2_max no2_mean pm10_mean",
           [(1, OLD_YEAR, 3, 3, 190.0, 230.0, 210.0, 50.0), (1, NEW_YEAR, 3, 2, 100.0, 200.0, 150.0, 50.0),
            (1, SECOND, 1, 1, 104.0, 104.0, 104.0, 51.0), (2, SECOND, 2, 1, 7.0, 7.0, 7.0, 10.0),
            (3, SECOND, 2, 2, 9.0, 9.0, 9.0, None)])


def test_values_equal_to_a_limit_do_not_exceed_it(spark, folder):
    expect(site_series.no2_hourly_exceedances(spark, folder), "site_id year hours_measured exceedance_hours",
           [(1, 2020, 2, 2), (1, 2021, 3, 0), (2, 2021, 1, 0), (3, 2021, 1, 0)])
    expect(site_series.pm10_daily_exceedances(spark, folder), "site_id year days_measured exceedance_days",
           [(1, 2020, 1, 0), (1, 2021, 2, 1), (2, 2021, 1, 0)])


def test_profiles_by_hour_and_weekday(spark, folder):
    expect(site_series.diurnal_profile(spark, folder), "site_id hour readings mean_no2",
           [(1, 22, 1, 210.0), (1, 23, 2, 210.0), (1, 0, 1, 200.0), (1, 2, 1, None), (1, 4, 1, 100.0),
            (1, 6, 1, 104.0), (2, 4, 1, None), (2, 5, 1, 7.0), (3, 7, 2, 9.0)])
    # 31 December 2020 was a Thursday.
    expect(site_series.weekday_hour_profile(spark, folder).where("site_id = 1"), "weekday hour readings",
           [(4, 22, 1), (4, 23, 2), (5, 0, 1), (5, 2, 1), (5, 4, 1), (6, 6, 1)])


def test_buckets_days_and_months(spark, folder):
    expect(site_series.resample_site_means(spark, folder), "site_id bucket_start readings mean_no2 mean_pm10",
           [(1, at(OLD_YEAR, 18), 3, 210.0, 50.0), (1, at(NEW_YEAR, 0), 3, 150.0, 50.0),
            (1, at(SECOND, 6), 1, 104.0, 51.0), (2, at(SECOND, 0), 2, 7.0, 10.0), (3, at(SECOND, 6), 2, 9.0, None)])
    expect(site_series.sites_reporting_per_day(spark, folder), "day sites readings",
           [(OLD_YEAR, 1, 3), (NEW_YEAR, 1, 3), (SECOND, 3, 5)])
    expect(site_series.data_completeness(spark, folder), "site_id year month hours_in_month hours_reported",
           [(1, 2020, 12, 744, 2), (1, 2021, 1, 744, 4), (2, 2021, 1, 744, 2), (3, 2021, 1, 744, 1)])
    expect(site_series.site_year_pivot(spark, folder), "site_id y2019 y2020 y2021",
           [(1, None, 210.0, 404 / 3), (2, None, None, 7.0), (3, None, None, 9.0)])


def test_changes_since_the_previous_reading(spark, folder):
    expect(site_sequences.reading_deltas(spark, folder), "reading_id prev_reading_id gap_seconds no2_change",
           [(1, None, None, None), (2, 1, 6000, -20.0), (3, 2, 0, 40.0), (4, 3, 600, -30.0), (5, 4, 9000, None),
            (6, 5, 5400, None), (7, 6, 93600, 4.0), (8, None, None, None), (9, 8, 1, None),
            (10, None, None, None), (11, 10, 0, 0.0)])


def test_gaps_episodes_and_filled_hours(spark, folder):
    gap = (1, at(NEW_YEAR, 5), at(SECOND, 6), 25)
    for least, found in ((24, [gap]), (25, [gap]), (26, [])):
        expect(site_sequences.reporting_gaps(spark, folder, least), "site_id gap_start gap_end missing_hours", found)
    expect(site_sequences.exceedance_episodes(spark, folder), "site_id start_hour end_hour hours peak",
           [(1, at(OLD_YEAR, 22), at(NEW_YEAR, 0), 3, 210.0), (1, at(SECOND, 6), at(SECOND, 6), 1, 104.0)])
    expect(site_sequences.gap_filled_hourly(spark, folder).where("site_id = 1"), "hour_start no2 filled",
           [(at(OLD_YEAR, 22), 210.0, False), (at(OLD_YEAR, 23), 210.0, False), (at(NEW_YEAR, 0), 200.0, False),
            (at(NEW_YEAR, 1), 175.0, True), (at(NEW_YEAR, 2), 150.0, True), (at(NEW_YEAR, 3), 125.0, True),
            (at(NEW_YEAR, 4), 100.0, False), (at(SECOND, 6), 104.0, False)])


def test_an_hour_behind_is_not_late(spark, folder):
    expect(site_sequences.late_arrivals(spark, folder), "object_id2 site_id event_time max_seen lateness_seconds",
           [(8, 2, at(SECOND, 4, 59, 59), at(SECOND, 6), 3601)])


def test_trailing_means_leave_out_the_window_start(spark, folder):
    expect(site_sequences.rolling_24h_means(spark, folder), "reading_id values_24h no2_24h_mean",
           [(1, 1, 210.0), (2, 3, 210.0), (3, 3, 210.0), (4, 4, 207.5), (6, 5, 186.0), (7, 1, 104.0),
            (9, 1, 7.0), (10, 2, 9.0), (11, 2, 9.0)])
    for hours, found in ((26, (1, 104.0)), (27, (2, 102.0))):  # reading 6 is exactly 26 hours older
        expect(site_sequences.rolling_24h_means(spark, folder, hours).where("reading_id = 7"), "values_24h no2_24h_mean", [found])
