"""Edge cases on a hand-made data folder, with results worked out by hand."""

import datetime as dt
import tempfile

import pandas as pd
import pytest

from aqlake.plans import area_queries, inputs, loads, quality, station_history, station_queries
from aqlake.plans.file_reports import reports_from_files
from tests.handmade import write_folder


@pytest.fixture(scope="module")
def folder():
    return write_folder(tempfile.mkdtemp(prefix="aqlake-handmade-"))


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_clean_keeps_both_period_ends_and_drops_bad_rows(spark, folder):
    ids = sorted(r.reading_id for r in inputs.clean_readings(spark, folder).collect())
    assert ids == [2, 3, 4, 5, 6, 7, 8, 9, 10, 13]


def test_clean_applies_offsets_and_nulls_nan(spark, folder):
    rows = {r.reading_id: r for r in inputs.clean_readings(spark, folder).collect()}
    assert rows[6].date_time == ts("2022-03-02 08:00:00")
    assert rows[5].no2 is None
    assert rows[2].vpm2_5 is None


def test_rejects_complement_clean(spark, folder):
    rejects = {r.object_id2: r.reason for r in quality.clean_rejects(spark, folder).collect()}
    assert rejects == {1: "out_of_range", 11: "no_site", 12: "bad_time", 14: "out_of_range",
                       15: "bad_time"}
    clean = {r.reading_id for r in inputs.clean_readings(spark, folder).collect()}
    assert not clean & set(rejects)
    assert clean | set(rejects) == set(range(1, 16))


def test_boundaries_match_listed_names(spark, folder):
    rows = {r.constituency_id: r for r in area_queries.load_boundaries(spark, folder).collect()}
    assert set(rows) == {1, 2}
    assert len(rows[1].geometry) == 1 and len(rows[1].geometry[0]) == 2
    assert len(rows[2].geometry) == 2


def test_assign_stations_strictly_inside(spark, folder):
    got = {(r.site_id, r.constituency_id) for r in area_queries.assign_stations(spark, folder).collect()}
    assert got == {(1, 1), (2, 1), (3, 2), (4, 2)}


def test_unassigned_reasons(spark, folder):
    got = {r.site_id: r.reason for r in quality.unassigned_stations(spark, folder).collect()}
    assert got == {5: "on_boundary", 6: "outside", 7: "outside", 8: "on_boundary",
                   9: "outside", 10: "missing_coordinate"}


def test_peak_keeps_ties_from_other_years(spark, folder):
    got = sorted((r.date_time, r.station_name, r.nox)
                 for r in station_queries.peak_reading(spark, folder).collect())
    assert got == [(ts("2021-12-05 08:00:00"), "Temple Way", 500.0),
                   (ts("2022-03-01 08:00:00"), "Temple Way", 500.0),
                   (ts("2022-03-02 08:00:00"), "St Anne's", 500.0)]


def test_rush_hour_means(spark, folder):
    got = {r.station_name: (r.mean_pm2_5, r.mean_vpm2_5)
           for r in station_queries.rush_hour_means(spark, folder).collect()}
    assert got == {"Temple Way": (15.0, 3.0), "St Anne's": (None, None), "Twin": (12.0, -2.0)}


def test_station_means(spark, folder):
    got = {r.station_name: (r.mean_pm2_5, r.mean_vpm2_5)
           for r in station_queries.station_means(spark, folder).collect()}
    assert got == {"Temple Way": (8.0, 2.0), "St Anne's": (None, None), "Twin": (12.0, -2.0)}


def test_monthly_means_month_first_order(spark, folder):
    got = [tuple(r) for r in station_queries.monthly_means(spark, folder, name="Temple Way").collect()]
    assert got == [(12, 2021, 500.0, 8.0, 4.0), (10, 2023, 20.0, None, 8.0),
                   (3, 2022, 300.0, 12.0, 4.0), (1, 2015, 10.0, 4.0, 2.0)]


def test_latest_per_station_keeps_null_and_tie_break(spark, folder):
    got = sorted(tuple(r) for r in station_queries.latest_per_station(spark, folder).collect())
    assert got == [(1, "Temple Way", None), (2, "St Anne's", 20.0), (3, "Twin", 30.0), (4, "Twin", 44.0)]


def test_station_history_and_upsert(spark, folder):
    hist = {(r.site_id, r.valid_from): r for r in station_history.station_history(spark, folder).collect()}
    assert hist[(3, ts("2015-01-01 00:00:00"))].change_id == 103
    assert hist[(1, ts("2015-01-01 00:00:00"))].valid_to == ts("2022-01-01 00:00:00")
    assert hist[(1, ts("2022-01-01 00:00:00"))].is_current
    first = sorted(tuple(r) for r in station_history.upsert_stations(spark, folder).collect())
    again = sorted(tuple(r) for r in station_history.upsert_stations(spark, folder).collect())
    assert first == again
    by_site = {r[0]: r for r in first}
    assert by_site[11][4] == "version" and by_site[5][4] == "list"
    assert by_site[1][1] == "Temple Way North"


def test_reassignments_follow_moves(spark, folder):
    got = {r.site_id: (r.old_constituency_id, r.new_constituency_id)
           for r in station_history.station_reassignments(spark, folder).collect()}
    # Site 1 moved into the L shape; site 3 moved into the square; site 11 is new.
    assert got == {1: (1, 2), 3: (2, 1), 11: (None, 1)}


def test_asof_join_uses_version_valid_at_reading_time(spark, folder):
    got = {r.reading_id: r.change_id for r in station_history.asof_station_readings(spark, folder).collect()}
    assert got[2] == 100 and got[3] == 100 and got[4] == 101 and got[7] == 103
    assert 6 not in got


def test_boundary_checks(spark, folder):
    got = {r.file_name: r for r in quality.boundary_checks(spark, folder).collect()}
    assert got["west_side.geojson"].rings == 2 and got["west_side.geojson"].closed
    assert got["east_side.geojson"].geometry_type == "MultiPolygon"
    assert got["east_side.geojson"].vertices == 12
    assert got["lonely_place.geojson"].matched_id is None
    assert got["lonely_place.geojson"].closed is False


def test_reports_from_files(spark, folder, scratch_dir):
    # The hand-made tables as a user's own files; one more station name has blanks and a comma.
    for table, header, columns in [("raw_readings", True, None), ("measure_list", True, None),
                                   ("station_list", False, ["site_id", "station_name", "latitude", "longitude"]),
                                   ("constituency_list", False, ["constituency_id", "constituency_name"])]:
        pd.read_parquet(f"{folder}/{table}.parquet").to_csv(f"{scratch_dir}/{table}.csv", index=False, header=header, columns=columns)
    with open(f"{scratch_dir}/station_list.csv", "a", encoding="utf-8") as out:
        out.write('9007199254740993," Far, ""too"" ",1.5,1.5\n')
    for r in pd.read_parquet(f"{folder}/boundary_files.parquet").itertuples():
        with open(f"{scratch_dir}/{r.file_name}", "w", encoding="utf-8") as out:
            out.write(r.content)
    data = f"{scratch_dir}/data"
    reports = reports_from_files(
        spark, data, readings=f"{scratch_dir}/raw_readings.csv", measures=f"{scratch_dir}/measure_list.csv",
        stations=f"{scratch_dir}/station_list.csv", areas=f"{scratch_dir}/constituency_list.csv", boundaries=scratch_dir)
    rows = [tuple(r) for r in reports.collect()]
    assert sorted(r[1:4] + r[5:] for r in rows if r[0] == "peak") == [
        ("St Anne's", ts("2022-03-02 08:00:00"), "nox", 500.0), ("Temple Way", ts("2021-12-05 08:00:00"), "nox", 500.0),
        ("Temple Way", ts("2022-03-01 08:00:00"), "nox", 500.0)]
    assert sorted((r[1], r[4], r[5]) for r in rows if r[0] == "latest" and r[1] == "Twin") == [
        ("Twin", "µg/m³", 30.0), ("Twin", "µg/m³", 44.0)]
    stored = loads.loaded_tables(spark, data)
    assert stored["stations"].where("site_id = 9007199254740993").first().station_name == ' Far, "too" '
    # The catalog of a later session is empty; the stored tables are found again.
    spark.sql(f"DROP DATABASE {loads._database('aq_relational', data)} CASCADE")
    again = loads.loaded_tables(spark, data)
    assert again["readings"].count() == 10 and again["stations"].count() == stored["stations"].count() == 5


def test_readings_count_where_the_station_stood(spark, folder):
    # Site 1 moves from west to east in 2022; site 3's later version puts it in the west from the start.
    rows = sorted(tuple(r) for r in station_history.historical_area_means(spark, folder).collect())
    assert rows == [
        (1, "west side", 2015, 1, 1, 4.0, 2.0), (1, "west side", 2021, 1, 1, 8.0, 4.0),
        (1, "west side", 2022, 2, 2, 25.0, 8.0), (2, "east side", 2022, 2, 4, 32.0, pytest.approx(46 / 3)),
        (2, "east side", 2023, 1, 1, None, 4.0)]


def test_exposure_counts_silent_months(spark, folder):
    # West: January 2015 to October 2023 for site 1, March 2022 for site 2. East: June 2022 for two sites.
    found = area_queries.station_exposure_by_area(spark, folder).select(
        "constituency_id", "hours_reported", "hours_expected", "thin")
    assert sorted(tuple(r) for r in found.collect()) == [(1, 6, 3226 * 24 + 744, True), (2, 2, 1440, True)]
