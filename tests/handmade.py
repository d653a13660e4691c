"""A small hand-made data folder with the edge cases the jobs must get right.

All rows are made up for the tests: two areas (a square with a hole, an L
shape with a detached island), stations on edges, corners, in the hole and in
the notch, readings at both ends of the study period, in other offsets, with
NaN, nulls and a missing site.
"""

import os

import pandas as pd

from aqlake.schemas import MEASURES

RAW = [
    # date_time, site_id, nox, no2, no, pm2_5, vpm2_5, object_id2
    ("2014-12-31 23:00:00+00:00", 1, 1, 1, 1, 1, 1, 1),
    ("2015-01-01 00:00:00+00:00", 1, 10, 4, 2, 2, None, 2),
    ("2021-12-05 08:00:00+00:00", 1, 500, 8, 4, 4, 1, 3),
    ("2022-03-01 08:00:00+00:00", 1, 500, 12, 6, 10, None, 4),
    ("2022-03-02 08:30:00+00:00", 1, 100, float("nan"), 2, 20, 3, 5),
    ("2022-03-02 09:00:00+01:00", 2, 500, 20, None, None, None, 6),
    ("2022-06-01 08:00:00+00:00", 3, 50, 30, 1, 8, -1, 7),
    ("2022-06-01 08:00:00+00:00", 4, 60, 40, 1, 16, -3, 8),
    ("2022-06-01 08:00:00+00:00", 4, 70, 44, 1, None, None, 9),
    ("2022-07-01 08:00:00+00:00", 9, 80, 1, 1, 1, 1, 10),
    ("2022-07-01 08:00:00+00:00", None, 999, 1, 1, 1, 1, 11),
    (None, 1, 1, 1, 1, 1, 1, 12),
    ("2023-10-22 00:00:00+00:00", 1, 20, None, 8, 4, 2, 13),
    ("2023-10-22 01:00:00+00:00", 1, 1, 1, 1, 1, 1, 14),
    ("2022-03-01 08:00:00+00:00", 1, 500, 12, 6, 10, None, 4),
    ("n/a", 1, 1, 1, 1, 1, 1, 15),
]

STATIONS = [
    (1, "Temple Way", 1.0, 1.0),
    (2, "St Anne's", 2.0, 1.0),
    (3, "Twin", 1.0, 7.0),
    (4, "Twin", 1.0, 11.0),
    (5, "Shared edge", 1.0, 4.0),
    (6, "In hole", 2.5, 2.5),
    (7, "In notch", 3.0, 7.0),
    (8, "On corner", 0.0, 0.0),
    (9, "Far, away", 20.0, 20.0),
    (1, "Temple Way", 1.0, 1.0),
    (10, "No position", None, 3.0),
]

AREAS = [("west side", 1), ("east side", 2), ("no boundary", 3)]

BOUNDARIES = [
    ("west_side.geojson",
     '{"type": "Polygon", "coordinates": [[[0,0],[4,0],[4,4],[0,4],[0,0]], '
     '[[2,2],[2,3],[3,3],[3,2],[2,2]]]}'),
    ("east_side.geojson",
     '{"type": "FeatureCollection", "features": [{"type": "Feature", "properties": {}, '
     '"geometry": {"type": "MultiPolygon", "coordinates": '
     '[[[[4,0],[8,0],[8,2],[6,2],[6,4],[4,4],[4,0]]], [[[10,0],[12,0],[12,2],[10,2],[10,0]]]]}}]}'),
    ("lonely_place.geojson", '{"type": "Polygon", "coordinates": [[[50,50],[51,50],[51,51],[50,51]]]}'),
]

MEASURE_ROWS = [("NO2", 'Nitrogen dioxide, hourly "as measured"', "µg/m³"),
                ("Temperature", "Air temperature", "°C"),
                ("Pressure", "Barometric pressure", None)]

VERSIONS = [
    # change_id, site_id, valid_from, station_name, latitude, longitude
    (100, 1, "2015-01-01 00:00:00", "Temple Way", 1.0, 1.0),
    (101, 1, "2022-01-01 00:00:00", "Temple Way North", 1.0, 6.5),
    (102, 3, "2015-01-01 00:00:00", "Twin", 1.0, 7.0),
    (103, 3, "2015-01-01 00:00:00", "Twin (moved)", 3.0, 1.0),
    (104, 11, "2020-01-01 00:00:00", "New site", 1.0, 1.5),
    (104, 11, "2020-01-01 00:00:00", "New site", 1.0, 1.5),
]


def write_folder(root: str) -> str:
    os.makedirs(root, exist_ok=True)
    raw = []
    for dt, site, nox, no2, no, pm25, vpm25, oid in RAW:
        row = {m: None for m in MEASURES}
        row.update({"nox": nox, "no2": no2, "no": no, "pm2_5": pm25, "vpm2_5": vpm25})
        raw.append({"object_id2": oid, "date_time": dt, "site_id": site, "object_id": None, **row})
    raw_df = pd.DataFrame(raw, columns=["object_id2", "date_time", "site_id", "object_id"] + MEASURES)
    raw_df["site_id"] = raw_df["site_id"].astype("Int64")
    for m in MEASURES + ["object_id"]:
        raw_df[m] = raw_df[m].astype("float64")
    raw_df.to_parquet(os.path.join(root, "raw_readings.parquet"), index=False)
    pd.DataFrame(STATIONS, columns=["site_id", "station_name", "latitude", "longitude"]) \
        .to_parquet(os.path.join(root, "station_list.parquet"), index=False)
    pd.DataFrame(AREAS, columns=["constituency_name", "constituency_id"]) \
        .to_parquet(os.path.join(root, "constituency_list.parquet"), index=False)
    pd.DataFrame(BOUNDARIES, columns=["file_name", "content"]) \
        .to_parquet(os.path.join(root, "boundary_files.parquet"), index=False)
    pd.DataFrame(MEASURE_ROWS, columns=["measure", "desc", "unit"]) \
        .to_parquet(os.path.join(root, "measure_list.parquet"), index=False)
    versions = pd.DataFrame(VERSIONS, columns=["change_id", "site_id", "valid_from", "station_name",
                                               "latitude", "longitude"])
    versions["valid_from"] = pd.to_datetime(versions["valid_from"]).dt.tz_localize("UTC").astype("datetime64[us, UTC]")
    versions.to_parquet(os.path.join(root, "station_versions.parquet"), index=False)
    return root
