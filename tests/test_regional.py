"""Neighbours, nearest readings in time, level shifts, episodes and summaries against brute force, on rows made up here."""

import datetime
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aqlake.operators.components import connected_sets
from aqlake.operators import proximity
from aqlake.operators.proximity import nearest_others, pairs_within
from aqlake.plans import inputs, instrument_checks, regional


def kilometres(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    part = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(part, 1)))


@pytest.fixture(scope="module")
def places():
    """Clusters, lone points, both sides of the date line, a pole, and many points in one place."""
    rng = random.Random(8)
    points = [(51.4 + rng.gauss(0, 0.02), -2.6 + rng.gauss(0, 0.02)) for _ in range(120)]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(20)]
    points += [(10.0, 179.999), (10.0, -179.999), (10.001, 179.998), (90.0, 0.0), (89.99, 120.0), (89.98, -60.0)] + [(51.4, -2.6)] * 15
    return dict(enumerate(points, 5))


@pytest.mark.parametrize("k", [1, 4, 500])
def test_nearest_points_match_all_pairs(spark, places, k):
    points = spark.createDataFrame([(i, *p) for i, p in places.items()], "site_id long, latitude double, longitude double")
    found = {}
    for r in nearest_others(points, k).collect():
        found.setdefault(r["site_id"], set()).add(r["other_id"])
    for i, p in places.items():
        order = sorted((round(kilometres(p, q), 7), j) for j, q in places.items() if j != i)
        assert found[i] == {j for _, j in order[:k]}


def test_nearest_of_one_or_no_point(spark):
    points = spark.createDataFrame([(1, 2.0, 3.0)], "site_id long, latitude double, longitude double")
    assert nearest_others(points, 3).collect() == nearest_others(points.where("site_id > 1"), 3).collect() == []


def test_pairs_within_reach_match_all_pairs(spark, places):
    points = spark.createDataFrame([(i, *p) for i, p in places.items()], "site_id long, latitude double, longitude double")
    for km in (0.5, 3.0, 5000.0):
        found = [(r["site_id"], r["other_id"]) for r in pairs_within(points, km).collect()]
        assert len(found) == len(set(found))
        assert set(found) == {(i, j) for (i, p), (j, q) in itertools.permutations(places.items(), 2) if kilometres(p, q) <= km}


def test_connected_sets(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(rng.randint(200, 320), rng.randint(200, 320)) for _ in range(90)] + [(7, 7)]
    root = {n: n for link in links if link[0] != link[1] for n in link}
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = connected_sets(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(root) and {r["node"]: r["root"] for r in found} == root
    assert connected_sets(spark.createDataFrame([], "a long, b long")).collect() == []


def test_bad_days_are_linked_within_reach_of_place_and_time(spark):
    """Made-up bad days: only those of the same or the next day are compared."""
    rng, reach = random.Random(8), 5.0
    rows = [(datetime.date(2021, 1, rng.randint(1, 9)), 50.6 + rng.random() / 4, -3.3 + rng.random() / 3) for _ in range(150)]
    width = proximity.chord(reach) / math.sqrt(3) * (1 - 1e-9)
    bad = spark.createDataFrame(rows, "day date, latitude double, longitude double") \
        .select("latitude", "longitude", F.struct("day", *proximity.cube(width)).alias("node"))
    wanted = {frozenset((a["node"], b["node"])) for a, b in itertools.combinations(bad.collect(), 2)
              if a["node"][1:] != b["node"][1:] and abs((a["node"]["day"] - b["node"]["day"]).days) <= 1
              and kilometres((a["latitude"], a["longitude"]), (b["latitude"], b["longitude"])) <= reach}
    found = regional.links_between_cubes(bad, reach).collect()
    assert wanted and {frozenset((r["a"], r["b"])) for r in found} == wanted


def test_nearest_reading_in_time(spark):
    rng, begin = random.Random(3), datetime.datetime(2020, 12, 31, 20, tzinfo=datetime.timezone.utc)
    # Dense, sparse and repeated instants, over midnight and the end of the year.
    at = lambda: begin + datetime.timedelta(seconds=rng.choice([rng.randint(0, 900), rng.randint(0, 40_000), 60 * rng.randint(0, 600)]))
    reference = [(i, 203, at(), float(i)) for i in range(150)]
    readings = [(1000 + i, 1 + i % 2, at(), float(i)) for i in range(700)] + [(5000, 1, begin - datetime.timedelta(days=2), 1.0)]
    schema = "reading_id long, site_id long, date_time timestamp, no2 float"
    for gap in (0, 45, 3600):
        found = {r["reading_id"]: (r["reference_id"], r["gap_seconds"]) for r in instrument_checks.nearest_in_time(
            spark.createDataFrame(readings, schema), spark.createDataFrame(reference, schema), gap).collect()}
        wanted = {}
        for own, _, time, _ in readings:
            distance, late, _, other = min((abs((t - time).total_seconds()), t, -i, i) for i, _, t, _ in reference)
            if distance <= gap:
                wanted[own] = (other, int((late - time).total_seconds()))
        assert found == wanted


def test_periods_match_every_way_to_cut():
    rng = np.random.default_rng(5)
    for n in range(1, 10):
        for values in (rng.random(n), np.repeat([0.2, 0.8], 5)[:n], np.full(n, 0.5), rng.integers(0, 3, n) / 3):
            penalty = float(rng.choice([0.0, 0.02, math.log(n) / 4]))
            ways = []
            for count in range(n):
                for cuts in itertools.combinations(range(1, n), count):
                    parts = np.split(values, cuts)
                    ways.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * count, count, cuts))
            least = min(ways)[0]
            _, _, cuts = min((w for w in ways if w[0] <= least + 1e-9), key=lambda w: w[1:])
            assert instrument_checks.best_periods(values, penalty) == [0, *cuts]


def test_a_recalibrated_site_has_two_levels(spark, tmp_path):
    """Made-up readings: one of six sites reads twice as high from June on; two spikes change nothing."""
    rng, rows = random.Random(4), []
    for day in range(0, 364, 2):
        time = datetime.datetime(2021, 1, 4) + datetime.timedelta(days=day)
        for site in range(6):
            level = 20 + 10 * math.sin(day / 50) + rng.gauss(0, 1)
            rows.append((len(rows), time.isoformat() + "+00:00", site, level * (2 if site == 3 and time.month >= 6 else 30 if site == 4 and day in (50, 90) else 1)))
    frame = spark.createDataFrame(rows, "object_id2 long, date_time string, site_id long, no2 double")
    from aqlake.schemas import RAW_READINGS_SCHEMA
    frame.select(*(F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_READINGS_SCHEMA)) \
        .write.parquet(str(tmp_path / "raw_readings.parquet"))
    found = {}
    for r in instrument_checks.level_shifts(spark, str(tmp_path)).orderBy("start_week").collect():
        found.setdefault(r["site_id"], []).append((r["start_week"], r["weeks"]))
    assert {site: len(periods) for site, periods in found.items()} == {0: 1, 1: 1, 2: 1, 3: 2, 4: 1, 5: 1}
    assert found[3][1][0] in (datetime.date(2021, 5, 31), datetime.date(2021, 6, 7)) and found[0][0][1] == 52


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_area_percentiles_stay_within_a_rank_bound(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    values = inputs.clean_readings(spark, data_dir).where(F.col("no2").isNotNull()).join(inputs.resolved_stations(spark, data_dir), "site_id")
    wanted = {}
    for period in ("month", "year"):
        for r in values.groupBy("constituency_id", F.trunc("date_time", period).alias("start")).agg(F.sort_array(F.collect_list("no2")).alias("v")).collect():
            wanted[r["constituency_id"], period, r["start"]] = r["v"]
    for _ in range(2):  # new summaries, then the stored ones
        found = {(r["constituency_id"], r["period"], r["period_start"]): r for r in regional.area_percentiles(spark, data_dir).collect()}
        assert found.keys() == wanted.keys()
        for key, own in wanted.items():
            n = len(own)
            assert found[key]["n"] == n
            for q, value in ((0.5, found[key]["p50"]), (0.95, found[key]["p95"]), (0.98, found[key]["p98"])):
                ranks = [i for i, x in enumerate(own, 1) if x == value]
                assert ranks and ranks[0] - max(1, 0.01 * n) <= q * n <= ranks[-1] + max(1, 0.01 * n)


def test_new_days_are_summarised_without_earlier_readings(spark, scratch_dir):
    stations = spark.createDataFrame([(1, 7)], "site_id long, constituency_id long")
    rows = [(1, datetime.datetime(2021, 3, day, hour), float(10 * day + hour)) for day in (1, 2, 3) for hour in range(5)]
    readings = spark.createDataFrame(rows, "site_id long, date_time timestamp, no2 float")
    table = f"{scratch_dir}/days"
    for day in (1, 2, 3, 3):
        regional.summarise_days(spark, table, readings.where(F.dayofmonth("date_time") == day), stations)
    run = regional.day_summaries(spark, table).where("day >= date'2021-03-02'")
    assert [tuple(r) for r in regional.percentiles(run, ["constituency_id"]).collect()] == [(7, 10, 24.0, 34.0, 34.0)]
