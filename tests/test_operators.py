"""Building blocks against brute-force versions on generated rows with a hot key."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aqlake.functions.timefmt import parse_instant, within
from aqlake.operators import columns, quantiles, sequences, spatial


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(3)
    rows = []
    rid = 0
    base = 1_600_000_000
    for site, n in ((1, 600), (2, 40), (3, 1)):
        for _ in range(n):
            rid += 1
            t = base + rng.randrange(0, 4 * 86400)
            v = None if rng.random() < 0.1 else float(rng.randrange(0, 50))
            rows.append((rid, site, t, v))
    # Readings that share an instant, and a key whose rows fall on one day only.
    rows.append((rid + 1, 1, base + 3600, 7.0))
    rows.append((rid + 2, 1, base + 3600, 9.0))
    pdf = pd.DataFrame(rows, columns=["reading_id", "site_id", "t", "v"])
    df = spark.createDataFrame(rows, "reading_id long, site_id long, t long, v double") \
        .withColumn("ts", F.timestamp_seconds("t"))
    return pdf, df


def test_with_previous_matches_sorted_lag(series):
    pdf, df = series
    got = sequences.with_previous(df, ["site_id"], ["ts", "reading_id"], ["v"], F.to_date("ts")) \
        .select("reading_id", "prev_reading_id", "prev_v").toPandas().set_index("reading_id")
    exp = pdf.sort_values(["site_id", "t", "reading_id"])
    exp["prev_reading_id"] = exp.groupby("site_id")["reading_id"].shift(1)
    exp["prev_v"] = exp.groupby("site_id")["v"].shift(1)
    exp = exp.set_index("reading_id")
    for rid, row in exp.iterrows():
        g = got.loc[rid]
        assert (pd.isna(g.prev_reading_id) and pd.isna(row.prev_reading_id)) or \
            g.prev_reading_id == row.prev_reading_id
        assert (pd.isna(g.prev_v) and pd.isna(row.prev_v)) or g.prev_v == row.prev_v


def test_trailing_range_stats_matches_brute_force(series):
    pdf, df = series
    with_v = df.where(F.col("v").isNotNull())
    got = sequences.trailing_range_stats(with_v, ["site_id"], "ts", "v", 86400) \
        .select("reading_id", "_n", "_mean").toPandas().set_index("reading_id")
    data = pdf.dropna(subset=["v"])
    for row in data.itertuples():
        same = data[(data.site_id == row.site_id) & (data.t > row.t - 86400) & (data.t <= row.t)]
        assert got.loc[row.reading_id]._n == len(same)
        assert abs(got.loc[row.reading_id]._mean - same.v.mean()) < 1e-9


def test_running_max_before_matches_prefix_max(spark):
    rng = random.Random(5)
    rows = [(i, float(rng.randrange(0, 1000))) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "oid long, v double")
    got = dict(sequences.running_max_before(df, "oid", "v", 37).select("oid", "max_before").collect())
    best = None
    for oid, v in rows:
        assert got[oid] == best
        best = v if best is None else max(best, v)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(11)
    a = np.concatenate([rng.integers(0, 1000, 5000), np.full(3000, 42)])  # a value repeated often
    b = rng.normal(size=7)
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b] + [("c", 1.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.q) for r in quantiles.exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.95]).collect()}
    for g, vals in (("a", a), ("b", b), ("c", np.array([1.5]))):
        n, q = got[g]
        assert n == len(vals)
        np.testing.assert_allclose(q, np.quantile(vals.astype(float), [0.25, 0.5, 0.95]), rtol=1e-12)


def test_copies_are_looked_for_in_small_tasks(spark):
    from aqlake.operators.cleaning import collapse_copies
    from aqlake.session import TASK_BYTES

    scan, shuffle = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(scan, "128m")
    spark.conf.set(shuffle, "1m")
    try:
        assert collapse_copies(spark.createDataFrame([(1, 2.0), (1, 2.0), (3, None)], "reading_id long, no2 float")).count() == 2
        assert spark.conf.get(scan) == str(TASK_BYTES) and spark.conf.get(shuffle) == "1m"  # smaller settings stay
    finally:
        spark.conf.unset(scan)
        spark.conf.unset(shuffle)


def test_shuffles_of_large_tables_start_with_more_parts(spark, scratch_dir, monkeypatch):
    from aqlake import schemas, session
    from aqlake.plans import inputs
    from aqlake.sources import catalog, tables
    from aqlake.sources.storage import stored_bytes

    # Made-up readings: 4,000 ids, each twice.
    given = {"object_id2": F.col("id") % 4000, "site_id": F.col("id") % 7, "date_time": F.lit("2020-05-01T10:00:00+00:00"), "no2": F.col("id") % 4000 / 10}
    path = tables.table_path(scratch_dir, schemas.RAW_READINGS)
    spark.range(8000).select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.RAW_READINGS_SCHEMA)).write.parquet(path)
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    # Parts stay as they are, however small.
    apart = {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    before = {key: spark.conf.get(key, None) for key in (first, *apart)}
    spark.conf.unset(first)
    for key, value in apart.items():
        spark.conf.set(key, value)
    try:
        inputs.clean_readings(spark, scratch_dir)
        assert spark.conf.get(first, None) is None  # small tables leave the session as it is
        with monkeypatch.context() as small:
            small.setattr(session, "PART_BYTES", stored_bytes(spark, path) // 40)
            clean = inputs.clean_readings(spark, scratch_dir)
        assert clean.rdd.getNumPartitions() >= 40 and clean.count() == 4000
        assert catalog.time_ordered(clean, "date_time", "reading_id").rdd.getNumPartitions() >= 40
        assert catalog.time_ordered(clean, "date_time", "reading_id", 3).rdd.getNumPartitions() == 3
        inputs.clean_readings(spark, scratch_dir)
        assert int(spark.conf.get(first)) >= 40  # larger settings stay
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _inside_brute(x, y, parts):
    """Even-odd rule per part, with the point on no edge of that part."""
    def on_seg(x1, y1, x2, y2):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        return cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)

    for part in parts:
        crossings, touch = 0, False
        for ring in part:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                touch = touch or on_seg(x1, y1, x2, y2)
                if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                    crossings += 1
        if crossings % 2 == 1 and not touch:
            return True
    return False


def test_band_join_matches_brute_force_on_real_boundaries(spark, sf01):
    from aqlake.plans import inputs

    areas = inputs.areas(spark, sf01)
    geoms = {r.constituency_id: r.geometry for r in areas.collect()}
    rng = random.Random(9)
    vertices = [tuple(p) for g in geoms.values() for part in g for ring in part for p in ring]
    points = [(i, -3.32 + rng.random() * 0.42, 50.68 + rng.random() * 0.3) for i in range(1500)]
    points += [(10_000 + i, x, y) for i, (x, y) in enumerate(rng.sample(vertices, 200))]
    pts = spark.createDataFrame(points, "pid long, x double, y double")
    located = spatial.locate_points(pts, spatial.boundary_edges(areas), ["pid"])
    inside = located.where((F.col("crossings") % 2 == 1) & ~F.col("on_edge"))
    got = {(r.pid, r.constituency_id) for r in inside.select("pid", "constituency_id").distinct().collect()}
    expected = {(pid, cid) for pid, x, y in points for cid, g in geoms.items() if _inside_brute(x, y, g)}
    assert got == expected
    assert not {pid for pid, _ in got if pid >= 10_000}


def test_parse_instant_and_window(spark):
    df = spark.createDataFrame(
        [("2019-03-04T08:00:00+01:00",), ("2015-01-01 00:00:00+00:00",), ("2023-10-22T00:00:00Z",),
         ("2023-10-22T00:00:01Z",), ("2019-03-04T08:00:00",), ("n/a",), (None,),
         ("2019-03-04T08:00:00.750+00:00",)], "s string")
    rows = df.select("s", parse_instant("s").alias("t")).withColumn(
        "in", within("t", "2015-01-01 00:00:00", "2023-10-22 00:00:00")).collect()
    got = {r.s: (str(r.t) if r.t else None, r["in"]) for r in rows}
    assert got["2019-03-04T08:00:00+01:00"] == ("2019-03-04 07:00:00", True)
    assert got["2015-01-01 00:00:00+00:00"][1] is True
    assert got["2023-10-22T00:00:00Z"][1] is True
    assert got["2023-10-22T00:00:01Z"][1] is False
    assert got["2019-03-04T08:00:00"] == (None, None)
    assert got["n/a"] == (None, None)
    assert got["2019-03-04T08:00:00.750+00:00"][0] == "2019-03-04 08:00:00"


def test_latest_on_and_sample_by(spark):
    df = spark.createDataFrame(
        [(1, 1, "2020-01-01 10:00:00", 5.0), (2, 1, "2020-01-01 10:00:00", None),
         (3, 1, "2020-01-01 09:00:00", 9.0), (4, 2, "2020-02-03 00:00:00", 1.0)],
        "rid long, site long, ts string, v double").withColumn("ts", F.to_timestamp("ts"))
    latest = {r.site: (r.rid, r.v) for r in columns.latest_on(df, "ts", ["site"], "rid").collect()}
    assert latest == {1: (2, None), 2: (4, 1.0)}
    monthly = columns.sample_by(df, "ts", "1M", ["site"], [F.count(F.lit(1)).alias("n")]).collect()
    assert {(r.site, str(r.bucket_start), r.n) for r in monthly} == {
        (1, "2020-01-01 00:00:00", 3), (2, "2020-02-01 00:00:00", 1)}
    six = columns.sample_by(df, "ts", "6h", ["site"], [F.count(F.lit(1)).alias("n")]).collect()
    assert {(r.site, str(r.bucket_start)) for r in six} == {
        (1, "2020-01-01 06:00:00"), (2, "2020-02-03 00:00:00")}


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, "a", None), (None, "b", 2.0)], "k long, s string, x double")
    assert columns.drop_null_keys(df, ["k"]).count() == 1
    assert columns.rename_columns(df, {"s": "name"}).columns == ["k", "name", "x"]
    assert columns.rename_columns(df, names=["a", "b", "c"]).columns == ["a", "b", "c"]
    assert dict(columns.cast_columns(df, {"k": "int", "missing": "int"}).dtypes)["k"] == "int"
    other = spark.createDataFrame([("c", 3)], "s string, extra int")
    stacked = columns.union_by_name([df, other])
    assert stacked.count() == 3 and "extra" in stacked.columns


def _regular(cx, cy, r, n, turn):
    import math

    pts = [(round((cx + r * math.cos(turn + 2 * math.pi * k / n)) * 64) / 64,
            round((cy + r * math.sin(turn + 2 * math.pi * k / n)) * 64) / 64) for k in range(n)]
    return pts + [pts[0]]


def test_band_join_matches_brute_force_on_generated_polygons(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=4, deadline=None)
    @given(st.integers(min_value=3, max_value=40), st.floats(min_value=0.0, max_value=6.28),
           st.integers(min_value=0, max_value=10_000))
    def check(n, turn, seed):
        rng = random.Random(seed)
        outer = _regular(0.0, 0.0, 4.0, n, turn)
        hole = list(reversed(_regular(0.25, -0.25, 1.5, max(3, n // 2), turn / 2)))
        island = _regular(10.0, 1.0, 1.0, 5, 0.3)
        geometry = [[outer, hole], [island]]
        areas = spark.createDataFrame([(1, [[[list(p) for p in ring] for ring in part] for part in geometry])],
                                      "constituency_id long, geometry array<array<array<array<double>>>>")
        points = [(i, rng.uniform(-5, 12), rng.uniform(-5, 5)) for i in range(300)]
        vertices = [p for part in geometry for ring in part for p in ring]
        points += [(1000 + i, x, y) for i, (x, y) in enumerate(vertices)]
        points += [(2000 + i, (a[0] + b[0]) / 2, (a[1] + b[1]) / 2)
                   for i, (a, b) in enumerate(zip(outer, outer[1:]))]
        pts = spark.createDataFrame(points, "pid long, x double, y double")
        located = spatial.locate_points(pts, spatial.boundary_edges(areas), ["pid"])
        inside = located.where((F.col("crossings") % 2 == 1) & ~F.col("on_edge"))
        got = {r.pid for r in inside.select("pid").distinct().collect()}
        expected = {pid for pid, x, y in points if _inside_brute(x, y, geometry)}
        assert got == expected
        assert not {pid for pid in got if 1000 <= pid < 2000}

    check()


def test_calendar_helpers(spark):
    from aqlake.functions import naming, timefmt

    df = spark.createDataFrame([("2024-02-29 23:59:59",), ("2023-01-02 00:00:00",)], "s string") \
        .withColumn("t", F.to_timestamp("s"))
    rows = df.select(
        timefmt.format_timestamp("t").alias("text"), timefmt.iso_weekday("t").alias("dow"),
        timefmt.hours_in_month(F.year("t"), F.month("t")).alias("hours"),
        timefmt.bucket_start("t", 6 * 3600).alias("bucket"),
        timefmt.in_year("t", 2024).alias("in2024"),
    ).collect()
    assert [r.text for r in rows] == ["2024-02-29 23:59:59", "2023-01-02 00:00:00"]
    assert [r.dow for r in rows] == [4, 1]
    assert [r.hours for r in rows] == [696, 744]
    assert str(rows[0].bucket) == "2024-02-29 18:00:00"
    assert [r.in2024 for r in rows] == [True, False]
    names = spark.createDataFrame([("Lowmoor_South.geojson",), ("a_b_c.geojson",)], "f string") \
        .select(naming.area_name_from_file("f").alias("n")).collect()
    assert [r.n for r in names] == ["Lowmoor South", "a b c"]
    assert spark.createDataFrame([("  Cinder Way ",)], "s string") \
        .select(naming.normal_name("s").alias("n")).first().n == "cinder way"


def test_trailing_stats_of_a_busy_day_and_a_long_window(spark):
    rows = spark.range(40_000).selectExpr("1L AS site_id", "timestamp_seconds(86000 + id * 2) AS ts", "cast(id AS float) AS v")
    got = {r.n: r.v for r in sequences.trailing_range_stats(rows, ["site_id"], "ts", "v", 50_000)
           .selectExpr("_n AS n", "v").where("v IN (0, 100, 39999)").collect()}
    assert got == {1: 0.0, 101: 100.0, 25_000: 39999.0}
    last = sequences.trailing_range_stats(rows, ["site_id"], "ts", "v", 200_000).where("v = 39999").first()
    assert last["_n"] == 40_000 and abs(last["_mean"] - 19999.5) < 1e-9
