"""Repeatable loads, incremental merges, restartable streams and the file sources."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqlake import schemas
from aqlake.operators import cleaning, spatial
from aqlake.plans import inputs, loads
from aqlake.sources import catalog, files, tables
from aqlake.sources.storage import merge_changes, merged_rows


T_STATION = T.StructType([
    T.StructField("site_id", T.LongType()), T.StructField("station_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())])


def rows_of(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[df.columns.index(key)])


def test_load_relational_twice_gives_identical_tables(spark, odd):
    root = tempfile.mkdtemp(prefix="aqlake-rel-")
    first = dict(tuple(r) for r in loads.load_relational(spark, odd, root=root).collect())
    db = loads._database("aq_relational", odd)
    snap = {n: rows_of(spark.table(f"{db}.{n}"), spark.table(f"{db}.{n}").columns[0])
            for n in loads.TABLE_ORDER}
    second = dict(tuple(r) for r in loads.load_relational(spark, odd, root=root).collect())
    assert first == second
    for n in loads.TABLE_ORDER:
        assert rows_of(spark.table(f"{db}.{n}"), spark.table(f"{db}.{n}").columns[0]) == snap[n]
    assert first["measures"] == tables.measure_list(spark, odd).select("measure").distinct().count()
    assert spark.table(f"{db}.measures").columns == ["measure", "description", "unit"]


def test_load_timeseries_stores_readings_in_time_order(spark, odd):
    root = tempfile.mkdtemp(prefix="aqlake-ts-")
    out = {r.table_name: r for r in loads.load_timeseries(spark, odd, root=root).collect()}
    assert out["readings"].rows == inputs.clean_readings(spark, odd).count()
    assert out["stations"].first_time is None
    previous = None
    for part in sorted(f for f in os.listdir(f"{root}/readings") if f.endswith(".parquet")):
        t = pq.read_table(f"{root}/readings/{part}", columns=["date_time", "reading_id"]).to_pandas()
        keys = list(zip(t.date_time, t.reading_id))
        assert keys == sorted(keys)
        if keys and previous is not None:
            assert previous <= keys[0]
        if keys:
            previous = keys[-1]
    db = loads._database("aq_timeseries", odd)
    assert "desc" in spark.table(f"{db}.measures").columns


def test_store_by_month_rerun_has_no_duplicates(spark, odd):
    folder = tempfile.mkdtemp(prefix="aqlake-month-") + "/readings"
    a = sorted(tuple(r) for r in loads.store_readings_by_month(spark, odd, folder=folder).collect())
    b = sorted(tuple(r) for r in loads.store_readings_by_month(spark, odd, folder=folder).collect())
    assert a == b
    stored = spark.read.parquet(folder).drop("year", "month")
    clean = inputs.clean_readings(spark, odd)
    assert stored.count() == clean.count()
    assert stored.select("reading_id").subtract(clean.select("reading_id")).count() == 0


def test_merge_overlapping_batches_equals_clean(spark, odd):
    raw = tables.raw_readings(spark, odd)
    bounds = raw.selectExpr("percentile(object_id2, array(0.3, 0.6, 0.8))").first()[0]
    table = tempfile.mkdtemp(prefix="aqlake-merge-") + "/readings"
    b1, b2, b3 = int(bounds[0]), int(bounds[1]), int(bounds[2])
    batches = [
        raw.where(F.col("object_id2") <= b2),
        raw.where((F.col("object_id2") > b1) & (F.col("object_id2") <= b3)),   # overlaps the first
        raw.where(F.col("object_id2") > b2),
        raw.where(F.col("object_id2") > b2),                                   # applied again
    ]
    for batch in batches:
        loads.merge_batch(spark, table, cleaning.clean_readings(batch))
    merged = loads.merged_readings(spark, table)
    clean = inputs.clean_readings(spark, odd)
    assert merged.count() == clean.count()
    assert merged.exceptAll(clean.select(*merged.columns)).count() == 0


def test_merge_survives_failures_and_empty_batches(spark, scratch_dir):
    table, schema = f"{scratch_dir}/t", "k bigint, v string"
    rows = lambda *r: spark.createDataFrame(list(r), schema)
    now = lambda: sorted(tuple(r) for r in merged_rows(spark, table, schema, ["k"]).collect())
    assert now() == []
    merge_changes(spark, table, rows(), ["k"])
    assert now() == []
    merge_changes(spark, table, rows((1, "a"), (2, "b")), ["k"])
    broken = rows((1, "x"), (9, "y")).withColumn("v", F.when(F.col("k") == 9, F.raise_error(F.lit("lost"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="lost"):
        merge_changes(spark, table, broken, ["k"])
    assert now() == [(1, "a"), (2, "b")]
    # From here on each merge also writes out the whole table.
    for value in ("c", None, "d"):
        merge_changes(spark, table, rows((2, value), (3, value)), ["k"], whole_after=1)
        assert now() == [(1, "a"), (2, value), (3, value)]


def _feed(spark, odd, parts):
    """Split the export into files by object_id2 order, as batches landing in a folder."""
    folder = tempfile.mkdtemp(prefix="aqlake-feed-")
    raw = tables.raw_readings(spark, odd).toPandas().sort_values("object_id2")
    raw["site_id"] = raw["site_id"].astype("Int64")
    size = len(raw) // parts + 1
    chunks = [raw.iloc[i * size:(i + 1) * size] for i in range(parts)]
    return folder, chunks


def _land(folder, name, chunk):
    chunk.to_parquet(os.path.join(folder, f"raw_readings_{name}.parquet"), index=False)


def test_csv_round_trip_and_headerless(spark, scratch_dir):
    clean = inputs.clean_readings(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    files.csv_sink(clean, f"{scratch_dir}/csv")
    back = files.csv_scan(spark, f"{scratch_dir}/csv", schemas.READINGS_SCHEMA)
    assert back.exceptAll(clean).count() == 0 and back.count() == clean.count()
    # Made up for the test: a headerless station file with a quoted comma and a float id.
    with open(f"{scratch_dir}/stations.csv", "w", encoding="utf-8") as fh:
        fh.write('1,Temple Way,51.45,-2.58\n2.0,"Far, away",,-2.6\n')
    stations = files.csv_scan_headerless(spark, f"{scratch_dir}/stations.csv", T_STATION)
    assert sorted(tuple(r) for r in stations.collect()) == [
        (1, "Temple Way", 51.45, -2.58), (2, "Far, away", None, -2.6)]




def test_geojson_folder_reads_like_the_table(spark, sf001, scratch_dir):
    for r in tables.boundary_files(spark, sf001).collect():
        with open(os.path.join(scratch_dir, r.file_name), "w", encoding="utf-8") as fh:
            fh.write(r.content)
    from_folder = spatial.boundary_geometries(files.read_text_files(spark, scratch_dir))
    from_table = spatial.boundary_geometries(tables.boundary_files(spark, sf001))
    assert from_folder.exceptAll(from_table).count() == 0
    assert from_folder.count() == from_table.count()


def test_reload_table_from_csv_keeps_definition(spark, scratch_dir):
    db = "aqlake_test_reload"
    catalog.create_schema(spark, db, f"{scratch_dir}/db", {"measures": schemas.MEASURES_SCHEMA},
                          replace=True)
    # Made up for the test: a glossary with a quoted comma and an empty unit.
    with open(f"{scratch_dir}/m.csv", "w", encoding="utf-8") as fh:
        fh.write('measure,description,unit\nNO2,"Nitrogen dioxide, hourly",µg/m³\nRH,Humidity,\n')
    for _ in range(2):
        got = catalog.reload_table_from_csv(spark, f"{db}.measures", f"{scratch_dir}/m.csv", has_header=True)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("NO2", "Nitrogen dioxide, hourly", "µg/m³"), ("RH", "Humidity", None)]
    assert catalog.table_scan(spark, f"{db}.measures", limit=1).count() == 1


@pytest.mark.parametrize("job", ["rush_hour_means", "station_means", "wide_readings"])
def test_plans_stay_in_the_jvm(spark, sf001, job):
    from aqlake.plans import area_queries, station_queries

    mod = area_queries if job == "wide_readings" else station_queries
    df = getattr(mod, job)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_site_filter(spark, sf001):
    plan = inputs.clean_readings(spark, sf001).select("reading_id", "no2") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(site_id)" in plan
    assert "pm10" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_month_folder_prunes_partitions_and_time_table_pushes_filters(spark, odd):
    folder = tempfile.mkdtemp(prefix="aqlake-month-") + "/readings"
    loads.store_readings_by_month(spark, odd, folder=folder).collect()
    plan = spark.read.parquet(folder).where("year = 2020 AND month = 3") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    root = tempfile.mkdtemp(prefix="aqlake-ts-")
    loads.load_timeseries(spark, odd, root=root).collect()
    db = loads._database("aq_timeseries", odd)
    plan = spark.table(f"{db}.readings").where("date_time >= TIMESTAMP '2020-01-01 00:00:00'") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date_time), GreaterThanOrEqual(date_time" in plan
