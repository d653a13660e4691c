"""Tables that jobs keep up to date: corrected exports, live gaps, revised means and charts from stored tables."""

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from aqlake import schemas
from aqlake.plans import charts, file_reports, inputs, loads, revisions
from aqlake.sources import catalog
from aqlake.sources.storage import committed_versions
from aqlake.sources.tables import constituency_list

UTC = datetime.timezone.utc


def export(spark, rows):
    """Made-up export rows: id, time, site and NO2."""
    given = spark.createDataFrame(rows, "object_id2 long, date_time string, site_id long, no2 double")
    return given.select(*(F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RAW_READINGS_SCHEMA))


def readings(spark, rows):
    given = spark.createDataFrame(rows, "reading_id long, site_id long, date_time timestamp, no2 float")
    return given.select(*(F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.READINGS_SCHEMA))


def test_months_that_a_corrected_export_lacks_are_gone(spark, scratch_dir):
    source, folder = f"{scratch_dir}/in", f"{scratch_dir}/by_month"
    export(spark, [(1, "2020-01-05T00:00:00+00:00", 1, 1.0), (2, "2020-02-05T00:00:00+00:00", 1, 1.0)]).write.parquet(f"{source}/raw_readings.parquet")
    assert loads.store_readings_by_month(spark, source, folder).count() == 2
    export(spark, [(2, "2020-02-05T00:00:00+00:00", 1, 2.0)]).write.mode("overwrite").parquet(f"{source}/raw_readings.parquet")
    assert [tuple(r) for r in loads.store_readings_by_month(spark, source, folder).collect()] == [(2020, 2, 1)]
    assert [r["no2"] for r in spark.read.parquet(folder).collect()] == [2.0]


def test_a_merge_stores_only_what_differs(spark, scratch_dir):
    at = datetime.datetime(2020, 1, 1, tzinfo=UTC)
    table = f"{scratch_dir}/readings"
    for rows in ([(1, 1, at, 1.0), (2, 1, at, None)], [(1, 1, at, 1.0), (2, 1, at, None)], [(1, 1, at, 5.0), (2, 1, at, None), (3, 1, at, 1.0)]):
        loads.merge_batch(spark, table, readings(spark, rows))
    written = [spark.read.schema(schemas.READINGS_SCHEMA).parquet(f"{table}/v={n:06d}").count() for n in committed_versions(spark, table)]
    assert written == [2, 0, 2]


def test_files_with_columns_in_another_order(spark, sf001, scratch_dir):
    """Area ids in a file that lists the name first."""
    areas = constituency_list(spark, sf001).toPandas()
    areas[["constituency_name", "constituency_id"]].to_csv(f"{scratch_dir}/areas.csv", index=False, header=False)
    pd.DataFrame([[1.5, 2.5, 7, "Far"]]).to_csv(f"{scratch_dir}/stations.csv", index=False, header=False)
    for name, columns in (("readings", schemas.RAW_READINGS_SCHEMA.names), ("measures", ["measure", "desc", "unit"])):
        pd.DataFrame(columns=columns).to_csv(f"{scratch_dir}/{name}.csv", index=False)
    given = {name: f"{scratch_dir}/{name}.csv" for name in ("readings", "measures", "stations", "areas")} | {"boundaries": scratch_dir}
    folder = file_reports.import_files(spark, f"{scratch_dir}/data", **given, area_columns=["constituency_name", "constituency_id"],
                                       station_columns=["latitude", "longitude", "site_id", "station_name"])
    found = constituency_list(spark, folder).toPandas()
    assert dict(zip(found["constituency_id"], found["constituency_name"])) == dict(zip(areas["constituency_id"], areas["constituency_name"]))
    assert tuple(spark.read.parquet(f"{folder}/station_list.parquet").select("site_id", "station_name", "latitude").first()) == (7, "Far", 1.5)
    with pytest.raises(ValueError, match="expected the columns"):
        file_reports.import_files(spark, f"{scratch_dir}/data", **given, area_columns=["name", "id"])


def test_means_follow_corrections(spark, scratch_dir):
    at = lambda month, day=1: datetime.datetime(2020, month, day, tzinfo=UTC)
    store = f"{scratch_dir}/store"
    first = [(1, 1, at(1), 10.0), (2, 1, at(1, 2), 20.0), (3, 1, at(2), 30.0), (4, 2, at(1), None), (5, 2, at(3), 7.0)]
    later = [(2, 1, at(2, 2), 20.0), (4, 2, at(1), None), (5, 3, at(3), 7.0), (6, 1, at(1, 3), 40.0)]  # moved on, sent again, another site, new
    assert revisions.apply_export(spark, store, readings(spark, first)).count() == 4

    def matches_a_recount():
        month = [F.year("date_time").alias("year"), F.month("date_time").alias("month")]
        count = revisions.stored_readings(spark, store).groupBy("site_id", *month).agg(F.count("*").alias("readings"), F.avg("no2").alias("mean_no2"))
        return sorted(map(tuple, count.collect()), key=str) == sorted(map(tuple, revisions.stored_means(spark, store).collect()), key=str)

    assert matches_a_recount()
    broken = readings(spark, later).withColumn("no2", F.when(F.col("reading_id") == 6, F.raise_error(F.lit("lost")).cast("float")).otherwise(F.col("no2")))
    with pytest.raises(Exception, match="lost"):
        revisions.apply_export(spark, store, broken)
    assert revisions.stored_readings(spark, store).count() == 5 and matches_a_recount()
    # Readings that were written without their means don't count either.
    readings(spark, later).write.parquet(f"{store}/readings/v=000009")
    assert revisions.stored_readings(spark, store).count() == 5
    changed = sorted(map(tuple, revisions.apply_export(spark, store, readings(spark, later)).collect()))
    assert changed == [(1, 2020, 1, 2, 2, 15.0, 25.0), (1, 2020, 2, 1, 2, 30.0, 25.0), (2, 2020, 3, 1, 0, 7.0, None), (3, 2020, 3, 0, 1, None, 7.0)]
    assert revisions.stored_readings(spark, store).count() == 6 and matches_a_recount()
    assert revisions.apply_export(spark, store, readings(spark, later)).count() == 0 and matches_a_recount()


def test_charts_of_one_station_at_any_interval(spark):
    at = lambda *t: datetime.datetime(*t, tzinfo=UTC)
    stations = spark.createDataFrame([(1, "A"), (2, "A"), (3, "a"), (4, None)], "site_id long, station_name string")
    own = readings(spark, [(1, 1, at(2020, 2, 29, 10, 14), 1.0), (2, 2, at(2020, 2, 29, 10, 0), 3.0), (3, 1, at(2020, 4, 1, 10, 15), None), (4, 3, at(2020, 4, 1), 9.0), (5, 4, at(2020, 4, 1), 9.0)])
    found = charts.chart_series(own, stations, ("15 minutes", "3 months", "2 years"), ["A"]).orderBy("interval", "bucket_start")
    assert [(r["interval"], r["bucket_start"].replace(tzinfo=UTC), r["readings"], r["avg_no2"]) for r in found.collect()] == [
        ("15 minutes", at(2020, 2, 29, 10), 2, 2.0), ("15 minutes", at(2020, 4, 1, 10, 15), 1, None),
        ("2 years", at(2020, 1, 1), 3, 2.0), ("3 months", at(2020, 1, 1), 2, 2.0), ("3 months", at(2020, 4, 1), 1, None)]
    assert charts.chart_series(own, stations, ("year",)).where("station_name is null").count() == 1
    for wrong in ("fortnight", "0 days", "3 months ago"):
        with pytest.raises(ValueError):
            charts.interval_code(wrong)


def test_stored_tables_are_loaded_once(spark, sf001, monkeypatch):
    assert loads.stored_tables(spark, sf001)["readings"].count() == inputs.clean_readings(spark, sf001).count()
    monkeypatch.setattr(loads, "load_relational", lambda *_: pytest.fail("loaded again"))
    assert loads.stored_tables(spark, sf001)["stations"].count() > 0
    monkeypatch.setattr(catalog, "current_slot", lambda *_: None)
    with pytest.raises(pytest.fail.Exception):
        loads.stored_tables(spark, sf001)
