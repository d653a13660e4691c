"""Monthly means that stay right when later exports correct earlier readings.

Readings and monthly means are stored side by side. An export adds a version to both, under
one number, and counts from the moment that its means are complete; readings whose means
never followed are passed over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake import schemas
from aqlake.operators import cleaning
from aqlake.plans import inputs
from aqlake.session import job_folder
from aqlake.sources import tables
from aqlake.sources.storage import committed_versions, merged_rows, next_version_path, signature

MONTH = ["site_id", "year", "month"]
MONTHS = "site_id bigint, year int, month int, readings bigint, mean_no2 double, readings_before bigint, mean_no2_before double"
LATER_READINGS = "later_readings"


def stored_readings(spark: SparkSession, store: str) -> DataFrame:
    """All readings as the exports so far have left them."""
    return merged_rows(spark, f"{store}/readings", schemas.READINGS_SCHEMA, ["reading_id"], committed_versions(spark, f"{store}/months"))


def stored_means(spark: SparkSession, store: str) -> DataFrame:
    """The monthly means of all readings: ``site_id, year, month, readings, mean_no2``."""
    return merged_rows(spark, f"{store}/months", MONTHS, MONTH).where("readings > 0").select(*MONTH, "readings", "mean_no2")


def apply_export(spark: SparkSession, store: str, readings: DataFrame) -> DataFrame:
    """Take in clean readings and return the months that they change, with their figures before and after.

    A reading replaces the stored one of its id. Only readings that are new or differ are
    written, and only the months that they leave or enter are counted again, from all their
    readings. Applying an export again changes nothing.
    """
    before = stored_readings(spark, store)
    path = max(next_version_path(spark, f"{store}/{part}").rsplit("/", 1)[1] for part in ("readings", "months"))
    readings.select(*schemas.READINGS_SCHEMA.names).subtract(before).write.parquet(f"{store}/readings/{path}")
    written = spark.read.schema(schemas.READINGS_SCHEMA).parquet(f"{store}/readings/{path}")
    month = ["site_id", F.year("date_time").alias("year"), F.month("date_time").alias("month")]
    changed = before.join(written.select("reading_id"), "reading_id", "left_semi").select(*month).unionByName(written.select(*month)).distinct()
    after = before.join(written.select("reading_id"), "reading_id", "left_anti").unionByName(written).select(*month, "no2")
    counted = after.join(changed, MONTH, "left_semi").groupBy(*MONTH).agg(F.count("*").alias("readings"), F.avg("no2").alias("mean_no2"))
    old = stored_means(spark, store).withColumnsRenamed({"readings": "readings_before", "mean_no2": "mean_no2_before"})
    changed.join(counted, MONTH, "left").join(old, MONTH, "left").select(
        *MONTH, F.coalesce("readings", F.lit(0).cast("long")).alias("readings"), "mean_no2",
        F.coalesce("readings_before", F.lit(0).cast("long")).alias("readings_before"), "mean_no2_before").write.parquet(f"{store}/months/{path}")
    return revisions(spark, f"{store}/months/{path}")


def revisions(spark: SparkSession, version: str) -> DataFrame:
    """What one export changed: ``site_id, year, month`` with readings and mean NO2 before and after."""
    return spark.read.schema(MONTHS).parquet(version).select(
        *MONTH, "readings_before", F.col("readings").alias("readings_after"), "mean_no2_before", F.col("mean_no2").alias("mean_no2_after"))


def revised_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which published monthly figures the folder's later export changes.

    The store belongs to the two exports as they are now; what is already applied isn't again.
    """
    state = signature(spark, [tables.table_path(data_dir, name) for name in (schemas.RAW_READINGS, LATER_READINGS)])
    store = job_folder(spark, data_dir, f"revisions_{hashlib.sha256(repr(state).encode()).hexdigest()[:16]}")
    done = committed_versions(spark, f"{store}/months")
    if not done:
        apply_export(spark, store, inputs.clean_readings(spark, data_dir))
    if len(done) < 2:
        return apply_export(spark, store, cleaning.clean_readings(tables.read_table(spark, data_dir, LATER_READINGS)))
    return revisions(spark, f"{store}/months/v={done[1]:06d}")


REVISED_MONTHLY_MEANS_SQL = f"""
WITH {inputs.clean_readings_sql("later", "later_readings").strip()},
after AS (SELECT * FROM clean_readings WHERE reading_id NOT IN (SELECT reading_id FROM later) UNION ALL SELECT * FROM later),
touched AS (SELECT DISTINCT site_id, year(date_time) AS year, month(date_time) AS month FROM (
    (SELECT * FROM clean_readings EXCEPT SELECT * FROM after) UNION ALL (SELECT * FROM after EXCEPT SELECT * FROM clean_readings)) x),
b AS (SELECT site_id, year(date_time) AS year, month(date_time) AS month, count(*) AS n, avg(no2) AS v FROM clean_readings GROUP BY 1, 2, 3),
a AS (SELECT site_id, year(date_time) AS year, month(date_time) AS month, count(*) AS n, avg(no2) AS v FROM after GROUP BY 1, 2, 3)
SELECT site_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, coalesce(b.n, 0) AS readings_before, coalesce(a.n, 0) AS readings_after,
       b.v AS mean_no2_before, a.v AS mean_no2_after
FROM touched LEFT JOIN b USING (site_id, year, month) LEFT JOIN a USING (site_id, year, month)
"""
