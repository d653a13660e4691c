"""Cleaning the raw sensor export.

The raw export has text times with offsets, missing site ids, NaN values,
repeated rows (a repeat carries the same ``object_id2``) and an always-empty
``object_id`` column. Cleaning is one scan and one de-duplicating aggregate:

* rows without a site id are dropped (this filter reaches the Parquet scan);
* the time text is parsed to a UTC instant; unparseable or null times drop;
* the instant must fall in the study period, both ends included;
* measures are narrowed to float with NaN read as null;
* copies of one ``object_id2`` collapse to one row. The aggregate is
  partial before the shuffle, so even a very hot group of copies leaves each
  map task as a single row. A task holds all its different readings in memory
  meanwhile, so tasks are kept small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqlake.functions.timefmt import parse_instant, within
from aqlake.schemas import MEASURES, STUDY_END, STUDY_START
from aqlake.session import small_tasks


def measure_value(name: str) -> Column:
    """Raw double measure as float, NaN as null."""
    return F.nanvl(F.col(name), F.lit(None).cast("double")).cast("float").alias(name)


def typed_readings(raw: DataFrame) -> DataFrame:
    """Every raw row typed: reading_id, site_id, parsed date_time, float measures.

    No row is dropped or de-duplicated here; ``object_id`` is left out.
    """
    return raw.select(
        F.col("object_id2").alias("reading_id"),
        F.col("site_id"),
        parse_instant("date_time").alias("date_time"),
        *[measure_value(m) for m in MEASURES],
    )


def study_period(ts: str = "date_time", lo: str = STUDY_START, hi: str = STUDY_END) -> Column:
    """lo <= ts <= hi; a null time is not in the period."""
    return within(ts, lo, hi)


def kept_readings(raw: DataFrame, lo: str = STUDY_START, hi: str = STUDY_END) -> DataFrame:
    """Typed rows that cleaning keeps, before copies collapse."""
    return typed_readings(raw.where(F.col("site_id").isNotNull())).where(study_period(lo=lo, hi=hi))


def collapse_copies(readings: DataFrame) -> DataFrame:
    """One row per reading_id. Copies are equal rows, so any filter on the
    reading's own columns may run before this and shrink the shuffle."""
    small_tasks(readings.sparkSession)
    return readings.dropDuplicates(["reading_id"])


def clean_readings(raw: DataFrame, lo: str = STUDY_START, hi: str = STUDY_END) -> DataFrame:
    """Clean, typed readings in the study period, one row per reading_id."""
    return collapse_copies(kept_readings(raw, lo, hi))


def clean_rejects(raw: DataFrame, lo: str = STUDY_START, hi: str = STUDY_END) -> DataFrame:
    """Raw rows that cleaning drops, one per object_id2, with the first reason.

    Reasons: ``no_site``, ``bad_time`` (null or unparseable), ``out_of_range``.
    """
    parsed = parse_instant("date_time")
    reason = (
        F.when(F.col("site_id").isNull(), F.lit("no_site"))
        .when(parsed.isNull(), F.lit("bad_time"))
        .when(~within(parsed, lo, hi), F.lit("out_of_range"))
    )
    return (
        raw.select("object_id2", "site_id", "date_time", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["object_id2"])
    )


def distinct_raw(raw: DataFrame) -> DataFrame:
    """Raw rows with copies of one object_id2 collapsed."""
    small_tasks(raw.sparkSession)
    return raw.dropDuplicates(["object_id2"])
