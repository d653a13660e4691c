"""Each job against a DuckDB statement of the same result, on the shared tables and on the odd copy."""

import importlib

import pytest

from tests.oracle import check_query


def test_ozone_running_means_at_larger_scale(spark):
    """The smaller folders have too few consecutive ozone hours for any 8-hour mean."""
    import os

    from aqlake.plans import site_sequences
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), "sf0.1")
    rows = check_query(site_sequences.ozone_daily_max_8h(spark, data_dir), data_dir,
                       site_sequences.OZONE_DAILY_MAX_8H_SQL)
    assert rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_sites_within_five_percent(spark, folder):
    import os

    from pyspark.sql import functions as F

    from aqlake.plans import inputs, site_series
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    got = {(r.year, r.month): r.approx_sites
           for r in site_series.approx_distinct_sites_per_month(spark, data_dir).collect()}
    exact = inputs.clean_readings(spark, data_dir).groupBy(
        F.year("date_time").alias("y"), F.month("date_time").alias("m")).agg(
        F.count_distinct("site_id").alias("n")).collect()
    assert set(got) == {(r.y, r.m) for r in exact}
    for r in exact:
        assert abs(got[(r.y, r.m)] - r.n) <= 0.05 * r.n


def test_one_year_is_selected_in_the_scan(spark, sf001):
    from aqlake.plans import inputs

    plan = inputs.kept_readings(spark, sf001, 2022)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date_time,2021-12-31)" in plan


def test_stations_in_a_second_session(spark, sf001, monkeypatch):
    from aqlake.plans import inputs

    class Gone:
        def unpersist(self):
            raise AssertionError("a stopped session's frame was touched")

    monkeypatch.setattr(inputs, "_STATION_CACHE", {("stopped-application", sf001, ()): Gone()})
    assert inputs.resolved_stations(spark, sf001).count() > 0
