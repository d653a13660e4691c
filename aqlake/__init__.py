"""aqlake: air-quality sensor analytics on Spark.

The library turns a raw export of hourly roadside sensor readings, a station list,
a station change log, area boundary files and a glossary of measures into clean,
typed tables, places stations in areas with a point-in-polygon join, loads
repeatable relational and time-ordered tables, and answers questions about the
readings (peaks, hourly and monthly means, latest values, exceedances, gaps and
more). Everything runs as ordinary DataFrame and Spark SQL operations.

Layout:

* ``sources``   - readers and writers (named tables, CSV, GeoJSON, Parquet, JDBC).
* ``functions`` - column expressions (time parsing, geometry, naming).
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, spatial join,
  profiling, windows, quantiles, station versions, models).
* ``plans``     - the jobs a user runs: each takes ``(spark, data_dir, ...)``.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

__all__ = ["schemas", "session"]
