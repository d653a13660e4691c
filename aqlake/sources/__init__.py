"""Readers and writers: named input tables, CSV, GeoJSON, Parquet and JDBC."""
