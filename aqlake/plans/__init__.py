"""Jobs a user runs. Each takes ``(spark, data_dir, ...)`` and returns a DataFrame."""
