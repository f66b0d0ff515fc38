"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs run the library on the input tables with the default rules. Any output tables are written to a
scratch directory; use ``loads`` and ``streaming`` directly to store them permanently.
"""
