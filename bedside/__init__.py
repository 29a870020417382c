"""bedside: sustained-breach monitoring of keyed time series on Spark.

The package turns raw monitor readings into windowed averages and raises an
alert when a key (a patient, a user, a bed) stays above a threshold for
several adjacent event-time windows.  Every operator is a DataFrame to
DataFrame function, so the same code runs as a batch job over landed tables
and inside Structured Streaming queries.

Sub-packages:

* ``functions``  column expressions: exact means, rounding, text rendering,
  timestamp and JSON decoding.
* ``operators``  table operators: windows, breaches, alerts, runs, dense row
  numbering, preparation, tick series, report history, data-quality profiles.
* ``sources``    readers and writers: parquet tables, NDJSON tick files,
  headed CSV data sets, raw reading lines, intake workbooks.
* ``plans``      whole jobs built from the operators, one function per job,
  each taking ``(spark, data_dir)``.
* ``streaming``  the Structured Streaming monitor and its arrival replay.

``python -m bedside`` lists, runs and explains the jobs and starts the
monitor from the command line.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
