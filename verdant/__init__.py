"""verdant: Spark jobs for campus water, sensor, footprint and community data.

The package is organised by role:

- ``sources``: readers that turn raw tables, uploaded file lines and posted
  JSON bodies into typed DataFrames.
- ``functions``: column expressions shared by many jobs (number and time
  parsing, calendar parts).
- ``operators``: DataFrame-to-DataFrame transformations, one per question
  the data answers (monthly totals, leak alerts, forecasts, footprints, ...).
- ``plans``: runnable jobs of ``(spark, data_dir)`` that read the stored
  tables, call the operators and, where a job publishes data, write tables.
- ``streaming``: Structured Streaming versions of the jobs that must stay
  current while data arrives.
"""

__version__ = "0.1.0"
