"""velocohort: cohort and retention analytics for bike-share trip logs on Spark.

The package is organised by role:

* ``functions``  column expressions (ISO-8601 instants, elapsed-day ages, JSON fields)
* ``sources``    declared schemas, day-partitioned tables, registry snapshots, landing parser
* ``operators``  DataFrame-to-DataFrame steps (summaries, first-seen, ages, flags, rates)
* ``plans``      end-to-end batch jobs that read and write tables (daily increment, backfill)
* ``streaming``  Structured Streaming versions of the ingest and maintenance jobs
"""

__version__ = "0.1.0"
