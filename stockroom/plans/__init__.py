"""Batch jobs, organized by domain.

Each module contains DataFrame transformations and job entry points that take ``(spark, data_dir)``
and apply them to the shop's tables. Jobs that write output accept an ``output_dir``, which defaults
to a new directory in shared storage. A ``.sql`` file named after a job is an independent reference
query that the tests use to verify its result.
"""
