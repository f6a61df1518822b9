"""Named report and change jobs over the raw tables.

Every job is a function of ``(spark, root)`` plus keyword parameters and
returns a DataFrame. Where the result can be stated in SQL, the SQL sits
beside the job as a constant ending in ``_SQL``; it is written for DuckDB
over views named after the raw tables and is used to test the job.
"""
