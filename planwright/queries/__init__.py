"""Entry points for every job and report, each taking a SparkSession and a directory of Parquet tables.

The input directory is never modified. A query that runs a job starts from the planning tables in that
directory, writes to a new location in the shared directory, and reads the result back. To persist changes
to your tables, call the job directly with your own targets.
"""
