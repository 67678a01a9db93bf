"""Ready-to-run jobs over stored tables.

Each job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame. Jobs
that also write tables put them under the session's shared work folder.
"""
