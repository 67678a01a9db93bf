"""scour: profile, diagnose, clean and evaluate large messy tables on Spark.

Every operator is a plain function from DataFrame(s) to DataFrame, built on
``pyspark.sql`` and ``pyspark.ml``. Reports are DataFrames too, so they can be
written, joined and scheduled like any other table.
"""

__version__ = "0.1.0"
