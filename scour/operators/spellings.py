"""Values that are spelled in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scour.operators.profile import col


def inconsistent_spellings(df: DataFrame) -> DataFrame:
    """Stored texts that differ from another of their column only in case or white space.

    One row per column and spelling: ``col_name``, ``value`` as stored, ``rows``
    holding it, and ``preferred``, the spelling that most rows hold (of equals the
    first by code point). Nulls and blank texts are left out. The table is first
    reduced to distinct values, so a value that most rows hold costs no more than
    any other.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("col_name"), col(c).alias("value")) for c in texts])))
    plain = F.trim(F.regexp_replace(F.lower("value"), r"\s+", " "))
    counts = cells.where("value is not null").groupBy("col_name", "value").agg(F.count("*").alias("rows"))
    counts = counts.withColumn("_plain", plain).where("_plain <> ''")
    alike = Window.partitionBy("col_name", "_plain")
    preferred = F.first("value").over(alike.orderBy(F.desc("rows"), "value"))
    counts = counts.withColumn("preferred", preferred).withColumn("_spellings", F.count("*").over(alike))
    return counts.where("_spellings > 1").select("col_name", "value", "rows", "preferred")
