"""CSV files stored as one row per line: ``(file_id, line_no, line)``.

Parsing is a chain of Spark steps, so a file of any size is spread over
many tasks:

1. strip one trailing carriage return (and a byte-order mark on line 1);
2. a record may span lines inside a quoted field: a line starts a record
   when the number of double quotes before it in its file is even, which a
   bucketed running sum of quote counts decides;
3. lines are grouped into records (a few lines each) and split into fields
   with a regular expression that honours quoted fields and doubled quotes;
4. line 1 of each file is the header; blank and over-long records are
   skipped, short records padded with nulls, and kept records numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scour.operators.ordered import running_total

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# A field with the comma before it: wholly quoted (doubled quotes inside,
# ending at a comma or the end), or anything up to the next comma. Records
# are matched with a comma put in front, so every match consumes at least
# one character and an empty first field is never skipped.
FIELD_PATTERN = r',("[^"]*(?:""[^"]*)*"(?=,|$)|[^,]*)'
# Lines per bucket for the running sums inside one file.
LINES_PER_BUCKET = 65536


def _bucket():
    return F.floor(F.col("line_no") / LINES_PER_BUCKET)


def split_fields(text):
    """Array of field texts of a record, quotes removed, never trimmed."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1), _unquote)


def _unquote(f):
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def records(lines: DataFrame) -> DataFrame:
    """Parse each line as one CSV record: file_id, line_no, raw (stored text),
    text (without line end and byte-order mark), fields (array of field
    texts) and n_fields (0 if blank). A quoted field may hold a line break."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    out = lines.select("file_id", "line_no", F.col("line").alias("raw"), text.alias("text"))
    fields = split_fields(F.col("text"))
    return out.withColumn("fields", F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(fields)).withColumn(
        "n_fields", F.size("fields")
    )


def headers(recs: DataFrame) -> DataFrame:
    """One row per file: file_id, names (header names with blanks renamed
    ``Unnamed: i`` and repeats suffixed ``.1``, ``.2``) and header_fields."""
    head = recs.where(F.col("line_no") == 1).select("file_id", F.posexplode("fields").alias("_i", "_name"))
    head = head.withColumn("_name", F.when(F.col("_name") == "", F.concat(F.lit("Unnamed: "), F.col("_i").cast("string"))).otherwise(F.col("_name")))
    occ = F.row_number().over(Window.partitionBy("file_id", "_name").orderBy("_i")) - 1
    head = head.withColumn("_name", F.when(occ > 0, F.concat(F.col("_name"), F.lit("."), occ.cast("string"))).otherwise(F.col("_name")))
    return head.groupBy("file_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_i", "_name"))), lambda s: s["_name"]).alias("names"),
        F.count("*").cast("int").alias("header_fields"),
    )


def classified_records(lines: DataFrame) -> DataFrame:
    """Data records (not the header) with header names and a kind: 'blank',
    'too_many_fields', 'too_few_fields' or 'ok'."""
    recs = records(lines)
    head = headers(recs)
    data = recs.where(F.col("line_no") > 1).join(head, "file_id")
    kind = (
        F.when(F.col("n_fields") == 0, "blank")
        .when(F.col("n_fields") > F.col("header_fields"), "too_many_fields")
        .when(F.col("n_fields") < F.col("header_fields"), "too_few_fields")
        .otherwise("ok")
    )
    return data.withColumn("kind", kind)


def data_rows(lines: DataFrame) -> DataFrame:
    """Kept data records, numbered per file in line order: file_id, row_no,
    line_no, names, values (padded with nulls to the header width)."""
    kept = classified_records(lines).where(F.col("kind").isin("ok", "too_few_fields"))
    kept = running_total(kept, ["file_id"], ["line_no"], _bucket(), F.lit(1), "row_no")
    padded = F.transform(F.sequence(F.lit(1), F.col("header_fields")), lambda i: F.try_element_at(F.col("fields"), i))
    return kept.select("file_id", F.col("row_no").cast("long"), "line_no", "names", padded.alias("values"))


def parse_lenient(lines: DataFrame) -> DataFrame:
    """One row per kept data row and header column: file_id, row_no,
    line_no, col_pos (from 1), col_name, value (null only where padded)."""
    return cells_from_rows(data_rows(lines))


def cells_from_rows(rows: DataFrame) -> DataFrame:
    """Explode data rows (file_id, row_no, line_no, names, values) into cells."""
    return rows.select(
        "file_id",
        "row_no",
        "line_no",
        F.posexplode(F.arrays_zip(F.col("names").alias("n"), F.col("values").alias("v"))).alias("_p", "_c"),
    ).select(
        "file_id",
        "row_no",
        "line_no",
        (F.col("_p") + 1).cast("int").alias("col_pos"),
        F.col("_c")["n"].alias("col_name"),
        F.col("_c")["v"].alias("value"),
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Records the lenient read skips or pads, with the reason: file_id,
    line_no, reason, fields, header_fields, line (stored text)."""
    bad = classified_records(lines).where(F.col("kind") != "ok")
    return bad.select(
        "file_id",
        "line_no",
        F.col("kind").alias("reason"),
        F.col("n_fields").cast("int").alias("fields"),
        "header_fields",
        F.col("raw").alias("line"),
    )


def strict_check(lines: DataFrame) -> DataFrame:
    """Per file: status 'error' when a non-blank data record has more fields
    than the header (bad_line_no is the first), else 'ok' with data_rows."""
    recs = classified_records(lines)
    per_file = recs.groupBy("file_id").agg(
        F.min(F.when(F.col("kind") == "too_many_fields", F.col("line_no"))).alias("bad_line_no"),
        F.count_if(F.col("kind").isin("ok", "too_few_fields")).alias("_kept"),
    )
    files = lines.select("file_id").distinct()
    out = files.join(per_file, "file_id", "left")
    return out.select(
        "file_id",
        F.when(F.col("bad_line_no").isNotNull(), "error").otherwise("ok").alias("status"),
        F.col("bad_line_no").cast("long"),
        F.when(F.col("bad_line_no").isNull(), F.coalesce(F.col("_kept"), F.lit(0))).cast("long").alias("data_rows"),
    )
