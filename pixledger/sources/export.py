"""CSV export of rendered statements, for download and spreadsheets.

The export is UTF-8 text with one header line, at the top of the first part
file, so the part files joined in name order are one CSV file. Fields holding
commas, quotes or line breaks are quoted, quotes inside them doubled; booleans
are written true or false and dates yyyy-MM-dd. Rows are sorted by position
and line number; these sort keys stay columns for readers that load the rows
unordered.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    # Values are written exactly: no trimming of leading or trailing spaces.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Reading back: quoted fields may span lines. A null is written as an empty
# unquoted field and an empty string as "", so only the unquoted empty field
# may read as null; the null marker is set to a character text never holds.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0000"}

LINES_SCHEMA = T.StructType([
    T.StructField("merchant_name", T.StringType()), T.StructField("event_date", T.DateType()),
    T.StructField("position", T.IntegerType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("label", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("is_balance", T.BooleanType()),
])


def export_path(root: str, start: dt.date, end: dt.date, merchant: str | None) -> str:
    """Folder of the export for these parameters; a new export replaces it."""
    who = "all" if merchant is None else hashlib.sha1(merchant.encode("utf-8")).hexdigest()[:12]
    return os.path.join(root, f"statement_{start:%Y%m%d}_{end:%Y%m%d}_{who}")


def write_statement_csv(lines: DataFrame, path: str) -> None:
    names = lines.columns
    # The header is a row of its own that sorts first; the writer's would stand in every part file.
    header = lines.sparkSession.range(1).select(F.lit(0).alias("_position"), F.lit(0).alias("_line"), *(F.lit(c).alias(c) for c in names))
    text = lines.select(F.col("position").alias("_position"), F.col("line_no").alias("_line"), *(F.col(c).cast("string") for c in names))
    header.union(text).orderBy("_position", "_line").select(names).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_statement_csv(spark: SparkSession, path: str) -> DataFrame:
    text = spark.read.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in LINES_SCHEMA])).options(**READ_OPTIONS).csv(path)
    return text.where(F.col("position") != "position").select(*(F.col(f.name).cast(f.dataType) for f in LINES_SCHEMA))
