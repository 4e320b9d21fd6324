"""Reading landed files: CSV and JSON record exports, and control sheets kept
as CSV.

Every reader takes an explicit all-string schema (or builds one from a field
list), so blank and null stay distinct and no type is guessed from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def string_schema(fields) -> StructType:
    return StructType([StructField(f, StringType(), True) for f in fields])


def read_csv(spark: SparkSession, path: str | list[str], fields=None, encoding: str = "UTF-8",
             header: bool = True) -> DataFrame:
    """Header CSV (UTF-8 or Latin-1), quoted fields may span lines.

    With ``fields`` the columns are read as strings under those names;
    without, every column is read as a string under its header name.
    """
    reader = (spark.read.option("header", header).option("encoding", encoding).option("multiLine", True)
              .option("escape", '"').option("mode", "PERMISSIVE"))
    if fields is not None:
        reader = reader.schema(string_schema(fields))
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def read_record_export(spark: SparkSession, path: str | list[str], fields) -> DataFrame:
    """A landed survey export: a JSON array (or JSON lines) of records whose
    values are raw codes. Fields are read as strings in the given order;
    fields absent from a record are null, present but empty ones ``''``."""
    return (spark.read.schema(string_schema(fields)).option("multiLine", True)
            .option("primitivesAsString", True).json(path).select(*fields))


def read_control_sheet(spark: SparkSession, path: str | list[str], columns: list[str],
                       sheet_col: str = "sheet") -> DataFrame:
    """A control sheet exported as CSV with preamble lines and untidy headers.

    Returns one row per sheet line: ``sheet`` (the file), ``line`` (1-based)
    and the line's cells under ``columns``. Each file is read whole (sheets
    are small), split into lines and parsed as CSV, so the line order is kept
    and header detection can follow (see ``read_exclusion_sheets``).
    """
    csv_schema = ", ".join(f"`{c}` STRING" for c in columns)
    raw = spark.read.text(path, wholetext=True).withColumn(sheet_col, F.input_file_name())
    lines = raw.select(sheet_col, F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("pos", "text"))
    lines = lines.filter(F.col("text") != "")
    parsed = lines.select(sheet_col, (F.col("pos") + 1).cast("bigint").alias("line"),
                          F.from_csv(F.col("text"), csv_schema).alias("c"))
    return parsed.select(sheet_col, "line", *[F.col("c")[c].alias(c) for c in columns])


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small inline table; fields absent from a row are null."""
    names = [p.strip().split(" ")[0].strip("`") for p in schema.split(",")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
