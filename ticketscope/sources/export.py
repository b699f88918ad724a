"""CSV export of a wide-table sample that reads back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO date-time text with all six fraction digits, so no microsecond is lost.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Marks a quoted empty field on reading, to tell an empty string from NULL
# (an unquoted empty field). A control character never written by the export.
_EMPTY = "\u0001"
# Fields may hold line breaks, so one task reads a whole file: longer results are cut into more files.
ROWS_PER_FILE = 250_000

_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, one_file: bool = True) -> None:
    """Write df as CSV with a header into `path`, replacing earlier contents; large tables need several files."""
    writer = df.coalesce(1).write if one_file else df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.mode("overwrite").options(**_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by write_csv with the given schema."""
    df = (spark.read.schema(schema).options(**_OPTIONS)
          .option("multiLine", "true").option("emptyValue", _EMPTY).csv(path))
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])


def export_sample(facts: DataFrame, path: str, n: int = 100, order_by: str = "ticket_id") -> DataFrame:
    """Write the first n wide rows by `order_by` as CSV and return the file read back."""
    write_csv(facts.orderBy(order_by).limit(n), path)
    return read_csv(facts.sparkSession, path, facts.schema)
