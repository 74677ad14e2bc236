"""CSV import and export with a header row and declared schemas.

Quotes are doubled inside quoted fields (``escape='"'``), so text with commas,
double quotes and line breaks survives; only an empty field reads back as
null, so words such as ``NA`` or ``None`` stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true",
               "nullValue": "", "emptyValue": "", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


# Fields may hold line breaks, so one task reads a whole file; larger exports are split into several.
ROWS_PER_FILE = 1_000_000


def write_snapshot_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as CSV files of bounded size with a header row and no index."""
    (df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").csv(path))


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with a header row and a declared schema (never inferred)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)


def ensure_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> None:
    """Create an empty table with the given columns unless one exists at ``path``."""
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)
