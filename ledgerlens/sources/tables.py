"""Reading stored tables.

Every job reads its inputs through :func:`read_table`, which gives declared columns their types
and passes all others through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw invoice lines as exported from the till system; every column nullable.
INVOICE_LINES_SCHEMA = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.DoubleType()),
    T.StructField("InvoiceDate", T.StringType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.DoubleType()),
    T.StructField("Country", T.StringType()),
])

# Monthly service record of a transit line.
LINE_MONTHS_SCHEMA = T.StructType([
    T.StructField("Line", T.StringType()),
    T.StructField("Month", T.StringType()),
    T.StructField("Scheduled", T.DoubleType()),
    T.StructField("Excess", T.DoubleType()),
    T.StructField("TOTAL", T.DoubleType()),
    T.StructField("Length", T.DoubleType()),
    T.StructField("Stations", T.IntegerType()),
    T.StructField("Opened", T.IntegerType()),
    T.StructField("Type", T.StringType()),
    T.StructField("delay_minutes", T.DoubleType()),
    T.StructField("is_peak", T.IntegerType()),
])

# One spreadsheet file per row, as ``binaryFile`` would load a folder.
WORKBOOK_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "line_months": LINE_MONTHS_SCHEMA,
    "invoice_workbooks": WORKBOOK_FILES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``data_dir``: its declared columns first, with their types, then
    any others as they are. Columns that a job does not use are pruned from the scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields}
    others = [df[c] for c in df.columns if c not in declared]
    return df.select(*[df[c].cast(t).alias(c) for c, t in declared.items()], *others)


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``data_dir`` as a stream of its Parquet files.

    Every file of the table folder (or the single file ``<name>.parquet``) is read once;
    the file source's log in the checkpoint makes that exact across restarts.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_folder(spark, path):
        return reader.option("pathGlobFilter", "*.parquet") \
            .option("recursiveFileLookup", "true").parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
