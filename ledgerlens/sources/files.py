"""CSV exports, stored tables and views for outside tools.

CSV follows the common spreadsheet dialect: a header line, ``NA`` for a missing value,
quotes doubled inside quoted fields, values written exactly (no trimming), UTF-8.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}

CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as a folder of CSV parts at ``path``, which must not exist yet."""
    df.write.options(**CSV_OPTIONS).csv(path, compression=compression)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with a declared schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def export_cleaned(clean: DataFrame, quality: DataFrame, path: str) -> dict[str, str]:
    """Write the cleaned lines, their sales and returns and the quality summary as CSV. The lines are
    compressed with gzip: as plain text they take several times the space of all else in the job.

    ``clean`` is read once for each export, so it should be a stored table.
    """
    out = {name: f"{path.rstrip('/')}/{name}" for name in
           ["cleaned_lines", "sales_lines", "return_lines", "quality_summary"]}
    write_csv(clean, out["cleaned_lines"], "gzip")
    write_csv(clean.filter(F.col("quantity") > 0), out["sales_lines"], "gzip")
    write_csv(clean.filter(F.col("quantity") < 0), out["return_lines"], "gzip")
    write_csv(quality.coalesce(1), out["quality_summary"])
    return out


def write_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as Parquet at ``path``, which must not exist yet."""
    df.write.parquet(path)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Put the rows of ``df`` in the place of the table stored at ``path``, which ``df`` may read.

    The rows are first written beside the table, so a failed write leaves it as it was. The table
    then moves to ``<path>.before-<id>``, where it stays until its owner deletes it, and the new
    one takes its place.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    staged, before = f"{path}.new-{run}", f"{path}.before-{run}"
    write_table(df, staged)
    jvm = spark.sparkContext._jvm
    target, new, old = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, staged, before))
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target) and not files.rename(target, old):
        raise OSError(f"cannot move {path} aside; the new rows are in {staged}")
    if not files.rename(new, target):
        if files.exists(old):
            files.rename(old, target)
        raise OSError(f"cannot move {staged} to {path}, which is as it was")
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def update_files(spark: SparkSession, path: str, needed: Column,
                 change: Callable[[DataFrame], DataFrame]) -> int:
    """Apply ``change``, which keeps every row, to the Parquet files at ``path`` with a row for which
    ``needed`` is true. Returns how many files were written; the others are not touched.

    Each new file takes the place of the old one in one step, so readers always find every row, as it
    was or changed. A run that fails leaves some files changed; the next one does the rest.
    """
    file = F.col("_metadata.file_path")
    names = [r[0] for r in spark.read.parquet(path).filter(needed).select(file).distinct().collect()]
    if not names:
        return 0
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    places = {hashlib.md5(n.encode()).hexdigest(): jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(n)) for n in names}
    exact = [re.sub(r"([*?\[\]{}\\])", r"\\\1", p.toString()) for p in places.values()]
    old = spark.read.parquet(*exact)
    staged = f"{path.rstrip('/')}.new-{uuid.uuid4().hex}"
    # All rows of a file go to one task, which writes one file.
    change(old.withColumn("replaced", F.md5(file))).repartition("replaced").write.partitionBy("replaced").parquet(staged)
    if spark.read.parquet(staged).count() != old.count():
        raise ValueError(f"the change lost or added rows; {path} is as it was, the new files are in {staged}")
    store, top = jvm.org.apache.hadoop.fs.FileContext.getFileContext(conf), jvm.org.apache.hadoop.fs.Path(staged)
    files = top.getFileSystem(conf)
    over = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    over[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    for key, place in places.items():
        new, = files.globStatus(jvm.org.apache.hadoop.fs.Path(f"{staged}/replaced={key}/part-*"))
        store.rename(new.getPath(), files.makeQualified(place), over)
    files.delete(top, True)
    spark.catalog.refreshByPath(path)
    return len(places)


def add_batch(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` to the table at ``path`` as one more ``batch=<id>`` folder.

    The rows are written under a name that readers skip and then renamed, so a failed write leaves
    the table as it was. Nothing that the table holds is written again.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    staged, batch = f"{path}/_new-{run}", f"{path}/batch={run}"
    write_table(df, staged)
    jvm = spark.sparkContext._jvm
    new, place = jvm.org.apache.hadoop.fs.Path(staged), jvm.org.apache.hadoop.fs.Path(batch)
    files = new.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.rename(new, place):
        raise OSError(f"cannot move {staged} to {batch}; the table is as it was")
    spark.catalog.refreshByPath(path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches added to the table at ``path``; none if it has no batch yet."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark names the files in it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def publish_view(df: DataFrame, name: str = "line_performance_kpis") -> DataFrame:
    """Drop the temporary view ``name`` if it exists, then create it over ``df``."""
    spark = df.sparkSession
    spark.catalog.dropTempView(name)
    df.createTempView(name)
    return spark.table(name)
