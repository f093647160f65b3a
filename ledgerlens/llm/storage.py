"""Intermediate tables in the folder that all executors share, and how rows reach Python tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import new_output_dir

BATCH_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that a lost executor costs no recomputation."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python tasks in batches of some :data:`BATCH_BYTES`. By default a batch
    has 10,000 rows, and long ones fill buffers of many times that size on both sides."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
