"""Streaming jobs: several batches, a stop and restart, repeated rows across files; the final
tables must equal the batch jobs over all the input."""

import glob
import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning
from ledgerlens.sources.tables import read_table, stream_table
from ledgerlens.streaming import jobs


def _rows(df):
    def norm(v):
        return round(v, 9) if isinstance(v, float) and not math.isnan(v) else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def staged(spark, small_dir, tmp_path_factory):
    """The small tables split into several files, plus a file repeating some raw lines."""
    root = str(tmp_path_factory.mktemp("stage"))
    lines = read_table(spark, small_dir, "invoice_lines")
    lines.repartition(4).write.parquet(f"{root}/invoice_lines")
    lines.limit(200).write.parquet(f"{root}/repeats")
    read_table(spark, small_dir, "line_months").repartition(3).write.parquet(f"{root}/line_months")
    read_table(spark, small_dir, "invoice_workbooks").write.parquet(f"{root}/invoice_workbooks")
    parts = sorted(glob.glob(f"{root}/invoice_lines/*.parquet"))
    parts += sorted(glob.glob(f"{root}/repeats/*.parquet"))
    return root, parts, lines


def _feed(dst_table, files):
    os.makedirs(dst_table, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(dst_table, os.path.basename(f).replace(
            "part-", f"part-{len(os.listdir(dst_table))}-")))


def _run_twice(job, spark, staged, scratch):
    root, parts, lines = staged
    data = f"{scratch}/data"
    table = f"{data}/invoice_lines.parquet"
    _feed(table, parts[:2])
    base = f"{scratch}/out"
    job(spark, data, base=base, max_files_per_trigger=1)
    _feed(table, parts[2:])
    return job(spark, data, base=base, max_files_per_trigger=1), lines


def _unfenced_sales(lines):
    clean = cleaning.finish_lines(cleaning.home_market_lines(lines))
    return clean, clean.filter(F.col("quantity") > 0)


def test_repeats_are_known_by_the_whole_row(spark):
    rows = [("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), ("a", "null", 0.0), ("a", "", 0.0),
            ('a","t":"', None, 0.0), ("a", None, None), ("a", None, float("nan")), ("a", None, float("nan"))]
    df = spark.createDataFrame(rows, "s string, t string, x double")
    assert jobs.drop_repeats(df).count() == df.distinct().count() == 7


def test_each_arriving_line_is_looked_up_once(spark, staged, scratch):
    _feed(f"{scratch}/data/invoice_lines.parquet", staged[1])
    jobs.use_rocksdb_state(spark)
    query = jobs.run_clean_lines(stream_table(spark, f"{scratch}/data", "invoice_lines"), f"{scratch}/out",
                                 f"{scratch}/checkpoint")
    query.awaitTermination()
    state = [s for p in query.recentProgress for s in p["stateOperators"]]
    lookups = sum(s["customMetrics"]["rocksdbGetCount"] for s in state)
    assert 0 < lookups <= sum(p["numInputRows"] for p in query.recentProgress)
