"""Tables that jobs replace or publish, and jobs that must run in any session."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from golden import retail_raw, transit_raw, write_tables
from ledgerlens.operators import customers
from ledgerlens.plans import retail, transit
from ledgerlens.sources.files import replace_table, update_files


def _rows(df):
    return sorted(map(str, df.collect()))


def test_backfill_replaces_the_table_and_keeps_every_column(spark, scratch):
    path = f"{scratch}/line_months.parquet"
    transit_raw(spark).withColumn("note", F.lit("extra")).write.parquet(path)
    once = _rows(transit.backfill_line_months(spark, scratch))
    twice = _rows(transit.backfill_line_months(spark, scratch))
    stored = spark.read.parquet(path)
    assert once == twice == _rows(stored) and len(once) == 7
    assert "note" in stored.columns and stored.filter("is_peak is null").count() == 0


def test_failed_update_leaves_the_files(spark, scratch):
    path = f"{scratch}/a table"
    spark.range(5).write.parquet(path)
    with pytest.raises(ValueError, match="lost or added"):
        update_files(spark, path, F.col("id") == 3, lambda df: df.filter("id < 4"))
    assert spark.read.parquet(path).count() == 5
    assert update_files(spark, path, F.col("id") == 3, lambda df: df.withColumn("id", F.col("id") * 2)) == 1
    assert sorted(r["id"] for r in spark.read.parquet(path).collect())[-1] >= 6


def test_failed_replacement_leaves_the_table(spark, scratch):
    path = f"{scratch}/table"
    spark.range(5).write.parquet(path)
    failing = spark.read.parquet(path).select(F.raise_error(F.lit("made to fail")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        replace_table(failing, path)
    assert spark.read.parquet(path).count() == 5


def test_published_kpis_have_a_view_and_a_lasting_copy(spark, scratch):
    write_tables(spark, scratch)
    for _ in range(2):
        copy = transit.publish_line_kpis(spark, scratch, f"{scratch}/kpis")
    assert _rows(copy) == _rows(spark.table("line_performance_kpis")) == _rows(
        spark.read.parquet(f"{scratch}/kpis"))


def test_cleaning_exports(spark, scratch):
    write_tables(spark, scratch)
    clean = retail.clean_invoice_lines(spark, scratch, f"{scratch}/out")
    assert _rows(clean) == _rows(retail.cleaned(spark, scratch))
    counts = {n: spark.read.option("header", True).csv(f"{scratch}/out/{n}").count()
              for n in ("cleaned_lines", "sales_lines", "return_lines", "quality_summary")}
    assert counts == {"cleaned_lines": clean.count(), "sales_lines": clean.filter("quantity > 0").count(),
                      "return_lines": clean.filter("quantity < 0").count(), "quality_summary": 1}
    assert retail.quality_summary(spark, scratch).first()["duplicates_removed"] == 1


def test_months_of_customers_are_not_collected(spark):
    lines = retail_raw_clean(spark).select("customer_id", "invoice_date")
    plan = customers.cohort_activity(lines)._jdf.queryExecution().executedPlan().toString()
    assert "collect_set" not in plan


def retail_raw_clean(spark):
    from ledgerlens.operators.cleaning import clean_transactions
    return clean_transactions(retail_raw(spark))
