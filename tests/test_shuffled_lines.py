"""Whole lines are shuffled once, with those of an invoice together, and stored compactly."""

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators import cleaning, customers
from ledgerlens.plans import retail, segments
from ledgerlens.session import apply_job_conf


def test_distinct_lines_of_an_invoice_stay_together(spark):
    # Invoices made up for the test; each line comes twice.
    lines = spark.range(2000).select(
        F.concat(F.lit("i"), (F.col("id") % 1000 / 10).cast("int")).alias("InvoiceNo"),
        (F.col("id") % 1000).cast("string").alias("StockCode"), F.lit("CUP").alias("Description"),
        F.lit(1.0).alias("Quantity"), F.lit("2021-01-01 10:00:00").alias("InvoiceDate"),
        F.lit(2.5).alias("UnitPrice"), F.lit(7.0).alias("CustomerID"), F.lit("UK").alias("Country"))
    spread = cleaning.dedupe(lines).withColumn("part", F.spark_partition_id())
    assert spread.columns[:-1] == lines.columns
    assert spread.count() == 1000
    assert spread.groupBy("InvoiceNo").agg(F.count_distinct("part").alias("n")).filter("n > 1").count() == 0


def test_many_lines_are_spread_over_more_tasks_than_the_session_asks_for(spark):
    apply_job_conf(spark)
    asked = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        # Lines made up for the test, of some 4 MB when compressed.
        lines = spark.range(300_000).select(
            F.col("id").cast("string").alias("InvoiceNo"), F.lit("1").alias("StockCode"),
            F.lit("CUP").alias("Description"), F.rand(1).alias("Quantity"), F.lit(None).cast("string").alias("InvoiceDate"),
            F.rand(2).alias("UnitPrice"), F.lit(7.0).alias("CustomerID"), F.lit("UK").alias("Country"))
        parts = cleaning.dedupe(lines).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", asked)
    assert len(parts) > 1 and sum(n for _, n in parts) == 300_000


def test_persona_mix_cleans_the_lines_once(spark, small_dir, monkeypatch):
    reads, clean = [], cleaning.clean_transactions
    monkeypatch.setattr(cleaning, "clean_transactions", lambda *a, **k: reads.append(1) or clean(*a, **k))
    segments.persona_category_mix_with_returns(spark, small_dir)
    assert len(reads) == 1


def test_cohorts_are_counted_from_lines_that_are_not_shuffled(spark, small_dir):
    kept = retail.cohort_activity(spark, small_dir)
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1  # for the price fences
    rows = customers.cohort_activity(retail.sales(spark, small_dir))
    assert sorted(kept.collect(), key=str) == sorted(rows.collect(), key=str)


# Lines made up for the test: without customer, invoice date, quantity or price, repeated, and none at all.
ODD_ROWS = [
    ("20", "A", "CHRISTMAS CARD", 3.0, None, 2.0, None, "United Kingdom"),
    ("20", "A", "CHRISTMAS CARD", 3.0, None, 2.0, None, "United Kingdom"),
    ("20", "A", "christmas card", 3.0, None, 2.0, None, "United Kingdom"),
    ("21", "B", "", None, "not a date", 2.0, 100.0, "United Kingdom"),
    ("22", "B", "PENCILS", 1.0, "2011-03-01 10:00:00", None, 100.0, "UK"),
    ("23", "B", "PENCILS", 1.0, "2011-03-01 10:00:00", float("nan"), 500.0, "UK"),
    ("24", "B", "PENCILS", 2.0, "2011-03-01 10:00:00", -0.0, 600.0, None),
]
