"""Small hand-checkable inputs; every row is made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerlens.sources.tables import INVOICE_LINES_SCHEMA, LINE_MONTHS_SCHEMA

# InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
RETAIL_ROWS = [
    ("1", "A", "CHRISTMAS CARD", 2.0, "2010-12-01 08:00:00", 2.0, 100.0, "United Kingdom"),
    ("1", "A", "CHRISTMAS CARD", 2.0, "2010-12-01 08:00:00", 2.0, 100.0, "United Kingdom"),
    ("1", "B", "SET/12  PENCILS", 4.0, "2010-12-01 08:00:00", 1.0, 100.0, "United Kingdom"),
    ("2", "A", "CHRISTMAS CARD", 5.0, "2011-01-10 20:00:00", 2.0, 100.0, "united  KINGDOM"),
    ("3", "A", "CHRISTMAS CARD", -1.0, "2011-01-12 09:00:00", 2.0, 100.0, "United Kingdom"),
    ("4", "C", "T-LIGHT HOLDER", 1.0, "2011-01-05 10:00:00", 3.0, 200.0, "United Kingdom"),
    ("5", "D", "JUMBO BAG", 2.0, "2010-12-15 12:00:00", 4.0, None, "United Kingdom"),
    ("6", "D", "JUMBO BAG", 1.0, "2011-02-13 12:00:00", 0.0, None, "United Kingdom"),
    ("7", "C", "T-LIGHT HOLDER", 0.0, "2011-02-01 10:00:00", 3.0, 200.0, "United Kingdom"),
    ("8", "E", None, 1.0, "2011-02-01 10:00:00", 2.0, 200.0, "United Kingdom"),
    ("9", "F", "TABLE LAMP", 1.0, "2011-02-01 10:00:00", 100.0, 200.0, "United Kingdom"),
    ("10", "A", "CHRISTMAS CARD", 1.0, "2011-02-01 10:00:00", 2.0, 300.0, "France"),
    ("11", "A", "CHRISTMAS CARD", 1.0, "2011-02-01 10:00:00", 2.0, 400.0, "UK"),
]

# Line, Month, Scheduled, Excess, TOTAL, Length, Stations, Opened, Type, delay_minutes, is_peak
TRANSIT_ROWS = [
    ("A", "2020-01", 20.0, 1.0, 21.0, 10.0, 12, 1900, "Deep", None, None),
    ("A", "2020-02", 20.0, 3.0, 23.0, 10.0, 12, 1900, "Deep", None, None),
    ("B", "2020-01", 30.0, 2.0, 32.5, 20.0, 20, 1910, "Deep", None, 1),
    ("B", "2020-02", 30.0, 1.0, 31.0, 20.0, 21, 1910, "Deep", 2.0, None),
    ("C", "2020-01", 40.0, -1.0, 39.0, 30.0, 30, 1920, "Surface", None, None),
    ("C", "2020-02", 40.0, 60.0, 100.0, 30.0, 30, 1920, "Surface", None, None),
    ("C", "2020-03", 40.0, None, None, 30.0, 30, 1920, None, None, None),
]


def retail_raw(spark: SparkSession, rows=None):
    return spark.createDataFrame(rows or RETAIL_ROWS, INVOICE_LINES_SCHEMA)


def transit_raw(spark: SparkSession, rows=None):
    return spark.createDataFrame(rows or TRANSIT_ROWS, LINE_MONTHS_SCHEMA)


def write_tables(spark: SparkSession, folder: str) -> str:
    """Store both golden tables as ``<folder>/<name>.parquet`` for the (spark, dir) jobs."""
    retail_raw(spark).coalesce(1).write.parquet(f"{folder}/invoice_lines.parquet")
    transit_raw(spark).coalesce(1).write.parquet(f"{folder}/line_months.parquet")
    return folder
