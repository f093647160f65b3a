"""Incremental (Structured Streaming) versions of the retail and transit jobs.

All jobs share one shape: a file stream of the raw table, stateless cleaning, and either
a streaming aggregation (state in the checkpoint) or a ``foreachBatch`` merge into a
versioned table (:mod:`ledgerlens.streaming.versioned`). The checkpoint location holds the
source's file log, operator state and batch commits, so a stop and restart at any point
resumes without losing or repeating input.

Exactly-once semantics for repeated raw rows use ``dropDuplicates`` over a digest of the whole
raw row. Invoice lines may arrive arbitrarily late, so there is no watermark to expire that
state: it holds one digest of 32 bytes per distinct raw row. The RocksDB state store keeps it on
local disk with checkpointed changelogs, which is what makes it viable at scale.

Each ``run_*`` function takes a streaming DataFrame and folders, starts the query with an
``availableNow`` trigger (process what is there, then stop) unless a trigger is given,
and returns the ``StreamingQuery``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlens.functions import round_half_away
from ledgerlens.operators import cleaning, customers, performance, products
from ledgerlens.streaming import versioned
from ledgerlens.sources.workbooks import decode_files

CUSTOMER_BUCKETS = 64
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# To keep a count of its keys, the store would look up each key once more when it is written. With
# changelogs a batch stores what it changed, not the whole state.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (disk-backed) rather than the JVM heap."""
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)


def _start(writer, checkpoint: str, trigger: dict | None):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def drop_repeats(rows: DataFrame) -> DataFrame:
    """Each distinct row once over the whole stream; the state knows rows by their SHA-256."""
    exact = [(F.col(name) + 0.0 if kind == "double" else F.col(name)).alias(name)  # -0.0 equals 0.0
             for name, kind in rows.dtypes]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*exact)), 256))
    return rows.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")


def unique_raw_lines(raw_stream: DataFrame) -> DataFrame:
    """Raw lines of the home market with a description, each distinct raw row once over the
    whole stream. The market and description tests read only the row itself, so running
    them first shrinks the deduplication state without changing the result."""
    return drop_repeats(cleaning.keep_market_raw(raw_stream))


def clean_stream(raw_stream: DataFrame) -> DataFrame:
    """Cleaned lines without the price fence (that needs the whole table)."""
    return cleaning.finish_lines(cleaning.normalize_market(unique_raw_lines(raw_stream)))


def sales_stream(raw_stream: DataFrame) -> DataFrame:
    return clean_stream(raw_stream).filter(F.col("quantity") > 0)


def run_clean_lines(raw_stream: DataFrame, out: str, checkpoint: str,
                    trigger: dict | None = None):
    """Append cleaned lines to a Parquet folder (file sink: exactly-once via its log)."""
    writer = clean_stream(raw_stream).writeStream.format("parquet").option("path", out) \
        .outputMode("append")
    return _start(writer, checkpoint, trigger)


def lines_and_invoices(raw_stream: DataFrame) -> DataFrame:
    """Typed sales lines and, apart from them, one row for each invoice of a customer.

    Both are new to the stream: a line or an invoice seen in an earlier batch does not come again.
    ``is_line`` tells them apart. Rows of invoices hold only the invoice and the customer, so one
    deduplication of raw rows serves both.
    """
    sold = cleaning.keep_market_raw(raw_stream).filter(F.col("Quantity") > 0)
    kept = {"InvoiceNo": F.col("InvoiceNo"),
            "CustomerID": F.col("CustomerID").try_cast("long").cast("double")}
    invoice = [kept.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in sold.schema]
    rows = F.array(F.struct(F.lit(True).alias("is_line"), *sold.columns),
                   F.struct(F.lit(False).alias("is_line"), *invoice))
    unique = drop_repeats(sold.select(F.explode(rows).alias("row")).select("row.*"))
    return cleaning.add_line_measures(cleaning.coerce_types(cleaning.clean_names(unique)))


def run_customer_upsert(raw_stream: DataFrame, table: str, checkpoint: str,
                        trigger: dict | None = None, buckets: int = CUSTOMER_BUCKETS):
    """Merge each batch of new sales into a per-customer feature table.

    Beside the features the table keeps the totals that they follow from. A batch is summed per
    customer and added to these, so no sale is read a second time. The table lies in ``buckets`` of
    customers, and a batch reads and writes only those in which a customer changed.
    """
    versions = versioned.BucketVersions(table)
    bucket = F.pmod(F.hash("customer_id"), F.lit(buckets))

    def merge(batch: DataFrame, batch_id: int) -> None:
        totals = customers.customer_totals(batch, F.count_if(~F.col("is_line")),
                                           F.count_if(F.col("is_line"))).persist()
        try:
            whole = F.struct(*totals.columns).alias("totals")
            schema = customers.features_of(totals, whole).schema
            changed = {r[0] for r in totals.select(bucket).distinct().collect()}
            previous = versioned.latest_buckets(batch.sparkSession, table, schema, batch_id, changed)
            merged = customers.add_totals(previous.select("totals.*").unionByName(totals))
            versions.write(customers.features_of(merged, whole), bucket, batch_id)
        finally:
            totals.unpersist()

    writer = lines_and_invoices(raw_stream).writeStream.foreachBatch(merge)
    return _start(writer, checkpoint, trigger)


def _cohort_changes(key: tuple, batches: Iterator[pd.DataFrame],
                    state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the cohort counts as a customer becomes active in more months.

    The state is the customer's months. A month before all others moves the customer, with every
    month so far, to another cohort.
    """
    old = set(state.get[0]) if state.exists else set()
    new = old.union(*(set(b["purchase_month"].fillna("")) for b in batches))
    state.update((sorted(new),))
    counts = Counter({(min(filter(None, new), default=""), m): 1 for m in new})
    counts.subtract((min(filter(None, old), default=""), m) for m in old)
    changed = [(first or None, month or None, n) for (first, month), n in counts.items() if n]
    yield pd.DataFrame(changed, columns=["first_purchase_month", "purchase_month", "change"])


def run_cohort_activity(raw_stream: DataFrame, table: str, checkpoint: str,
                        trigger: dict | None = None):
    """Keep cohort activity current, re-cohorting customers when older lines arrive.

    Each customer's months are kept in the stream's state. A batch gives only the changes of the
    counts, which are added to the small activity table. Repeated raw lines change nothing.
    """
    keys = ["first_purchase_month", "purchase_month"]
    versions = versioned.Versions(table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select(*[F.to_date(k).alias(k) for k in keys], "change")
        previous = versioned.latest(batch.sparkSession, table, before=batch_id)
        if previous is not None:
            changes = changes.union(previous)
        activity = changes.groupBy(*keys).agg(F.sum("change").alias("active_customers"))
        versions.write(activity.filter("active_customers > 0"), batch_id)

    lines = cleaning.keep_market_raw(raw_stream).filter(F.col("Quantity") > 0)
    months = cleaning.typed_lines(lines).select(
        "customer_id", F.trunc("invoice_date", "month").cast("string").alias("purchase_month"))
    changes = months.dropDuplicates().groupBy("customer_id").applyInPandasWithState(
        _cohort_changes, "first_purchase_month string, purchase_month string, change long",
        "months array<string>", "append", GroupStateTimeout.NoTimeout)
    return _start(changes.writeStream.outputMode("append").foreachBatch(merge), checkpoint, trigger)


def _complete_to_versions(agg: DataFrame, table: str, checkpoint: str, trigger, finish=None):
    versions = versioned.Versions(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        versions.write(finish(batch) if finish else batch, batch_id)

    writer = agg.writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint, trigger)


def run_product_metrics(raw_stream: DataFrame, table: str, checkpoint: str,
                        trigger: dict | None = None):
    """Per-product revenue measures as a streaming aggregation (sums and a mergeable
    variance state per product); each batch writes the complete table as a version."""
    lines = products.with_taxonomy(sales_stream(raw_stream))
    q, v = F.col("quantity"), F.col("transaction_value")
    agg = lines.groupBy(*products.PRODUCT_KEYS).agg(
        F.sum(F.when(q > 0, v)).alias("_gross"), F.sum(F.when(q < 0, v)).alias("_refund"),
        F.stddev_samp(v).alias("revenue_volatility"), F.sum(q).alias("total_quantity"))

    def finish(df: DataFrame) -> DataFrame:
        gross = F.coalesce(F.col("_gross"), F.lit(0.0))
        refunded = F.abs(F.coalesce(F.col("_refund"), F.lit(0.0)))
        return df.select(
            *products.PRODUCT_KEYS, gross.alias("gross_revenue"),
            refunded.alias("refunded_revenue"), (gross - refunded).alias("net_revenue"),
            F.when(gross > 0, refunded / gross).otherwise(F.lit(0.0)).alias("return_rate"),
            "revenue_volatility", "total_quantity")

    return _complete_to_versions(agg, table, checkpoint, trigger, finish)


def run_monthly_category_revenue(raw_stream: DataFrame, table: str, checkpoint: str,
                                 trigger: dict | None = None):
    """Revenue per (month, category); late lines update their own month's group."""
    lines = products.with_taxonomy(sales_stream(raw_stream))
    return _complete_to_versions(products.monthly_category_revenue(lines), table, checkpoint,
                                 trigger)


def run_line_kpis(line_stream: DataFrame, table: str, checkpoint: str,
                  trigger: dict | None = None):
    """Per-line delay KPIs of backfilled rows; every arriving row counts once."""
    filled = performance.backfill_line_months(line_stream)
    agg = filled.groupBy("Line").agg(
        F.avg("delay_minutes").alias("_mean"), F.stddev_pop("delay_minutes").alias("_sd"),
        F.count(F.lit(1)).alias("months_observed"))

    def finish(df: DataFrame) -> DataFrame:
        return df.select("Line", round_half_away("_mean", 2).alias("avg_delay_minutes"),
                         round_half_away("_sd", 2).alias("delay_variability"),
                         "months_observed")

    return _complete_to_versions(agg, table, checkpoint, trigger, finish)


def run_workbook_ingest(file_stream: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None):
    """Decode each arriving workbook file once (a path seen before is skipped) and append its rows to
    the Parquet folder ``out``, under ``damaged=false``. A damaged file has one row with its problem
    under ``damaged=true``."""
    files = file_stream.dropDuplicates(["path"])
    decoded = decode_files(files).withColumn("damaged", F.col("problem").isNotNull())
    writer = decoded.writeStream.format("parquet").option("path", out).partitionBy("damaged") \
        .outputMode("append")
    return _start(writer, checkpoint, trigger)
