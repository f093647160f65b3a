"""Transit batch jobs over the monthly ``line_months`` table.

Audits read the table as stored; KPIs read the backfilled table. Only
:func:`backfill_line_months` changes the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import audit, performance
from ledgerlens.session import apply_job_conf, new_output_dir, published_dir
from ledgerlens.sources.files import publish_view, replace_table, store, update_files, write_table
from ledgerlens.sources.tables import read_table, table_path

KPI_VIEW = "line_performance_kpis"


def line_months(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, data_dir, "line_months")


def backfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.backfill_line_months(line_months(spark, data_dir))


def line_month_coverage(spark, data_dir):
    """Row count, first and last month of the table as read."""
    return audit.temporal_coverage(line_months(spark, data_dir), "Month")


def line_coverage(spark, data_dir):
    """Rows per line, largest first."""
    return audit.group_coverage(line_months(spark, data_dir), "Line")


def line_month_null_audit(spark, data_dir):
    """Missing values in the five critical columns."""
    return audit.null_audit(line_months(spark, data_dir))


def excess_profile(spark, data_dir):
    """Minimum, maximum and rounded mean excess minutes."""
    return audit.numeric_profile(line_months(spark, data_dir), "Excess")


def schedule_range_audit(spark, data_dir):
    """Range of scheduled and total minutes."""
    return audit.range_audit(line_months(spark, data_dir), ("Scheduled", "TOTAL"))


def excess_anomalies(spark, data_dir):
    """Rows with negative excess or excess above five times the mean."""
    return audit.find_anomalies(line_months(spark, data_dir), "Excess", 0.0, 5.0)


def line_metadata_consistency(spark, data_dir):
    """Distinct values of the per-line attributes."""
    return audit.metadata_consistency(line_months(spark, data_dir), "Line")


def total_identity_residual(spark, data_dir):
    """Range of TOTAL - (Scheduled + Excess)."""
    return audit.identity_residual(line_months(spark, data_dir))


def line_month_snapshot(spark, data_dir):
    """Ten rows of the table as read."""
    return audit.snapshot(line_months(spark, data_dir), 10)


def backfill_line_months(spark, data_dir):
    """Backfill delay minutes and peak flags in the stored table.

    Only files with a value to fill are written anew, so running it again writes nothing.
    """
    apply_job_conf(spark)
    path = table_path(data_dir, "line_months")
    update_files(spark, path, performance.needs_backfill(), performance.backfill_line_months)
    return spark.read.parquet(path)


def backfill_audit(spark, data_dir):
    """NULLs left in the derived columns after the backfill."""
    return audit.backfill_audit(backfilled(spark, data_dir))


def kpi_snapshot(spark, data_dir):
    """Ten rows of line, month, delay and peak flag after the backfill."""
    return audit.kpi_snapshot(backfilled(spark, data_dir), 10)


def line_delay_variability(spark, data_dir):
    """Mean and spread of delay per line, most consistent first."""
    return performance.delay_variability(backfilled(spark, data_dir))


def line_kpis(spark, data_dir):
    """Per-line delay KPIs with observation counts."""
    return performance.line_kpis(backfilled(spark, data_dir))


def line_performance_rank(spark, data_dir):
    """Lines ranked by mean delay, best first."""
    return performance.performance_rank(backfilled(spark, data_dir))


def line_delay_trend(spark, data_dir, out_dir: str | None = None):
    """Monthly delay of each line without gaps, with its trailing-year mean.

    Rows whose ``Month`` cannot be read are stored in ``unreadable_months`` under ``out_dir``, by
    default a new folder of the shared one.
    """
    table = line_months(spark, data_dir)
    out = out_dir or new_output_dir(spark, "line_delay_trend")
    write_table(table.filter(~performance.is_month()), f"{out}/unreadable_months")
    return performance.delay_trend(table.filter(performance.is_month()))


def publish_line_kpis(spark, data_dir, out_dir: str | None = None):
    """Publish the KPIs as the view ``line_performance_kpis`` and a stored copy.

    The copy stands at ``out_dir``, by default ``published/line_performance_kpis`` in the shared
    folder, and takes the place of the last one.
    """
    view = publish_view(line_kpis(spark, data_dir), KPI_VIEW)
    return replace_table(view, out_dir or published_dir(spark, KPI_VIEW))


def transit_performance_run(spark, data_dir, out_dir: str | None = None):
    """The whole transit job: audits of the table as read, the backfill (written as a new
    table version), the post-backfill audit and the published KPI view.

    Audit results are small; they are written beside the KPIs under ``out_dir``.
    """
    base = out_dir or new_output_dir(spark, "transit_performance_run")
    table = line_months(spark, data_dir)
    # Audits without groups are taken while the backfilled table is written, in the same pass.
    read, before = audit.observe(table, {
        **audit.coverage_measures(), **audit.null_measures(), **audit.profile_measures(),
        **audit.range_measures(), **audit.identity_measures()})
    written, after = audit.observe(performance.backfill_line_months(read), audit.null_measures(audit.DERIVED_COLUMNS))
    filled = store(written, f"{base}/line_months")
    audits = {
        "coverage": audit.observed(audit.temporal_coverage(table), before),
        "nulls": audit.observed(audit.null_audit(table), before),
        "excess_profile": audit.observed(audit.numeric_profile(table), before),
        "ranges": audit.observed(audit.range_audit(table), before),
        "identity": audit.observed(audit.identity_residual(table), before),
        "backfill": audit.observed(audit.backfill_audit(filled), after),
        "line_coverage": audit.group_coverage(table),
        "anomalies": audit.find_anomalies(table),
        "metadata": audit.metadata_consistency(table),
    }
    for name, df in audits.items():
        write_table(df, f"{base}/audits/{name}")
    view = publish_view(performance.line_kpis(filled), KPI_VIEW)
    write_table(view, f"{base}/{KPI_VIEW}")
    return spark.read.parquet(f"{base}/{KPI_VIEW}")
