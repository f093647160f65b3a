"""Jobs that estimate, export or chain others, on the small tables."""

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import audit
from ledgerlens.plans import retail, segments, transit


def _has_rank(values, found, share, within):
    """Whether ``found`` is one of ``values`` with a rank within ``within`` of ``share`` of them."""
    values = np.sort([v for v in values if v is not None])
    low, high = np.searchsorted(values, found, "left") + 1, np.searchsorted(values, found, "right")
    room = max(1, within * len(values))
    return low <= high and low - room <= share * len(values) <= high + room


def _column(df, name):
    return [r[0] for r in df.select(name).collect()]


def test_estimated_fences_are_near_the_quartiles(spark, small_dir):
    prices = _column(retail.home_market_lines(spark, small_dir), "unit_price")
    got = retail.price_fences_approx(spark, small_dir).first()
    assert _has_rank(prices, got["q1"], 0.25, 0.001) and _has_rank(prices, got["q3"], 0.75, 0.001)
    assert got["iqr"] == got["q3"] - got["q1"]
    assert (got["lower"], got["upper"]) == (got["q1"] - 1.5 * got["iqr"], got["q3"] + 1.5 * got["iqr"])


@pytest.mark.parametrize("table, estimate, exact, columns", [
    (retail.customer_features, retail.customer_summary_approx, retail.customer_summary, {
        "median_active_days": "active_days", "median_total_invoices": "total_invoices",
        "median_total_spend": "total_spend", "median_basket_size": "avg_basket_size",
        "median_days_between": "avg_days_between"}),
    (retail.product_metrics, retail.product_summary_approx, retail.product_summary, {
        "median_gross_revenue": "gross_revenue", "median_refunded_revenue": "refunded_revenue",
        "median_net_revenue": "net_revenue"}),
])
def test_estimated_medians_are_near_the_middle(spark, small_dir, table, estimate, exact, columns):
    rows = table(spark, small_dir).toPandas()
    got, expected = estimate(spark, small_dir).first(), exact(spark, small_dir).first()
    assert list(got.asDict()) == list(expected.asDict())
    for name, value in got.asDict().items():
        if name in columns:
            assert _has_rank(rows[columns[name]].dropna(), value, 0.5, 0.01), name
        else:
            assert value == pytest.approx(expected[name]), name


def test_whole_analysis_writes_every_table(spark, small_dir, scratch):
    counts = {r["table"]: r["rows"] for r in segments.retail_analysis_run(
        spark, small_dir, f"{scratch}/run", n_init=2).collect()}
    customers = retail.customer_features(spark, small_dir).count()
    assert counts["customer_features"] == counts["customer_personas"] == customers
    assert counts["persona_projection"] == customers and counts["persona_summary"] == 4
    personas = spark.read.parquet(f"{scratch}/run/persona_summary")
    assert personas.agg(F.sum("n_customers")).first()[0] == customers
    signal = spark.read.parquet(f"{scratch}/run/purchase_gap_signal").first()
    assert tuple(signal) == pytest.approx(tuple(retail.purchase_gap_signal(spark, small_dir).first()))
    assert min(counts.values()) > 0


def test_audits_observed_while_writing_equal_those_of_the_table(spark, scratch, small_dir):
    transit.transit_performance_run(spark, small_dir, f"{scratch}/run")
    table = transit.line_months(spark, small_dir)
    plain = {"coverage": audit.temporal_coverage(table), "nulls": audit.null_audit(table),
             "excess_profile": audit.numeric_profile(table), "ranges": audit.range_audit(table),
             "identity": audit.identity_residual(table), "backfill": transit.backfill_audit(spark, small_dir)}
    for name, df in plain.items():
        stored = spark.read.parquet(f"{scratch}/run/audits/{name}")
        assert stored.columns == df.columns and stored.first() == df.first(), name
