"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from ledgerlens.plans import reference_sql, retail, segments, transit
from oracle import compare

MODULES = (retail, transit, segments)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_matches_reference_sql(spark, small_dir, scratch, name):
    folder = small_dir
    if name == "backfill_line_months":  # it changes the stored table, so it gets a copy
        folder = scratch
        spark.read.parquet(f"{small_dir}/line_months.parquet").write.parquet(f"{scratch}/line_months.parquet")
    problem = compare(job(name)(spark, folder), small_dir, reference_sql.BY_QUERY[name])
    assert problem is None, problem


@pytest.mark.parametrize("name", ["customer_features", "repeat_customer_lines",
                                  "sorted_purchases", "line_performance_rank",
                                  "monthly_revenue_box_stats", "quality_summary",
                                  "cohort_retention_rate", "revenue_concentration",
                                  "products_bought_together", "returns_traced_to_sales",
                                  "line_delay_trend"])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    problem = compare(job(name)(spark, folder), folder, reference_sql.BY_QUERY[name])
    assert problem is None, problem
