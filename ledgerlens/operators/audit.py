"""Table audits: data-quality counts of the cleaned retail lines and checks of the monthly
transit table (coverage, missing values, ranges, anomalies, metadata and identities).

Every audit is one aggregate with partial combining, or a filter; none needs a sort. Those without
groups also exist as named measures, which a job can observe while it writes the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlens.functions import round_half_away


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def measured(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One row with the named measures of ``df``."""
    return df.agg(*[m.alias(name) for name, m in measures.items()])


def observe(df: DataFrame, measures: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """``df``, which takes the measures when it is next computed. They belong right before the write:
    in an earlier stage, rows that are computed again after a lost executor would count twice."""
    seen = Observation()
    return df.observe(seen, *[m.alias(name) for name, m in measures.items()]), seen


def observed(audit: DataFrame, seen: Observation) -> DataFrame:
    """The one row of ``audit`` from measures that were observed under its column names; ``audit`` itself
    isn't computed."""
    found = seen.get
    return audit.sparkSession.range(0, 1, 1, 1).select(
        *[F.lit(found[f.name]).cast(f.dataType).alias(f.name) for f in audit.schema])


def quality_measures() -> dict[str, Column]:
    """Counts over the cleaned lines."""
    return {"total_rows": F.count(F.lit(1)),
            "missing_customerID": _count_if(F.col("customer_id").isNull()),
            "missing_description": _count_if(F.col("description").isNull()),
            "negative_quantity": _count_if(F.col("quantity") < 0),
            "zero_or_negative_price": _count_if(F.col("unit_price") <= 0)}


def quality_summary(clean: DataFrame, duplicates: DataFrame) -> DataFrame:
    """One row of counts over the cleaned lines, plus the raw duplicate count.

    ``duplicates`` is the one-row result of :func:`ledgerlens.operators.cleaning.duplicate_count`
    over the raw lines of all countries.
    """
    return measured(clean, quality_measures()).crossJoin(F.broadcast(duplicates))


def coverage_measures(col: str = "Month") -> dict[str, Column]:
    return {"total_rows": F.count(F.lit(1)), "first_month": F.min(col), "last_month": F.max(col)}


def temporal_coverage(df: DataFrame, col: str = "Month") -> DataFrame:
    """Row count, first and last period."""
    return measured(df, coverage_measures(col))


def group_coverage(df: DataFrame, by: str = "Line", name: str = "months_covered") -> DataFrame:
    """Rows per group, largest first (ties by group name for a stable listing)."""
    return (df.groupBy(by).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.col(name).desc(), F.col(by).asc_nulls_last()))


def null_measures(cols: dict[str, str] | None = None) -> dict[str, Column]:
    cols = cols or {"null_line": "Line", "null_month": "Month", "null_excess": "Excess",
                    "null_scheduled": "Scheduled", "null_total": "TOTAL"}
    return {name: _count_if(F.col(c).isNull()) for name, c in cols.items()}


def null_audit(df: DataFrame, cols: dict[str, str] | None = None) -> DataFrame:
    """NULL count per column; ``cols`` maps output name to column."""
    return measured(df, null_measures(cols))


def profile_measures(col: str = "Excess", places: int = 2) -> dict[str, Column]:
    name = col.lower()
    return {f"min_{name}": F.min(col), f"max_{name}": F.max(col),
            f"avg_{name}": round_half_away(F.avg(col), places)}


def numeric_profile(df: DataFrame, col: str = "Excess", places: int = 2) -> DataFrame:
    """Minimum, maximum and rounded mean of ``col``."""
    return measured(df, profile_measures(col, places))


def range_measures(cols=("Scheduled", "TOTAL")) -> dict[str, Column]:
    return {f"{kind}_{c.lower()}": f(c) for c in cols for kind, f in (("min", F.min), ("max", F.max))}


def range_audit(df: DataFrame, cols=("Scheduled", "TOTAL")) -> DataFrame:
    """Minimum and maximum per column."""
    return measured(df, range_measures(cols))


def find_anomalies(df: DataFrame, col: str = "Excess", floor: float = 0.0,
                   factor: float = 5.0) -> DataFrame:
    """Whole rows with ``col`` strictly below ``floor`` or strictly above ``factor`` times
    the mean of ``col``. The mean is a one-row aggregate, broadcast to the scan."""
    mean = F.broadcast(df.agg(F.avg(col).alias("_mean")))
    return (df.crossJoin(mean)
            .filter((F.col(col) < floor) | (F.col(col) > F.lit(factor) * F.col("_mean")))
            .drop("_mean"))


def metadata_consistency(df: DataFrame, by: str = "Line",
                         cols: dict[str, str] | None = None) -> DataFrame:
    """Distinct non-NULL values of each attribute per group."""
    cols = cols or {"length_variants": "Length", "station_variants": "Stations",
                    "opened_variants": "Opened", "type_variants": "Type"}
    return df.groupBy(by).agg(*[F.count_distinct(c).cast("long").alias(name)
                                for name, c in cols.items()])


def identity_measures(total: str = "TOTAL", parts=("Scheduled", "Excess")) -> dict[str, Column]:
    s = None
    for p in parts:
        s = F.col(p) if s is None else s + F.col(p)
    diff = F.col(total) - s
    return {"min_diff": F.min(diff), "max_diff": F.max(diff)}


def identity_residual(df: DataFrame, total: str = "TOTAL",
                      parts=("Scheduled", "Excess")) -> DataFrame:
    """Range of ``total - (sum of parts)`` over rows where all are set; not rounded."""
    return measured(df, identity_measures(total, parts))


DERIVED_COLUMNS = {"null_delay_minutes": "delay_minutes", "null_is_peak": "is_peak"}


def backfill_audit(df: DataFrame) -> DataFrame:
    """NULLs left in the two derived columns."""
    return null_audit(df, DERIVED_COLUMNS)


def snapshot(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """Up to ``n`` rows, all columns; with ``order_by`` the first ``n`` in that order."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def kpi_snapshot(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """Up to ``n`` rows of line, month, delay and peak flag."""
    return snapshot(df.select("Line", "Month", "delay_minutes", "is_peak"), n, order_by)
