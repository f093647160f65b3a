"""Customer lifecycle measures, cohorts and retention.

Lines without a customer number are kept and grouped as one anonymous customer. That
customer is a hot key (a fifth or more of all lines), so everything here is an aggregate
with partial (map-side) combining: no window or join is keyed on the raw customer column
over line-level data.

``avg_days_between`` uses the closed form of the mean gap: consecutive gaps telescope, so
the mean of the ``m - 1`` gaps between a customer's ``m`` dated lines is
``(last - first) / (m - 1)``. No sort is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import fractional_days, month_start, round_half_away
from ledgerlens.operators.ordering import tag_positions, with_medians, with_running_total

FEATURE_COLUMNS = ["customer_id", "first_purchase", "last_purchase", "active_days",
                   "avg_days_between", "total_invoices", "total_spend", "avg_basket_size",
                   "return_ratio"]
# What the features need of cleaned lines, besides the line measures.
LINE_COLUMNS = ["customer_id", "invoice_no", "invoice_date", "quantity", "unit_price"]


def collapse_to_invoices(lines: DataFrame) -> DataFrame:
    """One row per (customer, invoice): earliest time, summed value and quantity."""
    return lines.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_date").alias("invoice_date"),
        F.sum("transaction_value").alias("transaction_value"),
        F.sum("quantity").alias("quantity"),
    )


def customer_features(lines: DataFrame, include_anonymous: bool = True,
                      grain: str = "line") -> DataFrame:
    """Lifecycle measures per customer.

    ``grain="invoice"`` first collapses lines to invoices, so a purchase and a basket are
    whole invoices. ``include_anonymous=False`` leaves out lines without a customer.
    """
    if not include_anonymous:
        lines = lines.filter(F.col("customer_id").isNotNull())
    if grain == "invoice":
        lines = collapse_to_invoices(lines)
    elif grain != "line":
        raise ValueError(f"unknown grain {grain!r}")
    return features_of(customer_totals(lines, F.count_distinct("invoice_no")))


def customer_totals(lines: DataFrame, invoices: Column, rows: Column | None = None) -> DataFrame:
    """Per customer, what the features need. All can be added up over parts of the lines, if
    ``invoices`` counts each invoice in one part only. ``rows`` counts the lines, by default all."""
    q, v = F.col("quantity"), F.col("transaction_value")
    return lines.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        F.count("invoice_date").alias("dated_lines"),
        invoices.alias("total_invoices"),
        F.sum(v).alias("value"), F.count(v).alias("valued_lines"),
        F.count_if(q < 0).alias("returned_lines"),
        (F.count(F.lit(1)) if rows is None else rows).alias("lines"),
    )


def add_totals(totals: DataFrame) -> DataFrame:
    """One row per customer from several rows of :func:`customer_totals`."""
    sums = ["dated_lines", "total_invoices", "value", "valued_lines", "returned_lines", "lines"]
    return totals.groupBy("customer_id").agg(
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"), *[F.sum(c).alias(c) for c in sums])


def features_of(totals: DataFrame, *more: Column) -> DataFrame:
    """The lifecycle measures that follow from :func:`customer_totals`, and columns ``more``."""
    active = fractional_days("first_purchase", "last_purchase")
    between = F.when(F.col("last_purchase") > F.col("first_purchase"),
                     active / (F.col("dated_lines") - 1)).otherwise(F.lit(0.0))
    return totals.select(
        "customer_id", "first_purchase", "last_purchase", active.alias("active_days"),
        between.alias("avg_days_between"), "total_invoices",
        F.coalesce("value", F.lit(0.0)).alias("total_spend"),
        F.when(F.col("valued_lines") > 0, F.col("value") / F.col("valued_lines"))
        .alias("avg_basket_size"), (F.col("returned_lines") / F.col("lines")).alias("return_ratio"),
        *more)


def customer_summary(features: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """One row of means, medians and maxima over customers (NULLs skipped).

    ``approx_accuracy`` takes medians from ``percentile_approx`` in the same pass.
    """
    pairs = [("active_days", "active_days"), ("total_invoices", "total_invoices"),
             ("total_spend", "total_spend"), ("basket_size", "avg_basket_size"),
             ("days_between", "avg_days_between")]
    return with_medians(features, pairs, [F.avg("return_ratio").alias("avg_return_ratio"),
                                          F.max("return_ratio").alias("max_return_ratio")],
                        approx_accuracy)


def revenue_concentration(features: DataFrame) -> DataFrame:
    """Customers ranked by spend, with the shares of customers and of revenue up to each.

    Spend is rounded to pennies and summed as decimals, so the last share is exactly 1. Ties go by
    customer number, the anonymous customer last.
    """
    spend = features.select("customer_id", round_half_away("total_spend", 2).alias("total_spend"))
    order = [F.desc("total_spend"), F.col("customer_id").asc_nulls_last()]
    exact = tag_positions(spend, order, name="spend_rank").withColumn(
        "_exact", F.col("total_spend").cast("decimal(28,2)"))
    whole = exact.agg(F.count(F.lit(1)).alias("_customers"), F.sum("_exact").alias("_revenue"))
    ranked = with_running_total(exact, "_exact", "_up_to").crossJoin(F.broadcast(whole))
    revenue = F.when(F.col("_revenue") != 0,
                     F.col("_up_to").cast("double") / F.col("_revenue").cast("double"))
    return ranked.select("customer_id", "total_spend", "spend_rank",
                         (F.col("spend_rank") / F.col("_customers")).alias("cumulative_customers"),
                         revenue.alias("cumulative_revenue"))


def purchase_dates(features: DataFrame) -> DataFrame:
    """First and last purchase as calendar dates."""
    return features.select("customer_id", F.to_date("first_purchase").alias("first_purchase"),
                           F.to_date("last_purchase").alias("last_purchase"))


def assign_cohort(features: DataFrame) -> DataFrame:
    """``first_purchase_month``: the first day of the month of the first purchase."""
    return features.select("customer_id",
                           month_start("first_purchase").alias("first_purchase_month"))


def attach_cohort(lines: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Left join of each line to its customer's cohort; NULL customers match the anonymous
    customer (null-safe key). Adds ``purchase_month``."""
    dim = cohorts.select(F.col("customer_id").alias("_cohort_customer"),
                         "first_purchase_month")
    joined = lines.join(dim, lines["customer_id"].eqNullSafe(dim["_cohort_customer"]), "left")
    return joined.drop("_cohort_customer").withColumn(
        "purchase_month", month_start("invoice_date"))


def customer_months(lines: DataFrame) -> DataFrame:
    """Distinct (customer, purchase month) pairs with each customer's cohort month.

    Lines first reduce, with map-side combining, to the distinct pairs. Only these, a customer's
    months at most, are brought together by customer. This replaces a line-level join on the
    skewed customer key.
    """
    pairs = lines.select("customer_id", month_start("invoice_date").alias("purchase_month")).distinct()
    first = F.min("purchase_month").over(Window.partitionBy("customer_id"))
    return pairs.select("customer_id", first.alias("first_purchase_month"), "purchase_month")


def cohort_activity(lines: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort month, purchase month).

    Each (customer, month) pair is one row of :func:`customer_months`, so a plain count is the
    distinct count, the anonymous customer counting once.
    """
    return customer_months(lines).groupBy("first_purchase_month", "purchase_month").agg(
        F.count(F.lit(1)).alias("active_customers"))


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Normalised retention curve: the share of each cohort active in each later month.

    Every customer of a cohort buys in the cohort's own month, so the cohort size is the
    activity of that month. The window runs over the activity table (one row per cohort
    and month), never over lines. ``months_since_first`` is 0 for the cohort month.
    """
    own = F.col("purchase_month") == F.col("first_purchase_month")
    size = F.max(F.when(own, F.col("active_customers"))).over(
        Window.partitionBy("first_purchase_month"))
    age = F.months_between("purchase_month", "first_purchase_month").cast("int")
    return activity.select(
        "first_purchase_month", "purchase_month", age.alias("months_since_first"),
        "active_customers", size.alias("cohort_size"),
        (F.col("active_customers") / size).alias("retention_rate"))


def cohort_matrix(activity: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Cohorts as rows, calendar months (``yyyy-MM``) as columns, 0 where no activity.

    The month list is small (one per calendar month); when not given it is read from the
    activity table by the pivot itself.
    """
    label = F.coalesce(F.date_format("purchase_month", "yyyy-MM"), F.lit("unknown"))
    src = activity.withColumn("_month", label)
    pivoted = src.groupBy("first_purchase_month").pivot("_month", months) \
        .agg(F.sum("active_customers"))
    month_cols = sorted(c for c in pivoted.columns if c != "first_purchase_month")
    out = pivoted.select("first_purchase_month", *month_cols).na.fill(0, subset=month_cols)
    return out.orderBy(F.col("first_purchase_month").asc_nulls_last())
