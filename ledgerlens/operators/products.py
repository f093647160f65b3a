"""Product taxonomy and revenue measures.

Categories come from ordered keyword rules matched as plain substrings of the cleaned
description, so they are computed per line inside the scan stage: no lookup table is
joined, and a group by (product, category) uses partial aggregation, which keeps a hot
product from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import clean_description, month_start
from ledgerlens.operators.ordering import with_medians

# Keyword rules in priority order: the first category with a keyword contained in the
# cleaned description wins; anything else is "Other".
CATEGORY_RULES = [
    ("Gifts", ["gift", "present", "card"]),
    ("Kitchenware", ["kitchen", "cook", "utensil"]),
    ("Home Décor", ["home", "decor", "cushion", "lamp"]),
    ("Stationery", ["pen", "notebook", "stationery", "diary"]),
    ("Seasonal", ["christmas", "holiday", "seasonal"]),
    ("Accessories", ["bag", "scarf", "hat", "accessory"]),
]
DEFAULT_CATEGORY = "Other"

PRODUCT_KEYS = ["stock_code", "description_clean", "product_category"]
PRODUCT_METRICS = ["gross_revenue", "refunded_revenue", "net_revenue", "return_rate",
                   "revenue_volatility", "total_quantity"]


def category_expr(text: Column, rules=None, default: str = DEFAULT_CATEGORY) -> Column:
    """First rule whose keyword is a substring of ``text``."""
    expr = None
    for label, words in (rules or CATEGORY_RULES):
        cond = None
        for w in words:
            cond = text.contains(w) if cond is None else (cond | text.contains(w))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def with_description_clean(df: DataFrame, strip_numbers: bool = True,
                           source: str = "description") -> DataFrame:
    return df.withColumn("description_clean", clean_description(source, strip_numbers))


def categorize(df: DataFrame, rules=None, default: str = DEFAULT_CATEGORY,
               text: str = "description_clean") -> DataFrame:
    return df.withColumn("product_category", category_expr(F.col(text), rules, default))


def with_taxonomy(lines: DataFrame, strip_numbers: bool = True) -> DataFrame:
    """Lines with ``description_clean`` and ``product_category``."""
    return categorize(with_description_clean(lines, strip_numbers))


def product_descriptions(lines: DataFrame, strip_numbers: bool = True) -> DataFrame:
    """One row per distinct description with its keyword text."""
    return with_description_clean(lines.select("description").distinct(), strip_numbers)


def product_categories(lines: DataFrame, strip_numbers: bool = True) -> DataFrame:
    """One row per distinct keyword text with its category."""
    texts = lines.select(clean_description("description", strip_numbers)
                         .alias("description_clean")).distinct()
    return categorize(texts)


def product_metrics(lines: DataFrame) -> DataFrame:
    """Revenue measures per (stock code, keyword text, category).

    ``lines`` must carry the taxonomy (see :func:`with_taxonomy`). Refunds count only lines
    with negative quantity, so over sales alone they are 0.
    """
    q, v = F.col("quantity"), F.col("transaction_value")
    agg = lines.groupBy(*PRODUCT_KEYS).agg(
        F.coalesce(F.sum(F.when(q > 0, v)), F.lit(0.0)).alias("gross_revenue"),
        F.abs(F.coalesce(F.sum(F.when(q < 0, v)), F.lit(0.0))).alias("refunded_revenue"),
        F.stddev_samp(v).alias("revenue_volatility"),
        F.sum(q).alias("total_quantity"),
    )
    gross, refunded = F.col("gross_revenue"), F.col("refunded_revenue")
    return agg.select(
        *PRODUCT_KEYS, "gross_revenue", "refunded_revenue",
        (gross - refunded).alias("net_revenue"),
        F.when(gross > 0, refunded / gross).otherwise(F.lit(0.0)).alias("return_rate"),
        "revenue_volatility", "total_quantity")


def product_summary(products: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """One row of means, medians and maxima over products (NULLs skipped)."""
    cols = []
    for c in ["return_rate", "revenue_volatility", "total_quantity"]:
        cols += [F.avg(c).alias(f"avg_{c}"), F.max(c).cast("double").alias(f"max_{c}")]
    pairs = [(c, c) for c in ["gross_revenue", "refunded_revenue", "net_revenue"]]
    return with_medians(products, pairs, cols, approx_accuracy)


def category_metrics(products: DataFrame) -> DataFrame:
    """Totals and unweighted product means per category."""
    return products.groupBy("product_category").agg(
        F.sum("gross_revenue").alias("total_gross_revenue"),
        F.sum("refunded_revenue").alias("total_refunded_revenue"),
        F.sum("net_revenue").alias("total_net_revenue"),
        F.avg("return_rate").alias("avg_return_rate"),
        F.avg("revenue_volatility").alias("avg_revenue_volatility"),
    )


def rank_categories(categories: DataFrame) -> DataFrame:
    """``revenue_rank`` 1..n by ascending net revenue, ties by category name.

    The window has no partition key; its input is one row per category, a set bounded by
    the number of keyword rules.
    """
    w = Window.orderBy(F.col("total_net_revenue").asc_nulls_first(),
                       F.col("product_category").asc_nulls_last())
    return categories.withColumn("revenue_rank", F.row_number().over(w).cast("int"))


def monthly_category_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per (month, category) with at least one line; a NULL date is a NULL month."""
    return (lines.groupBy(month_start("invoice_date").alias("month"), "product_category")
            .agg(F.sum("transaction_value").alias("monthly_revenue")))


def box_stats(df: DataFrame, by: str, col: str, k: float = 1.5) -> DataFrame:
    """Box-plot statistics of ``col`` per ``by``: whiskers, quartiles and outlier count.

    Quartiles use an exact windowed ``percentile`` over each group, so the statistics and
    the whisker pass share one shuffle on ``by``.
    """
    w = Window.partitionBy(by)
    qs = F.percentile(F.col(col), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(w)
    with_q = df.filter(F.col(col).isNotNull()).withColumn("_q", qs)
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    lo, hi = q1 - F.lit(k) * (q3 - q1), q3 + F.lit(k) * (q3 - q1)
    v = F.col(col)
    return with_q.groupBy(by).agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.first(q1).alias("q1"),
        F.first(F.col("_q")[1]).alias("median"),
        F.first(q3).alias("q3"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count(F.when((v < lo) | (v > hi), F.lit(1))).alias("n_outliers"),
    )
