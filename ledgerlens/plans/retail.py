"""Retail batch jobs over the raw ``invoice_lines`` table.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; jobs that also
write files take an optional output folder and default to a fresh folder under the
session's shared checkpoint directory.

The flow of the retail analysis::

    raw lines -> clean -+-> quality summary, CSV exports
                        +-> sales -+-> customer features -+-> summary, cohorts, personas
                                   |                      +-> cohort activity -> matrix
                                   +-> taxonomy -+-> product metrics -> summary, categories
                                                 +-> monthly revenue -> box statistics
                                   +-> repeat-customer sequences -> gap signal
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import (
    audit,
    baskets,
    cleaning,
    customers,
    forecast,
    products,
    returns,
    sequences,
)
from ledgerlens.session import apply_job_conf, checkpointed, new_output_dir
from ledgerlens.sources.files import export_cleaned, store
from ledgerlens.sources.tables import read_table

APPROX_QUANTILE_ACCURACY = 10_000  # rank error 1/10,000 of n


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, data_dir, "invoice_lines")


def cleaned(spark: SparkSession, data_dir: str, keep=None, columns: list[str] | None = None) -> DataFrame:
    """Cleaned home-market lines; ``keep`` selects lines inside the cleaning (see
    :func:`ledgerlens.operators.cleaning.clean_transactions`). With ``columns``, only these and the line
    measures are returned, and the distinct lines are stored on the way."""
    def stored(lines: DataFrame) -> DataFrame:
        return store(lines.select(*columns), new_output_dir(spark, "distinct_lines"))

    return cleaning.clean_transactions(raw_lines(spark, data_dir), keep=keep,
                                       store_distinct=stored if columns else None)


def sales(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return cleaned(spark, data_dir, cleaning.is_sale(), columns)


def sales_and_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir, cleaning.is_sale_or_return())


def sales_with_taxonomy(spark: SparkSession, data_dir: str,
                        strip_numbers: bool = True) -> DataFrame:
    return products.with_taxonomy(sales(spark, data_dir), strip_numbers)


def clean_and_count(raw: DataFrame, write: Callable[[DataFrame], None]) -> DataFrame:
    """Hand the cleaned lines of ``raw`` to ``write`` and return their quality summary.

    Distinct lines with their number of copies give both the duplicates and the rows to clean, and all
    counts are taken while the cleaned lines are written, so raw lines are read and shuffled once
    and nothing else is stored.
    """
    counted = cleaning.count_copies(raw)
    duplicates = {"duplicates_removed": cleaning.copies_removed()}
    distinct, copies = audit.observe(counted, duplicates)
    # Observed too, so that no filter moves below the shuffle and both ways share it.
    for_fences, _ = audit.observe(counted, duplicates)
    clean, kept = audit.observe(cleaning.clean_distinct(distinct, for_fences), audit.quality_measures())
    write(clean)
    quality = audit.observed(audit.measured(clean, audit.quality_measures()), kept)
    return quality.crossJoin(audit.observed(audit.measured(counted, duplicates), copies))


def store_cleaned(raw: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned lines of ``raw``, stored in ``cleaned_lines`` under ``path``, and their quality summary."""
    stored = []
    quality = clean_and_count(raw, lambda clean: stored.append(store(clean, f"{path}/cleaned_lines")))
    return stored[0], quality


# ---- cleaning ---------------------------------------------------------------------------

def typed_invoice_lines(spark, data_dir):
    """Raw lines with clean names and types; unreadable values become NULL."""
    return cleaning.typed_lines(raw_lines(spark, data_dir))


def dedupe_invoice_lines(spark, data_dir):
    """Raw lines without exact repeats."""
    return cleaning.dedupe(raw_lines(spark, data_dir))


def duplicate_line_count(spark, data_dir):
    """How many raw lines repeat another, over all countries."""
    return cleaning.duplicate_count(raw_lines(spark, data_dir))


def home_market_lines(spark, data_dir):
    """Deduplicated, typed, normalised home-market lines before the price fences."""
    return cleaning.home_market_lines(raw_lines(spark, data_dir))


def price_fences(spark, data_dir):
    """Exact interquartile price fences of the home-market lines."""
    return cleaning.iqr_fences(home_market_lines(spark, data_dir), "unit_price")


def price_fences_approx(spark, data_dir):
    """Interquartile price fences from approximate quartiles."""
    return cleaning.iqr_fences(home_market_lines(spark, data_dir), "unit_price",
                               approx_accuracy=APPROX_QUANTILE_ACCURACY)


def quality_summary(spark, data_dir):
    """Data-quality counts of the cleaned lines and the raw duplicate count."""
    return clean_and_count(raw_lines(spark, data_dir),
                           lambda clean: clean.write.format("noop").mode("overwrite").save())


def sales_lines(spark, data_dir):
    """Cleaned lines with a positive quantity."""
    return sales(spark, data_dir)


def return_lines(spark, data_dir):
    """Cleaned lines with a negative quantity."""
    return cleaned(spark, data_dir, cleaning.is_return())


def clean_invoice_lines(spark, data_dir, out_dir: str | None = None):
    """The cleaning job: cleaned lines, written with sales, returns and the quality summary
    as CSV; returns the cleaned lines as stored beside the exports."""
    out = out_dir or new_output_dir(spark, "clean_invoice_lines")
    clean, quality = store_cleaned(raw_lines(spark, data_dir), f"{out}/tables")
    export_cleaned(clean, quality, out)
    return clean


# ---- customers and cohorts --------------------------------------------------------------

def customer_features(spark, data_dir, store_lines: bool = False):
    """Lifecycle measures per customer over sales lines, anonymous customer included.

    With ``store_lines``, the distinct lines are stored and their shuffle is read once, not twice. Spend is
    then added up in another order, which can change its last digit.
    """
    return customers.customer_features(sales(spark, data_dir, customers.LINE_COLUMNS if store_lines else None))


def customer_features_named(spark, data_dir):
    """Lifecycle measures of customers with a customer number."""
    named = cleaning.is_sale() & F.col("customer_id").isNotNull()
    return customers.customer_features(cleaned(spark, data_dir, named))


def customer_features_with_returns(spark, data_dir):
    """Lifecycle measures over sales and returns, so spend is net."""
    return customers.customer_features(sales_and_returns(spark, data_dir))


def customer_features_by_invoice(spark, data_dir):
    """Lifecycle measures where a purchase is a whole invoice."""
    return customers.customer_features(sales(spark, data_dir), grain="invoice")


def customer_summary(spark, data_dir):
    """Means, medians and maxima over customers."""
    return customers.customer_summary(customer_features(spark, data_dir))


def customer_summary_approx(spark, data_dir):
    """The customer summary with approximate medians."""
    return customers.customer_summary(customer_features(spark, data_dir),
                                      approx_accuracy=APPROX_QUANTILE_ACCURACY)


def customer_purchase_dates(spark, data_dir):
    """First and last purchase dates per customer."""
    return customers.purchase_dates(customer_features(spark, data_dir))


def customer_cohorts(spark, data_dir):
    """Cohort month (month of first purchase) per customer."""
    return customers.assign_cohort(customer_features(spark, data_dir))


def cohort_activity(spark, data_dir):
    """Distinct active customers per cohort and calendar month. A repeated line adds no month."""
    return customers.cohort_activity(cleaning.clean_with_repeats(raw_lines(spark, data_dir), cleaning.is_sale()))


def cohort_activity_approx(spark, data_dir):
    """Active customers per cohort and month, within the error that callers of estimates allow.

    To know a customer's cohort takes all the customer's months, and these already give the exact
    count. A sketch on top would save nothing, so the counts are exact.
    """
    return cohort_activity(spark, data_dir)


def cohort_retention_rate(spark, data_dir):
    """Share of each acquisition cohort active in each later month."""
    return customers.cohort_retention(cohort_activity(spark, data_dir))


def cohort_matrix(spark, data_dir):
    """Cohort retention as a wide table.

    The activity table (cohorts x months rows) is checkpointed first, so finding the
    month columns and building the pivot read it instead of recomputing the lines.
    """
    return customers.cohort_matrix(checkpointed(cohort_activity(spark, data_dir)))


def revenue_concentration(spark, data_dir):
    """Customers by falling spend with their cumulative share of revenue."""
    return customers.revenue_concentration(customer_features(spark, data_dir))


def repurchase_forecast(spark, data_dir):
    """Chance of each customer to buy within 30 days, tested on the last 30 days."""
    return forecast.forecast_repurchase(sales(spark, data_dir))


# ---- products ---------------------------------------------------------------------------

def product_descriptions(spark, data_dir):
    """Keyword text of each distinct cleaned description."""
    return products.product_descriptions(cleaned(spark, data_dir))


def product_categories(spark, data_dir):
    """Category of each distinct keyword text."""
    return products.product_categories(cleaned(spark, data_dir))


def product_categories_keep_numbers(spark, data_dir):
    """Categories where the keyword text keeps its numbers."""
    return products.product_categories(cleaned(spark, data_dir), strip_numbers=False)


def product_metrics(spark, data_dir):
    """Revenue measures per product over sales lines."""
    return products.product_metrics(sales_with_taxonomy(spark, data_dir))


def product_metrics_with_returns(spark, data_dir):
    """Revenue measures per product over sales and returns."""
    lines = sales_and_returns(spark, data_dir)
    return products.product_metrics(products.with_taxonomy(lines))


def product_summary(spark, data_dir):
    """Means, medians and maxima over products."""
    return products.product_summary(product_metrics(spark, data_dir))


def product_summary_approx(spark, data_dir):
    """The product summary with approximate medians."""
    return products.product_summary(product_metrics(spark, data_dir),
                                    approx_accuracy=APPROX_QUANTILE_ACCURACY)


def category_metrics(spark, data_dir):
    """Revenue totals and mean product behaviour per category."""
    return products.category_metrics(product_metrics(spark, data_dir))


def category_metrics_with_returns(spark, data_dir):
    """Category totals over sales and returns, so refunds and return rates are real."""
    return products.category_metrics(product_metrics_with_returns(spark, data_dir))


def category_revenue_report(spark, data_dir):
    """Categories ranked by ascending net revenue: the end-to-end taxonomy job."""
    return products.rank_categories(category_metrics(spark, data_dir))


def category_revenue_report_with_returns(spark, data_dir):
    """Categories ranked by ascending net revenue after refunds (sales and returns)."""
    return products.rank_categories(category_metrics_with_returns(spark, data_dir))


def monthly_category_revenue(spark, data_dir):
    """Revenue per month and category."""
    return products.monthly_category_revenue(sales_with_taxonomy(spark, data_dir))


def monthly_revenue_box_stats(spark, data_dir):
    """Box-plot statistics of monthly revenue per category."""
    return products.box_stats(monthly_category_revenue(spark, data_dir), "product_category",
                              "monthly_revenue")


def products_bought_together(spark, data_dir):
    """The ten products most often on the same invoice as each product."""
    return baskets.bought_together(sales(spark, data_dir))


# ---- sequences --------------------------------------------------------------------------

def repeat_customer_lines(spark, data_dir):
    """Ordered histories of customers with at least three sales lines."""
    ordered = sequences.repeat_customers(cleaning.unfinished_lines(sales(spark, data_dir)))
    return cleaning.finish_lines(ordered, "purchase_order", "next_purchase_gap_days")


def purchase_gap_signal(spark, data_dir):
    """Median, spread and 30-day share of line-to-line gaps of repeat customers."""
    return sequences.sequential_signal(sequences.line_gaps(sales(spark, data_dir)))


def purchase_gap_signal_approx(spark, data_dir):
    """The gap signal with approximate quantiles."""
    return sequences.sequential_signal(sequences.line_gaps(sales(spark, data_dir)),
                                       approx_accuracy=APPROX_QUANTILE_ACCURACY)


def purchase_gap_signal_by_invoice(spark, data_dir):
    """The gap signal where a purchase is a whole invoice."""
    return sequences.sequential_signal(sequences.invoice_gaps(sales(spark, data_dir)))


def sorted_purchases(spark, data_dir):
    """Sales lines with their position in customer and time order."""
    ordered = sequences.sort_purchases(cleaning.unfinished_lines(sales(spark, data_dir)))
    return cleaning.finish_lines(ordered, "sort_position")


def returns_traced_to_sales(spark, data_dir):
    """Returned lines with the sale that each most likely came from.

    The cleaned lines are stored first: sales and returns are taken from them apart.
    """
    lines = sales_and_returns(spark, data_dir).select(*returns.RETURN_COLUMNS)
    return returns.trace_returns(store(lines, new_output_dir(spark, "returns_traced_to_sales")))
