"""Segmentation jobs and the full retail analysis run.

Customer features are computed once per job and checkpointed (a customer-level table,
far smaller than the lines) before the iterative k-means fits read it many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, customers, products, segments, sequences
from ledgerlens.plans import retail
from ledgerlens.session import checkpointed, new_output_dir
from ledgerlens.sources.files import export_cleaned, store, write_table

N_PERSONAS = 4
N_STARTS = 25
SEED = 123


def _features(spark: SparkSession, data_dir: str, store_lines: bool = False) -> DataFrame:
    return retail.customer_features(spark, data_dir, store_lines)


def clustering_features(spark, data_dir, store_lines: bool = False):
    """The five segmentation features per customer, missing and infinite values as 0."""
    return segments.sanitize_features(_features(spark, data_dir, store_lines))


def feature_variability(spark, data_dir):
    """Which segmentation features vary across customers."""
    return segments.feature_variability(clustering_features(spark, data_dir, store_lines=True))


def standardized_features(spark, data_dir):
    """Z-scores of the varying features; the others NULL."""
    return segments.standardize(clustering_features(spark, data_dir))


def _scaled(features: DataFrame) -> tuple[DataFrame, list[str]]:
    clean = segments.sanitize_features(features)
    kept = segments.kept_features(clean)
    return segments.standardize(clean, kept=kept), kept


def learned_personas(features: DataFrame,
                     n_init: int = N_STARTS) -> tuple[DataFrame, DataFrame, list[str]]:
    """K-means personas of ``features``; returns (personas, scaled features, kept names)."""
    scaled, kept = _scaled(features)
    personas = segments.assign_personas(scaled, features, kept, N_PERSONAS, n_init, SEED)
    return personas, scaled, kept


def customer_personas(spark, data_dir):
    """Four k-means personas per customer, numbered by descending mean spend."""
    features = checkpointed(_features(spark, data_dir))
    return learned_personas(features)[0]


def persona_projection(spark, data_dir):
    """Principal-component coordinates of each customer with its persona."""
    features = checkpointed(_features(spark, data_dir))
    personas, scaled, kept = learned_personas(features)
    return segments.project_personas(scaled, personas, kept)


def persona_summary(spark, data_dir):
    """Size and mean behaviour per stand-in persona (total_invoices mod 4 + 1)."""
    features = _features(spark, data_dir)
    return segments.persona_summary(features, segments.stand_in_personas(features))


def learned_persona_summary(spark, data_dir):
    """Size and mean behaviour of each k-means persona."""
    features = checkpointed(_features(spark, data_dir))
    return segments.persona_summary(features, learned_personas(features)[0])


def persona_lines(spark, data_dir):
    """Sales lines with keyword text, category and the customer's stand-in persona."""
    sales = retail.sales(spark, data_dir)
    personas = segments.stand_in_personas(customers.customer_features(sales))
    # Keyword text and category are added after the join, so that its shuffle does not carry them.
    lines = products.with_taxonomy(segments.attach_persona(sales, personas))
    return lines.select(*[c for c in lines.columns if c != "persona"], "persona")


def persona_category_spend(spark, data_dir):
    """Spend per stand-in persona and category."""
    sales = retail.sales(spark, data_dir)
    personas = segments.stand_in_personas(customers.customer_features(sales))
    return segments.persona_category_spend(products.with_taxonomy(sales), personas)


def _stored_spend(lines: DataFrame) -> DataFrame:
    """What customer features and the spend per category need of each line, stored: both read it, and
    the raw lines are cleaned once."""
    kept = products.with_taxonomy(lines).select("customer_id", "invoice_no", "invoice_date", "quantity",
                                                "transaction_value", "product_category")
    return store(kept, new_output_dir(lines.sparkSession, "customer_spend"))


def persona_category_mix(spark, data_dir):
    """Spend per learned (k-means) persona and category."""
    sales = _stored_spend(retail.sales(spark, data_dir))
    features = checkpointed(customers.customer_features(sales))
    return segments.persona_category_spend(sales, learned_personas(features)[0])


def persona_category_mix_with_returns(spark, data_dir):
    """Spend per learned persona and category over sales and returns, so refunds net out.

    Personas are learned from the sales features exactly as in :func:`customer_personas`;
    a customer whose cleaned lines are all returns has no persona (NULL).
    """
    lines = _stored_spend(retail.sales_and_returns(spark, data_dir))
    features = checkpointed(customers.customer_features(lines.filter(cleaning.is_sale())))
    return segments.persona_category_spend(lines, learned_personas(features)[0])


def retail_analysis_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        n_init: int = N_STARTS) -> DataFrame:
    """The whole retail analysis in one job.

    Cleans the raw lines once (checkpointed to the shared folder), writes the CSV exports,
    then writes every analysis table under ``out_dir``: customer features and summary,
    cohort activity and matrix, personas with their summary, projection and category mix,
    product metrics, summary, categories, monthly revenue and its box statistics, and the
    repeat-customer gap signal. Returns one row per written table with its row count.
    """
    base = out_dir or new_output_dir(spark, "retail_analysis_run")
    raw = retail.raw_lines(spark, data_dir)
    clean, quality = retail.store_cleaned(raw, f"{base}/work")
    export_cleaned(clean, quality, f"{base}/exports")
    sales = cleaning.split_sales_returns(clean)[0]
    features = checkpointed(customers.customer_features(sales))
    personas, scaled, kept = learned_personas(features, n_init)
    taxed = products.with_taxonomy(sales)
    product_table = checkpointed(products.product_metrics(taxed))
    monthly = products.monthly_category_revenue(taxed)
    activity = checkpointed(customers.cohort_activity(sales))
    tables = {
        "customer_features": features,
        "customer_summary": customers.customer_summary(features),
        "cohort_activity": activity,
        "cohort_matrix": customers.cohort_matrix(activity),
        "customer_personas": personas,
        "persona_summary": segments.persona_summary(features, personas),
        "persona_projection": segments.project_personas(scaled, personas, kept),
        "persona_category_mix": segments.persona_category_spend(taxed, personas),
        "product_metrics": product_table,
        "product_summary": products.product_summary(product_table),
        "category_revenue_report": products.rank_categories(
            products.category_metrics(product_table)),
        "monthly_category_revenue": monthly,
        "monthly_revenue_box_stats": products.box_stats(monthly, "product_category",
                                                        "monthly_revenue"),
        "purchase_gap_signal": sequences.sequential_signal(sequences.line_gaps(sales)),
    }
    for name, df in tables.items():
        write_table(df, f"{base}/{name}")
    counts = None
    for name in tables:
        c = spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
