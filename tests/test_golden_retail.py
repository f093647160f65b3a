import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from golden import retail_raw
from ledgerlens.operators import audit, cleaning, customers, products


@pytest.fixture(scope="module")
def raw(spark):
    return retail_raw(spark)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_transactions(raw)


@pytest.fixture(scope="module")
def sales(clean):
    return cleaning.split_sales_returns(clean)[0]


def test_home_market_drops_duplicate_missing_description_and_other_spellings(raw):
    market = cleaning.home_market_lines(raw)
    invoices = sorted(r["invoice_no"] for r in market.collect())
    assert invoices == sorted(["1", "1", "2", "3", "4", "5", "6", "7", "9"])
    assert {r["country"] for r in market.collect()} == {"UK"}


def test_fences_and_price_filter(raw, clean):
    fences = cleaning.iqr_fences(cleaning.home_market_lines(raw)).first()
    assert (fences["q1"], fences["q3"], fences["lower"], fences["upper"]) == (2.0, 3.0, 0.5, 4.5)
    assert sorted({r["invoice_no"] for r in clean.collect()}) == ["1", "2", "3", "4", "5", "7"]
    assert clean.columns == cleaning.LINE_COLUMNS


def test_price_on_a_fence_is_kept(spark):
    rows = [(str(i), "A", "CARD", 1.0, "2011-01-01 10:00:00", p, 1.0, "United Kingdom")
            for i, p in enumerate([2.0, 2.0, 2.0, 3.0, 3.0, 3.0, 4.5])]
    fences = cleaning.iqr_fences(cleaning.home_market_lines(retail_raw(spark, rows))).first()
    assert (fences["q1"], fences["q3"], fences["upper"]) == (2.0, 3.0, 4.5)
    kept = cleaning.clean_transactions(retail_raw(spark, rows))
    assert kept.filter(F.col("unit_price") == 4.5).count() == 1


def test_quality_summary(raw, clean):
    row = audit.quality_summary(clean, cleaning.duplicate_count(raw)).first()
    assert tuple(row) == (7, 1, 0, 1, 0, 1)


def test_sales_and_returns_partition(clean):
    sales, returns = cleaning.split_sales_returns(clean)
    assert sales.count() == 5 and returns.count() == 1
    assert "7" not in {r["invoice_no"] for r in sales.union(returns).collect()}
    assert returns.first()["return_flag"] == 1


def test_customer_features(sales):
    rows = {r["customer_id"]: r for r in customers.customer_features(sales).collect()}
    c = rows["100"]
    assert (c["active_days"], c["avg_days_between"], c["total_invoices"]) == (40.5, 20.25, 2)
    assert (c["total_spend"], c["avg_basket_size"], c["return_ratio"]) == (18.0, 6.0, 0.0)
    assert rows["200"]["total_spend"] == 3.0 and rows[None]["total_spend"] == 8.0
    for key in ("200", None):
        assert rows[key]["total_invoices"] == 1
        assert rows[key]["active_days"] == 0.0 and rows[key]["avg_days_between"] == 0.0


def test_customer_features_options(clean, sales):
    named = customers.customer_features(sales, include_anonymous=False)
    assert None not in {r["customer_id"] for r in named.collect()}
    with_returns = {r["customer_id"]: r for r in
                    customers.customer_features(cleaning.nonzero_lines(clean)).collect()}
    assert with_returns["100"]["total_spend"] == 16.0
    assert with_returns["100"]["return_ratio"] == 0.25
    by_invoice = {r["customer_id"]: r for r in
                  customers.customer_features(sales, grain="invoice").collect()}
    assert by_invoice["100"]["avg_basket_size"] == 9.0


def test_cohort_activity_and_matrix(sales):
    activity = {(r[0], r[1]): r[2] for r in customers.cohort_activity(sales).collect()}
    dec, jan = dt.date(2010, 12, 1), dt.date(2011, 1, 1)
    assert activity == {(dec, dec): 2, (dec, jan): 1, (jan, jan): 1}
    matrix = customers.cohort_matrix(customers.cohort_activity(sales)).collect()
    assert [tuple(r) for r in matrix] == [(dec, 2, 1), (jan, 0, 1)]


def test_join_based_cohort_equals_pair_based(sales):
    cohorts = customers.assign_cohort(customers.customer_features(sales))
    joined = customers.attach_cohort(sales, cohorts)
    by_join = joined.groupBy("first_purchase_month", "purchase_month").agg(
        F.count_distinct(F.struct("customer_id")).alias("n"))
    assert sorted(map(tuple, by_join.collect())) == \
        sorted(map(tuple, customers.cohort_activity(sales).collect()))


def test_taxonomy(clean):
    cats = {r["description_clean"]: r["product_category"]
            for r in products.product_categories(clean).collect()}
    assert cats["christmas card"] == "Gifts"
    assert cats["set  pencils"] == "Stationery"
    assert cats["t light holder"] == "Other"
    assert cats["jumbo bag"] == "Accessories"


def test_keyword_order_and_substrings(spark):
    df = spark.createDataFrame([("christmas decoration",), ("pendant",), ("chateau",),
                                ("décor",)], "description_clean string")
    got = {r[0]: r[1] for r in products.categorize(df).collect()}
    assert got == {"christmas decoration": "Home Décor", "pendant": "Stationery",
                   "chateau": "Accessories", "décor": "Other"}


def test_product_metrics(clean, sales):
    got = {r["stock_code"]: r for r in
           products.product_metrics(products.with_taxonomy(sales)).collect()}
    a = got["A"]
    assert (a["gross_revenue"], a["refunded_revenue"], a["net_revenue"]) == (14.0, 0.0, 14.0)
    assert math.isclose(a["revenue_volatility"], 4.242641, rel_tol=1e-6)
    assert a["total_quantity"] == 7.0
    assert [got[k]["gross_revenue"] for k in "BCD"] == [4.0, 3.0, 8.0]
    assert all(got[k]["revenue_volatility"] is None for k in "BCD")
    both = {r["stock_code"]: r for r in products.product_metrics(
        products.with_taxonomy(cleaning.nonzero_lines(clean))).collect()}["A"]
    assert (both["gross_revenue"], both["refunded_revenue"], both["net_revenue"]) == \
        (14.0, 2.0, 12.0)
    assert math.isclose(both["return_rate"], 1 / 7)
    assert math.isclose(both["revenue_volatility"], 6.0)
    assert both["total_quantity"] == 6.0


def test_category_totals_agree_with_products_and_months(sales):
    taxed = products.with_taxonomy(sales)
    prods = products.product_metrics(taxed)
    cats = products.category_metrics(prods)
    months = products.monthly_category_revenue(taxed)
    by_cat = {r[0]: r[1] for r in cats.select("product_category", "total_gross_revenue").collect()}
    by_month = {r[0]: r[1] for r in months.groupBy("product_category")
                .agg(F.sum("monthly_revenue")).collect()}
    assert by_cat == by_month
    ranked = products.rank_categories(cats).orderBy("revenue_rank").collect()
    assert [r["revenue_rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    nets = [r["total_net_revenue"] for r in ranked]
    assert nets == sorted(nets)


def test_box_stats(spark):
    df = spark.createDataFrame([("x", float(v)) for v in [1, 2, 3, 4, 100]] + [("x", None)],
                               "g string, v double")
    row = products.box_stats(df, "g", "v").first()
    assert (row["q1"], row["median"], row["q3"]) == (2.0, 3.0, 4.0)
    assert (row["lower_whisker"], row["upper_whisker"], row["n_outliers"]) == (1.0, 4.0, 1)
