"""Reference SQL (DuckDB dialect) stating what each retail and transit job returns.

Each constant is a complete query over the raw tables registered as views ``invoice_lines``
and ``line_months``. The test suite runs them on DuckDB and compares the rows with the
Spark jobs of the same name. They are written independently of the Spark code paths: the
cohort query joins lines to cohorts, the sequence query uses plain windows, and so on.
"""

from __future__ import annotations


def _squish(x: str) -> str:
    # Unicode whitespace: RE2's \s is ASCII only, so add separators, VT and NEL.
    return f"trim(regexp_replace({x}, '[\\s\\x0B\\x{{85}}\\p{{Z}}]+', ' ', 'g'))"


def _title(x: str) -> str:
    """Title case: a letter or digit starts a word unless it follows a letter or digit, or
    an apostrophe that follows one; every other character is lower-cased."""
    ch = f"substr({x}, i, 1)"
    prev = f"substr({x}, i - 1, 1)"
    prev2 = f"substr({x}, i - 2, 1)"
    alnum = "'[\\p{L}\\p{N}]'"
    start = (f"regexp_matches({ch}, {alnum}) AND (i = 1 OR NOT (regexp_matches({prev}, {alnum})"
             f" OR (i > 2 AND {prev} = '''' AND regexp_matches({prev2}, {alnum}))))")
    return (f"array_to_string(list_transform(range(1, length({x}) + 1), lambda i: "
            f"CASE WHEN {start} THEN upper({ch}) ELSE lower({ch}) END), '')")


def _clean_text(x: str, strip_numbers: bool = True) -> str:
    t = _squish(f"regexp_replace(lower({x}), '\\p{{P}}', ' ', 'g')")
    if strip_numbers:
        t = f"regexp_replace({t}, '\\b[0-9]{{2,}}\\b', '', 'g')"
    return t


def _category(x: str) -> str:
    rules = [
        ("Gifts", ["gift", "present", "card"]),
        ("Kitchenware", ["kitchen", "cook", "utensil"]),
        ("Home Décor", ["home", "decor", "cushion", "lamp"]),
        ("Stationery", ["pen", "notebook", "stationery", "diary"]),
        ("Seasonal", ["christmas", "holiday", "seasonal"]),
        ("Accessories", ["bag", "scarf", "hat", "accessory"]),
    ]
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains({x}, '{w}')" for w in words) + f" THEN '{label}'"
        for label, words in rules)
    return f"CASE {whens} ELSE 'Other' END"


_TS = "'^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$'"

TYPED_INVOICE_LINES = f"""
SELECT InvoiceNo AS invoice_no, StockCode AS stock_code, Description AS description,
  Quantity AS quantity,
  CASE WHEN regexp_matches(InvoiceDate, {_TS})
       THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END AS invoice_date,
  UnitPrice AS unit_price, CAST(CAST(trunc(CustomerID) AS BIGINT) AS VARCHAR) AS customer_id,
  Country AS country
FROM invoice_lines
"""

_HOME = f"""
market AS (
  SELECT invoice_no, stock_code, {_title(_squish('description'))} AS description, quantity,
    invoice_date, unit_price, customer_id, 'UK' AS country
  FROM (SELECT InvoiceNo AS invoice_no, StockCode AS stock_code, Description AS description,
      Quantity AS quantity,
      CASE WHEN regexp_matches(InvoiceDate, {_TS})
           THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END AS invoice_date,
      UnitPrice AS unit_price,
      CAST(CAST(trunc(CustomerID) AS BIGINT) AS VARCHAR) AS customer_id, Country AS country_raw
    FROM (SELECT DISTINCT * FROM invoice_lines))
  WHERE description IS NOT NULL AND lower({_squish('country_raw')}) = 'united kingdom')"""

_CLEAN = _HOME + """,
fences AS (
  SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
  FROM (SELECT quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3
        FROM market)),
clean AS (
  SELECT m.*, m.customer_id IS NULL AS "missing_customerID",
    m.quantity * m.unit_price AS transaction_value,
    CAST(CASE WHEN m.quantity < 0 THEN 1 WHEN m.quantity >= 0 THEN 0 END AS INTEGER) AS return_flag
  FROM market m, fences f WHERE m.unit_price BETWEEN f.lower AND f.upper),
sales AS (SELECT * FROM clean WHERE quantity > 0)"""

_DAYS = "(epoch_us({b}) - epoch_us({a})) / 86400000000.0"


def _features(src: str) -> str:
    active = _DAYS.format(a="min(invoice_date)", b="max(invoice_date)")
    return f"""
SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
  {active} AS active_days,
  CASE WHEN max(invoice_date) > min(invoice_date)
       THEN {active} / (count(invoice_date) - 1) ELSE 0.0 END AS avg_days_between,
  CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_invoices,
  coalesce(sum(transaction_value), 0.0) AS total_spend,
  avg(transaction_value) AS avg_basket_size,
  sum(CASE WHEN quantity < 0 THEN 1.0 ELSE 0.0 END) / count(*) AS return_ratio
FROM {src} GROUP BY customer_id"""


def _products(src: str) -> str:
    return f"""
products AS (
  SELECT stock_code, description_clean, product_category,
    coalesce(sum(CASE WHEN quantity > 0 THEN transaction_value END), 0.0) AS gross_revenue,
    abs(coalesce(sum(CASE WHEN quantity < 0 THEN transaction_value END), 0.0)) AS refunded_revenue,
    stddev_samp(transaction_value) AS revenue_volatility, sum(quantity) AS total_quantity
  FROM (SELECT *, {_category('description_clean')} AS product_category
        FROM (SELECT *, {_clean_text('description')} AS description_clean FROM {src}))
  GROUP BY ALL),
product_metrics AS (
  SELECT stock_code, description_clean, product_category, gross_revenue, refunded_revenue,
    gross_revenue - refunded_revenue AS net_revenue,
    CASE WHEN gross_revenue > 0 THEN refunded_revenue / gross_revenue ELSE 0.0 END AS return_rate,
    revenue_volatility, total_quantity
  FROM products)"""

_CATEGORIES = """,
category_metrics AS (
  SELECT product_category, sum(gross_revenue) AS total_gross_revenue,
    sum(refunded_revenue) AS total_refunded_revenue, sum(net_revenue) AS total_net_revenue,
    avg(return_rate) AS avg_return_rate, avg(revenue_volatility) AS avg_revenue_volatility
  FROM product_metrics GROUP BY product_category)"""

_MONTHLY = f""",
monthly AS (
  SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
    {_category(_clean_text('description'))} AS product_category,
    sum(transaction_value) AS monthly_revenue
  FROM sales GROUP BY ALL)"""

_REPEAT = f""",
ordered AS (
  SELECT *, count(*) OVER (PARTITION BY customer_id) AS n_rows,
    CAST(row_number() OVER w AS INTEGER) AS purchase_order,
    lead(invoice_date) OVER w AS next_date
  FROM sales
  WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date ASC NULLS LAST,
    invoice_no ASC NULLS LAST, stock_code ASC NULLS LAST, description ASC NULLS LAST,
    quantity ASC NULLS LAST, unit_price ASC NULLS LAST)),
repeat_lines AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
    country, "missing_customerID", transaction_value, return_flag, purchase_order,
    {_DAYS.format(a='invoice_date', b='next_date')} AS next_purchase_gap_days
  FROM ordered WHERE n_rows >= 3)"""


def _gap_signal(src: str) -> str:
    return f"""
SELECT quantile_cont(g, 0.5) AS median_gap_days,
  quantile_cont(g, 0.75) - quantile_cont(g, 0.25) AS gap_iqr,
  avg(CASE WHEN g <= 30 THEN 1.0 ELSE 0.0 END) AS pct_consistent_gaps
FROM (SELECT next_purchase_gap_days AS g FROM {src}) WHERE g IS NOT NULL"""


def _summary(src: str, pairs, extra) -> str:
    cols = []
    for name, col in pairs:
        cols += [f"avg({col}) AS avg_{name}", f"median({col}) AS median_{name}"]
    cols += extra
    return f"SELECT {', '.join(cols)} FROM {src}"


# ---- retail -----------------------------------------------------------------------------

DEDUPE_INVOICE_LINES = "SELECT DISTINCT * FROM invoice_lines"

DUPLICATE_LINE_COUNT = """
SELECT CAST((SELECT count(*) FROM invoice_lines)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS BIGINT) AS duplicates_removed
"""

HOME_MARKET_LINES = "WITH" + _HOME + "\nSELECT * FROM market"

PRICE_FENCES = "WITH" + _CLEAN + "\nSELECT q1, q3, iqr, lower, upper FROM fences"

CLEANED_LINES = "WITH" + _CLEAN + "\nSELECT * FROM clean"

SALES_LINES = "WITH" + _CLEAN + "\nSELECT * FROM sales"

RETURN_LINES = "WITH" + _CLEAN + "\nSELECT * FROM clean WHERE quantity < 0"

QUALITY_SUMMARY = "WITH" + _CLEAN + """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS "missing_customerID",
  CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) AS missing_description,
  CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS negative_quantity,
  CAST(count(*) FILTER (WHERE unit_price <= 0) AS BIGINT) AS zero_or_negative_price,
  (SELECT CAST((SELECT count(*) FROM invoice_lines)
     - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS BIGINT))
     AS duplicates_removed
FROM clean"""

CUSTOMER_FEATURES = "WITH" + _CLEAN + _features("sales")

CUSTOMER_FEATURES_NAMED = "WITH" + _CLEAN + _features(
    "(SELECT * FROM sales WHERE customer_id IS NOT NULL)")

CUSTOMER_FEATURES_WITH_RETURNS = "WITH" + _CLEAN + _features(
    "(SELECT * FROM clean WHERE quantity > 0 OR quantity < 0)")

CUSTOMER_FEATURES_BY_INVOICE = "WITH" + _CLEAN + _features(
    "(SELECT customer_id, invoice_no, min(invoice_date) AS invoice_date, "
    "sum(transaction_value) AS transaction_value, sum(quantity) AS quantity "
    "FROM sales GROUP BY customer_id, invoice_no)")

CUSTOMER_SUMMARY = "WITH" + _CLEAN + ", features AS (" + _features("sales") + ")\n" + _summary(
    "features",
    [("active_days", "active_days"), ("total_invoices", "total_invoices"),
     ("total_spend", "total_spend"), ("basket_size", "avg_basket_size"),
     ("days_between", "avg_days_between")],
    ["avg(return_ratio) AS avg_return_ratio", "max(return_ratio) AS max_return_ratio"])

CUSTOMER_PURCHASE_DATES = "WITH" + _CLEAN + ", features AS (" + _features("sales") + """)
SELECT customer_id, CAST(first_purchase AS DATE) AS first_purchase,
  CAST(last_purchase AS DATE) AS last_purchase FROM features"""

CUSTOMER_COHORTS = "WITH" + _CLEAN + ", features AS (" + _features("sales") + """)
SELECT customer_id, CAST(date_trunc('month', first_purchase) AS DATE) AS first_purchase_month
FROM features"""

COHORT_ACTIVITY = "WITH" + _CLEAN + """,
cohorts AS (
  SELECT customer_id, CAST(date_trunc('month', min(invoice_date)) AS DATE) AS first_purchase_month
  FROM sales GROUP BY customer_id)
SELECT c.first_purchase_month, CAST(date_trunc('month', s.invoice_date) AS DATE) AS purchase_month,
  CAST(count(DISTINCT coalesce(s.customer_id, chr(0))) AS BIGINT) AS active_customers
FROM sales s LEFT JOIN cohorts c ON s.customer_id IS NOT DISTINCT FROM c.customer_id
GROUP BY ALL"""

COHORT_RETENTION_RATE = "WITH activity AS (" + COHORT_ACTIVITY + """)
SELECT first_purchase_month, purchase_month,
  CAST(date_diff('month', first_purchase_month, purchase_month) AS INTEGER) AS months_since_first,
  active_customers,
  max(CASE WHEN purchase_month = first_purchase_month THEN active_customers END)
    OVER (PARTITION BY first_purchase_month) AS cohort_size,
  active_customers / max(CASE WHEN purchase_month = first_purchase_month THEN active_customers END)
    OVER (PARTITION BY first_purchase_month) AS retention_rate
FROM activity"""

PRODUCT_DESCRIPTIONS = "WITH" + _CLEAN + f"""
SELECT description, {_clean_text('description')} AS description_clean
FROM (SELECT DISTINCT description FROM clean)"""

PRODUCT_CATEGORIES = "WITH" + _CLEAN + f"""
SELECT description_clean, {_category('description_clean')} AS product_category
FROM (SELECT DISTINCT {_clean_text('description')} AS description_clean FROM clean)"""

PRODUCT_CATEGORIES_KEEP_NUMBERS = "WITH" + _CLEAN + f"""
SELECT description_clean, {_category('description_clean')} AS product_category
FROM (SELECT DISTINCT {_clean_text('description', False)} AS description_clean FROM clean)"""

PRODUCT_METRICS = "WITH" + _CLEAN + "," + _products("sales") + \
    "\nSELECT * FROM product_metrics"

PRODUCT_METRICS_WITH_RETURNS = "WITH" + _CLEAN + "," + _products(
    "(SELECT * FROM clean WHERE quantity > 0 OR quantity < 0)") + \
    "\nSELECT * FROM product_metrics"

PRODUCT_SUMMARY = "WITH" + _CLEAN + "," + _products("sales") + "\n" + _summary(
    "product_metrics",
    [("gross_revenue", "gross_revenue"), ("refunded_revenue", "refunded_revenue"),
     ("net_revenue", "net_revenue")],
    [f"{f}({c}) AS {f}_{c}" for c in ["return_rate", "revenue_volatility", "total_quantity"]
     for f in ["avg", "max"]])

CATEGORY_METRICS = "WITH" + _CLEAN + "," + _products("sales") + _CATEGORIES + \
    "\nSELECT * FROM category_metrics"

CATEGORY_METRICS_WITH_RETURNS = "WITH" + _CLEAN + "," + _products(
    "(SELECT * FROM clean WHERE quantity > 0 OR quantity < 0)") + _CATEGORIES + \
    "\nSELECT * FROM category_metrics"

CATEGORY_REVENUE_REPORT = "WITH" + _CLEAN + "," + _products("sales") + \
    _CATEGORIES + """
SELECT *, CAST(row_number() OVER (ORDER BY total_net_revenue, product_category COLLATE C)
  AS INTEGER) AS revenue_rank
FROM category_metrics"""

CATEGORY_REVENUE_REPORT_WITH_RETURNS = "WITH" + _CLEAN + "," + _products(
    "(SELECT * FROM clean WHERE quantity > 0 OR quantity < 0)") + _CATEGORIES + """
SELECT *, CAST(row_number() OVER (ORDER BY total_net_revenue, product_category COLLATE C)
  AS INTEGER) AS revenue_rank
FROM category_metrics"""

MONTHLY_CATEGORY_REVENUE = "WITH" + _CLEAN + _MONTHLY + "\nSELECT * FROM monthly"

MONTHLY_REVENUE_BOX_STATS = "WITH" + _CLEAN + _MONTHLY + """,
q AS (
  SELECT product_category, quantile_cont(monthly_revenue, 0.25) AS q1,
    quantile_cont(monthly_revenue, 0.5) AS median, quantile_cont(monthly_revenue, 0.75) AS q3
  FROM monthly WHERE monthly_revenue IS NOT NULL GROUP BY product_category)
SELECT q.product_category,
  min(m.monthly_revenue) FILTER (WHERE m.monthly_revenue >= q.q1 - 1.5 * (q.q3 - q.q1))
    AS lower_whisker,
  q.q1, q.median, q.q3,
  max(m.monthly_revenue) FILTER (WHERE m.monthly_revenue <= q.q3 + 1.5 * (q.q3 - q.q1))
    AS upper_whisker,
  CAST(count(*) FILTER (WHERE m.monthly_revenue < q.q1 - 1.5 * (q.q3 - q.q1)
    OR m.monthly_revenue > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS n_outliers
FROM q JOIN monthly m USING (product_category)
GROUP BY q.product_category, q.q1, q.median, q.q3"""

REPEAT_CUSTOMER_LINES = "WITH" + _CLEAN + _REPEAT + "\nSELECT * FROM repeat_lines"

PURCHASE_GAP_SIGNAL = "WITH" + _CLEAN + _REPEAT + _gap_signal("repeat_lines")

PURCHASE_GAP_SIGNAL_BY_INVOICE = "WITH" + _CLEAN + """,
invoices AS (
  SELECT customer_id, invoice_no, min(invoice_date) AS invoice_date
  FROM sales GROUP BY customer_id, invoice_no),
gaps AS (
  SELECT """ + _DAYS.format(a="invoice_date", b="next_date") + """ AS next_purchase_gap_days
  FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS n,
          lead(invoice_date) OVER (PARTITION BY customer_id
            ORDER BY invoice_date ASC NULLS LAST, invoice_no ASC NULLS LAST) AS next_date
        FROM invoices) WHERE n >= 3)""" + _gap_signal("gaps")

SORTED_PURCHASES = "WITH" + _CLEAN + """
SELECT *, row_number() OVER (ORDER BY customer_id COLLATE C ASC NULLS LAST,
  invoice_date ASC NULLS LAST, invoice_no COLLATE C ASC NULLS LAST,
  stock_code COLLATE C ASC NULLS LAST, description COLLATE C ASC NULLS LAST,
  quantity ASC NULLS LAST, unit_price ASC NULLS LAST) AS sort_position
FROM sales"""

def _zeroed(x: str, name: str) -> str:
    return f"CASE WHEN {x} IS NULL OR isnan({x}) OR isinf({x}) THEN 0.0 ELSE {x} END AS {name}"


CLUSTERING_FEATURES = "WITH" + _CLEAN + ", features AS (" + _features("sales") + ")\nSELECT " + \
    ", ".join(["customer_id", _zeroed("total_spend", "total_spend"),
               _zeroed("CAST(total_invoices AS DOUBLE)", "total_invoices"),
               _zeroed("avg_basket_size", "avg_basket_size"),
               _zeroed("return_ratio", "return_ratio"),
               _zeroed("active_days", "active_days")]) + " FROM features"

_STAND_IN = "WITH" + _CLEAN + ", features AS (" + _features("sales") + """),
personas AS (SELECT customer_id, CAST(total_invoices % 4 + 1 AS INTEGER) AS persona FROM features)"""

PERSONA_SUMMARY = "WITH" + _CLEAN + ", features AS (" + _features("sales") + """)
SELECT CAST(total_invoices % 4 + 1 AS INTEGER) AS persona, CAST(count(*) AS BIGINT) AS n_customers,
  avg(total_spend) AS avg_spend, avg(total_invoices) AS avg_invoices,
  avg(avg_basket_size) AS avg_basket, avg(return_ratio) AS avg_return_ratio,
  avg(active_days) AS avg_active_days
FROM features GROUP BY 1"""

PERSONA_LINES = _STAND_IN + f"""
SELECT s.*, {_clean_text('s.description')} AS description_clean,
  {_category(_clean_text('s.description'))} AS product_category, p.persona
FROM sales s LEFT JOIN personas p ON s.customer_id IS NOT DISTINCT FROM p.customer_id"""

PERSONA_CATEGORY_SPEND = _STAND_IN + f"""
SELECT p.persona, {_category(_clean_text('s.description'))} AS product_category,
  sum(s.transaction_value) AS total_spend
FROM sales s LEFT JOIN personas p ON s.customer_id IS NOT DISTINCT FROM p.customer_id
GROUP BY ALL"""

# ---- transit ----------------------------------------------------------------------------

_BACKFILLED = """
WITH filled AS (
  SELECT * REPLACE (coalesce(delay_minutes, Excess) AS delay_minutes,
                    CAST(coalesce(is_peak, 0) AS INTEGER) AS is_peak)
  FROM line_months)"""


def _round2(x: str) -> str:
    # Halves away from zero on the shortest decimal form of the double.
    return f"CAST(round(CAST({x} AS DECIMAL(38, 12)), 2) AS DOUBLE)"


LINE_MONTH_COVERAGE = """
SELECT CAST(count(*) AS BIGINT) AS total_rows, min(Month COLLATE C) AS first_month,
  max(Month COLLATE C) AS last_month FROM line_months"""

LINE_COVERAGE = """
SELECT Line, CAST(count(*) AS BIGINT) AS months_covered FROM line_months GROUP BY Line"""

LINE_MONTH_NULL_AUDIT = """
SELECT CAST(count(*) FILTER (WHERE Line IS NULL) AS BIGINT) AS null_line,
  CAST(count(*) FILTER (WHERE Month IS NULL) AS BIGINT) AS null_month,
  CAST(count(*) FILTER (WHERE Excess IS NULL) AS BIGINT) AS null_excess,
  CAST(count(*) FILTER (WHERE Scheduled IS NULL) AS BIGINT) AS null_scheduled,
  CAST(count(*) FILTER (WHERE TOTAL IS NULL) AS BIGINT) AS null_total
FROM line_months"""

EXCESS_PROFILE = f"""
SELECT min(Excess) AS min_excess, max(Excess) AS max_excess,
  {_round2('avg(Excess)')} AS avg_excess FROM line_months"""

SCHEDULE_RANGE_AUDIT = """
SELECT min(Scheduled) AS min_scheduled, max(Scheduled) AS max_scheduled,
  min(TOTAL) AS min_total, max(TOTAL) AS max_total FROM line_months"""

EXCESS_ANOMALIES = """
SELECT * FROM line_months
WHERE Excess < 0 OR Excess > 5 * (SELECT avg(Excess) FROM line_months)"""

LINE_METADATA_CONSISTENCY = """
SELECT Line, CAST(count(DISTINCT Length) AS BIGINT) AS length_variants,
  CAST(count(DISTINCT Stations) AS BIGINT) AS station_variants,
  CAST(count(DISTINCT Opened) AS BIGINT) AS opened_variants,
  CAST(count(DISTINCT Type) AS BIGINT) AS type_variants
FROM line_months GROUP BY Line"""

TOTAL_IDENTITY_RESIDUAL = """
SELECT min(TOTAL - (Scheduled + Excess)) AS min_diff, max(TOTAL - (Scheduled + Excess)) AS max_diff
FROM line_months"""

BACKFILL_LINE_MONTHS = _BACKFILLED + "\nSELECT * FROM filled"

BACKFILL_AUDIT = _BACKFILLED + """
SELECT CAST(count(*) FILTER (WHERE delay_minutes IS NULL) AS BIGINT) AS null_delay_minutes,
  CAST(count(*) FILTER (WHERE is_peak IS NULL) AS BIGINT) AS null_is_peak FROM filled"""

LINE_KPIS = _BACKFILLED + f"""
SELECT Line, {_round2('avg(delay_minutes)')} AS avg_delay_minutes,
  {_round2('stddev_pop(delay_minutes)')} AS delay_variability,
  CAST(count(*) AS BIGINT) AS months_observed
FROM filled GROUP BY Line"""

LINE_DELAY_VARIABILITY = _BACKFILLED + f"""
SELECT Line, {_round2('avg(delay_minutes)')} AS avg_delay_minutes,
  {_round2('stddev_pop(delay_minutes)')} AS delay_variability
FROM filled GROUP BY Line"""

LINE_PERFORMANCE_RANK = _BACKFILLED + f"""
SELECT Line, {_round2('a')} AS avg_delay_minutes,
  CAST(rank() OVER (ORDER BY a ASC NULLS FIRST) AS INTEGER) AS performance_rank
FROM (SELECT Line, avg(delay_minutes) AS a FROM filled GROUP BY Line)"""

REVENUE_CONCENTRATION = f"""WITH {_CLEAN},
features AS ({_features("sales")}),
ranked AS (
  SELECT customer_id, round(total_spend, 2) AS total_spend,
    row_number() OVER (ORDER BY round(total_spend, 2) DESC, customer_id NULLS LAST) AS spend_rank
  FROM features)
SELECT customer_id, total_spend, spend_rank,
  spend_rank / count(*) OVER () AS cumulative_customers,
  sum(total_spend) OVER (ORDER BY spend_rank) / nullif(sum(total_spend) OVER (), 0)
    AS cumulative_revenue
FROM ranked"""

PRODUCTS_BOUGHT_TOGETHER = f"""WITH {_CLEAN},
held AS (SELECT DISTINCT invoice_no, stock_code FROM sales),
products AS (SELECT stock_code, count(*) AS baskets FROM held GROUP BY stock_code),
pairs AS (
  SELECT a.stock_code, b.stock_code AS partner_code, count(*) AS baskets_together
  FROM held a JOIN held b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
  GROUP BY ALL),
ranked AS (
  SELECT p.*, a.baskets AS n_a, b.baskets AS n_b,
    CAST(row_number() OVER (PARTITION BY p.stock_code
      ORDER BY baskets_together DESC, b.baskets, p.partner_code) AS INTEGER) AS partner_rank
  FROM pairs p JOIN products a ON a.stock_code = p.stock_code
    JOIN products b ON b.stock_code = p.partner_code)
SELECT stock_code, partner_code, partner_rank, baskets_together,
  baskets_together / n_a AS confidence,
  baskets_together * (SELECT count(DISTINCT invoice_no) FROM held) / (n_a * n_b) AS lift
FROM ranked WHERE partner_rank <= 10"""

RETURNS_TRACED_TO_SALES = f"""WITH {_CLEAN},
returned AS (SELECT *, row_number() OVER () AS id FROM clean WHERE quantity < 0),
matched AS (
  SELECT r.id, s.invoice_no AS sale_invoice_no, s.invoice_date AS sale_date,
    row_number() OVER (PARTITION BY r.id ORDER BY s.invoice_date DESC, s.invoice_no) AS nth
  FROM returned r JOIN sales s ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code
    AND s.invoice_date <= r.invoice_date)
SELECT invoice_no, stock_code, description, quantity, invoice_date, customer_id,
  transaction_value, sale_invoice_no, sale_date,
  {_DAYS.format(a="sale_date", b="invoice_date")} AS days_to_return
FROM returned LEFT JOIN (SELECT * FROM matched WHERE nth = 1) USING (id)"""

LINE_DELAY_TREND = f"""WITH
rows AS (
  SELECT DISTINCT * REPLACE ({_title(_squish('"Line"'))} AS "Line") FROM line_months
  WHERE regexp_full_match("Month", '[0-9]{{4}}-(0[1-9]|1[0-2])')),
months AS (
  SELECT "Line", CAST("Month" || '-01' AS DATE) AS m, count(*) AS records,
    avg(coalesce(delay_minutes, "Excess")) AS delay_minutes
  FROM rows GROUP BY ALL),
calendar AS (
  SELECT "Line", CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM months GROUP BY "Line"),
trend AS (
  SELECT c."Line", c.m, avg(p.delay_minutes) AS trailing_year_delay
  FROM calendar c LEFT JOIN months p
    ON p."Line" = c."Line" AND p.m <= c.m AND p.m > c.m - INTERVAL 12 MONTH
  GROUP BY ALL)
SELECT t."Line", strftime(t.m, '%Y-%m') AS "Month", coalesce(records, 0) AS records, delay_minutes,
  t.trailing_year_delay, y.trailing_year_delay AS year_ago_delay
FROM trend t LEFT JOIN months o ON o."Line" = t."Line" AND o.m = t.m
  LEFT JOIN trend y ON y."Line" = t."Line" AND y.m = t.m - INTERVAL 12 MONTH"""

BY_QUERY = {
    "revenue_concentration": REVENUE_CONCENTRATION,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "returns_traced_to_sales": RETURNS_TRACED_TO_SALES,
    "line_delay_trend": LINE_DELAY_TREND,
    "typed_invoice_lines": TYPED_INVOICE_LINES,
    "dedupe_invoice_lines": DEDUPE_INVOICE_LINES,
    "duplicate_line_count": DUPLICATE_LINE_COUNT,
    "home_market_lines": HOME_MARKET_LINES,
    "price_fences": PRICE_FENCES,
    "quality_summary": QUALITY_SUMMARY,
    "clean_invoice_lines": CLEANED_LINES,
    "sales_lines": SALES_LINES,
    "return_lines": RETURN_LINES,
    "customer_features": CUSTOMER_FEATURES,
    "customer_features_named": CUSTOMER_FEATURES_NAMED,
    "customer_features_with_returns": CUSTOMER_FEATURES_WITH_RETURNS,
    "customer_features_by_invoice": CUSTOMER_FEATURES_BY_INVOICE,
    "customer_summary": CUSTOMER_SUMMARY,
    "customer_purchase_dates": CUSTOMER_PURCHASE_DATES,
    "customer_cohorts": CUSTOMER_COHORTS,
    "cohort_activity": COHORT_ACTIVITY,
    "cohort_retention_rate": COHORT_RETENTION_RATE,
    "product_descriptions": PRODUCT_DESCRIPTIONS,
    "product_categories": PRODUCT_CATEGORIES,
    "product_categories_keep_numbers": PRODUCT_CATEGORIES_KEEP_NUMBERS,
    "product_metrics": PRODUCT_METRICS,
    "product_metrics_with_returns": PRODUCT_METRICS_WITH_RETURNS,
    "product_summary": PRODUCT_SUMMARY,
    "category_metrics": CATEGORY_METRICS,
    "category_metrics_with_returns": CATEGORY_METRICS_WITH_RETURNS,
    "category_revenue_report": CATEGORY_REVENUE_REPORT,
    "category_revenue_report_with_returns": CATEGORY_REVENUE_REPORT_WITH_RETURNS,
    "monthly_category_revenue": MONTHLY_CATEGORY_REVENUE,
    "monthly_revenue_box_stats": MONTHLY_REVENUE_BOX_STATS,
    "repeat_customer_lines": REPEAT_CUSTOMER_LINES,
    "purchase_gap_signal": PURCHASE_GAP_SIGNAL,
    "purchase_gap_signal_by_invoice": PURCHASE_GAP_SIGNAL_BY_INVOICE,
    "sorted_purchases": SORTED_PURCHASES,
    "clustering_features": CLUSTERING_FEATURES,
    "persona_summary": PERSONA_SUMMARY,
    "persona_lines": PERSONA_LINES,
    "persona_category_spend": PERSONA_CATEGORY_SPEND,
    "line_month_coverage": LINE_MONTH_COVERAGE,
    "line_coverage": LINE_COVERAGE,
    "line_month_null_audit": LINE_MONTH_NULL_AUDIT,
    "excess_profile": EXCESS_PROFILE,
    "schedule_range_audit": SCHEDULE_RANGE_AUDIT,
    "excess_anomalies": EXCESS_ANOMALIES,
    "line_metadata_consistency": LINE_METADATA_CONSISTENCY,
    "total_identity_residual": TOTAL_IDENTITY_RESIDUAL,
    "backfill_line_months": BACKFILL_LINE_MONTHS,
    "backfill_audit": BACKFILL_AUDIT,
    "line_kpis": LINE_KPIS,
    "publish_line_kpis": LINE_KPIS,
    "transit_performance_run": LINE_KPIS,
    "line_delay_variability": LINE_DELAY_VARIABILITY,
    "line_performance_rank": LINE_PERFORMANCE_RANK,
}
