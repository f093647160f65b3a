"""Cleaning invoice lines: naming, typing, deduplication, normalisation, market and price fences.

The full cleaning phase (:func:`clean_transactions`) runs, in order: rename, drop exact raw
repeats, type, drop missing descriptions, flag missing customers, normalise text, recode and
restrict the country, fence prices by the interquartile rule, then add line measures.

Scale notes. Deduplication shuffles whole rows, so the rows that a later filter would
drop anyway are filtered *before* it (the market and description tests only read columns of
the same row, so the result is unchanged). Lines are shuffled by invoice, as repeated lines share
theirs: the lines of an invoice stay together and compress well, here and in all that is written
later. The price fences are one exact ``percentile``
aggregate whose partial maps hold one entry per distinct price, and the one-row result is
cross-joined by broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import (
    id_to_text,
    parse_timestamp,
    squish,
    title_case,
    title_text,
    to_double,
)

RAW_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
               "UnitPrice", "CustomerID", "Country"]
CLEAN_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date",
                 "unit_price", "customer_id", "country"]
LINE_COLUMNS = CLEAN_COLUMNS + ["missing_customerID", "transaction_value", "return_flag"]

# Spellings of the home market that map to "UK" after title-casing.
HOME_MARKET_MAPPING = {"U.K.": "UK", "United Kingdom": "UK"}
HOME_MARKET = "UK"


def snake_case(name: str) -> str:
    """``CustomerID`` -> ``customer_id``, ``InvoiceNo`` -> ``invoice_no``."""
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = re.sub(r"[^0-9a-zA-Z]+", "_", s).strip("_").lower()
    return s or "x"


def clean_names(df: DataFrame) -> DataFrame:
    """Unique snake_case column names; a clash gets ``_2``, ``_3``..."""
    seen: dict[str, int] = {}
    names = []
    for col in df.columns:
        base = snake_case(col)
        seen[base] = seen.get(base, 0) + 1
        names.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return df.toDF(*names)


def coerce_types(df: DataFrame) -> DataFrame:
    """Types of the cleaned table; values that cannot be read become NULL.

    ``invoice_date`` text must be ``yyyy-MM-dd HH:mm:ss`` (a timestamp passes through);
    ``customer_id`` numbers become integer text, text IDs are trimmed.
    """
    fields = dict(df.dtypes)
    date = F.col("invoice_date")
    date = parse_timestamp(date) if fields["invoice_date"] == "string" else date.cast(
        "timestamp_ntz")
    cust = F.col("customer_id")
    cust = F.trim(cust) if fields["customer_id"] == "string" else id_to_text(cust)
    return df.withColumns({
        "invoice_date": date,
        "quantity": to_double("quantity"),
        "unit_price": to_double("unit_price"),
        "customer_id": cust,
    })


def typed_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with clean names and types, one row per input row."""
    return coerce_types(clean_names(raw.select(*RAW_COLUMNS)))


def by_invoice(raw: DataFrame) -> DataFrame:
    """Raw lines with those of an invoice in one partition. Grouping them by whole rows then takes no
    other shuffle, which would tear invoices apart.

    While they are shuffled, the values that an invoice's lines share come first and the text of varying
    length last, so that lines differ in fewer places.
    """
    shared = ["CustomerID", "InvoiceNo", "InvoiceDate", "Country"]
    own = [c for c in raw.columns if c not in [*shared, "Description"]]
    return raw.select(*shared, *own, "Description").repartition("InvoiceNo").select(*raw.columns)


def dedupe(raw: DataFrame) -> DataFrame:
    """Whole-row distinct; NULLs compare equal, text compares exactly."""
    return by_invoice(raw).distinct()


def duplicate_count(raw: DataFrame) -> DataFrame:
    """One row: rows minus distinct rows (a row present k times adds k - 1)."""
    counts = by_invoice(raw).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long")
                      .alias("duplicates_removed"))


def count_copies(raw: DataFrame) -> DataFrame:
    """Distinct raw lines, each with the number of its ``copies``."""
    return by_invoice(raw.select(*RAW_COLUMNS)).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def copies_removed() -> Column:
    """:func:`duplicate_count` as a measure of the result of :func:`count_copies`."""
    return F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))


def flag_missing(df: DataFrame, col: str = "customer_id",
                 name: str = "missing_customerID") -> DataFrame:
    return df.withColumn(name, F.col(col).isNull())


def normalize_text(df: DataFrame, cols=("description", "country")) -> DataFrame:
    """Squish whitespace, then title-case."""
    return df.withColumns({c: title_text(c) for c in cols})


def recode_expr(c: Column, mapping: dict[str, str]) -> Column:
    expr = None
    for src, dst in mapping.items():
        expr = (F.when(c == src, F.lit(dst)) if expr is None
                else expr.when(c == src, F.lit(dst)))
    return c if expr is None else expr.otherwise(c)


def recode_values(df: DataFrame, col: str = "country",
                  mapping: dict[str, str] | None = None) -> DataFrame:
    return df.withColumn(col, recode_expr(F.col(col), mapping or HOME_MARKET_MAPPING))


def is_market_raw(country: Column, target: str = HOME_MARKET,
                  mapping: dict[str, str] | None = None) -> Column:
    """Whether a raw ``Country`` normalises and recodes to ``target``.

    The normalised text is computed once and tested against every spelling that maps to
    ``target`` (or is ``target`` and is not remapped), instead of evaluating the recode.
    """
    mapping = mapping or HOME_MARKET_MAPPING
    spellings = sorted({src for src, dst in mapping.items() if dst == target}
                       | ({target} if target not in mapping else set()))
    exact = title_case(squish(country)).isin(spellings)
    # Spellings that normalisation leaves unchanged are accepted without running the
    # ICU title-casing, which is the costly part; every other value takes the full path.
    unchanged = [s for s in spellings if _title_fixed_point(s)]
    return F.when(country.isin(unchanged), F.lit(True)).otherwise(exact) if unchanged else exact


def _title_fixed_point(text: str) -> bool:
    """True when squish and title-casing leave ``text`` as it is: ASCII words of letters,
    each capitalised, separated by single spaces."""
    return re.fullmatch(r"[A-Z][a-z]*( [A-Z][a-z]*)*", text) is not None


def keep_market_raw(raw: DataFrame, country: str = HOME_MARKET,
                    mapping: dict[str, str] | None = None) -> DataFrame:
    """Raw rows with a description whose country normalises to ``country``."""
    return raw.select(*RAW_COLUMNS).filter(
        F.col("Description").isNotNull() & is_market_raw(F.col("Country"), country, mapping))


def normalize_market(raw: DataFrame, country: str = HOME_MARKET) -> DataFrame:
    """Type and normalise raw rows already restricted by :func:`keep_market_raw` to ``country``
    (normalising a non-null description cannot make it null, and the market test has been
    applied, so no filter is repeated here). All rows that pass that test have ``country`` as
    their normalised and recoded country."""
    typed = coerce_types(clean_names(raw.select(*RAW_COLUMNS)))
    return normalize_text(typed, ["description"]).withColumn("country", F.lit(country))


def home_market_lines(raw: DataFrame, country: str = HOME_MARKET,
                      mapping: dict[str, str] | None = None) -> DataFrame:
    """Deduplicated, typed, normalised lines of one market, before any price filtering.

    The description and market tests run on the raw row before the distinct: they read
    only that row, so they drop exactly the rows the later steps would, and the
    deduplication shuffle carries only the surviving market.
    """
    return normalize_market(dedupe(keep_market_raw(raw, country, mapping)), country)


def iqr_fences(df: DataFrame, col: str = "unit_price", k: float = 1.5,
               approx_accuracy: int | None = None) -> DataFrame:
    """One row ``q1, q3, iqr, lower, upper`` over the non-null values of ``col``.

    Exact quartiles interpolate linearly between order statistics; with
    ``approx_accuracy`` they come from ``percentile_approx`` (rank error 1/accuracy).
    """
    if approx_accuracy:
        q = F.percentile_approx(F.col(col), [0.25, 0.75], approx_accuracy)
        quart = df.agg(q.alias("q")).select(F.col("q")[0].cast("double").alias("q1"),
                                            F.col("q")[1].cast("double").alias("q3"))
    else:
        quart = df.agg(F.percentile(F.col(col), F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
        quart = quart.select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return quart.select("q1", "q3", iqr.alias("iqr"),
                        (F.col("q1") - F.lit(k) * iqr).alias("lower"),
                        (F.col("q3") + F.lit(k) * iqr).alias("upper"))


def iqr_filter(df: DataFrame, col: str = "unit_price", k: float = 1.5,
               fences: DataFrame | None = None, keep: Column | None = None) -> DataFrame:
    """Rows with ``lower <= col <= upper`` (and ``keep`` true, when given); the one-row
    fence table is broadcast."""
    fences = fences if fences is not None else iqr_fences(df, col, k)
    bounds = F.broadcast(fences.select(F.col("lower").alias("_lower"),
                                       F.col("upper").alias("_upper")))
    # One opaque condition over both sides: the coalesce keeps the optimizer from
    # inferring a NOT NULL filter on ``col`` and from pushing ``keep`` into the input.
    # The row branch then stays identical to the fence branch below their shuffle, and
    # the (deduplication) exchange is computed once and reused by both.
    inside = F.col(col).between(F.col("_lower"), F.col("_upper"))
    if keep is not None:
        inside = inside & keep
    return df.crossJoin(bounds).filter(F.coalesce(inside, F.lit(False))) \
        .drop("_lower", "_upper")


def add_line_measures(df: DataFrame) -> DataFrame:
    """``transaction_value = quantity * unit_price``; ``return_flag`` 1 if quantity < 0,
    0 if >= 0, NULL if unknown."""
    q = F.col("quantity")
    return df.withColumns({
        "transaction_value": q * F.col("unit_price"),
        "return_flag": F.when(q < 0, F.lit(1)).when(q >= 0, F.lit(0)).cast("int"),
    })


def unfinished_lines(lines: DataFrame) -> DataFrame:
    """Cleaned lines without what :func:`finish_lines` adds, for a shuffle of whole lines: less to carry,
    and the text of varying length comes last, so that lines differ in fewer places."""
    return lines.select("customer_id", "invoice_no", "invoice_date", "country", "quantity", "unit_price",
                        "stock_code", "description")


def finish_lines(df: DataFrame, *more: str) -> DataFrame:
    """Add the flag and measures, in the cleaned table's column order, with columns ``more`` after them.
    Text columns that ``df`` lacks are left out."""
    out = add_line_measures(flag_missing(df.select(*[c for c in CLEAN_COLUMNS if c in df.columns], *more)))
    return out.select(*[c for c in LINE_COLUMNS if c in out.columns], *more)


def clean_distinct(distinct: DataFrame, for_fences: DataFrame, country: str = HOME_MARKET,
                   k: float = 1.5, mapping: dict[str, str] | None = None) -> DataFrame:
    """:func:`clean_transactions` for raw lines that are distinct already. The price fences come from
    ``for_fences``, which holds the same lines."""
    def market(lines):
        return normalize_market(keep_market_raw(lines, country, mapping), country)

    return finish_lines(iqr_filter(market(distinct), "unit_price", k, iqr_fences(market(for_fences), "unit_price", k)))


def clean_transactions(raw: DataFrame, country: str = HOME_MARKET, k: float = 1.5,
                       mapping: dict[str, str] | None = None,
                       keep: Column | None = None,
                       store_distinct: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The cleaning phase: home-market lines inside the price fences, with line measures.

    ``keep`` (a condition on cleaned columns, such as :func:`is_sale`) selects lines in
    the fence filter itself. The result equals filtering the cleaned lines afterwards, but
    a later filter would be pushed below the deduplication, and the raw table would then
    be scanned and shuffled a second time for the fences.

    The fences and the result both read the distinct lines, each from the shuffle. ``store_distinct`` may
    store them, with the columns that are needed, so that the shuffle is read once.
    """
    market = home_market_lines(raw, country, mapping)
    if store_distinct is not None:
        market = store_distinct(market)
    return finish_lines(iqr_filter(market, "unit_price", k, keep=keep))


def clean_with_repeats(raw: DataFrame, keep: Column | None = None) -> DataFrame:
    """:func:`clean_transactions` with every copy of a repeated line, for results that copies do not
    change. Only the price fences need distinct lines, so no line is shuffled for its own sake."""
    fences = iqr_fences(home_market_lines(raw))
    return finish_lines(iqr_filter(normalize_market(keep_market_raw(raw)), fences=fences, keep=keep))


def is_sale() -> Column:
    """A sale: positive quantity."""
    return F.col("quantity") > 0


def is_return() -> Column:
    """A return: negative quantity."""
    return F.col("quantity") < 0


def is_sale_or_return() -> Column:
    """A sale or a return; zero and NULL quantities are neither."""
    return is_sale() | is_return()


def split_sales_returns(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sales (quantity > 0) and returns (quantity < 0); zero and NULL go to neither."""
    return lines.filter(is_sale()), lines.filter(is_return())


def nonzero_lines(lines: DataFrame) -> DataFrame:
    """Sales and returns together."""
    return lines.filter(is_sale_or_return())
