import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.functions import (
    clean_description,
    fractional_days,
    id_to_text,
    parse_timestamp,
    round_half_away,
    squish,
    title_case,
    title_text,
    to_double,
)
from ledgerlens.operators.cleaning import snake_case


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("o")).first()["o"]


def test_to_double_unreadable_is_null(spark):
    assert one(spark, "x", to_double("v")) is None
    assert one(spark, "2.5", to_double("v")) == 2.5


def test_id_to_text_drops_decimal(spark):
    assert one(spark, 17850.0, id_to_text("v"), "v double") == "17850"


def test_parse_timestamp_takes_no_other_text(spark):
    assert one(spark, "2011-01-01 10:00:00", parse_timestamp("v")) == dt.datetime(2011, 1, 1, 10)
    for text in ("2011-01-01 10:00:00\n", "2011-02-30 10:00:00", "01/12/2010 08:00", ""):
        assert one(spark, text, parse_timestamp("v")) is None


def test_squish_collapses_no_break_space(spark):
    assert one(spark, "a  b", squish("v")) == "a b"
    assert one(spark, "  a \t\n b  ", squish("v")) == "a b"


def test_title_case_word_rules(spark):
    assert one(spark, "POPPY'S RED/BLUE 20CM", title_case("v")) == "Poppy's Red/Blue 20cm"
    assert one(spark, "T-LIGHT HOLDER", title_case("v")) == "T-Light Holder"
    assert one(spark, "U.K.", title_case("v")) == "U.k."
    assert one(spark, "UK", title_case("v")) == "Uk"


def test_punctuation_to_space_keeps_symbols(spark):
    cleaned = F.regexp_replace(F.col("v"), r"\p{P}", "_")
    assert one(spark, "cup+pot, £5 & $6/x", cleaned) == "cup+pot_ £5 _ $6_x"


def test_clean_description_strips_standalone_numbers(spark):
    assert one(spark, "Set/12 Pencils", clean_description("v")) == "set  pencils"
    assert one(spark, "Lamp 20cm 3 Pack 100", clean_description("v")) == "lamp 20cm 3 pack "
    assert one(spark, "Set/12 Pencils", clean_description("v", False)) == "set 12 pencils"
    assert one(spark, "Café Décor", clean_description("v")) == "café décor"


def test_fractional_days_across_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 18), dt.datetime(2020, 1, 2, 6))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(fractional_days("a", "b")).first()[0] == 0.5


def test_distinct_count_counts_null_as_one(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "c string")
    assert df.select(F.count_distinct(F.struct("c"))).first()[0] == 2


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    q = df.select(F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))).first()[0]
    assert q == [1.75, 2.5, 4.75]


def test_round_half_away_from_zero(spark):
    assert one(spark, 2.5, round_half_away("v", 0), "v double") == 3.0
    assert one(spark, -2.5, round_half_away("v", 0), "v double") == -3.0
    assert one(spark, 1.005, round_half_away("v", 2), "v double") == 1.01


def test_snake_case_names():
    assert snake_case("CustomerID") == "customer_id"
    assert snake_case("InvoiceNo") == "invoice_no"
    assert snake_case("UnitPrice") == "unit_price"


def test_plain_text_has_the_long_way_s_result(spark):
    texts = ["RED METAL BAG 20CM", "CUP & SAUCER", "HOOK+STRAP", "T-LIGHT", " TWO  SPACES", "3 MUGS", "24 MUGS", "a",
             "MUG\n", "", "CAFÉ", "x + y", None]
    rows = spark.createDataFrame([(t,) for t in texts], "v string")
    by_hand = ["red metal bag 20cm", "cup saucer", "hook+strap", "t light", "two spaces", "3 mugs", " mugs", "a",
               "mug", "", "café", "x + y", None]
    found = rows.select(title_text("v"), title_case(squish("v")), clean_description("v")).collect()
    assert [(r[0], r[2]) for r in found] == [(r[1], text) for r, text in zip(found, by_hand)]
