"""Persona-by-category spend over sales and returns, checked against a pandas brute force."""

import pandas as pd

from ledgerlens.operators import cleaning, products
from ledgerlens.plans import retail
from ledgerlens.plans import segments as plans


def test_persona_mix_with_returns_matches_brute_force(spark, small_dir):
    got = plans.persona_category_mix_with_returns(spark, small_dir).toPandas()
    personas = plans.customer_personas(spark, small_dir).toPandas()
    lines = products.with_taxonomy(cleaning.nonzero_lines(retail.cleaned(spark, small_dir)))
    lines = lines.select("customer_id", "product_category", "transaction_value").toPandas()

    # Plain pandas: a NULL customer matches the anonymous customer's persona row.
    key = lambda s: s.fillna("<anonymous>")
    lookup = dict(zip(key(personas["customer_id"]), personas["persona"]))
    lines["persona"] = key(lines["customer_id"]).map(lookup)
    want = (lines.groupby(["persona", "product_category"], dropna=False)["transaction_value"]
            .sum().rename("total_spend").reset_index())

    assert len(got) == len(want)
    merged = want.merge(got, on=["persona", "product_category"], how="outer",
                        suffixes=("_want", "_got"), indicator=True)
    assert (merged["_merge"] == "both").all()
    assert ((merged["total_spend_want"] - merged["total_spend_got"]).abs()
            <= 1e-6 * merged["total_spend_want"].abs().clip(lower=1)).all()
    # Returns are in: some persona-category total is lower than its sales-only total.
    sales_only = plans.persona_category_mix(spark, small_dir).toPandas()
    both = sales_only.merge(got, on=["persona", "product_category"], suffixes=("_s", "_a"))
    assert (both["total_spend_a"] < both["total_spend_s"] - 1e-9).any()
