import pytest

from golden import transit_raw
from ledgerlens.operators import audit


@pytest.fixture(scope="module")
def table(spark):
    return transit_raw(spark)


def test_audits(table):
    assert tuple(audit.temporal_coverage(table).first()) == (7, "2020-01", "2020-03")
    assert tuple(audit.null_audit(table).first()) == (0, 0, 1, 0, 1)
    assert tuple(audit.numeric_profile(table).first()) == (-1.0, 60.0, 11.0)
    assert tuple(audit.range_audit(table).first()) == (20.0, 40.0, 21.0, 100.0)
    assert tuple(audit.identity_residual(table).first()) == (0.0, 0.5)
    coverage = audit.group_coverage(table).collect()
    assert [tuple(r) for r in coverage] == [("C", 3), ("A", 2), ("B", 2)]


def test_anomalies_keep_whole_rows(table):
    rows = audit.find_anomalies(table).collect()
    assert sorted((r["Line"], r["Month"]) for r in rows) == [("C", "2020-01"), ("C", "2020-02")]
    assert len(rows[0]) == len(table.columns)


def test_metadata_consistency(table):
    got = {r["Line"]: tuple(r)[1:] for r in audit.metadata_consistency(table).collect()}
    assert got == {"A": (1, 1, 1, 1), "B": (1, 2, 1, 1), "C": (1, 1, 1, 1)}
