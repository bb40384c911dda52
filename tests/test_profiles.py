"""Estimated profiles stay within their stated error of the exact values."""

from __future__ import annotations

import os

import duckdb

from tallyhouse import queries
from tallyhouse.plans.profiling import amount_identity_check

from landing_areas import landing_root


def test_distinct_estimates_within_five_percent(spark):
    root = landing_root("sf0.01")
    rows = queries.approx_distinct_profile(spark, root).collect()
    assert len(rows) == 54
    con = duckdb.connect()
    for r in rows:
        path = os.path.join(root, f"{r['feed']}.parquet")
        col = r["column_name"]
        exact = con.execute(f"SELECT count(DISTINCT nullif({col}, '')) FROM read_parquet('{path}')").fetchall()[0][0]
        assert abs(r["distinct_estimate"] - exact) <= 0.05 * exact, (r["feed"], col, exact)


def test_amounts_are_compared_exactly(spark):
    """Amounts of any length; gross, discount, tax and net of each row are made up for the test."""
    long = "9" * 33
    rows = [("10.0000000001", "0", "0", "1"), (long, "0.0", "0", long), ("2.0000000000000000000000001", "0", "0", "1"),
            ("2.0000000000000000000000001", "0", "0.9999999999999999999999999", "2"), (long, "1", "0", "1"), ("1,5", "0", "0", "9")]
    table = spark.createDataFrame([("f", i, str(i), *r) for i, r in enumerate(rows)],
                                  "source_file string, line_no int, sales_id string, gross_amount string, "
                                  "discount_amount string, tax_amount string, net_amount string")
    found = amount_identity_check(table)
    assert found.schema["calculated_net"].dataType.simpleString() == "decimal(30,10)"
    assert [(r["line_no"], None if r["calculated_net"] is None else str(r["calculated_net"])) for r in found.collect()] == [
        (0, "10.0000000001"), (2, "2.0000000000"), (4, None)]
