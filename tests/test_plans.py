"""Physical plans stay JVM-side, avoid nested-loop joins and prune columns at the scan."""

from __future__ import annotations

import pytest

from tallyhouse import queries

from landing_areas import landing_root

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fact_sales", "monthly_sales_summary", "store_performance",
                                  "customer_summary", "sales_rejects", "constraint_violations",
                                  "sale_date_plausibility", "orphan_counts", "blank_profile"])
def test_no_python_or_nested_loop_nodes(spark, name):
    plan = plan_text(getattr(queries, name)(spark, landing_root("sf0.01")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_profile_scan_reads_only_needed_columns(spark):
    df = queries.sale_ts_census(spark, landing_root("sf0.01"))
    formatted = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "ReadSchema: struct<transaction_ts:string>" in formatted
