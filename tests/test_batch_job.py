"""The daily job on a small scenario: commits, counters, failure and retry, redelivery, and
agreement with the one-plan build.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile
from functools import partial

import pytest

from tallyhouse import queries
from tallyhouse.plans import history

from landing_builder import DropFile, row, write_landing

s, p, c, x = (partial(row, feed) for feed in ("store", "product", "customer", "sales"))


def sale(sid, cust, day, net):
    return x(sales_id=str(sid), customer_id=cust, transaction_ts=f"{day} 10:00:00",
             net_amount=net, gross_amount=net, discount_amount="0.00", tax_amount="0.00")


C2 = dict(customer_sk="2", customer_id="C2", onboard_date="01-06-2023", gdpr_opt_out="Y",
          email="c2@example.com")


def scenario_files():
    return [
        DropFile("store", "2024-01-01", [s()]),
        DropFile("product", "2024-01-01", [p()]),
        DropFile("customer", "2024-01-01", [c(), c(**C2)]),
        DropFile("sales", "2024-01-01", [sale(1, "C1", "2024-01-05", "100.00"),
                                         sale(2, "C2", "2023-05-31", "50.00")]),
        DropFile("customer", "2024-02-01", [c(loyalty_tier="GOLD"),
                                            c(**C2, last_updated_ts="59:59.9"),
                                            c(customer_sk="3", customer_id="C3",
                                              onboard_date="01-02-2024")]),
        DropFile("product", "2024-02-01", [p(mrp="120.00")]),
        DropFile("sales", "2024-02-01", [sale(3, "C1", "2024-01-31", "10.00"),
                                         sale(4, "C1", "2024-02-01", "20.00"),
                                         sale(5, "C3", "2024-01-31", "5.00"),
                                         sale(1, "C1", "2024-01-05", "999.00")]),
        DropFile("store", "2024-02-03", [s()], header=list(row("store"))[:-1]),
        DropFile("store", "2024-02-04", [s(store_name="Renamed")]),
        DropFile("sales", "2024-02-04", [sale(6, "C2", "2024-02-04", "15.00")]),
    ]


@pytest.fixture(scope="module")
def area():
    return write_landing(tempfile.mkdtemp(prefix="scenario-"), scenario_files())


def counters(ev):
    return tuple(ev[k] for k in ("store_rows_upserted", "product_rows_upserted",
                                 "customer_rows_upserted", "sales_rows_appended",
                                 "dim_customer_closed", "dim_customer_inserted",
                                 "dim_product_closed", "dim_product_inserted",
                                 "fact_rows_appended"))


def injected_failure(dates):
    raise RuntimeError("injected failure before publishing")


def _state(job):
    wh = job.store.read_state()
    return {name: sorted(map(tuple, df.collect()), key=repr) for name, df in wh.tables().items()}


def test_version_changes_name_the_attributes(spark, area):
    history.forget()
    rows = {r["customer_id"]: r for r in queries.customer_version_changes(spark, area).collect()}
    assert rows["C1"]["versions"] == 2 and rows["C1"]["changes"] == [["loyalty_tier"]]
    assert rows["C3"]["versions"] == 1 and rows["C3"]["changes"] == []
