"""Row rules on small landing areas built by the tests: quarantine reasons, typing, dedup,
file verdicts, flags and lookups.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyhouse import queries
from tallyhouse.functions.text import csv_field_count
from tallyhouse.plans import history
from tallyhouse.plans.profiling import amount_identity_check

from landing_builder import DropFile, row, write_landing

D1 = "2024-01-01"
D2 = "2024-01-02"


@pytest.fixture(scope="module")
def area(spark):
    s, p, c, x = (partial(row, feed) for feed in ("store", "product", "customer", "sales"))
    files = [
        DropFile("store", D1, [
            s(),
            s(store_id="S2", opening_date="01/03/2019"),
            s(store_id="S3", latitude="-45.0"),
            s(store_id="S4", latitude=""),
            s(store_id="S5", opening_date="2024-02-30"),
            s(store_id="S6", store_name="B"),
            s(store_id="S6", store_name="A"),
        ]),
        DropFile("product", D1, [
            p(),
            p(product_sk="2", product_code="P2", mrp="-5"),
            p(product_sk="3", product_code="P3", mrp="0", tax_pct="60"),
            p(product_sk="4", product_code="P4", mrp="1.005"),
            p(product_sk="6", product_code="P5"),
            p(product_sk="5", product_code="P5", product_name="Five"),
            p(product_sk="99999999999", product_code="P6"),
        ]),
        DropFile("customer", D1, [
            c(),
            c(customer_sk="2", customer_id="C2", dob="1990-03-05"),
            c(customer_sk="10", customer_id="C3", customer_name="Ten"),
            c(customer_sk="9", customer_id="C3", customer_name="Nine"),
            c(customer_sk="12", customer_id="C4", customer_name="Twelve"),
            c(customer_sk="11", customer_id="C4", dob="x"),
            c(customer_sk="5", customer_id="C5", phone="-000-000-0001"),
            c(customer_sk="6", customer_id="C6", gdpr_opt_out="y"),
            c(customer_sk="7", customer_id="C7", dob="31-02-1990"),
        ]),
        DropFile("sales", D1, [
            x(),
            x(sales_id="2", tax_amount="-1.00"),
            x(sales_id="3", quantity="1.5"),
            x(sales_id="4", tax_amount=""),
            x(sales_id="5", tax_amount="", quantity="x"),
            x(sales_id="6", quantity="1\n"),
            x(sales_id="7", net_amount="99999999999"),
            x(sales_id="8", transaction_ts="2024-01-05T10:00:00.5"),
            x(sales_id="9", transaction_ts="2036-01-01 00:00:00"),
            x(sales_id="10", return_reason="Damaged"),
            x(sales_id="11", order_status="RETURNED"),
            x(sales_id="12", order_status="", return_reason="Late"),
            x(sales_id="13", customer_id="C404"),
            x(sales_id="14", customer_id=""),
            x(sales_id="15", transaction_ts="2024-02-30 10:00:00"),
            x(sales_id="16", transaction_ts="05-01-2024 10:00:00"),
            x(sales_id="17", net_amount="101.00"),
            x(sales_id="18", net_amount="101.01"),
            x(sales_id="19", order_status="delivered", return_reason="Damaged"),
        ]),
        DropFile("sales", D2, [
            x(sales_id="001", net_amount="999.00", transaction_ts="2024-01-06 10:00:00"),
            x(sales_id="20", transaction_ts="2024-01-06 10:00:00"),
            x(sales_id="20", transaction_ts="2024-01-06 10:00:00", order_id="O0"),
        ]),
        DropFile("store", D2, [s(store_name="Renamed")],
                 header=["store_name", "store_id", "region", "ownership_model", "opening_date",
                         "city", "state", "country", "latitude", "longitude", "store_status"]),
        DropFile("product", D2, [], ),
        DropFile("customer", D2, [c()], header=list(row("customer"))[:-1]),
        DropFile("product", "2024-01-03", [p(product_code="P9")], file_name="extra.csv"),
        DropFile("sales", "2024-01-03_resend", [x(sales_id="30")]),
        DropFile("sales", "2024-01-03", [x(sales_id="31"), "32,O1,2024-01-05 10:00:00,ONLINE,C1,P1,S1,1,1,0,0,1,CARD,DELIVERED,,EXTRA"]),
        DropFile("store", "2024-01-03", [], empty=True),
    ]
    folder = write_landing(tempfile.mkdtemp(prefix="landing-"), files)
    yield folder
    history.forget()


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_store_rules(spark, area):
    rej = _by(queries.store_rejects(spark, area), "store_id")
    assert rej["S2"]["reject_reason"] == "invalid_date_or_coordinates"
    assert rej["S4"]["reject_reason"] == "missing_required_field"
    assert rej["S5"]["reject_reason"] == "uncastable_value"
    assert rej["S6"]["reject_reason"] == "duplicate_key_in_batch"
    staged = _by(queries.stage_stores(spark, area), "store_id")
    assert "S3" in staged and staged["S6"]["store_name"] == "A"
    assert staged["S3"]["latitude"] == decimal.Decimal("-45.000000")
    listed = {r["store_id"] for r in queries.geo_bounds_check(spark, area).collect()}
    assert "S3" in listed


def test_product_rules(spark, area):
    rej = _by(queries.product_rejects(spark, area), "product_code")
    assert rej["P2"]["reject_reason"] == "invalid_numeric_or_date"
    assert rej["P5"]["product_sk"] == "6"  # the higher source number loses
    assert rej["P6"]["reject_reason"] == "uncastable_value"
    staged = _by(queries.stage_products(spark, area), "product_code")
    assert staged["P4"]["mrp"] == decimal.Decimal("1.01")
    assert staged["P3"]["tax_pct"] == decimal.Decimal("60.00")
    assert staged["P5"]["product_name"] == "Five"
    checks = {(r["check"], r["product_code"]) for r in queries.numeric_range_check(spark, area).collect()}
    assert {("mrp", "P3"), ("tax_pct", "P3"), ("mrp", "P2")} <= checks


def test_customer_rules(spark, area):
    rej = queries.customer_rejects(spark, area).collect()
    reasons = {(r["customer_id"], r["customer_sk"]): r["reject_reason"] for r in rej}
    assert reasons[("C2", "2")] == "invalid_date_or_sk"
    assert reasons[("C3", "10")] == "duplicate_customer_id_in_batch"
    assert reasons[("C4", "11")] == "invalid_date_or_sk"
    assert reasons[("C7", "7")] == "uncastable_value"
    staged = _by(queries.stage_customers(spark, area), "customer_id")
    assert staged["C3"]["customer_sk"] == 9
    assert staged["C4"]["customer_sk"] == 12
    assert staged["C5"]["phone"] == "0000000001"
    assert staged["C6"]["gdpr_opt_out"] is None
    assert staged["C1"]["gdpr_opt_out"] is False
    assert staged["C1"]["dob"] == dt.date(1990, 3, 5)


def test_sales_rules(spark, area):
    rej = _by(queries.sales_rejects(spark, area), "sales_id_raw")
    assert rej["2"]["reject_reason"] == "invalid_numeric_or_date_field"
    assert rej["3"]["reject_reason"] == "invalid_numeric_or_date_field"
    assert rej["4"]["reject_reason"] == "missing_required_field"
    assert rej["5"]["reject_reason"] == "invalid_numeric_or_date_field"
    assert rej["6"]["reject_reason"] == "invalid_numeric_or_date_field"
    assert rej["7"]["reject_reason"] == "uncastable_value"
    assert rej["15"]["reject_reason"] == "uncastable_value"
    assert rej["16"]["reject_reason"] == "invalid_numeric_or_date_field"
    assert rej["20"]["reject_reason"] == "duplicate_key_in_batch"
    assert "001" not in rej  # a resent id is ignored, not rejected
    staged = _by(queries.stage_sales(spark, area), "sales_id")
    assert staged[1]["net_amount"] == decimal.Decimal("100.00")   # first write wins
    assert staged[8]["transaction_ts"] == dt.datetime(2024, 1, 5, 10, 0, 0, 500000)
    assert staged[10]["return_reason_dq_flag"] == "INCONSISTENT"
    assert staged[11]["return_reason_dq_flag"] == "INCONSISTENT"
    assert staged[12]["return_reason_dq_flag"] == "OK"
    assert staged[19]["return_reason_dq_flag"] == "OK"
    assert staged[20]["order_id"] == "O0"
    facts = _by(queries.fact_sales(spark, area), "sales_id")
    assert 9 not in facts and 9 in staged
    assert facts[13]["customer_key"] == -1 and facts[13]["customer_id"] == "UNKNOWN"
    assert facts[14]["customer_key"] == -1 and facts[14]["customer_valid_from"] is None
    assert facts[1]["customer_key"] > 0 and facts[1]["customer_valid_from"] == dt.date(2020, 1, 1)
    assert queries.calendar_coverage(spark, area).first()["missing_sales"] == 1
    amounts = {r["sales_id"] for r in queries.amount_identity_check(spark, area).collect()}
    assert "18" in amounts and "17" not in amounts


def test_row_conservation_balances(spark, area):
    rows = queries.row_conservation(spark, area).collect()
    assert rows and all(r["balanced"] for r in rows)
    d2 = next(r for r in rows if r["batch_date"] == dt.date(2024, 1, 2))
    assert (d2["staged_rows"], d2["rejected_rows"], d2["ignored_rows"]) == (1, 1, 1)


def test_file_verdicts(spark, area):
    v = {r["file_path"].split("/", 2)[2]: r for r in queries.file_header_validation(spark, area).collect()}
    assert v["2024-01-02/store_information.csv"]["verdict"] == "accepted"       # reordered
    assert v["2024-01-02/product_master.csv"]["verdict"] == "accepted"          # header only
    cust = v["2024-01-02/customer_management_system.csv"]
    assert (cust["verdict"], cust["reason"], cust["missing_columns"]) == ("junk", "header_mismatch", ["gdpr_opt_out"])
    assert v["2024-01-03/extra.csv"]["reason"] == "unknown_file"
    assert v["2024-01-03_resend/sales_transaction.csv"]["verdict"] == "ignored"
    assert v["2024-01-03/sales_transaction.csv"]["reason"] == "long_row"
    assert v["2024-01-03/store_information.csv"]["reason"] == "empty_file"
    landed = queries.batch_landing(spark, area).collect()
    assert not any(r["source_file"].endswith("2024-01-03/sales_transaction.csv") for r in landed)


def test_store_rename_overwrites_dimension(spark, area):
    dim = _by(queries.dim_store(spark, area), "store_id")
    assert dim["S1"]["store_name"] == "Renamed"
    assert dim["UNKNOWN"]["store_key"] == -1
    assert len({r["store_key"] for r in dim.values()}) == len(dim)


def test_long_quoted_field_is_one_field(spark):
    line = 'a,"' + 'x, ""y"" ' * 5000 + '",b'
    assert spark.createDataFrame([(line,)], "line string").select(csv_field_count(F.col("line"))).first()[0] == 3


def test_amounts_of_many_digits(spark):
    amounts = [("1", "9" * 20, "0", "9" * 20, "0"), ("2", "9" * 20, "0", "9" * 20, "5"), ("3", "9" * 40, "0", "0", "9" * 40),
               ("4", "10.00", "1.00", "0.50", "9.50"), ("5", "9" * 25, "0", "0", "9" * 25)]
    rows = spark.createDataFrame([("f", i, a[0], a[1], a[3], a[2], a[4]) for i, a in enumerate(amounts)],
                                 "source_file string, line_no int, sales_id string, gross_amount string, "
                                 "discount_amount string, tax_amount string, net_amount string")
    assert [r["sales_id"] for r in amount_identity_check(rows).collect()] == ["2", "3"]
