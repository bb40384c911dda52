"""Customer, basket and cohort analyses on rows worked out by hand, all made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal

from landing_builder import row
from tallyhouse.feeds import SALES
from tallyhouse.operators.lookup import JoinSizing
from tallyhouse.plans import analysis, rejects, staging
from tallyhouse.plans.warehouse import stage_sales

D = decimal.Decimal


def test_ids_of_one_person_are_found_through_chains(spark):
    rows = [("C1", "K1", "a@example.com", None), ("C2", "K2", "a@example.com", "0000000001"),
            ("C3", None, "bad", "0000000001"), ("C4", None, "bad", "123"), ("C5", "k1", None, "123"),
            ("C6", None, None, None)]
    customers = spark.createDataFrame(rows, "customer_id string, kyc_number string, email string, phone string")
    expected = {("C1", "C1", 3), ("C2", "C1", 3), ("C3", "C1", 3), ("C4", "C4", 1), ("C5", "C5", 1), ("C6", "C6", 1)}
    for sizing in (JoinSizing(), JoinSizing(broadcast_rows=0, hot_rows=2)):
        assert {tuple(r) for r in analysis.single_customer_view(customers, sizing).collect()} == expected
    assert analysis.single_customer_view(customers.limit(0)).collect() == []


FACT = "order_id string, product_key bigint, product_code string, customer_key bigint, customer_id string, " \
       "date_key int, net_amount decimal(12,2)"


def test_products_bought_together(spark):
    lines = [("O1", "A"), ("O1", "A"), ("O1", "B"), ("O2", "B"), ("O2", "A"), ("O2", "C"), ("O3", "C"), ("O4", "B"),
             (None, "A"), ("O3", "UNKNOWN")]
    fact = spark.createDataFrame([(o, -1 if p == "UNKNOWN" else 1, p, 1, "C1", 20240101, D(1)) for o, p in lines], FACT)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in analysis.product_affinity(fact).collect()}
    assert got == {("A", "B"): (2, 2, 3, 2 * 4 / 6), ("A", "C"): (1, 2, 2, 1.0), ("B", "C"): (1, 3, 2, 4 / 6)}
    assert analysis.product_affinity(fact.limit(0)).collect() == []


def test_cohorts_by_first_purchase(spark):
    sales = [("C1", 20231231, 10), ("C1", 20240201, 5), ("C1", 20240229, 5), ("C2", 20231201, 1), ("C3", 20231202, 2),
             ("C4", 20240101, 7), ("UNKNOWN", 20230101, 9)]
    fact = spark.createDataFrame([("O", 1, "A", -1 if c == "UNKNOWN" else 1, c, d, D(n)) for c, d, n in sales], FACT)
    assert {tuple(r) for r in analysis.cohort_retention(fact).collect()} == {
        (dt.date(2023, 12, 1), 0, 3, 3, D(13), D(100)),
        (dt.date(2023, 12, 1), 2, 3, 1, D(10), D("33.33")),
        (dt.date(2024, 1, 1), 0, 1, 1, D(7), D(100))}


def test_rejects_of_both_forms_are_one_table(spark, tmp_path):
    first, later = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    raw = ("sales_id_raw", "quantity_raw", "gross_amount_raw", "discount_amount_raw", "tax_amount_raw",
           "net_amount_raw", "transaction_ts_raw")
    df = spark.createDataFrame([(d, "f", 2, "why", *[c[:3] for c in raw]) for d in (first, later)],
                               "batch_date date, source_file string, line_no int, reject_reason string, "
                               + ", ".join(f"{c} string" for c in raw))
    old, new = rejects.store_by_load(df, first, str(tmp_path / "rejects")).orderBy("batch_date").collect()
    assert old["sales_id"] == "sal" and old["sales_id_raw"] is None and old["quantity_raw"] is None
    assert old["tax_amount_raw"] == "tax" == new["tax_amount_raw"]
    assert new["sales_id"] is None and new["sales_id_raw"] == "sal" and new["transaction_ts_raw"] == "tra"


def test_sales_around_a_price_change(spark):
    day = dt.date
    versions = [("P1", 1, D(10), day(2020, 1, 1), day(2024, 1, 1)), ("P1", 2, D(12), day(2024, 3, 1), day(2024, 3, 1)),
                ("P1", 3, D(12), day(2024, 3, 5), day(2024, 3, 5)), ("P1", 4, D(10), day(2024, 3, 10), day(2024, 3, 10)),
                ("P2", 5, D(5), day(2020, 1, 1), day(2024, 1, 1)), ("UNKNOWN", -1, None, day(1900, 1, 1), None)]
    dim = spark.createDataFrame(versions, "product_code string, product_key bigint, mrp decimal(10,2), valid_from date, "
                                          "opened_batch date")
    sales = [("P1", 20240201, 1), ("P1", 20240202, 2), ("P1", 20240229, 4), ("P1", 20240301, 8), ("P1", 20240328, 16),
             ("P1", 20240329, 32), ("P2", 20240301, 64)]
    fact = spark.createDataFrame([(c, 1, d, n, D(n)) for c, d, n in sales],
                                 "product_code string, product_key bigint, date_key int, quantity int, net_amount decimal(12,2)")
    assert {tuple(r) for r in analysis.price_change_effect(dim, fact).collect()} == {
        ("P1", day(2024, 3, 1), D(10), D(12), 6, 24, D(6), D(24)),
        ("P1", day(2024, 3, 10), D(12), D(10), 12, 48, D(12), D(48))}


def test_resent_lines_that_say_something_else(spark):
    first, later = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    lines = [(first, 2, row("sales"), "staged"), (later, 2, row("sales", sales_id="001"), "ignored"),
             (later, 3, row("sales", transaction_ts="2024-01-05T10:00:00"), "ignored"),
             (later, 4, row("sales", payment_mode="card", net_amount="90", return_reason="late"), "ignored"),
             (later, 5, row("sales", quantity="x"), "rejected")]
    marked = spark.createDataFrame(
        [(*[r[c] or None for c in SALES.columns], d, "f", n, s) for d, n, r, s in lines],
        ", ".join(f"{c} string" for c in SALES.columns) + ", batch_date date, source_file string, line_no int, status string")
    ledger = staging.typed(SALES, marked.where("status = 'staged'"))
    assert [tuple(r) for r in analysis.resent_sales_changes(marked, ledger).collect()] == [
        ("f", 4, later, 1, first, ["net_amount", "payment_mode", "return_reason"], D(100), D(90))]


def test_only_lines_of_resent_ids_are_compared(spark):
    first, later = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    lines = [(first, n, row("sales", sales_id=str(n))) for n in range(1, 51)]
    lines += [(first, 51, row("sales", sales_id="07", quantity="9")), (later, 52, row("sales", sales_id="8")),
              (later, 53, row("sales", sales_id="x"))]
    landed = spark.createDataFrame(
        [(*[r[c] or None for c in SALES.columns], d, "f", n) for d, n, r in lines],
        ", ".join(f"{c} string" for c in SALES.columns) + ", batch_date date, source_file string, line_no int")
    sizes = {}

    def keep(name, df):
        df = df.localCheckpoint()
        sizes[name] = df.count()
        return df

    for sizing in (JoinSizing(), JoinSizing(broadcast_rows=0)):
        sales = stage_sales(landed, None, keep, sizing)
        assert sizes["marked_sales"] == 4
        status = {r["line_no"]: r["status"] for r in sales.marked.collect()}
        assert {n: s for n, s in status.items() if s != "staged"} == {7: "rejected", 52: "ignored", 53: "rejected"}
        assert sales.table.count() == 50
