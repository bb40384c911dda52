"""Quarantine reasons of randomly built rows against a plain-Python reading of the same rules.

The rows are made up for the test: each field is drawn from valid values and from odd ones
(blanks, signs, overflow, impossible dates, a trailing newline, other separators).
"""

from __future__ import annotations

import datetime as dt
import random
import re
import tempfile
from decimal import Decimal, InvalidOperation, ROUND_HALF_UP

import pytest

from tallyhouse import queries
from tallyhouse.plans import history

from landing_builder import DropFile, row, write_landing

N = 400
DAYS = ["2024-01-01", "2024-01-02", "2024-01-03"]

QTY = ["1", "2", "0", "1.5", "-1", "two", "", "1\n", "2147483648", "007"]
AMOUNT = ["10.00", "0", "5.5", "-1.00", "", "1,000.00", "99999999999", "1.005", "abc", "12.345"]
TS = ["2024-01-05 10:00:00", "2024-01-05T10:00:00.5", "2024-02-30 10:00:00", "05-01-2024 10:00:00",
      "2024-01-05", "", "2024-01-05 24:00:00", "2024-01-05 10:00:00+05:30", "2036-01-01 00:00:00"]
SID = ["1", "2", "3", "4", "5", "001", "x9", "", "99999999999999999999", "6", "7"]

DOB = ["05-03-1990", "5-3-1990", "1990-03-05", "31-02-1990", "", "05/03/1990", "29-02-2000"]
CSK = ["1", "2", "10", "x", "", "3000000000", "9"]
CID = ["C1", "C2", "C3", "", "C4"]

UINT, UDEC = r"\d+", r"\d+(\.\d+)?"
TS_PREFIX = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}"


def full(p, v):
    return re.fullmatch(p, v) is not None


def fits_decimal(v, precision, scale):
    try:
        d = Decimal(v).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return False
    return len(d.as_tuple().digits) - (-d.as_tuple().exponent if d.as_tuple().exponent < 0 else 0) <= precision - scale


def real_ts(v):
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?", v)
    if not m:
        return False
    try:
        dt.date.fromisoformat(m.group(1))
    except ValueError:
        return False
    return int(m.group(2)) < 24 and int(m.group(3)) < 60 and int(m.group(4)) < 60


def sales_reason(r):
    v = {k: (r[k] if r[k] != "" else None) for k in r}
    amounts = ["gross_amount", "discount_amount", "tax_amount", "net_amount"]
    shape = ((v["sales_id"] is not None and not full(UINT, v["sales_id"]))
             or (v["quantity"] is not None and not full(UINT, v["quantity"]))
             or any(v[a] is not None and not full(UDEC, v[a]) for a in amounts)
             or (v["transaction_ts"] is not None and not re.match(TS_PREFIX, v["transaction_ts"])))
    if shape:
        return "invalid_numeric_or_date_field"
    if any(v[c] is None for c in ["sales_id", "quantity", *amounts, "transaction_ts"]):
        return "missing_required_field"
    if (int(v["sales_id"]) > 2**63 - 1 or int(v["quantity"]) > 2**31 - 1
            or not all(fits_decimal(v[a], 12, 2) for a in amounts) or not real_ts(v["transaction_ts"])):
        return "uncastable_value"
    return None


def customer_reason(r):
    v = {k: (r[k] if r[k] != "" else None) for k in r}
    dmy = r"\d{2}-\d{2}-\d{4}"
    if ((v["customer_sk"] is not None and not full(UINT, v["customer_sk"]))
            or any(v[c] is not None and not full(dmy, v[c]) for c in ("dob", "onboard_date"))):
        return "invalid_date_or_sk"
    if any(v[c] is None for c in ("customer_id", "customer_sk", "dob", "onboard_date")):
        return "missing_required_field"

    def real(s):
        try:
            dt.datetime.strptime(s, "%d-%m-%Y")
            return True
        except ValueError:
            return False
    if not real(v["dob"]) or not real(v["onboard_date"]) or int(v["customer_sk"]) > 2**31 - 1:
        return "uncastable_value"
    return None


@pytest.fixture(scope="module")
def drawn():
    rng = random.Random(20240101)
    sales = {d: [] for d in DAYS}
    customers = {d: [] for d in DAYS}
    for i in range(N):
        d = rng.choice(DAYS)
        sales[d].append(row("sales", sales_id=rng.choice(SID), quantity=rng.choice(QTY),
                            gross_amount=rng.choice(AMOUNT), discount_amount=rng.choice(AMOUNT),
                            tax_amount=rng.choice(AMOUNT), net_amount=rng.choice(AMOUNT),
                            transaction_ts=rng.choice(TS), order_id=rng.choice(["O1", "O2", ""])))
        if i % 4 == 0:
            customers[d].append(row("customer", customer_sk=rng.choice(CSK), customer_id=rng.choice(CID),
                                    dob=rng.choice(DOB), onboard_date=rng.choice(DOB)))
    files = [DropFile("sales", d, rows) for d, rows in sales.items()]
    files += [DropFile("customer", d, rows) for d, rows in customers.items()]
    folder = write_landing(tempfile.mkdtemp(prefix="drawn-"), files)
    yield folder, sales, customers
    history.forget()


def _expected(drawn_rows, reason_fn, key_fn):
    out = {}
    for d, rows in drawn_rows.items():
        for n, r in enumerate(rows, start=2):
            out[(d, n)] = (reason_fn(r), key_fn(r))
    return out


def test_sales_reasons_match_plain_python(spark, drawn):
    folder, sales, _ = drawn
    expected = _expected(sales, sales_reason, lambda r: r["sales_id"])
    got = {(str(r["batch_date"]), r["line_no"]): r["reject_reason"]
           for r in queries.sales_rejects(spark, folder).collect()}
    staged_lines = {(str(r["batch_date"]), r["sales_id"]) for r in queries.stage_sales(spark, folder).collect()}
    rule_rejects = {k for k, (reason, _) in expected.items() if reason is not None}
    assert {k for k, v in got.items() if v != "duplicate_key_in_batch"} == rule_rejects
    for k in rule_rejects:
        assert got[k] == expected[k][0], (k, expected[k])
    # every valid line is staged once per numeric id, or is a duplicate, or was staged earlier
    valid_ids = {int(sid) for (reason, sid) in expected.values() if reason is None}
    assert {sid for _, sid in staged_lines} == valid_ids
    conservation = queries.row_conservation(spark, folder).collect()
    assert all(r["balanced"] for r in conservation)


def test_customer_reasons_match_plain_python(spark, drawn):
    folder, _, customers = drawn
    expected = _expected(customers, customer_reason, lambda r: r["customer_id"])
    got = {(str(r["batch_date"]), r["line_no"]): r["reject_reason"]
           for r in queries.customer_rejects(spark, folder).collect()}
    rule_rejects = {k for k, (reason, _) in expected.items() if reason is not None}
    assert {k for k, v in got.items() if v != "duplicate_customer_id_in_batch"} == rule_rejects
    for k in rule_rejects:
        assert got[k] == expected[k][0], (k, expected[k])
    # exactly one kept row per (batch, customer_id) among valid rows: the lowest customer_sk
    kept = {}
    for (d, n), (reason, cid) in expected.items():
        if reason is None:
            r = customers[d][n - 2]
            cand = (int(r["customer_sk"]), n)
            kept[(d, cid)] = min(kept.get((d, cid), cand), cand)
    dups = {k for k, v in got.items() if v == "duplicate_customer_id_in_batch"}
    winners = {(d, n) for (d, _), (_, n) in kept.items()}
    valid = {k for k, (reason, _) in expected.items() if reason is None}
    assert dups == valid - winners
