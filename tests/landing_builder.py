"""Builds small landing areas (file listing plus feed tables) from rows written in the tests.

Rows are dicts of text values keyed by column name; a missing key is an empty field.  Each file
gets its header from the feed's columns (or an explicit header), line numbers from 2, and a
``bad_line`` for rows given as raw text with a different field count.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.feeds import FEEDS

# Valid base rows, one per feed (made-up values).
BASE = {
    "store": {"store_id": "S1", "store_name": "Harbour Store", "region": "West",
              "ownership_model": "Franchise", "opening_date": "2019-03-01", "city": "Pune",
              "state": "Maharashtra", "country": "India", "latitude": "18.5204",
              "longitude": "73.8567", "store_status": "ACTIVE"},
    "product": {"product_sk": "1", "product_code": "P1", "product_name": "Kettle",
                "category": "Home", "subcategory": "Kitchen", "brand": "Brand A",
                "launch_date": "2020-01-01", "mrp": "100.00", "tax_pct": "18",
                "product_status": "ACTIVE", "last_price_revision": "2023-01-01"},
    "customer": {"customer_sk": "1", "customer_id": "C1", "customer_name": "Customer One",
                 "dob": "05-03-1990", "gender": "X", "kyc_type": "PAN",
                 "kyc_number": "TEST000001", "onboard_date": "01-01-2020", "status": "ACTIVE",
                 "loyalty_tier": "SILVER", "city": "Pune", "state": "Maharashtra",
                 "country": "India", "email": "c1@example.com", "phone": "-0000000001",
                 "last_updated_ts": "12:30.5", "gdpr_opt_out": "N"},
    "sales": {"sales_id": "1", "order_id": "O1", "transaction_ts": "2024-01-05 10:00:00",
              "sales_channel": "ONLINE", "customer_id": "C1", "product_code": "P1",
              "store_id": "S1", "quantity": "1", "gross_amount": "100.00",
              "discount_amount": "10.00", "tax_amount": "10.00", "net_amount": "100.00",
              "payment_mode": "CARD", "order_status": "DELIVERED", "return_reason": ""},
}


def row(feed: str, **changes: str) -> dict:
    out = dict(BASE[feed])
    out.update(changes)
    return out


@dataclass
class DropFile:
    feed: str
    folder: str
    rows: list = field(default_factory=list)     # dicts, or raw text lines for bad lines
    header: list | None = None                   # explicit header names (default: feed columns)
    source: str = "t00"
    file_name: str | None = None
    arrived_at: dt.datetime | None = None
    empty: bool = False                          # a 0-byte file


def write_landing(folder: str, files: list[DropFile]) -> str:
    os.makedirs(folder, exist_ok=True)
    listing = []
    feed_rows: dict[str, list[dict]] = {f.name: [] for f in FEEDS.values()}
    for i, f in enumerate(files):
        spec = FEEDS[f.feed]
        name = f.file_name or spec.file_name
        path = f"incoming/{f.source}/{f.folder}/{name}"
        header = f.header or list(spec.columns)
        header_line = None if f.empty else ",".join(header)
        try:
            batch_date = dt.date.fromisoformat(f.folder)
        except ValueError:
            batch_date = None
        listing.append({
            "file_path": path, "feed_source": f.source, "batch_folder": f.folder,
            "file_name": name, "header_line": header_line,
            "line_count": 0 if f.empty else 1 + len(f.rows),
            "byte_size": 0 if f.empty else 100 * (1 + len(f.rows)),
            "arrived_at": f.arrived_at or dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i)})
        if batch_date is None or name != spec.file_name or f.empty:
            continue
        names = [h.lstrip("\ufeff") for h in header]
        for n, r in enumerate(f.rows, start=2):
            out = {c: None for c in spec.columns}
            bad = None
            if isinstance(r, str):
                values = r.split(",")
                if len(values) != len(names):
                    bad = r
                values = values[:len(names)] + [None] * max(0, len(names) - len(values))
                rec = dict(zip(names, values))
            else:
                rec = {h: r.get(h, "") for h in names}
            for c in spec.columns:
                if c in rec:
                    out[c] = rec[c]
            out.update({"batch_date": batch_date, "source_file": path, "line_no": n,
                        "bad_line": bad})
            feed_rows[f.feed].append(out)
    pq.write_table(pa.Table.from_pylist(listing, schema=pa.schema([
        ("file_path", pa.string()), ("feed_source", pa.string()), ("batch_folder", pa.string()),
        ("file_name", pa.string()), ("header_line", pa.string()), ("line_count", pa.int32()),
        ("byte_size", pa.int64()), ("arrived_at", pa.timestamp("us"))])),
        os.path.join(folder, "feed_files.parquet"))
    for name, rows in feed_rows.items():
        spec = FEEDS[name]
        schema = pa.schema([*[(c, pa.string()) for c in spec.columns], ("batch_date", pa.date32()),
                            ("source_file", pa.string()), ("line_no", pa.int32()),
                            ("bad_line", pa.string())])
        pq.write_table(pa.Table.from_pylist(rows, schema=schema),
                       os.path.join(folder, f"{spec.table}.parquet"))
    return folder
