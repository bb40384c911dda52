"""The four retail feeds: file names, column order and the row rules that stage them.

Every feed arrives as a headed CSV whose fields are all text.  A feed is described once here
and every ingestion, quarantine and profiling job reads its columns and rules from this spec.
"""

from __future__ import annotations

from dataclasses import dataclass

# Trailing columns the landing area adds to every feed row: the folder date, the file it came
# from, the line within that file (header = 1) and the raw text of a line with a wrong field count.
ORIGIN_COLUMNS = ("batch_date", "source_file", "line_no")
BAD_LINE = "bad_line"


@dataclass(frozen=True)
class Feed:
    name: str          # short name used in parameters: store, product, customer, sales
    table: str         # landing-area table holding every delivered row
    file_name: str     # CSV file name inside a batch folder
    label: str         # raw table label used by row-count reports
    columns: tuple[str, ...]   # text columns in file order
    key: str           # natural key
    required: tuple[str, ...]  # columns that must be present for a row to stage

    @property
    def spec_set(self) -> frozenset[str]:
        return frozenset(self.columns)


STORE = Feed(
    name="store",
    table="store_feed",
    file_name="store_information.csv",
    label="store_information",
    columns=("store_id", "store_name", "region", "ownership_model", "opening_date", "city",
             "state", "country", "latitude", "longitude", "store_status"),
    key="store_id",
    required=("store_id", "opening_date", "latitude", "longitude"),
)

PRODUCT = Feed(
    name="product",
    table="product_feed",
    file_name="product_master.csv",
    label="product_master",
    columns=("product_sk", "product_code", "product_name", "category", "subcategory", "brand",
             "launch_date", "mrp", "tax_pct", "product_status", "last_price_revision"),
    key="product_code",
    required=("product_code", "product_sk", "launch_date", "last_price_revision", "mrp", "tax_pct"),
)

CUSTOMER = Feed(
    name="customer",
    table="customer_feed",
    file_name="customer_management_system.csv",
    label="customer_management_system",
    columns=("customer_sk", "customer_id", "customer_name", "dob", "gender", "kyc_type",
             "kyc_number", "onboard_date", "status", "loyalty_tier", "city", "state", "country",
             "email", "phone", "last_updated_ts", "gdpr_opt_out"),
    key="customer_id",
    required=("customer_id", "customer_sk", "dob", "onboard_date"),
)

SALES = Feed(
    name="sales",
    table="sales_feed",
    file_name="sales_transaction.csv",
    label="sales_transaction",
    columns=("sales_id", "order_id", "transaction_ts", "sales_channel", "customer_id",
             "product_code", "store_id", "quantity", "gross_amount", "discount_amount",
             "tax_amount", "net_amount", "payment_mode", "order_status", "return_reason"),
    key="sales_id",
    required=("sales_id", "quantity", "gross_amount", "discount_amount", "tax_amount",
              "net_amount", "transaction_ts"),
)

FEEDS: dict[str, Feed] = {f.name: f for f in (STORE, PRODUCT, CUSTOMER, SALES)}
FEED_BY_FILE: dict[str, Feed] = {f.file_name: f for f in FEEDS.values()}
FEED_TABLES = tuple(f.table for f in FEEDS.values())
FEED_FILES_TABLE = "feed_files"

# Categorical columns whose value frequencies the raw profile reports.
CATEGORICAL_COLUMNS = {
    "store_feed": ("region", "ownership_model", "store_status", "country"),
    "product_feed": ("category", "subcategory", "brand", "product_status"),
    "customer_feed": ("gender", "kyc_type", "status", "loyalty_tier", "gdpr_opt_out", "country"),
    "sales_feed": ("sales_channel", "payment_mode", "order_status", "return_reason"),
}

# Raw date columns whose text shape the date census classifies.
DATE_COLUMNS = (
    ("store_feed", "opening_date"),
    ("product_feed", "launch_date"),
    ("product_feed", "last_price_revision"),
    ("customer_feed", "dob"),
    ("customer_feed", "onboard_date"),
)
