"""Typing, cleansing and quarantine of landed feed rows.

Each feed has ordered row rules: a shape rule (the text is not of the expected form), a presence
rule (a required field is missing) and a cast rule (the text has the right shape but names no
real value, or overflows its type).  The first rule that fails names the reject reason.  Valid
rows then compete for their natural key within their batch; losers are rejected too.

Typed projections turn valid text rows into staging rows: dates, decimals rounded half up,
integers, a phone without hyphens, a Y/N flag as a boolean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import CUSTOMER, PRODUCT, SALES, STORE, Feed
from tallyhouse.functions import casts, text
from tallyhouse.operators.quarantine import any_null, classify

STORE_TYPES = {"opening_date": "date", "latitude": "decimal(9,6)", "longitude": "decimal(9,6)"}

REJECT_COLUMNS = {
    "store": ("store_id", "opening_date", "latitude", "longitude"),
    "product": ("product_code", "product_sk", "launch_date", "last_price_revision", "mrp", "tax_pct"),
    "customer": ("customer_sk", "customer_id", "customer_name", "kyc_number", "email", "phone",
                 "dob", "onboard_date"),
}
SALES_REJECT_COLUMNS = {  # output name -> raw column
    "sales_id_raw": "sales_id", "quantity_raw": "quantity", "gross_amount_raw": "gross_amount",
    "discount_amount_raw": "discount_amount", "tax_amount_raw": "tax_amount",
    "net_amount_raw": "net_amount", "transaction_ts_raw": "transaction_ts",
}

DUPLICATE_REASON = {"store": "duplicate_key_in_batch", "product": "duplicate_key_in_batch",
                    "customer": "duplicate_customer_id_in_batch", "sales": "duplicate_key_in_batch"}
MISSING = "missing_required_field"
UNCASTABLE = "uncastable_value"


def _fails(c: str, pattern: str) -> Column:
    return text.fails(c, pattern)


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def rules(feed: Feed) -> list[tuple[str, Column]]:
    """Ordered (reason, condition) rules of a feed; the first that holds names the reject."""
    if feed is STORE:
        shape = _any([_fails("opening_date", text.ISO_DATE), _fails("latitude", text.SDEC),
                      _fails("longitude", text.SDEC)])
        cast = _any([casts.iso_date("opening_date").isNull(),
                     casts.to_decimal("latitude", 9, 6).isNull(),
                     casts.to_decimal("longitude", 9, 6).isNull()])
        return [("invalid_date_or_coordinates", shape), (MISSING, any_null(feed.required)),
                (UNCASTABLE, cast)]
    if feed is PRODUCT:
        shape = _any([_fails("product_sk", text.UINT), _fails("launch_date", text.ISO_DATE),
                      _fails("last_price_revision", text.ISO_DATE), _fails("mrp", text.UDEC),
                      _fails("tax_pct", text.UDEC)])
        cast = _any([casts.iso_date("launch_date").isNull(),
                     casts.iso_date("last_price_revision").isNull(),
                     casts.to_int("product_sk").isNull(),
                     casts.to_decimal("mrp", 10, 2).isNull(),
                     casts.to_decimal("tax_pct", 5, 2).isNull()])
        return [("invalid_numeric_or_date", shape), (MISSING, any_null(feed.required)),
                (UNCASTABLE, cast)]
    if feed is CUSTOMER:
        shape = _any([_fails("customer_sk", text.UINT), _fails("dob", text.DMY_DATE),
                      _fails("onboard_date", text.DMY_DATE)])
        cast = _any([casts.dmy_date("dob").isNull(), casts.dmy_date("onboard_date").isNull(),
                     casts.to_int("customer_sk").isNull()])
        return [("invalid_date_or_sk", shape), (MISSING, any_null(feed.required)),
                (UNCASTABLE, cast)]
    if feed is SALES:
        amounts = ("gross_amount", "discount_amount", "tax_amount", "net_amount")
        shape = _any([_fails("sales_id", text.UINT), _fails("quantity", text.UINT),
                      *[_fails(a, text.UDEC) for a in amounts],
                      F.col("transaction_ts").isNotNull()
                      & ~F.col("transaction_ts").rlike(text.TS_PREFIX)])
        cast = _any([casts.to_long("sales_id").isNull(), casts.to_int("quantity").isNull(),
                     *[casts.to_decimal(a, 12, 2).isNull() for a in amounts],
                     casts.exact_timestamp("transaction_ts").isNull()])
        return [("invalid_numeric_or_date_field", shape), (MISSING, any_null(feed.required)),
                (UNCASTABLE, cast)]
    raise ValueError(feed.name)


def classify_rows(feed: Feed, landed: DataFrame) -> DataFrame:
    """Landed rows plus ``reject_reason`` from the shape, presence and cast rules."""
    return classify(landed, rules(feed))


def dedup_order(feed: Feed) -> list[Column]:
    """Total order that picks the row a batch keeps among valid rows sharing a natural key.

    Products and customers prefer the lowest source number; stores and sales have none.  Ties
    fall to the text columns in file order, NULL first; the row identity breaks the rest.
    """
    lead: list[Column] = []
    if feed is PRODUCT:
        lead = [casts.to_int("product_sk")]
    elif feed is CUSTOMER:
        lead = [casts.to_int("customer_sk")]
    return [*lead, *[F.col(c) for c in feed.columns]]


def dedup_group(feed: Feed) -> Column:
    """The key a batch deduplicates on: the natural key, numeric for sales (``001`` is ``1``)."""
    if feed is SALES:
        return casts.to_long("sales_id")
    return F.col(feed.key)


def return_reason_flag(status: Column, reason: Column) -> Column:
    """INCONSISTENT for a delivered line with a reason or a returned/cancelled one without."""
    bad = (((status == "DELIVERED") & reason.isNotNull())
           | (status.isin("RETURNED", "CANCELLED") & reason.isNull()))
    return F.when(F.coalesce(bad, F.lit(False)), "INCONSISTENT").otherwise("OK")


def typed(feed: Feed, valid: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Staging projection of valid rows: typed values, text exactly as delivered, and columns ``carried`` along."""
    c = F.col
    if feed is STORE:
        return valid.select(
            "store_id", "store_name", "region", "ownership_model",
            casts.iso_date("opening_date").alias("opening_date"),
            "city", "state", "country",
            casts.to_decimal("latitude", 9, 6).alias("latitude"),
            casts.to_decimal("longitude", 9, 6).alias("longitude"),
            "store_status", "batch_date", *carried)
    if feed is PRODUCT:
        return valid.select(
            "product_code", casts.to_int("product_sk").alias("product_sk"),
            "product_name", "category", "subcategory", "brand",
            casts.iso_date("launch_date").alias("launch_date"),
            casts.to_decimal("mrp", 10, 2).alias("mrp"),
            casts.to_decimal("tax_pct", 5, 2).alias("tax_pct"),
            "product_status",
            casts.iso_date("last_price_revision").alias("last_price_revision"),
            "batch_date", *carried)
    if feed is CUSTOMER:
        opt = c("gdpr_opt_out")
        return valid.select(
            "customer_id", casts.to_int("customer_sk").alias("customer_sk"), "customer_name",
            casts.dmy_date("dob").alias("dob"), "gender", "kyc_type", "kyc_number",
            casts.dmy_date("onboard_date").alias("onboard_date"),
            "status", "loyalty_tier", "city", "state", "country", "email",
            F.replace(c("phone"), F.lit("-"), F.lit("")).alias("phone"),
            c("last_updated_ts").alias("last_updated_ts_raw"),
            F.when(opt == "Y", F.lit(True)).when(opt == "N", F.lit(False))
             .otherwise(F.lit(None).cast("boolean")).alias("gdpr_opt_out"),
            "batch_date", *carried)
    if feed is SALES:
        return valid.select(
            casts.to_long("sales_id").alias("sales_id"), "order_id",
            casts.exact_timestamp("transaction_ts").alias("transaction_ts"),
            "sales_channel", "customer_id", "product_code", "store_id",
            casts.to_int("quantity").alias("quantity"),
            *[casts.to_decimal(a, 12, 2).alias(a) for a in
              ("gross_amount", "discount_amount", "tax_amount", "net_amount")],
            "payment_mode", "order_status", "return_reason",
            return_reason_flag(c("order_status"), c("return_reason")).alias("return_reason_dq_flag"),
            "batch_date", *carried)
    raise ValueError(feed.name)


STAGE_COLUMNS = {
    "store": ("store_id", "store_name", "region", "ownership_model", "opening_date", "city",
              "state", "country", "latitude", "longitude", "store_status", "updated_batch"),
    "product": ("product_code", "product_sk", "product_name", "category", "subcategory", "brand",
                "launch_date", "mrp", "tax_pct", "product_status", "last_price_revision",
                "updated_batch"),
    "customer": ("customer_id", "customer_sk", "customer_name", "dob", "gender", "kyc_type",
                 "kyc_number", "onboard_date", "status", "loyalty_tier", "city", "state",
                 "country", "email", "phone", "last_updated_ts_raw", "gdpr_opt_out",
                 "updated_batch"),
    "sales": ("sales_id", "order_id", "transaction_ts", "sales_channel", "customer_id",
              "product_code", "store_id", "quantity", "gross_amount", "discount_amount",
              "tax_amount", "net_amount", "payment_mode", "order_status", "return_reason",
              "return_reason_dq_flag", "batch_date"),
}


def reject_projection(feed: Feed, rejected: DataFrame) -> DataFrame:
    """Reject-table columns: origin, reason and the raw text of the columns that explain it."""
    head = [F.col("batch_date"), F.col("source_file"), F.col("line_no"), F.col("reject_reason")]
    if feed is SALES:
        return rejected.select(*head, *[F.col(raw).alias(out)
                                        for out, raw in SALES_REJECT_COLUMNS.items()])
    return rejected.select(*head, *REJECT_COLUMNS[feed.name])
