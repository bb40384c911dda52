"""Reporting marts over the star schema.

Every mart aggregates the fact first, by its own dimension key, and only then joins the (now
small) aggregate to the dimension: the fact is never shuffled by a dimension attribute, and a hot
store or product is reduced map-side before any exchange.  Averages are rounded once, half away
from zero, from the exact decimal quotient.

Conventions kept from the warehouse's reporting rules: revenue covers every order status;
"transactions" and "orders" count sales lines; the unknown store and product are dropped from
the store and product marts but kept in the monthly, returns and channel marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.casts import round_half_up

MONEY = "decimal(22,2)"


def _money(c) -> F.Column:
    return c.cast(MONEY)


def _fact_totals(fact: DataFrame, *keys: str) -> DataFrame:
    return fact.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("gross_amount").alias("gross"),
        F.sum("discount_amount").alias("discount"),
        F.sum("tax_amount").alias("tax"),
        F.sum("net_amount").alias("net"),
        F.count("net_amount").alias("n_net"),
    )


def monthly_sales_summary(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Lines, units, gross, discounts, tax, net revenue and average line value per month."""
    daily = _fact_totals(fact, "date_key")
    cal = dim_date.select("date_key", "year", "month_num", "month_name")
    # The calendar is bounded by its two parameters (24,106 rows for 1970-2035), so it is
    # broadcast to the daily totals.
    monthly = (daily.join(F.broadcast(cal), "date_key")
                    .groupBy("year", "month_num", "month_name")
                    .agg(F.sum("n").alias("n"), F.sum("units").alias("units"),
                         F.sum("gross").alias("gross"), F.sum("discount").alias("discount"),
                         F.sum("tax").alias("tax"), F.sum("net").alias("net")))
    return (monthly.select(
                "year", "month_num", "month_name",
                F.col("n").cast("bigint").alias("num_transactions"),
                F.col("units").cast("bigint").alias("total_units_sold"),
                _money(F.col("gross")).alias("total_gross_revenue"),
                _money(F.col("discount")).alias("total_discounts"),
                _money(F.col("tax")).alias("total_tax"),
                _money(F.col("net")).alias("total_net_revenue"),
                _money(round_half_up(F.col("net"), F.col("n"))).alias("avg_order_value"))
            .orderBy("year", "month_num"))


def revenue_by_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Net revenue and line count per month, in calendar order (month number not shown)."""
    m = monthly_sales_summary(fact, dim_date)
    return (m.orderBy("year", "month_num")
             .select("year", "month_name", F.col("total_net_revenue").alias("total_revenue"),
                     "num_transactions"))


def store_performance(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Per-store lines, units, net revenue and average line value; unknown store excluded."""
    per_store = _fact_totals(fact.where(F.col("store_key") != -1), "store_key")
    stores = dim_store.select("store_key", "store_id", "store_name", "region", "city", "state",
                              "store_status")
    return (per_store.join(stores, "store_key")
            .select("store_id", "store_name", "region", "city", "state", "store_status",
                    F.col("n").cast("bigint").alias("num_transactions"),
                    F.col("units").alias("total_units_sold"),
                    _money(F.col("net")).alias("total_net_revenue"),
                    _money(round_half_up(F.col("net"), F.col("n"))).alias("avg_order_value"))
            .orderBy(F.col("total_net_revenue").desc_nulls_last(), F.col("store_id").asc_nulls_last()))


PRODUCT_TUPLE = ("product_code", "product_name", "category", "subcategory", "brand", "product_status")


def product_performance(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product attribute tuple across versions: a rename splits, a price change does not."""
    per_version = _fact_totals(fact.where(F.col("product_key") != -1), "product_key")
    versions = dim_product.select("product_key", *PRODUCT_TUPLE)
    per_tuple = (per_version.join(versions, "product_key")
                 .groupBy(*PRODUCT_TUPLE)
                 .agg(F.sum("n").alias("n"), F.sum("units").alias("units"),
                      F.sum("net").alias("net"), F.sum("n_net").alias("n_net")))
    return (per_tuple.select(
                *PRODUCT_TUPLE,
                F.col("n").cast("bigint").alias("num_transactions"),
                F.col("units").cast("bigint").alias("total_units_sold"),
                _money(F.col("net")).alias("total_net_revenue"),
                _money(round_half_up(F.col("net"), F.col("n_net"))).alias("avg_transaction_value"))
            .orderBy(F.col("total_net_revenue").desc_nulls_last(),
                     *[F.col(c).asc_nulls_last() for c in PRODUCT_TUPLE]))


def customer_summary(dim_customer: DataFrame, fact: DataFrame) -> DataFrame:
    """Every current customer with purchases, lifetime value and last purchase date.

    Facts count only under the customer's current version key, so sales made under older
    versions are left out.  Email and phone read REDACTED when the customer opted out; a NULL
    opt-out is shown.  The name is never masked.
    """
    per_key = (fact.where(F.col("customer_key") != -1)
                   .groupBy("customer_key")
                   .agg(F.count("*").alias("n"), F.sum("net_amount").alias("ltv"),
                        F.max("date_key").alias("last_key")))
    current = dim_customer.where(F.col("is_current") & (F.col("customer_key") != -1))
    masked = F.coalesce(F.col("gdpr_opt_out"), F.lit(False))
    return (current.join(per_key, "customer_key", "left")
            .select("customer_id", "customer_name",
                    F.when(masked, F.lit("REDACTED")).otherwise(F.col("email")).alias("email"),
                    F.when(masked, F.lit("REDACTED")).otherwise(F.col("phone")).alias("phone"),
                    "city", "state", "loyalty_tier", "status", "gdpr_opt_out",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("num_transactions"),
                    _money(F.coalesce(F.col("ltv"), F.lit(0))).alias("lifetime_value"),
                    F.to_date(F.col("last_key").cast("string"), "yyyyMMdd").alias("last_purchase_date")))


def returns_analysis(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Returned and cancelled lines by category, product name, status and reason."""
    per_key = (fact.where(F.col("order_status").isin("RETURNED", "CANCELLED"))
                   .groupBy("product_key", "order_status", "return_reason")
                   .agg(F.count("*").alias("n"), F.sum("net_amount").alias("net")))
    products = dim_product.select("product_key", "category", "product_name")
    grouped = (per_key.join(products, "product_key")
               .groupBy("category", "product_name", "order_status", "return_reason")
               .agg(F.sum("n").alias("n"), F.sum("net").alias("net")))
    keys = ("category", "product_name", "order_status", "return_reason")
    return (grouped.select(*keys, F.col("n").cast("bigint").alias("num_orders"),
                           _money(F.col("net")).alias("total_value"))
            .orderBy(F.col("num_orders").desc(), *[F.col(c).asc_nulls_last() for c in keys]))


def channel_payment_mix(fact: DataFrame) -> DataFrame:
    """Lines, net revenue and share of all lines per sales channel and payment mode."""
    per_pair = (fact.groupBy("sales_channel", "payment_mode")
                    .agg(F.count("*").alias("n"), F.sum("net_amount").alias("net")))
    # The grand total is a window over the aggregated pairs (one row per channel and payment
    # mode), never over the fact itself.
    total = F.sum("n").over(Window.partitionBy())
    pct = round_half_up(F.col("n") * 100, total)
    return (per_pair.select("sales_channel", "payment_mode",
                            F.col("n").cast("bigint").alias("num_transactions"),
                            _money(F.col("net")).alias("total_net_revenue"),
                            pct.cast("decimal(5,2)").alias("pct_of_all_transactions"))
            .orderBy(F.col("num_transactions").desc(), F.col("sales_channel").asc_nulls_last(),
                     F.col("payment_mode").asc_nulls_last()))


def mart_preview(marts: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The first ``n`` rows of each mart in its own order, one JSON text per row.

    Each mart is sorted by its own ordering and limited on the executors (a top-k), so only
    ``n`` rows per mart reach the result.
    """
    parts = []
    for name, df in marts.items():
        head = df.limit(n).select(F.to_json(F.struct(*df.columns)).alias("row_json"))
        parts.append(head.withColumn("mart", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("mart", "row_json")


LATENESS_BUCKETS = (  # days between a line's sale date and the batch that staged it
    ("same_day", None, 0), ("1-7_days", 1, 7), ("8-30_days", 8, 30), ("31+_days", 31, None))


def late_arrival_profile(stage_sales: DataFrame) -> DataFrame:
    """Per batch date, staged lines by how many days after their sale they arrived.

    Lines dated after their batch count as ``same_day``.  ``share`` is the bucket's percentage
    of the batch's staged lines, rounded half away from zero; the window runs over the small
    per-batch aggregate, never over the ledger.
    """
    late = F.datediff(F.col("batch_date"), F.to_date("transaction_ts"))
    bucket = None
    for name, low, high in LATENESS_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (late >= low)
        if high is not None:
            cond = cond & (late <= high)
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    per = (stage_sales.groupBy("batch_date", bucket.alias("lateness"))
                      .agg(F.count("*").alias("lines")))
    total = F.sum("lines").over(Window.partitionBy("batch_date"))
    return (per.select("batch_date", "lateness", F.col("lines").cast("bigint"),
                       round_half_up(F.col("lines") * 100, total).cast("decimal(5,2)").alias("share"))
               .orderBy("batch_date", "lateness"))


def store_day_sales(fact: DataFrame, dim_store: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Lines, units and net revenue per store and day; the unknown store is left out.

    The fact is aggregated by (store_key, date_key) first, so a store carrying a third of all
    lines is reduced map-side, and only the aggregate meets the store and calendar tables.
    """
    per = _fact_totals(fact.where(F.col("store_key") != -1), "store_key", "date_key")
    stores = dim_store.select("store_key", "store_id", "store_name")
    cal = dim_date.select("date_key", "full_date")
    return (per.join(stores, "store_key").join(F.broadcast(cal), "date_key")
               .select("store_id", "store_name", F.col("full_date").alias("sale_date"),
                       F.col("n").cast("bigint").alias("num_transactions"),
                       F.col("units").cast("bigint").alias("total_units_sold"),
                       _money(F.col("net")).alias("total_net_revenue"))
               .orderBy("sale_date", "store_id"))
