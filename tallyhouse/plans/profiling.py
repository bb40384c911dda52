"""Profiling of the raw feeds before anything is loaded: counts, blanks, duplicates, shapes.

Every check reads the feed tables as delivered, whatever the verdict on their files, with empty
strings read as NULL.  Checks that look at many columns of one table do it in a single
aggregation (or one unpivot) so a feed is scanned once per check, never once per column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import CATEGORICAL_COLUMNS, DATE_COLUMNS, FEEDS, ORIGIN_COLUMNS
from tallyhouse.functions import casts, text
from tallyhouse.operators.lookup import DEFAULT_SIZING, JoinSizing, lookup

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def raw(df: DataFrame, table: str) -> DataFrame:
    """A feed table with empty text read as NULL (origin columns untouched)."""
    feed = next(f for f in FEEDS.values() if f.table == table)
    return df.select(*[text.null_if_empty(c) for c in feed.columns], *ORIGIN_COLUMNS)


def feed_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [tables[f.table].agg(F.count("*").alias("row_count")).withColumn("tbl", F.lit(f.label))
             for f in FEEDS.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("tbl", "row_count")


def _unpivot_counts(df: DataFrame, columns: list[str], aggs: dict[str, Column]) -> DataFrame:
    """One aggregation over ``df`` yielding, per column, the named counts as rows."""
    exprs = []
    for c in columns:
        for name, fn in aggs.items():
            exprs.append(fn(c).alias(f"{c}\u0001{name}"))
    wide = df.agg(*exprs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 *[F.col(f"`{c}\u0001{name}`").alias(name) for name in aggs])
        for c in columns]))
    return wide.select(stacked.alias("s")).select("s.*")


def blank_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Total rows and blank count of every text column of every feed."""
    parts = []
    for f in FEEDS.values():
        out = _unpivot_counts(tables[f.table], list(f.columns),
                              {"total_rows": lambda c: F.count("*"),
                               "blank_rows": lambda c: F.count_if(text.is_blank(c))})
        parts.append(out.withColumn("feed", F.lit(f.table)))
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res.select("feed", "column_name", F.col("total_rows").cast("bigint"),
                      F.col("blank_rows").cast("bigint"))


def approx_distinct_profile(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL values per column (about 1% standard error).

    Each feed is unpivoted to (column, value) pairs and aggregated per column, so every group
    carries one sketch and the partial aggregates shuffled are one sketch per column and task.
    """
    parts = []
    for f in FEEDS.values():
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                    for c in f.columns]))
        parts.append(tables[f.table].select(pairs.alias("p")).select("p.*")
                     .groupBy("column_name")
                     .agg(F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate"))
                     .withColumn("feed", F.lit(f.table)))
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res.select("feed", "column_name", "distinct_estimate")


DUPLICATE_KEYS = (("store_feed", "store_id"), ("product_feed", "product_code"),
                  ("customer_feed", "customer_id"), ("customer_feed", "customer_sk"),
                  ("sales_feed", "sales_id"))


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values repeated within one batch date (exact text, NULL is a value)."""
    parts = []
    for table, col in DUPLICATE_KEYS:
        parts.append(tables[table].groupBy("batch_date", F.col(col).alias("key_value"))
                     .agg(F.count("*").alias("occurrences")).where("occurrences > 1")
                     .withColumn("key_column", F.lit(f"{table}.{col}")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("key_column", "batch_date", "key_value", "occurrences")


def duplicate_identities(customers: DataFrame) -> DataFrame:
    """KYC numbers, emails and phones held by more than one customer id."""
    parts = []
    for col, skip_null in (("kyc_number", True), ("email", True), ("phone", False)):
        d = customers.where(F.col("customer_id").isNotNull())
        if skip_null:
            d = d.where(F.col(col).isNotNull())
        # Distinct (value, id) pairs first, then a count per value: two map-side-combined
        # aggregations instead of one exact distinct count holding every id of a hot value.
        pairs = d.select(F.col(col).alias("value"), "customer_id").distinct()
        parts.append(pairs.groupBy("value").agg(F.count("*").alias("customers"))
                     .where("customers > 1").withColumn("identity_column", F.lit(col)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("identity_column", "value", "customers")


def duplicate_order_lines(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("batch_date", "order_id", "product_code")
                 .agg(F.count("*").alias("lines")).where("lines > 1"))


def value_frequencies(tables: dict[str, DataFrame]) -> DataFrame:
    """Count of every value of the categorical columns, one unpivot and aggregation per feed."""
    parts = []
    for table, cols in CATEGORICAL_COLUMNS.items():
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                    for c in cols]))
        parts.append(tables[table].select(pairs.alias("p")).select("p.*")
                     .groupBy("column_name", "value").agg(F.count("*").alias("rows"))
                     .withColumn("feed", F.lit(table)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.select("feed", "column_name", "value", "rows")
               .orderBy("feed", "column_name", F.col("rows").desc(), F.col("value").asc_nulls_last()))


def _shape(c: Column, shapes: list[tuple[str, Column]], blank: str = "BLANK",
           other: str = "OTHER/UNKNOWN") -> Column:
    expr = None
    for label, cond in shapes:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(c.isNull(), blank).otherwise(other)


def date_format_census(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, col in DATE_COLUMNS:
        c = F.col(col)
        pattern = _shape(c, [("YYYY-MM-DD", c.rlike(text.ISO_DATE)),
                             ("DD-MM-YYYY", c.rlike(text.DMY_DATE)),
                             ("DD/MM/YYYY", c.rlike(text.DMY_SLASH_DATE))])
        parts.append(tables[table].groupBy(pattern.alias("date_pattern"))
                     .agg(F.count("*").alias("rows"))
                     .withColumn("column_name", F.lit(f"{table}.{col}")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("column_name", "date_pattern", "rows")


def update_ts_census(customers: DataFrame) -> DataFrame:
    c = F.col("last_updated_ts")
    pattern = _shape(c, [("FULL_TIMESTAMP", c.rlike(text.TS_PREFIX)),
                         ("TIME_ONLY_TRUNCATED", c.rlike(text.MMSS))])
    return customers.groupBy(pattern.alias("ts_pattern")).agg(F.count("*").alias("rows"))


def sale_ts_census(sales: DataFrame) -> DataFrame:
    c = F.col("transaction_ts")
    pattern = _shape(c, [("FULL_TIMESTAMP", c.rlike(text.TS_PREFIX)),
                         ("DATE_ONLY", c.rlike(text.ISO_DATE)),
                         ("DD-MM-YYYY_VARIANT", c.rlike(text.DMY_PREFIX))])
    return sales.groupBy(pattern.alias("ts_pattern")).agg(F.count("*").alias("rows"))


def top_malformed_update_ts(customers: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` most common last_updated_ts values not starting with an ISO date (a top-k)."""
    c = F.col("last_updated_ts")
    return (customers.where(c.isNotNull() & ~c.rlike(text.ISO_PREFIX))
            .groupBy(c.alias("value")).agg(F.count("*").alias("rows"))
            .orderBy(F.col("rows").desc(), F.col("value").asc()).limit(n))


def _bounded(value: Column, low: float, high: float) -> Column:
    """Exact decimal range test of text already known to be a signed decimal."""
    v = value.try_cast("decimal(38,18)")
    return F.coalesce(v.between(F.lit(low).cast("decimal(38,18)"), F.lit(high).cast("decimal(38,18)")),
                      F.lit(False))


def geo_bounds_check(stores: DataFrame) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    bad = (text.fails(lat, text.SDEC) | text.fails(lon, text.SDEC)
           | (lat.rlike(text.SDEC) & ~_bounded(lat, 6, 38))
           | (lon.rlike(text.SDEC) & ~_bounded(lon, 68, 98)))
    return (stores.where(F.coalesce(bad, F.lit(False)))
                  .select("source_file", "line_no", "store_id", "latitude", "longitude"))


def future_opening_check(stores: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    d = casts.iso_date("opening_date")
    return (stores.where(d > F.lit(as_of))
                  .select("source_file", "line_no", "store_id", "opening_date"))


def numeric_range_check(products: DataFrame) -> DataFrame:
    mrp, tax = F.col("mrp"), F.col("tax_pct")
    mrp_bad = text.fails(mrp, text.UDEC) | (mrp.rlike(text.UDEC)
                                             & F.coalesce(mrp.try_cast("decimal(38,18)") <= 0, F.lit(False)))
    tax_bad = text.fails(tax, text.UDEC) | (tax.rlike(text.UDEC) & ~_bounded(tax, 0, 50))
    base = products.select("source_file", "line_no", "product_code", "mrp", "tax_pct")
    return (base.where(F.coalesce(mrp_bad, F.lit(False)))
                .select(F.lit("mrp").alias("check"), "source_file", "line_no", "product_code",
                        F.col("mrp").alias("value"))
            .unionByName(
                base.where(F.coalesce(tax_bad, F.lit(False)))
                    .select(F.lit("tax_pct").alias("check"), "source_file", "line_no",
                            "product_code", F.col("tax_pct").alias("value"))))


def bad_measure_counts(sales: DataFrame) -> DataFrame:
    q = F.col("quantity")
    amounts = {"bad_gross_amount": "gross_amount", "bad_discount": "discount_amount",
               "bad_tax": "tax_amount", "bad_net_amount": "net_amount"}
    zero_q = q.rlike(text.UINT) & F.coalesce(q.try_cast("decimal(38,0)") == 0, F.lit(False))
    return sales.agg(
        F.count_if(text.fails(q, text.UINT) | zero_q).alias("bad_quantity"),
        *[F.count_if(text.fails(c, text.UDEC)).alias(name) for name, c in amounts.items()])


def phone_profile(customers: DataFrame) -> DataFrame:
    p = F.col("phone")
    return customers.agg(
        F.count("*").alias("total"),
        F.count_if(p.startswith("-")).alias("negative_phones"),
        F.count_if(text.fails(p, text.SIGNED_INT)).alias("non_numeric_phones"),
        F.count_if(p.isNotNull() & (F.length(F.replace(p, F.lit("-"), F.lit(""))) != 10))
         .alias("wrong_length_phones"))


def negative_phone_sample(customers: DataFrame, n: int = 20) -> DataFrame:
    """A sample of ``n`` customer rows whose phone starts with a minus (a top-k by id)."""
    return (customers.where(F.col("phone").startswith("-"))
            .orderBy(F.col("customer_id").asc_nulls_last(), "source_file", "line_no")
            .limit(n).select("source_file", "line_no", "customer_id", "phone"))


def invalid_emails(customers: DataFrame) -> DataFrame:
    return (customers.where(text.fails("email", text.EMAIL))
            .groupBy("customer_id", "email").agg(F.count("*").alias("rows")))


def kyc_length_profile(customers: DataFrame) -> DataFrame:
    return (customers.where(F.col("kyc_number").isNotNull())
            .groupBy("kyc_type", F.length("kyc_number").cast("int").alias("kyc_len"))
            .agg(F.count("*").alias("rows")))


def amount_identity_check(sales: DataFrame, n: int = 50) -> DataFrame:
    """Up to ``n`` rows whose well-formed amounts break net = gross - discount + tax by > 1.

    Whole and fractional parts are summed apart, which is exact for amounts of up to 36 digits before the
    point and 28 after it.  A row with a longer one can't be a real sale and is listed too;
    ``calculated_net`` is NULL where it doesn't fit its type.
    """
    names = ("gross_amount", "discount_amount", "tax_amount", "net_amount")
    ok = F.lit(True)
    for c in names:
        ok = ok & F.coalesce(F.col(c).rlike(text.UDEC), F.lit(False))

    def total(part: Callable[[str], Column]) -> tuple[Column, Column]:
        """gross - discount + tax, and what net leaves of it."""
        g, d, t, net = map(part, names)
        calculated = g - d + t
        return calculated, calculated - net

    whole, off = total(lambda c: F.get(F.split(c, r"\."), F.lit(0)).try_cast("decimal(36,0)"))
    rest, off_rest = total(lambda c: F.concat(F.lit("0."), F.coalesce(F.get(F.split(c, r"\."), F.lit(1)), F.lit("0")))
                           .try_cast("decimal(29,28)"))
    far = (F.abs(off) > 4) | (F.abs(off.try_cast("decimal(2,0)") + off_rest) > 1)
    calculated = whole.try_cast("decimal(26,0)") + rest.cast("decimal(12,10)")
    return (sales.where(ok).where(F.coalesce(far, F.lit(True)))
            .withColumn("calculated_net", calculated.try_cast("decimal(30,10)"))
            .orderBy("source_file", "line_no").limit(n)
            .select("source_file", "line_no", "sales_id", *names, "calculated_net"))


def status_reason_crosstab(sales: DataFrame) -> DataFrame:
    r = F.col("return_reason")
    return sales.groupBy("order_status").agg(F.count_if(r.isNotNull()).alias("has_reason"),
                                             F.count_if(r.isNull()).alias("no_reason"))


def orphan_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw sales rows whose customer, product or store id matches no master row (NULL counts).

    Rows are counted per id before the join, so an id with many rows, or none, is one row there.
    """
    sales = tables["sales_feed"]
    parts = []
    for col, table in (("customer_id", "customer_feed"), ("product_code", "product_feed"),
                       ("store_id", "store_feed")):
        ids = tables[table].where(F.col(col).isNotNull()).select(col).distinct()
        miss = sales.groupBy(col).agg(F.count("*").alias("n")).join(ids, col, "left_anti")
        parts.append(miss.select(F.lit(col).alias("k"), "n"))
    tagged = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return tagged.agg(*[
        F.coalesce(F.sum(F.when(F.col("k") == col, F.col("n"))), F.lit(0)).cast("bigint").alias(name)
        for col, name in (("customer_id", "orphan_customers"), ("product_code", "orphan_products"),
                          ("store_id", "orphan_stores"))])


def revision_before_launch(products: DataFrame) -> DataFrame:
    launch, rev = casts.iso_date("launch_date"), casts.iso_date("last_price_revision")
    return (products.where(rev < launch)
            .select("source_file", "line_no", "product_code", "launch_date", "last_price_revision"))


def dob_plausibility(customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    dob = casts.loose_dmy_date("dob")
    oldest = F.add_months(F.lit(as_of), -1200)
    return (customers.where((dob > F.lit(as_of)) | (dob < oldest))
            .select("source_file", "line_no", "customer_id", "dob"))


def sale_date_plausibility(sales: DataFrame, stage_store: DataFrame,
                           as_of: dt.date = DEFAULT_AS_OF,
                           sizing: JoinSizing = DEFAULT_SIZING) -> DataFrame:
    """Sales dated after the as-of day or before their staged store opened."""
    ts = casts.exact_timestamp("transaction_ts")
    shaped = F.col("transaction_ts").rlike(text.TS_PREFIX)
    s = (sales.where(shaped & ts.isNotNull())
              .select("source_file", "line_no", "sales_id", "transaction_ts", "store_id",
                      F.to_date(ts).alias("_day")))
    stores = stage_store.select("store_id", F.col("opening_date").alias("opening_date"))
    joined = lookup(s, stores, "store_id", "store_id", None, ["opening_date"],
                    ["source_file", "line_no"], sizing)
    return (joined.where((F.col("_day") > F.lit(as_of))
                         | F.coalesce(F.col("_day") < F.col("opening_date"), F.lit(False)))
                  .select("source_file", "line_no", "sales_id", "transaction_ts", "store_id",
                          "opening_date"))


def raw_profile_report(tables: dict[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every pre-load check with the number of findings it reports, fixing nothing.

    Row-listing checks report their row count; count checks report each count.
    """
    listing = {
        "duplicate_keys": duplicate_keys(tables),
        "duplicate_identities": duplicate_identities(tables["customer_feed"]),
        "duplicate_order_lines": duplicate_order_lines(tables["sales_feed"]),
        "geo_bounds_check": geo_bounds_check(tables["store_feed"]),
        "future_opening_check": future_opening_check(tables["store_feed"], as_of),
        "numeric_range_check": numeric_range_check(tables["product_feed"]),
        "invalid_emails": invalid_emails(tables["customer_feed"]),
        "revision_before_launch": revision_before_launch(tables["product_feed"]),
        "dob_plausibility": dob_plausibility(tables["customer_feed"], as_of),
    }
    parts = [df.agg(F.count("*").cast("bigint").alias("findings"))
               .select(F.lit(name).alias("check"), F.lit("rows").alias("measure"), "findings")
             for name, df in listing.items()]
    counts = {
        "bad_measure_counts": bad_measure_counts(tables["sales_feed"]),
        "phone_profile": phone_profile(tables["customer_feed"]).drop("total"),
        "orphan_counts": orphan_counts(tables),
    }
    for name, df in counts.items():
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"),
                                               F.col(c).cast("bigint").alias("findings"))
                                      for c in df.columns]))
        parts.append(df.select(stacked.alias("s")).select(F.lit(name).alias("check"), "s.*"))
    blanks = (blank_profile(tables).where("blank_rows > 0")
              .select(F.lit("blank_profile").alias("check"),
                      F.concat_ws(".", "feed", "column_name").alias("measure"),
                      F.col("blank_rows").alias("findings")))
    parts.append(blanks)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_tables(area) -> dict[str, DataFrame]:
    """The four feed tables with empty text read as NULL, keyed by table name."""
    return {f.table: raw(area.feed(f), f.table) for f in FEEDS.values()}

