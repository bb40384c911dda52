"""Named queries over a landing area: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the landing-area tables (``feed_files.parquet`` and the four feed
tables).  Warehouse queries read the full build (every batch date applied in order, see
``plans.history``); profiling queries read the raw feeds; the batch-job queries run the daily job
against a fresh warehouse folder under the session's checkpoint location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS
from tallyhouse.plans import analysis, checks, history, marts, profiling, rejects
from tallyhouse.plans import dimensions as dims
from tallyhouse.plans.staging import STAGE_COLUMNS
from tallyhouse.plans.warehouse import COUNTER_COLUMNS, FACT_COLUMNS, feed_rejects
from tallyhouse.batch.reject_replay import replay_rejects
from tallyhouse.session import scratch_folder
from tallyhouse.sources import landing
from tallyhouse.streaming import catch_up as streaming_catch_up_job

AS_OF = dt.date(2025, 1, 1)  # fixed as-of day of the plausibility and calendar checks


def _build(spark: SparkSession, root: str) -> history.Build:
    return history.build(spark, root)


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return profiling.feed_tables(landing.LandingArea(spark, root))


def _dim_date(spark: SparkSession) -> DataFrame:
    return dims.dim_date(spark)


# ---- landing area -------------------------------------------------------------------------

def file_header_validation(spark: SparkSession, root: str) -> DataFrame:
    area = landing.LandingArea(spark, root)
    return landing.file_verdicts(area.feed_files(), area.feeds())


def pending_batches(spark: SparkSession, root: str) -> DataFrame:
    """With nothing committed and every file visible: every date holding a feed file."""
    area = landing.LandingArea(spark, root)
    return landing.pending_batches(landing.delivered_files(area.feed_files()))


def batch_landing(spark: SparkSession, root: str, feed: str = "sales") -> DataFrame:
    return history.landing_of(spark, root)[2][feed]


# ---- staging and quarantine ---------------------------------------------------------------

def _rejects(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return feed_rejects(FEEDS[feed], history.staged(spark, root, feed))


def store_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _rejects(spark, root, "store")


def product_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _rejects(spark, root, "product")


def customer_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _rejects(spark, root, "customer")


def sales_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _rejects(spark, root, "sales")


def widened_sales_rejects(spark: SparkSession, root: str) -> DataFrame:
    """All sales rejects from one stored table that gained columns after its first load."""
    b = _build(spark, root)
    return rejects.store_by_load(b.run.rejects["sales"], min(b.dates, default=None),
                                 scratch_folder(spark, "sales-rejects"))


def _stage(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return history.staged(spark, root, feed).table.select(*STAGE_COLUMNS[feed])


def stage_stores(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, "store")


def stage_products(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, "product")


def stage_customers(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, "customer")


def stage_sales(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, "sales")


# ---- dimensions and fact ------------------------------------------------------------------

def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _dim_date(spark)


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).run.warehouse.dim_store.select(*dims.DIM_STORE_COLUMNS)


def dim_product_history(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).run.warehouse.dim_product.select(*dims.DIM_PRODUCT_COLUMNS)


def dim_customer_history(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).run.warehouse.dim_customer.select(*dims.DIM_CUSTOMER_COLUMNS)


def customer_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, the number of versions and the attributes that changed from each to the next."""
    return checks.version_changes(_build(spark, root).run.warehouse.dim_customer, "customer_id",
                                  "customer_key", dims.CUSTOMER_TRACKED)


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).run.warehouse.fact_sales.select(*FACT_COLUMNS)


# ---- marts --------------------------------------------------------------------------------

def _wh(spark: SparkSession, root: str):
    return _build(spark, root).run.warehouse


def monthly_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_sales_summary(_wh(spark, root).fact_sales, _dim_date(spark))


def revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    return marts.revenue_by_month(_wh(spark, root).fact_sales, _dim_date(spark))


def store_performance(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return marts.store_performance(w.fact_sales, w.dim_store)


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return marts.product_performance(w.fact_sales, w.dim_product)


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return marts.customer_summary(w.dim_customer, w.fact_sales)


def returns_analysis(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return marts.returns_analysis(w.fact_sales, w.dim_product)


def channel_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return marts.channel_payment_mix(_wh(spark, root).fact_sales)


def single_customer_view(spark: SparkSession, root: str) -> DataFrame:
    return analysis.single_customer_view(_wh(spark, root).stage_customer)


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    return analysis.product_affinity(_wh(spark, root).fact_sales)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return analysis.cohort_retention(_wh(spark, root).fact_sales)


def price_change_effect(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analysis.price_change_effect(w.dim_product, w.fact_sales)


def resent_sales_changes(spark: SparkSession, root: str) -> DataFrame:
    sales = history.staged(spark, root, "sales")
    return analysis.resent_sales_changes(sales.marked, sales.table)


def mart_preview(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_preview({
        "monthly_sales_summary": monthly_sales_summary(spark, root),
        "store_performance": store_performance(spark, root),
        "product_performance": product_performance(spark, root),
        "customer_summary": customer_summary(spark, root).orderBy("customer_id"),
        "returns_analysis": returns_analysis(spark, root),
        "channel_payment_mix": channel_payment_mix(spark, root),
    })


# ---- reconciliation -----------------------------------------------------------------------

def staging_dedup_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.staging_dedup_check(history.staged(spark, root, "customer").table, _rejects(spark, root, "customer"))


def row_conservation(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return checks.row_conservation(b.landed["sales"], b.run.new_sales, b.run.rejects["sales"],
                                   b.run.ignored_sales)


def dq_flag_distribution(spark: SparkSession, root: str) -> DataFrame:
    return checks.dq_flag_distribution(_wh(spark, root).stage_sales)


def calendar_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.calendar_check(_dim_date(spark), AS_OF)


def calendar_coverage(spark: SparkSession, root: str) -> DataFrame:
    return checks.calendar_coverage(_wh(spark, root).stage_sales, _dim_date(spark))


def _published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "stage_stores": stage_stores(spark, root), "stage_products": stage_products(spark, root),
        "stage_customers": stage_customers(spark, root), "stage_sales": stage_sales(spark, root),
        "store_rejects": store_rejects(spark, root), "product_rejects": product_rejects(spark, root),
        "customer_rejects": customer_rejects(spark, root), "sales_rejects": sales_rejects(spark, root),
        "dim_date": dim_date(spark, root), "dim_store": dim_store(spark, root),
        "dim_product_history": dim_product_history(spark, root),
        "dim_customer_history": dim_customer_history(spark, root),
        "fact_sales": fact_sales(spark, root),
    }


def warehouse_counts(spark: SparkSession, root: str) -> DataFrame:
    return checks.warehouse_counts(_published(spark, root))


def one_current_version(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return checks.one_current_version(w.dim_customer, w.dim_product, w.dim_store)


def version_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return checks.version_overlap_check(w.dim_customer, w.dim_product)


def unknown_key_counts(spark: SparkSession, root: str) -> DataFrame:
    return checks.unknown_key_counts(_wh(spark, root).fact_sales)


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return checks.control_totals(w.stage_sales, w.fact_sales)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    stages = {n: w.stage(n) for n in FEEDS}
    return checks.constraint_violations(stages, _dim_date(spark), w.dim_store, w.dim_product,
                                        w.dim_customer, w.fact_sales)


def reconciliation_report(spark: SparkSession, root: str) -> DataFrame:
    return checks.reconciliation_report({
        "row_conservation": row_conservation(spark, root).agg(
            F.count("*").alias("batches"), F.count_if(~F.col("balanced")).alias("unbalanced")),
        "staging_dedup_check": staging_dedup_check(spark, root),
        "calendar_check": calendar_check(spark, root),
        "calendar_coverage": calendar_coverage(spark, root),
        "one_current_version": one_current_version(spark, root).agg(F.count("*").alias("keys")),
        "version_overlap_check": version_overlap_check(spark, root).agg(F.count("*").alias("pairs")),
        "unknown_key_counts": unknown_key_counts(spark, root),
        "control_totals": control_totals(spark, root),
        "constraint_violations": constraint_violations(spark, root).agg(
            F.sum("violations").alias("violations")),
        "warehouse_counts": warehouse_counts(spark, root).agg(
            F.map_from_entries(F.collect_list(F.struct("table_name", "row_count"))).alias("rows")),
    })


# ---- raw profiling ------------------------------------------------------------------------

def feed_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.feed_row_counts(_raw(spark, root))


def blank_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.blank_profile(_raw(spark, root))


def approx_distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.approx_distinct_profile(_raw(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return profiling.duplicate_keys(_raw(spark, root))


def duplicate_identities(spark: SparkSession, root: str) -> DataFrame:
    return profiling.duplicate_identities(_raw(spark, root)["customer_feed"])


def duplicate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return profiling.duplicate_order_lines(_raw(spark, root)["sales_feed"])


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return profiling.value_frequencies(_raw(spark, root))


def date_format_census(spark: SparkSession, root: str) -> DataFrame:
    return profiling.date_format_census(_raw(spark, root))


def update_ts_census(spark: SparkSession, root: str) -> DataFrame:
    return profiling.update_ts_census(_raw(spark, root)["customer_feed"])


def sale_ts_census(spark: SparkSession, root: str) -> DataFrame:
    return profiling.sale_ts_census(_raw(spark, root)["sales_feed"])


def top_malformed_update_ts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.top_malformed_update_ts(_raw(spark, root)["customer_feed"])


def geo_bounds_check(spark: SparkSession, root: str) -> DataFrame:
    return profiling.geo_bounds_check(_raw(spark, root)["store_feed"])


def future_opening_check(spark: SparkSession, root: str) -> DataFrame:
    return profiling.future_opening_check(_raw(spark, root)["store_feed"], AS_OF)


def numeric_range_check(spark: SparkSession, root: str) -> DataFrame:
    return profiling.numeric_range_check(_raw(spark, root)["product_feed"])


def bad_measure_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.bad_measure_counts(_raw(spark, root)["sales_feed"])


def phone_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.phone_profile(_raw(spark, root)["customer_feed"])


def negative_phone_sample(spark: SparkSession, root: str) -> DataFrame:
    return profiling.negative_phone_sample(_raw(spark, root)["customer_feed"])


def invalid_emails(spark: SparkSession, root: str) -> DataFrame:
    return profiling.invalid_emails(_raw(spark, root)["customer_feed"])


def kyc_length_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.kyc_length_profile(_raw(spark, root)["customer_feed"])


def amount_identity_check(spark: SparkSession, root: str) -> DataFrame:
    return profiling.amount_identity_check(_raw(spark, root)["sales_feed"])


def status_reason_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return profiling.status_reason_crosstab(_raw(spark, root)["sales_feed"])


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.orphan_counts(_raw(spark, root))


def revision_before_launch(spark: SparkSession, root: str) -> DataFrame:
    return profiling.revision_before_launch(_raw(spark, root)["product_feed"])


def dob_plausibility(spark: SparkSession, root: str) -> DataFrame:
    return profiling.dob_plausibility(_raw(spark, root)["customer_feed"], AS_OF)


def sale_date_plausibility(spark: SparkSession, root: str) -> DataFrame:
    return profiling.sale_date_plausibility(_raw(spark, root)["sales_feed"],
                                            history.staged(spark, root, "store").table, AS_OF)


def raw_profile_report(spark: SparkSession, root: str) -> DataFrame:
    return profiling.raw_profile_report(_raw(spark, root), AS_OF)


# ---- the daily job ------------------------------------------------------------------------

_CAUGHT_UP: dict[tuple,] = {}
# The columns of each published mart that count sales lines and sum revenue.
MART_TOTALS = {
    "monthly_sales_summary": ("num_transactions", "total_net_revenue"),
    "store_performance": ("num_transactions", "total_net_revenue"),
    "product_performance": ("num_transactions", "total_net_revenue"),
    "customer_summary": ("num_transactions", "lifetime_value"),
    "returns_analysis": ("num_orders", "total_value"),
    "channel_payment_mix": ("num_transactions", "total_net_revenue"),
}


def _published_totals(spark: SparkSession, state: str) -> DataFrame:
    """What each published mart shows now: its rows, sales lines and net revenue."""
    out = None
    for mart, (lines, revenue) in MART_TOTALS.items():
        one = spark.table(f"vw_{mart}").agg(
            F.count("*").alias("mart_rows"), F.coalesce(F.sum(lines), F.lit(0)).cast("bigint").alias("sales_lines"),
            F.coalesce(F.sum(revenue), F.lit(0)).cast("decimal(32,2)").alias("net_revenue"))
        one = one.select(F.lit(state).alias("state"), F.lit(mart).alias("mart"), "*")
        out = one if out is None else out.unionByName(one)
    path = scratch_folder(spark, "mart-totals")
    out.write.parquet(path)
    return spark.read.parquet(path)


def streaming_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows after the stream has consumed every delivered file from an empty start."""
    wh = scratch_folder(spark, "stream")
    job = streaming_catch_up_job.run(spark, root, wh, f"{wh}/_stream_checkpoint")
    return job.facts()


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return marts.late_arrival_profile(_wh(spark, root).stage_sales)


def store_day_sales(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return marts.store_day_sales(w.fact_sales, w.dim_store, _dim_date(spark))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return checks.reject_summary(_build(spark, root).run.rejects)
