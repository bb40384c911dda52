"""Applying batches to the warehouse: staging, quarantine, dimensions and fact in one plan.

``apply_batches`` takes the landed rows of one or more consecutive batch dates and the warehouse
as it stood before them (``None`` for an empty warehouse) and returns, lazily, every table after
them together with the per-date counters of the batch audit.  Applying a run of dates at once
gives the same tables as applying them one at a time in date order:

* staging masters keep, per natural key, the kept row of the latest batch (an upsert);
* the sales ledger keeps the first valid line per numeric ``sales_id`` (first write wins);
* type-2 dimensions open a version at every change between consecutive kept rows of a key;
* each new fact line looks up the versions that were valid on its date when its batch applied.

The same function serves the daily job (one date on top of the stored state), the catch-up job
and the read-only reporting queries (every date on an empty warehouse).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import CUSTOMER, FEEDS, PRODUCT, SALES, STORE, Feed
from tallyhouse.operators import dedup, keys, scd2
from tallyhouse.operators.lookup import DEFAULT_SIZING, JoinSizing, few, lookup
from tallyhouse.operators.quarantine import REASON
from tallyhouse.plans import dimensions as dims
from tallyhouse.plans import staging
from tallyhouse.session import together

MASTER_FEEDS: tuple[Feed, ...] = (STORE, PRODUCT, CUSTOMER)
Materialize = Callable[[str, DataFrame], DataFrame]
FACT_COLUMNS = ("sales_id", "order_id", "date_key", "customer_key", "customer_id",
                "customer_valid_from", "product_key", "product_code", "product_valid_from",
                "store_key", "store_id", "sales_channel", "quantity", "gross_amount",
                "discount_amount", "tax_amount", "net_amount", "payment_mode", "order_status",
                "return_reason", "return_reason_dq_flag")
COUNTER_COLUMNS = ("store_rows_upserted", "product_rows_upserted", "customer_rows_upserted",
                   "sales_rows_appended", "dim_customer_closed", "dim_customer_inserted",
                   "dim_product_closed", "dim_product_inserted", "fact_rows_appended")


@dataclass
class Warehouse:
    """Every stored table of the warehouse; bookkeeping columns ride along with the public ones.

    stage_*: snapshots with ``updated_batch``; stage_sales: the ledger with ``batch_date``;
    dim_store: with ``first_batch``; dim_product/dim_customer: with ``opened_batch`` and
    ``closed_batch``; fact_sales: with the ``batch_date`` that appended each line.
    """

    stage_store: DataFrame
    stage_product: DataFrame
    stage_customer: DataFrame
    stage_sales: DataFrame
    dim_store: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    fact_sales: DataFrame

    def stage(self, feed: str) -> DataFrame:
        return getattr(self, f"stage_{feed}")

    def tables(self) -> dict[str, DataFrame]:
        return {k: getattr(self, k) for k in self.__dataclass_fields__}


@dataclass
class BatchRun:
    """The outcome of applying a run of batch dates."""

    warehouse: Warehouse
    rejects: dict[str, DataFrame]       # reject rows of the run, per feed
    new_sales: DataFrame                # ledger lines the run appended
    new_facts: DataFrame                # fact lines the run appended
    dim_deltas: dict[str, DataFrame]    # new versions / keys per dimension
    counters: DataFrame                 # one row per batch date with landed rows
    ignored_sales: DataFrame            # valid lines ignored because their id was already staged
    late_changes: dict[str, DataFrame]  # product and customer rows set aside, if batches are out of order
    staged: dict[str, Staged]           # each feed after the staging rules
    cached: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


@dataclass(frozen=True)
class Settings:
    calendar_first: dt.date = dims.CALENDAR_FIRST
    calendar_last: dt.date = dims.CALENDAR_LAST
    sizing: JoinSizing = DEFAULT_SIZING


def _persist(df: DataFrame, cached: list[DataFrame]) -> DataFrame:
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.append(out)
    return out


def _mark_master(feed: Feed, landed: DataFrame, m: Materialize) -> DataFrame:
    """Landed rows with ``reject_reason`` (rules and in-batch duplicates) and ``is_first``.

    The classified rows feed three branches (valid rows, winners, rejects), so they are
    materialised once rather than having the rules evaluated per branch.
    """
    cls = m(f"classified_{feed.name}", staging.classify_rows(feed, landed))
    valid = cls.where(F.col(REASON).isNull())
    marked = dedup.mark_first(valid, ["batch_date", feed.key], staging.dedup_order(feed))
    marked = marked.withColumn(REASON, F.when(~F.col("is_first"),
                                              F.lit(staging.DUPLICATE_REASON[feed.name])))
    rejected = cls.where(F.col(REASON).isNotNull()).withColumn("is_first", F.lit(False))
    return marked.unionByName(rejected)


def _upsert(prior: DataFrame | None, kept: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Latest kept row per key over the run, replacing the prior row of that key whole.

    A prior row that a newer batch has staged stays.
    """
    latest = (kept.groupBy(key)
                  .agg(F.max_by(F.struct(*[F.col(c) for c in kept.columns]), F.col("batch_date"))
                       .alias("_r"))
                  .select("_r.*")
                  .withColumnRenamed("batch_date", "updated_batch")
                  .select(*columns))
    if prior is None:
        return latest
    newer = prior.select(key, F.col("updated_batch").alias("_staged"))
    latest = (latest.join(newer, key, "left")
                    .where(F.col("_staged").isNull() | (F.col("_staged") <= F.col("updated_batch")))
                    .select(*columns))
    return prior.select(*columns).join(latest.select(key), key, "left_anti").unionByName(latest)


TRACKED = {"product": dims.PRODUCT_TRACKED, "customer": dims.CUSTOMER_TRACKED}


def _late(kept: DataFrame, prior: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """``kept`` with ``_late``: whether a batch at least as new has already staged the key differently.

    Such a row's version would have to be slipped into a history that facts already refer to.
    """
    attributes = F.struct(*[F.col(c) for c in tracked])
    staged = prior.select(key, F.col("updated_batch").alias("_staged"), attributes.alias("_attributes"))
    differs = (F.col("batch_date") <= F.col("_staged")) & ~attributes.eqNullSafe(F.col("_attributes"))
    return (kept.join(staged, key, "left").withColumn("_late", F.coalesce(differs, F.lit(False)))
                .drop("_staged", "_attributes"))


@dataclass
class Staged:
    """One feed's rows after the staging rules."""

    marked: DataFrame                # every landed row with its reject reason, if any
    kept: DataFrame                  # typed rows that the run stages
    table: DataFrame                 # the staged table after the run
    late: DataFrame | None = None    # typed rows set aside because a newer batch came first


def stage_master(feed: Feed, landed: DataFrame, prior: DataFrame | None, m: Materialize,
                 out_of_order: bool = False) -> Staged:
    """Stage one master feed on top of ``prior``, its staged table before the run."""
    marked = m(f"marked_{feed.name}", _mark_master(feed, landed, m))
    kept, late = staging.typed(feed, marked.where("is_first")), None
    if out_of_order and prior is not None and feed.name in TRACKED:
        judged = m(f"judged_{feed.name}", _late(kept, prior, feed.key, TRACKED[feed.name]))
        kept, late = judged.where("NOT _late").drop("_late"), judged.where("_late").drop("_late")
    table = m(f"stage_{feed.name}", _upsert(prior, kept, feed.key, staging.STAGE_COLUMNS[feed.name]))
    return Staged(marked, kept, table, late)


def stage_sales(landed: DataFrame, prior: DataFrame | None, m: Materialize,
                sizing: JoinSizing = DEFAULT_SIZING) -> Staged:
    """Stage the sales lines that ``prior``, the ledger before the run, doesn't hold."""
    marked = _classify_sales(landed, prior, m, sizing)
    new = m("stage_sales", staging.typed(SALES, marked.where(F.col("status") == "staged")))
    return Staged(marked, new, new if prior is None else prior.unionByName(new))


def feed_rejects(feed: Feed, staged: Staged) -> DataFrame:
    """The rows of one feed that staging rejected, with their reasons."""
    rejected = F.col("status") == "rejected" if feed is SALES else F.col(REASON).isNotNull()
    return staging.reject_projection(feed, staged.marked.where(rejected))


def ignored_lines(sales: Staged) -> DataFrame:
    """Valid sales lines that staging left out because an earlier batch had their id."""
    return (sales.marked.where(F.col("status") == "ignored")
                 .select("batch_date", "source_file", "line_no", F.col("_sid").alias("sales_id")))


def _max_key(prior: DataFrame | None, key: str) -> int:
    if prior is None:
        return 0
    top = prior.agg(F.max(key)).first()[0]
    return max(0, int(top or 0))


def _dim_store(spark: SparkSession, prior: DataFrame | None, snapshot: DataFrame,
               kept: DataFrame, m: Materialize) -> tuple[DataFrame, DataFrame]:
    """Type-1 store dimension and its new keys: attributes overwritten, keys never change."""
    firsts = kept.groupBy("store_id").agg(F.min("batch_date").alias("first_batch"))
    if prior is not None:
        known = prior.where(F.col("store_key") > 0).select("store_id", "store_key", "first_batch")
        firsts = firsts.join(known.select("store_id"), "store_id", "left_anti")
    new_keys = m("store_keys", keys.assign_sequence(firsts, ["first_batch", "store_id"], "store_key",
                                                    start=_max_key(prior, "store_key"),
                                                    freeze=lambda df: m("store_keys_ranked", df)))
    all_keys = new_keys if prior is None else known.unionByName(new_keys.select(*known.columns))
    dim = snapshot.join(all_keys, "store_id").select(*dims.DIM_STORE_COLUMNS, "first_batch")
    unknown = dims.unknown_member(spark, dim.schema, dims.unknown_values("store"))
    return m("dim_store", dim.unionByName(unknown)), new_keys


def _dim_history(spark: SparkSession, name: str, prior: DataFrame | None, kept: DataFrame,
                 key: str, surrogate: str, tracked: Sequence[str], initial_from: str,
                 initial_date: dt.date | None, columns: Sequence[str],
                 m: Materialize) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(dimension after the run, versions opened, prior versions closed)."""
    real = None if prior is None else prior.where(F.col(surrogate) > 0)
    current = None if real is None else real.where("is_current").select(key, *tracked)
    opened, closings = scd2.versions(kept.select(key, "batch_date", *tracked), key, tracked,
                                     current, initial_date, initial_from)
    closings = m(f"dim_{name}_closings", closings)
    full_cols = [*columns, *scd2.BATCH_COLUMNS]
    opened = m(f"dim_{name}_opened",
               keys.assign_sequence(opened, ["opened_batch", key], surrogate,
                                    start=_max_key(real, surrogate),
                                    freeze=lambda df: m(f"dim_{name}_ranked", df))
               .select(*full_cols))
    dim = scd2.merge(None if real is None else real.select(*full_cols), opened, closings, key,
                     surrogate)
    unknown = dims.unknown_member(spark, dim.schema, dims.unknown_values(name))
    return m(f"dim_{name}", dim.unionByName(unknown)), opened, closings


def fact_lines(sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
           dim_store: DataFrame, settings: Settings) -> DataFrame:
    """Fact lines for staged sales dated inside the calendar, keyed as of their own batch."""
    day = F.to_date(F.col("transaction_ts"))
    f = (sales.withColumn("_day", day)
              .where(F.col("_day").between(F.lit(settings.calendar_first), F.lit(settings.calendar_last))))

    def as_of(ff: DataFrame, dd: DataFrame):
        visible_to = F.when(dd["_cb"] <= ff["batch_date"], dd["_vt"]).otherwise(F.lit(scd2.OPEN_END))
        return ((dd["_ob"] <= ff["batch_date"]) & (dd["_vf"] <= ff["_day"])
                & (ff["_day"] <= visible_to))

    def versions(dim: DataFrame, key: str, natural: str, prefix: str) -> DataFrame:
        return dim.where(F.col(key) > 0).select(
            F.col(natural), F.col(key).alias(f"{prefix}_key_m"),
            F.col(natural).alias(f"{prefix}_id_m"), F.col("valid_from").alias(f"{prefix}_vf_m"),
            F.col("valid_from").alias("_vf"), F.col("valid_to").alias("_vt"),
            F.col("opened_batch").alias("_ob"), F.col("closed_batch").alias("_cb"))

    ident = ["sales_id"]
    cust = versions(dim_customer, "customer_key", "customer_id", "c")
    f = lookup(f, cust, "customer_id", "customer_id", as_of,
               ["c_key_m", "c_id_m", "c_vf_m", "_vf", "_vt", "_ob", "_cb"], ident, settings.sizing)
    f = f.drop("_vf", "_vt", "_ob", "_cb")
    prod = versions(dim_product, "product_key", "product_code", "p")
    f = lookup(f, prod, "product_code", "product_code", as_of,
               ["p_key_m", "p_id_m", "p_vf_m", "_vf", "_vt", "_ob", "_cb"], ident, settings.sizing)
    f = f.drop("_vf", "_vt", "_ob", "_cb")
    stores = dim_store.where(F.col("store_key") > 0).select(
        "store_id", F.col("store_key").alias("s_key_m"), F.col("store_id").alias("s_id_m"),
        F.col("first_batch").alias("_fb"))
    f = lookup(f, stores, "store_id", "store_id",
               lambda ff, dd: dd["_fb"] <= ff["batch_date"],
               ["s_key_m", "s_id_m", "_fb"], ident, settings.sizing).drop("_fb")

    unknown = F.lit(dims.UNKNOWN_ID)
    return f.select(
        "sales_id", "order_id",
        (F.year("_day") * 10000 + F.month("_day") * 100 + F.dayofmonth("_day")).cast("int").alias("date_key"),
        F.coalesce(F.col("c_key_m"), F.lit(-1).cast("bigint")).alias("customer_key"),
        F.coalesce(F.col("c_id_m"), unknown).alias("customer_id"),
        F.col("c_vf_m").alias("customer_valid_from"),
        F.coalesce(F.col("p_key_m"), F.lit(-1).cast("bigint")).alias("product_key"),
        F.coalesce(F.col("p_id_m"), unknown).alias("product_code"),
        F.col("p_vf_m").alias("product_valid_from"),
        F.coalesce(F.col("s_key_m"), F.lit(-1).cast("bigint")).alias("store_key"),
        F.coalesce(F.col("s_id_m"), unknown).alias("store_id"),
        "sales_channel", "quantity", "gross_amount", "discount_amount", "tax_amount",
        "net_amount", "payment_mode", "order_status", "return_reason", "return_reason_dq_flag",
        "batch_date")


def already_staged(lines: DataFrame, ledger: DataFrame, sizing: JoinSizing = DEFAULT_SIZING) -> DataFrame:
    """The ids (``_sid``) of ``lines`` that ``ledger`` holds, found without moving the ledger.

    Only row groups of the ledger that reach into the batch's range of ids are read: few, as ids grow with
    time.  The batch's ids are sent to them, unless they number more than may be broadcast.
    """
    n, low, high = lines.agg(F.count("*"), F.min("_sid"), F.max("_sid")).first()
    near = ledger.where(F.col("sales_id").between(low, high)).select(F.col("sales_id").alias("_sid"))
    return near.join(F.broadcast(lines.select("_sid")), "_sid", "left_semi") if n <= sizing.broadcast_rows else near


def _classify_sales(landed: DataFrame, prior_sales: DataFrame | None, m: Materialize,
                    sizing: JoinSizing) -> DataFrame:
    """Sales lines with ``reject_reason`` and ``status``: staged, ignored, rejected.

    A valid line is ignored when an earlier batch staged its numeric id.  Among the remaining valid
    lines of an id, the earliest batch stages the smallest line (by the text columns, then the
    line's identity); its other lines are in-batch duplicates and later batches' lines are ignored.

    Few ids come more than once.  They are found from the ids alone, and only their lines are moved and
    compared; all other lines stay where they are.
    """
    cls = m("classified_sales",
            staging.classify_rows(SALES, landed).withColumn("_sid", staging.dedup_group(SALES)))
    valid = cls.where(F.col(REASON).isNull())
    sent = valid.groupBy("_sid").agg(F.count("*").alias("_n"))
    if prior_sales is not None:
        seen = already_staged(valid, prior_sales, sizing).withColumn("_seen", F.lit(True))
        sent = sent.join(seen, "_sid", "left")
    else:
        sent = sent.withColumn("_seen", F.lit(None).cast("boolean"))
    sent = sent.withColumn("_seen", F.coalesce("_seen", F.lit(False)))
    again = few(m("resent_sales_ids", sent.where("_n > 1 OR _seen").drop("_n")), sizing)
    once = valid.join(again, "_sid", "left_anti").withColumn("status", F.lit("staged"))

    resent = m("resent_sales", valid.join(again, "_sid"))
    w = dedup.winners(resent.where("NOT _seen"), ["_sid"], [F.col(c) for c in SALES.columns], extra=["batch_date"])
    is_winner = ((F.col("source_file") == F.col("win_source_file"))
                 & (F.col("line_no") == F.col("win_line_no")))
    status = (F.when(F.col("_seen"), "ignored")
               .when(F.col("batch_date") > F.col("win_batch_date"), "ignored")
               .when(is_winner, "staged")
               .otherwise("rejected"))
    judged = (resent.join(w, "_sid", "left").withColumn("status", status)
                    .withColumn(REASON, F.when(F.col("status") == "rejected",
                                               F.lit(staging.DUPLICATE_REASON["sales"])))
                    .drop("_seen", "win_source_file", "win_line_no", "win_batch_date"))
    rejected = cls.where(F.col(REASON).isNotNull()).withColumn("status", F.lit("rejected"))
    return once.unionByName(m("marked_sales", judged)).unionByName(rejected)


class Persisting:
    """Materialises intermediates by caching them (for read-only builds in one session)."""

    def __init__(self) -> None:
        self.cached: list[DataFrame] = []

    def __call__(self, name: str, df: DataFrame) -> DataFrame:
        return _persist(df, self.cached)


def apply_batches(spark: SparkSession, landed: dict[str, DataFrame], prior: Warehouse | None,
                  dates: Sequence[dt.date], settings: Settings = Settings(),
                  materialize: Materialize | None = None, out_of_order: bool = False,
                  staged: dict[str, Staged] | None = None) -> BatchRun:
    """Apply the landed rows of one or more batch dates to ``prior`` (``None``: empty warehouse).

    ``landed`` maps feed name to landed text rows (see ``sources.landing.land``), already limited
    to ``dates``, the dates of this run that have accepted files.  With an empty warehouse, the
    earliest date of the run is the initial full load, whose first versions start at the
    onboarding or launch date.

    ``materialize(name, df)`` fixes each intermediate result before later steps read it: the
    default caches it; the daily job writes it to the warehouse folder and reads it back, which
    also keeps every later plan short.  Names that are tables of the warehouse (``stage_store``,
    ``dim_customer``, ``stage_sales`` for new ledger lines, ``fact_sales`` for new facts …) are
    the tables themselves.

    ``out_of_order`` says that ``prior`` holds batches as new as these: a change of a product or
    customer that comes after a newer one is then set aside, so that it holds up nothing else, and late
    sales lines are appended like any other.  ``staged`` has feeds that were staged before this call.
    """
    persisting = Persisting()
    m = materialize or persisting
    initial_date = min(dates) if prior is None and dates else None
    ready = dict(staged or {})

    def stage(feed: Feed) -> Staged:
        before = None if prior is None else prior.stage(feed.name)
        if feed.name not in ready:
            ready[feed.name] = (stage_sales(landed["sales"], before, m, settings.sizing) if feed is SALES
                                else stage_master(feed, landed[feed.name], before, m, out_of_order))
        return ready[feed.name]

    def store() -> tuple[DataFrame, DataFrame]:
        done = stage(STORE)
        return _dim_store(spark, None if prior is None else prior.dim_store, done.table, done.kept, m)

    def history(feed: Feed, surrogate: str, initial_from: str, columns: Sequence[str]) -> tuple:
        return _dim_history(spark, feed.name, None if prior is None else getattr(prior, f"dim_{feed.name}"),
                            stage(feed).kept, feed.key, surrogate, TRACKED[feed.name], initial_from,
                            initial_date, columns, m)

    done = together({
        "sales": partial(stage, SALES), "store": store,
        "product": partial(history, PRODUCT, "product_key", "launch_date", dims.DIM_PRODUCT_COLUMNS),
        "customer": partial(history, CUSTOMER, "customer_key", "onboard_date", dims.DIM_CUSTOMER_COLUMNS)})
    new_sales, kept = ready["sales"].kept, {f.name: ready[f.name].kept for f in MASTER_FEEDS}
    dim_store, new_store_keys = done["store"]
    (dim_product, p_open, p_close), (dim_customer, c_open, c_close) = done["product"], done["customer"]

    new_facts = m("fact_sales", fact_lines(new_sales, dim_customer, dim_product, dim_store, settings))
    fact_sales = new_facts if prior is None else prior.fact_sales.unionByName(new_facts)

    warehouse = Warehouse(
        **{f"stage_{name}": feed.table for name, feed in ready.items()},
        dim_store=dim_store, dim_product=dim_product, dim_customer=dim_customer,
        fact_sales=fact_sales)

    rejects = {name: feed_rejects(FEEDS[name], feed) for name, feed in ready.items()}

    counters = _counters(spark, dates, kept, new_sales, new_facts,
                         {"product": (p_open, p_close), "customer": (c_open, c_close)})
    return BatchRun(warehouse=warehouse, rejects=rejects, new_sales=new_sales,
                    new_facts=new_facts,
                    dim_deltas={"store": new_store_keys, "product": p_open, "customer": c_open},
                    counters=counters, ignored_sales=ignored_lines(ready["sales"]), cached=persisting.cached,
                    late_changes={name: feed.late for name, feed in ready.items() if feed.late is not None},
                    staged=ready)


def _counters(spark: SparkSession, dates: Sequence[dt.date], kept: dict[str, DataFrame],
              new_sales: DataFrame, new_facts: DataFrame,
              history: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per batch date of the run: the nine audit counters (0 where nothing happened).

    Every source contributes (counter, date) tags to one union, counted in a single aggregation
    and pivoted over the nine counter names: one job instead of nine joined aggregates.
    """
    def tag(df: DataFrame, date_col: str, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("counter"), F.col(date_col).alias("batch_date"))

    parts = [
        tag(kept["store"], "batch_date", "store_rows_upserted"),
        tag(kept["product"], "batch_date", "product_rows_upserted"),
        tag(kept["customer"], "batch_date", "customer_rows_upserted"),
        tag(new_sales, "batch_date", "sales_rows_appended"),
        tag(new_facts, "batch_date", "fact_rows_appended"),
    ]
    for name, (opened, closings) in history.items():
        parts.append(tag(closings, "closed_batch", f"dim_{name}_closed"))
        parts.append(tag(opened.where(F.col("closed_batch").isNotNull()), "closed_batch",
                         f"dim_{name}_closed"))
        parts.append(tag(opened, "opened_batch", f"dim_{name}_inserted"))
    tags = parts[0]
    for p in parts[1:]:
        tags = tags.unionByName(p)
    counts = (tags.groupBy("batch_date").pivot("counter", list(COUNTER_COLUMNS)).count())
    run_dates = spark.createDataFrame([(d,) for d in dates], "batch_date date")
    return (run_dates.join(counts, "batch_date", "left")
            .select("batch_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in COUNTER_COLUMNS]))
