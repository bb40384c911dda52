"""Repairs quarantined sales lines whose faults are only a matter of notation, and loads them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.batch.job import DailyJob
from tallyhouse.feeds import SALES
from tallyhouse.functions import casts
from tallyhouse.operators.lookup import few
from tallyhouse.operators.quarantine import REASON
from tallyhouse.plans import staging
from tallyhouse.plans.warehouse import already_staged, fact_lines
from tallyhouse.session import settle

OUTCOMES = "sales_reject_outcomes"
PLACE = ("source_file", "line_no")
AMOUNTS = ("gross_amount", "discount_amount", "tax_amount", "net_amount")
GROUPED = r"^[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?\z"   # 1,234.50 but not 12,50
DAY_FIRST = r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"
DAY_ALONE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})\z"


def repaired(column: str) -> Column:
    """The text of a validated sales column without faults of notation; NULL if nothing is left."""
    value = F.nullif(F.btrim(F.col(column), F.lit(" \t\r\n")), F.lit(""))
    if column in AMOUNTS:
        return F.when(value.rlike(GROUPED), F.replace(value, F.lit(","), F.lit(""))).otherwise(value)
    if column == "transaction_ts":
        return F.regexp_replace(F.regexp_replace(value, DAY_FIRST, "$3-$2-$1 $4:00"), DAY_ALONE, "$1 00:00:00")
    return value


def replay_rejects(job: DailyJob) -> DataFrame:
    """Judge every quarantined sales line again after repair, and load those that are valid and new.

    A line is ``rejected`` if it still breaks a rule, ``already_staged`` if the ledger or an earlier repaired
    line has its id, else ``loaded``: then it joins the ledger and, if dated inside the calendar, the fact.
    Quarantined rows stay as delivered; the table ``sales_reject_outcomes`` tells what became of each.  A line
    that was loaded keeps that outcome, so a second replay loads nothing.  Returns that table.
    """
    store, state = job.store, job.store.read_state()
    if state is None:
        raise RuntimeError("the warehouse holds no committed batch")
    rejects = store.read_committed("sales_rejects").select(*PLACE).distinct()
    earlier = store.read_committed(OUTCOMES)
    if earlier is not None:
        loaded = earlier.where("outcome = 'loaded'").join(state.stage_sales, "sales_id", "left_semi")
        rejects = rejects.join(loaded, [*PLACE], "left_anti")
    rejects = few(settle(rejects, "rejects"), job.settings.sizing)

    lines = store.read_committed("raw_sales").join(rejects, [*PLACE], "left_semi").dropDuplicates(PLACE)
    lines = lines.withColumns({c: repaired(c) for c in staging.SALES_REJECT_COLUMNS.values()})
    judged = settle(staging.classify_rows(SALES, lines).withColumn("_id", staging.dedup_group(SALES)), "repaired-rejects")

    valid = judged.where(F.col(REASON).isNull())
    known = already_staged(valid.withColumnRenamed("_id", "_sid"), state.stage_sales,
                           job.settings.sizing).withColumnRenamed("_sid", "_id")
    first = (valid.join(known, "_id", "left_anti").groupBy("_id")
                  .agg(F.min(F.struct("batch_date", *PLACE)).alias("_first")).select("_first.*", F.lit(True).alias("_new")))
    typed = staging.typed(SALES, valid, PLACE).join(first, ["batch_date", *PLACE], "left")
    typed = settle(typed.withColumn("outcome", F.when(F.col("_new"), "loaded").otherwise("already_staged")), "judged-rejects")
    new = typed.where("outcome = 'loaded'").select(*staging.STAGE_COLUMNS["sales"])
    facts = fact_lines(new, state.dim_customer, state.dim_product, state.dim_store, job.settings)

    values = ("sales_id", "transaction_ts", "net_amount")
    failed = judged.where(F.col(REASON).isNotNull()).select(
        "batch_date", *PLACE, F.lit("rejected").alias("outcome"), REASON,
        *[F.lit(None).cast(typed.schema[c].dataType).alias(c) for c in values])
    passed = typed.select("batch_date", *PLACE, "outcome", F.lit(None).cast("string").alias(REASON), *values)
    store.replace({"stage_sales": ([], new), "fact_sales": ([], facts),
                   OUTCOMES: store.exchanged(OUTCOMES, judged.select(*PLACE), failed.unionByName(passed))}, job.clock())
    job._renew_views()
    return store.read_committed(OUTCOMES)
