"""Analyses of customers and baskets over the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import SALES
from tallyhouse.functions import text
from tallyhouse.functions.casts import round_half_up
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookup import DEFAULT_SIZING, JoinSizing, few, lookup
from tallyhouse.plans import staging

TEN_DIGITS = r"^[0-9]{10}\z"


def single_customer_view(stage_customer: DataFrame, sizing: JoinSizing = DEFAULT_SIZING) -> DataFrame:
    """The person behind each customer id: ``person_id``, the smallest of the person's ids, and how many.

    Two ids belong to one person if they share an identity number, a well-formed email or a phone of
    ten digits, directly or through other ids. Each shared value links its ids to the smallest of them,
    so a value that many ids share gives one link an id, not one a pair.
    """
    usable = {"kyc_number": F.col("kyc_number").isNotNull(), "email": text.matches("email", text.EMAIL),
              "phone": text.matches("phone", TEN_DIGITS)}
    links = None
    for column, condition in usable.items():
        rows = stage_customer.where(condition).select("customer_id", F.col(column).alias("value"))
        shared = (rows.groupBy("value").agg(F.min("customer_id").alias("first"), F.count("*").alias("n"))
                      .where("n > 1"))
        found = lookup(rows, shared, "value", "value", None, ["first"], ["customer_id"], sizing)
        found = found.where("first != customer_id").select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
        links = found if links is None else links.unionByName(found)
    members = connected_components(links)
    sizes = members.groupBy("root").agg((F.count("*") + 1).alias("ids"))
    persons = (lookup(members, sizes, "root", "root", None, ["ids"], ["node"], sizing)
               .unionByName(sizes.select(F.col("root").alias("node"), "root", "ids"))
               .withColumnRenamed("node", "customer_id"))
    return (stage_customer.select("customer_id").join(persons, "customer_id", "left")
            .select("customer_id", F.coalesce("root", "customer_id").alias("person_id"),
                    F.coalesce("ids", F.lit(1)).cast("bigint").alias("ids")))


def product_affinity(fact: DataFrame) -> DataFrame:
    """Pairs of products found together in an order, and how much more often than by chance.

    A product counts once an order, over all its versions. ``lift`` is 1 where two products meet as
    often as independent ones would. Orders of a single product take no part in the join.
    """
    items = (fact.where((F.col("product_key") != -1) & F.col("order_id").isNotNull())
                 .select("order_id", "product_code").distinct())
    orders = items.agg(F.count_distinct("order_id").cast("double")).scalar()
    per_product = items.groupBy("product_code").agg(F.count("*").alias("orders"))
    several = items.groupBy("order_id").count().where("count > 1").select("order_id")
    baskets = items.join(several, "order_id", "left_semi")
    other = baskets.select("order_id", F.col("product_code").alias("product_b"))
    pairs = (baskets.withColumnRenamed("product_code", "product_a").join(other, "order_id")
                    .where("product_a < product_b")
                    .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    for side in ("a", "b"):
        pairs = pairs.join(per_product.select(F.col("product_code").alias(f"product_{side}"),
                                              F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Per month of first purchase, how many customers buy in each month from then on, and for how much.

    The fact is reduced to one row per customer and month before anything else, so the window over a
    customer holds no more rows than the customer has active months.
    """
    day = F.col("date_key")
    month = F.make_date((day / 10000).cast("int"), (day / 100).cast("int") % 100, F.lit(1))
    active = (fact.where("customer_key != -1").groupBy("customer_id", month.alias("month"))
                  .agg(F.sum("net_amount").alias("net"))
                  .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id"))))
    after = F.months_between("month", "cohort_month").cast("int")
    cells = (active.groupBy("cohort_month", after.alias("months_after"))
                   .agg(F.count("*").alias("active_customers"),
                        F.sum("net").cast("decimal(22,2)").alias("total_net_revenue")))
    all_of = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return (cells.withColumn("cohort_customers", all_of)
                 .select("cohort_month", "months_after", "cohort_customers", "active_customers",
                         "total_net_revenue",
                         round_half_up(F.col("active_customers") * 100, F.col("cohort_customers"))
                         .cast("decimal(5,2)").alias("retention_pct")))


def price_change_effect(dim_product: DataFrame, fact: DataFrame, days: int = 28) -> DataFrame:
    """Units and net revenue of a product in the ``days`` before each change of its price and from it on.

    A change is a version with another ``mrp`` than the version opened before it.  The fact is summed per
    product and day first, so a best-selling product brings one row a day into the join.
    """
    opened = Window.partitionBy("product_code").orderBy("opened_batch")
    changes = (dim_product.where("product_key != -1").withColumn("old_mrp", F.lag("mrp").over(opened))
                          .where("old_mrp != mrp")
                          .select("product_code", F.col("valid_from").alias("changed_on"), "old_mrp",
                                  F.col("mrp").alias("new_mrp")))
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    daily = (fact.where("product_key != -1").groupBy(F.col("product_code").alias("sold"), day.alias("day"))
                 .agg(F.sum("quantity").alias("units"), F.sum("net_amount").alias("net_revenue")))
    after = F.datediff("day", "changed_on")
    near = changes.join(daily, (F.col("product_code") == F.col("sold")) & after.between(-days, days - 1), "left")
    sums = []
    for when, inside in (("before", after < 0), ("after", after >= 0)):
        for measure, kind in (("units", "bigint"), ("net_revenue", "decimal(22,2)")):
            total = F.sum(F.when(inside, F.col(measure)))
            sums.append(F.coalesce(total, F.lit(0)).cast(kind).alias(f"{measure}_{when}"))
    return (near.groupBy(*changes.columns).agg(*sums)
                .select(*changes.columns, "units_before", "units_after", "net_revenue_before", "net_revenue_after"))


def resent_sales_changes(marked: DataFrame, ledger: DataFrame) -> DataFrame:
    """Sales lines that staging ignored, as an earlier batch had their id, though they say something else.

    ``marked`` holds the landed lines with their ``status``.  ``changed`` names the columns that differ once
    both lines are typed.
    """
    compared = [c for c in SALES.columns if c != SALES.key]
    place = ["source_file", "line_no"]
    resent = staging.typed(SALES, marked.where("status = 'ignored'"), place)
    ids = few(resent.select("sales_id").distinct())
    first = ledger.join(ids, "sales_id", "left_semi").select("sales_id", *[F.col(c).alias(f"staged_{c}") for c in (*compared, "batch_date")])
    differing = [F.when(~F.col(c).eqNullSafe(F.col(f"staged_{c}")), F.lit(c)) for c in sorted(compared)]
    return (resent.join(first, "sales_id").withColumn("changed", F.array_compact(F.array(*differing)))
                  .where(F.size("changed") > 0)
                  .select(*place, "batch_date", "sales_id", "staged_batch_date", "changed", "staged_net_amount",
                          F.col("net_amount").alias("resent_net_amount")))
