"""How outlets and products were classified over time, and what each class sold while it held."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import MONEY_SUM
from salesmart.plans.tracing import settled_batches
from salesmart.session import stored
from salesmart.sinks import DIMENSION_HISTORY, MartStore
from salesmart.sources.tables import SourceTables

#: Stored as the end of periods that are still open.
OPEN = date(9999, 12, 31)
MEMBER = ["dimension", "member_id"]


def current_members(src: SourceTables) -> DataFrame:
    """Every outlet with its channel and every product with its brand."""
    outlets = src.outlets.selectExpr("'outlet' AS dimension", "customer_id AS member_id", "channel AS title")
    return outlets.unionByName(src.products.selectExpr("'product' AS dimension", "product_id AS member_id", "brand AS title"))


def apply_load(store: MartStore, members: DataFrame, loaded_on: date) -> None:
    """Brings the stored history to the state ``members`` (``dimension``, ``member_id``, ``title``) as of ``loaded_on``.

    Members whose title changed get a new period; the old one ends, as do those of members
    that the load lacks. Loads must come in order of date. Only open periods and those
    that end on this date are rewritten, and both are worked out from the state before this
    date, so the same load can be applied again.
    """
    stored_rows = store.read(DIMENSION_HISTORY)
    newest = F.greatest(F.max("valid_from"), F.max(F.when(F.col("valid_to") < F.lit(OPEN), F.col("valid_to"))))
    last = stored_rows.agg(newest).first()[0]
    if last and last > loaded_on:
        raise ValueError(f"the history already holds a load of {last}")
    before = stored_rows.where(F.col("valid_to").isin(loaded_on, OPEN) & (F.col("valid_from") < F.lit(loaded_on)))
    now = members.select(*(F.col(c).alias(f"new_{c}") for c in (*MEMBER, "title")))
    same = " AND ".join(f"{c} <=> new_{c}" for c in (*MEMBER, "title"))
    both = before.join(now, F.expr(same), "full_outer")
    old, new = F.col("dimension").isNotNull(), F.col("new_dimension").isNotNull()
    periods = both.select(
        *(F.coalesce(c, f"new_{c}").alias(c) for c in (*MEMBER, "title")),
        F.when(old, F.col("valid_from")).otherwise(F.lit(loaded_on)).alias("valid_from"),
        F.when(new, F.lit(OPEN)).otherwise(F.lit(loaded_on)).alias("valid_to"),
    )
    store.replace_dates(stored(periods, "dimension-periods"), [loaded_on, OPEN], DIMENSION_HISTORY)


def sales_by_class(src: SourceTables, store: MartStore) -> DataFrame:
    """Each stored period with the settled net value that was delivered to the outlet, or of the product, while it held.

    A period ends before ``valid_to``, which is NULL while it is open. Sales are summed per
    member and day first, so a large outlet or product meets its few periods with few rows.
    """
    sold = settled_batches(src, "product_id", "net_amount").where("delivery_date IS NOT NULL AND net_amount IS NOT NULL")
    members = F.explode(F.expr("array(struct('outlet' AS dimension, customer_id AS member_id), struct('product' AS dimension, product_id AS member_id))"))
    daily = sold.select("delivery_date", "net_amount", members.alias("member")).groupBy("member.dimension", "member.member_id", "delivery_date")
    daily = daily.agg(F.sum("net_amount").alias("net")).where("member_id IS NOT NULL")
    periods = store.read(DIMENSION_HISTORY)
    held = [periods[c] == daily[c] for c in MEMBER] + [daily["delivery_date"] >= periods["valid_from"], daily["delivery_date"] < periods["valid_to"]]
    columns = [periods[c] for c in (*MEMBER, "title", "valid_from", "valid_to")]
    net = F.coalesce(F.sum("net"), F.lit(0)).cast(MONEY_SUM).alias("net_amount")
    summed = periods.join(daily, held, "left").groupBy(*columns).agg(net)
    return summed.withColumn("valid_to", F.nullif("valid_to", F.lit(OPEN)))
