"""Distinct outlets of any date range, from one stored sketch per distributor and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.periods import DateWindow, whole_month
from salesmart.operators.staging import build_staging, reportable_rows
from salesmart.session import fresh_folder, stored
from salesmart.sinks import OUTLET_REACH, MartStore
from salesmart.sources.tables import SourceTables

RANGE_DAYS = (7, 30, 90, 365)
#: Binary logarithm of a sketch's registers. Estimates are off by 0.8% as a rule, so 5% is six times that.
SKETCH_BITS = 14


def store_reach(src: SourceTables, store: MartStore, win: DateWindow) -> DataFrame:
    """Replaces the sketches of the window's days and leaves all others as they are; returns the stored ones."""
    rows = reportable_rows(build_staging(src, win)).select("distribution_id", "customer_id", "delivery_date")
    sketches = rows.groupBy("distribution_id", "delivery_date").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))
    return store.replace_date_range(sketches, win, OUTLET_REACH)


def outlet_reach(store: MartStore, win: DateWindow, range_days: tuple[int, ...] = RANGE_DAYS) -> DataFrame:
    """Distinct outlets per distributor in the days up to each month's end, read from stored sketches alone.

    Rows without a ``distribution_id`` count the outlets of all distributors together, each once.
    """
    ends = [end for y, m in win.months() if (end := whole_month(y, m).end) <= win.end]
    days = store.read(OUTLET_REACH).where(win.contains("delivery_date"))
    ranges = F.array(*(F.struct(F.lit(end).alias("range_end"), F.lit(n).alias("range_days")) for end in ends for n in range_days))
    kind = "array<struct<range_end: date, range_days: int>>"
    inside = F.filter(ranges.cast(kind), lambda r: F.datediff(r["range_end"], "delivery_date").between(0, r["range_days"] - 1))
    asked = days.select("distribution_id", "customers", F.explode(inside).alias("range")).select("*", "range.*")
    merged = F.hll_union_agg("customers").alias("customers")
    each = stored(asked.groupBy("distribution_id", "range_end", "range_days").agg(merged), "reach")
    together = each.groupBy("range_end", "range_days").agg(merged)
    return each.where("distribution_id IS NOT NULL").unionByName(together, allowMissingColumns=True).select(
        "distribution_id", "range_end", "range_days", F.hll_sketch_estimate("customers").alias("customer_count_approx")
    )


def run_outlet_reach(
    spark: SparkSession, location: str, win_start: date | None = None, win_end: date | None = None, root: str | None = None
) -> DataFrame:
    src = SourceTables(spark, location)
    store, win = MartStore(spark, root or fresh_folder(spark, "reach")), src.window(win_start, win_end)
    store_reach(src, store, win)
    return outlet_reach(store, win)
