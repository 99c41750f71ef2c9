"""Planning jobs: next month's demand per product and distributor, and sales-team incentives.

Both work on monthly series keyed by a fixed dimension (product × distributor, order
booker), so per-series windows hold at most one row per month of history.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import MONEY_SUM, is_settled
from salesmart.functions.periods import DateWindow
from salesmart.operators.staging import build_staging, reportable_rows
from salesmart.plans.documents import sold_batches
from salesmart.session import stored
from salesmart.sources.tables import SourceTables


def _month_index():
    return F.year("delivery_date") * 12 + F.month("delivery_date") - 1


def monthly_pieces(src: SourceTables, win: DateWindow) -> DataFrame:
    """Delivered pieces of settled sales per product, distributor and month index ``m``.

    Months without sales inside a series' span are filled with 0, so the trend sees
    them; unknown products and distributors are left out.
    """
    b = sold_batches(src, win)
    settled = src.invoice_headers.where(is_settled()).select("invoice_id")
    b = b.join(settled, "invoice_id", "left_semi")
    b = b.join(src.dimension("products").select("product_id"), "product_id", "left_semi")
    b = b.join(src.dimension("distributions").select("distribution_id"), "distribution_id", "left_semi")
    per = b.groupBy("product_id", "distribution_id", _month_index().alias("m")).agg(
        F.coalesce(F.sum("pieces_delivered"), F.lit(0)).cast("bigint").alias("pieces")
    )
    per = stored(per, "monthly-pieces")
    span = per.groupBy("product_id", "distribution_id").agg(F.min("m").alias("lo"))
    end = per.agg(F.max("m")).first()[0]
    if end is None:
        return per
    spine = span.select("product_id", "distribution_id", F.explode(F.sequence("lo", F.lit(end))).alias("m"))
    return spine.join(per, ["product_id", "distribution_id", "m"], "left").select(
        "product_id", "distribution_id", "m", F.coalesce("pieces", F.lit(0)).cast("bigint").alias("pieces")
    )


def forecast_next_month(series: DataFrame, keys: list[str], fade: float = 0.8) -> DataFrame:
    """Weighted linear trend over each series' whole history, one step ahead.

    A month weighs ``fade`` times the month after it. With a single month of history the
    forecast is that month; forecasts are never negative. ``series`` has ``keys``, month
    index ``m`` and ``pieces``.
    """
    end = series.agg(F.max("m")).first()[0]
    if end is None:
        return series.select(*keys).limit(0)
    x, y = F.col("m") - F.lit(float(end + 1)), F.col("pieces").cast("double")
    w = F.pow(F.lit(fade), -x)
    sums = {"w": w, "wx": w * x, "wy": w * y, "wxx": w * x * x, "wxy": w * x * y}
    fit = series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("history_months"),
        F.avg(y).alias("mean_pieces"),
        F.max_by("pieces", "m").alias("last_month_pieces"),
        *(F.sum(v).alias(f"_{k}") for k, v in sums.items()),
    )
    several = F.col("history_months") > 1
    trend = F.when(several, F.expr("(_w * _wxy - _wx * _wy) / (_w * _wxx - _wx * _wx)")).otherwise(F.lit(0.0))
    fit = fit.withColumn("trend_per_month", trend)
    return fit.select(
        *keys,
        F.lit((end + 1) // 12).cast("int").alias("forecast_year"),
        F.lit((end + 1) % 12 + 1).cast("int").alias("forecast_month"),
        F.col("history_months").cast("int"),
        F.col("last_month_pieces").cast("bigint"),
        "mean_pieces",
        "trend_per_month",
        F.greatest(F.expr("(_wy - trend_per_month * _wx) / _w"), F.lit(0.0)).alias("forecast_pieces"),
    )


def demand_forecast_sku(src: SourceTables, win: DateWindow) -> DataFrame:
    """Pieces per product and distributor in the month after the last complete one of ``win``."""
    last_day = (win.end + timedelta(days=1)).day == 1
    complete = win if last_day else DateWindow(win.start, win.end.replace(day=1) - timedelta(days=1))
    return forecast_next_month(monthly_pieces(src, complete), ["product_id", "distribution_id"])


def incentive_calculation(src: SourceTables, win: DateWindow) -> DataFrame:
    """Monthly incentive per order booker: net sales after returns against the month's targets.

    A booker's targets for a month add up. The payout rate is that of the highest slab
    whose achievement is reached; slabs without one are drafts and pay nothing. Without a
    target above 0 there is no achievement and no incentive.
    """
    month = F.trunc("delivery_date", "month").alias("month")
    none = F.lit(None).cast(MONEY_SUM)
    sales = reportable_rows(build_staging(src, win)).select("order_booker_id", month, "net_amount", none.alias("target_amount"))
    first_day = F.trunc("target_month", "month")
    months = DateWindow(win.start.replace(day=1), win.end)
    targets = src.incentive_targets.where(months.contains(first_day)).select(
        "order_booker_id", first_day.alias("month"), none.alias("net_amount"), "target_amount"
    )
    per = sales.union(targets).groupBy("order_booker_id", "month").agg(
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast(MONEY_SUM).alias("net_sales"),
        F.sum("target_amount").cast(MONEY_SUM).alias("target"),
    )
    per = per.join(src.order_bookers.select("order_booker_id", "booker_name"), "order_booker_id")
    slabs = src.incentive_slabs.where("min_achievement IS NOT NULL AND payout_rate IS NOT NULL")
    steps = slabs.agg(F.sort_array(F.collect_list(F.struct("min_achievement", "payout_rate")))).scalar()
    achievement = F.when(F.col("target") > 0, F.col("net_sales").cast("double") / F.col("target").cast("double"))
    out = per.withColumns({"achievement": achievement, "steps": steps})
    rate = F.expr("coalesce(try_element_at(filter(steps, s -> s.min_achievement <= achievement), -1).payout_rate, 0)")
    return out.withColumn("incentive_rate", rate).select(
        "order_booker_id",
        "booker_name",
        F.year("month").alias("year"),
        F.month("month").alias("month"),
        "net_sales",
        "target",
        "achievement",
        "incentive_rate",
        F.greatest(F.col("net_sales") * F.col("incentive_rate"), F.lit(0)).cast(MONEY_SUM).alias("incentive"),
    )


def run_demand_forecast_sku(
    spark: SparkSession, location: str, win_start: date | None = None, win_end: date | None = None
) -> DataFrame:
    src = SourceTables(spark, location)
    return demand_forecast_sku(src, src.window(win_start, win_end))


def run_incentive_calculation(
    spark: SparkSession, location: str, win_start: date | None = None, win_end: date | None = None
) -> DataFrame:
    src = SourceTables(spark, location)
    return incentive_calculation(src, src.window(win_start, win_end))
