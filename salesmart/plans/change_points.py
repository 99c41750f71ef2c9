"""When a product's monthly volume or price moved to a new level."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.periods import DateWindow, whole_months
from salesmart.plans.tracing import settled_batches
from salesmart.sources.tables import SourceTables


def level_runs(values: list[float]) -> list[tuple[int, int, float]]:
    """Cuts a series where its level changes: first and last place and mean of each run.

    The cut chosen has the least sum of squared distances from the runs' means plus, for each
    run, 2 v ln(n), where v is half the mean squared step between successive values. Of costs
    that agree to nine digits, the fewest runs win, then the earliest cuts.
    """
    x = np.asarray(values, float)
    n = len(x)
    penalty = float(np.mean(np.diff(x) ** 2)) * np.log(n) if n > 1 else 0.0
    centred = x - x.mean()
    sums, squares = (np.append(0, np.cumsum(v)) for v in (centred, centred**2))
    best: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = np.maximum(0, squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start))
        costs = spread + penalty + [b[0] for b in best]
        near = np.flatnonzero(costs <= costs.min() + 1e-9 * max(costs.min(), 1e-9 * squares[-1]))
        cuts = min(((*best[i][1], int(i)) for i in near), key=lambda c: (len(c), c))
        best.append((float(costs[cuts[-1]]), cuts))
    starts = best[n][1]
    return [(a, b - 1, float(x[a:b].mean())) for a, b in zip(starts, [*starts[1:], n])]


def sales_change_points(src: SourceTables, win: DateWindow) -> DataFrame:
    """Runs of months on one level, per product, for pieces sold and for the mean case price.

    Months without sales count as 0 pieces; for prices they are left out. A product's series is
    no longer than the window has months, so one call handles many products at once.
    """
    months = [date(y, m, 1) for y, m in win.months()]
    rows = settled_batches(src, "product_id", "pieces_delivered", "invoice_price_case")
    rows = rows.where(win.contains("delivery_date") & F.col("product_id").isNotNull())
    monthly = rows.groupBy("product_id", F.trunc("delivery_date", "month").alias("month")).agg(
        F.coalesce(F.sum("pieces_delivered"), F.lit(0)).cast("double").alias("pieces"),
        F.round(F.sum("invoice_price_case") / F.count("invoice_price_case"), 4).cast("double").alias("price"),
    )
    series = monthly.groupBy("product_id").agg(F.collect_list(F.struct("month", "pieces", "price")).alias("months"))

    def runs(products: pd.Series) -> pd.Series:
        out = []
        for sold in products:
            pieces, prices = {m: 0.0 for m in months}, {}
            for r in sold:
                pieces[r["month"]] = r["pieces"]
                if r["price"] is not None:
                    prices[r["month"]] = r["price"]
            found = []
            for measure, values in (("pieces", pieces), ("price", prices)):
                at = sorted(values)
                for a, b, level in level_runs([values[m] for m in at]) if at else ():
                    found.append({"measure": measure, "first_month": at[a], "last_month": at[b], "level": level})
            out.append(found)
        return pd.Series(out)

    kind = "array<struct<measure string, first_month date, last_month date, level double>>"
    return series.select("product_id", F.explode(F.pandas_udf(runs, kind)("months")).alias("run")).select("product_id", "run.*")


def run_sales_change_points(
    spark: SparkSession, location: str, win_start: date | None = None, win_end: date | None = None
) -> DataFrame:
    """Over whole months; by default all that have settled deliveries or returns."""
    src = SourceTables(spark, location)
    return sales_change_points(src, whole_months(*src.window(win_start, win_end)))
