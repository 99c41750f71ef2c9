"""Short routes through a van's stops of one delivery day."""

from __future__ import annotations

from datetime import date
from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import is_word
from salesmart.functions.periods import DateWindow
from salesmart.functions.places import EARTH_KM, HAS_PLACE
from salesmart.sources.tables import SourceTables

#: Up to this many stops every order is tried.
TRY_ALL = 8


def apart_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distances between (latitude, longitude) pairs in radians; 0 where a place is NaN."""
    half = np.sin((b - a) / 2) ** 2
    half = half[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * half[..., 1]
    return np.nan_to_num(2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(half, 1))))


@cache
def _orders(n: int) -> np.ndarray:
    """All orders of n stops, each in one direction only."""
    return np.array([p for p in permutations(range(n)) if p[0] <= p[-1]])


def _nearest_next(places: np.ndarray) -> np.ndarray:
    order, left = [0], np.arange(1, len(places))
    while len(left):
        k = int(np.argmin(apart_km(places[order[-1]], places[left])))
        order.append(int(left[k]))
        left = np.delete(left, k)
    return np.array(order)


def _shortened(order: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Reverses runs and moves single stops until neither makes the route shorter.

    A route is open, so it has a NaN place before its first stop and after its last one.
    Memory grows with the number of stops, not with its square.
    """
    places = np.vstack([places, [np.nan, np.nan]])
    unmoved, i, n = 0, 0, len(order)
    while unmoved < n:
        at = places[np.r_[-1, order, -1]]
        legs = apart_km(at[:-1], at[1:])
        turned = legs[i] + legs[i + 1 :] - apart_km(at[i], at[i + 1 : -1]) - apart_km(at[i + 1], at[i + 2 :])
        rest = np.delete(order, i)
        around = places[np.r_[-1, rest, -1]]
        detour = apart_km(around[:-1], at[i + 1]) + apart_km(at[i + 1], around[1:]) - apart_km(around[:-1], around[1:])
        moved = legs[i] + legs[i + 1] - apart_km(at[i], at[i + 2]) - detour
        unmoved += 1
        if max(turned.max(), moved.max()) > 1e-9:
            unmoved = 0
            if turned.max() >= moved.max():
                end = i + int(turned.argmax()) + 1
                order = np.r_[order[:i], order[i:end][::-1], order[end:]]
            else:
                order = np.insert(rest, int(moved.argmax()), order[i])
        i = (i + 1) % n
    return order


def short_route(latitudes: list[float], longitudes: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """The order in which to visit the places, and the kilometres from each stop's predecessor.

    It is the shortest order for up to ``TRY_ALL`` stops. With more, no reversed run and no
    single moved stop would shorten it.
    """
    places = np.radians(np.column_stack([latitudes, longitudes]).astype(float))
    n = len(places)
    if n <= TRY_ALL:
        between = apart_km(places[:, None], places[None, :])
        orders = _orders(n)
        order = orders[between[orders[:, :-1], orders[:, 1:]].sum(axis=1).argmin()]
    else:
        order = _shortened(_nearest_next(places), places)
    return order, np.r_[0.0, apart_km(places[order[:-1]], places[order[1:]])]


def van_route_plan(src: SourceTables, win: DateWindow) -> DataFrame:
    """Every stop of a van's day with its place in a short route and the way from the stop before.

    Stops are invoices captured at a place and not cancelled. What one van can deliver in a day
    bounds a route, so a batch of rows holds many of them.
    """
    wanted = win.contains("delivery_date") & F.col("van_id").isNotNull() & ~is_word("status", "cancelled")
    stops = src.invoice_headers.where(HAS_PLACE).where(wanted)
    days = stops.groupBy("van_id", "delivery_date").agg(
        F.sort_array(F.collect_list(F.struct("invoice_id", "latitude", "longitude"))).alias("stops")
    )

    def routes(days: pd.Series) -> pd.Series:
        out = []
        for stops in days:
            order, legs = short_route([s["latitude"] for s in stops], [s["longitude"] for s in stops])
            out.append([
                {"invoice_id": stops[k]["invoice_id"], "stop_number": n, "leg_km": float(km)}
                for n, (k, km) in enumerate(zip(order, legs), 1)
            ])
        return pd.Series(out)

    kind = "array<struct<invoice_id bigint, stop_number int, leg_km double>>"
    planned = days.select("van_id", "delivery_date", F.explode(F.pandas_udf(routes, kind)("stops")).alias("stop"))
    return planned.select("van_id", "delivery_date", "stop.*")


def run_van_route_plan(
    spark: SparkSession, location: str, win_start: date | None = None, win_end: date | None = None
) -> DataFrame:
    src = SourceTables(spark, location)
    return van_route_plan(src, src.window(win_start, win_end))
