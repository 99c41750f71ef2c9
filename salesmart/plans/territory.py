"""Where outlets lie and whether visits to them are plausible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions.places import EARTH_KM, HAS_PLACE, distance_km
from salesmart.session import stored
from salesmart.sources.tables import SourceTables

#: Sizes of the grid's cells, as parts of the earth's radius: from some 25 metres to everything.
CELL_SIZES = tuple(2.0**-n for n in (18, 15, 12, 9, 6, 3)) + (2.0,)


def outlet_places(src: SourceTables) -> DataFrame:
    """``latitude`` and ``longitude`` of each outlet's latest invoice that was captured at a place."""
    latest = F.max_by(F.struct("latitude", "longitude"), F.struct("order_start_time", "invoice_id")).alias("at")
    captured = src.invoice_headers.where(HAS_PLACE).groupBy("customer_id").agg(latest)
    return src.outlets.select("customer_id").join(captured, "customer_id").select("customer_id", "at.*")


def _cells(size: float, around: int) -> str:
    """SQL for the grid cells of a place and, with ``around`` 1, those next to it.

    The grid fills the space around the sphere, so it has no seam and no narrow cells at the poles.
    """
    x = "cos(radians(latitude)) * cos(radians(longitude))", "cos(radians(latitude)) * sin(radians(longitude))", "sin(radians(latitude))"
    own = [f"CAST(floor(({c}) / {size!r}D) AS bigint)" for c in x]
    steps = range(-around, around + 1)
    return "array(" + ", ".join(f"struct({own[0]} + {i} AS x, {own[1]} + {j} AS y, {own[2]} + {k} AS z)" for i in steps for j in steps for k in steps) + ")"


def nearest_outlets(src: SourceTables, k: int = 5) -> DataFrame:
    """The ``k`` outlets nearest to each outlet, nearest first, ties by smaller id.

    Places look for others in their own and the adjoining cells of a grid. Whatever lies no
    farther away than a cell is wide must be among them, so a place is done once its
    neighbours are that near. The others go on with cells eight times as wide. Outlets at
    one place search together, and of those only the ``k`` + 1 smallest ids can be a neighbour.
    """
    outlets = stored(outlet_places(src), "outlet-places")
    place = ["latitude", "longitude"]
    ranked = W.partitionBy(*place).orderBy("customer_id")
    shops = outlets.withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= k + 1).groupBy(*place).agg(F.sort_array(F.collect_list("customer_id")).alias("ids"))
    shops = stored(shops, "shops-by-place")
    left, found = shops.select(*place), []
    for size in CELL_SIZES:
        there = shops.select("ids", F.col("latitude").alias("to_lat"), F.col("longitude").alias("to_lon"), F.explode(F.expr(_cells(size, 0))).alias("cell"))
        asked = left.select(*place, F.explode(F.expr(_cells(size, 1))).alias("cell")).join(there, "cell")
        apart = distance_km(F.col("latitude"), F.col("longitude"), F.col("to_lat"), F.col("to_lon"))
        near = asked.select(*place, apart.alias("distance_km"), F.explode("ids").alias("neighbour_id"))
        nearest = near.withColumn("place_rank", F.row_number().over(W.partitionBy(*place).orderBy("distance_km", "neighbour_id")))
        nearest = stored(nearest.where(F.col("place_rank") <= k + 1), "neighbours")
        # The angle that a chord as long as a cell spans; a hair less, as cells are found by rounded numbers.
        certain = f"2 * {EARTH_KM} * asin({min(1.0, size / 2)!r}D) * 0.999999"
        sure = nearest.where(F.expr(f"place_rank = {k + 1} AND distance_km <= {certain}")).select(*place)
        if size == CELL_SIZES[-1]:
            found.append(nearest.join(left, place, "left_semi"))
            break
        found.append(nearest.join(sure, place, "left_semi"))
        left = stored(left.join(sure, place, "left_anti"), "places-left")
        if left.isEmpty():
            break
    lists = found[0]
    for more in found[1:]:
        lists = lists.unionByName(more)
    pairs = outlets.join(lists, place).where("customer_id <> neighbour_id")
    rank = F.row_number().over(W.partitionBy("customer_id").orderBy("distance_km", "neighbour_id"))
    return pairs.select("customer_id", rank.alias("rank"), "neighbour_id", "distance_km").where(F.col("rank") <= k)


def visit_plausibility(
    src: SourceTables, least_km: float = 1.0, most_km_per_hour: float = 120.0, break_minutes: int = 120
) -> DataFrame:
    """Per order booker and day: visits, the longest gap between them, blocks of work and impossible moves.

    A move is impossible if it is longer than ``least_km`` and than ``most_km_per_hour`` allows since the
    end of the day's last visit whose place is known. A gap of over ``break_minutes`` begins a new block.
    """
    times = "order_booker_id IS NOT NULL AND order_start_time IS NOT NULL AND order_complete_time >= order_start_time"
    visits = src.invoice_headers.where(times).selectExpr(
        "order_booker_id", "CAST(order_start_time AS date) AS visit_date", "invoice_id",
        "order_start_time AS start", "order_complete_time AS end",
        f"if({HAS_PLACE}, struct(latitude AS lat, longitude AS lon, order_complete_time AS end), NULL) AS place",
    )
    day = W.partitionBy("order_booker_id", "visit_date").orderBy("start", "end", "invoice_id")
    earlier = day.rowsBetween(W.unboundedPreceding, -1)
    since = lambda end: F.greatest(F.lit(0), F.timestamp_diff("MICROSECOND", end, F.col("start")))
    seen = visits.withColumns({"free_since": F.max("end").over(earlier), "was": F.last("place", ignorenulls=True).over(earlier)})
    moved = distance_km(F.col("was.lat"), F.col("was.lon"), F.col("place.lat"), F.col("place.lon"))
    checked = seen.select(
        "order_booker_id", "visit_date", (since(F.col("free_since")) / 60_000_000).alias("gap"),
        moved.alias("km"), (since(F.col("was.end")) / 3_600_000_000 * most_km_per_hour).alias("possible_km"),
    )
    return checked.groupBy("order_booker_id", "visit_date").agg(
        F.count("*").alias("visits"), F.max("gap").alias("longest_gap_minutes"),
        (1 + F.count_if(F.col("gap") > break_minutes)).alias("work_blocks"),
        F.count_if((F.col("km") > least_km) & (F.col("km") > F.col("possible_km"))).alias("impossible_moves"),
    )


def run_nearest_outlets(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    return nearest_outlets(SourceTables(spark, location), k)


def run_visit_plausibility(spark: SparkSession, location: str) -> DataFrame:
    return visit_plausibility(SourceTables(spark, location))
