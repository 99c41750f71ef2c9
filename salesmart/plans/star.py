"""The star model behind cubes and dashboards: one sales fact and its four dimensions."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import z
from salesmart.functions.periods import DateWindow
from salesmart.operators.staging import build_staging, reportable_rows
from salesmart.session import fresh_folder
from salesmart.sinks import SALES_FACT, MartStore
from salesmart.sources.schemas import SALES_FACT_SCHEMA
from salesmart.sources.tables import SourceTables

UNKNOWN = -1
#: Source table, its id and the fact's key for each dimension.
DIMENSIONS = (
    ("distributions", "distribution_id", "distribution_key"),
    ("outlets", "customer_id", "customer_key"),
    ("order_bookers", "order_booker_id", "order_booker_key"),
    ("products", "product_id", "product_key"),
)


def sales_fact(src: SourceTables, win: DateWindow) -> DataFrame:
    """Reportable rows summed per day, member of each dimension and kind; no row is lost."""
    rows = reportable_rows(build_staging(src, win))
    for table, id_col, key in DIMENSIONS:
        known = src.table(table).select(F.col(id_col), F.col(id_col).alias(key))
        rows = rows.join(known, id_col, "left").withColumn(key, F.coalesce(key, F.lit(UNKNOWN)))
    measures = {
        "pieces": z("pieces_delivered"),
        "net_amount": z("net_amount"),
        "tax_amount": z("gst_value") + z("mrp_value"),
        "total_discount": z("total_bill_discount") + z("other_discount"),
    }
    kinds = {f.name: f.dataType for f in SALES_FACT_SCHEMA.fields}
    return rows.groupBy("delivery_date", *(key for _, _, key in DIMENSIONS), "txn_type").agg(
        *(F.sum(value).cast(kinds[name]).alias(name) for name, value in measures.items())
    )


def dimension_members(src: SourceTables, table: str, id_col: str, key: str) -> DataFrame:
    """A dimension under its fact key, with one unknown member."""
    unknown = src.spark.createDataFrame([(UNKNOWN,)], f"{key} bigint")
    members = src.table(table).withColumnRenamed(id_col, key).where(F.col(key) != UNKNOWN)
    return members.unionByName(unknown, allowMissingColumns=True)


def publish_dimension(src: SourceTables, store: MartStore, table: str, id_col: str, key: str, loaded_at: str) -> None:
    """Adds the present state of a dimension and shows the newest row of every member seen so far.

    States go to ``<root>/<table>/loaded_at=<time>`` and stay as history. The view ``table`` of the
    store's database reads them all, so members that the source has lost remain known to older facts.
    """
    path = f"{store.root}/{table}"
    dimension_members(src, table, id_col, key).write.parquet(f"{path}/loaded_at={loaded_at}")
    newest = f"row_number() OVER (PARTITION BY {key} ORDER BY loaded_at DESC) AS age"
    store.spark.sql(
        f"CREATE OR REPLACE VIEW {store.name(table)} AS SELECT * EXCEPT (age) FROM (SELECT *, {newest} FROM parquet.`{path}`) WHERE age = 1"
    )


def publish_star(src: SourceTables, store: MartStore, win: DateWindow) -> DataFrame:
    """Replaces the window's fact rows and brings every dimension up to date; returns the stored fact rows of the window."""
    loaded_at = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    for table, id_col, key in DIMENSIONS:
        publish_dimension(src, store, table, id_col, key, loaded_at)
    return store.replace_date_range(sales_fact(src, win), win, SALES_FACT)


def run_star_schema(
    spark: SparkSession, location: str, win_start: date | None = None, win_end: date | None = None, root: str | None = None
) -> DataFrame:
    src = SourceTables(spark, location)
    return publish_star(src, MartStore(spark, root or fresh_folder(spark, "star")), src.window(win_start, win_end))
