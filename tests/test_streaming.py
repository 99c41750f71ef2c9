"""Streams fed in two out-of-order arrivals end where the batch jobs end, with no repeats."""

import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_bag, data_dir, duck
from salesmart.sources.tables import SourceTables
from salesmart.streaming.silent_outlets import SilentOutletStream, run_stream_silent_outlets
from salesmart.streaming.streams_sql import (
     STREAM_SILENT_OUTLETS_SQL,
)


def first_arrival():
    """Which rows arrive first: headers, lines and batches are split on different keys,
    so children often arrive before their parents and the other way round."""
    return {
        "invoice_headers": F.col("invoice_id") % 3 == 0,
        "invoice_lines": F.col("line_id") % 3 == 0,
        "invoice_batches": F.col("batch_id") % 2 == 1,
        "return_headers": F.col("invoice_id") % 2 == 1,
        "return_lines": F.col("line_id") % 2 == 0,
        "return_batches": F.col("batch_id") % 3 == 0,
        "promo_applications": F.coalesce(F.col("line_id"), F.col("batch_id")) % 2 == 0,
    }


def _arrive_until(src: SourceTables, folder: str, tables: dict[str, str], after: str, until: str):
    for name, day in tables.items():
        part = src.table(name).where(f"{day} > '{after}' AND {day} <= '{until}'" + (f" OR {day} IS NULL" if until > "9" else ""))
        part.coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def test_silent_outlets_are_reported_once_across_restarts(spark):
    for scale in ("sf0.001", "odd"):
        assert_same_bag(run_stream_silent_outlets(spark, data_dir(scale)), duck(data_dir(scale)), STREAM_SILENT_OUTLETS_SQL)
    location = data_dir("sf0.001")
    src, feed, root = SourceTables(spark, location), tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="alerts-")
    for after, until in (("0001-01-01", "2023-09-30"), ("2023-09-30", "2024-06-30"), ("2024-06-30", "9999-12-31")):
        _arrive_until(src, feed, {"invoice_headers": "delivery_date"}, after, until)
        for _ in range(2):
            stream = SilentOutletStream(spark, root)
            stream.run(feed, file_glob=None)
        seen = stream.alerts().agg(F.max("alert_date")).first()[0]
        assert seen is None or str(seen) <= until
    assert_same_bag(stream.alerts(), duck(location), STREAM_SILENT_OUTLETS_SQL)
