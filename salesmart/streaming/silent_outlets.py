"""Raises an alert once an outlet has had no delivery for some time, while sales stream in.

Each outlet keeps its last delivery day and the number of its delivery days. A timer on the
stream's own clock, the latest delivery day seen, raises the alert without waiting for the
outlet's next invoice. State and alerts are committed together with the progress of the
stream, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from salesmart.functions.columns import is_settled
from salesmart.session import fresh_folder
from salesmart.streaming.sources import DEFAULT_FILE_GLOB, read_stream, run_to_end

ALERTS = "customer_id bigint, last_delivery date, alert_date date, delivery_days bigint"
DAY_MS = 86_400_000


def watch_outlet(silent_days: int):
    """Follows one outlet; state is its last day since 1970, its number of delivery days, and whether it was reported."""

    def alert(customer: int, last: int, days: int) -> pd.DataFrame:
        day = date(1970, 1, 1) + timedelta(days=last)
        return pd.DataFrame(
            {"customer_id": [customer], "last_delivery": [day], "alert_date": [day + timedelta(days=silent_days)], "delivery_days": [days]}
        )

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, days, reported = state.get if state.exists else (None, 0, True)
        if state.hasTimedOut:
            yield alert(key[0], last, days)
            state.update((last, days, True))
            return
        # Days, not rows: a busy outlet has few of them.
        for day in sorted({int(d) for batch in batches for d in batch["day"]}):
            if last is not None and day <= last:
                continue
            if not reported and day > last + silent_days:
                yield alert(key[0], last, days)
            last, days, reported = day, days + 1, False
        if not reported and (last + silent_days) * DAY_MS < state.getCurrentWatermarkMs():
            yield alert(key[0], last, days)
            reported = True
        state.update((last, days, reported))
        if not reported:
            state.setTimeoutTimestamp(max((last + silent_days) * DAY_MS, state.getCurrentWatermarkMs() + 1))

    return watch


def silent_outlets(headers: DataFrame, silent_days: int) -> DataFrame:
    """Alerts from a stream of sale invoices in order of delivery date."""
    counted = headers.where(is_settled() & F.col("delivery_date").isNotNull() & F.col("customer_id").isNotNull())
    days = counted.select("customer_id", F.unix_date("delivery_date").alias("day")).withColumn("at", F.timestamp_seconds(F.col("day").cast("bigint") * 86_400))
    return days.withWatermark("at", "0 days").groupBy("customer_id").applyInPandasWithState(
        watch_outlet(silent_days), ALERTS, "last int, days bigint, reported boolean", "append", GroupStateTimeout.EventTimeTimeout
    )


class SilentOutletStream:
    """Alerts under ``root``: ``checkpoint/`` for progress and state, ``alerts/`` for what was raised."""

    def __init__(self, spark: SparkSession, root: str, silent_days: int = 60):
        self.spark, self.root, self.silent_days = spark, root.rstrip("/"), silent_days

    def run(self, location: str, file_glob: str | None = DEFAULT_FILE_GLOB, max_files_per_trigger: int | None = None) -> None:
        """Processes every invoice available now, then stops."""
        headers = read_stream(self.spark, "invoice_headers", location, file_glob, max_files_per_trigger)
        query = (
            silent_outlets(headers, self.silent_days)
            .writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{self.root}/checkpoint").option("path", f"{self.root}/alerts")
            .trigger(availableNow=True).start()
        )
        run_to_end(query)

    def alerts(self) -> DataFrame:
        return self.spark.read.schema(ALERTS).parquet(f"{self.root}/alerts")


def run_stream_silent_outlets(spark: SparkSession, location: str, root: str | None = None, silent_days: int = 60) -> DataFrame:
    stream = SilentOutletStream(spark, root or fresh_folder(spark, "silent-outlets"), silent_days)
    stream.run(location)
    return stream.alerts()
