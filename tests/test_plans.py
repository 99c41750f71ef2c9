"""Physical plans: no Python in the hot path, no pair explosions, pruned scans."""

import re
import tempfile
from datetime import datetime

from conftest import data_dir
from salesmart.operators.facts import GRAINS, build_fact
from salesmart.operators.staging import build_staging, stage_sales
from salesmart.plans.reports import cross_grain_reconciliation, hierarchy_rollup
from salesmart.sources.tables import SourceTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_and_no_cartesian(spark):
    src = SourceTables(spark, data_dir("sf0.001"))
    win = src.window()
    for grain in GRAINS.values():
        plan = _plan(build_fact(src, grain, win, datetime(2025, 1, 1)))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (grain.name, bad)


def test_source_scans_push_the_window_and_prune_columns(spark):
    src = SourceTables(spark, data_dir("sf0.001"))
    plan = _plan(build_staging(src, src.window()))
    header_scans = [line for line in plan.splitlines() if "invoice_headers" in line and "FileScan" in line]
    assert header_scans
    assert any("delivery_date" in line and "PushedFilters" in line for line in header_scans)
    assert all("synced_at" not in line.split("ReadSchema")[-1] for line in header_scans)


def test_staging_shuffles_wide_batch_rows_once(spark, capsys):
    """The batch columns reach headers, lines and both kinds of promotions in one exchange."""
    src = SourceTables(spark, data_dir("sf0.001"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stage_sales(src, src.window()).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    nodes = capsys.readouterr().out.split("\n\n")
    exchanges = [node for node in nodes if ") Exchange\n" in node]
    assert exchanges
    assert sum("consumer_price_case" in node for node in exchanges) == 1


def test_rollup_counts_members_without_a_row_per_group_and_member(spark):
    """Subtotals hold one row per group in memory, not one per group and invoice or customer."""
    src = SourceTables(spark, data_dir("sf0.001"))
    plan = _plan(hierarchy_rollup(src, src.window()))
    keys = [re.search(r"keys=\[(.*?)\]", line)[1] for line in plan.splitlines() if "Aggregate(keys=[" in line]
    subtotals = [k for k in keys if "spark_grouping_id" in k]
    assert subtotals
    assert not any(re.search("invoice|customer|member", k) for k in subtotals)


def test_reconciled_facts_share_one_shuffle_of_narrow_rows(spark):
    """Only the fact without order bookers shuffles its groups with all their titles."""
    src = SourceTables(spark, data_dir("sf0.001"))
    plan = _plan(cross_grain_reconciliation(src, src.window(), datetime(2025, 1, 1)))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert sum("distribution_name" in line for line in exchanges) == 1
