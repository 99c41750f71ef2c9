"""Van loads and incentives on a hand-worked rows, and churn risk against what outlets then did."""

import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from builders import sources
from conftest import data_dir
from salesmart.functions.columns import is_settled
from salesmart.functions.periods import DateWindow
from salesmart.plans.outlets import outlet_churn_risk
from salesmart.plans.planning import incentive_calculation
from salesmart.sources.tables import SourceTables


def test_incentive_nets_returns_and_takes_the_highest_slab_reached(spark):
    day = date(2024, 3, 5)
    src = sources(
        spark,
        invoice_headers=[
            {"invoice_id": i, "order_booker_id": b, "delivery_date": day, "status": "Settled"} for i, b in ((1, 1), (2, 2), (3, 3))
        ],
        invoice_lines=[{"line_id": i, "invoice_id": i, "net_amount": 100} for i in (1, 2, 3)],
        invoice_batches=[{"batch_id": i, "line_id": i, "product_id": 1, "net_amount": 100, "pieces_delivered": 1} for i in (1, 2, 3)],
        return_headers=[{"invoice_id": 9, "order_booker_id": 2, "invoice_date": day}],
        return_lines=[{"line_id": 9, "invoice_id": 9, "product_id": 1, "net_amount": 40, "pieces_delivered": 1}],
        order_bookers=[{"order_booker_id": b, "booker_name": str(b)} for b in (1, 2, 3)],
        incentive_targets=[
            {"target_id": 1, "order_booker_id": 1, "target_month": date(2024, 3, 1), "target_amount": 30},
            {"target_id": 2, "order_booker_id": 1, "target_month": date(2024, 3, 17), "target_amount": 50},
            {"target_id": 3, "order_booker_id": 2, "target_month": date(2024, 3, 1), "target_amount": 100},
            {"target_id": 4, "order_booker_id": 2, "target_month": date(2024, 4, 1), "target_amount": 1},
        ],
        incentive_slabs=[
            {"slab_id": 1, "min_achievement": 0.5, "payout_rate": 0.01},
            {"slab_id": 2, "min_achievement": 1, "payout_rate": 0.02},
            {"slab_id": 3, "payout_rate": 0.5},
        ],
    )
    got = {r.order_booker_id: r for r in incentive_calculation(src, DateWindow(date(2024, 3, 1), date(2024, 3, 31))).collect()}
    assert {b: (float(r.net_sales), r.achievement, float(r.incentive)) for b, r in got.items()} == {
        1: (100, 1.25, 2), 2: (60, 0.6, 0.6), 3: (100, None, 0)
    }


def _area(scores, churned):
    """Share of pairs of a lost and a kept outlet that are ranked rightly, ties counting half."""
    lost, kept = [s for s, c in zip(scores, churned) if c], [s for s, c in zip(scores, churned) if not c]
    return sum((a > b) + (a == b) / 2 for a in lost for b in kept) / (len(lost) * len(kept))


def test_churn_risk_ranks_outlets_and_matches_the_share_lost(spark):
    src, as_of = SourceTables(spark, data_dir("sf0.1")), date(2024, 9, 1)
    later = src.invoice_headers.where(is_settled() & F.col("delivery_date").between("2024-09-01", "2024-10-30"))
    bought = {r[0] for r in later.select("customer_id").distinct().collect()}
    rows = outlet_churn_risk(src, as_of).collect()
    churned = [r.customer_id not in bought for r in rows]
    risk = [r.churn_probability for r in rows]
    assert len({r.customer_id for r in rows}) == len(rows) and 0 <= min(risk) <= max(risk) <= 1
    assert _area(risk, churned) >= _area([-r.invoices for r in rows], churned) - 0.03
    assert sum(risk) / len(risk) == pytest.approx(sum(churned) / len(churned), abs=0.05)
