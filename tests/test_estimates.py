"""Estimates checked against exact values, exact sample sizes, and schema enforcement."""

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from salesmart.functions.columns import is_settled
from salesmart.plans import documents
from salesmart.plans.documents import line_totals
from salesmart.sources.tables import SchemaMismatch, SourceTables, read_source


@pytest.fixture(scope="module")
def src(spark):
    return SourceTables(spark, data_dir("sf0.01"))


def _rank_bounds(values, q):
    n = len(values)
    lo = min(max(math.ceil((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return values[lo - 1], values[hi - 1]


def test_invoice_quantiles_lie_within_one_percent_of_rank(spark, src):
    win = src.window()
    got = {(r.distribution_id, r.year, r.month): r for r in documents.approx_invoice_quantiles(src, win).collect()}
    h = src.invoice_headers.where(win.contains("delivery_date") & is_settled())
    v = h.join(line_totals(src), "invoice_id").where(F.col("line_net").isNotNull())
    groups = {}
    for r in v.select("distribution_id", F.year("delivery_date").alias("y"), F.month("delivery_date").alias("m"), "line_net").collect():
        groups.setdefault((r.distribution_id, r.y, r.m), []).append(float(r.line_net))
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        row = got[key]
        assert row.invoices == len(values)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = _rank_bounds(values, q)
            assert lo - 1e-6 <= est <= hi + 1e-6


def test_audit_sample_draws_exact_stratum_counts(spark, src):
    win = src.window()
    drawn = documents.invoice_audit_sample(src, win, fraction=0.02, seed=3).collect()
    h = src.invoice_headers.where(win.contains("delivery_date") & is_settled())
    sizes = {
        (r.distribution_id, r.y, r.m): r.n
        for r in h.groupBy("distribution_id", F.year("delivery_date").alias("y"), F.month("delivery_date").alias("m"))
        .agg(F.count_distinct("invoice_id").alias("n"))
        .collect()
    }
    counts = {}
    for r in drawn:
        counts[(r.distribution_id, r.year, r.month)] = counts.get((r.distribution_id, r.year, r.month), 0) + 1
        assert r.stratum_size == sizes[(r.distribution_id, r.year, r.month)]
    assert counts == {k: max(1, int(math.floor(0.02 * n + 0.5))) for k, n in sizes.items()}
    again = {r.invoice_id for r in documents.invoice_audit_sample(src, win, fraction=0.02, seed=3).collect()}
    assert again == {r.invoice_id for r in drawn}


def test_a_missing_column_or_other_type_fails_the_read(spark):
    folder = tempfile.mkdtemp(prefix="schema-")
    good = SourceTables(spark, data_dir("sf0.001")).products
    good.drop("brand").write.parquet(f"{folder}/products.parquet")
    with pytest.raises(SchemaMismatch, match="missing column brand"):
        read_source(spark, "products", folder)
    other = tempfile.mkdtemp(prefix="schema-")
    good.withColumn("units_per_carton", F.col("units_per_carton").cast("bigint")).write.parquet(f"{other}/products.parquet")
    with pytest.raises(SchemaMismatch, match="units_per_carton"):
        read_source(spark, "products", other)
