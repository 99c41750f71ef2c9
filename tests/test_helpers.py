"""Distributed helpers checked against brute force on rows built here."""

import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions.columns import prorated, prorated_sql
from salesmart.functions.ranking import count_below, hashed_uniform, sample_exact
from salesmart.plans.planning import forecast_next_month


def test_count_below_matches_brute_force(spark):
    rng = random.Random(3)
    values = [rng.choice([None, *range(40)]) for _ in range(500)] + [7] * 200  # a hot value
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = {r.id: r.below for r in count_below(df, "v", "below", ranges=16).collect()}
    got_desc = {r.id: r.above for r in count_below(df, "v", "above", ranges=16, descending=True).collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is None:
            assert got[i] is None and got_desc[i] is None
        else:
            assert got[i] == sum(1 for w in present if w < v)
            assert got_desc[i] == sum(1 for w in present if w > v)


def test_sample_exact_draws_the_wanted_count_per_stratum(spark):
    rows = [(i, i % 3 if i % 7 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, s long")
    sizes = Counter(s for _, s in rows)
    want = {s: max(1, round(n * 0.1)) for s, n in sizes.items()}
    wanted = F.when(F.col("s").isNull(), F.lit(want[None]))
    for s in (0, 1, 2):
        wanted = wanted.when(F.col("s") == s, F.lit(want[s]))
    drawn = sample_exact(df, ["s"], hashed_uniform(5, "id"), wanted, buckets=64).collect()
    assert Counter(r.s for r in drawn) == want
    assert len({r.id for r in drawn}) == len(drawn)
    again = sample_exact(df, ["s"], hashed_uniform(5, "id"), wanted, buckets=64).collect()
    assert {r.id for r in again} == {r.id for r in drawn}


def test_forecast_follows_a_linear_trend_and_holds_out_the_last_month(spark):
    # Series 1 grows by 10 a month; series 2 is flat; series 3 has one month.
    rows = [(1, m, 100 + 10 * m) for m in range(24, 36)] + [(2, m, 50) for m in range(24, 36)] + [(3, 35, 8)]
    series = spark.createDataFrame(rows, "k long, m int, pieces long")
    out = {r.k: r for r in forecast_next_month(series, ["k"]).collect()}
    assert abs(out[1].forecast_pieces - 460) < 1e-6 and abs(out[2].forecast_pieces - 50) < 1e-6
    assert out[3].forecast_pieces == 8 and out[1].forecast_month == 1 and out[1].forecast_year == 3
    held_out = forecast_next_month(series.where("m < 35"), ["k"])
    err = {r.k: abs(r.forecast_pieces - dict(((k, m), p) for k, m, p in rows)[(r.k, 35)])
           for r in held_out.where("k <> 3").collect()}
    assert max(err.values()) < 1e-6


def test_prorated_rounds_half_away_from_zero(spark):
    rows = [(Decimal("10"), 1, 3), (Decimal("-10"), 1, 3), (Decimal("0.0001"), 1, 2), (Decimal("-0.0001"), 1, 2),
            (Decimal("5"), None, 4), (Decimal("5"), 2, 0), (Decimal("5"), 2, None)]
    df = spark.createDataFrame(rows, "a decimal(29,4), w int, n bigint")
    want = [Decimal("3.3333"), Decimal("-3.3333"), Decimal("0.0001"), Decimal("-0.0001"), 0, 0, 0]
    by_column = df.select(prorated(F.col("a"), F.col("w"), F.col("n")).alias("s")).collect()
    by_sql = df.select(F.expr(prorated_sql("a", "w", "n")).alias("s")).collect()
    assert [r.s for r in by_column] == want and [r.s for r in by_sql] == want
