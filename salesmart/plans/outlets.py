"""Outlet analytics: activity and recency, RFM scores, churn flows, duplicate shops, clusters.

Scores that compare an outlet with all others use ``rows_below``, which never orders
the whole outlet table in one task. Duplicate shops are linked through shared keys
(normalised name within a distributor, capture location) by joining each record to the
smallest id sharing its key, and the links are closed transitively by iterated
minimum-label propagation, checkpointed to the shared folder every round.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions.columns import MONEY_SUM, is_settled
from salesmart.functions.ranking import rows_below
from salesmart.operators.components import connected_components
from salesmart.plans.documents import line_totals
from salesmart.session import stored
from salesmart.sources.tables import SourceTables


def _settled_invoices(src: SourceTables) -> DataFrame:
    return src.invoice_headers.where(is_settled() & F.col("delivery_date").isNotNull())


def activity(src: SourceTables, start: date | None, before: date) -> DataFrame:
    """Per outlet: first and last settled delivery in [start, before), months, invoices, net."""
    h = _settled_invoices(src).where(F.col("delivery_date") < F.lit(before))
    if start is not None:
        h = h.where(F.col("delivery_date") >= F.lit(start))
    h = h.join(line_totals(src), "invoice_id", "left")
    out = h.groupBy("customer_id").agg(
        F.min("delivery_date").alias("first_date"),
        F.max("delivery_date").alias("last_date"),
        F.count_distinct(F.trunc("delivery_date", "month")).cast("int").alias("active_months"),
        F.count_distinct("invoice_id").alias("invoices"),
        F.coalesce(F.sum("line_net"), F.lit(0)).cast(MONEY_SUM).alias("net_amount"),
    )
    return out.withColumn("days_since_last", F.datediff(F.lit(before), F.col("last_date")).cast("int")).select(
        "customer_id", "first_date", "last_date", "days_since_last", "active_months", "invoices", "net_amount"
    )


def outlet_activity_recency(src: SourceTables, as_of: date) -> DataFrame:
    return activity(src, None, as_of)


def outlet_rfm_segments(src: SourceTables, as_of: date) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 over the year before ``as_of``."""
    base = activity(src, as_of - timedelta(days=365), as_of).select(
        "customer_id", "days_since_last", "invoices", "net_amount"
    )
    base = stored(base, "outlet-activity")
    n = base.count()
    if n == 0:
        return base.select(
            "*",
            *[F.lit(None).cast("int").alias(c) for c in ("recency_score", "frequency_score", "monetary_score")],
            F.lit(None).cast("string").alias("segment"),
        )
    scored = (
        base.join(rows_below(base, "days_since_last", "_r", descending=True), "days_since_last")
        .join(rows_below(base, "invoices", "_f"), "invoices")
        .join(rows_below(base, "net_amount", "_m"), "net_amount")
    )

    def score(b: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(b) / F.lit(n))).cast("int")

    out = scored.withColumns(
        {"recency_score": score("_r"), "frequency_score": score("_f"), "monetary_score": score("_m")}
    )
    return out.select(
        "customer_id",
        "days_since_last",
        "invoices",
        "net_amount",
        "recency_score",
        "frequency_score",
        "monetary_score",
        F.concat(
            F.col("recency_score").cast("string"),
            F.col("frequency_score").cast("string"),
            F.col("monetary_score").cast("string"),
        ).alias("segment"),
    )


def new_vs_lost_outlets(src: SourceTables) -> DataFrame:
    """Per distributor and month: buying, first-time, returning and lost outlets."""
    mi = F.year("delivery_date") * 12 + F.month("delivery_date") - 1
    active = (
        _settled_invoices(src)
        .where(F.col("distribution_id").isNotNull() & F.col("customer_id").isNotNull())
        .select("distribution_id", "customer_id", mi.alias("m"))
        .distinct()
    )
    per_outlet = W.partitionBy("distribution_id", "customer_id").orderBy("m")
    events = active.withColumns(
        {
            "_first": F.min("m").over(W.partitionBy("distribution_id", "customer_id")),
            "_prev": F.lag("m").over(per_outlet),
            "_next": F.lead("m").over(per_outlet),
        }
    )
    is_new = F.col("m") == F.col("_first")
    kept_on = F.col("_prev") == F.col("m") - 1
    monthly = events.groupBy("distribution_id", "m").agg(
        F.count(F.lit(1)).alias("active_outlets"),
        F.count(F.when(is_new, F.lit(1))).alias("new_outlets"),
        F.count(F.when(~is_new & ~F.coalesce(kept_on, F.lit(False)), F.lit(1))).alias("returning_outlets"),
    )
    lost = (
        events.where(F.col("_next").isNull() | (F.col("_next") != F.col("m") + 1))
        .select("distribution_id", (F.col("m") + 1).alias("m"))
        .groupBy("distribution_id", "m")
        .agg(F.count(F.lit(1)).alias("lost_outlets"))
    )
    span = active.groupBy("distribution_id").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    spine = span.select("distribution_id", F.explode(F.sequence("lo", "hi")).alias("m"))
    keys = ["distribution_id", "m"]
    out = spine.join(monthly, keys, "left").join(lost, keys, "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "distribution_id",
        (F.floor(F.col("m") / 12)).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        F.coalesce("active_outlets", zero).alias("active_outlets"),
        F.coalesce("new_outlets", zero).alias("new_outlets"),
        F.coalesce("returning_outlets", zero).alias("returning_outlets"),
        F.coalesce("lost_outlets", zero).alias("lost_outlets"),
    )


def normalised_name(c: str = "outlet_name"):
    return F.trim(F.regexp_replace(F.lower(F.col(c)), r"\s+", " "))


def _star_links(members: DataFrame, key: list[str]) -> DataFrame:
    """Links each member to the smallest customer_id sharing its key: O(members) edges."""
    hub = members.groupBy(*key).agg(F.min("customer_id").alias("hub"))
    return members.join(hub, key).where(F.col("customer_id") != F.col("hub")).select(
        F.col("customer_id").alias("a"), F.col("hub").alias("b")
    )


def duplicate_outlet_groups(src: SourceTables) -> DataFrame:
    """Outlet records likely to be one shop, grouped transitively; groups of two or more."""
    outlets = src.outlets.select("customer_id", "distribution_id", "outlet_name").where(
        F.col("customer_id").isNotNull()
    )
    by_name = outlets.where(F.col("outlet_name").isNotNull() & F.col("distribution_id").isNotNull()).select(
        "customer_id", "distribution_id", normalised_name().alias("name")
    )
    lat, lon = F.round("latitude", 4), F.round("longitude", 4)
    placed = src.invoice_headers.select("customer_id", lat.alias("lat"), lon.alias("lon")).distinct()
    placed = placed.where("lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)")
    placed = placed.join(outlets.select("customer_id"), "customer_id", "left_semi")
    edges = _star_links(by_name, ["distribution_id", "name"]).unionByName(_star_links(placed, ["lat", "lon"]))
    labels = connected_components(edges).select(F.col("node").alias("id"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    sized = labels.join(sizes, "label")
    return sized.select(
        F.col("id").alias("customer_id"), F.col("label").alias("group_id"), F.col("group_size").cast("bigint")
    )


def outlet_features(src: SourceTables, as_of: date) -> DataFrame:
    """Buying behaviour per outlet before ``as_of``: recency, frequency, value, mix."""
    base = activity(src, None, as_of)
    h = _settled_invoices(src).where(F.col("delivery_date") < F.lit(as_of)).select("invoice_id", "customer_id")
    lines = src.invoice_lines.select("line_id", "invoice_id").join(h, "invoice_id")
    products = src.dimension("products").select("product_id", "brand", "category")
    items = src.invoice_batches.select("line_id", "product_id").join(lines, "line_id").join(products, "product_id")
    mix = items.groupBy("customer_id").agg(
        F.count_distinct("brand").alias("brands"),
        F.count_distinct("category").alias("categories"),
        F.count_distinct("product_id").alias("products"),
    )
    return base.join(mix, "customer_id", "left").na.fill(0, ["brands", "categories", "products"])


def outlet_clusters(src: SourceTables, as_of: date, k: int = 5, seed: int = 11) -> DataFrame:
    """K-means clusters of outlets on standardised log-scaled behaviour features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = outlet_features(src, as_of).withColumns(
        {
            "f_recency": F.log1p(F.col("days_since_last").cast("double")),
            "f_frequency": F.log1p(F.col("invoices").cast("double")),
            "f_value": F.log1p(F.greatest(F.col("net_amount").cast("double"), F.lit(0.0))),
            "f_months": F.col("active_months").cast("double"),
            "f_mix": F.log1p(F.col("products").cast("double")),
        }
    )
    cols = ["f_recency", "f_frequency", "f_value", "f_months", "f_mix"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "customer_id", F.col("cluster").cast("int"), "days_since_last", "invoices", "net_amount",
        "active_months", "products", "brands",
    )


CHURN_DAYS, ACTIVE_DAYS = 60, 90


def _churn_features(src: SourceTables, days: list[date], before: date) -> DataFrame:
    """Active outlets as seen on each of ``days``, and whether they bought in the 60 days from then."""
    bought = _settled_invoices(src).where((F.col("delivery_date") < F.lit(before)) & F.col("customer_id").isNotNull())
    seen = bought.select("customer_id", "delivery_date", F.explode(F.array(*map(F.lit, days))).alias("day"))
    ago = F.datediff("day", "delivery_date")
    out = seen.withColumn("ago", ago).groupBy("customer_id", "day").agg(
        F.min(F.when(F.col("ago") > 0, F.col("ago"))).alias("days_since_last"),
        F.count(F.when(F.col("ago") > 0, 1)).alias("invoices"),
        F.count(F.when(F.col("ago").between(1, ACTIVE_DAYS), 1)).alias("recent"),
        F.count(F.when(F.col("ago").between(1 - CHURN_DAYS, 0), 1)).alias("later"),
    )
    return out.where(F.col("days_since_last") <= ACTIVE_DAYS).select(
        "*",
        F.expr("CAST(later = 0 AS double)").alias("label"),
        F.expr("ln(1D + days_since_last)").alias("f_last"),
        F.expr("ln(1D + invoices)").alias("f_all"),
        F.expr("ln(1D + recent)").alias("f_recent"),
        F.expr(f"days_since_last * recent / {ACTIVE_DAYS}D").alias("f_overdue"),
    )


def outlet_churn_risk(src: SourceTables, as_of: date) -> DataFrame:
    """Probability that each outlet active in the last 90 days buys nothing in the next 60.

    A logistic regression learns from the same outlets at three earlier dates whose
    following 60 days are over. If all or none of them stopped buying, or there is no such
    history, every outlet gets the smoothed share that stopped.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    past = [as_of - timedelta(days=CHURN_DAYS + 30 * i) for i in range(3)]
    inputs = VectorAssembler(inputCols=["f_last", "f_all", "f_recent", "f_overdue"], outputCol="features")
    known = stored(_churn_features(src, past, as_of), "churn-history")
    now = _churn_features(src, [as_of], as_of)
    n, lost = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < lost < n:
        model = LogisticRegression(regParam=0.001).fit(inputs.transform(known))
        # The model itself holds its session and can't always be sent to tasks; its numbers can.
        odds = F.lit(float(model.intercept))
        for name, weight in zip(inputs.getInputCols(), model.coefficients.toArray().tolist()):
            odds += F.col(name) * weight
        risk = 1 / (1 + F.exp(-odds))
    else:
        risk = F.lit((lost + 1) / (n + 2))
    return now.select("customer_id", "days_since_last", "invoices", risk.alias("churn_probability"))


def _as_of(src: SourceTables, as_of: date | None) -> date:
    return as_of or src.business_dates().end + timedelta(days=1)


def run_outlet_activity_recency(spark: SparkSession, location: str, as_of: date | None = None) -> DataFrame:
    src = SourceTables(spark, location)
    return outlet_activity_recency(src, _as_of(src, as_of))


def run_outlet_rfm_segments(spark: SparkSession, location: str, as_of: date | None = None) -> DataFrame:
    src = SourceTables(spark, location)
    return outlet_rfm_segments(src, _as_of(src, as_of))


def run_new_vs_lost_outlets(spark: SparkSession, location: str) -> DataFrame:
    return new_vs_lost_outlets(SourceTables(spark, location))


def run_duplicate_outlet_groups(spark: SparkSession, location: str) -> DataFrame:
    return duplicate_outlet_groups(SourceTables(spark, location))


def run_outlet_clusters(spark: SparkSession, location: str, as_of: date | None = None, k: int = 5) -> DataFrame:
    src = SourceTables(spark, location)
    return outlet_clusters(src, _as_of(src, as_of), k=k)


def run_outlet_churn_risk(spark: SparkSession, location: str, as_of: date | None = None) -> DataFrame:
    src = SourceTables(spark, location)
    return outlet_churn_risk(src, _as_of(src, as_of))
