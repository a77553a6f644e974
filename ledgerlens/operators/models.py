"""Models over the ledger: a transaction-count forecast and a classifier that
scores addresses by how much they look like scam recipients.

Both train on Spark: the forecast from aggregate sums over the monthly
series, the classifier with Spark ML on per-address features built by
ordinary aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import month_number_index
from ledgerlens.operators.common import checked_broadcast, computed_once

DEFAULT_HORIZON = 6


def monthly_activity_forecast(counts: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Forecast transaction counts for the ``horizon`` calendar months after
    the last month with records; no rows without records.

    The model is a log-linear trend, log(count) = a + b * month, fitted by
    least squares on all months; with fewer than two points the last count is
    carried forward.  Forecasts are exp() of the trend, so never negative.
    """
    counts = computed_once(counts.where(F.col("tx_count") > 0))
    last = counts.agg(F.max("month").alias("m")).where(F.col("m").isNotNull())
    recent = counts.select(
        month_number_index("month").cast("double").alias("x"),
        F.log(F.col("tx_count").cast("double")).alias("y"),
    )
    fit = recent.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"), F.covar_pop("x", "y").alias("cxy"),
        F.max_by("y", "x").alias("last_y"),
    )
    slope = F.when((F.col("n") >= 2) & (F.col("vx") > 0), F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
    intercept = F.when((F.col("n") >= 2) & (F.col("vx") > 0), F.col("my") - slope * F.col("mx")).otherwise(
        F.col("last_y") - slope * F.col("mx")
    )
    params = fit.select(slope.alias("b"), intercept.alias("a"))
    ahead = last.select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("i"), "m").select(
        F.add_months("m", F.col("i")).alias("month")
    )
    x = month_number_index("month").cast("double")
    b = params.select("b").scalar()
    a = params.select("a").scalar()
    return ahead.select("month", F.exp(a + b * x).alias("forecast_tx_count")).orderBy("month")


# Features describing an address's activity, all built with aggregations.
FEATURES = (
    "log_sent_count", "log_received_count", "log_sent_ether", "log_received_ether",
    "log_payers", "log_payees", "active_months", "received_share",
)

WEI_PER_ETHER = 10**18


def address_features(tx: DataFrame) -> DataFrame:
    """Per-address activity features from records with a valid value and
    timestamp: counts and ether sent and received, distinct counterparties,
    active months and the share of value received."""
    valued = tx.where(F.col("value").isNotNull() & F.col("month").isNotNull())
    ether = F.col("value").cast("double") / float(WEI_PER_ETHER)
    sides = valued.select(
        "month",
        F.inline(F.array(
            F.struct(F.col("from_address").alias("address"), F.col("to_address").alias("other"),
                     F.lit(1).alias("sent"), ether.alias("sent_ether"), F.lit(0).alias("received"),
                     F.lit(0.0).alias("received_ether")),
            F.struct(F.col("to_address").alias("address"), F.col("from_address").alias("other"),
                     F.lit(0).alias("sent"), F.lit(0.0).alias("sent_ether"), F.lit(1).alias("received"),
                     ether.alias("received_ether")),
        )),
    ).where(F.col("address").isNotNull())
    agg = sides.groupBy("address").agg(
        F.sum("sent").alias("sent_count"), F.sum("received").alias("received_count"),
        F.sum("sent_ether").alias("sent_ether"), F.sum("received_ether").alias("received_ether"),
        F.approx_count_distinct(F.when(F.col("received") == 1, F.col("other"))).alias("payers"),
        F.approx_count_distinct(F.when(F.col("sent") == 1, F.col("other"))).alias("payees"),
        F.approx_count_distinct("month").alias("active_months"),
    )
    total = F.col("sent_ether") + F.col("received_ether")
    return agg.select(
        "address",
        F.log1p("sent_count").alias("log_sent_count"),
        F.log1p("received_count").alias("log_received_count"),
        F.log1p("sent_ether").alias("log_sent_ether"),
        F.log1p("received_ether").alias("log_received_ether"),
        F.log1p("payers").alias("log_payers"),
        F.log1p("payees").alias("log_payees"),
        F.col("active_months").cast("double").alias("active_months"),
        F.when(total > 0, F.col("received_ether") / total).otherwise(F.lit(0.0)).alias("received_share"),
    )


def scam_recipient_classifier(tx: DataFrame, scams: DataFrame, test_fraction: float = 0.2,
                              seed: int = 7) -> DataFrame:
    """Train a logistic regression that scores addresses as likely scam
    recipients and score every address seen in the export.

    Labels: an address is positive when the registry lists it (exact text).
    The positive class is rare, so examples are weighted by inverse class
    frequency.  A random ``test_fraction`` of addresses is held out of
    training; the ``split`` column says which side each address was on, so
    held-out accuracy can be measured.

    Returns address, label, split, score (probability of the positive class).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    listed = checked_broadcast(scams.select("address").distinct().withColumn("label", F.lit(1.0)))
    feats = address_features(tx).join(listed, "address", "left").withColumn(
        "label", F.coalesce("label", F.lit(0.0))
    )
    # A uniform number in [0, 1) drawn from a hash of the address: unlike
    # rand(), it gives the same split every time the plan is evaluated.
    u = F.xxhash64("address", F.lit(seed)).bitwiseAND(F.lit(0xFFFFFF)) / float(1 << 24)
    # The fit reads its input many times; the transactions are read once.
    feats = computed_once(feats.withColumn("split", F.when(u < test_fraction, "test").otherwise("train")))
    train = feats.where(F.col("split") == "train")
    rates = train.agg(F.avg("label").alias("p"))
    p = rates.scalar()
    weight = F.when(F.col("label") == 1.0, 0.5 / F.greatest(p, F.lit(1e-9))).otherwise(
        0.5 / F.greatest(1 - p, F.lit(1e-9))
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="w",
                               maxIter=50, regParam=0.01),
        ]
    ).fit(train.withColumn("w", weight))
    scored = model.transform(feats)
    return scored.select(
        "address", "label", "split", vector_to_array("probability")[1].alias("score")
    )
