"""Cluster vendors by billing behaviour so that thresholds can be set per segment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    stddev_pop,
)

from billsentry.settings import STANDARD_RULE_SETTINGS, RuleSettings
from billsentry.sources.schemas import VENDOR
from billsentry.storage.scratch import materialize

FEATURES = ("log_count", "log_amount", "log_spacing", "ahead_share")

# A feature with a standard deviation below this is constant apart from floating-point error.
_MIN_SPREAD = 1e-9


def billing_behaviour(
    invoices: DataFrame, settings: RuleSettings = STANDARD_RULE_SETTINGS
) -> DataFrame:
    """Compute per-vendor features for invoice count, amount, interval and advance billing rate."""
    invoice_count = count("*")
    span_days = datediff(F.max("invoice_date"), F.min("invoice_date"))
    is_advance_billed = (
        datediff("period_end_date", "invoice_date") > settings.accrual_days
    )
    return invoices.groupBy(VENDOR).agg(
        log(invoice_count).alias("log_count"),
        log1p(F.sum(F.abs("total_amount")).cast("double") / invoice_count).alias(
            "log_amount"
        ),
        log1p(span_days / count_distinct("invoice_date")).alias("log_spacing"),
        (count_if(is_advance_billed) / invoice_count).alias("ahead_share"),
    )


def vendor_segments(
    invoices: DataFrame, n_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` to ``billing_behaviour`` using k-means on unit-variance features."""
    vendors = materialize(billing_behaviour(invoices))
    stddevs = zip(FEATURES, vendors.agg(*map(stddev_pop, FEATURES)).first())
    scaled_cols = [
        col(name) / std for name, std in stddevs if std and std > _MIN_SPREAD
    ]
    if not scaled_cols:
        return vendors.withColumn("segment", lit(0))
    features_df = vendors.withColumn("features", array_to_vector(array(*scaled_cols)))
    kmeans = KMeans(
        k=n_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
