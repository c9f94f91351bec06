"""Shared model-fitting utilities: cohort medians and logistic regression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    least,
    lit,
    log1p,
    when,
    zeroifnull,
)

from billsentry.functions.columns import ColumnOrName
from billsentry.storage.scratch import create_temp_folder


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip the value to ``[lower, upper]``. Nulls map to ``lower``."""
    return least(greatest(value, lit(lower)), lit(upper))


def log_magnitude(amount: ColumnOrName) -> Column:
    """Return ``log1p(abs(amount))``, treating credits and charges alike."""
    return log1p(F.abs(amount).cast("double"))


def as_features(features: Mapping[str, Column]) -> list[Column]:
    """Cast numeric and boolean expressions to named double columns, filling nulls with 0."""
    return [
        zeroifnull(value.cast("double")).alias(name) for name, value in features.items()
    ]


def cohort_medians(train_df: DataFrame, cohort_cols: Sequence[str]) -> DataFrame:
    """Return each cohort's ``median`` of ``outcome`` and its mean absolute error, ``mean_error``.

    The median is the constant prediction that minimizes absolute error. It is computed from a
    histogram, so outcomes must be integers in a bounded range. This makes it exact and independent
    of partitioning, and avoids shuffling all of a cohort's rows to one task.
    """
    cohort_window = Window.partitionBy(*cohort_cols)
    count = col("count")
    outcome = col("outcome")
    cumulative_count = F.sum(count).over(cohort_window.orderBy(outcome))
    return (
        train_df.groupBy(*cohort_cols, outcome)
        .count()
        .withColumn("examples", F.sum(count).over(cohort_window))
        .withColumn("past_half", 2 * cumulative_count >= col("examples"))
        .withColumn(
            "median", F.min(when(col("past_half"), outcome)).over(cohort_window)
        )
        .groupBy(*cohort_cols, "median")
        .agg(
            (F.sum(count * F.abs(outcome - col("median"))) / F.sum(count)).alias(
                "mean_error"
            )
        )
    )


def with_probability(
    df: DataFrame,
    output_col: str,
    train_df: DataFrame,
    featurizer: Transformer,
    reg_param: float,
    max_iter: int = 25,
) -> DataFrame:
    """Fit a logistic regression and add the probability of label 1 to ``df`` as ``output_col``.

    ``train_df`` needs a ``label`` of 0 or 1 and a ``weight``, and is scanned several times.
    ``featurizer`` adds ``features`` to both inputs. If either class is missing, no model is fitted
    and every row gets the smoothed positive rate.
    """
    class_totals = dict(train_df.groupBy("label").sum("weight").collect())
    if len(class_totals) < 2:
        return df.withColumn(
            output_col,
            lit((class_totals.get(1, 0) + 1) / (sum(class_totals.values()) + 2)),
        )
    estimator = _build_logistic_regression(reg_param, max_iter)
    # A newly fitted model references the session, which cannot be serialized to the executors
    # once it has used an Observation. Saving and reloading the model drops that reference.
    path = f"{create_temp_folder(df.sparkSession)}/model"
    estimator.fit(featurizer.transform(train_df)).save(path)
    scored_df = LogisticRegressionModel.load(path).transform(featurizer.transform(df))
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


@dataclass(frozen=True)
class LogOddsModel:
    """Fitted logistic regression coefficients, for scoring and for precomputing score bounds."""

    intercept: float
    weights: Mapping[str, float]

    def of(self, **values: object) -> Column:
        """Return the log odds of label 1. Features not in ``values`` are read from columns."""
        terms = (
            weight * values.get(name, col(name))
            for name, weight in self.weights.items()
        )
        return sum(terms, lit(self.intercept))

    def best_case(self, **max_values: object) -> dict[str, object]:
        """Return the feature values between 0 and ``max_values`` that maximize the log odds."""
        return {
            name: value if self.weights[name] > 0 else 0.0
            for name, value in max_values.items()
        }


def fit_log_odds(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    reg_param: float,
    max_iter: int = 25,
) -> LogOddsModel:
    """Fit the same model as ``with_probability`` on scalar columns and return its coefficients."""
    class_totals = dict(train_df.groupBy("label").sum("weight").collect())
    if len(class_totals) < 2:
        odds = (class_totals.get(1, 0) + 1) / (class_totals.get(0, 0) + 1)
        return LogOddsModel(math.log(odds), dict.fromkeys(feature_cols, 0.0))
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = _build_logistic_regression(reg_param, max_iter).fit(
        assembler.transform(train_df)
    )
    return LogOddsModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + exp(-log_odds))


def estimate_prior_odds(df: DataFrame, log_likelihood_ratio: Column) -> float:
    """Estimate the smoothed prior odds of label 1 in unlabelled data by expectation-maximization.

    ``log_likelihood_ratio`` is a row's log odds under equal class priors. Only its histogram is
    collected to the driver.
    """
    bins = (
        df.groupBy(exp(F.round(clip(log_likelihood_ratio, -30, 30), 1)))
        .count()
        .collect()
    )
    total, odds = sum(count for _, count in bins), 1.0
    for _ in range(100):
        expected_negatives = sum(count / (1 + odds * ratio) for ratio, count in bins)
        odds = (total - expected_negatives + 1) / (expected_negatives + 1)
    return odds


def _build_logistic_regression(reg_param: float, max_iter: int) -> LogisticRegression:
    return LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        maxIter=max_iter,
        tol=1e-4,
    )
